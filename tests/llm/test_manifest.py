"""The Merkle manifest against a plain Python tree; the documents are made up for the tests."""

import hashlib
from collections import defaultdict

from pyspark.sql import functions as F

from serieslake.llm import manifest

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, tree string, n string"


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(nodes):
    """The root above some digests, and each one's siblings up to it."""
    paths, groups = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(at, min(at + 3, len(nodes))) for at in range(0, len(nodes), 3)]
        for run in runs:
            for own in run:
                for leaf in groups[own]:
                    paths[leaf] += [nodes[other] for other in run if other != own]
        nodes, groups = [digest(*(nodes[i] for i in run)) for run in runs], [sum((groups[i] for i in run), []) for run in runs]
    return nodes[0], paths


def leaf(row):
    fields = [row[0], row[3], row[2], row[4], row[1]]
    return digest(*("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def made_up_documents():
    rows = [(i, f"text {i}\nend", "en", "big", 10, "x", "y") for i in range(40)]
    rows += [(100 + i, None if i == 1 else "é" * i, None, s, None, None, "y") for i, s in enumerate([None, None, "", "one", "Zwei", "Zwei", "ä"])]
    return rows + [(None, "no id", "en", "big", 5, None, None), (None, "", "en", "big", 0, None, None), (200, "long " * 300_000, "en", "long", 1_500_000, None, None)]


def test_manifest_equals_a_plain_tree(spark):
    rows = made_up_documents()
    sources = defaultdict(list)
    for row in rows:
        sources[row[3]].append((row[0] is not None, row[0] or 0, leaf(row), row))
    order = sorted(sources, key=lambda s: (s is not None, (s or "").encode()))
    subtrees = {s: tree([own[2] for own in sorted(sources[s], key=lambda own: own[:3])]) for s in order}
    root, upper = tree([subtrees[s][0] for s in order])
    want = {}
    for s, above in zip(order, upper):
        for own, path in zip(sorted(sources[s], key=lambda own: own[:3]), subtrees[s][1]):
            want[own[2]] = (own[3][0], subtrees[s][0], root, "".join(path + above))
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    made = manifest.manifest(docs).withColumns({"proof": manifest.siblings(F.col("path")), "folded": manifest.fold(F.col("leaf"), F.col("path"))})
    got = made.drop("path").collect()
    assert {r.leaf: (r.doc_id, r.subroot, r.root, r.proof) for r in got} == want and len(got) == len(rows)
    assert all(r.folded == root for r in got)


def test_repeated_rows_lone_and_no_documents(spark):
    row = (1, "same", "en", "s", 4, None, None)
    twice = manifest.manifest(spark.createDataFrame([row, row], SCHEMA)).collect()
    assert [r.root for r in twice] == [digest(leaf(row), leaf(row))] * 2
    (alone,) = manifest.manifest(spark.createDataFrame([row], SCHEMA), keep=("lang",)).collect()
    assert alone.leaf == alone.subroot == alone.root == leaf(row) and alone.path == [] and alone.lang == "en"
    assert manifest.manifest(spark.createDataFrame([], SCHEMA)).collect() == []


def test_a_changed_document_fails(spark):
    docs = spark.createDataFrame(made_up_documents(), SCHEMA)
    received = docs.withColumn("received", manifest.document_leaf(docs, F.translate("text", "\n", "")))
    folded = manifest.fold(F.col("received"), F.col("path")) == F.col("root")
    good = {r.doc_id for r in manifest.manifest(received, keep=("received",)).where(folded).collect()}
    assert good == {None, 200, *range(100, 107)}
