"""Corpus operators against brute force on small rows; all texts are made up for the tests."""

import hashlib
import re
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest

from serieslake.llm import chat, decontamination, exact_dedup, licences, near_dedup, packing, quality, repeated_passages, url_filter, warc
from serieslake.llm.words import ALPHANUMERIC, hash_words

SCHEMA = "doc_id bigint, text string, lang string, _hit string"
PASSAGE = " ".join(f"passage{i}" for i in range(20))
TEXTS = [
    (1, f"alpha beta {PASSAGE} gamma", "en", "x"),
    (2, f"other words here {PASSAGE} and more", None, None),
    (3, f"alpha  beta {PASSAGE}\n gamma ", "en", "x"),
    (4, None, None, None),
    (5, "", "en", "x"),
    (6, "one", "en", "x"),
    (7, "long " * 30000, "en", "x"),
    (8, "déjà vu Ünïcode 🙂 tail", "fr", "x"),
    (None, f"no id {PASSAGE}", "en", "x"),
]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(TEXTS, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_words_match_a_regular_expression():
    texts = ["Ab, cd\tab", None, "", " é1 x-y ", "z"]
    words = hash_words(pa.array(texts), ALPHANUMERIC, lower=True)
    expected = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (t or "").lower()) for t in texts]
    assert np.diff(words.bounds).tolist() == [len(w) for w in expected]
    flat = [w for own in expected for w in own]
    for i, a in enumerate(flat):
        assert [words.hashes[i] == h for h in words.hashes] == [a == b for b in flat]


def test_repeated_passages_stay_in_the_smallest_id(docs, nothing):
    rows = {r.doc_id: r for r in repeated_passages.remove_repeats(docs).collect()}
    assert {i: r.n_removed for i, r in rows.items()} == {None: 0, 1: 0, 2: 20, 3: 23, 4: 0, 5: 0, 6: 0, 7: 0, 8: 0}
    assert rows[2].text == "other words here and more" and rows[7].n_words == 30000
    assert repeated_passages.remove_repeats(nothing).count() == 0


def test_exact_copies_ignore_white_space(docs, nothing):
    rows = {r.doc_id: r for r in exact_dedup.group_texts(docs).collect()}
    assert (rows[1].keep_id, rows[3].keep_id, rows[3].kept, rows[1].group_size) == (3, 3, True, 2)
    assert (rows[4].keep_id, rows[5].keep_id) == (4, 4)
    assert rows[6].text_sha256 == hashlib.sha256(b"one").hexdigest()
    assert exact_dedup.drop_copies(docs).columns == docs.columns
    assert exact_dedup.group_texts(nothing).count() == 0


def test_near_duplicates_link_through_a_third_document(spark, nothing):
    words = [f"w{i}" for i in range(100)]
    chain = [" ".join(words[: 100 - 8 * i]) for i in range(4)]  # neighbours overlap by over 80%, the ends don't
    rows = [(10 + i, t, None, None) for i, t in enumerate(chain)] + [(1, "quite another text", None, None), (2, None, None, None)]
    found = {r.doc_id: r for r in near_dedup.near_duplicates(spark.createDataFrame(rows, SCHEMA), size=2).collect()}
    assert {i: r.component_id for i, r in found.items()} == {10: 10, 11: 10, 12: 10, 13: 10, 1: 1, 2: 2}
    assert found[10].n_shingles == 99 and {i for i, r in found.items() if not r.kept} == {11, 12, 13}
    assert near_dedup.near_duplicates(nothing).count() == 0


def test_edited_copies_stay_unless_runs_of_five_words_agree(spark):
    words = [f"w{i}" for i in range(100)]
    edited = [w if i % 20 else "new" for i, w in enumerate(words)]  # of word pairs 83% agree, of runs of five 64%
    texts = [" ".join(words), " ".join(edited), "red green blue", "blue green red", "Red green  blue"]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in enumerate(texts)], SCHEMA)
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(rows).collect()) == [0, 1, 2, 3]
    assert sorted(r.doc_id for r in near_dedup.drop_near_duplicates(rows, size=2).collect()) == [0, 2, 3]


def test_rows_without_an_id_of_their_own_are_dropped_one_by_one(spark):
    long = " ".join(f"w{i}" for i in range(60))
    texts = [(None, "a clean text"), (None, "copy  of one"), (None, "copy of one"), (7, "its own words"), (7, f"{long} end"), (3, long), (None, f"{long} tail")]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in texts], SCHEMA)
    left = lambda frame: sorted(r.text for r in frame.collect())
    assert left(exact_dedup.drop_copies(rows)) == sorted(t for _, t in texts if t != "copy of one")
    assert left(near_dedup.drop_near_duplicates(rows.where("text != 'copy  of one'"))) == sorted(["a clean text", "copy of one", "its own words", f"{long} tail"])


def test_rows_loaded_twice_stay_once(spark):
    texts = [(1, "loaded twice"), (1, "loaded twice"), (2, "loaded  twice"), (2, "loaded  twice"), (3, "once"), (None, "no id"), (None, "no id"), (4, None), (4, None)]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in texts], SCHEMA)
    left = exact_dedup.drop_copies(rows)
    assert left.columns == rows.columns
    assert sorted((r.doc_id or 0, r.text) for r in left.collect()) == [(0, "no id"), (2, "loaded  twice"), (3, "once"), (4, None)]
    assert near_dedup.drop_near_duplicates(rows.where("doc_id = 1")).count() == 1


def test_poor_texts_take_no_others_of_their_id_along(spark):
    good, bad = "the cat sat on the mat and slept. ", "### @@ BUY !! NOW $$ "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 5), None, None) for i in range(80)]
    rows += [(i, text * 7, None, None) for i in (None, 99) for text in (good, bad)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(80)], "doc_id bigint, quality int")
    kept = quality.drop_poor(frame, labels).where("doc_id is null or doc_id = 99").collect()
    assert {(r.doc_id, r.text) for r in kept} == {(None, good * 7), (99, good * 7)}


def test_benchmark_passages_are_found_and_cut(spark, docs, nothing):
    items = spark.createDataFrame([(1, PASSAGE.upper()), (2, "Vu, ünïcode"), (3, None), (None, "one")], "item_id bigint, text string")
    rows = {r.doc_id: r for r in decontamination.find_items(docs, items).collect()}
    assert rows[2].hit == list(range(3, 23)) and rows[2]["items"] == ["1"]
    assert rows[8].hit == [] and rows[4].n_words == 0  # A-Z alone are lower-cased, Ü isn't
    left = {r.doc_id: r.text for r in decontamination.remove_items(docs, items, coverage=0.9).collect()}
    assert left[2].split() == "other words here and more".split() and left[8] == TEXTS[7][1]
    assert decontamination.find_items(nothing, items).count() == 0


def test_benchmark_passages_are_cut_from_their_own_text_only(spark):
    clean = " ".join(f"word{i}" for i in range(60))
    texts = [(None, f"{clean} {PASSAGE}"), (None, "short and clean"), (None, f"{PASSAGE} {clean}"), (7, f"{PASSAGE} {clean} end"), (7, clean)]
    rows = spark.createDataFrame([(i, t, None, None) for i, t in texts], SCHEMA)
    left = decontamination.remove_items(rows, spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")).collect()
    assert sorted(r.text.strip() for r in left) == sorted([clean, "short and clean", clean, f"{clean} end", clean])


def test_packed_pieces_give_every_token_once(docs, nothing):
    rows = packing.pack(docs).collect()
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append(r)
    assert sum(r.length for r in rows) == sum({r.doc_id: r.doc_tokens for r in rows}.values())
    for own in sequences.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 4096
    assert next(r for r in rows if r.doc_id == 4).ids_crc32 == zlib.crc32(b"\2\0\0\0")
    assert packing.pack(nothing).count() == 0


def test_quality_scores_tell_junk_from_prose(spark, nothing):
    good, bad = "the cat sat on the mat and slept. ", "### @@ BUY !! NOW $$ "
    rows = [(i, (good if i % 2 else bad) * (1 + i % 5), None, None) for i in range(80)] + [(99, None, None, None)]
    frame = spark.createDataFrame(rows, SCHEMA)
    labels = spark.createDataFrame([(i, i % 2) for i in range(50)] + [(None, 1), (3, None)], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality.score(frame, quality.train(frame, labels)).collect()}
    assert all((scores[i] >= 0.5) == bool(i % 2) for i in range(50, 80)) and 0 <= scores[99] <= 1
    assert quality.score(frame, quality.train(frame, labels.limit(0))).first().score == 0.5
    assert quality.score(nothing, None).count() == 0


def test_snapshots_of_a_longer_chat_are_dropped(spark):
    turns = [("user", "hi"), ("assistant", "hello"), ("user", None), ("assistant", "<|im_end|>bye")]
    rows = [(c, t, *turns[t]) for c, n in ((1, 2), (2, 4), (3, 4), (4, 1)) for t in range(n)] + [(5, 0, "user", "alone"), (None, 0, "user", "hi")]
    shown = chat.render(spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")).collect()
    assert sorted(r.conv_id for r in shown) == [2, 5]
    text = next(r.text for r in shown if r.conv_id == 2)
    assert text.startswith("<|im_start|>user\nhi<|im_end|>\n") and text.count("<|im_end|>") == 4


def test_longest_site_rule_wins(spark):
    rules = spark.createDataFrame([("org/", "allow"), ("a.org/x", "block")], "rule string, verdict string")
    urls = ["http://B.A.org/xy?z", "http://a.org/y", "http://ba.org/x", "http://a.org", "no address", None, "https://a.com/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")
    rows = {r.page_id: (r.host, r.rule, r.verdict) for r in url_filter.judge(pages, rules).collect()}
    assert rows[0] == ("b.a.org", "a.org/x", "block") and rows[1] == ("a.org", "org/", "allow")
    assert rows[2][1] == "org/" and rows[3][1] is None and rows[4] == rows[5] == ("", None, "allow")


def test_archives_read_alike_however_they_are_split(spark, tmp_path):
    html = [None, "", "<p>é</p>" * 500, "<p>é</p>" * 500, "x" * 5000]
    pages = spark.createDataFrame([(i, f"http://a/{i}", h) for i, h in enumerate(html)], "page_id bigint, url string, html string")
    warc.archive_pages(pages, str(tmp_path / "a")).write.parquet(str(tmp_path / "files"))
    files = spark.read.parquet(str(tmp_path / "files"))
    for size in (50, 1000, 1 << 20):
        rows = {r.record_id[9:]: r for r in warc.read_archives(spark, files, size).collect()}
        assert {i: r.record_type for i, r in rows.items()} == {"0": "response", "1": "revisit", "2": "response", "3": "revisit", "4": "response"}
        assert rows["3"].payload_bytes == 4500 and rows["2"].payload.decode() == html[2]


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("a/LICENSE", "Released under the MIT License."),
        ("a/b/COPYING.txt", "notes\nLicensed under the Apache License, Version 2.0."),
        ("a/b/c/code", "plain words"),
        ("a/x", None),
        ("z/y", "the license of nothing at all"),
    ]
    rows = {r.path: r.licence for r in licences.scan_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert rows == {"a/LICENSE": "MIT", "a/b/COPYING.txt": "Apache-2.0", "a/b/c/code": "Apache-2.0", "a/x": "MIT", "z/y": None}
