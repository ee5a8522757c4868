"""Overlapping periods, labels grouped by words, and the file archive against plain Python."""

from __future__ import annotations

import datetime as dt
import itertools
import random
import re
from collections import Counter, defaultdict

import pytest

from serieslake import jobs
from serieslake.operators.periods import overlaps, standing_periods
from serieslake.operators.similar_sets import linked_groups, similar_sets
from serieslake.plans import archive
from serieslake.plans.crosswalk import _label_links, label_crosswalk
from tests.compare import as_counter, canon
from tests.conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def sample(request):
    return data_dir(request.param)


def plain_periods(versions):
    """(from, to, value) of one key's versions, given in order."""
    changed = [v for i, v in enumerate(versions) if not i or canon(v[-1]) != canon(versions[i - 1][-1])]
    ends = [v[0] for v in changed[1:]] + [None]
    return [(v[0], end, v[-1]) for v, end in zip(changed, ends) if end is None or v[0] < end]


def shared_time(a, b):
    start, end = max(a[0], b[0]), min((x for x in (a[1], b[1]) if x), default=None)
    return (start, end) if end is None or start < end else None


def greatest(values):
    return max(values, key=lambda v: (v != v, v))


def test_value_population_periods(spark, sample):
    landed, fetched = defaultdict(lambda: defaultdict(list)), defaultdict(lambda: defaultdict(list))
    for r in jobs.landed_clean_rows(spark, sample).filter("period = 'Q01'").collect():
        landed[r.series_id, r.year][r.landed_at].append(r.value)
    for r in jobs.population_history(spark, sample).collect():
        fetched[r.year, r.nation_id][r.fetched_at, r.fetch_id].append(r.population)
    figures = defaultdict(list)
    for (year, nation), versions in fetched.items():
        for period in plain_periods([(at, max(v)) for (at, _), v in sorted(versions.items())]):
            figures[year].append((nation, period))
    want = []
    for (series, year), versions in landed.items():
        for value in plain_periods([(at, greatest(v)) for at, v in sorted(versions.items())]):
            for nation, figure in figures[year]:
                if both := shared_time(value, figure):
                    want.append((series, year, nation, *both, value[2], figure[2]))
    assert want
    assert as_counter(jobs.value_population_periods(spark, sample).collect()) == as_counter(want)


@pytest.mark.parametrize("unit", ["day", "month", "year"])
def test_each_overlap_is_given_once_however_time_is_cut(spark, unit):
    rng = random.Random(4)
    day = lambda n: dt.datetime(2020, 1, 1) + dt.timedelta(days=n)

    def periods(n):
        starts = [rng.randrange(400) for _ in range(n)]
        return [(rng.choice("xy"), day(a), rng.choice([None, day(a + rng.randrange(1, 200))]), i) for i, a in enumerate(starts)]

    left, right = periods(40), periods(30)
    schema = "k string, valid_from timestamp, valid_to timestamp, id int"
    got = overlaps(spark.createDataFrame(left, schema), spark.createDataFrame(right, schema), ["k"], unit)
    got = Counter((r.left.id, r.right.id, r.valid_from, r.valid_to) for r in got.collect())
    want = Counter((a[3], b[3], *both) for a in left for b in right if a[0] == b[0] and (both := shared_time(a[1:3], b[1:3])))
    assert got == want


def test_no_periods_overlap_in_empty_tables(spark):
    empty = spark.createDataFrame([], "k string, valid_from timestamp, valid_to timestamp")
    assert overlaps(empty, empty, ["k"]).count() == 0


def test_repeats_prolong_a_period_and_replaced_versions_never_stood(spark):
    day = lambda n: dt.datetime(2020, 1, n)
    nan = float("nan")
    rows = [("a", day(1), 1, nan), ("a", day(2), 2, nan), ("a", day(3), 3, 5.0), ("a", day(3), 4, 6.0), (None, day(9), 5, 1.0)]
    versions = spark.createDataFrame(rows, "k string, at timestamp, id int, v double")
    got = standing_periods(versions, ["k"], ["at", "id"], "v").collect()
    assert as_counter(got) == as_counter([("a", day(1), day(3), nan), ("a", day(3), None, 6.0), (None, day(9), None, 1.0)])


def plain_crosswalk(rows):
    """Group label and number of surveys of each (survey, code, label), by comparing all pairs."""
    words = [frozenset(w.lower() for w in re.findall(r"[^\W_]+", label or "")) for _, _, label in rows]
    group = list(range(len(rows)))

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, j in itertools.combinations(range(len(rows)), 2):
        a, b = words[i], words[j]
        if a and b and (a == b or rows[i][0] != rows[j][0] and 2 * len(a & b) >= len(a | b)):
            group[top(j)] = top(i)
    members = defaultdict(list)
    for i, row in enumerate(rows):
        members[top(i)].append(row)
    return [(*row, min((m[2] for m in members[top(i)]), default=None) if row[2] is not None else None, len({m[0] for m in members[top(i)]})) for i, row in enumerate(rows)]


def test_sector_crosswalk(spark, sample):
    got = jobs.sector_crosswalk(spark, sample)
    rows = [tuple(r)[:3] for r in got.collect()]
    assert len({r[0] for r in rows}) > 1
    assert as_counter(got.collect()) == as_counter(plain_crosswalk(rows))


def test_labels_of_random_words(spark):
    rng = random.Random(7)
    words = ["Farm", "farm", "mining", "Total", "total", "and", "goods", "trade", "retail", "steel", "é", "4"]
    labels = [rng.choice([" ", ", ", "-"]).join(rng.choices(words, k=rng.randrange(1, 6))) for _ in range(60)]
    rows = [(rng.choice("pqr"), str(i), label) for i, label in enumerate([*labels, None, "", "--", "--"])]
    rows += rows[:3]
    got = label_crosswalk(spark.createDataFrame(rows, "survey string, code string, label string"))
    assert as_counter(got.collect()) == as_counter(plain_crosswalk(rows))


@pytest.mark.parametrize("percent", [50, 80])
def test_similar_sets_equal_all_pairs(spark, percent):
    rng = random.Random(percent)
    sets = {frozenset(rng.sample("abcdefghij", rng.randrange(1, 10))) for _ in range(150)}
    rows = [("".join(sorted(s)), sorted(s)) for s in sets]
    got = {frozenset((r.a.id, r.b.id)) for r in similar_sets(spark.createDataFrame(rows, "id string, words array<string>"), percent).collect()}
    want = {frozenset((a, b)) for (a, x), (b, y) in itertools.combinations(rows, 2) if 100 * len({*x} & {*y}) >= percent * len({*x} | {*y})}
    assert want and got == want


def test_a_long_chain_is_one_group(spark):
    order = random.Random(1).sample(range(200), 200)
    links = [*zip(order, order[1:]), (900, 901), (5, 5)]
    got = {r.id: r.group for r in linked_groups(spark.createDataFrame(links, "a int, b int")).collect()}
    assert got == {**dict.fromkeys(range(200), 0), 900: 900, 901: 900}


def plain_pieces(content):
    pieces, start = [], 0
    for i in range(31, len(content)):
        if sum(content[i - k] * pow(1000003, k, 2**32) for k in range(32)) % 2**32 < 2**24:
            pieces.append(content[start : i + 1])
            start = i + 1
    return pieces + [content[start:]] * (start < len(content))


def test_pieces_end_where_the_bytes_say(monkeypatch):
    content = random.Random(3).randbytes(5000)
    want = plain_pieces(content)
    assert len(want) > 5
    for block in (1, 100, 1 << 20):
        monkeypatch.setattr(archive, "BLOCK", block)
        ends = archive.piece_ends(content)
        assert [content[a:b] for a, b in zip([0, *ends], ends)] == want
    assert [archive.piece_ends(content[:n]) for n in (0, 1, 31)] == [[], [1], [31]]


def test_archive_stores_an_edited_file_mostly_once(spark, work_dir):
    text = random.Random(5).randbytes(20_000)
    edited = text[:9000] + b"!" + text[9000:]
    at = lambda n: dt.datetime(2024, 1, n)
    rows = [(4, "a", at(3), edited), (1, "a", at(1), text), (3, "b", at(1), text), (2, "c", at(2), b""), (5, "d", at(4), b"xy" * 4)]
    files = spark.createDataFrame([(*r[:3], bytearray(r[3])) for r in rows], "file_id long, path string, landed_at timestamp, content binary")
    report = {r.file_id: r for r in archive.archive_versions(files, f"{work_dir}/archive").collect()}

    seen: set[bytes] = set()
    for file_id, _, _, content in sorted(rows, key=lambda r: (r[2], r[0])):
        pieces = plain_pieces(content)
        new = {*pieces} - seen
        seen |= new
        assert tuple(report[file_id])[3:] == (len(content), len(pieces), len(new), sum(map(len, new)))
    assert report[3].new_bytes == 0 and 0 < report[4].new_bytes < 3000
    restored = {r.file_id: bytes(r.content) for r in archive.restore_versions(spark, f"{work_dir}/archive").collect()}
    assert restored == {r[0]: r[3] for r in rows}
    other = files.selectExpr("file_id", "IF(file_id = 3, CAST('z' AS BINARY), content) AS content")
    assert [r.file_id for r in archive.damaged_versions(other, f"{work_dir}/archive").collect()] == [3]


def test_deduplicated_file_archive(spark, sample):
    report = jobs.deduplicated_file_archive(spark, sample).collect()
    assert 0 < sum(r.new_bytes for r in report) < sum(r.size for r in report)
    assert all(r.new_pieces <= r.n_pieces and (r.n_pieces > 0) == (r.size > 0) for r in report)


def test_labels_that_name_their_survey(spark):
    """Made-up labels in which many surveys add words of their own, as their name or a remark."""
    rng = random.Random(3)
    base = ["Retail trade", "Retail trade, all", "Trade", "Steel", "Steel goods and tools", "Goods and tools", "Farm goods", "Mining"]
    for surveys, percent_own in ((2, 0.9), (3, 0.6), (12, 0.8)):
        rows = []
        for survey in (f"s{i}" for i in range(surveys)):
            for i, label in enumerate(rng.sample(base, 6)):
                remark = rng.choice(["", " ours", f" {survey}x", f" {survey}x {survey}y"]) if rng.random() < 0.5 else ""
                rows.append((survey, str(i), label + (f" ({survey})" if rng.random() < percent_own else "") + remark))
        got = label_crosswalk(spark.createDataFrame(rows, "survey string, code string, label string"))
        assert as_counter(got.collect()) == as_counter(plain_crosswalk(rows))


def test_links_of_labels_grow_with_the_labels(spark):
    """A label that every survey has, with the survey's name in it, isn't linked pair by pair."""
    sets = [(f"retail s{i} trade", ["retail", f"s{i}", "trade"], f"s{i}", f"s{i}") for i in range(300)]
    links = _label_links(spark.createDataFrame(sets, "id string, words array<string>, first string, last string"), 50)
    assert 299 <= links.count() <= 4 * 300
    assert linked_groups(links).select("group").distinct().count() == 1
