"""The history of listings against a direct reckoning, in any order of loading; small rows are made up for the test."""

import datetime as dt
from collections import defaultdict

from shelfwise.operators import history
from shelfwise.operators.upsert import dump_records
from shelfwise.plans import inputs, publish
from shelfwise.tables import CATALOG_DUMP, load

SCHEMA = "asin string, dumped_at timestamp, file string, line_no bigint, title string, imUrl string, price double"


def day(n: int) -> dt.datetime:
    return dt.datetime(2014, 1, n)


def test_late_and_repeated_files(spark, tmp_path):
    files = {
        "a": [("X", day(1), "a", 1, "old", None, 1.0), ("X", day(1), "a", 2, "new", None, 1.0), ("Y", day(1), "a", 3, None, None, None)],
        "b": [("X", day(2), "b", 1, "new", None, 1.0), ("Y", day(2), "b", 2, None, None, 5.0)],
        "c": [("X", day(3), "c", 1, "newer", None, 1.0)],
        "d": [("X", day(4), "d", 1, "new", None, 1.0)],
    }
    want = [("X", 1, day(1), day(3), "new", None, 1.0), ("X", 2, day(3), day(4), "newer", None, 1.0),
            ("X", 3, day(4), None, "new", None, 1.0), ("Y", 1, day(1), day(2), None, None, None),
            ("Y", 2, day(2), None, None, None, 5.0)]
    for order in ("abcd", "dbbca"):
        stored = history.stored_history(spark, str(tmp_path / order), buckets=2)
        for name in order:
            history.load(stored, name, spark.createDataFrame(files[name], SCHEMA))
        assert [tuple(row) for row in history.versions(stored.read("moments")).orderBy("asin", "version").collect()] == want


def test_versions_equal_a_direct_reckoning(spark, tiny):
    columns = ["asin", "dumped_at", "file", "line_no", *history.LISTING]
    rows = inputs.records(spark, tiny).select(columns).union(
        dump_records(load(spark, tiny, CATALOG_DUMP)).select(columns)).collect()
    found, want = defaultdict(list), defaultdict(list)
    for row in publish.catalog_history(spark, tiny).orderBy("asin", "version").collect():
        found[row.asin].append(tuple(row)[1:])
    for row in sorted(rows, key=lambda r: (r.dumped_at, r.file, r.line_no)):
        if want[row.asin] and want[row.asin][-1][0] == row.dumped_at:
            want[row.asin].pop()
        want[row.asin].append((row.dumped_at, tuple(row)[4:]))
    for asin, moments in want.items():
        changes = [m for i, m in enumerate(moments) if not i or m[1] != moments[i - 1][1]]
        ends = [start for start, _ in changes[1:]] + [None]
        assert found[asin] == [(i + 1, start, end, *listing) for i, ((start, listing), end) in enumerate(zip(changes, ends))]
    assert found.keys() == want.keys() and max(map(len, found.values())) > 1
    last = {row.asin: (row.title, row.imUrl) for row in publish.catalog_upsert(spark, tiny).collect()}
    assert last == {asin: moments[-1][3:5] for asin, moments in found.items()}
