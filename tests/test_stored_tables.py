"""Stored tables that deliveries update: the snapshot, the merged catalogue, and their buckets."""

import datetime as dt

import pytest

from compare import diff
from edge_rows import catalog_lines
from shelfwise.operators import upsert
from shelfwise.plans import publish, scoring, snapshot
from shelfwise.sources import buckets
from shelfwise.sources.buckets import BucketedTables
from shelfwise.sources.catalog import valid_records

UTC = dt.timezone.utc
WHOLE = ["asin", "score", "related", "title", "imgUrl"]


@pytest.fixture(scope="module")
def direct(spark, small):
    """The snapshot computed from all rows at once."""
    merged = publish.merged_catalog(spark, small)
    catalogue = merged.selectExpr("asin", "CASE WHEN related_ok THEN related END related", "title", "imUrl imgUrl")
    return scoring.product_scores(spark, small).join(catalogue, "asin", "full").select(WHOLE).collect()


@pytest.mark.parametrize("cutoff", [dt.datetime(2000, 1, 1, tzinfo=UTC), snapshot.DEFAULT_CUTOFF,
                                    dt.datetime(2030, 1, 1, tzinfo=UTC)])
def test_every_cutoff_gives_the_same_snapshot(spark, small, direct, cutoff):
    assert diff(snapshot.refresh_snapshot(spark, small, cutoff).collect(), direct) == ""


def test_refreshing_in_stages(spark, small, direct, tmp_path):
    stored = snapshot.stored_snapshot(spark, str(tmp_path / "snapshot"))
    last = snapshot.last_delivery(spark, small)
    for until in (dt.datetime(2014, 4, 2, tzinfo=UTC), dt.datetime(2014, 6, 1, 12, tzinfo=UTC), last):
        assert snapshot.refresh(stored, small, until)
    # no new deliveries, and an update that is repeated
    assert snapshot.refresh(stored, small, last) == {}
    assert set(snapshot.refresh(stored, small, last + dt.timedelta(days=1)).values()) == {0}
    assert diff(snapshot.read_snapshot(stored).collect(), direct) == ""


def records(spark, values, source="json"):
    return upsert.as_candidates(valid_records(catalog_lines(spark, values)), source)


def test_small_update_rewrites_few_buckets(spark, tmp_path):
    stored = upsert.stored_catalogue(spark, str(tmp_path / "catalogue"), buckets=8)
    assert stored.read("catalog").collect() == []
    many = [f'{{"asin":"P{i:03d}","title":"old"}}' for i in range(100)]
    assert stored.update("json", 1, {"catalog": records(spark, many)}) == {"catalog": 8}
    later = records(spark, ['{"asin":"P007","title":"new"}', '{"asin":"Q","title":"added"}']).selectExpr(
        "* except (dumped_at)", "dumped_at + INTERVAL 1 DAY dumped_at")
    assert stored.update("dump", 1, {"catalog": later})["catalog"] <= 2
    got = {row.asin: row.title for row in stored.read("catalog").collect()}
    assert len(got) == 101 and got["P007"] == "new" and got["Q"] == "added" and got["P008"] == "old"


def test_stop_before_the_commit_changes_nothing(spark, tmp_path, monkeypatch):
    base = str(tmp_path / "catalogue")
    stored = upsert.stored_catalogue(spark, base)
    stored.update("json", 1, {"catalog": records(spark, ['{"asin":"A","title":"one"}'])})
    before = stored.read("catalog").collect()
    rows = records(spark, ['{"asin":"A","title":"two"}', '{"asin":"B"}'])
    current = stored._current()
    with monkeypatch.context() as patch:
        # the new buckets are written, but the version is not
        patch.setattr(buckets, "_VERSION", "no schema")
        patch.setattr(BucketedTables, "_current", lambda self: current)
        with pytest.raises(Exception):
            stored.update("json", 2, {"catalog": rows})
    assert stored.read("catalog").collect() == before
    stored.update("json", 2, {"catalog": rows})
    assert {row.asin for row in stored.read("catalog").collect()} == {"A", "B"}


def test_catalogue_changes_equal_a_comparison(spark, small):
    old = {row.asin: row for row in upsert.latest_per_product(publish.json_candidates(spark, small)).collect()}
    new = {row.asin: row for row in publish.merged_catalog(spark, small).collect()}
    ids = lambda row: set(row.related) if row and row.related_ok else set()
    want = []
    for asin, row in new.items():
        before = old.get(asin)
        title, image = ((before and before[x]) != row[x] for x in ("title", "imUrl"))
        added, removed = sorted(ids(row) - ids(before)), sorted(ids(before) - ids(row))
        if before is None or title or image or added or removed:
            want.append((asin, "changed" if before else "added", title, image, added, removed))
    assert want and diff(publish.catalog_changes(spark, small).collect(), want) == ""


def test_no_changes_without_a_dump(spark):
    assert upsert.catalogue_changes(records(spark, ['{"asin":"A","title":"x"}'] * 2), "dump").collect() == []
