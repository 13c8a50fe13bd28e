"""Dirty lines and wrongly typed fields (all made up for the test) never count and never stop a job."""

import datetime as dt
import random

import pytest

from edge_rows import catalog_lines, review_lines
from shelfwise.operators import catalog as cat_ops
from shelfwise.operators import ratings
from shelfwise.operators.components import connected_components
from shelfwise.operators.upsert import dump_records
from shelfwise.sources.catalog import parse_catalog_records, typed_catalog, valid_records
from shelfwise.sources.literals import literal_to_json, normalize_dump
from shelfwise.sources.reviews import parse_review_lines, valid_reviews

REASONS = {
    '{"asin":"A"} {"asin":"B"}': "not_json", '{"asin":"A"}}': "not_json", '{"asin":"A"},{"asin":"B"}': "not_json",
    '{"asin":"A"}] x }': "not_json", "[1] x": "not_json", '[{"a":1,"a":2}]': "not_object", '"x"': "not_object",
    "5": "not_object", "": "not_json", '{"asin":"A","x":[1': "not_json", '{"a":1}': "no_asin",
    ' {"asin":"A"} ': None, '{"asin":"A","asin":"B"}': None, "null": "not_object", "{'asin':'A'}": "not_json",
}


@pytest.mark.parametrize("lines, parse", [(review_lines, parse_review_lines), (catalog_lines, parse_catalog_records)])
def test_reasons(spark, lines, parse):
    assert {r.value: r.reject_reason for r in parse(lines(spark, list(REASONS))).collect()} == REASONS


def test_review_field_types(spark):
    values = ['{"asin":"A","reviewerID":12,"unixReviewTime":"1400000000"}',
              '{"asin":"B","reviewerID":"12","unixReviewTime":1400000000}',
              '{"asin":"C","reviewerID":"x","unixReviewTime":1400000000000000}']
    got = {r.asin: (r.reviewer_id, r.review_time) for r in valid_reviews(review_lines(spark, values)).collect()}
    assert got["A"] == (None, None) and got["C"] == ("x", None)
    assert got["B"][0] == "12" and got["B"][1].year == dt.datetime.fromtimestamp(1400000000).year


def test_catalogue_field_types(spark):
    values = ['{"asin":"A","title":5,"imUrl":["x"],"price":"9.5","image":["a",3],"related":{"also_bought":[1,{"x":2}]}}',
              '{"asin":"B","title":"5","imUrl":"u","price":9.5,"image":["a", null],"related":{"also_bought": ["p,q", "\\"]"]}}',
              '{"asin":"C","title":"t","related":"{}","image":[3]}', '{"asin":"D","related":{"also_viewed":null}}']
    raw = catalog_lines(spark, values)
    got = {r.asin: r for r in typed_catalog(raw).collect()}
    assert (got["A"].title, got["A"].imUrl, got["A"].price, got["A"].image, got["A"].related_ok) == (
        None, None, None, None, False)
    assert (got["B"].title, got["B"].imUrl, got["B"].price, got["B"].image) == ("5", "u", 9.5, ["a", None])
    assert not got["C"].related_ok and got["D"].related_ok
    related = {r.asin: r.related for r in cat_ops.related_products(valid_records(raw)).collect()}
    assert related == {"B": ["p,q", '"]'], "D": []}
    assert {r.asin for r in cat_ops.product_cards(valid_records(raw)).collect()} == {"B"}


def test_nested_fields_do_not_lend_their_type(spark):
    values = ['{"asin":"A","reviewerID":12,"meta":{"reviewerID":"x"},"unixReviewTime":1400000000}',
              '{"asin":"B","meta":{"unixReviewTime":"5","reviewerID":7},"reviewerID":"12","unixReviewTime":1400000000}',
              '{"asin":"C","reviewerID":"y","reviewerID":13,"tags":["reviewerID"]}',
              '{"asin":"D","meta":[{"reviewerID":3}],"reviewerID":"5","unixReviewTime":"1400000000","unixReviewTime":7}']
    got = {r.asin: (r.reviewer_id, r.unix_time) for r in valid_reviews(review_lines(spark, values)).collect()}
    assert got == {"A": (None, 1400000000), "B": ("12", 1400000000), "C": (None, None), "D": ("5", 7)}
    values = ['{"asin":"A","title":5,"meta":{"title":"x"},"related":{"also_bought":["p"],"related":"q"}}',
              '{"asin":"B","related":"{}","meta":{"related":{}},"title":"9","salesRank":{"title":1}}',
              '{"asin":"C","image":["u"],"title":"t","meta":{"image":"v","title":4}}']
    records = valid_records(catalog_lines(spark, values))
    got = {r.asin: (r.title, r.related_ok, r.related) for r in records.collect()}
    assert got == {"A": (None, True, ["p"]), "B": ("9", False, None), "C": ("t", False, None)}
    assert {r.asin: r.imageURL for r in cat_ops.product_cards(records).collect()} == {"B": "", "C": "u"}


def test_huge_ratings_have_a_mean(spark):
    raw = review_lines(spark, ['{"asin":"A","overall":1e308}'] * 2 + ['{"asin":"B","overall":4}'])
    means = {r.asin: r.average_rating for r in ratings.average_rating(valid_reviews(raw)).collect()}
    assert means == {"A": 1e308, "B": 4.0}
    assert {r.asin: r.score for r in ratings.product_scores(valid_reviews(raw)).collect()} == {"A": 2.0, "B": 0.8}


def test_surrogates_in_a_dump(spark):
    assert literal_to_json(r"{'asin': 'A', 'title': u'😀'}") == (r'{"asin": "A", "title": "😀"}', None)
    raw = catalog_lines(spark, [r"{'asin': 'A', 'title': u'😀'}", r"{'asin': 'B', 'title': u'\ud83d'}"])
    assert normalize_dump(raw).count() == 2


def test_a_dump_line_is_converted_once(spark):
    lines = spark.createDataFrame([("f", 1, dt.datetime(2014, 1, 1), "{'asin': 'A'}")],
                                  "file string, line_no bigint, dumped_at timestamp, value string")
    for frame in (normalize_dump(lines), dump_records(lines)):
        assert frame._jdf.queryExecution().executedPlan().toString().count("ArrowEvalPython") == 1


def test_long_chain_is_one_component(spark):
    ids = [f"{i:04d}" for i in range(1000)]
    random.Random(1).shuffle(ids)
    edges = spark.createDataFrame(list(zip(ids, ids[1:])) + [("x", "x"), ("y", "z"), ("y", None)], "src string, dst string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == dict.fromkeys(ids, "0000") | {"x": "x", "y": "y", "z": "y"}
