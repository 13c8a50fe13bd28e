"""Hand-derived results on small dirty inputs."""

import pytest

import edge_rows
from shelfwise.operators import catalog as cat_ops
from shelfwise.operators import ratings
from shelfwise.operators import recommend as rec
from shelfwise.sources.catalog import catalog_rejects, valid_records
from shelfwise.sources.reviews import review_rejects, valid_reviews


@pytest.fixture(scope="module")
def reviews(spark):
    return valid_reviews(edge_rows.review_lines(spark))


@pytest.fixture(scope="module")
def records(spark):
    return valid_records(edge_rows.catalog_lines(spark))


def as_dict(df, value):
    return {r["asin"]: r[value] for r in df.collect()}


def test_review_count_keeps_unrated_and_numeric_ids(reviews):
    assert as_dict(ratings.review_count(reviews), "review_count") == {
        "0000000001": 1, "B": 4, "C": 1, "D": 1, "E": 2, "12": 1}


def test_average_rating_uses_usable_ratings_only(reviews):
    assert as_dict(ratings.average_rating(reviews), "average_rating") == {
        "0000000001": 5.0, "B": 4.5, "C": 5.0, "D": 5.0, "12": 1.0}


def test_scores_use_rated_count(reviews):
    assert as_dict(ratings.product_scores(reviews), "score") == {
        "0000000001": 0.83, "B": 1.38, "C": 0.83, "D": 0.83, "12": 0.5}


def test_review_reject_reasons(spark):
    got = {r["line_no"]: r["reason"] for r in review_rejects(edge_rows.review_lines(spark)).collect()}
    assert got == {11: "no_asin", 12: "not_json", 13: "not_object", 14: "not_json",
                   15: "not_object", 16: "not_json"}


@pytest.mark.parametrize("count,total,mean,score", [
    (8, 9, 1.12, None), (40, 43, 1.07, None), (40, 49, 1.23, None)])
def test_mean_rounds_half_even_on_binary_value(spark, count, total, mean, score):
    totals = spark.createDataFrame([("P", count, float(total))], "asin string, n bigint, total double")
    assert ratings.mean_from_totals(totals).first()["average_rating"] == mean


@pytest.mark.parametrize("n,total,expected", [(21, 63.0, 2.62), (37, 111.0, 2.77)])
def test_score_rounds_half_even_on_binary_value(spark, n, total, expected):
    totals = spark.createDataFrame([("P", n, total)], "asin string, n bigint, total double")
    assert ratings.score_from_totals(totals).first()["score"] == expected


def test_related_products_rules(records):
    got = as_dict(cat_ops.related_products(records), "related")
    assert got == {"A": ["D", "B", "B", "X"], "B": ["C", "A"], "C": [], "G": ["B"]}


def test_metadata_keeps_nulls_and_picks_smallest(records):
    got = {r["asin"]: (r["title"], r["imgUrl"]) for r in cat_ops.product_metadata(records).collect()}
    assert got == {"A": ("Alpha", "a.jpg"), "B": ("Bob's &amp; Co", None), "C": (None, None),
                   "D": ("Delta", None), "E": ("Echo", None), "F": ("Café", None), "G": ("G1", None)}


def test_cards_need_title_and_usable_image(records):
    got = {r["asin"]: (r["title"], r["imageURL"]) for r in cat_ops.product_cards(records).collect()}
    assert got == {"A": ("Alpha", ""), "B": ("Bob's &amp; Co", "b1.jpg"), "E": ("Echo", ""),
                   "F": ("Café", ""), "G": ("G1", "")}


def test_catalog_rejects(spark):
    got = [(r["line_no"], r["reason"]) for r in catalog_rejects(edge_rows.catalog_lines(spark)).collect()]
    assert got == [(9, "no_asin")]


def test_recommend_one_list(spark, reviews, records):
    related = cat_ops.related_products(records)
    out = rec.recommend(related, ratings.product_scores(reviews), cat_ops.product_metadata(records),
                        ["A", "B", "C", "NOPE"])
    got = [(r["rank"], r["asin"], r["score"], r["title"]) for r in out.orderBy("rank").collect()]
    assert got == [(1, "B", 1.38, "Bob's &amp; Co"), (2, "C", 0.83, ""), (3, "D", 0.83, "Delta"),
                   (4, "A", 0.0, "Alpha"), (5, "X", 0.0, "")]


def test_recommend_without_seeds_is_empty(reviews, records):
    out = rec.recommend(cat_ops.related_products(records), ratings.product_scores(reviews),
                        cat_ops.product_metadata(records), [])
    assert out.count() == 0


def test_recommend_all_nested_lists(reviews, records):
    out = rec.recommend_all(cat_ops.related_products(records), ratings.product_scores(reviews))
    got = {r["asin"]: [(e["asin"], e["score"]) for e in r["recommended"]] for r in out.collect()}
    assert got == {"A": [("B", 1.38), ("D", 0.83), ("X", 0.0)], "B": [("C", 0.83), ("A", 0.0)],
                   "C": [], "G": [("B", 1.38)]}
