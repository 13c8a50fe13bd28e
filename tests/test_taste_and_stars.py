"""Personal recommendations and stars estimated from words, on made-up reviews and the given ones."""

import json
import math
import random
from collections import defaultdict

import numpy as np

from edge_rows import review_lines
from shelfwise.operators import personal, stars, taste
from shelfwise.plans import reviewers
from shelfwise.sources.reviews import opinions


def write_reviews(spark, folder, reviews):
    review_lines(spark, [json.dumps(review) for review in reviews]).write.parquet(f"{folder}/review_json.parquet")


def test_recommendations_for_two_groups_of_opposite_taste(spark, tmp_path):
    rng = random.Random(7)
    reviews = [{"asin": f"P{product}", "reviewerID": f"R{person}", "overall": 5 if (product + person) % 2 else 1}
               for person in range(100) for product in rng.sample(range(40), 20)]
    unrated = [{"asin": "P1", "reviewerID": "R0"}, {"asin": "unrated", "reviewerID": "R1"}, {"asin": "P2", "overall": 5}]
    write_reviews(spark, tmp_path, reviews + unrated)
    seen = {(review.get("reviewerID"), review["asin"]) for review in reviews + unrated}
    got = reviewers.personal_recommendations(spark, str(tmp_path)).collect()
    lists = defaultdict(list)
    for row in sorted(got, key=lambda row: row.rank):
        assert (row.reviewer_id, row.asin) not in seen and row.asin != "unrated" and 1 <= row.predicted <= 5
        lists[row.reviewer_id].append(row)
    assert len(lists) == 100
    for rows in lists.values():
        assert [row.rank for row in rows] == list(range(1, 11))
        assert rows == sorted(rows, key=lambda row: (-row.predicted, row.asin))
    liked = [(int(row.asin[1:]) + int(row.reviewer_id[1:])) % 2 for row in got if row.rank <= 5]
    assert sum(liked) >= 0.9 * len(liked)


def test_blocks_find_what_all_products_hold(spark, monkeypatch):
    monkeypatch.setattr(personal, "BLOCK", 7)
    rng = np.random.default_rng(8)
    side = lambda name, count: [(f"{name}{i}", float(rng.normal(0, 0.3)), None if i == 3 else rng.normal(0, 0.4, 8).astype("f").tolist())
                                for i in range(count)]
    people, products = side("r", 30), side("p", 40)
    products += [(f"same{i}", 0.4, None) for i in range(12)]
    schema = "string, bias double, factors array<float>"
    model = taste.TasteModel(3.5, 0.8, spark.createDataFrame(people, f"reviewer_id {schema}"),
                             spark.createDataFrame(products, f"asin {schema}"))
    seen = {(f"r{i}", f"p{j}") for i in range(30) for j in range(40) if rng.random() < 0.2}
    seen |= {("r5", asin) for asin, _, _ in products[4:]}
    got = personal.recommend_by_taste(model, spark.createDataFrame([*seen, *list(seen)[:9]], "reviewer_id string, asin string"))
    lists = defaultdict(list)
    for row in got.orderBy("reviewer_id", "rank").collect():
        lists[row.reviewer_id].append(row.asin)
    for person, _, taste_of in people:
        dot = lambda factors: float(np.dot(taste_of, factors)) if taste_of and factors else 0.0
        left = [(-round(bias + 0.8 * dot(factors), 9), asin) for asin, bias, factors in products if (person, asin) not in seen]
        assert lists[person] == [asin for _, asin in sorted(left)[:10]]


def test_stars_where_words_decide(spark, tmp_path):
    rng = random.Random(9)

    def review(good, **more):
        text = [f"word{rng.randrange(200)}" for _ in range(20)] + ["great" if good else "poor"]
        rng.shuffle(text)
        return {"asin": "up" if good else "down", "reviewText": " ".join(text)} | more
    unrated = [review(i % 2) for i in range(200)]
    unrated += [unrated[0], {"asin": "up", "reviewText": "", "overall": "bad"}]
    left_out = [{"asin": "no text"}, {"asin": "number", "reviewText": 5}, {"asin": "beyond", "reviewText": "x", "overall": 9}]
    write_reviews(spark, tmp_path, [review(i % 2, overall=5 if i % 2 else 1) for i in range(1000)] + unrated + left_out)
    got = reviewers.rate_unrated_reviews(spark, str(tmp_path)).collect()
    assert len(got) == len(unrated) and all(1 <= row.predicted <= 5 for row in got)
    near = [abs(row.predicted - (5 if row.asin == "up" else 1)) <= 1 for row in got]
    assert sum(near) >= 0.95 * len(near)
    assert {row.predicted for row in got if row.line_no == 1001} == {row.predicted for row in got if row.line_no == 1201}


def test_stars_of_given_reviews(spark, small):
    given = opinions(spark.read.parquet(f"{small}/review_json.parquet")).where("rating between 1 and 5").collect()
    random.Random(10).shuffle(given)
    schema = "file string, line_no bigint, asin string, text string, rating double"
    hidden, known = given[:len(given) // 10], given[len(given) // 10:]
    model, error = stars.learn_stars(spark.createDataFrame(known, schema))
    rows = model.predict(spark.createDataFrame(hidden, schema)).collect()
    mean = sum(row.rating for row in known) / len(known)
    root = lambda value: math.sqrt(sum((row.rating - value(row)) ** 2 for row in rows) / len(rows))
    assert root(lambda row: row.predicted) <= root(lambda row: mean) + 0.1
    assert error.first().error <= error.first().error_of_mean + 1e-9


def test_words_are_found_once_for_learning(spark, monkeypatch):
    found, words = [], stars.words

    def noted(text):
        found.append(text)
        return words(text)
    monkeypatch.setattr(stars, "words", noted)
    rated = [(f"{word} {i}", rating) for i in range(40) for word, rating in (("great", 5.0), ("poor", 1.0))]
    model, error = stars.learn_stars(spark.createDataFrame(rated, "text string, rating double"))
    assert model is not None and error is not None
    assert len(found) == 1


def test_nothing_to_learn_from(spark, tmp_path):
    write_reviews(spark, tmp_path, [{"asin": "A", "reviewText": "fine", "reviewerID": "R"}])
    assert reviewers.rate_unrated_reviews(spark, str(tmp_path)).collect() == []
    assert reviewers.personal_recommendations(spark, str(tmp_path)).collect() == []
