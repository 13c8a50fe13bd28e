"""Predicted ratings and copied reviews, on made-up reviews and against all pairs."""

import json
import math
import random
from collections import defaultdict
from itertools import combinations
from pathlib import Path

from edge_rows import review_lines
from shelfwise.operators import taste
from shelfwise.operators.copies import copied_texts
from shelfwise.plans import reviewers
from shelfwise.session import shared_dir
from shelfwise.sources.reviews import review_texts


def write_reviews(spark, folder, reviews):
    lines = review_lines(spark, [json.dumps(review) for review in reviews])
    lines.write.parquet(f"{folder}/review_json.parquet")


def test_two_groups_of_opposite_taste(spark, tmp_path):
    rng = random.Random(3)
    reviews = [{"asin": f"P{product}", "reviewerID": f"R{person}", "unixReviewTime": 86400 * rng.randrange(15000),
                "overall": 5 if (product + person) % 2 else 1}
               for person in range(100) for product in rng.sample(range(40), 20)]
    write_reviews(spark, tmp_path, reviews)
    got = reviewers.predict_ratings(spark, str(tmp_path)).collect()
    assert len(got) == 100
    assert math.sqrt(sum((row.rating - row.predicted) ** 2 for row in got) / 100) <= 1


def test_given_ratings(spark, small):
    got = reviewers.predict_ratings(spark, small).collect()
    assert got and all(1 <= row.predicted <= 5 for row in got)
    mean = sum(row.rating for row in got) / len(got)
    error = lambda value: math.sqrt(sum((row.rating - value(row)) ** 2 for row in got) / len(got))
    assert error(lambda row: row.predicted) <= error(lambda row: mean) + 0.1


def test_stored_model_and_unknown_products(spark, tmp_path):
    ratings = spark.createDataFrame([("a", "x", 5.0), ("a", "y", 4.0), ("b", "x", 2.0)], "reviewer_id string, asin string, rating double")
    model = taste.learn_taste(ratings)
    model.save(str(tmp_path / "model"))
    asked = spark.createDataFrame([("a", "new"), ("new", "new"), ("b", "y")], "reviewer_id string, asin string")
    loaded = taste.TasteModel.load(spark, str(tmp_path / "model")).predict(asked).collect()
    assert sorted(loaded) == sorted(model.predict(asked).collect())
    by_pair = {(row.reviewer_id, row.asin): row.predicted for row in loaded}
    assert math.isclose(by_pair["new", "new"], 11 / 3) and by_pair["a", "new"] > 11 / 3
    assert taste.learn_taste(ratings.limit(0)) is None


def runs_of(text):
    words = text.lower().split()
    return {tuple(words[i:i + 5]) for i in range(len(words) - 4)}


def check_groups(rows, got, most_missed=0.05):
    """Hold groups against all pairs of ``rows(place -> (reviewer, text))``."""
    runs = {place: runs_of(text) for place, (_, text) in rows.items()}
    group = {(row.file, row.line_no): row.copy_group for row in got}
    assert len(group) == len(got)
    members, near, missed = defaultdict(set), defaultdict(set), []
    for place, name in group.items():
        members[name].add(place)
    for a, b in combinations([place for place, found in runs.items() if found], 2):
        similar = len(runs[a] & runs[b]) / len(runs[a] | runs[b])
        if similar >= 0.7:
            near[a].add(b)
            near[b].add(a)
        if similar >= 0.9 and rows[a][0] != rows[b][0]:
            missed.append(group.get(a, a) != group.get(b, b))
            same_words = rows[a][1].lower().split() == rows[b][1].lower().split()
            assert not (missed[-1] and same_words)
    assert missed and sum(missed) <= most_missed * len(missed)
    for places in members.values():
        assert len({rows[place][0] for place in places}) > 1
        reached, open_ = set(), [min(places)]
        while open_:
            place = open_.pop()
            reached.add(place)
            open_ += (near[place] & places) - reached
        assert reached == places


def test_copied_texts_against_all_pairs(spark):
    rng = random.Random(4)
    word = lambda: rng.choice(["Good", "bad,", "é", "the", "toy"]) + str(rng.randrange(30))
    texts = [[word() for _ in range(rng.randint(3, 120))] for _ in range(60)]
    for base in list(texts[:30]):
        for _ in range(4):
            copy = list(base)
            for _ in range(rng.randint(0, 2)):
                copy[rng.randrange(len(copy))] = word()
            texts.append(copy)
    texts += [texts[3]] * 20
    rows = {("f", i): (f"r{rng.randrange(40)}", rng.choice([" ", "\n", "  "]).join(text).swapcase() if i % 3 else " ".join(text))
            for i, text in enumerate(texts)}
    frame = spark.createDataFrame([(*place, "A", *row) for place, row in rows.items()],
                                  "file string, line_no bigint, asin string, reviewer_id string, text string")
    check_groups(rows, copied_texts(frame).collect())
    assert copied_texts(frame.limit(0)).collect() == []


def test_long_texts_take_little_room_while_compared(spark):
    rng = random.Random(5)
    texts = [" ".join(rng.choice(["good", "bad", "toy", "the"]) for _ in range(1000)) for _ in range(300)]
    frame = spark.createDataFrame([("f", i, "A", f"r{i}", text) for i, text in enumerate(texts)],
                                  "file string, line_no bigint, asin string, reviewer_id string, text string")
    stored = Path(shared_dir(spark).removeprefix("file://"), "copies")

    def room():
        return sum(path.stat().st_size for path in stored.rglob("*.parquet"))
    before = room()
    assert copied_texts(frame).collect() == []
    assert room() - before < 4 * 1000 * len(texts)  # half of a 64-bit number for each word


def test_copied_reviews_of_the_given_table(spark, small):
    stored = review_texts(spark.read.parquet(f"{small}/review_json.parquet")).collect()
    rows = {(row.file, row.line_no): (row.reviewer_id, row.text) for row in stored if len(row.text) < 3000}
    got = [row for row in reviewers.copied_reviews(spark, small).collect() if (row.file, row.line_no) in rows]
    by_group = defaultdict(set)
    for row in got:
        by_group[row.copy_group].add(row.reviewer_id)
    texts = defaultdict(set)
    for place, (person, text) in rows.items():
        if len(text.split()) >= 5:
            texts[" ".join(text.lower().split())].add((person, place))
    group = {(row.file, row.line_no): row.copy_group for row in got}
    for copies in texts.values():
        if len({person for person, _ in copies}) > 1:
            assert len({group[place] for _, place in copies}) == 1
    assert got
