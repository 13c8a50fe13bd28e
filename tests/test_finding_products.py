"""Search, id repair, keywords and rating shifts on small rows made up for the tests."""

import datetime as dt

import pytest

from shelfwise.operators import keywords, repair, search, shifts


@pytest.fixture(scope="module")
def index(spark, tmp_path_factory):
    titles = [("A", "Café Kettle, 2 litres"), ("B", "cafe kettle"), ("C", "Kettle kettle KETTLE"), ("D", None),
              ("E", "..."), ("F", "")]
    base = str(tmp_path_factory.mktemp("index") / "titles")
    search.store_index(spark.createDataFrame(titles, "asin string, title string"), base)
    return base


def test_accents_count_and_order_case_and_repeats_of_a_phrase_do_not(spark, index):
    phrases = ["café kettle", "KETTLE café kettle", None, "", "?!", "café"]
    found = {}
    for row in search.search(spark, index, phrases).orderBy("phrase", "rank").collect():
        found.setdefault(row.phrase, []).append((row.asin, row.relevance))
    assert found["café kettle"] == found["KETTLE café kettle"]
    assert {asin for asin, _ in found["café kettle"]} == {"A", "B", "C"} and found["café kettle"][0][0] == "A"
    assert [asin for asin, _ in found["café"]] == ["A"]
    assert len(found) == 3


def test_search_reads_only_row_groups_of_its_words(spark, index):
    plan = search.search(spark, index, ["kettle"])._jdf.queryExecution().toString()
    assert "PushedFilters: [IsNotNull(word), EqualTo(word,kettle)" in plan or "In(word, [kettle])" in plan


def test_an_empty_catalogue_finds_nothing(spark, tmp_path):
    search.store_index(spark.createDataFrame([], "asin string, title string"), str(tmp_path / "none"))
    assert search.search(spark, str(tmp_path / "none"), ["kettle"]).collect() == []


def test_damaged_ids_find_their_products(spark):
    known = ["B00ABCDEFG", "0000012345", "0000012346", "000007890X", "0000000012", "b00lowered", "123456789X"]
    given = [" b00abcdefg ", "12345", "7890", "1234", "12", "B00ABCDEFG", "B00LOWERED", "123456789", None, "", "nothing",
             "0000012345\n", "12345\n"]
    ids = repair.repaired_ids(spark.createDataFrame([(x,) for x in given], "asin string"),
                              spark.createDataFrame([(x,) for x in known], "asin string"))
    assert {row.asin: row.product for row in ids.collect()} == {
        " b00abcdefg ": "B00ABCDEFG",
        "12345": "0000012345",
        "7890": "000007890X",
        "1234": None,  # 0000012345 and 0000012346 both begin with its nine digits
        "12": "0000000012",
        "123456789": "123456789X",
    }


def test_words_of_all_products_weigh_nothing(spark):
    texts = [("A", "Good sound, good bass"), ("A", "bass!"), ("B", "good light"), ("B", ""), ("C", "good")]
    rows = keywords.review_keywords(spark.createDataFrame(texts, "asin string, text string")).orderBy("asin", "rank")
    assert [(r.asin, r.rank, r.word, r.reviews) for r in rows.collect()] == [
        ("A", 1, "bass", 2), ("A", 2, "sound", 1), ("B", 1, "light", 1)]


def test_the_earliest_of_equally_strong_days_splits(spark):
    def day(n: int) -> dt.date:
        return dt.date(2014, 1, n)
    ratings = ([("A", 5.0, day(1))] * 10 + [("A", 1.0, day(2))] * 10 + [("B", 3.0, day(n)) for n in range(1, 31)]
               + [("C", 4.0, day(1))] * 30)
    rows = shifts.rating_shifts(spark.createDataFrame(ratings, "asin string, overall double, day date")).orderBy("asin")
    assert [tuple(row) for row in rows.collect()] == [
        ("A", day(2), 5.0, 1.0, 10, 10, 80.0), ("B", day(11), 3.0, 3.0, 10, 20, 0.0)]
