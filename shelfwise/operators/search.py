"""Product search by words of the title, on a stored word index.

The index has one row per word and title (``postings``), the number of titles
per word (``frequencies``), the titles, and one row about all of them
(``collection``).  Postings are sorted by word, so a search reads only the row
groups that hold its words.  Titles rank by BM25: rare words count more, and a
word counts more in a short title.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shelfwise.functions.text import words
from shelfwise.sources.lookup import current_run, publish_snapshot, read_table
from shelfwise.working import materialize

#: How soon repeats of a word stop counting, and how much the length of a title counts.
SATURATION, LENGTH_SHARE = 1.2, 0.75

_SORTED_BY = {"postings": ("word", "asin"), "frequencies": ("word",), "titles": ("asin",), "collection": ("titles",)}


def store_index(products: DataFrame, base: str) -> str:
    """Publish the index of ``products(asin, title)`` below ``base``; products without a title are left out."""
    titles = products.where("title is not null").select("asin", "title")
    split = titles.select("asin", words(F.col("title")).alias("words")).withColumn("length", F.size("words"))
    postings = materialize(split.select("asin", "length", F.explode("words").alias("word"))
                           .groupBy("word", "asin", "length").agg(F.count(F.lit(1)).alias("times")), "title_words")
    return publish_snapshot(products.sparkSession, base, {
        "postings": postings,
        "frequencies": postings.groupBy("word").agg(F.count(F.lit(1)).alias("titles")),
        "titles": titles,
        "collection": split.agg(F.count(F.lit(1)).alias("titles"), F.avg("length").alias("mean_length")),
    }, key=_SORTED_BY)


def search(spark: SparkSession, base: str, phrases: Iterable[str | None], best: int = 20) -> DataFrame:
    """``(phrase, rank, asin, title, relevance)``: the ``best`` titles with a word of each phrase.

    Only the stored index is read.  Case, order and repeats of a phrase's words
    do not matter; a null phrase or one without words finds nothing.
    """
    run = current_run(spark, base)
    total, mean_length = read_table(spark, base, "collection", run).first()
    asked = spark.createDataFrame([(phrase,) for phrase in dict.fromkeys(phrases)], "phrase string")
    terms = asked.select("phrase", F.explode(F.array_distinct(words(F.col("phrase")))).alias("word"))
    wanted = [row.word for row in terms.select("word").distinct().collect()]  # the caller's own words

    def of_terms(name: str) -> DataFrame:
        return read_table(spark, base, name, run).where(F.col("word").isin(wanted))

    # as large as the phrases at most
    known = F.broadcast(terms.join(of_terms("frequencies"), "word"))
    rarity = F.log(1 + (F.lit(total) - F.col("titles") + 0.5) / (F.col("titles") + 0.5))
    length = 1 - LENGTH_SHARE + LENGTH_SHARE * F.col("length") / F.lit(mean_length)
    weight = rarity * (SATURATION + 1) * F.col("times") / (F.col("times") + SATURATION * length)
    found = (of_terms("postings").join(known, "word").groupBy("phrase", "asin")
             .agg(F.round(F.sum(weight), 6).alias("relevance")))
    order = Window.partitionBy("phrase").orderBy(F.desc("relevance"), "asin")
    top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
    # at most ``best`` rows a phrase
    return (read_table(spark, base, "titles", run).join(F.broadcast(top), "asin")
            .select("phrase", "rank", "asin", "title", "relevance"))
