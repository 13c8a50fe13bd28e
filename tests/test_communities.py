"""Product communities on made-up graphs and against all pairs of groups."""

import random
from collections import Counter, defaultdict

from shelfwise.operators import communities
from shelfwise.operators.communities import product_communities
from shelfwise.plans import graph, inputs


def lists(spark, rows):
    return spark.createDataFrame(list(rows.items()), "asin string, related array<string>")


def check(related, rows, report=None):
    """No merge of two groups raises the quality, and each group is connected within itself."""
    links = {frozenset((asin, other)) for asin, others in related.items() for other in others if other not in (None, asin)}
    group = {row.asin: row.community for row in rows}
    assert len(group) == len(rows)
    assert set(group) == set(related) | {other for others in related.values() for other in others if other is not None}
    sizes = Counter(group.values())
    assert all(row["size"] == sizes[row.community] for row in rows)
    ends, between, near = Counter(), Counter(), defaultdict(set)
    for link in links:
        a, b = link
        ends[group[a]] += 1
        ends[group[b]] += 1
        between[frozenset((group[a], group[b]))] += 1
        if group[a] == group[b]:
            near[a].add(b)
            near[b].add(a)
    for pair, count in between.items():
        if len(pair) == 2:
            a, b = pair
            assert count / len(links) - ends[a] * ends[b] / (2 * len(links) ** 2) <= 1e-6
    for name in sizes:
        reached, open_ = set(), [name]
        while open_:
            one = open_.pop()
            if one not in reached:
                reached.add(one)
                open_ += near[one]
        assert len(reached) == sizes[name]
    if report is not None:
        inside = sum(count for pair, count in between.items() if len(pair) == 1)
        quality = inside / len(links) - sum((n / 2 / len(links)) ** 2 for n in ends.values()) if links else 0
        assert report.communities == len(sizes) and abs(report.quality - quality) < 1e-9


def test_sets_joined_in_a_row_and_by_one_popular_product(spark):
    related = {f"{s:02}-{i:02}": [f"{s:02}-{j:02}" for j in range(i)] for s in range(50) for i in range(20)}
    for s in range(49):
        related[f"{s:02}-19"].append(f"{s + 1:02}-00")
    related["popular"] = list(related)
    found, report = product_communities(lists(spark, related))
    rows = found.collect()
    check(related, rows, report.first())
    held = defaultdict(set)
    for row in rows:
        if row.asin != "popular":
            held[row.community].add(row.asin[:2])
    assert len(held) == 50 and all(len(sets) == 1 for sets in held.values())


def test_any_graph(spark):
    rng = random.Random(5)
    related = {f"p{i}": [f"p{int(rng.paretovariate(0.7)) % 90}" for _ in range(rng.randrange(4))] for i in range(80)}
    related |= {"alone": [], "itself": ["itself", None], "a": ["leaf1"], "star": [f"leaf{i}" for i in range(60)]}
    found, report = product_communities(lists(spark, related))
    check(related, found.collect(), report.first())


def test_no_links(spark):
    found, report = product_communities(lists(spark, {"alone": []}))
    assert [tuple(row) for row in found.collect()] == [("alone", "alone", 1)]
    assert tuple(report.first()) == (1, 0.0)
    found, report = product_communities(lists(spark, {"alone": []}).limit(0))
    assert found.collect() == [] and tuple(report.first()) == (0, 0.0)


def test_linked_groups_stay_stored_once_when_others_join(spark):
    pairs = spark.createDataFrame([("a", 2, "b", 2, 1), ("a", 2, "c", 3, 1), ("b", 2, "c", 3, 1), ("c", 3, "d", 1, 1)],
                                  "a string, a_ends long, b string, b_ends long, links long")
    moves = spark.createDataFrame([("a", 2, "d", 1)], "node string, node_ends long, target string, target_ends long")
    merged = communities._merged(pairs, communities._changes(moves))
    assert sorted(map(tuple, merged.collect())) == [("b", 2, "c", 3, 1), ("b", 2, "d", 3, 1), ("c", 3, "d", 3, 2)]


def test_given_catalogue(spark, small):
    related = {row.asin: row.related for row in inputs.related(spark, small).collect()}
    check(related, graph.product_communities(spark, small).collect())
