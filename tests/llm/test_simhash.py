"""SimHash groups compared with a direct calculation over small made-up texts."""

import random
import re

import numpy as np
import xxhash

from shelfwise.llm.simhash import close_neighbours, drop_near_copies, simhash_groups

SCHEMA = "doc_id long, text string, ref string, fingerprint string"


def plain_fingerprint(text):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_groups_equal_all_pairs(spark):
    rng = random.Random(3)
    word = lambda: "".join(rng.choice("abCDé") for _ in range(rng.randint(1, 5)))
    texts = [None, "", " \n", "one", "One", "one two", "É É É"]
    for _ in range(12):
        long = [word() for _ in range(400)]
        for _ in range(rng.randint(1, 6)):
            texts.append(" ".join(long))
            long[rng.randrange(400)] = word()
    rows = [(i, text, "r", "f") for i, text in enumerate(texts)]
    rng.shuffle(rows)
    rows.append(rows[0])
    prints = {row[0]: plain_fingerprint(row[1]) for row in rows}
    smallest = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= 2 and smallest[b] < smallest[a]:
                    smallest[a], changed = smallest[b], True
    docs = spark.createDataFrame(rows, SCHEMA)
    got = simhash_groups(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.fingerprint % (1 << 64) == prints[row.doc.doc_id]
        assert row.component_id == smallest[row.doc.doc_id]
    assert 1 < len(set(smallest.values())) < len(prints) - 5
    left = drop_near_copies(docs)
    assert left.columns == docs.columns
    assert sorted(row.doc_id for row in left.collect()) == sorted(set(smallest.values()))


def test_bit_planes_find_all_close_pairs():
    rng = np.random.default_rng(1)
    centres = rng.integers(0, 1 << 63, 40, dtype=np.uint64)
    values = np.concatenate([centres ^ np.uint64(1 << int(rng.integers(64))) for _ in range(130)])
    group = np.sort(rng.integers(0, 30, len(values)))
    for radius in (0, 1, 2, 3, 4):
        found = {(int(a), int(b)) for x, y in close_neighbours(values, group, radius) for a, b in zip(x, y)}
        distance = np.bitwise_count(values[:, None] ^ values[None, :])
        want = {(int(a), int(b)) for a, b in np.argwhere((distance <= radius) & (group[:, None] == group))
                if a < b}
        assert found == want


def test_empty_table_and_null_ids(spark):
    assert simhash_groups(spark.createDataFrame([], SCHEMA)).collect() == []
    rows = [(None, "same words here", None, None), (None, "same words here", None, None)]
    assert drop_near_copies(spark.createDataFrame(rows, SCHEMA)).count() == 1
