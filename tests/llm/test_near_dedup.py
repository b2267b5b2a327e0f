"""Near-duplicate components against a comparison of all pairs, on texts made up for the tests."""

import random

from shelfwise.llm.components import components
from shelfwise.llm.near_dedup import drop_near_copies, near_groups

SCHEMA = "doc_id long, text string, node int, label string"


def shingles(text, n):
    words = (text or "").encode().lower().split()
    return {tuple(words[i:i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def smallest_reachable(ids, links):
    low = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    return low


def all_pairs(rows, n, percent):
    sets = {i: shingles(t, n) for i, t in rows}
    ids = sorted(sets)
    links = [(a, b) for a in ids for b in ids if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    low = smallest_reachable(ids, links)
    return sorted((i, len(sets[i]), low[i], low[i] == i) for i in ids)


def corpus(seed=5):
    """Families of texts that drift away from their first text word by word, and odd texts."""
    draw = random.Random(seed)
    texts = []
    for size in (40, 12, 5, 2, 2, 1, 1):
        words = [f"w{draw.randrange(400)}" for _ in range(draw.choice([60, 150, 300]))]
        for _ in range(size):
            texts.append(" ".join(words))
            words = list(words)
            for _ in range(draw.choice([0, 1, 2, 4])):
                words[draw.randrange(len(words))] = f"v{draw.randrange(10_000)}"
    texts += [None, "", "  ", "one", "ONE", "one two", "One\ttwo", "É one", "é one", "long " * 30_000, "long " * 20_000]
    draw.shuffle(texts)
    return list(enumerate(texts))


def frame(spark, rows):
    return spark.createDataFrame([(i, t, 7, "x") for i, t in rows], SCHEMA)


def test_components_equal_those_of_all_pairs(spark):
    rows = corpus()
    for n, percent in ((3, 85), (5, 80)):
        got = near_groups(frame(spark, rows), n, percent).drop("text_key").collect()
        assert sorted(map(tuple, got)) == all_pairs(rows, n, percent)


def test_one_row_of_each_group_stays_with_all_columns(spark):
    rows = corpus(6)
    docs = frame(spark, rows + [rows[0], (None, "nobody knows this text"), (None, None)])
    kept = drop_near_copies(docs)
    assert kept.columns == docs.columns
    stay = {r[0] for r in all_pairs(rows, 5, 80) if r[3]}
    got = sorted((r.doc_id for r in kept.collect()), key=lambda i: (i is None, i))
    assert got == sorted(stay) + [None, None]


def test_no_documents_give_no_rows(spark):
    assert near_groups(frame(spark, [])).collect() == []


def test_components_follow_long_chains(spark):
    order = list(range(200))
    random.Random(1).shuffle(order)
    links = list(zip(order, order[1:])) + [(500, 501), (501, 501), (501, 500)]
    got = {r.node: r.label for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(200)} | {500: 500, 501: 500}
