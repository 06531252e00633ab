"""Large groups of similar documents, on made-up pages."""

from __future__ import annotations

import random

import numpy as np

from loglens.llm import neardup
from loglens.session import setting


def test_copies_that_only_their_original_links(spark):
    # Two originals; the copies differ too much from each other, but not from their original.
    rng = random.Random(5)
    pages = []
    for name in "ab":
        original = [f"{name}{i}" for i in range(300)]
        pages.append(original)
        for n in range(300):
            places = set(rng.sample(range(2, 298, 3), 9))
            pages.append([f"{name}.{n}.{i}" if i in places else word for i, word in enumerate(original)])
    sets = [{tuple(page[i : i + 3]) for i in range(298)} for page in pages]
    alike = lambda a, b: 100 * len(sets[a] & sets[b]) >= 83 * len(sets[a] | sets[b])
    assert all(alike(0, n) for n in range(1, 301)) and sum(alike(1, n) for n in range(2, 301)) < 5
    order = list(range(len(pages)))
    rng.shuffle(order)
    docs = spark.createDataFrame([(order[i], " ".join(page)) for i, page in enumerate(pages)], "doc_id long, text string")
    found = neardup.near_duplicates(docs, words=3, percent=83, block=48)
    first = min(order[:301]), min(order[301:])
    assert {r.doc_id: r.component_id for r in found.collect()} == {order[i]: first[i > 300] for i in range(len(pages))}


def test_pairs_at_the_threshold_in_a_large_group(spark):
    # Pages on one pattern. Each has one partner that it just reaches the threshold with; what the
    # two have in common beyond the pattern is a small part of what sets them apart from it.
    rng = random.Random(3)
    docs = []
    for n in range(150):
        page, places = [f"w{i}" for i in range(300)], rng.sample(range(2, 298, 3), 12)
        for k, place in enumerate(places):
            page[place] = f"a{n}.{k}"
        docs.append((2 * n, " ".join(page)))
        for k, place in enumerate(places[:8]):
            page[place] = f"b{n}.{k}"
        docs.append((2 * n + 1, " ".join(page)))
    table = spark.createDataFrame(docs, "doc_id long, text string")
    found = neardup.near_duplicates(table, words=3, percent=85, block=48)
    assert {r.doc_id: r.component_id for r in found.collect()} == {i: i // 2 * 2 for i in range(300)}


def test_one_document_is_left_of_each_pair_in_a_large_group(spark):
    # As above, with five-word shingles and more pages than are compared at once.
    rng = random.Random(4)
    docs = []
    for n in range(300):
        page, places = [f"w{i}" for i in range(300)], rng.sample(range(4, 296, 5), 7)
        for k, place in enumerate(places):
            page[place] = f"a{n}.{k}"
        docs.append((2 * n, " ".join(page)))
        for k, place in enumerate(places[:6]):
            page[place] = f"b{n}.{k}"
        docs.append((2 * n + 1, " ".join(page)))
    left = neardup.drop_near_duplicates(spark.createDataFrame(docs, "doc_id long, text string"))
    assert sorted(r.doc_id for r in left.collect()) == list(range(0, 600, 2))


def test_pairs_in_a_small_table_dealt_over_many_tasks(spark):
    # More tasks than signatures to sort: neighbours must still meet.
    page = [f"page{i}" for i in range(300)]
    changed = [f"b{i}" if i % 40 == 20 and i < 260 else word for i, word in enumerate(page)]
    table = spark.createDataFrame([(0, " ".join(page)), (1, " ".join(changed))], "doc_id long, text string")
    with setting(spark, "spark.sql.shuffle.partitions", "50"), setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        found = {r.doc_id: r.component_id for r in neardup.near_duplicates(table).collect()}
    assert found == {0: 0, 1: 0}


def test_regions_deepen_only_where_many_rows_agree():
    # Shared leading values with the row before; the first row of a region shares none.
    shared = np.array([-1, 9, 4, 4, 5, 5, 5, 4])
    assert list(neardup.regions(shared, 0, 8, 4, 8)) == [(0, 8)]
    assert list(neardup.regions(shared, 0, 8, 4, 4)) == [(0, 3), (3, 7), (7, 8)]
    assert list(neardup.regions(shared, 0, 8, 4, 2)) == [(0, 2), (2, 3), (3, 5), (5, 7), (7, 8)]
    same = np.full(9, neardup.DEPTH)
    assert list(neardup.regions(same, 0, 9, 4, 3)) == [(0, 9)]
