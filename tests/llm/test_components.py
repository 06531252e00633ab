"""Connected components against a plain search, and the number of rounds they take."""

from __future__ import annotations

import random

from loglens.llm import components


def _searched(links: list[tuple]) -> dict[int, int]:
    near: dict[int, set] = {}
    for a, b in links:
        if a is not None and b is not None and a != b:
            near.setdefault(a, set()).add(b)
            near.setdefault(b, set()).add(a)
    found: dict[int, int] = {}
    for start in sorted(near):
        waiting = [] if start in found else [start]
        while waiting:
            node = waiting.pop()
            if node not in found:
                found[node] = start
                waiting.extend(near[node])
    return found


def _components(spark, links: list[tuple]) -> list[tuple]:
    return sorted(tuple(r) for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect())


def test_chains_cycles_and_repeated_links(spark):
    rng = random.Random(5)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)]
    links += [(n, n + 1) for n in range(1000, 1040)] + [(2002, 2001), (2001, 2003), (2003, 2002)]
    links += links[:50] + [(b, a) for a, b in links[50:90]] + [(7, 7), (5000, 5000), (None, 3), (4, None)]
    assert _components(spark, links) == sorted(_searched(links).items())
    assert _components(spark, [(None, 1), (2, 2)]) == []


def test_stars_need_no_further_round(spark, monkeypatch):
    written, materialize = [], components.materialize
    monkeypatch.setattr(components, "materialize", lambda df, label: written.append(label) or materialize(df, label))
    links = [(1, n) for n in range(2, 40)] + [(n, 100) for n in range(101, 120)] + [(1, 5), (5, 1)]
    assert _components(spark, links) == sorted(_searched(links).items())
    assert len(written) == 1
