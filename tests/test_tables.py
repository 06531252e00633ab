"""Jobs that make tables for others, against plain Python on the same rows."""

from __future__ import annotations

from collections import Counter, defaultdict
from datetime import timedelta

import pytest
from loglens.operators.sessions import page_transitions
from loglens.plans import runs
from loglens.sources import tables


@pytest.fixture
def root(data_dir):
    return f"{data_dir}/sf0.01"


def test_page_moves_match_a_walk_over_each_host(spark, root):
    log = runs.site_log(spark, root)
    last, moves, hosts = {}, Counter(), defaultdict(set)
    for r in log.collect():
        pieces = [p for p in (r["request"] or "").split(" ") if p]
        path = pieces[1].split("?")[0] if len(pieces) > 1 else ""
        name = path.rsplit("/", 1)[-1]
        if r["host"] is None or not path.startswith("/") or ("." in name and not name.lower().endswith(".html")):
            continue
        before = last.get(r["host"])
        if before and r["ts"] - before[0] <= timedelta(minutes=30) and before[1] != path:
            moves[before[1], path] += 1
            hosts[before[1], path].add(r["host"])
        last[r["host"]] = (r["ts"], path)
    got = {(r["from_page"], r["to_page"]): (r["moves"], r["hosts"]) for r in page_transitions(log).collect()}
    assert got == {pair: (n, len(hosts[pair])) for pair, n in moves.items()}
    assert moves
