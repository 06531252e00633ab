"""Text scores against plain versions, on made-up texts."""

from __future__ import annotations

import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from loglens.llm import scoring, words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
NOUNS = "river stone cloud lamp paper window north garden".split()
VERBS = "Walks sees holds finds takes keeps".split()


def made_up(seed: int, n: int) -> str:
    """Text in which nouns and verbs take turns, so that pairs of words tell more than words."""
    rng = random.Random(seed)
    return " ".join(rng.choice(NOUNS if i % 2 else VERBS) + rng.choice([*["", "x"] * 9, f"{rng.randrange(99)}"]) for i in range(n))


TEXTS = [None, "", " \n ", "one", "É é ſ", *[made_up(i, 5 + 3 * i) for i in range(70)]]


def tokens(text):
    return [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in WORD.findall(text or "")] + [None]


def is_held_out(doc_id):
    return zlib.crc32(("" if doc_id is None else str(doc_id)).encode()) % 5 == 1


def plain_scores(learned: list, texts: list, order: int, weight: float) -> list:
    """Known tokens, score by words, and score by n-grams with rounded counts."""
    counts = Counter()
    for text in learned:
        series = [None, *tokens(text)]
        for k in range(1, order + 1):
            start = 1 if k == 1 else 0
            counts.update(tuple(series[i : i + k]) for i in range(start, len(series) - k + 1))
    counts[(None,)] = len(learned)
    n, v = sum(c for k, c in counts.items() if len(k) == 1), sum(len(k) == 1 and c > 0 for k, c in counts.items())
    stands_for = scoring.level_counts()

    def near(gram):
        if len(gram) == 1 or not counts[gram]:
            return counts[gram]
        return min(stands_for[1 + math.floor(math.log(counts[gram]) / math.log(1.5) + 1e-9)], near(gram[:-1]), near(gram[1:]))

    rows = []
    for text in texts:
        series = [None, *tokens(text)]
        base = score = 0.0
        for i in range(1, len(series)):
            chance = (counts[(series[i],)] + 0.5) / (n + 0.5 * (v + 1))
            base += math.log10(chance)
            for k in range(2, min(order, i + 1) + 1):
                gram = tuple(series[i - k + 1 : i + 1])
                chance = (near(gram) + weight * chance) / (near(gram[:-1]) + weight)
            score += math.log10(chance)
        rows.append((len(series) - 1, sum(counts[(t,)] > 0 for t in series[1:]), base, score))
    return rows


@pytest.mark.parametrize("order", [2, 3])
def test_scores_match_exact_counts(spark, order):
    rows = [(i, t, 0) for i, t in enumerate(TEXTS)] + [(7, TEXTS[7], 0), (None, TEXTS[9], 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens int").repartition(4)
    learned = [t for i, t, _ in rows if i is None or i % 3]
    # Small segments and blocks, so that texts meet several of each.
    model = scoring.learn(docs.where("doc_id IS NULL OR doc_id % 3 != 0"), order=order, segment_bytes=9000, block_words=500)
    scored = scoring.score_texts(docs, model, block_words=700)
    assert model.segments > 1
    got = sorted(map(tuple, scored.select("doc_id", "n_tokens", "n_known", "base_score", "scores").collect()), key=repr)
    want = sorted(((r[0], *p) for r, p in zip(rows, plain_scores(learned, [r[1] for r in rows], order, 10.0))), key=repr)
    assert [r[:3] for r in got] == [r[:3] for r in want]
    assert np.allclose([r[3] for r in got], [r[3] for r in want], rtol=1e-12)
    # A filter may take a missing n-gram for a present one, once in ten thousand times.
    same = [math.isclose(g[4][1], w[4], rel_tol=1e-9) for g, w in zip(got, want)]
    assert sum(same) >= 0.9 * len(same)


def test_word_pairs_predict_texts_held_out(spark, tmp_path):
    docs = spark.createDataFrame([(i, made_up(i, 80)) for i in range(200)], "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    rows = scoring.document_scores(spark, str(tmp_path)).collect()
    assert {r.doc_id: r.held_out for r in rows} == {i: is_held_out(i) for i in range(200)}
    aside = [r for r in rows if r.held_out]
    assert sum(r.score for r in aside) > sum(r.base_score for r in aside) + 0.1 * 80 * len(aside)
    assert {r.train_tokens for r in rows} == {81 * (200 - len(aside))}


def test_without_texts(spark):
    docs = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    model = scoring.learn(docs.where("false"))
    assert scoring.score_texts(docs.where("false"), model).count() == 0
    (row,) = scoring.score_texts(docs, model).collect()
    assert (row.n_tokens, row.n_known, row.base_score) == (3, 0, 0.0)


def test_count_filter():
    rng = np.random.default_rng(1)
    keys = np.unique(rng.integers(0, 1 << 63, 20_000, dtype="u8"))
    counts = rng.zipf(1.5, len(keys)).clip(max=1 << 40)
    held = scoring.CountFilter.of(keys[::2], counts[::2])
    assert np.mean(held.levels(keys[::2]) == scoring.levels(counts[::2])) > 0.99
    assert np.all(held.levels(keys[::2]) >= scoring.levels(counts[::2]))
    assert np.mean(held.levels(keys[1::2]) > 0) < 0.001
    stands_for = scoring.level_counts()
    assert [stands_for[scoring.levels(np.array([c]))[0]] for c in (1, 2, 3, 4, 5, 6)] == [1, 2, 3, 4.5, 4.5, 6.5]


def test_hashed_words_helpers():
    values = np.array([5, 3, 5, 9, 3, 3], "u8")
    assert [a.tolist() for a in words.counted(values)] == [[3, 5, 9], [3, 2, 1]]
    distinct, places = words.placed(values)
    assert distinct[places].tolist() == values.tolist()
    assert [len(a) for a in (*words.counted(values[:0]), *words.placed(values[:0]))] == [0, 0, 0, 0]
