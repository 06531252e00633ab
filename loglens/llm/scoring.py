"""Log probabilities of texts under an n-gram model whose counts are kept in Bloom filters.

Learning counts the n-grams of all texts. A count is rounded down to a level on a logarithmic scale, and
the filter holds a member (n-gram, level) for every level up to the count's own. Reading a count
means asking for level after level until one is missing. An n-gram's probability mixes its count
with the probability after one word less.

The filter grows with the texts learned from, so it is cut into segments of bounded size by the
n-grams' hashes, and no worker ever gets more than one. Texts are scored in blocks: a block asks each segment
once for all the different n-grams that it holds.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.words import WordHashes, counted, first_of_each, hashed_words, placed
from loglens.session import join_path, materialize

ORDER = 2
# Text learned from by each segment, and words that are scored together.
SEGMENT_BYTES = 32 << 20
BLOCK_WORDS = 1 << 21
# Each level's counts are this much larger than those of the level below.
LEVEL_FACTOR = 1.5
BITS_PER_MEMBER, PROBES = 20, 10
# Bits that tell the n-grams of one segment apart.
SEGMENT_BITS = 40
# So many blocks' questions go to one task.
BLOCKS_ANSWERED = 8
# How many occurrences the shorter context's probability is worth. The best value is found by
# scoring the texts learned from, each word as if it had not been counted.
WEIGHTS = (1.0, 10.0, 100.0, 1e3, 1e4, 1e5, 1e6)

END = np.uint64(xxhash.xxh64_intdigest(b""))  # No word is empty.
_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)

_SEGMENT, _LENGTH, _BLOCK = ("segment", pa.int32()), ("length", pa.int32()), ("block", pa.int64())
COUNTS = pa.schema([_SEGMENT, _LENGTH, ("keys", pa.binary()), ("counts", pa.binary())])
SEGMENTS = pa.schema([
    _SEGMENT, ("words", pa.binary()), ("counts", pa.binary()), ("filter", pa.binary()), ("tokens", pa.int64()),
    ("distinct", pa.int64()),
])
QUESTIONS = pa.schema([_BLOCK, _SEGMENT, _LENGTH, ("keys", pa.binary())])
ANSWERS = pa.schema([_BLOCK, _SEGMENT, _LENGTH, ("found", pa.binary())])


def _mix(left: np.ndarray, right: np.ndarray | np.uint64) -> np.ndarray:
    mixed = (left ^ (left >> np.uint64(31))) * _A + right
    mixed = (mixed ^ (mixed >> np.uint64(29))) * _B
    return mixed ^ (mixed >> np.uint64(32))


def pack(values: np.ndarray) -> bytes:
    """Compressed numbers, equal bytes of all numbers together."""
    return zstandard.ZstdCompressor(level=1).compress(values.view("u1").reshape(-1, values.itemsize).T.tobytes())


def unpack(data: bytes, kind: str) -> np.ndarray:
    planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(data), "u1")
    return np.ascontiguousarray(planes.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pack_sorted(values: np.ndarray) -> bytes:
    return pack(np.diff(values, prepend=np.uint64(0)))


def _unpack_sorted(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data, "u8"), dtype="u8")


def ngrams(words: np.ndarray, order: int, segments: int) -> Iterator[tuple[int, np.ndarray | slice, np.ndarray]]:
    """For each length from 2 to ``order``, the positions in a series of ended texts where such an
    n-gram ends, and its hash. The end of the text before stands for a text's start. Hashes keep
    the bits that matter beside a filter's own errors, which makes their differences short."""
    left_out = np.uint64(max(0, 64 - SEGMENT_BITS - (segments - 1).bit_length()))
    at = np.arange(len(words))
    before = np.concatenate([[END], words[:-1]])
    place = at - np.maximum.accumulate(np.where(before == END, at, 0))
    keys = words
    for length in range(2, order + 1):
        keys = _mix(np.concatenate([[END], keys[:-1]]), words)
        whole = slice(None) if length == 2 else np.flatnonzero(place >= length - 2)
        yield length, whole, keys[whole] >> left_out << left_out


def _in_segments(keys: np.ndarray, segments: int) -> Iterator[tuple[int, slice]]:
    """The stretch of sorted hashes that belongs to each segment."""
    edges = np.array([(i << 64) // segments for i in range(1, segments)], "u8")
    bounds = [0, *np.searchsorted(keys, edges).tolist(), len(keys)]
    for segment in range(segments):
        if bounds[segment] < bounds[segment + 1]:
            yield segment, slice(bounds[segment], bounds[segment + 1])


def _series(batches: Iterator[pa.RecordBatch], block_words: int) -> Iterator[tuple[list, np.ndarray]]:
    """Ids and words of whole texts, each with its end, in blocks."""
    hashes = WordHashes()
    ids, texts, size = [], [], 0
    for batch in batches:
        for doc_id, text in zip(batch.column(0), batch.column(1)):
            ids.append(doc_id)
            texts += [hashed_words(text.as_py(), hashes), np.array([END])]
            size += len(texts[-2]) + 1
            if size >= block_words:
                yield ids, np.concatenate(texts)
                ids, texts, size = [], [], 0
    if ids:
        yield ids, np.concatenate(texts)


def levels(counts: np.ndarray) -> np.ndarray:
    """Level of each count from 1 up; a level's counts begin at a power of the factor."""
    return 1 + np.floor(np.log(counts) / np.log(LEVEL_FACTOR) + 1e-9).astype("u1")


def level_counts() -> np.ndarray:
    """The count that each level stands for: the middle of the whole numbers in it; 0 for none."""
    starts = np.ceil(LEVEL_FACTOR ** np.arange(106) - 1e-9)
    return np.concatenate([[0], (starts[:-1] + np.maximum(starts[1:] - 1, starts[:-1])) / 2])


class CountFilter:
    """A Bloom filter of (hash, level)."""

    def __init__(self, bits: np.ndarray) -> None:
        self.bits = bits
        self._size = np.uint64(8 * len(bits))

    @classmethod
    def of(cls, keys: np.ndarray, counts: np.ndarray) -> CountFilter:
        level = levels(counts)
        size = -(-int(level.sum(dtype="i8")) * BITS_PER_MEMBER // 8) * 8
        held = np.zeros(size, bool)
        for k in range(1, int(level.max(initial=0)) + 1):
            members = _mix(keys[level >= k], np.uint64(k))
            for probe in range(PROBES):
                held[cls._place(members, probe, np.uint64(size))] = True
        return cls(np.packbits(held, bitorder="little"))

    @staticmethod
    def _place(members: np.ndarray, probe: int, size: np.uint64) -> np.ndarray:
        return (members + np.uint64(probe) * (_mix(members, _B) | np.uint64(1))) % size

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """Highest level up to which each hash is a member at every level."""
        found = np.zeros(len(keys), "u1")
        alive = np.arange(len(keys) if len(self.bits) else 0)
        level = 0
        while len(alive):
            level += 1
            members = _mix(keys[alive], np.uint64(level))
            for probe in range(PROBES):
                place = self._place(members, probe, self._size)
                held = (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype("u1")) & 1 == 1
                alive, members = alive[held], members[held]
            found[alive] = level
        return found


class Model(NamedTuple):
    """An n-gram model: a table with a row (segment, words, counts, filter) for every segment,
    their number, the words learned from with repeats, the different ones, and the longest n-gram."""

    table: DataFrame
    segments: int
    tokens: int
    distinct: int
    order: int


def _count_ngrams(segments: int, order: int, block_words: int):
    """Counts of each block's n-grams, by segment."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, words in _series(batches, block_words):
            for length, keys in [(1, words), *[(length, keys) for length, _, keys in ngrams(words, order, segments)]]:
                keys, counts = counted(keys)
                for segment, part in _in_segments(keys, segments):
                    row = {"segment": segment, "length": length, "keys": _pack_sorted(keys[part]), "counts": pack(counts[part])}
                    yield pa.RecordBatch.from_pylist([row], COUNTS)

    return count


def _build_segment(parts: pa.Table) -> pa.Table:
    """Exact counts of the words of a segment, and a filter with those of its longer n-grams."""

    def summed(rows: list[dict]) -> tuple[np.ndarray, np.ndarray]:
        keys = np.concatenate([np.zeros(0, "u8"), *[_unpack_sorted(row["keys"]) for row in rows]])
        counts = np.concatenate([np.zeros(0, "i8"), *[unpack(row["counts"], "i8") for row in rows]])
        order = np.argsort(keys)
        starts = first_of_each(keys[order])
        return keys[order[starts]], np.add.reduceat(counts[order], starts) if len(starts) else counts

    rows = parts.to_pylist()
    words, counts = summed([row for row in rows if row["length"] == 1])
    longer = summed([row for row in rows if row["length"] > 1])
    row = {
        "segment": rows[0]["segment"], "words": _pack_sorted(words), "counts": pack(counts),
        "filter": CountFilter.of(*longer).bits.tobytes(), "tokens": int(counts.sum()), "distinct": len(words),
    }
    return pa.Table.from_pylist([row], SEGMENTS)


def learn(
    docs: DataFrame, text_column: str = "text", order: int = ORDER, segment_bytes: int = SEGMENT_BYTES,
    block_words: int = BLOCK_WORDS,
) -> Model:
    """Count the n-grams of up to ``order`` words in all texts. A NULL text is an empty one, which
    is only an end; no texts give a model without words. Repeated rows count each time."""
    text = F.col(text_column)
    size = docs.agg(F.sum(F.octet_length(text))).first()[0] or 0
    segments = size // segment_bytes + 1
    counts = docs.select(F.lit(None).cast("int"), text).mapInArrow(
        _count_ngrams(segments, order, block_words), "segment int, length int, keys binary, counts binary"
    )
    table = materialize(
        counts.groupBy("segment").applyInArrow(
            _build_segment, "segment int, words binary, counts binary, filter binary, tokens long, distinct long"
        ),
        "count-filters",
    )
    tokens, distinct = table.agg(F.sum("tokens"), F.sum("distinct")).first()
    return Model(table.drop("tokens", "distinct"), segments, tokens or 0, distinct or 0, order)


def _encode(block_words: int):
    """Texts in blocks: their ids, the different words, and each word's place among them."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, words in _series(batches, block_words):
            distinct, places = placed(words)
            ids = pa.array([ids], pa.list_(ids[0].type))
            yield pa.RecordBatch.from_arrays(
                [ids, pa.array([_pack_sorted(distinct)], pa.binary()), pa.array([pack(places)], pa.binary())],
                ["ids", "words", "places"],
            )

    return encode


def _ask(segments: int, order: int):
    """The different words and n-grams of each block, by segment."""

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                distinct = _unpack_sorted(row["words"])
                words = distinct[unpack(row["places"], "u4")]
                longer = [(length, counted(keys)[0]) for length, _, keys in ngrams(words, order, segments)]
                for length, keys in [(1, distinct), *longer]:
                    for segment, part in _in_segments(keys, segments):
                        asked = {"block": row["block"], "segment": segment, "length": length, "keys": _pack_sorted(keys[part])}
                        yield pa.RecordBatch.from_pylist([asked], QUESTIONS)

    return ask


def _answer(questions: pa.Table, model: pa.Table) -> pa.Table:
    """Counts of the words and levels of the n-grams that the blocks ask a segment for."""
    held = model.to_pylist()
    words = _unpack_sorted(held[0]["words"]) if held else np.zeros(0, "u8")
    counts = unpack(held[0]["counts"], "i8") if held else np.zeros(0, "i8")
    ngram_levels = CountFilter(np.frombuffer(held[0]["filter"] if held else b"", "u1"))
    answers = []
    for row in questions.to_pylist():
        keys = _unpack_sorted(row.pop("keys"))
        if row["length"] > 1:
            found = ngram_levels.levels(keys)
        else:
            found = np.zeros(len(keys), "i8")
            _, here, there = np.intersect1d(keys, words, assume_unique=True, return_indices=True)
            found[here] = counts[there]
        answers.append({"block": row["block"], "segment": row["segment"], "length": row["length"], "found": pack(found)})
    return pa.Table.from_pylist(answers, ANSWERS)


def _mixed(base: np.ndarray, found: list[tuple], weight: float, less: int) -> np.ndarray:
    """Probability of each word, from the shortest context to the longest. With ``less`` = 1, each
    word is taken as if it had been counted once less."""
    chance = base
    for at, counts, contexts in found:
        longer = np.maximum(counts - less, 0) + weight * chance[at]
        chance = chance.copy()
        chance[at] = longer / (np.maximum(contexts - less, 0) + weight)
    return chance


def _score(model_words: tuple[int, int], order: int, segments: int):
    """Scores of a block's texts from the answers to its questions."""
    estimate = level_counts()
    tokens, distinct = model_words
    unseen = 0.5 * (distinct + 1)

    def score(blocks: pa.Table, answers: pa.Table) -> pa.Table:
        (block,) = blocks.select(["words", "places"]).to_pylist()
        answered = {length: [np.zeros(0, "u1")] for length in range(1, order + 1)}
        for row in sorted(answers.to_pylist(), key=lambda row: row["segment"]):
            answered[row["length"]].append(unpack(row["found"], "i8" if row["length"] == 1 else "u1"))
        places = unpack(block["places"], "u4")
        words = _unpack_sorted(block["words"])[places]
        count = np.concatenate(answered[1])[places]
        # The end of the text before is the first word's context.
        of_end = count[-1]
        shorter, found = count.astype("f8"), []
        for length, at, keys in ngrams(words, order, segments):
            counts = estimate[np.concatenate(answered[length])][placed(keys)[1]]
            contexts = np.concatenate([[of_end], shorter[:-1]])[at]
            counts = np.minimum(counts, np.minimum(contexts, shorter[at]))
            found.append((at, counts, contexts))
            shorter = np.zeros(len(words))
            shorter[at] = counts
        starts = np.concatenate([[0], np.flatnonzero(words == END)[:-1] + 1])
        total = lambda values: np.add.reduceat(values, starts)
        base = (count + 0.5) / (tokens + unseen)
        fewer = (np.maximum(count - 1, 0) + 0.5) / (max(tokens - 1, 0) + unseen)
        scores = [total(np.log10(_mixed(base, found, weight, 0))) for weight in WEIGHTS]
        without = [total(np.log10(_mixed(fewer, found, weight, 1))) for weight in WEIGHTS]
        lists = lambda columns: pa.array(list(np.stack(columns, axis=1)), pa.list_(pa.float64()))
        return pa.table({
            "doc_id": blocks.column("ids").combine_chunks().flatten(),
            "n_tokens": np.diff(starts, append=len(words)), "n_known": total((count > 0).astype("i8")),
            "base_score": total(np.log10(base)), "scores": lists(scores), "scores_without": lists(without),
        })

    return score


def score_texts(
    docs: DataFrame, model: Model, id_column: str = "doc_id", text_column: str = "text", block_words: int = BLOCK_WORDS
) -> DataFrame:
    """Score every row's text: doc_id, n_tokens (words and an end), n_known (those the model has
    seen), base_score (from word counts alone), and by weight in ``WEIGHTS`` the scores and the
    scores as if each word of the text had been counted once less. Scores are log10 probabilities.

    A NULL text is an empty one. Rows are kept one by one, repeated rows and NULL ids included;
    other columns are not read."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    encoded = rows.mapInArrow(_encode(block_words), f"ids array<{kind}>, words binary, places binary")
    blocks = materialize(encoded.withColumn("block", F.monotonically_increasing_id()), "word-blocks")
    # Scoring far more text than was learned from gives each segment several tasks.
    spread = -(-blocks.count() // (BLOCKS_ANSWERED * model.segments)) or 1
    part = F.pmod(F.xxhash64("block"), F.lit(spread)).cast("int").alias("part")
    asked = blocks.select("block", "words", "places").mapInArrow(
        _ask(model.segments, model.order), "block long, segment int, length int, keys binary"
    )
    copies = model.table.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(spread - 1))))
    answers = (
        asked.select("block", part, "segment", "length", "keys")
        .groupBy("segment", "part")
        .cogroup(copies.groupBy("segment", "part"))
        .applyInArrow(_answer, "block long, segment int, length int, found binary")
    )
    return (
        blocks.groupBy("block")
        .cogroup(answers.groupBy("block"))
        .applyInArrow(
            _score((model.tokens, model.distinct), model.order, model.segments),
            f"doc_id {kind}, n_tokens long, n_known long, base_score double, scores array<double>, scores_without array<double>",
        )
    )


def best_weight(scored: DataFrame) -> int:
    """Place in ``WEIGHTS`` of the one that suits the texts learned from best, given their rows of
    :func:`score_texts`."""
    sums = scored.agg(*[F.sum(F.get("scores_without", F.lit(i))) for i in range(len(WEIGHTS))]).first()
    return int(np.argmax([-np.inf if s is None else s for s in sums]))


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, chosen by id, that nothing is learned from."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 1


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score the ``documents`` table in ``folder`` by a model of four fifths of it."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    aside = held_out(F.col("doc_id"))
    model = learn(docs.where(~aside))
    scored = materialize(score_texts(docs, model), "text-scores")
    weight = best_weight(scored.where(~aside))
    return scored.select(
        "doc_id", aside.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", F.get("scores", F.lit(weight)).alias("score"),
    )
