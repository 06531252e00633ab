"""Pack tokenized documents into as few training sequences of fixed length as possible.

Only lengths decide how documents fit together, and there are no more of them than a
sequence has tokens. So the packing is planned on the number of pieces of each length, a
small table at any corpus size, and Spark then gives every piece its place in the plan.

The plan follows the linear grouping scheme. Large pieces are sorted by length and cut into
groups of equal size, whose members are rounded up to the longest. With so few sizes, good
fillings of a sequence are found exactly, one after the other, each used as often as its
sizes last. Then the real pieces take the places of their group, and small pieces fill what
is left, each where it leaves the least room.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.tokens import ranks_path, tokenizer
from loglens.session import join_path, materialize

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 0
SIZE_GROUPS = 2000
# Pieces above this part of a sequence are large: at most two fit with another one.
LARGE_PART = 3


class Bins(NamedTuple):
    """``count`` sequences filled alike: runs of (length, copies), and the free room."""

    count: int
    runs: tuple[tuple[int, int], ...]
    room: int


def group_sizes(counts: np.ndarray, smallest: int, groups: int = SIZE_GROUPS) -> dict[int, list[list[int]]]:
    """Large pieces in groups of equal cardinality: rounded size -> [length, count] from
    the longest. ``counts[n]`` is the number of pieces of length n."""
    total = int(counts[smallest:].sum())
    members: dict[int, list[list[int]]] = {}
    share = max(1, -(-total // groups))
    size, left = 0, 0
    for length in range(len(counts) - 1, smallest - 1, -1):
        n = int(counts[length])
        while n:
            if not left:
                size, left = length, share
            take = min(n, left)
            members.setdefault(size, []).append([length, take])
            n, left = n - take, left - take
    return members


def best_filling(first: int, available: dict[int, int], capacity: int) -> dict[int, int]:
    """The sizes that, together with one piece of size ``first``, fill a sequence most:
    size -> copies. A bounded knapsack over the sizes still available."""
    room = capacity - first
    # last[s] is the size that first reached the sum s, and used[s] how many copies of it.
    last = np.zeros(room + 1, "i8")
    used = np.zeros(room + 1, "i8")
    reached = np.zeros(room + 1, bool)
    reached[0] = True
    for size in sorted(available, reverse=True):
        copies = min(available[size] - (size == first), room // size)
        before = reached.copy()
        for k in range(1, copies + 1):
            new = np.zeros(room + 1, bool)
            new[k * size :] = before[: room + 1 - k * size]
            new &= ~reached
            last[new], used[new] = size, k
            reached |= new
        if reached[room]:
            break
    filling = {first: 1}
    total = int(np.flatnonzero(reached)[-1])
    while total:
        size, k = int(last[total]), int(used[total])
        filling[size] = filling.get(size, 0) + k
        total -= size * k
    return filling


def _pack_large(members: dict[int, list[list[int]]], capacity: int) -> list[Bins]:
    """Fill sequences by rounded sizes and put the real lengths in their places."""
    available = {size: sum(n for _, n in runs) for size, runs in members.items()}
    bins: list[Bins] = []
    while available:
        filling = best_filling(max(available), available, capacity)
        times = min(available[size] // copies for size, copies in filling.items())
        for size, copies in filling.items():
            available[size] -= times * copies
            if not available[size]:
                del available[size]
        places = [size for size, copies in filling.items() for _ in range(copies)]
        while times:
            # As many sequences as the current lengths of all places last; a size that has
            # several places needs as many pieces for each sequence.
            need = {size: places.count(size) for size in filling}
            runs: list[tuple[int, int]] = []
            same = times
            for size, copies in need.items():
                length, n = members[size][0]
                if n >= copies:
                    same = min(same, n // copies)
                else:
                    same = 1
            for size, copies in need.items():
                want = same * copies
                while want:
                    length, n = members[size][0]
                    take = min(n, want)
                    runs.append((length, take // same))
                    want -= take
                    if take == n:
                        members[size].pop(0)
                    else:
                        members[size][0][1] -= take
            bins.append(Bins(same, tuple(runs), capacity - sum(length * copies for length, copies in runs)))
            times -= same
    return bins


def _fill_small(bins: list[Bins], counts: np.ndarray, smallest: int, capacity: int) -> list[Bins]:
    """Best fit for the small pieces, longest first, many sequences at a time."""
    by_room: dict[int, list[Bins]] = {}
    for b in bins:
        by_room.setdefault(b.room, []).append(b)
    for length in range(min(smallest, len(counts)) - 1, 0, -1):
        n = int(counts[length])
        rooms = sorted(room for room in by_room if room >= length)
        while n:
            while rooms and not by_room.get(rooms[0]):
                rooms.pop(0)
            if rooms:
                target = by_room[rooms[0]].pop()
            else:
                target = Bins(-(-n // (capacity // length)), (), capacity)
            copies = target.room // length
            full = min(target.count, n // copies)
            parts = [(full, copies)]
            if full < target.count:
                parts += [(1, n - full * copies), (target.count - full - 1, 0)]
            for count, k in parts:
                if count:
                    runs = target.runs + (((length, k),) if k else ())
                    by_room.setdefault(target.room - k * length, []).append(Bins(count, runs, target.room - k * length))
                    n -= count * k
    return [b for same in by_room.values() for b in same]


def plan_sequences(counts: np.ndarray, capacity: int = SEQUENCE_TOKENS) -> pd.DataFrame:
    """Places for all pieces, given how many there are of each length up to ``capacity``.
    One row says where pieces of ``length`` go from ``rank`` on (ranks count the pieces of
    that length from 0): ``copies`` to each sequence from number ``sequence`` on, the first
    at ``offset``."""
    smallest = max(1, capacity // LARGE_PART)
    bins = _fill_small(_pack_large(group_sizes(counts, smallest), capacity), counts, smallest, capacity)
    ranks = np.zeros(len(counts), "i8")
    rows, sequence = [], 0
    for b in bins:
        offset = 0
        for length, copies in b.runs:
            rows.append((length, int(ranks[length]), sequence, copies, offset))
            ranks[length] += b.count * copies
            offset += length * copies
        sequence += b.count
    places = pd.DataFrame(rows, columns=["length", "rank", "sequence", "copies", "offset"], dtype="i8")
    return places.sort_values(["length", "rank"], ignore_index=True)


def cut_documents(docs: DataFrame, id_column: str, text_column: str, ranks: str | None, capacity: int) -> DataFrame:
    """Tokenize each text, add the end mark and cut what is longer than a sequence: doc_id,
    piece, start, length, ids_crc32, and the piece's number ``nth`` among those of its
    length in its task."""
    path = ranks_path(ranks)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        seen = np.zeros(capacity + 1, "i8")
        task = TaskContext.get().partitionId()
        for batch in batches:
            pieces = []
            for row, text in enumerate(batch.column(1)):
                ids = np.array(bpe.encode(text.as_py() or "") + [END_OF_DOCUMENT], "<u4")
                # All pieces but the first are full.
                cuts = [0, *range((len(ids) - 1) % capacity + 1, len(ids) + 1, capacity)]
                for piece, (start, end) in enumerate(zip(cuts, cuts[1:])):
                    pieces.append((row, piece, start, end - start, zlib.crc32(ids[start:end].tobytes())))
            row, piece, start, length, crc = np.array(pieces, "i8").reshape(-1, 5).T
            order = np.argsort(length, kind="stable")
            nth = np.empty(len(length), "i8")
            nth[order] = np.arange(len(length)) - np.searchsorted(length[order], length[order])
            nth += seen[length]
            seen += np.bincount(length, minlength=capacity + 1)
            columns = [batch.column(0).take(pa.array(row)), pa.array(piece, pa.int32()), start, length, crc, nth]
            yield pa.RecordBatch.from_arrays(
                [*columns[:2], *map(pa.array, columns[2:]), pa.array(np.full(len(row), task), pa.int32())],
                ["doc_id", "piece", "start", "length", "ids_crc32", "nth", "task"],
            )

    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        cut, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, nth long, task int"
    )


def pack_documents(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    ranks: str | None = None,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Place of every piece of every document: doc_id, piece (from 0), start, length,
    ids_crc32, sequence_id, offset. The places in a sequence follow each other from 0.

    A NULL or empty text has one piece, its end mark. Repeated rows are packed as often as
    they occur, NULL ids are kept, an empty table gives no rows, and other columns are not
    read. Texts are tokenized once; their pieces' lengths are kept as a table."""
    pieces = materialize(cut_documents(docs, id_column, text_column, ranks, capacity), "pieces")
    per_task = pieces.groupBy("task", "length").agg(F.count(F.lit(1)).alias("n"))
    # At most one row for each possible length reaches the driver.
    counts = np.zeros(capacity + 1, "i8")
    for length, n in per_task.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    places = plan_sequences(counts, capacity)
    keys = (places["length"].to_numpy() << 44) + places["rank"].to_numpy()

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = places.iloc[np.searchsorted(keys, (length.to_numpy() << 44) + rank.to_numpy(), "right") - 1]
        sequence, nth = np.divmod(rank.to_numpy() - at["rank"].to_numpy(), at["copies"].to_numpy())
        return pd.DataFrame(
            {
                "sequence_id": at["sequence"].to_numpy() + sequence,
                "offset": at["offset"].to_numpy() + nth * length.to_numpy(),
            }
        )

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("task", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    return (
        pieces.join(before, ["task", "length"])
        .withColumn("place", place("length", F.col("nth") + F.col("before")))
        .select("doc_id", "piece", "start", "length", "ids_crc32", "place.*")
    )


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Training sequences of the ``documents`` table in ``folder``."""
    return pack_documents(spark.read.parquet(join_path(folder, "documents.parquet")))
