"""Short codes for vectors: each part of a vector becomes the number of its nearest entry in a
small codebook, which is learned from all vectors.

Components are rounded down to integers, and a block of vectors keeps, for each dimension, a
dictionary of the distinct integers and every vector's place in it. To compare a block with a
codebook, the squared difference of each distinct integer to all entries is computed once; the
distances are then gathered by dictionary place and added up. Vectors are read from the input
once; the rounds of learning read the dictionaries.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import join_path, materialize

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096
# Dictionary places are 16-bit numbers.
BLOCK = 1 << 16

BLOCKS_SCHEMA = "sizes array<int>, distinct binary, places binary"


def complete(vector: Column) -> Column:
    """Whether a vector is given with only finite components."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite, F.lit(False))


def _integers(vectors: list, scale: int) -> np.ndarray:
    return np.floor(np.array(vectors, "f8") * scale).astype("i8")


def _blocks(scale: int):
    """Batches of vectors as blocks of dictionaries, with their ids and labels."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                ids, labels, vectors = batch.slice(start, BLOCK).columns
                values = _integers(pc.list_flatten(vectors).to_numpy(zero_copy_only=False), scale).reshape(len(ids), -1)
                columns = [np.unique(column, return_inverse=True) for column in values.T]
                row = [
                    [len(distinct) for distinct, _ in columns],
                    b"".join(distinct.tobytes() for distinct, _ in columns),
                    b"".join(places.astype("u2").tobytes() for _, places in columns),
                ]
                ends = pa.array([0, len(ids)], pa.int32())
                lists = [pa.ListArray.from_arrays(ends, column) for column in (ids, labels)]
                kinds = [pa.list_(pa.int32()), pa.binary(), pa.binary()]
                yield pa.RecordBatch.from_arrays(
                    [*lists, *[pa.array([value], kind) for value, kind in zip(row, kinds)]],
                    ["ids", "labels", "sizes", "distinct", "places"],
                )

    return pack


class Block:
    """The dictionaries of a block of vectors."""

    def __init__(self, sizes: list[int], distinct: bytes, places: bytes) -> None:
        self.values = np.split(np.frombuffer(distinct, "i8"), np.cumsum(sizes)[:-1])
        self.places = np.frombuffer(places, "u2").reshape(len(sizes), -1)

    def nearest(self, entries: np.ndarray, first: int) -> tuple[np.ndarray, np.ndarray]:
        """For each vector's part that begins at dimension ``first``: its nearest entry, the
        lowest at a tie, and the squared distance."""
        distances = np.zeros((self.places.shape[1], len(entries)), "i8")
        for dimension, column in enumerate(entries.T, first):
            table = (self.values[dimension][:, None] - column) ** 2
            distances += table[self.places[dimension]]
        entry = distances.argmin(axis=1)
        return entry, distances[np.arange(len(entry)), entry]

    def sums(self, entry: np.ndarray, entries: int, dimension: int) -> np.ndarray:
        """Sum of a dimension's integers over the vectors of each entry."""
        values = self.values[dimension]
        counts = np.bincount(entry * len(values) + self.places[dimension], minlength=entries * len(values))
        return counts.reshape(entries, -1) @ values


def _starts(codebooks: list[np.ndarray]) -> list[int]:
    """The dimension at which each part begins."""
    return np.cumsum([0, *[book.shape[1] for book in codebooks]])[:-1].tolist()


def _entry_sums(codebooks: list[np.ndarray]):
    """For every block: part, entry, position, and the count and sum of the integers there."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                block = Block(**row)
                for part, (book, first) in enumerate(zip(codebooks, _starts(codebooks))):
                    entry, _ = block.nearest(book, first)
                    count = np.bincount(entry, minlength=len(book))
                    for position in range(book.shape[1]):
                        total = block.sums(entry, len(book), first + position)
                        yield pa.RecordBatch.from_pydict(
                            {
                                "part": np.full(len(book), part, "i4"), "entry": np.arange(len(book), dtype="i4"),
                                "position": np.full(len(book), position, "i4"), "count": count, "total": total,
                            }
                        )

    return add


def _codes(codebooks: list[np.ndarray]):
    """Code and error of every vector."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, row in enumerate(batch.select(["sizes", "distinct", "places"]).to_pylist()):
                block = Block(**row)
                found = [block.nearest(book, first) for book, first in zip(codebooks, _starts(codebooks))]
                digits = np.stack([entry for entry, _ in found], axis=1).astype("u1")
                codes = [code.tobytes().hex() for code in digits]
                ids, labels = (batch.column(name).slice(at, 1).flatten() for name in ("ids", "labels"))
                errors = sum(distance for _, distance in found)
                yield pa.RecordBatch.from_arrays(
                    [ids, labels, pa.array(codes, pa.string()), pa.array(errors, pa.int64())],
                    ["vec_id", "label", "code", "error"],
                )

    return encode


def learn_codebooks(blocks: DataFrame, codebooks: list[np.ndarray], rounds: int) -> list[np.ndarray]:
    """Move every entry to the mean, rounded down, of the parts nearest to it, ``rounds`` times.
    Entries without parts stay. Spark adds up the sums; the driver gets one row per component
    of the codebooks."""
    for _ in range(rounds):
        sums = (
            blocks.select("sizes", "distinct", "places")
            .mapInArrow(_entry_sums(codebooks), "part int, entry int, position int, count long, total long")
            .groupBy("part", "entry", "position")
            .agg(F.sum("count").alias("count"), F.sum("total").alias("total"))
        )
        codebooks = [book.copy() for book in codebooks]
        for row in sums.where("count > 0").collect():
            codebooks[row.part][row.entry, row.position] = row.total // row["count"]
    return codebooks


def encode_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    parts: int = PARTS,
    entries: int = ENTRIES,
    rounds: int = ROUNDS,
    scale: int = SCALE,
) -> tuple[DataFrame, list[np.ndarray]]:
    """Codes of all vectors, as rows (vec_id, label, code, error), and the codebook of each part.

    A code has two hexadecimal digits for each part; ``error`` is the squared distance, in units
    of 1 / ``scale``, to the vector that the code stands for. The codebooks start from the vectors
    with the smallest ids; there are at most 256 ``entries``. Left out are vectors that are NULL, hold a
    NULL or non-finite component, or differ in length from the one with the smallest id. Repeated
    rows count each time, a NULL id comes last, and an empty table gives no rows and empty
    codebooks. Squared distances must fit into 63 bits."""
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(label_column).alias("label"), F.col(vector_column).alias("vector")
    ).where(complete(F.col("vector")))
    first = [row.vector for row in rows.orderBy(F.asc_nulls_last("id"), "vector").limit(entries).collect()]
    size = len(first[0]) if first else 0
    first = [vector for vector in first if len(vector) == size]
    codebooks = np.array_split(_integers(first, scale).reshape(len(first), size), parts, axis=1)
    id_kind, label_kind = (rows.schema[name].dataType.simpleString() for name in ("id", "label"))
    blocks = materialize(
        rows.where(F.size("vector") == size).mapInArrow(
            _blocks(scale), f"ids array<{id_kind}>, labels array<{label_kind}>, {BLOCKS_SCHEMA}"
        ),
        "vector-dictionaries",
    )
    codebooks = learn_codebooks(blocks, codebooks, rounds)
    schema = f"vec_id {id_kind}, label {label_kind}, code string, error long"
    return blocks.mapInArrow(_codes(codebooks), schema), codebooks


def decode_vectors(code: Column, codebooks: list[np.ndarray], scale: int = SCALE) -> Column:
    """The vector that a code stands for."""
    books = F.array(*[F.array(*[F.array(*map(F.lit, entry)) for entry in (book / scale).tolist()]) for book in codebooks])
    entry = lambda part: F.conv(F.substring(code, 2 * part + 1, 2), 16, 10).cast("int")
    return F.concat(*[F.get(F.get(books, F.lit(part)), entry(part)) for part in range(len(codebooks))])


def codebooks_digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of the ``embeddings`` table in ``folder``, with each vector's error, the total error of
    all vectors with its label, and the digest of the codebooks."""
    codes, codebooks = encode_vectors(spark.read.parquet(join_path(folder, "embeddings.parquet")))
    codes = materialize(codes, "vector-codes")
    totals = codes.groupBy(F.col("label").alias("of_label")).agg(F.sum("error").alias("label_error"))
    return codes.join(totals, F.col("label").eqNullSafe(F.col("of_label"))).select(
        "vec_id", "code", "error", "label_error", F.lit(codebooks_digest(codebooks)).alias("codebooks_sha256")
    )
