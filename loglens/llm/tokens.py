"""Byte-level BPE tokens of texts of any length, by joining the tokens of their halves.

A text is halved until its parts are short, the parts are encoded, and neighbours are
joined. Only tokens near the cut can differ from those of the whole text: the split pattern
never puts a blank behind other characters into one piece, so a place where a blank follows
a character that is not white space is a piece boundary in every text that holds it. The
join looks for such a place on either side of the cut, in windows that double until one is
found, and encodes what lies between anew. Tokens outside it are final.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import join_path

# Pieces that are encoded one by one.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"
LEAF_CHARACTERS = 16_384
FIRST_WINDOW = 64

_BOUNDARY = re.compile(r"(?<=\S) ")


def ranks_path(path: str | None = None) -> str:
    """The given rank file, or the default one in the folder TOKENIZER_DIR. The file must
    exist on every machine; the driver checks nothing."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


class Tokenizer:
    """Encoder and decoder over one rank file."""

    def __init__(self, path: str, leaf: int = LEAF_CHARACTERS) -> None:
        with open(path, "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self._bpe = tiktoken.Encoding("bpe", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._bytes = {rank: token for token, rank in ranks.items()}
        self._leaf = leaf

    def encode(self, text: str) -> list[int]:
        if len(text) <= self._leaf:
            return self._bpe.encode_ordinary(text)
        half = len(text) // 2
        left, right = text[:half], text[half:]
        return self._join(left, self.encode(left), right, self.encode(right))

    def _join(self, left: str, left_ids: list[int], right: str, right_ids: list[int]) -> list[int]:
        start, end = _last_boundary(left), _first_boundary(right)
        kept_left = self._without_bytes(reversed(left_ids), len(left[start:].encode()))
        kept_right = self._without_bytes(iter(right_ids), len(right[:end].encode()))
        middle = self._bpe.encode_ordinary(left[start:] + right[:end])
        return left_ids[: len(left_ids) - kept_left] + middle + right_ids[kept_right:]

    def _without_bytes(self, ids: Iterator[int], size: int) -> int:
        """How many of the first ids make up ``size`` bytes."""
        count = 0
        while size > 0:
            size -= len(self._bytes[next(ids)])
            count += 1
        return count

    def decode(self, ids: np.ndarray) -> bytes:
        """Bytes of the ids, concatenated from those of the halves."""
        if len(ids) <= self._leaf:
            return b"".join(map(self._bytes.__getitem__, ids.tolist()))
        half = len(ids) // 2
        return self.decode(ids[:half]) + self.decode(ids[half:])


def _last_boundary(text: str) -> int:
    """Start of the last piece that is sure to begin at a blank; 0 if there is none."""
    window = FIRST_WINDOW
    while True:
        start = max(0, len(text) - window)
        found = [m.start() for m in _BOUNDARY.finditer(text, start)]
        if found or start == 0:
            return found[-1] if found else 0
        window *= 2


def _first_boundary(text: str) -> int:
    """Start of the first piece that is sure to begin at a blank; the end if there is none."""
    window = FIRST_WINDOW
    while True:
        found = _BOUNDARY.search(text, 0, window)
        if found or window >= len(text):
            return found.start() if found else len(text)
        window *= 2


@lru_cache(maxsize=2)
def tokenizer(path: str) -> Tokenizer:
    """One tokenizer per file and Python process."""
    return Tokenizer(path)


def encode_documents(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", ranks: str | None = None
) -> DataFrame:
    """Token ids of every row's text: doc_id, ids (little-endian unsigned 32-bit integers).

    A NULL or empty text has no ids. Rows are kept one by one, repeated rows and NULL ids
    included; other columns are not read."""
    path = ranks_path(ranks)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            ids = [np.array(bpe.encode(text.as_py() or ""), "<u4").tobytes() for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    return rows.mapInArrow(encode, f"doc_id {rows.schema['doc_id'].dataType.simpleString()}, ids binary")


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with the decoded bytes in a further column ``bytes``."""
    path = ranks_path(ranks)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = tokenizer(path)
        for batch in batches:
            texts = [bpe.decode(np.frombuffer(ids.as_py(), "<u4")) for ids in batch.column(1)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(texts, pa.binary())], ["doc_id", "ids", "bytes"]
            )

    kind = encoded.schema["doc_id"].dataType.simpleString()
    return encoded.select("doc_id", "ids").mapInArrow(decode, f"doc_id {kind}, ids binary, bytes binary")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the text decoded from them, for every row
    of the ``documents`` table in ``folder``."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    return decode_documents(encode_documents(docs)).select(
        "doc_id",
        F.expr("octet_length(ids) div 4").cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2("bytes", 256).alias("decoded_sha256"),
    )
