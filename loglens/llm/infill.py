"""Fill-in-the-middle training texts, cut from compressed texts that can be entered anywhere.

A text is stored as independent Zstandard frames with the number of units before each, where a
unit is a run of the letters A-Z and a-z or any other single character. A cut between two units
opens the one frame that it falls into. All other frames go into the rearranged text as they are,
so its size does not matter, and a digest reads the frames one after the other.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import join_path, materialize

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
# Sections of the text in the order of each form, and in the text's own order.
ORDERS = {PSM: (PREFIX, SUFFIX, MIDDLE), SPM: (SUFFIX, PREFIX, MIDDLE)}
TEXT_ORDER = (PREFIX, MIDDLE, SUFFIX)

FRAME_UNITS = 65_536
PLAIN_PERCENT, SPM_PERCENT = 10, 20


def _characters(text: np.ndarray) -> np.ndarray:
    """Which bytes of UTF-8 begin a character."""
    return (text & 0xC0) != 0x80


def unit_starts(text: bytes) -> np.ndarray:
    """Byte positions where units begin."""
    data = np.frombuffer(text, "u1")
    letter = ((data | 0x20) - np.uint8(97)) < 26
    start = _characters(data)
    start[1:] &= ~(letter[1:] & letter[:-1])
    return np.flatnonzero(start)


class StoredText(NamedTuple):
    """Frames of a text with the units and characters before each; both lists end with the
    whole text's number."""

    frames: list[bytes]
    units: list[int]
    characters: list[int]


class Cut(NamedTuple):
    """A place in a stored text: its frame, the byte in it, the frame's text if that is not its
    start, and the characters before it in the whole text."""

    frame: int
    at: int
    opened: bytes
    characters: int


class Frames:
    """Reads and writes frames."""

    def __init__(self) -> None:
        self._pack = zstandard.ZstdCompressor(level=3).compress
        self.open = zstandard.ZstdDecompressor().decompress
        self.markers = {marker: self._pack(marker) for marker in TEXT_ORDER}

    def store(self, text: bytes, frame_units: int = FRAME_UNITS) -> StoredText:
        starts = unit_starts(text)
        bounds = [*starts[::frame_units].tolist(), len(text)]
        parts = [text[a:b] for a, b in pairwise(bounds)]
        sizes = [int(_characters(np.frombuffer(part, "u1")).sum()) for part in parts]
        return StoredText(
            [self._pack(part) for part in parts],
            [*range(0, len(starts), frame_units), len(starts)],
            [0, *np.cumsum(sizes, dtype=int).tolist()],
        )

    def cut(self, text: StoredText, unit: int) -> Cut:
        """The place before a unit. Only a cut inside a frame opens it."""
        frame = bisect_right(text.units, unit) - 1
        if unit == text.units[frame]:
            return Cut(frame, 0, b"", text.characters[frame])
        opened = self.open(text.frames[frame])
        at = int(unit_starts(opened)[unit - text.units[frame]])
        before = int(_characters(np.frombuffer(opened[:at], "u1")).sum())
        return Cut(frame, at, opened, text.characters[frame] + before)

    def between(self, frames: list[bytes], start: Cut, end: Cut) -> list[bytes]:
        """Frames of the text between two cuts."""
        if start.frame == end.frame:
            return [self._pack(end.opened[start.at : end.at])] if start.at < end.at else []
        head = [self._pack(start.opened[start.at :])] if start.at else frames[start.frame : start.frame + 1]
        tail = [self._pack(end.opened[: end.at])] if end.at else []
        return head + frames[start.frame + 1 : end.frame] + tail


def store_texts(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", frame_units: int = FRAME_UNITS
) -> DataFrame:
    """Every row's text in frames: doc_id, marked (the text holds one of the markers), frames,
    units, characters.

    A NULL text is an empty one, which has no frames. Rows are kept one by one, repeated rows and
    NULL ids included; other columns are not read."""

    def store(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Frames()
        for batch in batches:
            texts = [codec.store(text.as_py(), frame_units) for text in batch.column(2)]
            frames, units, characters = zip(*texts) if texts else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), batch.column(1), pa.array(frames, pa.list_(pa.binary())),
                    pa.array(units, pa.list_(pa.int64())), pa.array(characters, pa.list_(pa.int64())),
                ],
                ["doc_id", "marked", "frames", "units", "characters"],
            )

    text = F.coalesce(F.col(text_column), F.lit(""))
    marked = F.greatest(*[F.contains(text, F.lit(marker.decode())) for marker in TEXT_ORDER])
    rows = docs.select(F.col(id_column).alias("doc_id"), marked.alias("marked"), text.cast("binary").alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(
        store, f"doc_id {kind}, marked boolean, frames array<binary>, units array<long>, characters array<long>"
    )


class Plan(NamedTuple):
    """How a text is rearranged."""

    form: str
    first: int
    second: int


def plan(doc_id: object, units: int, marked: bool, seed: str, plain_percent: int, spm_percent: int) -> Plan:
    """Cuts and form that follow from the id alone; a NULL id counts as an empty one."""
    digest = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    first, second = sorted((h1 % (units + 1), h2 % (units + 1)))
    if not units or marked or h3 % 100 >= 100 - plain_percent:
        return Plan(PLAIN, first, second)
    return Plan(SPM if h4 % 100 < spm_percent else PSM, first, second)


def fill_in_middle(
    stored: DataFrame, seed: str = "1", plain_percent: int = PLAIN_PERCENT, spm_percent: int = SPM_PERCENT
) -> DataFrame:
    """Rearrange stored texts (of :func:`store_texts`): doc_id, n (units), form, prefix_chars,
    middle_chars, output.

    ``output`` holds the frames of the new text in order; put together they are one Zstandard
    stream. Each section follows its marker: prefix, suffix and middle in the form ``psm``,
    suffix, prefix and middle in ``spm``. Texts that are empty or hold a marker stay ``plain``, as
    does a share of the others."""

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Frames()
        for batch in batches:
            rows = []
            for doc_id, marked, *text in zip(*(column.to_pylist() for column in batch.columns)):
                text = StoredText(*text)
                n = text.units[-1]
                form, first, second = plan(doc_id, n, marked, seed, plain_percent, spm_percent)
                if form == PLAIN:
                    rows.append((n, form, None, None, text.frames))
                    continue
                cuts = [codec.cut(text, unit) for unit in (0, first, second, n)]
                sections = {m: codec.between(text.frames, *ends) for m, ends in zip(TEXT_ORDER, pairwise(cuts))}
                output = [frame for marker in ORDERS[form] for frame in (codec.markers[marker], *sections[marker])]
                prefix, middle = (end.characters - start.characters for start, end in pairwise(cuts[:3]))
                rows.append((n, form, prefix, middle, output))
            columns = list(zip(*rows)) or [()] * 5
            kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.list_(pa.binary())]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *map(pa.array, columns, kinds)],
                ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"],
            )

    kind = stored.schema["doc_id"].dataType.simpleString()
    return stored.select("doc_id", "marked", "frames", "units", "characters").mapInArrow(
        rearrange, f"doc_id {kind}, n long, form string, prefix_chars long, middle_chars long, output array<binary>"
    )


def restored(form: str, output: list[bytes], codec: Frames) -> Iterator[bytes]:
    """The original text, frame by frame, from a rearranged one. No text that was rearranged
    holds a marker, so a frame that reads like one starts a section."""
    if form == PLAIN:
        yield from map(codec.open, output)
        return
    starts = {marker: output.index(codec.markers[marker]) for marker in TEXT_ORDER}
    ends = dict(zip(ORDERS[form], [*[starts[marker] for marker in ORDERS[form][1:]], len(output)]))
    for marker in TEXT_ORDER:
        yield from map(codec.open, output[starts[marker] + 1 : ends[marker]])


def _digest(parts: Iterable[bytes]) -> str:
    digest = hashlib.sha256()
    for part in parts:
        digest.update(part)
    return digest.hexdigest()


def with_digests(rearranged: DataFrame) -> DataFrame:
    """``rearranged`` (of :func:`fill_in_middle`) with the SHA-256 digests of the new text and of
    the original one restored from it, in place of the text."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = Frames()
        for batch in batches:
            new, old = [], []
            for form, output in zip(batch.column("form").to_pylist(), batch.column("output").to_pylist()):
                new.append(_digest(map(codec.open, output)))
                old.append(_digest(restored(form, output, codec)))
            kept = batch.drop_columns(["output"])
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(new, pa.string()), pa.array(old, pa.string())],
                [*kept.schema.names, "output_sha256", "restored_sha256"],
            )

    kept = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rearranged.schema if f.name != "output")
    return rearranged.mapInArrow(read, f"{kept}, output_sha256 string, restored_sha256 string")


def document_infills(spark: SparkSession, folder: str) -> DataFrame:
    """Fill-in-the-middle form, sizes and digests of every text in the ``documents`` table in
    ``folder``. The frames are kept as a table of their own, from which cuts are made."""
    docs = spark.read.parquet(join_path(folder, "documents.parquet"))
    return with_digests(fill_in_middle(materialize(store_texts(docs), "text-frames")))
