"""Write web pages to compressed WARC archives and read chosen records back by byte range.

Every record is a gzip member of its own, so it can be read without the rest of its archive. The
index has each record's archive, offset, length, URL and digest. Readers sort the index rows they
want by offset and fetch neighbouring records with one read.

Of pages with equal content, the one with the largest id is a ``response`` record with the
payload, and each other page is a ``revisit`` record that refers to it.
"""

from __future__ import annotations

import datetime as dt
import gzip
import uuid
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyarrow import fs as files
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.session import join_path, materialize, new_work_path

RESPONSE, REVISIT = "response", "revisit"
ARCHIVE_BYTES = 64 << 20
# Records at most this far apart are fetched with one read, up to the given size.
READ_GAP_BYTES, READ_BYTES = 64 << 10, 8 << 20
IDENTICAL = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"

_BASE32_DIGITS, _BASE32 = "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"

SEPARATOR = b"\r\n\r\n"

INDEX = pa.schema([
    ("page_id", pa.int64()), ("url", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
    ("record_type", pa.string()), ("refers_to", pa.int64()), ("archive", pa.string()), ("offset", pa.int64()), ("length", pa.int64()),
])
INDEX_COLUMNS = (
    "page_id long, url string, payload_digest string, payload_bytes long, record_type string, refers_to long, "
    "archive string, offset long, length long"
)


def base32_sha1(payload: Column) -> Column:
    """SHA-1 digest in upper-case base32, as WARC headers carry it. Five hexadecimal digits
    make four base32 digits."""
    digest = F.sha1(payload)
    parts = [F.lpad(F.conv(F.substring(digest, at, 5), 16, 32), 4, "0") for at in range(1, 41, 5)]
    return F.translate(F.concat(*parts), _BASE32_DIGITS, _BASE32)


def warc_record(row: dict, payload: bytes, date: str) -> bytes:
    """One record of a page; a revisit has no payload."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {row['payload_bytes']}\r\n\r\n".encode()
    revisit = row["record_type"] == REVISIT
    body = http if revisit else http + payload
    # A line break in a URL would end its header line.
    url = row["url"] and row["url"].replace("\r", "%0D").replace("\n", "%0A")
    named = lambda page: None if page is None else f"<urn:page:{page}>"
    fields = {
        "WARC-Type": row["record_type"], "WARC-Record-ID": named(row["page_id"]), "WARC-Date": date, "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{row['payload_digest']}", "WARC-Refers-To": named(row["refers_to"]),
        "WARC-Profile": IDENTICAL if revisit else None,
        "Content-Type": "application/http; msgtype=response", "Content-Length": len(body),
    }
    lines = "".join(f"{name}: {value}\r\n" for name, value in fields.items() if value is not None)
    return b"WARC/1.0\r\n" + lines.encode() + b"\r\n" + body + SEPARATOR


def open_folder(folder: str) -> tuple[files.FileSystem, str]:
    """Arrow's file system for a folder, and the folder's path in it."""
    if "://" not in folder and not folder.startswith("file:"):
        folder = f"file://{folder}"
    for hadoop_name in ("s3a://", "s3n://"):
        folder = folder.replace(hadoop_name, "s3://", 1) if folder.startswith(hadoop_name) else folder
    return files.FileSystem.from_uri(folder)


def _write(folder: str, date: str):
    """Write the archives of a partition sorted by archive and page, in which the id of the stored
    page comes before the rows of each page and digest. Gives the index rows."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, root = open_folder(folder)
        archive = name = out = stored = None
        for batch in batches:
            rows = []
            for number, page_id, digest, stored_id, url, payload in zip(*batch.columns):
                if not payload.is_valid:
                    stored = stored_id.as_py()
                    continue
                if number != archive:
                    if out:
                        out.close()
                    # A task that is run again writes files of new names, and only the index rows of the
                    # attempt that Spark keeps are in the index.
                    archive, name = number, f"{number.as_py():06d}-{uuid.uuid4().hex}.warc.gz"
                    out = system.open_output_stream(f"{root}/{name}", compression=None)
                payload, page = payload.as_py(), page_id.as_py()
                response = page == stored
                row = {
                    "page_id": page, "url": url.as_py(), "payload_digest": digest.as_py(), "payload_bytes": len(payload),
                    "record_type": RESPONSE if response else REVISIT, "refers_to": None if response else stored,
                }
                member = gzip.compress(warc_record(row, payload, date), mtime=0)
                rows.append({**row, "archive": name, "offset": out.tell(), "length": len(member)})
                out.write(member)
            yield pa.RecordBatch.from_pylist(rows, INDEX)
        if out:
            out.close()

    return write


def write_archives(
    pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, date: str | None = None
) -> DataFrame:
    """Archive ``pages`` (page_id, url, html) under ``folder``, one record for each row, and return
    the index, which is kept there too. ``date`` is the capture time in ISO 8601, now if not given.

    A NULL html is an empty payload, and empty payloads are equal like any others. A NULL url
    leaves out the header line. All rows with the id of the stored page are responses. A NULL id
    counts as the smallest, an empty table gives an empty index, and other columns are not read.

    Pages are dealt to archives by id, so copies of one page are spread over all archives, and
    every payload is moved once."""
    spark = pages.sparkSession
    date = date or dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%SZ")
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), base32_sha1(payload).alias("payload_digest"), "url", payload.cast("binary").alias("payload"))
    facts = materialize(rows.select("page_id", "payload_digest", F.octet_length("payload").cast("long").alias("size")), "page-facts")
    archives = (facts.agg(F.sum("size")).first()[0] or 0) // archive_bytes + 1
    largest = facts.groupBy("payload_digest").agg(F.max("page_id").alias("stored"))
    verdicts = facts.select("page_id", "payload_digest").distinct().join(largest, "payload_digest").select(
        "page_id", "payload_digest", "stored", F.lit(None).cast("string").alias("url"), F.lit(None).cast("binary").alias("payload")
    )
    system, root = open_folder(folder)
    system.create_dir(f"{root}/archives", recursive=True)
    order = ["archive", "page_id", "payload_digest"]
    index = (
        verdicts.unionByName(rows.withColumn("stored", F.lit(None).cast("long")))
        .select(F.pmod(F.xxhash64("page_id"), F.lit(archives)).alias("archive"), "page_id", "payload_digest", "stored", "url", "payload")
        .repartition(archives, "archive")
        .sortWithinPartitions(*order, F.col("payload").isNotNull())
        .mapInArrow(_write(join_path(folder, "archives"), date), INDEX_COLUMNS)
    )
    index.write.parquet(join_path(folder, "index"))
    return spark.read.parquet(join_path(folder, "index"))


def _ranges(offsets: list[int], lengths: list[int]) -> Iterator[tuple[int, int]]:
    """Runs [first, last) of sorted records that are fetched with one read."""
    first = 0
    for i in range(1, len(offsets) + 1):
        if (
            i == len(offsets)
            or offsets[i] - (offsets[i - 1] + lengths[i - 1]) > READ_GAP_BYTES
            or offsets[i] + lengths[i] - offsets[first] > READ_BYTES
        ):
            yield first, i
            first = i


def parse_record(record: bytes) -> dict:
    """Header fields and payload of one record."""
    head, _, body = record.partition(b"\r\n\r\n")
    http, _, payload = body.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in (head + b"\r\n" + http).decode().split("\r\n") if ": " in line)
    named = lambda value: int(value[len("<urn:page:") : -1]) if value else None
    revisit = fields["WARC-Type"] == REVISIT
    return {
        "page_id": named(fields.get("WARC-Record-ID")),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": named(fields.get("WARC-Refers-To")),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:"),
        # The HTTP header comes last, so its length of the payload is the one that stays.
        "payload_bytes": int(fields["Content-Length"]),
        "payload": None if revisit else payload.removesuffix(SEPARATOR),
    }


RECORD_SCHEMA = (
    "page_id long, url string, record_type string, refers_to long, payload_digest string, payload_bytes long, "
    "payload binary"
)


def read_records(index: DataFrame, folder: str) -> DataFrame:
    """Fetch the records of the given index rows (archive, offset, length) from the archives under
    ``folder``: page_id, url, record_type, refers_to, payload_digest, payload_bytes, payload (NULL
    for revisits)."""

    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, root = open_folder(join_path(folder, "archives"))
        for batch in batches:
            for archive, rows in batch.groupby("archive", sort=False):
                offsets, lengths = rows["offset"].tolist(), rows["length"].tolist()
                with system.open_input_file(f"{root}/{archive}") as source:
                    for first, last in _ranges(offsets, lengths):
                        start = offsets[first]
                        block = source.read_at(offsets[last - 1] + lengths[last - 1] - start, start)
                        records = [
                            parse_record(gzip.decompress(block[offsets[i] - start : offsets[i] - start + lengths[i]]))
                            for i in range(first, last)
                        ]
                        yield pd.DataFrame(records).astype({"page_id": "Int64", "refers_to": "Int64"})

    wanted = index.select("archive", "offset", "length")
    # The index is small beside its archives, so Spark would read many archives in one task if it
    # chose the number of tasks.
    archives = wanted.agg(F.count_distinct("archive")).first()[0] or 1
    return (
        wanted.repartition(archives, "archive")
        .sortWithinPartitions("archive", "offset")
        .mapInPandas(fetch, RECORD_SCHEMA)
    )


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the ``pages`` table in ``folder`` and read every record back. Size and digest
    of a response are taken from the payload read, those of a revisit from its header."""
    target = new_work_path(spark, "archives")
    index = write_archives(spark.read.parquet(join_path(folder, "pages.parquet")), target)
    read = read_records(index, target)
    payload = F.col("payload")
    return read.select(
        "page_id",
        F.coalesce(F.octet_length(payload), F.col("payload_bytes")).cast("long").alias("payload_bytes"),
        F.coalesce(base32_sha1(payload), F.col("payload_digest")).alias("payload_digest"),
        "record_type",
        "refers_to",
    )
