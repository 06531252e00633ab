"""How much a cache in front of the site would answer, for every size of cache at once.

A cache of N pages that drops the page not asked for the longest answers a request if fewer than
N other pages were asked for since the same page was last requested. So one number per request,
its *distance*, decides every size.

With requests numbered 1, 2, 3 ... and ``prev`` the number of the last request for the same page
(0 if there is none), the distance of request i is the number of requests j < i with
``prev(j) < prev(i)``, less ``prev(i)``: each page asked for in between has exactly one request
there whose own ``prev`` lies further back. Those pairs are counted in blocks of numbers:

* j in the block of i: within one task per block;
* j in an earlier block, ``prev(j)`` in the block of ``prev(i)``: within one task per block;
* both in earlier blocks: running sums over the number of requests per pair of blocks.

Blocks hold at least the square root of all requests, so there are never more pairs of blocks
than requests, and no task holds more than a block.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loglens.session import materialize

# Least number of requests in a block.
LEAST_BLOCK = 1 << 18

# Spark's increasing ids hold the number of the task above this many bits.
_ROW_BITS = 33


def numbered(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` without the columns of ``order``, numbered 1, 2, 3 ... in that order as ``number``."""
    columns = [c for c in rows.columns if c not in order]
    placed = materialize(rows.orderBy(*order).select(*columns, F.monotonically_increasing_id().alias("place")), "ordered-rows")
    task = F.shiftright("place", _ROW_BITS).alias("task")
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy(task).agg(F.count(F.lit(1)).alias("n")).select(
        "task", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start")
    )
    row = F.col("place").bitwiseAND((1 << _ROW_BITS) - 1)
    return placed.withColumn("task", task).join(starts, "task").select(*columns, (F.col("start") + row + 1).alias("number"))


def earlier_smaller(values: np.ndarray) -> np.ndarray:
    """For each value, how many before it are smaller."""
    size = len(values)
    rank = np.empty(size, dtype=np.int64)
    # Of equal values the later gets the lower rank, so that it does not count the earlier ones.
    rank[np.lexsort((-np.arange(size), values))] = np.arange(size)
    found = np.zeros(size, dtype=np.int64)
    at = np.arange(size)  # places, grouped by the leading bits of their rank
    for bit in reversed(range(size.bit_length())):
        leading = rank[at] >> bit
        low = (leading & 1) == 0
        lows = np.cumsum(low)
        first = np.searchsorted(leading >> 1, leading >> 1)  # where the group of each place begins
        found[at] += np.where(low, 0, lows - (lows[first] - low[first]))
        at = at[np.argsort(leading, kind="stable")]
    return found


def _count_within(order: str, values: str) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def count(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(order)
        return block.assign(closer=block["closer"] + earlier_smaller(block[values].to_numpy()))

    return count


def _last_requests(requests: DataFrame, block: int) -> DataFrame:
    """Each request with the number of the last one for its page. The requests of a page are
    ordered per block, so a busy page is spread over all blocks."""
    placed = requests.withColumn("block", F.expr(f"number div {block}"))
    request = F.struct("number", "bytes")
    within = placed.select(
        "block", request.alias("request"), F.lag("number").over(Window.partitionBy("url", "block").orderBy("number")).alias("prev")
    ).where("prev IS NOT NULL")
    edges = placed.groupBy("url", "block").agg(F.min(request).alias("request"), F.max("number").alias("last"))
    by_block = Window.partitionBy("url").orderBy("block")
    across = edges.select("block", "request", F.coalesce(F.lag("last").over(by_block), F.lit(0)).alias("prev"))
    # Requests without an earlier one form a block of their own.
    prev_block = F.when(F.col("prev") == 0, -1).otherwise(F.expr(f"prev div {block}"))
    return within.unionByName(across).select("block", "request.*", "prev", prev_block.alias("prev_block"))


def _in_earlier_blocks(requests: DataFrame, last_block: int) -> DataFrame:
    """For each pair (block, prev_block): requests for which both are smaller."""
    pairs = requests.groupBy("block", "prev_block").agg(F.count(F.lit(1)).alias("n"))
    along = Window.partitionBy("block").orderBy("prev_block")
    running = pairs.select(
        "block", F.sum("n").over(along).alias("n"),
        F.sequence(F.col("prev_block") + 1, F.lead("prev_block", 1, last_block + 1).over(along)).alias("above"),
    ).select("block", F.explode("above").alias("prev_block"), "n", F.lit(False).alias("asked"))
    asked = pairs.where("prev_block >= 0").select("block", "prev_block", F.lit(0).cast("long").alias("n"), F.lit(True).alias("asked"))
    earlier = Window.partitionBy("prev_block").orderBy("block").rangeBetween(Window.unboundedPreceding, -1)
    return running.unionByName(asked).withColumn("both", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("asked").select(
        "block", "prev_block", "both"
    )


def cache_sizing(requests: DataFrame, order: Sequence[str], least_block: int = LEAST_BLOCK) -> DataFrame:
    """Share of requests and bytes that a cache would answer, by the number of pages it holds:
    1, 2, 4 ... up to the first size that holds every page. Needs ``url``, ``bytes`` (NULL counts
    as 0) and the columns of ``order``, which say what was requested first. No requests give no
    rows. Columns: cache_urls, requests, hits, hit_share, hit_bytes."""
    spark = requests.sparkSession
    in_order = materialize(numbered(requests.select("url", "bytes", *order), order), "numbered-requests")
    total = in_order.count()
    block = max(least_block, math.isqrt(total) + 1)
    linked = materialize(_last_requests(in_order, block), "linked-requests")
    urls = linked.where("prev = 0").count()
    counted = linked.withColumn("closer", F.lit(0).cast("long"))
    counted = counted.groupBy("block").applyInPandas(_count_within("number", "prev"), counted.schema).where("prev > 0")
    counted = counted.groupBy("prev_block").applyInPandas(_count_within("prev", "block"), counted.schema)
    distance = F.col("closer") + F.col("both") - F.col("prev")
    hits = (
        counted.join(_in_earlier_blocks(linked, total // block), ["block", "prev_block"])
        .select(distance.alias("distance"), "bytes")
        # A cache of 2 to the power of the number of binary digits is the first that is larger.
        .groupBy(F.when(F.col("distance") == 0, 0).otherwise(F.length(F.bin("distance"))).cast("long").alias("id"))
        .agg(F.count(F.lit(1)).alias("hits"), F.sum("bytes").alias("hit_bytes"))
    )
    sizes = spark.range((urls - 1).bit_length() + 1 if total else 0)
    so_far = Window.orderBy("id").rowsBetween(Window.unboundedPreceding, 0)
    up_to = lambda column: F.coalesce(F.sum(column).over(so_far), F.lit(0))
    return sizes.join(hits, "id", "left").select(
        F.expr("shiftleft(1L, CAST(id AS INT))").alias("cache_urls"), F.lit(total).cast("long").alias("requests"),
        up_to("hits").alias("hits"), (up_to("hits") / total if total else F.lit(0.0)).alias("hit_share"),
        up_to("hit_bytes").alias("hit_bytes"),
    )
