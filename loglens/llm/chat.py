"""Chat logs to training texts, without the snapshots that a longer log repeats.

Chat services log a conversation after every turn, so one exchange appears as a series of
growing snapshots. A snapshot is dropped when another conversation begins with all its
turns. To find them, every turn gets the digest of the conversation up to it; a
conversation is maximal when no other one passes through the digest of its last turn.
Everything runs as built-in Spark functions.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.session import join_path

TURN_TEMPLATE = "<|im_start|>{role}\n{text}<|im_end|>\n"


def prefix_digests(turns: DataFrame) -> DataFrame:
    """Each turn of (conv_id, turn, role, text) with ``at``, its place in the conversation
    from 1, and ``prefix``, a 128-bit digest of the conversation up to it.

    The digest is a running XOR of hashes of (place, role, text), so it is extended turn by
    turn and equal beginnings have equal digests."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    so_far = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = turns.withColumn("at", F.row_number().over(order))
    # NULL and empty values differ, and the two hashes differ in their seed column.
    parts = [F.col("at"), F.col("role").isNull(), F.col("role"), F.col("text").isNull(), F.col("text")]
    return placed.withColumn(
        "prefix",
        F.struct(
            F.bit_xor(F.xxhash64(F.lit(1), *parts)).over(so_far).alias("a"),
            F.bit_xor(F.xxhash64(F.lit(2), *parts)).over(so_far).alias("b"),
        ),
    )


def maximal_conversations(turns: DataFrame) -> DataFrame:
    """Ids of the conversations that no other conversation begins with, one id (the
    smallest) for each set of equal conversations. Columns: conv_id, n_turns."""
    marked = prefix_digests(turns)
    length = F.max("at").over(Window.partitionBy("conv_id"))
    marked = marked.select("conv_id", "at", "prefix", length.alias("n_turns"))
    last = F.col("at") == F.col("n_turns")
    ends = marked.where(last).groupBy("prefix").agg(F.min("conv_id").alias("conv_id"), F.max("n_turns").alias("n_turns"))
    passed = marked.where(~last).select("prefix").distinct()
    return ends.join(passed, "prefix", "left_anti").select("conv_id", "n_turns")


def without_markers(value: Column, template: str) -> Column:
    """``value`` with a blank in every marker of the template, such as ``< |im_end|>``, so that no
    text can open or close a turn."""
    for marker in dict.fromkeys(re.findall(r"<\|[^|]*\|>", template)):
        value = F.replace(value, F.lit(marker), F.lit(f"< {marker[1:]}"))
    return value


def render(turns: Column, template: str = TURN_TEMPLATE) -> Column:
    """One training text from an array of (role, text) turns. A role is kept on one line."""
    before, middle, after = (
        template[: template.index("{role}")],
        template[template.index("{role}") + 6 : template.index("{text}")],
        template[template.index("{text}") + 6 :],
    )
    value = lambda c: without_markers(F.coalesce(c, F.lit("")), template)
    role = lambda t: F.translate(value(t["role"]), "\r\n", "  ")
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit(before), role(t), F.lit(middle), value(t["text"]), F.lit(after))), ""
    )


def format_conversations(turns: DataFrame, template: str = TURN_TEMPLATE) -> DataFrame:
    """Rendered text of every maximal conversation: conv_id, n_turns, text.

    ``turns`` has conv_id, turn, role and text; other columns are not read. Exactly repeated
    rows count once. Turns are taken in order of (turn, role, text), NULL first. A NULL role
    or text is rendered as empty. Rows with a NULL conv_id belong to no conversation and are
    left out. An empty table gives no rows."""
    rows = turns.select("conv_id", "turn", "role", "text").where(F.col("conv_id").isNotNull()).distinct()
    kept = maximal_conversations(rows)
    # The join keeps only turns of maximal conversations, so only those are gathered.
    gathered = (
        rows.join(kept.select("conv_id"), "conv_id", "left_semi")
        .groupBy("conv_id")
        .agg(F.sort_array(F.collect_list(F.struct("turn", "role", "text"))).alias("turns"))
    )
    return gathered.select("conv_id", F.size("turns").cast("long").alias("n_turns"), render(F.col("turns"), template).alias("text"))


def chat_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Training texts of the ``conversations`` table in ``folder``, one per maximal
    conversation."""
    return format_conversations(spark.read.parquet(join_path(folder, "conversations.parquet")))
