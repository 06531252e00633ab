"""Near-duplicate embeddings, by several sorts along random projections.

Each pass gives every vector the signs of many random projections as one long code and sorts
by label and code. Vectors at a small angle mostly agree in the leading signs, so they lie
close together in the order. Each is compared with its neighbours in a window, and pairs that
any pass confirms are united into components. Links exist only inside a component, so the
exact number of links of each vector is then counted there, in blocks of bounded size.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, smallest_connected
from loglens.session import join_path, materialize

SIMILARITY = 0.98
PASSES = 16
CODE_BITS = 63
WINDOW = 256
BLOCK = 1024


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Unit vectors in double precision, one per row."""
    x = np.stack(vectors.to_numpy()).astype("f8")
    x /= np.abs(x).max(axis=1, keepdims=True)
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def usable(vector: Column) -> Column:
    """Whether a vector has a direction: no NULL, no non-finite component, not all zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


def _codes(passes: int):
    """Rows (pass, code) for every vector and pass."""

    def project(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        weights = 1 << np.arange(CODE_BITS - 1, -1, -1, dtype="i8")
        for batch in batches:
            for size, rows in batch.groupby(batch["vector"].map(len)):
                x = _matrix(rows["vector"])
                for k in range(passes):
                    planes = np.random.default_rng([k, size]).standard_normal((size, CODE_BITS))
                    yield rows.assign(size=size, nth=k, code=((x @ planes) > 0) @ weights)

    return project


def _neighbour_links(similarity: float):
    """Compare each row of a sorted partition with those before it in the window."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            for start in range(0, len(rows), WINDOW):
                window = rows.iloc[start : start + 2 * WINDOW]
                for _, same in window.groupby(["nth", "label", "size"], sort=False):
                    x = _matrix(same["vector"])
                    first = smallest_connected(x @ x.T >= similarity)
                    joined = np.flatnonzero(first != np.arange(len(first)))
                    ids = same["id"].to_numpy()
                    if len(joined):
                        yield pd.DataFrame({"a": ids[joined], "b": ids[first[joined]]})
            held = rows.iloc[-WINDOW:]

    return compare


def _count_links(similarity: float):
    """Links of each vector of one block to those of the other, copies included."""

    def count(group: pd.DataFrame) -> pd.DataFrame:
        left, right = group[group["side"] == 0], group[group["side"] == 1]
        if not len(right):
            linked = _matrix(left["vector"]) @ _matrix(left["vector"]).T >= similarity
            np.fill_diagonal(linked, True)
            return pd.DataFrame({"id": left["id"], "n": linked @ left["copies"].to_numpy()})
        if not len(left):
            return pd.DataFrame({"id": [], "n": []})
        linked = _matrix(left["vector"]) @ _matrix(right["vector"]).T >= similarity
        counts = [linked @ right["copies"].to_numpy(), linked.T @ left["copies"].to_numpy()]
        return pd.DataFrame({"id": pd.concat([left["id"], right["id"]]), "n": np.concatenate(counts)})

    return count


def _in_blocks(members: DataFrame) -> DataFrame:
    """Each vector once for every pair of blocks of its component that its own is part of."""
    sizes = materialize(members.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "component-sizes")
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = members.join(sizes, "component").withColumn("blocks", blocks)
    own = own.withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    met = own.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    return met.select(
        "component", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"),
        (F.col("own") > F.col("other")).cast("int").alias("side"), "id", "copies", "vector",
    )


def near_duplicate_vectors(
    vectors: DataFrame,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str = "label",
    similarity: float = SIMILARITY,
    passes: int = PASSES,
) -> DataFrame:
    """Links and component of every vector among those of its label: vec_id, n_links,
    component_id, kept (whether its id is its component's smallest).

    Two vectors are linked when their cosine is at least ``similarity``. Vectors that are NULL
    or zero or hold NULL or non-finite components, vectors without a label, and vectors of
    different sizes are linked with nothing. Every row counts as a vector of its own, also a
    repeated one; a NULL id is never a component's id. Other columns are not read.

    Equal vectors are compared once and counted as often as they occur. At an angle of 11.5
    degrees (cosine 0.98) a pass separates a pair only when many other vectors of the label lie
    between the two, so the chance that all passes do is very small."""
    rows = vectors.select(
        F.col(id_column).alias("id"), F.col(vector_column).alias("vector"), F.col(label_column).alias("label")
    )
    content = F.when(
        usable(F.col("vector")) & F.col("label").isNotNull(),
        F.struct(F.xxhash64(F.lit(1), "label", "vector").alias("x"), F.xxhash64(F.lit(2), "label", "vector").alias("y")),
    )
    rows = rows.withColumn("content", content)
    distinct = materialize(
        rows.where("content IS NOT NULL AND id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("id").alias("id"), F.count(F.lit(1)).alias("copies"), F.first("label").alias("label"),
             F.first("vector").alias("vector")),
        "distinct-vectors",
    )
    kinds = {f.name: f.dataType.simpleString() for f in distinct.schema}
    coded = distinct.select("id", "label", "vector").mapInPandas(
        _codes(passes),
        f"id {kinds['id']}, label {kinds['label']}, vector {kinds['vector']}, size int, nth int, code long",
    )
    order = ["nth", "label", "size", "code"]
    links = coded.repartitionByRange(*order).sortWithinPartitions(*order).mapInPandas(
        _neighbour_links(similarity), f"a {kinds['id']}, b {kinds['id']}"
    )
    components = materialize(connected_components(links), "vector-components")
    members = components.join(distinct, "id").select("component", "id", "copies", "vector")
    counted = (
        _in_blocks(members)
        .groupBy("component", "low", "high")
        .applyInPandas(_count_links(similarity), f"id {kinds['id']}, n long")
        .groupBy("id")
        .agg(F.sum("n").alias("n"))
    )
    known = distinct.select("content", "id", "copies").join(components, "id", "left").join(counted, "id", "left")
    known = materialize(
        known.select(
            "content", (F.coalesce("n", "copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")
        ),
        "vector-links",
    )
    return rows.select("id", "content").join(known, "content", "left").select(
        F.col("id").alias("vec_id"),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(False)).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the ``embeddings`` table in ``folder``."""
    return near_duplicate_vectors(spark.read.parquet(join_path(folder, "embeddings.parquet")))
