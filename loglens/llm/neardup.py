"""Near-duplicate documents by the words they share, found with a forest of sorted MinHash
signatures and confirmed on whole shingle sets.

1. Every document is reduced to a digest of its set of word shingles and a MinHash signature.
   Documents with equal sets are one from here on.
2. The forest sorts the signatures several times, each time with their values in another
   order. Documents that agree in the leading values are neighbours there, and the more of them
   agree, the more values count. Neighbours whose whole signatures look similar are grouped; the
   bar is low enough to lose no real pair.
3. The texts of each group are read again and compared in full. A group that is larger than a
   block is compared around its centre and split by what few of its members share, until its parts
   fit into a block.
4. If such a group then still has several components, every pair of documents that can link two
   of them is compared too, so none is missed. Sets that share enough have one of their rarest
   shingles in common, which leaves few pairs.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loglens.llm.components import connected_components, smallest_connected
from loglens.llm.words import WordHashes, counted, hashed_words
from loglens.session import join_path, materialize

SHINGLE_WORDS = 5
PERCENT = 80
SIGNATURE = 64
TREES = 20
# Leading values that neighbours share at least, and how many values a sort order compares.
LEAST_DEPTH, DEPTH = 4, 12
# Signatures of a pair at the threshold differ from its similarity by more than this about
# once in a hundred thousand times.
SIGNATURE_MARGIN = 0.2
BLOCK = 512
# So many members of a large group, on average, tell which shingles are usual in it: those
# that at least one in USUAL of them has.
SAMPLE, USUAL = 128, 16
# Without the usual shingles, signatures of a pair to be linked agree in this share of their values, or
# both are near the group's centre. Other members' signatures agree in almost none.
UNUSUAL_SHARE = 10 / SIGNATURE
# One in so many places of a block is for the members nearest to the centre of a large group,
# with which all its members are compared.
CENTRAL = 16
# How often a group may be split again.
SPLITS = 4

_A, _B = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F)


def shingles(text: str | None, words: int, hashes: WordHashes) -> np.ndarray:
    """Sorted distinct 64-bit hashes of a text's runs of ``words`` words, A-Z in lower case;
    of all its words when there are fewer; none for a NULL or blank text."""
    values = hashed_words(text, hashes)
    if not len(values):
        return values
    width = min(words, len(values))
    mixed = np.full(len(values) - width + 1, width, "u8")
    for k in range(width):
        mixed = (mixed ^ values[k : len(values) - width + 1 + k]) * _A
        mixed ^= mixed >> np.uint64(29)
        mixed *= _B
        mixed ^= mixed >> np.uint64(32)
    return counted(mixed)[0]


def signature(shingle_set: np.ndarray, multipliers: np.ndarray) -> np.ndarray:
    """16 bits of the smallest value of the set under each of many hash functions."""
    smallest = np.full(len(multipliers), np.iinfo("u8").max, "u8")
    for start in range(0, len(shingle_set), 2048):
        part = shingle_set[start : start + 2048]
        smallest = np.minimum(smallest, (multipliers[:, None] * part).min(axis=1))
    # The smallest value has few leading bits, so the kept ones come from a mixed copy.
    return ((smallest * _B) >> np.uint64(48)).astype(">u2")


def _digest(shingle_set: np.ndarray) -> bytes:
    return hashlib.blake2b(shingle_set.tobytes(), digest_size=16).digest()


def _multipliers() -> np.ndarray:
    return np.random.default_rng(7).integers(1, 1 << 63, SIGNATURE, dtype="u8") * np.uint64(2) + np.uint64(1)


def _tree_orders() -> np.ndarray:
    """For each tree, the signature values it sorts by."""
    rng = np.random.default_rng(11)
    return np.stack([rng.permutation(SIGNATURE)[:DEPTH] for _ in range(TREES)])


def sketch(docs: DataFrame, words: int) -> DataFrame:
    """doc_id, n_shingles, content (digest of the shingle set, NULL if empty), signature."""
    multipliers = _multipliers()

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            sets = (shingles(text.as_py(), words, hashes) for text in batch.column(1))
            rows = [
                (len(s), _digest(s), signature(s, multipliers).tobytes())
                if len(s)
                else (0, None, None)
                for s in sets
            ]
            sizes, contents, signatures = zip(*rows) if rows else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0), pa.array(sizes, pa.int64()), pa.array(contents, pa.binary()),
                    pa.array(signatures, pa.binary()),
                ],
                ["doc_id", "n_shingles", "content", "signature"],
            )

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(reduce, f"doc_id {kind}, n_shingles long, content binary, signature binary")


def _joined(ids: np.ndarray, linked: np.ndarray) -> pd.DataFrame:
    """Each row that is connected to an earlier one, with the first of its component."""
    first = smallest_connected(linked)
    later = np.flatnonzero(first != np.arange(len(first)))
    return pd.DataFrame({"a": ids[later], "b": ids[first[later]]})


def _in_trees(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A row (within, tree, key) for every signature and tree."""
    orders = _tree_orders()
    for batch in batches:
        values = np.frombuffer(b"".join(batch["signature"]), ">u2").reshape(-1, SIGNATURE)
        for tree, order in enumerate(orders):
            raw, step = values[:, order].tobytes(), 2 * DEPTH
            yield pd.DataFrame(
                {
                    "within": batch["within"],
                    "tree": tree,
                    "key": [raw[i * step : (i + 1) * step] for i in range(len(values))],
                    "id": batch["id"],
                    "check": [bytes(v) for v in values.astype("u1")],
                }
            )


def regions(shared: np.ndarray, start: int, end: int, depth: int, block: int) -> Iterator[tuple[int, int]]:
    """Cut sorted rows, of which each shares ``shared`` leading values with the one before, into
    regions of up to ``block`` rows. All rows given share ``depth`` values. Only where they are too
    many does one more value count, so the depth follows from how many rows agree. Rows that
    agree in all values stay together."""
    if end - start <= block or depth == DEPTH:
        yield start, end
        return
    changes = start + 1 + np.flatnonzero(shared[start + 1 : end] <= depth)
    begin = start
    for first, last in pairwise([start, *changes.tolist(), end]):
        if last - begin > block:
            if first > begin:
                yield begin, first
            begin = first
            if last - first > block:
                yield from regions(shared, first, last, depth + 1, block)
                begin = last
    if begin < end:
        yield begin, end


def _similar_neighbours(least: float, least_depth: int, block: int):
    """In a partition sorted by group, tree and key, join rows of a region whose signatures agree
    in at least ``least`` of their values."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held = None
        for batch in batches:
            rows = batch if held is None else pd.concat([held, batch], ignore_index=True)
            order = np.stack([rows["within"].to_numpy(), rows["tree"].to_numpy()])
            keys = np.frombuffer(b"".join(rows["key"]), ">u2").reshape(-1, DEPTH)
            # The longest common prefix of each row's key and the one before.
            differ = np.concatenate([keys[1:] != keys[:-1], np.ones((len(rows) - 1, 1), bool)], axis=1)
            shared = np.concatenate([[-1], np.where((order[:, 1:] != order[:, :-1]).any(axis=0), -1, differ.argmax(axis=1))])
            ids = rows["id"].to_numpy()
            bounds = [*np.flatnonzero(shared < least_depth).tolist(), len(rows)]
            for first, last in pairwise(bounds):
                for start, end in regions(shared, first, last, least_depth, block):
                    if end - start < 2:
                        continue
                    checks = np.frombuffer(b"".join(rows["check"].iloc[start:end]), "u1").reshape(-1, SIGNATURE)
                    # Only rows that agree in the whole key can be more than a block.
                    for at in range(0, max(1, end - start - block // 2), block // 2):
                        part = checks[at : at + block]
                        alike = np.zeros((len(part), len(part)), "u1")
                        for value in part.T:
                            alike += value[:, None] == value[None, :]
                        yield _joined(ids[start + at : start + at + block], alike >= least * SIGNATURE)
            # The last region may go on in the next batch.
            held = rows.iloc[max(bounds[-2], len(rows) - block) :]

    return compare


def _similar_groups(signatures: DataFrame, least: float, least_depth: int, block: int) -> DataFrame:
    """Components of signatures (within, id, signature) that the forest finds alike: id, component.
    Only signatures with equal ``within`` are compared."""
    kind = signatures.schema["id"].dataType.simpleString()
    order = ["within", "tree", "key"]
    similar = (
        signatures.mapInPandas(_in_trees, f"within long, tree int, key binary, id {kind}, check binary")
        # Neighbours stay in one task, into however many tasks the rows are dealt.
        .repartitionByRange("within", "tree", F.substring("key", 1, 2 * least_depth))
        .sortWithinPartitions(*order)
        .mapInPandas(_similar_neighbours(least, least_depth, block), f"a {kind}, b {kind}")
    )
    return connected_components(similar)


def intersections(sets: list[np.ndarray]) -> np.ndarray:
    """Sizes of all pairwise intersections of a block of sets."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    values, which, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A value of a single set is in no intersection but its own.
    shared = counts > 1
    column = np.cumsum(shared) - 1
    keep = shared[which]
    owner, which = owner[keep], column[which[keep]]
    order = np.argsort(which, kind="stable")
    owner, which = owner[order], which[order]
    sizes = np.zeros((len(sets), len(sets)))
    for start in range(0, int(shared.sum()), 4096):
        low, high = np.searchsorted(which, [start, start + 4096])
        held = np.zeros((len(sets), min(4096, int(shared.sum()) - start)), "f4")
        held[owner[low:high], which[low:high] - start] = 1
        sizes += held @ held.T
    np.fill_diagonal(sizes, [len(s) for s in sets])
    return sizes


class _Held(NamedTuple):
    group: tuple
    id: int
    shingles: np.ndarray


def _confirm(words: int, percent: int, block: int):
    """In a partition sorted by group and order, compare the whole sets of a group's rows."""

    def links(rows: list[_Held]) -> pd.DataFrame:
        sizes = intersections([row.shingles for row in rows])
        own = np.diag(sizes)
        union = own[:, None] + own[None, :] - sizes
        return _joined(np.array([row.id for row in rows]), 100 * sizes >= percent * union)

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        held: list[_Held] = []
        fresh = 0
        for batch in batches:
            for row in batch.itertuples(index=False):
                found = shingles(row.text, words, hashes)
                if _digest(found) != row.content:
                    continue  # another document with this id
                group = (row.split, row.component, row.part)
                if held and (held[-1].group != group or len(held) == block):
                    if fresh and len(held) > 1:
                        yield links(held)
                    # Half of a full block meets the next rows of its group too.
                    held, fresh = (held[block // 2 :] if held[-1].group == group else []), 0
                held.append(_Held(group, row.id, found))
                fresh += 1
        if fresh and len(held) > 1:
            yield links(held)

    return compare


_SHARES = np.dtype([("shingle", "u8"), ("share", "f4")])


def _usual_shingles(words: int):
    """The shingles that many of a group's sampled members have, with their shares, as one row."""

    def count(rows: pd.DataFrame) -> pd.DataFrame:
        hashes = WordHashes()
        sets = [found for t, c in zip(rows["text"], rows["content"]) if _digest(found := shingles(t, words, hashes)) == c]
        values, counts = counted(np.concatenate([np.zeros(0, "u8"), *sets]))
        often = counts * USUAL >= max(len(sets), 2 * USUAL)
        usual = np.empty(int(often.sum()), _SHARES)
        usual["shingle"], usual["share"] = values[often], counts[often] / max(len(sets), 1)
        return pd.DataFrame({"component": rows["component"].iloc[:1], "usual": [usual.tobytes()]})

    return count


def _unusual_signatures(words: int, percent: int):
    """In a partition sorted by group, with the group's usual shingles before its members: each
    member's distance from the group's centre, the signature of its other shingles, if any, and
    its leading shingles.

    All members of a group have their shingles in one order, the unusual ones first. Two sets
    that share ``percent`` of their union have one in common among the leading shingles."""
    multipliers = _multipliers()

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        usual = np.zeros(0, _SHARES)
        for batch in batches:
            rows = []
            for row in batch.itertuples(index=False):
                if not row.member:
                    usual = np.frombuffer(row.content, _SHARES)
                    continue
                found = shingles(row.text, words, hashes)
                if _digest(found) != row.content:
                    continue  # another document with this id
                held = np.isin(usual["shingle"], found, assume_unique=True)
                # Up to a constant, the mean number of shingles that only one of it and another member has.
                distance = len(found) - 2 * float(usual["share"][held].sum())
                unusual = np.setdiff1d(found, usual["shingle"][held], assume_unique=True)
                own = signature(unusual, multipliers).tobytes() if len(unusual) else None
                common = usual[held]
                common = common["shingle"][np.lexsort([common["shingle"], common["share"]])]
                leading = np.concatenate([unusual, common])[: len(found) * (100 - percent) // 100 + 1]
                rows.append((row.component, row.id, row.content, distance, own, len(found), leading.view("i8")))
            if rows:
                yield pd.DataFrame(rows, columns=["component", "id", "content", "distance", "signature", "size", "leading"])

    return reduce


def _without_usual(texts: DataFrame, large: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """Members of large groups with their distance from the centre, the signatures of the
    shingles that are not usual there, their number of shingles and the leading ones.

    A group is dealt in parts of about a block, each with a copy of its usual shingles."""
    kind = large.schema["id"].dataType.simpleString()
    members = texts.join(large, texts["doc_id"] == large["id"])
    usual = materialize(
        members.where(F.pmod(F.xxhash64("id"), F.col("n")) < SAMPLE)
        .select("component", "content", "text")
        .groupBy("component")
        .applyInPandas(_usual_shingles(words), f"component {kind}, usual binary"),
        "usual-shingles",
    )
    parts = F.ceil(F.col("n") / block)
    copies = usual.join(large.select("component", "n").distinct(), "component").select(
        "component", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)).alias("part"), F.lit(False).alias("member"),
        F.col("component").alias("id"), F.col("usual").alias("content"), F.lit(None).cast("string").alias("text"),
    )
    part = F.pmod(F.xxhash64("id", F.lit(1)), parts).alias("part")
    return materialize(
        members.select("component", part, F.lit(True).alias("member"), "id", "content", "text")
        .unionByName(copies)
        .repartition("component", "part")
        .sortWithinPartitions("component", "part", "member")
        .mapInPandas(
            _unusual_signatures(words, percent),
            f"component {kind}, id {kind}, content binary, distance double, signature binary, size long, leading array<long>",
        ),
        "unusual-signatures",
    )


def _in_orders(rows: DataFrame) -> DataFrame:
    """Each row once for every tree, with its place in that order."""
    orders = _tree_orders()
    values = [F.concat(*[F.substring("signature", int(2 * i + 1), 2) for i in order]) for order in orders]
    rows = rows.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(TREES - 1))))
    # Equal keys would stay in one task, so each ends with the id.
    key = F.concat(F.get(F.array(*values), F.col("tree")), F.unhex(F.hex(F.xxhash64("id"))))
    return rows.select("component", F.col("tree").cast("long").alias("part"), key.alias("key"), "id", "content")


def _around_centres(members: DataFrame, sizes: DataFrame, block: int) -> DataFrame:
    """Large groups in parts that fit into a block, each with the members nearest to the centre.

    A pair that shares no unusual shingles is linked because both are near the centre, and then a
    member that is nearer still is linked to both."""
    sized = members.join(sizes, "component").withColumn("parts", F.ceil(F.col("n") * 4 / (3 * block)))
    nearest = Window.partitionBy("component").orderBy("distance", "id")
    central = sized.withColumn("place", F.row_number().over(nearest)).where(F.col("place") <= max(1, block // CENTRAL))
    copies = central.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    dealt = sized.join(central.select("id"), "id", "left_anti").withColumn("part", F.pmod(F.xxhash64("id", F.lit(2)), F.col("parts")))
    columns = ["component", "part", F.lit(b"").alias("key"), "id", "content"]
    return copies.select(*columns).unionByName(dealt.select(*columns))


def _groups_to_compare(
    members: DataFrame, texts: DataFrame, words: int, percent: int, block: int
) -> tuple[DataFrame, DataFrame | None]:
    """Deal members (component, id, content, signature) into groups whose texts are compared whole:
    split, component, part, key, id, content. Also the members of groups larger than a block, if
    there are any, for :func:`_links_left`.

    What all members of a large group share says little about who belongs together there. So it
    is compared around its centre, and split by signatures of only those shingles that few
    members have. Groups that are still large are split again. One that doesn't fall apart, such as a
    long series of versions, is compared in windows along the sort orders in the end. This links
    most of a large group at little cost, but not for certain all."""
    dealt, whole = [], None
    for split in range(SPLITS + 1):
        sizes = materialize(members.groupBy("component").agg(F.count(F.lit(1)).alias("n")), "group-sizes")
        sized = members.join(sizes, "component")
        fits = F.col("n") <= block
        small = sized.where(fits & (F.col("n") > 1))
        dealt.append((2 * split, small.select("component", F.lit(0).cast("long").alias("part"), F.lit(b"").alias("key"), "id", "content")))
        if sizes.where(~fits).isEmpty():
            break
        large = materialize(sized.where(~fits), "large-groups")
        if split == SPLITS:
            dealt.append((2 * split + 1, _in_orders(large)))
            break
        unusual = _without_usual(texts, large.drop("signature"), words, percent, block)
        whole = unusual if whole is None else whole
        dealt.append((2 * split + 1, _around_centres(unusual, sizes, block)))
        apart = unusual.where("signature IS NOT NULL")
        within = F.xxhash64("component").alias("within")
        groups = _similar_groups(apart.select(within, "id", "signature"), UNUSUAL_SHARE, 1, block)
        members = materialize(apart.select("id", "content", "signature").join(groups, "id"), "split-groups")
    parts = [part.select(F.lit(split).alias("split"), "*") for split, part in dealt]
    return materialize(reduce(DataFrame.unionByName, parts), "group-members"), whole


def _confirm_pairs(words: int, percent: int):
    """In a partition sorted by first document and part, with that document before the others of
    its part: the others that it is linked with."""

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        hashes = WordHashes()
        first = np.zeros(0, "u8")
        for batch in batches:
            linked = []
            for row in batch.itertuples(index=False):
                found = shingles(row.text, words, hashes)
                if _digest(found) != row.content:
                    continue  # another document with this id
                if not row.other:
                    first = found
                    continue
                shared = len(np.intersect1d(first, found, assume_unique=True))
                if 100 * shared >= percent * (len(first) + len(found) - shared):
                    linked.append((row.a, row.id))
            yield pd.DataFrame(linked, columns=["a", "b"])

    return compare


def _links_left(large: DataFrame, confirmed: DataFrame, texts: DataFrame, words: int, percent: int, block: int) -> DataFrame:
    """All links (a, b) between different confirmed components (id, component) of one large group.

    Sets of x and y shingles are linked if they share at least s = percent * (x + y) / (100 + percent).
    In whatever order, two sets that do share one among the first x - s + 1 and y - s + 1. Of the
    smaller set, that is no more than the first x - 2 * percent * x / (100 + percent) + 1. There, most
    members of a large group only have shingles that are unusual in it."""
    kind = large.schema["id"].dataType.simpleString()
    own = F.coalesce(confirmed["component"], large["id"]).alias("own")
    members = large.join(confirmed, large["id"] == confirmed["id"], "left").select(
        large["component"].alias("within"), large["id"], "content", "size", "leading", own
    )
    parted = members.groupBy("within").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    members = materialize(members.join(parted.select("within"), "within").dropDuplicates(["id"]), "parted-groups")
    leading = members.select("within", "id", "own", "size", F.posexplode("leading").alias("place", "shingle"))
    # A shingle of one component alone links nothing.
    several = leading.groupBy("within", "shingle").agg(F.min("own").alias("low"), F.max("own").alias("high")).where("low < high")
    leading = materialize(leading.join(several.select("within", "shingle"), ["within", "shingle"]), "leading-shingles")
    enough = f"{percent} * (x.size + y.size)"
    smaller = leading.where(f"place * {100 + percent} <= size * {100 - percent}")
    pairs = materialize(
        smaller.alias("x")
        .join(leading.alias("y"), F.expr(
            "x.within = y.within AND x.shingle = y.shingle AND x.own != y.own "
            "AND (x.size < y.size OR x.size = y.size AND x.id < y.id) "
            f"AND (x.size - x.place) * {100 + percent} >= {enough} AND (y.size - y.place) * {100 + percent} >= {enough}"
        ))
        .select(F.col("x.id").alias("a"), F.col("y.id").alias("id"))
        .distinct(),
        "pairs-left",
    )
    # A document with very many others meets them in several parts.
    parts = pairs.groupBy("a").agg(F.ceil(F.count(F.lit(1)) / block).alias("parts"))
    others = pairs.join(parts, "a").select("a", F.pmod(F.xxhash64("id"), F.col("parts")).alias("part"), "id", F.lit(True).alias("other"))
    firsts = others.select("a", "part", F.col("a").alias("id"), F.lit(False).alias("other")).distinct()
    rows = others.unionByName(firsts).join(members.select("id", "content"), "id")
    return (
        texts.join(rows, texts["doc_id"] == rows["id"])
        .select("a", "part", "other", "id", "content", "text")
        .repartition("a", "part")
        .sortWithinPartitions("a", "part", "other")
        .mapInPandas(_confirm_pairs(words, percent), f"a {kind}, b {kind}")
    )


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
    block: int = BLOCK,
) -> DataFrame:
    """Component of every document: doc_id, n_shingles, component_id, kept.

    Two documents are linked when their sets of ``words``-word shingles share at least
    ``percent`` of their union. A component's id is its smallest document id, and that
    document is kept. A NULL or blank text has no shingles and is linked with nothing. Repeated
    rows and documents with equal sets are linked; a NULL id never names a component. Other
    columns are not read, and an empty table gives no rows. Groups of up to ``block`` similar
    documents are compared whole."""
    texts = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))
    sketches = materialize(sketch(texts, words), "sketches")
    distinct = materialize(
        sketches.where("content IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("content")
        .agg(F.min("doc_id").alias("id"), F.first("signature").alias("signature")),
        "distinct-sets",
    )
    kind = distinct.schema["id"].dataType.simpleString()
    signatures = distinct.select(F.lit(0).cast("long").alias("within"), "id", "signature")
    groups = _similar_groups(signatures, percent / 100 - SIGNATURE_MARGIN, LEAST_DEPTH, block)
    # All texts are moved once, whatever their number; from here on, only those of groups are read.
    grouped = texts.join(groups.select("id").hint("shuffle_hash"), texts["doc_id"] == F.col("id"))
    texts = materialize(grouped.select("doc_id", "text"), "grouped-texts")
    members, large = _groups_to_compare(groups.join(distinct, "id"), texts, words, percent, block)
    order = ["split", "component", "part", "key"]
    links = (
        texts.join(members, texts["doc_id"] == members["id"])
        .select(*order, "id", "content", "text")
        .repartitionByRange(*order)
        .sortWithinPartitions(*order, "id")
        .mapInPandas(_confirm(words, percent, block), f"a {kind}, b {kind}")
    )
    confirmed = connected_components(links)
    if large is not None:
        left = _links_left(large, confirmed, texts, words, percent, block)
        confirmed = connected_components(confirmed.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(left))
    named = materialize(
        distinct.select("content", "id").join(confirmed, "id", "left").select(
            "content", F.coalesce("component", "id").alias("component_id")
        ),
        "set-components",
    )
    component = F.coalesce("component_id", "doc_id")
    return sketches.join(named, "content", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.coalesce(F.col("doc_id") == component, F.lit(False)).alias("kept"),
    )


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicates in the ``documents`` table in ``folder``, on sets of three-word
    shingles that share at least 85 percent."""
    return near_duplicates(spark.read.parquet(join_path(folder, "documents.parquet")), words=3, percent=85)


def drop_near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    words: int = SHINGLE_WORDS,
    percent: int = PERCENT,
) -> DataFrame:
    """``docs`` with one document left of each component, all columns as given. Exactly
    repeated rows leave one; rows with a NULL id stay, since nothing names them."""
    found = near_duplicates(docs, id_column, text_column, words, percent)
    # Of different texts with one id, none goes while one of them has to stay.
    kept = found.where("doc_id IS NOT NULL").groupBy("doc_id").agg(F.max("kept").alias("kept"))
    dropped = materialize(kept.where("NOT kept").select("doc_id"), "dropped-documents")
    left = docs.join(dropped, docs[id_column] == dropped["doc_id"], "left_anti")
    return left.dropDuplicates([id_column, text_column])
