"""Reports on a site's pages: patterns of URLs, pages opened together, and where visitors end up."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.functions import timeparse as tp
from loglens.functions.request import page
from loglens.operators.sessions import page_views, visit_fragments
from loglens.session import materialize


def url_patterns(log: DataFrame, most: int = 50) -> DataFrame:
    """The site's URLs as patterns. Where more than ``most`` different segments follow the same
    beginning, they become ``*``. Columns: pattern, requests, urls (distinct paths).

    Each round decides one segment for all paths at once. Paths whose beginning is shared by no
    more than ``most`` of them keep their other segments, so a round is needed only for as long as
    many paths are alike. A segment that is itself ``*`` is written ``%2A``."""
    path = F.substring_index(page(F.col("request")), "?", 1)
    segments = F.transform(F.split(F.substring("path", 2, 1 << 30), "/", -1), lambda s: F.when(s == "*", "%2A").otherwise(s))
    counted = log.select(path.alias("path")).where(F.col("path").startswith("/")).groupBy("path").agg(
        F.count(F.lit(1)).alias("requests")
    )
    rest = materialize(counted.select(F.lit("").alias("pattern"), segments.alias("rest"), "requests"), "url-paths")
    done = []
    while not rest.isEmpty():
        # Counting per segment first spreads a beginning that most paths share.
        after = rest.groupBy("pattern", F.get("rest", F.lit(0)).alias("segment")).agg(F.count(F.lit(1)).alias("paths"))
        shared = after.groupBy("pattern").agg(F.count("segment").alias("segments"), F.sum("paths").alias("paths"))
        judged = rest.join(shared, "pattern")
        complete = (F.size("rest") == 0) | (F.col("paths") <= most)
        whole = F.concat_ws("/", F.array(F.col("pattern")), F.col("rest"))
        segment = F.when(F.col("segments") > most, F.lit("*")).otherwise(F.get("rest", F.lit(0)))
        step = materialize(
            judged.select(
                complete.alias("complete"),
                F.when(complete, whole).otherwise(F.concat("pattern", F.lit("/"), segment)).alias("pattern"),
                F.when(~complete, F.slice("rest", 2, 1 << 30)).alias("rest"),
                "requests",
            ),
            "url-patterns",
        )
        done.append(step.where("complete").select("pattern", "requests"))
        rest = step.where("NOT complete").drop("complete")
    patterns = rest.select("pattern", "requests")
    for part in done:
        patterns = patterns.unionByName(part)
    return patterns.groupBy("pattern").agg(F.sum("requests").alias("requests"), F.count(F.lit(1)).alias("urls"))


def pages_opened_together(log: DataFrame, gap: str = "30 minutes", least: int = 5, one_in: int = 1000) -> DataFrame:
    """Every set of two or more pages that at least ``least`` visits, and at least one visit in
    ``one_in``, contain. Needs the columns of :func:`~loglens.operators.sessions.page_views`.
    Columns: pages (in ascending order), visits, share.

    Only pages that enough visits contain are gathered per visit, so a visit that opens every page
    of a large site stays small."""
    views = materialize(page_views(log).withColumn("bucket", tp.hour_start(F.col("ts"))), "page-views")
    fragments = materialize(visit_fragments(views.withColumn("bytes", F.lit(0)), gap), "visit-fragments")
    visits = fragments.select("host", "visit").distinct().count()
    needed = max(least, -(-visits // one_in))
    # Few fragments of a host share an hour, so each view meets few of them.
    opened = materialize(
        views.join(fragments, ["host", "bucket"]).where(F.col("ts").between(F.col("start"), F.col("end")))
        .select("host", "visit", "path").distinct(),
        "pages-of-visits",
    )
    usual = opened.groupBy("path").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= needed).select("path")
    baskets = opened.join(usual, "path").groupBy("host", "visit").agg(F.collect_list("path").alias("pages"))
    baskets = materialize(baskets.select("pages"), "visit-pages")
    found = baskets.count()
    # The share is taken of the visits with a usual page; half a visit less keeps rounding harmless.
    sets = FPGrowth(itemsCol="pages", minSupport=min(1.0, (needed - 0.5) / max(found, 1))).fit(baskets).freqItemsets
    return sets.where(F.size("items") > 1).select(
        F.array_sort("items").alias("pages"), F.col("freq").alias("visits"), (F.col("freq") / F.lit(visits)).alias("share")
    )


def page_importance(moves: DataFrame, follow: float = 0.85, precision: float = 1e-3, rounds_per_table: int = 4) -> DataFrame:
    """Share of their steps that visitors spend on each page in the long run, if they follow a usual
    move with probability ``follow`` and open any page otherwise. ``moves`` has from_page, to_page
    and moves. Columns: page, importance.

    Each round adds the visitors who have followed one more move since they last opened any page.
    A page without moves onward sends its visitors to any page, which raises all pages alike, so it
    drops out when the shares are scaled to 1. Rounds end when the last one changes no page by
    more than ``precision``; what is left out is then less than seven times that."""
    out = moves.groupBy("from_page").agg(F.sum("moves").alias("all_moves"))
    links = materialize(
        moves.join(out, "from_page").select("from_page", "to_page", (follow * F.col("moves") / F.col("all_moves")).alias("part")),
        "page-links",
    )
    pages = links.select(F.explode(F.array("from_page", "to_page")).alias("page")).distinct()
    ranks = materialize(pages.select("page", F.lit(1.0).alias("rank"), F.lit(1.0).alias("fresh")), "page-ranks")
    while (ranks.agg(F.max(F.col("fresh") / F.col("rank"))).first()[0] or 0) > precision:
        for _ in range(rounds_per_table):
            sent = links.join(ranks, F.col("from_page") == F.col("page")).groupBy("to_page").agg(
                F.sum(F.col("part") * F.col("fresh")).alias("arrived")
            )
            arrived = F.coalesce("arrived", F.lit(0.0))
            ranks = ranks.join(sent, F.col("page") == F.col("to_page"), "left").select(
                "page", (F.col("rank") + arrived).alias("rank"), arrived.alias("fresh")
            )
        ranks = materialize(ranks, "page-ranks")
    total = ranks.agg(F.sum("rank")).first()[0]
    return ranks.select("page", (F.col("rank") / F.lit(total)).alias("importance"))
