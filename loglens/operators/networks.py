"""Address ranges that send much of the traffic."""

from __future__ import annotations

from ipaddress import ip_network

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loglens.session import materialize

_NUMBER = r"(?:25[0-5]|2[0-4][0-9]|1[0-9]{2}|[1-9]?[0-9])"
ADDRESS_PATTERN = rf"^{_NUMBER}(?:\.{_NUMBER}){{3}}\z"
ADDRESS_BITS = 32
# Lengths that are counted in one step.
STEP = 8


def address_number(host: Column) -> Column:
    """An IPv4 address as a number; NULL for any other text."""
    parts = F.split(host, r"\.")
    number = sum((parts[i].cast("long") * (1 << (24 - STEP * i)) for i in range(4)), F.lit(0))
    return F.when(host.rlike(ADDRESS_PATTERN), number)


def _heavy_networks(addresses: DataFrame, more_than: float) -> dict[tuple[int, int], int]:
    """Requests of every network with more than ``more_than``, by (length, number).

    A heavy network lies in heavy ones of all shorter lengths, so each step only looks inside
    those that the step before found. There are fewer than total / ``more_than`` of each length."""
    heavy: dict[tuple[int, int], int] = {}
    inside = [0]
    for start in range(0, ADDRESS_BITS, STEP):
        parent = F.shiftright("address", ADDRESS_BITS - start)
        network = F.shiftright("address", ADDRESS_BITS - start - STEP)
        counts = addresses.where(parent.isin(inside)).groupBy(network.alias("network")).agg(F.sum("requests").alias("requests"))
        above = F.explode(F.sequence(F.lit(0), F.lit(STEP if start == 0 else STEP - 1))).alias("above")
        found = (
            counts.select("network", "requests", above)
            .groupBy((F.lit(start + STEP) - F.col("above")).alias("length"), F.expr("shiftright(network, above)").alias("number"))
            .agg(F.sum("requests").alias("requests"))
            .where(F.col("requests") > more_than)
            .collect()
        )
        heavy |= {(row.length, row.number): row.requests for row in found}
        inside = [row.number for row in found if row.length == start + STEP]
    return heavy


def busy_networks(log: DataFrame, share: int = 100) -> DataFrame:
    """The narrowest IPv4 networks with more than one in ``share`` of all requests from IPv4
    addresses, not counting those of narrower networks already reported. Columns: network,
    own_requests, requests.

    Only networks heavy enough to be reported reach the driver: at most ``share`` of each of the
    33 lengths."""
    addresses = materialize(
        log.select(address_number(F.col("host")).alias("address")).where("address IS NOT NULL")
        .groupBy("address").agg(F.count(F.lit(1)).alias("requests")),
        "address-requests",
    )
    total = addresses.agg(F.sum("requests")).first()[0] or 0
    heavy = _heavy_networks(addresses, total / share)
    reported, covered = [], dict.fromkeys(heavy, 0)
    for length, number in sorted(heavy, reverse=True):
        requests = heavy[length, number]
        own = requests - covered[length, number]
        if own * share > total:
            name = ip_network((number << (ADDRESS_BITS - length), length))
            reported.append((str(name), own, requests))
            covered[length, number] = requests
        if length:
            covered[length - 1, number >> 1] += covered[length, number]
    return log.sparkSession.createDataFrame(reported, "network string, own_requests long, requests long")
