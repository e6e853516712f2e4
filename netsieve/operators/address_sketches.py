"""Mergeable sketches of the distinct addresses and subnets used by each network.

Theta sketches keep the smallest hashes of a set. Unlike HyperLogLog, their estimates are
independent of row order, and small sets are counted exactly.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import ipv4, times
from netsieve.functions.ipv4 import Subnet

# With 2^14 hashes, a sketch takes at most 128 KB and has a standard error of 0.8 percent.
LOG_SKETCH_SIZE = 14

_SETS = ("addresses", "subnets")


def build_weekly_sketches(readings: DataFrame) -> DataFrame:
    """Build an address sketch and a subnet sketch per network and UTC week."""
    prefix = F.col("prefix")
    subnet = Subnet.around(F.col("address"), F.col("length"))
    week = times.utc_week(F.col("polled_at")).alias("week")
    length = Subnet.of_cidr(prefix).length
    return (
        readings.select(
            "network", week, F.explode_outer("all_prefixes").alias("prefix")
        )
        .withColumns({"address": ipv4.cidr_address(prefix), "length": length})
        .groupBy("network", "week")
        .agg(
            F.theta_sketch_agg("address", LOG_SKETCH_SIZE).alias("addresses"),
            F.theta_sketch_agg(subnet.key, LOG_SKETCH_SIZE).alias("subnets"),
        )
    )


def _estimate(name: str, sketch: Column) -> Column:
    return F.theta_sketch_estimate(sketch).alias(f"n_{name}")


def estimate_weekly_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct address and subnet counts per network and week."""
    return sketches.select(
        "network", "week", *[_estimate(name, F.col(name)) for name in _SETS]
    )


def estimate_range_counts(
    sketches: DataFrame, start_week: date | None = None, end_week: date | None = None
) -> DataFrame:
    """Estimate distinct counts per network over an inclusive week range (all weeks by default)."""
    if start_week:
        sketches = sketches.filter(F.col("week") >= start_week)
    if end_week:
        sketches = sketches.filter(F.col("week") <= end_week)
    estimates = [
        _estimate(name, F.theta_union_agg(name, LOG_SKETCH_SIZE)) for name in _SETS
    ]
    return sketches.groupBy("network").agg(*estimates)
