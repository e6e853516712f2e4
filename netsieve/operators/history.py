"""Track interface and config changes over time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from netsieve.functions import interfaces, times
from netsieve.operators.audit import INTERFACE_KEY, READING_ORDER
from netsieve.operators.configs import DEVICE_KEY
from netsieve.operators.ordered import Ordering

READINGS = Ordering(INTERFACE_KEY, READING_ORDER)
UPLOADS = Ordering(DEVICE_KEY, ["uploaded_at", "config_id"])
SETTINGS = ("admin_up", "primary_address", "mtu", "description")

# SCD Type 2: a version is a run of readings with equal settings, valid until the next one starts.
VERSION_COLUMNS = {
    "run_no": "version",
    "run_start": "valid_from",
    "run_end": "valid_to",
    "n_rows": "n_readings",
}


def versions(readings: DataFrame) -> DataFrame:
    """Compute each interface's full version history from all of its readings."""
    return READINGS.runs(readings, SETTINGS).withColumnsRenamed(VERSION_COLUMNS)


def versions_as_of(stored_versions: DataFrame, as_of: datetime) -> DataFrame:
    """Return the version of each interface that was valid at ``as_of``."""
    is_expired = (F.col("valid_to") <= as_of).eqNullSafe(True)
    return stored_versions.filter((F.col("valid_from") <= as_of) & ~is_expired)


def find_violation_episodes(
    readings: DataFrame, prefix: str, supernet: str
) -> DataFrame:
    """Return one row per run of policy violations, closed by the next compliant reading."""
    flagged_readings = readings.filter(interfaces.has_prefix(prefix)).withColumn(
        "offends", interfaces.violates_policy(interfaces.in_supernet(supernet))
    )
    # Violating and compliant runs alternate, so every second run is an episode.
    return (
        READINGS.runs(flagged_readings, ["offends"])
        .filter("offends")
        .select(
            *INTERFACE_KEY,
            F.ceil(F.col("run_no") / 2).alias("episode_no"),
            F.col("run_start").alias("opened_at"),
            F.col("run_end").alias("closed_at"),
            F.col("n_rows").alias("n_readings"),
        )
    )


def compute_availability(readings: DataFrame) -> DataFrame:
    """Compute each interface's availability, with uptime and downtime in whole seconds.

    A reading's state lasts until the next reading, and the final state until the latest timestamp
    in ``readings``. Time spent administratively down or in an unknown state is excluded.
    """
    is_up = F.when(interfaces.is_up(), True).when(interfaces.is_down(), False)
    last_polled_at = readings.agg(F.max("polled_at")).scalar()
    duration = times.micros_between(
        F.col("run_start"), F.coalesce("run_end", last_polled_at)
    )
    uptime, downtime = (
        F.when(F.col("is_up") == state, F.col("span")).otherwise(0)
        for state in (True, False)
    )
    return (
        READINGS.runs(readings.withColumn("is_up", is_up), ["is_up"])
        .withColumn("span", duration)
        .groupBy(INTERFACE_KEY)
        .agg(
            times.micros_to_seconds(F.sum(uptime)).alias("up_seconds"),
            times.micros_to_seconds(F.sum(downtime)).alias("down_seconds"),
            F.count_if(~F.col("is_up")).alias("n_outages"),
            times.micros_to_seconds(F.max(downtime)).alias("longest_outage_seconds"),
            F.try_divide(F.sum(uptime), F.sum(uptime + downtime)).alias("availability"),
        )
    )


def config_changes(runs: DataFrame, latest_files: DataFrame) -> DataFrame:
    """Count the config files, distinct versions and changes of each device in ``latest_files``.

    ``runs`` holds runs of consecutive files with the same ``digest``. ``latest_files`` must
    include each device's most recent file.
    """
    is_change = F.col("run_no") > 1
    totals = runs.groupBy(DEVICE_KEY).agg(
        F.sum("n_rows").alias("n_files"),
        F.count_distinct("digest").alias("n_versions"),
        F.count_if(is_change).alias("n_changes"),
        F.max(F.when(is_change, F.col("run_start"))).alias("last_changed_at"),
    )
    last_config_id = F.max_by("config_id", F.struct(*UPLOADS.order)).alias(
        "last_config_id"
    )
    return totals.join(latest_files.groupBy(DEVICE_KEY).agg(last_config_id), DEVICE_KEY)
