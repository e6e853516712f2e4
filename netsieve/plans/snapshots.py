"""Store snapshots of running configs and audit their contents."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.operators import audit, config_checks, configs, drift, inventory
from netsieve.operators.config_checks import RequiredLine
from netsieve.operators.selection import Selector, filter_by_selector
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results
from netsieve.sources.snapshots import SnapshotStore, matches_snapshot


def _save_and_load_snapshots(
    fleet: Fleet,
    results: Results,
    network: str | None = None,
    snapshot: str | None = None,
) -> DataFrame:
    """Store the selected uploads, and read the selected snapshots back."""
    store = SnapshotStore(fleet.spark, f"{results.folder}/snapshots")
    snapshot_filter = matches_snapshot(network, snapshot)
    declared_upload = fleet.announced_upload
    store.save(
        fleet.config_files.filter(snapshot_filter),
        declared_upload and declared_upload.filter(snapshot_filter),
    )
    return store.read(network, snapshot)


def snapshot_store(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Save uploads to ``snapshots``, replacing older ones with the same network and name.

    Reads back and returns all files in the store.
    """
    stored = _save_and_load_snapshots(Fleet(spark, source), Results(spark, out_dir))
    n_chars = F.coalesce(F.length("text"), F.lit(0)).cast("long")
    return configs.with_host(stored).withColumn("n_chars", n_chars).drop("text")


def l3_analysis(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    network: str | None = None,
    snapshot: str | None = None,
    devices: Selector = None,
    policies: Mapping[str, str] = audit.STANDARD_POLICIES,
) -> DataFrame:
    """Parse raw config snapshots and audit them against addressing policies.

    ``policies`` maps interface name prefixes to supernets. Updates the ``snapshots`` store and
    overwrites the ``l3_interfaces`` and ``l3_offenders`` tables, the latter partitioned by prefix.
    """
    results = Results(spark, out_dir)
    policy_table = audit.policy_table(spark, policies)
    stored = _save_and_load_snapshots(Fleet(spark, source), results, network, snapshot)
    file_key = ["config_id", "network", "snapshot", "host"]
    files = filter_by_selector(configs.with_host(stored), "host", devices)
    interfaces = results.table("l3_interfaces").replace(
        configs.extract_interfaces(files.select(*file_key, "text"))
    )
    violations = audit.find_policy_violations(interfaces, policy_table).select(
        *file_key,
        "interface",
        "prefix",
        "supernet",
        "primary_network",
        "in_supernet",
        "is_up",
    )
    # An empty-string partition value is read back as null.
    return (
        results.table("l3_offenders")
        .replace(violations, ["prefix"])
        .fillna("", "prefix")
    )


def snapshot_scan(spark: SparkSession, source: Source) -> DataFrame:
    """Identify the device for each file in every network's latest upload."""
    return configs.identify_devices(Fleet(spark, source).config_files)


def interface_properties(spark: SparkSession, source: Source) -> DataFrame:
    """Extract one row per interface, with nine layer-3 properties, from every config file."""
    files = configs.with_host(Fleet(spark, source).config_files)
    return configs.extract_interfaces(files.select("config_id", "host", "text"))


def snapshot_diff(spark: SparkSession, source: Source) -> DataFrame:
    """List the interfaces added, removed or changed between each network's snapshots."""
    return configs.interface_changes(Fleet(spark, source).config_files)


def baseline_compliance(
    spark: SparkSession,
    source: Source,
    *,
    required: Sequence[RequiredLine] = config_checks.BASELINE,
) -> DataFrame:
    """Find required baseline lines missing from each device's current config."""
    return config_checks.missing_lines(Fleet(spark, source).config_files, required)


def config_reference_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find route maps, access lists and key chains that are undefined or unused in a config."""
    return config_checks.find_broken_references(Fleet(spark, source).config_files)


def static_route_check(spark: SparkSession, source: Source) -> DataFrame:
    """Find static routes whose next hop is not on a connected subnet, or is on a shut-down one."""
    return config_checks.find_unreachable_static_routes(
        Fleet(spark, source).config_files
    )


def live_state_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find interfaces whose live settings differ from their config, a sign of stale snapshots."""
    fleet = Fleet(spark, source)
    state = audit.current_state(fleet.readings, *drift.COMPARED_FIELDS)
    return drift.live_drift(fleet.config_files, state)


def frequent_config_lines(
    spark: SparkSession, source: Source, *, min_share: float = 0.02
) -> DataFrame:
    """Infer the fleet's de facto baseline from lines that are frequent across current configs."""
    return config_checks.find_frequent_lines(
        Fleet(spark, source).config_files, min_share
    )


def approx_config_sizes(
    spark: SparkSession, source: Source, *, percentiles: Sequence[int] = (1, 50, 90, 99)
) -> DataFrame:
    """Estimate config size percentiles per role, as thresholds for truncated or oversized files.

    Each task emits one mergeable quantile sketch per role. The rank error is at most 0.01 percent.
    """
    fleet = Fleet(spark, source)
    size = F.coalesce(F.length("text"), F.lit(0)).cast("long").alias("size")
    sizes = inventory.with_role(
        configs.with_host(fleet.config_files).select("host", size), fleet.hosts
    )
    estimates = F.percentile_approx(
        "size", [pct / 100 for pct in percentiles], accuracy=10_000
    )
    size_by_percentile = F.map_from_arrays(F.lit(list(percentiles)), estimates)
    return (
        sizes.groupBy("device_role")
        .agg(F.count("*").alias("n_files"), size_by_percentile.alias("sizes"))
        .select("device_role", "n_files", F.explode("sizes").alias("pct", "n_chars"))
        .select("device_role", "pct", "n_files", "n_chars")
    )
