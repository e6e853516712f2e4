"""Load, merge, resolve and reconcile the device inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.operators import configs, inventory, inventory_changes
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results


def inventory_scan(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Parse raw inventory files into entries, excluding usernames and passwords.

    Overwrites the ``hosts``, ``groups`` and ``defaults`` tables, which include the variables, as
    well as ``unreadable_inventory_files`` and ``withheld_inventory_keys`` (all redacted keys).
    """
    results = Results(spark, out_dir)
    scanned = Fleet(spark, source).inventory_entries
    entries = scanned.drop("withheld", "modified_at", "parse_error")
    for kind, table in (
        ("host", "hosts"),
        ("group", "groups"),
        ("defaults", "defaults"),
    ):
        results.table(table).replace(entries.filter(F.col("kind") == kind).drop("kind"))
    results.table("unreadable_inventory_files").replace(
        inventory.unreadable_files(scanned)
    )
    results.table("withheld_inventory_keys").replace(inventory.redacted_keys(scanned))
    return entries.drop("vars")


def inventory_upsert(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Upsert hosts from inventory files into the stored inventory.

    The most recently modified file takes precedence, and hosts are never deleted. Overwrites the
    ``inventory_hosts`` output table without modifying the input.
    """
    fleet = Fleet(spark, source)
    merged = inventory.upsert_hosts(
        fleet.table("inventory_hosts"), fleet.inventory_entries
    )
    stored = Results(spark, out_dir).table("inventory_hosts").replace(merged)
    return stored.select(
        "host", "action", "source_file", "network", *inventory.HOST_FIELDS
    )


def inventory_conflicts(spark: SparkSession, source: Source) -> DataFrame:
    """Find hosts with conflicting definitions across inventory files, before they are merged."""
    return inventory.find_conflicts(Fleet(spark, source).inventory_entries)


def inherit_host_fields(spark: SparkSession, source: Source) -> DataFrame:
    """Fill missing fields of each host in the inventory files from its groups and the defaults.

    With an inventory folder as the source, all other jobs use these resolved hosts, so inherited
    sections are validated too.
    """
    return inventory.resolve_host_inheritance(
        Fleet(spark, source).inventory_entries
    ).select(
        F.col("name").alias("host"),
        F.col("file_path").alias("source_file"),
        *inventory.INHERITED_FIELDS,
        "inherited",
    )


def resolve_inventory(spark: SparkSession, source: Source) -> DataFrame:
    """Resolve each host's effective variables and their source groups.

    With an inventory folder as the source, lists and mappings are inherited whole as JSON strings,
    and variables that may contain a credential are redacted as ``<secret>``.
    """
    fleet = Fleet(spark, source)
    return inventory.effective_vars(fleet.hosts, fleet.groups)


def inventory_change_impact(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Preview how the inventory files would change the stored hosts' effective variables.

    A file entry fully replaces the stored host, group or defaults with the same name. Values are
    JSON strings, redacted if they contain a credential. Overwrites the ``variable_changes`` and
    ``unreadable_inventory_files`` tables without modifying the stored inventory.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    unreadable = inventory.unreadable_files(
        inventory.decode_entries(fleet.inventory_files)
    )
    results.table("unreadable_inventory_files").replace(unreadable)
    changes = inventory_changes.variable_changes(
        fleet.table("inventory_hosts"),
        fleet.table("inventory_groups"),
        fleet.inventory_files,
    )
    return results.table("variable_changes").replace(changes)


def group_members(spark: SparkSession, source: Source) -> DataFrame:
    """Expand nested groups, so that jobs can select all hosts of a group."""
    fleet = Fleet(spark, source)
    return inventory.memberships(fleet.hosts, fleet.groups)


def inventory_coverage(spark: SparkSession, source: Source) -> DataFrame:
    """Reconcile host names to find devices with no inventory entry, design, config or readings."""
    fleet = Fleet(spark, source)
    current_configs = configs.latest_uploads(fleet.config_files)
    return inventory.source_coverage(
        fleet.hosts, fleet.table("device_intent"), current_configs, fleet.readings
    )
