"""Render designs into configuration text and compare them with running configs."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.functions import render
from netsieve.operators import (
    configs,
    drift,
    intent_files,
    inventory,
    submissions,
    topology,
)
from netsieve.operators.audit import LOOPBACK_PREFIX, LOOPBACK_SUPERNET
from netsieve.session import materialize
from netsieve.small_tables import collect_small_table
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results

Blocks = Mapping[str, render.Text] | None
Overrides = DataFrame | str | None


def _texts(spark: SparkSession, source: Source, text: Column) -> DataFrame:
    return Fleet(spark, source).designs.select("host", text.alias("text"))


def _render_configs(
    fleet: Fleet, designs: DataFrame, config: Column, *columns: Column
) -> DataFrame:
    """Render full configs, range-partitioned by host so that a host lookup reads only one file.

    Sorts before rendering because designs are much smaller than their configs.
    """
    return (
        designs.join(inventory.domains(fleet.hosts, fleet.groups), "host", "left")
        .orderBy("host")
        .select("host", *columns, config.alias("config"))
    )


def render_interfaces(spark: SparkSession, source: Source) -> DataFrame:
    """Render each device's interface blocks from its design."""
    return _texts(spark, source, render.interfaces_text(F.col("interfaces")))


def render_ospf(spark: SparkSession, source: Source) -> DataFrame:
    """Render each device's OSPF process block from its design."""
    return _texts(spark, source, render.ospf_text(F.col("ospf")))


def render_keychains(spark: SparkSession, source: Source) -> DataFrame:
    """Render each device's key chain blocks from its design."""
    return _texts(spark, source, render.keychains_text(F.col("keychains")))


def render_device_config(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    blocks: Blocks = None,
) -> DataFrame:
    """Render each device's full configuration from its design and inherited domain.

    Overwrites the ``configs`` table. ``blocks`` overrides template blocks, such as the login.
    """
    fleet = Fleet(spark, source)
    rendered = _render_configs(fleet, fleet.designs, render.device_config(blocks))
    return Results(spark, out_dir).table("configs").replace(rendered)


def render_host_layouts(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    overrides: Overrides = None,
    blocks: Blocks = None,
) -> DataFrame:
    """Render full configurations with per-device template block overrides.

    ``overrides`` is a DataFrame or Parquet path with host, block and text columns. Multiple texts
    for a block are concatenated in sorted order. By default, a device keeps the services, logins,
    BGP, routes and access lists from its current config. Overwrites the ``host_layouts`` table.
    """
    fleet = Fleet(spark, source)
    block_overrides = _load_overrides(fleet, overrides)
    device_key = block_overrides.drop("block", "text").columns
    overrides_by_device = (
        block_overrides.groupBy(*device_key, "block")
        .agg(F.array_join(F.sort_array(F.collect_set("text")), "\n").alias("text"))
        .groupBy(device_key)
        .agg(F.map_from_entries(F.collect_list(F.struct("block", "text"))).alias("own"))
    )
    layouts = _render_configs(
        fleet,
        fleet.designs.join(overrides_by_device, device_key, "left"),
        render.device_config(blocks, F.col("own")),
        F.sort_array(F.coalesce(F.map_keys("own"), F.array())).alias("overridden"),
    )
    return Results(spark, out_dir).table("host_layouts").replace(layouts)


def _load_overrides(fleet: Fleet, overrides: Overrides) -> DataFrame:
    if overrides is None:
        return configs.template_blocks(fleet.config_files)
    table = (
        fleet.spark.read.parquet(overrides) if isinstance(overrides, str) else overrides
    )
    block_names = collect_small_table(table.select("block").distinct(), "block names")
    render.check_block_names(name for (name,) in block_names)
    return table.select("host", "block", "text").filter(F.isnotnull("text"))


def build_fleet_configs(
    spark: SparkSession,
    source: Source,
    out_dir: str | None = None,
    *,
    blocks: Blocks = None,
) -> DataFrame:
    """Build deployable configs from raw intent files, blocking hosts with validation findings.

    Fully overwrites the ``deployable_configs`` and ``blocked_hosts`` tables, so a newly blocked
    host does not retain a stale config from a previous run.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    rule_book = fleet.rule_book()
    docs = materialize(fleet.intent_documents(rule_book))
    checks = intent_files.validate_declared_sections(fleet.hosts, docs, rule_book)
    findings = results.table("blocked_hosts").replace(
        intent_files.explode_findings(checks)
    )
    blocked_hosts = findings.groupBy("host").agg(F.count("*").alias("n_findings"))

    valid_hosts = fleet.hosts.join(blocked_hosts, "host", "left_anti")
    declared_docs = docs.join(
        intent_files.declared_sections(valid_hosts), intent_files.CHECK_KEY, "left_semi"
    )
    designs = valid_hosts.select("host").join(
        submissions.assemble_designs(declared_docs), "host", "left"
    )
    deployable = _render_configs(fleet, designs, render.device_config(blocks))
    rendered = results.table("deployable_configs").replace(deployable)
    return rendered.unionByName(blocked_hosts, allowMissingColumns=True).select(
        "host",
        F.when(F.isnull("n_findings"), "rendered").otherwise("blocked").alias("status"),
        F.coalesce("n_findings", F.lit(0)).alias("n_findings"),
        "config",
    )


def designs_from_configs(spark: SparkSession, source: Source) -> DataFrame:
    """Parse each current config into a typed design, to onboard manually configured devices.

    Rendering the design reproduces the config's interface, OSPF and key chain lines, except for
    those in ``lines_left_out``, such as secondary addresses and additional OSPF processes.
    """
    return configs.running_designs(Fleet(spark, source).config_files)


def predeploy_audit(
    spark: SparkSession,
    source: Source,
    *,
    prefix: str = LOOPBACK_PREFIX,
    supernet: str = LOOPBACK_SUPERNET,
) -> DataFrame:
    """Report the policy violations that deploying the designs would introduce, resolve or leave."""
    fleet = Fleet(spark, source)
    return drift.rollout_effects(fleet.designs, fleet.config_files, prefix, supernet)


def remediation_lines(spark: SparkSession, source: Source) -> DataFrame:
    """List the lines to add and remove so that interface and OSPF blocks match the design."""
    fleet = Fleet(spark, source)
    return drift.build_remediation(fleet.designs, fleet.config_files).drop("network")


def rollout_waves(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Schedule devices with pending remediation in waves so neighbours never change together.

    Each device is assigned to the earliest wave that contains none of its neighbours. Overwrites
    the ``rollout_waves`` table, sorted by network and wave.
    """
    fleet = Fleet(spark, source)
    action_col = F.col("action")
    pending = materialize(
        drift.build_remediation(fleet.designs, fleet.config_files)
        .groupBy(configs.DEVICE_KEY)
        .agg(
            *[
                F.count_if(action_col == action).alias(f"n_{action}")
                for action in ("add", "remove")
            ]
        )
    )
    state = fleet.interface_state("active", "admin_up", "primary_network")
    plan = topology.assign_waves(pending, topology.memberships(state)).orderBy(
        "network", "wave", "host"
    )
    table = Results(spark, out_dir).table("rollout_waves")
    return table.replace(plan.select("network", "host", "wave", "n_add", "n_remove"))


def intent_snapshot_drift(spark: SparkSession, source: Source) -> DataFrame:
    """Find where running configs have drifted from the design, per interface and property."""
    fleet = Fleet(spark, source)
    return drift.design_drift(fleet.designs, fleet.config_files)
