"""Detect drift between approved designs and running configs, and between configs and live state.

A device's design and config are joined into one row and compared without another shuffle.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, interfaces, ipv4, render
from netsieve.functions.arrays import let
from netsieve.functions.interface_blocks import (
    INTERFACE_HEAD,
    interface_blocks,
    name_of,
)
from netsieve.functions.render import OSPF_HEAD
from netsieve.operators.audit import INTERFACE_KEY
from netsieve.operators.configs import DEVICE_KEY, current_configs
from netsieve.operators.interface_table import read_blocks
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize

COMPARED_FIELDS = ("primary_address", "mtu", "admin_up", "description")


def _designed_properties(interface: Column) -> dict[str, Column]:
    description = F.trim(interface["description"])
    return {
        "primary_address": ipv4.to_cidr(interface["ipv4"], interface["mask"]),
        "mtu": F.coalesce(interface["mtu"], F.lit(interfaces.DEFAULT_MTU)),
        "admin_up": F.coalesce(interface["enabled"], F.lit(True)),
        "description": F.when(description != "", description),
    }


def _to_string_array(values: Mapping[str, Column]) -> Column:
    return F.array(*[values[field].cast("string") for field in COMPARED_FIELDS])


def _compared_columns_as_strings() -> Column:
    return _to_string_array({field: F.col(field) for field in COMPARED_FIELDS})


def _diff_fields(df: DataFrame, left: str, right: str) -> DataFrame:
    """Compare two ``_to_string_array`` columns and return one row per differing ``field``.

    If only one side is null, return a single row with the field 'presence'.
    """
    both_present = F.isnotnull(left) & F.isnotnull(right)

    def get_display_values(side: str) -> Column:
        presence = F.when(F.isnull(side), "absent").otherwise("present")
        return F.when(both_present, F.col(side)).otherwise(F.array(presence))

    fields = F.when(both_present, F.lit(list(COMPARED_FIELDS))).otherwise(
        F.lit(["presence"])
    )
    compared = F.inline(
        F.arrays_zip(fields, get_display_values(left), get_display_values(right))
    ).alias("field", left, right)
    differs = ~F.col(left).eqNullSafe(F.col(right))
    return (
        df.filter(differs)
        .select(*df.drop(left, right).columns, compared)
        .filter(differs)
    )


def design_drift(designs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the interface fields that differ between the design and the current config."""
    element = F.col("element")
    is_designed = F.col("is_designed")
    # The arrays are zipped only to explode them together. The aggregation matches them by name.
    zipped = F.arrays_zip(F.coalesce("interfaces", F.array()).alias("element"), "block")
    sides = F.stack(
        F.lit(2),
        *(F.lit(True), config_text.without_spaces(element["name"]), F.col("designed")),
        *(F.lit(False), F.col("interface"), F.col("running")),
    )
    running = current_configs(files, interface_blocks(F.col("text")).alias("block"))
    paired = (
        designs.join(running, DEVICE_KEY)
        .select(*DEVICE_KEY, F.posexplode(zipped))
        .select(*DEVICE_KEY, "pos", "col.*")
        .transform(read_blocks)
        .withColumn("designed", _to_string_array(_designed_properties(element)))
        .withColumn("running", _compared_columns_as_strings())
        .select(*DEVICE_KEY, "pos", sides.alias("is_designed", "interface", "texts"))
        .filter(F.isnotnull("interface"))
        .groupBy(*DEVICE_KEY, "interface")
        .agg(
            F.min_by("texts", F.when(is_designed, F.col("pos"))).alias("intended"),
            F.max(F.when(~is_designed, F.col("texts"))).alias("actual"),
        )
    )
    return _diff_fields(paired.drop("network"), "intended", "actual")


def live_drift(files: DataFrame, live_state: DataFrame) -> DataFrame:
    """Return the interface fields that differ between the current config and the live state.

    Devices with no config or no reported state are excluded.
    """
    configs = materialize(
        current_configs(files, interface_blocks(F.col("text")).alias("blocks"))
    )
    reported = materialize(
        live_state.select(
            *INTERFACE_KEY, _compared_columns_as_strings().alias("reported")
        )
    )
    configured = (
        configs.join(reported.select(DEVICE_KEY).distinct(), DEVICE_KEY)
        .select(*DEVICE_KEY, F.explode("blocks").alias("block"))
        .transform(read_blocks)
        .select(*INTERFACE_KEY, _compared_columns_as_strings().alias("configured"))
    )
    reported_with_config = join_lookup(
        reported, configs.select(DEVICE_KEY), DEVICE_KEY, "left_semi"
    )
    paired = configured.join(reported_with_config, INTERFACE_KEY, "full")
    return _diff_fields(paired, "configured", "reported")


def rollout_effects(
    designs: DataFrame, files: DataFrame, prefix: str, supernet: str
) -> DataFrame:
    """Return the policy violations that rolling out each design would introduce, clear or leave."""

    def get_in_scope_blocks(text: Column) -> Column:
        return F.filter(
            interface_blocks(text), lambda block: name_of(block).startswith(prefix)
        )

    def get_side_value(side: str, value: Column) -> Column:
        return F.max(F.when(F.col("side") == side, value))

    running = current_configs(
        files, get_in_scope_blocks(F.col("text")).alias("running")
    )
    rendered = get_in_scope_blocks(render.interfaces_text(F.col("interfaces")))
    sides = F.create_map(F.lit("designed"), "designed", F.lit("running"), "running")
    design_violates = get_side_value("designed", F.col("offends"))
    running_violates = get_side_value("running", F.col("offends"))
    effect = (
        F.when(design_violates & running_violates, "remains")
        .when(design_violates, "introduced")
        .when(running_violates, "cleared")
    )
    return (
        designs.select(*DEVICE_KEY, rendered.alias("designed"))
        .join(running, DEVICE_KEY, "left")
        .select(*DEVICE_KEY, F.explode(sides).alias("side", "blocks"))
        .select(*DEVICE_KEY, "side", F.explode("blocks").alias("block"))
        .transform(read_blocks)
        .withColumn(
            "offends", interfaces.violates_policy(interfaces.in_supernet(supernet))
        )
        .groupBy(*DEVICE_KEY, "interface")
        .agg(
            effect.alias("effect"),
            get_side_value("designed", F.col("primary_network")).alias(
                "designed_network"
            ),
            get_side_value("running", F.col("primary_network")).alias(
                "running_network"
            ),
        )
        .filter(F.isnotnull("effect"))
        .drop("network")
    )


def _managed_lines(text: Column) -> Column:
    """Return the body lines of the interface and OSPF blocks, each prefixed with its block header.

    Every block also gets one entry with an empty line.
    """

    def prefix_with_header(block: Column) -> Column:
        interface_header = F.concat(F.lit("interface "), name_of(block))
        header = F.when(block.startswith("\ninterface"), interface_header).otherwise(
            OSPF_HEAD
        )
        body = config_text.all_matches(
            F.regexp_replace(block, "  +", " "), r"\n ([^\n]*+)"
        )
        lines = F.array_append(body, "")
        return let(
            header,
            lambda prefix: F.transform(
                lines, lambda line: F.concat_ws("\n", prefix, F.rtrim(line))
            ),
        )

    header_pattern = f"(?:{INTERFACE_HEAD}|{config_text.words_pattern(OSPF_HEAD)})"
    return F.flatten(
        F.transform(
            config_text.extract_blocks(text, header_pattern), prefix_with_header
        )
    )


def build_remediation(designs: DataFrame, files: DataFrame) -> DataFrame:
    """Return the lines to add to and remove from each config's interface and OSPF blocks."""
    rendered = F.concat_ws(
        "\n",
        render.interfaces_text(F.col("interfaces")),
        render.ospf_text(F.col("ospf")),
    )
    intended = designs.select(*DEVICE_KEY, _managed_lines(rendered).alias("wanted"))
    running = current_configs(files, _managed_lines(F.col("text")).alias("present"))
    edits = F.create_map(
        F.lit("add"),
        F.array_except("wanted", "present"),
        F.lit("remove"),
        F.array_except("present", "wanted"),
    )
    # Force a sort-merge join. The planner estimates size from the compressed designs and would
    # otherwise broadcast the lines for the whole fleet.
    return (
        intended.join(running.hint("merge"), DEVICE_KEY)
        .select(*DEVICE_KEY, F.explode(edits).alias("action", "lines"))
        .select(*DEVICE_KEY, "action", F.explode("lines").alias("keyed"))
        .select(
            *DEVICE_KEY,
            F.substring_index("keyed", "\n", 1).alias("block"),
            F.substring_index("keyed", "\n", -1).alias("line"),
            "action",
        )
    )
