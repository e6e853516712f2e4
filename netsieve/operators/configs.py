"""Select each device's current running config, parse its settings and diff snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import config_text, design_blocks
from netsieve.functions.arrays import true_condition_names, evaluate_once
from netsieve.functions.interface_blocks import interface_blocks
from netsieve.operators.interface_table import read_blocks
from netsieve.operators.ordered import Ordering
from netsieve.operators.skew import join_lookup, latest
from netsieve.schemas import SECTION_TYPES

DEVICE_KEY = ["network", "host"]

# Leading keywords of the lines that contain credentials.
SECRET_KEYWORDS = ("username", "key-string")

# Header prefixes of the config blocks that belong to each replaceable block of the layout.
BLOCK_HEADERS = {
    "services": ["service"],
    "login": ["username"],
    "bgp": ["router bgp"],
    "alias": [
        "alias",
        "access-list",
        "ip access-list",
        "ip prefix-list",
        "route-map",
        "ip route",
    ],
}

COMPARED_PROPERTIES = (
    "admin_up",
    "all_prefixes",
    "bandwidth",
    "description",
    "mtu",
    "primary_address",
    "speed",
)


def with_host(files: DataFrame) -> DataFrame:
    """Add a ``host`` column resolved from each config's text or file name."""
    return files.withColumn(
        "host", config_text.resolve_hostname(F.col("text"), F.col("file_name"))
    )


def current_configs(files: DataFrame, *columns: str | Column) -> DataFrame:
    """Return network, host and ``columns`` for each device's file in its network's latest upload.

    Files are deduplicated per device, keeping the highest ``config_id``. ``columns`` are computed
    before the shuffle, so pass expressions that extract what you need rather than the full text.
    """
    return latest(latest_uploads(files), DEVICE_KEY, ["config_id"], columns)


def latest_uploads(files: DataFrame) -> DataFrame:
    """Return the files in each network's latest upload, with a ``host`` column."""
    latest_times = files.groupBy("network").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    return with_host(
        join_lookup(files, latest_times, latest_times.columns, "left_semi")
    )


def identify_devices(files: DataFrame) -> DataFrame:
    """Return each device's current file, hostname source and number of candidate files."""
    text = F.col("text")
    is_declared = config_text.declared_hostname(text).isNotNull()
    hostname_source = F.when(is_declared, "hostname").otherwise("file_name")
    file_metadata = F.struct(
        "config_id",
        "snapshot",
        "file_name",
        config_text.line_count(text).alias("n_lines"),
        hostname_source.alias("named_by"),
    )
    return (
        latest_uploads(files)
        .select(*DEVICE_KEY, file_metadata.alias("it"))
        .groupBy(DEVICE_KEY)
        .agg(F.max("it").alias("it"), F.count("*").alias("n_files"))
        .select(
            *DEVICE_KEY,
            "it.config_id",
            "it.snapshot",
            "it.file_name",
            "n_files",
            "it.n_lines",
            "it.named_by",
        )
    )


def extract_interfaces(configs: DataFrame) -> DataFrame:
    """Explode ``text`` into one row per interface with its nine properties, without a shuffle."""
    block = F.explode(interface_blocks(F.col("text"))).alias("block")
    return read_blocks(configs.select(*configs.drop("text").columns, block))


def running_designs(files: DataFrame) -> DataFrame:
    """Parse each current config into the approved design schema, plus ``lines_left_out``."""
    text = F.col("text")
    parsers = {
        "interfaces": design_blocks.interfaces_section,
        "ospf": design_blocks.ospf_section,
        "keychains": design_blocks.keychains_section,
    }
    sections = [
        parsers[name](text).cast(ddl).alias(name) for name, ddl in SECTION_TYPES.items()
    ]
    designs = current_configs(files, "text").select(
        "host", "network", "text", evaluate_once(*sections)
    )
    return designs.withColumn(
        "lines_left_out", design_blocks.find_unrendered_lines(text)
    ).drop("text")


def template_blocks(files: DataFrame) -> DataFrame:
    """Return the current config ``text`` for each device and layout ``block``."""

    def extract_block_text(prefixes: Sequence[str]) -> Column:
        header_pattern = (
            rf"(?:{'|'.join(map(config_text.words_pattern, prefixes))})(?: [^\n]*+)?"
        )
        lines = F.split(
            F.array_join(config_text.extract_blocks(F.col("text"), header_pattern), ""),
            "\n",
        )
        return F.array_join(
            F.array_remove(F.transform(lines, lambda line: F.rtrim(line)), ""), "\n"
        )

    texts = [
        extract_block_text(prefixes).alias(block)
        for block, prefixes in BLOCK_HEADERS.items()
    ]
    blocks = current_configs(files, *texts).unpivot(
        DEVICE_KEY, list(BLOCK_HEADERS), "block", "text"
    )
    return blocks.filter(F.col("text") != "")


def _comparison_sides(files: DataFrame) -> DataFrame:
    """Pair consecutive snapshots, returning one row for the newer side and one for the older.

    Only the latest upload of each snapshot is used.
    """
    ordering = Ordering(["network"], ["uploaded_at", "snapshot"])
    snapshots = files.groupBy("network", "snapshot").agg(
        F.max("uploaded_at").alias("uploaded_at")
    )
    current_upload = F.struct("snapshot", "uploaded_at")
    sides = F.create_map(F.lit(True), current_upload, F.lit(False), "before")
    return (
        ordering.previous(ordering.prepare(snapshots), "before", current_upload)
        .filter(F.isnotnull("before"))
        .select(
            "network",
            F.col("snapshot").alias("newer"),
            F.col("before.snapshot").alias("previous_snapshot"),
            F.explode(sides).alias("is_newer", "it"),
        )
        .select("*", "it.*")
        .drop("it")
    )


def interface_changes(files: DataFrame) -> DataFrame:
    """Return interfaces added, removed or changed between consecutive snapshots of a network."""
    group_key = ["network", "snapshot", "previous_snapshot", "host"]
    is_newer = F.col("is_newer")

    def get_latest_blocks(side: Column) -> Column:
        return F.coalesce(
            F.max_by("blocks", F.when(side, F.col("config_id"))), F.array()
        )

    devices = (
        with_host(
            join_lookup(
                files, _comparison_sides(files), ["network", "snapshot", "uploaded_at"]
            )
        )
        .withColumns(
            {"snapshot": F.col("newer"), "blocks": interface_blocks(F.col("text"))}
        )
        .groupBy(group_key)
        .agg(
            get_latest_blocks(is_newer).alias("new"),
            get_latest_blocks(~is_newer).alias("old"),
        )
    )
    # Most blocks are identical in both snapshots, so parse only those whose text differs.
    changed_blocks = F.create_map(
        F.lit(True),
        F.array_except("new", "old"),
        F.lit(False),
        F.array_except("old", "new"),
    )
    state = F.struct(*COMPARED_PROPERTIES)
    new, old = F.col("new"), F.col("old")
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    changed_fields = true_condition_names(
        **{name: ~new[name].eqNullSafe(old[name]) for name in COMPARED_PROPERTIES}
    )
    return (
        devices.select(
            *group_key, F.explode(changed_blocks).alias("is_newer", "blocks")
        )
        .select(*group_key, is_newer, F.explode("blocks").alias("block"))
        .transform(read_blocks)
        .groupBy(*group_key, "interface")
        .agg(
            F.max(F.when(is_newer, state)).alias("new"),
            F.max(F.when(~is_newer, state)).alias("old"),
        )
        .filter(~new.eqNullSafe(old))
        .select(
            *group_key,
            "interface",
            change.alias("change"),
            F.when(change == "changed", changed_fields)
            .otherwise(F.array())
            .alias("changed_fields"),
        )
    )
