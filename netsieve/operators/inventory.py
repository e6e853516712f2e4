"""Device inventory: parse raw files, upsert hosts and resolve group inheritance."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import json_text, yaml_text
from netsieve.functions.arrays import length_of, true_condition_names
from netsieve.operators import variables
from netsieve.operators.graphs.ancestry import resolve_ancestors
from netsieve.operators.ordered import Ordering
from netsieve.operators.skew import join_lookup, latest
from netsieve.session import materialize

DEFAULTS = "defaults"

# Maps each entry column to its YAML path and a parser that accepts only the expected type.
# Credentials are excluded.
ENTRY_FIELDS = {
    "hostname": ("hostname", json_text.as_string),
    "port": ("port", json_text.as_integer),
    "platform": ("platform", json_text.as_string),
    "group_names": ("groups", json_text.as_strings),
    "site": ("data.site", json_text.as_string),
    "device_role": ("data.role", json_text.as_string),
    "device_type": ("data.type", json_text.as_string),
    "domain": ("data.domain", json_text.as_string),
    "conf_sections": ("data.conf_sections", json_text.as_strings),
}
HOST_FIELDS = (
    "hostname",
    "port",
    "platform",
    "group_names",
    "conf_sections",
    "site",
    "device_role",
    "device_type",
)

# Fields that a host inherits from its groups or the defaults when unset.
INHERITED_FIELDS = tuple(name for name in ENTRY_FIELDS if name != "group_names")

# Sort order for deduplicating entries by kind and name; the last entry is kept.
ENTRY_ORDER = ["modified_at", "file_path", "entry_pos"]

_READ_KEYS = sorted({path.partition(".")[0] for path, _ in ENTRY_FIELDS.values()})
_KINDS_BY_FILE = {
    "/hosts.yaml": "host",
    "/groups.yaml": "group",
    "/defaults.yaml": DEFAULTS,
}


def decode_entries(files: DataFrame) -> DataFrame:
    """Return one row per host, group and defaults entry, plus an 'error' row per unreadable file.

    The ``members`` of an entry's data may contain credentials, so these rows must not be stored.
    """
    path = F.col("file_path")
    doc = F.col("decoded.doc")
    kind = F.coalesce(
        *[
            F.when(path.endswith(suffix), kind)
            for suffix, kind in _KINDS_BY_FILE.items()
        ]
    )
    wrapped_doc = F.when(
        F.col("kind") == DEFAULTS, F.concat(F.lit(f'{{"{DEFAULTS}":'), doc, F.lit("}"))
    )
    # A variant sorts its keys, so parse the top level as a map to preserve file order.
    entries = F.from_json(wrapped_doc.otherwise(doc), "map<string, variant>")
    members = yaml_text.mapping_members(
        F.col("text"), "data", F.col("kind") == DEFAULTS
    )
    zipped = F.arrays_zip(
        F.map_entries(entries).alias("named"), members.alias("members")
    )
    is_unreadable = F.col("parse_error").isNotNull()
    return (
        files.withColumn("kind", kind)
        .filter(F.col("kind").isNotNull())
        .withColumn("decoded", yaml_text.decode(F.col("text")))
        # Extract the error before exploding to avoid copying the whole file to every entry.
        .withColumn("parse_error", F.col("decoded.parse_error"))
        .select("*", F.posexplode_outer(zipped).alias("entry_pos", "it"))
        .withColumns({"name": F.col("it.named.key"), "entry": F.col("it.named.value")})
        .filter(is_unreadable | F.col("name").isNotNull())
        .select(
            "file_path",
            F.coalesce("entry_pos", F.lit(0)).cast("long").alias("entry_pos"),
            F.when(is_unreadable, "error").otherwise(F.col("kind")).alias("kind"),
            "name",
            *[
                parse(json_text.get_path(F.col("entry"), key)).alias(column)
                for column, (key, parse) in ENTRY_FIELDS.items()
            ],
            "it.members",
            F.map_keys(json_text.as_mapping(F.col("entry"))).alias("keys"),
            "modified_at",
            "parse_error",
        )
    )


def scan_entries(files: DataFrame) -> DataFrame:
    """Parse entries, redacting credentials from ``vars`` and listing redactions in ``withheld``."""
    members = F.col("members")
    other_keys = F.array_except("keys", F.lit(_READ_KEYS))
    redacted_cols = {
        "vars": variables.to_redacted_map(members),
        "withheld": variables.list_redactions(members, other_keys),
    }
    return decode_entries(files).withColumns(redacted_cols).drop("members", "keys")


def redacted_keys(entries: DataFrame) -> DataFrame:
    """Return one row per scanned entry and redacted ``key``, with the ``reason``."""
    return entries.select(
        "file_path", "entry_pos", "kind", "name", F.inline("withheld")
    )


def unreadable_files(entries: DataFrame) -> DataFrame:
    """Return the files that failed to parse, with the ``reason``."""
    return entries.select("file_path", F.col("parse_error").alias("reason")).dropna()


def _latest_entries(entries: DataFrame, kind: str) -> DataFrame:
    """Deduplicate entries of ``kind`` by name, preferring the most recently modified file."""
    return latest(
        entries.filter(F.col("kind") == kind),
        ["name"],
        ENTRY_ORDER,
        ["file_path", "entry_pos", *ENTRY_FIELDS, "vars"],
    )


def _number_entries(entries: DataFrame) -> DataFrame:
    """Return each entry's name and 1-based ``number``, ordered by file path and entry position."""
    order = ["file_path", "entry_pos"]
    return (
        Ordering([], order)
        .numbered(entries.select("name", *order), "number")
        .drop(*order)
    )


def resolve_host_inheritance(entries: DataFrame) -> DataFrame:
    """Return each host's latest entry, filling unset fields from its groups, then the defaults.

    Groups are searched depth-first in list order. ``inherited`` lists the fields that were filled.
    """

    def first_non_null_aggs(order_col: str) -> list[Column]:
        return [
            F.min_by(name, F.when(F.isnotnull(name), F.col(order_col))).alias(name)
            for name in INHERITED_FIELDS
        ]

    hosts = _latest_entries(entries, "host")
    groups = _latest_entries(entries, "group")
    group_fields = (
        resolve_ancestors(
            groups.withColumnsRenamed({"name": "group_name", "group_names": "parents"})
        )
        .join(groups.withColumnRenamed("name", "ancestor"), "ancestor")
        .groupBy("group_name")
        .agg(*first_non_null_aggs("turn"))
    )
    host_groups = hosts.select(
        "name", F.posexplode("group_names").alias("pos", "group_name")
    )
    from_groups = (
        join_lookup(host_groups, group_fields, ["group_name"])
        .groupBy("name")
        .agg(F.struct(*first_non_null_aggs("pos")).alias("of_groups"))
    )
    defaults = (
        _latest_entries(entries, DEFAULTS).select(F.struct(*INHERITED_FIELDS)).scalar()
    )
    fallbacks = {
        name: F.coalesce(f"of_groups.{name}", f"defaults.{name}")
        for name in INHERITED_FIELDS
    }
    is_inherited = {
        name: F.isnull(name) & value.isNotNull() for name, value in fallbacks.items()
    }
    return (
        hosts.join(from_groups, "name", "left")
        .withColumn("defaults", defaults)
        .withColumn("inherited", true_condition_names(**is_inherited))
        .withColumns(
            {name: F.coalesce(name, value) for name, value in fallbacks.items()}
        )
        .drop("of_groups", "defaults")
    )


def build_host_table(entries: DataFrame) -> DataFrame:
    """Build the host table from scanned entries, with inherited fields and a null ``network``."""
    hosts = materialize(resolve_host_inheritance(entries))
    return hosts.join(_number_entries(hosts), "name").select(
        F.col("name").alias("host"),
        (F.col("number") - 1).alias("host_pos"),
        F.lit(None).cast("string").alias("network"),
        *HOST_FIELDS,
        "vars",
    )


def build_group_table(entries: DataFrame) -> DataFrame:
    """Build the group table from scanned entries. The defaults replace a group of the same name."""
    groups = entries.filter(F.col("kind").isin("group", DEFAULTS))
    flagged = groups.withColumn("is_defaults", F.col("kind") == DEFAULTS)
    deduped = latest(
        flagged, ["name"], ["is_defaults", *ENTRY_ORDER], ["group_names", "vars"]
    )
    return deduped.toDF("group_name", "parents", "vars")


def upsert_hosts(stored: DataFrame, entries: DataFrame) -> DataFrame:
    """Upsert scanned hosts into the host table, adding ``action`` and ``source_file``.

    Existing hosts keep their position, network and variables. New hosts are appended.
    """
    non_column_vars = F.map_filter(
        "vars", lambda name, _: ~name.isin(*variables.COLUMNS)
    )
    incoming = _latest_entries(entries, "host").withColumn("vars", non_column_vars)
    inserts = incoming.join(
        stored.select(F.col("host").alias("name")), "name", "left_anti"
    )
    last_pos = stored.agg(F.coalesce(F.max("host_pos"), F.lit(-1))).scalar()
    new = incoming.join(_number_entries(inserts), "name", "left").select(
        F.col("name").alias("host"), F.struct("*").alias("new")
    )
    old = stored.select("host", F.struct("*").alias("old"))
    is_stored = F.col("old").isNotNull()
    is_incoming = F.col("new").isNotNull()

    def merge_field(use_new: Column, name: str) -> Column:
        return (
            F.when(use_new, F.col("new")[name])
            .otherwise(F.col("old")[name])
            .alias(name)
        )

    return old.join(new, "host", "full").select(
        "host",
        F.coalesce("old.host_pos", last_pos + F.col("new.number")).alias("host_pos"),
        "old.network",
        *[merge_field(is_incoming, name) for name in HOST_FIELDS],
        merge_field(~is_stored, "vars"),
        F.when(~is_stored, "inserted")
        .when(is_incoming, "updated")
        .otherwise("kept")
        .alias("action"),
        F.col("new.file_path").alias("source_file"),
    )


def find_conflicts(entries: DataFrame) -> DataFrame:
    """Return each host's conflicting fields and the file that takes precedence in a merge."""
    map_args = [
        arg for name in HOST_FIELDS for arg in (F.lit(name), F.to_json(F.struct(name)))
    ]
    return (
        entries.filter(F.col("kind") == "host")
        .select(
            "name",
            "modified_at",
            "file_path",
            F.explode(F.create_map(map_args)).alias("field", "value"),
        )
        .groupBy(F.col("name").alias("host"), "field")
        .agg(
            F.count("*").alias("n_files"),
            F.count_distinct("value").alias("n_values"),
            F.max(F.struct("modified_at", "file_path"))["file_path"].alias(
                "winning_file"
            ),
        )
        .filter(F.col("n_values") > 1)
    )


def filter_by_section(hosts: DataFrame, section: str) -> DataFrame:
    """Return the hosts whose ``conf_sections`` contain ``section``."""
    return hosts.filter(F.array_contains("conf_sections", section))


def memberships(hosts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return each host's direct (depth 1) and transitive group memberships."""
    host_groups = hosts.select("host", F.explode("group_names").alias("group_name"))
    return (
        join_lookup(host_groups, resolve_ancestors(groups), ["group_name"])
        .groupBy(F.col("ancestor").alias("group_name"), "host")
        .agg((F.min("distance") + 1).alias("depth"))
    )


def effective_vars(hosts: DataFrame, groups: DataFrame) -> DataFrame:
    """Resolve each host's variables by precedence: host, groups (depth-first), then defaults.

    Skipping visited groups yields the same first-visit order as a separate traversal from each
    group, so the hierarchy is traversed once rather than once per host.
    """
    exploded_vars = F.explode("vars").alias("var_name", "var_value")
    has_value = F.col("var_value").isNotNull()
    group_vars = groups.select(
        F.col("group_name").alias("source_group"), exploded_vars
    ).filter(has_value)
    ancestors = resolve_ancestors(groups).select(
        "group_name",
        F.lit(False).alias("is_fallback"),
        F.col("ancestor").alias("source_group"),
        "turn",
    )
    default_vars = group_vars.filter(F.col("source_group") == DEFAULTS).withColumns(
        {"group_name": F.lit(DEFAULTS), "is_fallback": F.lit(True)}
    )
    candidate_vars = ancestors.join(group_vars, "source_group").unionByName(
        default_vars, allowMissingColumns=True
    )

    search_order = F.array_append(F.coalesce("group_names", F.array()), DEFAULTS)
    host_groups = (
        hosts.withColumn("n_groups", length_of(F.col("group_names")))
        .select(
            "host", "n_groups", F.posexplode(search_order).alias("pos", "group_name")
        )
        .withColumn("is_fallback", F.col("pos") == F.col("n_groups"))
    )
    host_vars = hosts.select("host", F.lit(-1).alias("pos"), exploded_vars).filter(
        has_value
    )
    first_match = F.min_by(
        F.struct("var_value", "source_group"), F.struct("pos", "turn")
    )
    return (
        join_lookup(host_groups, candidate_vars, ["group_name", "is_fallback"])
        .unionByName(host_vars, allowMissingColumns=True)
        .groupBy("host", "var_name")
        .agg(first_match.alias("first"))
        .select("host", "var_name", "first.*")
    )


def domains(hosts: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the effective ``domain`` of each host that has one."""
    domain_vars = effective_vars(hosts, groups).filter(F.col("var_name") == "domain")
    return domain_vars.select("host", F.col("var_value").alias("domain"))


def with_role(df: DataFrame, hosts: DataFrame) -> DataFrame:
    """Add the ``device_role`` of each row's host, defaulting to 'unknown'."""
    roles = hosts.select("host", "device_role")
    return df.join(roles, "host", "left").fillna("unknown", "device_role")


def source_coverage(
    hosts: DataFrame, designs: DataFrame, configs: DataFrame, readings: DataFrame
) -> DataFrame:
    """Report which sources contain each host. One aggregation replaces three outer joins."""
    occurrences = readings.select("host", "polled_at")
    flags = {"in_inventory": hosts, "has_design": designs, "has_config": configs}
    for flag, source in flags.items():
        source_hosts = source.select("host", F.lit(True).alias(flag))
        occurrences = occurrences.unionByName(source_hosts, allowMissingColumns=True)
    is_complete = (
        F.col("has_design") & F.col("has_config") & F.isnotnull("last_polled_at")
    )
    status = (
        F.when(~F.col("in_inventory"), "unmanaged")
        .when(is_complete, "complete")
        .otherwise("incomplete")
    )
    return (
        occurrences.groupBy("host")
        .agg(
            *[(F.count(flag) > 0).alias(flag) for flag in flags],
            F.max("polled_at").alias("last_polled_at"),
        )
        .withColumn("status", status)
    )
