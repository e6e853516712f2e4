"""Preview how new inventory files would change the effective variables of stored hosts.

Stored hosts, stored groups and file entries are all converted to layers of typed variables. The
"before" inventory is the stored layers; the "after" inventory is the top layer for each name.
Credentials are detected and hashed once per layer, before hosts inherit any values.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import json_text, secrets
from netsieve.operators import credentials, inventory, variables
from netsieve.operators.skew import latest
from netsieve.session import materialize

_ENTRY_KEY = ["is_host", "name"]
_STORED, _FROM_FILE, _FROM_DEFAULTS_FILE = range(3)


def variable_changes(
    hosts: DataFrame, groups: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per stored host and variable that ``files`` would add, remove or change.

    Values are compared by structure, type and scalar value, and reported as JSON text. If either
    contains a credential, both are redacted and the row is flagged ``withheld``. ``source_group``
    is the group that supplies the new value.
    """
    layers = materialize(
        _with_masked_vars(
            _stored_layers(hosts, groups).unionByName(_incoming_layers(files))
        )
    )
    before = _resolve_effective_vars(layers.filter(F.col("level") == _STORED)).drop(
        "source_group"
    )
    after = _resolve_effective_vars(
        latest(layers, _ENTRY_KEY, ["level"], ["group_names", "vars"]), among=hosts
    )
    old, new = F.col("old"), F.col("var_value")
    is_redacted = F.greatest(old["is_secret"], new["is_secret"])
    change = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    return (
        before.withColumnRenamed("var_value", "old")
        .join(after, ["host", "var_name"], "full")
        .filter(~old["identity"].eqNullSafe(new["identity"]))
        .select(
            "host",
            "var_name",
            change.alias("change"),
            F.when(~is_redacted, old["json"]).alias("old_value"),
            F.when(~is_redacted, new["json"]).alias("new_value"),
            "source_group",
            is_redacted.alias("withheld"),
        )
    )


def _resolve_effective_vars(
    layers: DataFrame, among: DataFrame | None = None
) -> DataFrame:
    hosts = layers.filter("is_host").withColumnRenamed("name", "host")
    if among is not None:
        hosts = hosts.join(among, "host", "left_semi")
    group_renames = {"name": "group_name", "group_names": "parents"}
    groups = layers.filter(~F.col("is_host")).withColumnsRenamed(group_renames)
    return inventory.effective_vars(hosts, groups)


def _member_struct(
    name: Column, json: Column, identity: Column | None = None
) -> Column:
    identity = json if identity is None else identity
    return F.struct(name.alias("name"), json.alias("json"), identity.alias("identity"))


def _stored_layers(hosts: DataFrame, groups: DataFrame) -> DataFrame:
    """Build layers from stored hosts and groups. Host columns override equivalent variables."""

    def as_json(column: str) -> Column:
        is_list = hosts.schema[column].dataType.typeName() == "array"
        return (json_text.quoted_list if is_list else json_text.quoted)(F.col(column))

    def to_members(var_map: Column) -> Column:
        entries = F.coalesce(F.map_entries(var_map), F.array())
        return F.transform(
            entries,
            lambda entry: _member_struct(
                entry["key"], json_text.quoted(entry["value"])
            ),
        )

    column_members = F.filter(
        F.array(
            *(
                _member_struct(F.lit(name), as_json(column))
                for name, column in variables.COLUMNS.items()
            )
        ),
        lambda member: member["json"].isNotNull(),
    )
    other_vars = F.map_filter(
        "vars", lambda name, _: ~F.array_contains("in_columns.name", name)
    )
    host_layers = hosts.withColumn("in_columns", column_members).select(
        F.lit(True),
        "host",
        "group_names",
        F.concat("in_columns", to_members(other_vars)),
    )
    group_layers = groups.select(
        F.lit(False), "group_name", "parents", to_members(F.col("vars"))
    )
    layers = host_layers.union(group_layers).toDF(*_ENTRY_KEY, "group_names", "members")
    return layers.withColumn("level", F.lit(_STORED))


def _incoming_layers(files: DataFrame) -> DataFrame:
    entries = inventory.decode_entries(files).filter(F.isnull("parse_error"))
    deduped = latest(
        entries, ["kind", "name"], inventory.ENTRY_ORDER, ["group_names", "members"]
    )
    valid_members = F.filter(
        "members", lambda member: member["has_string_key"] & (member["json"] != "null")
    )
    is_defaults = F.col("kind") == inventory.DEFAULTS
    return deduped.select(
        (F.col("kind") == "host").alias("is_host"),
        "name",
        "group_names",
        F.transform(
            valid_members, lambda member: member.dropFields("has_string_key")
        ).alias("members"),
        F.when(is_defaults, _FROM_DEFAULTS_FILE).otherwise(_FROM_FILE).alias("level"),
    )


def _with_masked_vars(layers: DataFrame) -> DataFrame:
    """Convert ``members`` to a ``vars`` map, reducing credentials to keyed hashes for comparison."""
    layer_key = [*_ENTRY_KEY, "level"]
    keyed_hash = secrets.make_keyed_hasher()
    name = F.col("member.name")
    json = F.col("member.json")
    doc = F.concat(F.lit("{"), json_text.quoted(name), F.lit(":"), json, F.lit("}"))
    docs = (
        layers.select(*layer_key, F.explode("members").alias("member"))
        .filter(json.isNotNull())
        .select(*layer_key, name.alias("var_name"), doc.alias("doc"))
    )
    secrets_by_layer = credentials.find_in_documents(docs).groupBy(layer_key)
    secret_names = secrets_by_layer.agg(F.collect_set("var_name").alias("secret_names"))

    def to_masked_entry(member: Column) -> Column:
        is_secret = F.array_contains("secret_names", member["name"]).eqNullSafe(True)
        value = F.struct(
            F.when(~is_secret, member["json"]).alias("json"),
            keyed_hash(member["identity"]).alias("identity"),
            is_secret.alias("is_secret"),
        )
        return F.struct(member["name"], F.when(member["json"].isNotNull(), value))

    return layers.join(secret_names, layer_key, "left").select(
        *layer_key,
        "group_names",
        F.map_from_entries(F.transform("members", to_masked_entry)).alias("vars")
    )
