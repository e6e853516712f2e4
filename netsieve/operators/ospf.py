"""OSPF design analysis: effective settings, conflicts, area connectivity and path costs."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import ipv4
from netsieve.functions.arrays import index_by, let, look_up, look_up_all, evaluate_once
from netsieve.functions.config_text import without_spaces
from netsieve.functions.interfaces import DEFAULT_MTU
from netsieve.functions.ipv4 import Subnet
from netsieve.operators.audit import INTERFACE_KEY, current_state
from netsieve.operators.designs import subnet_of
from netsieve.operators.graphs.components import connected_components
from netsieve.operators.graphs.paths import shortest_paths
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize

BACKBONE = "0.0.0.0"
DEFAULT_NET_TYPE = "broadcast"
MIN_COST = 1
DEFAULT_PRIORITY = 1
MAX_PRIORITY = 255

# The network types on which routers elect a designated router.
ELECTING_NET_TYPES = ("broadcast", "non broadcast")


def _normalized_name(element: Column) -> Column:
    return without_spaces(element["name"])


def effective_interfaces(designs: DataFrame) -> DataFrame:
    """Return OSPF-enabled interfaces, applying interface settings, OSPF settings and defaults."""
    return _ports(designs).drop("priority", "router_id")


def _ports(designs: DataFrame) -> DataFrame:
    def build_area_entry(net: Column, pos: Column) -> Column:
        area = ipv4.id_to_number(net["area"])
        return let(
            area, lambda area_id: F.struct(area_id.isNull(), pos, area_id.alias("area"))
        )

    def resolve_interface(
        interface: Column, areas: Column, non_passive: Column
    ) -> Column:
        interface_area = ipv4.id_to_number(interface["ospf_config"]["area"])
        return F.struct(
            interface.alias("it"),
            F.coalesce(interface_area, look_up(areas, interface["ipv4"])["area"]).alias(
                "area"
            ),
            look_up(non_passive, _normalized_name(interface)).isNull().alias("passive"),
        )

    indexes = F.struct(
        index_by(F.col("ospf.nets"), lambda net: net["ip"], build_area_entry).alias(
            "areas"
        ),
        index_by(F.col("ospf.no_passives"), _normalized_name).alias("talking"),
    )
    candidates = let(
        indexes,
        lambda idx: F.transform(
            "interfaces", lambda x: resolve_interface(x, idx.areas, idx.talking)
        ),
    )
    interface = F.col("col.it")
    settings = interface["ospf_config"]
    return (
        designs.withColumn("router_id", ipv4.id_to_number(F.col("ospf.rid")))
        .select("network", "host", "router_id", F.posexplode(candidates))
        .filter(interface["enabled"] & F.isnotnull("col.area"))
        .select("*", evaluate_once(*subnet_of(interface).columns()))
        .filter(F.isnotnull("base"))
        .select(
            "network",
            "host",
            "pos",
            interface["name"].alias("name"),
            Subnet.from_columns().text.alias("subnet"),
            ipv4.to_text(F.col("col.area")).alias("area"),
            F.coalesce(F.lower(settings["net_type"]), F.lit(DEFAULT_NET_TYPE)).alias(
                "net_type"
            ),
            F.coalesce(interface["mtu"], F.lit(DEFAULT_MTU)).alias("mtu"),
            F.greatest(settings["cost"], F.lit(MIN_COST)).alias("cost"),
            "col.passive",
            settings["key_chain"].alias("key_chain"),
            F.coalesce(settings["priority"], F.lit(DEFAULT_PRIORITY)).alias("priority"),
            "router_id",
        )
    )


def segment_mismatches(ports: DataFrame) -> DataFrame:
    """Find attributes that differ between routers on a subnet, given ``effective_interfaces``."""
    attributes = {
        "area": F.col("area"),
        "mtu": F.col("mtu"),
        "net_type": F.col("net_type"),
        "passive": F.col("passive"),
        "authenticated": F.isnotnull("key_chain"),
    }
    settings = F.struct(
        *[value.cast("string").alias(name) for name, value in attributes.items()]
    )
    values = [F.sort_array(F.array_distinct(f"variants.{name}")) for name in attributes]
    by_attribute = F.map_from_arrays(F.lit(list(attributes)), F.array(*values))
    return (
        ports.filter(~F.col("subnet").endswith("/32"))
        .groupBy("network", "subnet")
        .agg(
            F.collect_set(settings).alias("variants"),
            F.count_distinct("host").alias("n_hosts"),
        )
        .filter((F.col("n_hosts") > 1) & (F.size("variants") > 1))
        .select(
            "network",
            "subnet",
            F.explode(by_attribute).alias("attribute", "found"),
            "n_hosts",
        )
        .filter(F.size("found") > 1)
    )


def designated_routers(designs: DataFrame) -> DataFrame:
    """Return each shared segment's designated and backup routers, assuming a simultaneous start."""
    segment_key = ["network", "subnet", "area"]
    ports = _ports(designs).filter(
        ~F.col("passive")
        & F.col("net_type").isin(*ELECTING_NET_TYPES)
        & ~F.col("subnet").endswith("/32")
    )
    priority = F.min_by("priority", "pos").alias("priority")
    routers = materialize(
        ports.groupBy(*segment_key, "host", "router_id").agg(priority)
    )
    is_eligible = F.col("priority").between(1, MAX_PRIORITY) & F.isnotnull("router_id")
    sort_key = F.when(
        is_eligible, F.struct(-F.col("priority"), -F.col("router_id"), "host")
    )
    elections = routers.groupBy(segment_key).agg(
        F.count("*").alias("n_hosts"),
        F.count(sort_key).alias("n_eligible"),
        F.min(sort_key)["host"].alias("designated"),
    )
    return (
        join_lookup(routers, elections.filter(F.col("n_hosts") > 1), segment_key)
        .groupBy(elections.columns)
        .agg(
            F.min(F.when(F.col("host") != F.col("designated"), sort_key))["host"].alias(
                "backup"
            )
        )
    )


def unconfirmed_endpoints(designs: DataFrame, readings: DataFrame) -> DataFrame:
    """Find shared-segment endpoints whose latest reading does not confirm they work as designed."""
    device_key = ["network", "host"]
    segment_key = ["network", "subnet"]
    normalized = readings.withColumn("interface", without_spaces(F.col("interface")))
    live_state = current_state(
        normalized, "reading_id", "admin_up", "active", "primary_network"
    )
    reporting_hosts = readings.select(
        *device_key, F.lit(True).alias("reports")
    ).distinct()
    live_subnet = Subnet.parse(F.col("primary_network")).text
    problem = (
        F.when(F.isnull("reports"), "host_missing")
        .when(F.isnull("reading_id"), "interface_missing")
        .when(~F.col("admin_up"), "shutdown")
        .when(~F.col("active"), "down")
        .when(F.isnull("admin_up") | F.isnull("active"), "unknown")
        .when(~live_subnet.eqNullSafe(F.col("subnet")), "wrong_subnet")
    )
    designed = materialize(
        effective_interfaces(designs)
        .filter(~F.col("subnet").endswith("/32"))
        .select(
            *segment_key,
            "host",
            "pos",
            "name",
            without_spaces(F.col("name")).alias("interface"),
        )
    )
    endpoints = materialize(
        join_lookup(designed, reporting_hosts, device_key, "left")
        .join(live_state, INTERFACE_KEY, "left")
        .select(
            *segment_key, "host", "pos", "name", problem.alias("problem"), "reading_id"
        )
    )
    counts = (
        endpoints.groupBy(*segment_key, "host")
        .agg(F.bool_or(F.isnull("problem")).alias("is_confirmed"))
        .groupBy(segment_key)
        .agg(
            F.count("*").alias("n_hosts"),
            F.count_if("is_confirmed").alias("n_confirmed"),
        )
        .filter(F.col("n_hosts") > 1)
    )
    return join_lookup(endpoints.filter(F.isnotnull("problem")), counts, segment_key)


def key_mismatches(designs: DataFrame) -> DataFrame:
    """Find subnets where no key is shared by all ``n_hosts`` authenticating routers.

    Keys are matched on ID, secret and algorithm. ``n_agreeing`` counts the routers with the most
    common key. Secrets are hashed before any shuffle.
    """
    segment_key = ["network", "subnet"]
    key = F.col("key")
    identity = F.struct(
        key["keyid"], key["key_string"], F.lower(key["crypto_algorithm"])
    )
    key_digests = (
        designs.select("host", F.inline("keychains"))
        .select(
            "host",
            F.col("chainname").alias("key_chain"),
            F.explode("keys").alias("key"),
        )
        .filter(key["keyid"].isNotNull() & key["key_string"].isNotNull())
        .select("host", "key_chain", F.sha2(F.to_json(identity), 256).alias("digest"))
    )
    # Every router also gets the sentinel digest '', whose count is the total for the subnet.
    digest_counts = (
        effective_interfaces(designs)
        .filter(
            ~F.col("passive")
            & F.isnotnull("key_chain")
            & ~F.col("subnet").endswith("/32")
        )
        .join(key_digests, ["host", "key_chain"], "left")
        .withColumn("digest", F.explode(F.array_compact(F.array("digest", F.lit("")))))
        .groupBy(*segment_key, "digest")
        .agg(F.count_distinct("host").alias("n_holders"))
    )
    n_agreeing = F.max(F.when(F.col("digest") != "", F.col("n_holders")).otherwise(0))
    return (
        digest_counts.groupBy(segment_key)
        .agg(F.max("n_holders").alias("n_hosts"), n_agreeing.alias("n_agreeing"))
        .filter(F.col("n_hosts") > F.greatest("n_agreeing", F.lit(1)))
    )


def area_conflicts(designs: DataFrame) -> DataFrame:
    """Find interfaces whose configured area conflicts with a network entry for their address."""

    def build_net_entry(net: Column, pos: Column) -> Column:
        return F.struct(
            pos.alias("net_pos"), ipv4.id_to_number(net["area"]).alias("net_area")
        )

    def with_entries(interface: Column, nets: Column) -> Column:
        return F.struct(
            interface["name"].alias("name"),
            interface["ipv4"].alias("ipv4"),
            ipv4.id_to_number(interface["ospf_config"]["area"]).alias("area"),
            look_up_all(nets, interface["ipv4"]).alias("entries"),
        )

    interfaces_with_nets = let(
        index_by(F.col("ospf.nets"), lambda net: net["ip"], build_net_entry),
        lambda nets: F.transform(
            "interfaces", lambda interface: with_entries(interface, nets)
        ),
    )
    return (
        designs.select("host", F.posexplode(interfaces_with_nets))
        .select("host", "pos", "col.*")
        .select("*", F.inline("entries"))
        .filter(F.col("area") != F.col("net_area"))
        .select(
            "host",
            "pos",
            "net_pos",
            "name",
            "ipv4",
            ipv4.to_text(F.col("area")).alias("interface_area"),
            ipv4.to_text(F.col("net_area")).alias("net_area"),
        )
    )


def dangling_references(designs: DataFrame) -> DataFrame:
    """Find OSPF entries whose interface or address is 'missing' or 'disabled' on the device."""

    def check_references(
        kind: str, targets: str, field: str, key_fn: Callable[[Column], Column]
    ) -> Column:
        def check_target(target: Column, pos: Column, index: Column) -> Column:
            return F.struct(
                F.lit(kind).alias("kind"),
                pos.alias("pos"),
                target.alias("target"),
                look_up(index, key_fn(target)).alias("all_disabled"),
            )

        disabled_index = index_by(
            F.col("interfaces"),
            lambda interface: key_fn(interface[field]),
            lambda interface, pos: interface["enabled"].eqNullSafe(False),
        )
        return let(
            disabled_index,
            lambda index: F.transform(
                targets, lambda x, pos: check_target(x, pos, index)
            ),
        )

    reference_lists = F.array(
        check_references("no_passive", "ospf.no_passives.name", "name", without_spaces),
        check_references("net", "ospf.nets.ip", "ipv4", lambda address: address),
    )
    problem = F.when(F.isnull("all_disabled"), "missing").when(
        F.col("all_disabled"), "disabled"
    )
    return (
        designs.select("host", F.inline(F.flatten(F.array_compact(reference_lists))))
        .select("host", "kind", "pos", "target", problem.alias("problem"))
        .dropna(subset=["target", "problem"])
    )


def shared_router_ids(designs: DataFrame) -> DataFrame:
    """Find routers with duplicate IDs within a network, in either dotted or integer notation."""
    routers = designs.select(
        "network", "host", ipv4.id_to_number(F.col("ospf.rid")).alias("id")
    )
    duplicate_ids = (
        routers.groupBy("network", "id")
        .agg(F.count("id").alias("n_hosts"), F.min("host").alias("first_host"))
        .filter(F.col("n_hosts") > 1)
    )
    return join_lookup(routers, duplicate_ids, ["network", "id"]).select(
        "network",
        "host",
        ipv4.to_text(F.col("id")).alias("rid"),
        "n_hosts",
        "first_host",
    )


def area_components(ports: DataFrame) -> DataFrame:
    """Return each area's connected components and whether they attach to the backbone."""
    area_key = ["network", "area"]
    members = materialize(
        ports.select(
            *area_key,
            "host",
            F.when(~F.col("passive"), F.col("subnet")).alias("segment"),
        ).distinct()
    )
    backbone = members.filter(F.col("area") == BACKBONE).select(
        "host", F.lit(True).alias("borders")
    )
    components = materialize(
        connected_components(members, area_key)
        .join(backbone.distinct(), "host", "left")
        .groupBy(*area_key, F.col("island").alias("piece"))
        .agg(
            F.count("*").alias("n_hosts"), (F.count("borders") > 0).alias("on_backbone")
        )
    )
    counts = components.groupBy(area_key).agg(F.count("*").alias("n_pieces"))
    return join_lookup(components, counts, area_key).select(
        *area_key, "piece", "n_hosts", "n_pieces", "on_backbone"
    )


def _adjacency_ports(designs: DataFrame) -> DataFrame:
    segment = F.concat_ws(" ", "area", "subnet").alias("segment")
    ports = effective_interfaces(designs).filter(~F.col("passive"))
    return materialize(ports.select("network", "host", "area", segment, "cost"))


def _root_routers(ports: DataFrame) -> DataFrame:
    backbone = ports.filter(F.col("area") == BACKBONE)
    return backbone.groupBy("network").agg(F.min("host").alias("root"))


def path_costs(designs: DataFrame) -> DataFrame:
    """Return each device's minimum cost from its network's root, and the fewest hops at that cost.

    The root is the first router by name with a non-passive backbone interface.
    """
    ports = _adjacency_ports(designs)
    roots = _root_routers(ports)
    return (
        join_lookup(designs.select("network", "host"), roots, ["network"], "left")
        .join(shortest_paths(ports, roots, ["network"]), ["network", "host"], "left")
        .select("network", "host", "root", "total_cost", "hops")
    )


def path_changes(designs: DataFrame, changed_designs: DataFrame) -> DataFrame:
    """Compare each device's minimum cost from its current ``root`` before and after a design change."""
    before = materialize(path_costs(designs))
    roots = before.filter(F.col("host") == F.col("root")).select("network", "root")
    after = shortest_paths(_adjacency_ports(changed_designs), roots, ["network"])
    old = F.col("cost_before")
    new = F.col("cost_after")
    effect = (
        F.when(old.isNull() & new.isNull(), "unreachable")
        .when(new.isNull(), "lost")
        .when(old.isNull(), "gained")
        .when(new > old, "dearer")
        .when(new < old, "cheaper")
        .otherwise("same")
    )
    return (
        before.withColumnRenamed("total_cost", "cost_before")
        .join(
            after.withColumnRenamed("total_cost", "cost_after"),
            ["network", "host"],
            "left",
        )
        .select("network", "host", "root", old, new, effect.alias("effect"))
    )
