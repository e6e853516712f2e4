"""IP address analysis: duplicates, nested subnets, utilization, free ranges and summarization.

These operators avoid range joins by sweeping subnets in address order. The sweep is partitioned
into /16 buckets so that neither a large network nor a large subnet ends up in a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import interfaces, ipv4
from netsieve.functions.ipv4 import Subnet
from netsieve.operators.ordered import SLICE, Ordering
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize
from netsieve.small_tables import collect_small_table

SUBNET_KEY = ["network", "base", "length"]

# Sentinel prefix length for single-address lookup rows, which never enclose other rows.
PROBE_LENGTH = 33


def _address_bucket(address_col: str) -> Column:
    return F.shiftright(address_col, 16)


def with_enclosing(subnets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the ``enclosing`` bitmask, where bit N is set if a larger /N subnet contains this one.

    ``subnets`` must be unique on ``base`` and ``length`` per group, and is read twice. Each subnet
    sets its bit at its start and clears it at its end, so a running sum yields the bitmask.
    """
    subnet = Subnet.from_columns()
    bit = F.when(subnet.length < PROBE_LENGTH, ipv4.power_of_two(subnet.length))
    boundaries = F.stack(
        F.lit(2), subnet.base, subnet.length, bit, subnet.end, F.lit(-1), -bit
    )
    events = (
        subnets.select("*", boundaries.alias("_at", "_turn", "_change"))
        .filter((F.col("_turn") >= 0) | F.isnotnull("_change"))
        .withColumn(SLICE, _address_bucket("_at"))
    )
    with_bitmask = Ordering(keys, ["_at", "_turn"]).sum_before(
        events, "enclosing", F.col("_change")
    )
    return with_bitmask.filter(F.col("_turn") >= 0).select(
        *subnets.columns, "enclosing"
    )


def _nearest_enclosing() -> Subnet:
    length = F.when(F.col("enclosing") > 0, F.length(F.bin("enclosing")) - 1)
    return Subnet.around(F.col("base"), length)


def _primary_subnets(df: DataFrame) -> DataFrame:
    """Count interfaces per network and primary subnet, which is null for those without one."""
    subnet = Subnet.parse(F.col("primary_network"))
    return materialize(
        df.groupBy("network", *subnet.columns()).agg(F.count("*").alias("n_interfaces"))
    )


def find_duplicate_addresses(df: DataFrame) -> DataFrame:
    """Return one row per interface and address shared with another interface in its network."""
    addresses = F.array_distinct(F.transform("all_prefixes", ipv4.cidr_address))
    assigned = materialize(
        df.select(
            "network",
            "host",
            "interface",
            interfaces.is_up().alias("is_up"),
            F.explode(addresses).alias("number"),
        ).filter(F.isnotnull("number"))
    )
    duplicates = (
        assigned.groupBy("network", "number")
        .agg(
            F.count("*").alias("n_interfaces"),
            F.count_distinct("host").alias("n_hosts"),
            F.count_if("is_up").alias("n_up"),
        )
        .filter(F.col("n_interfaces") > 1)
    )
    address = ipv4.to_text(F.col("number")).alias("address")
    return join_lookup(assigned, duplicates, ["network", "number"]).select(
        "network", address, "host", "interface", "n_interfaces", "n_hosts", "n_up"
    )


def find_nested_subnets(df: DataFrame) -> DataFrame:
    """Return subnets strictly contained in another in the same network, with the nearest parent."""
    subnets = _primary_subnets(df).dropna()
    parents = subnets.toDF(
        "network", "parent_base", "parent_length", "n_parent_interfaces"
    )
    return (
        with_enclosing(subnets, ["network"])
        .filter(F.col("enclosing") > 0)
        .select("*", *_nearest_enclosing().columns("parent_"))
        .transform(join_lookup, parents, ["network", "parent_base", "parent_length"])
        .select(
            "network",
            Subnet.from_columns().text.alias("subnet"),
            Subnet.from_columns("parent_").text.alias("parent"),
            F.bit_count("enclosing").cast("long").alias("n_enclosing"),
            "n_interfaces",
            "n_parent_interfaces",
        )
    )


def utilization(df: DataFrame, policies: DataFrame) -> DataFrame:
    """Count the subnets and addresses that each network uses in each policy supernet."""
    supernet_cidr = F.col("supernet")
    subnet = Subnet.from_columns()
    valid_policies = policies.filter(
        Subnet.parse(supernet_cidr).text == supernet_cidr
    ).select("supernet")
    supernets = sorted(
        {row.supernet for row in collect_small_table(valid_policies, "policies")}
    )
    lengths = sorted({int(supernet.partition("/")[2]) for supernet in supernets})

    subnets = _primary_subnets(df)
    candidate_supernet = Subnet.around(subnet.base, F.col("wider_length"))
    # Count a subnet's addresses only if no other subnet within the supernet contains it.
    is_outermost = F.col("enclosing") < ipv4.power_of_two(candidate_supernet.length)
    usage = (
        with_enclosing(subnets.dropna(), ["network"])
        .withColumn("wider_length", F.explode(F.lit(lengths).cast("array<int>")))
        .filter(candidate_supernet.length <= subnet.length)
        .groupBy("network", candidate_supernet.key.alias("key"))
        .agg(
            F.count("*").alias("n_subnets"),
            F.sum(F.when(is_outermost, subnet.size)).alias("n_used"),
        )
    )
    return (
        subnets.select("network")
        .distinct()
        .withColumn("supernet", F.explode(F.lit(supernets).cast("array<string>")))
        .withColumn("key", Subnet.of_cidr(supernet_cidr).key)
        .join(usage, ["network", "key"], "left")
        .drop("key")
        .fillna(0)
        .withColumn("used_share", F.col("n_used") / Subnet.of_cidr(supernet_cidr).size)
    )


def free_ranges(df: DataFrame, supernet: str) -> DataFrame:
    """Return each network's maximal contiguous ranges of unused addresses in a supernet."""
    address_space = Subnet.literal(supernet)
    subnet = Subnet.from_columns()
    in_supernet = subnet.within(address_space)
    # Prefixes outside the supernet, plus one appended null, map to a sentinel just past its end.
    # The sentinel closes each network's last range.
    used_ranges = (
        df.select(
            "network",
            F.explode_outer(F.array_append("all_prefixes", None)).alias("prefix"),
        )
        .select("network", *Subnet.parse(F.col("prefix")).columns())
        .groupBy(
            "network",
            F.when(in_supernet, subnet.base)
            .otherwise(address_space.end)
            .alias("start"),
        )
        .agg(F.max(F.when(in_supernet, subnet.end)).alias("end"))
        .withColumn(SLICE, _address_bucket("start"))
    )
    gap_start = F.coalesce("reached", address_space.base)
    gap_end = F.col("start")
    return (
        Ordering(["network"], ["start"])
        .max_before(materialize(used_ranges), "reached", F.col("end"))
        .filter(gap_start < gap_end)
        .select(
            "network",
            ipv4.to_text(gap_start).alias("first_address"),
            ipv4.to_text(gap_end - 1).alias("last_address"),
            (gap_end - gap_start).alias("n_addresses"),
        )
    )


def designed_prefixes(designs: DataFrame) -> DataFrame:
    """Return each design's network and ``all_prefixes``. Addresses without a netmask become /32."""

    def to_prefix(interface: Column) -> Column:
        address = interface["ipv4"]
        return F.coalesce(
            ipv4.to_cidr(address, interface["mask"]), _host_route(address)
        )

    return designs.select(
        "network", F.transform("interfaces", to_prefix).alias("all_prefixes")
    )


def assignable_ranges(df: DataFrame, supernet: str) -> DataFrame:
    """Return ``free_ranges`` without the supernet's network and broadcast addresses.

    Interface addresses whose subnet is larger than the supernet are also excluded.
    """
    address_space = ipv4.parse_network(supernet)
    prefixes = F.coalesce("all_prefixes", F.array())
    reserved = F.lit([f"{address_space[0]}/32", f"{address_space[-1]}/32"])
    unavailable = F.concat(prefixes, F.transform(prefixes, _host_route), reserved)
    return free_ranges(
        df.withColumn("all_prefixes", F.array_distinct(unavailable)), supernet
    )


def _host_route(prefix: Column) -> Column:
    return F.concat(ipv4.address_part(prefix), F.lit("/32"))


def allocate_addresses(requests: DataFrame, available_ranges: DataFrame) -> DataFrame:
    """Allocate each network's lowest ``free_ranges`` addresses in host and interface order.

    Requests and ranges share one index per network, and each request is matched to the last range
    starting at or before its index. ``proposed_address`` is null once the ranges are exhausted.
    """
    ranges = materialize(
        available_ranges.select(
            "network",
            ipv4.to_number(F.col("first_address")).alias("first"),
            "n_addresses",
        )
    )
    indexed_ranges = (
        Ordering(["network"], ["first"])
        .sum_before(
            ranges.withColumn(SLICE, _address_bucket("first")),
            "turn",
            F.col("n_addresses"),
        )
        .select(
            "network", "turn", F.struct("turn", "first", "n_addresses").alias("range")
        )
    )
    indexed_requests = Ordering(["network"], ["host", "interface"]).numbered(
        requests, "turn"
    )
    events = materialize(
        indexed_requests.withColumn("turn", F.col("turn") - 1)
        .unionByName(indexed_ranges, allowMissingColumns=True)
        .withColumns({"is_request": F.isnull("range"), SLICE: _address_bucket("turn")})
    )
    offset = F.col("turn") - F.col("source.turn")
    address = F.when(
        offset < F.col("source.n_addresses"), F.col("source.first") + offset
    )
    return (
        Ordering(["network"], ["turn", "is_request"])
        .max_before(events, "source", F.col("range"))
        .filter("is_request")
        .select(
            *requests.columns, Subnet(address, F.lit(32)).text.alias("proposed_address")
        )
    )


def locate_management_addresses(
    hosts: DataFrame, interfaces_df: DataFrame
) -> DataFrame:
    """Return the longest prefix match and assignment status of each management address."""
    prefix = F.col("prefix")
    assigned = materialize(
        interfaces_df.select(
            "network", "host", F.explode("all_prefixes").alias("prefix")
        )
        .filter(ipv4.is_cidr(prefix))
        .select(
            "network",
            "host",
            ipv4.cidr_address(prefix).alias("address"),
            *Subnet.of_cidr(prefix).columns(),
        )
    )
    management_ips = hosts.select(
        "host",
        "hostname",
        "network",
        ipv4.to_number(F.col("hostname")).alias("address"),
    ).filter(F.isnotnull("address"))

    # A single aggregation deduplicates the subnets and flags which probed addresses are assigned.
    probe_columns = [
        F.col("address").alias("base"),
        F.lit(PROBE_LENGTH).alias("length"),
    ]
    subnets_and_probes = materialize(
        assigned.select(*SUBNET_KEY, F.lit(True).alias("is_needed"))
        .unionAll(
            management_ips.dropna().select("network", *probe_columns, F.lit(True))
        )
        .unionAll(assigned.select("network", *probe_columns, F.lit(False)))
        .groupBy(SUBNET_KEY)
        .agg(
            F.max("is_needed").alias("is_needed"),
            (~F.min("is_needed")).alias("is_held"),
        )
        .filter("is_needed")
    )
    prefix_matches = (
        with_enclosing(subnets_and_probes, ["network"])
        .filter(F.col("length") == PROBE_LENGTH)
        .select(
            "network",
            F.col("base").alias("address"),
            "is_held",
            _nearest_enclosing().text.alias("subnet"),
        )
    )
    host_ips = assigned.select(
        "network", "host", "address", F.lit(True).alias("is_own")
    ).distinct()
    status = (
        F.when(F.col("is_own"), "own")
        .when(F.col("is_held"), "other_host")
        .when(F.isnotnull("subnet"), "unassigned")
        .otherwise("no_subnet")
    )
    return (
        management_ips.join(host_ips, ["network", "host", "address"], "left")
        .join(prefix_matches, ["network", "address"], "left")
        .select("host", "hostname", "subnet", status.alias("status"))
    )


def summarize_subnets(subnets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the minimal set of CIDRs that exactly covers the ``subnet`` values of each group.

    Each outermost subnet adds its size to every block that contains it. A block is fully covered if
    that sum equals its size, and becomes a summary unless its sibling is also fully covered.
    """
    subnet = Subnet.from_columns()
    distinct_subnets = materialize(
        subnets.select(*keys, *Subnet.of_cidr(F.col("subnet")).columns()).distinct()
    )
    block = Subnet.around(subnet.base, F.col("block_length"))
    n_covered = F.sum(F.when(F.col("enclosing") == 0, subnet.size))
    covered_blocks = (
        with_enclosing(distinct_subnets, keys)
        .withColumn("block_length", F.explode(F.sequence(F.lit(0), subnet.length)))
        .groupBy(*keys, *block.columns("full_"))
        .agg(n_covered.alias("n_addresses"), F.count("*").alias("n_subnets"))
        .filter(F.col("n_addresses") == Subnet.from_columns("full_").size)
    )
    summary = Subnet.from_columns("full_")
    parent_base = Subnet.around(summary.base, summary.length - 1).base
    return (
        covered_blocks.groupBy(*keys, parent_base, "full_length", "n_addresses")
        .agg(
            F.count("*").alias("n_halves"),
            F.min("full_base").alias("full_base"),
            F.sum("n_subnets").alias("n_subnets"),
        )
        .filter(F.col("n_halves") == 1)
        .select(*keys, summary.text.alias("summary"), "n_subnets", "n_addresses")
    )
