"""Validate approved designs: field rules, addresses, described peers and key chains."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import ipv4
from netsieve.functions.arrays import (
    index_by,
    is_repeated,
    let,
    look_up,
    true_condition_names,
    evaluate_once,
)
from netsieve.functions.ipv4 import Subnet
from netsieve.operators import validation
from netsieve.operators.rules import RuleBook
from netsieve.operators.skew import join_lookup
from netsieve.schemas import SECTION_TYPES
from netsieve.session import materialize

WEAK_ALGORITHMS = ("md5", "hmac-sha-1")


def subnet_of(interface: Column) -> Subnet:
    """Return a designed interface's subnet, with a null base if the address or mask is missing."""
    return Subnet.around(
        ipv4.to_number(interface["ipv4"]), ipv4.mask_length(interface["mask"])
    )


def rule_violations(designs: DataFrame, rules: RuleBook) -> DataFrame:
    """Return rule violations for each section present in a design. Null fields count as absent."""
    docs = {section: F.to_json(F.struct(section)) for section in SECTION_TYPES}
    section_cols = [
        F.when(F.isnotnull(section), doc).alias(section)
        for section, doc in docs.items()
    ]
    sections = designs.select("host", *section_cols).unpivot(
        "host", list(docs), "section", "doc"
    )
    return validation.findings(sections.dropna(), rules).select(
        "host", "section", "path", "rule", "message"
    )


def non_private_addresses(designs: DataFrame) -> DataFrame:
    """Return the designed addresses that are 'malformed' or 'not_private'."""
    numeric_address = F.col("number")
    return (
        designs.select("host", F.posexplode("interfaces"))
        .withColumn("number", ipv4.to_number(F.col("col.ipv4")))
        .filter(F.isnotnull("col.ipv4") & ~ipv4.is_private(numeric_address))
        .select(
            "host",
            "pos",
            "col.name",
            "col.ipv4",
            F.when(numeric_address.isNull(), "malformed")
            .otherwise("not_private")
            .alias("reason"),
        )
    )


def check_described_peers(designs: DataFrame) -> DataFrame:
    """Check whether the peer in each 'link to PEER' description shares the interface's subnet."""
    peer = F.regexp_extract("col.description", r"\A *link +to +([^ ]+) *\z", 1)
    interfaces = designs.select("network", "host", F.posexplode("interfaces"))
    subnet = evaluate_once(*subnet_of(F.col("col")).columns())
    described_links = interfaces.filter(peer != "").select(
        "network", "host", "pos", peer.alias("peer"), subnet
    )
    host_as_peer = F.col("host").alias("peer")
    known_peers = designs.select("network", host_as_peer, F.lit(True).alias("is_known"))
    subnet_keys = F.array_distinct(
        F.transform("interfaces", lambda interface: subnet_of(interface).key)
    )
    peer_subnets = designs.select(
        "network",
        host_as_peer,
        F.explode(subnet_keys).alias("key"),
        F.lit(True).alias("is_shared"),
    )
    status = (
        F.when(F.col("peer") == F.col("host"), "self")
        .when(F.isnull("is_known"), "unknown_peer")
        .when(F.isnull("base"), "no_address")
        .when(F.col("is_shared"), "confirmed")
        .otherwise("not_shared")
    )
    return (
        described_links.withColumn("key", Subnet.from_columns().key)
        .transform(materialize)
        .transform(join_lookup, peer_subnets, ["network", "peer", "key"], "left")
        .transform(join_lookup, known_peers, ["network", "peer"], "left")
        .select(
            "host",
            "pos",
            "peer",
            Subnet.from_columns().text.alias("subnet"),
            status.alias("status"),
        )
    )


def unusable_key_chains(designs: DataFrame) -> DataFrame:
    """Return the interfaces whose key chain is 'undefined' on the device or has 'no_keys'."""

    def lacks_keys(chain: Column, pos: Column) -> Column:
        has_usable_key = F.exists(
            chain["keys"],
            lambda key: key.keyid.isNotNull() & key.key_string.isNotNull(),
        )
        return ~has_usable_key.eqNullSafe(True)

    def check_key_chain(interface: Column, chains: Column) -> Column:
        key_chain = interface["ospf_config"]["key_chain"]
        return F.struct(
            interface["name"].alias("name"),
            key_chain.alias("key_chain"),
            F.when(key_chain.isNotNull(), look_up(chains, key_chain)).alias(
                "lacks_keys"
            ),
        )

    chain_references = let(
        index_by(F.col("keychains"), lambda chain: chain["chainname"], lacks_keys),
        lambda chains: F.transform(
            "interfaces", lambda interface: check_key_chain(interface, chains)
        ),
    )
    problem = F.when(F.isnull("col.lacks_keys"), "undefined").when(
        F.col("col.lacks_keys"), "no_keys"
    )
    return (
        designs.select("host", F.posexplode(chain_references))
        .select("host", "pos", "col.name", "col.key_chain", problem.alias("problem"))
        .dropna(subset=["key_chain", "problem"])
    )


def key_problems(designs: DataFrame, weak_algorithms: Sequence[str]) -> DataFrame:
    """Return one row per key and problem. Secrets are hashed before any shuffle."""

    def flag_duplicates(field: str) -> Column:
        values = F.col("chain.keys")[field]
        return let(
            index_by(values, lambda value: value),
            lambda index: F.transform(values, lambda value: is_repeated(index, value)),
        ).alias(f"repeats_{field}")

    flagged_keys = F.arrays_zip(
        F.col("chain.keys").alias("key"),
        flag_duplicates("keyid"),
        flag_duplicates("key_string"),
    )
    keys = (
        designs.select(
            "network", "host", F.posexplode("keychains").alias("chain_pos", "chain")
        )
        .withColumn("chainname", F.col("chain.chainname"))
        .select("*", F.posexplode(flagged_keys).alias("key_pos", "it"))
        .filter(F.isnotnull("it.key"))
        .select(
            "network",
            "host",
            "chain_pos",
            "key_pos",
            "chainname",
            "it.key.keyid",
            "it.repeats_keyid",
            "it.repeats_key_string",
            F.lower("it.key.crypto_algorithm")
            .isin(list(weak_algorithms))
            .alias("is_weak"),
            F.sha2("it.key.key_string", 256).alias("digest"),
        )
    )
    shared_digests = (
        keys.groupBy("network", "digest")
        .agg((F.min("chainname") != F.max("chainname")).alias("is_shared"))
        .filter("is_shared")
    )
    problems = true_condition_names(
        weak_algorithm=F.col("is_weak"),
        duplicate_id=F.col("repeats_keyid"),
        repeated_secret=F.col("repeats_key_string"),
        shared_secret=F.col("is_shared"),
    )
    return join_lookup(keys, shared_digests, ["network", "digest"], "left").select(
        "host",
        "chain_pos",
        "key_pos",
        F.explode(problems).alias("problem"),
        "chainname",
        "keyid",
    )
