"""Compute config anomaly scores from line frequencies among devices of the same role.

A feature (``trait``) is a config line qualified by its block header. Values are replaced with
placeholders so that device-specific values such as addresses are not flagged, unless one variant
dominates across the fleet, as with ``ip ssh version 2``. The model is the frequency of each feature
per role. A device's score is the total surprisal, in bits, of the rare features it has and the
common features it lacks. Each device is compared with the other devices of its role, with the rest
of the fleet counted as one extra peer so that small roles can also be scored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.models import templates
from netsieve.operators import inventory
from netsieve.operators.configs import DEVICE_KEY, current_configs
from netsieve.operators.ordered import Ordering
from netsieve.operators.skew import join_lookup
from netsieve.session import materialize

# A feature's presence or absence is anomalous if at most this fraction of a device's peers match.
MAX_UNUSUAL_SHARE = 0.1

# A line pattern is stable if its most frequent variant reaches both this share and this count.
MIN_STABLE_SHARE = 0.85
MIN_STABLE_OCCURRENCES = 10

# Sentinel feature added to every device so that devices without anomalies still get a row.
_ANY_DEVICE = ""


def _lines_with_block_header(block: Column, shape: Column) -> Column:
    """Split a block into lines, prefixing each body line with the header from ``shape``."""
    header = F.substring_index(shape, "\n", 1)
    context = F.when(header.startswith("interface "), "interface").otherwise(header)
    prefix = F.concat(F.lit("\n"), context, F.lit(" > "))
    return F.split(F.replace(block, F.lit("\n "), prefix), "\n")


def _config_lines(files: DataFrame) -> DataFrame:
    """Explode current configs into ``line`` and ``shape``; both are null for an empty config."""
    text = F.col("text")
    normalized_text = F.regexp_replace(
        templates.normalize_config_text(text), "\n  +", "\n "
    )
    blocks = {
        "line": templates.split_blocks(text),
        "shape": templates.split_blocks(templates.with_placeholders(text)),
    }
    lines = [
        F.flatten(F.zip_with(name, "shape", _lines_with_block_header)).alias(name)
        for name in blocks
    ]
    configs = current_configs(files, normalized_text.alias("text")).withColumns(blocks)
    return materialize(configs.select(*DEVICE_KEY, *lines)).select(
        *DEVICE_KEY, F.inline_outer(F.arrays_zip(*blocks))
    )


def _stable_line_patterns(lines: DataFrame) -> DataFrame:
    min_count = F.greatest(
        F.sum("count") * MIN_STABLE_SHARE, F.lit(MIN_STABLE_OCCURRENCES)
    )
    return (
        lines.groupBy("shape", "line")
        .count()
        .groupBy("shape")
        .agg((F.max("count") >= min_count).alias("is_settled"))
        .filter("is_settled")
    )


def extract_device_features(files: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return ``device_role`` and distinct ``traits`` for each device with a current config."""
    lines = _config_lines(files)
    feature = F.when(F.col("is_settled"), F.col("line")).otherwise(F.col("shape"))
    # A device's lines come from a single file, so the collected set is bounded by one input row.
    devices = (
        join_lookup(lines, _stable_line_patterns(lines), ["shape"], "left")
        .groupBy(DEVICE_KEY)
        .agg(
            F.array_union(F.collect_set(feature), F.array(F.lit(_ANY_DEVICE))).alias(
                "traits"
            )
        )
    )
    return inventory.with_role(devices, hosts)


def compute_feature_frequencies(devices: DataFrame) -> DataFrame:
    """Compute the ``share`` of each role's devices that have each ``trait``.

    For a device with the feature, ``alike_if_present`` is the fraction of its peers that also have
    it; ``alike_if_absent`` is the equivalent for a device without it. Features that are common
    across the fleet are included for every role.
    """
    join_keys = ["device_role", "trait"]
    n_with_feature = F.col("n_having")
    counts = (
        devices.select("device_role", F.explode("traits").alias("trait"))
        .groupBy(join_keys)
        .count()
    )
    counts = materialize(counts)
    n_devices = devices.count()
    fleet_counts = counts.groupBy("trait").agg(F.sum("count").alias("n_having"))

    def fleet_frequency(n_matching: Column) -> Column:
        return F.greatest(n_matching - 0.5, F.lit(0.5)) / max(n_devices, 1)

    def peer_frequency(n_in_role: Column, n_in_fleet: Column) -> Column:
        return (
            F.greatest(n_in_role - 1, F.lit(0)) + fleet_frequency(n_in_fleet)
        ) / F.col("n_peers")

    # This set is small: common features can barely outnumber the lines in an average config.
    common_features = fleet_counts.filter(
        fleet_frequency(n_devices - n_with_feature) <= MAX_UNUSUAL_SHARE
    )
    role_sizes = counts.filter(F.col("trait") == _ANY_DEVICE).select(
        "device_role", F.col("count").alias("n_peers")
    )
    zero_counts = role_sizes.withColumn(
        "usual", common_features.agg(F.collect_list("trait")).scalar()
    ).select("device_role", F.explode("usual").alias("trait"), F.lit(0).alias("count"))
    role_counts = materialize(
        counts.unionByName(zero_counts)
        .groupBy(join_keys)
        .agg(F.sum("count").alias("n"))
    )
    n, n_peers = F.col("n"), F.col("n_peers")
    return join_lookup(
        join_lookup(role_counts, role_sizes, ["device_role"]), fleet_counts, ["trait"]
    ).select(
        *join_keys,
        (n / n_peers).alias("share"),
        peer_frequency(n, n_with_feature).alias("alike_if_present"),
        peer_frequency(n_peers - n, n_devices - n_with_feature).alias(
            "alike_if_absent"
        ),
    )


def score(devices: DataFrame, frequencies: DataFrame) -> DataFrame:
    """Rank devices by ``score`` and list their unusual and missing lines, most anomalous first."""
    join_keys = ["device_role", "trait"]
    common_features = (
        frequencies.filter(F.col("alike_if_absent") <= MAX_UNUSUAL_SHARE)
        .groupBy("device_role")
        .agg(F.collect_list("trait").alias("usual"))
    )
    features_by_presence = F.create_map(
        F.lit(True), "traits", F.lit(False), F.array_except("usual", "traits")
    )
    observations = (
        join_lookup(devices, common_features, ["device_role"], "left")
        .select(
            *DEVICE_KEY,
            "device_role",
            F.explode(features_by_presence).alias("is_present", "listed"),
        )
        .select(
            *DEVICE_KEY, "device_role", "is_present", F.explode("listed").alias("trait")
        )
    )
    peer_frequency = F.expr("if(is_present, alike_if_present, alike_if_absent)")
    is_anomalous = peer_frequency <= MAX_UNUSUAL_SHARE

    def collect_anomalies(is_present: bool) -> Column:
        entry = F.when(
            is_anomalous & (F.col("is_present") == is_present),
            F.struct(peer_frequency, "trait"),
        )
        return F.sort_array(F.collect_list(entry))["trait"]

    # Decimal sums are independent of row order, which keeps the ranking deterministic.
    surprisal = (
        F.when(is_anomalous, -F.log2(peer_frequency)).otherwise(0).cast("decimal(9, 4)")
    )
    scored = materialize(
        join_lookup(observations, frequencies, join_keys)
        .filter(is_anomalous | (F.col("trait") == _ANY_DEVICE))
        .groupBy(*DEVICE_KEY, "device_role")
        .agg(
            F.sum(surprisal).cast("double").alias("score"),
            collect_anomalies(True).alias("unusual_lines"),
            collect_anomalies(False).alias("missing_lines"),
        )
    )
    by_score_desc = Ordering([], ["_negated", *DEVICE_KEY])
    with_sort_key = scored.withColumn("_negated", -F.col("score"))
    return by_score_desc.numbered(with_sort_key, "anomaly_rank").drop("_negated")
