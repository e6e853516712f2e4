"""Find near-duplicate embeddings with spherical-cap candidate filters and exact verification.

Identical vectors are deduplicated first. The vectors in each filter's bucket are compared in
bounded-size tiles that emit only link counts and a spanning forest, so a dense cluster is never
materialised as all of its pairs.

Each pair is counted in the largest bucket it shares. Most of a cluster has the same primary bucket
(``home``), so in its other buckets it is compared only with vectors whose primary bucket differs.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.batches import sizes_to_offsets
from netsieve.llm.components import component_roots, spanning_links
from netsieve.llm.frames import salted_join
from netsieve.llm.product_codes import CapFilters
from netsieve.llm.steps import save
from netsieve.session import ship_package

# Each bucket is hash-partitioned into tiles of about this many vectors.
TILE_ROWS = 384
# Small buckets are batched for comparison into bundles of about this many rows.
BUNDLE_ROWS = 256

_DECODE_ROWS = 1024


def embedding_groups(
    embeddings: DataFrame, min_cosine: float = 0.98, filters: CapFilters | None = None
) -> DataFrame:
    """Return the link count and duplicate group of each (``vec_id``, ``embedding``, ``label``) row.

    Vectors with the same dimension and label are linked if they share a filter and their
    double-precision cosine similarity is at least ``min_cosine``. The default filters are sized for
    the table and give over 99% recall at a similarity of 0.98, and higher recall above it. A lower
    threshold needs more codes.

    ``n_links`` counts the other directly linked rows, ``component_id`` is the minimum ``vec_id`` in
    the connected component, and ``kept`` is true if that is the row's own id. A row has no links if
    its label is null, or its vector is null, empty, zero or has a null or non-finite element.
    Duplicate rows link to each other and get the same result. Null ids sort last.
    """
    if not 0 < min_cosine <= 1:
        raise ValueError("min_cosine must be above 0 and at most 1")
    ship_package(embeddings.sparkSession)
    hashed = embeddings.select(
        "vec_id", "label", "embedding", _content_digest().alias("content")
    )
    nodes = save(
        hashed.filter(F.col("content").isNotNull())
        .groupBy("content", "label", "embedding")
        .agg(F.count("*").alias("n_copies"), F.min("vec_id").alias("first_id"))
        .withColumn("node", F.monotonically_increasing_id())
    )
    candidates = _assign_candidate_buckets(
        nodes, filters or CapFilters.for_size(nodes.count())
    )
    matches = save(_verify_candidates(nodes, _in_tiles(candidates), min_cosine))
    roots = component_roots(
        matches.select(F.col("node").alias("a"), F.col("partner").alias("b"))
    )
    node_stats = (
        nodes.join(
            matches.groupBy("node").agg(F.sum("n_links").alias("n_links")),
            "node",
            "left",
        )
        .join(roots, "node", "left")
        .select(
            "content",
            "first_id",
            F.coalesce("root", "node").alias("root"),
            (F.coalesce("n_links", F.lit(0)) + F.col("n_copies") - 1).alias("n_links"),
        )
    )
    component_ids = node_stats.groupBy("root").agg(
        F.min("first_id").alias("component_id")
    )
    groups = salted_join(node_stats, component_ids, "root", spread_by="content")
    component_id = F.coalesce("component_id", "vec_id").cast("long")
    members = save(hashed.select("vec_id", "content"))
    return salted_join(
        members, groups, "content", spread_by="vec_id", how="left"
    ).select(
        "vec_id",
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(F.col("vec_id")).alias("kept"),
    )


def _content_digest() -> Column:
    """Return a 128-bit digest of the label and vector, or null if either is invalid."""
    vector = F.col("embedding")
    max_abs = F.greatest(F.array_max(vector), -F.array_min(vector))
    is_valid = (
        F.col("label").isNotNull()
        & (max_abs > 0)
        & (max_abs < float("inf"))
        & (F.array_size(F.array_compact(vector)) == F.array_size(vector))
    )
    hashes = (
        F.xxhash64(F.lit(seed), "label", vector).alias(f"half{seed}") for seed in (0, 1)
    )
    return F.when(is_valid, F.struct(*hashes))


def _assign_candidate_buckets(nodes: DataFrame, filters: CapFilters) -> DataFrame:
    """Return (``node``, ``bucket``) rows, bucketed by label and filter, without singleton buckets.

    Bucket keys sort by descending bucket size.
    """

    @F.arrow_udf("array<long>")
    def match_filters(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _DECODE_ROWS):
                yield _decode(filters, vectors.slice(start, _DECODE_ROWS))

    exploded = nodes.select(
        "node", "label", F.explode(match_filters("embedding")).alias("filter")
    )
    entries = save(
        exploded.select("node", F.xxhash64("label", "filter").alias("bucket"))
    )
    bucket_sizes = entries.groupBy("bucket").count().filter(F.col("count") > 1)
    bucket_key = F.struct(
        (-F.col("count")).alias("fewness"), F.col("bucket").alias("number")
    )
    candidates = salted_join(entries, bucket_sizes, "bucket", spread_by="node")
    return save(candidates.select("node", bucket_key.alias("bucket")))


def _in_tiles(entries: DataFrame) -> DataFrame:
    """Add each entry's ``tile`` and ``n_met``; it is compared with tiles numbered below ``n_met``.

    A node's primary bucket (``home``) is its first in sort order. In any later bucket, the largest
    group sharing a primary bucket has already been compared pairwise. That group's tiles are
    numbered last and are not compared with each other.
    """
    primary_bucket = F.col("home")
    bucket = F.col("bucket")
    with_primary = save(
        entries.withColumn("home", F.min("bucket").over(Window.partitionBy("node")))
    )
    largest_groups = (
        with_primary.filter(primary_bucket != bucket)
        .groupBy("bucket", "home")
        .count()
        .groupBy("bucket")
        .agg(F.max(F.struct("count", "home")).alias("settled"))
    )
    n_compared = F.coalesce("settled.count", F.lit(0))
    n_pending_tiles = F.ceil((-bucket["fewness"] - n_compared) / TILE_ROWS)
    n_compared_tiles = F.ceil(n_compared / TILE_ROWS)
    node_hash = F.xxhash64("node")
    is_compared = primary_bucket == F.col("settled.home")
    tile = F.when(is_compared, n_pending_tiles + F.pmod(node_hash, n_compared_tiles))
    return save(
        salted_join(
            with_primary, largest_groups, "bucket", spread_by="node", how="left"
        ).select(
            "node",
            "bucket",
            tile.otherwise(F.pmod(node_hash, n_pending_tiles)).alias("tile"),
            (
                n_pending_tiles + F.when(is_compared, 0).otherwise(n_compared_tiles)
            ).alias("n_met"),
        )
    )


def _decode(filters: CapFilters, vectors: pa.Array) -> pa.Array:
    dims = pc.list_value_length(vectors).to_numpy()
    indices, filter_lists = [], []
    for dim in np.unique(dims):
        indices.append(np.flatnonzero(dims == dim))
        rows, filter_ids = filters.decode(_normalize_vectors(vectors.take(indices[-1])))
        filter_lists.append(
            pa.ListArray.from_arrays(sizes_to_offsets(np.bincount(rows)), filter_ids)
        )
    return pa.concat_arrays(filter_lists).take(np.argsort(np.concatenate(indices)))


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _verify_candidates(
    nodes: DataFrame, entries: DataFrame, min_cosine: float
) -> DataFrame:
    """Return partial ``n_links`` counts per ``node``, each with a ``partner`` in its component."""
    n_bundles = (entries.agg(F.sum("n_met")).first()[0] or 0) // BUNDLE_ROWS + 1
    assignments = F.collect_list(F.struct("bucket", "tile", "n_met")).alias("places")
    tile = F.col("tile")
    other_tile = F.col("other_tile")
    tile_pair = F.xxhash64(
        "bucket", F.least(tile, other_tile), F.greatest(tile, other_tile)
    )
    comparison_rows = (
        nodes.join(entries.groupBy("node").agg(assignments), "node")
        .select("*", F.inline("places"))
        .filter(F.col("n_met") > 0)
        .withColumn("other_tile", F.explode(F.sequence(F.lit(0), F.col("n_met") - 1)))
        .select(
            "node",
            "n_copies",
            "embedding",
            F.col("label").cast("string"),
            tile_pair.alias("meeting"),
            F.signum(tile - other_tile).alias("side"),
            F.filter("places.bucket", lambda b: b < F.col("bucket"))["number"].alias(
                "earlier"
            ),
            F.pmod(tile_pair, n_bundles).alias("bundle"),
            F.array_size("embedding").alias("length"),
        )
    )
    return comparison_rows.groupBy("bundle", "length").applyInArrow(
        lambda bundle: _compare_tiles(bundle, min_cosine),
        "node long, n_links long, partner long",
    )


def _compare_tiles(bundle: pa.Table, min_cosine: float) -> pa.Table:
    """Link similar rows within each tile pair, counting a link only in its first shared bucket."""
    node, n_copies, tile_pair, side = (
        bundle[name].to_numpy() for name in ("node", "n_copies", "meeting", "side")
    )
    unit_vectors = _normalize_vectors(bundle["embedding"].combine_chunks())
    label = bundle["label"].combine_chunks().dictionary_encode().indices.to_numpy()
    earlier_buckets = bundle["earlier"].combine_chunks()
    _, bucket = np.unique(earlier_buckets.flatten().to_numpy(), return_inverse=True)
    in_earlier_bucket = np.zeros((len(node), bucket.max(initial=0) + 1), np.float32)
    in_earlier_bucket[pc.list_parent_indices(earlier_buckets).to_numpy(), bucket] = 1

    is_link = (
        (tile_pair[:, None] == tile_pair)
        & (side[:, None] == -side)
        & (label[:, None] == label)
        & (node[:, None] != node)
        & (unit_vectors @ unit_vectors.T >= min_cosine)
        & (in_earlier_bucket @ in_earlier_bucket.T == 0)
    )
    rows, columns = np.nonzero(is_link)
    n_links = np.bincount(rows, n_copies[columns], len(node)).astype(np.int64)
    partner = node.copy()
    src, dst = spanning_links(rows, columns)
    partner[src] = node[dst]
    return pa.table({"node": node, "n_links": n_links, "partner": partner}).filter(
        n_links > 0
    )
