"""A training mix whose token shares follow a tree of weights, such as domain, language, source.

Only built-in DataFrame functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from functools import reduce
from itertools import chain
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.llm.frames import (
    document_key,
    salted_join,
    shuffle_partitions,
    exclusive_prefix_sums,
    unpack_row,
    pack_row,
)
from netsieve.llm.steps import save
from netsieve.operators.skew import join_lookup

# In a tree with at most this many leaves, one task may hold all children of a node.
MAX_TASK_LEAVES = 100_000


@dataclass(frozen=True)
class Level:
    """One tree level: the column that names its nodes, and their weights relative to siblings.

    A key of ``weights`` is a node's name, or its path such as 'books/de', which takes precedence.
    Any other node, including one with a null name, has the ``default`` weight.
    """

    name: str | Column
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < float("inf")
            for weight in (self.default, *self.weights.values())
        ):
            raise ValueError("weights must be finite and not negative")

    def weight_of(self, path: Column) -> Column:
        pairs = chain.from_iterable(
            (key, float(value)) for key, value in self.weights.items()
        )
        weight_map = F.create_map(*map(F.lit, pairs)).cast("map<string, double>")
        path_key = F.array_join(path, "/", "")
        name_key = F.element_at(path, -1)
        return F.coalesce(
            weight_map[path_key], weight_map[name_key], F.lit(float(self.default))
        )


def word_count() -> Column:
    return F.regexp_count("text", F.lit(r"\S+"))


def mix(
    docs: DataFrame,
    levels: Sequence[Level],
    corpus_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Return one row per sampled document and zero-based ``epoch``, with its ``n_tokens``.

    The mix has ``corpus_share`` times the tokens of ``docs``, or as many as ``max_epochs`` passes
    allow. ``tokens`` is the token count, by default the word count. Each leaf fills its budget (see
    ``allocate_token_budgets``) with whole epochs, and the remainder with the closest-fitting prefix
    of one more epoch in seeded order, so it misses its budget by at most half a document.

    Documents without tokens, such as null texts, are excluded. Null is a valid node name.
    Duplicate rows count separately but are sampled together. Sampling depends on the seed, ids and
    texts, not on row order. Texts are not shuffled as long as the leaf table can be broadcast.
    """
    n_tokens = (word_count() if tokens is None else tokens).cast("long")
    names = (
        F.col(level.name) if isinstance(level.name, str) else level.name
        for level in levels
    )
    rows = docs.select(
        pack_row(docs),
        F.array(*(name.cast("string") for name in names)).alias("path"),
        F.xxhash64(document_key()).alias("identity"),
        F.greatest(n_tokens, F.lit(0)).alias("n_tokens"),
    )
    sizes = save(rows.drop("row")).filter(F.col("n_tokens") > 0)
    leaves = save(sizes.groupBy("path").agg(F.sum("n_tokens").alias("n_tokens")))
    quotas = allocate_token_budgets(leaves, levels, corpus_share, max_epochs).select(
        "path",
        F.expr("budget div n_tokens").cast("int").alias("whole_epochs"),
        (F.col("budget") % F.col("n_tokens")).alias("rest"),
    )
    quotas = save(quotas)
    draw = F.xxhash64(F.lit(seed), "whole_epochs", "identity")
    plan = quotas.join(_sampling_cutoffs(sizes, quotas, draw), "path", "left").drop(
        "rest"
    )

    n_epochs = F.col("whole_epochs") + F.when(draw <= F.col("last_draw"), 1).otherwise(
        0
    )
    epochs = F.when(
        (n_epochs > 0) & (F.col("n_tokens") > 0), F.sequence(F.lit(0), n_epochs - 1)
    )
    sampled = join_lookup(rows, plan, ["path"]).withColumn("epoch", F.explode(epochs))
    return unpack_row(sampled, "epoch", "n_tokens")


def allocate_token_budgets(
    leaves: DataFrame, levels: Sequence[Level], corpus_share: float, max_epochs: int
) -> DataFrame:
    """Add a token ``budget`` to each leaf, given its ``path`` of names and its ``n_tokens``.

    A node's budget is split among its children by weight. Budget that a child cannot supply within
    ``max_epochs`` is redistributed to its siblings, again by weight, and reaches the children of an
    ancestor only when all those siblings are exhausted. A node of weight zero gets no budget.
    """
    if not levels or corpus_share < 0 or max_epochs < 1:
        raise ValueError(
            "need a level, a share that is not negative, and at least one epoch"
        )

    def path_prefix(depth: int) -> Column:
        return F.slice("path", 1, depth)

    is_small = leaves.count() <= MAX_TASK_LEAVES
    has_weight = [
        level.weight_of(path_prefix(depth)) > 0 for depth, level in enumerate(levels, 1)
    ]
    leaf_capacity = F.when(
        reduce(and_, has_weight), F.col("n_tokens") * max_epochs
    ).otherwise(0)
    capacity = F.sum(leaf_capacity).alias("capacity")
    nodes = leaves.groupBy(path_prefix(0).alias("path")).agg(
        capacity, (F.sum("n_tokens") * float(corpus_share)).alias("budget")
    )
    for depth, level in enumerate(levels, 1):
        children = (
            leaves.groupBy(path_prefix(depth).alias("path"))
            .agg(capacity)
            .filter(F.col("capacity") > 0)
            .withColumns(
                {
                    "parent": path_prefix(depth - 1),
                    "weight": level.weight_of(F.col("path")),
                }
            )
        )
        spare = nodes.selectExpr("path AS parent", "capacity - budget AS spare")
        filled = (_water_fill_by_window if is_small else _water_fill_by_band)(
            children, spare
        )
        nodes = filled.selectExpr(
            "path", "capacity", "least(capacity, level * weight) AS budget"
        )
    budget = F.coalesce(F.round("budget").cast("long"), F.lit(0))
    return leaves.join(nodes.select("path", "budget"), "path", "left").withColumn(
        "budget", budget
    )


def _water_fill_by_window(children: DataFrame, spare: DataFrame) -> DataFrame:
    """Add the water-filling ``level``: the tokens per unit weight that siblings get, up to capacity.

    Sort siblings by descending capacity per weight, and compute a candidate level for each prefix
    by assuming it holds all of the parent's spare capacity. Any prefix but the correct one
    underestimates the level, so the true level is the maximum over all candidates.
    """
    siblings = Window.partitionBy("parent")
    cumulative = siblings.orderBy((F.col("capacity") / F.col("weight")).desc())
    level = (F.sum("capacity").over(cumulative) - F.col("spare")) / F.sum(
        "weight"
    ).over(cumulative)
    candidates = children.join(spare.hint("merge"), "parent").withColumn("level", level)
    return candidates.withColumn("level", F.max("level").over(siblings))


def _water_fill_by_band(children: DataFrame, spare: DataFrame) -> DataFrame:
    """Materialize the same result as ``_water_fill_by_window`` for any number of siblings."""
    sort_key = -F.log(F.col("capacity") / F.col("weight"))
    prefix_sums = exclusive_prefix_sums(
        children.withColumn("tightness", sort_key),
        "parent",
        "tightness",
        F.floor(F.col("tightness") * 64),
        ["capacity", "weight"],
    )
    level = F.expr("(capacity_before + capacity - spare) / (weight_before + weight)")
    levels = (
        salted_join(save(prefix_sums), spare, "parent", spread_by="tightness")
        .groupBy("parent")
        .agg(F.max(level).alias("level"))
    )
    return save(salted_join(children, levels, "parent", spread_by="path"))


def _sampling_cutoffs(sizes: DataFrame, quotas: DataFrame, draw: Column) -> DataFrame:
    """Return the highest sampling hash (``draw``) included in each leaf's partial epoch."""
    candidates = join_lookup(sizes, quotas.filter(F.col("rest") > 0), ["path"])
    candidates = candidates.select(
        F.struct("path", "rest").alias("leaf"), draw.alias("draw"), "n_tokens"
    )
    band = F.shiftright("draw", 64 - shuffle_partitions(sizes).bit_length())
    return (
        exclusive_prefix_sums(candidates, "leaf", "draw", band, ["n_tokens"])
        .filter(
            2 * F.col("n_tokens_before") + F.col("n_tokens") <= 2 * F.col("leaf.rest")
        )
        .groupBy("leaf.path")
        .agg(F.max("draw").alias("last_draw"))
    )
