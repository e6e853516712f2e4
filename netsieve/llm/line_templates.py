"""Removal of boilerplate lines, including those with variable fields, by a log-template tree.

As in the Drain log parser (He et al., 2017), a fixed-depth tree routes each line to a leaf by its
token count and leading tokens, and tokens with a digit are masked. Drain then merges a leaf's lines
sequentially. This module uses majority voting, which is order-independent and does not need a leaf
to fit in one task: each line keeps the tokens most of its peers share; the rest become wildcards.

Only built-in DataFrame functions are used.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from netsieve.functions.arrays import let, evaluate_once
from netsieve.llm.frames import (
    document_key,
    salted_join,
    shuffle_partitions,
    unpack_row,
    pack_row,
)
from netsieve.llm.steps import Step, save

WILDCARD = "<*>"
NUMBER = "<NUM>"

_TOKEN = r"\S+"
_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s\d]*+\d\S*+"
_TOKEN_WITHOUT_DIGIT = r"(?<!\S)[^\s\d]++(?!\S)"

# Two texts rarely share a line with this many fixed tokens by chance, nor three with one fewer.
_DISTINCTIVE_TOKENS = 4
# A leaf is hashed into buckets of about this many distinct lines, assigned to tasks round-robin.
_LINES_PER_BUCKET = 64


@dataclass(frozen=True)
class TemplateTree:
    """Groups lines into templates and detects the templates that are boilerplate.

    The first ``leading_tokens`` select the leaf, and a template must fix a ``similarity`` fraction
    of the remaining tokens. To count as recurring, a template needs two distinct texts if it fixes
    four or more tokens, three if it fixes three or its lines match only through a wildcard, and
    ``min_documents`` regardless of length. Masked numbers count as fixed only where a line recurs
    with identical numbers. Exact duplicates of a document count once, because they are no evidence
    of boilerplate. With ``ignore_case``, lines are compared in lower case.
    """

    leading_tokens: int = 2
    similarity: float = 0.6
    min_documents: int = 10
    ignore_case: bool = False

    def __post_init__(self):
        if (
            self.leading_tokens < 1
            or not 0 < self.similarity <= 1
            or self.min_documents < 2
        ):
            raise ValueError(
                "need a leading token, a similarity in (0, 1] and two documents"
            )

    def drop_recurring(self, docs: DataFrame, keep_first: bool = False) -> DataFrame:
        """Remove recurring lines from ``text``, and add ``n_lines`` and ``n_dropped``.

        The first document (by id, nulls last) containing a template keeps it if it occurs in fewer
        than ``min_documents`` texts, so one of a set of near-duplicates is preserved. With
        ``keep_first`` it does so at any count. Exact duplicates of that document keep it too, so
        equal texts stay equal. Lines are split on line feeds. Blank lines are kept, as are lines
        that recur only within one text. A null text stays null with zero lines. Every row is
        returned, even if its text is now empty.
        """
        retain_first = F.lit(keep_first) | (F.col("n_documents") < self.min_documents)
        is_first = F.col("key.text_hash") == F.col("first.text_hash")
        occurrences = self._recurring(docs, spell_all=False).filter(
            ~(retain_first & is_first)
        )
        dropped = occurrences.groupBy("key").agg(
            F.collect_set("line_number").alias("dropped")
        )
        rows = docs.select(document_key().alias("key"), pack_row(docs))
        rows = rows.join(dropped, "key", "left").withColumn(
            "lines", F.split("row.text", "\n")
        )

        kept_indices = F.array_except(
            F.sequence(F.lit(0), F.size("lines") - 1), "dropped"
        )
        kept_text = F.array_join(
            F.transform(kept_indices, lambda i: F.col("lines")[i]), "\n"
        )
        text = F.when(F.isnull("dropped"), F.col("row.text")).otherwise(kept_text)
        cleaned = rows.select(
            F.col("row").withField("text", text).alias("row"),
            F.coalesce(F.array_size("lines"), F.lit(0)).alias("n_lines"),
            F.coalesce(F.array_size("dropped"), F.lit(0)).alias("n_dropped"),
        )
        return unpack_row(cleaned, "n_lines", "n_dropped")

    def recurring_lines(self, docs: DataFrame) -> DataFrame:
        """Return each occurrence (``key``, ``line_number``) of a recurring ``template``.

        Each row also has the template's ``n_documents`` and the key of its ``first`` document.
        """
        return self._recurring(docs, spell_all=True)

    def _recurring(self, docs: DataFrame, spell_all: bool) -> DataFrame:
        """Find occurrences of recurring templates, with the template text if ``spell_all`` is set.

        A leaf's only line is its own template, so its text is fetched only for ``spell_all``.
        """
        normalized = F.lower("text") if self.ignore_case else F.col("text")
        docs = docs.select(document_key().alias("key"), normalized.alias("text"))
        occurrences = self._uses_in_busy_leaves(docs)
        needs_vote = F.lit(spell_all) | ~F.col("is_alone")
        candidates = occurrences.rows.filter(needs_vote).select(
            "key", "line_number", "line"
        )
        templates = save(self._templates(_distinct_lines(docs, candidates)))

        def build_template_id(digest: Column) -> Column:
            return F.struct("line.leaf", digest.alias("digest")).alias("template_id")

        voted_id = build_template_id(F.xxhash64("template"))
        voted = salted_join(
            candidates, templates.select("line", voted_id, "needed"), "line", "key"
        )
        singletons = occurrences.rows.filter(~needs_vote).select(
            "key",
            "line_number",
            build_template_id(F.col("line.hash")),
            self._texts_needed(F.col("n_tokens")).alias("needed"),
        )
        matched = save(voted.drop("line").unionByName(singletons))
        occurrences.discard()

        recurring = (
            matched.groupBy("template_id")
            .agg(
                F.count_distinct("key.text_hash").alias("n_documents"),
                F.min("key").alias("first"),
                F.min("needed").alias("needed"),
            )
            .filter(F.col("n_documents") >= F.col("needed"))
        )
        if spell_all:
            texts = templates.select(voted_id, "template").distinct()
            recurring = recurring.join(texts, "template_id")
        enriched = salted_join(
            matched.drop("needed"), recurring, "template_id", spread_by="key"
        )
        return enriched.drop("template_id", "needed")

    def _texts_needed(self, n_fixed: Column) -> Column:
        """Return the number of texts a template with ``n_fixed`` tokens needs to count as recurring.

        Given a line's token count, this is a lower bound for any template of that line.
        """
        return (
            F.when(n_fixed >= _DISTINCTIVE_TOKENS, 2)
            .when(n_fixed == _DISTINCTIVE_TOKENS - 1, min(3, self.min_documents))
            .otherwise(self.min_documents)
        )

    def _leaf(self, line: Column) -> Column:
        prefix = F.regexp_extract(
            line, rf"\A(?:\s*+\S++){{1,{self.leading_tokens}}}", 0
        )
        leading = _tokens(F.regexp_replace(prefix, _TOKEN_WITH_DIGIT, NUMBER))
        return F.xxhash64("n_tokens", leading).alias("leaf")

    def _uses_in_busy_leaves(self, docs: DataFrame) -> Step:
        """Return the occurrences of each ``line`` whose leaf could contain a recurring line.

        A line is identified by its leaf and hash. ``is_alone`` marks a leaf's only distinct line.
        """
        line = F.col("line")
        numbered_lines = F.posexplode(F.split("text", "\n"))
        line_hash = F.xxhash64(line).alias("hash")
        occurrences = Step(
            docs.select("key", numbered_lines.alias("line_number", "line"))
            .select("*", evaluate_once(_token_count(line).alias("n_tokens")))
            .filter(F.col("n_tokens") > 0)
            .select("key", "line_number", self._leaf(line), line_hash, "n_tokens")
        )
        is_shared = F.min("key.text_hash") != F.max("key.text_hash")
        is_candidate = is_shared & (
            F.count("*") >= self._texts_needed(F.max("n_tokens"))
        )
        is_singleton = F.min("hash") == F.max("hash")
        leaves = occurrences.rows.groupBy("leaf").agg(
            is_singleton.alias("is_alone"), is_candidate.alias("is_busy")
        )
        candidate_leaves = leaves.filter("is_busy").drop("is_busy")
        candidates = Step(
            salted_join(
                occurrences.rows, candidate_leaves, "leaf", spread_by="key"
            ).select(
                "key",
                "line_number",
                F.struct("leaf", "hash").alias("line"),
                "n_tokens",
                "is_alone",
            )
        )
        occurrences.discard()
        return candidates

    def _templates(self, lines: DataFrame) -> DataFrame:
        """Derive a ``template`` for each line that shares enough tokens with enough of its leaf.

        ``needed`` is the number of texts required for that template to count as recurring.
        """
        n_tokens = F.col("n_tokens")
        min_support = self._texts_needed(n_tokens)
        n_leading = F.least(n_tokens, F.lit(self.leading_tokens))
        n_fixed = n_leading + F.ceil((n_tokens - n_leading) * self.similarity - 1e-9)
        # A line's peer count is the lowest support among its n_fixed best-supported tokens.
        n_peers = F.get(
            F.sort_array("votes.support", asc=False), (n_fixed - 1).cast("int")
        )
        # Small peer groups must be unanimous, or a value shared by some would split their template.
        quorum = F.greatest(
            F.floor(F.col("n_peers") / 2) + 1,
            F.least("n_peers", F.lit(self.min_documents)),
        )
        n_words = F.size(F.array_remove("fixed.token", NUMBER))
        # Two lines that differ in a word may just be an edit. A variable field requires a third.
        n_distinctive = (
            F.when(F.col("n_texts") >= min_support, n_tokens)
            .when(F.size("fixed") == n_tokens, n_words)
            .otherwise(F.least(n_words, F.lit(_DISTINCTIVE_TOKENS - 1)))
        )
        return (
            _compute_token_support(lines)
            .filter(F.col("support") >= min_support)
            .groupBy("task", "line", "n_texts", "n_tokens")
            .agg(
                F.sort_array(
                    F.collect_list(F.struct("place", "token", "support"))
                ).alias("votes")
            )
            .select("*", F.explode(F.array_compact(F.array(n_peers))).alias("n_peers"))
            .withColumn(
                "fixed", F.filter("votes", lambda vote: vote["support"] >= quorum)
            )
            .select(
                "line",
                _with_wildcards(F.col("fixed"), n_tokens).alias("template"),
                self._texts_needed(n_distinctive).alias("needed"),
            )
        )


def _compute_token_support(lines: DataFrame) -> DataFrame:
    """Return each ``token`` of each line with its leaf-wide ``support`` at position ``place``.

    Whole lines are shuffled to their bucket's ``task``, where their tokens are counted. Counts for
    the same leaf from other tasks are added as single-token rows with a null ``line``.
    """
    # A line of only numbers is not masked, or it would match every other such line.
    masked = F.when(
        F.col("text").rlike(_TOKEN_WITHOUT_DIGIT),
        F.regexp_replace("text", _TOKEN_WITH_DIGIT, NUMBER),
    ).otherwise(F.col("text"))
    n_tasks = shuffle_partitions(lines)
    leaf = F.col("line.leaf")
    bucket = F.pmod("line.hash", "n_hands")
    task = ((F.pmod(leaf, n_tasks) + bucket) % n_tasks).cast("int")
    bucketed = lines.withColumns(
        {"text": masked, "leaf": leaf, "task": task, "start": F.lit(0)}
    )
    bucket_lines = F.collect_list(
        F.struct("n_texts", _tokens(F.col("text")).alias("tokens"))
    )
    leaf_total = F.sum("n_texts").over(Window.partitionBy("leaf", "start", "text"))
    other_task_counts = (
        bucketed.filter(F.col("n_hands") > 1)
        .groupBy("leaf", "task", bucket)
        .agg(bucket_lines.alias("cards"))
        .select("leaf", "task", F.inline(_aggregate_token_counts(F.col("cards"))))
        .groupBy("leaf", "task", "start", "text")
        .agg(F.sum("n_texts").alias("n_texts"))
        .withColumn("n_texts", leaf_total - F.col("n_texts"))
        .filter(F.col("n_texts") > 0)
    )
    return (
        bucketed.unionByName(other_task_counts, allowMissingColumns=True)
        .repartitionById(n_tasks, "task")
        .withColumn("tokens", _tokens(F.col("text")))
        .withColumn("n_tokens", F.size("tokens"))
        .select("*", F.posexplode_outer("tokens").alias("place", "token"))
        .withColumn("place", F.col("start") + F.col("place"))
        .withColumn("field", F.xxhash64("leaf", "place", "token"))
        .withColumn(
            "support", F.sum("n_texts").over(Window.partitionBy("field", "task"))
        )
        .filter(F.isnotnull("line"))
        .select("task", "line", "n_texts", "n_tokens", "place", "token", "support")
    )


def _aggregate_token_counts(lines: Column) -> Column:
    """Sum ``n_texts`` for each distinct (position, token) pair in a bucket's lines."""

    def with_position(token: Column, position: Column) -> Column:
        return F.struct(position.alias("start"), token.alias("text"))

    def with_text_count(field: Column) -> Column:
        matches = F.filter(
            lines, lambda line: line["tokens"][field["start"]] == field["text"]
        )
        total = F.aggregate(
            matches["n_texts"], F.lit(0).cast("long"), lambda acc, n: acc + n
        )
        return field.withField("n_texts", total)

    fields = F.flatten(
        F.transform(lines, lambda line: F.transform(line["tokens"], with_position))
    )

    def deduplicate(ordered: Column) -> Column:
        return F.filter(
            ordered, lambda field, index: ~field.eqNullSafe(F.get(ordered, index - 1))
        )

    return F.transform(let(F.sort_array(fields), deduplicate), with_text_count)


def _distinct_lines(docs: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Materialize each distinct ``line`` with its ``text`` and ``n_texts``.

    ``n_hands`` is the number of buckets in the line's leaf.
    """
    lines = Step(
        occurrences.groupBy("line", F.col("line.leaf").alias("leaf")).agg(
            F.count_distinct("key.text_hash").alias("n_texts"),
            F.min(F.struct("key", "line_number")).alias("example"),
        )
    )
    sizes = lines.rows.groupBy("leaf").agg(
        F.ceil(F.count("*") / _LINES_PER_BUCKET).alias("n_hands")
    )
    columns = ["line", "n_texts", "n_hands"]
    lines_by_doc = (
        salted_join(lines.rows, sizes, "leaf", spread_by="line")
        .groupBy("example.key")
        .agg(F.collect_list(F.struct(*columns, "example.line_number")).alias("wanted"))
    )
    with_texts = save(
        docs.join(lines_by_doc, "key")
        .dropDuplicates(["key"])
        .select(F.split("text", "\n").alias("lines"), "wanted")
        .select("lines", F.inline("wanted"))
        .select(*columns, F.col("lines")[F.col("line_number")].alias("text"))
    )
    lines.discard()
    return with_texts


def _tokens(line: Column) -> Column:
    return F.regexp_extract_all(line, F.lit(_TOKEN), 0)


def _token_count(line: Column) -> Column:
    """Count a line's tokens, avoiding the regex in the common case of single-space separators."""
    needs_regex = reduce(or_, (line.contains(sep) for sep in ("  ", *"\t\v\f\r")))
    trimmed = F.trim(line)
    n_spaces = F.octet_length(trimmed) - F.octet_length(F.replace(trimmed, F.lit(" ")))
    regex_count = F.when(needs_regex, F.regexp_count(line, F.lit(_TOKEN)))
    return regex_count.otherwise(n_spaces + (trimmed != "").cast("int"))


def _with_wildcards(fixed: Column, n_tokens: Column) -> Column:
    """Render a template from the ``fixed`` tokens, sorted by position, with wildcards elsewhere."""

    def fill_gap(after: Column, before: Column) -> Column:
        return F.repeat(
            F.lit(f" {WILDCARD}"), before - F.coalesce(after, F.lit(-1)) - 1
        )

    def render_token(vote: Column, index: Column) -> Column:
        wildcards = fill_gap(F.get(fixed, index - 1)["place"], vote["place"])
        return F.concat(wildcards, F.lit(" "), vote["token"])

    tail = fill_gap(F.element_at(fixed, -1)["place"], n_tokens)
    return F.ltrim(F.concat(F.array_join(F.transform(fixed, render_token), ""), tail))
