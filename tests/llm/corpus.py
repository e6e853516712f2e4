"""Small test corpora. All texts, including the low-quality ones, and all languages are synthetic."""

import random

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.small_tables import create_small_df

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = {
    "aa": ["ka", "lo", "mi", "tu", "ne", "sa", "ri", "po"],
    "bb": ["sch", "ung", "ei", "ber", "ach", "tz", "ü", "keit"],
    "cc": ["да", "ро", "ни", "ст", "ве", "лю", "жи", "ом"],
}
# Output and intermediate column names of the operators, used to test for name collisions.
CONFLICTING_COLUMNS = (
    "row key score path line lines shard slot epoch n_tokens fingerprint rank draw cell start"
    " length held_back rejected label weight term node content dropped _salt _id"
).split()


def random_text(rng: random.Random, n_words: int, lang: str = "aa") -> str:
    words = (
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 5)))
        for _ in range(n_words)
    )
    return " ".join(words)


def edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, lang, source) rows with nulls, blanks, duplicates and a very long text."""
    rng = random.Random(1)
    duplicate_row = (1005, random_text(rng, 60), "aa", "s1")
    return [
        (1000, None, None, None),
        (1001, "", "aa", "s1"),
        (1002, " \n\t\n", "aa", None),
        (1003, "12 34 !", None, "s2"),
        (1004, "Éa 😀 中文 \x00 A\r\n", "bb", "s2"),
        duplicate_row,
        duplicate_row,
        (1005, random_text(rng, 50), "aa", "s2"),
        (None, duplicate_row[1], "aa", "s1"),
        (None, random_text(rng, 40), None, None),
        (None, None, None, None),
        (-(2**62), "x", "aa", "s1"),
        (2**62, random_text(rng, 40_000), "aa", "s1"),
    ]


def documents(
    spark: SparkSession, rows: list[tuple], add_conflicting: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text, ...) rows, with optional extra columns."""
    padded_rows = [(*row, *("aa", "s1")[len(row) - 2 :]) for row in rows]
    rows_with_length = [
        (*row, None if row[1] is None else len(row[1])) for row in padded_rows
    ]
    docs = create_small_df(spark, rows_with_length, SCHEMA).coalesce(3)
    return docs.withColumns(
        {name: F.lit("extra") for name in CONFLICTING_COLUMNS if add_conflicting}
    )


def id_order(doc_id: int | None) -> tuple[bool, int]:
    return doc_id is None, doc_id or 0


def uses_python_worker(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return any(keyword in plan for keyword in ("Python", "Arrow", "Pandas"))


def min_reachable_ids(adjacency: np.ndarray, ids: list[int | None]) -> list[int | None]:
    """Return the minimum id reachable from each node, given an adjacency matrix with self-loops."""
    while not np.array_equal(
        reachable := adjacency.astype(float) @ adjacency > 0, adjacency
    ):
        adjacency = reachable
    return [
        min((ids[index] for index in np.flatnonzero(row)), key=id_order)
        for row in adjacency
    ]
