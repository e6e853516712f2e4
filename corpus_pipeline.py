"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the output of the previous stage, and the table directory. All
but the last return the schema of the documents table. The operators in ``netsieve.llm`` define how
nulls, duplicate rows and other edge cases are handled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.llm import packing, queries, simhash, tokens
from netsieve.llm.language_id import LanguageIdentifier
from netsieve.llm.line_templates import TemplateTree
from netsieve.llm.steps import Step

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
# A document that loses more characters than this, and more than it retains, is a near-duplicate.
MAX_BOILERPLATE_CHARS = 300


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Label documents with their predicted language and drop those matching no trained language."""
    predictions = LanguageIdentifier.fit(docs).identify(docs.select(DOCUMENT_COLUMNS))
    accepted = predictions.filter(~F.col("rejected"))
    return accepted.withColumn("lang", F.col("lang_pred")).select(DOCUMENT_COLUMNS)


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines case-insensitively, keeping each only in the first text that contains it.

    Exact duplicates are cleaned identically, so the next stage still detects them. A document is
    dropped if it contained only boilerplate, or if only a fragment of a near-duplicate remains.
    """
    with_length = docs.select(*DOCUMENT_COLUMNS, F.length("text").alias("n_before"))
    cleaned = TemplateTree(ignore_case=True).drop_recurring(
        with_length, keep_first=True
    )
    changed = F.col("n_dropped") > 0
    n_removed_chars = F.col("n_before") - F.length("text")
    is_mostly_boilerplate = n_removed_chars > F.greatest(
        F.length("text"), F.lit(MAX_BOILERPLATE_CHARS)
    )
    return (
        cleaned.filter(~changed | (F.col("text").rlike(r"\S") & ~is_mostly_boilerplate))
        .withColumn(
            "n_chars", F.when(changed, F.length("text")).otherwise(F.col("n_chars"))
        )
        .select(DOCUMENT_COLUMNS)
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster linked by a SimHash Hamming distance of at most 2."""
    return simhash.drop_near_duplicates(
        docs.select(DOCUMENT_COLUMNS), shingle_words=3, radius=2
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so that token shares match the target weights."""
    return queries.training_mix(docs.select(DOCUMENT_COLUMNS)).select(DOCUMENT_COLUMNS)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row into sequences, including each copy of a repeated document."""
    chunks = tokens.token_pieces(
        docs, queries.default_tokenizer_file(), queries.SEQUENCE_LENGTH
    )
    return packing.pack_pieces(chunks, queries.SEQUENCE_LENGTH)


STAGES = [
    ("language_id", identify_languages),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet."""
    docs = queries.read_corpus_table(spark, sf_dir)
    previous_step = None
    for _, stage in STAGES:
        step = Step(stage(spark, docs, sf_dir))
        if previous_step:
            previous_step.discard()
        docs, previous_step = step.rows, step
    return docs
