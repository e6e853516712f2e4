"""Queries that run each operator with production parameters on the full tables in a folder."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.llm import (
    embedding_dedup,
    mixing,
    packing,
    sharding,
    simhash,
    suffix_dedup,
    tokens,
)
from netsieve.llm.frames import text_or_empty
from netsieve.llm.language_id import LanguageIdentifier
from netsieve.llm.line_templates import TemplateTree
from netsieve.llm.quality import QualityClassifier
from netsieve.llm.steps import save
from netsieve.llm.sum_of_squares import pack_whole_pieces
from netsieve.sources.filesystem import glob_escaped
from netsieve.sources.tables import repartition_small_scan

N_SHARDS = 40
SEQUENCE_LENGTH = 1024
LONG_SEQUENCE_LENGTH = 2048
MIN_QUALITY_SCORE = 0.3

# Training mix configuration. Unlisted sources default to the web domain.
SOURCES_OF_DOMAIN = {
    "books": ["src1", "src2", "src3", "src4"],
    "news": ["src5", "src6", "src7", "src8", "src9"],
    "science": ["src10", "src11"],
}
DOMAIN_WEIGHTS = {"web": 45, "books": 20, "news": 20, "science": 15}
LANGUAGE_WEIGHTS = {"en": 50, "de": 17, "fr": 17, "es": 16}
SOURCE_WEIGHTS = {"src0": 4}
MIXED_SHARE = 0.8
MAX_EPOCHS = 2


def read_corpus_table(
    spark: SparkSession, folder: str, name: str = "documents"
) -> DataFrame:
    """Read ``NAME.parquet``, a file or a folder of files, with its stored schema."""
    return spark.read.parquet(f"{glob_escaped(folder)}/{name}.parquet")


def default_tokenizer_file() -> str:
    """Return the URI of the byte-level BPE vocabulary in TOKENIZER_DIR."""
    return f"file://{os.path.abspath(os.environ['TOKENIZER_DIR'])}/byte_bpe_50k.json"


def suffix_array_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove repeats of 100+ bytes; return per-document counts and a hash of the remaining text."""
    deduped = suffix_dedup.remove_repeats(read_corpus_table(spark, folder), length=100)
    return deduped.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
        F.array_size("spans").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def hilbert_sharding(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each document a shard and slot, clustering by language, source and size."""
    content = text_or_empty().cast("binary")
    doc_metadata = read_corpus_table(spark, folder).select(
        "doc_id",
        (F.octet_length(content).cast("long") + 16).alias("size"),
        F.crc32(content).alias("text_crc32"),
        "lang",
        "source",
    )
    sharded = sharding.hilbert_shards(
        save(doc_metadata),
        ["lang", "source", "size"],
        N_SHARDS,
        tie_break=["doc_id", "text_crc32"],
    )
    return sharded.select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "curve_index",
        "lang",
        "source",
    )


def spherical_cap_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Match same-label vectors at a cosine threshold of 0.98 and flag group representatives."""
    embeddings = read_corpus_table(spark, folder, "embeddings")
    return embedding_dedup.embedding_groups(embeddings, min_cosine=0.98)


def neighbour_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score each document's quality, holding out one fifth of the labels from training."""
    docs = repartition_small_scan(read_corpus_table(spark, folder))
    held_out = _in_fold(0, 5)
    labels = read_corpus_table(spark, folder, "labels").filter(~held_out)
    scored = QualityClassifier.fit(docs, labels).score(docs)
    predicted = (F.col("score") >= MIN_QUALITY_SCORE).cast("int")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def kneser_ney_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's language, holding out one quarter of the documents from training."""
    docs = repartition_small_scan(read_corpus_table(spark, folder))
    held_out = _in_fold(2, 4)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        "lang_pred",
        "score",
        "cross_entropy",
        "rejected",
    )


def histogram_packing(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack document pieces into training sequences and return their positions and checksums."""
    docs = repartition_small_scan(read_corpus_table(spark, folder))
    pieces = tokens.token_pieces(
        docs, tokenizer_file or default_tokenizer_file(), SEQUENCE_LENGTH
    )
    digests = pieces.select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens"
    )
    return packing.pack_pieces(digests, SEQUENCE_LENGTH)


def template_line_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Remove lines whose templates recur across documents."""
    cleaned = TemplateTree().drop_recurring(read_corpus_table(spark, folder))
    return cleaned.select("doc_id", "text", "n_lines", "n_dropped")


def hierarchical_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Return the training mix, with one row per sampled document and epoch."""
    mixed = training_mix(read_corpus_table(spark, folder))
    return mixed.select(
        "doc_id",
        _source_domain().alias("domain"),
        "lang",
        "source",
        "epoch",
        "n_tokens",
    )


def training_mix(docs: DataFrame) -> DataFrame:
    """Sample ``docs`` using the production domain, language and source weights."""
    levels = [
        mixing.Level(_source_domain(), DOMAIN_WEIGHTS),
        mixing.Level("lang", LANGUAGE_WEIGHTS, default=5),
        mixing.Level("source", SOURCE_WEIGHTS),
    ]
    return mixing.mix(docs, levels, MIXED_SHARE, MAX_EPOCHS)


def simhash_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SimHash and the first document in its near-duplicate group."""
    groups = simhash.simhash_groups(
        repartition_small_scan(read_corpus_table(spark, folder))
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def sum_of_squares_packing(
    spark: SparkSession, folder: str, tokenizer_file: str | None = None
) -> DataFrame:
    """Pack documents into long sequences, splitting only those that exceed the sequence length."""
    pieces = tokens.token_pieces(
        repartition_small_scan(read_corpus_table(spark, folder)),
        tokenizer_file or default_tokenizer_file(),
        LONG_SEQUENCE_LENGTH,
        remainder_first=True,
    )
    piece = F.ceil(F.col("start") / LONG_SEQUENCE_LENGTH).cast("int").alias("piece")
    digests = pieces.select(
        "doc_id", piece, "start", "length", F.crc32("ids").alias("ids_crc32")
    )
    return pack_whole_pieces(digests, LONG_SEQUENCE_LENGTH)


def _in_fold(fold: int, n_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    checksum = F.crc32(F.col("doc_id").cast("string").cast("binary"))
    return (checksum % n_folds).eqNullSafe(fold)


def _source_domain() -> Column:
    cases = (
        F.when(F.col("source").isin(sources), domain)
        for domain, sources in SOURCES_OF_DOMAIN.items()
    )
    return F.coalesce(*cases, F.lit("web"))
