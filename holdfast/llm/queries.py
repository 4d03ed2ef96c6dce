"""Predefined ``(spark, data_dir)`` queries that apply the corpus operators to the standard tables."""

import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, sha2, size

from holdfast.llm.bpe import encode_documents
from holdfast.llm.embedding_dedup import PivotIndex
from holdfast.llm.jaccard import JaccardJoin
from holdfast.llm.licenses import scan_licenses
from holdfast.llm.packing import (
    SequenceCapacity,
    split_documents,
    pack_pieces,
    compute_shard_count,
)
from holdfast.llm.pii import replace_pii
from holdfast.llm.token_counts import BatchBpeTokenizer, count_tokens
from holdfast.llm.toxicity import KnnToxicityEstimator
from holdfast.llm.vocabularies import read_ranks, vocabulary_path
from holdfast.sources.tables import load_table

MERGES_FILE = "byte_bpe_50k.json"
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"

# Spark redacts config values from its logs when the key contains "secret".
SURROGATE_SECRET_CONFIG_KEY = "spark.holdfast.surrogate.secret"
_PUBLIC_DEMO_KEY = "a public key, for trials only"


def standard_tokenizer() -> BatchBpeTokenizer:
    """Load the tokenizer used for token counting and sequence packing."""
    return BatchBpeTokenizer.from_file(vocabulary_path(MERGES_FILE))


def get_surrogate_key(spark: SparkSession) -> str:
    """Return the session's secret key for PII surrogates. If unset, warn and fall back to the public demo key."""
    key = spark.conf.get(SURROGATE_SECRET_CONFIG_KEY, None)
    if not key:
        warnings.warn(
            f"{SURROGATE_SECRET_CONFIG_KEY} is not set, so anyone could test guesses against the surrogates.",
            stacklevel=2,
        )
    return key or _PUBLIC_DEMO_KEY


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return their positions, with checksums instead of token IDs."""
    documents_df = load_table(spark, data_dir, "documents")
    capacity = SequenceCapacity()
    pieces_df = split_documents(
        documents_df, standard_tokenizer().encode, capacity.longest_piece
    )
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"),
        capacity,
        compute_shard_count(documents_df),
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and their positions."""
    return scan_licenses(load_table(spark, data_dir, "documents"))


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes and tokens in each document, and flag documents with more than 1,024 tokens."""
    return count_tokens(load_table(spark, data_dir, "documents"), standard_tokenizer())


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with SHA-256 digests of its token IDs and their decoded bytes."""
    ranks = read_ranks(vocabulary_path(RANKS_FILE))
    return encode_documents(
        load_table(spark, data_dir, "documents"), ranks, decode_again=True
    ).select(
        "doc_id",
        (length("ids") / 4).cast("long").alias("n_tokens"),
        sha2("ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity. Labels in the 20% ``held_out`` split are excluded from training."""
    documents_df = load_table(spark, data_dir, "documents")
    labels_df = load_table(spark, data_dir, "labels")
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
    scored_df = (
        KnnToxicityEstimator()
        .fit(documents_df, labels_df.where(~is_held_out))
        .score(documents_df)
    )
    return scored_df.select(
        "doc_id", is_held_out.alias("held_out"), *scored_df.columns[1:]
    )


def pii_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by surrogates, along with the replacements made."""
    replaced_df = replace_pii(
        load_table(spark, data_dir, "documents").select("doc_id", "text"),
        get_surrogate_key(spark),
    )
    return replaced_df.withColumn("n_replacements", size("replacements").cast("long"))


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's links, connected component and keep flag at cosine similarity 0.93 within its label."""
    return PivotIndex().near_duplicates(load_table(spark, data_dir, "embeddings"))


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's five-word shingle count and its connected component at Jaccard similarity 0.75."""
    return JaccardJoin().components(load_table(spark, data_dir, "documents"))
