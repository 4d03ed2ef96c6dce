"""Turn raw documents into packed training sequences: filter toxicity, remove near-duplicates, replace PII and pack.

Each stage takes the session, the previous stage's output and the table directory. Its result is checkpointed as
Parquet in the shared directory and read back, so losing an executor recomputes at most the current stage.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, size, struct, when

from holdfast.llm.jaccard import JaccardJoin
from holdfast.llm.packing import pack_documents
from holdfast.llm.pii import replace_pii
from holdfast.llm.queries import standard_tokenizer, get_surrogate_key
from holdfast.llm.toxicity import KnnToxicityEstimator
from holdfast.runtime import new_scratch_path
from holdfast.sources.tables import load_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the k-NN classifier flags as toxic. Null and empty texts have no neighbours and are kept."""
    return docs.where(
        ~KnnToxicityEstimator().fit(docs, load_table(spark, sf_dir, "labels")).rejects()
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the rows with the smallest id in each near-duplicate group. Texts without words are never duplicates."""
    return JaccardJoin().deduplicate(docs)


def replace_personal_data(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Replace PII with surrogate values, keeping every row. ``n_chars`` is recomputed where the text changed."""
    other_columns = struct("*").dropFields("text").alias("rest")
    replaced_df = replace_pii(
        docs.select("doc_id", "text", other_columns), get_surrogate_key(spark)
    )
    columns = {name: col("rest")[name] for name in docs.columns} | {"text": col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = when(size("replacements") > 0, length("text")).otherwise(
            columns["n_chars"]
        )
    return replaced_df.select(*(column.alias(name) for name, column in columns.items()))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document chunk with its token ids and sequence position. A null text yields only the EOS token."""
    return pack_documents(docs, standard_tokenizer().encode).withColumn(
        "ids_crc32", crc32("ids")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("ngram_jaccard_join", drop_near_duplicates),
    ("pii", replace_personal_data),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty input produces an empty result."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = new_scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
