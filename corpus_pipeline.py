"""Build a training mix from a raw corpus: quality filtering, deduplication, decontamination, pseudonymization, mixing.

Each stage takes a Spark session, the previous stage's output, and the corpus directory containing the labels and
benchmark tables. Every stage except the last preserves its input columns, regardless of their names.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from tellerlake.llm.decontamination import drop_contaminated
from tellerlake.llm.importance import filter_resampled
from tellerlake.llm.mixing import materialize_mixture
from tellerlake.llm.queries import (
    fit_quality_resampling,
    plan_default_mixture,
    get_surrogate_key,
)
from tellerlake.llm.rows import unique_column_name
from tellerlake.llm.simhash import drop_near_duplicates
from tellerlake.llm.surrogates import replace_personal_data
from tellerlake.llm.tables import read_table
from tellerlake.scratch import materialize


def select_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents, favouring those similar to the highly rated ones.

    The sample size is the number of high-quality documents estimated from the labels. Null and empty texts get a
    neutral weight, and duplicate rows are kept or dropped together. If there are no labels, all rows are kept.
    """
    return filter_resampled(
        docs, *fit_quality_resampling(docs, read_table(spark, sf_dir, "labels"))
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id (nulls last) per near-duplicate cluster. Texts with no words form one cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with at least 5% overlap with the benchmark. Texts with no words are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pseudonymize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with surrogate values and recompute ``n_chars`` for modified texts. No rows are dropped."""
    report_col = unique_column_name(docs, "_surrogates")
    pseudonymized_df = replace_personal_data(docs, get_surrogate_key(spark), report_col)
    n_chars = when(size(report_col) > 0, length("text")).otherwise(col("n_chars"))
    return pseudonymized_df.withColumn("n_chars", n_chars).drop(report_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Build the training mix: one row per document span, with its text, shard, block and position in the block.

    Texts with no words produce no spans, null is a separate source, and duplicate rows count as separate documents.
    """
    return materialize_mixture(docs, plan_default_mixture(docs))


STAGES = [
    ("quality", select_quality),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("personal_data", pseudonymize),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``. An empty table produces an empty mix.

    Each stage's output is materialized to shared storage, so losing an executor recomputes at most one stage.
    """
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
