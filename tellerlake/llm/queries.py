"""Queries that run each corpus operator with production settings on the full tables in a corpus directory."""

import os

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    crc32,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
)

from tellerlake.llm.cross_entropy import fit_models, score_documents
from tellerlake.llm.decontamination import detect_contamination
from tellerlake.llm.importance import (
    fit_log_ratios,
    estimate_high_quality_count,
    resample,
)
from tellerlake.llm.language_id import fit_language_model, identify_languages
from tellerlake.llm.mixing import MixturePlan, plan_mixture, assign_round_robin_weights
from tellerlake.llm.rows import filter_by_keys
from tellerlake.llm.simhash import find_near_duplicate_groups
from tellerlake.llm.surrogates import replace_personal_data
from tellerlake.llm.tables import read_table
from tellerlake.llm.token_counts import count_tokens
from tellerlake.llm.toxicity import fit_lexicon, score_toxicity
from tellerlake.llm.vector_search import quantize, find_top_inner_products

TOKENIZER_FILE = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048
MIX_WEIGHTS = (5, 2, 1)
MIX_SCALE = 1.5
MIX_EPOCHS = 2
VECTOR_SCALE, QUERY_EVERY, NEIGHBOURS = 256, 50, 5
SURROGATE_KEY_SETTING = "spark.tellerlake.surrogate.secret"


def in_fold(fold: int, num_folds: int) -> Column:
    """Return whether ``doc_id`` hashes to ``fold`` out of ``num_folds``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def get_surrogate_key(spark: SparkSession) -> bytes | None:
    """Return the secret key for PII surrogates from the Spark config, or None if it is unset or empty."""
    return spark.conf.get(SURROGATE_KEY_SETTING, "").encode() or None


def get_high_quality_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the documents labelled as high quality, which form the target corpus."""
    return filter_by_keys(
        documents,
        col("doc_id"),
        labels.filter(col("quality") == 1).select("doc_id"),
        keep=True,
    )


def fit_quality_resampling(
    documents: DataFrame, labels: DataFrame
) -> tuple[np.ndarray, int]:
    """Return the log ratios and sample size for resampling towards high-quality documents."""
    return fit_log_ratios(
        get_high_quality_documents(documents, labels), documents
    ), estimate_high_quality_count(documents, labels)


def plan_default_mixture(documents: DataFrame) -> MixturePlan:
    """Plan a mixture of 1.5 times the corpus, with round-robin source weights 5, 2 and 1 and at most two epochs."""
    return plan_mixture(
        documents,
        assign_round_robin_weights(documents, MIX_WEIGHTS),
        MIX_SCALE,
        MIX_EPOCHS,
    )


def cross_entropy_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document by the cross-entropy difference between the high-quality and full-corpus models."""
    documents = read_table(spark, data_dir, "documents")
    target = get_high_quality_documents(
        documents, read_table(spark, data_dir, "labels")
    )
    return score_documents(documents, fit_models(target, documents))


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document, and flag documents that exceed the context window."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    counts = count_tokens(read_table(spark, data_dir, "documents"), tokenizer_path)
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    return identify_languages(
        documents, fit_language_model(documents.filter(~held_out))
    ).select(
        "doc_id",
        held_out.alias("held_out"),
        col("best_lang").alias("lang_pred"),
        col("confidence").alias("score"),
        (col("accepted_lang") != col("best_lang")).alias("rejected"),
        "entropy",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a fifth of the labels from training for evaluation."""
    documents = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    lexicon = fit_lexicon(
        documents, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return score_toxicity(documents, lexicon).select(
        "doc_id",
        held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
        size("toxic_terms").alias("n_terms"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex fingerprint and the minimum id in its near-duplicate group."""
    groups = find_near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_resampling(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's importance weight for the high-quality target, and whether it was sampled."""
    documents = read_table(spark, data_dir, "documents")
    resampled = resample(
        documents,
        *fit_quality_resampling(documents, read_table(spark, data_dir, "labels"))
    )
    return resampled.select(
        "doc_id", "log_weight", "gumbel_key", col("selected").alias("keep")
    )


def personal_data_surrogates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII in each document with surrogates, and report the replacement count and entity types."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    replaced = replace_personal_data(documents, get_surrogate_key(spark))
    entity_types = array_join(sort_array(array_distinct("surrogates.kind")), ",")
    return replaced.select(
        "doc_id",
        "text",
        size("surrogates").alias("n_replaced"),
        entity_types.alias("kinds"),
    )


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's sampled word count in the default mixture, with its source's size and target."""
    mixture = plan_default_mixture(read_table(spark, data_dir, "documents"))
    return mixture.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def exact_top_k(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every 50th embedding, find the top five other embeddings by quantized inner product."""
    embeddings = read_table(spark, data_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize(col("embedding"), VECTOR_SCALE).alias("vector")
    )
    return find_top_inner_products(
        vectors.filter(col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's overlap with benchmark items, with a digest of the matched item ids."""
    contamination = detect_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )
