"""Test that importance resampling favors text similar to the target and samples in proportion to the weights."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import avg, col

from tellerlake.llm.importance import (
    fit_log_ratios,
    estimate_high_quality_count,
    filter_resampled,
    resample,
)
from tellerlake.llm.queries import fit_quality_resampling
from tellerlake.llm.tables import SCHEMAS, read_table
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, create_df, rows_of, sample_archive_path


def test_filters_held_out_documents_by_quality(spark):
    documents, labels = (
        read_table(spark, sample_archive_path("sf0.1"), name)
        for name in ("documents", "labels")
    )
    is_held_out = col("doc_id") % 3 == 0
    resampled_df = resample(
        documents, *fit_quality_resampling(documents, labels.filter(~is_held_out))
    )
    held_out_df = resampled_df.join(labels.filter(is_held_out), "doc_id")
    selection_rates = dict(
        rows_of(held_out_df.groupBy("quality").agg(avg(col("selected").cast("int"))))
    )
    assert selection_rates[1] > 0.99 and selection_rates[0] < 0.15


def test_samples_in_proportion_to_weights(spark):
    # With one bucket, a single-token text has two features and therefore three times the weight of an empty text.
    resampled_df = resample(
        texts(spark, ["a", ""] * 20_000), np.array([math.log(3) / 2]), 1000
    )
    counts = dict(rows_of(resampled_df.filter("selected").groupBy("text").count()))
    assert sum(counts.values()) == 1000 and counts["a"] == pytest.approx(750, abs=45)


def test_ranks_edge_case_rows_by_gumbel_key_regardless_of_partitioning(spark):
    documents = with_conflicting_columns(create_corpus_df(spark, edge_case_rows()))
    log_ratios = fit_log_ratios(
        texts(spark, [generate_text("target", 20_000)]), documents
    )
    columns = ("doc_id", "log_weight", "gumbel_key", "selected")
    results = rows_of(resample(documents, log_ratios, 6).select(*columns))
    cutoff = sorted((row[2] for row in results), reverse=True)[5]
    assert len(results) == len(edge_case_rows()) and all(
        row[3] == (row[2] >= cutoff) for row in results
    )
    assert {row[1] for row in results if row[0] in (900, 901, 902)} == {0.0}
    assert len({row for row in results if row[0] == 905}) == 1
    selected_df = filter_resampled(documents.repartition(5), log_ratios, 6)
    assert selected_df.columns == documents.columns
    assert_same_rows(
        selected_df.select("doc_id", "selected"),
        [(row[0], "extra") for row in results if row[3]],
    )


def test_handles_empty_target_empty_input_and_zero_sample_size(spark):
    log_ratios = fit_log_ratios(texts(spark, []), texts(spark, [generate_text(1, 100)]))
    assert np.allclose(log_ratios, 0)
    assert resample(texts(spark, []), log_ratios, 3).collect() == []
    assert not resample(texts(spark, ["a"]), log_ratios, 0).first().selected


def test_high_quality_count_estimate_is_biased_upward(spark):
    documents = texts(spark, ["a"] * 1000)
    labels = [(i, int(i < 80)) for i in range(100)] + [
        (100, None),
        (None, 0),
        (5000, 0),
    ]
    assert (
        800
        < estimate_high_quality_count(
            documents, create_df(spark, SCHEMAS["labels"], labels)
        )
        < 900
    )
    assert (
        estimate_high_quality_count(documents, create_df(spark, SCHEMAS["labels"], []))
        == 1000
    )
