"""The ready-made queries and the pipeline, on a sample corpus and on ones of odd rows, blank texts or no rows."""

import os
import pickle
import re
import subprocess
import sys
from functools import partial

import pytest
from pyspark import cloudpickle

import corpus_pipeline
from tellerlake.concurrency import run_concurrently
from tellerlake.llm import queries
from tellerlake.llm.kneser_ney import cross_entropies
from tellerlake.llm.lexicon import TermMatcher
from tellerlake.llm.tables import SCHEMAS, read_table
from tellerlake.llm.token_counts import PieceCounter
from tellerlake.llm.tokens import tokenize
from tellerlake.scratch import materialize
from tellerlake.sql_twins import get_equivalent_sql
from tests.llm.corpora import edge_case_rows, generate_text, with_conflicting_columns
from tests.support import (
    assert_same_table,
    create_df,
    rows_of,
    run_sql,
    sample_archive_path,
)

PER_DOCUMENT_SCHEMAS = {
    queries.cross_entropy_scores: "doc_id:bigint,n_tokens:bigint,target_entropy:double",
    queries.token_counts: "doc_id:bigint,n_bytes:bigint,n_tokens:bigint,over_limit:boolean",
    queries.language_predictions: "doc_id:bigint,held_out:boolean,lang_pred:string,score:double",
    queries.toxicity_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.simhash_groups: "doc_id:bigint,fingerprint:string,component_id:bigint",
    queries.quality_resampling: "doc_id:bigint,log_weight:double,gumbel_key:double,keep:boolean",
    queries.personal_data_surrogates: "doc_id:bigint,text:string,n_replaced:int",
    queries.source_mixing: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.benchmark_contamination: "doc_id:bigint,n_words:bigint,n_hit:bigint,n_items:bigint,items_sha256:string",
}
BENCHMARK_ITEM = generate_text("item", 40)
CLEAN = range(60)
JUNK = range(100, 140)
COPY = 200
LEAK = 201
PERSONAL = 202


def edge_case_tables() -> dict[str, list[tuple]]:
    documents = [
        (number, generate_text(number, 300), "aa", f"source{number % 4}", 1)
        for number in CLEAN
    ]
    documents += [
        (number, generate_text(number, 300).replace(" ", " ### "), "aa", "web", 1)
        for number in JUNK
    ]
    documents += [
        (COPY, generate_text(7, 300).upper(), "aa", "web", 1),
        (LEAK, f"{generate_text(LEAK, 300)} {BENCHMARK_ITEM}", "aa", "web", 1),
    ]
    # The address is made up for the test.
    documents += [
        (
            PERSONAL,
            f"{generate_text(PERSONAL, 300)} jo@mail.example.com",
            "aa",
            "private",
            1,
        )
    ]
    labels = [
        (number, int(number not in JUNK), 0)
        for number in [*CLEAN, *JUNK, COPY, LEAK, PERSONAL, 905, 908]
    ]
    vectors = [
        (50 * number, [number % 3 / 7, -0.3, number / 100]) for number in range(12)
    ]
    return {
        "documents": documents + edge_case_rows(),
        "labels": [*labels, (None, 1, 1), (900, None, None), labels[0]],
        "benchmark": [
            (10, BENCHMARK_ITEM),
            (9, BENCHMARK_ITEM),
            (3, None),
            (None, "中文 😀"),
        ],
        "embeddings": [
            *vectors,
            vectors[2],
            (1, None),
            (None, [1.0]),
            (650, [None]),
            (700, [float("nan")]),
            (750, []),
        ],
    }


@pytest.fixture(scope="module")
def folders(spark, tmp_path_factory) -> dict[str, str]:
    root = tmp_path_factory.mktemp("corpora")
    blank = {
        "documents": [(1, None, "aa"), (2, "", "aa")],
        "labels": [(1, 1, 1), (2, 1, 0)],
        "benchmark": [(1, "")],
    }
    made = {"odd": edge_case_tables(), "blank": blank, "empty": {}}
    for name, tables in made.items():
        for table, schema in SCHEMAS.items():
            rows = with_conflicting_columns(
                create_df(spark, schema, tables.get(table, []))
            )
            rows.write.parquet(f"{root}/{name}/{table}.parquet")
    return {"sample": sample_archive_path("sf0.01")} | {
        name: f"{root}/{name}" for name in made
    }


@pytest.mark.parametrize("folder", ["sample", "odd", "empty"])
@pytest.mark.parametrize(
    "query", [queries.exact_top_k, queries.benchmark_contamination]
)
def test_query_equals_its_twin(spark, folders, query, folder):
    assert_same_table(
        query(spark, folders[folder]).toArrow(),
        run_sql(folders[folder], get_equivalent_sql(query)),
    )


@pytest.mark.parametrize("folder", ["odd", "blank", "empty"])
def test_every_document_gets_one_row(spark, folders, folder):
    expected = sorted(
        rows_of(read_table(spark, folders[folder], "documents").select("doc_id")),
        key=str,
    )

    def check(query, columns):
        result = query(spark, folders[folder])
        assert result.schema.simpleString().startswith(f"struct<{columns}")
        assert sorted((row[:1] for row in rows_of(result)), key=str) == expected

    run_concurrently(
        spark,
        {
            query.__name__: partial(check, query, columns)
            for query, columns in PER_DOCUMENT_SCHEMAS.items()
        },
    )


def test_each_stage_acts_on_what_the_one_before_kept(spark, folders):
    docs = read_table(spark, folders["odd"], "documents")
    columns, kept = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == columns
        docs = materialize(stage(spark, docs, folders["odd"]))
        kept[name] = docs.collect()
    ids = {name: [row.doc_id for row in rows] for name, rows in kept.items()}
    assert {*CLEAN, COPY, LEAK, PERSONAL} <= set(ids["quality"]) and len(
        set(JUNK) & set(ids["quality"])
    ) <= 10
    assert COPY not in ids["near_duplicates"] and LEAK in ids["near_duplicates"]
    assert ids["near_duplicates"].count(905) == 1
    assert set(ids["near_duplicates"]) - set(ids["decontamination"]) - {904} == {LEAK}
    assert set(CLEAN) < set(ids["personal_data"])
    (changed,) = set(kept["personal_data"]) - set(kept["decontamination"])
    assert changed.doc_id == PERSONAL and changed.n_chars == len(changed.text)
    assert re.search(r" \w\w@\w{4}\.\w{7}\.com$", changed.text)
    assert set(ids["mixing"]) <= set(ids["personal_data"]) and not any(
        "example" in row.text for row in kept["mixing"]
    )
    words = sum(len((row.text or "").encode().split()) for row in kept["personal_data"])
    assert sum(
        len(row.text.encode().split()) for row in kept["mixing"]
    ) == pytest.approx(1.5 * words, rel=0.001)


def test_an_empty_corpus_gives_an_empty_mix(spark, folders):
    assert corpus_pipeline.run(spark, folders["empty"]).collect() == []


def test_task_code_loads_where_the_library_is_not_installed(tmp_path):
    shipped = cloudpickle.dumps(
        [tokenize, cross_entropies, TermMatcher, PieceCounter], pickle.HIGHEST_PROTOCOL
    )
    script = "import pickle, sys; sys.modules['tellerlake'] = None; pickle.load(sys.stdin.buffer)"
    subprocess.run(
        [sys.executable, "-c", script],
        input=shipped,
        cwd=tmp_path,
        env=os.environ,
        check=True,
    )
