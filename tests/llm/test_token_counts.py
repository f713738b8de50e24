"""Test that chunked token counts match each tokenizer library's count for the full text."""

import json
import os
import random

import pyarrow as pa
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tellerlake.llm import token_counts
from tellerlake.llm.batches import split_by_bytes
from tellerlake.llm.token_counts import (
    SplitBoundaries,
    Encoder,
    PieceCounter,
    count_tokens,
)
from tests.llm.corpora import (
    create_corpus_df,
    edge_case_rows,
    generate_text,
    texts,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, physical_plan

TOKENIZER_FILES = ("word_bpe_49k.json", "byte_bpe_50k.json", "piece_bpe_32k.model")
FRAGMENTS = [
    *" " * 8,
    *"\n\n\t\r  　\u0085▁́'.!7éΣİ中😀\x1f",
    "'s",
    "the",
    "Ab",
    "<|endoftext|>",
    "<s>",
]


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def make_reference_counter(path: str):
    if path.endswith(".model"):
        processor = SentencePieceProcessor(model_file=path)
        return lambda text: len(processor.encode(text))
    tokenizer = Tokenizer.from_file(path)
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_counts_match_full_text_tokenization(spark, name):
    rng = random.Random(1)
    rows = edge_case_rows() + [
        (doc_id, "".join(rng.choices(FRAGMENTS, k=doc_id % 40)))
        for doc_id in range(800)
    ]
    reference_counter = make_reference_counter(tokenizer_path(name))
    counts_df = count_tokens(
        with_conflicting_columns(create_corpus_df(spark, rows)),
        tokenizer_path(name),
        batch_bytes=5000,
    )
    expected = [
        (row[0], len((row[1] or "").encode()), reference_counter(row[1] or ""), "extra")
        for row in rows
    ]
    assert_same_rows(
        counts_df.select("doc_id", "n_bytes", "n_tokens", "_measures"), expected
    )


def test_text_is_not_split_or_truncated_when_tokens_span_spaces(spark, tmp_path):
    vocabulary = {"a": 0, " ": 1, "b": 2, "a ": 3, "a b": 4}
    tokenizer_config = {
        "model": {
            "type": "BPE",
            "vocab": vocabulary,
            "merges": [["a", " "], ["a ", "b"]],
        },
        "truncation": {"max_length": 2, "strategy": "LongestFirst", "stride": 0},
    }
    (tmp_path / "spanning.json").write_text(json.dumps(tokenizer_config))
    counts_df = count_tokens(texts(spark, ["a b a b"]), str(tmp_path / "spanning.json"))
    assert counts_df.first().n_tokens == 3


def test_long_text_is_encoded_in_bounded_batches_of_unique_chunks():
    calls = []
    encoder = Encoder(lambda chunks: calls.append(chunks) or [1] * len(chunks), list)
    _, counts = PieceCounter(encoder, SplitBoundaries(" "))(
        pa.array([generate_text(1, 200_000, "bb").encode()])
    )
    encoded_chunks = [chunk for call in calls for chunk in call]
    assert counts.tolist() == [200_000] and len(encoded_chunks) == len(
        set(encoded_chunks)
    )
    assert (
        max(len("".join(call).encode()) for call in calls)
        <= token_counts.ENCODER_BATCH_BYTES
    )


def test_batches_are_balanced_by_bytes():
    batches = split_by_bytes(
        pa.array([b"a" * size for size in (9, 9, 100, 0, 4, 4, 9)]), limit=21
    )
    assert [len(batch) for batch in batches] == [2, 1, 4]


def test_count_tokens_avoids_shuffle_and_handles_empty_input(spark):
    counts_df = count_tokens(
        spark.range(5).selectExpr("string(id) AS text").filter("id > 9"),
        tokenizer_path(TOKENIZER_FILES[0]),
    )
    assert counts_df.collect() == [] and "Exchange" not in physical_plan(counts_df)


def test_rejects_unsupported_tokenizer_file_type(spark):
    with pytest.raises(ValueError, match="known kind"):
        count_tokens(texts(spark, []), "vocabulary.txt")
