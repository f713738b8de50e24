"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

The target and background bigram models share a vocabulary and smoothing method, and each is fitted on its full
corpus. The word and bigram tables grow with the corpus and stay distributed. Their frequent entries, which would be
hot keys in a join, are few by definition and are broadcast to every task; the remaining entries are joined.

Bigrams are packed into payloads and shuffled to buckets, whose number scales with the input. A bigram with one rare
word is bucketed by that word, which co-locates the word and bigram lookups. A bigram with two rare words needs a
join for each.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    least,
    length,
    lit,
    log2,
    monotonically_increasing_id,
    pmod,
    rint,
    try_divide,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.llm.batches import (
    split_by_bytes,
    sizes_to_offsets,
    compute_partial_key_counts,
    sum_segments,
    text_bytes,
)
from tellerlake.llm.parcels import PAYLOAD_SCHEMA, pack_payloads, unpack_payloads
from tellerlake.llm.tokens import WORDS_AND_PUNCTUATION, tokenize
from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import materialize, materialize_with_metrics

FREQUENT_SHARE = 5e-7
MIN_COUNT = 2
DISCOUNT = 0.7

CORPORA = ("target", "background")
_PAIR = ["context", "word"]
_GAINS = [f"{corpus}_gain" for corpus in CORPORA]
_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2
_SIGN_BIT = -(2**63)
# Losses are stored as integer multiples of this many bits, so their sums do not depend on summation order.
_FIXED_POINT_UNIT = 2.0**-24
# Bytes of text a task packs at a time, tokens per bucket when fitting, and bytes per bucket when scoring.
_LOAD_BYTES = 1 << 22
_BUCKET_TOKENS = 1 << 20
_BUCKET_BYTES = 1 << 23


@dataclass(frozen=True)
class BigramModelPair:
    """Two bigram models with interpolated absolute discounting.

    A frequent token's ID is its index in ``frequent_words``, an array of hashes, plus 2. Any other token is rare and
    uses its hash, which is negative, as its ID. ID 0 marks a text boundary, and ID 1 is the unknown token, used for
    all tokens missing from ``words``.

    A token's ``loss`` in ``words`` is its unigram loss plus its backoff loss. A text's loss is the sum of its token
    losses, minus the ``gain`` of each (``context``, ``word``) pair found in ``bigrams``. ``buckets`` is the number of
    partitions needed for each partition of both tables to fit in a task's memory.
    """

    frequent_words: np.ndarray
    words: DataFrame
    bigrams: DataFrame
    buckets: int


def _encode_tokens(
    texts: pa.Array, frequent_words: pd.Index | None = None
) -> tuple[np.ndarray, np.ndarray]:
    """Return token IDs and per-text offsets. A boundary token is appended to each text that has tokens."""
    chunks, sizes = [], []
    for batch in split_by_bytes(texts):
        tokens = tokenize(batch, WORDS_AND_PUNCTUATION)
        token_ids = tokens.hashes().view(np.int64) | _SIGN_BIT
        has_tokens = tokens.counts > 0
        if frequent_words is not None:
            indices = frequent_words.get_indexer(token_ids)
            token_ids = np.where(indices < 0, token_ids, indices + _FIRST_WORD)
        chunks.append(np.insert(token_ids, tokens.bounds[1:][has_tokens], _BOUNDARY))
        sizes.append(tokens.counts + has_tokens)
    return np.concatenate(chunks), sizes_to_offsets(np.concatenate(sizes))


def _is_rare(column: str) -> Column:
    return col(column) < 0


def _has_unknown() -> Column:
    return (col("context") == _UNKNOWN) | (col("word") == _UNKNOWN)


def _assign_buckets(entries: DataFrame, num_buckets: int) -> DataFrame:
    """Add a ``bucket`` column matching the partitioning in ``_pack_bigrams``. Rare word rows have a null ``context``."""
    min_id = least(*_PAIR)
    bucket_key = when(min_id < 0, min_id).otherwise(col("context") + col("word"))
    return entries.withColumn("bucket", pmod(bucket_key, lit(num_buckets)))


def _pack_bigrams(
    num_buckets: int, contexts: np.ndarray, words: np.ndarray, *values: np.ndarray
) -> pa.Table:
    """Pack bigrams and their ``values`` by bucket. Hashes are grouped apart from small IDs for better compression."""
    min_ids = np.minimum(contexts, words)
    bucket_ids = np.where(min_ids < 0, min_ids, contexts + words) % num_buckets
    sort_keys = 4 * bucket_ids + 2 * (contexts < 0) + (words < 0)
    order = np.argsort(
        sort_keys.astype(np.min_scalar_type(4 * num_buckets)), kind="stable"
    )
    return pack_payloads(
        bucket_ids[order], [column[order] for column in (contexts, words, *values)]
    )


def _unpack_bigrams(
    payloads: pa.Table, vocabulary: pa.ChunkedArray, *value_columns: str
) -> pa.Table:
    """Unpack a bucket's bigrams and values. A bigram's only rare token maps to unknown if not in ``vocabulary``."""
    contexts, words, *values = unpack_payloads(payloads, 2 + len(value_columns))
    is_known = pc.is_in(pa.array(np.minimum(contexts, words)), vocabulary).to_numpy(
        zero_copy_only=False
    )
    is_unknown = ((contexts < 0) != (words < 0)) & ~is_known
    pair = [
        np.where(is_unknown & (token_ids < 0), _UNKNOWN, token_ids)
        for token_ids in (contexts, words)
    ]
    return pa.table([*pair, *values], names=[*_PAIR, *value_columns])


def _sum_by_keys(
    table: pa.Table, keys: list[str], value_columns: list[str]
) -> pa.Table:
    sums = table.group_by(keys, use_threads=False).aggregate(
        [(name, "sum") for name in value_columns]
    )
    return sums.select(
        [*keys, *[f"{name}_sum" for name in value_columns]]
    ).rename_columns([*keys, *value_columns])


def _meets_min_count() -> Column:
    return greatest(*CORPORA) >= MIN_COUNT


def _union_corpus_counts(target: DataFrame, background: DataFrame) -> DataFrame:
    """Union both inputs, moving each row's ``count`` to its corpus's column and setting the other column to 0."""
    target_counts = target.withColumnRenamed("count", "target").withColumn(
        "background", lit(0)
    )
    return target_counts.unionByName(
        background.withColumnRenamed("count", "background").withColumn("target", lit(0))
    )


def _resolve_rare_tokens(
    bigrams: DataFrame, column: str, words: DataFrame
) -> DataFrame:
    """Left join the rare tokens in ``column`` to ``words``, replacing unmatched ones with the unknown token."""
    lookup_df = words.withColumnRenamed("word", column).withColumn(
        "is_known", lit(True)
    )
    rare_df = lookup_join(bigrams.where(_is_rare(column)), lookup_df, [column])
    rare_df = rare_df.withColumn(
        column, when(col("is_known"), col(column)).otherwise(_UNKNOWN)
    ).drop("is_known")
    return rare_df.unionByName(
        bigrams.where(~_is_rare(column)), allowMissingColumns=True
    )


def _with_word_statistics(
    bigrams: DataFrame, column: str, words: DataFrame
) -> DataFrame:
    """Join each token in ``column`` to its statistics in ``words``. Only the frequent words are broadcast."""
    lookup_df = words.withColumnRenamed("word", column)
    is_rare = _is_rare(column)
    frequent_df = bigrams.where(~is_rare).join(
        broadcast(lookup_df.where(~is_rare)), column
    )
    return frequent_df.unionByName(
        lookup_join(bigrams.where(is_rare), lookup_df.where(is_rare), [column], "inner")
    )


def _to_fixed_point_bits(probability: Column) -> Column:
    return rint(-log2(probability) / _FIXED_POINT_UNIT).cast("long")


def fit_models(
    target: DataFrame, background: DataFrame, frequent_share: float = FREQUENT_SHARE
) -> BigramModelPair:
    """Fit both models on the full ``text`` of every row in their corpus, including duplicates.

    Tokens are words, with A to Z lowercased, and runs of punctuation. The vocabulary contains every token that occurs
    at least twice in either corpus, with no size cap, so it also covers tokens that indicate low-quality text. All
    others map to a single unknown token. At most ``1 / frequent_share`` words are broadcast to every task, which
    affects only performance. A model backs off for bigrams it has seen only once, and is uniform if it has no text.
    """
    spark = background.sparkSession
    occurrences = col("target") + col("background")
    in_vocabulary = _is_rare("key") & _meets_min_count()
    partial_counts = [
        compute_partial_key_counts(df, lambda texts: _encode_tokens(texts)[0])
        for df in (target, background)
    ]
    token_counts, totals = materialize_with_metrics(
        _union_corpus_counts(*partial_counts)
        .groupBy("key")
        .agg(*[F.sum(corpus).alias(corpus) for corpus in CORPORA]),
        words=count_if(in_vocabulary),
        **{corpus: coalesce(F.sum(corpus), lit(0)) for corpus in CORPORA},
    )
    total_tokens = sum(totals[corpus] for corpus in CORPORA)
    num_buckets = spark.sparkContext.defaultParallelism + total_tokens // _BUCKET_TOKENS
    frequent_df = token_counts.where(
        in_vocabulary & (occurrences >= frequent_share * total_tokens)
    ).select("key", occurrences.alias("n"))
    frequent_words = (
        frequent_df.toArrow()
        .sort_by([("n", "descending"), ("key", "ascending")])["key"]
        .to_numpy()
    )
    vocabulary = token_counts.where(in_vocabulary).select(col("key").alias("word"))
    bigram_counts = _count_retained_bigrams(
        target, background, pd.Index(frequent_words), vocabulary, num_buckets
    )

    id_lookup = pa.table(
        {"key": frequent_words, "number": np.arange(len(frequent_words)) + _FIRST_WORD}
    )
    token_id = (
        when(in_vocabulary, coalesce("number", "key"))
        .when(_is_rare("key"), _UNKNOWN)
        .otherwise(_BOUNDARY)
    )
    word_counts = token_counts.join(
        broadcast(spark.createDataFrame(id_lookup)), "key", "left"
    ).select(token_id.alias("word"), *CORPORA)
    word_stats = materialize(
        _compute_word_statistics(word_counts, bigram_counts, totals)
    )
    unigram_columns = [f"{corpus}_unigram" for corpus in CORPORA]
    bigram_stats = _with_word_statistics(
        bigram_counts, "context", word_stats.drop(*unigram_columns)
    )
    bigram_stats = _with_word_statistics(
        bigram_stats, "word", word_stats.select("word", *unigram_columns)
    )

    def compute_loss(corpus: str) -> Column:
        return (
            _to_fixed_point_bits(col(f"{corpus}_backoff"))
            + _to_fixed_point_bits(col(f"{corpus}_unigram"))
        ).alias(f"{corpus}_loss")

    def compute_gain(corpus: str) -> Column:
        backoff_count = (
            col(f"{corpus}_total") * col(f"{corpus}_backoff") * col(f"{corpus}_unigram")
        )
        return when(
            col(corpus) >= MIN_COUNT,
            -_to_fixed_point_bits(1 + (col(corpus) - DISCOUNT) / backoff_count),
        ).otherwise(0)

    share = (col("background") / max(totals["background"], 1)).alias("share")
    return BigramModelPair(
        frequent_words,
        word_stats.select("word", *[compute_loss(corpus) for corpus in CORPORA]),
        materialize(
            bigram_stats.select(
                *_PAIR,
                share,
                *[compute_gain(corpus).alias(f"{corpus}_gain") for corpus in CORPORA],
            )
        ),
        num_buckets,
    )


def _count_retained_bigrams(
    target: DataFrame,
    background: DataFrame,
    frequent_words: pd.Index,
    vocabulary: DataFrame,
    num_buckets: int,
) -> DataFrame:
    """Return ``context``, ``word`` and per-corpus counts for bigrams that occur at least twice in either corpus."""

    def compute_partial_counts(documents: DataFrame, source_corpus: str) -> DataFrame:
        def count_bigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts in split_by_bytes(batch.column(0), _LOAD_BYTES):
                    codes, token_ids = pd.factorize(
                        _encode_tokens(texts, frequent_words)[0], sort=True
                    )
                    keys, counts = np.unique(
                        np.roll(codes, 1) * len(token_ids) + codes, return_counts=True
                    )
                    pair = [
                        token_ids[indices]
                        for indices in np.divmod(keys, len(token_ids))
                    ]
                    yield from _pack_bigrams(
                        num_buckets,
                        *pair,
                        *[counts * (corpus == source_corpus) for corpus in CORPORA],
                    ).to_batches()

        return documents.select(text_bytes().alias("text")).mapInArrow(
            count_bigrams, PAYLOAD_SCHEMA
        )

    def aggregate_bucket(payloads: pa.Table, words: pa.Table) -> pa.Table:
        sums = _sum_by_keys(
            _unpack_bigrams(payloads, words["word"], *CORPORA), _PAIR, list(CORPORA)
        )
        contexts, token_ids, *counts = (column.to_numpy() for column in sums.columns)
        is_partial = (
            (np.maximum(contexts, token_ids) < 0)
            | (contexts == _UNKNOWN)
            | (token_ids == _UNKNOWN)
        )
        return sums.append_column("may_grow", [is_partial]).filter(
            is_partial | (np.maximum(*counts) >= MIN_COUNT)
        )

    payloads = (
        compute_partial_counts(target, "target")
        .union(compute_partial_counts(background, "background"))
        .groupBy("bucket")
    )
    words = _assign_buckets(
        vocabulary.withColumn("context", lit(None).cast("long")), num_buckets
    ).groupBy("bucket")
    schema_ddl = (
        "context long, word long, target long, background long, may_grow boolean"
    )
    bigram_counts = materialize(
        payloads.cogroup(words).applyInArrow(aggregate_bucket, schema_ddl)
    )
    # Bigrams with a token that is, or may still resolve to, unknown must be aggregated across buckets.
    cross_bucket_df = _resolve_rare_tokens(
        _resolve_rare_tokens(bigram_counts.where("may_grow"), "context", vocabulary),
        "word",
        vocabulary,
    )
    cross_bucket_df = (
        cross_bucket_df.groupBy(*_PAIR)
        .agg(*[F.sum(corpus).alias(corpus) for corpus in CORPORA])
        .where(_meets_min_count())
    )
    return (
        bigram_counts.where(~col("may_grow"))
        .drop("may_grow")
        .union(materialize(cross_bucket_df))
    )


def _compute_word_statistics(
    word_counts: DataFrame, bigram_counts: DataFrame, totals: dict[str, int]
) -> DataFrame:
    """Compute the ``total`` count, ``backoff`` weight and add-one ``unigram`` probability per ``word`` and corpus."""
    # Each text begins and ends with a boundary token, so a word's count as a context equals its unigram count.
    special_tokens = word_counts.sparkSession.range(_FIRST_WORD).select(
        "id", lit(0), lit(0)
    )
    retained_counts = [
        when(col(corpus) >= MIN_COUNT, col(corpus)).alias(f"{corpus}_kept")
        for corpus in CORPORA
    ]
    contexts = bigram_counts.select(col("context").alias("word"), *retained_counts)
    aggregations = []
    for corpus in CORPORA:
        total = F.sum(corpus)
        backoff_mass = (
            total
            - coalesce(F.sum(f"{corpus}_kept"), lit(0))
            + DISCOUNT * count(f"{corpus}_kept")
        )
        aggregations += [
            total.alias(f"{corpus}_total"),
            when(total > 0, backoff_mass / total)
            .otherwise(1.0)
            .alias(f"{corpus}_backoff"),
            ((total + 1) / (totals[corpus] + totals["words"] + _FIRST_WORD)).alias(
                f"{corpus}_unigram"
            ),
        ]
    return (
        word_counts.union(special_tokens)
        .unionByName(contexts, allowMissingColumns=True)
        .groupBy("word")
        .agg(*aggregations)
    )


def _compute_partial_losses(
    documents: DataFrame,
    frequent_words: pd.Index,
    word_losses: pa.Table,
    frequent_bigrams: pa.Table,
    num_buckets: int,
) -> DataFrame:
    """Return one ``row`` of partial losses per document, plus payload rows for bigrams that need a bucket lookup.

    Partial losses include only ``frequent_bigrams`` and treat all rare words as unknown. A document's bigrams with
    two rare words are listed in ``rare_pairs``.
    """
    num_words = word_losses.num_rows
    frequent_keys = pd.Index(
        frequent_bigrams["context"].to_numpy() * num_words
        + frequent_bigrams["word"].to_numpy()
    )
    lookup_tables = [
        (
            word_losses[f"{corpus}_loss"].to_numpy(),
            np.append(frequent_bigrams[f"{corpus}_gain"].to_numpy(), 0),
        )
        for corpus in CORPORA
    ]
    spark_schema = StructType.fromDDL(
        "row long, n_tokens long, target_loss long, background_loss long, "
        f"rare_pairs array<struct<context: long, word: long>>, {PAYLOAD_SCHEMA}"
    ).add("doc_id", documents.select("doc_id").schema[0].dataType)
    arrow_schema = to_arrow_schema(spark_schema)

    def score_batch(batch: pa.RecordBatch) -> pa.Table:
        token_ids, offsets = _encode_tokens(batch["text"], frequent_words)
        contexts = np.roll(token_ids, 1)
        masked_ids = np.where(token_ids < 0, _UNKNOWN, token_ids)
        bigram_indices = frequent_keys.get_indexer(
            np.roll(masked_ids, 1) * num_words + masked_ids
        )
        both_rare = np.maximum(contexts, token_ids) < 0
        payload_indices = np.flatnonzero((bigram_indices < 0) & ~both_rare)
        rare_indices = np.flatnonzero(both_rare)
        rare_pairs = pa.StructArray.from_arrays(
            [contexts[rare_indices], token_ids[rare_indices]], _PAIR
        )
        doc_columns = {
            "row": batch["row"],
            "doc_id": batch["doc_id"],
            "n_tokens": np.diff(offsets),
        }
        doc_columns["rare_pairs"] = pa.LargeListArray.from_arrays(
            np.searchsorted(rare_indices, offsets), rare_pairs
        )
        for corpus, (loss, gain) in zip(CORPORA, lookup_tables, strict=True):
            doc_columns[f"{corpus}_loss"] = sum_segments(
                loss[masked_ids] - gain[bigram_indices], offsets
            )
        row_ids = np.repeat(
            batch["row"].to_numpy(), np.diff(np.searchsorted(payload_indices, offsets))
        )
        payloads = _pack_bigrams(
            num_buckets, contexts[payload_indices], token_ids[payload_indices], row_ids
        )
        return (
            pa.concat_tables(
                [pa.table(doc_columns), payloads], promote_options="default"
            )
            .select(arrow_schema.names)
            .cast(arrow_schema)
        )

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            start = 0
            for texts in split_by_bytes(batch["text"], _LOAD_BYTES):
                yield from score_batch(batch.slice(start, len(texts))).to_batches()
                start += len(texts)

    indexed_df = documents.select(
        monotonically_increasing_id().alias("row"), "doc_id", text_bytes().alias("text")
    )
    return materialize(indexed_df.mapInArrow(score_partition, spark_schema))


def _sum_bucket_gains(
    payloads: DataFrame, entries: DataFrame, unknown_bigrams: pa.Table, num_buckets: int
) -> DataFrame:
    """Look up the payloads' bigrams in ``entries`` (bigrams and rare words) and sum the gains by ``row``."""

    def look_up_gains(bucket_payloads: pa.Table, bucket_entries: pa.Table) -> pa.Table:
        words = bucket_entries.filter(pc.is_null(bucket_entries["context"]))
        pairs = _unpack_bigrams(bucket_payloads, words["word"], "row")
        bigrams = pa.concat_tables(
            [bucket_entries, unknown_bigrams], promote_options="default"
        )
        matches = [
            pairs.join(
                table.select(join_keys + _GAINS),
                join_keys,
                join_type="inner",
                use_threads=False,
            ).select(["row", *_GAINS])
            for table, join_keys in ((bigrams, _PAIR), (words, ["word"]))
        ]
        sums = _sum_by_keys(
            pa.concat_tables(matches, promote_options="default"), ["row"], _GAINS
        )
        bucket_ids = sums["row"].to_numpy() % num_buckets
        order = np.argsort(bucket_ids, kind="stable")
        return pack_payloads(
            bucket_ids[order], [column.to_numpy()[order] for column in sums.columns]
        )

    def sum_gains(partial_gains: pa.Table) -> pa.Table:
        return _sum_by_keys(
            pa.table(
                list(unpack_payloads(partial_gains, 1 + len(_GAINS))),
                names=["row", *_GAINS],
            ),
            ["row"],
            _GAINS,
        )

    cogrouped = payloads.groupBy("bucket").cogroup(
        _assign_buckets(entries, num_buckets).groupBy("bucket")
    )
    partial_gains = cogrouped.applyInArrow(look_up_gains, PAYLOAD_SCHEMA)
    return partial_gains.groupBy("bucket").applyInArrow(
        sum_gains, "row long, target_gain long, background_gain long"
    )


def score_documents(
    documents: DataFrame,
    models: BigramModelPair,
    frequent_share: float = FREQUENT_SHARE,
) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``target_entropy``, ``background_entropy`` and ``score`` for every row.

    Entropies are in bits per token over the full text, including the end-of-text token. The score is their
    difference; lower means closer to the target. At most ``1 / frequent_share`` bigrams are broadcast to every task,
    which affects only performance.

    A text that is null or has no tokens gets a token count of 0 and null entropies and score. Rows are scored
    independently, so IDs may be null or duplicated and identical texts get the same score. Other columns are
    ignored, and an empty input gives an empty result.
    """
    total_bytes = documents.agg(F.sum(length(text_bytes()))).first()[0] or 0
    num_buckets = max(models.buckets, total_bytes // _BUCKET_BYTES)
    word_losses = models.words.where(~_is_rare("word")).toArrow().sort_by("word")
    has_rare = _is_rare("context") | _is_rare("word")
    is_frequent = ~has_rare & ~_has_unknown() & (col("share") >= frequent_share)
    # Every bucket needs these bigrams, and there are at most two per frequent word, so replicate them.
    is_replicated = ~has_rare & _has_unknown()
    frequent_bigrams, unknown_bigrams = (
        models.bigrams.where(condition).drop("share").toArrow()
        for condition in (is_frequent, is_replicated)
    )
    partial_results = _compute_partial_losses(
        documents,
        pd.Index(models.frequent_words),
        word_losses,
        frequent_bigrams,
        num_buckets,
    )
    partial_losses = partial_results.where(col("row").isNotNull())
    payloads = partial_results.where(col("row").isNull()).select(
        "bucket", "entries", "parcel"
    )

    # Rare words were scored as unknown, so an in-vocabulary word's gain is the unknown token's loss minus its own.
    word_gains = [
        word_losses[f"{corpus}_loss"][_UNKNOWN].as_py() - col(f"{corpus}_loss")
        for corpus in CORPORA
    ]
    rare_words = (
        models.words.where(_is_rare("word"))
        .select("word", *word_gains)
        .toDF("word", *_GAINS)
    )
    bucketed_bigrams = models.bigrams.where(~is_frequent & ~is_replicated).drop("share")
    gains = _sum_bucket_gains(
        payloads,
        bucketed_bigrams.unionByName(rare_words, allowMissingColumns=True),
        unknown_bigrams,
        num_buckets,
    )

    rare_pairs = _resolve_rare_tokens(
        partial_losses.select("row", inline("rare_pairs")),
        "context",
        rare_words.select("word"),
    )
    rare_pairs = _resolve_rare_tokens(
        rare_pairs, "word", rare_words.toDF("word", *CORPORA)
    )
    rare_pairs = lookup_join(
        rare_pairs, models.bigrams.where(greatest(*_PAIR) <= _UNKNOWN), _PAIR
    ).fillna(0)
    gains = gains.union(
        rare_pairs.select(
            "row", *[col(corpus) + col(f"{corpus}_gain") for corpus in CORPORA]
        )
    )
    scored_df = lookup_join(
        partial_losses,
        gains.groupBy("row").agg(*[F.sum(name).alias(name) for name in _GAINS]),
        ["row"],
    )
    target_entropy, background_entropy = (
        try_divide(
            (col(f"{corpus}_loss") - coalesce(f"{corpus}_gain", lit(0)))
            * _FIXED_POINT_UNIT,
            "n_tokens",
        )
        for corpus in CORPORA
    )
    return scored_df.select(
        "doc_id",
        "n_tokens",
        target_entropy.alias("target_entropy"),
        background_entropy.alias("background_entropy"),
        (target_entropy - background_entropy).alias("score"),
    )
