"""Mix sources to target weights by Sainte-Laguë apportionment, using only DataFrame operations.

Each source's documents are concatenated in a seeded order, repeated for every allowed epoch, and split into blocks
with a fixed word count. Each output block is a seat in the apportionment. Seats go to the highest quotients
``target / (2 * seats so far + 1)`` and fill the shards in that order, so every shard has an integer quota per source
and any prefix of the shards is also proportional. A seeded permutation then selects the blocks for each quota.
A source whose target is less than one block skips apportionment and gets one partial block at the end.

No step collects a whole source, or even the list of sources, on a single node.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    pmod,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from tellerlake.llm.rows import (
    identity,
    let,
    numbered,
    deduplicate_and_exclude,
    with_exclusive_prefix_sum,
)
from tellerlake.operators.joins import lookup_join
from tellerlake.scratch import materialize, materialize_with_metrics

BLOCK_WORDS = 1024
# By default, the block size shrinks until the mixture has this many blocks, which keeps rounding error small.
MIN_BLOCKS = 32_768
SHARD_BLOCKS = 4096

_WHITESPACE_CHARS = r"\x20\x09-\x0D"
# A prime larger than any block count, so multiplying by it modulo that count permutes the block indices.
_STRIDE = 2**61 - 1


@dataclass(frozen=True)
class MixturePlan:
    """The sampling plan for a data mixture.

    ``documents``: every input row's ``doc_id``, ``source``, ``size``, ``source_size``, ``target`` and ``taken``.
    ``quotas``: the number of blocks (``quota``) each ``shard`` takes from each ``source``.
    ``spans``: the sampled document spans. Each covers ``taken`` words starting at the zero-based ``first_word``,
    and is placed at ``block_offset`` within its output ``block``. It also has ``shard`` and ``epoch``.
    Documents and spans include the ``identity`` hash of their input row.
    """

    documents: DataFrame
    quotas: DataFrame
    spans: DataFrame
    block_words: int


def assign_round_robin_weights(
    documents: DataFrame, cycle: Sequence[float]
) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    ranked_sources = with_exclusive_prefix_sum(
        documents.select("source").distinct(),
        [],
        [asc_nulls_last("source")],
        lit(1),
        "place",
    )
    weight = lit([float(weight) for weight in cycle])[col("place") % len(cycle)]
    return ranked_sources.select("source", weight.alias("weight"))


def plan_mixture(
    documents: DataFrame,
    weights: DataFrame,
    scale: float = 1.0,
    max_epochs: int = 1,
    block_words: int | None = None,
    shard_blocks: int = SHARD_BLOCKS,
    seed: int = 0,
) -> MixturePlan:
    """Plan a mixture of ``scale`` times the corpus word count, allocated by ``weights`` (``source``, ``weight``).

    Words are split on ASCII whitespace. A source's target is capped at ``max_epochs`` times its size, and the
    excess is redistributed by weight. Each source's sampled word count is within about one block of its target.
    Text repeats only after the source is exhausted, except in the block that crosses an epoch boundary. A positive
    target of less than one block is rounded to the nearest word, with a minimum of one word.

    Null and empty texts have size 0 and are never sampled; long texts span multiple blocks. Null is treated as a
    regular source. Sources without a positive weight are skipped, and multiple weights for a source are summed.
    Every row is a separate document, even with a null or duplicate id. Quotient ties are broken by source order.
    Other columns are ignored, empty input yields an empty plan, and results are deterministic for a given ``seed``.
    """
    word_count = coalesce(
        regexp_count("text", lit(f"[^{_WHITESPACE_CHARS}]+")), lit(0)
    ).cast("long")
    doc_sizes = numbered(
        documents.select(
            "doc_id", "source", identity().alias("identity"), word_count.alias("size")
        )
    )
    sources, metrics = materialize_with_metrics(
        _compute_source_targets(doc_sizes, weights, scale, max_epochs),
        words=F.sum("target"),
    )
    target_words = round(metrics["words"] or 0, 3)
    block_words = block_words or int(
        min(max(target_words // MIN_BLOCKS, 1), BLOCK_WORDS)
    )
    with_sort_key = doc_sizes.withColumn("draw", xxhash64(lit(seed), "identity"))
    doc_offsets = with_exclusive_prefix_sum(
        with_sort_key, ["source"], ["draw", "doc_id", "row"], col("size"), "offset"
    ).drop("draw")
    doc_offsets = materialize(
        lookup_join(doc_offsets, sources, ["source"], "inner", nulls_match=True)
    )
    candidate_spans = _split_at_block_boundaries(doc_offsets, max_epochs, block_words)
    is_small = (col("target") > 0) & (col("target") < block_words)
    num_small_sources, small_source_words = (
        sources.filter(is_small).agg(count("*"), F.sum("target")).first()
    )
    num_seats = round(round(target_words - (small_source_words or 0), 3) / block_words)
    quotas = materialize(
        _allocate_quotas(
            candidate_spans, num_seats, is_small, num_small_sources, shard_blocks
        )
    )
    selected_blocks = _choose_blocks(quotas, max_epochs, block_words, seed)
    spans = lookup_join(
        candidate_spans,
        selected_blocks,
        ["source", "source_block"],
        "inner",
        nulls_match=True,
    )
    doc_stats = lookup_join(
        doc_offsets, spans.groupBy("row").agg(F.sum("taken").alias("taken")), ["row"]
    ).fillna({"taken": 0})
    return MixturePlan(
        doc_stats.select(
            "doc_id", "source", "size", "source_size", "target", "taken", "identity"
        ),
        quotas.select("shard", "source", size("blocks").alias("quota")),
        spans.select("row", "doc_id", "source", "identity", *_PLACEMENT_COLUMNS),
        block_words,
    )


_PLACEMENT_COLUMNS = ("shard", "block", "block_offset", "epoch", "first_word", "taken")


def materialize_mixture(documents: DataFrame, mixture: MixturePlan) -> DataFrame:
    """Return one row per planned span, with its ``doc_id``, ``source`` and extracted ``text``.

    Each text is shuffled and split into words once, regardless of how many spans it has.
    """
    spans = mixture.spans.groupBy("row", "doc_id", "source", "identity").agg(
        collect_list(struct(*_PLACEMENT_COLUMNS)).alias("spans")
    )
    duplicate_keys = (
        mixture.documents.groupBy("identity")
        .count()
        .filter(col("count") > 1)
        .select("identity")
    )
    texts = deduplicate_and_exclude(
        documents.select("doc_id", "text"), duplicate_keys
    ).select(identity().alias("identity"), "text")

    def extract_spans(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            span_words = F.slice(
                words, (span["first_word"] + 1).cast("int"), span["taken"].cast("int")
            )
            return span.withField("text", array_join(span_words, ""))

        return transform("spans", with_text)

    # Keep the whitespace around each word so that concatenating a document's spans reproduces its text.
    spaced_words = regexp_extract_all(
        "text",
        lit(f"[{_WHITESPACE_CHARS}]*+[^{_WHITESPACE_CHARS}]+[{_WHITESPACE_CHARS}]*"),
        0,
    )
    return lookup_join(spans, texts, ["identity"], "inner").select(
        "doc_id", "source", inline(let(spaced_words, extract_spans))
    )


def _compute_source_targets(
    doc_sizes: DataFrame, weights: DataFrame, scale: float, max_epochs: int
) -> DataFrame:
    """Return ``source``, ``source_size`` and ``target``, water-filling by weight until no more sources are capped."""
    source_sizes = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    source_weights = weights.groupBy("source").agg(
        F.sum(col("weight").cast("double")).alias("weight")
    )
    weighted = lookup_join(
        source_sizes, source_weights, ["source"], nulls_match=True
    ).withColumn("weight", greatest("weight", lit(0.0)))
    sources, metrics = materialize_with_metrics(weighted, words=F.sum("source_size"))
    budget = scale * (metrics["words"] or 0)
    cap = col("source_size") * max_epochs
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = col("weight") * words_per_weight >= cap
        num_capped, capped_words, uncapped_weight = sources.agg(
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                least(col("weight") * words_per_weight, cap).alias("target"),
            )
        words_per_weight = (budget - (capped_words or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _int_div(dividend: Column, divisor: Column | int) -> Column:
    return call_function("div", dividend, lit(divisor).cast("long"))


def _split_at_block_boundaries(
    doc_offsets: DataFrame, max_epochs: int, block_words: int
) -> DataFrame:
    """Split each document into one span per ``epoch`` and overlapping ``source_block``.

    Blocks are truncated so that none exceeds its source's total target.
    """
    doc_epochs = doc_offsets.filter((col("size") > 0) & (col("target") > 0)).withColumn(
        "epoch", explode(sequence(lit(0), lit(max_epochs - 1)))
    )
    doc_start = col("epoch") * col("source_size") + col("offset")
    doc_end = doc_start + col("size")
    overlapping_blocks = sequence(
        _int_div(doc_start, block_words), _int_div(doc_end - 1, block_words)
    )
    block_start = col("source_block") * block_words
    span_start = greatest(doc_start, block_start)
    block_capacity = least(
        greatest(F.round("target").cast("long"), lit(1)), lit(block_words)
    )
    spans = doc_epochs.withColumn(
        "source_block", explode(overlapping_blocks)
    ).withColumns(
        {
            "block_offset": span_start - block_start,
            "first_word": span_start - doc_start,
            "taken": least(doc_end, block_start + block_capacity) - span_start,
        }
    )
    return spans.filter(col("taken") > 0)


def _allocate_quotas(
    spans: DataFrame,
    num_seats: int,
    is_small: Column,
    num_small_sources: int,
    shard_blocks: int,
) -> DataFrame:
    """Return the output ``blocks`` per ``shard`` and ``source``, and the source's earlier seats (``seats_before``).

    Each source block is a candidate for one seat. The candidate row comes from the block's first span, so a large
    source's candidates stay as evenly partitioned as its documents. Each small source has one candidate, which is
    ranked first to guarantee selection and then placed after the ``num_seats`` apportioned blocks.
    """
    candidates = spans.filter(
        (col("block_offset") == 0) & (~is_small | (col("source_block") == 0))
    ).select(
        "source",
        "source_size",
        is_small.alias("is_small"),
        col("source_block").alias("seat"),
        (col("target") / (2 * col("source_block") + 1)).alias("quotient"),
    )
    order_by = [desc("is_small"), desc("quotient"), asc_nulls_last("source"), "seat"]
    return (
        with_exclusive_prefix_sum(candidates, [], order_by, lit(1), "rank")
        .filter(col("rank") < num_small_sources + num_seats)
        .withColumn(
            "block",
            col("rank")
            + when(col("is_small"), num_seats).otherwise(-num_small_sources),
        )
        .groupBy(
            _int_div(col("block"), shard_blocks).alias("shard"), "source", "source_size"
        )
        .agg(
            F.min("seat").alias("seats_before"),
            sort_array(collect_list("block")).alias("blocks"),
        )
    )


def _choose_blocks(
    quotas: DataFrame, max_epochs: int, block_words: int, seed: int
) -> DataFrame:
    """Select the ``source_block`` for each output ``block`` in the quotas.

    A source's epochs are consumed sequentially, each as a seeded permutation of the blocks that start in it.
    The source's final block may be partial, so it stays last.
    """
    seats = quotas.select("*", posexplode("blocks").alias("step", "block"))
    seat = col("seats_before") + col("step")
    source_size = col("source_size")
    epoch = _int_div(seat * block_words, source_size)
    num_full_blocks = _int_div(source_size * max_epochs, block_words)
    first_block = _int_div(epoch * source_size + (block_words - 1), block_words)
    num_epoch_blocks = (
        least(
            _int_div((epoch + 1) * source_size + (block_words - 1), block_words),
            num_full_blocks,
        )
        - first_block
    )
    permuted_offset = (seat - first_block).cast("decimal(18,0)") * _STRIDE + xxhash64(
        lit(seed), "source", epoch
    )
    source_block = when(
        seat < num_full_blocks,
        first_block + pmod(permuted_offset, num_epoch_blocks).cast("long"),
    ).otherwise(seat)
    return seats.select("source", source_block.alias("source_block"), "shard", "block")
