"""Pseudonymize personal data with keyed surrogates, using only DataFrame operations.

Entities map one-to-one to surrogates across the whole corpus, and no surrogate collides with a real entity in the
corpus. Texts without a mention are only scanned; the rest are joined to their replacements, which are computed once
per distinct mention.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    conv,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    sequence,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
    zip_with,
)

from tellerlake.errors import JobError
from tellerlake.llm import entities
from tellerlake.llm.rows import digest, unique_column_name
from tellerlake.llm.stand_ins import match_formatting, hmac_seed, generate_surrogate
from tellerlake.operators.joins import lookup_join, union_all
from tellerlake.scratch import materialize, materialize_with_metrics

CANDIDATES_PER_ROUND = 3
MAX_COLLISION_ROUNDS = 24


def replace_personal_data(
    documents: DataFrame, key: bytes | None = None, report_col: str = "surrogates"
) -> DataFrame:
    """Pseudonymize each row's full ``text`` and list each replacement's ``kind`` and new ``wording`` in ``report_col``.

    The same ``key`` yields the same surrogates in any corpus, barring collisions. If omitted, the key is derived from
    all entities in the corpus, so reruns are deterministic but surrogates differ between corpora. The key appears in
    the query plan and data under ``spark.checkpoint.dir`` contains original values, so secure both like the input.

    Texts without an entity, including null and empty ones, are unchanged and get an empty report. Duplicate rows
    are preserved and get identical texts; ids are not used. If entities tie for a surrogate, the first in sort
    order gets it. Empty input yields empty output. An existing ``report_col`` column is overwritten, and all
    other columns pass through.
    """
    has_mention = coalesce(col("text").rlike(entities.MENTION_PATTERN), lit(False))
    split_col, text_key, replacements_col = (
        unique_column_name(documents, name)
        for name in ("_cut", "_text_key", "_replacements")
    )
    helper_columns = {
        split_col: entities.split_at_mentions(col("text")),
        text_key: digest("text"),
    }
    with_mentions = materialize(
        documents.filter(has_mention).withColumns(helper_columns)
    )
    mentions_by_text = with_mentions.select(
        text_key, col(split_col)["mentions"].alias("mentions")
    ).distinct()
    occurrences = mentions_by_text.select(
        text_key, posexplode("mentions").alias("place", "mention")
    )
    replaced = lookup_join(
        occurrences,
        _replacements(occurrences.select("mention").distinct(), key),
        ["mention"],
    )
    replacement = struct(
        "place", "kind", coalesce("wording", "mention").alias("wording")
    )
    sorted_replacements = sort_array(collect_list(replacement))
    joined = lookup_join(
        with_mentions,
        replaced.groupBy(text_key).agg(sorted_replacements.alias(replacements_col)),
        [text_key],
        "inner",
    )
    segments = zip_with(
        col(split_col)["gaps"],
        col(replacements_col)["wording"],
        lambda gap, new_text: concat_ws("", gap, new_text),
    )
    report_entries = transform(
        F.filter(replacements_col, lambda x: x["kind"].isNotNull()),
        lambda x: x.dropFields("place"),
    )
    rewritten = joined.withColumns(
        {"text": array_join(segments, ""), report_col: report_entries}
    ).drop(split_col, text_key, replacements_col)
    return rewritten.union(
        documents.filter(~has_mention).withColumn(report_col, array())
    )


def _replacements(mentions: DataFrame, key: bytes | None) -> DataFrame:
    """Return the ``kind`` and replacement ``wording`` of each distinct ``mention`` that passes check digit validation."""
    mention_entities = materialize(_extract_entities(mentions))
    surrogates = assign_surrogates(
        mention_entities.groupBy("kind", "entity").agg(F.min("role").alias("role")), key
    )
    formatted_surrogate = match_formatting(
        col("wording"), col("kind"), col("surrogate")
    )
    words = sort_array(collect_list(struct("place", "dressed")))["dressed"]
    return (
        lookup_join(mention_entities, surrogates, ["kind", "entity"], "inner")
        .withColumn("dressed", formatted_surrogate)
        .groupBy("mention", "kind", "lead")
        .agg(concat("lead", array_join(words, " ")).alias("wording"))
    )


def _extract_entities(mentions: DataFrame) -> DataFrame:
    """Extract each mention's entities. Names yield one per word, so that a surname alone matches the full name."""
    mention = col("mention")
    kind = col("kind")
    prefix = col("lead")
    return (
        mentions.withColumn("kind", entities.classify_mention(mention))
        .withColumn("lead", entities.extract_mention_prefix(mention, kind))
        .withColumn("body", substr(mention, length(prefix) + 1))
        .withColumn(
            "words",
            when(kind == entities.PERSON.name, split("body", " ")).otherwise(
                array("body")
            ),
        )
        .withColumn("size", size("words"))
        .select(
            "mention",
            "kind",
            "lead",
            "size",
            posexplode("words").alias("place", "wording"),
        )
        .withColumn("entity", entities.normalize_entity(col("wording"), kind))
        .withColumn(
            "role",
            entities.classify_name_part(
                col("wording"), prefix, col("place") == col("size") - 1
            ),
        )
        .filter(entities.has_valid_check_digits(col("entity"), kind))
    )


def assign_surrogates(distinct_entities: DataFrame, key: bytes | None) -> DataFrame:
    """Assign a unique ``surrogate`` to each distinct ``kind`` and ``entity``. Input names also carry a ``role``.

    Each round generates a few keyed candidates per entity and drops those that collide with a real entity or an
    assigned surrogate. A candidate shared by several entities goes to only one; unassigned entities are retried.
    """
    checksum = sha2(concat_ws(":", "kind", "entity"), 256)
    checksum_aggs = {
        str(pos): bit_xor(conv(checksum.substr(pos, 15), 16, 10).cast("long"))
        for pos in (1, 16, 31, 46)
    }
    pending, entity_metrics = materialize_with_metrics(
        distinct_entities, **checksum_aggs
    )
    key = key or ":".join(str(entity_metrics[name]) for name in checksum_aggs).encode()
    reserved = [pending.select("kind", col("entity").alias("surrogate"))]
    assigned = []
    pending_count = entity_metrics["rows"]
    for collision_round in range(MAX_COLLISION_ROUNDS):
        attempts = sequence(
            lit(CANDIDATES_PER_ROUND * collision_round),
            lit(CANDIDATES_PER_ROUND * (collision_round + 1) - 1),
        )
        seeded = pending.withColumn("attempt", explode(attempts)).withColumn(
            "seed", hmac_seed(key, concat_ws(":", "kind", "attempt", "entity"))
        )
        candidate = generate_surrogate(
            col("kind"), col("entity"), col("role"), col("seed"), collision_round
        )
        candidates = materialize(
            seeded.select("kind", "entity", "attempt", candidate.alias("surrogate"))
        )
        newly_assigned, round_metrics = materialize_with_metrics(
            lookup_join(
                candidates, union_all(reserved), ["kind", "surrogate"], "left_anti"
            )
            .groupBy("kind", "surrogate")
            .agg(F.min(struct("attempt", "entity")).alias("winner"))
            .groupBy("kind", "winner.entity")
            .agg(min_by("surrogate", "winner.attempt").alias("surrogate"))
        )
        assigned.append(newly_assigned)
        pending_count -= round_metrics["rows"]
        if not pending_count:
            return union_all(assigned)
        reserved.append(newly_assigned.drop("entity"))
        pending = materialize(
            lookup_join(
                pending,
                newly_assigned.drop("surrogate"),
                ["kind", "entity"],
                "left_anti",
            )
        )
    raise JobError(
        f"No free surrogate was found for {pending_count} entities: their format has too few values."
    )
