"""Pseudonymization of PII and secrets with realistic surrogates, using only built-in DataFrame functions.

All mentions of an entity map to the same surrogate across the corpus, which preserves coreference. Surrogates are
checked for collisions with each other and with all real entities, and regenerated until they are unique.
"""

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    length,
    lit,
    min_by,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from stocktake.llm.entities import classify_mention, mention_pattern
from stocktake.llm.frames import (
    document_key,
    text_or_empty,
    unpack_row,
    join_annotations,
)
from stocktake.llm.stand_ins import (
    SurrogateGenerator,
    canonicalise,
    apply_mention_format,
)
from stocktake.sinks.workspace import materialize

# Number of candidates generated in each retry round for an entity whose surrogate collided.
_RETRIES_PER_ROUND = 8


def replace_entities(docs: DataFrame, key: str) -> DataFrame:
    """Replace names, email and IPv4 addresses, phone, card and social security numbers, access keys and passwords.

    A surrogate preserves the kind, script and format of the original, and the gender of a name. Distinct entities
    get distinct surrogates, and none matches a real entity in the corpus, except that listed given names are permuted
    among themselves. If a format has too few values for that, surrogates get longer. The result depends only on the
    corpus and the secret ``key``. Query plans expose the key's hash, so keep event logs as private as the key.

    Returns every input row with all its columns, the rewritten ``text``, and ``n_entities`` and ``entities``, which
    overwrite existing columns of the same name. Each entry holds the mention's ``start`` and ``end`` in the original
    text (half-open, in code points), its ``kind`` and its ``surrogate``.

    Null or empty text is unchanged. Null and duplicate IDs are allowed, and each row's result comes from its own text,
    regardless of length. Empty input gives empty output.
    """
    if not key:
        raise ValueError("surrogates need a secret key")
    mentions = materialize(_extract_mentions(docs), "mentions")
    surrogates = assign_surrogates(
        mentions.select("kind", "value"), SurrogateGenerator(key)
    )
    surrogate = apply_mention_format(
        col("mention"), col("kind"), col("surrogate")
    ).alias("surrogate")
    entity = struct("start", "end", "kind", surrogate).alias("entity")
    replacements = mentions.join(surrogates, ["kind", "value"]).select(
        "document", entity
    )
    annotations = replacements.groupBy("document").agg(
        sort_array(collect_list("entity")).alias("entities")
    )
    return _replace_mentions(
        join_annotations(docs, materialize(annotations, "replacements"))
    )


def assign_surrogates(entities: DataFrame, generator: SurrogateGenerator) -> DataFrame:
    """Assign each (``kind``, ``value``) a unique canonical ``surrogate``. On collision, the smallest value keeps it."""
    pending = materialize(entities.distinct(), "entities")
    reserved = pending.filter("kind != 'given_name'").toDF("kind", "surrogate")
    round_results = []
    kind, value, attempt, seed = map(col, ("kind", "value", "attempt", "seed"))
    for last_attempt in count(0, _RETRIES_PER_ROUND):
        attempts = sequence(
            lit(max(0, last_attempt - _RETRIES_PER_ROUND + 1)), lit(last_attempt)
        )
        entity_attempts = pending.withColumn("attempt", explode(attempts))
        seeded = entity_attempts.withColumn(
            "seed", generator.seed(kind, value, attempt)
        )
        candidates = seeded.select(
            kind,
            value,
            attempt,
            generator.draw(kind, value, attempt, seed).alias("surrogate"),
        )
        available = materialize(candidates, "stand-ins").join(
            reserved, ["kind", "surrogate"], "left_anti"
        )
        deduplicated = available.groupBy("kind", "surrogate").agg(
            F.min(struct(value, attempt)).alias("claim")
        )
        assigned = (
            deduplicated.select("*", "claim.*")
            .groupBy(kind, value)
            .agg(min_by("surrogate", attempt).alias("surrogate"))
        )
        assigned = materialize(assigned, "surrogates")
        round_results.append(assigned)
        if assigned.count() == pending.count():
            return reduce(DataFrame.union, round_results)
        reserved = reserved.union(assigned.select("kind", "surrogate"))
        pending = materialize(
            pending.join(assigned, ["kind", "value"], "left_anti"), "entities"
        )


def _extract_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per ``mention`` with its ``document``, ``start``, ``end``, ``kind`` and canonical ``value``."""
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    with_pattern = texts.withColumn("pattern", mention_pattern(col("text")))
    with_mentions = with_pattern.withColumn(
        "mention", regexp_extract_all("text", col("pattern"), 0)
    )
    gap_lengths = transform(
        split("text", col("pattern")), lambda segment: length(segment)
    ).alias("gap")
    mention_gap_pairs = when(
        size("mention") > 0,
        F.slice(arrays_zip("mention", gap_lengths), 1, size("mention")),
    )
    exploded = with_mentions.select(
        "document", posexplode(mention_gap_pairs).alias("number", "found")
    ).distinct()
    mention = col("mention")
    end = F.sum(col("gap") + length(mention)).over(
        Window.partitionBy("document").orderBy("number")
    )
    classified = exploded.select("document", "number", "found.*").withColumns(
        {"end": end, "kind": classify_mention(mention)}
    )
    return classified.withColumns(
        {
            "start": col("end") - length(mention),
            "value": canonicalise(col("kind"), mention),
        }
    )


def _replace_mentions(annotated_docs: DataFrame) -> DataFrame:
    text = col("row.text").cast("string")
    entities = coalesce("entities", array())

    def append_surrogate(segment: Column, entity: Column) -> Column:
        return concat_ws("", segment, entity.surrogate)

    rewritten = array_join(
        zip_with(split(text, mention_pattern(text)), "entities", append_surrogate), ""
    )
    text = when(col("entities").isNotNull(), rewritten).otherwise(text)
    return unpack_row(
        annotated_docs,
        text=text,
        n_entities=size(entities).cast("long"),
        entities=entities,
    )
