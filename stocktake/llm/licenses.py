"""License detection using n-gram matching and diagonal voting.

Each document's word n-grams are hashed and joined to an index of template n-grams. Matches from one occurrence of a
template share a diagonal: the document position minus the template position. An inserted or deleted word shifts later
matches to a neighbouring diagonal, so nearby diagonals are merged into bands. Each band with enough votes is then
verified by word-level alignment over the range that an occurrence on its diagonals could cover.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    count_if,
    exists,
    expr,
    first,
    greatest,
    lag,
    least,
    lit,
    posexplode,
    regexp_count,
    size,
    sort_array,
    struct,
    when,
)

from stocktake.llm.frames import document_key, text_or_empty
from stocktake.llm.license_templates import TEMPLATES, LicenseTemplate
from stocktake.llm.words import (
    Words,
    build_byte_lookup,
    split_batches_by_size,
    rolling_hashes,
)
from stocktake.sinks.workspace import ship_package
from stocktake.sources.small import SMALL_TABLE_MAX_ROWS, create_local_df

# A word is a run of ASCII letters, digits and non-ASCII characters.
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_WORD_BYTES = build_byte_lookup(
    value for value in range(256) if value > 0x7F or chr(value).isalnum()
)

# Each template is indexed with the largest of these n-gram sizes that does not exceed its word count.
NGRAM_SIZES = (4, 2, 1)
# Maximum gap between merged diagonals, i.e. how many consecutive words a match may insert or delete.
MAX_SHIFT = 8


def find_licenses(
    docs: DataFrame, templates: Sequence[LicenseTemplate] = TEMPLATES
) -> DataFrame:
    """Scan the full text of each document for license templates, ignoring punctuation and ASCII case.

    Returns one row per input row with ``doc_id``, ``n_words`` and sorted ``spans``. Each span has ``first_word`` and
    ``end_word`` (zero-based, half-open), ``template`` (its index), ``label`` and ``score``. The score is the length in
    words of the longest common subsequence of span and template, divided by the length of the longer one. Templates
    with ``min_percent`` 100 are reported at every occurrence, including overlapping ones.

    Null or empty text has no words and no spans. Null and duplicate ids are allowed; each row gets the result for its
    own text, which is never truncated. Other columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(document_key().alias("document"), text_or_empty().alias("text"))
    words = _split_words(
        pa.array([template.text for template in templates], pa.string())
    )
    if not templates or not words.counts.all():
        raise ValueError("there must be a template, and each needs a word")
    widths = [
        next(width for width in NGRAM_SIZES if width <= count) for count in words.counts
    ]
    matches = _extract_ngrams(texts, sorted(set(widths))).join(
        _index_template_ngrams(docs.sparkSession, templates, words, widths), "gram"
    )
    spans = _verify_bands(_merge_diagonals(_count_diagonal_votes(matches)), words)
    sorted_spans = sort_array(
        collect_set(struct("first_word", "end_word", "template", "label", "score"))
    )
    spans = (
        spans.groupBy("document")
        .agg(sorted_spans.alias("spans"))
        .withColumn("spans", _deduplicate_spans(templates))
    )
    word_counts = texts.select(
        "document", regexp_count("text", lit(_WORD)).cast("long").alias("n_words")
    )
    return word_counts.join(spans, "document", "left").select(
        "document.doc_id", "n_words", coalesce("spans", array()).alias("spans")
    )


def _split_words(texts: pa.Array) -> Words:
    return Words.of(pc.ascii_lower(texts), _WORD_BYTES)


def _index_template_ngrams(
    spark: SparkSession,
    templates: Sequence[LicenseTemplate],
    words: Words,
    widths: Sequence[int],
) -> DataFrame:
    """Build a lookup table of template n-gram hashes (``gram``) and their start positions (``place``)."""
    hashes = np.split(words.hashes(), words.bounds[1:-1])
    rows = [
        (
            gram,
            position,
            template_idx,
            template.label,
            template.min_percent,
            len(word_hashes),
            width,
        )
        for template_idx, (template, word_hashes, width) in enumerate(
            zip(templates, hashes, widths)
        )
        for position, gram in enumerate(
            rolling_hashes(word_hashes, width).view(np.int64).tolist()
        )
    ]
    schema = "gram long, place int, template int, label string, min_percent int, length int, width int"
    ngram_index = create_local_df(spark, rows, schema)
    return broadcast(ngram_index) if len(rows) <= SMALL_TABLE_MAX_ROWS else ngram_index


def _extract_ngrams(texts: DataFrame, widths: Sequence[int]) -> DataFrame:
    """Return one row per document, ``position`` and width, with the n-gram's hash in ``gram``."""
    schema = "document struct<doc_id: long, text_hash: long>, words array<string>, grams array<long>"
    hashed = texts.mapInArrow(partial(_hash_ngrams, widths), schema)
    exploded = hashed.select(
        "document", "words", posexplode("grams").alias("number", "gram")
    )
    return exploded.withColumn("position", expr(f"number DIV {len(widths)}"))


def _hash_ngrams(
    widths: Sequence[int], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        words = _split_words(batch["text"])
        hashes = words.hashes()
        grams = np.column_stack(
            [rolling_hashes(np.pad(hashes, (0, width - 1)), width) for width in widths]
        )
        yield pa.record_batch(
            {
                "document": batch["document"],
                "words": pa.ListArray.from_arrays(words.bounds, words.values),
                "grams": pa.ListArray.from_arrays(
                    words.bounds * len(widths), grams.view(np.int64).ravel()
                ),
            }
        )


def _max_extra_words() -> Column:
    """Return the maximum number of words a span can add to its template and still meet ``min_percent``."""
    return expr("length * (100 - min_percent) DIV min_percent")


def _count_diagonal_votes(matches: DataFrame) -> DataFrame:
    """Count ``votes`` per ``diagonal`` and attach as ``context`` all words that a valid match on it could cover.

    Carrying the context avoids a second pass and a shuffle of the texts during verification.
    """
    in_bounds = matches.filter(col("position") + col("width") <= size("words"))
    diagonal = col("position") - col("place")
    start = greatest(diagonal - _max_extra_words(), lit(0))
    end = diagonal + col("length") + _max_extra_words()
    words = F.slice("words", (start + 1).cast("int"), (end - start).cast("int"))
    context = struct(start.alias("start"), words.alias("words")).alias("context")
    template_info = struct("template", "label", "min_percent", "length", "width").alias(
        "wording"
    )
    diagonals = in_bounds.select(
        "document", template_info, diagonal.alias("diagonal"), "place", context
    )
    return diagonals.groupBy("document", "wording", "diagonal").agg(
        size(collect_set("place")).alias("votes"), first("context").alias("context")
    )


def _merge_diagonals(diagonals: DataFrame) -> DataFrame:
    """Merge nearby diagonals into bands, collect their ``contexts``, and keep bands with enough votes for a match.

    Diagonals of exact-match templates are never merged. Each differing word removes at most ``width`` votes.
    """
    window = Window.partitionBy("document", "wording").orderBy("diagonal")
    max_gap = when(col("wording.min_percent") < 100, MAX_SHIFT).otherwise(0)
    starts_band = col("diagonal") - lag("diagonal").over(window) > max_gap
    bands = (
        diagonals.withColumn("starts_band", starts_band)
        .withColumn("band", count_if("starts_band").over(window))
        .groupBy("document", "wording", "band")
        .agg(F.sum("votes").alias("votes"), collect_list("context").alias("contexts"))
    )
    min_votes = col("length") + 1 - col("width") * (1 + _max_extra_words())
    return bands.select("document", "wording.*", "votes", "contexts").filter(
        col("votes") >= min_votes
    )


def _verify_bands(bands: DataFrame, words: Words) -> DataFrame:
    template_words = pa.ListArray.from_arrays(words.bounds, words.values).to_pylist()

    @arrow_udf("first_word long, end_word long, common long")
    def align(templates: pa.Array, contexts: pa.Array) -> pa.Array:
        spans = [
            _align(template_words[idx], band.as_py())
            for idx, band in zip(templates.to_pylist(), contexts)
        ]
        return pa.StructArray.from_arrays(
            list(np.array(spans, np.int64).T), ["first_word", "end_word", "common"]
        )

    aligned = bands.withColumn(
        "span", align.asNondeterministic()("template", "contexts")
    ).select("*", "span.*")
    max_length = greatest("length", col("end_word") - col("first_word"))
    verified = aligned.filter(100 * col("common") >= col("min_percent") * max_length)
    return verified.withColumn("score", col("common") / max_length)


def _align(template_words: list[str], contexts: list[dict]) -> tuple[int, int, int]:
    """Return the shortest top-scoring span and the length of its longest common subsequence with the template."""
    word_masks: dict[str, int] = {}
    for template_pos, word in enumerate(template_words):
        word_masks[word] = word_masks.get(word, 0) | 1 << template_pos
    doc_words = {
        pos: word
        for context in contexts
        for pos, word in enumerate(context["words"], context["start"])
    }
    shared_words = sorted(
        (pos, word_masks[word]) for pos, word in doc_words.items() if word in word_masks
    )
    best_span, best_rank = (0, 0, 0), (0.0, 0)
    for i, (first_pos, _) in enumerate(shared_words):
        # Bit-parallel LCS (Crochemore et al., 2001): each zero bit counts one word of the common subsequence.
        unmatched = full_mask = 2 ** len(template_words) - 1
        for j in range(i, len(shared_words)):
            last_pos, word_mask = shared_words[j]
            span_length = last_pos + 1 - first_pos
            if len(template_words) / span_length < best_rank[0]:
                break
            matches = unmatched & word_mask
            unmatched = (unmatched + matches | unmatched - matches) & full_mask
            lcs_length = len(template_words) - unmatched.bit_count()
            if (
                rank := (
                    lcs_length / max(span_length, len(template_words)),
                    -span_length,
                )
            ) > best_rank:
                best_span = (first_pos, last_pos + 1, lcs_length)
                best_rank = rank
    return best_span


def _deduplicate_spans(templates: Sequence[LicenseTemplate]) -> Column:
    """Drop fuzzy ``spans`` mostly covered by a better one, since several bands can find the same occurrence."""
    exact_ids = [
        idx for idx, template in enumerate(templates) if template.min_percent == 100
    ]

    def sort_key(span: Column) -> Column:
        return array(-span.score, span.end_word - span.first_word, span.first_word)

    def supersedes(other: Column, span: Column) -> Column:
        overlap = least(span.end_word, other.end_word) - greatest(
            span.first_word, other.first_word
        )
        is_duplicate = (other.template == span.template) & (
            2 * overlap > span.end_word - span.first_word
        )
        return is_duplicate & (sort_key(other) < sort_key(span))

    return F.filter(
        "spans",
        lambda span: span.template.isin(exact_ids)
        | ~exists("spans", lambda other: supersedes(other, span)),
    )
