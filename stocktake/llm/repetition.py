"""Quality filters that reject short and repetitive documents, using a word-level suffix array per document.

Suffixes that share a prefix are adjacent in the suffix array and form an interval of the longest common prefix (LCP)
array. The depth of the innermost interval around a suffix is the length of the longest repeat that starts there.
A repeat is maximal if no repeat starting one word earlier contains it; maximal repeat spans are merged and measured.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct

from stocktake.llm.frames import text_or_empty
from stocktake.llm.words import (
    Words,
    sizes_to_offsets,
    build_byte_lookup,
    flatten_to_bytes,
    byte_class_mask,
    iter_slices_by_size,
)
from stocktake.sinks.workspace import ship_package

_SYMBOL = build_byte_lookup(b"#*$%&|<>")
_MEASURES_DDL = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_covered_words long, longest_repeat long, repeat_spans array<struct<start: long, end: long>>"
)


@dataclass(frozen=True)
class RepetitionRules:
    """Filter thresholds, all measured in words. A phrase is a short repeat and a passage is a long one."""

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 8
    max_passage_percent: int = 30
    max_repeat_words: int = 500

    def base_failed(self, metrics: Column) -> Column:
        exceeds_phrase_limit = (
            100 * metrics.n_repeat_words > self.max_phrase_percent * metrics.n_words
        )
        return (metrics.n_words < self.min_words) | exceeds_phrase_limit

    def kept(self, metrics: Column) -> Column:
        within_passage_limit = (
            100 * metrics.n_covered_words <= self.max_passage_percent * metrics.n_words
        )
        return (
            ~self.base_failed(metrics)
            & within_passage_limit
            & (metrics.longest_repeat <= self.max_repeat_words)
        )


def evaluate_repetition(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Compute repetition metrics for each full text and evaluate ``rules`` against them, without a shuffle.

    Returns one row per input row, regardless of ``doc_id``, with ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (count of ``#*$%&|<>``), ``n_dup_lines`` (non-blank lines that duplicate an earlier line),
    ``n_repeat_words`` and ``n_covered_words`` (words in repeated phrases and passages, including first occurrences
    and overlaps), ``longest_repeat``, ``repeat_spans`` (merged passages, as half-open word ranges), ``base_failed``
    (too short or over the phrase limit) and ``kept``. Words are split on ASCII whitespace.

    Null or empty text scores 0 on every metric and fails as too short. Memory use for a long text is proportional to
    its word count. Duplicate rows get identical results. Other columns are ignored, and empty input gives empty output.
    """
    metrics = col("measures")
    return _measure_repetition(docs, rules, "doc_id").select(
        "doc_id",
        "measures.*",
        rules.base_failed(metrics).alias("base_failed"),
        rules.kept(metrics).alias("kept"),
    )


def drop_repetitive(
    docs: DataFrame, rules: RepetitionRules = RepetitionRules()
) -> DataFrame:
    """Return the rows that :func:`evaluate_repetition` marks as ``kept``, with all their original columns."""
    return (
        _measure_repetition(docs, rules, struct("*").alias("row"))
        .filter(rules.kept(col("measures")))
        .select("row.*")
    )


def _measure_repetition(
    docs: DataFrame, rules: RepetitionRules, passthrough_col: Column | str
) -> DataFrame:
    ship_package(docs.sparkSession)

    @arrow_udf(_MEASURES_DDL)
    def compute_metrics(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays(
                [
                    _measure(texts[row_slice], rules)
                    for row_slice in iter_slices_by_size(texts)
                ]
            )

    return docs.select(
        passthrough_col, compute_metrics(text_or_empty()).alias("measures")
    )


def _measure(texts: pa.Array, rules: RepetitionRules) -> pa.StructArray:
    words = Words.of(texts)
    data, text_offsets = flatten_to_bytes(texts)
    starts, lengths = find_maximal_repeats(words)
    text_idx = np.searchsorted(words.bounds, starts, side="right") - 1
    longest_repeat = np.zeros(len(texts), np.int64)
    np.maximum.at(longest_repeat, text_idx, lengths)
    phrase_word_counts, _ = _merge_repeat_spans(
        words, text_idx, starts, lengths, rules.phrase_words
    )
    passage_word_counts, spans = _merge_repeat_spans(
        words, text_idx, starts, lengths, rules.passage_words
    )
    metrics = {
        "n_words": words.counts,
        "word_chars": words.sum_per_text(pc.utf8_length(words.values).to_numpy()),
        "n_symbols": np.diff(
            np.searchsorted(
                np.flatnonzero(byte_class_mask(data, _SYMBOL)), text_offsets
            )
        ),
        "n_dup_lines": [
            _count_duplicate_lines(content)
            for content in texts.cast(pa.large_binary()).to_pylist()
        ],
        "n_repeat_words": phrase_word_counts,
        "n_covered_words": passage_word_counts,
        "longest_repeat": longest_repeat,
        "repeat_spans": spans,
    }
    return pa.record_batch(metrics).to_struct_array()


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def _merge_repeat_spans(
    words: Words,
    text_idx: np.ndarray,
    starts: np.ndarray,
    lengths: np.ndarray,
    min_length: int,
) -> tuple[np.ndarray, pa.ListArray]:
    """Merge repeats of at least ``min_length`` words, returning each text's covered word count and merged spans."""
    meets_min_length = lengths >= min_length
    text_idx, starts, ends = (
        text_idx[meets_min_length],
        starts[meets_min_length],
        (starts + lengths)[meets_min_length],
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = (starts[1:] > ends[:-1]) | (text_idx[1:] != text_idx[:-1])
    text_idx = text_idx[is_boundary[:-1]]
    starts = starts[is_boundary[:-1]] - words.bounds[text_idx]
    ends = ends[is_boundary[1:]] - words.bounds[text_idx]
    span_offsets = np.searchsorted(text_idx, np.arange(len(words.bounds)))
    spans = pa.ListArray.from_arrays(
        span_offsets, pa.StructArray.from_arrays([starts, ends], ["start", "end"])
    )
    return np.diff(sizes_to_offsets(ends - starts)[span_offsets]), spans


def find_maximal_repeats(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and length of each word sequence that repeats in its text and is not inside a longer repeat."""
    word_counts = words.counts
    # Terminate each text with a unique sentinel so that common prefixes cannot cross into the next text.
    symbols = np.insert(
        words.values.dictionary_encode().indices.to_numpy() + 1, words.bounds[1:], 0
    )
    text_idx = np.repeat(np.arange(len(word_counts)), word_counts + 1)
    suffixes, ranks = _build_suffix_array(text_idx * (len(symbols) + 1) + symbols)
    lcp = _build_lcp_array(suffixes, ranks)
    depth = np.empty(len(symbols), np.int64)
    depth[suffixes] = np.maximum(lcp[:-1], lcp[1:])
    starts = np.flatnonzero((depth > 0) & (depth >= np.roll(depth, 1)))
    return starts - text_idx[starts], depth[starts]


def _build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the suffix array and the suffix ranks at prefix lengths 1, 2, 4, ... Each doubling re-sorts only ties."""
    n_symbols = len(symbols)
    suffixes = np.arange(n_symbols)
    tied_idx = np.arange(n_symbols)
    keys = symbols
    rank = np.zeros(n_symbols, np.int32)
    ranks = []
    while len(tied_idx):
        order = np.argsort(keys)
        keys = keys[order]
        tied_suffixes = suffixes[tied_idx[order]]
        is_boundary = np.ones(len(tied_idx) + 1, bool)
        is_boundary[1:-1] = keys[1:] != keys[:-1]
        suffixes[tied_idx] = tied_suffixes
        rank[tied_suffixes] = np.maximum.accumulate(tied_idx * is_boundary[:-1])
        still_tied = ~(is_boundary[:-1] & is_boundary[1:])
        tied_idx = tied_idx[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = (
            rank[tied_suffixes] * np.int64(n_symbols)
            + rank[tied_suffixes + 2 ** len(ranks)]
        )
        ranks.append(rank.copy())
    return suffixes, ranks


def _build_lcp_array(suffixes: np.ndarray, ranks: list[np.ndarray]) -> np.ndarray:
    """Return the common prefix length of each sorted suffix and its predecessor, padded with 0 at both ends."""
    first_symbol = ranks[0][suffixes]
    match_idx = np.flatnonzero(first_symbol[1:] == first_symbol[:-1]) + 1
    left = suffixes[match_idx - 1]
    right = suffixes[match_idx]
    prefix_lengths = np.zeros(len(match_idx), np.int64)
    for level, rank in reversed(list(enumerate(ranks))):
        prefix_lengths[rank[left + prefix_lengths] == rank[right + prefix_lengths]] += (
            2**level
        )
    lcp = np.zeros(len(suffixes) + 1, np.int64)
    lcp[match_idx] = prefix_lengths
    return lcp
