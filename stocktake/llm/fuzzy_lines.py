"""Corpus-wide exact and fuzzy line deduplication, using only DataFrame functions.

Each line is normalised to lower-case words without punctuation. Two lines match if their word-level edit similarity
meets the threshold. The first occurrence in each connected component is kept. Exact duplicates are collapsed first.

Candidate pairs come from prefix filtering. One edit changes at most three of a line's word trigrams, so if all lines
sort their n-grams in the same order, by the pigeonhole principle two lines within k edits share m of their first 3k + m
(Chaudhuri, Ganti and Kaushik, 2006; Wang, Li and Feng, 2012). Those n-grams are the join keys, or buckets. Any order
finds every match; rarest first leaves most buckets with one line, and those are dropped before more data is attached.

Lines with a passage in common share dozens of buckets. Buckets with roughly the same lines are therefore merged into a
bucket group (``crowd``), in which each pair is compared once. Word bitmaps (``marks``) then reject most pairs cheaply.

Thousands of variants of one line would produce millions of edges. Each line is therefore first compared with a few
leaders per bucket group, which connects most of such a component (``family``). The exhaustive join then pairs only
lines that are not yet connected. A line that narrowly misses a large component would still be paired with every member
in each of its bucket groups, so it is paired with a proxy for those members instead.
"""

import string
from dataclasses import dataclass
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_distinct,
    array_except,
    array_join,
    array_remove,
    array_repeat,
    array_size,
    bitwise_not,
    call_function,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat,
    decode,
    exists,
    explode,
    explode_outer,
    expr,
    floor,
    get,
    greatest,
    lag,
    lead,
    least,
    length,
    levenshtein,
    lit,
    log2,
    lower,
    lpad,
    max_by,
    median,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    sort_array,
    split,
    sqrt,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
    zip_with,
)

from stocktake.llm.components import components, with_root
from stocktake.llm.frames import (
    WORD,
    document_key,
    select_id_and_text,
    prefilter,
    split_by_prefilter,
    uniform,
    unpack_row,
    join_annotations,
)
from stocktake.sinks.workspace import (
    materialize,
    materialize_in,
    create_scratch_folder,
    setting,
    short_lived_scratch,
    limit_codegen_method_size,
)

_LETTER = r"[\p{L}\p{M}\p{N}]"
# Words and the spaces between them. Java matches explicitly listed characters several times faster than a Unicode class.
_RUN_OF_WORDS = f"{_LETTER}(?:[{string.ascii_lowercase} ]+|{_LETTER})*+"
_LINE_KEY = ("doc_id", "text_hash", "position")
# Two hashes of a line's words, which together form a 128-bit fingerprint.
_DIGEST_COLUMNS = ["digest", "second_digest"]
# A 100-word line nearly saturates a 64-bit bitmap, so these longs provide an additional, wider one.
_FINE_BITMAP_COLUMNS = tuple(f"marks_{number}" for number in range(12))
# Per-line features carried in every posting.
_FEATURE_COLUMNS = (
    "line",
    "min_hits",
    "length",
    "marks",
    "heavy",
    "repeats",
    *_FINE_BITMAP_COLUMNS,
)
# Hash bits per word code. Fewer bits fit in the character that represents the word for edit distance.
_CODE_BITS = 22
_CHARACTER_BITS = 20
# Size of the hash tables that count words and n-grams. Counting slows down once the slots exceed the CPU cache.
_SLOT_BITS = 17
_SLOTS = 2**_SLOT_BITS
# Slots counted per aggregation row. Packing them uses far less memory than one row per slot.
_SLOTS_PER_ROW = 8
# Range available for a count when it is packed into a long with its slot.
_COUNT_RANGE = 2**63 // _SLOTS
# Positional weights of the n-gram hash: similar in magnitude, but chosen so that other words or orders change the sum.
_NGRAM_HASH_WEIGHTS = (31_963_681, 32_708_477, 33_452_999)
# Maximum bit width of that weighted sum. The higher bits hold the n-gram's own frequency level.
_SUM_BITS = 56
# A match needs one shared bucket, plus one per this many words, because long lines often share a bucket by chance.
_WORDS_PER_HIT = 32
# Buckets are shuffled in this many passes, so only one pass's shuffle data is on disk at a time.
_NUM_PASSES = 4
# Approximate number of words whose buckets are sorted by one task.
_WORDS_PER_TASK = 2_000_000
# Random leaders sampled per bucket group in addition to its most typical line, in case that line matches nothing.
_DRAWS = 2
# Target number of lines per random cell of a large bucket group, and per part of a large component.
_LINES_PER_CELL = 256
# Minimum count and fraction of a component's lines that a bucket group must hold for proxies to replace them.
_PROXY_LINES = 8
_PROXY_SHARE = 0.25
# Lines with more words than this saturate their bitmaps, so their word sets are compared as well.
_BITMAP_WORDS = 256
# Segment sizes, in words, for the piecewise comparisons that run before the full edit distance.
_SEGMENT_WORDS = (16, 512)


def dedup_lines(docs: DataFrame, *, min_percent: int = 80) -> DataFrame:
    """Deduplicate similar lines, keeping the first of each group by ``doc_id`` and then by position.

    Two lines match if at most 100 - ``min_percent`` percent of the longer line's words must be inserted, deleted or
    replaced. Every such match is found and applied.

    Returns every input row with all its columns. ``text`` holds the remaining lines unchanged. ``n_lines`` (before
    removal) and ``n_removed`` are added, overwriting any existing columns with those names.

    Lines without a letter or digit are always kept. A null text stays null and has no lines; a text that loses all its
    lines becomes empty. A null ``doc_id`` sorts first. Rows with the same ``doc_id`` and ``text`` count as one document
    and get the same result. Texts and lines may have any length, and empty input produces empty output.
    """
    deduped = _apply_line_dedup(docs, min_percent)
    return unpack_row(
        deduped, **{name: col(name) for name in ("text", "n_lines", "n_removed")}
    )


def drop_duplicate_lines(docs: DataFrame, *, min_percent: int = 80) -> DataFrame:
    """Like :func:`dedup_lines`, but keep the input columns, drop rows it leaves blank and update any ``n_chars``."""
    deduped = _apply_line_dedup(docs, min_percent).filter(
        (col("n_removed") == 0) | col("text").rlike(WORD)
    )
    n_chars = when(col("n_removed") > 0, length("text")).otherwise(col("row.n_chars"))
    return unpack_row(
        deduped,
        text=col("text"),
        **({"n_chars": n_chars} if "n_chars" in docs.columns else {}),
    )


def _apply_line_dedup(docs: DataFrame, min_percent: int) -> DataFrame:
    """Return each input ``row`` with its deduplicated ``text``, ``n_lines`` and ``n_removed``."""
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be above 0 and at most 100")
    spark = docs.sparkSession
    folder = create_scratch_folder(spark, "line-edits")
    # The intermediate tables hold mostly hashes, which gain little from dictionary encoding.
    with (
        short_lived_scratch(),
        setting(spark, "spark.sql.parquet.compression.codec", "zstd"),
        setting(spark, "parquet.enable.dictionary", "false"),
    ):
        # The JVM's built-in lower-casing is faster than ICU's.
        with setting(spark, "spark.sql.icu.caseMappings.enabled", "false"):
            lines_with_ids = _encode_lines(select_id_and_text(docs)).withColumn(
                "line", monotonically_increasing_id()
            )
            lines = materialize(lines_with_ids, "lines").filter("length > 0")
        # Nothing below can overflow, and ANSI overflow checks would cost more than the arithmetic itself.
        with setting(spark, "spark.sql.ansi.enabled", "false"):
            removals = materialize_in(_find_lines_to_remove(lines, min_percent), folder)
    return _remove_lines(join_annotations(docs, removals))


def _find_lines_to_remove(lines: DataFrame, min_percent: int) -> DataFrame:
    """Return each ``document`` that has lines to remove, with their positions in ``removed``."""
    line_key = struct(*_LINE_KEY)
    first_occurrence = F.min(struct(line_key.alias("place"), "line")).alias("first")
    digest_counts = lines.groupBy(*_DIGEST_COLUMNS).agg(
        first_occurrence, F.count("*").alias("count")
    )
    repeated = materialize(digest_counts.filter("count > 1"), "repeated-lines")
    exact_duplicates = (
        prefilter(lines, repeated, "digest")
        .join(repeated, _DIGEST_COLUMNS)
        .filter("line != first.line")
    )
    exact_duplicates = materialize(
        exact_duplicates.select(
            "line", *_LINE_KEY, (line_key != col("first.place")).alias("is_later")
        ),
        "copies",
    )

    groups = _groups(
        _build_postings(lines, exact_duplicates, min_percent), lines, min_percent
    )
    members = (
        prefilter(lines, groups, "line")
        .join(groups, "line")
        .select("line", "root", *_LINE_KEY)
    )
    members = materialize(members, "members")
    near_duplicates = members.join(
        members.groupBy("root").agg(first_occurrence).select("first.line"),
        "line",
        "left_anti",
    )

    to_remove = (
        exact_duplicates.filter("is_later")
        .select(*_LINE_KEY)
        .union(near_duplicates.select(*_LINE_KEY))
    )
    removals = to_remove.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias("removed")
    )
    return removals.select(struct("doc_id", "text_hash").alias("document"), "removed")


def _explode_lines(texts: DataFrame) -> DataFrame:
    keyed = texts.select(
        document_key().alias("document"), split("text", "\n").alias("lines")
    )
    return keyed.select(
        "document.*", posexplode_outer("lines").alias("position", "content")
    )


def _normalise_line(line: str) -> Column:
    return array_join(regexp_extract_all(lower(line), lit(_RUN_OF_WORDS), 0), " ")


def _encode_lines(texts: DataFrame) -> DataFrame:
    """Return each line's key, digests, hashed ``words`` and word count (``length``)."""
    tokenised = _explode_lines(texts).select(
        *_LINE_KEY,
        array_remove(split(_normalise_line("content"), " "), "").alias("words"),
    )
    return tokenised.selectExpr(
        *_LINE_KEY,
        "xxhash64(words) AS digest",
        "xxhash64(1, words) AS second_digest",
        "size(words) AS length",
        f"transform(words, word -> hash(word) & {2**_CODE_BITS - 1}) AS words",
    )


def _choose_ngram_size(min_percent: int) -> int:
    """Return the largest safe n-gram size, up to 3. At low thresholds, matching lines may share no trigram."""
    return max(size for size in (1, 2, 3) if size * (100 - min_percent) < 100)


def _pad_words(ngram_size: int) -> Column:
    """Pad ``words`` with boundary codes on both sides, so that every word appears in ``ngram_size`` n-grams."""
    padding = array_repeat(lit(0), ngram_size - 1)
    return concat(padding, "words", padding)


def _hash_ngram(start: Column, ngram_size: int) -> Column:
    return reduce(
        add,
        (
            get("words", start + offset).cast("long") * _NGRAM_HASH_WEIGHTS[offset]
            for offset in range(ngram_size)
        ),
    )


def _hash_ngrams(words: Column, ngram_size: int) -> Column:
    """Compute :func:`_hash_ngram` at every position. Zipping whole arrays is far cheaper than per-word lookups."""
    first, *rest = (
        F.slice(words, offset + 1, F.size(words) - ngram_size + 1)
        for offset in range(ngram_size)
    )
    if not rest:
        return transform(first, lambda word: word * _NGRAM_HASH_WEIGHTS[0])
    bigrams = zip_with(
        first,
        rest[0],
        lambda left, right: left * _NGRAM_HASH_WEIGHTS[0]
        + right * _NGRAM_HASH_WEIGHTS[1],
    )
    return (
        bigrams
        if ngram_size == 2
        else zip_with(
            bigrams,
            rest[1],
            lambda bigram, word: bigram + word * _NGRAM_HASH_WEIGHTS[2],
        )
    )


def _word_slot(word: Column) -> Column:
    return shiftright(word, _CODE_BITS - _SLOT_BITS)


def _ngram_slot(ngram: Column) -> Column:
    return ngram.bitwiseAND(_SLOTS - 1).cast("int")


def _count_slots(occurrences: DataFrame, slot: Column) -> DataFrame:
    """Return the ``count`` of ``occurrences`` per ``slot``. Adjacent slots share a row during aggregation."""
    slot_mask = f"shiftleft(1, slot & {_SLOTS_PER_ROW - 1})"
    counts = array(
        *(
            expr(f"sum(shiftright({slot_mask}, {offset}) & 1)")
            for offset in range(_SLOTS_PER_ROW)
        )
    )
    row = shiftright("slot", _SLOTS_PER_ROW.bit_length() - 1).alias("row")
    # Sums over non-nullable input are faster.
    packed = (
        occurrences.select(coalesce(slot, lit(0)).alias("slot"))
        .groupBy(row)
        .agg(counts.alias("counts"))
    )
    exploded = packed.select("row", posexplode_outer("counts").alias("place", "count"))
    return exploded.selectExpr(f"row * {_SLOTS_PER_ROW} + place AS slot", "count")


@dataclass(frozen=True)
class _Commonness:
    """Log-scaled corpus frequency level of each hash slot. Levels affect performance only, not results.

    Most n-grams are too rare to rise above their slot's collision noise. They get level 0 and are ranked by their words.

    ``table`` has one row for words and one for n-grams, each with its ``total`` and its ``levels`` indexed by slot.
    """

    table: DataFrame

    @classmethod
    def of(cls, lines: DataFrame, ngram_size: int) -> "_Commonness":
        """Count every word and n-gram in ``lines``. Two passes over half of the slots each are faster than one."""
        start = col("start")
        median_count = col("usual")
        padded = lines.select(_pad_words(ngram_size).alias("words"))
        starts = padded.select(
            "words",
            explode_outer(sequence(lit(0), F.size("words") - ngram_size)).alias(
                "start"
            ),
        )
        slots = _word_slot(get("words", start)), _SLOTS + _ngram_slot(
            _hash_ngram(start, ngram_size)
        )
        zero_counts = lines.sparkSession.range(2 * _SLOTS).selectExpr(
            "int(id) AS slot", "0L AS count"
        )
        observed_counts = (_count_slots(starts, slot) for slot in slots)
        slot_counts = (
            reduce(DataFrame.union, observed_counts, zero_counts)
            .groupBy("slot")
            .agg(F.sum("count").alias("count"))
        )
        histograms = slot_counts.groupBy((col("slot") >= _SLOTS).alias("of_grams")).agg(
            sort_array(
                collect_list(col("slot") % _SLOTS * _COUNT_RANGE + col("count"))
            ).alias("counts"),
            median("count").alias("usual"),
            F.sum("count").alias("total"),
        )
        noise_floor = when(
            col("of_grams"), median_count + 6 * sqrt(median_count) + 2
        ).otherwise(0)

        def to_level(entry: Column) -> Column:
            return floor(
                2 * log2(1 + greatest(entry % _COUNT_RANGE - noise_floor, lit(0)))
            ).cast("byte")

        table = histograms.select(
            "of_grams", "total", transform("counts", to_level).alias("levels")
        )
        return cls(materialize(table, "levels"))

    @property
    def total(self) -> int:
        return self.table.select("total").first().total

    @property
    def words(self) -> list[int]:
        return self.levels(of_grams=False).first().levels

    def levels(self, *, of_grams: bool) -> DataFrame:
        """Return the levels for use as a scalar subquery. A literal would be copied into every plan description."""
        return self.table.filter(col("of_grams") == of_grams).select("levels")


def _select_rarest_ngrams(
    lines: DataFrame, frequencies: _Commonness, min_percent: int
) -> DataFrame:
    """Return each ``line`` with its rarest n-grams as ``buckets``, taking ``min_hits`` more than edits can change.

    A longer match allows more edits but must share at least as many n-grams, so the line's own length is sufficient.
    Two matching lines share at least as many buckets as the smaller of their ``min_hits``.
    """
    ngram_size = _choose_ngram_size(min_percent)

    def add_word_level(word: Column) -> Column:
        # The level goes in the bits above the word code, so n-grams still map to the slots they were counted in.
        return get("words_by_slot", _word_slot(word)).bitwiseOR(word).cast("long")

    def add_ngram_level(ngram: Column) -> Column:
        level = get("grams_by_slot", _ngram_slot(ngram)).cast("long")
        # Arrays with non-nullable elements sort several times faster.
        return coalesce(shiftleft(level, _SUM_BITS).bitwiseOR(ngram), lit(0))

    shifted_levels = frequencies.levels(of_grams=False).select(
        transform("levels", lambda level: shiftleft(level, _CODE_BITS))
    )
    # Each subquery is referenced once, so it is read in place rather than copied into every row.
    lookups = {
        "words_by_slot": shifted_levels.scalar(),
        "grams_by_slot": frequencies.levels(of_grams=True).scalar(),
    }
    with_lookups = lines.withColumns(lookups)
    # The outer transform binds the word array so that it is evaluated only once.
    hashes = transform(
        array(transform(_pad_words(ngram_size), add_word_level)),
        lambda words: _hash_ngrams(words, ngram_size),
    )[0]
    ngrams = transform(hashes, add_ngram_level)
    max_changed = expr(
        f"int(bigint(length) * {ngram_size * (100 - min_percent)} DIV 100)"
    )
    prefix_length = max_changed + expr(f"1 + int(length DIV {_WORDS_PER_HIT})")
    prefixes = with_lookups.select(
        "line",
        "length",
        array_distinct(F.slice(sort_array(ngrams), 1, prefix_length)).alias("buckets"),
    )
    return prefixes.withColumn(
        "min_hits", greatest(F.size("buckets") - max_changed, lit(1))
    )


def _find_shared_buckets(
    prefixes: DataFrame, pass_index: int, num_partitions: int
) -> DataFrame:
    """Return one row per line and shared ``bucket`` in this pass, with the bucket's line ``count``."""
    postings = prefixes.select(
        "line", "length", "min_hits", explode_outer("buckets").alias("bucket")
    )
    postings = postings.filter(col("bucket") % _NUM_PASSES == pass_index).repartition(
        num_partitions, "bucket"
    )
    return postings.withColumn(
        "count", F.count("*").over(Window.partitionBy("bucket"))
    ).filter("count > 1")


def _apply_length_filter(shared_buckets: DataFrame, min_percent: int) -> DataFrame:
    """Keep rows whose bucket contains another line close enough in length to match."""
    by_length = Window.partitionBy("bucket").orderBy("length")
    with_neighbours = shared_buckets.withColumns(
        {
            "below": lag("length").over(by_length),
            "above": lead("length").over(by_length),
        }
    )
    filtered = with_neighbours.filter(
        f"100L * below >= {min_percent}L * length OR 100L * length >= {min_percent}L * above"
    )
    return filtered.select(*shared_buckets.columns)


def _with_bucket_group(shared_buckets: DataFrame) -> DataFrame:
    """Replace ``bucket`` with a group id (``crowd``) from its min and max line hash. Dissimilar buckets rarely collide."""
    line_hash = xxhash64("line")
    by_bucket = Window.partitionBy("bucket")
    return shared_buckets.withColumn(
        "crowd",
        xxhash64(F.min(line_hash).over(by_bucket), F.max(line_hash).over(by_bucket)),
    ).drop("bucket")


def _build_group_memberships(shared_buckets: DataFrame) -> DataFrame:
    """For lines that share enough buckets, return one row per bucket group, with their bucket count as ``weight``.

    The ``typical`` score grows with the size of a line's buckets, so an original scores higher than its variants.
    """
    memberships = shared_buckets.repartition("line").groupBy(
        "line", "length", "min_hits", "crowd"
    )
    memberships = memberships.agg(
        F.count("*").alias("weight"), F.sum("count").alias("company")
    )
    hits, total_bucket_size = (
        F.sum(name).over(Window.partitionBy("line")) for name in ("weight", "company")
    )
    scored = memberships.withColumns(
        {"hits": hits, "typical": (total_bucket_size + uniform("line")) / col("length")}
    )
    return scored.filter("hits >= min_hits").drop("hits", "company")


def _build_postings(
    lines: DataFrame, exact_duplicates: DataFrame, min_percent: int
) -> DataFrame:
    """Return each line with its bitmaps, once per bucket group where it may match, excluding ``exact_duplicates``."""
    spark = lines.sparkSession
    eligible = lines.filter(f"(length + 1L) * {100 - min_percent} >= 100").select(
        "line", "length", "words"
    )
    frequencies = _Commonness.of(eligible, _choose_ngram_size(min_percent))
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        frequencies.total // (_NUM_PASSES * _WORDS_PER_TASK),
    )
    possible_duplicates, non_duplicates = split_by_prefilter(
        eligible, exact_duplicates, "line"
    )
    distinct = non_duplicates.union(
        possible_duplicates.join(exact_duplicates, "line", "left_anti")
    )
    folder = create_scratch_folder(spark, "postings")
    with short_lived_scratch():
        prefixes = materialize(
            _select_rarest_ngrams(distinct, frequencies, min_percent), "rarest-grams"
        )
        passes = (
            _apply_length_filter(
                _find_shared_buckets(prefixes, pass_index, num_partitions), min_percent
            )
            for pass_index in range(_NUM_PASSES)
        )
        shared_buckets = reduce(
            DataFrame.union,
            (
                materialize(_with_bucket_group(pass_df), "shared-buckets")
                for pass_df in passes
            ),
        )
        memberships = materialize(
            _build_group_memberships(shared_buckets), "hopeful-lines"
        )
        bitmaps = _compute_word_bitmaps(prefilter(eligible, memberships, "line"))
        return materialize_in(memberships.join(bitmaps.hint("merge"), "line"), folder)


def _compute_word_bitmaps(lines: DataFrame) -> DataFrame:
    """Build each line's bitmaps. Every word sets one of 64 bits in ``marks`` and one bit in ``_FINE_BITMAP_COLUMNS``.

    The fine bitmap hashes each occurrence of a word separately, so it also detects differences in word counts.
    A line that repeats a few words sets few bits. Each bit in ``heavy`` is set by at least ``repeats`` of its words.
    """
    heavy_words = "filter(array_distinct(words), word -> size(words) - size(array_remove(words, word)) >= repeats)"
    heavy_bitmap = (
        f"aggregate({heavy_words}, 0L, (marks, word) -> marks | shiftleft(1L, word))"
    )
    repeats = "int(greatest(7L * length DIV (8L * size(array_distinct(words))), 1)) AS repeats"
    sorted_words = lines.selectExpr("line", "sort_array(words) AS words", repeats)
    sorted_words = sorted_words.selectExpr(
        "*", f"IF(repeats > 1, {heavy_bitmap}, 0) AS heavy"
    )
    occurrences = sorted_words.select(
        "*", posexplode_outer("words").alias("at", "word")
    )
    occurrence_index = expr(
        "IF(get(words, at - 1) = word, at + 1 - array_position(words, word), 0)"
    )
    occurrences = occurrences.withColumn("use", xxhash64("word", occurrence_index))
    occurrences = occurrences.selectExpr(
        "*",
        f"pmod(shiftright(use, 6), {len(_FINE_BITMAP_COLUMNS)}) AS which",
        "int(use & 63) AS bit",
    )
    fine_bitmaps = (
        f"bit_or(IF(which = {index}, shiftleft(1L, bit), 0L)) AS {name}"
        for index, name in enumerate(_FINE_BITMAP_COLUMNS)
    )
    bitmaps = map(expr, ("bit_or(shiftleft(1L, word)) AS marks", *fine_bitmaps))
    return occurrences.groupBy("line", "repeats", "heavy").agg(*bitmaps)


def _may_link(min_percent: int) -> Column:
    """Check whether the bitmaps allow ``one`` and ``other`` to match.

    Each bit set on only one side represents words missing from the other. The cheapest bounds are evaluated first.
    """
    coarse = "bit_count({a}.marks & ~{b}.marks) - ({a}.repeats - 1) * bit_count({a}.heavy & ~{b}.marks)"
    fine = " - ".join(
        f"bit_count({{a}}.{name} & ~{{b}}.{name})" for name in _FINE_BITMAP_COLUMNS
    )
    bounds = (
        f"100L * ({a}.length - {missing.format(a=a, b=b)}) >= {min_percent}L * greatest(one.length, other.length)"
        for missing in (coarse, fine)
        for a, b in (("one", "other"), ("other", "one"))
    )
    return expr(" AND ".join(bounds))


def _groups(postings: DataFrame, lines: DataFrame, min_percent: int) -> DataFrame:
    """Return each ``line`` that has a verified match, with the ``root`` of its connected component."""

    def find_edges(pairs: DataFrame) -> DataFrame:
        with limit_codegen_method_size(lines.sparkSession):
            return _confirm(
                _find_candidate_pairs(pairs, min_percent), lines, min_percent
            )

    initial_components = components(find_edges(_pair_with_leaders(postings)))

    postings = materialize(_with_component(postings, initial_components), "posted")
    cross_edges = find_edges(
        _expand_proxies(_across_families(_entries(postings)), postings, min_percent)
    )
    cross_edges = with_root(
        with_root(cross_edges, "line", initial_components, "family"),
        "partner",
        initial_components,
        "other_family",
    )
    merged_components = components(cross_edges.select("family", "other_family"))
    final_components = (
        with_root(initial_components, "root", merged_components, "top")
        .select("vertex", "top")
        .union(merged_components)
    )
    members = final_components.select(
        explode(array("vertex", "top")).alias("line"), col("top").alias("root")
    )
    return materialize(members.distinct(), "groups")


def _max_shared_buckets() -> Column:
    """Return an upper bound on the buckets that ``one`` and ``other`` share within the current bucket group."""
    return least("one.weight", "other.weight")


def _pair_with_leaders(postings: DataFrame) -> DataFrame:
    """Pair each line (``one``) with the leaders (``other``) of each of its bucket groups."""
    sampled = (min_by("line", xxhash64("line", lit(seed))) for seed in range(_DRAWS))
    leader_ids = postings.groupBy("crowd").agg(
        array_distinct(array(max_by("line", "typical"), *sampled)).alias("lines")
    )
    leaders = leader_ids.select("crowd", explode("lines").alias("line")).join(
        postings.hint("merge"), ["crowd", "line"]
    )
    leaders = materialize(leaders, "leaders").hint("merge").alias("other")
    return (
        postings.alias("one")
        .join(leaders, "crowd")
        .filter("one.line != other.line")
        .withColumn("hits", _max_shared_buckets())
    )


def _with_component(postings: DataFrame, line_components: DataFrame) -> DataFrame:
    """Add each line's component id (``family``) and component ``size``."""
    sizes = line_components.groupBy("root").agg((F.count("*") + 1).alias("size"))
    members = (
        line_components.join(sizes, "root")
        .select("vertex", "root", "size")
        .union(sizes.select("root", "root", "size"))
    )
    joined = postings.join(members.toDF("line", "family", "size"), "line", "left")
    return joined.withColumns(
        {"family": coalesce("family", "line"), "size": coalesce("size", lit(1))}
    )


def _num_parts(count: str) -> Column:
    return ceil(col(count) / _LINES_PER_CELL)


def _explode_parts(count: str) -> Column:
    return explode(sequence(lit(0), _num_parts(count) - 1))


def _proxy_id(part: Column) -> Column:
    """Return the proxy id for one part of a component. Unlike line ids, proxy ids are negative."""
    return bitwise_not(shiftrightunsigned(xxhash64("family", part), 1))


def _entries(postings: DataFrame) -> DataFrame:
    """Return the postings of multi-component bucket groups, with each group's entry count and ``largest`` component.

    When a bucket group holds much of a large component, proxies replace all of that component's lines. A proxy carries
    only their length range and maximum weight.
    """
    bounds = (
        F.min("length").alias("shortest"),
        F.max("length").alias("longest"),
        F.max("weight").alias("weight"),
    )
    stats = postings.groupBy("crowd", "family", "size").agg(
        F.count("*").alias("count"), *bounds
    )
    stats = stats.withColumn(
        "by_proxy", expr(f"count >= greatest({_PROXY_LINES}, size * {_PROXY_SHARE})")
    )
    stats = stats.withColumn(
        "own", when(col("by_proxy"), _num_parts("size")).otherwise(col("count"))
    )
    by_group = Window.partitionBy("crowd")
    totals = {
        "entries": F.sum("own").over(by_group),
        "largest": max_by("family", "own").over(by_group),
    }
    mixed_groups = materialize(
        stats.withColumns(totals).filter("entries > own").drop("count", "own"), "mixed"
    )

    unproxied = mixed_groups.filter("NOT by_proxy").drop("size", "weight")
    line_entries = prefilter(postings, unproxied, "crowd", "family").join(
        unproxied.hint("merge"), ["crowd", "family"]
    )
    proxies = (
        mixed_groups.filter("by_proxy")
        .withColumn("part", _explode_parts("size"))
        .withColumn("line", _proxy_id(col("part")))
    )
    entries = line_entries.unionByName(proxies, allowMissingColumns=True)
    columns = (
        "crowd",
        "family",
        "entries",
        "largest",
        "shortest",
        "longest",
        "weight",
        *_FEATURE_COLUMNS,
    )
    return materialize(entries.select(*columns), "entries")


def _across_families(entries: DataFrame) -> DataFrame:
    """Pair all entries from different components, as ``one`` and ``other``, once per shared bucket group.

    This is a salted join: entries outside a bucket group's largest component are replicated to each of its cells.
    """
    replicated = entries.filter("family != largest").withColumn(
        "part", _explode_parts("entries")
    )
    left = replicated.withColumn("cell", xxhash64("crowd", "part")).alias("one")
    right = entries.withColumn(
        "cell",
        xxhash64("crowd", pmod(xxhash64("crowd", "line"), _num_parts("entries"))),
    )
    join_condition = expr(
        "one.cell = other.cell AND (other.family = one.largest OR other.family > one.family)"
    )
    return left.join(right.hint("merge").alias("other"), join_condition)


def _is_candidate_pair(min_percent: int) -> Column:
    """Check whether ``one`` and ``other`` can match, using lengths if either is a proxy and bitmaps otherwise."""
    sides = (("one", "other"), ("other", "one"))
    length_filter = " AND ".join(
        f"100L * {a}.longest >= {min_percent}L * {b}.shortest" for a, b in sides
    )
    return when(expr("one.line < 0 OR other.line < 0"), expr(length_filter)).otherwise(
        _may_link(min_percent)
    )


def _expand_proxies(
    entry_pairs: DataFrame, postings: DataFrame, min_percent: int
) -> DataFrame:
    """Sum the ``hits`` of each pair in ``entry_pairs``, then expand each proxy into its lines.

    A line inherits its proxy's hits, an upper bound on its own in those bucket groups. In a proxy-line pair the proxy
    is the ``host`` (joined last), so its lines are compared in place rather than copied once per ``visitor``.
    """
    pair_key = greatest("one.line", "other.line").alias("visitor"), least(
        "one.line", "other.line"
    ).alias("host")
    hits = (
        entry_pairs.filter(_is_candidate_pair(min_percent))
        .groupBy(*pair_key)
        .agg(F.sum(_max_shared_buckets()).alias("hits"))
    )
    proxy_id = _proxy_id(pmod(xxhash64("line"), _num_parts("size")))
    join_keys = when(col("size") >= _PROXY_LINES, array("line", proxy_id)).otherwise(
        array("line")
    )
    features = (
        postings.select("family", "size", *_FEATURE_COLUMNS)
        .distinct()
        .select(explode(join_keys).alias("name"), *_FEATURE_COLUMNS)
    )
    with_features = hits.join(
        features.hint("merge").alias("one"), expr("visitor = one.name")
    )
    return with_features.join(
        features.hint("merge").alias("other"), expr("host = other.name")
    )


def _find_candidate_pairs(line_pairs: DataFrame, min_percent: int) -> DataFrame:
    """Return the (``line``, ``partner``) pairs that pass the bitmap filter and total at least ``min_hits`` hits."""
    grouped = line_pairs.filter(_may_link(min_percent)).groupBy(
        greatest("one.line", "other.line").alias("line"),
        least("one.line", "other.line").alias("partner"),
        least("one.min_hits", "other.min_hits").alias("min_hits"),
    )
    return (
        grouped.agg(F.sum("hits").alias("hits"))
        .filter("hits >= min_hits")
        .select("line", "partner")
    )


def _encode_words_as_chars(words: str) -> Column:
    """Encode each of the ``words`` as one character, so that Levenshtein distance counts word edits."""
    code_points = transform(
        words, lambda word: lpad(F.hex(2**16 + word % 2**_CHARACTER_BITS), 8, "0")
    )
    return decode(unhex(array_join(code_points, "")), "UTF-32")


def _lacks_few(words: str, other_words: str, min_percent: int) -> Column:
    """Check that enough ``words`` occur in ``other_words``, counting missing words once each and then with repeats."""

    def meets_threshold(missing: Column) -> Column:
        max_length = greatest(F.size(words), F.size(other_words)).cast("long")
        return (F.size(words) - F.size(missing)).cast(
            "long"
        ) * 100 >= max_length * min_percent

    def has_enough_overlap(missing: Column) -> Column:
        return meets_threshold(missing) & meets_threshold(
            F.filter(words, lambda word: array_contains(missing, word))
        )

    return exists(array(array_except(words, other_words)), has_enough_overlap)


def _confirm(pairs: DataFrame, lines: DataFrame, min_percent: int) -> DataFrame:
    """Return the pairs that meet the similarity threshold. Summed per-segment edits give a cheap upper bound."""
    pairs = materialize(pairs, "candidates")
    line_ids = pairs.select(explode(array("line", "partner")).alias("line"))
    words_if_long = when(col("length") > _BITMAP_WORDS, col("words")).alias("words")
    encoded = prefilter(lines, line_ids, "line").select(
        "line", _encode_words_as_chars("words").alias("spelling"), words_if_long
    )
    # Materialize so that each line is encoded once, rather than once per pair or per join side.
    encoded = materialize(encoded, "spellings").hint("merge")
    encoded_pairs = pairs.join(encoded, "line").join(
        encoded.toDF("partner", "other", "other_words"), "partner"
    )
    max_length = greatest(length("spelling"), length("other"))
    max_edits = floor(max_length.cast("long") * (100 - min_percent) / 100).cast("int")

    def matches_by_segment(words: int) -> Column:
        def add_segment_distance(acc: Column, start: Column) -> Column:
            return acc + levenshtein(
                substring("spelling", start, words), substring("other", start, words)
            )

        return (
            aggregate(
                sequence(lit(1), max_length, lit(words)), lit(0), add_segment_distance
            )
            <= max_edits
        )

    short_segment_match, long_segment_match = map(matches_by_segment, _SEGMENT_WORDS)
    full_match = (max_length > max(_SEGMENT_WORDS)) & (
        call_function("levenshtein", "spelling", "other", max_edits) >= 0
    )
    is_short = expr("words IS NULL OR other_words IS NULL")
    has_word_overlap = _lacks_few("words", "other_words", min_percent) & _lacks_few(
        "other_words", "words", min_percent
    )
    return encoded_pairs.filter(
        (is_short | has_word_overlap)
        & (short_segment_match | long_segment_match | full_match)
    ).select(*pairs.columns)


def _remove_lines(annotated: DataFrame) -> DataFrame:
    with_lines = annotated.withColumns(
        {
            "lines": split(col("row.text").cast("string"), "\n"),
            "removed": coalesce("removed", array()),
        }
    )
    n_lines = coalesce(array_size("lines"), lit(0))
    n_removed = F.size("removed")
    retained_positions = array_except(sequence(lit(0), n_lines - 1), "removed")
    # The outer transform binds the lines once. Otherwise a downstream filter on the text would re-split it per line.
    retained_lines = transform(
        array("lines"),
        lambda lines: transform(retained_positions, lambda position: lines[position]),
    )[0]
    text = when(n_removed > 0, array_join(retained_lines, "\n")).otherwise(
        col("row.text")
    )
    return with_lines.withColumns(
        {
            "text": text,
            "n_lines": n_lines.cast("long"),
            "n_removed": n_removed.cast("long"),
        }
    )
