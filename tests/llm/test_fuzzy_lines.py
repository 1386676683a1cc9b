from functools import cache
from itertools import combinations, zip_longest
from pathlib import Path
from random import Random

import pytest
import regex
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, raise_error, when

from stocktake.llm import fuzzy_lines
from stocktake.llm.fuzzy_lines import dedup_lines, drop_duplicate_lines
from stocktake.llm.simhash import Pigeonholes
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    replace_random_words,
    reference_components,
    make_edge_case_rows,
    random_text,
)


@cache
def _split_words(line):
    return tuple(regex.findall(r"[\p{L}\p{M}\p{N}]+", line.lower()))


def _edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, left_word in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, right_word in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_word != right_word),
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                )
            )
    return row[-1]


def _is_similar(left, right, min_percent):
    max_edits = max(len(left), len(right)) * (100 - min_percent) // 100
    if max(len(set(left) - set(right)), abs(len(left) - len(right))) > max_edits:
        return False
    return (
        sum(a != b for a, b in zip_longest(left, right)) <= max_edits
        or _edit_distance(left, right) <= max_edits
    )


def _brute_force(rows, min_percent=80):
    docs = sorted(
        {row for row in rows if row[1] is not None},
        key=lambda row: (row[0] is not None, row[0]),
    )
    distinct_lines = {
        _split_words(line) for _, text in docs for line in text.split("\n")
    }
    roots = reference_components(
        distinct_lines,
        [
            pair
            for pair in combinations(distinct_lines, 2)
            if _is_similar(*pair, min_percent)
        ],
    )
    seen, expected = set(), {}
    for doc_id, text in docs:
        lines, kept_lines = text.split("\n"), []
        for line in lines:
            kept_lines += [line] * (
                not _split_words(line) or roots[_split_words(line)] not in seen
            )
            seen.add(roots[_split_words(line)])
        expected[doc_id, text] = (
            doc_id,
            "\n".join(kept_lines),
            len(lines),
            len(lines) - len(kept_lines),
        )
    return [expected.get(row, (*row, 0, 0)) for row in rows]


def test_dedup_matches_brute_force_on_clusters_reordered_words_and_edge_cases(spark):
    rng = Random(1)
    footer = random_text(rng, 40)
    long_line = random_text(rng, 700)
    lines = [replace_random_words(rng, footer, 1) for _ in range(330)] + [footer] * 50
    for line in (random_text(rng, 90) for _ in range(40)):
        # The reordered copy has the same words but exceeds the edit distance threshold.
        lines += [
            line,
            replace_random_words(rng, line, 1),
            f"New {line}",
            " ".join(rng.sample(line.split(), 90)),
        ]
    long_words = long_line.split()
    lines += [
        long_line,
        " ".join(long_words[60:] + long_words[:60]),
        "Read more!",
        "read  MORE",
        "read\t- more",
        "Read more 2",
    ]
    wide_line = " ".join(word * 20 for word in random_text(rng, 400).split())[:19_990]
    lines += [wide_line, f"{wide_line} and a few words more", "---", "---", ""]
    rng.shuffle(lines)
    rows = [
        (doc_id, "\n".join(lines[doc_id::150])) for doc_id in range(150)
    ] + make_edge_case_rows()
    docs = make_documents_df(spark, rows)
    result = dedup_lines(docs)
    assert result.columns == [*docs.columns, "n_lines", "n_removed"]
    actual = result.select("doc_id", "text", "n_lines", "n_removed").collect()
    assert_same_rows(actual, _brute_force(rows))
    assert sum(row.n_removed for row in actual) > 200


@pytest.mark.parametrize("min_percent", [80, 40])
def test_pairs_within_edit_threshold_match_at_any_length(spark, min_percent):
    # The lines and their corrupted copies are synthetic test data.
    rng, lines = Random(2), []
    for length in [*range(1, 31), 49, 50, 99]:
        max_edits = length * (100 - min_percent) // 100
        for edits in (max_edits, max_edits + 1):
            for n_deleted, n_inserted in ((1, 1), (1, 0), (0, 1)):
                words = [
                    f"w{rng.randrange(10 ** rng.randint(3, 9))}" for _ in range(length)
                ]
                lines.append(" ".join(words))
                for i in reversed(range(edits)):
                    pos = (2 * i + 1) * length // (2 * edits)
                    words[pos : pos + n_deleted] = [
                        f"longerthanothers{len(lines)}x{i}"
                    ] * n_inserted
                lines.append(" ".join(words))
    lines += [" ".join(rng.choices("abcd", k=rng.randint(3, 12))) for _ in range(200)]
    rows = list(enumerate(lines))
    actual = dedup_lines(make_documents_df(spark, rows), min_percent=min_percent)
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_removed"),
        _brute_force(rows, min_percent),
    )


def test_pairs_sharing_only_repeated_words_are_pruned_before_verification(
    spark, monkeypatch
):
    # The repeated-word lines and their corrupted copies are synthetic test data.
    rng = Random(3)
    pair_counts = []
    original_confirm = fuzzy_lines._confirm
    lines = [
        " ".join(
            word for word in f"a b c {random_text(rng, 2)}".split() for _ in range(12)
        )
        for _ in range(40)
    ]
    lines += [
        replace_random_words(rng, line, edits)
        for line, edits in zip(lines, (1, 12, 13))
    ]

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.distinct().count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(fuzzy_lines, "_confirm", confirm_spy)
    rows = list(enumerate(lines))
    actual = dedup_lines(make_documents_df(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_removed"), _brute_force(rows)
    )
    assert sum(pair_counts) < len(list(combinations(lines, 2))) / 2


@pytest.mark.parametrize("quotations", [1, 20])
def test_quoting_lines_do_not_split_cluster_or_inflate_candidate_pairs(
    spark, monkeypatch, quotations
):
    # The footer, its corrupted copies and the longer lines that quote it are synthetic test data.
    rng = Random(4)
    pair_counts = []
    original_across_families = fuzzy_lines._across_families
    footer = " ".join(f"w{i}" for i in range(60))
    rotated_footer = " ".join(footer.split()[30:] + footer.split()[:30])
    lines = [f"{rotated_footer} source{i}" for i in range(quotations)]
    lines += [replace_random_words(rng, footer, 1) for _ in range(300)] + [
        replace_random_words(rng, footer, n) for n in range(10, 16)
    ]

    def across_families_spy(entries):
        pairs = original_across_families(entries)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(fuzzy_lines, "_across_families", across_families_spy)
    rows = list(enumerate(lines))
    actual = dedup_lines(make_documents_df(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_removed"), _brute_force(rows)
    )
    assert sum(pair_counts) < 10 * len(lines)


def test_lines_sharing_a_passage_are_not_paired_in_every_bucket(spark, monkeypatch):
    # The passage and the lines that quote it are synthetic test data.
    rng = Random(5)
    pair_counts = []
    original_across_families = fuzzy_lines._across_families
    passage = random_text(rng, 60)
    lines = [
        f"{random_text(rng, rng.randint(1, 12))} {passage} {random_text(rng, 12)}"
        for _ in range(80)
    ]

    def across_families_spy(entries):
        pairs = original_across_families(entries)
        pair_counts.append(pairs.count())
        return pairs

    monkeypatch.setattr(fuzzy_lines, "_across_families", across_families_spy)
    rows = list(enumerate(lines))
    actual = dedup_lines(make_documents_df(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_removed"), _brute_force(rows)
    )
    assert sum(pair_counts) < 3 * len(list(combinations(lines, 2)))


def test_near_misses_are_not_verified_against_every_cluster_member(spark, monkeypatch):
    # The footer, its corrupted copies and the near misses that repeat its words are synthetic test data.
    rng = Random(6)
    pair_counts = []
    original_confirm = fuzzy_lines._confirm
    footer = random_text(rng, 60)
    lines = [
        f"{replace_random_words(rng, footer, 1)} {' '.join(footer.split()[:20])}"
        for _ in range(150)
    ]
    lines += [
        f"{footer} {' '.join(rng.sample(footer.split()[20:], 20))}" for _ in range(12)
    ]

    def confirm_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_confirm(pairs, *args)

    monkeypatch.setattr(fuzzy_lines, "_confirm", confirm_spy)
    rows = list(enumerate(lines))
    actual = dedup_lines(make_documents_df(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_removed"), _brute_force(rows)
    )
    assert pair_counts[-1] < len(lines)


def test_pairs_with_a_short_line_skip_word_set_comparison(spark, monkeypatch):
    # The lines and their extended copies are synthetic test data.
    rng, lines = Random(7), []
    for length, n_inserted in ((40, 10), (40, 11), (240, 60), (240, 61)):
        line = random_text(rng, length)
        lines += [line, f"{random_text(rng, n_inserted)} {line}"]
    fail_if_compared = when(
        col("line") != col("partner"), raise_error("sets were compared")
    ).otherwise(False)
    monkeypatch.setattr(fuzzy_lines, "_lacks_few", lambda *_: fail_if_compared)
    rows = list(enumerate(lines))
    actual = dedup_lines(make_documents_df(spark, rows))
    assert_same_rows(
        actual.select("doc_id", "text", "n_lines", "n_removed"), _brute_force(rows)
    )


def test_single_matching_pair_merges_two_large_clusters(spark):
    # The lines and their corrupted copies are synthetic test data.
    def make_variant(n_replaced, unique_word):
        return " ".join(
            [
                unique_word,
                *(f"{'x' if pos < n_replaced else 'w'}{pos}" for pos in range(49)),
            ]
        )

    lines = [
        make_variant(n_replaced, f"own{n_replaced}x{i}")
        for n_replaced in (0, 11)
        for i in range(300)
    ]
    rows = list(enumerate([*lines, make_variant(1, "left"), make_variant(10, "right")]))
    assert [
        row.doc_id
        for row in drop_duplicate_lines(make_documents_df(spark, rows)).collect()
    ] == [0]


def test_only_line_edits_remain_in_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    existing_paths = set(checkpoint_dir.iterdir())
    deduplicated = drop_duplicate_lines(
        make_documents_df(spark, [(1, "Top"), (2, "top\nrest")])
    )
    assert [
        path.name.rpartition("-")[0]
        for path in set(checkpoint_dir.iterdir()) - existing_paths
    ] == ["stocktake-line-edits"]
    assert_same_rows(deduplicated.select("doc_id", "text"), [(1, "Top"), (2, "rest")])


def test_frequency_counts_include_every_word_of_large_corpus(spark):
    lines = spark.range(1, 100_001).selectExpr(
        "array_repeat(int(id * 32), 31) AS words"
    )
    frequencies = fuzzy_lines._Commonness.of(lines, 3)
    assert frequencies.total == 100_000 * 33
    assert set(frequencies.words[1:100_001]) == {10}


def test_frequency_counts_are_not_embedded_in_query_plan(spark, capsys):
    lines = spark.range(50).selectExpr(
        "id AS line", "10 AS length", "sequence(int(id), int(id) + 9) AS words"
    )
    rarest_ngrams = fuzzy_lines._select_rarest_ngrams(
        lines, fuzzy_lines._Commonness.of(lines, 3), 80
    )
    rarest_ngrams.explain(extended=True)
    plans = capsys.readouterr().out
    assert len(plans) < 50_000
    # As a column, the counts would be copied into every row.
    assert "by_slot" not in plans.partition("== Physical Plan ==")[2]
    assert [len(row.buckets) for row in rarest_ngrams.collect()] == [7] * 50


@pytest.mark.parametrize("min_percent", [80, 60])
def test_ngrams_are_ranked_by_frequency_without_xxhash64_or_explode(
    spark, capsys, min_percent
):
    # Every line has the same twenty words: the first eight as a fixed phrase, and the rest in random order.
    rng = Random(8)
    word_ids = rng.sample(range(2**22), 20)
    rows = [
        (line_id, 20, word_ids[:8] + rng.sample(word_ids[8:], 12))
        for line_id in range(400)
    ]
    lines = spark.createDataFrame(rows, "line long, length int, words array<int>")
    frequencies = fuzzy_lines._Commonness.of(
        lines, fuzzy_lines._choose_ngram_size(min_percent)
    )
    rarest_ngrams = fuzzy_lines._select_rarest_ngrams(lines, frequencies, min_percent)
    assert not set.intersection(
        *(set(row.buckets[:13]) for row in rarest_ngrams.collect())
    )
    rarest_ngrams.explain()
    plan = capsys.readouterr().out
    assert "xxhash64" not in plan
    assert "Generate" not in plan


def test_ansi_mode_is_disabled_during_comparison_and_restored_afterwards(
    spark, monkeypatch
):
    ansi_settings = set()
    original_may_link = fuzzy_lines._may_link

    def may_link_spy(min_percent):
        ansi_settings.add(spark.conf.get("spark.sql.ansi.enabled"))
        return original_may_link(min_percent)

    monkeypatch.setattr(fuzzy_lines, "_may_link", may_link_spy)
    deduplicated = drop_duplicate_lines(
        make_documents_df(spark, [(1, "a b c d e"), (2, "a b x d e")])
    )
    assert [row.doc_id for row in deduplicated.collect()] == [1]
    assert ansi_settings == {"false"}
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_document_with_many_lines_is_edited_in_one_pass(spark):
    separator_lines = "-\n" * 200_000
    deduplicated = drop_duplicate_lines(
        make_documents_df(spark, [(1, f"Top\n{separator_lines}top!"), (2, "TOP")])
    )
    assert_same_rows(
        deduplicated.select("doc_id", "text"), [(1, f"Top\n{separator_lines}".rstrip())]
    )


def test_empty_input_returns_no_rows(spark):
    assert dedup_lines(make_documents_df(spark, [])).collect() == []


@pytest.mark.parametrize("lines", [0, 10**8, 10**12])
@given(flipped=st.sets(st.integers(0, 63), max_size=3))
def test_fingerprints_within_hamming_radius_share_a_bucket_at_any_corpus_size(
    lines, flipped
):
    diff_bits = sum(1 << bit for bit in flipped)
    assert any(
        diff_bits & mask == 0 for mask in Pigeonholes.sized_for(lines, radius=3).masks()
    )
