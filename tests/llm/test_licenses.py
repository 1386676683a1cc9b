import re
from random import Random

import pytest

from stocktake.llm import queries
from stocktake.llm.license_templates import BASE_PHRASES, NOTICES, LicenseTemplate
from stocktake.llm.licenses import find_licenses
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def _split_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def _find_phrase_matches(text, templates):
    """Return (word offset, label) for each phrase match, ordered by offset and then phrase length."""
    words = _split_words(text)
    phrases = sorted(
        (_split_words(template.text), template.label) for template in templates
    )
    return [
        (start, label)
        for start in range(len(words))
        for phrase, label in phrases
        if words[start : start + len(phrase)] == phrase
    ]


def test_phrase_offsets_match_brute_force(spark):
    rng = Random(1)
    templates = (
        *BASE_PHRASES,
        LicenseTemplate("echo", "by by by by by"),
        LicenseTemplate("word", "GNU"),
    )
    fragments = [
        "cc",
        "BY",
        "by-by by",
        "MIT",
        "license,",
        "Apache\n",
        "GNU general_public",
        "licenseé",
        "(c)",
        "K",
    ]
    rows = [
        (doc_id, " ".join(rng.choices(fragments, k=rng.randrange(30))))
        for doc_id in range(300)
    ] + make_edge_case_rows()
    rows += [
        (400, "ends in cc"),
        (401, "by the next text"),
        (402, "CC BY"),
        (402, "CC BY"),
        (402, "MIT License"),
    ]
    actual = find_licenses(make_documents_df(spark, rows), templates).collect()
    assert_same_rows(
        [
            (
                row.doc_id,
                row.n_words,
                [(span.first_word, span.label) for span in row.spans],
            )
            for row in actual
        ],
        [
            (doc_id, len(_split_words(text)), _find_phrase_matches(text, templates))
            for doc_id, text in rows
        ],
    )


def test_edited_notices_are_merged_across_diagonals_and_fragments_are_rejected(spark):
    rng = Random(2)
    notice = _split_words(NOTICES[0].text)
    variants = {
        1: notice,
        2: [
            *notice[:20],
            "three",
            "new",
            "words",
            *notice[20:40],
            *notice[42:50],
            "changed",
            *notice[51:],
        ],
        3: notice[:20],
        4: rng.sample(notice, len(notice)),
        5: notice * 2,
    }
    rows = [
        (doc_id, f"{random_text(rng, 10)} {' '.join(words)} {random_text(rng, 10)}")
        for doc_id, words in variants.items()
    ]
    result = find_licenses(make_documents_df(spark, rows), NOTICES).collect()
    actual = {row.doc_id: list(map(tuple, row.spans)) for row in result}
    n_words = len(notice)
    exact_span = (10, 10 + n_words, 0, "mit", 1.0)
    edited_span = (
        10,
        11 + n_words,
        0,
        "mit",
        pytest.approx((n_words - 3) / (n_words + 1)),
    )
    assert actual == {
        1: [exact_span],
        2: [edited_span],
        3: [],
        4: [],
        5: [exact_span, (10 + n_words, 10 + 2 * n_words, 0, "mit", 1.0)],
    }


def test_score_counts_matching_words_at_any_distance_from_seed_match(spark):
    # The corrupted notices are synthetic test data.
    notice = _split_words(NOTICES[0].text)
    corrupted_notice = [
        "changed" if pos in range(8, 52, 4) else word for pos, word in enumerate(notice)
    ]
    rows = [
        (1, "This is free & unencumbered software released into the public domain."),
        (
            2,
            "Note: this is free and unencumbered software released into our public domain. The end.",
        ),
        (3, " ".join(corrupted_notice)),
        (4, " ".join([*notice[:30], *["new"] * 12, *notice[30:]])),
    ]
    result = find_licenses(make_documents_df(spark, rows), NOTICES).collect()
    n_words = len(notice)
    assert {
        row.doc_id: [(*span[:2], span.label, span.score) for span in row.spans]
        for row in result
    } == {
        1: [(0, 10, "unlicense", 10 / 11)],
        2: [(1, 12, "unlicense", 10 / 11)],
        3: [(0, n_words, "mit", (n_words - 11) / n_words)],
        4: [(0, n_words + 12, "mit", n_words / (n_words + 12))],
    }


def test_license_labels_query_matches_brute_force_and_adds_labels(spark, medium_data):
    actual = queries.license_labels(spark, medium_data).collect()
    expected = []
    for doc_id, text, _ in read_sample_rows(medium_data):
        matches = _find_phrase_matches(text, BASE_PHRASES)
        starts = [start for start, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc_id,
                len(_split_words(text)),
                len(matches),
                starts[0],
                starts[-1],
                labels,
            )
        )
    assert_same_rows([row[:6] for row in actual], expected)
    assert {"", "cc-by,cc-by-nc", "proprietary", "mit"} <= {
        row.labels for row in actual
    }
    assert all(row.score == bool(row.labels) for row in actual)


def test_empty_input_returns_no_rows(spark):
    assert find_licenses(make_documents_df(spark, [])).collect() == []
