from collections import Counter
from random import Random

from stocktake.llm import queries
from stocktake.llm.repetition import (
    RepetitionRules,
    drop_repetitive,
    evaluate_repetition,
)
from tests.compare import assert_same_rows, values
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
    words_of,
)


def _repeated_ngram_positions(words, n):
    ngrams = [tuple(words[start : start + n]) for start in range(len(words) - n + 1)]
    counts = Counter(ngrams)
    return {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(n)
    }


def _brute_force(doc_id, text, *_):
    words = words_of(text)
    lines = [line for line in (text or "").split("\n") if words_of(line)]
    longest_repeat = next(
        n for n in range(len(words) + 1) if not _repeated_ngram_positions(words, n + 1)
    )
    dup_3gram_words = len(_repeated_ngram_positions(words, 3))
    dup_8gram_words = len(_repeated_ngram_positions(words, 8))
    fails_base_rules = len(words) < 50 or 2 * dup_3gram_words > len(words)
    passes_all_rules = (
        not fails_base_rules
        and 10 * dup_8gram_words <= 3 * len(words)
        and longest_repeat <= 500
    )
    counts = (
        len(words),
        sum(map(len, words)),
        sum(map((text or "").count, "#*$%&|<>")),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        dup_3gram_words,
        dup_8gram_words,
        longest_repeat,
        fails_base_rules,
        passes_all_rules,
    )


def test_metrics_match_brute_force_on_edge_cases_and_small_alphabets(spark):
    rng = Random(1)
    alphabets = ["a", "ab", "ab\n", "abc#é", "abcdefghijkl\n"]
    rows = [
        (i, " ".join(rng.choices(rng.choice(alphabets), k=rng.randrange(90))))
        for i in range(400)
    ]
    rows += make_edge_case_rows()
    metrics = evaluate_repetition(make_documents_df(spark, rows))
    assert_same_rows(metrics.drop("repeat_spans"), [_brute_force(*row) for row in rows])
    texts = dict(rows)
    for doc_id, spans in metrics.select("doc_id", "repeat_spans").collect():
        assert [pos for span in spans for pos in range(*span)] == sorted(
            _repeated_ngram_positions(words_of(texts[doc_id]), 8)
        )


def test_repetition_metrics_query_matches_brute_force(spark, small_data):
    expected = [_brute_force(*row) for row in read_sample_rows(small_data)]
    assert_same_rows(queries.repetition_metrics(spark, small_data), expected)


def test_each_threshold_filters_independently_and_passing_rows_are_unchanged(spark):
    rng = Random(2)

    def make_text(repeat_length, gap_length):
        passage = random_text(rng, repeat_length)
        return f"{passage} {random_text(rng, gap_length)} {passage}"

    texts = [
        make_text(15, 70),
        make_text(15, 69),
        make_text(20, 900),
        make_text(21, 900),
        random_text(rng, 49),
    ]
    docs = make_documents_df(spark, [*enumerate(texts), (5, None)])
    filtered = drop_repetitive(docs, RepetitionRules(max_repeat_words=20))
    assert values(filtered, "doc_id") == [0, 2]
    assert_same_rows(filtered, docs.filter("doc_id IN (0, 2)"))


def test_empty_input_returns_no_rows(spark):
    assert evaluate_repetition(make_documents_df(spark, [])).collect() == []
