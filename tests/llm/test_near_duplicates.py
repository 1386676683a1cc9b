from itertools import combinations
from random import Random

import pyarrow as pa
import pytest

from stocktake.llm import queries, queries_sql
from stocktake.llm.chosen_paths import ForestConfig
from stocktake.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from stocktake.llm.shingles import ShingleSimilarity, compute_minhash_signatures
from tests.compare import assert_matches_sql, assert_same_rows, values
from tests.llm.corpus import (
    ascii_lower,
    make_documents_df,
    replace_random_words,
    reference_components,
    make_edge_case_rows,
    random_text,
    words_of,
)


def _shingles(text, shingle_size):
    words = words_of(ascii_lower(text))
    return {
        tuple(words[start : start + shingle_size])
        for start in range(max(1, len(words) - shingle_size + 1))
        if words
    }


def _brute_force(rows, shingle_size):
    shingles = {doc_id: _shingles(text, shingle_size) for doc_id, text in rows}
    eligible_ids = [
        doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]
    ]
    overlaps = (
        (a, b, len(shingles[a] & shingles[b])) for a, b in combinations(eligible_ids, 2)
    )
    roots = reference_components(
        shingles,
        [
            (a, b)
            for a, b, n in overlaps
            if 100 * n >= 80 * (len(shingles[a]) + len(shingles[b]) - n)
        ],
    )
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id, _ in rows
    ]


def test_groups_match_brute_force_on_dense_clusters_chains_borderline_pairs_and_edge_cases(
    spark,
):
    rng = Random(1)
    original = random_text(rng, 120)
    passage = random_text(rng, 80)
    chain_words = random_text(rng, 400).split()
    texts = [replace_random_words(rng, original, rng.randint(0, 5)) for _ in range(200)]
    texts += [f"{passage} {random_text(rng, rng.randint(5, 40))}" for _ in range(80)]
    texts += [f"{passage} {random_text(rng, 80)}" for _ in range(150)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for words in (random_text(rng, 103).split() for _ in range(40)):
        # Sharing 80 of 100 shingles exactly meets the Jaccard threshold; 79 falls below it.
        texts += [" ".join(words), " ".join(words[:83]), " ".join(words[21:])]
    texts += ["One two", "one\tTWO ", "one two three", "É", "é"]
    rng.shuffle(texts)
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = find_near_duplicates(
        make_documents_df(spark, rows),
        ShingleSimilarity(words=4),
        ForestConfig(leaf_size=16, block_size=24),
    )
    assert_same_rows(actual, _brute_force(rows, 4))


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    docs = make_documents_df(spark, make_edge_case_rows())
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns
    assert values(deduplicated, "doc_id") == [None, -7, -6, -4, -3, -2, -1, 2**62]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(make_documents_df(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_sql(spark, medium_data):
    actual = queries.near_duplicate_groups(spark, medium_data)
    assert_matches_sql(actual, queries_sql.NEAR_DUPLICATE_GROUPS, medium_data)


def test_minhash_agreement_approximates_jaccard_similarity():
    rng = Random(2)
    word_lists = [random_text(rng, 104).split() for _ in range(400)]
    full_signatures, prefix_signatures = (
        compute_minhash_signatures(
            ShingleSimilarity().shingle_sets(
                pa.array([" ".join(words[:length]) for words in word_lists])
            ),
            seed=0,
        )
        for length in (104, 84)
    )
    agreement = (full_signatures == prefix_signatures).mean(axis=1)
    assert agreement.mean() == pytest.approx(0.8, abs=0.01)
    assert agreement.std() == pytest.approx(0.05, abs=0.01)


def test_tree_count_increases_with_depth_and_recall():
    assert (
        ForestConfig().depths(10**10)[-1]
        > ForestConfig().depths(10**5)[-1]
        >= ForestConfig().depths(0)[-1]
        == 2
    )
    assert ForestConfig(recall=0.9).trees(2, 0.8) == 2
    assert (
        ForestConfig(recall=0.9).trees(11, 0.8)
        < ForestConfig().trees(11, 0.8)
        < ForestConfig().trees(29, 0.8)
    )
    assert ForestConfig().trees(11, 1.0) == 1
