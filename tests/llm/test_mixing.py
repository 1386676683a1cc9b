from collections import Counter, defaultdict
from itertools import cycle
from random import Random
from statistics import mean

import pytest

from stocktake.llm import queries
from stocktake.llm.mixing import assign_cyclic_weights, mix, plan_mix
from stocktake.sources.small import create_local_df
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    words_of,
)


def _make_weights_df(spark, weights):
    return create_local_df(spark, list(weights.items()), "source string, weight double")


def _expected_targets(sizes):
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = {}
    while True:
        remaining_budget = 1.5 * sum(sizes.values()) - sum(targets.values())
        shares = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        if not (
            capped_sources := [
                source for source in shares if shares[source] > 2 * sizes[source]
            ]
        ):
            return targets | shares
        targets |= {source: 2 * sizes[source] for source in capped_sources}
        weights = {
            source: weight
            for source, weight in weights.items()
            if source not in capped_sources
        }


def _assert_meets_targets(plan, rows):
    assert Counter((row.doc_id, row.size) for row in plan) == Counter(
        (row[0], len(words_of(row[1]))) for row in rows
    )
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in _expected_targets(sizes).items():
        source_rows = rows_by_source[source]
        assert all(
            row.source_size == sizes[source] and row.target == pytest.approx(target)
            for row in source_rows
        )
        assert all(
            abs(row.copies - target / sizes[source]) < 1 and row.copies <= 2
            for row in source_rows
            if row.size
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_source_mix_query_meets_capped_targets(spark, medium_data):
    _assert_meets_targets(
        queries.source_mix(spark, medium_data).collect(), read_sample_rows(medium_data)
    )


def test_mix_matches_plan_on_edge_cases_regardless_of_partitioning(
    spark, resized_spark
):
    rows = [(*row, "b") for row in make_edge_case_rows()] + [(1000, None, "blank")]
    rows += [
        (doc_id, "w " * 900, source)
        for doc_id, source in zip(range(400), cycle([None, "", "Z", "é", "😀"]))
    ]
    docs = make_documents_df(spark, rows)
    plan = plan_mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), 1.5).collect()
    _assert_meets_targets(plan, rows)
    docs = make_documents_df(resized_spark, rows[::-1])
    mixed = mix(docs, assign_cyclic_weights(docs, (5, 2, 1)), 1.5)
    assert mixed.columns == docs.columns
    copy_counts = Counter(doc_id for (doc_id,) in mixed.select("doc_id").collect())
    assert copy_counts == Counter(row.doc_id for row in plan for _ in range(row.copies))


def test_multilevel_rounding_preserves_total_and_inclusion_probabilities(spark):
    rng = Random(1)
    rows = [(doc_id, "w " * rng.choice((1, 10)), "hot") for doc_id in range(9000)] + [
        (-1, "w", "unweighted")
    ]
    plan = plan_mix(
        make_documents_df(spark, rows),
        _make_weights_df(spark, {"hot": 1.0}),
        budget=0.3,
    ).collect()
    assert (
        abs(sum(row.taken for row in plan) - 0.3 * sum(row.size for row in plan)) < 10
    )
    for size in (1, 10):
        assert mean(row.copies for row in plan if row.size == size) == pytest.approx(
            0.3, abs=0.025
        )
    assert [row.taken for row in plan if row.source == "unweighted"] == [0]


def test_rounding_is_unbiased_for_single_document_sources(spark):
    docs = make_documents_df(
        spark, [(doc_id, "w", str(doc_id)) for doc_id in range(2000)]
    )
    plan = plan_mix(docs, assign_cyclic_weights(docs, (1,)), budget=1.25).collect()
    assert mean(row.copies for row in plan) == pytest.approx(1.25, abs=0.03)


def test_empty_input_returns_no_rows(spark):
    docs = make_documents_df(spark, [])
    assert plan_mix(docs, assign_cyclic_weights(docs, (1,))).collect() == []
