import zlib
from collections import defaultdict
from random import Random

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from stocktake.llm import queries
from stocktake.llm.best_fit import best_fit_decreasing
from stocktake.llm.sharding import assign_shards
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    random_text,
    read_sample_rows,
)


def _check_layout_and_get_shard_sizes(assignments, rows):
    """Validate row contents, slot numbering and duplicate co-location, then return each shard's size."""
    contents = [(row[0], (row[1] or "").encode()) for row in rows]
    expected = [
        (doc_id, len(content) + 1, zlib.crc32(content)) for doc_id, content in contents
    ]
    assert_same_rows(
        [(row.doc_id, row.size, row.text_crc32) for row in assignments], expected
    )
    rows_by_shard = defaultdict(list)
    shards_by_checksum = defaultdict(set)
    for row in assignments:
        rows_by_shard[row.shard].append(row)
        shards_by_checksum[row.text_crc32].add(row.shard)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in rows_by_shard.values()
    )
    assert all(
        len(shard_ids) == 1
        for checksum, shard_ids in shards_by_checksum.items()
        if checksum
    )
    return [
        sum(row.size for row in rows_by_shard[shard_id])
        for shard_id in range(max(rows_by_shard) + 1)
    ]


@given(st.lists(st.integers(1, 25), max_size=80))
def test_best_fit_decreasing_matches_linear_scan(sizes):
    free_space, expected = [], {}
    for item in sorted(range(len(sizes)), key=lambda item: -sizes[item]):
        candidate_bins = [
            (space, bin_id)
            for bin_id, space in enumerate(free_space)
            if space >= sizes[item]
        ]
        expected[item] = min(candidate_bins)[1] if candidate_bins else len(free_space)
        free_space += [20] * (not candidate_bins)
        free_space[expected[item]] -= sizes[item]
    assert dict(enumerate(best_fit_decreasing(np.array(sizes, int), 20))) == expected


def test_balanced_shards_query_produces_sixteen_evenly_sized_shards(spark, medium_data):
    sizes = _check_layout_and_get_shard_sizes(
        queries.balanced_shards(spark, medium_data).collect(),
        read_sample_rows(medium_data),
    )
    assert len(sizes) == 16 and max(sizes) < 1.01 * min(sizes)


def test_multilevel_packing_uses_near_minimal_shard_count(spark):
    rng = Random(1)
    rows = [(doc_id, random_text(rng, rng.randint(2, 30))) for doc_id in range(20_000)]
    sizes = _check_layout_and_get_shard_sizes(
        assign_shards(
            make_documents_df(spark, rows), capacity=300_000, lot_size=100
        ).collect(),
        rows,
    )
    assert max(sizes) <= 300_000 and len(sizes) <= sum(sizes) // 300_000 + 2


def test_oversized_groups_get_dedicated_shards_and_others_stay_balanced(spark):
    rng = Random(2)
    rows = [
        (doc_id, "a hot text " * 20 if doc_id % 3 else random_text(rng, 30))
        for doc_id in range(3000)
    ] + make_edge_case_rows()
    *other_sizes, hot_key_size, long_doc_size = sorted(
        _check_layout_and_get_shard_sizes(
            assign_shards(make_documents_df(spark, rows), shards=6).collect(), rows
        )
    )
    assert hot_key_size == 2000 * 221 and long_doc_size > 10**6
    assert len(other_sizes) == 4 and max(other_sizes) < 1.01 * min(other_sizes)


def test_empty_input_returns_no_rows(spark):
    assert assign_shards(make_documents_df(spark, []), shards=4).collect() == []


@pytest.mark.parametrize("settings", [{}, {"shards": 0}, {"shards": 2, "capacity": 9}])
def test_requires_exactly_one_of_shards_or_capacity(spark, settings):
    with pytest.raises(ValueError, match="either"):
        assign_shards(make_documents_df(spark, []), **settings)
