import zlib
from collections import defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from stocktake.llm import queries
from stocktake.llm.packing import (
    assemble_sequences,
    first_fit_decreasing,
    pack_documents,
)
from stocktake.sources.small import create_local_df
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    token_ids,
    unpack_token_ids,
)


def _chunk_documents(rows, capacity):
    for doc_id, text, *_ in rows:
        ids = token_ids("word_bpe_49k.json", text, 1)
        yield from (
            (doc_id, start, len(ids), ids[start : start + capacity])
            for start in range(0, len(ids), capacity)
        )


def _check_packing_and_get_fill_ratio(chunks, capacity):
    sequences = defaultdict(list)
    for chunk in chunks:
        sequences[chunk.sequence_id].append((chunk.offset, chunk.length))
    for offsets, lengths in (zip(*sorted(spans)) for spans in sequences.values()):
        assert (
            list(offsets) == list(accumulate(lengths[:-1], initial=0))
            and sum(lengths) <= capacity
        )
    return sum(chunk.length for chunk in chunks) / (capacity * len(sequences))


@given(st.lists(st.integers(1, 20), max_size=70))
def test_first_fit_decreasing_matches_linear_scan(lengths):
    bin_loads, expected = [0] * len(lengths), {}
    for item in sorted(range(len(lengths)), key=lambda item: -lengths[item]):
        target_bin = next(
            bin_id
            for bin_id, load in enumerate(bin_loads)
            if load + lengths[item] <= 20
        )
        expected[item] = target_bin, bin_loads[target_bin]
        bin_loads[target_bin] += lengths[item]
    assert (
        dict(enumerate(zip(*first_fit_decreasing(np.array(lengths, int), 20))))
        == expected
    )


def test_packs_every_token_once_with_edge_cases_regardless_of_partitioning(
    spark, resized_spark, small_data
):
    rows = [*read_sample_rows(small_data), *make_edge_case_rows()]
    chunks, repartitioned_chunks = (
        pack_documents(
            make_documents_df(session, input_rows),
            queries.load_packing_encoder(),
            512,
            group_bytes=500_000,
        ).collect()
        for session, input_rows in ((spark, rows), (resized_spark, rows[::-1]))
    )
    assert_same_rows(
        [(c.doc_id, c.start, c.doc_tokens, unpack_token_ids(c.ids)) for c in chunks],
        list(_chunk_documents(rows, 512)),
    )
    assert _check_packing_and_get_fill_ratio(chunks, 512) > 0.98
    assert_same_rows(chunks, repartitioned_chunks)


def test_documents_with_same_key_are_distributed_across_groups(spark):
    rows = [(None, f"text number {i}") for i in range(600)]
    chunks = pack_documents(
        make_documents_df(spark, rows),
        queries.load_packing_encoder(),
        2**20,
        group_bytes=5_000,
    )
    # At this capacity, each group fits in a single sequence.
    group_sizes = [
        row["count"] for row in chunks.groupBy("sequence_id").count().collect()
    ]
    assert sum(group_sizes) == 600 and max(group_sizes) < 120


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_documents(
            make_documents_df(spark, []), queries.load_packing_encoder()
        ).collect()
        == []
    )


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    chunk_specs = [(0, 2, [7]), (0, 0, [5, 6]), (1, 0, [1, 2, 3, 4])]
    rows = [
        (sequence_id, offset, len(ids), np.array(ids, "<u4").tobytes())
        for sequence_id, offset, ids in chunk_specs
    ]
    chunks = create_local_df(
        spark, rows, "sequence_id long, offset long, length long, ids binary"
    )
    sequences = [
        (unpack_token_ids(row.ids), *row[2:])
        for row in assemble_sequences(chunks, pad_id=300, capacity=8).collect()
    ]
    assert_same_rows(
        sequences,
        [([5, 6, 7, 300, 300, 300, 300, 300], 3, [0, 2]), ([1, 2, 3, 4], 4, [0])],
    )


def test_packed_pieces_query_fill_ratio_exceeds_98_percent(spark, medium_data):
    chunks = queries.packed_pieces(spark, medium_data).collect()
    expected = [
        (*metadata, zlib.crc32(np.array(ids, "<u4")))
        for *metadata, ids in _chunk_documents(read_sample_rows(medium_data), 2048)
    ]
    assert_same_rows(
        [(c.doc_id, c.start, c.doc_tokens, c.ids_crc32) for c in chunks], expected
    )
    assert _check_packing_and_get_fill_ratio(chunks, 2048) > 0.98
