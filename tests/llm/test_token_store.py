import heapq
import zlib
from itertools import accumulate, pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stocktake.llm import queries
from stocktake.llm.huffman import HuffmanCode, compute_code_lengths
from stocktake.llm.token_store import MAGIC, read_tokens, write_tokens
from stocktake.llm.tokens import Encoder
from stocktake.llm.words import sizes_to_offsets
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    make_documents_df,
    make_edge_case_rows,
    read_sample_rows,
    token_ids,
    unpack_token_ids,
)

VOCABULARY = "byte_bpe_50k.json"


def _expected(rows):
    rows = sorted(rows, key=lambda row: (row[0] is not None, row[0]))
    ids = [token_ids(VOCABULARY, row[1], 0) for row in rows]
    return [
        (row[0], start, len(doc_ids), doc_ids)
        for row, start, doc_ids in zip(rows, accumulate(map(len, ids), initial=0), ids)
    ]


@given(st.lists(st.integers(1, 1000), min_size=2, max_size=6))
def test_length_limited_code_is_optimal_prefix_code(counts):
    valid_lengths = (
        lengths
        for lengths in product((1, 2, 3), repeat=len(counts))
        if sum(2**-n for n in lengths) <= 1
    )
    assert np.dot(compute_code_lengths(np.array(counts), 3), counts) == min(
        np.dot(lengths, counts) for lengths in valid_lengths
    )


@given(st.lists(st.integers(1, 10**6), min_size=2, max_size=20))
def test_code_cost_matches_huffman_when_length_limit_is_not_reached(counts):
    heap, expected_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    assert np.dot(compute_code_lengths(np.array(counts), 25), counts) == expected_bits


def test_codes_are_canonical():
    code = HuffmanCode(compute_code_lengths(np.array([1, 0, 8, 1, 3]), 4), block_ids=4)
    assert [
        f"{bits:064b}"[:length] for bits, length in zip(code.codes, code.lengths)
    ] == ["110", "", "0", "111", "10"]


def test_rejects_too_many_ids_for_length_limit():
    with pytest.raises(ValueError, match="9 ids"):
        compute_code_lengths(np.ones(9, int), 3)


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.integers(0, 30), min_size=1, max_size=40), min_size=1, max_size=5
    ),
    st.integers(5, 20),
)
def test_blocks_decode_independently_from_checkpoints(sequences, max_bits):
    code = HuffmanCode(compute_code_lengths(2 ** np.arange(31), max_bits), block_ids=7)
    for sequence, (checkpoints, bits) in zip(
        sequences,
        code.encode(
            np.concatenate(sequences), sizes_to_offsets(list(map(len, sequences)))
        ),
    ):
        assert (
            code.decode(bits, checkpoints, np.array([len(sequence)])).tolist()
            == sequence
        )
        for block_index, checkpoint in enumerate(checkpoints):
            block = sequence[7 * block_index : 7 * block_index + 7]
            assert (
                code.decode(
                    bits, np.array([checkpoint]), np.array([len(block)])
                ).tolist()
                == block
            )


def test_edge_case_rows_round_trip_across_multiple_ordered_files(
    resized_spark, small_data, tmp_path
):
    rows = [*read_sample_rows(small_data), *make_edge_case_rows()]
    store_dir = tmp_path / "a store"
    write_tokens(
        make_documents_df(resized_spark, rows),
        str(store_dir),
        Encoder.from_file(VOCABULARY, end_id=0),
    )
    stored_rows = [
        (*row[:3], unpack_token_ids(row.ids))
        for row in read_tokens(resized_spark, str(store_dir)).collect()
    ]
    assert_same_rows(stored_rows, _expected(rows))
    file_contents = [file.read_bytes() for file in store_dir.glob("*.tokens")]
    assert len(file_contents) > 1 and all(
        content.startswith(MAGIC) for content in file_contents
    )
    assert sum(map(len, file_contents)) < 1.5 * sum(row[2] for row in stored_rows)
    index_rows = (
        resized_spark.read.parquet(str(store_dir / "index"))
        .orderBy("file", "offset")
        .collect()
    )
    assert all(
        row.start + row.n_tokens == next_row.start
        for row, next_row in pairwise(index_rows)
    )


def test_empty_store_is_readable_and_not_overwritten(spark, tmp_path):
    write_args = (
        make_documents_df(spark, []),
        str(tmp_path),
        Encoder.from_file(VOCABULARY, end_id=0),
    )
    write_tokens(*write_args)
    assert read_tokens(spark, str(tmp_path)).collect() == []
    with pytest.raises(FileExistsError):
        write_tokens(*write_args)


def test_stored_token_ids_checksums_match_reference_tokenizer(spark, small_data):
    expected = [
        (*row[:3], zlib.crc32(np.array(row[3], "<u4")))
        for row in _expected(read_sample_rows(small_data))
    ]
    assert_same_rows(queries.stored_token_ids(spark, small_data), expected)
