"""Packing of tokenized documents into training sequences using first-fit decreasing bin packing.

Documents are hash-partitioned into groups of bounded size, and each group is tokenized and packed independently.
A random group has the same length distribution as the corpus, so it packs about as well as the whole corpus would.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    pmod,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from stocktake.llm.frames import text_or_empty
from stocktake.llm.tokens import Encoder
from stocktake.llm.words import (
    to_binary_array,
    sizes_to_offsets,
    positions_within_segments,
)
from stocktake.sinks.workspace import ship_package

_PIECE_DDL = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"
# Per-row overhead added to the text size, so that groups of empty texts are also bounded.
_ROW_BYTES = 64


def pack_documents(
    docs: DataFrame,
    encoder: Encoder,
    capacity: int = 2048,
    *,
    keys: Sequence[str] = ("doc_id",),
    group_bytes: int = 7 * 2**20,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents and pack all their tokens into sequences of at most ``capacity`` tokens.

    A document is split only if it exceeds ``capacity``, into full-length pieces and a remainder. Returns one row per
    piece with the ``keys``, ``start`` (in its document), ``length``, ``ids`` (little-endian u32), ``doc_tokens``,
    ``sequence_id`` (unique, with gaps) and ``offset`` (in its sequence). The result does not depend on partitioning.

    Null or empty text yields only the end token. Every row is packed, even with null or duplicate keys. Rows with
    identical keys and text always share a group, so number intentional duplicates in an additional key column. Other
    columns are ignored, and empty input produces empty output.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(*keys, text_or_empty().alias("text"))
    total_bytes = (
        texts.agg(F.sum(octet_length("text").cast("long") + _ROW_BYTES)).first()[0] or 0
    )
    n_groups = total_bytes // group_bytes + 1

    def pack_group(group_key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        rows = rows.sort_by([(name, "ascending") for name in (*keys, "text")])
        token_ids, doc_offsets = encoder.encode(rows["text"].combine_chunks())
        doc_tokens = np.diff(doc_offsets)
        piece_counts = -(-doc_tokens // capacity)
        row_idx = np.repeat(np.arange(len(rows)), piece_counts)
        start = positions_within_segments(piece_counts) * capacity
        length = np.minimum(doc_tokens[row_idx] - start, capacity)
        sequence_idx, offset = first_fit_decreasing(length, capacity)
        return pa.table(
            {name: rows[name].take(row_idx) for name in keys}
            | {
                "start": start,
                "length": length,
                "ids": to_binary_array(token_ids, sizes_to_offsets(length)),
                "doc_tokens": doc_tokens[row_idx],
            }
            | {
                "sequence_id": sequence_idx * n_groups + group_key[0].as_py(),
                "offset": offset,
            }
        )

    schema = StructType([*texts.select(*keys).schema, *StructType.fromDDL(_PIECE_DDL)])
    bucketed = texts.withColumn(
        "_group", pmod(xxhash64(lit(seed), *keys, "text"), lit(n_groups))
    )
    return bucketed.groupBy("_group").applyInArrow(pack_group, schema)


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = 2048
) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, ``n_tokens`` (excluding padding) and piece ``offsets``.

    Sequences are padded to ``capacity`` unless their length is a power of two, as those can be batched by length.
    """
    sequences = pieces.groupBy("sequence_id").agg(
        sort_array(collect_list(struct("offset", "ids"))).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_length = (
        when(bit_count("n_tokens") == 1, 0)
        .otherwise(capacity - col("n_tokens"))
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return sequences.select(
        "sequence_id",
        concat(token_ids, padding).alias("ids"),
        "n_tokens",
        col("pieces.offset").alias("offsets"),
    )


def first_fit_decreasing(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset within it. Items are placed longest first, in the first bin that fits.

    Bins are the leaves of a tournament tree whose internal nodes store the maximum free space in their subtree,
    so finding and updating a bin takes logarithmic time.
    """
    n_leaves = 1 << len(lengths).bit_length()
    free_space = [capacity] * (2 * n_leaves)
    bins, offsets = np.empty((2, len(lengths)), np.int64)
    order = np.argsort(-lengths, kind="stable")
    for item, length in zip(order.tolist(), lengths[order].tolist()):
        node = 1
        while node < n_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        bins[item], offsets[item] = node - n_leaves, capacity - free_space[node]
        free_space[node] -= length
        while node := node // 2:
            free_space[node] = max(free_space[2 * node], free_space[2 * node + 1])
    return bins, offsets
