"""Sharding by best-fit-decreasing bin packing, which never splits a group of documents.

A corpus has too many groups to sort in one task, so packing is hierarchical. Groups are hash-partitioned into
batches (lots) and packed in parallel into intermediate bins, each 1/n of a shard for an integer n. Those bins are
repacked until few remain, and a final pass packs them into shards. The input size of that pass depends on the number
of shards rather than the number of documents.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    crc32,
    lit,
    octet_length,
    pmod,
    sha2,
    unhex,
    xxhash64,
)

from stocktake.llm.best_fit import best_fit_decreasing, find_min_capacity
from stocktake.llm.frames import text_or_empty
from stocktake.operators.ranking import with_exclusive_cumsum
from stocktake.sinks.workspace import materialize, ship_package


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group: Column | str = "text",
    lot_size: int = 10_000,
) -> DataFrame:
    """Assign each document to a shard, co-locating all documents with the same ``group`` value.

    Pass either ``capacity`` (bytes per shard), to use as few shards as best fit allows, or the number of
    ``shards``, to use the smallest capacity that fits the data and so get shards of nearly equal size.

    Returns one row per input row, regardless of ``doc_id``, with ``size`` (UTF-8 bytes plus one separator),
    ``text_crc32`` (a checksum for verifying shards), ``shard`` and ``slot`` (position in the shard, ordered by
    ``doc_id``). Shards and slots are numbered consecutively from 0.

    A group larger than the capacity gets its own shard. Null is a regular group value, and null text counts as zero
    bytes. With fewer groups than shards, the trailing shards are empty. Duplicate rows each get a slot. Other columns
    are ignored, and empty input gives empty output.
    """
    if (
        (capacity is None) == (shards is None)
        or (capacity or shards or 0) < 1
        or lot_size < 8
    ):
        raise ValueError(
            "give either a positive capacity or a positive number of shards, and lots of at least 8"
        )
    ship_package(docs.sparkSession)
    group_key = col(group) if isinstance(group, str) else group
    keyed_docs = docs.select(
        "doc_id",
        (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        crc32(text_or_empty()).alias("text_crc32"),
        coalesce(unhex(sha2(group_key.cast("string"), 256)), lit(b"")).alias("item"),
    )
    keyed_docs = materialize(keyed_docs, "shard-members")
    assignments = keyed_docs.join(
        _assign_groups_to_shards(keyed_docs, capacity, shards, lot_size), "item"
    )
    assignments = materialize(
        assignments.selectExpr("doc_id", "size", "text_crc32", "int(bin) AS shard"),
        "shards",
    )
    return with_exclusive_cumsum(
        assignments, "slot", lit(1), ["doc_id", "text_crc32", "size"], per=["shard"]
    )


def _assign_groups_to_shards(
    keyed_docs: DataFrame, capacity: int | None, shards: int | None, lot_size: int
) -> DataFrame:
    """Map each group key (``item``) to its shard (``bin``)."""
    items = materialize(
        keyed_docs.groupBy("item").agg(F.sum("size").alias("size")), "shard-groups"
    )
    n_items, total_bytes = items.agg(
        count("*"), coalesce(F.sum("size"), lit(1))
    ).first()
    shard_bytes = capacity or -(-total_bytes // shards)
    bin_bytes = max(
        1, shard_bytes // max(1, lot_size // 4 * shard_bytes // total_bytes)
    )
    levels = []
    # Any two bins in a batch together exceed the capacity, so a round leaves at most this many bins plus one per batch.
    max_bins = 2 * -(-total_bytes // bin_bytes)
    while n_items > max(lot_size, 2 * max_bins):
        levels.append(
            _pack_batches(items, -(-n_items // lot_size), lambda sizes: bin_bytes)
        )
        items = (
            levels[-1]
            .groupBy(col("bin").alias("item"))
            .agg(F.sum("size").alias("size"))
        )
        n_items = items.count()
    assignments = _pack_batches(
        items, 1, lambda sizes: capacity or find_min_capacity(sizes, shards)
    ).select("item", "bin")
    for level in reversed(levels):
        item_bins = level.select("item", col("bin").alias("parcel"))
        assignments = item_bins.join(
            assignments.withColumnRenamed("item", "parcel"), "parcel"
        ).select("item", "bin")
    return assignments


def _pack_batches(
    items: DataFrame, n_batches: int, capacity_fn: Callable[[np.ndarray], int]
) -> DataFrame:
    """Hash-partition the items into batches, bin-pack each one, and add a ``bin`` ID that is unique across batches."""

    def pack_batch(batch_key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        table = table.select(["item", "size"]).sort_by("item")
        sizes = table["size"].to_numpy()
        bins = best_fit_decreasing(sizes, capacity_fn(sizes))
        return table.append_column(
            "bin", pa.array(bins * n_batches + batch_key[0].as_py())
        )

    batches = items.withColumn("lot", pmod(xxhash64("item"), lit(n_batches))).groupBy(
        "lot"
    )
    return materialize(
        batches.applyInArrow(
            pack_batch, f"item {dict(items.dtypes)['item']}, size long, bin long"
        ),
        "bins",
    )
