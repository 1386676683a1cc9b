"""Near-duplicate document detection using MinHash sketches and a chosen-path similarity join.

Documents with identical shingle sets are deduplicated first. The trees in :mod:`stocktake.llm.chosen_paths` then
generate candidate groups, and only the candidates' texts are shuffled and compared on their full shingle sets. Each
comparison returns a spanning forest rather than a list of pairs.

A group too large for one task is compared in random blocks, which connects most of a large near-duplicate cluster.
Only the members left outside its largest connected component are then compared with all others, tile by tile.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    ceil,
    col,
    explode,
    floor,
    least,
    lit,
    min_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from stocktake.llm.chosen_paths import ForestConfig, find_candidates
from stocktake.llm.components import components, with_root
from stocktake.llm.frames import (
    select_id_and_text,
    prefilter,
    replicate_to_tiles,
    uniform,
)
from stocktake.llm.shingles import (
    SKETCH_TOKENS,
    ShingleSimilarity,
    compute_minhash_signatures,
)
from stocktake.llm.words import split_batches_by_size
from stocktake.sinks.workspace import materialize, ship_package

# Shingles per additional unit of document weight. Weighting bounds a block's size in bytes as well as in rows.
_SHINGLES_PER_WEIGHT = 1024
# Fraction of a large group's members also assigned to a second block, to connect components across blocks.
_BRIDGE_FRACTION = 1 / 16


def find_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Group documents into connected components, linking pairs that meet the ``resemblance`` threshold.

    Returns one row per input row with ``doc_id``, ``n_shingles``, ``component_id`` (the smallest ``doc_id`` in the
    component) and ``kept`` (whether the two ids are equal). Every match is verified on the full shingle sets of the
    untruncated texts, and identical sets are always detected.

    Texts that are null or have no words never match. Rows with a null ``doc_id`` never match and are kept. Rows that
    share a ``doc_id`` are treated as one document and get the same result. Other columns are ignored, and empty input
    produces empty output.
    """
    ship_package(docs.sparkSession)
    texts = select_id_and_text(docs)
    sketch_fn = partial(_sketch_batches, resemblance, forest.seed)
    sketches = texts.mapInArrow(
        sketch_fn, "doc_id long, n_shingles long, digest binary, tokens array<int>"
    )
    sketches = materialize(sketches, "sketches")
    eligible = sketches.filter("n_shingles > 0 AND doc_id IS NOT NULL")
    distinct_sets = materialize(
        eligible.groupBy("digest", "n_shingles", "tokens").agg(
            F.min("doc_id").alias("doc_id")
        ),
        "sets",
    )
    exact_edges = eligible.join(
        distinct_sets.selectExpr("digest", "doc_id AS root"), "digest"
    ).select("doc_id", "root")
    roots = _find_components(
        find_candidates(distinct_sets.drop("digest"), resemblance, forest),
        exact_edges,
        texts,
        resemblance,
        forest,
    )
    grouped = with_root(
        sketches.select("doc_id", "n_shingles"), "doc_id", roots, "component_id"
    )
    return grouped.withColumn("kept", col("doc_id").eqNullSafe(col("component_id")))


def drop_near_duplicates(
    docs: DataFrame,
    resemblance: ShingleSimilarity = ShingleSimilarity(),
    forest: ForestConfig = ForestConfig(),
) -> DataFrame:
    """Return one row per document kept by :func:`find_near_duplicates`, preserving all columns."""
    duplicates = find_near_duplicates(docs, resemblance, forest).filter("NOT kept")
    docs_with_id = docs.filter("doc_id IS NOT NULL").select(
        "doc_id", struct("*").alias("row")
    )
    unique_docs = docs_with_id.groupBy("doc_id").agg(
        min_by("row", xxhash64("row.text")).alias("row")
    )
    return (
        unique_docs.join(duplicates, "doc_id", "left_anti")
        .select("row.*")
        .union(docs.filter("doc_id IS NULL"))
    )


def _sketch_batches(
    resemblance: ShingleSimilarity, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches_by_size(batches, "text"):
        sets = resemblance.shingle_sets(batch["text"])
        tokens = pa.ListArray.from_arrays(
            np.arange(len(sets) + 1) * SKETCH_TOKENS,
            compute_minhash_signatures(sets, seed).ravel(),
        )
        sizes = list(map(len, sets))
        digests = list(map(xxhash.xxh3_128_digest, sets))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": sizes,
                "digest": digests,
                "tokens": tokens,
            }
        )


def _find_components(
    candidates: DataFrame,
    exact_edges: DataFrame,
    texts: DataFrame,
    resemblance: ShingleSimilarity,
    forest: ForestConfig,
) -> DataFrame:
    """Compute connected components from ``exact_edges`` and the verified matches within each candidate group."""
    weight = least(
        1 + floor(col("n_shingles") / _SHINGLES_PER_WEIGHT), lit(forest.block_size)
    )
    members = materialize(
        candidates.select("anchor", "doc_id", weight.alias("weight")), "candidates"
    )
    texts = materialize(
        prefilter(texts, members, "doc_id").join(members, "doc_id", "semi").distinct(),
        "suspects",
    )
    block_counts = members.groupBy("anchor").agg(
        ceil(F.sum("weight") / forest.block_size).alias("blocks")
    )
    large_groups = materialize(block_counts.filter("blocks > 1"), "large-groups")

    blocks = _assign_blocks(
        members.join(large_groups, "anchor", "left").fillna(1, ["blocks"])
    )
    roots = components(
        exact_edges.union(
            _compare_tiles(
                blocks.withColumn("label", col("doc_id")), texts, resemblance
            )
        )
    )
    if large_groups.isEmpty():
        return roots
    labelled = materialize(
        with_root(
            members.join(large_groups, "anchor", "semi"), "doc_id", roots, "label"
        ),
        "labelled",
    )
    return components(
        roots.union(
            _compare_tiles(
                _assign_tiles(labelled, forest.block_size), texts, resemblance
            )
        )
    )


def _hash_to_block(block_count_col: str, draw: int = 0) -> Column:
    return pmod(xxhash64("doc_id", lit(draw)), block_count_col)


def _assign_blocks(members: DataFrame) -> DataFrame:
    """Hash-partition each group into its number of ``blocks``, with one ``tile`` per block."""
    primary = _hash_to_block("blocks")
    secondary = _hash_to_block("blocks", draw=1)
    block_ids = array_distinct(
        array(
            primary,
            when(uniform("doc_id") < _BRIDGE_FRACTION, secondary).otherwise(primary),
        )
    )
    return members.withColumn("block", explode(block_ids)).withColumn(
        "tile", xxhash64("anchor", "block")
    )


def _assign_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split each group into blocks and pair them, skipping pairs within its ``core`` (largest component by weight)."""
    label_weights = members.groupBy("anchor", "label").agg(
        F.sum("weight").alias("weight")
    )
    block_counts = label_weights.groupBy("anchor").agg(
        F.max(struct("weight", "label")).label.alias("core"),
        ceil(F.max("weight") / block_size).alias("core_blocks"),
        ceil((F.sum("weight") - F.max("weight")) / block_size).alias("rest_blocks"),
    )
    joined = members.join(
        materialize(block_counts.filter("rest_blocks > 0"), "shapes"), "anchor"
    )
    in_core = col("label") == col("core")
    rest_blocks = col("rest_blocks")
    block = when(in_core, rest_blocks + _hash_to_block("core_blocks")).otherwise(
        _hash_to_block("rest_blocks")
    )
    tiled = replicate_to_tiles(
        joined, block, rest_blocks + when(in_core, 0).otherwise(col("core_blocks"))
    )
    return tiled.withColumn("tile", xxhash64("anchor", "low", "high"))


def _compare_tiles(
    members: DataFrame, texts: DataFrame, resemblance: ShingleSimilarity
) -> DataFrame:
    """Compare the texts in each ``tile`` and link every ``label`` to the smallest label reachable within that tile."""

    def build_spanning_forest(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("label")
        labels = tile["label"].to_numpy()
        roots = labels[
            resemblance.first_reachable(
                resemblance.shingle_sets(tile["text"].combine_chunks())
            )
        ]
        return pa.table(
            {"vertex": labels[labels != roots], "root": roots[labels != roots]}
        )

    tiles = (
        members.join(texts, "doc_id").select("tile", "label", "text").groupBy("tile")
    )
    return tiles.applyInArrow(build_spanning_forest, "vertex long, root long")
