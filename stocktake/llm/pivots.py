"""Near-duplicate embedding search with a pivot-permutation index (Chávez et al., 2008; Amato and Savino, 2008).

Similar vectors rank a set of reference points (pivots) in nearly the same order by distance. A vector's signature is
the ordered list of its nearest pivots, and the vector is added to the inverted lists of the first few. Vectors in the
same list that share enough pivots become candidate pairs, which are verified by cosine similarity.

Identical vectors are indexed once. Oversized lists are split by a second pivot without losing candidates, and lists
that are still too large are compared in tiles. Tiles return link counts and spanning forests rather than pairs.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    size,
    struct,
    when,
    xxhash64,
)

from stocktake.llm.components import components, with_root
from stocktake.llm.frames import replicate_to_tiles, uniform
from stocktake.sinks.workspace import materialize, ship_package

_NO_PIVOT = -1
_TILE = ("dimension", "first", "second", "low", "high")


@dataclass(frozen=True)
class PivotIndex:
    """Configuration for the pivot-permutation index.

    Attributes:
        described_by: number of nearest pivots in a vector's signature.
        listed_under: number of leading signature pivots whose inverted lists include the vector.
        min_shared: minimum number of signature pivots that a candidate pair must share.
        max_pivot_values: maximum size of the pivot sample, in vectors times dimensions. Below this limit,
            the sample size is 8 times the square root of the number of vectors.
        block_size: number of vectors per block of an inverted list. Each task compares one block with another.
    """

    described_by: int = 12
    listed_under: int = 6
    min_shared: int = 3
    max_pivot_values: int = 2**23
    block_size: int = 512
    seed: int = 0

    def __post_init__(self):
        if not (
            2 <= self.min_shared <= self.described_by
            and 1 <= self.listed_under <= self.described_by
        ):
            raise ValueError(
                "min_shared must be from 2, and listed_under from 1, up to described_by"
            )


def find_similar_vectors(
    vectors: DataFrame, min_cosine: float = 0.95, index: PivotIndex = PivotIndex()
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least ``min_cosine``.

    Returns one row per input row with ``vec_id``, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest ``vec_id`` in the connected component) and ``kept`` (whether the two ids are equal). There are no false
    positives, and the default index has over 99% recall for pairs at a cosine similarity of 0.95.

    Vectors that are null, empty or zero, or contain a null or non-finite element, never match. Rows with a null
    ``vec_id`` never match and are kept. Only vectors of the same dimension can match. Duplicate rows count as linked
    to each other. Other columns are ignored, and empty input produces empty output.
    """
    ship_package(vectors.sparkSession)
    rows = vectors.select(
        col("vec_id").cast("long"),
        col("embedding").cast("array<double>").alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        col("vec_id").isNotNull()
        & is_finite
        & exists("vector", lambda value: value != 0)
    )
    digest = struct(
        xxhash64("vector").alias("high"),
        xxhash64(size("vector"), "vector").alias("low"),
    )
    rows = rows.withColumn("digest", when(is_valid, digest))
    distinct = rows.filter("digest IS NOT NULL").groupBy("digest", "vector")
    distinct = materialize(
        distinct.agg(F.min("vec_id").alias("vertex"), F.count("*").alias("copies")),
        "vectors",
    )

    find_nearest_pivots = _make_nearest_pivots_fn(
        _choose_pivots(distinct, min_cosine, index), index.described_by
    )
    signatures = materialize(
        distinct.drop("digest").withColumn("pivots", find_nearest_pivots("vector")),
        "permutations",
    )

    def compare(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, min_cosine, index)

    tiles = _build_tiles(signatures, index).groupBy(*_TILE)
    links = materialize(
        tiles.applyInArrow(compare, "vertex long, n_links long, root long"),
        "vector-links",
    )

    link_counts = links.groupBy("vertex").agg(F.sum("n_links").alias("n_links"))
    assignments = with_root(
        distinct.drop("vector"),
        "vertex",
        components(links.select("vertex", "root")),
        "root",
    )
    assignments = materialize(
        assignments.join(link_counts, "vertex", "left"), "vector-groups"
    )
    n_links = coalesce(col("copies") - 1, lit(0)) + coalesce("n_links", lit(0))
    component_id = coalesce("root", "vec_id").alias("component_id")
    grouped = rows.join(assignments, "digest", "left").select(
        "vec_id", n_links.alias("n_links"), component_id
    )
    return grouped.withColumn("kept", col("vec_id").eqNullSafe(col("component_id")))


def _normalise_rows(vectors: pa.Array) -> np.ndarray:
    matrix = vectors.flatten().to_numpy().reshape(len(vectors), -1)
    # Scaling by a power of two is exact, and prevents overflow and underflow when squaring extreme values.
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _choose_pivots(
    vectors: DataFrame, min_cosine: float, index: PivotIndex
) -> np.ndarray:
    """Draw a bounded random sample of vectors with the most common dimension, filtered so that no two are close.

    Multiple pivots within one near-duplicate cluster would be ranked by noise, which would split the cluster.
    """
    dimension_counts = vectors.groupBy(size("vector").alias("dimension")).count()
    if not (
        most_common := dimension_counts.orderBy(desc("count"), "dimension").first()
    ):
        return np.empty((0, 0), np.float32)
    dimension, count = most_common
    sample_size = max(
        1, min(8 * math.isqrt(count), index.max_pivot_values // dimension)
    )
    # Prefilter on the random key, or every partition would send a full sample to the task that applies the limit.
    random_key = uniform(lit(index.seed), "digest")
    sample = (
        vectors.filter(
            (size("vector") == dimension) & (random_key * count < 2 * sample_size + 64)
        )
        .orderBy(random_key)
        .limit(sample_size)
    )
    candidates = _normalise_rows(
        sample.select("vector").toArrow()["vector"].combine_chunks()
    ).astype(np.float32)
    # Two pivots that could both match the same vector are within twice the threshold angle of each other.
    max_pivot_cosine = 2 * min_cosine**2 - 1
    is_redundant = []
    for start in range(0, len(candidates), 128):
        is_close = (
            candidates[start : start + 128] @ candidates[: start + 128].T
            > max_pivot_cosine
        )
        is_redundant.extend(np.tril(is_close, start - 1).any(axis=1))
    return candidates[~np.array(is_redundant)]


def _make_nearest_pivots_fn(pivots: np.ndarray, n_nearest: int):
    """Build a UDF that returns the indices of each vector's nearest pivots, nearest first.

    Vectors whose dimension differs from the pivots', or all vectors if there are too few pivots, get the same
    signature and are therefore compared exhaustively.
    """

    @arrow_udf("array<int>")
    def find_nearest_pivots(vectors: pa.Array) -> pa.Array:
        nearest = np.tile(np.arange(n_nearest, dtype=np.int32), (len(vectors), 1))
        dimensions = vectors.value_lengths().to_numpy()
        eligible_rows = np.flatnonzero(
            (dimensions == pivots.shape[1]) & (len(pivots) >= n_nearest)
        )
        for start in range(0, len(eligible_rows), 64):
            rows = eligible_rows[start : start + 64]
            distances = -(
                _normalise_rows(vectors.take(rows)).astype(np.float32) @ pivots.T
            )
            top_k = np.argpartition(distances, n_nearest - 1)[:, :n_nearest]
            nearest[rows] = np.take_along_axis(
                top_k, np.take_along_axis(distances, top_k, 1).argsort(), 1
            )
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * n_nearest, nearest.ravel()
        )

    return find_nearest_pivots


def _build_tiles(signatures: DataFrame, index: PivotIndex) -> DataFrame:
    """Build and tile the inverted lists, keyed by ``dimension``, ``first`` pivot and, if oversized, ``second``."""

    def with_block_counts(entries: DataFrame, *key_cols: str) -> DataFrame:
        list_sizes = entries.groupBy(*key_cols).count().filter("count > 1")
        list_sizes = list_sizes.select(
            *key_cols, ceil(col("count") / index.block_size).alias("blocks")
        )
        return entries.drop("blocks").join(
            materialize(list_sizes, "lists"), list(key_cols)
        )

    first_pivot = explode(F.slice("pivots", 1, index.listed_under)).alias("first")
    entries = with_block_counts(
        signatures.select("*", size("vector").alias("dimension"), first_pivot),
        "dimension",
        "first",
    )
    second_pivots = when(
        col("blocks") > 1, array_remove("pivots", col("first"))
    ).otherwise(lit([_NO_PIVOT]))
    entries = with_block_counts(
        entries.withColumn("second", explode(second_pivots)),
        "dimension",
        "first",
        "second",
    )
    # Repartition to avoid skew: Spark would reuse the join's partitioning and run all tiles of a list in one task.
    return replicate_to_tiles(
        entries, pmod(xxhash64("vertex"), "blocks"), col("blocks")
    ).repartition(*_TILE)


def _compare_tile(tile: pa.Table, min_cosine: float, index: PivotIndex) -> pa.Table:
    """Return each linked ``vertex`` with the ``n_links`` counted by this tile and its tile-local component ``root``."""
    tile = tile.sort_by("vertex").combine_chunks().to_batches()[0]
    is_candidate = _find_candidate_pairs(tile, index)
    candidate_rows = np.flatnonzero(is_candidate.any(axis=1))
    adjacency = is_candidate[np.ix_(candidate_rows, candidate_rows)]
    if len(candidate_rows):
        unit_vectors = _normalise_rows(tile["vector"].take(candidate_rows))
        adjacency = np.triu(adjacency & (unit_vectors @ unit_vectors.T >= min_cosine))
        adjacency |= adjacency.T
    roots = np.arange(len(candidate_rows))
    while (
        (
            min_roots := np.where(adjacency, roots, roots[:, None]).min(
                axis=1, initial=len(roots)
            )
        )
        < roots
    ).any():
        roots = min_roots[min_roots]
    vertices = tile["vertex"].to_numpy()[candidate_rows]
    n_links = adjacency @ tile["copies"].to_numpy()[candidate_rows]
    return pa.table(
        {"vertex": vertices, "n_links": n_links, "root": vertices[roots]}
    ).filter(n_links > 0)


def _find_candidate_pairs(tile: pa.RecordBatch, index: PivotIndex) -> np.ndarray:
    """Return a mask of the pairs that share enough pivots. A pair in several tiles counts only in the lowest one."""
    first, second, low, high = (
        tile[name][0].as_py() for name in ("first", "second", "low", "high")
    )
    pivots = tile["pivots"].flatten().to_numpy().reshape(len(tile), -1)
    block = tile["block"].to_numpy()
    shared_counts = np.zeros((len(tile), len(tile)), np.uint8)
    is_excluded = (
        block[:, None] == block if low != high else np.eye(len(tile), dtype=bool)
    )
    unique_pivots, pivot_indices = np.unique(pivots, return_inverse=True)
    ranks = np.full((len(unique_pivots), len(tile)), index.described_by, np.uint8)
    ranks[pivot_indices, np.arange(len(tile))[:, None]] = np.arange(index.described_by)
    for rank, (pivot, pivot_idx) in enumerate(zip(pivots.T, pivot_indices.T)):
        has_pivot = ranks[pivot_idx] < index.described_by
        shared_counts += has_pivot
        is_excluded |= has_pivot & ((pivot < second) & (pivot != first))[:, None]
        if rank < index.listed_under:
            is_excluded |= (ranks[pivot_idx] < index.listed_under) & (pivot < first)[
                :, None
            ]
    return (shared_counts >= index.min_shared) & ~is_excluded
