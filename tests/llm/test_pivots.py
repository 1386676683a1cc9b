import numpy as np
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from stocktake.llm import queries, queries_sql
from stocktake.llm.pivots import PivotIndex, find_similar_vectors
from stocktake.sources.small import create_local_df
from tests.compare import assert_matches_sql, assert_same_rows


def _make_vectors_df(spark, rows):
    vectors = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return vectors.withColumns(
        dict.fromkeys(
            ["vector", "digest", "vertex", "root", "n_links", "kept"], lit("other")
        )
    )


def _random_vector_at_cosine(rng, vector, cosine):
    unit = vector / np.linalg.norm(vector)
    orthogonal = rng.normal(size=len(vector))
    orthogonal -= orthogonal @ unit * unit
    return cosine * unit + np.sqrt(1 - cosine**2) * orthogonal / np.linalg.norm(
        orthogonal
    )


def test_dense_clusters_match_brute_force_across_split_lists_and_tiles(spark, tmp_path):
    rng = np.random.default_rng(1)
    base_vectors = list(rng.normal(size=(400, 32)))
    vectors = (
        base_vectors
        + [base_vectors[0]] * 200
        + [3 * _random_vector_at_cosine(rng, base_vectors[1], 0.995) for _ in range(90)]
    )
    vectors += [
        _random_vector_at_cosine(rng, vector, 0.99) for vector in base_vectors[:60]
    ] + [vectors[-1]] * 3
    rows = list(enumerate(rng.permutation(vectors).tolist()))
    pq.write_table(
        _make_vectors_df(spark, rows).toArrow(), tmp_path / "embeddings.parquet"
    )
    actual = find_similar_vectors(
        _make_vectors_df(spark, rows), index=PivotIndex(block_size=32)
    )
    assert_matches_sql(actual, queries_sql.SIMILAR_VECTOR_GROUPS, str(tmp_path))


def test_high_recall_just_above_threshold_and_no_matches_just_below(spark):
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(3000, 64))
    neighbors = [
        _random_vector_at_cosine(rng, vector, 0.9501 if i % 2 else 0.9499)
        for i, vector in enumerate(base_vectors)
    ]
    rows = list(enumerate(np.vstack([base_vectors, neighbors]).tolist()))
    matched_rows = (
        find_similar_vectors(_make_vectors_df(spark, rows))
        .filter("n_links > 0")
        .collect()
    )
    assert all(
        row.vec_id % 2 and row.n_links == 1 and row.component_id == row.vec_id % 3000
        for row in matched_rows
    )
    assert len(matched_rows) >= 0.99 * 3000


def test_handles_invalid_and_edge_case_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 2.0])]
    expected = [(vec_id, 0, vec_id, True) for vec_id, _ in rows]
    rows += [
        (20, [1.0, 2.0]),
        (20, [1.0, 2.0]),
        (21, [1e300, 2e300]),
        (22, [-1.0, -2.0]),
    ]
    rows += [(23, [1.0, 2.0, 0.0]), (24, [2.0, 4.0, 0.1])]
    expected += [(20, 2, 20, True)] * 2 + [
        (21, 2, 20, False),
        (22, 0, 22, True),
        (23, 1, 23, True),
        (24, 1, 23, False),
    ]
    assert_same_rows(find_similar_vectors(_make_vectors_df(spark, rows)), expected)


def test_empty_input_returns_no_rows(spark):
    assert find_similar_vectors(_make_vectors_df(spark, [])).collect() == []


def test_similar_vector_groups_query_matches_sql(spark, medium_data):
    actual = queries.similar_vector_groups(spark, medium_data)
    assert_matches_sql(actual, queries_sql.SIMILAR_VECTOR_GROUPS, medium_data)
