"""Connected components for corpus-scale graphs, using only the DataFrame API.

The algorithm alternates large-star and small-star steps (Kiveris et al., 2014). Both reconnect edges to the minimum
vertex in a neighbourhood and never increase the edge count. After a few rounds, each component converges to a star
centred on its minimum vertex.

Each step needs every vertex's minimum neighbour. This takes a partial aggregation and a join of two materialized
tables, so Spark can split partitions skewed by high-degree vertices. When the edge count is small enough, the same
steps run in a single partition without a shuffle.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stocktake.sinks.workspace import materialize

# Maximum number of edges to process in a single task.
TASK_LINKS = 250_000
_ROUNDS_PER_TASK = 4


def components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``vertex`` in the two-column ``input_edges`` to its component's minimum vertex, ``root``."""
    non_loop_edges = input_edges.toDF("one", "other").filter("one != other")
    edges = materialize(
        non_loop_edges.selectExpr(
            "greatest(one, other) AS vertex", "least(one, other) AS root"
        ),
        "edges",
    )
    while num_edges := edges.count():
        if num_edges > TASK_LINKS:
            edges = _run_star_contraction_round(edges, _min_neighbour_by_join)
        else:
            edges = edges.coalesce(1)
            for _ in range(_ROUNDS_PER_TASK):
                edges = _run_star_contraction_round(edges, _min_neighbour_by_window)
        edges = materialize(edges, "edges")
        if edges.filter("moved").isEmpty():
            break
    return edges.select("vertex", "root")


def with_root(
    df: DataFrame, vertex: str, roots: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` by looking up the ``vertex`` column in ``roots``, falling back to the vertex itself."""
    joined = df.join(
        roots.select(col("vertex").alias(vertex), col("root").alias(output_col)),
        vertex,
        "left",
    )
    return joined.withColumn(output_col, coalesce(output_col, vertex))


def _run_star_contraction_round(
    edges: DataFrame, with_min_neighbour: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Run a large-star step followed by a small-star step, flagging reconnected edges as ``moved``."""
    adjacency = with_min_neighbour(
        edges.selectExpr("stack(2, vertex, root, root, vertex) AS (centre, neighbour)")
    )
    large_star = adjacency.filter("neighbour > centre").selectExpr(
        "neighbour", "least(centre, lowest)", "lowest < centre"
    )
    small_star = with_min_neighbour(
        large_star.toDF("centre", "neighbour", "moved")
    ).selectExpr(
        "IF(neighbour = lowest, centre, neighbour) AS vertex",
        "lowest AS root",
        "moved OR neighbour > lowest AS moved",
    )
    return small_star.groupBy("vertex", "root").agg(F.max("moved").alias("moved"))


def _min_neighbour_by_join(pairs: DataFrame) -> DataFrame:
    pairs = materialize(pairs, "neighbours")
    return pairs.join(
        materialize(
            pairs.groupBy("centre").agg(F.min("neighbour").alias("lowest")), "lowest"
        ),
        "centre",
    )


def _min_neighbour_by_window(pairs: DataFrame) -> DataFrame:
    return pairs.withColumn(
        "lowest", F.min("neighbour").over(Window.partitionBy("centre"))
    )
