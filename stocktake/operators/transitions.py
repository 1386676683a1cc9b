"""Pairs each replica's state with its state at the previous step. All change reports build on this."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from stocktake.operators.grouping import aggregate_by
from stocktake.schema import REPLICA_KEY

# Longer spans duplicate fewer rows at span boundaries, but every slot is evaluated for every row.
STEPS_PER_SPAN = 5


def transitions(
    df: DataFrame, step_col: str, last_step: int, columns: Sequence[str] = ()
) -> DataFrame:
    """Return one row per replica and step at which it is present, or was present one step earlier.

    Args:
        df: the replica key columns (null is a valid key value), ``step_col`` and ``columns``.
        step_col: an integer column that numbers days or intervals from 1 to ``last_step``.
        columns: the state columns. Rows are deduplicated by replica and step using each column's
            maximum non-null value.

    Returns:
        The replica key, ``step_col``, ``was_present`` and ``is_present``, each of ``columns`` at the
        step, and ``previous_<column>`` at the previous step. Values are null where the replica is absent.

    Deduplicating and then sorting each replica's history in a window would shuffle all rows twice.
    Instead, steps are grouped into short spans, and a single aggregation fills one slot per step of
    a replica's span; slot 0 holds a copy of the previous span's last step. This takes one shuffle
    with a fixed-size aggregation buffer. With map-side partial aggregation, each task emits one row
    per replica and span, however many input rows the replica has.
    """
    span_size = max(1, min(STEPS_PER_SPAN, last_step))
    current_span = f"int(({step_col} - 1) div {span_size})"
    next_step_span = f"int((least({step_col} + 1, {last_step}) - 1) div {span_size})"
    slotted_df = df.selectExpr(
        *REPLICA_KEY,
        step_col,
        *columns,
        f"explode(sequence({current_span}, {next_step_span})) AS _span",
    ).selectExpr("*", f"{step_col} - _span * {span_size} AS _slot")

    def build_slot_aggregates(column: str) -> str:
        return ", ".join(
            f"max(IF(_slot = {slot}, {column}, NULL))" for slot in range(span_size + 1)
        )

    spans_df = aggregate_by(
        slotted_df,
        [*REPLICA_KEY, "_span"],
        expr("bit_or(shiftleft(1, _slot)) AS _filled"),
        *(
            expr(f"array({build_slot_aggregates(column)}) AS {column}")
            for column in columns
        ),
    )
    return (
        spans_df.selectExpr(
            *REPLICA_KEY,
            "_span",
            "_filled",
            *columns,
            f"explode(sequence(1, {span_size})) AS _slot",
        )
        .selectExpr(
            *REPLICA_KEY,
            f"_span * {span_size} + _slot AS {step_col}",
            "getbit(_filled, _slot - 1) = 1 AS was_present",
            "getbit(_filled, _slot) = 1 AS is_present",
            *(f"{column}[_slot - 1] AS previous_{column}" for column in columns),
            *(f"{column}[_slot] AS {column}" for column in columns),
        )
        .filter(f"(was_present OR is_present) AND {step_col} <= {last_step}")
    )
