"""Validate and run the report requests. Requests without dates use ``today`` (default: the current date)."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktake.jobs.requests import (
    RequestRunner,
    union_aggregate_runs,
    union_delta_runs,
)
from stocktake.operators.validation import validate_requests
from stocktake.plans.options import AGGREGATE, DELTA
from stocktake.sinks.workspace import new_shared_path
from stocktake.sources.tables import Tables


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's mode and all its validation errors without reading any snapshots."""
    return validate_requests(Tables(spark, data_dir).requests)


def request_reports_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Run each valid aggregate request, write it to its own run directory and return the union of the results."""
    tables = Tables(spark, data_dir)
    runner = RequestRunner(
        tables.history,
        tables.lookups,
        output_dir or new_shared_path(spark, "reports"),
        today,
    )
    return union_aggregate_runs(spark, runner.run(tables.requests, AGGREGATE))


def request_deltas_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    today: date | None = None,
) -> DataFrame:
    """Run each valid delta request, write it to its own run directory and return the union of the results."""
    tables = Tables(spark, data_dir)
    runner = RequestRunner(
        tables.history,
        tables.lookups,
        output_dir or new_shared_path(spark, "reports"),
        today,
    )
    return union_delta_runs(spark, runner.run(tables.requests, DELTA))
