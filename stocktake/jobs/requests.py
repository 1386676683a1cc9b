"""Runs a table of report requests against the stored history, writing each result to its own run folder."""

import logging
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import cached_property, reduce
from itertools import batched, compress
from posixpath import basename

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col

from stocktake.functions.days import directory_date, directory_date_column
from stocktake.jobs.report import ReportRun
from stocktake.operators.report import answer, sort_report, select_rows
from stocktake.plans.options import Options
from stocktake.plans.period import Period
from stocktake.plans.request import InvalidRequest, Request
from stocktake.schema import KEYS, MEASURES
from stocktake.sinks.runs import next_run_folders, read_runs, write_run
from stocktake.sources.lookups import Lookups
from stocktake.sources.positions import path_segment
from stocktake.sources.small import collect_if_small, create_local_df

logger = logging.getLogger(__name__)

_REQUESTS_PER_BATCH = 64


@dataclass(frozen=True)
class ReportRequest:
    """A validated row of the request table."""

    request_id: int
    request: Request
    period: Period
    header: bool

    @property
    def question(self) -> str:
        """The deduplication key: requests with the same key produce the same result."""
        return repr((self.request, self.period))


@dataclass(frozen=True)
class RequestRunner:
    """Runs report requests against ``history``, up to ``concurrency`` at a time.

    Each request is a separate Spark job that reads only the directories and columns it needs. Duplicate
    requests are copied from the earlier request's output files.
    """

    history: DataFrame
    lookups: Lookups
    output_dir: str
    today: date | None = None
    concurrency: int = 8

    def run(
        self, requests_df: DataFrame, mode: str | None = None
    ) -> list[tuple[ReportRequest, ReportRun]]:
        """Run all requests, optionally filtered by ``mode``, and return those with non-empty results.

        Invalid requests are logged with their errors and skipped. Empty results are not written.
        """
        completed_runs, result_cache = [], {}
        for batch in batched(self._valid_calls(requests_df, mode), _REQUESTS_PER_BATCH):
            uncached = {
                req.question: req
                for req in reversed(batch)
                if req.question not in result_cache
            }
            jobs = [
                (req, self._snapshots(req.period))
                for req in batch
                if uncached.get(req.question) is req
            ]
            non_empty_jobs = compress(jobs, self._side_by_side(self._has_rows, jobs))
            computed_runs = self._write(
                [
                    (req, answer(df, req.request, self.lookups))
                    for req, df in non_empty_jobs
                ]
            )
            result_cache |= dict.fromkeys(uncached) | {
                req.question: run.rows for req, run in computed_runs
            }
            duplicates = [
                (req, result_cache[req.question])
                for req in batch
                if uncached.get(req.question) is not req
            ]
            reports_to_copy = [
                (req, sort_report(df, req.request))
                for req, df in duplicates
                if df is not None
            ]
            completed_runs += computed_runs + self._write(reports_to_copy)
        return completed_runs

    def _side_by_side(self, func: Callable, jobs: Sequence[tuple]) -> list:
        """Run jobs in threads that inherit the caller's job group and scheduler pool, so cancellation propagates."""
        inherit_properties = inheritable_thread_target(self.history.sparkSession)
        with ThreadPoolExecutor(self.concurrency) as pool:
            futures = [pool.submit(inherit_properties(func), *job) for job in jobs]
        return [future.result() for future in futures]

    def _valid_calls(
        self, requests_df: DataFrame, mode: str | None
    ) -> Iterator[ReportRequest]:
        for row in requests_df.toLocalIterator():
            options = Options.from_columns(row.asDict())
            if mode not in (None, options.mode):
                continue
            try:
                yield ReportRequest(
                    row.request_id,
                    options.request(self.today),
                    options.period(self.today),
                    options.header,
                )
            except InvalidRequest as exc:
                logger.warning("request %s is refused: %s", row.request_id, exc)

    @cached_property
    def _directories(self) -> list[str] | None:
        rows = collect_if_small(self.history.select("snapshot_dir").distinct())
        return None if rows is None else [name for (name,) in rows]

    def _snapshots(self, period: Period) -> DataFrame:
        """Return the period's snapshots, filtering by directory name where possible for partition pruning."""
        if self._directories is None:
            return self.history.filter(period.includes(directory_date_column()))
        snapshot_dirs = [
            name for name in self._directories if directory_date(name) in period
        ]
        return self.history.filter(col("snapshot_dir").isin(snapshot_dirs))

    def _has_rows(self, req: ReportRequest, df: DataFrame) -> bool:
        return not select_rows(df, req.request, self.lookups).isEmpty()

    def _write(
        self, reports: Sequence[tuple[ReportRequest, DataFrame]]
    ) -> list[tuple[ReportRequest, ReportRun]]:
        def write_report(
            req: ReportRequest, report_df: DataFrame, folder: str
        ) -> tuple[ReportRequest, ReportRun]:
            return req, ReportRun(write_run(report_df, folder, req.header), folder)

        folders = next_run_folders(
            self.history.sparkSession, self.output_dir, len(reports)
        )
        return self._side_by_side(
            write_report,
            [(*report, folder) for report, folder in zip(reports, folders)],
        )


def union_aggregate_runs(
    spark: SparkSession, completed_runs: Sequence[tuple[ReportRequest, ReportRun]]
) -> DataFrame:
    """Union aggregation outputs of any schema in long format, with one row per request, group and aggregate."""
    run_schemas = [
        (basename(run.folder), req.request.keys, list(map(list, req.request.pairs)))
        for req, run in completed_runs
    ]
    key_sql = "fields[array_position(array_distinct(keys), key) - 1]"
    formatted_key_sql = f"nvl(IF(key = 'now_sec', format_number(double({key_sql}), '0.{'#' * 30}'), {key_sql}), '<null>')"
    return (
        _read_run_outputs(spark, completed_runs)
        .join(
            create_local_df(
                spark,
                run_schemas,
                "run string, keys array<string>, pairs array<array<string>>",
            ),
            "run",
        )
        .selectExpr(
            "*",
            f"array_join(transform(keys, key -> {formatted_key_sql}), '|') AS key_values",
            "posexplode(pairs)",
        )
        .selectExpr(
            "request_id",
            "key_values",
            "col[0] AS measure",
            "col[1] AS aggregation",
            "double(fields[size(array_distinct(keys)) + pos]) AS value",
        )
    )


def union_delta_runs(
    spark: SparkSession, completed_runs: Sequence[tuple[ReportRequest, ReportRun]]
) -> DataFrame:
    """Union delta outputs, with one row per request, node and interval."""
    return _read_run_outputs(spark, completed_runs).selectExpr(
        "request_id",
        "fields[0] AS node_name",
        "fields[1] AS date",
        "double(fields[2]) AS delta_plus",
        "double(fields[3]) AS delta_minus",
    )


def _read_run_outputs(
    spark: SparkSession, completed_runs: Sequence[tuple[ReportRequest, ReportRun]]
) -> DataFrame:
    """Read each output row as a ``fields`` string array, with its ``run`` and ``request_id``.

    Uses at most two scans regardless of the number of runs: one for files with a header and one for those without.
    """
    schema = ", ".join(
        f"field_{position} string" for position in range(len(KEYS) + len(MEASURES))
    )
    output_dfs = [create_local_df(spark, [], "run string, fields array<string>")]
    for header in {req.header for req, _ in completed_runs}:
        df = read_runs(
            spark,
            [run.folder for req, run in completed_runs if req.header == header],
            schema,
            header,
        )
        output_dfs.append(df.select(path_segment(-2), array("*")))
    run_request_ids = [
        (basename(run.folder), req.request_id) for req, run in completed_runs
    ]
    return reduce(DataFrame.union, output_dfs).join(
        create_local_df(spark, run_request_ids, "run string, request_id bigint"), "run"
    )
