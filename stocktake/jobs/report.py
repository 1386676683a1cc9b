"""Report job that reads snapshots and writes the result to a CSV run folder or the console."""

from contextlib import nullcontext
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktake.jobs.history import HistoryStore
from stocktake.operators.enrich import enrich
from stocktake.operators.report import answer
from stocktake.plans.options import DELTA, Options
from stocktake.plans.request import InvalidRequest
from stocktake.sinks.runs import next_run_folders, preview, write_run
from stocktake.sinks.workspace import small_tasks
from stocktake.sources.lookups import NO_LOOKUPS, Lookups
from stocktake.sources.snapshots import (
    find_snapshots,
    read_snapshot_files,
    read_snapshots,
)


@dataclass(frozen=True)
class ReportRun:
    """The rows that a run wrote or printed, and its output folder, if any."""

    rows: DataFrame
    folder: str | None = None


def run_report(
    spark: SparkSession,
    options: Options,
    *,
    path: str | None = None,
    base_dir: str | None = None,
    history: HistoryStore | None = None,
    output_dir: str | None = None,
    lookups: Lookups = NO_LOOKUPS,
    verbose: bool = False,
    today: date | None = None,
) -> ReportRun:
    """Validate the request, read the snapshots it needs and output the report.

    Args:
        path: a single snapshot file or directory. Takes precedence over ``base_dir``.
        base_dir: the parent of the dated snapshot directories. Only those in the requested period
            are read. If none match, the result is empty and nothing is written.
        history: previously ingested snapshots, used if neither ``path`` nor ``base_dir`` is given.
        output_dir: where to create the run folder. If omitted, the first rows are printed instead.
        verbose: whether to print the schema and the first rows of the enriched input.

    Raises:
        InvalidRequest: if validation fails. Raised before any data is read, with all validation errors.
    """
    errors = options.faults()
    if options.mode == DELTA and not options.has_dates:
        errors["dates"] = "a delta needs both ends of its date range"
    if not (path or base_dir or history):
        errors["source"] = "give a snapshot path, a base directory or a stored history"
    if errors:
        raise InvalidRequest(errors)
    request = options.request(today)
    period = options.period(today)
    if missing_lookup_keys := sorted(request.used_keys & lookups.missing_keys):
        raise InvalidRequest(
            {
                "lists": f"no list was given to look up {' and '.join(missing_lookup_keys)}"
            }
        )

    if path:
        snapshots_df = read_snapshot_files(spark, path)
    elif base_dir:
        directories = find_snapshots(spark, base_dir, period)
        print(
            f"{len(directories)} snapshot directories from {period.first} to {period.last}"
        )
        snapshots_df = read_snapshots(spark, base_dir, directories)
        if not directories:
            return ReportRun(answer(snapshots_df, request, lookups))
    else:
        snapshots_df = history.read(period)
    if verbose:
        enrich(snapshots_df, lookups, verbose=True)
    needs_history_sort = options.mode == DELTA and not (path or base_dir)
    with small_tasks(snapshots_df) if needs_history_sort else nullcontext():
        return output_report(
            answer(snapshots_df, request, lookups), output_dir, options.header
        )


def output_report(
    report_df: DataFrame, output_dir: str | None = None, header: bool = False
) -> ReportRun:
    """Write a report to a new run folder in ``output_dir``, or print its first rows if no directory is given."""
    if not output_dir:
        return ReportRun(preview(report_df))
    (folder,) = next_run_folders(report_df.sparkSession, output_dir, 1)
    return ReportRun(write_run(report_df, folder, header), folder)
