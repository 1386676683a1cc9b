"""Storage accounting over daily replica snapshots, built on Apache Spark."""

from stocktake.operators.report import answer
from stocktake.plans.options import Options
from stocktake.plans.period import Intervals, Period
from stocktake.plans.request import AggregateRequest, DeltaRequest, InvalidRequest
from stocktake.session import build_session
from stocktake.sources.lookups import Lookups
from stocktake.sources.tables import Tables

__all__ = [
    "AggregateRequest",
    "DeltaRequest",
    "Intervals",
    "InvalidRequest",
    "Lookups",
    "Options",
    "Period",
    "Tables",
    "answer",
    "build_session",
]
