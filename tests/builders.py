"""Test data builders for snapshot rows, files and tables. All names and numbers are synthetic."""

import csv
from collections.abc import Iterable, Sequence
from datetime import UTC, date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from stocktake import Lookups
from stocktake.functions.days import day_start
from stocktake.schema import DELIVERY_DDL, HISTORY_DDL, LINE_DDL, SNAPSHOT_COLUMNS
from stocktake.sources.tables import GROUP_DDL, NODE_DDL, POOL_DDL, REQUEST_DDL

NODE_IDS = {
    "disk_a": 1,
    "disk_b": 2,
    "disk_c": 3,
    "disk_d": 4,
    "disk_e": 5,
    "disk_f": 6,
    "tape": 7,
    "buffer": 8,
}

# Group 2 and node 7 are listed twice, and groups 1 and 3 share a name.
GROUP_LINES = [
    (1, 1, "optics"),
    (4, 2, "fields"),
    (2, 2, "replaced"),
    (3, 3, "optics"),
    (5, 4, 'Zoë, "and" co '),
]
NODE_LINES = [
    *(
        (node_id, node_id, name, "Disk", "pool")
        for name, node_id in NODE_IDS.items()
        if name != "buffer"
    ),
    (8, 8, "buffer", "Buffer", "pool"),
    (9, 7, "tape", "MSS", None),
]

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def january(day: int) -> date:
    """Return the date for a day number, where day 1 is 2025-01-01."""
    return date(2024, 12, 31) + timedelta(days=day)


def make_replica(
    day: int = 1,
    block: str | None = "b1",
    node: str | None = "disk_a",
    size: float | None = 100,
    *,
    hour: float = 3,
    **columns: object,
) -> dict:
    """Build a snapshot row for a complete replica on ``january(day)``, with optional column overrides."""
    return {
        **dict.fromkeys(SNAPSHOT_COLUMNS),
        **dict.fromkeys(
            ["dataset_is_open", "block_is_open", "br_is_active", "br_is_custodial"], "n"
        ),
        **dict.fromkeys(["block_files", "br_dest_files", "br_node_files"], 10),
        **dict.fromkeys(
            ["block_bytes", "br_dest_bytes", "br_node_bytes"],
            None if size is None else float(size),
        ),
        "snapshot_dir": f"time={january(day)}_{int(hour):02d}h00m00s",
        "now_sec": day_start(january(day)) + hour * 3600,
        "dataset_name": "/Beam/Era1-v1/RAW",
        "block_name": block,
        "node_name": node,
        "node_id": NODE_IDS.get(node),
        "br_user_group_id": 1,
        **columns,
    }


def make_delivery_row(row: dict, day: int) -> dict:
    """Return a copy of the row with ``delivered_at`` set to the start of ``january(day)``."""
    return {**row, "delivered_at": datetime.fromtimestamp(day_start(january(day)), UTC)}


def make_history_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df(spark, rows, HISTORY_DDL)


def make_deliveries_df(spark: SparkSession, *rows: dict) -> DataFrame:
    return _make_df(spark, rows, DELIVERY_DDL)


def make_lookups(spark: SparkSession, **settings: object) -> Lookups:
    return Lookups(
        _make_df(spark, GROUP_LINES, GROUP_DDL),
        _make_df(spark, NODE_LINES, NODE_DDL),
        **settings,
    )


def to_csv_line(row: dict) -> str:
    """Serialize a row in the CSV format of the snapshot export."""
    fields = (
        "null" if row[column] is None else str(row[column])
        for column in SNAPSHOT_COLUMNS
    )
    return ",".join(f'"{field}"' if "," in field else field for field in fields)


def write_lines(path: Path, *lines: str) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_text("".join(f"{line}\n" for line in lines), encoding="utf-8")


def write_csv_snapshots(base_dir: Path, *rows: dict, file_name: str = "part-0") -> str:
    """Write rows as CSV snapshots, one file per snapshot directory."""
    for directory in {row["snapshot_dir"] for row in rows}:
        lines = [to_csv_line(row) for row in rows if row["snapshot_dir"] == directory]
        write_lines(base_dir / directory / file_name, *lines)
    return str(base_dir)


def read_run_folder_rows(folder: str | Path) -> list[list[str]]:
    """Read the rows of a run folder's CSV part files in file name order."""
    texts = (
        file.read_text(encoding="utf-8")
        for file in sorted(Path(folder).glob("part-*.csv"))
    )
    return [fields for text in texts for fields in csv.reader(text.splitlines())]


def write_tables(
    folder: Path,
    history: Sequence[dict] = (),
    deliveries: Sequence[dict] = (),
    lines: Sequence[tuple] = (),
    requests: Sequence[dict] = (),
    groups: Sequence[tuple] = GROUP_LINES,
    nodes: Sequence[tuple] = NODE_LINES,
    pools: Sequence[tuple] = (),
) -> str:
    """Write a data directory in the layout that :class:`stocktake.Tables` expects."""
    tables = {
        "block_replicas": (history, HISTORY_DDL),
        "late_replicas": (deliveries, DELIVERY_DDL),
        "snapshot_lines": (lines, LINE_DDL),
        "report_requests": (requests, REQUEST_DDL),
        "user_groups": (groups, GROUP_DDL),
        "storage_nodes": (nodes, NODE_DDL),
        "storage_pools": (pools, POOL_DDL),
    }
    for name, (rows, ddl) in tables.items():
        write_parquet(folder / f"{name}.parquet", rows, ddl)
    return str(folder)


def write_parquet(
    path: Path, rows: Iterable[dict | tuple], ddl: str = HISTORY_DDL
) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(_arrow_table(rows, ddl), path)


def _make_df(spark: SparkSession, rows: Iterable[dict | tuple], ddl: str) -> DataFrame:
    return spark.createDataFrame(_arrow_table(rows, ddl), ddl)


def _arrow_table(rows: Iterable[dict | tuple], ddl: str) -> pa.Table:
    schema = pa.schema(
        [
            (name, _ARROW_TYPES[data_type])
            for name, data_type in map(str.split, ddl.split(","))
        ]
    )
    records = [
        row if isinstance(row, dict) else dict(zip(schema.names, row)) for row in rows
    ]
    return pa.Table.from_pylist(records, schema)
