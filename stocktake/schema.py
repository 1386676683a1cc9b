"""The snapshot schema and the keys, measures and labels available to reports."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

_TEXT = _FLAG = StringType()
_SECONDS = _BYTES = DoubleType()
_FILES = IntegerType()
_ID = LongType()

# The 28 columns of a snapshot export, in file order. All are nullable.
_EXPORT_COLUMNS = {
    "now_sec": _SECONDS,
    "dataset_name": _TEXT,
    "dataset_id": _ID,
    "dataset_is_open": _FLAG,
    "dataset_time_create": _SECONDS,
    "dataset_time_update": _SECONDS,
    "block_name": _TEXT,
    "block_id": _ID,
    "block_files": _FILES,
    "block_bytes": _BYTES,
    "block_is_open": _FLAG,
    "block_time_create": _SECONDS,
    "block_time_update": _SECONDS,
    "node_name": _TEXT,
    "node_id": _ID,
    "br_is_active": _FLAG,
    "br_src_files": _FILES,
    "br_src_bytes": _BYTES,
    "br_dest_files": _FILES,
    "br_dest_bytes": _BYTES,
    "br_node_files": _FILES,
    "br_node_bytes": _BYTES,
    "br_xfer_files": _FILES,
    "br_xfer_bytes": _BYTES,
    "br_is_custodial": _FLAG,
    "br_user_group_id": _ID,
    "replica_time_create": _SECONDS,
    "replica_time_update": _SECONDS,
}

SNAPSHOT_SCHEMA = StructType(
    [StructField(name, data_type) for name, data_type in _EXPORT_COLUMNS.items()]
)
SNAPSHOT_COLUMNS = tuple(_EXPORT_COLUMNS)
SNAPSHOT_DDL = ", ".join(
    f"{name} {data_type.simpleString()}" for name, data_type in _EXPORT_COLUMNS.items()
)
HISTORY_DDL = f"snapshot_dir string, {SNAPSHOT_DDL}"
DELIVERY_DDL = f"snapshot_dir string, delivered_at timestamp, {SNAPSHOT_DDL}"
LINE_DDL = "snapshot_dir string, file_name string, line_no bigint, line_text string"

# Column that flags the single tombstone row written to a partition that no longer has any data.
VACATED = "_vacated"

# A replica is one block on one node.
REPLICA_KEY = ("block_name", "node_name")

MEASURES = tuple(
    name for name in SNAPSHOT_COLUMNS if name.endswith(("_files", "_bytes"))
)
FLAGS = tuple(name for name in SNAPSHOT_COLUMNS if "_is_" in name)

# Columns that a report can group and filter by.
STORED_KEYS = ("now_sec", "dataset_name", "block_name", "node_name", "br_is_custodial")
OCCUPANCY_KEYS = ("br_user_group", "data_tier", "acquisition_era", "node_kind")
DERIVED_KEYS = ("now", *OCCUPANCY_KEYS)
KEYS = (*STORED_KEYS, *DERIVED_KEYS)

# Misspelling accepted for backward compatibility with existing report requests.
KEY_ALIASES = {"br_is_custiodial": "br_is_custodial"}

# Fallback labels for derived keys: no usable source value, and an ID missing from its lookup table.
NULL_LABEL = "null"
UNKNOWN_LABEL = "unknown"

# Node kinds: directly readable disk storage, and tape.
DISK = "Disk"
TAPE = "MSS"
