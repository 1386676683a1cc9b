"""Synthetic test tables, deliberately corrupted to reproduce data quality issues found in exports."""

from itertools import product
from pathlib import Path
from random import Random

from stocktake.schema import SNAPSHOT_COLUMNS
from tests.builders import (
    GROUP_LINES,
    NODE_IDS,
    to_csv_line,
    make_delivery_row,
    january,
    make_replica,
    write_tables,
)

DATASETS = [
    "/Beam/Era1-v1/TRACKS",
    "/Beam/Era1-Prompt-v2/TRACKS",
    "/Beam/Era2-v1/tracks",
    "/Beam/Era2-v1/TRACKS ",
    "/Halo,Wide/Ära-v1/RAW",
    "/Halo/-v1/RAW",
    "/Halo/Live/TRACKS",
    "/Halo/x^y-v1/RAW",
    "/Halo/null-v1/",
    "/\uff21/Era1-v1/RAW",
    "/\U0001f4be/Era1-v1/RAW",
    "/Too/Many-v1/Parts/TRACKS",
    " back\\slash",
    "null",
    "",
]

# One node is missing from the lookup table, one shares an ID, and others differ only in case or whitespace.
NODES = {
    **NODE_IDS,
    "L0_QM_Bravadun_MSS": 7,
    "DISK_A": 99,
    "disk_a ": 1,
    "": 2,
    "#null": 3,
}

_DAYS_WITHOUT_SNAPSHOT = {-6, 4, 12}
_DAYS_WITH_TWO_SNAPSHOTS = {-11, 5, 9, 24}
_EDGE_CASE_DIRECTORIES = {
    2: "manual export",
    7: "redo_2025-01-07_copied_2025-01-20",
    10: "time=2025-02-30",
    16: "50%+[a]{b}*_2025-01-17",
    20: "007",
    21: "",
}
_EDGE_CASE_VALUES = {
    "br_node_bytes": [-7.0, 0.0, 2.0**40],
    "br_node_files": [-1, 0, 11, 2**31 - 1, -(2**31)],
    "br_dest_files": [2**31 - 1],
    "block_bytes": [0.0, -1.0, 2.0**62],
    "block_files": [0],
    "br_is_custodial": ["Y", "", "y"],
    "br_user_group_id": [99, 2**40],
    "node_id": [99, 7],
    "dataset_name": DATASETS,
    "replica_time_create": [-1.5, 4e9],
}

_REQUEST_OPTIONS = [
    {},
    {
        "keys": "br_user_group,data_tier,acquisition_era,node_kind",
        "results": "block_bytes",
    },
    {
        "keys": " NOW , Node_Name",
        "results": "BR_NODE_BYTES,br_node_files",
        "aggregations": " mean",
        "order": "now",
    },
    {
        "keys": "now_sec,br_is_custiodial",
        "results": "br_node_files,br_node_files",
        "aggregations": "count,min,max",
    },
    {
        "keys": "node_name,node_name",
        "aggregations": "first,last",
        "filt": "data_tier:null",
    },
    {
        "keys": "dataset_name",
        "aggregations": "count",
        "filt": "acquisition_era:Ära",
        "interval": "weekly",
    },
    {
        "keys": "block_name",
        "filt": "now:2025-01-05",
        "order": "block_bytes",
        "asc": "down",
    },
    {"keys": "node_kind", "filt": "now_sec:soon"},
    {"keys": "node_kind", "fromdate": "2025-01-20", "todate": "2025-01-10"},
    {"keys": "node_kind", "fromdate": "", "filt": "node_name:"},
    {
        "results": "br_node_files",
        "aggregations": "sum, delta",
        "interval": "3",
        "filt": "node_kind:unknown",
    },
    {
        "results": "br_node_bytes",
        "aggregations": "delta",
        "interval": "-2",
        "fromdate": "2025-01-25",
    },
    {"results": "br_dest_bytes", "aggregations": "delta", "interval": "400"},
    {"results": "br_dest_bytes", "aggregations": "delta", "fromdate": "2025-02-01"},
    {"aggregations": "delta", "interval": "1.5"},
    {"aggregations": "DELTA", "keys": "node_name,", "filt": "a:b:c"},
    {
        "fromdate": "2025-02-30",
        "keys": "größe",
        "results": " ",
        "order": "Node_Name",
        "filt": " node_name:x",
    },
]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = Random(seed)
    history = make_edge_case_history(rng, range(-17, 34))
    groups = [*GROUP_LINES, (6, 5, "null"), (7, 6, "unknown")]
    deliveries = _make_deliveries(rng, history)
    raw_lines = _make_raw_lines(rng)
    return write_tables(
        output_dir,
        history,
        deliveries,
        raw_lines,
        _make_requests(),
        groups,
        pools=_make_pools(rng),
    )


def make_edge_case_history(rng: Random, days: range) -> list[dict]:
    """Simulate replicas being created, filled, updated and deleted, then duplicate, shuffle and corrupt the rows."""
    snapshots = [
        (day, hour)
        for day in days
        if day not in _DAYS_WITHOUT_SNAPSHOT
        for hour in ([0, 24 - 2**-12] if day in _DAYS_WITH_TWO_SNAPSHOTS else [3])
    ]
    rows = [
        row
        for dataset, block_index in product(DATASETS, range(2))
        for node in [*rng.sample(list(NODES), 4), "tape"]
        for row in _make_replica_lifecycle(
            rng, snapshots, dataset, f"{dataset}#{block_index}", node
        )
    ]
    rows += rng.choices(rows, k=len(rows) // 10) + [rows[-1]] * 200
    rng.shuffle(rows)
    return [_corrupt_row(rng, row) for row in rows]


def _make_replica_lifecycle(
    rng: Random, snapshots: list[tuple[int, float]], dataset: str, block: str, node: str
) -> list[dict]:
    rows = []
    is_present = rng.random() < 0.6
    file_count = rng.choice([3, 10, 10])
    group_id = rng.choice([1, 2, None])
    created_at = make_replica(-200)["now_sec"] + rng.randrange(10**7)
    files_per_snapshot = rng.choice([0, 1, 4, 10])
    last_day = 15 if block == f"{DATASETS[1]}#1" else snapshots[-1][0]
    for day, hour in snapshots:
        if rng.random() < (0.04 if is_present else 0.1):
            is_present = not is_present
            file_count = rng.choice([0, 5, 10])
            created_at = make_replica(day - 1)["now_sec"]
        if rng.random() < 0.05:
            group_id = rng.randrange(1, 7)
            file_count = max(0, file_count - 6)
        row = make_replica(
            day, block, node, 1000, hour=hour, dataset_name=dataset, node_id=NODES[node]
        )
        row |= {
            "br_node_files": file_count,
            "br_node_bytes": file_count * 100.0,
            "br_xfer_bytes": (10 - file_count) * 7.0,
        }
        row |= {
            "br_user_group_id": group_id,
            "replica_time_create": created_at,
            "replica_time_update": row["now_sec"],
        }
        row |= {"br_is_custodial": "y" if node == "tape" else "n"}
        row |= {"snapshot_dir": _EDGE_CASE_DIRECTORIES.get(day, row["snapshot_dir"])}
        rows += [row] if is_present and day <= last_day else []
        file_count = min(10, file_count + files_per_snapshot)
    return rows


def _corrupt_row(rng: Random, row: dict) -> dict:
    overrides = {
        column: rng.choice(values)
        for column, values in _EDGE_CASE_VALUES.items()
        if rng.random() < 0.015
    }
    return (
        row
        | overrides
        | {column: None for column in SNAPSHOT_COLUMNS if rng.random() < 0.02}
    )


def _make_deliveries(rng: Random, history: list[dict]) -> list[dict]:
    """Build deliveries for four directories: one delivered twice, one new, one undated and one with null timestamps."""

    def sample_directory_rows(directory: str) -> list[dict]:
        return rng.sample(
            [row for row in history if row["snapshot_dir"] == directory], 20
        )

    day_3_dir, day_8_dir = (make_replica(day)["snapshot_dir"] for day in (3, 8))
    return [
        *(make_delivery_row(row, 41) for row in sample_directory_rows(day_3_dir)),
        *(make_delivery_row(row, 40) for row in sample_directory_rows(day_3_dir)),
        *(
            make_delivery_row(row, 40)
            for row in sample_directory_rows(_EDGE_CASE_DIRECTORIES[2])
        ),
        *(
            make_delivery_row(row | {"now_sec": None}, 40)
            for row in sample_directory_rows(day_8_dir)
        ),
        *[make_delivery_row(make_replica(12), 42)] * 2,
    ]


def _make_raw_lines(rng: Random) -> list[tuple]:
    dirs_by_day = {
        33: "time=2025-02-02_02h40m32s",
        34: "50%+[a] 2025-02-03",
        37: "time=2025-02-31",
        40: "undated",
    }
    dir_overrides = {
        make_replica(day)["snapshot_dir"]: name for day, name in dirs_by_day.items()
    }
    return [
        (
            dir_overrides.get(row["snapshot_dir"], row["snapshot_dir"]),
            f"part-{line_number % 2}",
            line_number,
            _make_raw_line(rng, row),
        )
        for line_number, row in enumerate(
            make_edge_case_history(rng, range(32, 41)), start=1
        )
    ]


def _make_raw_line(rng: Random, row: dict) -> str:
    if rng.random() > 0.15:
        return to_csv_line(row)
    base_row = row | {"dataset_name": DATASETS[0], "block_name": "plain"}
    fields = to_csv_line(base_row).split(",")
    return rng.choice(
        [
            "",
            ",",
            ",".join(SNAPSHOT_COLUMNS),
            ",".join(fields[: rng.randrange(1, 28)]),
            ",".join([*fields, "extra", ""]),
            ",".join(f'"{field}"' for field in fields),
            to_csv_line(
                base_row | {"node_name": '""', "block_files": '""', "br_node_bytes": ""}
            ),
            to_csv_line(base_row | {"br_node_files": "12x40", "now_sec": "n/a"}),
            to_csv_line(
                base_row
                | {"br_node_files": 2**31, "node_id": 2**63, "block_files": "1.0"}
            ),
            to_csv_line(
                base_row
                | {
                    "br_node_bytes": "1.5e3",
                    "br_node_files": "-007",
                    "block_bytes": "1E+2",
                }
            ),
        ]
    )


def _make_pools(rng: Random) -> list[tuple]:
    """Build pools that are retired, planned, missing a capacity or have reversed dates, some on nodes with no replicas."""
    node_ids = [1, 2, 3, 4, 7, 8, 50, 51, 99]
    capacities = [None, -5.0, 0.0, 4001.0, 9001.0, 30_001.0]
    days = [january(day) for day in (-400, -400, 0, 32, 33, 34, 90, 500)]
    return [
        (pool_id, *map(rng.choice, (node_ids, capacities, days, [None, None, *days])))
        for pool_id in range(90)
    ]


def _make_requests() -> list[dict]:
    default_dates = {"fromdate": "2024-12-20", "todate": "2025-01-28"}
    option_sets = [
        default_dates | options if options else options for options in _REQUEST_OPTIONS
    ]
    return [
        {
            "request_id": request_id,
            "opt_header": request_id % 2 == 0,
            **{f"opt_{name}": value for name, value in options.items()},
        }
        for request_id, options in enumerate(option_sets, start=1)
    ]
