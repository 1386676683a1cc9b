"""Working directories on storage shared across the cluster."""

import io
import tempfile
import uuid
import zipfile
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from contextvars import ContextVar
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, octet_length, struct, to_json

from stocktake.sources.files import resolve_hadoop_path, write_file
from stocktake.sources.small import SMALL_TABLE_MAX_BYTES, SMALL_TABLE_MAX_ROWS

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
PACKAGE_ARCHIVE = "stocktake.zip"

# Target input size per sort task. Snapshot rows expand to over ten times their on-disk size during a sort.
SORTING_TASK_BYTES = 16 * 2**20

_scoped_scratch_folders: ContextVar[list] = ContextVar("scratch folders")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a session without a cluster may go without one."""
    shared_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if shared_dir:
        return shared_dir.rstrip("/")
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_shared_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path under the shared directory. Data written there is not cleaned up automatically."""
    return f"{get_shared_folder(spark)}/stocktake-{purpose}-{uuid.uuid4().hex}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create a scratch directory on shared storage that is deleted when the application exits."""
    scratch_dir = new_shared_path(spark, purpose)
    file_system, path = resolve_hadoop_path(spark, scratch_dir)
    file_system.mkdirs(path)
    file_system.deleteOnExit(path)
    if (scoped_dirs := _scoped_scratch_folders.get(None)) is not None:
        scoped_dirs.append((file_system, path))
    return scratch_dir


@contextmanager
def short_lived_scratch() -> Iterator[None]:
    """Delete the scratch directories created in this context when it exits. Intended for long-running jobs."""
    scoped_dirs = []
    token = _scoped_scratch_folders.set(scoped_dirs)
    try:
        yield
    finally:
        _scoped_scratch_folders.reset(token)
        for file_system, path in scoped_dirs:
            file_system.delete(path, True)
            file_system.cancelDeleteOnExit(path)


def materialize(df: DataFrame, purpose: str) -> DataFrame:
    """Compute ``df`` once by writing it to a scratch table and reading it back.

    This truncates the lineage and tolerates executor loss. It also gives the planner accurate
    size statistics, so a later join broadcasts the table only if it is actually small.
    The upstream shuffle files are no longer needed, so Spark deletes them immediately.
    """
    return materialize_in(df, create_scratch_folder(df.sparkSession, purpose))


def materialize_in(df: DataFrame, output_dir: str) -> DataFrame:
    """Like :func:`materialize`, but use a given empty directory, e.g. to outlive :func:`short_lived_scratch`."""
    spark = df.sparkSession
    with setting(spark, SHUFFLE_CLEANUP_SETTING, "true"):
        df.write.mode("append").parquet(output_dir)
    return spark.read.schema(df.schema).parquet(output_dir)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config value, restoring it on exit."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        if previous_value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, previous_value)


def limit_codegen_method_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit whole-stage codegen to methods small enough for the JVM to JIT-compile.

    Parsing all snapshot columns in one oversized method is several times slower.
    """
    return setting(spark, "spark.sql.codegen.hugeMethodLimit", "8000")


@contextmanager
def small_splits(spark: SparkSession) -> Iterator[None]:
    """Temporarily limit each task's file or shuffle input to about ``SORTING_TASK_BYTES``, or one row group."""
    with (
        setting(spark, "spark.sql.files.maxPartitionBytes", str(SORTING_TASK_BYTES)),
        setting(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(SORTING_TASK_BYTES),
        ),
    ):
        yield


@contextmanager
def small_tasks(rows: DataFrame) -> Iterator[None]:
    """Temporarily scale the input and shuffle partition counts with ``rows`` to keep tasks small.

    The shuffle partition count is derived from the input splits, so ``rows`` should be read directly from files.
    """
    spark = rows.sparkSession
    config_key = "spark.sql.shuffle.partitions"
    with small_splits(spark):
        num_partitions = max(
            int(spark.conf.get(config_key)), 2 * rows.rdd.getNumPartitions()
        )
        with setting(spark, config_key, str(num_partitions)):
            yield


def ship_package(spark: SparkSession) -> None:
    """Distribute this package to the Python workers, unless it was already submitted with ``--py-files``."""
    if any(
        name.endswith(f"/{PACKAGE_ARCHIVE}") for name in spark.sparkContext.listFiles
    ):
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        entries = [("stocktake", resources.files("stocktake"))]
        for name, entry in entries:
            if entry.is_dir():
                entries.extend(
                    (f"{name}/{child.name}", child) for child in entry.iterdir()
                )
            elif name.endswith(".py"):
                archive.writestr(name, entry.read_bytes())
    archive_path = f"{new_shared_path(spark, 'package')}/{PACKAGE_ARCHIVE}"
    write_file(spark, archive_path, zip_buffer.getvalue())
    file_system, path = resolve_hadoop_path(spark, archive_path)
    file_system.deleteOnExit(path.getParent())
    spark.sparkContext.addPyFile(file_system.makeQualified(path).toString())


def materialize_and_maybe_broadcast(
    df: DataFrame,
    purpose: str,
    max_rows: int = SMALL_TABLE_MAX_ROWS,
    max_bytes: int = SMALL_TABLE_MAX_BYTES,
) -> DataFrame:
    """Materialize a typically small result and broadcast it if its row count and uncompressed size fit the limits."""
    stored_df = materialize(df, purpose)
    row_sizes_df = stored_df.select(octet_length(to_json(struct("*"))).alias("bytes"))
    sizes = row_sizes_df.take(max_rows + 1)
    return (
        broadcast(stored_df)
        if len(sizes) <= max_rows and sum(row.bytes for row in sizes) <= max_bytes
        else stored_df
    )
