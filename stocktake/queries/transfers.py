"""Reports on transfers of subscribed data to nodes."""

from pyspark.sql import DataFrame, SparkSession

from stocktake.analyses import transfers
from stocktake.sources.tables import Tables


def transfer_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the subscribed bytes still missing and the bytes in transfer, per node and day."""
    return transfers.compute_backlog(Tables(spark, data_dir).history)


def backlog_outlook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast how many days each node needs to clear its backlog at the last week's throughput."""
    return transfers.forecast_backlog(Tables(spark, data_dir).history)


def stalled_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subscribed replicas that are incomplete and have made no progress for at least a week."""
    return transfers.find_stalled_replicas(Tables(spark, data_dir).history)


def transfer_completion_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time from replica request to transfer completion for each node."""
    return transfers.compute_completion_times(Tables(spark, data_dir).history)
