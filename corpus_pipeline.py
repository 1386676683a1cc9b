"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the previous stage's output. All stages except the last preserve the ``documents`` schema and are
materialized to shared storage, so an executor failure never triggers recomputation of an earlier stage.

Every stage accepts texts of any length without truncation, passes extra columns through regardless of their names,
and returns an empty result for empty input.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import row_number, xxhash64

from stocktake.llm import fuzzy_lines, mixing, near_duplicates, packing, repetition
from stocktake.llm.queries import (
    MIX_BUDGET,
    SOURCE_WEIGHTS,
    load_packing_encoder,
    read_table,
)
from stocktake.sinks.workspace import materialize


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are null, empty, short or repetitive. Each row's text is evaluated independently."""
    return repetition.drop_repetitive(docs)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines across the corpus and drop documents that become empty as a result.

    Null and empty texts pass through unchanged, a null ``doc_id`` sorts first, and duplicate rows get the same edits.
    """
    return fuzzy_lines.drop_duplicate_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share 80% of their 5-word shingles.

    Texts with no words and rows with a null ``doc_id`` are all kept. Only one row is kept per duplicate ``doc_id``.
    """
    return near_duplicates.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice to match the target source weights. Copies keep their ``doc_id``.

    Null is treated as a separate source, texts with no words are excluded, and duplicate rows are sampled equally often.
    """
    return mixing.mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the token ids of every row into sequences of 2048 tokens.

    ``copy`` is a zero-based index among rows with the same ``doc_id`` and text. Including the text in the partition
    key avoids skew on null ``doc_id`` values. A null or empty text produces only the end token.
    """
    copy_index = (
        row_number().over(
            Window.partitionBy("doc_id", xxhash64("text")).orderBy("doc_id")
        )
        - 1
    )
    indexed_docs = docs.select("doc_id", copy_index.alias("copy"), "text")
    return packing.pack_documents(
        indexed_docs, load_packing_encoder(), keys=("doc_id", "copy")
    )


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed segments."""
    docs = read_table(spark, sf_dir)
    for name, stage in STAGES[:-1]:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return STAGES[-1][1](spark, docs, sf_dir)
