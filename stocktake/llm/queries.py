"""Predefined corpus jobs, each applying one operator to a full table in a data directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    lit,
    size,
    sort_array,
)

from stocktake.llm import (
    fuzzy_lines,
    licenses,
    mixing,
    near_duplicates,
    packing,
    pivots,
    repetition,
    sharding,
    surrogates,
    token_store,
)
from stocktake.llm.license_templates import BASE_PHRASES
from stocktake.llm.shingles import ShingleSimilarity
from stocktake.llm.tokens import Encoder
from stocktake.sinks.workspace import create_scratch_folder
from stocktake.sources.small import is_broadcastable

# Default mix: weights are assigned to sources round-robin, with a total budget of 1.5 times the corpus size.
SOURCE_WEIGHTS = (5, 2, 1)
MIX_BUDGET = 1.5

# Spark config key for the surrogate secret. If unset, a publicly known default lets anyone verify guessed values.
SURROGATE_KEY_SETTING = "spark.stocktake.surrogates.secret"


def read_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read a Parquet table. A single small file may have one row group, so it is repartitioned across all cores."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    if is_broadcastable(df, 64 * 2**20) and len(df.inputFiles()) == 1:
        return df.repartition(spark.sparkContext.defaultParallelism, df[0])
    return df


def load_packing_encoder(tokenizer_dir: str | None = None) -> Encoder:
    return Encoder.from_file("word_bpe_49k.json", end_id=1, folder=tokenizer_dir)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using 4-word shingles and an 80% similarity threshold."""
    return near_duplicates.find_near_duplicates(
        read_table(spark, data_dir), ShingleSimilarity(words=4, percent=80)
    )


def stored_token_ids(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write the corpus as Huffman-coded token ids, then read back each document's position and checksum."""
    folder = folder or create_scratch_folder(spark, "tokens")
    encoder = Encoder.from_file("byte_bpe_50k.json", end_id=0, folder=tokenizer_dir)
    token_store.write_tokens(read_table(spark, data_dir), folder, encoder)
    stored_tokens = token_store.read_tokens(spark, folder)
    return stored_tokens.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to the default mix, with at most two copies of each."""
    docs = read_table(spark, data_dir)
    return mixing.plan_mix(
        docs, mixing.assign_cyclic_weights(docs, SOURCE_WEIGHTS), MIX_BUDGET
    )


def surrogate_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace PII and secrets in each text with surrogates, and report their positions."""
    replaced = surrogates.replace_entities(
        read_table(spark, data_dir), spark.conf.get(SURROGATE_KEY_SETTING, "public")
    )
    return replaced.select("doc_id", "text", "n_entities", "entities")


def balanced_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Assign documents to shards of roughly equal byte size, keeping identical texts together.

    Changing the shard count requires a full reassignment, so ``grown_shard`` is null.
    """
    assignments = sharding.assign_shards(read_table(spark, data_dir), shards=shards)
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of earlier lines in the corpus."""
    return fuzzy_lines.dedup_lines(read_table(spark, data_dir).select("doc_id", "text"))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into 2048-token sequences and return each piece's position and token id checksum."""
    pieces = packing.pack_documents(
        read_table(spark, data_dir), load_packing_encoder(tokenizer_dir)
    )
    return pieces.withColumn("ids", crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license labels, its best match score, and where it mentions the four base licenses."""
    spans = col("spans")
    base_spans = F.filter(spans, lambda span: span.template < len(BASE_PHRASES))
    base_labels, labels = (
        array_join(sort_array(array_distinct(matches.label)), ",")
        for matches in (base_spans, spans)
    )
    return licenses.find_licenses(read_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        size(base_spans).cast("long").alias("n_base"),
        array_min(base_spans.first_word).alias("first_word"),
        array_max(base_spans.first_word).alias("last_word"),
        base_labels.alias("base_labels"),
        labels.alias("labels"),
        coalesce(array_max(spans.score), lit(0.0)).alias("score"),
    )


def repetition_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's repetition metrics and flag whether it is suitable for training."""
    return repetition.evaluate_repetition(read_table(spark, data_dir)).drop(
        "repeat_spans"
    )


def similar_vector_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's link count and connected component at a cosine similarity threshold of 0.95."""
    return pivots.find_similar_vectors(read_table(spark, data_dir, "embeddings"))
