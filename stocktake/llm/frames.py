"""DataFrame helpers shared by the corpus operators. None of them runs Python code on executors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    shiftright,
    shiftrightunsigned,
    struct,
    xxhash64,
)

WORD = r"[^\x20\x09-\x0D]+"

# Maximum size in bits of the bitmap that `prefilter` broadcasts: 2**19 rows of two longs.
FILTER_BITS = 2**25


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid column name collisions. Null text becomes an empty string."""
    return docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def document_key() -> Column:
    """Return a join key that distinguishes documents even if their ``doc_id`` is null or duplicated."""
    return struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(text_or_empty()).alias("text_hash"),
    )


def join_annotations(docs: DataFrame, annotations: DataFrame) -> DataFrame:
    """Pack each input row into a ``row`` struct and left join ``annotations`` on the ``document`` key.

    Only rows that may have annotations are shuffled. Annotations are never broadcast because their arrays take far
    more memory than their size on disk suggests.
    """
    keyed_docs = docs.select(document_key().alias("document"), struct("*").alias("row"))
    candidates, unmatched = split_by_prefilter(keyed_docs, annotations, "document")
    return candidates.join(annotations.hint("merge"), "document", "left").unionByName(
        unmatched, allowMissingColumns=True
    )


def unpack_row(df: DataFrame, **columns: Column) -> DataFrame:
    """Expand the ``row`` struct. Each of ``columns`` replaces the field of the same name or is appended."""
    fields = df.schema["row"].dataType.names
    row_columns = [
        columns.pop(name.lower(), col("row")[name]).alias(name) for name in fields
    ]
    return df.select(
        *row_columns, *(column.alias(name) for name, column in columns.items())
    )


def uniform(*keys: Column | str) -> Column:
    """Hash the keys to a uniform value in [0, 1) that is deterministic across task retries."""
    return shiftrightunsigned(xxhash64(*keys), 11) / float(2**53)


def prefilter(df: DataFrame, lookup_df: DataFrame, *keys: str) -> DataFrame:
    """Drop most rows whose keys are not in ``lookup_df``, with no false negatives and without shuffling ``df``.

    Apply this before a join to avoid shuffling long texts. The bitmap has a fixed size, so more lookup keys
    only increase the number of false positives that reach the join.
    """
    return split_by_prefilter(df, lookup_df, *keys)[0]


def split_by_prefilter(
    df: DataFrame, lookup_df: DataFrame, *keys: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that pass :func:`prefilter` and rows whose keys are definitely not in ``lookup_df``."""
    bit_index = pmod(xxhash64(*keys), lit(FILTER_BITS)).cast("int")
    word_index = shiftright(bit_index, 6)
    bit_offset = bit_index % 64
    mask = call_function("shiftleft", lit(1).cast("long"), bit_offset)
    bitmap = lookup_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    is_set = (word_index == col("_word")) & (getbit("_bits", bit_offset) == 1)
    return df.join(broadcast(bitmap), is_set, "left_semi"), df.join(
        broadcast(bitmap), is_set, "left_anti"
    )


def replicate_to_tiles(
    members: DataFrame, block: Column, num_blocks: Column
) -> DataFrame:
    """Replicate each row to the (``low``, ``high``) tiles pairing its ``block`` with the first ``num_blocks`` blocks.

    This lets a group that is too large for one task be compared tile by tile, with every pair covered by a tile.
    """
    replicated = members.select(
        "*",
        block.alias("block"),
        explode(sequence(lit(0), num_blocks - 1)).alias("_to"),
    )
    return replicated.withColumns(
        {"low": least("block", "_to"), "high": greatest("block", "_to")}
    ).drop("_to")
