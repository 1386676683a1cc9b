"""Enrich snapshots with derived keys: day, user group, node kind and dataset name parts."""

from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, regexp_extract

from stocktake.functions.days import utc_day
from stocktake.schema import DERIVED_KEYS, NULL_LABEL, UNKNOWN_LABEL
from stocktake.sources.lookups import NO_LOOKUPS, Lookups

# Dataset names follow the convention /primary/era-processing/tier. The era ends at the first hyphen.
DATASET_NAME_PATTERN = r"^/([^/]*)/([^/^-]*)-([^/]*)/([^/]*)$"
NAME_PARTS = ("primary_dataset", "acquisition_era", "processing_era", "data_tier")


def with_name_parts(df: DataFrame, parts: Collection[str] = NAME_PARTS) -> DataFrame:
    """Add capture groups of :data:`DATASET_NAME_PATTERN` as columns.

    A part is labeled "null" if it is empty or the name does not match the pattern, and is null if
    the name is null. Splitting on delimiters gives the same result as regex matching in half
    the time.
    """
    parsed_df = (
        df.selectExpr(
            "*",
            "substring_index(dataset_name, '/', 3) AS _head",
            "substring_index(dataset_name, '/', -1) AS _data_tier",
        )
        .selectExpr("*", "substring_index(_head, '/', -1) AS _eras")
        .selectExpr("*", "substring_index(_eras, '-', 1) AS _acquisition_era")
        .selectExpr(
            "*",
            "substring(substring_index(_head, '/', 2), 2) AS _primary_dataset",
            "substring(_eras, length(_acquisition_era) + 2) AS _processing_era",
            """startswith(dataset_name, '/')
               AND octet_length(_head) + 1 + octet_length(_data_tier) = octet_length(dataset_name)
               AND _acquisition_era != _eras
               AND NOT contains(_acquisition_era, '^') AS _matches""",
        )
    )
    label_exprs = [
        f"CASE WHEN _matches AND _{part} != '' THEN _{part} WHEN dataset_name IS NOT NULL THEN '{NULL_LABEL}' END"
        for part in parts
    ]
    temp_columns = set(parsed_df.columns) - set(df.columns)
    return parsed_df.withColumns(
        {part: F.expr(expr) for part, expr in zip(parts, label_exprs)}
    ).drop(*temp_columns)


def has_name_part(part: str, label: str) -> Column:
    """Build a predicate for rows where :func:`with_name_parts` would set ``part`` to ``label``.

    A substring filter is pushed down to the scan to discard names without the label before regex matching.
    """
    extracted = regexp_extract(
        "dataset_name", DATASET_NAME_PATTERN, NAME_PARTS.index(part) + 1
    )
    if label == NULL_LABEL:
        return extracted.isin("", NULL_LABEL)
    return (
        col("dataset_name").contains(label) & (extracted == label)
        if label
        else lit(False)
    )


def with_user_group(
    df: DataFrame,
    lookups: Lookups,
    id_column: str = "br_user_group_id",
    label_column: str = "br_user_group",
) -> DataFrame:
    """Look up the user group name for ``id_column`` and add it as ``label_column``."""
    return _join_lookup_label(
        df,
        lookups.groups().toDF(id_column, label_column),
        id_column,
        label_column,
        lookups.strict,
    )


def with_node_kind(df: DataFrame, lookups: Lookups) -> DataFrame:
    """Add ``node_kind``, and ``node_technology`` where the lookup table provides it."""
    return _join_lookup_label(
        df, lookups.nodes(), "node_id", "node_kind", lookups.strict
    )


def _join_lookup_label(
    df: DataFrame, lookup_df: DataFrame, id_column: str, label_column: str, strict: bool
) -> DataFrame:
    """Join labels from a lookup table without dropping or duplicating rows."""
    error_expr = f"raise_error(concat('{id_column} ', {id_column}, ' is not listed'))"
    unmatched_expr = error_expr if strict else f"'{UNKNOWN_LABEL}'"
    label = F.expr(
        f"IF({id_column} IS NULL, '{NULL_LABEL}', coalesce({label_column}, {unmatched_expr}))"
    )
    return df.join(lookup_df, id_column, "left").withColumn(label_column, label)


def with_derived_keys(
    df: DataFrame, keys: Collection[str], lookups: Lookups = NO_LOOKUPS
) -> DataFrame:
    """Derive any ``keys`` missing from ``df``. ``now`` is a date, which is cheap to group by."""
    missing_keys = set(keys) - set(df.columns)
    if "now" in missing_keys:
        df = df.withColumn("now", utc_day())
    if "br_user_group" in missing_keys:
        df = with_user_group(df, lookups)
    if "node_kind" in missing_keys:
        df = with_node_kind(df, lookups).drop("node_technology")
    if parts := [part for part in NAME_PARTS if part in missing_keys]:
        df = with_name_parts(df, parts)
    return df


def enrich(df: DataFrame, lookups: Lookups, verbose: bool = False) -> DataFrame:
    """Add all derived keys except those whose lookup table is missing, with ``now`` as a yyyy-MM-dd string.

    ``verbose`` prints the schema and the first rows.
    """
    keys = [key for key in DERIVED_KEYS if key not in lookups.missing_keys]
    derived_df = with_derived_keys(df, keys, lookups).withColumn(
        "now", col("now").cast("string")
    )
    enriched_df = derived_df.selectExpr(*df.columns, *keys)
    if verbose:
        enriched_df.printSchema()
        enriched_df.show()
    return enriched_df
