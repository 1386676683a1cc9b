"""How a snapshot line is cut into fields and read. The reader and the quarantine both go by these rules."""

from pyspark.sql import DataFrame

from stocktake.schema import SNAPSHOT_SCHEMA

COLUMN_TYPES = {field.name: field.dataType.simpleString() for field in SNAPSHOT_SCHEMA}

# How numbers are written. They must also fit their column's type.
_INTEGER_PATTERN = "-?[0-9]++"
_DECIMAL_PATTERN = "-?[0-9]++(?:[.][0-9]++)?+(?:[eE][-+]?[0-9]++)?+"

# A field up to the next comma outside double quotes.
_FIELD_PATTERN = '((?:"[^"]*+"|[^,])*+),'


def with_fields(lines: DataFrame, line: str) -> DataFrame:
    """Add ``fields``: the column ``line`` cut at its commas outside double quotes."""
    split = f"""IF(contains({line}, '"'), regexp_extract_all({line} || ',', '{_FIELD_PATTERN}'), split({line}, ','))"""
    # As the output of a generator, the split is not repeated in every condition that uses it.
    return lines.selectExpr("*", f"explode(array({split})) AS fields")


def field_text_sql(position: int) -> str:
    """SQL for one of the ``fields`` without its quotes; null if it is missing, empty or the word null."""
    raw = f"get(fields, {position})"
    unquoted = (
        rf"""replace(regexp_replace({raw}, r'(?s)\A"(.*)"\z', '$1'), '""', '"')"""
    )
    return f"""CASE WHEN {raw} IN ('', 'null', '""', '"null"') THEN NULL
                    WHEN startswith({raw}, '"') THEN {unquoted} ELSE {raw} END"""


def cast_field_sql(text: str, kind: str) -> str:
    """SQL for a :func:`field_text` as a value of its column's type; null if it is no number that fits."""
    if kind == "string":
        return text
    number = f"try_cast({text} AS {kind})"
    if kind == "double":
        # Only an exponent or hundreds of digits can make a number infinite.
        fits = f"octet_length({text}) < 300 AND NOT contains({text}, 'e') AND NOT contains({text}, 'E')"
        finite = f"({fits} OR abs({number}) < double('Infinity'))"
        return (
            rf"IF({text} RLIKE r'\A{_DECIMAL_PATTERN}\z' AND {finite}, {number}, NULL)"
        )
    return rf"IF({text} RLIKE r'\A{_INTEGER_PATTERN}\z', {number}, NULL)"
