"""Validation and parsing of incoming CSV records.

A record is one line of comma-separated fields, mapped to the table's columns by position. A field may be enclosed in
double quotes with inner quotes doubled; nothing is trimmed; an empty field or ``NULL`` is null. Spark's CSV reader is
more permissive and cannot report why a record is invalid, so each table's schema is translated into regular
expressions. Valid records are matched once; only invalid records go through further checks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat, lit, regexp_extract_all, split, when

from tillroll.sources.schemas import Field, TableSchema

_ANY_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",][^,]*+|)'
_NULL_FIELD = r'(?:"NULL"|NULL|""|)'

_MONTH_AND_DAY = r"(?:0[1-9]|1[0-2])-(?:0[1-9]|1\d|2[0-8])|(?:0[13-9]|1[0-2])-(?:29|30)|(?:0[13578]|1[02])-31"
_LEAP_YEAR = r"\d\d(?:0[48]|[2468][048]|[13579][26])|(?:[02468][048]|[13579][26])00"

# Regex for each column type; SIZE is a placeholder for the column's declared number of digits.
_TYPE_PATTERNS = {
    "number": r"-?\d{1,SIZE}",
    "tenths": r"-?\d{1,SIZE}(?:\.\d)?",
    "date": rf"(?!0000)(?:\d\d\d\d-(?:{_MONTH_AND_DAY})|(?:{_LEAP_YEAR})-02-29)",
    "time": r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d",
    "flag": r"(?i:true|false)",
}


def _type_pattern(field: Field) -> str:
    if field.kind == "text":
        return _ANY_FIELD
    pattern = _TYPE_PATTERNS[field.kind].replace("SIZE", str(field.size))
    return f'(?:{pattern}|"{pattern}"|{_NULL_FIELD})'


def _max_length_pattern(field: Field) -> str:
    if field.kind != "text" or field.size is None:
        return _ANY_FIELD
    return f'(?:[^",][^,]{{0,{field.size - 1}}}+|"(?:[^"]|""){{0,{field.size}}}+"|{_NULL_FIELD})'


def _with_required_check(field: Field, then: str = _ANY_FIELD) -> str:
    return f"(?!{_NULL_FIELD},){then}" if field.required else then


def _valid_field_pattern(field: Field) -> str:
    return _with_required_check(
        field,
        _max_length_pattern(field) if field.kind == "text" else _type_pattern(field),
    )


def _line_with_trailing_comma() -> Column:
    """Append a comma to the line so that every field ends with a delimiter."""
    return concat("line_text", lit(","))


def _all_fields_match(
    layout: TableSchema, pattern_fn: Callable[[Field], str]
) -> Column:
    """Check each field against its regex from ``pattern_fn``. Atomic groups prevent backtracking, so time is linear."""
    return _line_with_trailing_comma().rlike(
        "^" + "".join(f"(?>{pattern_fn(field)},)" for field in layout.fields) + r"\z"
    )


def _is_valid_record(records: DataFrame, layout: TableSchema) -> Column:
    return (
        col("is_good")
        if "is_good" in records.columns
        else _all_fields_match(layout, _valid_field_pattern)
    )


@contextmanager
def validated(records: DataFrame, layout: TableSchema) -> Iterator[DataFrame]:
    """Validate ``records`` once and cache them for `parse_valid_records` and `get_rejected_records` until exit."""
    validated_df = records.withColumn(
        "is_good", _is_valid_record(records, layout)
    ).persist()
    try:
        yield validated_df
    finally:
        validated_df.unpersist()


def get_rejected_records(records: DataFrame, layout: TableSchema) -> DataFrame:
    """Return ``(table_name, file_name, line_text, reason)`` for invalid ``records``, reporting the first failed check."""
    reason = (
        when(~_all_fields_match(layout, lambda _: _ANY_FIELD), "field_count")
        .when(~_all_fields_match(layout, _type_pattern), "bad_value")
        .when(~_all_fields_match(layout, _with_required_check), "missing_required")
        .otherwise("too_long")
    )
    invalid_df = records.filter(~_is_valid_record(records, layout))
    return invalid_df.select(
        lit(layout.name).alias("table_name"),
        "file_name",
        "line_text",
        reason.alias("reason"),
    )


def parse_valid_records(
    records: DataFrame, layout: TableSchema, passthrough_columns: Sequence[str] = ()
) -> DataFrame:
    """Parse valid ``records`` into the table's typed columns, followed by ``passthrough_columns``."""
    quoted_fields = regexp_extract_all(
        _line_with_trailing_comma(), lit(f"({_ANY_FIELD}),"), 1
    )
    fields = when(col("line_text").contains('"'), quoted_fields).otherwise(
        split("line_text", ",")
    )
    valid_df = records.filter(_is_valid_record(records, layout)).select(
        fields.alias("fields"), *passthrough_columns
    )
    parse_exprs = [
        _parse_field_sql(f"fields[{position}]", field)
        for position, field in enumerate(layout.fields)
    ]
    return valid_df.selectExpr(*parse_exprs, *passthrough_columns).toDF(
        *layout.columns, *passthrough_columns
    )


def _parse_field_sql(raw: str, field: Field) -> str:
    """Build SQL that parses a valid field. In non-text columns, both null markers fail the cast and become null."""
    unquoted = f"""btrim({raw}, '"')"""
    if field.kind == "time":
        hours, minutes, seconds = (
            f"try_cast(substr({unquoted}, {start}, 2) AS int)" for start in (1, 4, 7)
        )
        return f"{hours} * 3600 + {minutes} * 60 + {seconds}"
    if field.kind != "text":
        return f"try_cast({unquoted} AS {field.data_type.simpleString()})"
    return f"""CASE WHEN {raw} IN ('', '""', 'NULL', '"NULL"') THEN NULL
                    WHEN startswith({raw}, '"') THEN replace(substr({raw}, 2, length({raw}) - 2), '""', '"')
                    ELSE {raw} END"""
