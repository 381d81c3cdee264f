"""Lossless CSV I/O: whitespace, quotes, backslashes, line breaks and empty strings all survive a round trip."""

from __future__ import annotations

import csv
from collections.abc import Collection

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, from_csv, left, length, lit, struct, when
from pyspark.sql.types import StructField, StructType

from dealscope.functions.sql import case_when, literal, is_in, quoted
from dealscope.sources.csv_records import CsvFiles, merge_fragments
from dealscope.sources.files import Location
from dealscope.sources.scratch import materialize

# RFC 4180 with a header row: a quote inside a field is doubled, and a backslash is an ordinary character.
DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Candidate types for inference, narrowest first, and the formats that cast to them losslessly.
# Spark's own inference would read the code 007 as 7, the version 1.10 as 1.1 and the string 1d as 1.0.
INFERRED_TYPES = ("bigint", "double", "date", "timestamp_ntz", "boolean")
SHORT_INTEGER_PATTERN = r"^(0|-?[1-9]\d{0,14})\z"
LONG_INTEGER_PATTERN = r"^-?[1-9]\d{15,17}\z"
SHORT_DECIMAL_PATTERN = r"^-?(?=.{3,16}\z)(0|[1-9]\d*)\.(0|\d*[1-9])\z"
DATE_PATTERN = r"^\d{4}-\d\d-\d\d\z"
TIMESTAMP_PATTERN = r"^\d{4}-\d\d-\d\d[ T]\d\d:\d\d:\d\d(\.\d{1,6})?\z"
BOOLEAN_LITERALS = ("true", "false", "True", "False", "TRUE", "FALSE")

# With a null sentinel that never occurs in data, an empty field reads as null and a quoted one as an empty string.
_STRICT_OPTIONS = {**DIALECT, "mode": "FAILFAST", "nullValue": "\ufffe\uffff"}


def write_csv(df: DataFrame, output_dir: Location) -> None:
    """Write CSV files with uppercase headers to a new directory."""
    renamed_df = df.toDF(*(name.upper() for name in df.columns))
    renamed_df.write.options(
        **DIALECT, timestampNTZFormat="yyyy-MM-dd HH:mm:ss.SSSSSS"
    ).csv(output_dir.uri)


def read_csv(source: Location, schema: str | None = None) -> DataFrame:
    """Read a CSV file or directory with lowercase column names. Columns are strings unless a schema is given.

    LF and CRLF line endings may be mixed. A malformed row or a header mismatch (ignoring case) fails the read
    rather than yielding nulls. Files of any size are split across tasks and parsed once into a scratch table.
    """
    files = CsvFiles.scan(source)
    declared_schema = StructType.fromDDL(schema) if schema else None
    headers = {
        file: _parse_header(header, file) for file, header in files.headers.items()
    }
    columns = (
        declared_schema.names if declared_schema else next(iter(headers.values()), None)
    )
    if not columns:
        raise ValueError(f"there is no header in {source.uri}")
    if mismatched_files := [
        file for file, header in headers.items() if header != columns
    ]:
        raise ValueError(
            f"{mismatched_files[0]} has the columns {headers[mismatched_files[0]]} instead of {columns}"
        )

    parsed_df = materialize(
        files.pieces().select(_parse_fields(len(columns)), "fragment"), "csv"
    )
    records_df = parsed_df.select("fields")
    if any(files.starts_inside.values()):
        reassembled_df = merge_fragments(
            parsed_df.filter("fragment IS NOT NULL").select("fragment.*")
        )
        records_df = records_df.union(
            reassembled_df.filter("NOT is_header").select(_parse_fields(len(columns)))
        )
    raw_df = records_df.filter("fields IS NOT NULL").select("fields.*").toDF(*columns)
    return (
        raw_df.selectExpr(*map(_strict_cast_sql, declared_schema))
        if declared_schema
        else raw_df
    )


def with_inferred_types(df: DataFrame, exclude: Collection[str] = ()) -> DataFrame:
    """Cast each column not in ``exclude`` to the narrowest type that fits all its values, inferred in one scan."""
    columns = [name for name in df.columns if name not in exclude]
    mask_exprs = (
        f"coalesce(bit_and({_compatible_types_sql(quoted(name))}), 0)"
        for name in columns
    )
    type_masks = df.selectExpr(*mask_exprs).first() if columns else []
    dtypes = (
        next((dtype for dtype in INFERRED_TYPES if mask & _type_mask(dtype)), "string")
        for mask in type_masks
    )
    return df.withColumns(
        {
            name: col(quoted(name)).try_cast(dtype)
            for name, dtype in zip(columns, dtypes)
        }
    )


def _parse_header(header: bytes, file: str) -> list[str]:
    try:
        [names] = csv.reader([header.decode()])
    except csv.Error as exc:
        raise ValueError(
            f"the header of {file} cannot be read; do its lines end in LF or CRLF?"
        ) from exc
    return [name.lower() or f"_c{position}" for position, name in enumerate(names)]


def _parse_fields(num_columns: int) -> Column:
    """Parse ``record`` into a struct of strings. A blank line gives null, or a null field in a single-column file."""
    record = col("record").cast("string")
    text = when(record.endswith("\r"), left(record, length(record) - 1)).otherwise(
        record
    )
    names = [f"_{position}" for position in range(num_columns)]
    blank_row = when(
        (text == "") & lit(num_columns == 1),
        struct(*(lit(None).alias(name) for name in names)),
    )
    parsed = from_csv(
        text, ", ".join(f"{name} string" for name in names), _STRICT_OPTIONS
    )
    return when(text != "", parsed).otherwise(blank_row).alias("fields")


def _strict_cast_sql(field: StructField) -> str:
    column = quoted(field.name)
    dtype = field.dataType.simpleString()
    error_expr = f"raise_error({literal(f'{field.name} is not of the type {dtype}: ')} || {column})"
    return f"coalesce(try_cast({column} AS {dtype}), IF({column} != '', {error_expr}, NULL)) AS {column}"


def _type_mask(*dtypes: str) -> int:
    return sum(1 << INFERRED_TYPES.index(dtype) for dtype in dtypes)


def _compatible_types_sql(value: str) -> str:
    """Build SQL for the bitmask of a value's compatible types. Strings that sort after the digits skip the regexes."""
    return case_when(
        [
            (f"{value} IS NULL OR {value} = ''", None),
            (is_in(value, BOOLEAN_LITERALS), _type_mask("boolean")),
            (f"{value} >= ':'", 0),
            (
                f"{value} RLIKE {literal(SHORT_INTEGER_PATTERN)}",
                _type_mask("bigint", "double"),
            ),
            (
                f"{value} RLIKE {literal(DATE_PATTERN)} AND try_cast({value} AS DATE) IS NOT NULL",
                _type_mask("date"),
            ),
            (f"{value} RLIKE {literal(SHORT_DECIMAL_PATTERN)}", _type_mask("double")),
            (f"string(try_cast({value} AS DOUBLE)) = {value}", _type_mask("double")),
            (f"{value} RLIKE {literal(LONG_INTEGER_PATTERN)}", _type_mask("bigint")),
            (
                f"{value} RLIKE {literal(TIMESTAMP_PATTERN)} AND try_cast({value} AS TIMESTAMP_NTZ) IS NOT NULL",
                _type_mask("timestamp_ntz"),
            ),
        ],
        0,
    )
