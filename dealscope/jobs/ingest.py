"""Ingest raw CSV exports into the bronze layer."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame

from dealscope.functions.sql import literal, quoted
from dealscope.operators.frames import union_by_name, summarise
from dealscope.session import map_concurrently
from dealscope.sources.csv_files import read_csv, with_inferred_types
from dealscope.sources.files import Location
from dealscope.sources.schemas import SCHEMAS, column_types, is_free_text
from dealscope.sources.scratch import working_space
from dealscope.sources.store import Store

logger = logging.getLogger(__name__)


def ingest_csv_folder(folder: str, store: Store) -> dict[str, DataFrame]:
    """Overwrite one bronze table for each ``<name>.csv`` in ``folder`` and return the tables by name.

    An export may be a single file or a folder of part files. Columns declared as strings in the CRM schemas remain
    strings; all other types are inferred. No data is cleaned or dropped.
    """
    exports = {}
    for export in Location(store.spark, folder).glob("[^_.]*.[cC][sS][vV]"):
        name = export.name.lower().removesuffix(".csv")
        if exports.setdefault(name, export) is not export:
            raise ValueError(
                f"{exports[name].uri} and {export.uri} would both load into the table {name}"
            )
    if not exports:
        raise FileNotFoundError(f"there are no CSV files in {folder}")

    def load_table(name: str) -> DataFrame:
        logger.info("loading %s into bronze.%s", exports[name].uri, name)
        declared_types = column_types(name) if name in SCHEMAS else {}
        string_columns = [
            column for column, dtype in declared_types.items() if dtype == "string"
        ]
        return store.table("bronze", name).replace(
            with_inferred_types(read_csv(exports[name]), string_columns)
        )

    with working_space(store.spark):
        return dict(zip(exports, map_concurrently(store.spark, load_table, exports)))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows, non-empty values and text characters per table and column, to reconcile a load with its source."""
    return union_by_name(_profile_table(name, df) for name, df in tables.items())


def _profile_table(name: str, df: DataFrame) -> DataFrame:
    stats_exprs = []
    for column, dtype in df.dtypes:
        value = quoted(column)
        filled_count = (
            f"count_if({value} != '')" if dtype == "string" else f"count({value})"
        )
        length = (
            f"coalesce(sum(length(string({value}))), 0)"
            if is_free_text(name, column, dtype)
            else "bigint(NULL)"
        )
        stats_exprs.append(
            f"struct({literal(column)}, '{dtype}', count(*), {filled_count}, {length})"
        )
    return summarise(df, figures=f"array({', '.join(stats_exprs)})").selectExpr(
        f"{literal(name)} AS table_name",
        "inline(figures) AS (column_name, inferred_type, row_count, filled_count, text_length)",
    )
