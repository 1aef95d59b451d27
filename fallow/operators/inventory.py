"""Find account references across tables and compare snapshots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from fallow.operators.id_set import IdSet
from fallow.session import create_local_dataframe, union_all
from fallow.sources.schemas import (
    ACCOUNT_COLUMNS,
    AGENT_COLUMNS,
    DEPENDENT_TABLES,
    IMPORT_SESSIONS,
    ITEMS,
    LINKED,
    PICKUPS,
    get_matching_columns,
    source_table_column,
)
from fallow.sources.snapshot import Snapshot


def account_cells(df: DataFrame, table: str) -> DataFrame:
    """Unpivot non-null account columns to ``table_name``, ``row_id``, ``column_name``, ``user_id``.

    Items have no id, so their bucket is used as ``row_id``.
    """
    id_columns = [
        source_table_column(table).alias("table_name"),
        col("bucket" if table == ITEMS else "id").alias("row_id"),
    ]
    account_columns = get_matching_columns(table, ACCOUNT_COLUMNS)
    return (
        df.select(*id_columns, *account_columns)
        .unpivot(["table_name", "row_id"], account_columns, "column_name", "user_id")
        .filter("user_id IS NOT NULL")
    )


def count_agent_references(tables: Snapshot) -> DataFrame:
    """Count the ``cells`` that reference each ``user_id`` as a handler or owner."""
    references_df = union_all(
        account_cells(tables[table], table) for table in DEPENDENT_TABLES
    )
    agent_refs = references_df.filter(col("column_name").isin(*AGENT_COLUMNS))
    return agent_refs.groupBy("user_id").agg(count("*").alias("cells"))


def find_residual_references(tables: Snapshot, erased_ids: IdSet) -> DataFrame:
    """Return references to erased accounts that still need cleanup, each with its ``remedy``."""
    references_df = union_all(
        account_cells(tables[table], table) for table in DEPENDENT_TABLES
    )
    table = col("table_name")
    column = col("column_name")
    is_exempt = (table == PICKUPS) & (column == "patron")
    should_reassign = column.isin(*AGENT_COLUMNS) | (
        (table == IMPORT_SESSIONS) & (column == "usr")
    )
    remedy = when(should_reassign, "reassign").otherwise("delete")
    return erased_ids.keep(references_df.filter(~is_exempt), "user_id").withColumn(
        "remedy", remedy
    )


def count_rows(
    before: Snapshot, after: Snapshot, table_names: Sequence[str], changed_df: DataFrame
) -> DataFrame:
    """Return ``rows_before``, ``rows_after`` and ``rows_changed`` for each source table.

    ``changed_df`` contains one row, with its ``table_name``, for every changed row.
    """
    tagged_dfs = [
        snapshot[table].select(
            source_table_column(table).alias("table_name"), lit(True).alias(tag)
        )
        for tag, snapshot in (("before", before), ("after", after))
        for table in table_names
    ]
    placeholder_rows = [(table,) for table in table_names if table != LINKED]
    tagged_dfs.append(
        create_local_dataframe(before.spark, placeholder_rows, "table_name string")
    )
    return (
        union_all([*tagged_dfs, changed_df.selectExpr("table_name", "true AS changed")])
        .groupBy("table_name")
        .agg(
            *(count(tag).alias(f"rows_{tag}") for tag in ("before", "after", "changed"))
        )
    )


def find_changed_rows(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the distinct keys found in both :func:`row_digests` results with different digests."""
    return (
        union_all([before.withColumnRenamed("digest", "old"), after])
        .groupBy("table_name", "id")
        .agg((F.max("old") != F.max("digest")).alias("differs"))
        .filter("differs")
    )


def row_digests(df: DataFrame, table: str, *extra_columns: Column) -> DataFrame:
    """Select ``table_name``, ``id``, a 64-bit ``digest`` of the full row, and ``extra_columns``."""
    # xxhash64 skips nulls, so include a null indicator for each column.
    hash_inputs = ", ".join(f"`{name}`, `{name}` IS NULL" for name in df.columns)
    digest = expr(f"xxhash64({hash_inputs}) AS digest")
    return df.select(
        source_table_column(table).alias("table_name"), "id", digest, *extra_columns
    )
