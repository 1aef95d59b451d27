"""Jobs that ingest and validate a snapshot of the account database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when

from fallow.session import create_local_dataframe, run_concurrently, union_all
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import (
    ALL_TABLES,
    COLUMNS,
    LINKED,
    FOREIGN_KEY_TABLES,
    STATE_TABLES,
)
from fallow.sources.snapshot import Source, open_snapshot


def load_snapshot(
    spark: SparkSession, source: Source, output: str | None = None
) -> DataFrame:
    """Validate every table against its schema and write it, with one folder per source table.

    Nothing is written unless all tables pass. The output can be the source of any other job.
    linked_record is partitioned by source table, so jobs read only the partitions they need.
    Returns the row count and key range of each dataset, read back from the written files.
    """
    tables = open_snapshot(spark, source, *ALL_TABLES)
    run = RunFolder.start(spark, output, "load_snapshot", source=tables)

    def load_table(table: str) -> DataFrame:
        partitioned = table == LINKED
        written = run.store(
            table, lambda: tables[table], ("source_table",) if partitioned else ()
        )
        # Empty partition values are read back as null. source_table is never null, so restore ''.
        name_expr = "coalesce(source_table, '')" if partitioned else f"'{table}'"
        key = next(iter(COLUMNS[table]))
        return written.selectExpr(
            f"'{table}' AS input_table",
            f"{name_expr} AS table_name",
            f"{key} AS key",
            "true AS is_row",
        )

    placeholder_rows = [(table, table) for table in ALL_TABLES if table != LINKED]
    datasets = create_local_dataframe(
        spark, placeholder_rows, "input_table string, table_name string"
    )
    rows = union_all([*run_concurrently(spark, load_table, ALL_TABLES), datasets])
    run.mark_complete()
    return rows.groupBy("input_table", "table_name").agg(
        count("is_row").alias("row_count"),
        F.min("key").alias("min_key"),
        F.max("key").alias("max_key"),
    )


def dangling_references(spark: SparkSession, source: Source) -> DataFrame:
    """Count the values in each foreign key column that have no match in the referenced table.

    Erasure relies on referential integrity, which a database enforces but files do not.
    """
    tables = open_snapshot(spark, source, *STATE_TABLES)
    checks = [
        (t, c, FOREIGN_KEY_TABLES[c])
        for t in STATE_TABLES
        for c in COLUMNS[t]
        if c in FOREIGN_KEY_TABLES
    ]
    ref_tables = sorted(set(FOREIGN_KEY_TABLES.values()))

    # Encode checks and tables as integers rather than names to reduce shuffle size.
    def extract_foreign_keys(table: str) -> DataFrame:
        structs = [
            f"struct({check_id} AS check, {ref_tables.index(ref_table)} AS target, {column} AS id)"
            for check_id, (input_table, column, ref_table) in enumerate(checks)
            if input_table == table
        ]
        return tables[table].selectExpr(f"inline(array({', '.join(structs)}))")

    foreign_keys = union_all(map(extract_foreign_keys, STATE_TABLES)).filter(
        "id IS NOT NULL"
    )
    primary_keys = union_all(
        tables[table].selectExpr(f"{table_id} AS target", "id", "true AS known")
        for table_id, table in enumerate(ref_tables)
    )
    is_dangling = col("known").isNull()
    findings = (
        foreign_keys.groupBy("check", "target", "id")
        .count()
        .join(primary_keys, ["target", "id"], "left")
        .groupBy("check")
        .agg(
            F.sum("count").alias("filled_rows"),
            F.sum(when(is_dangling, col("count"))).alias("dangling_rows"),
            count_if(is_dangling).alias("dangling_ids"),
        )
    )
    checks_df = create_local_dataframe(
        spark,
        [(check_id, *check) for check_id, check in enumerate(checks)],
        "check int, input_table string, column_name string, ref_table string",
    )
    return checks_df.join(findings, "check", "left").drop("check").fillna(0)
