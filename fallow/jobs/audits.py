"""Audits of erasure impact and of residual data from past erasures. No tables are modified."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    expr,
    inline,
    lit,
    nullif,
    spark_partition_id,
    struct,
)

from fallow.operators.anonymize import anonymity_breaches
from fallow.operators.buckets import bucket_targets, target_ids
from fallow.operators.eligibility import is_erased
from fallow.operators.id_set import IdSet
from fallow.operators.inventory import account_cells, find_residual_references
from fallow.operators.rewrite import build_rewrite
from fallow.session import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    get_shuffle_partitions,
    union_all,
)
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources import schemas
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, BUCKETS, DEPENDENT_TABLES, ITEMS, LINKED
from fallow.sources.snapshot import Source, open_snapshot


def erasure_footprint(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Count subject rows and agent references per bucket member and source table."""
    tables = open_snapshot(spark, source, *DEPENDENT_TABLES)

    def extract_refs(table: str) -> DataFrame:
        subjects = schemas.get_matching_columns(table, schemas.SUBJECT_COLUMNS)
        agents = schemas.get_matching_columns(table, schemas.AGENT_COLUMNS)
        # Deduplicate subject ids within a row so that the row counts once per subject.
        values = [
            reduce(nullif, subjects[:i], col(name)) for i, name in enumerate(subjects)
        ]
        structs = (
            struct(value.alias("user_id"), lit(i < len(subjects)).alias("is_subject"))
            for i, value in enumerate([*values, *map(col, agents)])
        )
        name = schemas.source_table_column(table).alias("table_name")
        return (
            tables[table]
            .select(name, inline(array(*structs)))
            .filter("user_id IS NOT NULL")
        )

    def count_refs(df: DataFrame) -> DataFrame:
        return df.groupBy("user_id", "table_name").agg(
            count_if("is_subject").alias("subject_rows"),
            count_if(~col("is_subject")).alias("agent_cells"),
        )

    targets = bucket_targets(tables, campaign)
    refs = union_all(map(extract_refs, DEPENDENT_TABLES))
    if targets.is_small:
        return count_refs(targets.keep(refs, "user_id"))
    # Filtering by a large target set requires a shuffle, so aggregate first to shuffle fewer rows.
    return count_refs(refs).join(targets.frame, "user_id", "left_semi")


def erasure_change_log(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Write and return a log of the row deletions and cell updates the erasure rules would make.

    The log contains no cell values, so it can be retained after the erasure. Items are excluded
    because they have no primary key.
    """
    tables = open_snapshot(spark, source, *schemas.ERASURE_TABLES)
    run = RunFolder.start(
        spark, output, "erasure_change_log", source=tables, campaign=campaign
    )
    targets = IdSet(materialize(target_ids(tables, campaign)))

    def get_changes(table: str) -> DataFrame:
        return build_rewrite(tables[table], table, targets, campaign.heir).changes()

    keyed_tables = [
        table for table in schemas.ERASURE_TABLES if schemas.get_primary_key(table)
    ]
    log = run.store(
        "change_log",
        lambda: union_all(run_concurrently(spark, get_changes, keyed_tables)),
    )
    run.mark_complete()
    return log


def erasure_leftovers(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find residual references to previously erased accounts, with a remediation for each."""
    tables = open_snapshot(spark, source, *schemas.ERASURE_TABLES)
    return find_residual_references(
        tables, IdSet(tables[ACCOUNTS].filter(is_erased(campaign)).select("id"))
    )


def anonymization_audit(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find columns in which previously erased accounts still hold personal data or privileges."""
    erased_accounts = open_snapshot(spark, source)[ACCOUNTS].filter(is_erased(campaign))
    return anonymity_breaches(erased_accounts, campaign)


def address_history_gap(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find address history rows where deleting by address id differs from deleting by owner.

    The standard rules delete by address id. Each row is labeled 'left_behind' or 'wrongly_deleted'
    according to how those rules treat it.
    """
    tables = open_snapshot(spark, source, LINKED, BUCKETS, ITEMS)
    history = tables.source_rows(schemas.ADDRESS_HISTORY).select(
        "id", "address_id", "usr"
    )
    flag_columns = {"address_id": "by_address", "usr": "by_owner"}
    finding_expr = "IF(by_owner, 'left_behind', 'wrongly_deleted') AS finding"
    return (
        bucket_targets(tables, campaign)
        .flag(history, flag_columns, ["id"])
        .filter("by_address <> by_owner")
        .selectExpr("id AS audit_id", "address_id", "usr", finding_expr)
    )


def approx_most_referenced_accounts(
    spark: SparkSession, source: Source, share: float = 0.005
) -> DataFrame:
    """Find the shared and system accounts whose erasure would rewrite much of the database.

    Returns every account with at least ``share`` of all references. A frequent-items sketch finds
    them in one pass without shuffling the references. Its error is less than a tenth of ``share``,
    so accounts just below the threshold may also be returned.
    """
    table_names = (schemas.COPIES, schemas.LOANS, schemas.HOLDS, schemas.BILLS, LINKED)
    tables = open_snapshot(spark, source, *table_names)
    references = union_all(account_cells(tables[table], table) for table in table_names)
    # A sketch's error is at most 3.5 / max_tracked of its rows, and any item outside its top k has
    # at most 1 / k of them. Build one sketch per shard so no single task has to merge them all.
    max_tracked = round(60 / share)
    k = round(25 / share)
    shards, metrics = materialize_with_metrics(
        references.withColumn(
            "shard", spark_partition_id() % get_shuffle_partitions(spark)
        )
        .groupBy("shard")
        .agg(
            expr(f"approx_top_k(user_id, {k}, {max_tracked}) AS top"),
            count("*").alias("n"),
        ),
        total=F.sum("n"),
    )
    total = lit(metrics["total"]).cast("bigint")
    return (
        shards.select(inline("top"))
        .groupBy(col("item").alias("user_id"))
        .agg(F.sum("count").alias("reference_count"), total.alias("total_references"))
        .filter(col("reference_count") >= 0.9 * share * total)
    )
