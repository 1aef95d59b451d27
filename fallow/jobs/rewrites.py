"""Jobs that apply part of an erasure (one table or rule type), with bucket members as targets.

These jobs return DataFrames and write nothing. Use them to preview part of an erasure, or to
clean an external copy of a table. Address guards are not applied unless a job states otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from fallow.operators import rules
from fallow.operators.buckets import bucket_targets, listed_users
from fallow.operators.guards import compute_guard_flags
from fallow.operators.id_set import IdSet
from fallow.operators.rewrite import build_rewrite
from fallow.session import union_all
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources import schemas
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, BUCKETS, ITEMS, LINKED
from fallow.sources.snapshot import SchemaError, Source, open_snapshot


def erase_circulation(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Delete the targets' loans, and reassign loans they handled as staff to the heir account."""
    return _rewrite_table(spark, source, campaign, schemas.LOANS)


def erase_hold_requests(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Delete the targets' holds, and reassign those they placed, filled or cancelled for others."""
    return _rewrite_table(spark, source, campaign, schemas.HOLDS)


def reassign_copy_references(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Reassign the copies that the targets created or edited to the heir account."""
    return _rewrite_table(spark, source, campaign, schemas.COPIES)


def erase_addresses(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Delete the targets' addresses, skipping targets with an address that others reference."""
    tables = open_snapshot(spark, source, ACCOUNTS, ADDRESSES, BUCKETS, ITEMS)
    guard_flags = compute_guard_flags(
        listed_users(tables, campaign), tables[ACCOUNTS], tables[ADDRESSES]
    )
    unblocked_ids = guard_flags.filter("NOT referenced").select("user_id")
    return build_rewrite(
        tables[ADDRESSES], ADDRESSES, IdSet(unblocked_ids), campaign.heir
    ).result()


def deactivate_accounts(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Deactivate the target accounts and clear their card and address references."""
    accounts = _rewrite_table(spark, source, campaign, ACCOUNTS, [rules.DEACTIVATE])
    return accounts.select("id", "usrname", *rules.DEACTIVATE.values)


def reassign_references(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Reassign creator, editor, staff and owner references in linked tables to the heir account.

    Owners of named objects are handled separately by :func:`transfer_with_rename`.
    """
    linked = _rewrite_table(spark, source, campaign, LINKED, rules.REASSIGNMENTS)
    agent_columns = schemas.get_matching_columns(LINKED, schemas.AGENT_COLUMNS)
    return linked.select("source_table", "id", "usr", *agent_columns)


def clear_curbside_notes(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Clear the notes on the targets' pickup appointments, and keep the appointments."""
    linked = _rewrite_table(
        spark, source, campaign, LINKED, [rules.CLEAR_PICKUP_NOTES], schemas.PICKUPS
    )
    return linked.select(*schemas.get_declared_columns(schemas.PICKUPS))


def clear_columns(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    table: str = ADDRESSES,
    subject: str = "usr",
    columns: Sequence[str] = ("replaces",),
) -> DataFrame:
    """Set ``columns`` to null in the targets' rows of ``table``, and keep the rows.

    By default, clears the links from the targets' addresses to the older ones that they replace.
    """
    clear_rule = rules.Overwrite(subject, dict.fromkeys(columns))
    if not {subject, *columns} <= schemas.get_declared_columns(table).keys():
        raise SchemaError(f"{table} does not declare all of {[subject, *columns]}")
    return _rewrite_table(spark, source, campaign, table, [clear_rule])


def redact_messages(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Redact the targets' messages but keep the rows, and reassign those that they edited."""
    redaction_rules = rules.build_message_redaction_rules(campaign.as_of)
    linked = _rewrite_table(
        spark, source, campaign, LINKED, redaction_rules, schemas.MESSAGES
    )
    return linked.select(*schemas.get_declared_columns(schemas.MESSAGES))


def cascade_delete(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Delete the targets' bills and linked rows, and return the remaining rows."""
    tables = open_snapshot(spark, source, schemas.BILLS, LINKED, BUCKETS, ITEMS)
    targets = bucket_targets(tables, campaign)

    def apply_deletions(table: str) -> DataFrame:
        remaining_df = build_rewrite(
            tables[table], table, targets, campaign.heir, rules.DELETIONS
        ).result()
        subject = coalesce(
            *schemas.get_matching_columns(table, schemas.SUBJECT_COLUMNS)
        )
        table_name = schemas.source_table_column(table)
        return remaining_df.select(
            table_name.alias("table_name"), "id", subject.alias("subject")
        )

    return union_all(map(apply_deletions, (schemas.BILLS, LINKED)))


def transfer_with_rename(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Transfer the targets' lists, folders, queues and buckets to the heir under unique names."""
    tables = open_snapshot(spark, source, LINKED, BUCKETS, ITEMS)
    targets = bucket_targets(tables, campaign)
    named_objects = {
        BUCKETS: tables[BUCKETS],
        LINKED: tables.source_rows(*schemas.NAMED_SOURCES),
    }
    return union_all(
        build_rewrite(df, table, targets, campaign.heir, [rules.TRANSFER])
        .result()
        .select(
            schemas.source_table_column(table).alias("table_name"),
            "id",
            "owner",
            "name",
        )
        for table, df in named_objects.items()
    )


def _rewrite_table(
    spark: SparkSession,
    source: Source,
    campaign: Campaign,
    table: str,
    rule_set: Sequence[rules.Rule] = rules.STANDARD_RULES,
    source_table: str | None = None,
) -> DataFrame:
    tables = open_snapshot(spark, source, table, BUCKETS, ITEMS)
    df = tables.source_rows(source_table) if source_table else tables[table]
    return build_rewrite(
        df, table, bucket_targets(tables, campaign), campaign.heir, rule_set
    ).result()
