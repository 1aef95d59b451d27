"""Jobs that audit and redact personal data the erasure rules miss, and keep anonymized statistics."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from fallow.operators import aging, guards
from fallow.operators.anonymize import QUASI_IDENTIFIERS, coarsen
from fallow.operators.buckets import bucket_targets, target_ids
from fallow.operators.mentions import count_email_mentions
from fallow.session import materialize, union_all
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESSES,
    BUCKETS,
    GROUPS,
    ITEMS,
    LINKED,
    LOAN_SITES,
    LOANS,
    NOTICE_TIMES,
    NOTICES,
    UNITS,
)
from fallow.sources.snapshot import Snapshot, Source, open_snapshot


def personal_data_mentions(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Find the bucket members' email addresses in notices, messages and notes.

    A mention is a whole-word match, ignoring ASCII case. The erasure rules match on account
    columns, so they miss text that mentions one account but belongs to another.
    """
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS, LINKED)
    members = bucket_targets(tables, campaign).keep(tables[ACCOUNTS], "id")
    return count_email_mentions(tables[LINKED], members)


def reidentification_risk(
    spark: SparkSession, source: Source, campaign: Campaign = DEFAULT_CAMPAIGN
) -> DataFrame:
    """Measure the k-anonymity of the bucket members before and after anonymization.

    Accounts with the same birth date, library and group form an equivalence class. The result
    counts the classes of each size, 'before' and 'after' those quasi-identifiers are generalized.
    """
    tables = open_snapshot(spark, source, UNITS, GROUPS, ACCOUNTS, BUCKETS, ITEMS)
    accounts = guards.resolve_targets(target_ids(tables, campaign), tables[ACCOUNTS])
    original_df = accounts.select(*QUASI_IDENTIFIERS)
    stages = {"before": original_df, "after": coarsen(original_df, tables)}
    return (
        union_all(df.withColumn("stage", lit(stage)) for stage, df in stages.items())
        .groupBy("stage", *QUASI_IDENTIFIERS)
        .agg(count("*").alias("class_size"))
        .groupBy("stage", "class_size")
        .agg(count("*").alias("classes"), F.sum("class_size").alias("accounts"))
    )


def age_loans(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    min_borrowers: int = 5,
) -> DataFrame:
    """Write anonymized statistics for the loans that the erasure will delete.

    Loans are grouped by start year and by the borrower's library, birth decade and city. Groups
    with fewer than ``min_borrowers`` borrowers have their city, then decade, then library
    suppressed, and are re-aggregated. Every loan is still counted exactly once.
    ``days_on_loan`` sums the durations of loans that have a start and a later finish.
    """
    tables = open_snapshot(spark, source, ACCOUNTS, ADDRESSES, LOANS, BUCKETS, ITEMS)
    return _write_loan_statistics(
        tables, campaign, output, min_borrowers, by_site=False
    )


def age_loans_by_site(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
    min_borrowers: int = 5,
) -> DataFrame:
    """Write the :func:`age_loans` statistics, grouped by lending library.

    This preserves each library's circulation totals. A loan without a site has a null library.
    """
    tables = open_snapshot(
        spark, source, ACCOUNTS, ADDRESSES, LOANS, LOAN_SITES, BUCKETS, ITEMS
    )
    return _write_loan_statistics(tables, campaign, output, min_borrowers, by_site=True)


def _write_loan_statistics(
    tables: Snapshot,
    campaign: Campaign,
    output: str | None,
    min_borrowers: int,
    by_site: bool,
) -> DataFrame:
    settings = {
        "campaign": campaign,
        "min_borrowers": min_borrowers,
        "by_site": by_site,
    }
    run = RunFolder.start(tables.spark, output, "age_loans", source=tables, **settings)

    def compute_statistics() -> DataFrame:
        purged = guards.purged_accounts(
            materialize(guards.bucket_outcomes(tables, campaign))
        )
        return aging.loan_statistics(tables, purged, min_borrowers, by_site)

    statistics = run.store("loan_statistics", compute_statistics)
    run.mark_complete()
    return statistics


def expire_event_output(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Remove the text of notices with no retained recipient, and write the updated table.

    Erasure reassigns a notice but leaves its text intact, so run this job first and overlay its
    output on the erasure's source. No rows are deleted. Returns the notices with the first
    matching ``disposition``:

    - 'no_text': there was no text to remove.
    - 'subject_listed': the recipient is a bucket member, whether or not the guards allow that
      account to be erased. The text is removed.
    - 'no_subject': the notice has no account, or was reassigned to the heir. The text is removed.
    - 'masked': the text is kept with email addresses masked, as they may belong to other people.
    - 'kept': the text is unchanged.
    """
    tables = open_snapshot(spark, source, BUCKETS, ITEMS, LINKED)
    run = RunFolder.start(
        spark, output, "expire_event_output", source=tables, campaign=campaign
    )
    return _write_notices(
        run,
        tables,
        lambda df: aging.classify_by_recipient(
            df, bucket_targets(tables, campaign), campaign
        ),
    )


def expire_old_notices(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Remove the text of notices older than the retention period, and write the updated table.

    Uses the retention period of the recipient's library, or the default if that is unknown.
    Works like :func:`expire_event_output`, but removes the text if a notice is 'undated' or
    'expired' (sent at or before the cutoff).
    """
    tables = open_snapshot(spark, source, UNITS, ACCOUNTS, LINKED, NOTICE_TIMES)
    run = RunFolder.start(
        spark, output, "expire_old_notices", source=tables, campaign=campaign
    )
    return _write_notices(
        run, tables, lambda df: aging.classify_by_age(df, tables, campaign)
    )


def _write_notices(
    run: RunFolder, tables: Snapshot, classify: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Write the redacted notices with their dispositions, then the table downstream jobs read."""
    is_stacked = not tables.layout.separate_sources
    notices = tables.source_rows(NOTICES) if is_stacked else tables[NOTICES]
    redacted_df = run.store(
        "dispositions", lambda: aging.redact_expired_messages(classify(notices))
    )
    if is_stacked:
        non_notice_df = tables[LINKED].filter(col("source_table") != NOTICES)
        run.store(
            LINKED, lambda: non_notice_df.unionByName(redacted_df.drop("disposition"))
        )
    else:
        run.store(NOTICES, lambda: redacted_df.drop("disposition"))
    run.mark_complete()
    return redacted_df.select("id", "context_user", "message", "disposition")
