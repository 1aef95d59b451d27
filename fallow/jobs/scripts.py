"""Jobs that generate campaign SQL for a database administrator to run. No tables are modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from fallow.operators import scripts
from fallow.operators.eligibility import eligible_accounts
from fallow.plans.scripts import write_phases
from fallow.session import materialize, materialize_with_metrics
from fallow.settings import DEFAULT_CAMPAIGN, Campaign, CampaignError
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, BUCKETS, ITEMS, SELECTION_TABLES
from fallow.sources.snapshot import Source, open_snapshot

# Maximum size of a single string value, minus headroom for the rest of the row.
MAX_SCRIPT_BYTES = 2_000_000_000


def bucket_script(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    most_bytes: int = MAX_SCRIPT_BYTES,
) -> DataFrame:
    """Return one row per library with the SQL script that creates and populates its review bucket.

    Fails before building any script if one would exceed ``most_bytes`` (roughly ten million
    accounts by default). :func:`bucket_script_pages` has no such limit.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    total_bytes = F.sum(scripts.member_statement_bytes(campaign))
    eligible, metrics = materialize_with_metrics(
        eligible_accounts(tables, campaign), size=total_bytes
    )
    if (metrics["size"] or 0) > most_bytes:
        script_sizes = eligible.groupBy("home_ou").agg(total_bytes.alias("size"))
        if oversized := script_sizes.filter(col("size") > most_bytes).first():
            raise CampaignError(
                f"the script of library {oversized['home_ou']} would take {oversized['size']}"
                " bytes, which is too much for one text; use bucket_script_pages"
            )
    return scripts.build_script_pages(
        eligible.withColumn("page", lit(1)), campaign
    ).drop("page")


def bucket_script_pages(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    page_size: int = 100,
) -> DataFrame:
    """Return each library's staging script in pages of ``page_size`` accounts, by ascending id.

    There is one row per ``library_id`` and ``page``, and page 1 creates the bucket. Each
    library's pages are built in parallel across tasks.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    eligible = materialize(eligible_accounts(tables, campaign))
    return scripts.build_script_pages(
        scripts.add_page_numbers(eligible, page_size), campaign
    )


def export_staging_script(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Write the staging SQL to text files: ``phase-1`` creates buckets, ``phase-2`` populates them.

    Libraries without a short name are skipped. Returns the statements that were written.
    """
    tables = open_snapshot(spark, source, *SELECTION_TABLES)
    run = RunFolder.start(
        spark, output, "export_staging_script", source=tables, campaign=campaign
    )
    eligible = materialize(
        eligible_accounts(tables, campaign).filter("shortname IS NOT NULL")
    )
    bucket_statements = scripts.create_bucket_statements(eligible, campaign)
    member_statements = scripts.build_add_member_statements(eligible, campaign)
    return write_phases(
        run,
        [
            bucket_statements.selectExpr(
                "library_id AS subject_id", "library_id", "statement"
            ),
            member_statements.selectExpr(
                "patron_id AS subject_id", "library_id", "statement"
            ),
        ],
    )


def export_purge_script(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Write the erasure SQL to text files: ``phase-1`` erases accounts, ``phase-2`` drops buckets.

    Generates one call per item whose account has no shared address. The script reflects the
    current bucket contents, so it includes any protected account that was added to a bucket.
    Returns the statements, with a null statement for each item without an account.
    """
    tables = open_snapshot(spark, source, ACCOUNTS, BUCKETS, ITEMS)
    run = RunFolder.start(
        spark, output, "export_purge_script", source=tables, campaign=campaign
    )
    erase_statements = materialize(
        scripts.build_erase_account_statements(tables, campaign)
    )
    delete_statements = scripts.build_delete_bucket_statements(tables, campaign)
    phases = [
        df.toDF("subject_id", "statement")
        for df in (erase_statements, delete_statements)
    ]
    return write_phases(run, phases)
