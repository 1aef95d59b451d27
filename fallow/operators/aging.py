"""De-identify old loans and notices through aggregation and redaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    greatest,
    lit,
    struct,
    when,
)

from fallow.functions.dates import utc_date, utc_year
from fallow.functions.personal import mask_emails
from fallow.operators.eligibility import library_policy
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.session import materialize
from fallow.settings import Campaign
from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESSES,
    LOAN_SITES,
    LOANS,
    NOTICE_TIMES,
    UNITS,
)
from fallow.sources.snapshot import Snapshot


def loan_statistics(
    tables: Snapshot, borrowers: IdSet, min_borrowers: int, by_site: bool = False
) -> DataFrame:
    """Aggregate the loans of ``borrowers`` by year, library, birth decade and city.

    Groups with fewer than ``min_borrowers`` borrowers have their city, birth decade and library
    suppressed in turn. A loan is attributed to the borrower's home library, or to the lending
    library if ``by_site`` is set.
    """
    # Accounts that pass the guards share no address, so the address join cannot be skewed.
    accounts = borrowers.keep(tables[ACCOUNTS], "id").selectExpr(
        "id AS usr",
        "home_ou",
        "int(floor(year(dob), -1)) AS birth_decade",
        "coalesce(mailing_address, billing_address) AS id",
    )
    cities = accounts.join(tables[ADDRESSES].select("id", "city"), "id").select(
        "usr", "city"
    )
    loan_days = datediff(utc_date("xact_finish"), utc_date("xact_start"))
    loans = borrowers.keep(tables[LOANS], "usr")
    site_cols = []
    if by_site:
        sites = tables[LOAN_SITES].selectExpr("circ AS id", "circ_lib")
        site_cols = ["circ_lib"]
        loans = loans.select("id", "usr", "xact_start", "xact_finish").join(
            sites, "id", "left"
        )
    stats = materialize(
        loans.groupBy("usr", utc_year("xact_start").alias("loan_year"), *site_cols)
        .agg(
            count("*").alias("loans"),
            count_if(col("xact_finish").isNull()).alias("open_loans"),
            F.sum(greatest(loan_days, lit(0))).alias("days_on_loan"),
        )
        .join(accounts, "usr")
        .join(cities, "usr", "left")
        .withColumnRenamed("circ_lib" if by_site else "home_ou", "library_id")
    )
    group_cols = ["loan_year", "library_id", "birth_decade", "city"]
    borrower_count = count_distinct("usr").alias("borrowers")
    for dimension in reversed(group_cols[1:]):
        stats = stats.withColumn("group", struct(*group_cols))
        group_sizes = Lookup(stats.groupBy("group").agg(borrower_count), "group")
        value_or_null = when(col("borrowers") >= min_borrowers, col(dimension))
        stats = (
            group_sizes.join(stats, "group")
            .withColumn(dimension, value_or_null)
            .drop("borrowers")
        )
    sums = (F.sum(name).alias(name) for name in ("loans", "open_loans", "days_on_loan"))
    return stats.groupBy(group_cols).agg(borrower_count, *sums)


def classify_by_recipient(
    notices: DataFrame, listed_ids: IdSet, campaign: Campaign
) -> DataFrame:
    """Add a ``disposition`` column based on each notice's recipient."""
    recipient = col("context_user")
    reason = when(col("_is_listed"), "subject_listed").when(
        recipient.isNull() | recipient.isin(campaign.protected_accounts), "no_subject"
    )
    flagged = listed_ids.flag(notices, {"context_user": "_is_listed"})
    return flagged.select(*notices.columns, _disposition(reason))


def classify_by_age(
    notices: DataFrame, tables: Snapshot, campaign: Campaign
) -> DataFrame:
    """Add a ``disposition`` column based on the retention period of the recipient's library."""
    policies = Lookup(library_policy(tables[UNITS], campaign), "library_id")
    account_policies = policies.join(
        tables[ACCOUNTS].select("id", "home_ou"), "home_ou"
    )
    cutoffs = Lookup(account_policies.selectExpr("id", "cutoff AS _cutoff"), "id")
    sent_times = tables[NOTICE_TIMES].selectExpr("notice AS id", "sent_time AS _sent")
    enriched = cutoffs.join(notices, "context_user", how="left").join(
        sent_times, "id", "left"
    )
    cutoff = coalesce("_cutoff", lit(campaign.cutoff(campaign.default_years)))
    reason = when(col("_sent").isNull(), "undated").when(
        col("_sent") <= cutoff, "expired"
    )
    return enriched.select(*notices.columns, _disposition(reason))


def redact_expired_messages(classified_notices: DataFrame) -> DataFrame:
    """Null out, mask or keep each notice's ``message`` according to its ``disposition``."""
    is_retained = col("disposition").isin("masked", "kept")
    return classified_notices.withColumn(
        "message", when(is_retained, mask_emails("message"))
    )


def _disposition(removal_reason: Column) -> Column:
    message = col("message")
    default = when(message.contains("@"), "masked").otherwise("kept")
    no_text = when(message.isNull(), "no_text")
    return coalesce(no_text, removal_reason, default).alias("disposition")
