"""Generate and parse SQL scripts for running a campaign directly in the database."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    expr,
    lit,
    octet_length,
    sort_array,
    when,
)

from fallow.functions.statements import (
    ADD_MEMBER_SQL,
    CREATE_BUCKET_SQL,
    DELETE_BUCKET_SQL,
    ERASE_ACCOUNT_SQL,
    extract_field,
    quote_literal,
    render,
    split_statements,
)
from fallow.operators.buckets import bucket_name, campaign_buckets, campaign_items
from fallow.operators.guards import exclude_address_sharers
from fallow.operators.lookup import Lookup
from fallow.operators.ordering import add_running_total
from fallow.session import get_shuffle_partitions
from fallow.settings import Campaign
from fallow.sources.schemas import ACCOUNTS
from fallow.sources.snapshot import Snapshot

SCRIPT_COLUMNS = ("create_bucket_statement", "insert_user_statements")


def _bucket_fields(campaign: Campaign) -> dict[str, Column]:
    return {
        "library": col("home_ou"),
        "owner": lit(campaign.bucket_owner),
        "name": quote_literal(bucket_name(campaign)),
    }


def create_bucket_statements(eligible: DataFrame, campaign: Campaign) -> DataFrame:
    """Build one create-bucket ``statement`` per ``library_id`` with an eligible account."""
    statement = render(CREATE_BUCKET_SQL, **_bucket_fields(campaign)).alias("statement")
    libraries = eligible.select("home_ou", "shortname").distinct()
    return libraries.select(col("home_ou").alias("library_id"), statement)


def build_add_member_statements(eligible: DataFrame, campaign: Campaign) -> DataFrame:
    """Build one add-member ``statement`` per eligible ``patron_id``."""
    statement = render(
        ADD_MEMBER_SQL, account=col("patron_id"), **_bucket_fields(campaign)
    )
    library_id = col("home_ou").alias("library_id")
    return eligible.select(library_id, "patron_id", statement.alias("statement"))


def build_erase_account_statements(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Build one erase ``statement`` per campaign bucket item whose ``user_id`` shares no address."""
    items = exclude_address_sharers(
        campaign_items(tables, campaign).select("user_id"), tables[ACCOUNTS]
    )
    statement = render(
        ERASE_ACCOUNT_SQL, account=col("user_id"), heir=lit(campaign.heir)
    )
    return items.withColumn("statement", statement)


def build_delete_bucket_statements(tables: Snapshot, campaign: Campaign) -> DataFrame:
    """Build one delete-bucket ``statement`` per campaign ``bucket_id``."""
    statement = render(DELETE_BUCKET_SQL, bucket=col("id")).alias("statement")
    return campaign_buckets(tables, campaign).select(
        col("id").alias("bucket_id"), statement
    )


def member_statement_bytes(campaign: Campaign) -> Column:
    """Return the size in bytes of an eligible account's statement, including the newline."""
    statement = render(
        ADD_MEMBER_SQL, account=col("patron_id"), **_bucket_fields(campaign)
    )
    return octet_length(statement) + 1


def add_page_numbers(eligible: DataFrame, page_size: int) -> DataFrame:
    """Add a 1-based ``page`` number within each library, ordered by ascending account ID."""
    numbered = add_running_total(eligible, ["home_ou"], ["patron_id"], lit(1), "place")
    return numbered.withColumn("page", expr(f"int((place - 1) div {page_size:d} + 1)"))


def build_script_pages(paged_accounts: DataFrame, campaign: Campaign) -> DataFrame:
    """Build one staging script row per library and ``page`` of eligible accounts.

    Only account IDs are shuffled and collected. The surrounding SQL is constant within a
    library, so it is added after the aggregation, as the delimiter between IDs.
    """
    fields = _bucket_fields(campaign)
    prefix, suffix = (
        render(part, **fields) for part in ADD_MEMBER_SQL.split("{account}")
    )
    account_ids = sort_array(collect_list("patron_id")).cast("array<string>")
    delimiter = concat(suffix, lit("\n"), prefix)
    member_sql = concat(
        prefix, call_function("array_join", col("accounts"), delimiter), suffix
    )
    # The SQL is far larger than the IDs, so partitions must not be coalesced based on shuffle size.
    return (
        paged_accounts.repartition(
            get_shuffle_partitions(paged_accounts.sparkSession), "home_ou", "page"
        )
        .groupBy("home_ou", "shortname", "page")
        .agg(account_ids.alias("accounts"))
        .select(
            col("home_ou").alias("library_id"),
            "page",
            when(col("page") == 1, render(CREATE_BUCKET_SQL, **fields)).alias(
                SCRIPT_COLUMNS[0]
            ),
            member_sql.alias(SCRIPT_COLUMNS[1]),
        )
    )


def parse_script(script: DataFrame) -> DataFrame:
    """Parse a staging script's two text columns into one row of field values per statement.

    ``form`` is 'bucket' or 'member'. If a statement matches neither template, ``form`` is null and
    the raw text is kept in ``unrecognized``.
    """
    cells = script.select(explode(array(*SCRIPT_COLUMNS)).alias("text"))
    statements = cells.select(explode(split_statements(col("text"))).alias("statement"))
    # One cell holds all of a library's statements, so repartition before parsing to avoid skew.
    statements = statements.repartition(
        get_shuffle_partitions(script.sparkSession), "statement"
    )

    def parse_field(name: str, *templates: str) -> Column:
        return coalesce(
            *(extract_field(template, col("statement"), name) for template in templates)
        )

    parsed = statements.withColumns(
        {
            "library_id": parse_field("library", ADD_MEMBER_SQL, CREATE_BUCKET_SQL),
            "bucket_name": parse_field("name", ADD_MEMBER_SQL, CREATE_BUCKET_SQL),
            "patron_id": parse_field("account", ADD_MEMBER_SQL),
            "bucket_owner": parse_field("owner", CREATE_BUCKET_SQL),
        }
    )
    statement_type = expr("""
        CASE WHEN library_id IS NULL THEN NULL
             WHEN patron_id IS NOT NULL THEN 'member'
             WHEN bucket_owner IS NOT NULL THEN 'bucket'
        END
    """)
    unrecognized = when(statement_type.isNull(), col("statement"))
    return parsed.withColumns(
        {"form": statement_type, "unrecognized": unrecognized}
    ).drop("statement")


def extract_script_memberships(parsed: DataFrame) -> DataFrame:
    """Return the membership each add-member statement would create, with its bucket's owner."""
    bucket_key = ["library_id", "bucket_name"]
    bucket_statements = parsed.filter("form = 'bucket'")
    owners = bucket_statements.groupBy(bucket_key).agg(
        F.min("bucket_owner").alias("bucket_owner")
    )
    members = parsed.filter("form = 'member'").select("patron_id", *bucket_key)
    return Lookup(owners, *bucket_key).join(members, *bucket_key, how="left")
