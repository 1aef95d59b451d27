"""Find account email addresses in free text.

Each text is tokenized once and the tokens are joined to the addresses, so the cost doesn't
depend on the number of addresses being searched for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, pmod, trim

from fallow.functions.personal import extract_email_tokens, ascii_lower
from fallow.operators.lookup import Lookup
from fallow.session import get_shuffle_partitions


def count_email_mentions(linked_df: DataFrame, accounts: DataFrame) -> DataFrame:
    """Count occurrences of each account's email in each message and note of ``linked_df``."""
    emails_df = accounts.filter(col("email").contains("@")).select(
        col("id").alias("user_id"), ascii_lower(trim("email")).alias("email")
    )
    email_lookup = Lookup(emails_df, "email")
    id_columns = ["source_table", "id", "column_name"]
    tokens_df = (
        linked_df.filter(col("message").contains("@") | col("notes").contains("@"))
        .unpivot(["source_table", "id"], ["message", "notes"], "column_name", "text")
        .select(*id_columns, explode(extract_email_tokens("text")).alias("email"))
    )

    def count_tokens(df: DataFrame) -> DataFrame:
        return df.groupBy(*id_columns, "email").agg(count("*").alias("mentions"))

    # Aggregate tokens before joining to accounts, since many accounts may share an email address.
    if email_lookup.is_small:
        matched_df = email_lookup.join(
            count_tokens(email_lookup.join(tokens_df, "email", how="left_semi")),
            "email",
        )
    else:
        matched_df = _sharded_email_join(count_tokens(tokens_df), email_lookup.frame)
    return matched_df.select(*id_columns, "user_id", "mentions")


def _sharded_email_join(tokens_df: DataFrame, emails_df: DataFrame) -> DataFrame:
    """Join on ``email``, sharding accounts to handle skew from shared placeholder addresses."""
    shard = pmod(F.hash("user_id"), lit(get_shuffle_partitions(tokens_df.sparkSession)))
    emails_df = emails_df.withColumn("shard", shard)
    replicated_tokens = Lookup(
        emails_df.select("email", "shard").distinct(), "email"
    ).join(tokens_df, "email")
    return Lookup(emails_df, "email", "shard").join(replicated_tokens, "email", "shard")
