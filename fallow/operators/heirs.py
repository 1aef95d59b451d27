"""Per-account erasure requests, each naming an heir that references are reassigned to."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, when

from fallow.operators.guards import PURGED, screen_accounts
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.sources.schemas import ACCOUNTS
from fallow.sources.snapshot import Snapshot

BAD_HEIR = "bad_heir"


class HeirMapping:
    """A mapping from ``user_id`` to ``heir_id``. The ``user_id`` values must be distinct."""

    def __init__(self, mapping_df: DataFrame):
        self._lookup = Lookup(mapping_df.select("user_id", "heir_id"), "user_id")

    def attach(
        self,
        df: DataFrame,
        heir_columns: Mapping[str, str],
        primary_key: Sequence[str] = (),
    ) -> DataFrame:
        """For each ``column: heir_column``, add the heir of the account in ``column``, or null.

        If a shuffle is required, passing ``primary_key`` ensures the table is shuffled only once.
        """
        if self._lookup.is_small or not primary_key or len(heir_columns) == 1:
            for column, heir_column in heir_columns.items():
                joined_df = self._lookup.join(
                    df, column, how="left", suffix=heir_column
                )
                df = joined_df.withColumnRenamed(f"heir_id{heir_column}", heir_column)
            return df
        exploded_df = df.select(
            *primary_key, posexplode(array(*heir_columns)).alias("_position", "_value")
        )
        heir_exprs = (
            F.max(when(col("_position") == position, col("heir_id"))).alias(heir_column)
            for position, heir_column in enumerate(heir_columns.values())
        )
        matched_df = self._lookup.join(
            exploded_df.filter("_value IS NOT NULL"), "_value"
        )
        return df.join(
            matched_df.groupBy(*primary_key).agg(*heir_exprs), list(primary_key), "left"
        )


def screen_requests(requests: DataFrame, tables: Snapshot) -> DataFrame:
    """Add a ``status`` to each request (a distinct ``user_id`` and its ``heir_id``).

    An heir must be an existing account that has no erasure request of its own.
    """
    heir_ids = requests.selectExpr("heir_id AS id").distinct()
    existing_heir_ids = heir_ids.join(tables[ACCOUNTS], "id", "left_semi")
    valid_heir_ids = IdSet(
        existing_heir_ids.join(requests.selectExpr("user_id AS id"), "id", "left_anti")
    )
    status = col("status")
    status = when((status == PURGED) & ~col("is_fit"), BAD_HEIR).otherwise(status)
    return (
        valid_heir_ids.flag(requests, {"heir_id": "is_fit"})
        .join(screen_accounts(requests, tables, guard_sharing=False), "user_id")
        .select("user_id", "heir_id", status.alias("status"))
    )
