"""Validate an erasure by comparing the snapshots before and after it."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from fallow.operators.anonymize import anonymity_breaches
from fallow.operators.guards import address_references
from fallow.operators.id_set import IdSet
from fallow.operators.inventory import find_residual_references
from fallow.operators.mentions import count_email_mentions
from fallow.session import union_all
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, LINKED
from fallow.sources.snapshot import Snapshot


def find_erasure_violations(
    before: Snapshot,
    after: Snapshot,
    erased_ids: IdSet,
    campaign: Campaign = DEFAULT_CAMPAIGN,
) -> DataFrame:
    """Return ``table_name``, ``column_name`` and ``finding`` for each cell that fails a check."""
    breaches = anonymity_breaches(erased_ids.keep(after[ACCOUNTS], "id"), campaign)
    email_mentions = count_email_mentions(
        after[LINKED], erased_ids.keep(before[ACCOUNTS], "id")
    )
    email_cells = email_mentions.select("source_table", "column_name", "id").distinct()
    deleted_address_ids = IdSet(
        before[ADDRESSES].select("id").join(after[ADDRESSES], "id", "left_anti")
    )
    dangling_references = deleted_address_ids.keep(
        address_references(after), "address_id"
    )
    violations = {
        "still_mentioned": find_residual_references(after, erased_ids).select(
            "table_name", "column_name"
        ),
        "not_anonymous": breaches.select(lit(ACCOUNTS), "column_name"),
        "email_in_text": email_cells.drop("id"),
        "broken_pointer": dangling_references.select("ref_table", "ref_column"),
    }
    return union_all(
        cells.toDF("table_name", "column_name").withColumn("finding", lit(finding))
        for finding, cells in violations.items()
    )
