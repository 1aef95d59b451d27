"""Jobs that unblock an erasure or repair incomplete ones. The input is never modified."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit, when

from fallow.operators.address_release import (
    CHANGED_COLUMNS,
    apply_changes,
    plan_release_changes,
)
from fallow.operators.anonymize import anonymity_breaches, demanded_values
from fallow.operators.buckets import target_ids
from fallow.operators.guards import compute_guard_flags, resolve_targets
from fallow.operators.id_set import IdSet
from fallow.operators.inventory import find_residual_references
from fallow.operators.rules import REPAIR_RULES
from fallow.plans.erasure import OUTCOMES, Erasure, start_erasure, write_state
from fallow.session import materialize, union_all
from fallow.settings import DEFAULT_CAMPAIGN, Campaign
from fallow.sources.run_folder import RunFolder
from fallow.sources.schemas import ACCOUNTS, ADDRESSES, BUCKETS, ERASURE_TABLES, ITEMS
from fallow.sources.snapshot import Snapshot, Source, open_snapshot


def release_shared_addresses(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Resolve address conflicts that block bucket members, preserving retained accounts' addresses.

    The *targets* are the members that an erasure would act on. Changes are applied in this order:

    1. Reassign a target's shared address to the retained account with the lowest id that uses it.
    2. Clear a target's references to addresses that it doesn't own.
    3. Clear an address's ``replaces`` link if the replaced address still belongs to a target
       other than its own owner.

    Writes the account and address tables. With these overlaid on the source, the guards block no
    target. Returns every changed cell with its old and new value.
    """
    tables = open_snapshot(spark, source, ACCOUNTS, ADDRESSES, BUCKETS, ITEMS)
    settings = {"source": tables, "campaign": campaign}
    run = RunFolder.start(spark, output, "release_shared_addresses", **settings)
    targets = resolve_targets(target_ids(tables, campaign), tables[ACCOUNTS]).select(
        "id"
    )
    changes = run.store(
        "changes", lambda: plan_release_changes(tables, IdSet(materialize(targets)))
    )
    write_state(
        run,
        tables,
        list(CHANGED_COLUMNS),
        lambda name: apply_changes(tables[name], name, changes),
    )
    run.mark_complete()
    return changes


def repair_earlier_erasures(
    spark: SparkSession,
    source: Source,
    campaign: Campaign = DEFAULT_CAMPAIGN,
    output: str | None = None,
) -> DataFrame:
    """Repair incomplete erasures from earlier campaigns, and audit the written output.

    An account counts as erased if its username starts with its own id and the marker. It is
    ``blocked``, and skipped, if another account references one of its addresses. For the rest,
    all findings of ``erasure_leftovers`` and ``anonymization_audit`` are fixed, and pickup notes
    are cleared. Their username and creation time still record the date of the original erasure.

    Returns per-account counts of personal values and references, before and after the repair.
    """
    tables = open_snapshot(spark, source, *ERASURE_TABLES)
    run = start_erasure(
        tables, output, "repair_earlier_erasures", campaign, REPAIR_RULES
    )
    tombstone_prefix = concat("id", lit(f"-{campaign.marker}-"))
    is_erased = col("usrname").startswith(tombstone_prefix)
    erased_df = tables[ACCOUNTS].filter(
        is_erased & ~col("id").isin(campaign.protected_accounts)
    )
    guard_flags = compute_guard_flags(
        erased_df.selectExpr("id AS user_id"), tables[ACCOUNTS], tables[ADDRESSES]
    )
    outcomes = run.store(
        OUTCOMES, lambda: guard_flags.selectExpr("user_id", "referenced AS blocked")
    )
    targets = IdSet(outcomes.filter("NOT blocked").select("user_id"))
    erasure = Erasure(tables, targets, campaign, REPAIR_RULES)

    def repair_table(table: str) -> DataFrame:
        if table != ACCOUNTS:
            return erasure.next_state(table)
        updates = {
            name: when(col("_repair"), value).otherwise(col(name))
            for name, value in demanded_values(campaign).items()
        }
        return (
            targets.flag(tables[table], {"id": "_repair"})
            .withColumns(updates)
            .drop("_repair")
        )

    repaired_tables = write_state(run, tables, ERASURE_TABLES, repair_table)
    audit = run.store(
        "audit", lambda: _audit_erasure(outcomes, tables, repaired_tables, campaign)
    )
    run.mark_complete()
    return audit


def _audit_erasure(
    outcomes: DataFrame, before: Snapshot, after: Snapshot, campaign: Campaign
) -> DataFrame:
    audited_ids = IdSet(outcomes.select("user_id"))
    findings = {}
    for stage, snapshot in (("before", before), ("after", after)):
        accounts = audited_ids.keep(snapshot[ACCOUNTS], "id")
        findings[f"values_{stage}"] = anonymity_breaches(accounts, campaign)
        findings[f"references_{stage}"] = find_residual_references(
            snapshot, audited_ids
        )
    flag_dfs = (
        df.select("user_id", lit(True).alias(name)) for name, df in findings.items()
    )
    return (
        union_all([outcomes, *flag_dfs])
        .groupBy("user_id")
        .agg(
            F.max("blocked").alias("blocked"),
            *(count(name).alias(name) for name in findings),
        )
    )
