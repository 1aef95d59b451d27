"""Apply erasure rules to one table, handling all target accounts in a single pass."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, lit, posexplode, when, zeroifnull

from fallow.operators.heirs import HeirMapping
from fallow.operators.id_set import IdSet
from fallow.operators.lookup import Lookup
from fallow.operators.rules import (
    STANDARD_RULES,
    Delete,
    Overwrite,
    Rule,
    Transfer,
    get_rules_for_table,
)
from fallow.operators.transfer import transferred_name, compute_name_padding
from fallow.sources.schemas import get_primary_key, source_table_column


@dataclass(frozen=True)
class Rewrite:
    """The deletes and updates for a table, used to derive both its new state and its change log.

    Attributes:
        rows: The input rows, plus the helper columns referenced by the expressions below.
        deleted: A predicate that is true for deleted rows.
        updates: An expression for the new value of each column that may change.
    """

    table: str
    columns: list[str]
    rows: DataFrame
    deleted: Column
    updates: dict[str, Column]

    def result(self) -> DataFrame:
        """Return the table with the deletes and updates applied."""
        output_columns = (
            self.updates[c].alias(c) if c in self.updates else c for c in self.columns
        )
        return self.rows.filter(~self.deleted).select(*output_columns)

    def changes(self) -> DataFrame:
        """Return one change log row per deleted row or changed cell, without old or new values."""
        effects = {"*": when(self.deleted, "deleted")}
        for column, value in self.updates.items():
            effect = {"name": "renamed", "active": "deactivated"}.get(
                column, "reassigned"
            )
            is_changed = ~self.deleted & ~value.eqNullSafe(col(column))
            effects[column] = when(
                is_changed, when(value.isNull(), "cleared").otherwise(effect)
            )
        effect_columns = [f"effect_{position}" for position in range(len(effects))]
        row_effects = self.rows.select(
            source_table_column(self.table), "id", *effects.values()
        )
        return (
            row_effects.toDF("table_name", "row_id", *effect_columns)
            .select(
                "table_name",
                "row_id",
                posexplode(array(*effect_columns)).alias("slot", "effect"),
            )
            .filter("effect IS NOT NULL")
            .withColumn("slot", lit(list(effects))[col("slot")])
            .withColumnRenamed("slot", "column_name")
        )


def build_rewrite(
    df: DataFrame,
    table: str,
    targets: IdSet,
    heir: int | HeirMapping,
    rules: Sequence[Rule] = STANDARD_RULES,
) -> Rewrite:
    """Build the delete predicate and update expressions that apply ``rules`` to ``table``.

    ``heir`` is a single account ID or a per-target mapping. An heir must not also be a target.
    """
    table_rules = get_rules_for_table(table, rules)
    key = get_primary_key(table)
    flag_columns = {rule.column: f"_hit_{rule.column}" for rule, _ in table_rules}
    if isinstance(heir, HeirMapping) and flag_columns:
        heirs = {column: col(f"_heir_{column}") for column in flag_columns}
        flagged = heir.attach(
            df, {column: f"_heir_{column}" for column in flag_columns}, key
        )
        flagged = flagged.withColumns(
            {flag_columns[c]: heirs[c].isNotNull() for c in flag_columns}
        )
    else:
        heirs, flagged = dict.fromkeys(flag_columns, heir), targets.flag(
            df, flag_columns, key
        )

    is_deleted = lit(False)
    updates: dict[str, Column] = {}
    for rule, scope in table_rules:
        matches_rule = expr(f"{flag_columns[rule.column]} AND {scope}")
        if isinstance(rule, Delete):
            is_deleted |= matches_rule
            continue
        reassignment = {rule.column: heirs[rule.column]}
        new_values = dict(rule.values) if isinstance(rule, Overwrite) else reassignment
        if isinstance(rule, Transfer):
            paddings = compute_name_padding(
                df.filter(scope), rule.column, targets, heir, key[:-1]
            )
            padding_lookup = Lookup(paddings, *key)
            flagged = padding_lookup.join(
                flagged, *key, how="left", suffix="_added", unique=True
            )
            new_values["name"] = transferred_name(
                rule.column, zeroifnull("spaces_added")
            )
        for column, value in new_values.items():
            updates[column] = when(matches_rule, value).otherwise(
                updates.get(column, col(column))
            )
    return Rewrite(table, df.columns, flagged, is_deleted, updates)


def update_triggers(table: str, rules: Sequence[Rule] = STANDARD_RULES) -> Column:
    """Return an array column of the account IDs whose erasure would update the input row."""
    account_ids = (
        when(expr(scope), col(rule.column))
        for rule, scope in get_rules_for_table(table, rules)
        if not isinstance(rule, Delete)
    )
    return array(*account_ids).cast("array<bigint>")


def may_be_updated(
    table: str, heir: int, rules: Sequence[Rule] = STANDARD_RULES
) -> Column:
    """Return a predicate matching all updated rows of a rewritten table, with few false positives."""
    predicate = lit(False)
    for rule, _ in get_rules_for_table(table, rules):
        if not isinstance(rule, Delete):
            new_values = (
                rule.values if isinstance(rule, Overwrite) else {rule.column: heir}
            )
            for column, value in new_values.items():
                predicate |= col(column).eqNullSafe(value)
    return predicate
