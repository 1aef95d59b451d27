"""Rules for deleting or updating the rows that reference an erased account.

A rule matches rows where its column contains a target account ID. It applies to every table with
that column, unless restricted by ``only`` or ``unless``. Source tables that no rule lists
explicitly are therefore still cleaned, based on their column names.

Deletes take precedence over updates, and every rule is evaluated against the original row, so the
result does not depend on the order of the rules or the targets.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import KW_ONLY, dataclass
from datetime import datetime

from fallow.sources.schemas import (
    ACCOUNTS,
    ADDRESS_HISTORY,
    AGENT_COLUMNS,
    BUCKETS,
    COLUMNS,
    IMPORT_SESSIONS,
    LINKED,
    MESSAGES,
    NAMED_SOURCES,
    PICKUPS,
    SUBJECT_COLUMNS,
    get_declared_columns,
)

MATCH_ALL_CONDITION = "1 = 1"


@dataclass(frozen=True)
class Rule:
    column: str
    _: KW_ONLY
    only: tuple[str, ...] = ()
    unless: tuple[str, ...] = ()

    def scope(self, table: str, source_column: str) -> str | None:
        """Return a SQL predicate for the table's rows in scope, or None if the rule doesn't apply."""
        if self.column not in get_declared_columns(table):
            return None
        if table != LINKED:
            in_scope = table in self.only if self.only else table not in self.unless
            return MATCH_ALL_CONDITION if in_scope else None
        quoted_tables = ", ".join(
            f"'{name}'" for name in self.only or self.unless if name not in COLUMNS
        )
        if self.only:
            return f"{source_column} IN ({quoted_tables})" if quoted_tables else None
        return (
            f"{source_column} NOT IN ({quoted_tables})"
            if quoted_tables
            else MATCH_ALL_CONDITION
        )


@dataclass(frozen=True)
class Delete(Rule):
    """Delete the row."""


@dataclass(frozen=True)
class Reassign(Rule):
    """Set the column to the heir's account ID."""


@dataclass(frozen=True)
class Transfer(Reassign):
    """Reassign the row to the heir and make its ``name`` unique among the heir's rows."""


@dataclass(frozen=True)
class Overwrite(Rule):
    """Keep the row and set some of its columns to constants."""

    values: Mapping[str, object]


def get_rules_for_table(
    table: str, rules: Sequence[Rule], source_column: str = "source_table"
) -> list[tuple[Rule, str]]:
    """Return the rules that apply to a table, each paired with its scope predicate."""
    return [
        (rule, scope) for rule in rules if (scope := rule.scope(table, source_column))
    ]


_NAMED_TABLES = (BUCKETS, *NAMED_SOURCES)
_RETAINED_TABLES = (PICKUPS, IMPORT_SESSIONS)

# The library system matches address history on the address ID rather than the owner, although
# address IDs and account IDs are unrelated. The standard rules replicate this so that both produce
# the same tables. The address_history_gap job reports the affected rows.
DELETE_HISTORY_BY_ADDRESS_ID = Delete("address_id", only=(ADDRESS_HISTORY,))
DELETE_HISTORY_BY_OWNER = Delete("usr", only=(ADDRESS_HISTORY,))

DELETIONS = (
    *(
        Delete(column, unless=(*_RETAINED_TABLES, ADDRESS_HISTORY))
        for column in SUBJECT_COLUMNS
    ),
    DELETE_HISTORY_BY_ADDRESS_ID,
)
REASSIGNMENTS = (
    Reassign("owner", unless=_NAMED_TABLES),
    *(Reassign(column) for column in AGENT_COLUMNS if column != "owner"),
    Reassign("usr", only=(IMPORT_SESSIONS,)),
)
TRANSFER = Transfer("owner", only=_NAMED_TABLES)
CLEAR_PICKUP_NOTES = Overwrite("patron", {"notes": None}, only=(PICKUPS,))
DEACTIVATE = Overwrite(
    "id",
    {"active": False, "card": None, "mailing_address": None, "billing_address": None},
    only=(ACCOUNTS,),
)

STANDARD_RULES = (*DELETIONS, *REASSIGNMENTS, TRANSFER, CLEAR_PICKUP_NOTES, DEACTIVATE)

# The standard rules, but with address history deleted by owner instead of by address ID.
OWNER_HISTORY_RULES = tuple(
    DELETE_HISTORY_BY_OWNER if rule is DELETE_HISTORY_BY_ADDRESS_ID else rule
    for rule in STANDARD_RULES
)

# Rules that only clean up residual references to previously erased accounts.
REPAIR_RULES = (
    Delete("usr", unless=(IMPORT_SESSIONS,)),
    Delete("patron", unless=(PICKUPS,)),
    Delete("target_usr"),
    Delete("target_user"),
    *REASSIGNMENTS,
    TRANSFER,
    CLEAR_PICKUP_NOTES,
)


def build_message_redaction_rules(read_at: datetime) -> tuple[Rule, ...]:
    """Build rules that redact the targets' messages, for sites that must retain the rows."""
    redacted_values = {"title": "purged", "message": "purged", "read_date": read_at}
    return Overwrite("usr", redacted_values, only=(MESSAGES,)), Reassign(
        "editor", only=(MESSAGES,)
    )
