"""Mappings between a site's table layout and the declared schemas."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from fallow.sources.schemas import ACCOUNT_HISTORY, ADDRESS_HISTORY, LOANS


@dataclass(frozen=True)
class Layout:
    """The table layout used to read a snapshot and to write the erasure output.

    Attributes:
        loan_history: The table that selection reads for all current and past loans. Erasure
            neither rewrites nor copies it, unless it is the loan table itself.
        column_names: Per-table mapping of declared column names to site names, where they differ.
        separate_sources: Whether the source tables of linked_record are written separately.
    """

    loan_history: str = LOANS
    column_names: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    separate_sources: bool = False

    def from_site(self, df: DataFrame, table: str) -> DataFrame:
        mapping = {
            site: declared
            for declared, site in self.column_names.get(table, {}).items()
        }
        return _rename_columns(df, mapping)

    def to_site(self, df: DataFrame, table: str) -> DataFrame:
        return _rename_columns(df, self.column_names.get(table, {}))


DECLARED_LAYOUT = Layout()

# The library system's native layout, where an audit row's id column holds the audited row's id.
NATIVE_LAYOUT = Layout(
    loan_history="action_all_circulation",
    column_names={
        ACCOUNT_HISTORY: {"id": "audit_id", "usr": "id"},
        ADDRESS_HISTORY: {"id": "audit_id", "address_id": "id"},
    },
    separate_sources=True,
)


def _rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns in one step, since a new name may match another column's old name."""
    return (
        df.toDF(*(mapping.get(column, column) for column in df.columns))
        if mapping
        else df
    )
