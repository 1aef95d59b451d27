"""Render and parse SQL statements for a PostgreSQL system of record.

A rendered statement is null if any of its fields is null, as with SQL's ``||`` operator.
"""

from __future__ import annotations

import re
from string import Formatter

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    when,
)

# Templates for the four campaign statements, in the format the library database expects.
CREATE_BUCKET_SQL = (
    "INSERT INTO container.user_bucket (owning_lib, owner, name) "
    "VALUES ({library}, {owner}, {name}) RETURNING id;"
)
ADD_MEMBER_SQL = (
    "INSERT INTO container.user_bucket_item (bucket, target_user) "
    "VALUES ((SELECT id FROM container.user_bucket "
    "WHERE owning_lib = {library} AND name = {name}), {account});"
)
ERASE_ACCOUNT_SQL = "SELECT actor.usr_delete({account}, {heir});"
DELETE_BUCKET_SQL = "DELETE FROM container.user_bucket WHERE id = {bucket};"

_NUMBER_PATTERN = r"-?[0-9]++"
_LITERAL_PATTERN = r"E'(?:[^'\\]++|''|\\\\)*+'|'(?:[^']++|'')*+'"


def quote_literal(text: Column) -> Column:
    """Quote text as a PostgreSQL string literal that is safe under either escaping mode."""
    escaped = regexp_replace(text, r"['\\]", "$0$0")
    opening_quote = when(text.contains("\\"), "E'").otherwise("'")
    return concat(opening_quote, escaped, lit("'"))


def unquote_literal(literal: Column) -> Column:
    """Decode a PostgreSQL string literal. Inverse of :func:`quote_literal`."""
    body = regexp_replace(literal, r"\AE?'|'\z", "")
    return when(
        literal.startswith("E"), regexp_replace(body, r"(['\\])\1", "$1")
    ).otherwise(regexp_replace(body, "''", "'"))


def render(template: str, **fields: Column) -> Column:
    """Render a statement template, substituting the given columns for its placeholders."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(lit(text))
        if name:
            parts.append(fields[name].cast("string"))
    return concat(*parts)


def pattern(template: str) -> str:
    """Build a regex that matches a template's statements, with one capture group per field."""
    parts = []
    for text, name, _, _ in Formatter().parse(template):
        parts.append(re.escape(text))
        if name:
            parts.append(f"({_LITERAL_PATTERN if name == 'name' else _NUMBER_PATTERN})")
    return "".join(parts)


def extract_field(template: str, statement: Column, field: str) -> Column:
    """Extract and decode a field, or return null if the statement doesn't match the template."""
    field_names = [name for _, name, _, _ in Formatter().parse(template) if name]
    value = regexp_extract(
        statement, rf"\A{pattern(template)}\z", field_names.index(field) + 1
    )
    if field == "name":
        return unquote_literal(nullif(value, lit("")))
    return value.try_cast("bigint")


def split_statements(script: Column) -> Column:
    """Split a script into its staging statements and any other non-empty lines.

    Splitting on newlines would break statements whose bucket name contains a newline.
    """
    staging_pattern = f"(?:{pattern(ADD_MEMBER_SQL)}|{pattern(CREATE_BUCKET_SQL)})"
    return regexp_extract_all(
        script, lit(rf"{staging_pattern}(?![^\r\n])|[^\r\n]++"), 0
    )
