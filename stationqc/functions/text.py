"""Parse logger text into clean strings, numbers and timestamps."""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat_ws,
    expr,
    length,
    lit,
    raise_error,
    substring,
    translate,
    when,
)

# Spark's cast also accepts "1d", "0x1p3", "NaN" and "Infinity". A string containing only these
# characters is either a plain decimal number or is rejected by the cast.
_NUMERIC_CHARS_PATTERN = r"^[0-9eE+. -]++\z"
_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"


def identifier(name: str) -> str:
    """Quote ``name`` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def literal(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def string_array_literal(values: Iterable[str]) -> Column:
    """Build a string array literal."""
    return expr(f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)")


def to_numeric(name: str) -> Column:
    """Parse a string column as a finite decimal number, returning null for anything else."""
    column = identifier(name)
    return _finite_or_null_expr(
        f"CASE WHEN {column} RLIKE r'{_NUMERIC_CHARS_PATTERN}' THEN try_cast({column} AS DOUBLE) END"
    )


def finite_or_null(name: str) -> Column:
    """Cast a numeric column to double, replacing NaN and infinite values with null."""
    return _finite_or_null_expr(f"CAST({identifier(name)} AS DOUBLE)")


def _finite_or_null_expr(sql_expr: str) -> Column:
    # x - x is 0 for finite numbers and NaN for all others. Repeating x also makes Spark generate one
    # small method per channel instead of one for the whole row, which would be too large for the JVM to compile.
    return expr(f"nanvl(({sql_expr}) - (({sql_expr}) - ({sql_expr})), NULL)")


def parse_timestamp(text: Column, strict: bool = False) -> Column:
    """Parse a valid timestamp in exactly the format ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``.

    Invalid input becomes null, or fails the job if ``strict`` is set.
    """
    parsed = when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))
    if not strict:
        return parsed
    return coalesce(parsed, raise_error(concat_ws(" ", lit("Not a valid time:"), text)))


def strip_quotes(text: Column) -> Column:
    """Strip all leading and trailing double quotes from ``text``."""
    return btrim(text, lit('"'))


def is_quoted(text: Column) -> Column:
    """Check whether ``text`` is enclosed in a pair of double quotes."""
    return text.like('"%"')


def unquote(text: Column) -> Column:
    """Remove one pair of enclosing double quotes from ``text``, if present."""
    return when(is_quoted(text), substring(text, 2, length(text) - 2)).otherwise(text)


def fold_case(text: Column) -> Column:
    """Lowercase the ASCII letters in ``text`` for case-insensitive column name matching."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
