"""Quoting and escaping of identifiers and literals in Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote ``name`` as an identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> str:
    """Format ``names`` as a comma-separated list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def literal(text: str) -> str:
    """Quote ``text`` as a string literal, escaped to prevent ``${variable}`` substitution."""
    return (
        "'"
        + text.replace("\\", r"\\").replace("'", r"\'").replace("$", r"\u0024")
        + "'"
    )


def literal_array(values: Iterable[str]) -> str:
    """Format ``values`` as an array literal, typed as ``ARRAY<STRING>`` even when empty."""
    return f"CAST(array({', '.join(map(literal, values))}) AS ARRAY<STRING>)"
