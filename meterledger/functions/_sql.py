"""Helpers for composing Spark SQL expression text."""

from __future__ import annotations


def operand(expr: str) -> str:
    """A column name or SQL expression, parenthesised so it composes safely."""
    if not isinstance(expr, str):
        raise TypeError("pass a column name or a Spark SQL expression as text")
    return f"({expr})"
