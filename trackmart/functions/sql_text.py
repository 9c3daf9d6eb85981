"""Helpers for building Spark SQL expression strings."""

from __future__ import annotations


def sql_literal(text: str) -> str:
    """Escape and quote `text` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def sql_name(name: str) -> str:
    """Escape and quote `name` as a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def let(body: str, **bindings: str) -> str:
    """Build a let expression that evaluates each binding once, however often `body` or a later binding uses it."""
    for name, expression in reversed(bindings.items()):
        body = f"transform(array({expression}), {name} -> {body})[0]"
    return body
