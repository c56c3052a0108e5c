"""SQL quoting and escaping for statements that do not support parameter markers."""

from collections.abc import Iterable


def identifier(name: str) -> str:
    """Quote ``name`` as a single identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def format_identifiers(names: Iterable[str]) -> str:
    """Return a comma-separated list of quoted identifiers."""
    return ", ".join(map(identifier, names))


def string_literal(text: str) -> str:
    """Quote ``text`` as a string literal. Dollar signs are escaped to prevent ``${...}`` variable substitution."""
    return (
        "'"
        + text.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )


def double_literal(number: float) -> str:
    """Format a finite number as a DOUBLE literal without losing precision."""
    return f"({float(number)!r}D)"
