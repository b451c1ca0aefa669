"""Shared pieces of the DuckDB SQL used to test the jobs.

DuckDB's regular expressions are RE2, whose ``\\s`` is ASCII only, so the Unicode white-space set
of :data:`dealtrail.functions.cells.STRIP_PATTERN` is spelled out here.
"""

from __future__ import annotations

# Unicode white space (Java's White_Space property) plus U+001C-U+001F, as an RE2 class.
WS_CLASS = (
    r"[\t\n\x{0b}\f\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)


def strip_sql(expr: str) -> str:
    """DuckDB expression: ``expr`` without leading and trailing white space."""
    return f"regexp_replace({expr}, '^{WS_CLASS}+|{WS_CLASS}+$', '', 'g')"


def cell_sql(arr: str, i: int | str) -> str:
    """DuckDB expression: stripped element ``i`` (0-based) of list ``arr``, or '' past its end."""
    return f"coalesce({strip_sql(f'{arr}[({i}) + 1]')}, '')"


def hash_sql(a: str = "address", d: str = "deal_date", p: str = "price", g: str = "parcel") -> str:
    """DuckDB expression: lowercase MD5 hex of address-date-price-parcel, NULL parts as ''."""
    return f"md5(coalesce({a}, '') || '-' || coalesce({d}, '') || '-' || coalesce({p}, '') || '-' || coalesce({g}, ''))"
