"""Reading cell text the way a browser's rendered text reads after stripping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing Unicode white space, plus the four ASCII separators (U+001C-U+001F) that
# Python's str.strip also removes. The right-to-left mark U+200F is not white space and stays.
STRIP_PATTERN = r"(?U)^[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"

# The same characters as a set: Unicode White_Space (U+0009-U+000D, U+0020, U+0085, U+00A0,
# U+1680, U+2000-U+200A, U+2028, U+2029, U+202F, U+205F, U+3000) and U+001C-U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip_text(c: Column | str) -> Column:
    """Text without leading and trailing white space; NULL stays NULL.

    ``btrim`` over the character set does what :data:`STRIP_PATTERN` describes without a regex.
    """
    return F.btrim(F.col(c) if isinstance(c, str) else c, F.lit(WHITE_SPACE))


def strip_all(cells: Column | str) -> Column:
    """Every element of a string array stripped; a NULL array stays NULL."""
    arr = F.col(cells) if isinstance(cells, str) else cells
    return F.transform(arr, strip_text)


def cell_at(cells: Column | str, i: int | Column) -> Column:
    """Stripped text at position ``i`` of a cell array, or ``""`` past its end or for NULL."""
    arr = F.col(cells) if isinstance(cells, str) else cells
    idx = F.lit(i) if isinstance(i, int) else i
    return F.coalesce(strip_text(F.get(arr, idx)), F.lit(""))
