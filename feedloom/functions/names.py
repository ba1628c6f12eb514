"""Header naming rules that turn raw export headers into staged column names.

Both rules are plain character substitutions. Case and repeated underscores
are kept: ``Amount Spent (USD)`` stages as ``Amount_Spent__USD``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Basic rule: space, '.', '(' and '-' become '_'; ')' is removed.
_BASIC_FROM = " .(-)"
_BASIC_TO = "____"
# Extended rule, on top of the basic one: "'", '&' and ':' are removed,
# '/' becomes 'or' and '+' becomes 'plus'.
_EXTENDED_REMOVED = "'&:"
_EXTENDED_WORDS = (("/", "or"), ("+", "plus"))


def staged_name_basic(raw: str) -> str:
    """Basic rule on a Python string (for renaming DataFrame columns)."""
    out = raw
    for ch in " .(-":
        out = out.replace(ch, "_")
    return out.replace(")", "")


def staged_name_extended(raw: str) -> str:
    """Extended rule on a Python string."""
    out = staged_name_basic(raw)
    for ch in _EXTENDED_REMOVED:
        out = out.replace(ch, "")
    for ch, word in _EXTENDED_WORDS:
        out = out.replace(ch, word)
    return out


def staged_name_basic_col(c: Column) -> Column:
    """Basic rule as a column expression, for headers held as data."""
    return F.translate(c, _BASIC_FROM, _BASIC_TO)


def staged_name_extended_col(c: Column) -> Column:
    """Extended rule as a column expression."""
    out = F.translate(c, _BASIC_FROM + _EXTENDED_REMOVED, _BASIC_TO)
    for ch, word in _EXTENDED_WORDS:
        out = F.replace(out, F.lit(ch), F.lit(word))
    return out
