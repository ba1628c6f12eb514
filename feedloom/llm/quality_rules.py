"""Rule-based quality filter: a table of thresholds compiled into one projection.

Each rule bounds one measure of a text: its length, its symbols, its common
words or its lines. The measures are built-in column expressions, so scoring a
table is a single pass over its texts without a shuffle.

A word is a maximal run of characters other than the six ASCII white-space
characters. Words repeat where a window of eight words occurs at least twice in
the same text; windows are compared by 64-bit hashes.

Defined results: NULL and empty texts have no words and fail the length rule;
each row is judged by itself, so repeated rows and ids make no difference;
further columns stay where ``measured`` is used.
"""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table

WINDOW = 8
SYMBOLS = "#*$%&|<>"
SPACE = r"[ \t-\r]+"
# The most common function words of English, German, French, Spanish, Italian, Portuguese and Dutch.
COMMON_WORDS = """
    the of and to in a is that it for was with as are be on at this from by or have not an they which you
    der die das und ist den dem des ein eine zu von mit sich auf für im nicht auch es wird werden sind er sie bei
    le la les des de et un une est en du dans que qui pour pas sur au ne par il ce se plus avec
    el los las del que y por con una para su no se lo como al más sus
    il che di e per non una del della sono con si le gli
    o os da do em um uma não para com mais dos das ao
    het een van en dat niet te zijn voor met op aan""".split()


class Rule(NamedTuple):
    """A text passes while ``measure`` lies between ``least`` and ``most``, both included."""

    measure: str
    least: float = float("-inf")
    most: float = float("inf")


# A text that fails one of these is never kept.
BASE_RULES = [
    Rule("n_words", least=20),
    Rule("repeated_word_share", most=0.3),
]
RULES = [
    Rule("mean_word_chars", least=2.5, most=12),
    Rule("symbols_per_word", most=0.1),
    Rule("common_word_share", least=0.05),
    Rule("repeated_line_share", most=0.5),
    Rule("mean_line_words", least=3),
]


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value computed once, however often ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _repeat_words(words: Column) -> Column:
    """How many words lie in windows that occur at least twice."""
    def pairs(step: int):
        return lambda hashes: F.transform(hashes, lambda h, i: F.xxhash64(h, F.get(hashes, i + step)))

    # Hashes of one word, then of two, four and eight.
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    for step in (1, 2, 4):
        hashes = _let(hashes, pairs(step))
    windows = F.slice(hashes, 1, F.greatest(F.size(words) - (WINDOW - 1), F.lit(0)))

    def covered(windows: Column) -> Column:
        """The words covered by repeated windows, each counted once."""
        placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
        starts = _let(placed, lambda p: F.transform(
            F.filter(p, lambda x, j: x["h"].eqNullSafe(F.get(p, j - 1)["h"]) | x["h"].eqNullSafe(F.get(p, j + 1)["h"])),
            lambda x: x["i"]))
        last = F.struct(F.lit(0).alias("end"), F.lit(0).alias("n"))
        return F.aggregate(F.sort_array(starts), last, lambda a, i: F.struct(
            (i + WINDOW).alias("end"), (a["n"] + F.least(F.lit(WINDOW), i + WINDOW - a["end"])).alias("n")),
            lambda a: a["n"])

    # Most texts repeat nothing, and counting distinct hashes is far cheaper than sorting them.
    return F.coalesce(_let(windows, lambda w: F.when(F.size(F.array_distinct(w)) < F.size(w), covered(w))), F.lit(0))


def measured(docs: DataFrame) -> DataFrame:
    """``docs`` with counts of each text's words, symbols and lines.

    ``n_dup_lines`` counts lines with a word that equal an earlier line and
    ``n_repeat_words`` the words in repeated windows, their first occurrence included.
    """
    text = F.coalesce("text", F.lit(""))
    parts = docs.withColumns({
        "_words": F.filter(F.split(text, SPACE), lambda w: w != ""),
        "_lines": F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^ \t-\r]")),
    })
    return parts.withColumns({
        "n_words": F.size("_words").cast("long"),
        "word_chars": F.length(F.array_join("_words", "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(text, f"[^{SYMBOLS}]+", "")).cast("long"),
        "n_common_words": F.size(F.filter("_words", lambda w: w.isin(COMMON_WORDS))).cast("long"),
        "n_lines": F.size("_lines").cast("long"),
        "n_dup_lines": (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long"),
        "n_repeat_words": _repeat_words(F.col("_words")).cast("long"),
    }).drop("_words", "_lines")


# What rules can bound, from the counts of ``measured``. Shares of nothing are 0.
MEASURES = {
    "n_words": ("n_words", None),
    "mean_word_chars": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "common_word_share": ("n_common_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
    "mean_line_words": ("n_words", "n_lines"),
}


def passes(rules: list[Rule]) -> Column:
    """The table of rules as one condition over the counts of ``measured``.

    A share is compared as ``count`` against ``bound * total``, so it needs no division.
    """
    def within(rule: Rule) -> Column:
        count, total = MEASURES[rule.measure]
        of = F.col(total) if total else F.lit(1)
        return (F.col(count) >= rule.least * of) & (F.col(count) <= rule.most * of)
    return reduce(Column.__and__, map(within, rules))


def judged(docs: DataFrame, rules: list[Rule] = RULES, base: list[Rule] = BASE_RULES) -> DataFrame:
    """``docs`` with their counts, ``base_failed`` and ``kept``."""
    return (measured(docs).withColumn("base_failed", ~passes(base))
                          .withColumn("kept", ~F.col("base_failed") & passes(rules)))


def rule_filtered_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The verdict of the rules on every document, with the counts behind it."""
    return judged(read_table(spark, base_dir, "documents").select("doc_id", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept")
