"""Words, local names inside expressions, and match positions, as native column expressions."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# White space that separates words: space and the control characters tab to carriage return.
BLANKS = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"


def new_name(name: str, table: DataFrame) -> str:
    """``name``, made longer until ``table`` has no such column."""
    taken = {c.lower() for c in table.columns}
    while name in taken:
        name += "_"
    return name


def words(text: Column) -> Column:
    """Array of the words of ``text``; empty for a null or blank text."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANKS), "")


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def count_chars(text: Column, char_class: str) -> Column:
    """How many characters of ``text`` are in a regular expression's character class."""
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def total(numbers: Column) -> Column:
    """Sum of an array of longs; 0 for an empty one."""
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda a, x: a + x)


def matches(text: Column, pattern: str | Column) -> Column:
    """Every non-overlapping match as ``array<struct<start, end, value>>`` in code points.

    The pieces between matches and the matches themselves alternate, so each start is
    the length of all that comes before it. ``pattern`` must not match the empty text.
    """
    def located(gaps: Column, found: Column) -> Column:
        empty = F.array().cast("array<struct<start:int,end:int,value:string>>")
        zero = F.struct(F.lit(0).alias("at"), empty.alias("spans"))

        def step(acc: Column, pair: Column) -> Column:
            start = acc["at"] + F.length(pair["gap"])
            end = start + F.length(pair["value"])
            span = F.struct(start.alias("start"), end.alias("end"), pair["value"].alias("value"))
            return F.struct(end.alias("at"), F.concat(acc["spans"], F.array(span)).alias("spans"))

        pairs = F.transform(found, lambda v, i: F.struct(F.get(gaps, i).alias("gap"), v.alias("value")))
        return F.aggregate(pairs, zero, step, lambda acc: acc["spans"])

    return let(
        F.struct(F.split(text, F.lit(pattern)).alias("gaps"), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("found")),
        lambda s: located(s["gaps"], s["found"]),
    )
