"""Column expressions over whole texts, shared by the operators that stay in SQL."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

BLANKS = " \t\n\x0b\f\r"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it.

    Inside a lambda a plain column reference can be replaced by its expression
    and then runs again for every array element; a lambda argument can't.
    """
    return F.get(F.transform(F.array(value), body), F.lit(0))


def blank_words(text: Column) -> Column:
    """The words of a text between blanks; null and blank texts have none."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(BLANKS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, "[ \\t-\\r]+"))


def plain_words(text: Column) -> Column:
    """Lower-case runs of letters and digits; characters beyond ASCII count as letters."""
    gaps = "[\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"
    trimmed = F.regexp_replace(F.lower(F.coalesce(text, F.lit(""))), f"^{gaps}|{gaps}$", "")
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, gaps))


def word_runs(words: Column, n: int, combine: Callable[..., Column]) -> Column:
    """``combine`` of every ``n`` neighbouring words."""
    starts = F.slice(words, F.lit(1), F.greatest(F.size(words) - (n - 1), F.lit(0)))
    return F.transform(starts, lambda w, i: combine(w, *(F.get(words, i + k) for k in range(1, n))))
