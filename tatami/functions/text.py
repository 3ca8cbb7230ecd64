"""Text expressions: header clean-up, blank cells, labels and headlines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Runs of characters that are not Unicode word characters (letters, digits,
# underscore); Python's ``re`` treats ``\W`` as Unicode-aware.
_NON_WORD = re.compile(r"\W+")


def clean_header_name(raw: str) -> str:
    """'Move #1' -> 'move1': lower-case, then drop every run of non-word characters."""
    return _NON_WORD.sub("", raw.lower())


def blank_to_null(c: str | Column) -> Column:
    """Null when the value is exactly the empty string; anything else unchanged."""
    col = F.col(c) if isinstance(c, str) else c
    return F.nullif(col, F.lit(""))


def present_text(c: str | Column) -> Column:
    """A text that is never null and equal for equal values only: '=' and the value, or '' for null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.concat(F.lit("="), col.cast("string")), F.lit(""))


def months_label(n: str | Column) -> Column:
    """'<n> months', also for one month."""
    col = F.col(n) if isinstance(n, str) else n
    return F.concat(col.cast("string"), F.lit(" months"))


def hours_from_minutes(minutes: str | Column) -> Column:
    """Minutes divided by 60, unrounded."""
    col = F.col(minutes) if isinstance(minutes, str) else minutes
    return col.cast("double") / F.lit(60.0)


def utc_label(ts: str | Column) -> Column:
    """An instant written 'yyyy-MM-dd HH:mm:ss UTC' in UTC, whatever the session zone."""
    col = F.col(ts) if isinstance(ts, str) else ts
    seconds = F.unix_seconds(col)
    second = F.pmod(seconds, F.lit(86400)).cast("int")
    day = F.date_from_unix_date(F.floor(seconds / 86400).cast("int")).cast("string")
    clock = F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60)
    return F.when(col.isNotNull(), F.concat(day, F.lit(" "), clock, F.lit(" UTC")))


def leader_headline_text(names: Column, skill_type: Column, view: Column) -> Column:
    """Sentence naming the leaders of a view.

    ``names`` is an array of skill names; they are sorted by code point
    (binary order of UTF-8 text) and joined by ', '. One leader reads
    '<name> was the most practiced move overall'; several read
    '<a>, <b> were the most practiced moves in 2023'.
    """
    joined = F.array_join(F.sort_array(names), ", ")
    several = F.size(names) > 1
    verb = F.when(several, F.lit(" were the most practiced ")).otherwise(F.lit(" was the most practiced "))
    noun = F.when(several, F.concat(skill_type, F.lit("s"))).otherwise(skill_type)
    where = F.when(F.lower(view) == "overall", F.lit(" overall")).otherwise(F.concat(F.lit(" in "), view))
    return F.concat(joined, verb, noun, where)
