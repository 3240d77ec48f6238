"""Text clean-up expressions shared by every job.

All helpers return ``Column`` expressions built from Spark's built-in
functions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters stripped from the ends of keys: space, tab, carriage return, line feed.
KEY_WHITESPACE = " \t\r\n"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Strip spaces, tabs and line breaks from both ends; inner characters stay."""
    return F.btrim(_col(c), F.lit(KEY_WHITESPACE))


def normalize_key(c: Column | str) -> Column:
    """Login key as the channels see it: text, stripped at both ends, lower case.

    Numbers are written as decimal text first, so a bigint contract number and the
    username typed for it compare equal. NULL stays NULL.
    """
    return F.lower(strip_ws(_col(c).cast("string")))


def clean_branch_name(c: Column | str) -> Column:
    """Upper-case a branch name, drop every ``BRANCH`` (also inside words), strip the ends."""
    return strip_ws(F.replace(F.upper(_col(c)), F.lit("BRANCH"), F.lit("")))


def clean_contact(c: Column | str) -> Column:
    """Remove ``+``, ``(`` and ``)`` from a phone number; everything else stays."""
    return F.translate(_col(c), "+()", "")


def contains_ignore_case(c: Column | str, needle: str) -> Column:
    """True when ``needle`` occurs in the text in any letter case."""
    return F.lower(_col(c)).contains(needle.lower())
