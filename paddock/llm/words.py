"""Words, lines and letters as plain column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space that separates words: blank, tab, line feed, vertical tab, form feed, carriage return.
BLANKS = " \t\n\x0b\f\r"
BLANK_RUN = r"[\x20\x09-\x0D]+"


def trimmed(text: Column) -> Column:
    """The text without blanks at either end; null stays null."""
    return F.btrim(text, F.lit(BLANKS))


def words(text: Column) -> Column:
    """Array of the words of a text, in order; empty for null or blank text."""
    core = trimmed(F.coalesce(text, F.lit("")))
    return F.when(core == "", F.array().cast("array<string>")).otherwise(F.split(core, BLANK_RUN))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case, every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
