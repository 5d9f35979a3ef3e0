"""Words of a text, as column expressions and for use inside tasks.

A word is a run of characters other than the ASCII white space characters
(space, tab, newline, vertical tab, form feed, carriage return).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACES = " \t\n\x0b\x0c\r"
SPACE_RUN = r"[\x20\x09-\x0D]+"


def words(text: Column) -> Column:
    """The words of a text in order; none for a null text."""
    return F.coalesce(F.array_remove(F.split(text, SPACE_RUN), ""), F.array().cast("array<string>"))


def word_count(text: Column) -> Column:
    """How many words a text has; 0 for a null text."""
    return F.size(words(text)).cast("bigint")


def computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns that later expressions, above all lambdas, read without computing them again.

    The optimiser copies a projected expression into the place that uses it, where a lambda would then
    evaluate it for every element; it leaves the output of a generator alone.
    """
    kept = [c for c in df.columns if c not in columns]
    return df.select(*kept, F.inline(F.array(F.struct(*[c.alias(name) for name, c in columns.items()]))))
