"""Driving decision rounds over a batch of documents.

Some verdicts depend on the verdicts of earlier documents of the same batch.
A round decides every undecided document whose outcome is already fixed by
the decided ones; the earliest undecided document is always among them, so
each round makes progress, and in practice a handful of rounds decide all.

The status table (seq -> 'A' accepted, 'R' rejected, 'U' undecided) is
written after every round as a Parquet table in the session's shared
checkpoint folder and read back, so plans stay short and a lost executor only
recomputes the last round.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.session import discard, intermediate_tables, materialize

ACCEPTED, REJECTED, UNDECIDED = "A", "R", "U"


class NoProgress(RuntimeError):
    """Raised when a round decides no document although some are undecided."""


def settle(status: DataFrame, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Run ``step`` until no row of ``status`` (columns seq, status, ...) is undecided.

    ``step`` takes the current status table and returns it with some 'U' rows
    turned into 'A' or 'R' (same columns). The count of undecided rows is the
    only value brought to the driver each round.
    """
    current, before = materialize(status, "round-status"), None
    while (undecided := current.where(F.col("status") == UNDECIDED).count()) != 0:
        if undecided == before:
            raise NoProgress(f"a round left all {undecided} documents undecided")
        with intermediate_tables() as kept:
            following = materialize(step(current), "round-status")
            kept.append(following)
        discard(current)
        current, before = following, undecided
    return current


def pinned(df: DataFrame) -> DataFrame:
    """Materialise a round input once, so rounds do not re-derive it."""
    return materialize(df, "round-input")
