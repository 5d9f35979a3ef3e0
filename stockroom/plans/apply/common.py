"""Shared pieces of the apply jobs."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stockroom.operators.prefix import positions
from stockroom.sources.documents import dedupe_documents, parse_kind
from stockroom.sources.tables import State

VERDICT_COLUMNS = ("seq", "accepted", "reason")


@dataclass(frozen=True)
class ApplyResult:
    """Verdict per document (seq, accepted, reason) and the state after the accepted ones, worked out when first asked for."""

    verdicts: DataFrame
    make_state: Callable[[], State]

    @cached_property
    def state(self) -> State:
        return self.make_state()


def documents_of(doc_log: DataFrame, kind: str) -> DataFrame:
    """Deduplicated, typed documents of one kind, with ``bad_json`` = not an object or a bad integer."""
    parsed = parse_kind(dedupe_documents(doc_log.where(F.col("kind") == kind)), kind)
    return parsed.withColumn("bad_json", ~F.col("valid_json") | F.col("bad_type"))


def first_failing(rules: Sequence[tuple[str, Column]]) -> Column:
    """The name of the first rule whose condition is true (null conditions count as false)."""
    expr = None
    for name, cond in rules:
        c = F.coalesce(cond, F.lit(False))
        expr = F.when(c, F.lit(name)) if expr is None else expr.when(c, F.lit(name))
    return expr


def verdicts(df: DataFrame, reason: Column | str = "reason") -> DataFrame:
    r = F.col(reason) if isinstance(reason, str) else reason
    return df.select("seq", r.isNull().alias("accepted"), r.alias("reason"))


def role_in(access: Column, *roles: int) -> Column:
    """True when a role check passes; null role (no user) passes as in the store's checks."""
    return access.isNull() | access.isin(*roles)


def with_new_ids(rows: DataFrame, existing_ids: DataFrame, order: Sequence[Column | str],
                 out: str = "new_id") -> DataFrame:
    """Number ``rows`` after the largest existing id, in ``order``, without a single-task window.

    The one-row maximum is joined on a constant key with a broadcast hint: its
    size is one row by construction.
    """
    top = existing_ids.agg(F.coalesce(F.max("id"), F.lit(0)).cast("bigint").alias("_max_id"))
    placed = positions(rows, order, out="_pos")
    joined = placed.withColumn("_k", F.lit(0)).join(F.broadcast(top.withColumn("_k", F.lit(0))), "_k")
    return joined.withColumn(out, F.col("_max_id") + F.col("_pos")).drop("_k", "_max_id", "_pos")


def user_roles(users: DataFrame, prefix: str, key: str) -> DataFrame:
    """(key, <prefix>_exists, <prefix>_access) for joining documents to the users they name."""
    return users.select(F.col("id").alias(key), F.lit(True).alias(f"{prefix}_exists"),
                        F.col("access").alias(f"{prefix}_access"))
