"""Data-quality checks for constraints the exported Parquet tables do not enforce.

Each check reads only the columns it tests. Child tables are reduced to their
distinct values (with counts) before they are compared with parents, so the
anti-join shuffles one row per value rather than one per row.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.dates import time_text_form
from stockroom.schema import (FOREIGN_KEYS, NULLABLE_COLUMNS, SHIPMENT_STATUS_IDS, STATUS_CLOSED,
                              STATUS_OPEN, STATUS_REFUSED, TABLE_SCHEMAS, UNIQUE_KEYS)
from stockroom.sources.tables import State

_OUTER_SPACE_RE = r"(?U)^\s+|\s+$"


def _union(parts: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, parts)


def unique_key_violations(state: State) -> DataFrame:
    """Values held by more than one row of a primary key or unique column (nulls ignored)."""
    tables = state.tables()
    parts = []
    for table, column in UNIQUE_KEYS:
        counts = (tables[table].where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1))
        parts.append(counts.select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                   F.col(column).cast("string").alias("value"), "occurrences"))
    return _union(parts)


def foreign_key_violations(state: State) -> DataFrame:
    """Non-null child values with no parent row, over the declared foreign keys."""
    tables = state.tables()
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        values = (tables[child].where(F.col(column).isNotNull()).groupBy(column)
                  .agg(F.count(F.lit(1)).alias("rows")))
        if parent == "shipment_statuses":
            orphans = values.where(~F.col(column).isin(*SHIPMENT_STATUS_IDS))
        else:
            parent_ids = tables[parent].select(F.col("id").alias(column))
            orphans = values.join(parent_ids, column, "left_anti")
        parts.append(orphans.select(F.lit(child).alias("table_name"), F.lit(column).alias("column_name"),
                                    F.col(column).cast("bigint").alias("value"), "rows"))
    return _union(parts)


def not_null_violations(state: State) -> DataFrame:
    """Null counts of columns declared NOT NULL, one scan per table; zero counts are left out."""
    tables = state.tables()
    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        columns = [f.name for f in schema.fields if (table, f.name) not in NULLABLE_COLUMNS]
        counts = tables[table].agg(*[F.count(F.when(F.col(c).isNull(), F.lit(1))).alias(c) for c in columns])
        stacked = counts.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).alias("null_rows")) for c in columns])).alias("s"))
        parts.append(stacked.select(F.lit(table).alias("table_name"), "s.column_name", "s.null_rows")
                     .where(F.col("null_rows") > 0))
    return _union(parts)


#: Letters whose simple case folding differs from their lower case, and what they fold to.
_FOLDED = ("ςſµϐϑϕϖϰϱϵẛ\u0345\u1fbe\u1c80\u1c81\u1c82\u1c83\u1c84\u1c85\u1c86\u1c87\u1c88", "σsμβθφπκρεṡιιвдосттъѣ\ua64b")


def login_key(login):
    """Login with outer white space removed and case folded."""
    return F.translate(F.lower(F.regexp_replace(login, _OUTER_SPACE_RE, "")), *_FOLDED)


def duplicate_logins(state: State) -> DataFrame:
    """Login keys held by two or more users, with their ids and whether a login repeats exactly.

    Users are first reduced per exact login (so a login repeated by many users
    is one partial row per task), then per key.
    """
    per_login = (state.users.select("id", "login").where(F.col("login").isNotNull())
                 .groupBy("login").agg(F.count(F.lit(1)).alias("n"), F.collect_list("id").alias("ids")))
    per_key = (per_login.groupBy(login_key(F.col("login")).alias("login_key"))
               .agg(F.sum("n").alias("users"), F.flatten(F.collect_list("ids")).alias("ids"),
                    (F.max("n") >= 2).alias("exact_duplicates")))
    return per_key.where(F.col("users") >= 2).select(
        "login_key", "users", F.sort_array("ids").alias("user_ids"), "exact_duplicates")


def orphan_shipment_history(state: State) -> DataFrame:
    """Shipment ids named in history but missing from shipments, with row counts and date span."""
    per = state.shipment_history.groupBy("shipment_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("datetime").alias("first_datetime"),
        F.max("datetime").alias("last_datetime"))
    ids = state.shipments.select(F.col("id").alias("shipment_id"))
    return per.where(F.col("shipment_id").isNotNull()).join(ids, "shipment_id", "left_anti")


def dispatch_status_consistency(state: State) -> DataFrame:
    """Dispatches whose stored status differs from the status their history implies (or has none)."""
    per = state.dispatch_history.groupBy("dispatch_id").agg(
        F.count(F.lit(1)).alias("history_rows"),
        F.max(F.when(F.col("status_id") == STATUS_REFUSED, 3)
              .when(F.col("status_id") == STATUS_CLOSED, 2)
              .when(F.col("status_id") == STATUS_OPEN, 1)).alias("history_status"))
    d = state.dispatch.select(F.col("id").alias("dispatch_id"), "status_id")
    out = d.join(per, "dispatch_id", "left")
    return (out.where(F.col("history_status").isNull() | (F.col("status_id") != F.col("history_status")))
            .select("dispatch_id", "status_id", F.col("history_status").cast("int").alias("history_status"),
                    F.coalesce("history_rows", F.lit(0)).cast("bigint").alias("history_rows")))


def partial_close_dispatches(state: State) -> DataFrame:
    """Closed dispatches with fewer status-2 history rows than booked lines."""
    d = state.dispatch.where(F.col("status_id") == STATUS_CLOSED).select(F.col("id").alias("dispatch_id"),
                                                                          "customer_id")
    booked = state.product_dispatch.groupBy("dispatch_id").agg(F.count(F.lit(1)).alias("booked_lines"))
    closed = (state.dispatch_history.where(F.col("status_id") == STATUS_CLOSED).groupBy("dispatch_id")
              .agg(F.count(F.lit(1)).alias("closed_rows")))
    out = d.join(booked, "dispatch_id", "left").join(closed, "dispatch_id", "left").select(
        "dispatch_id", "customer_id", F.coalesce("booked_lines", F.lit(0)).alias("booked_lines"),
        F.coalesce("closed_rows", F.lit(0)).alias("closed_rows"))
    return out.where(F.col("closed_rows") < F.col("booked_lines"))


def close_customer_mismatch(state: State) -> DataFrame:
    """Close and refusal history rows naming a customer other than the dispatch's own."""
    h = (state.dispatch_history.where(F.col("status_id").isin(STATUS_CLOSED, STATUS_REFUSED))
         .groupBy("dispatch_id", "status_id", F.col("customer_id").alias("history_customer_id"))
         .agg(F.count(F.lit(1)).alias("rows")))
    d = state.dispatch.select(F.col("id").alias("dispatch_id"), F.col("customer_id").alias("dispatch_customer_id"))
    out = h.join(d, "dispatch_id", "inner").where(
        ~F.col("history_customer_id").eqNullSafe(F.col("dispatch_customer_id")))
    return out.select("dispatch_id", "status_id", "history_customer_id", "dispatch_customer_id", "rows")


# (table, column, whether the text carries a time of day)
DATE_TEXT_COLUMNS = (
    ("shipments", "date", True),
    ("shipment_history", "datetime", True),
    ("dispatch", "date", True),
    ("dispatch", "date_create", False),
    ("dispatch_history", "date", True),
)


def date_text_profile(state: State) -> DataFrame:
    """Count the forms ('iso', 'legacy', 'empty', 'null', 'other') of every stored date text."""
    tables = state.tables()
    parts = []
    for table, column, with_time in DATE_TEXT_COLUMNS:
        parts.append(tables[table].select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                                          time_text_form(F.col(column), with_time).alias("form")))
    return _union(parts).groupBy("table_name", "column_name", "form").agg(F.count(F.lit(1)).alias("rows"))


def _duck_unique_sql() -> str:
    parts = [f"select '{t}' as table_name, '{c}' as column_name, cast({c} as varchar) as value, "
             f"count(*) as occurrences from {t} where {c} is not null group by {c} having count(*) > 1"
             for t, c in UNIQUE_KEYS]
    return "\nunion all\n".join(parts)


def _duck_fk_sql() -> str:
    parts = []
    for child, column, parent in FOREIGN_KEYS:
        if parent == "shipment_statuses":
            cond = f"{column} not in ({', '.join(str(i) for i in SHIPMENT_STATUS_IDS)})"
        else:
            cond = f"{column} not in (select id from {parent} where id is not null)"
        parts.append(f"select '{child}' as table_name, '{column}' as column_name, cast({column} as bigint) "
                     f"as value, count(*) as rows from {child} where {column} is not null and {cond} "
                     f"group by {column}")
    return "\nunion all\n".join(parts)


def _duck_not_null_sql() -> str:
    parts = []
    for table, schema in TABLE_SCHEMAS.items():
        for f in schema.fields:
            if (table, f.name) in NULLABLE_COLUMNS:
                continue
            parts.append(f"select '{table}' as table_name, '{f.name}' as column_name, count(*) as null_rows "
                         f"from {table} where {f.name} is null having count(*) > 0")
    return "\nunion all\n".join(parts)


def _duck_form(col: str, with_time: bool) -> str:
    frac = r"( \d{2}:\d{2}:\d{2}(\.\d{1,6})?)" if with_time else ""
    iso_fmt = "['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S']" if with_time else "['%Y-%m-%d']"
    leg_fmt = "['%d.%m.%Y %H:%M:%S.%f', '%d.%m.%Y %H:%M:%S']" if with_time else "['%d.%m.%Y']"
    return (f"case when {col} is null then 'null' "
            f"when regexp_full_match({col}, '\\s*') then 'empty' "
            f"when regexp_full_match({col}, '\\d{{4}}-\\d{{2}}-\\d{{2}}{frac}') "
            f"and try_strptime({col}, {iso_fmt}) is not null then 'iso' "
            f"when regexp_full_match({col}, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}}{frac}') "
            f"and try_strptime({col}, {leg_fmt}) is not null then 'legacy' else 'other' end")


def _duck_date_profile_sql() -> str:
    parts = [f"select '{t}' as table_name, '{c}' as column_name, {_duck_form(c, w)} as form from {t}"
             for t, c, w in DATE_TEXT_COLUMNS]
    return ("select table_name, column_name, form, count(*) as rows from (\n"
            + "\nunion all\n".join(parts) + "\n) group by 1, 2, 3")


UNIQUE_KEY_VIOLATIONS_SQL = _duck_unique_sql()
FOREIGN_KEY_VIOLATIONS_SQL = _duck_fk_sql()
NOT_NULL_VIOLATIONS_SQL = _duck_not_null_sql()
DATE_TEXT_PROFILE_SQL = _duck_date_profile_sql()

DUPLICATE_LOGINS_SQL = r"""
with k as (select id, login, lower(regexp_replace(login, '^\s+|\s+$', '', 'g')) as login_key from users
           where login is not null),
e as (select login_key, login, count(*) as n from k group by 1, 2)
select k.login_key, count(*) as users, list_sort(list(k.id)) as user_ids,
       (select max(n) >= 2 from e where e.login_key = k.login_key) as exact_duplicates
from k group by k.login_key having count(*) >= 2
"""

ORPHAN_SHIPMENT_HISTORY_SQL = """
select shipment_id, count(*) as rows, min(datetime) as first_datetime, max(datetime) as last_datetime
from shipment_history where shipment_id is not null and shipment_id not in (select id from shipments where id is not null)
group by shipment_id
"""

DISPATCH_STATUS_CONSISTENCY_SQL = """
with h as (select dispatch_id, count(*) as history_rows,
                  case when bool_or(status_id = 3) then 3 when bool_or(status_id = 2) then 2
                       when bool_or(status_id = 1) then 1 end as history_status
           from dispatch_history group by 1)
select d.id as dispatch_id, d.status_id, cast(h.history_status as integer) as history_status,
       coalesce(h.history_rows, 0) as history_rows
from dispatch d left join h on h.dispatch_id = d.id
where h.history_status is null or d.status_id <> h.history_status
"""

PARTIAL_CLOSE_DISPATCHES_SQL = """
with b as (select dispatch_id, count(*) as booked_lines from product_dispatch group by 1),
c as (select dispatch_id, count(*) as closed_rows from dispatch_history where status_id = 2 group by 1)
select d.id as dispatch_id, d.customer_id, coalesce(b.booked_lines, 0) as booked_lines,
       coalesce(c.closed_rows, 0) as closed_rows
from dispatch d left join b on b.dispatch_id = d.id left join c on c.dispatch_id = d.id
where d.status_id = 2 and coalesce(c.closed_rows, 0) < coalesce(b.booked_lines, 0)
"""

CLOSE_CUSTOMER_MISMATCH_SQL = """
select h.dispatch_id, h.status_id, h.customer_id as history_customer_id, d.customer_id as dispatch_customer_id,
       count(*) as rows
from dispatch_history h join dispatch d on d.id = h.dispatch_id
where h.status_id in (2, 3) and h.customer_id is distinct from d.customer_id
group by 1, 2, 3, 4
"""
