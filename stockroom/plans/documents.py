"""Reports over the document log: lateness and near-miss barcodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.functions.barcodes import STRAY_CHARACTERS_DUCK_RE, canonical_barcode
from stockroom.functions.dates import parse_time_text
from stockroom.sources.documents import dedupe_documents, parse_kind

_DATED_KINDS = ("shipment", "open", "close", "refuse")
_LINE_KINDS = ("shipment", "open", "close")


def late_documents(doc_log: DataFrame, allowance_seconds: int = 3600) -> DataFrame:
    """Documents received more than ``allowance_seconds`` after the date they carry."""
    # Repeated deliveries go last, when only a few short columns of the late documents are left to compare.
    parts = [parse_kind(doc_log, k).where("valid_json").select("seq", "kind", "received_at", "date")
             for k in _DATED_KINDS]
    dated = reduce(DataFrame.unionByName, parts).withColumn("doc_time", parse_time_text("date"))
    delay_us = F.unix_micros("received_at") - F.unix_micros("doc_time")
    late = dedupe_documents(dated.where(F.col("doc_time").isNotNull() & (delay_us > allowance_seconds * 1_000_000)).drop("date"))
    return late.select("seq", "kind", "doc_time", "received_at",
                       F.floor(delay_us / F.lit(1_000_000)).cast("bigint").alias("delay_seconds"))


def document_barcode_anomalies(doc_log: DataFrame, products: DataFrame) -> DataFrame:
    """Document lines whose barcode misses the catalogue only by white space, invisible characters or case.

    A line qualifies when its barcode matches no stored barcode exactly but its
    canonical form matches the canonical form of exactly one stored barcode.
    """
    docs = dedupe_documents(doc_log)
    parts = []
    for kind in _LINE_KINDS:
        parsed = parse_kind(docs, kind).where("valid_json")
        parts.append(parsed.select("seq", "kind", F.explode("lines").alias("l"))
                     .select("seq", "kind", F.col("l.line_no").cast("int").alias("line_no"),
                             F.col("l.barcode").alias("barcode")))
    lines = reduce(DataFrame.unionByName, parts).where(F.col("barcode").isNotNull())
    stored = products.select("barcode").where(F.col("barcode").isNotNull())
    unmatched = lines.join(stored, "barcode", "left_anti")
    canon = (stored.groupBy(canonical_barcode(F.col("barcode")).alias("canon"))
             .agg(F.count(F.lit(1)).alias("n"), F.min("barcode").alias("matched_barcode"))
             .where(F.col("n") == 1))
    out = unmatched.withColumn("canon", canonical_barcode(F.col("barcode"))).join(canon, "canon", "inner")
    return out.select("seq", "kind", "line_no", "barcode", "matched_barcode")


_DUCK_DOCS = ("(select distinct on (seq) seq, kind, source, received_at, payload as raw_payload, "
              "case when json_valid(payload) then payload end as payload from doc_log)")


def _duck_int(path: str, dtype: str = "bigint") -> str:
    return (f"(case when json_type(payload, '{path}') in ('BIGINT', 'UBIGINT') "
            f"then try_cast(json_extract_string(payload, '{path}') as {dtype}) "
            f"when json_type(payload, '{path}') = 'VARCHAR' "
            f"and regexp_full_match(json_extract_string(payload, '{path}'), '-?[0-9]+') "
            f"then try_cast(json_extract_string(payload, '{path}') as {dtype}) end)")


def _duck_text(path: str) -> str:
    return (f"(case when json_type(payload, '{path}') = 'VARCHAR' "
            f"then json_extract_string(payload, '{path}') end)")


_DUCK_VALID = "(json_valid(payload) and json_type(payload) = 'OBJECT')"

DEDUPE_DOCUMENTS_SQL = """
select distinct on (seq) seq, kind, source, received_at, payload from doc_log
"""

_HEADER_FIELDS = {"shipment": {"date", "supplier_id", "emp_id"},
                  "open": {"customer_id", "date", "date_create"},
                  "close": {"date", "customer_id", "emp_id", "dispatch_id"}}


def _duck_headers_sql() -> str:
    out_cols = [("date", "text"), ("date_create", "text"), ("supplier_id", "int"), ("emp_id", "int"),
                ("customer_id", "int"), ("dispatch_id", "int")]
    exprs = []
    for name, kind in out_cols:
        getter = _duck_text(f"$.{name}") if kind == "text" else _duck_int(f"$.{name}")
        kinds = [k for k, fields in _HEADER_FIELDS.items() if name in fields]
        kinds_sql = ", ".join(f"'{k}'" for k in kinds)
        cast = "varchar" if kind == "text" else "bigint"
        exprs.append(f"cast(case when {_DUCK_VALID} and kind in ({kinds_sql}) then {getter} end as {cast}) as {name}")
    line_count = (f"cast(case when {_DUCK_VALID} and json_type(payload, '$.products') = 'ARRAY' "
                  f"then json_array_length(payload, '$.products') else 0 end as integer) as line_count")
    return (f"select seq, kind, coalesce({_DUCK_VALID}, false) as valid_json, {', '.join(exprs)}, {line_count}\n"
            f"from {_DUCK_DOCS} where kind in ('shipment', 'open', 'close')")


def _duck_lines_sql() -> str:
    elem = "'$.products[' || i || ']"
    def text(f):
        return (f"(case when json_type(payload, {elem}.{f}') = 'VARCHAR' "
                f"then json_extract_string(payload, {elem}.{f}') end)")

    def integer(f, dtype):
        return (f"(case when json_type(payload, {elem}.{f}') in ('BIGINT', 'UBIGINT') "
                f"then try_cast(json_extract_string(payload, {elem}.{f}') as {dtype}) "
                f"when json_type(payload, {elem}.{f}') = 'VARCHAR' "
                f"and regexp_full_match(json_extract_string(payload, {elem}.{f}'), '-?[0-9]+') "
                f"then try_cast(json_extract_string(payload, {elem}.{f}') as {dtype}) end)")
    return f"""
with v as (select seq, kind, payload from {_DUCK_DOCS}
           where kind in ('shipment', 'open', 'close') and {_DUCK_VALID}
             and json_type(payload, '$.products') = 'ARRAY'),
l as (select seq, kind, payload, unnest(range(json_array_length(payload, '$.products')::bigint)) as i from v)
select seq, kind, cast(i as integer) as line_no, {text('barcode')} as barcode, {integer('amount', 'integer')} as amount,
       case when kind = 'shipment' then {text('name')} end as name,
       case when kind = 'shipment' then {text('description')} end as description,
       case when kind = 'shipment' then {integer('price', 'integer')} end as price
from l
"""


PARSE_DOCUMENT_HEADERS_SQL = _duck_headers_sql()
PARSE_DOCUMENT_LINES_SQL = _duck_lines_sql()

LATE_DOCUMENTS_SQL = f"""
with d as (select seq, kind, received_at::timestamp as received_at,
                  {_duck_text('$.date')} as date_text
           from {_DUCK_DOCS} where kind in ('shipment', 'open', 'close', 'refuse') and {_DUCK_VALID}),
t as (select *, (case when regexp_full_match(date_text, '\\d{{4}}-\\d{{2}}-\\d{{2}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
                 then try_strptime(date_text, ['%Y-%m-%d %H:%M:%S.%f', '%Y-%m-%d %H:%M:%S'])
                 when regexp_full_match(date_text, '\\d{{2}}\\.\\d{{2}}\\.\\d{{4}} \\d{{2}}:\\d{{2}}:\\d{{2}}(\\.\\d{{1,6}})?')
                 then try_strptime(date_text, ['%d.%m.%Y %H:%M:%S.%f', '%d.%m.%Y %H:%M:%S']) end) as doc_time from d)
select seq, kind, doc_time, received_at,
       cast(floor((epoch_us(received_at) - epoch_us(doc_time)) / 1000000.0) as bigint) as delay_seconds
from t where doc_time is not null and epoch_us(received_at) - epoch_us(doc_time) > 3600000000
"""

DOCUMENT_BARCODE_ANOMALIES_SQL = f"""
with v as (select seq, kind, payload from {_DUCK_DOCS}
           where kind in ('shipment', 'open', 'close') and {_DUCK_VALID}
             and json_type(payload, '$.products') = 'ARRAY'),
l as (select seq, kind, payload, unnest(range(json_array_length(payload, '$.products')::bigint)) as i from v),
b as (select seq, kind, cast(i as integer) as line_no,
             case when json_type(payload, '$.products[' || i || '].barcode') = 'VARCHAR'
                  then json_extract_string(payload, '$.products[' || i || '].barcode') end as barcode from l),
c as (select lower(regexp_replace(barcode, '{STRAY_CHARACTERS_DUCK_RE}', '', 'g')) as canon, count(*) as n,
             min(barcode) as matched_barcode from products where barcode is not null group by 1)
select b.seq, b.kind, b.line_no, b.barcode, c.matched_barcode
from b join c on c.canon = lower(regexp_replace(b.barcode, '{STRAY_CHARACTERS_DUCK_RE}', '', 'g')) and c.n = 1
where b.barcode is not null and b.barcode not in (select barcode from products where barcode is not null)
"""


def _duck_bad_int(src: str, path: str, dtype: str) -> str:
    t = f"json_type({src}, '{path}')"
    s = f"json_extract_string({src}, '{path}')"
    ok = (f"(({t} in ('BIGINT', 'UBIGINT') or ({t} = 'VARCHAR' and regexp_full_match({s}, '-?[0-9]+'))) "
          f"and try_cast({s} as {dtype}) is not null)")
    return f"({t} is not null and {t} <> 'NULL' and not {ok})"


def _duck_quarantine_sql() -> str:
    from stockroom.sources.documents import KINDS
    branches = []
    for kind, spec in KINDS.items():
        checks = [_duck_bad_int("payload", f"$.{n}", t) for n, t in spec.header if t != "string"]
        line_ints = [(n, t) for n, t in spec.lines if t != "string"]
        if line_ints:
            elem_bad = " or ".join(_duck_bad_int("e", f"$.{n}", t) for n, t in line_ints)
            checks.append(f"(json_type(payload, '$.products') = 'ARRAY' and coalesce(list_bool_or(list_transform("
                          f"json_extract(payload, '$.products[*]'), lambda e: coalesce({elem_bad}, false))), false))")
        branches.append(f"when kind = '{kind}' and ({' or '.join(checks)}) then 'bad_type'")
    kinds = ", ".join(f"'{k}'" for k in KINDS)
    return f"""
select seq, kind, problem, raw_payload as payload from (
  select seq, kind, payload, raw_payload,
         case when kind is null or kind not in ({kinds}) then 'unknown_kind'
              when not coalesce({_DUCK_VALID}, false) then 'bad_json'
              {' '.join(branches)} end as problem
  from {_DUCK_DOCS}) where problem is not null
"""


QUARANTINE_DOCUMENTS_SQL = _duck_quarantine_sql()
