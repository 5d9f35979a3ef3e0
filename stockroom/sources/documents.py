"""The document log: deduplication and typed parsing of JSON payloads.

Each log row carries one document of a kind (shipment, open, close, refuse,
edit, delete, role, user) as JSON text. Payloads are parsed once into a
VARIANT with ``try_parse_json`` (malformed text gives null instead of an
error) and fields are read by declared type:

* integer fields take a JSON integer or a string holding only an integer;
  anything else (a fraction, a word, a boolean, an out-of-range number) makes
  the document ``bad_type``;
* text fields take JSON strings as given (no trimming), other values are null;
* ``products`` is an array of line objects; missing, null or empty means no
  lines.

All of this runs as built-in expressions, with no Python per row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class KindSpec:
    """Declared fields of one document kind: name -> Spark type ('bigint', 'int', 'string')."""

    header: tuple[tuple[str, str], ...]
    lines: tuple[tuple[str, str], ...] = ()


# Declared payload fields per kind; ids are 64-bit like the store's keys,
# amounts, prices and role ids 32-bit.
KINDS: dict[str, KindSpec] = {
    "shipment": KindSpec(
        header=(("date", "string"), ("supplier_id", "bigint"), ("emp_id", "bigint")),
        lines=(("id", "bigint"), ("name", "string"), ("description", "string"),
               ("amount", "int"), ("price", "int"), ("barcode", "string"))),
    "open": KindSpec(
        header=(("customer_id", "bigint"), ("date", "string"), ("date_create", "string")),
        lines=(("barcode", "string"), ("amount", "int"))),
    "close": KindSpec(
        header=(("date", "string"), ("customer_id", "bigint"), ("emp_id", "bigint"),
                ("dispatch_id", "bigint")),
        lines=(("barcode", "string"), ("amount", "int"))),
    "refuse": KindSpec(
        header=(("dispatch_id", "bigint"), ("emp_id", "bigint"), ("cus_id", "bigint"),
                ("date", "string"))),
    "edit": KindSpec(
        header=(("id", "bigint"), ("name", "string"), ("description", "string"),
                ("price", "int"))),
    "delete": KindSpec(header=(("id", "bigint"),)),
    "role": KindSpec(header=(("user_id", "bigint"), ("access_id", "int"))),
    "user": KindSpec(
        header=(("surname", "string"), ("name", "string"), ("patronymic", "string"),
                ("login", "string"), ("password", "string"), ("access", "int"))),
}

_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
_OBJECT_TEXT_RE = r"^[ \t\r\n]*\{"


def dedupe_documents(doc_log: DataFrame) -> DataFrame:
    """One row per seq: repeated deliveries of a document are identical rows."""
    return doc_log.dropDuplicates(["seq"])


def _member(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _typed(m: Column, dtype: str) -> tuple[Column, Column | None]:
    """Typed value of a member and, for integers, a flag that the value is not one."""
    kind = F.schema_of_variant(m)
    text = F.try_variant_get(m, "$", "string")
    if dtype == "string":
        return F.when(kind == "STRING", text), None
    looks_integer = kind.isin(*_INTEGER_TYPES) | ((kind == "STRING") & text.rlike(r"\A-?[0-9]+\z"))
    value = F.when(looks_integer, text.try_cast(dtype))
    present = m.isNotNull() & (kind != "VOID")
    return value, present & value.isNull()


def parse_kind(docs: DataFrame, kind: str, keep: tuple[str, ...] = ()) -> DataFrame:
    """Typed view of the documents of one kind.

    Output: seq, kind, received_at, valid_json (payload is a JSON object),
    bad_type (a declared integer field, header or line, holds a non-integer),
    the kind's header fields, and for kinds with lines ``lines``: an array of
    structs (line_no, fields..., in payload order), empty when there are none.
    """
    spec = KINDS[kind]
    # JSON allows repeated keys; the last one counts.
    docs.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # Alone in brackets the payload must be the only element: text after the object makes it no JSON document.
    # Each step has a select of its own, so that a payload is parsed once and not for every use of the result.
    base = docs.where(F.col("kind") == kind).select(
        "seq", "kind", "received_at", *keep, F.col("payload").rlike(_OBJECT_TEXT_RE).alias("_object"),
        F.try_variant_get(F.try_parse_json(F.concat(F.lit("["), "payload", F.lit("]"))), "$", "array<variant>").alias("_all"))
    base = base.withColumn("_v", F.when(F.col("_object") & (F.size("_all") == 1), F.col("_all")[0])).withColumn(
        "valid_json", F.col("_v").isNotNull())
    vcol = F.col("_v")
    cols: list[Column] = [F.col("seq"), F.col("kind"), F.col("received_at"), *[F.col(k) for k in keep],
                          F.col("valid_json")]
    bad_flags: list[Column] = []
    for name, dtype in spec.header:
        value, bad = _typed(_member(vcol, name), dtype)
        cols.append(value.alias(name))
        if bad is not None:
            bad_flags.append(bad)
    if spec.lines:
        arr = F.coalesce(F.try_variant_get(vcol, "$.products", "array<variant>"),
                         F.array().cast("array<variant>"))

        def line_struct(e: Column, i: Column) -> Column:
            parts = [i.alias("line_no")]
            for name, dtype in spec.lines:
                value, _ = _typed(_member(e, name), dtype)
                parts.append(value.alias(name))
            return F.struct(*parts)

        def line_bad(e: Column) -> Column:
            flags = [b for name, dtype in spec.lines
                     for b in [_typed(_member(e, name), dtype)[1]] if b is not None]
            out = F.lit(False)
            for b in flags:
                out = out | F.coalesce(b, F.lit(False))
            return out

        cols.append(F.transform(arr, line_struct).alias("lines"))
        bad_flags.append(F.exists(arr, line_bad))
    bad_type = F.lit(False)
    for b in bad_flags:
        bad_type = bad_type | F.coalesce(b, F.lit(False))
    cols.append((F.col("valid_json") & bad_type).alias("bad_type"))
    return base.select(*cols)


def parse_document_headers(doc_log: DataFrame) -> DataFrame:
    """Header fields of shipment, open and close documents with their declared types.

    One row per seq; fields a kind does not declare are null; line_count is the
    number of product lines (0 when missing or when the payload is not valid).
    """
    docs = dedupe_documents(doc_log.where(F.col("kind").isin("shipment", "open", "close")))
    out_cols = [("date", "string"), ("date_create", "string"), ("supplier_id", "bigint"),
                ("emp_id", "bigint"), ("customer_id", "bigint"), ("dispatch_id", "bigint")]
    parts = []
    for kind in ("shipment", "open", "close"):
        parsed = parse_kind(docs, kind)
        declared = {n for n, _ in KINDS[kind].header}
        parts.append(parsed.select(
            "seq", "kind", "valid_json",
            *[(F.col(n) if n in declared else F.lit(None)).cast(t).alias(n) for n, t in out_cols],
            F.size("lines").cast("int").alias("line_count")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def parse_document_lines(doc_log: DataFrame) -> DataFrame:
    """One typed row per product line of shipment, open and close documents, in payload order."""
    docs = dedupe_documents(doc_log.where(F.col("kind").isin("shipment", "open", "close")))
    parts = []
    for kind in ("shipment", "open", "close"):
        parsed = parse_kind(docs, kind).where("valid_json")
        line = F.explode("lines").alias("l")
        declared = {n for n, _ in KINDS[kind].lines}
        exploded = parsed.select("seq", "kind", line)
        parts.append(exploded.select(
            "seq", "kind", F.col("l.line_no").cast("int").alias("line_no"),
            F.col("l.barcode").alias("barcode"), F.col("l.amount").cast("int").alias("amount"),
            *[(F.col(f"l.{n}") if n in declared else F.lit(None)).cast(t).alias(n)
              for n, t in (("name", "string"), ("description", "string"), ("price", "int"))]))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_documents(doc_log: DataFrame) -> DataFrame:
    """Documents that cannot be read as their kind's declared schema, with the cause.

    problem: 'unknown_kind' (kind not one of the eight), else 'bad_json' (payload
    not a JSON object), else 'bad_type' (a declared integer field holds a
    non-integer). Other documents give no row.
    """
    # Repeated deliveries go last: few documents have a problem, so few payloads are sorted.
    docs, known = doc_log, list(KINDS)
    unknown = docs.where(~F.col("kind").isin(*known) | F.col("kind").isNull()).select(
        "seq", "kind", F.lit("unknown_kind").alias("problem"), "payload")
    parts = [unknown]
    for kind in known:
        parsed = parse_kind(docs, kind, keep=("payload",))
        flagged = parsed.where(~F.col("valid_json") | F.col("bad_type")).select(
            "seq", "kind", F.when(~F.col("valid_json"), F.lit("bad_json")).otherwise(F.lit("bad_type"))
            .alias("problem"), "payload")
        parts.append(flagged)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return dedupe_documents(out)


def write_quarantine(doc_log: DataFrame, path: str) -> DataFrame:
    """Write quarantined documents to ``path``/quarantined, all others to ``path``/readable; return the quarantined ones."""
    spark = doc_log.sparkSession
    quarantine_documents(doc_log).write.parquet(f"{path}/quarantined")
    quarantined = spark.read.parquet(f"{path}/quarantined")
    # Only documents that were delivered repeatedly are compared; the payloads of all others stay where they are.
    repeated = doc_log.groupBy(F.col("seq").alias("repeated")).count().where("count > 1").select("repeated")
    again = F.col("seq").eqNullSafe(F.col("repeated"))
    once = doc_log.join(repeated, again, "left_anti").union(dedupe_documents(doc_log.join(repeated, again, "left_semi")))
    once.join(quarantined, "seq", "left_anti").write.parquet(f"{path}/readable")
    return quarantined
