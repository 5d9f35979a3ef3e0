"""Judge documents of all kinds together, in seq order.

Each document sees the state that all earlier accepted documents left, of
whatever kind: a close can ship what an earlier shipment brought, an edit frees a
name for a new product, a role change decides who may sign later documents.

Documents depend on earlier ones in four ways:

* roles: role changes are judged by the stored state alone, so a user's role at
  a seq is the last accepted change before it;
* claims: a shipment date, a dispatch date or a dispatch is taken by the first
  accepted document that names it;
* stock: a running sum of accepted receipts and closes per barcode;
* names: how many products hold a name is a running sum, too: an edit or a new
  product adds one, an edit away from the name takes one off.

The last three depend on verdicts, and verdicts on them; ``contest`` settles both. Documents that no other one can
affect (enough stock whatever happens, a name nobody else wants) stay out of that, so it handles only what is contested.

Failures are structs (stage, line, rule, reason); the least one is the reason a
document is rejected for, as rules are checked for the header, then line by
line, then for the document as a whole.

Ids in documents mean records that existed before the log: ``known_ids`` gives the
largest such id of users, products and dispatches when the log is applied in
several parts.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Set
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.operators.neighbours import neighbours
from stockroom.plans.apply import contest
from stockroom.plans.apply.common import documents_of, role_in
from stockroom.plans.apply.contest import HEADER, LINE, TAKEN, WHOLE
from stockroom.schema import (DOCUMENT_KINDS, ROLE_ADMIN, ROLE_CUSTOMER, ROLE_EMPLOYEE, ROLE_SUPPLIER, STATUS_CLOSED,
                              STATUS_REFUSED)
from stockroom.session import intermediate_tables, materialize
from stockroom.sources.tables import State

#: Per kind, the common column that holds each payload field.
_FIELDS = {
    "shipment": {"date": "date", "partner_id": "supplier_id", "employee_id": "emp_id"},
    "open": {"date": "date", "date_create": "date_create", "partner_id": "customer_id"},
    "close": {"date": "date", "partner_id": "customer_id", "employee_id": "emp_id", "dispatch_id": "dispatch_id"},
    "refuse": {"date": "date", "partner_id": "cus_id", "employee_id": "emp_id", "dispatch_id": "dispatch_id"},
    "edit": {"product_id": "id", "name": "name", "description": "description", "price": "price"},
    "delete": {"product_id": "id"},
    "role": {"user_id": "user_id", "access": "access_id"},
    "user": {c: c for c in ("surname", "name", "patronymic", "login", "password", "access")},
}
_LINE = {"line_no": "int", "barcode": "string", "amount": "int", "name": "string", "description": "string", "price": "int"}
_TYPES = {c: "string" for c in ("date", "date_create", "name", "description", "surname", "patronymic", "login", "password")} | {
    c: "bigint" for c in ("partner_id", "employee_id", "dispatch_id", "product_id", "user_id")} | {"price": "int", "access": "int"}


@dataclass(frozen=True)
class JudgedLog:
    """Documents with their reason (null: accepted), and the product lines of the readable ones."""

    documents: DataFrame
    lines: DataFrame


def _fail(condition: Column, stage: int, rule: int, reason: Column | str, line: Column | None = None) -> Column:
    """A failure where the condition is true (a null condition is not)."""
    reason = F.lit(reason) if isinstance(reason, str) else reason
    return F.when(condition, F.struct(F.lit(stage).alias("stage"), (F.lit(-1) if line is None else line).cast("int").alias("line"),
                                      F.lit(rule).alias("rule"), reason.alias("reason")))


def _least(*failures: Column) -> Column:
    return F.array_min(F.array_compact(F.array(*failures)))


def _parsed(doc_log: DataFrame, kinds: Collection[str]) -> DataFrame:
    """Documents of some kinds in common columns, one row per seq."""
    def of_kind(kind: str) -> DataFrame:
        docs = documents_of(doc_log, kind)
        if "lines" in docs.columns:
            given = {f.name for f in docs.schema["lines"].dataType.elementType.fields}
            docs = docs.withColumn("lines", F.transform("lines", lambda line: F.struct(
                *[(line[n] if n in given else F.lit(None)).cast(t).alias(n) for n, t in _LINE.items()])))
        return docs.select("seq", F.lit(kind).alias("kind"), "bad_json", *[F.col(c) for c in docs.columns if c == "lines"],
                           *[F.col(source).alias(name) for name, source in _FIELDS[kind].items()])

    docs = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), map(of_kind, kinds))
    lines = "array<struct<" + ", ".join(f"{n}: {t}" for n, t in _LINE.items()) + ">>"
    absent = {c: t for c, t in {**_TYPES, "lines": lines}.items() if c not in docs.columns}
    return docs.select("*", *[F.lit(None).cast(t).alias(c) for c, t in absent.items()])


def _people(docs: DataFrame, users: DataFrame, access_roles: DataFrame, roles_change: bool) -> DataFrame:
    """Per seq the users that a document names (partner, employee, person), each with the role held at that seq."""
    slots = {"partner": "partner_id", "employee": "employee_id", "person": "user_id"}
    named = docs.where("not bad_json").select("seq", F.inline(F.array(*[
        F.struct(F.lit(slot).alias("slot"), F.col(c).alias("id")) for slot, c in slots.items()]))).where("id is not null")
    named = named.join(users.select("id", F.col("access").alias("stored")), "id")
    held = named.select("seq", "slot", F.col("stored").alias("access"))
    if roles_change:
        held = _roles_in_time(docs, named, users, access_roles)
    return held.groupBy("seq").agg(*[F.max(F.when(F.col("slot") == slot, F.struct("access"))).alias(slot) for slot in slots])


def _roles_in_time(docs: DataFrame, named: DataFrame, users: DataFrame, access_roles: DataFrame) -> DataFrame:
    """The role of each named user after the last accepted role change before the document."""
    changes = (docs.where("kind = 'role' and not bad_json").select("seq", F.col("user_id").alias("id"), "access")
               .join(access_roles.select(F.col("id").alias("access")).distinct(), "access", "left_semi")
               .join(users.select("id"), "id", "left_semi"))
    changed = changes.select("id").distinct()
    rows = named.join(changed, "id", "left_semi").unionByName(
        changes.withColumn("slot", F.lit("~change")), allowMissingColumns=True)
    moving = neighbours(rows, ["id"], ["seq", "slot"], before={
        "now": F.when(F.col("slot") == "~change", F.struct("access"))}).where("slot <> '~change'").select(
        "seq", "slot", F.coalesce("now.access", "stored").alias("access"))
    fixed = named.join(changed, "id", "left_anti").select("seq", "slot", F.col("stored").alias("access"))
    return moving.union(fixed)


def _claim() -> Column:
    """What only one document may take: a shipment date, a dispatch date or a dispatch."""
    return (F.when(F.col("kind") == "shipment", F.concat(F.lit("shipment date "), "date"))
            .when(F.col("kind") == "open", F.concat(F.lit("dispatch date "), "date"))
            .when(F.col("kind").isin("close", "refuse"), F.concat(F.lit("dispatch "), F.col("dispatch_id").cast("string"))))


def _stored_claims(state: State, dispatch: DataFrame) -> DataFrame:
    """Claims of the stored state, with the reason a document that names one fails for (null: it may take it)."""
    status = (F.when(F.col("status_id") == STATUS_CLOSED, "closed").when(F.col("status_id") == STATUS_REFUSED, "refused"))
    return (state.shipments.select(F.concat(F.lit("shipment date "), "date").alias("claim"), F.lit("date_taken").alias("held"))
            .union(state.dispatch.select(F.concat(F.lit("dispatch date "), "date"), F.lit("date_taken")))
            .union(dispatch.select(F.concat(F.lit("dispatch "), F.col("id").cast("string")), status))
            .where("claim is not null").distinct())


def _header_failure() -> Column:
    """The first fixed rule that a document breaks outside its lines."""
    c = F.col
    partner, employee = c("partner.access"), c("employee.access")
    rules = {
        "shipment": [("not_supplier", ~role_in(partner, ROLE_SUPPLIER, ROLE_ADMIN)),
                     ("not_employee", ~role_in(employee, ROLE_EMPLOYEE, ROLE_ADMIN)),
                     ("no_employee", c("employee").isNull()), ("no_supplier", c("partner").isNull())],
        "open": [("no_customer", c("partner").isNull()), ("not_customer", ~role_in(partner, ROLE_CUSTOMER, ROLE_ADMIN)),
                 ("date_taken", c("date").isNull() | c("date_create").isNull() | c("held").isNotNull())],
        "close": [("no_customer", c("partner").isNull()), ("not_customer", ~role_in(partner, ROLE_CUSTOMER, ROLE_ADMIN)),
                  ("no_employee", c("employee").isNull()), ("not_employee", ~role_in(employee, ROLE_EMPLOYEE, ROLE_ADMIN)),
                  ("no_dispatch", c("known_claim").isNull())],
        "refuse": [("no_dispatch", c("known_claim").isNull())],
        "edit": [("no_product", c("known_product").isNull()), ("bad_value", c("name").isNull() | c("price").isNull())],
        "delete": [("no_product", c("known_product").isNull())],
        "role": [("unknown_role", c("person").isNotNull() & c("known_role").isNull())],
        "user": [("bad_value", reduce(Column.__or__, [c(f).isNull() for f in _FIELDS["user"]])),
                 ("unknown_role", c("known_role").isNull())],
    }
    held = F.col("kind").isin("close", "refuse") & c("held").isNotNull()
    late = {  # behind the rules on what earlier documents took
        "refuse": [("unknown_employee", c("employee_id").isNotNull() & c("employee").isNull()),
                   ("bad_value", c("date").isNull() | c("partner_id").isNull()), ("unknown_customer", c("partner").isNull())],
        "edit": [("no_description", c("description").isNull())],
    }
    of_kind = [_fail((c("kind") == kind) & condition, HEADER, start + i, reason)
               for start, group in ((1, rules), (TAKEN + 1, late)) for kind, own in group.items()
               for i, (reason, condition) in enumerate(own)]
    return _least(_fail(c("bad_json"), HEADER, 0, "bad_json"), _fail(held, HEADER, TAKEN, c("held")), *of_kind,
                  _fail((c("kind") == "shipment") & (c("date").isNull() | c("held").isNotNull()), WHOLE, 0, "date_taken"))


def _line_failure() -> Column:
    """The first fixed rule that a line breaks; the last one concerns the whole document."""
    c, kind = F.col, F.col("kind")
    ships, line = kind == "shipment", F.col("line_no")
    no_amount = c("amount").isNull() | (c("amount") < 0)
    return _least(
        _fail(ships & (c("name").isNull() | c("price").isNull() | c("barcode").isNull() | no_amount), LINE, 0, "bad_line", line),
        _fail(ships & (c("repeats") > 1), LINE, 1, "repeated_barcode", line),
        _fail(~ships & c("barcode").isNull(), LINE, 0, "unknown_barcode", line),
        _fail((kind == "close") & (c("booked") != c("amount")), LINE, 2, "amount_mismatch", line),
        _fail(~ships & (no_amount | ((kind == "close") & c("date").isNull())), LINE, 3, "bad_line", line),
        _fail(ships & c("description").isNull(), WHOLE, 1, "no_description"))


def _steps(state: State, heads: DataFrame, lines: DataFrame, kinds: Set[str]) -> DataFrame:
    """The steps (``contest.STEP``) of documents and lines whose verdict depends on earlier verdicts, or others' on them."""
    c, candidate = F.col, F.col("fixed").isNull()
    heads = heads.withColumn("candidate", candidate)
    lines = lines.join(heads.select("seq", "candidate"), "seq")
    steps = []
    if kinds & {"shipment", "open", "close", "refuse"}:
        claims = heads.where("claim is not null").withColumn("takes", (c("kind") != "close") | c("has_lines"))
        several = claims.groupBy("claim").agg(F.count("*").alias("n"), F.max(c("candidate") & c("takes")).alias("c"))
        steps.append(claims.join(several.where("n > 1 and c").select("claim"), "claim", "left_semi").select(
            "seq", "kind", "candidate", F.lit("claim").alias("step"), c("claim").alias("key"), c("takes").cast("bigint").alias("units")))
    if kinds & {"open", "close"}:
        steps += _stock_steps(lines)
    named = []
    if "shipment" in kinds:
        named.append(lines.where("kind = 'shipment' and barcode is not null and stock is null").select(
            "seq", "kind", "candidate", F.lit("new").alias("step"), "line_no", c("barcode").alias("key"), "name"))
    if "edit" in kinds:
        named.append(heads.where("kind = 'edit' and known_product is not null and name is not null").select(
            "seq", "kind", "candidate", F.lit("edit").alias("step"), c("product_id").cast("string").alias("key"), "name",
            c("stored_name").alias("held")))
    if named:
        named = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), named)
        steps.append(named.join(_contested_names(state.products, named), "name", "left"))
    steps = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), steps)
    return steps.select(*[(c(n) if n in steps.columns else F.lit(None)).cast(t).alias(n) for n, t in contest.STEP.items()])


def _stock_steps(lines: DataFrame) -> list[DataFrame]:
    """Lines that closes might leave without stock, and all that moves the stock of their barcodes."""
    units = F.when(F.col("kind") == "close", -F.col("amount")).otherwise(F.col("amount")).cast("bigint")
    moves = lines.where("kind in ('shipment', 'close') and candidate").withColumn("units", units)
    # Stock can fall no lower than all closes together bring it.
    lowest = moves.where("units < 0").groupBy("barcode").agg(F.sum("units").alias("closes"))
    reads = lines.where("kind <> 'shipment' and barcode is not null").join(lowest, "barcode", "left")
    floor = F.col("stock") + F.coalesce("closes", F.lit(0))
    # The lines of a close add up; those of an open are checked one by one.
    earlier = F.when(F.col("kind") == "close", F.col("earlier_units"))
    need = F.coalesce(earlier, F.lit(0)) + F.coalesce("amount", F.lit(0))
    safe = F.col("stock").isNotNull() & F.when((F.col("kind") == "close") & F.col("candidate"), floor >= 0).otherwise(need <= floor)
    reads = reads.where(~safe).select("seq", "kind", "candidate", F.lit("read").alias("step"), "line_no", F.col("barcode").alias("key"),
                                      F.col("stock").alias("stored"), F.when(F.col("amount").isNotNull(), need).alias("units"))
    moves = moves.select("seq", "kind", "candidate", F.lit("move").alias("step"), "line_no", F.col("barcode").alias("key"), "units")
    return [reads, moves.join(reads.select("key").distinct(), "key", "left_semi")]


def _contested_names(products: DataFrame, named: DataFrame) -> DataFrame:
    """Names that two products could hold, with the number of stored holders."""
    wanted = named.where("name is not null").select("name", F.concat_ws(" ", "step", "key").alias("holder"))
    stored = products.join(wanted.select("name").distinct(), "name", "left_semi")
    holders = wanted.withColumn("stored", F.lit(0)).union(
        stored.select("name", F.concat(F.lit("edit "), "id"), F.lit(1))).groupBy("name", "holder").agg(F.max("stored").alias("stored"))
    return holders.groupBy("name").agg(F.count("*").alias("n"), F.sum("stored").alias("stored")).where("n > 1").select("name", "stored")


def largest_ids(state: State) -> dict[str, int]:
    """The largest stored id of users, products and dispatches: those that a log's documents may name."""
    return {name: getattr(state, name).agg(F.max("id")).first()[0] or 0 for name in ("users", "products", "dispatch")}


def judge_in_order(state: State, doc_log: DataFrame, known_ids: Mapping[str, int] | None = None,
                   kinds: Collection[str] = DOCUMENT_KINDS) -> JudgedLog:
    """Judge all documents of ``kinds`` in seq order; others are left out."""
    def known(name: str) -> DataFrame:
        table = getattr(state, name)
        return table if known_ids is None else table.where(F.col("id") <= known_ids[name])

    with intermediate_tables() as kept:
        docs = materialize(_parsed(doc_log, kinds).withColumn("claim", _claim()), "parsed-documents")
        claims = _stored_claims(state, known("dispatch")).join(docs.select("claim").distinct(), "claim", "left_semi")
        people = _people(docs, known("users"), state.access_roles, "role" in kinds)
        roles = state.access_roles.select(F.col("id").alias("access"), F.lit(True).alias("known_role")).distinct()
        edited = known("products").select(F.col("id").alias("product_id"), F.col("name").alias("stored_name"),
                                          F.lit(True).alias("known_product")).join(
            docs.select("product_id").distinct(), "product_id", "left_semi")
        heads = (docs.join(people, "seq", "left").join(claims.withColumn("known_claim", F.lit(True)), "claim", "left")
                 .join(roles, "access", "left").join(edited, "product_id", "left"))

        lines = docs.where("not bad_json").select("seq", "kind", "date", "dispatch_id", F.inline("lines"))
        stocked = state.products.join(lines.select("barcode").distinct(), "barcode", "left_semi").select(
            "barcode", F.col("id").alias("line_product"), F.col("amount").cast("bigint").alias("stock"))
        closing = lines.where("kind = 'close'").select("dispatch_id").distinct()
        booked = (state.product_dispatch.join(closing, "dispatch_id", "left_semi")
                  .groupBy("dispatch_id", F.col("product_id").alias("line_product")).agg(F.min("product_amount").alias("booked")))
        of_barcode = Window.partitionBy("seq", "barcode").orderBy("line_no")
        lines = (lines.join(stocked, "barcode", "left").join(booked, ["dispatch_id", "line_product"], "left")
                 .withColumn("repeats", F.row_number().over(of_barcode))
                 .withColumn("earlier_units", F.sum("amount").over(of_barcode.rowsBetween(Window.unboundedPreceding, -1))))
        lines = materialize(lines.withColumn("failure", _line_failure()), "document-lines")
        bad_lines = lines.groupBy("seq").agg(F.min("failure").alias("line_failure"))
        heads = heads.join(bad_lines, "seq", "left").select(
            *[c for c in docs.columns if c != "lines"], (F.size("lines") > 0).alias("has_lines"), "known_product", "stored_name",
            _least(_header_failure(), F.col("line_failure")).alias("fixed"))
        heads = materialize(heads, "document-heads")

        failures = contest.settle(_steps(state, heads, lines, set(kinds)))
        judged = heads.join(failures, "seq", "left")
        judged = judged.withColumn("reason", _least(F.col("fixed"), F.col("failure"))["reason"]).drop("fixed", "failure", "claim")
        judged = materialize(judged, "judged-documents")
        kept += [judged, lines]
    return JudgedLog(judged, lines.select("seq", "kind", *_LINE, F.col("line_product").alias("product_id")))


def verdicts_of(log: JudgedLog) -> DataFrame:
    return log.documents.select("seq", "kind", F.col("reason").isNull().alias("accepted"), "reason")
