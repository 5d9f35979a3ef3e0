"""Apply jobs whose verdicts need at most one ordered pass per key.

* ``register_users`` and ``change_user_roles``, ``delete_products``: rules
  read the stored state only;
* ``refuse_dispatches``: a dispatch can be refused once; the first document
  that passes every other rule wins it, later ones see it refused;
* ``open_dispatches``: a dispatch date can be taken once; the first document
  with that date that passes every other rule wins it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stockroom.plans.apply.common import (ApplyResult, documents_of, first_failing, role_in, user_roles,
                                          verdicts, with_new_ids)
from stockroom.schema import (ROLE_ADMIN, ROLE_CUSTOMER, STATUS_CLOSED, STATUS_OPEN, STATUS_REFUSED)
from stockroom.sources.tables import State


def register_users(state: State, doc_log: DataFrame) -> ApplyResult:
    """Append one user per accepted registration (new id after the largest, is_delete false).

    Reasons: bad_json, bad_value (a required field null), unknown_role.
    Logins may repeat, also with stored users.
    """
    docs = documents_of(doc_log, "user")
    roles = state.access_roles.select(F.col("id").alias("access"), F.lit(True).alias("role_exists"))
    j = docs.join(roles, "access", "left")
    required = ["surname", "name", "patronymic", "login", "password", "access"]
    reason = first_failing([
        ("bad_json", F.col("bad_json")),
        ("bad_value", F.greatest(*[F.col(c).isNull() for c in required])),
        ("unknown_role", F.col("role_exists").isNull()),
    ])
    judged = j.withColumn("reason", reason)

    def with_new_users() -> State:
        accepted = with_new_ids(judged.where(F.col("reason").isNull()), state.users, ["seq"], "id")
        return state.append("users", accepted.select("id", "surname", "name", "patronymic", "login", "password", "access",
                                                     F.lit(False).alias("is_delete")))
    return ApplyResult(verdicts(judged), with_new_users)


def change_user_roles(state: State, doc_log: DataFrame) -> ApplyResult:
    """Set users' access from role changes; the largest accepted seq per user wins.

    Reasons: bad_json, unknown_role (stored user and a null or unknown role).
    A change naming no stored user is accepted and changes nothing.
    """
    docs = documents_of(doc_log, "role")
    roles = state.access_roles.select(F.col("id").alias("access_id"), F.lit(True).alias("role_exists"))
    users = state.users.select(F.col("id").alias("user_id"), F.lit(True).alias("user_exists"))
    j = docs.join(roles, "access_id", "left").join(users, "user_id", "left")
    reason = first_failing([
        ("bad_json", F.col("bad_json")),
        ("unknown_role", F.col("user_exists") & F.col("role_exists").isNull()),
    ])
    judged = j.withColumn("reason", reason)
    last = (judged.where(F.col("reason").isNull() & F.col("user_exists"))
            .groupBy("user_id").agg(F.max_by("access_id", "seq").alias("new_access")))
    users_out = (state.users.join(last.withColumnRenamed("user_id", "id"), "id", "left")
                 .withColumn("access", F.coalesce("new_access", "access"))
                 .select(*state.users.columns))
    return ApplyResult(verdicts(judged), lambda: state.with_tables(users=users_out))


def delete_products(state: State, doc_log: DataFrame) -> ApplyResult:
    """Soft-delete products; one history row per accepted document with the stored values.

    Reasons: bad_json, no_product. Deleting a deleted product is accepted.
    """
    docs = documents_of(doc_log, "delete")
    p = state.products
    j = docs.join(p.select(F.col("id"), F.lit(True).alias("product_exists")), "id", "left")
    reason = first_failing([("bad_json", F.col("bad_json")),
                            ("no_product", F.col("product_exists").isNull())])
    judged = j.withColumn("reason", reason)
    accepted = judged.where(F.col("reason").isNull()).select("seq", "id")
    hist = (accepted.join(p, "id", "inner")
            .select(F.col("id").alias("product_id"), "name", "description", "amount", "price", "barcode",
                    F.lit(True).alias("is_delete")))
    deleted_ids = accepted.select("id").distinct().withColumn("_del", F.lit(True))
    products_out = (p.join(deleted_ids, "id", "left")
                    .withColumn("is_delete", F.col("is_delete") | F.coalesce("_del", F.lit(False)))
                    .select(*p.columns))
    return ApplyResult(verdicts(judged),
                       lambda: state.with_tables(products=products_out).append("product_history", hist))


def refuse_dispatches(state: State, doc_log: DataFrame) -> ApplyResult:
    """Refuse open dispatches: status 3 and the document's employee; one history row each.

    Reasons: bad_json, no_dispatch, closed, refused (stored, or refused by an
    earlier accepted document), unknown_employee, bad_value, unknown_customer.
    Per dispatch, the first document passing every other rule is accepted.
    """
    docs = documents_of(doc_log, "refuse")
    d = state.dispatch.select(F.col("id").alias("dispatch_id"), F.col("status_id").alias("stored_status"))
    emp = state.users.select(F.col("id").alias("emp_id"), F.lit(True).alias("emp_exists"))
    cus = state.users.select(F.col("id").alias("cus_id"), F.lit(True).alias("cus_exists"))
    j = (docs.join(d, "dispatch_id", "left")
         .join(emp, "emp_id", "left").join(cus, "cus_id", "left"))
    before = [("bad_json", F.col("bad_json")),
              ("no_dispatch", F.col("dispatch_id").isNull() | F.col("stored_status").isNull()),
              ("closed", F.col("stored_status") == STATUS_CLOSED)]
    stored_refused = [("refused", F.col("stored_status") == STATUS_REFUSED)]
    after = [("unknown_employee", F.col("emp_id").isNotNull() & F.col("emp_exists").isNull()),
             ("bad_value", F.col("date").isNull() | F.col("cus_id").isNull()),
             ("unknown_customer", F.col("cus_exists").isNull())]
    static = j.withColumn("static_reason", first_failing(before + stored_refused + after))
    # The winner of each dispatch: the first document passing every rule on its own.
    w = Window.partitionBy("dispatch_id")
    static = static.withColumn("winner", F.min(F.when(F.col("static_reason").isNull(), F.col("seq"))).over(w))
    reason = first_failing(before + stored_refused
                           + [("refused", F.col("winner") < F.col("seq"))] + after)
    judged = static.withColumn("reason", reason)
    acc = judged.where(F.col("reason").isNull())
    hist = acc.select("date", F.col("emp_id").alias("employee_id"), F.lit(STATUS_REFUSED).alias("status_id"),
                      F.col("cus_id").alias("customer_id"), "dispatch_id")
    changes = acc.select(F.col("dispatch_id").alias("id"), F.col("emp_id").alias("_emp"), F.lit(True).alias("_hit"))
    dispatch_out = (state.dispatch.join(changes, "id", "left")
                    .withColumn("status_id", F.when(F.col("_hit"), F.lit(STATUS_REFUSED)).otherwise(F.col("status_id")))
                    .withColumn("employee_id", F.when(F.col("_hit"), F.col("_emp")).otherwise(F.col("employee_id")))
                    .select(*state.dispatch.columns))
    return ApplyResult(verdicts(judged),
                       lambda: state.with_tables(dispatch=dispatch_out).append("dispatch_history", hist))


def open_dispatches(state: State, doc_log: DataFrame) -> ApplyResult:
    """Open dispatches: a new dispatch (status 1, no employee) with its booked lines and history.

    Reasons: bad_json, no_customer, not_customer, date_taken (null date or
    date_create, a stored date, or a date taken by an earlier accepted
    document), then per line in order: unknown_barcode, short_stock (stored
    stock below the line), bad_line (amount null or negative). Stock is
    neither reduced nor reserved.
    """
    docs = documents_of(doc_log, "open")
    cust = user_roles(state.users, "cus", "customer_id")
    stored_dates = state.dispatch.select(F.col("date")).distinct().withColumn("date_stored", F.lit(True))
    j = docs.join(cust, "customer_id", "left").join(stored_dates, "date", "left")

    lines = j.select("seq", F.explode("lines").alias("l")).select("seq", "l.*")
    products = state.products.select(F.col("barcode"), F.col("id").alias("product_id"),
                                     F.col("amount").alias("stock"))
    lines = lines.join(products, "barcode", "left")
    line_reason = first_failing([
        ("unknown_barcode", F.col("product_id").isNull()),
        ("short_stock", F.col("stock") < F.col("amount")),
        ("bad_line", F.col("amount").isNull() | (F.col("amount") < 0)),
    ])
    line_fail = (lines.withColumn("line_reason", line_reason).where(F.col("line_reason").isNotNull())
                 .groupBy("seq").agg(F.min_by("line_reason", "line_no").alias("line_reason")))
    j = j.join(line_fail, "seq", "left")

    before = [("bad_json", F.col("bad_json")),
              ("no_customer", F.col("cus_exists").isNull()),
              ("not_customer", ~role_in(F.col("cus_access"), ROLE_CUSTOMER, ROLE_ADMIN))]
    stored_taken = [("date_taken", F.col("date").isNull() | F.col("date_create").isNull()
                     | F.col("date_stored"))]
    after = [("line", F.col("line_reason").isNotNull())]
    static = j.withColumn("static_reason", first_failing(before + stored_taken + after))
    w = Window.partitionBy("date")
    static = static.withColumn("winner", F.min(F.when(F.col("static_reason").isNull(), F.col("seq"))).over(w))
    reason = first_failing(before + stored_taken + [("date_taken", F.col("winner") < F.col("seq"))] + after)
    judged = static.withColumn("reason", F.when(reason == "line", F.col("line_reason")).otherwise(reason))

    def with_new_dispatches() -> State:
        acc = with_new_ids(judged.where(F.col("reason").isNull()), state.dispatch, ["seq"], "dispatch_id")
        new_dispatch = acc.select(F.col("dispatch_id").alias("id"), "date", F.lit(None).cast("bigint").alias("employee_id"),
                                  F.lit(STATUS_OPEN).alias("status_id"), "date_create", "customer_id")
        acc_lines = acc.select("seq", "dispatch_id", "date", "customer_id").join(lines, "seq", "inner")
        booked = acc_lines.select("dispatch_id", "product_id", F.col("amount").alias("product_amount"))
        hist = acc_lines.select("date", F.lit(None).cast("bigint").alias("employee_id"),
                                F.lit(STATUS_OPEN).alias("status_id"), "customer_id", "dispatch_id")
        return (state.append("dispatch", new_dispatch)
                .append("product_dispatch", booked).append("dispatch_history", hist))
    return ApplyResult(verdicts(judged), with_new_dispatches)
