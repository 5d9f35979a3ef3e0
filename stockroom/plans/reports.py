"""The store's denormalised reports.

Each report joins a fact table (dispatches, shipments or their histories) to
the users table, once per role the fact names, and to the status table. The
users side is a plain shuffled join unless the planner finds it small enough
to broadcast by its own size estimate; rows whose user key is null skip the
join (see ``operators.joins.left_join_on_nullable``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stockroom.operators.joins import left_join_on_nullable
from stockroom.sources.tables import State


def _people(users: DataFrame, prefix: str, key: str, short_pat: str = "pat") -> DataFrame:
    return users.select(F.col("id").alias(key), F.col("surname").alias(f"{prefix}_surname"),
                        F.col("name").alias(f"{prefix}_name"),
                        F.col("patronymic").alias(f"{prefix}_{short_pat}"))


def _name_parties(df: DataFrame, state: State) -> DataFrame:
    """Left-join employee, customer and status names onto rows with emp_id, customer_id, status_id.

    Only the employee may be missing (open dispatches), so only that join
    routes its null keys around the shuffle; customer and status are never null.
    """
    emp = _people(state.users, "emp", "emp_uid")
    cust = _people(state.users, "customer", "cust_uid")
    status = state.dispatch_status.select(F.col("id").alias("st_id"), F.col("name").alias("status_name"))
    out = left_join_on_nullable(df, emp, "emp_id", "emp_uid")
    out = out.join(cust, out["customer_id"] == cust["cust_uid"], "left")
    return out.join(status, out["status_id"] == status["st_id"], "left")


def user_info_by_login(state: State, login: str) -> DataFrame:
    """Profile and role of every user whose login equals ``login`` exactly.

    Login is not unique, so several rows may come back. Users whose access id
    has no role row give no row; the password is never returned.
    """
    return _profiles(state, state.users.where(F.col("login") == login))


def user_info_for_logins(state: State, logins: DataFrame) -> DataFrame:
    """Batch form of ``user_info_by_login``: one lookup per row of ``logins``."""
    return _profiles(state, state.users.join(logins.select("login").distinct(), "login", "left_semi"))


def _profiles(state: State, users: DataFrame) -> DataFrame:
    roles = state.access_roles.select(F.col("id").alias("access_id"), F.col("name").alias("access_name"))
    return (users.join(roles, users["access"] == roles["access_id"], "inner")
            .select(F.col("id").alias("user_id"), "surname", "name", "patronymic", "login",
                    "access_id", "access_name"))


def dispatches_report(state: State) -> DataFrame:
    """Every dispatch with employee, customer and status names (dispatch_date is date_create)."""
    d = state.dispatch.select(F.col("id").alias("dispatch_id"), F.col("employee_id").alias("emp_id"),
                              "status_id", F.col("date_create").alias("dispatch_date"), "customer_id")
    d = _name_parties(d, state)
    return d.select("dispatch_id", "emp_id", "emp_surname", "emp_name", "emp_pat", "status_id",
                    "status_name", "dispatch_date", "customer_id", "customer_surname",
                    "customer_name", "customer_pat")


def dispatch_history_report(state: State) -> DataFrame:
    """Every dispatch history event with employee, customer and status names; no row dropped."""
    h = state.dispatch_history.select("dispatch_id", F.col("date").alias("dispatch_date"),
                                      F.col("employee_id").alias("emp_id"), "status_id", "customer_id")
    h = _name_parties(h, state)
    return h.select("dispatch_id", "dispatch_date", "emp_id", "emp_surname", "emp_name", "emp_pat",
                    "status_id", "status_name", "customer_id", "customer_surname", "customer_name",
                    "customer_pat")


def _dispatch_lines(state: State) -> DataFrame:
    products = state.products.select(F.col("id").alias("product_id"),
                                     F.col("name").alias("product_name"),
                                     F.col("description").alias("product_description"),
                                     F.col("barcode").alias("product_barcode"))
    dispatch = state.dispatch.select(F.col("id").alias("dispatch_id"), "customer_id")
    # Products come last, so that their texts are not shuffled with every line.
    return (state.product_dispatch.join(dispatch, "dispatch_id", "inner")
            .join(products, "product_id", "inner"))


def products_by_dispatch(state: State, dispatch_id: int) -> DataFrame:
    """Booked products of one dispatch (deleted products included); unknown id gives no rows."""
    lines = _dispatch_lines(state).where(F.col("dispatch_id") == F.lit(dispatch_id).cast("bigint"))
    return lines.select("customer_id", "product_id", "product_amount", "product_name",
                        "product_description", "product_barcode")


def dispatch_lines_report(state: State) -> DataFrame:
    """The products-by-dispatch report for every dispatch at once."""
    return _dispatch_lines(state).select("dispatch_id", "customer_id", "product_id", "product_amount",
                                         "product_name", "product_description", "product_barcode")


def _shipment_people(df: DataFrame, users: DataFrame) -> DataFrame:
    sup = _people(users, "supplier", "supplier_id")
    emp = _people(users, "employee", "employee_id")
    return df.join(sup, "supplier_id", "inner").join(emp, "employee_id", "inner")


_SHIPMENT_COLUMNS = ("id", "supplier_id", "supplier_surname", "supplier_name", "supplier_pat",
                     "employee_id", "employee_surname", "employee_name", "employee_pat", "date",
                     "product_barcode", "product_amount")


def shipments_report(state: State) -> DataFrame:
    """Every shipment line with supplier and employee names and the product barcode.

    Lines of unknown shipments, users or products give no row (inner joins).
    """
    s = state.shipments.select(F.col("id"), "supplier_id", "employee_id", "date")
    lines = state.products_shipments.select(F.col("shipment_id").alias("id"), "product_id",
                                            "product_amount")
    products = state.products.select(F.col("id").alias("product_id"),
                                     F.col("barcode").alias("product_barcode"))
    out = _shipment_people(s, state.users).join(lines, "id", "inner").join(products, "product_id", "inner")
    return out.select(*_SHIPMENT_COLUMNS)


def shipment_history_report(state: State) -> DataFrame:
    """Shipment history events joined to their shipment lines, with names.

    History keeps one row per line of a shipment and every history row is
    paired with every line of its shipment, so a shipment of n lines gives
    n x n rows, as the store's own report does.

    To keep that product from being formed row by row on the hot path, the
    identical history rows of a shipment are first counted
    (``groupBy`` + ``count``), joined once to the lines, and then repeated
    with ``explode(array_repeat)`` inside the task that owns the shipment.
    """
    h = (state.shipment_history
         .groupBy(F.col("shipment_id").alias("id"), "datetime", "supplier_id", "employee_id")
         .agg(F.count(F.lit(1)).alias("copies")))
    h = _shipment_people(h, state.users)
    lines = state.products_shipments.select(F.col("shipment_id").alias("id"), "product_id",
                                            "product_amount")
    products = state.products.select(F.col("id").alias("product_id"),
                                     F.col("barcode").alias("product_barcode"))
    paired = h.join(lines.join(products, "product_id", "inner"), "id", "inner")
    repeated = paired.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return repeated.select(*[c if c != "date" else F.col("datetime").alias("date")
                             for c in _SHIPMENT_COLUMNS])


USER_INFO_BY_LOGIN_SQL = """
select u.id as user_id, u.surname, u.name, u.patronymic, u.login, r.id as access_id, r.name as access_name
from users u join access_roles r on u.access = r.id
where u.login = 'admin'
"""

DISPATCHES_REPORT_SQL = """
select d.id as dispatch_id, d.employee_id as emp_id, e.surname as emp_surname, e.name as emp_name,
       e.patronymic as emp_pat, d.status_id, s.name as status_name, d.date_create as dispatch_date,
       d.customer_id, c.surname as customer_surname, c.name as customer_name, c.patronymic as customer_pat
from dispatch d
left join users e on e.id = d.employee_id
left join users c on c.id = d.customer_id
left join dispatch_status s on s.id = d.status_id
"""

DISPATCH_HISTORY_REPORT_SQL = """
select h.dispatch_id, h.date as dispatch_date, h.employee_id as emp_id, e.surname as emp_surname,
       e.name as emp_name, e.patronymic as emp_pat, h.status_id, s.name as status_name, h.customer_id,
       c.surname as customer_surname, c.name as customer_name, c.patronymic as customer_pat
from dispatch_history h
left join users e on e.id = h.employee_id
left join users c on c.id = h.customer_id
left join dispatch_status s on s.id = h.status_id
"""

PRODUCTS_BY_DISPATCH_SQL = """
select d.customer_id, p.id as product_id, pd.product_amount, p.name as product_name,
       p.description as product_description, p.barcode as product_barcode
from product_dispatch pd join products p on p.id = pd.product_id join dispatch d on d.id = pd.dispatch_id
where pd.dispatch_id = 1
"""

DISPATCH_LINES_REPORT_SQL = """
select pd.dispatch_id, d.customer_id, p.id as product_id, pd.product_amount, p.name as product_name,
       p.description as product_description, p.barcode as product_barcode
from product_dispatch pd join products p on p.id = pd.product_id join dispatch d on d.id = pd.dispatch_id
"""

SHIPMENTS_REPORT_SQL = """
select s.id, s.supplier_id, su.surname as supplier_surname, su.name as supplier_name,
       su.patronymic as supplier_pat, s.employee_id, e.surname as employee_surname, e.name as employee_name,
       e.patronymic as employee_pat, s.date, p.barcode as product_barcode, ps.product_amount
from shipments s
join users su on su.id = s.supplier_id
join users e on e.id = s.employee_id
join products_shipments ps on ps.shipment_id = s.id
join products p on p.id = ps.product_id
"""

SHIPMENT_HISTORY_REPORT_SQL = """
select h.shipment_id as id, h.supplier_id, su.surname as supplier_surname, su.name as supplier_name,
       su.patronymic as supplier_pat, h.employee_id, e.surname as employee_surname, e.name as employee_name,
       e.patronymic as employee_pat, h.datetime as date, p.barcode as product_barcode, ps.product_amount
from shipment_history h
join users su on su.id = h.supplier_id
join users e on e.id = h.employee_id
join products_shipments ps on ps.shipment_id = h.shipment_id
join products p on p.id = ps.product_id
"""
