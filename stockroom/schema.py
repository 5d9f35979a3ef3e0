"""Table layouts and the fixed ids of the store."""

from __future__ import annotations

from pyspark.sql import types as T

# Access role ids: 1 admin passes every role check, 2 manager is never
# checked, 3 warehouse employee, 4 supplier, 5 customer.
ROLE_ADMIN = 1
ROLE_MANAGER = 2
ROLE_EMPLOYEE = 3
ROLE_SUPPLIER = 4
ROLE_CUSTOMER = 5

# Dispatch status ids: 1 open, 2 closed, 3 refused. Shipments only use status 1.
STATUS_OPEN = 1
STATUS_CLOSED = 2
STATUS_REFUSED = 3
SHIPMENT_STATUS_ACCEPTED = 1
SHIPMENT_STATUS_IDS = (SHIPMENT_STATUS_ACCEPTED,)

#: The eleven state tables, in dependency order (parents first).
STATE_TABLES = (
    "access_roles", "dispatch_status", "users", "products", "shipments",
    "products_shipments", "shipment_history", "dispatch", "product_dispatch",
    "dispatch_history", "product_history",
)

#: Document kinds of the log.
DOCUMENT_KINDS = ("shipment", "open", "close", "refuse", "edit", "delete", "role", "user")

L, I, S, B = T.LongType(), T.IntegerType(), T.StringType(), T.BooleanType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


TABLE_SCHEMAS: dict[str, T.StructType] = {
    "access_roles": _struct(("id", I), ("name", S)),
    "dispatch_status": _struct(("id", I), ("name", S)),
    "users": _struct(("id", L), ("surname", S), ("name", S), ("patronymic", S), ("login", S),
                     ("password", S), ("access", I), ("is_delete", B)),
    "products": _struct(("id", L), ("name", S), ("description", S), ("amount", I), ("price", I),
                        ("barcode", S), ("is_delete", B)),
    "shipments": _struct(("id", L), ("supplier_id", L), ("employee_id", L), ("status_id", I),
                         ("date", S)),
    "products_shipments": _struct(("shipment_id", L), ("product_id", L), ("product_amount", I)),
    "shipment_history": _struct(("datetime", S), ("supplier_id", L), ("employee_id", L),
                                ("status_id", I), ("shipment_id", L)),
    "dispatch": _struct(("id", L), ("date", S), ("employee_id", L), ("status_id", I),
                        ("date_create", S), ("customer_id", L)),
    "product_dispatch": _struct(("dispatch_id", L), ("product_id", L), ("product_amount", I)),
    "dispatch_history": _struct(("date", S), ("employee_id", L), ("status_id", I),
                                ("customer_id", L), ("dispatch_id", L)),
    "product_history": _struct(("product_id", L), ("name", S), ("description", S), ("amount", I),
                               ("price", I), ("barcode", S), ("is_delete", B)),
}

DOC_LOG_SCHEMA = _struct(("seq", L), ("kind", S), ("source", S),
                         ("received_at", T.TimestampType()), ("payload", S))

#: Columns the store declares nullable; every other state column is NOT NULL.
NULLABLE_COLUMNS = {
    ("products", "description"),
    ("dispatch", "employee_id"),
    ("dispatch_history", "employee_id"),
}

#: Primary keys and unique indexes: (table, column).
UNIQUE_KEYS = (
    ("access_roles", "id"), ("access_roles", "name"),
    ("dispatch_status", "id"), ("dispatch_status", "name"),
    ("users", "id"),
    ("products", "id"), ("products", "barcode"), ("products", "name"),
    ("shipments", "id"), ("shipments", "date"),
    ("dispatch", "id"), ("dispatch", "date"),
)

#: Declared foreign keys: (child table, child column, parent table).
#: ``shipment_statuses`` is the fixed one-row table of shipment status ids.
FOREIGN_KEYS = (
    ("users", "access", "access_roles"),
    ("dispatch", "status_id", "dispatch_status"),
    ("dispatch_history", "status_id", "dispatch_status"),
    ("dispatch", "employee_id", "users"),
    ("dispatch", "customer_id", "users"),
    ("shipments", "supplier_id", "users"),
    ("shipments", "employee_id", "users"),
    ("shipment_history", "employee_id", "users"),
    ("dispatch_history", "employee_id", "users"),
    ("dispatch_history", "customer_id", "users"),
    ("dispatch_history", "dispatch_id", "dispatch"),
    ("product_dispatch", "dispatch_id", "dispatch"),
    ("product_history", "product_id", "products"),
    ("products_shipments", "product_id", "products"),
    ("product_dispatch", "product_id", "products"),
    ("products_shipments", "shipment_id", "shipments"),
    ("shipments", "status_id", "shipment_statuses"),
    ("shipment_history", "status_id", "shipment_statuses"),
)
