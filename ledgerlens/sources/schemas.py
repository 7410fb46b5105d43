"""Declared schemas of the business tables.

Each table is described once: its Spark schema (column order is the stored
order), the columns that must not be NULL, string length limits, defaults for
omitted columns, foreign keys and natural keys.  Loaders, conformers and data
quality checks all read these declarations, so a rule lives in one place.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)
# Sums of money are kept exact and wide: a decimal(12,2) column summed over a
# large table overflows twelve digits long before it overflows thirty-eight.
MONEY_SUM = T.DecimalType(38, 2)


@dataclass(frozen=True)
class TableSpec:
    """Declaration of one stored table."""

    name: str
    schema: T.StructType
    required: tuple[str, ...] = ()
    lengths: dict[str, int] = field(default_factory=dict)
    defaults: dict[str, object] = field(default_factory=dict)
    foreign_keys: dict[str, str] = field(default_factory=dict)
    natural_keys: tuple[str, ...] = ()
    # Rows of one id that differ in created_at are versions; the latest is stored.
    keeps_latest: bool = False

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def has_versions(self) -> bool:
        """True when rows carry a load time that orders versions of one id."""
        return "created_at" in self.columns


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in cols])


_S = T.StringType()
_L = T.LongType()
_I = T.IntegerType()
_D = T.DateType()
_B = T.BooleanType()
_TS = T.TimestampNTZType()

# Defaults of omitted columns.  Every created_at defaults to the load time,
# which is supplied by the caller, so it is not listed here.
EMPLOYEES = TableSpec(
    "employees",
    _struct(("id", _L), ("full_name", _S), ("role", _S), ("email", _S), ("phone", _S),
            ("hire_date", _D), ("is_active", _B), ("created_at", _TS)),
    required=("id", "full_name"),
    lengths={"full_name": 255, "role": 100, "email": 255, "phone": 50},
    defaults={"is_active": True},
)

CUSTOMERS = TableSpec(
    "customers",
    _struct(("id", _L), ("company_name", _S), ("industry", _S), ("country", _S), ("city", _S),
            ("contact_name", _S), ("contact_email", _S), ("contact_phone", _S),
            ("credit_limit", MONEY), ("is_active", _B), ("created_at", _TS)),
    required=("id", "company_name", "industry"),
    lengths={"company_name": 255, "industry": 100, "country": 100, "city": 100,
             "contact_name": 255, "contact_email": 255, "contact_phone": 50},
    defaults={"country": "Turkey", "credit_limit": "0.00", "is_active": True},
)

PRODUCTS = TableSpec(
    "products",
    _struct(("id", _L), ("code", _S), ("name", _S), ("category", _S), ("unit_price", MONEY),
            ("cost_price", MONEY), ("min_stock", _I), ("unit", _S), ("is_active", _B),
            ("created_at", _TS)),
    required=("id", "code", "name", "category", "unit_price", "cost_price"),
    lengths={"code": 100, "name": 255, "category": 100, "unit": 50},
    defaults={"min_stock": 0, "unit": "piece", "is_active": True},
    natural_keys=("code",),
)

SUPPLIERS = TableSpec(
    "suppliers",
    _struct(("id", _L), ("name", _S), ("country", _S), ("city", _S), ("contact_name", _S),
            ("contact_email", _S), ("contact_phone", _S), ("is_active", _B), ("created_at", _TS)),
    required=("id", "name"),
    lengths={"name": 255, "country": 100, "city": 100, "contact_name": 255,
             "contact_email": 255, "contact_phone": 50},
    defaults={"is_active": True},
)

SALES_ORDERS = TableSpec(
    "sales_orders",
    _struct(("id", _L), ("order_date", _D), ("customer_id", _L), ("employee_id", _L),
            ("status", _S), ("notes", _S), ("created_at", _TS)),
    required=("id", "order_date", "customer_id"),
    lengths={"status": 50},
    defaults={"status": "pending"},
    foreign_keys={"customer_id": "customers", "employee_id": "employees"},
    keeps_latest=True,
)

SALES_ORDER_ITEMS = TableSpec(
    "sales_order_items",
    _struct(("id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
            ("unit_price", MONEY)),
    required=("id", "order_id", "product_id", "quantity", "unit_price"),
    foreign_keys={"order_id": "sales_orders", "product_id": "products"},
)

INVOICES = TableSpec(
    "invoices",
    _struct(("id", _L), ("invoice_number", _S), ("order_id", _L), ("issue_date", _D),
            ("due_date", _D), ("total_amount", MONEY), ("status", _S), ("created_at", _TS)),
    required=("id", "invoice_number", "issue_date", "due_date", "total_amount"),
    lengths={"invoice_number": 100, "status": 50},
    defaults={"status": "unpaid"},
    foreign_keys={"order_id": "sales_orders"},
    natural_keys=("invoice_number",),
)

PAYMENTS = TableSpec(
    "payments",
    _struct(("id", _L), ("invoice_id", _L), ("payment_date", _D), ("amount", MONEY),
            ("method", _S), ("notes", _S)),
    required=("id", "invoice_id", "payment_date", "amount"),
    lengths={"method": 50},
    foreign_keys={"invoice_id": "invoices"},
)

PURCHASE_ORDERS = TableSpec(
    "purchase_orders",
    _struct(("id", _L), ("supplier_id", _L), ("order_date", _D), ("expected_delivery", _D),
            ("actual_delivery", _D), ("status", _S), ("created_at", _TS)),
    required=("id", "order_date"),
    lengths={"status": 50},
    defaults={"status": "pending"},
    foreign_keys={"supplier_id": "suppliers"},
)

PURCHASE_ORDER_ITEMS = TableSpec(
    "purchase_order_items",
    _struct(("id", _L), ("order_id", _L), ("product_id", _L), ("quantity", _I),
            ("unit_price", MONEY)),
    required=("id", "quantity", "unit_price"),
    foreign_keys={"order_id": "purchase_orders", "product_id": "products"},
)

INVENTORY_MOVEMENTS = TableSpec(
    "inventory_movements",
    _struct(("id", _L), ("product_id", _L), ("warehouse_id", _L), ("movement_type", _S),
            ("quantity", _I), ("reference_id", _L), ("movement_date", _D), ("notes", _S)),
    required=("id", "product_id", "movement_type", "quantity", "movement_date"),
    lengths={"movement_type": 50},
    foreign_keys={"product_id": "products"},
)

OPERATIONAL_COSTS = TableSpec(
    "operational_costs",
    _struct(("id", _L), ("cost_date", _D), ("category", _S), ("amount", MONEY),
            ("description", _S), ("employee_id", _L), ("created_at", _TS)),
    required=("id", "cost_date", "category", "amount"),
    lengths={"category": 100},
    foreign_keys={"employee_id": "employees"},
)

WAREHOUSES = TableSpec(
    "warehouses",
    _struct(("id", _L), ("name", _S), ("city", _S), ("address", _S), ("created_at", _TS)),
    required=("id", "name"),
)

SERVICE_RECORDS = TableSpec(
    "service_records",
    _struct(("id", _L), ("sold_item_id", _L), ("service_date", _D), ("service_type", _S),
            ("technician_id", _L), ("notes", _S), ("created_at", _TS)),
    required=("id",),
    lengths={"service_type": 100},
    foreign_keys={"sold_item_id": "sales_order_items", "technician_id": "employees"},
)

SERVICE_PARTS = TableSpec(
    "service_parts",
    _struct(("id", _L), ("service_record_id", _L), ("product_id", _L), ("quantity", _I),
            ("unit_price", MONEY)),
    required=("id",),
    foreign_keys={"service_record_id": "service_records", "product_id": "products"},
)

# Parents come before children: this is the load order.
TABLES: dict[str, TableSpec] = {
    s.name: s
    for s in (
        EMPLOYEES, CUSTOMERS, PRODUCTS, SUPPLIERS, SALES_ORDERS, SALES_ORDER_ITEMS,
        INVOICES, PAYMENTS, PURCHASE_ORDERS, PURCHASE_ORDER_ITEMS, INVENTORY_MOVEMENTS,
        OPERATIONAL_COSTS,
    )
}

LOAD_ORDER: tuple[str, ...] = tuple(TABLES)

# Sites and equipment service: read where a company keeps them, loaded by their own job.
SITE_TABLES: dict[str, TableSpec] = {s.name: s for s in (WAREHOUSES, SERVICE_RECORDS, SERVICE_PARTS)}


def spec(name: str) -> TableSpec:
    known = TABLES | SITE_TABLES
    try:
        return known[name]
    except KeyError:
        raise KeyError(f"unknown table {name!r}; known: {', '.join(known)}") from None
