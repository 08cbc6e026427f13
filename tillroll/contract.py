"""The declared data contract of the seven retail tables.

One description drives reading, cleaning, table creation and validation:
column types, primary and unique keys, foreign keys, NOT NULL columns, text
length limits, enumerated domains and CHECK rules.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

TABLE_NAMES = ("customers", "products", "stores", "sales_reps",
               "order_headers", "order_items", "returns")
DIMENSIONS = ("customers", "products", "stores", "sales_reps")
FACTS = ("order_headers", "order_items", "returns")

_S, _D, _SH, _I = T.StringType(), T.DateType(), T.ShortType(), T.IntegerType()
_TS = T.TimestampType()


def _money(precision: int) -> T.DecimalType:
    return T.DecimalType(precision, 2)


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


# Cleaned (loaded) schemas: the target tables' columns in order.
CLEAN_SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("phone", _S), ("region", _S), ("state", _S), ("city", _S),
        ("customer_segment", _S), ("registration_date", _D), ("is_active", _SH)),
    "products": _struct(
        ("product_id", _S), ("product_name", _S), ("category", _S), ("subcategory", _S),
        ("brand", _S), ("unit_price", _money(10)), ("unit_cost", _money(10)),
        ("stock_quantity", _I), ("is_active", _SH)),
    "stores": _struct(
        ("store_id", _S), ("store_name", _S), ("store_type", _S), ("region", _S),
        ("state", _S), ("city", _S), ("opening_date", _D), ("square_footage", _I),
        ("is_active", _SH)),
    "sales_reps": _struct(
        ("sales_rep_id", _S), ("first_name", _S), ("last_name", _S), ("email", _S),
        ("region", _S), ("team", _S), ("hire_date", _D), ("quarterly_quota", _money(12)),
        ("manager_id", _S), ("is_active", _SH)),
    "order_headers": _struct(
        ("order_id", _S), ("customer_id", _S), ("order_date", _D), ("channel", _S),
        ("store_id", _S), ("sales_rep_id", _S), ("marketplace", _S),
        ("payment_method", _S), ("order_status", _S), ("shipping_cost", _money(6)),
        ("discount_amount", _money(6))),
    "order_items": _struct(
        ("order_item_id", _S), ("order_id", _S), ("product_id", _S), ("quantity", _I),
        ("unit_price", _money(10)), ("line_discount", _money(10)),
        ("line_total", _money(10))),
    "returns": _struct(
        ("return_id", _S), ("order_id", _S), ("order_item_id", _S), ("customer_id", _S),
        ("return_date", _D), ("reason", _S), ("refund_amount", _money(10)),
        ("refund_status", _S)),
}

# Raw exports carry the time each row left the source system.
RAW_SCHEMAS: dict[str, T.StructType] = {
    name: (T.StructType(schema.fields + [T.StructField("extracted_at", _TS, True)])
           if name in FACTS else schema)
    for name, schema in CLEAN_SCHEMAS.items()
}

PRIMARY_KEYS = {name: schema.fields[0].name for name, schema in CLEAN_SCHEMAS.items()}

# Unique business keys besides the primary key (NULL may repeat, as in SQL).
UNIQUE_KEYS = {"customers": ("email",), "sales_reps": ("email",)}


@dataclass(frozen=True)
class ForeignKey:
    name: str
    child: str
    column: str
    parent: str
    parent_column: str
    required: bool


# The nine references between the tables; a required key must not be NULL.
FOREIGN_KEYS = (
    ForeignKey("orders_customer", "order_headers", "customer_id", "customers", "customer_id", False),
    ForeignKey("orders_store", "order_headers", "store_id", "stores", "store_id", False),
    ForeignKey("orders_sales_rep", "order_headers", "sales_rep_id", "sales_reps", "sales_rep_id", False),
    ForeignKey("order_items_order", "order_items", "order_id", "order_headers", "order_id", True),
    ForeignKey("order_items_product", "order_items", "product_id", "products", "product_id", True),
    ForeignKey("returns_order", "returns", "order_id", "order_headers", "order_id", True),
    ForeignKey("returns_order_item", "returns", "order_item_id", "order_items", "order_item_id", True),
    ForeignKey("returns_customer", "returns", "customer_id", "customers", "customer_id", False),
    ForeignKey("sales_reps_manager", "sales_reps", "manager_id", "sales_reps", "sales_rep_id", False),
)

# Enumerated domains, each in its canonical spelling.
REGIONS = ("Northeast", "Southeast", "Midwest", "Southwest", "West")
SEGMENTS = ("Regular", "Premium", "VIP", "New")
CATEGORIES = ("Electronics", "Clothing", "Home & Kitchen", "Sports & Outdoors",
              "Beauty & Health", "Books & Media", "Toys & Games")
STORE_TYPES = ("Flagship", "Standard", "Outlet", "Pop-Up")
TEAMS = ("Team Alpha", "Team Beta", "Team Gamma", "Team Delta")
CHANNELS = ("Online", "In-Store", "Marketplace")
ORDER_STATUSES = ("Completed", "Shipped", "Processing", "Cancelled", "Returned")
PAYMENT_METHODS = ("Credit Card", "Debit Card", "Paypal", "Apple Pay", "Cash", "Gift Card")
MARKETPLACES = ("Amazon", "eBay", "Walmart Marketplace")
REFUND_STATUSES = ("Processed", "Pending", "Denied")
RETURN_REASONS = ("Defective Product", "Wrong Item Shipped", "Size/Fit Issue", "Changed Mind",
                  "Better Price Found", "Arrived Late", "Not As Described", "Damaged In Transit")

# Columns whose values must lie in a domain: (table, column) -> values.
DOMAIN_COLUMNS = {
    ("customers", "region"): REGIONS,
    ("customers", "customer_segment"): SEGMENTS,
    ("products", "category"): CATEGORIES,
    ("stores", "store_type"): STORE_TYPES,
    ("stores", "region"): REGIONS,
    ("sales_reps", "region"): REGIONS,
    ("sales_reps", "team"): TEAMS,
    ("order_headers", "channel"): CHANNELS,
    ("order_headers", "order_status"): ORDER_STATUSES,
    ("order_headers", "payment_method"): PAYMENT_METHODS,
    ("order_headers", "marketplace"): MARKETPLACES,
    ("returns", "reason"): RETURN_REASONS,
    ("returns", "refund_status"): REFUND_STATUSES,
}

# Maximum text lengths of the target tables (identifiers have none).
TEXT_LENGTHS = {
    "customers": {"first_name": 50, "last_name": 50, "email": 100, "phone": 20, "region": 20,
                  "state": 2, "city": 50, "customer_segment": 10},
    "products": {"product_name": 100, "category": 30, "subcategory": 30, "brand": 30},
    "stores": {"store_name": 100, "store_type": 20, "region": 20, "state": 2, "city": 50},
    "sales_reps": {"first_name": 50, "last_name": 50, "email": 50, "region": 20, "team": 20},
    "order_headers": {"channel": 15, "marketplace": 25, "payment_method": 15, "order_status": 15},
    "order_items": {},
    "returns": {"reason": 30, "refund_status": 10},
}

# Columns that may hold NULL in the target tables; all others are NOT NULL.
NULLABLE = {
    "customers": ("email", "phone"),
    "products": (),
    "stores": (),
    "sales_reps": ("manager_id",),
    "order_headers": ("customer_id", "store_id", "sales_rep_id", "marketplace"),
    "order_items": (),
    "returns": ("customer_id",),
}

# Column defaults of the target tables.
DEFAULTS = {
    "customers": {"is_active": "1"},
    "products": {"stock_quantity": "0", "is_active": "1"},
    "stores": {"is_active": "1"},
    "sales_reps": {"is_active": "1"},
    "order_headers": {"shipping_cost": "0", "discount_amount": "0"},
    "order_items": {"line_discount": "0"},
    "returns": {},
}

# CHECK rules as Spark SQL predicates; as in SQL, a NULL result passes.
CHECKS = {
    "customers": {
        "customers_is_active": "is_active IN (0, 1)",
    },
    "products": {
        "products_price_positive": "unit_price > 0",
        "products_cost_non_negative": "unit_cost >= 0",
        "products_cost_within_price": "unit_cost <= unit_price",
        "products_stock_non_negative": "stock_quantity >= 0",
        "products_is_active": "is_active IN (0, 1)",
    },
    "stores": {
        "stores_area_positive": "square_footage > 0",
        "stores_is_active": "is_active IN (0, 1)",
    },
    "sales_reps": {
        "sales_reps_quota_positive": "quarterly_quota > 0",
        "sales_reps_is_active": "is_active IN (0, 1)",
    },
    "order_headers": {
        "orders_shipping_non_negative": "shipping_cost >= 0",
        "orders_discount_non_negative": "discount_amount >= 0",
    },
    "order_items": {
        "order_items_quantity_positive": "quantity > 0",
        "order_items_price_positive": "unit_price > 0",
        "order_items_discount_non_negative": "line_discount >= 0",
        "order_items_total_non_negative": "line_total >= 0",
    },
    "returns": {
        "returns_refund_non_negative": "refund_amount >= 0",
    },
}


def _domain_check(table: str, column: str) -> str:
    values = ", ".join("'" + v.replace("'", "''") + "'" for v in DOMAIN_COLUMNS[(table, column)])
    return f"{column} IN ({values})"


for (_table, _column) in DOMAIN_COLUMNS:
    CHECKS[_table][f"{_table}_{_column}_domain"] = _domain_check(_table, _column)
