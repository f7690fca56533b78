"""Declared schemas and key metadata of the order-book tables.

The source database declares every column's type, its primary keys, foreign keys,
NOT NULL columns and character limits. Parquet enforces none of these, so they live
here as data: readers apply the schemas and the integrity jobs check the rest.
"""

from __future__ import annotations

from pyspark.sql import types as T

S, L, I, H, D, F, B, Y, N = (T.StringType(), T.LongType(), T.IntegerType(), T.ShortType(),
                             T.DateType(), T.FloatType(), T.BinaryType(), T.BooleanType(),
                             T.TimestampNTZType())


def _struct(*cols: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in cols])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _struct(
        ("customer_id", S), ("company_name", S), ("contact_name", S), ("contact_title", S),
        ("address", S), ("city", S), ("region", S), ("postal_code", S), ("country", S),
        ("phone", S), ("fax", S)),
    "products": _struct(
        ("product_id", L), ("product_name", S), ("supplier_id", L), ("category_id", L),
        ("quantity_per_unit", S), ("unit_price", F), ("unit_in_stock", H),
        ("unit_on_order", H), ("reorder_level", H), ("discontinued", I)),
    "categories": _struct(
        ("category_id", L), ("category_name", S), ("description", S), ("picture", B)),
    "suppliers": _struct(
        ("supplier_id", L), ("company_name", S), ("contact_name", S), ("contact_title", S),
        ("address", S), ("city", S), ("region", S), ("postal_code", S), ("country", S),
        ("phone", S), ("fax", S), ("home_page", S)),
    "employees": _struct(
        ("employee_id", L), ("last_name", S), ("first_name", S), ("title", S),
        ("title_of_courtesy", S), ("birth_date", D), ("hire_date", D), ("address", S),
        ("city", S), ("region", S), ("postal_code", S), ("country", S), ("homephone", S),
        ("extension", S), ("photo", B), ("notes", S), ("reports_to", L), ("photo_path", S)),
    "employee_territories": _struct(("employee_id", L), ("territory_id", S)),
    "territories": _struct(
        ("territory_id", S), ("territory_description", S), ("region_id", L)),
    "sales_regions": _struct(("region_id", L), ("region_description", S)),
    "shippers": _struct(("shipper_id", L), ("company_name", S), ("phone", S)),
    "order_headers": _struct(
        ("order_id", L), ("customer_id", S), ("employee_id", L), ("order_date", D),
        ("required_date", D), ("shipped_date", D), ("ship_via", L), ("freight", F),
        ("ship_name", S), ("ship_address", S), ("ship_city", S), ("ship_region", S),
        ("ship_postal_code", S), ("ship_country", S)),
    "order_lines": _struct(
        ("order_id", L), ("product_id", L), ("unit_price", F), ("quantity", H),
        ("discount", F)),
    "dump_lines": _struct(("line_no", L), ("line", S)),
    "product_costs": _struct(("product_id", L), ("unit_cost", F)),
    "order_line_changes": _struct(
        ("change_no", L), ("order_id", L), ("product_id", L), ("removed", Y),
        ("unit_price", F), ("quantity", H), ("discount", F)),
    "shop_orders": _struct(
        ("shop_order_id", L), ("account_id", L), ("company_name", S), ("address", S),
        ("city", S), ("postal_code", S), ("country", S), ("phone", S), ("placed_at", N)),
    "shop_lines": _struct(
        ("shop_order_id", L), ("product_id", L), ("quantity", H), ("arrived_at", N)),
}

# The eleven tables of the model, in the order reports list them.
MODEL_TABLES = ["customers", "products", "categories", "suppliers", "employees",
                "employee_territories", "territories", "sales_regions", "shippers",
                "order_headers", "order_lines"]

# Primary keys declared by the source database.
PRIMARY_KEYS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "products": ["product_id"],
    "categories": ["category_id"],
    "suppliers": ["supplier_id"],
    "employees": ["employee_id"],
    "shippers": ["shipper_id"],
    "sales_regions": ["region_id"],
    "territories": ["territory_id"],
    "order_headers": ["order_id"],
    "order_lines": ["order_id", "product_id"],
    "employee_territories": ["employee_id", "territory_id"],
}

# Tables whose stored key column holds every value once (the employee-territory and
# order tables do not: their rows repeat).
UNIQUE_KEY_TABLES = ["customers", "products", "categories", "suppliers", "employees",
                     "territories", "sales_regions", "shippers"]

# Foreign keys declared by the source database: (child table, child column, parent table,
# parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_headers", "employee_id", "employees", "employee_id"),
    ("order_headers", "ship_via", "shippers", "shipper_id"),
    ("order_lines", "order_id", "order_headers", "order_id"),
    ("order_lines", "product_id", "products", "product_id"),
    ("products", "category_id", "categories", "category_id"),
    ("products", "supplier_id", "suppliers", "supplier_id"),
    ("territories", "region_id", "sales_regions", "region_id"),
    ("employee_territories", "territory_id", "territories", "territory_id"),
]

# Columns the source declares NOT NULL.
REQUIRED_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id", "company_name"],
    "products": ["product_id", "product_name", "discontinued"],
    "categories": ["category_id", "category_name"],
    "suppliers": ["supplier_id", "company_name"],
    "employees": ["employee_id", "last_name", "first_name"],
    "shippers": ["shipper_id", "company_name"],
    "sales_regions": ["region_id", "region_description"],
    "territories": ["territory_id", "territory_description", "region_id"],
    "employee_territories": ["employee_id", "territory_id"],
    "order_headers": ["order_id"],
    "order_lines": ["order_id", "product_id", "unit_price", "quantity", "discount"],
}

# Declared character limits (varchar lengths) of the source columns.
LENGTH_LIMITS: dict[str, dict[str, int]] = {
    "customers": {"company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60,
                  "city": 15, "region": 15, "postal_code": 10, "country": 15, "phone": 24,
                  "fax": 24},
    "suppliers": {"company_name": 40, "contact_name": 30, "contact_title": 30, "address": 60,
                  "city": 15, "region": 15, "postal_code": 10, "country": 15, "phone": 24,
                  "fax": 24},
    "order_headers": {"ship_name": 40, "ship_address": 60, "ship_city": 15, "ship_region": 15,
                      "ship_postal_code": 10, "ship_country": 15},
    "products": {"product_name": 40, "quantity_per_unit": 20},
    "categories": {"category_name": 15},
    "shippers": {"company_name": 40, "phone": 24},
    "employees": {"last_name": 20, "first_name": 10, "title": 30, "title_of_courtesy": 25,
                  "city": 15, "country": 15, "extension": 4, "photo_path": 255},
}

# Columns stored blank-padded (fixed-width text) whose trailing blanks carry no meaning.
PADDED_COLUMNS: dict[str, list[str]] = {
    "customers": ["customer_id"],
    "order_headers": ["customer_id"],
    "territories": ["territory_description"],
    "sales_regions": ["region_description"],
}
