"""The analysis model: the raw tables as the analyses see them.

Rules applied to every analysis:

* each table is reduced to distinct rows (exact repeats in the source count once);
* customer ids and padded descriptions are compared without trailing blanks;
* money is exact decimal: ``price`` and ``disc`` are the stored unit price and
  discount rounded to 2 places, ``gross = price * quantity`` and
  ``net = round(gross * (1 - disc), 2)``; halves round away from zero;
* joins between tables are inner unless an analysis says otherwise.

Everything here is a lazy projection; nothing is computed until an analysis runs.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.sources.colocated import COLOCATED, read_colocated
from orderlens.sources.schemas import PADDED_COLUMNS, UNIQUE_KEY_TABLES
from orderlens.sources.tables import file_system, read_table

MONEY = "decimal(12,2)"
AMOUNT = "decimal(18,2)"
# Wide enough to hold a 4-byte float's decimal expansion before it is rounded.
FLOAT_EXACT = "decimal(30,12)"
# Header columns that reports filter by, and the texts they use.
HEADER_KEYS = ["order_id", "customer_id", "order_date", "shipped_date", "ship_country"]


def money(col: Column | str, digits: int = 2, dtype: str = MONEY) -> Column:
    """A stored float as an exact decimal rounded to ``digits`` places."""
    col = F.col(col) if isinstance(col, str) else col
    return F.round(col.cast(FLOAT_EXACT), digits).cast(dtype)


def trim_trailing(col: Column | str) -> Column:
    """Remove trailing blanks only; leading blanks and case stay."""
    col = F.col(col) if isinstance(col, str) else col
    return F.rtrim(col)


def normalise(df: DataFrame, name: str) -> DataFrame:
    """Trim the padded text columns of table ``name``; every other column is unchanged."""
    cols = PADDED_COLUMNS.get(name, [])
    if not cols:
        return df
    return df.withColumns({c: trim_trailing(c) for c in cols})


def hash_of_others(rows: DataFrame, *cols: str) -> Column:
    """A 64-bit hash of every column of ``rows`` except ``cols``."""
    rest = [c for c in rows.columns if c not in cols]
    # The hash passes over NULLs, so where they stand is hashed as well.
    return F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])


def with_line_amounts(lines: DataFrame) -> DataFrame:
    """Add the exact line amounts used by every sales figure.

    ``price`` and ``disc`` are the stored float price and discount rounded to 2 places;
    ``gross`` is price times quantity (exact, 2 places); ``net`` is gross after discount,
    rounded to 2 places per line; ``net_exact`` is the same amount before that rounding;
    ``discount_percentage`` is the discount in whole percent.
    """
    price = money("unit_price")
    disc = money("discount", dtype="decimal(5,2)")
    gross = (price * F.col("quantity").cast("int")).cast(AMOUNT)
    net_exact = (gross * (F.lit(1).cast("decimal(1,0)") - disc)).cast("decimal(22,4)")
    return lines.withColumns({
        "price": price,
        "disc": disc,
        "gross": gross,
        "net_exact": net_exact,
        "net": F.round(net_exact, 2).cast(AMOUNT),
        "discount_percentage": F.round(disc * 100, 0).cast("int"),
    })


class Model:
    """Lazy access to the model tables stored under ``root``.

    Each attribute is a DataFrame plan over one table with the model's rules applied.
    ``raw(name)`` gives the stored rows as they are, repeats included.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        # Tables written by the model loader are already trimmed and free of repeats;
        # reading them as they are lets every scan prune to the columns it uses.
        self.prepared = is_model_folder(spark, root)

    def raw(self, name: str) -> DataFrame:
        if self.prepared and name in COLOCATED:
            return read_colocated(self.spark, self.root, name)
        return read_table(self.spark, self.root, name)

    def table(self, name: str) -> DataFrame:
        """Distinct rows of a table after trimming its padded text columns.

        Tables whose key is unique hold no exact repeats, so for them the distinct
        step is a no-op and is left out: a distinct over every column would stop
        column pruning, and a two-column lookup would read the whole table.
        """
        if self.prepared:
            return self.raw(name)
        rows = normalise(self.raw(name), name)
        return rows if name in UNIQUE_KEY_TABLES else rows.distinct()

    def distinct_values(self, name: str, *cols: str) -> DataFrame:
        """Distinct values of a few columns of a table; the scan reads only those.

        Enough for questions about which keys occur or meet, where a row that differs in
        another column adds nothing.
        """
        rows = self.raw(name)
        return (rows if self.prepared else normalise(rows, name)).select(*cols).distinct()

    @cached_property
    def order_lines(self) -> DataFrame:
        """Distinct order lines with their exact amounts.

        Repeats are removed by a grouping on all five columns, which first collapses
        copies inside each task and only then shuffles by the whole row: a line stored
        many times, or an order with very many lines, never lands in one task whole.
        Joins on ``order_id`` then shuffle by that key, where adaptive execution splits
        any order that turns out skewed.
        """
        if self.prepared:
            return with_line_amounts(self.raw("order_lines"))
        return with_line_amounts(self.raw("order_lines").distinct())

    @cached_property
    def order_headers(self) -> DataFrame:
        """Distinct order headers, customer ids without trailing blanks.

        Repeats agree in ``HEADER_KEYS`` and in a 64-bit hash of the other columns. Those are only
        carried along as values, so a report that does not use them does not shuffle them:
        addresses make up most of a header.
        """
        if self.prepared:
            return self.raw("order_headers")
        rows = normalise(self.raw("order_headers"), "order_headers")
        # Within a group all values of a column are equal; any of them will do.
        return rows.groupBy(*HEADER_KEYS, hash_of_others(rows, *HEADER_KEYS).alias("_others")) \
            .agg(*[F.max(c).alias(c) for c in rows.columns if c not in HEADER_KEYS]) \
            .select(*rows.columns)

    def headers_with(self, *cols: str) -> DataFrame:
        """A few columns of the distinct order headers, one row for each header.

        Headers that differ only in other columns stay apart. For that a 64-bit hash of those
        columns is shuffled in their place, as addresses make up most of a header.
        """
        if self.prepared:
            return self.raw("order_headers").select(*cols)
        rows = normalise(self.raw("order_headers"), "order_headers")
        return rows.select(*cols, hash_of_others(rows, *cols).alias("_others")).distinct().select(*cols)

    @cached_property
    def customers(self) -> DataFrame:
        return self.table("customers")

    @cached_property
    def products(self) -> DataFrame:
        return self.table("products")

    @cached_property
    def categories(self) -> DataFrame:
        return self.table("categories")

    @cached_property
    def suppliers(self) -> DataFrame:
        return self.table("suppliers")

    @cached_property
    def employees(self) -> DataFrame:
        return self.table("employees")

    @cached_property
    def employee_territories(self) -> DataFrame:
        return self.table("employee_territories")

    @cached_property
    def territories(self) -> DataFrame:
        return self.table("territories")

    @cached_property
    def sales_regions(self) -> DataFrame:
        return self.table("sales_regions")

    @cached_property
    def shippers(self) -> DataFrame:
        return self.table("shippers")

    # Joined views shared by several analyses --------------------------------------

    def lines_with_orders(self, *header_cols: str) -> DataFrame:
        """Order lines joined to their order header (inner, on ``order_id``)."""
        headers = self.headers_with("order_id", *header_cols)
        return self.order_lines.join(headers, "order_id")

    def orders_with_country(self, *header_cols: str) -> DataFrame:
        """Order headers joined to their customer, carrying the customer's country."""
        cust = self.customers.select("customer_id", "country")
        return self.headers_with("order_id", "customer_id", *header_cols) \
            .join(cust, "customer_id")

    def products_with_category(self) -> DataFrame:
        """Products joined to their category (inner, on ``category_id``)."""
        cats = self.categories.select("category_id", "category_name")
        return self.products.select("product_id", "product_name", "category_id") \
            .join(cats, "category_id")

    def orders_with_category(self) -> DataFrame:
        """Which orders hold which catalogued products in a known category: keys and names."""
        return self.distinct_values("order_lines", "order_id", "product_id") \
            .join(self.products_with_category(), "product_id")

    def lines_with_category(self, *line_cols: str) -> DataFrame:
        """Order lines of catalogued products in a known category, with names.

        The product and category side is a dimension: adaptive execution broadcasts it
        when its measured size is under the broadcast threshold and falls back to a
        sort-merge join otherwise, so nothing here assumes the catalogue stays small.
        """
        dims = self.products_with_category()
        return self.order_lines.select("order_id", "product_id", *line_cols) \
            .join(dims, "product_id")


MODEL_MARKER = "_orderlens_model"


def is_model_folder(spark: SparkSession, root: str) -> bool:
    """True when ``root`` holds model tables written by the model loader."""
    fs, path = file_system(spark, f"{root.rstrip('/')}/{MODEL_MARKER}")
    return bool(fs.exists(path))


def mark_model_folder(spark: SparkSession, root: str) -> None:
    """Record that every table under ``root`` is a complete, written model table."""
    fs, path = file_system(spark, f"{root.rstrip('/')}/{MODEL_MARKER}")
    fs.create(path, False).close()


def load_model(spark: SparkSession, root: str) -> Model:
    """The model over the tables stored under ``root``."""
    return Model(spark, root)
