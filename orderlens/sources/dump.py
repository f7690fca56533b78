"""Parsing a plain-text database dump of one-line ``INSERT INTO t VALUES (...);`` statements.

Everything is a column expression over the dump's ``line`` column, so parsing runs in
the JVM inside whole-stage code generation, line by line, with no Python per row and
no line ever leaving its partition. A line is one statement, so a dump of any size
splits into any number of tasks.

Value syntax: values are separated by commas outside quotes; a quoted string may hold
commas, literal backslashes and doubled quotes (one quote); unquoted ``NULL`` is NULL
and quoted ``'NULL'`` is text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Values per statement for each table the dump holds.
VALUE_COUNTS = {"customers": 11, "orders": 14, "order_details": 5}

INSERT_PREFIX = "INSERT INTO "

# One value: a quoted string (doubled quotes inside, matched without backtracking so
# long strings cannot exhaust the regex engine's stack) or a run of unquoted text.
VALUE_PATTERN = r"('[^']*+(?:''[^']*+)*+'|[^,'\s][^,']*+)"
STATEMENT_PATTERN = r"^INSERT INTO (\S+) VALUES \((.*)\);$"


def insert_lines(lines: DataFrame) -> DataFrame:
    """The dump's insert lines with ``table_name`` and ``well_formed`` flags.

    Adds ``table_name`` (the word after INTO), ``complete`` (ends with ``);``),
    ``tokens`` (the raw value texts of a complete line) and ``reason`` (NULL for a
    well-formed line, else ``truncated`` or ``value_count``).
    """
    line = F.col("line")
    ins = lines.where(line.startswith(INSERT_PREFIX))
    table = F.regexp_extract(line, r"^INSERT INTO (\S+)", 1)
    complete = line.endswith(");")
    body = F.regexp_extract(line, STATEMENT_PATTERN, 2)
    tokens = F.when(complete, F.regexp_extract_all(body, F.lit(VALUE_PATTERN), 1))
    expected = F.element_at(F.create_map(*[x for t, n in VALUE_COUNTS.items()
                                           for x in (F.lit(t), F.lit(n))]), table)
    reason = F.when(~complete, F.lit("truncated")) \
        .when(expected.isNull() | (F.size(tokens) != expected), F.lit("value_count"))
    return ins.select("line_no", table.alias("table_name"), tokens.alias("tokens"),
                      reason.alias("reason"))


def value(tokens: Column, position: int) -> Column:
    """Value ``position`` (1-based) as text: quotes removed, doubled quotes undone,
    unquoted NULL as NULL, unquoted text trimmed."""
    raw = F.element_at(tokens, position)
    quoted = raw.startswith("'")
    inner = F.regexp_replace(raw.substr(F.lit(2), F.length(raw) - 2), "''", "'")
    bare = F.trim(raw)
    return F.when(quoted, inner).when(bare == "NULL", F.lit(None).cast("string")) \
        .otherwise(bare)


def typed_value(tokens: Column, position: int, dtype: str) -> Column:
    """Value ``position`` cast to ``dtype``; text that does not convert gives NULL."""
    text = value(tokens, position)
    return text if dtype == "string" else text.try_cast(dtype)


CUSTOMER_VALUES = [("customer_id", "string"), ("company_name", "string"),
                   ("contact_name", "string"), ("contact_title", "string"),
                   ("address", "string"), ("city", "string"), ("region", "string"),
                   ("postal_code", "string"), ("country", "string"), ("phone", "string"),
                   ("fax", "string")]
ORDER_VALUES = [("order_id", "bigint"), ("customer_id", "string"), ("employee_id", "bigint"),
                ("order_date", "date"), ("required_date", "date"), ("shipped_date", "date"),
                ("ship_via", "bigint"), ("freight", "decimal(18,9)"), ("ship_name", "string"),
                ("ship_address", "string"), ("ship_city", "string"), ("ship_region", "string"),
                ("ship_postal_code", "string"), ("ship_country", "string")]
ORDER_DETAIL_VALUES = [("order_id", "bigint"), ("product_id", "bigint"),
                       ("unit_price", "decimal(18,9)"), ("quantity", "int"),
                       ("discount", "decimal(18,9)")]
TABLE_VALUES = {"customers": CUSTOMER_VALUES, "orders": ORDER_VALUES,
                "order_details": ORDER_DETAIL_VALUES}


def parsed_table(inserts: DataFrame, table: str) -> DataFrame:
    """Typed rows of ``table`` from its well-formed insert lines, with ``line_no``."""
    cols = TABLE_VALUES[table]
    rows = inserts.where((F.col("table_name") == table) & F.col("reason").isNull())
    return rows.select("line_no", *[typed_value(F.col("tokens"), i + 1, dtype).alias(name)
                                    for i, (name, dtype) in enumerate(cols)])
