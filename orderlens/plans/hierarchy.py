"""Reporting-tree analyses: each employee's depth and head, and the sales of each
employee's whole team (the employee and everyone reporting to them, directly or not).

Both rest on the ancestor closure of the ``reports_to`` tree (one row per employee and
each employee above them), computed by path doubling in a logarithmic number of joins.
A ``reports_to`` naming no employee ends the chain as a NULL would; employees on a
reporting cycle (or below one) reach no head.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.graph import ancestor_closure
from orderlens.plans.common import typed
from orderlens.plans.model_sql import MODEL_SQL
from orderlens.sources.model import load_model


def _tree(m) -> DataFrame:
    """(node, parent) with parents naming no employee set to NULL."""
    emp = m.employees.select(F.col("employee_id").alias("node"),
                             F.col("reports_to").alias("parent"))
    ids = emp.select(F.col("node").alias("parent")).distinct()
    known = emp.join(ids.withColumn("_known", F.lit(True)), "parent", "left")
    return known.select("node", F.when(F.col("_known"), F.col("parent")).alias("parent"))


def employee_reporting_levels(spark: SparkSession, root: str) -> DataFrame:
    """Steps from each employee up to its head, and the head's id; NULL on cycles."""
    m = load_model(spark, root)
    tree = _tree(m)
    closure = ancestor_closure(tree)
    heads = tree.where(F.col("parent").isNull()).select(F.col("node").alias("anc"),
                                                        F.lit(True).alias("_head"))
    agg = closure.join(heads, "anc", "left").groupBy("node").agg(
        F.count(F.lit(1)).alias("_chain"),
        F.max(F.when(F.col("_head"), F.col("anc"))).alias("head_id"))
    out = agg.select(F.col("node").alias("employee_id"),
                     F.when(F.col("head_id").isNotNull(), F.col("_chain") - 1).alias("level"),
                     "head_id")
    return typed(out, [("employee_id", "bigint"), ("level", "int"), ("head_id", "bigint")]) \
        .orderBy("employee_id")


def manager_team_sales(spark: SparkSession, root: str) -> DataFrame:
    """Team size, distinct team orders and team gross sales for every employee.

    Sales are first summed per employee, and orders are counted by who took them: one
    employee, or several where an order has several headers. Only these few rows are spread
    up the closure, not the orders. An order that several members of a team took counts once.
    """
    m = load_model(spark, root)
    closure = ancestor_closure(_tree(m)).withColumnRenamed("node", "member")
    taken = m.lines_with_orders("employee_id").where(F.col("employee_id").isNotNull()) \
        .groupBy("order_id", "employee_id").agg(F.sum("gross").alias("g"))
    member_gross = taken.groupBy(F.col("employee_id").alias("member")).agg(F.sum("g").alias("g"))
    takers = taken.groupBy("order_id").agg(F.sort_array(F.collect_set("employee_id")).alias("takers")) \
        .groupBy("takers").agg(F.count(F.lit(1)).alias("n"))
    sizes = closure.groupBy("anc").agg(F.count(F.lit(1)).alias("team_size"))
    orders = closure.join(takers.withColumn("member", F.explode("takers")), "member") \
        .select("anc", "takers", "n").distinct().groupBy("anc").agg(F.sum("n").alias("team_orders"))
    gross = closure.join(member_gross, "member").groupBy("anc") \
        .agg(F.sum("g").alias("team_gross_sales"))
    out = sizes.join(orders, "anc", "left").join(gross, "anc", "left").select(
        F.col("anc").alias("employee_id"), "team_size",
        F.coalesce("team_orders", F.lit(0)).alias("team_orders"),
        F.coalesce("team_gross_sales", F.lit(0)).alias("team_gross_sales"))
    return typed(out, [("employee_id", "bigint"), ("team_size", "bigint"),
                       ("team_orders", "bigint"), ("team_gross_sales", "decimal(18,2)")]) \
        .orderBy("employee_id")


_CLOSURE = """
, e AS (SELECT DISTINCT employee_id, reports_to FROM m_employees),
tree AS (SELECT e.employee_id AS node,
                CASE WHEN p.employee_id IS NULL THEN NULL ELSE e.reports_to END AS parent
         FROM e LEFT JOIN (SELECT DISTINCT employee_id FROM e) p
              ON e.reports_to = p.employee_id),
clo AS (
    WITH RECURSIVE c(node, anc) AS (
        SELECT node, node FROM tree
        UNION
        SELECT c.node, t.parent FROM c JOIN tree t ON c.anc = t.node
        WHERE t.parent IS NOT NULL
    ) SELECT * FROM c
)
"""

EMPLOYEE_REPORTING_LEVELS_SQL = MODEL_SQL + _CLOSURE + """
SELECT c.node AS employee_id,
       CAST(CASE WHEN max(CASE WHEN t.parent IS NULL THEN c.anc END) IS NOT NULL
                 THEN count(*) - 1 END AS INTEGER) AS level,
       max(CASE WHEN t.parent IS NULL THEN c.anc END) AS head_id
FROM clo c JOIN tree t ON c.anc = t.node
GROUP BY c.node
"""

MANAGER_TEAM_SALES_SQL = MODEL_SQL + _CLOSURE + """
, lo AS (SELECT o.employee_id, l.order_id, l.gross
         FROM m_order_lines l JOIN m_orders o ON l.order_id = o.order_id
         WHERE o.employee_id IS NOT NULL),
sz AS (SELECT anc, count(*) AS team_size FROM clo GROUP BY anc),
od AS (SELECT c.anc, count(DISTINCT lo.order_id) AS team_orders,
              sum(lo.gross) AS team_gross_sales
       FROM clo c JOIN lo ON lo.employee_id = c.node GROUP BY c.anc)
SELECT sz.anc AS employee_id, sz.team_size, coalesce(od.team_orders, 0) AS team_orders,
       CAST(coalesce(od.team_gross_sales, 0) AS DECIMAL(18,2)) AS team_gross_sales
FROM sz LEFT JOIN od ON sz.anc = od.anc
"""
