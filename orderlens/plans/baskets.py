"""Market-basket analyses: products bought together on the same order, the groups that such
links join into, and larger sets that the web shop often sells together.

Pairs start from the distinct (order, product) pairs of the order lines. A pair of
products can only be on two orders if each product is on two lines, so rarer products leave
before any pairs are formed. An order's products are cut into blocks and every two blocks meet
under a key of their own, so the pairs of a very large order are formed by many tasks.
Pair counts are combined map-side.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.graph import connected_components
from orderlens.plans.common import typed
from orderlens.session import stage_table
from orderlens.sources.tables import read_table


def without_rare_products(lines: DataFrame, min_lines: int) -> DataFrame:
    """The lines of products that are on ``min_lines`` lines or more.

    The products are stored first. The join then sends them to every task while they are few,
    or else splits a product on very many lines over several tasks.
    """
    frequent = stage_table(lines.groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                           .where(F.col("n") >= min_lines).select("product_id"))
    return lines.join(frequent, "product_id", "left_semi")


def pair_counts(spark: SparkSession, root: str, min_orders: int = 2,
                block: int = 256) -> DataFrame:
    """(product_a < product_b, orders) for pairs on at least ``min_orders`` orders.

    An order of k products has about k / ``block`` blocks; a product goes to the same block
    of an order each time. A row is copied once for each block it meets, and one key holds
    at most about ``block`` squared pairs.
    """
    lines = read_table(spark, root, "order_lines").select("order_id", "product_id")
    kept = stage_table(without_rare_products(lines, min_orders).distinct())
    sizes = kept.groupBy("order_id").agg(F.ceil(F.count(F.lit(1)) / block).alias("blocks"),
                                         F.count(F.lit(1)).alias("k")).where("k >= 2")
    placed = kept.join(sizes, "order_id").withColumn(
        "own", F.pmod(F.xxhash64("product_id"), F.col("blocks")))
    left = placed.select("order_id", F.col("product_id").alias("x"), F.col("own").alias("low"),
                         F.explode(F.sequence("own", F.col("blocks") - 1)).alias("high"))
    right = placed.select("order_id", F.col("product_id").alias("y"), F.col("own").alias("high"),
                          F.explode(F.sequence(F.lit(0).cast("bigint"), "own")).alias("low"))
    return left.join(right, ["order_id", "low", "high"]) \
        .where((F.col("low") < F.col("high")) | (F.col("x") < F.col("y"))) \
        .groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")) \
        .agg(F.count(F.lit(1)).alias("orders")).where(F.col("orders") >= min_orders)


def frequent_sets(baskets: DataFrame, min_orders: int, baskets_per_task: int = 10_000) -> DataFrame:
    """(items, orders): every set of products that ``min_orders`` baskets or more hold, items
    ascending. ``baskets`` has one array ``items`` of distinct products per row.

    FP-growth gives each task the baskets of its share of the products, cut to what those need,
    and the task finds their sets in a prefix tree of its own. Candidate sets are never listed.
    There is a share for every ``baskets_per_task`` baskets, so the trees do not grow with them.
    """
    total = baskets.count()
    if total == 0:
        return baskets.select("items", F.lit(0).cast("long").alias("orders"))
    # The estimator takes a share and rounds it up; half an order less keeps that exact.
    shares = max(baskets.sparkSession.sparkContext.defaultParallelism, -(-total // baskets_per_task))
    model = FPGrowth(itemsCol="items", minSupport=max(0.0, (min_orders - 0.5) / total),
                     numPartitions=shares).fit(baskets.repartition(shares))
    return model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("orders"))


def frequent_product_sets(spark: SparkSession, root: str, min_orders: int = 20) -> DataFrame:
    """Sets of three products or more that at least ``min_orders`` web shop orders hold, with a
    row for each product of the set: how sure it is bought with the others, and how much surer
    than on any order. Sets may be of any size; subsets of larger ones are listed too."""
    lines = read_table(spark, root, "shop_lines").select("shop_order_id", "product_id")
    baskets = stage_table(lines.groupBy("shop_order_id").agg(F.collect_set("product_id").alias("items"))
                          .select("items"))
    sets = stage_table(frequent_sets(baskets, min_orders))
    rules = sets.where(F.size("items") >= 3).select("items", "orders", F.explode("items").alias("also_bought")) \
        .withColumn("bought", F.array_remove("items", F.col("also_bought")))
    with_others = sets.select(F.col("items").alias("bought"), F.col("orders").alias("others"))
    alone = sets.where(F.size("items") == 1).select(F.col("items")[0].alias("also_bought"),
                                                    F.col("orders").alias("own"))
    confidence = F.col("orders") / F.col("others")
    return typed(rules.join(with_others, "bought").join(alone, "also_bought").withColumns({
        "confidence": confidence, "lift": confidence / (F.col("own") / F.lit(baskets.count()))}), [
        ("bought", "array<bigint>"), ("also_bought", "bigint"), ("orders", "bigint"),
        ("confidence", "double"), ("lift", "double")])


def product_pair_counts(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Pairs of products on the same orders, with the number of orders holding both."""
    out = typed(pair_counts(spark, root, min_orders),
                [("product_a", "bigint"), ("product_b", "bigint"), ("orders", "bigint")])
    return out.orderBy(F.col("orders").desc(), "product_a", "product_b")


def product_affinity_groups(spark: SparkSession, root: str, min_orders: int = 2) -> DataFrame:
    """Connected groups of products linked by sharing at least ``min_orders`` orders.

    One row per linked product: its group (the smallest product id in it) and the
    group's size.
    """
    links = pair_counts(spark, root, min_orders) \
        .select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"))
    comp = connected_components(links)
    sizes = comp.groupBy("component").agg(F.count(F.lit(1)).alias("group_size"))
    out = comp.join(sizes, "component").select(
        F.col("node").alias("product_id"), F.col("component").alias("group_id"), "group_size")
    return typed(out, [("product_id", "bigint"), ("group_id", "bigint"),
                       ("group_size", "bigint")]).orderBy("product_id")


_PAIRS = """
WITH b AS (SELECT DISTINCT order_id, product_id FROM order_lines),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b,
             count(*) AS orders
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id
      GROUP BY 1, 2 HAVING count(*) >= 2)
"""

PRODUCT_PAIR_COUNTS_SQL = _PAIRS + "SELECT * FROM p"

PRODUCT_AFFINITY_GROUPS_SQL = _PAIRS + """
, edge AS (SELECT product_a AS s, product_b AS d FROM p UNION SELECT product_b, product_a FROM p),
reach AS (
    WITH RECURSIVE r(node, other) AS (
        SELECT s, s FROM edge
        UNION
        SELECT r.node, e.d FROM r JOIN edge e ON r.other = e.s
    ) SELECT * FROM r
),
comp AS (SELECT node, min(other) AS group_id FROM reach GROUP BY node)
SELECT node AS product_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM comp
"""
