"""Record linkage: customers and web shop accounts that look like one company.

Records are compared by postal code, name and address, in lower case and without anything but
letters and digits. Comparing all records of a postal code would take too long where many firms
share one. Two names at most two edits apart have one of three pieces in common: cut one name into
thirds, and the other holds one of them unchanged, hardly moved. So only records with a common
piece meet. Where a piece is common to many, their addresses must share one as well.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.operators.graph import connected_components
from orderlens.plans.common import typed
from orderlens.session import stage_table
from orderlens.sources.tables import read_table

EDITS = 2
PIECES = EDITS + 1


def compared_text(col: str) -> Column:
    """Lower case, letters and digits only; NULL where nothing is left."""
    return F.nullif(F.regexp_replace(F.lower(col), "[^\\p{L}\\p{Nd}]", ""), F.lit(""))


def _piece(length: Column, k: int) -> tuple[Column, Column]:
    """Start (from 0) and length of piece ``k`` of a text of ``length`` characters."""
    longer = F.greatest(F.lit(0), k - PIECES + length % PIECES)  # longer pieces before this one
    start = k * F.floor(length / PIECES) + longer
    size = F.floor(length / PIECES) + (k >= PIECES - length % PIECES).cast("int")
    return start.cast("int"), size.cast("int")


def own_pieces(text: str) -> Column:
    """The pieces of a text, each with the text's length and its number."""
    length, found = F.length(text), []
    for k in range(PIECES):
        start, size = _piece(length, k)
        found.append(F.struct(length.alias("length"), F.lit(k).alias("number"),
                              F.substring(text, start + 1, size).alias("piece")))
    return F.array(*found)


def matching_pieces(text: str) -> Column:
    """What the pieces of any text as long or up to ``EDITS`` shorter may look like, if it is at most
    ``EDITS`` edits away. Of k edits before a piece and the rest after it, each moves it by one at
    most, so the outer pieces can stand in one place only."""
    found = []
    for less in range(EDITS + 1):
        length = F.length(text) - less
        for k in range(PIECES):
            start, size = _piece(length, k)
            for move in range(max(-k, less - (EDITS - k)), min(k, less + (EDITS - k)) + 1):
                fits = (length >= 0) & (start + move >= 0) & (start + move + size <= F.length(text))
                found.append(F.when(fits, F.struct(length.alias("length"), F.lit(k).alias("number"),
                                                   F.substring(text, start + move + 1, size).alias("piece"))))
    return F.array_distinct(F.array_compact(F.array(*found)))


def alike_pairs(records: DataFrame, common: int = 50) -> DataFrame:
    """Pairs (src, dst) of records with the same ``postal_code`` whose ``name`` and ``address`` each
    differ by at most two edits. ``records`` also has a unique ``record``.

    A piece that more than ``common`` records of a postal code share is looked up together with
    the pieces of the addresses.
    """
    held = records.select("*", F.explode(own_pieces("name")).alias("name_piece"))
    sought = records.select("*", F.explode(matching_pieces("name")).alias("name_piece"))
    key = ["postal_code", "name_piece"]
    frequent = stage_table(held.groupBy(*key).count().where(F.col("count") > common).drop("count"))

    def met(left: DataFrame, right: DataFrame, on: list[str]) -> DataFrame:
        other = right.select(*on, F.col("record").alias("dst"), F.col("name").alias("dst_name"),
                             F.col("address").alias("dst_address"))
        return left.join(other, on).where(
            (F.col("record") != F.col("dst"))
            & (F.levenshtein("name", "dst_name", EDITS) >= 0)
            & (F.levenshtein("address", "dst_address", EDITS) >= 0)) \
            .select(F.col("record").alias("src"), "dst")

    rare = met(sought.join(frequent, key, "left_anti"), held.join(frequent, key, "left_anti"), key)
    often = met(sought.join(frequent, key).withColumn("address_piece", F.explode(matching_pieces("address"))),
                held.join(frequent, key).withColumn("address_piece", F.explode(own_pieces("address"))),
                [*key, "address_piece"])
    # The address looked up is never the shorter one; the other order is met from the other side.
    turned = met(sought.join(frequent, key).withColumn("address_piece", F.explode(own_pieces("address"))),
                 held.join(frequent, key).withColumn("address_piece", F.explode(matching_pieces("address"))),
                 [*key, "address_piece"])
    return rare.unionByName(often).unionByName(turned).distinct()


def company_records(spark: SparkSession, root: str) -> DataFrame:
    """(record, postal_code, name, address) of all customers and web shop accounts, an account with
    the details of its latest order."""
    details = ["company_name", "address", "postal_code"]
    customers = read_table(spark, root, "customers") \
        .select(F.concat(F.lit("C-"), "customer_id").alias("record"), *details)
    accounts = read_table(spark, root, "shop_orders").where("account_id is not null").groupBy("account_id") \
        .agg(F.max_by(F.struct(*details), "shop_order_id").alias("latest")) \
        .select(F.concat(F.lit("S-"), F.col("account_id").cast("string")).alias("record"), "latest.*")
    return customers.unionByName(accounts).select(
        "record", compared_text("postal_code").alias("postal_code"),
        compared_text("company_name").alias("name"), compared_text("address").alias("address"))


def duplicate_customers(spark: SparkSession, root: str) -> DataFrame:
    """Every customer and account that belongs to a group of records of, it seems, one company.

    Records that are alike are linked, and a group is all that links reach. A record without a
    postal code, name or address is like no other. Equal records are compared once.
    """
    texts = ["postal_code", "name", "address"]
    records = company_records(spark, root).where(" and ".join(f"{t} is not null" for t in texts))
    equal = stage_table(records)
    first = stage_table(equal.groupBy(*texts).agg(F.min("record").alias("record")))
    copies = equal.join(first.withColumnRenamed("record", "src"), texts).select("src", F.col("record").alias("dst")) \
        .where("src != dst")
    groups = stage_table(connected_components(alike_pairs(first).unionByName(copies)))
    sizes = groups.groupBy("component").agg(F.count("*").alias("group_size"))
    return typed(groups.join(sizes, "component").withColumnsRenamed({"node": "record", "component": "group_id"}),
                 [("record", "string"), ("group_id", "string"), ("group_size", "bigint")])
