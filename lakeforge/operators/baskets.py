"""What customers buy together: recommendations and pairs of products."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.operators.components import connected_components
from lakeforge.operators.joins import broadcast_if_small
from lakeforge.sources.workspace import shared_root


def purchases(lines: DataFrame, headers: DataFrame, before: dt.date | str) -> DataFrame:
    """``(customer_id, product_id)``: what each customer has bought in orders dated before a day."""
    dated = headers.where(F.col("order_date") < F.lit(str(before)).cast("timestamp_ntz")).select("order_id", "customer_id")
    return lines.select("order_id", "product_id").join(dated, "order_id").select("customer_id", "product_id").distinct()


def product_groups(bought: DataFrame, products: int, wide: float = 0.5, least: int = 30) -> DataFrame:
    """``(product_id, group)``: groups of products whose buyers buy nothing else; null for products outside any.

    Products are linked by the customers who bought them, each with the customer's smallest one, and what is connected is a group.
    Customers of more than the share ``wide`` of all products tell no groups apart and link nothing; fewer than ``least`` products are no group.
    """
    customers = bought.groupBy("customer_id").agg(F.count(F.lit(1)).alias("size"), F.min("product_id").alias("first"))
    telling = customers.where(F.col("size") <= wide * products).select("customer_id", "first")
    links = bought.join(telling, "customer_id").select(F.col("first").alias("a"), F.col("product_id").alias("b")).distinct()
    found = connected_components(links, "a", "b")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least)
    grouped = found.join(sizes, "component").select(F.col("id").alias("product_id"), F.col("component").alias("group"))
    return bought.select("product_id").distinct().join(grouped, "product_id", "left")


def product_recommendations(lines: DataFrame, headers: DataFrame, as_of: dt.date | str = "2025-01-01", k: int = 10) -> DataFrame:
    """``(customer_id, position, product_id, score)``: for each customer the ``k`` products not bought so far with most buyers, those of the
    customer's own group first.

    Groups are learned from what all customers bought before ``as_of``. Products are ranked once for each group and once overall. A customer
    with n products needs only the first n + k places of a ranking, so the work grows with the purchases and not with customers times products.
    The score is the share of customers who bought the product, and one more within the own group.
    """
    shared_root(lines.sparkSession)
    bought = purchases(lines, headers, as_of).checkpoint()
    sizes = bought.agg(F.count_distinct("product_id").alias("products"), F.count_distinct("customer_id").alias("customers")).first()
    groups = product_groups(bought, sizes.products)
    by_buyers = [F.desc("buyers"), F.asc("product_id")]
    ranked = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers")).join(groups, "product_id")
    ranked = ranked.select(
        "*", F.row_number().over(Window.partitionBy("group").orderBy(*by_buyers)).alias("place"), F.row_number().over(Window.orderBy(*by_buyers)).alias("overall")
    ).checkpoint()  # one row a product
    catalogue = broadcast_if_small(ranked)
    members = ranked.where("group is not null").groupBy("group").agg(F.count(F.lit(1)).alias("members"))

    most = bought.join(broadcast_if_small(groups), "product_id").groupBy("customer_id", "group").agg(F.count(F.lit(1)).alias("n"))
    own = F.max_by("group", F.struct(F.col("group").isNotNull(), "n", "group"))
    customers = most.groupBy("customer_id").agg(F.sum("n").alias("n"), own.alias("group")).join(broadcast_if_small(members), "group", "left")
    wanted, members_ = F.col("n") + k, F.coalesce("members", F.lit(0))
    places = lambda upto: F.explode(F.sequence(F.lit(1).cast("long"), upto))
    inside = customers.where("members is not null").select("customer_id", "group", places(F.least(wanted, members_)).alias("place"))
    inside = inside.join(catalogue, ["group", "place"]).select("customer_id", "product_id", "buyers", F.lit(1).alias("own"))
    # All others are needed only where the own group may not have k products left.
    outside = customers.where(members_ < wanted).select(
        "customer_id", F.col("group").alias("mine"), places(F.least(wanted + members_, F.lit(sizes.products))).alias("overall")
    )
    outside = outside.join(catalogue, "overall").where(~F.col("group").eqNullSafe(F.col("mine")) | F.col("mine").isNull())
    found = inside.unionByName(outside.select("customer_id", "product_id", "buyers", F.lit(0).alias("own")))
    found = found.join(bought, ["customer_id", "product_id"], "left_anti")
    position = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("own"), *by_buyers))
    score = F.col("own") + F.col("buyers") / F.lit(float(max(1, sizes.customers)))
    return found.select("customer_id", position.alias("position"), "product_id", score.alias("score")).where(F.col("position") <= k)


def product_pair_co_purchase(lines: DataFrame, min_orders: int = 2, block: int = 256) -> DataFrame:
    """``(product_a, product_b, orders)``: how many orders hold both products, for pairs in ``min_orders`` orders at least.

    Products in fewer orders are left out first. An order's products are dealt into blocks of about ``block``, and each two blocks of
    an order are one row, so the pairs of a very large order are formed by many tasks and added up where they are formed.
    """
    items = lines.where("order_id is not null and product_id is not null").select("order_id", "product_id").distinct()
    frequent = items.groupBy("product_id").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_orders).select("product_id")
    items = items.join(broadcast_if_small(frequent), "product_id", "left_semi")
    sizes = items.groupBy("order_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    sizes = sizes.select("order_id", F.ceil(F.col("n") / block).alias("blocks"))
    dealt = items.join(sizes, "order_id").withColumn("part", F.pmod(F.xxhash64("product_id"), "blocks"))
    parts = dealt.groupBy("order_id", "blocks", "part").agg(F.collect_list("product_id").alias("products"))
    one = parts.select("order_id", F.col("part").alias("a"), F.col("products").alias("left"), F.explode(F.sequence("part", F.col("blocks") - 1)).alias("b"))
    other = parts.select("order_id", F.col("part").alias("b"), F.col("products").alias("right"))
    met = one.repartition("order_id", "a", "b").join(other, ["order_id", "b"])
    pairs = met.select("a", "b", F.explode("left").alias("x"), "right").select("a", "b", "x", F.explode("right").alias("y"))
    pairs = pairs.where((F.col("a") < F.col("b")) | (F.col("x") < F.col("y")))
    counted = pairs.groupBy(F.least("x", "y").alias("product_a"), F.greatest("x", "y").alias("product_b")).agg(F.count(F.lit(1)).alias("orders"))
    return counted.where(F.col("orders") >= min_orders)
