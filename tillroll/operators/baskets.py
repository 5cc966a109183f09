"""Products on the same order, and what they suggest to customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import checkpointed


def products_bought_together(clean: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Pairs of products that at least ``min_share`` of all orders hold together, with confidence and lift.

    A pair is at most as frequent as its rarer product, so products below the share are dropped before orders are
    paired. The frequent ones number at most the mean order size over ``min_share``, which also bounds
    the pairs of a very large order. Repeated lines change nothing.
    """
    held = checkpointed(clean.where("stock_code is not null and invoice_no <> ''").select("invoice_no", "stock_code").distinct())
    total = held.select("invoice_no").distinct().count()
    enough = F.col("orders") >= F.lit(min_share * total - 1e-9 * total)
    frequent = checkpointed(held.groupBy("stock_code").agg(F.count("*").alias("orders")).where(enough))
    orders = held.join(F.broadcast(frequent.select("stock_code")), "stock_code").groupBy("invoice_no").agg(
        F.array_sort(F.collect_list("stock_code")).alias("codes"))
    first = orders.select("codes", F.posexplode("codes").alias("at", "stock_code_a"))
    pairs = first.select("stock_code_a", F.explode(F.slice("codes", F.col("at") + 2, F.size("codes"))).alias("stock_code_b"))
    counted = pairs.groupBy("stock_code_a", "stock_code_b").agg(F.count("*").alias("orders")).where(enough)

    def holding(side: str) -> DataFrame:
        return F.broadcast(frequent.select(F.col("stock_code").alias(f"stock_code_{side}"), F.col("orders").alias(f"n_{side}")))

    both = counted.join(holding("a"), "stock_code_a").join(holding("b"), "stock_code_b")
    return both.select(
        "stock_code_a", "stock_code_b", "orders", (F.col("orders") / total).alias("share"),
        (F.col("orders") / F.col("n_a")).alias("confidence_ab"), (F.col("orders") / F.col("n_b")).alias("confidence_ba"),
        (F.col("orders") / F.col("n_a") / (F.col("n_b") / total)).alias("lift"))


def recommend_products(clean: DataFrame, pairs: DataFrame, n: int = 5) -> DataFrame:
    """For each customer the ``n`` products not bought yet that most surely go with one it has bought.

    ``pairs`` comes from ``products_bought_together``. Only stock codes that start with five digits are
    products. Purchases are reduced to one row per customer with its paired products, and only those rows are
    shuffled. The paired products are few, however many customers there are, so their pairs are broadcast.
    """
    def direction(bought: str, other: str) -> DataFrame:
        return pairs.select(F.col(f"stock_code_{bought}").alias("because_of"), F.col(f"stock_code_{other}").alias("stock_code"),
                            F.col(f"confidence_{bought}{other}").alias("confidence"))

    is_product = "stock_code rlike '^[0-9]{5}'"
    suggests = direction("a", "b").unionByName(direction("b", "a")).where(is_product).where("because_of rlike '^[0-9]{5}'")
    # The reasons for a product in order: a customer's best reason has the lowest place.
    place = F.row_number().over(Window.partitionBy("stock_code").orderBy(F.desc("confidence"), "because_of"))
    suggests = checkpointed(suggests.withColumn("place", place))
    paired = F.broadcast(suggests.select(F.col("because_of").alias("stock_code")).distinct())
    bought = clean.select("customer_id", "stock_code").join(paired, "stock_code").groupBy("customer_id").agg(F.collect_set("stock_code").alias("bought"))
    best = bought.select("customer_id", "bought", F.explode("bought").alias("because_of")).join(
        F.broadcast(suggests.select("because_of", "stock_code", "place")), "because_of").where(
        ~F.array_contains("bought", F.col("stock_code"))).groupBy("customer_id", "stock_code").agg(F.min("place").alias("place"))
    new = best.join(F.broadcast(suggests), ["stock_code", "place"])
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("confidence"), "stock_code"))
    return new.withColumn("rank", rank).where(F.col("rank") <= n).select("customer_id", "rank", "stock_code", "because_of", "confidence")
