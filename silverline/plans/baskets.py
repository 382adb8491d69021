"""Products that the same people buy."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from silverline.operators import top_k_per_group

BLOCK = 1000  # products of one buyer that are paired with as many others in one go


def shared_buyers(bought: DataFrame, block: int = BLOCK) -> DataFrame:
    """``a``, ``b`` (the larger) and ``shared_buyers`` of products with a buyer in common.

    ``bought`` has distinct pairs of ``user_id`` and ``product_id``. A buyer of many products has
    them cut into blocks, and each two blocks meet under a key of their own. So the pairs of one
    busy buyer are found by many tasks, and every task adds up its pairs before they move.
    """
    sizes = bought.groupBy("user_id").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias("blocks"),
                                          F.count(F.lit(1)).alias("products")).where("products > 1")
    blocked = bought.join(sizes, "user_id").withColumn("own", F.pmod(F.xxhash64("product_id"), F.col("blocks")).cast("int"))
    first = blocked.select("user_id", F.col("product_id").alias("a"), F.col("own").alias("i"),
                           F.explode(F.sequence("own", F.col("blocks") - 1)).alias("j"))
    second = blocked.select("user_id", F.col("product_id").alias("b"), F.col("own").alias("j"),
                            F.explode(F.sequence(F.lit(0), "own")).alias("i"))
    return first.join(second, ["user_id", "i", "j"]).where("i < j or a < b") \
        .groupBy(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .agg(F.count(F.lit(1)).alias("shared_buyers"))


def bought_together(orders: DataFrame, partners: int = 10, block: int = BLOCK) -> DataFrame:
    """For each product, the other products that most of its buyers also bought.

    Completed orders count, whatever their amount or date, and a buyer counts once a product.
    Ties go to the smaller product id. ``share`` is the part of the product's buyers.
    """
    bought = orders.where("status = 'completed' and user_id is not null and product_id is not null") \
        .select("user_id", "product_id").distinct()
    pairs = shared_buyers(bought, block)
    both_ways = pairs.select(F.explode(F.array(
        F.struct(F.col("a").alias("product_id"), F.col("b").alias("other_product_id"), "shared_buyers"),
        F.struct(F.col("b").alias("product_id"), F.col("a").alias("other_product_id"), "shared_buyers"))).alias("pair")).select("pair.*")
    best = top_k_per_group(both_ways, ["product_id"], partners, [F.col("shared_buyers").desc(), F.col("other_product_id")])
    buyers = bought.groupBy("product_id").agg(F.count(F.lit(1)).alias("buyers"))
    return best.join(buyers, "product_id").select(
        "product_id", "rank", "other_product_id", "shared_buyers", (F.col("shared_buyers") / F.col("buyers")).alias("share"))
