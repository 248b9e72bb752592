"""Items that the same visitors bought."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clickcart.session import materialize

BLOCK_ITEMS = 1000


def bought_together(purchases: DataFrame, block_items: int = BLOCK_ITEMS) -> DataFrame:
    """Every ordered pair of items that one visitor bought both of, from distinct (visitorid, itemid).

    Returns ``itemid``, ``other_itemid``, ``together``, ``buyers``, ``other_buyers``,
    ``confidence`` and ``lift``. The items of a visitor who bought very many are split into
    blocks of about ``block_items``, and each block meets all of them in a task of its own.
    """
    purchases = materialize(purchases)
    blocks = F.ceil(F.count(F.lit(1)).over(Window.partitionBy("visitorid")) / F.lit(block_items)).cast("int")
    own = purchases.withColumn("blocks", blocks)
    left = own.select("visitorid", "itemid", F.pmod(F.xxhash64("itemid"), F.col("blocks")).cast("int").alias("block"))
    right = own.select("visitorid", F.col("itemid").alias("other_itemid"),
                       F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    # Each pair is counted in one direction and then turned round.
    pairs = (left.join(right, ["visitorid", "block"]).where("itemid < other_itemid")
             .groupBy("itemid", "other_itemid").agg(F.count(F.lit(1)).alias("together")))
    both = F.explode(F.array(F.struct("itemid", "other_itemid"),
                             F.struct(F.col("other_itemid").alias("itemid"), F.col("itemid").alias("other_itemid"))))
    buyers = purchases.groupBy("itemid").agg(F.count(F.lit(1)).alias("buyers"))
    everyone = purchases.select("visitorid").distinct().count()
    return (pairs.select("together", both.alias("pair")).select("pair.*", "together")
            .join(buyers, "itemid")
            .join(buyers.select(F.col("itemid").alias("other_itemid"), F.col("buyers").alias("other_buyers")), "other_itemid")
            .select("itemid", "other_itemid", "together", "buyers", "other_buyers",
                    (F.col("together") / F.col("buyers")).alias("confidence"),
                    (F.col("together").cast("double") * everyone / (F.col("buyers").cast("double") * F.col("other_buyers")))
                    .alias("lift")))
