"""Items that are bought in the same transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lakehold.session import new_run_location

#: A transaction with more items is compared in parts of about this size.
PART_ITEMS = 256


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def pair_counts(held: DataFrame, part_items: int = PART_ITEMS) -> DataFrame:
    """How many transactions hold both of two items: a, b (the greater one), together.

    ``held`` has one row per TransactionId and item number ``code``. The items of a large
    transaction are dealt into parts, and each two parts meet in a group of their own, so no
    task has to pair all its items. Pairs are counted before they are shuffled."""
    sizes = held.groupBy("TransactionId").count().where(F.col("count") > part_items)
    parts = F.coalesce(F.ceil(F.col("count") / part_items), F.lit(1))
    own = F.pmod(F.xxhash64("code"), F.col("parts"))
    met = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda x: F.struct(F.least(x, "own").alias("p"), F.greatest(x, "own").alias("q")))
    dealt = held.join(sizes, "TransactionId", "left").withColumn("parts", parts).withColumn("own", own).withColumn("pair", F.explode(met))
    first, second = (F.collect_list(F.when(F.col("own") == F.col(f"pair.{side}"), F.col("code"))) for side in "pq")
    groups = dealt.groupBy("TransactionId", "pair").agg(first.alias("first"), second.alias("second"))
    # Within one part, the greater item of each pair comes second; two parts share no item.
    same = F.col("pair.p") == F.col("pair.q")
    pairs = F.transform("first", lambda a: F.transform(
        F.filter("second", lambda b: ~same | (b > a)), lambda b: F.struct(F.least(a, b).alias("a"), F.greatest(a, b).alias("b"))))
    return groups.select(F.explode(F.flatten(pairs)).alias("items")).groupBy("items.a", "items.b").agg(F.count(F.lit(1)).alias("together"))


def bought_together(lines: DataFrame, most: int = 5, part_items: int = PART_ITEMS) -> DataFrame:
    """For each item, the ``most`` others that share the most transactions with it: ItemCode,
    rank, other_item, together, transactions (that hold the item), share and lift.

    ``lines`` has TransactionId and ItemCode; rows without either don't count, and an item
    counts once per transaction. Ties go to the smaller item code. ``share`` is the part of
    the item's transactions that hold the other item, ``lift`` that part over the part of all
    transactions that do."""
    root = new_run_location(lines.sparkSession, "baskets")
    held = _stored(lines.select("TransactionId", "ItemCode").dropna().distinct(), f"{root}/held")
    # Numbers in order of the codes make pairs short and keep ties in order.
    items = held.groupBy("ItemCode").agg(F.count(F.lit(1)).alias("transactions")).orderBy("ItemCode")
    items = _stored(items.withColumn("code", F.monotonically_increasing_id()), f"{root}/items")
    counts = pair_counts(held.join(items, "ItemCode").select("TransactionId", "code"), part_items)
    counts = _stored(counts, f"{root}/pairs")
    both = counts.unionByName(counts.select(F.col("b").alias("a"), F.col("a").alias("b"), "together"))
    rank = F.row_number().over(Window.partitionBy("a").orderBy(F.desc("together"), "b"))
    top = both.withColumn("rank", rank).where(F.col("rank") <= most)
    all_transactions = held.select(F.count_distinct("TransactionId")).first()[0]
    item = items.select(F.col("code").alias("a"), "ItemCode", "transactions")
    other = items.select(F.col("code").alias("b"), F.col("ItemCode").alias("other_item"), F.col("transactions").alias("others"))
    share = F.col("together") / F.col("transactions")
    return top.join(item, "a").join(other, "b").select(
        "ItemCode", "rank", "other_item", "together", "transactions", share.alias("share"),
        (share / (F.col("others") / F.lit(all_transactions))).alias("lift"),
    )
