"""Which items occur together in most groups, such as products bought by the same users.

Counting pairs costs the square of a group's size, which a few very large groups make
unbearable. Groups of up to ``PAIRED`` items are paired as they are. Of larger ones
there are few, so many items lie in exactly the same large groups. Such items are
alike: each shares with any other item as many large groups as its fellows do. One
count for two kinds of items therefore replaces those of all their pairs, and
of a kind only the smallest ids can rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.ranking import top_n

# Items of the largest group that is paired item by item.
PAIRED = 1_000


def most_together(members: DataFrame, group: str, item: str, n: int, paired: int = PAIRED) -> DataFrame:
    """For each item the ``n`` others that share most groups with it, ties by the smaller id.

    ``members`` may repeat rows. Returns ``(item, other, groups, rank)``; the result is exact for groups of any size.
    """
    members = members.select(F.col(group).alias("g"), F.col(item).alias("item")).distinct()
    sizes = members.groupBy("g").agg((F.count("*") > paired).alias("large"))
    sized = members.join(sizes, "g")
    small = sized.where("not large").select("g", "item")
    pairs = small.join(small.withColumnRenamed("item", "other"), "g").where("item < other") \
        .groupBy("item", "other").agg(F.count("*").alias("n"))
    pairs = pairs.select(F.explode(F.array(F.struct("item", "other"), F.struct(F.col("other").alias("item"), F.col("item").alias("other")))).alias("p"), "n") \
        .select("p.item", "p.other", "n")

    # A kind is all items in the same large groups; its smallest item is its name.
    kinds = sized.where("large").groupBy("item").agg(F.array_sort(F.collect_list("g")).alias("groups"))
    named = kinds.groupBy("groups").agg(F.min("item").alias("kind"))
    kind_of = kinds.join(named, "groups").select("item", "kind")
    inside = named.select("kind", F.explode("groups").alias("g"))
    shared = inside.join(inside.withColumnRenamed("kind", "other_kind"), "g") \
        .groupBy("kind", "other_kind").agg(F.count("*").alias("shared"))
    # One more than asked for, as an item may meet itself among its own kind.
    first = top_n(kind_of, ["kind"], [F.asc("item")], n + 1).select(F.col("kind").alias("other_kind"), F.col("item").alias("other"))
    best = top_n(shared.join(first, "other_kind"), ["kind"], [F.desc("shared"), F.asc("other")], n + 1)
    alike = kind_of.join(best.select("kind", "other", "shared"), "kind").where("item != other") \
        .select("item", "other", F.col("shared").alias("n"))

    both = pairs.join(kind_of, "item", "left") \
        .join(kind_of.select(F.col("item").alias("other"), F.col("kind").alias("other_kind")), "other", "left") \
        .join(shared, ["kind", "other_kind"], "left") \
        .select("item", "other", (F.col("n") + F.coalesce("shared", F.lit(0))).alias("n"))
    counts = both.unionByName(alike).groupBy("item", "other").agg(F.max("n").alias("groups"))
    return top_n(counts, ["item"], [F.desc("groups"), F.asc("other")], n).select("item", "other", "groups", "rank")
