"""Which restaurants share customers, and which cuisines follow each other."""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tiffin.operators.cleaning import distinct_columns
from tiffin.operators.facts import delivered
from tiffin.session import shared_dir, stored

_ANY_LENGTH = (1 << 31) - 1
# Pairs of restaurants that a task counts at a time, on average.
_PAIRS = 1 << 21


def similar_restaurants(orders: DataFrame, top: int = 5) -> DataFrame:
    """For each restaurant, the ``top`` others whose customers overlap most with
    its own: shared customers over the customers of either (Jaccard similarity).

    Only delivered orders with a customer and a restaurant count, repeat orders
    once. Restaurants meet in their customers' lists, and each pair is counted
    in one direction there, with a partial count before the shuffle. So a
    restaurant that most customers know is spread over its partners, and only
    its best ones are ranked. Customers are dealt out by the number of their
    pairs, so more of them make more tasks and not larger ones. The work grows with the square of the number of
    restaurants that a single customer orders from.
    """
    visits = delivered(orders).where(F.col("customer_id").isNotNull() & F.col("restaurant_id").isNotNull()) \
        .select("customer_id", "restaurant_id").distinct()
    visits = stored(visits)
    sizes = visits.groupBy("restaurant_id").agg(F.count("*").alias("customers"))
    known = F.col("n")
    pairs = visits.groupBy("customer_id").agg(F.count("*").alias("n")).agg(F.sum(known * (known - 1) / 2)).first()[0] or 0
    lists = visits.repartition(1 + int(pairs) // _PAIRS, "customer_id")
    first, second = (lists.withColumnRenamed("restaurant_id", side) for side in ("a", "b"))
    shared = first.join(second, "customer_id").where("a < b").groupBy("a", "b").agg(F.count("*").alias("shared_customers"))
    sized = shared.join(sizes.select(F.col("restaurant_id").alias("a"), F.col("customers").alias("of_a")), "a") \
        .join(sizes.select(F.col("restaurant_id").alias("b"), F.col("customers").alias("of_b")), "b")
    similarity = F.col("shared_customers") / (F.col("of_a") + F.col("of_b") - F.col("shared_customers"))
    ends = F.array(*[F.struct(F.col(x).alias("restaurant_id"), F.col(y).alias("similar_restaurant_id")) for x, y in ("ab", "ba")])
    both = sized.select(F.inline(ends), "shared_customers", similarity.alias("similarity"))
    best = Window.partitionBy("restaurant_id").orderBy(F.desc("similarity"), "similar_restaurant_id")
    return both.withColumn("similarity_rank", F.row_number().over(best)).where(F.col("similarity_rank") <= top) \
        .select("restaurant_id", "similarity_rank", "similar_restaurant_id", "shared_customers", "similarity")


SIMILAR_RESTAURANTS_SQL = """
WITH v AS (SELECT DISTINCT customer_id, restaurant_id FROM food_orders
           WHERE order_status = 'Delivered' AND customer_id IS NOT NULL AND restaurant_id IS NOT NULL),
s AS (SELECT restaurant_id, count(*) AS n FROM v GROUP BY restaurant_id),
p AS (SELECT a.restaurant_id, b.restaurant_id AS similar_restaurant_id, count(*) AS shared_customers
      FROM v a JOIN v b ON a.customer_id = b.customer_id AND a.restaurant_id <> b.restaurant_id GROUP BY ALL),
j AS (SELECT p.*, CAST(shared_customers AS DOUBLE) / (x.n + y.n - shared_customers) AS similarity
      FROM p JOIN s x ON p.restaurant_id = x.restaurant_id JOIN s y ON p.similar_restaurant_id = y.restaurant_id),
r AS (SELECT *, row_number() OVER (PARTITION BY restaurant_id ORDER BY similarity DESC, similar_restaurant_id) AS similarity_rank FROM j)
SELECT restaurant_id, similarity_rank, similar_restaurant_id, shared_customers, similarity FROM r WHERE similarity_rank <= 5
"""


def cuisine_sequences(orders: DataFrame, restaurants: DataFrame, min_share: float = 0.1) -> DataFrame:
    """Cuisines that at least ``min_share`` of all customers ordered one after
    another, each on a later date than the one before: sequence, customers and
    customer_share.

    Only delivered orders with a customer, a date and a known cuisine count. A
    customer's orders are first reduced to the cuisines of each date, so a very
    busy customer's list is bounded by the dates and cuisines there are. Patterns
    are mined by prefix projection.
    """
    o = distinct_columns(delivered(orders).where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull()),
                         "order_id", ["customer_id", "restaurant_id", "order_date"])
    known = restaurants.where(F.col("cuisine").isNotNull()).select("restaurant_id", "cuisine")
    days = o.join(known, "restaurant_id").groupBy("customer_id", "order_date").agg(F.sort_array(F.collect_set("cuisine")).alias("cuisines"))
    shared_dir(orders.sparkSession)
    lists = days.groupBy("customer_id").agg(F.sort_array(F.collect_list(F.struct("order_date", "cuisines"))).alias("days")) \
        .select(F.transform("days", lambda day: day["cuisines"]).alias("sequence")).checkpoint()
    everyone = lists.count()
    # Half a customer below the least number, so that rounding never asks for one more.
    least = max(1, math.ceil(Fraction(str(min_share)) * everyone))
    miner = PrefixSpan(minSupport=min(1.0, (least - 0.5) / max(1, everyone)), maxPatternLength=_ANY_LENGTH)
    found = miner.findFrequentSequentialPatterns(lists).where(F.forall("sequence", lambda day: F.size(day) == 1))
    return found.select(F.flatten("sequence").alias("sequence"), F.col("freq").alias("customers"),
                        (F.col("freq") / F.lit(float(max(1, everyone)))).alias("customer_share"))
