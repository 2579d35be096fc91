"""Key checks, load quarantine and cross-table reconciliation.

The marketplace tables declare primary and foreign keys that nothing
enforces. These operators report what a keyed relational load would reject.
Every check groups or anti-joins on the key after a partial aggregate, so
repeated rows and hot keys are collapsed map-side before any shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiffin.functions.time import TIME_PATTERN
from tiffin.operators.facts import DELIVERED
from tiffin.session import stored
from tiffin.sources.tables import CORE_TABLES, FOREIGN_KEYS, PRIMARY_KEYS


def _union_all(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_multiplicity(df: DataFrame, name: str = "copies") -> DataFrame:
    """Distinct rows of ``df`` with the number of stored copies of each."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def primary_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and key value that is NULL or held by two or more rows.

    ``row_count`` counts stored rows (copies included); ``distinct_rows`` the
    different rows among them.
    """
    parts = []
    for name in CORE_TABLES:
        if name not in tables:
            continue
        key = PRIMARY_KEYS[name]
        per_key = (row_multiplicity(tables[name]).groupBy(key)
                   .agg(F.sum("copies").cast("bigint").alias("row_count"),
                        F.count(F.lit(1)).alias("distinct_rows")))
        parts.append(per_key.filter(F.col(key).isNull() | (F.col("row_count") >= 2)).select(
            F.lit(name).alias("table_name"), F.col(key).cast("string").alias("key_value"),
            "row_count", "distinct_rows"))
    return _union_all(parts)


def foreign_key_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per relation and non-null child value that names no parent row."""
    parts = []
    for child, col, parent, pcol in FOREIGN_KEYS:
        counts = (tables[child].filter(F.col(col).isNotNull())
                  .groupBy(col).agg(F.count(F.lit(1)).alias("child_rows")))
        keys = tables[parent].select(F.col(pcol).alias(col))
        missing = counts.join(keys, col, "left_anti")
        parts.append(missing.select(F.lit(f"{child}.{col}").alias("relation"),
                                    F.col(col).cast("string").alias("missing_value"), "child_rows"))
    return _union_all(parts)


def _with_orphan_flag(rows: DataFrame, name: str, tables: dict[str, DataFrame]) -> DataFrame:
    flag = F.lit(False)
    for i, (child, col, parent, pcol) in enumerate(FOREIGN_KEYS):
        if child != name:
            continue
        # Only ids meet here, and the few that name no parent are looked up in the rows.
        missing = stored(tables[child].where(F.col(col).isNotNull()).select(col).distinct()
                         .join(tables[parent].select(F.col(pcol).alias(col)), col, "left_anti"))
        rows = rows.join(missing.select(F.col(col), F.lit(True).alias(f"__missing{i}")), col, "left")
        flag = flag | F.col(f"__missing{i}").isNotNull()
    return rows.withColumn("__orphan", flag)


def classify_rows(name: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Every stored row of table ``name`` with ``outcome``: 'accepted' or the
    first reason a keyed load would reject it.

    Reasons, in order: duplicate_row (each copy after the first of identical
    rows), null_key, duplicate_key (a distinct row sharing its key with another
    distinct row), orphan (a non-null foreign key naming no parent), bad_time
    (an order_time that is not strict HH:mm:ss).

    Keys that occur once and ids that name a parent are told from the id columns
    alone. Whole rows are compared only where a key is NULL or repeated.
    """
    df = tables[name]
    cols = df.columns
    key = PRIMARY_KEYS[name]
    repeated = stored(df.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(key))
    single = df.where(F.col(key).isNotNull()).join(repeated, key, "left_anti").select(
        *cols, F.lit(1).cast("long").alias("copies"), F.lit(1).cast("long").alias("__kn"))
    compared = row_multiplicity(df.join(repeated, key, "left_semi").select(*cols).unionAll(df.where(F.col(key).isNull())))
    key_counts = compared.groupBy(F.col(key).alias("__k")).agg(F.count(F.lit(1)).alias("__kn"))
    again = stored(compared.join(key_counts, F.col(key) == F.col("__k"), "left").drop("__k"))
    rows = _with_orphan_flag(single.unionByName(again), name, tables)
    bad_time = (F.col("order_time").isNotNull() & ~F.col("order_time").rlike(TIME_PATTERN)) \
        if "order_time" in cols else F.lit(False)
    outcome = (F.when(F.col(key).isNull(), "null_key")
               .when(F.col("__kn") > 1, "duplicate_key")
               .when(F.col("__orphan"), "orphan")
               .when(bad_time, "bad_time")
               .otherwise("accepted"))
    firsts = rows.select(*cols, outcome.alias("outcome"))
    # Copies after the first are rejected as duplicate rows, one output row each.
    copies = again.filter(F.col("copies") > 1).select(
        *cols, F.explode(F.sequence(F.lit(2), F.col("copies"))).alias("__copy")) \
        .select(*cols, F.lit("duplicate_row").alias("outcome"))
    return firsts.unionByName(copies)


def quarantine_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows per table and outcome; outcomes of a table sum to its stored rows."""
    parts = []
    for name in CORE_TABLES:
        c = classify_rows(name, tables)
        parts.append(c.groupBy("outcome").agg(F.count(F.lit(1)).alias("row_count"))
                     .select(F.lit(name).alias("table_name"), "outcome", "row_count"))
    return _union_all(parts)


def order_delivery_reconciliation(orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Counts of six mismatches between distinct orders and distinct deliveries."""
    o = orders.dropDuplicates(["order_id"]).select("order_id", "order_status")
    d = deliveries.dropDuplicates(["delivery_id"]).select(
        "delivery_id", "order_id", "delivery_rating", "restaurant_rating")
    per_order = d.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count_distinct("delivery_id").alias("n_deliveries"))
    issues = [
        ("order_without_delivery", o.join(per_order, "order_id", "left_anti")),
        ("delivery_without_order", d.filter(F.col("order_id").isNotNull())
         .join(o, "order_id", "left_anti")),
        ("order_with_several_deliveries", per_order.filter(F.col("n_deliveries") >= 2)
         .join(o, "order_id", "left_semi")),
    ]
    joined = d.join(o, "order_id")
    has_rating = F.col("delivery_rating").isNotNull() | F.col("restaurant_rating").isNotNull()
    is_delivered = F.coalesce(F.col("order_status") == DELIVERED, F.lit(False))
    issues += [
        ("rating_on_undelivered", joined.filter(~is_delivered & has_rating)),
        ("delivered_without_rating", joined.filter(is_delivered & ~has_rating)),
        ("null_order_id", d.filter(F.col("order_id").isNull())),
    ]
    return _union_all([df.agg(F.count(F.lit(1)).alias("rows"))
                       .select(F.lit(issue).alias("issue"), "rows") for issue, df in issues])


def city_name_variants(customers: DataFrame, restaurants: DataFrame, partners: DataFrame) -> DataFrame:
    """Stored city values that differ from another stored value only in case or
    surrounding white space, with the rows of each dimension table using each."""
    sources = {"customer_rows": customers, "restaurant_rows": restaurants, "partner_rows": partners}
    per_value = _union_all([
        df.filter(F.col("city").isNotNull()).groupBy("city").agg(F.count(F.lit(1)).alias("n"))
        .select("city", *[(F.col("n") if k == label else F.lit(0).cast("bigint")).alias(k)
                          for k in sources])
        for label, df in sources.items()])
    values = per_value.groupBy("city").agg(*[F.sum(k).cast("bigint").alias(k) for k in sources])
    canonical = F.lower(F.regexp_replace("city", r"(?U)^\s+|\s+$", ""))
    # Lower case still tells these from SS and from the sigma within a word.
    canonical = F.replace(F.replace(canonical, F.lit("ß"), F.lit("ss")), F.lit("ς"), F.lit("σ"))
    values = values.withColumn("canonical_city", canonical)
    shared = values.groupBy("canonical_city").agg(F.count(F.lit(1)).alias("__variants")) \
        .filter(F.col("__variants") > 1)
    return values.join(shared, "canonical_city", "left_semi").select(
        "city", "canonical_city", *sources)


# DuckDB SQL stating what each check reports.
PRIMARY_KEY_VIOLATIONS_SQL = """
WITH m AS (
  SELECT 'customers' AS t, customer_id AS k, count(*) AS c FROM customers GROUP BY ALL
  UNION ALL SELECT 'restaurants', restaurant_id, count(*) FROM restaurants GROUP BY ALL
  UNION ALL SELECT 'delivery_partners', partner_id, count(*) FROM delivery_partners GROUP BY ALL
  UNION ALL SELECT 'food_orders', order_id, count(*) FROM food_orders GROUP BY ALL
  UNION ALL SELECT 'deliveries', delivery_id, count(*) FROM deliveries GROUP BY ALL),
dr AS (
  SELECT 'customers' AS t, customer_id AS k, count(*) AS d FROM (SELECT DISTINCT * FROM customers) GROUP BY ALL
  UNION ALL SELECT 'restaurants', restaurant_id, count(*) FROM (SELECT DISTINCT * FROM restaurants) GROUP BY ALL
  UNION ALL SELECT 'delivery_partners', partner_id, count(*) FROM (SELECT DISTINCT * FROM delivery_partners) GROUP BY ALL
  UNION ALL SELECT 'food_orders', order_id, count(*) FROM (SELECT DISTINCT * FROM food_orders) GROUP BY ALL
  UNION ALL SELECT 'deliveries', delivery_id, count(*) FROM (SELECT DISTINCT * FROM deliveries) GROUP BY ALL)
SELECT m.t AS table_name, m.k AS key_value, m.c AS row_count, dr.d AS distinct_rows
FROM m JOIN dr ON m.t = dr.t AND m.k IS NOT DISTINCT FROM dr.k
WHERE m.k IS NULL OR m.c >= 2
"""

FOREIGN_KEY_VIOLATIONS_SQL = """
SELECT 'food_orders.customer_id' AS relation, customer_id AS missing_value, count(*) AS child_rows FROM food_orders
WHERE customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers) GROUP BY customer_id
UNION ALL
SELECT 'food_orders.restaurant_id', restaurant_id, count(*) FROM food_orders
WHERE restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants) GROUP BY restaurant_id
UNION ALL
SELECT 'deliveries.order_id', order_id, count(*) FROM deliveries
WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_orders) GROUP BY order_id
UNION ALL
SELECT 'deliveries.partner_id', partner_id, count(*) FROM deliveries
WHERE partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM delivery_partners) GROUP BY partner_id
"""

QUARANTINE_REJECTED_ROWS_SQL = """
WITH
c AS (SELECT *, count(*) AS copies FROM customers GROUP BY ALL),
r AS (SELECT *, count(*) AS copies FROM restaurants GROUP BY ALL),
p AS (SELECT *, count(*) AS copies FROM delivery_partners GROUP BY ALL),
o AS (SELECT *, count(*) AS copies FROM food_orders GROUP BY ALL),
d AS (SELECT *, count(*) AS copies FROM deliveries GROUP BY ALL),
cls AS (
  SELECT 'customers' AS table_name, copies,
         CASE WHEN customer_id IS NULL THEN 'null_key'
              WHEN count(*) OVER (PARTITION BY customer_id) > 1 THEN 'duplicate_key' ELSE 'accepted' END AS outcome
  FROM c
  UNION ALL
  SELECT 'restaurants', copies,
         CASE WHEN restaurant_id IS NULL THEN 'null_key'
              WHEN count(*) OVER (PARTITION BY restaurant_id) > 1 THEN 'duplicate_key' ELSE 'accepted' END
  FROM r
  UNION ALL
  SELECT 'delivery_partners', copies,
         CASE WHEN partner_id IS NULL THEN 'null_key'
              WHEN count(*) OVER (PARTITION BY partner_id) > 1 THEN 'duplicate_key' ELSE 'accepted' END
  FROM p
  UNION ALL
  SELECT 'food_orders', copies,
         CASE WHEN order_id IS NULL THEN 'null_key'
              WHEN count(*) OVER (PARTITION BY order_id) > 1 THEN 'duplicate_key'
              WHEN (customer_id IS NOT NULL AND customer_id NOT IN (SELECT customer_id FROM customers WHERE customer_id IS NOT NULL))
                OR (restaurant_id IS NOT NULL AND restaurant_id NOT IN (SELECT restaurant_id FROM restaurants WHERE restaurant_id IS NOT NULL))
                THEN 'orphan'
              WHEN order_time IS NOT NULL AND NOT regexp_full_match(order_time, '([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
                THEN 'bad_time'
              ELSE 'accepted' END
  FROM o
  UNION ALL
  SELECT 'deliveries', copies,
         CASE WHEN delivery_id IS NULL THEN 'null_key'
              WHEN count(*) OVER (PARTITION BY delivery_id) > 1 THEN 'duplicate_key'
              WHEN (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM food_orders WHERE order_id IS NOT NULL))
                OR (partner_id IS NOT NULL AND partner_id NOT IN (SELECT partner_id FROM delivery_partners WHERE partner_id IS NOT NULL))
                THEN 'orphan'
              ELSE 'accepted' END
  FROM d),
u AS (SELECT table_name, outcome, 1 AS n FROM cls
      UNION ALL SELECT table_name, 'duplicate_row', copies - 1 FROM cls WHERE copies > 1)
SELECT table_name, outcome, CAST(sum(n) AS BIGINT) AS row_count FROM u GROUP BY ALL
"""

ORDER_DELIVERY_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT * FROM food_orders), d AS (SELECT DISTINCT * FROM deliveries),
j AS (SELECT d.*, o.order_status FROM d JOIN o USING (order_id))
SELECT 'order_without_delivery' AS issue,
       (SELECT count(*) FROM o WHERE order_id NOT IN (SELECT order_id FROM d WHERE order_id IS NOT NULL)) AS rows
UNION ALL SELECT 'delivery_without_order',
       (SELECT count(*) FROM d WHERE order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM o))
UNION ALL SELECT 'order_with_several_deliveries',
       (SELECT count(*) FROM (SELECT order_id FROM d WHERE order_id IN (SELECT order_id FROM o)
                              GROUP BY order_id HAVING count(DISTINCT delivery_id) >= 2))
UNION ALL SELECT 'rating_on_undelivered',
       (SELECT count(*) FROM j WHERE order_status IS DISTINCT FROM 'Delivered'
                                 AND (delivery_rating IS NOT NULL OR restaurant_rating IS NOT NULL))
UNION ALL SELECT 'delivered_without_rating',
       (SELECT count(*) FROM j WHERE order_status = 'Delivered' AND delivery_rating IS NULL AND restaurant_rating IS NULL)
UNION ALL SELECT 'null_order_id', (SELECT count(*) FROM d WHERE order_id IS NULL)
"""

CITY_NAME_VARIANTS_SQL = """
WITH u AS (SELECT city, 1 AS c, 0 AS r, 0 AS p FROM customers WHERE city IS NOT NULL
           UNION ALL SELECT city, 0, 1, 0 FROM restaurants WHERE city IS NOT NULL
           UNION ALL SELECT city, 0, 0, 1 FROM delivery_partners WHERE city IS NOT NULL),
v AS (SELECT city, replace(replace(lower(regexp_replace(city, '^\\s+|\\s+$', '', 'g')), 'ß', 'ss'), 'ς', 'σ') AS canonical_city,
             CAST(sum(c) AS BIGINT) AS customer_rows, CAST(sum(r) AS BIGINT) AS restaurant_rows,
             CAST(sum(p) AS BIGINT) AS partner_rows FROM u GROUP BY city)
SELECT * FROM v WHERE canonical_city IN (SELECT canonical_city FROM v GROUP BY 1 HAVING count(*) > 1)
"""
