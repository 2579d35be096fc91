"""Declared schemas of the marketplace tables and a loader for them.

The five core tables are customers, restaurants, delivery_partners,
food_orders and deliveries; event_calendar and rainy_days are small fixed
calendars used by the demand operators. Only each table's first column is
promised non-null, and rows of food_orders or deliveries that share their key
are identical copies.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DataType, DateType, DecimalType, DoubleType, IntegerType,
                               LongType, NumericType, StringType, StructField, StructType,
                               TimestampNTZType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, nullable=(i > 0))
                       for i, (name, dtype) in enumerate(cols)])


CUSTOMERS = _schema(
    ("customer_id", StringType()), ("customer_name", StringType()),
    ("city", StringType()), ("signup_date", DateType()),
    ("loyalty_tier", StringType()), ("avg_order_value", DecimalType(10, 2)),
    ("preferred_payment_method", StringType()))

RESTAURANTS = _schema(
    ("restaurant_id", StringType()), ("restaurant_name", StringType()),
    ("city", StringType()), ("cuisine", StringType()),
    ("avg_prep_time_minutes", IntegerType()), ("rating", DecimalType(3, 1)),
    ("price_category", StringType()))

DELIVERY_PARTNERS = _schema(
    ("partner_id", StringType()), ("partner_name", StringType()),
    ("city", StringType()), ("experience_years", DecimalType(4, 1)),
    ("vehicle_type", StringType()), ("join_date", DateType()),
    ("avg_rating", DecimalType(3, 1)))

FOOD_ORDERS = _schema(
    ("order_id", StringType()), ("customer_id", StringType()),
    ("restaurant_id", StringType()), ("order_date", DateType()),
    ("order_time", StringType()), ("order_value", DecimalType(10, 2)),
    ("payment_method", StringType()), ("order_status", StringType()))

DELIVERIES = _schema(
    ("delivery_id", StringType()), ("order_id", StringType()),
    ("partner_id", StringType()), ("distance_km", DecimalType(5, 2)),
    ("delivery_time_minutes", DecimalType(5, 1)),
    ("delivery_rating", DecimalType(3, 1)),
    ("restaurant_rating", DecimalType(3, 1)))

# Local clock times without a zone.
DELIVERY_TIMES = _schema(
    ("delivery_id", StringType()), ("promised_at", TimestampNTZType()),
    ("delivered_at", TimestampNTZType()))

EVENT_CALENDAR = _schema(
    ("entry_no", LongType()), ("event_name", StringType()),
    ("start_date", DateType()), ("end_date", DateType()),
    ("multiplier", DoubleType()))

RAINY_DAYS = _schema(("rain_date", DateType()), ("rainfall_mm", DecimalType(5, 1)))

SCHEMAS: dict[str, StructType] = {
    "customers": CUSTOMERS,
    "restaurants": RESTAURANTS,
    "delivery_partners": DELIVERY_PARTNERS,
    "food_orders": FOOD_ORDERS,
    "deliveries": DELIVERIES,
    "delivery_times": DELIVERY_TIMES,
    "event_calendar": EVENT_CALENDAR,
    "rainy_days": RAINY_DAYS,
}

# The five relational tables, parents before children (load order).
CORE_TABLES = ("customers", "restaurants", "delivery_partners", "food_orders", "deliveries")

PRIMARY_KEYS = {
    "customers": "customer_id",
    "restaurants": "restaurant_id",
    "delivery_partners": "partner_id",
    "food_orders": "order_id",
    "deliveries": "delivery_id",
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS = (
    ("food_orders", "customer_id", "customers", "customer_id"),
    ("food_orders", "restaurant_id", "restaurants", "restaurant_id"),
    ("deliveries", "order_id", "food_orders", "order_id"),
    ("deliveries", "partner_id", "delivery_partners", "partner_id"),
)


def _cast_exactly(value: Column, stored: DataType, declared: DataType) -> Column:
    """``value`` in its declared type, or NULL where a number would change."""
    cast = value.try_cast(declared)
    if not isinstance(declared, NumericType):
        return cast
    full = value.try_cast("decimal(38,18)") if isinstance(stored, StringType) else value
    return F.when(cast == full, cast)


def conform(df: DataFrame, table: str) -> DataFrame:
    """Give ``df`` the declared column names, order and types of ``table``.

    A value that its declared type cannot hold exactly becomes NULL, rather than
    being rounded or failing the job.
    """
    schema = SCHEMAS[table]
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            src = F.col(f.name)
            cols.append(src if df.schema[f.name].dataType == f.dataType
                        else _cast_exactly(src, df.schema[f.name].dataType, f.dataType).alias(f.name))
        else:
            cols.append(F.lit(None).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def read_table(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Read ``{folder}/{table}.parquet`` and conform it to the declared schema."""
    return conform(spark.read.parquet(f"{folder.rstrip('/')}/{table}.parquet"), table)


@dataclass
class MarketTables:
    """Lazily read marketplace tables from one folder of Parquet files."""

    spark: SparkSession
    folder: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getitem__(self, table: str) -> DataFrame:
        if table not in self._cache:
            self._cache[table] = read_table(self.spark, self.folder, table)
        return self._cache[table]

    @property
    def customers(self) -> DataFrame:
        return self["customers"]

    @property
    def restaurants(self) -> DataFrame:
        return self["restaurants"]

    @property
    def partners(self) -> DataFrame:
        return self["delivery_partners"]

    @property
    def orders(self) -> DataFrame:
        return self["food_orders"]

    @property
    def deliveries(self) -> DataFrame:
        return self["deliveries"]

    @property
    def delivery_times(self) -> DataFrame:
        return self["delivery_times"]

    @property
    def event_calendar(self) -> DataFrame:
        return self["event_calendar"]

    @property
    def rainy_days(self) -> DataFrame:
        return self["rainy_days"]
