"""Individual business report queries over the tables in an input directory.

The source tables are not cleaned: duplicates, corrections and implausible values are included
unless a report says otherwise. Strings are compared exactly, and null keys form their own group.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import couriers, delays, revenue
from doorstep.sources.tables import read_table, read_tables

# Default reference date for these queries, fixed so that their results are reproducible.
# Pass ``as_of=None`` to use today.
REPORT_DATE = date(2025, 6, 25)

ORDER_TABLES = ("deliveries", "food_orders", "restaurants")
SOURCE_TABLES = (*ORDER_TABLES, "delivery_persons")


def slowest_customer_areas(
    spark: SparkSession, input_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the five customer areas with the highest mean delivery time in the last 30 days."""
    return delays.slowest_customer_areas(
        read_table(spark, input_dir, "deliveries"), as_of
    )


def time_by_area_cuisine_traffic(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute mean delivery time by restaurant area, cuisine and traffic condition."""
    return delays.time_by_area_cuisine_traffic(
        *read_tables(spark, input_dir, *ORDER_TABLES)
    )


def fastest_active_couriers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the ten fastest active couriers with at least 50 deliveries."""
    tables = read_tables(spark, input_dir, "delivery_persons", "deliveries")
    return couriers.fastest_active_couriers(*tables)


def top_revenue_areas(
    spark: SparkSession, input_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return the pick-up area with the highest total order value in the last three months."""
    tables = read_tables(spark, input_dir, "deliveries", "food_orders")
    return revenue.top_revenue_areas(*tables, as_of)


def courier_time_trend(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare mean delivery time in each courier's latest two months to identify slowdowns."""
    tables = read_tables(spark, input_dir, "deliveries", "delivery_persons")
    return couriers.courier_time_trend(*tables)


def top_customers(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 customers by total order value, to prioritize retention."""
    return revenue.top_customers(read_table(spark, input_dir, "food_orders"))


def monthly_delivery_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize delivery volume, rating, time, distance and speed by month to show seasonality."""
    return delays.monthly_delivery_summary(read_table(spark, input_dir, "deliveries"))


def courier_dashboard(
    spark: SparkSession, input_dir: str, as_of: date | None = REPORT_DATE
) -> DataFrame:
    """Return one row per courier, active or not, with tenure in months and service measures."""
    return couriers.courier_dashboard(
        *read_tables(spark, input_dir, *SOURCE_TABLES), as_of
    )


def weekday_weekend_by_area(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare weekday and weekend deliveries per customer area, for courier scheduling."""
    return delays.weekday_weekend_by_area(*read_tables(spark, input_dir, *ORDER_TABLES))


def traffic_weather_summary(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize delivery time, rating, order value and speed by traffic and weather condition."""
    return delays.traffic_weather_summary(*read_tables(spark, input_dir, *ORDER_TABLES))


def top_customers_by_area_cuisine(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return the top 20 customers per area and cuisine, for promotions with local restaurants."""
    tables = read_tables(spark, input_dir, "food_orders", "restaurants")
    return revenue.top_customers_by_area_cuisine(*tables)


def time_rating_by_month(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the rating change per minute of delivery time, by month.

    Only plausible, rated deliveries are included.
    """
    return delays.time_rating_by_month(read_table(spark, input_dir, "deliveries"))


def service_by_courier_tenure(spark: SparkSession, input_dir: str) -> DataFrame:
    """Summarize service measures by courier tenure in months."""
    tables = read_tables(spark, input_dir, "deliveries", "delivery_persons")
    return couriers.service_by_courier_tenure(*tables)


def delivery_time_percentiles(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute percentiles of plausible delivery times per area and month to show the long tail."""
    return delays.delivery_time_percentiles(read_table(spark, input_dir, "deliveries"))
