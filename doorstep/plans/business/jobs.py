"""Two scheduled jobs that read the four source tables and write the business reports."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from doorstep.operators import couriers, delays, revenue, service
from doorstep.operators.frames import union_with_label
from doorstep.plans.business.queries import REPORT_DATE, SOURCE_TABLES
from doorstep.sources.tables import read_tables, write_reports
from doorstep.sources.workspace import resolve_output_dir

# Report name -> (key columns, primary measure).
_REPORT_SUMMARY_COLUMNS = {
    "slowest_customer_areas": (["customer_area"], "avg_time"),
    "time_by_area_cuisine_traffic": (
        ["area", "cuisine_type", "traffic_condition"],
        "avg_time",
    ),
    "fastest_active_couriers": (["delivery_person_id"], "avg_time"),
    "top_revenue_areas": (["restaurant_area"], "total"),
    "courier_time_trend": (["delivery_person_id"], "diff_avg_time"),
    "top_customers": (["customer_id"], "total_order_value"),
    "monthly_delivery_summary": (["year_month"], "avg_delivery_time_min"),
    "courier_dashboard": (["delivery_person_id"], "avg_delivery_time_min"),
    "weekday_weekend_by_area": (["customer_area", "day_type"], "avg_delivery_time_min"),
    "traffic_weather_summary": (list(delays.CONDITION_KEYS), "avg_delivery_time_min"),
}


def write_business_questions(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Overwrite and return the five operations reports. ``as_of`` defaults to today."""
    deliveries, orders, restaurants, persons = read_tables(
        spark, input_dir, *SOURCE_TABLES
    )
    reports = {
        "slowest_customer_areas": delays.slowest_customer_areas(deliveries, as_of),
        "time_by_area_cuisine_traffic": delays.time_by_area_cuisine_traffic(
            deliveries, orders, restaurants
        ),
        "fastest_active_couriers": couriers.fastest_active_couriers(
            persons, deliveries
        ),
        "top_revenue_areas": revenue.top_revenue_areas(deliveries, orders, as_of),
        "courier_time_trend": couriers.courier_time_trend(deliveries, persons),
    }
    return write_reports(reports, output_dir)


def write_business_insights(
    spark: SparkSession, input_dir: str, output_dir: str, as_of: date | None = None
) -> dict[str, DataFrame]:
    """Overwrite and return the five insight reports. ``as_of`` defaults to today."""
    deliveries, orders, restaurants, persons = read_tables(
        spark, input_dir, *SOURCE_TABLES
    )
    by_courier, by_area_day, by_conditions = service.aggregate_by_key_sets(
        delays.with_day_type(deliveries),
        orders,
        restaurants,
        ["delivery_person_id"],
        delays.AREA_DAY_KEYS,
        delays.CONDITION_KEYS,
    )
    reports = {
        "top_customers": revenue.top_customers(orders),
        "monthly_delivery_summary": delays.monthly_delivery_summary(deliveries),
        "courier_dashboard": couriers.dashboard_report(by_courier, persons, as_of),
        "weekday_weekend_by_area": delays.area_day_report(by_area_day),
        "traffic_weather_summary": delays.conditions_report(by_conditions),
    }
    return write_reports(reports, output_dir)


def business_questions_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Write the five operations reports and return each row's keys and primary measure."""
    report_dir = resolve_output_dir(spark, output_dir, "business-questions")
    return _summarize_reports(
        write_business_questions(spark, input_dir, report_dir, as_of), n_keys=3
    )


def business_insights_report(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    as_of: date | None = REPORT_DATE,
) -> DataFrame:
    """Write the five insight reports and return each row's keys, volume and primary measure."""
    report_dir = resolve_output_dir(spark, output_dir, "business-insights")
    reports = write_business_insights(spark, input_dir, report_dir, as_of)
    return _summarize_reports(reports, n_keys=2, shared=["n_deliveries"])


def _summarize_reports(
    reports: dict[str, DataFrame], n_keys: int, shared: Sequence[str] = ()
) -> DataFrame:
    def select_summary(name: str) -> DataFrame:
        keys, measure = _REPORT_SUMMARY_COLUMNS[name]
        padded_keys = keys + ["NULL"] * (n_keys - len(keys))
        key_exprs = [
            f"string({key}) AS key_{i}" for i, key in enumerate(padded_keys, start=1)
        ]
        return reports[name].selectExpr(*key_exprs, *shared, f"{measure} AS measure")

    return union_with_label({name: select_summary(name) for name in reports}, "report")
