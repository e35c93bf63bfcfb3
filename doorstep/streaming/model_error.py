"""Update each model's weekly error metrics by weather as outcomes are logged."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from doorstep.functions.dates import week_start, year_quarter
from doorstep.operators.encoding import level_of
from doorstep.operators.evaluation import ERROR, SQUARED_ERROR
from doorstep.operators.frames import filter_to_key_range
from doorstep.operators.merging import accumulate
from doorstep.operators.splitting import IS_TEST
from doorstep.sources import files
from doorstep.sources.versioned import VersionedTable
from doorstep.streaming import feeds

_KEY_COLUMNS = {"model": "string", "week_start": "date", "weather": "string"}
_SUM_EXPRS = {
    "error_sum": ERROR,
    "absolute_sum": f"abs({ERROR})",
    "squared_sum": SQUARED_ERROR,
}
_METRIC_EXPRS = {
    "mean_error": "error_sum / n",
    "mae": "absolute_sum / n",
    "rmse": "sqrt(squared_sum / n)",
}


class ModelErrorTracker:
    """Maintains ``weekly_error`` from test-set rows. A late outcome updates the week of its order.

    Weather is joined inside each micro-batch, so Spark plans the join for that batch's size.
    """

    def __init__(self, spark: SparkSession, output_dir: str, orders: DataFrame):
        self.spark = spark
        self.output_dir = output_dir
        self.orders = orders
        columns = (
            _KEY_COLUMNS
            | {"n": "bigint"}
            | dict.fromkeys(_SUM_EXPRS | _METRIC_EXPRS, "double")
        )
        path = files.join(output_dir, "weekly_error")
        self.weeks = VersionedTable(spark, path, columns, year_quarter("week_start"))

    def start(
        self, predictions_path: str, trigger: feeds.Pace = feeds.AVAILABLE_NOW
    ) -> StreamingQuery:
        predictions_df = feeds.read_file_stream(
            self.spark, predictions_path, "logged_predictions", trigger
        )
        writer = predictions_df.filter(IS_TEST).writeStream.foreachBatch(self.store)
        return feeds.start(writer, self.output_dir, trigger)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        week = week_start(col("ordered_at")).alias("week_start")
        error_sums_df = (
            filter_to_key_range(self.orders, batch_df, "order_id")
            .join(batch_df, "order_id", "right")
            .groupBy("model", week, level_of("weather").alias("weather"))
            .agg(
                F.expr("count(*) AS n"),
                *(F.expr(f"sum({v}) AS {k}") for k, v in _SUM_EXPRS.items()),
            )
        )
        metrics = [F.expr(expr).alias(name) for name, expr in _METRIC_EXPRS.items()]
        accumulate(self.weeks, error_sums_df, list(_KEY_COLUMNS), metrics, batch_id)

    def result(self) -> DataFrame:
        return self.weeks.read().select(*_KEY_COLUMNS, "n", *_METRIC_EXPRS)
