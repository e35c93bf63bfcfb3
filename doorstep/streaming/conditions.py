"""Build the traffic and weather summary from separate delivery and order streams."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import left, length
from pyspark.sql.streaming import StreamingQuery

from doorstep.operators import service
from doorstep.operators.delays import CONDITION_MEANS, CONDITION_KEYS
from doorstep.operators.frames import union_with_label, union_all
from doorstep.operators.merging import (
    accumulate,
    append_batch,
    read_prior_batches,
    range_partition,
)
from doorstep.session import run_concurrently
from doorstep.sources import files
from doorstep.sources.schemas import TABLE_SCHEMAS, create_empty_df
from doorstep.sources.versioned import VersionedTable
from doorstep.sources.workspace import checkpointed
from doorstep.streaming import feeds


class ConditionsSummary:
    """Maintains ``summary``, regardless of whether a delivery or its order arrives first.

    A stream-stream join without a watermark would keep every row in executor state and produce a
    cross product for duplicate keys. Instead, each batch is aggregated per delivery and merged into
    one Parquet table per join side. The summary delta is the batch's deliveries joined with all
    orders, plus its orders joined with the deliveries from earlier batches.

    Both tables are range-partitioned by id prefix, ignoring the last ``id_suffix_length``
    characters. A batch reads and rewrites only the partitions it touches, so a late row costs one
    extra partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        restaurants: DataFrame,
        id_suffix_length: int = 4,
    ):
        self.spark = spark
        self.output_dir = output_dir
        self.restaurants = restaurants
        agg_dfs = self._sums(
            *(
                create_empty_df(spark, TABLE_SCHEMAS[n])
                for n in ("deliveries", "food_orders")
            )
        )
        id_prefix = left("delivery_id", length("delivery_id") - id_suffix_length)
        self.deliveries, self.orders = (
            VersionedTable(
                spark,
                files.join(output_dir, name),
                dict(df.dtypes) | {"batch": "bigint"},
                range_partition(id_prefix),
            )
            for name, df in zip(("delivery_sums", "order_sums"), agg_dfs)
        )
        self.figures = service.means(*CONDITION_MEANS)
        columns = dict(
            service.combine_sums(*agg_dfs, *CONDITION_KEYS)
            .select("*", *self.figures)
            .dtypes
        )
        self.summary = VersionedTable(spark, files.join(output_dir, "summary"), columns)

    def start(
        self,
        deliveries_path: str,
        orders_path: str,
        trigger: feeds.Pace = feeds.AVAILABLE_NOW,
    ) -> StreamingQuery:
        sources = {
            "deliveries": feeds.read_file_stream(
                self.spark, deliveries_path, "deliveries", trigger
            ),
            "orders": feeds.read_file_stream(
                self.spark, orders_path, "food_orders", trigger
            ),
        }
        writer = union_with_label(sources, "feed").writeStream.foreachBatch(self.store)
        return feeds.start(writer, self.output_dir, trigger)

    def store(self, batch_df: DataFrame, batch_id: int) -> None:
        agg_dfs = self._sums(
            batch_df.filter("feed = 'deliveries'"), batch_df.filter("feed = 'orders'")
        )
        deliveries_df, orders_df = run_concurrently(
            self.spark, *(partial(checkpointed, df) for df in agg_dfs)
        )
        partitions = self.orders.partitions_of(union_all([deliveries_df, orders_df]))
        prior_deliveries_df, prior_orders_df = (
            read_prior_batches(table, partitions, batch_id).drop("batch")
            for table in (self.deliveries, self.orders)
        )
        delta_df = service.combine_sums(
            deliveries_df, prior_orders_df.union(orders_df), *CONDITION_KEYS
        ).union(service.combine_sums(prior_deliveries_df, orders_df, *CONDITION_KEYS))
        run_concurrently(
            self.spark,
            partial(append_batch, self.deliveries, deliveries_df, partitions, batch_id),
            partial(append_batch, self.orders, orders_df, partitions, batch_id),
            partial(
                accumulate,
                self.summary,
                delta_df,
                CONDITION_KEYS,
                self.figures,
                batch_id,
            ),
        )

    def result(self) -> DataFrame:
        return self.summary.read().select(
            *CONDITION_KEYS, "n_deliveries", *CONDITION_MEANS
        )

    def _sums(
        self, deliveries_df: DataFrame, orders: DataFrame
    ) -> tuple[DataFrame, DataFrame]:
        return (
            service.aggregate_deliveries(deliveries_df, "delivery_id", *CONDITION_KEYS),
            service.aggregate_orders(orders, self.restaurants),
        )
