"""Dictionary encoding backed by a lookup table, to support high-cardinality categorical features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, ifnull, lit, row_number

from doorstep.operators.encoding import level_of
from doorstep.operators.frames import explode_records, broadcast_if_small
from doorstep.settings import MAX_LEVELS
from doorstep.sources.workspace import checkpointed


class Dictionaries:
    """Maps each feature's training levels to integer codes, assigned in code-point order.

    The ``levels`` lookup table has one row per ``feature`` and ``level``, with its ``code``.
    """

    def __init__(self, train: DataFrame, columns: Sequence[str]):
        feature_levels = explode_records(
            {"feature": lit(name), "level": level_of(name)} for name in columns
        )
        code = row_number().over(Window.partitionBy("feature").orderBy("level")) - 1
        self.levels = checkpointed(
            train.select(feature_levels).distinct().withColumn("code", code)
        )
        counts = self.levels.groupBy("feature").count().collect()
        self.sizes: dict[str, int] = dict.fromkeys(columns, 0) | dict(counts)

    def with_codes(self, df: DataFrame) -> DataFrame:
        """Add ``<column>_code`` for each feature. Unseen levels map to the dictionary size.

        Each code column is marked as nominal in its MLlib metadata, which Parquet preserves. The
        metadata also lists the levels, unless there are too many for the Parquet footer.
        """
        lookup = broadcast_if_small(self.levels)
        metadata_levels = self._short_lists()
        for name, size in self.sizes.items():
            feature_lookup = lookup.filter(col("feature") == name).selectExpr(
                "level _level", "code _code"
            )
            attrs = (
                {"vals": metadata_levels[name]}
                if name in metadata_levels
                else {"num_vals": size}
            )
            code = ifnull("_code", lit(size)).alias(
                f"{name}_code",
                metadata={"ml_attr": {"type": "nominal", "name": name} | attrs},
            )
            joined = df.join(feature_lookup, level_of(name) == col("_level"), "left")
            df = joined.select("*", code).drop("_level", "_code")
        return df

    def _short_lists(self) -> dict[str, list[str]]:
        levels_by_feature = {
            name: [] for name, size in self.sizes.items() if size <= MAX_LEVELS
        }
        for row in sorted(
            self.levels.filter(col("feature").isin(list(levels_by_feature))).collect()
        ):
            levels_by_feature[row.feature].append(row.level)
        return levels_by_feature
