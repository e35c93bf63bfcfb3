"""Score a stream of prediction requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from doorstep.models.fitted import load_models
from doorstep.models.serving import build_responses
from doorstep.sources import files
from doorstep.streaming import feeds

_RESPONSE_SCHEMA = (
    "request_id bigint, requested_at timestamp_ntz, status string, y_pred double"
)


class RequestScoring:
    """Scores each request with a saved model and appends the result to ``responses``.

    The file sink's metadata log tracks committed files, which guarantees exactly-once output.
    """

    def __init__(self, spark: SparkSession, output_dir: str, model_dir: str):
        self.spark, self.output_dir = spark, output_dir
        self.model = load_models(spark, [model_dir])
        self.responses = files.join(output_dir, "responses")

    def start(
        self, requests_path: str, trigger: feeds.Pace = feeds.AVAILABLE_NOW
    ) -> StreamingQuery:
        requests_df = feeds.read_file_stream(
            self.spark, requests_path, "eta_requests", trigger
        )
        responses_df = build_responses(
            requests_df, self.model, ["request_id", "requested_at"]
        )
        writer = responses_df.writeStream.format("parquet").option(
            "path", self.responses
        )
        return feeds.start(writer, self.output_dir, trigger)

    def result(self) -> DataFrame:
        return self.spark.read.schema(_RESPONSE_SCHEMA).parquet(self.responses)
