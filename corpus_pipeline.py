"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. Each
result is written to Parquet and read back, so losing an executor recomputes at most part of one
stage.

Input columns are preserved until the last stage. The first stage drops texts that are null or
contain no letters. From the second stage on, rows are deduplicated by ``doc_id`` and rows with a
null id are dropped. Rows with a null language or source are kept, and empty input gives empty
output.
"""

from pyspark.sql import DataFrame, SparkSession

from doorstep.llm.exact_dedup import find_exact_duplicates
from doorstep.llm.jaccard import jaccard_join
from doorstep.llm.language_id import fit_language_model, filter_identified
from doorstep.llm.mixing import (
    build_mix_schedule,
    apply_mix_schedule,
    compute_tempered_weights,
)
from doorstep.llm.queries import is_held_out, packing_layout, read_corpus_table
from doorstep.llm.steps import deduplicate_by_id, anti_join_ids
from doorstep.sources import files
from doorstep.sources.workspace import resolve_output_dir


def drop_unidentified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents identified as one of the corpus languages with probability above 0.5."""
    return filter_identified(docs, fit_language_model(docs.filter(~is_held_out())))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring ASCII case, keeping the document with the largest id."""
    return anti_join_ids(
        deduplicate_by_id(docs), find_exact_duplicates(docs).filter("NOT kept")
    )


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (five-word shingles, Jaccard >= 0.8)."""
    return anti_join_ids(
        deduplicate_by_id(docs), jaccard_join(docs).filter("doc_id != component_id")
    )


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by temperature-scaled weights, dropping rows beyond a source's quota."""
    return apply_mix_schedule(
        docs, build_mix_schedule(docs, compute_tempered_weights(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 4,096-token sequence."""
    return packing_layout(docs)


STAGES = [
    ("language_id", drop_unidentified),
    ("exact_dedup", drop_exact_copies),
    ("jaccard_dedup", drop_near_copies),
    ("source_mixing", mix_to_weights),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, writing each to a new ``<output_dir>/<stage>``."""
    output_dir = resolve_output_dir(spark, output_dir, "corpus")
    docs = read_corpus_table(spark, sf_dir)
    for name, stage in STAGES:
        result = stage(spark, docs, sf_dir)
        path = files.join(output_dir, name)
        result.write.parquet(path)
        docs = spark.read.schema(result.schema).parquet(path)
    return docs
