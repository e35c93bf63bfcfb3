"""Weighted interleaving of document sources.

A mix is a sequence of slots, each holding one block from one source. :mod:`doorstep.llm.pfair`
computes the order from the weights alone. After any number of slots, each source is less than one
block away from its target share. A document's row number within its source determines its block,
and a join with the schedule assigns its slot.
"""

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    struct,
    xxhash64,
)

from doorstep.llm.pfair import PfairScheduler, build_schedule
from doorstep.llm.steps import (
    add_group_row_number,
    deduplicate_by_id,
    checkpoint_and_clean_shuffle,
)
from doorstep.operators.frames import collect_at_most, join_null_safe, create_local_df

BLOCK_DOCS = 4
MAX_SOURCES = 2**16


def compute_tempered_weights(
    docs: DataFrame, exponent: float = 0.5
) -> dict[str | None, int]:
    """Compute target weights that downweight large sources without oversampling any source.

    A source's weight is its document count. Above the mean count, its ratio to the mean is raised
    to ``exponent``: with 0.5, a source nine times the mean size gets three times the mean.
    """
    doc_counts = _count_docs_by_source(_sources_by_id(docs))
    mean = sum(doc_counts.values()) / max(len(doc_counts), 1)
    return {
        source: min(n, math.ceil(mean * (n / mean) ** exponent))
        for source, n in doc_counts.items()
    }


def build_mix_schedule(
    docs: DataFrame,
    weights: Mapping[str | None, float],
    block_docs: int = BLOCK_DOCS,
    epochs: int = 1,
    seed: int = 0,
) -> DataFrame:
    """Build a mix schedule with one row per document for each of the ``epochs``.

    Each source's documents are shuffled by ``seed`` and split into blocks of ``block_docs``; the
    last block may be partial. The mix ends at the first slot whose source is exhausted. The
    remaining rows are not ``selected`` and have a null ``slot``, ``release`` and ``deadline``.
    ``place`` orders the rows within a slot. The other columns are ``doc_id``, ``source``,
    ``weight``, ``epoch`` and ``block``.

    Null is treated as a separate source, and a source missing from ``weights`` gets weight zero.
    Weights are normalised over the sources that have documents and are never rounded. Deadline ties
    are broken by source sort order. Raises an error if there are more than ``MAX_SOURCES`` sources.
    """
    if (
        block_docs < 1
        or epochs < 1
        or not all(0 <= w < math.inf for w in weights.values())
    ):
        raise ValueError(
            "block_docs and epochs must be positive, and no weight may be negative"
        )
    spark = docs.sparkSession
    doc_sources_df = checkpoint_and_clean_shuffle(_sources_by_id(docs))
    doc_counts = _count_docs_by_source(doc_sources_df)
    int_weights = _to_integer_weights([weights.get(source, 0) for source in doc_counts])
    block_counts = [-(-n_docs * epochs // block_docs) for n_docs in doc_counts.values()]
    total_weight = sum(int_weights) or 1
    sources_df = create_local_df(
        spark,
        zip(
            doc_counts,
            range(len(doc_counts)),
            doc_counts.values(),
            (weight / total_weight for weight in int_weights),
        ),
        {"source": "string", "code": "long", "n_docs": "long", "weight": "double"},
    )
    shuffled_df = add_group_row_number(
        doc_sources_df, "source", xxhash64("doc_id", lit(seed))
    )
    return (
        join_null_safe(shuffled_df, broadcast(sources_df), ["source"])
        .withColumn("epoch", explode(sequence(lit(0), lit(epochs - 1))))
        .withColumn("number", expr("epoch * n_docs + number"))
        .withColumn("block", expr(f"number DIV {block_docs}"))
        .join(
            _schedule_until_exhausted(spark, int_weights, block_counts),
            ["code", "block"],
            "left",
        )
        .selectExpr(
            "doc_id",
            "source",
            "weight",
            "epoch",
            "block",
            "release",
            "deadline",
            "slot",
            f"int(number % {block_docs}) AS place",
            "slot IS NOT NULL AS selected",
        )
    )


def apply_mix_schedule(docs: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return the selected documents in schedule order, with their original columns."""
    deduplicated_df = deduplicate_by_id(docs, content="source").select(
        "doc_id", struct("*").alias("row")
    )
    selected_df = schedule.filter("selected").selectExpr(
        "doc_id AS chosen_id", "slot", "place"
    )
    return (
        deduplicated_df.join(selected_df, expr("doc_id = chosen_id"))
        .orderBy("slot", "place")
        .select("row.*")
    )


def _schedule_until_exhausted(
    spark: SparkSession, weights: Sequence[int], block_counts: Sequence[int]
) -> DataFrame:
    """Return the schedule up to, but excluding, the first slot whose source has no blocks left."""
    scheduler = PfairScheduler(weights)
    horizon = min(
        (scheduler.deadline(code, block_counts[code]) for code in scheduler.parts),
        default=0,
    )
    schedule_df = checkpoint_and_clean_shuffle(build_schedule(spark, weights, horizon))
    first_missing_blocks_df = create_local_df(
        spark, enumerate(block_counts), {"code": "long", "block": "long"}
    )
    (end_slot,) = (
        schedule_df.join(broadcast(first_missing_blocks_df), ["code", "block"])
        .agg(F.min("slot"))
        .first()
    )
    return schedule_df.filter(col("slot") < (end_slot or 0))


def _sources_by_id(docs: DataFrame) -> DataFrame:
    """Return one ``(doc_id, source)`` row per document ID.

    The aliases create new columns, which avoids ambiguous references when joined with ``docs``.
    """
    return deduplicate_by_id(
        docs.selectExpr("doc_id AS doc_id", "source AS source"), content="source"
    )


def _count_docs_by_source(docs: DataFrame) -> dict[str | None, int]:
    counts = collect_at_most(docs.groupBy("source").count(), MAX_SOURCES, "sources")
    return dict(sorted(counts, key=lambda row: (row[0] is not None, row[0])))


def _to_integer_weights(weights: Sequence[float]) -> list[int]:
    """Scale the weights to the smallest integers with exactly the same ratios."""
    exact_weights = [Fraction(str(weight)) for weight in weights]
    total = sum(exact_weights) or 1
    shares = [weight / total for weight in exact_weights]
    common_denominator = math.lcm(*(share.denominator for share in shares))
    return [int(share * common_denominator) for share in shares]
