import math
from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from doorstep.llm import queries
from doorstep.llm.mixing import (
    build_mix_schedule,
    apply_mix_schedule,
    compute_tempered_weights,
)
from doorstep.llm.pfair import PfairScheduler, build_schedule
from tests.llm.corpus import (
    EDGE_CASE_IDS,
    create_documents_df,
    create_edge_case_documents,
)
from tests.support import collect_tuples

SOURCE_SIZES = {"web": 880, "books": 120, None: 81, "spam": 19}
SOURCE_WEIGHTS = {"web": 0.45, "books": 0.35, None: 0.2}


def assert_proportional_order(order, weights):
    counts = Counter()
    for n_slots, source in enumerate(order, 1):
        counts[source] += 1
        assert all(
            abs(counts[s] - n_slots * weight) < 1 - 1e-9
            for s, weight in weights.items()
        )


def earliest_deadline_first(shares, n_slots):
    weights = [Fraction(share, sum(shares)) for share in shares]
    counts = Counter()
    for slot in range(n_slots):
        released = [
            (s, w) for s, w in enumerate(weights) if w and counts[s] // w <= slot
        ]
        deadline, source = min((math.ceil((counts[s] + 1) / w), s) for s, w in released)
        yield slot, source, counts[source], counts[source] // weights[source], deadline
        counts[source] += 1


@settings(deadline=None)
@given(st.lists(st.integers(0, 60), min_size=1, max_size=12).filter(any))
def test_source_lag_stays_below_one_block(shares):
    slots, order, *_ = zip(*PfairScheduler(shares).turns(0, 2 * sum(shares), {}))
    assert slots == tuple(range(2 * sum(shares)))
    assert_proportional_order(
        order, {s: share / sum(shares) for s, share in enumerate(shares)}
    )


@settings(deadline=None)
@given(
    st.lists(st.integers(0, 9) | st.integers(0, 3000), min_size=1, max_size=12).filter(
        any
    ),
    st.integers(0, 200),
)
def test_resumed_schedule_matches_full_schedule(shares, start):
    scheduler = PfairScheduler(shares)
    stop = start + 40
    resumed = scheduler.turns(start, stop, scheduler.last_backlogs(0, start))
    assert list(resumed) == list(earliest_deadline_first(shares, stop))[start:]


@pytest.mark.parametrize(
    "parts", [[700, 0, 211, 211, 53, 2, 1], [10**30 + 1, 10**29, 7], [1]]
)
def test_parallel_schedule_matches_sequential_schedule(spark, parts):
    actual = sorted(
        collect_tuples(build_schedule(spark, parts, 3_001, stretch_slots=100))
    )
    assert actual == list(earliest_deadline_first(parts, 3_001))


def test_rare_source_is_scheduled_in_large_corpus(spark):
    source_expr = "CASE WHEN id = 0 THEN 'rare' WHEN id % 3 = 0 THEN 'books' ELSE 'web' END AS source"
    docs = spark.range(200_000).selectExpr("id AS doc_id", source_expr)
    schedule = build_mix_schedule(
        docs, dict(docs.groupBy("source").count().collect()), block_docs=1
    )
    stats_df = schedule.selectExpr(
        "count_if(selected)", "count(DISTINCT slot)", "max(slot) + 1"
    )
    assert collect_tuples(stats_df) == [(200_000,) * 3]


@pytest.fixture(scope="module")
def corpus(spark):
    sources = Counter(SOURCE_SIZES).elements()
    return create_documents_df(
        spark, [(n, f"text {n}", "en", source) for n, source in enumerate(sources)]
    )


@pytest.mark.parametrize("block_docs, epochs", [(1, 1), (4, 3)])
def test_blocks_are_scheduled_within_windows_until_a_source_is_exhausted(
    corpus, block_docs, epochs
):
    rows = build_mix_schedule(
        corpus, SOURCE_WEIGHTS | {"absent": 5}, block_docs, epochs
    ).collect()
    assert len({(row.doc_id, row.epoch) for row in rows}) == len(rows) == 1_100 * epochs

    selected_rows = [row for row in rows if row.selected]
    assert all(row.release <= row.slot < row.deadline for row in selected_rows)
    assert len({(row.slot, row.place) for row in selected_rows}) == len(selected_rows)
    source_by_slot = dict(sorted({(row.slot, row.source) for row in selected_rows}))
    assert list(source_by_slot) == list(range(len(selected_rows) // block_docs))
    assert_proportional_order(source_by_slot.values(), SOURCE_WEIGHTS)
    assert (
        sum(row.source == "books" for row in selected_rows)
        == SOURCE_SIZES["books"] * epochs
    )


def test_mix_depends_on_seed_but_not_on_partitioning(corpus):
    def collect_mix(docs, seed):
        return collect_tuples(
            apply_mix_schedule(
                docs, build_mix_schedule(docs, SOURCE_WEIGHTS, 1, seed=seed)
            )
        )

    baseline = collect_mix(corpus, 0)
    assert_proportional_order([source for *_, source in baseline], SOURCE_WEIGHTS)
    assert collect_mix(corpus.repartition(3), 0) == baseline != collect_mix(corpus, 1)


def test_schedule_shares_no_plan_attributes_with_input(corpus):
    dfs = corpus, build_mix_schedule(corpus, SOURCE_WEIGHTS)
    corpus_attrs, schedule_attrs = (
        df._jdf.queryExecution().analyzed().outputSet() for df in dfs
    )
    assert corpus_attrs.intersect(schedule_attrs).isEmpty()


def test_tempering_downweights_only_large_sources(corpus):
    assert compute_tempered_weights(corpus) == SOURCE_SIZES | {"web": 492}


def test_duplicate_rows_do_not_affect_weights(corpus):
    with_duplicates_df = corpus.union(corpus.filter("source = 'books'"))
    assert compute_tempered_weights(with_duplicates_df) == compute_tempered_weights(
        corpus
    )


def test_edge_case_documents_and_empty_weights(spark):
    docs = create_edge_case_documents(spark)
    schedule = build_mix_schedule(docs, {"web": 1, "books": 1, None: 1})
    mixed_df = apply_mix_schedule(docs, schedule)
    assert mixed_df.columns == docs.columns
    assert sorted(row.doc_id for row in mixed_df.collect()) == sorted(EDGE_CASE_IDS)
    assert collect_tuples(build_mix_schedule(docs, {}), "selected") == [(False,)] * len(
        EDGE_CASE_IDS
    )


def test_query_schedules_every_document(spark, tiny_dir):
    rows = queries.source_mix(spark, tiny_dir).collect()
    assert len(rows) == queries.read_corpus_table(spark, tiny_dir).count()
    source_by_slot = dict(
        sorted({(row.slot, row.source) for row in rows if row.selected})
    )
    assert_proportional_order(
        source_by_slot.values(), {row.source: row.weight for row in rows}
    )
