from collections import Counter

import corpus_pipeline
from tests.llm.corpus import (
    create_documents_df,
    make_near_duplicate,
    create_edge_case_documents,
    generate_text,
)
from tests.support import write_tables


def collect_stage_results(spark, docs, base_dir):
    input_dir = write_tables(base_dir / "input", documents=docs)
    corpus_pipeline.run(spark, input_dir, str(base_dir / "output"))
    stage_dfs = [
        spark.read.parquet(f"{base_dir}/output/{name}")
        for name, _ in corpus_pipeline.STAGES
    ]
    assert all(df.dtypes == docs.dtypes for df in stage_dfs[:-1])
    return [df.collect() for df in stage_dfs]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    sources = ["web"] * 96 + ["books", "news", "forum"] * 16
    languages = ["en", "de", "fr"] * 48
    valid_rows = [
        (n, generate_text(150, n, languages[n]), languages[n], sources[n])
        for n in range(144)
    ]
    invalid_rows = [(200, "12345 ???", "en", "web"), (201, None, "en", "web")]
    duplicates = [
        (-1, valid_rows[0][1].upper(), "en", "web"),
        (-2, valid_rows[1][1], "de", "books"),
    ]
    near_duplicates = [
        (300 + n, make_near_duplicate(valid_rows[n][1], 2, n), "en", "news")
        for n in (3, 6)
    ]
    docs = create_documents_df(
        spark, valid_rows + invalid_rows + duplicates + near_duplicates
    )

    results = collect_stage_results(spark, docs, tmp_path)
    identified, exact_deduped, near_deduped, mixed, packed = (
        {r.doc_id for r in rows} for rows in results
    )
    assert near_deduped == set(range(144))
    assert exact_deduped == near_deduped | {303, 306}
    assert identified == exact_deduped | {-1, -2}
    assert packed == mixed < near_deduped
    source_counts = Counter(row.source for row in results[3])
    assert source_counts == {
        "web": source_counts["web"],
        "books": 16,
        "news": 16,
        "forum": 16,
    }
    assert abs(source_counts["web"] - (96 * 36) ** 0.5) < 16


def test_edge_case_documents(spark, tmp_path):
    *_, mixed, packed = collect_stage_results(
        spark, create_edge_case_documents(spark), tmp_path
    )
    assert sorted(row.doc_id for row in mixed) == [-(2**62), 5]
    assert {row.doc_id for row in packed} == {-(2**62), 5}


def test_empty_input(spark, tmp_path):
    assert (
        collect_stage_results(spark, create_documents_df(spark, []), tmp_path)
        == [[]] * 5
    )
