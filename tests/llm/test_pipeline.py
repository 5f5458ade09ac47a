"""End-to-end pipeline tests on a corpus built to exercise every stage."""

from collections import Counter

import corpus_pipeline
from tests.llm.support import (
    make_documents_df,
    edited,
    random_words,
    write_input_tables,
    with_clashing_columns,
)
from tests.support import collect_rows, table

ITEM = random_words(500, 30)
ORIGINAL = random_words(0, 200)
CLEAN_DOCS = [(n, edited(random_words(n, 200)), "xx", "abc"[n % 3]) for n in range(30)]
EDGE_CASE_DOCS = [
    (None, edited(random_words(40, 200)), None, None),
    (41, edited(random_words(41, 20_000)), "xx", "a"),
]
UNKNOWN_LANGUAGE_DOCS = [
    (50, None, "xx", "a"),
    (51, "", None, "a"),
    (52, "1 2 3", "xx", None),
]
DUPLICATE_DOCS = [
    (60, edited(ORIGINAL), "xx", "b"),
    (61, edited(ORIGINAL, 99), "xx", "b"),
    CLEAN_DOCS[1],
]
CONTAMINATED_DOCS = [(70, edited(random_words(70, 90) + ITEM), "xx", "c")]


def write_pipeline_inputs(spark, data_dir, corpus):
    benchmark_df = table(spark, "item_id bigint, text string", [(1, edited(ITEM))])
    docs_df = with_clashing_columns(make_documents_df(spark, corpus))
    return write_input_tables(data_dir, documents=docs_df, benchmark=benchmark_df)


def test_each_stage_produces_expected_output(spark, tmp_path):
    data_dir = write_pipeline_inputs(
        spark,
        tmp_path,
        CLEAN_DOCS
        + EDGE_CASE_DOCS
        + UNKNOWN_LANGUAGE_DOCS
        + DUPLICATE_DOCS
        + CONTAMINATED_DOCS,
    )
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    stage_outputs = []
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_dir).write.parquet(f"{data_dir}/{name}")
        docs_df = spark.read.parquet(f"{data_dir}/{name}")
        stage_outputs.append(
            Counter(collect_rows(docs_df, "doc_id", "text", "lang", "source"))
        )

    language_filtered, deduplicated, decontaminated, mixed, sharded = stage_outputs
    assert language_filtered == Counter(
        CLEAN_DOCS + EDGE_CASE_DOCS + DUPLICATE_DOCS + CONTAMINATED_DOCS
    )
    assert deduplicated == Counter(CLEAN_DOCS + EDGE_CASE_DOCS + CONTAMINATED_DOCS)
    assert decontaminated == Counter(CLEAN_DOCS + EDGE_CASE_DOCS)
    assert set(mixed) <= set(decontaminated) and max(mixed.values()) == 3
    assert (
        sharded == mixed
        and len(set(collect_rows(docs_df, "shard", "slot"))) == mixed.total()
    )


def test_handles_empty_input(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_pipeline_inputs(spark, tmp_path, []))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["shard", "slot"]
