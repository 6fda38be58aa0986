"""End-to-end pipeline tests on a synthetic corpus with one injected test case per stage."""

from random import Random

import pytest

import corpus_pipeline
from linepulse.llm.__main__ import main
from linepulse.session import materialize
from tests.llm.support import make_text_df, prose, table
from tests.support import collect_rows

NUM_CLEAN_DOCS = 60


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    rng = Random(19)
    benchmark_item = prose(rng, 30)
    clean_texts = [prose(rng, 400) for _ in range(NUM_CLEAN_DOCS)]
    toxic_texts = [f"{prose(rng)} Snarg, you gruff snarg." for _ in range(11)]
    injected_texts = [
        clean_texts[0].upper(),
        f"{prose(rng)} {benchmark_item}",
        f"{prose(rng)} password=madeUpForTheTest",
    ]
    docs = make_text_df(spark, clean_texts + toxic_texts + injected_texts)
    tables = {
        "documents": docs.selectExpr(
            "*", "'en' AS lang", "'web' AS source", "bigint(length(text)) AS n_chars"
        ),
        "labels": table(
            spark,
            doc_id=range(NUM_CLEAN_DOCS + 10),
            toxic=[0] * NUM_CLEAN_DOCS + [1] * 10,
        ),
        "benchmark": make_text_df(spark, [benchmark_item], "item_id"),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def run_stages(spark, docs, corpus):
    input_dtypes = docs.dtypes
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, corpus))
    return docs


def test_detects_injected_cases_and_keeps_clean_documents(spark, corpus):
    result = corpus_pipeline.run(spark, corpus)
    assert collect_rows(result, "doc_id") == [
        *range(NUM_CLEAN_DOCS),
        NUM_CLEAN_DOCS + 13,
    ]
    assert collect_rows(result.filter("text LIKE '%. [REDACTED]'"), "doc_id") == [
        NUM_CLEAN_DOCS + 13
    ]
    assert result.filter(
        "NOT (round_trip AND n_chars = length(text) AND n_tokens = size(token_ids))"
    ).isEmpty()


def test_all_stages_handle_edge_case_rows_and_long_text_and_preserve_columns(
    spark, corpus, odd_docs, long_text
):
    docs = odd_docs.unionByName(
        table(spark, doc_id=[6], text=[long_text]), allowMissingColumns=True
    ).coalesce(1)
    result = run_stages(spark, docs, corpus)
    assert collect_rows(result, "doc_id", "n_chars") == [
        (None, 22),
        (1, None),
        (4, 23),
        (5, 21),
        (5, 30),
        (6, len(long_text)),
    ]
    assert collect_rows(
        result.filter("doc_id = 4"), "matches", "toxic", "secrets", "fingerprint"
    ) == [("mine",) * 4]


def test_all_stages_handle_empty_input(spark, corpus, odd_docs):
    assert run_stages(spark, odd_docs.limit(0), corpus).isEmpty()


def test_cli_writes_single_query_output(spark, corpus, tmp_path):
    main(
        ["document_toxicity", "--corpus", corpus, "--output", f"{tmp_path}/graded"],
        spark,
    )
    assert collect_rows(
        spark.read.parquet(f"{tmp_path}/graded").filter("toxic"), "doc_id"
    ) == [*range(NUM_CLEAN_DOCS, NUM_CLEAN_DOCS + 11)]
