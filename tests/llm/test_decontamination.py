"""Tests for pigeonhole matching against a full dynamic programming edit distance reference."""

from random import Random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from linepulse.llm.corpus import read_table
from linepulse.llm.decontamination import (
    find_best_match_end,
    drop_contaminated,
    with_benchmark_matches,
)
from linepulse.llm.queries import benchmark_leaks
from tests.llm.support import (
    collect_ordered,
    make_text_df,
    table,
    with_conflicting_columns,
)
from tests.support import explain_plan, collect_rows

BENCHMARK_ITEM = "Which tram leaves the harbour first on a Sunday morning?"


def reference_best_match_end(pattern, text):
    column = list(range(len(pattern) + 1))
    candidates = [(column[-1], 0)]
    for end, symbol in enumerate(text, 1):
        previous, column = column, [0]
        for row, pattern_symbol in enumerate(pattern):
            column.append(
                min(
                    previous[row] + (pattern_symbol != symbol),
                    previous[row + 1] + 1,
                    column[row] + 1,
                )
            )
        candidates.append((column[-1], end))
    return min(candidates)


@settings(database=None, deadline=None)
@given(
    st.lists(st.integers(0, 2), min_size=1, max_size=80),
    st.lists(st.integers(0, 3), max_size=120),
)
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert find_best_match_end(pattern, text) == reference_best_match_end(pattern, text)


@pytest.mark.parametrize(
    ("error_rate", "words_per_block"), [(0.0, 10_000), (0.25, 10_000), (0.4, 70)]
)
def test_finds_exactly_the_items_within_max_edit_distance(
    spark, error_rate, words_per_block
):
    rng = Random(3)
    items = [rng.choices("abcd", k=rng.randint(1, 16)) for _ in range(20)]
    texts = [rng.choices("abcd", k=rng.randint(0, 50)) for _ in range(60)]
    best_matches = {
        (d, i): reference_best_match_end(item, text)
        for d, text in enumerate(texts)
        for i, item in enumerate(items)
    }
    expected = {
        pair: best
        for pair, best in best_matches.items()
        if best[0] <= round(error_rate * len(items[pair[1]]), 9)
    }

    docs = make_text_df(spark, [*map(" ".join, texts)])
    benchmark = make_text_df(spark, [*map(" ".join, items)], "item_id")
    matches = collect_ordered(
        with_benchmark_matches(docs, benchmark, error_rate, words_per_block), "matches"
    )
    actual = {
        (doc_id, match["item_id"]): match
        for doc_id, doc_matches in enumerate(matches)
        for match in doc_matches
    }
    assert {
        pair: (match["distance"], match["end_word"]) for pair, match in actual.items()
    } == expected
    for (doc_id, item_id), match in actual.items():
        passage = texts[doc_id][match["start_word"] : match["end_word"]]
        full_distance, trimmed_distance = (
            reference_best_match_end(items[item_id], span)[0]
            for span in (passage, passage[1:])
        )
        assert full_distance == match["distance"] < trimmed_distance


def test_matches_case_insensitively_at_end_of_long_text_but_not_across_documents(
    spark, long_text
):
    reworded = "WHICH bus leaves the\nharbour -- on a sunday morning"
    texts = [
        f"{long_text} {reworded}",
        reworded.replace("sunday", "monday"),
        BENCHMARK_ITEM[:30],
        BENCHMARK_ITEM[30:],
    ]
    result = with_benchmark_matches(
        make_text_df(spark, texts).coalesce(1),
        make_text_df(spark, [BENCHMARK_ITEM], "item_id"),
    )
    start = len(long_text.split())
    match = {"item_id": 0, "distance": 2, "start_word": start, "end_word": start + 9}
    assert collect_ordered(result, "matches") == [[match], [], [], []]


def test_handles_edge_case_documents_and_benchmark_items(spark, odd_docs):
    texts = [None, "", "?!", "row that comes", "row that comes", "二番"]
    benchmark = with_conflicting_columns(
        table(spark, item_id=[1, 2, 3, 4, 4, None], text=texts)
    )
    matches = with_benchmark_matches(odd_docs, benchmark).selectExpr(
        "doc_id", "explode(matches.item_id)"
    )
    assert collect_rows(matches) == [(4, 4), (4, 4), (5, None)]
    clean_docs = drop_contaminated(odd_docs, benchmark)
    assert clean_docs.dtypes == odd_docs.dtypes
    assert collect_rows(clean_docs, "doc_id", "matches") == [
        (doc_id, "mine") for doc_id in (None, 1, 2, 3, 5)
    ]
    assert drop_contaminated(odd_docs, benchmark.limit(0)).count() == odd_docs.count()
    assert drop_contaminated(odd_docs.limit(0), benchmark).isEmpty()


def test_query_flags_all_verbatim_items_in_one_pass_without_shuffle(
    spark, typical, documents
):
    items = collect_rows(read_table(spark, typical, "benchmark"), "text")
    leaks = benchmark_leaks(spark, typical)
    verbatim_ids = {
        doc_id
        for doc_id, text in collect_rows(documents, "doc_id", "text")
        if any(item in text for item in items)
    }
    flagged_ids = set(collect_rows(leaks.filter("contaminated"), "doc_id"))
    assert (
        verbatim_ids
        and verbatim_ids <= flagged_ids
        and len(flagged_ids) <= 1.1 * len(verbatim_ids)
    )
    assert (
        "Exchange" not in explain_plan(leaks)
        and explain_plan(leaks).count(") ArrowEvalPython") == 1
    )
