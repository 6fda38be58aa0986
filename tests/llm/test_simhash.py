"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import re
from itertools import combinations
from random import Random

import pyarrow as pa
import pytest
import xxhash

from linepulse.llm.queries import near_duplicate_groups
from linepulse.llm.simhash import (
    drop_near_duplicates,
    duplicate_groups,
    fingerprint,
    build_fingerprint_edges,
)
from tests.llm.support import collect_ordered, generate_words, make_text_df, table
from tests.support import collect_rows


def plain_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(bits)] for bits in zip(*hashes)), 2
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def reference_component_ids(nodes, edges):
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def test_fingerprints_match_reference_for_short_long_and_edge_case_texts(
    spark, long_text
):
    texts = [
        None,
        "",
        " \v\f",
        "One",
        "ONE  two",
        "a b c d",
        "É é\N{NO-BREAK SPACE}x\x1cy z",
        "a " * 9,
        long_text,
    ]
    actual = collect_ordered(
        make_text_df(spark, texts).withColumn("fingerprint", fingerprint("text")),
        "fingerprint",
    )
    assert [value % 2**64 for value in actual] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(("max_distance", "segments"), [(3, 2), (5, 4)])
def test_connected_components_match_brute_force_with_skewed_buckets(
    spark, max_distance, segments
):
    rng, values = Random(1), set()
    for _ in range(40):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(
                value := value
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
            )
    values |= {rng.getrandbits(18) << 40 | rng.getrandbits(1) for _ in range(250)}
    values = [value - 2**63 for value in values]
    close_pairs = [
        (a, b) for a, b in combinations(values, 2) if distance(a, b) <= max_distance
    ]

    fingerprints_df = table(spark, fingerprint=pa.array(values * 2, pa.int64()))
    edges = collect_rows(
        build_fingerprint_edges(fingerprints_df, max_distance, segments, bucket_rows=16)
    )
    assert reference_component_ids(values, edges) == reference_component_ids(
        values, close_pairs
    )


def test_near_duplicate_groups_match_brute_force(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    texts = collect_rows(
        spark.read.parquet(f"{data_dir}/documents.parquet"), "doc_id", "text"
    )
    hashes = {doc_id: plain_fingerprint(text) for doc_id, text in texts}
    component_ids = reference_component_ids(
        hashes,
        [
            (a, b)
            for a, b in combinations(hashes, 2)
            if distance(hashes[a], hashes[b]) <= 3
        ],
    )
    assert collect_rows(near_duplicate_groups(spark, data_dir)) == [
        (key, f"{hashes[key]:016x}", component_ids[key]) for key in hashes
    ]
    assert len(set(component_ids.values())) < len(component_ids)


def test_edge_case_rows_are_all_grouped_and_blank_texts_share_a_group(odd_docs):
    actual = collect_rows(duplicate_groups(odd_docs), "doc_id", "component_id")
    assert actual == [
        (None, None),
        (1, 1),
        (2, 1),
        (3, 1),
        (4, 4),
        (4, 4),
        (5, 5),
        (5, 5),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark, odd_docs):
    words = generate_words(Random(2), 3000)
    duplicates = [
        " ".join(words),
        " ".join(words).upper(),
        " ".join(words[:-1]),
        " ".join(words),
    ]
    docs_df = odd_docs.unionByName(
        table(spark, doc_id=[12, 11, 13, None], text=duplicates),
        allowMissingColumns=True,
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert collect_rows(deduplicated_df, "doc_id", "fate") == [
        *((doc_id, "mine") for doc_id in (None, 1, 4, 5, 5)),
        (11, None),
    ]


def test_empty_table_has_no_groups(odd_docs):
    assert duplicate_groups(odd_docs.limit(0)).isEmpty()
