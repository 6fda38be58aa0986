"""Near-duplicate detection using SimHash fingerprints and multi-index hashing.

Two fingerprints within Hamming distance d differ by at most d // m bits in at least one of their m
segments. The search therefore probes each segment's value and the small Hamming ball around it, then
verifies the candidates on all 64 bits (Norouzi, Punjani and Fleet, "Fast search in Hamming
space with multi-index hashing", 2012). The search has no false negatives.

The search shuffles fingerprints, never texts. Fingerprints are deduplicated first, skewed buckets
are salted, and each task emits a spanning forest of its edges.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    coalesce,
    collect_list,
    concat_ws,
    count,
    explode,
    expr,
    isnull,
    lit,
    min_by,
    pmod,
    sequence,
    shiftright,
    struct,
    xxhash64,
)

from linepulse.llm.batches import list_lengths, split_by_cost
from linepulse.llm.columns import null_to_empty
from linepulse.operators.graph import connected_components
from linepulse.operators.joins import lookup_join
from linepulse.session import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
BUCKET_ROWS = 512

_FINGERPRINT_BITS = 64
_SEED = 42
_PAIRS_PER_BATCH = 1_000_000
_HASHES_PER_BATCH = 100_000


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the text's 64-bit SimHash, setting each bit that is set in over half of the shingles' XXH64 hashes.

    Text is split on ASCII whitespace and A-Z is lowercased. Every occurrence of a shingle counts. Text
    shorter than the shingle size forms a single shingle. Null text or text without words has fingerprint 0.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            [_compute_simhash(text.as_py(), shingle_words) for text in texts],
            pa.int64(),
        )

    return simhash(null_to_empty(text).cast("binary"))


def duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (the minimum doc_id in its connected component).

    Duplicate rows and ids are preserved. Null and empty texts are matched by fingerprint like any other
    text. Null ids are excluded from the minimum, so `component_id` is null only if all ids in the group are null.
    Other columns are ignored.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    groups = members.groupBy("group").agg(
        F.min("doc_id").alias("least"), count("*").alias("size")
    )
    joined = lookup_join(
        members, materialize(groups.filter("size > 1")), ["group"], spread_by="row_key"
    )
    return joined.select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Deduplicate `docs`, keeping the full row with the minimum doc_id in each near-duplicate group.

    Null ids sort last, and ties are broken by text hash. Among rows with the same id and text, an arbitrary
    one is kept. All texts without words belong to one group.
    """
    members = _assign_duplicate_groups(docs, shingle_words, max_distance)
    canonical_key = min_by("row_key", struct(isnull("doc_id"), "doc_id", "row_key"))
    groups = members.groupBy("group").agg(
        canonical_key.alias("winner"), count("*").alias("size")
    )
    joined = lookup_join(
        members, materialize(groups.filter("size > 1")), ["group"], spread_by="row_key"
    )
    drop_flags = (
        joined.filter("size > 1")
        .groupBy("row_key", expr("row_key <> winner").alias("lost"))
        .count()
    )
    drop_flags = materialize(drop_flags.filter("lost OR count > 1"))

    keyed = docs.select(_row_key().alias("row_key"), struct("*").alias("doc"))
    # Only exact duplicates share a key. Dropping them first, if there are any, also avoids hot keys in the join.
    if not drop_flags.filter("count > 1").isEmpty():
        keyed = keyed.dropDuplicates(["row_key"])
    return (
        lookup_join(keyed, drop_flags, ["row_key"], spread_by="row_key")
        .filter("lost IS NOT TRUE")
        .select("doc.*")
    )


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    segments: int = 2,
    bucket_rows: int = BUCKET_ROWS,
) -> DataFrame:
    """Build edges (`a`, `b`) with the same connectivity as all fingerprint pairs within `max_distance`.

    Two 32-bit segments keep buckets small for up to tens of billions of fingerprints. More segments
    give smaller Hamming balls but larger buckets, which suits a larger distance on a smaller corpus.
    """
    if segments not in (2, 4, 8):
        raise ValueError("a fingerprint is cut into 2, 4 or 8 segments")
    width = _FINGERPRINT_BITS // segments
    segment_values = (
        shiftright("fingerprint", width * i).bitwiseAND(2**width - 1)
        for i in range(segments)
    )
    buckets = array(*(value + (i << width) for i, value in enumerate(segment_values)))
    entries = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", explode(buckets).alias("bucket"))
    )

    salt_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / bucket_rows).alias("pieces")
    )
    skewed_buckets = materialize(salt_counts.filter("pieces > 1"))
    num_salts = coalesce("pieces", lit(1))
    index = materialize(
        lookup_join(entries, skewed_buckets, ["bucket"], spread_by="fingerprint")
        .groupBy("bucket", pmod(xxhash64("fingerprint"), num_salts).alias("piece"))
        .agg(collect_list("fingerprint").alias("found"))
    )
    # Probe only from the higher of two neighbouring buckets, so each bucket pair is compared once.
    probes = (
        index.withColumn(
            "flips", explode(lit(_hamming_ball(width, max_distance // segments)))
        )
        .filter("bucket ^ flips <= bucket")
        .selectExpr("bucket ^ flips AS bucket", "found AS seekers")
    )
    probes = lookup_join(probes, skewed_buckets, ["bucket"], spread_by="seekers")
    matches = probes.withColumn("piece", explode(sequence(lit(0), num_salts - 1))).join(
        index, ["bucket", "piece"]
    )
    candidates = matches.filter("size(found) > 1 OR seekers <> found").select(
        "seekers", "found"
    )
    return candidates.mapInArrow(
        partial(_verify_candidate_edges, max_distance), "a long, b long"
    )


def _row_key() -> Column:
    """Build a composite row key from `doc_id` and a hash of `text`."""
    return concat_ws(":", "doc_id", xxhash64("text"))


def _assign_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's fingerprint and `group`, using one member's fingerprint as the group id."""
    keys = ("doc_id", _row_key().alias("row_key"))
    fingerprints = materialize(
        docs.select(*keys, fingerprint("text", shingle_words).alias("fingerprint"))
    )
    components = connected_components(
        build_fingerprint_edges(fingerprints, max_distance)
    ).toDF("fingerprint", "component")
    joined = lookup_join(fingerprints, components, ["fingerprint"], spread_by="row_key")
    return joined.withColumn("group", coalesce("component", "fingerprint"))


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    for start in range(0, len(hashes), _HASHES_PER_BATCH):
        bits = np.unpackbits(hashes[start : start + _HASHES_PER_BATCH].view(np.uint8))
        bit_counts += bits.reshape(-1, _FINGERPRINT_BITS).sum(axis=0, dtype=np.int32)
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def _hamming_ball(width: int, radius: int) -> list[int]:
    """Return all `width`-bit masks with at most `radius` bits set."""
    return [
        sum(1 << bit for bit in bits)
        for flips in range(radius + 1)
        for bits in combinations(range(width), flips)
    ]


def _verify_candidate_edges(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in split_by_cost(
            batch,
            list_lengths(batch["seekers"]) * list_lengths(batch["found"]),
            _PAIRS_PER_BATCH,
        ):
            candidates = chunk["found"].take(
                np.repeat(np.arange(len(chunk)), list_lengths(chunk["seekers"]))
            )
            a = np.repeat(
                chunk["seekers"].flatten().to_numpy(), list_lengths(candidates)
            )
            b = candidates.flatten().to_numpy()
            is_match = np.bitwise_count((a ^ b).view(np.uint64)) <= max_distance
            yield pa.record_batch(
                list(_reduce_to_star_edges(a[is_match], b[is_match])), names=["a", "b"]
            )


def _reduce_to_star_edges(
    a: np.ndarray, b: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a minimal edge set with the same connectivity, linking each node to its component's minimum node."""
    nodes, endpoints = np.unique(np.stack([a, b]), return_inverse=True)
    root = np.arange(len(nodes))
    endpoints = endpoints.reshape(2, -1)
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_non_root = nodes != nodes[root]
    return nodes[is_non_root], nodes[root][is_non_root]
