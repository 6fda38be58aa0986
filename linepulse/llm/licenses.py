"""Detect license notices in documents using only built-in Spark functions.

Texts and templates are represented as sets of three-word shingles. Each text is split into sliding
windows with 50% overlap, two to four times the length of the templates matched against them, so every
notice fits entirely within a window. MinHash LSH retrieves candidate templates for each window, and
candidates are verified by computing exact shingle containment.

Shingles that appear in no template are filtered out during the scan. This does not affect containment,
can only increase a window's similarity to a template, and leaves very little data to shuffle.
"""

import json
from collections.abc import Sequence
from math import ceil, log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    col,
    collect_list,
    collect_set,
    exists,
    explode,
    expr,
    from_json,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    sequence,
    size,
    struct,
    transform,
    xxhash64,
)

from linepulse.llm.columns import let, make_struct, words
from linepulse.llm.license_templates import TEMPLATES, LicenseTemplate
from linepulse.operators.frames import figures
from linepulse.session import materialize

CONTAINMENT_THRESHOLD = 0.8
COLLISION_PROBABILITY = 0.999
ROWS_PER_BAND = 2

_SHINGLE_WORDS = 3
_MAX_BROADCAST_ROWS = 1_000_000
_DOCUMENT_KEY = ("doc_id", "text_hash")


def min_lsh_bands(
    similarity: float, probability: float, rows_per_band: int = ROWS_PER_BAND
) -> int:
    """Return the minimum band count for sets of this Jaccard similarity to collide with at least `probability`."""
    return (
        1
        if similarity >= 1
        else ceil(log(1 - probability) / log(1 - similarity**rows_per_band))
    )


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_containment: float = CONTAINMENT_THRESHOLD,
    collision_probability: float = COLLISION_PROBABILITY,
) -> DataFrame:
    """Return one row per `doc_id` and detected `license`, with `category`, `containment`, `start_word` and `end_word`.

    The band count is chosen so that even the least similar window meeting `min_containment` for a
    template retrieves it with `collision_probability`. Word offsets are zero-based and `end_word` is
    exclusive. Matching ignores case and punctuation.

    A match's score is its matched shingle count minus its missing shingle count. Each license is reported
    at its best match (the earliest on ties), unless a higher-scoring match for another license overlaps
    more than half of it. Licenses with tied scores are all kept.

    Null, empty and unlicensed texts produce no rows, and templates shorter than three words never match.
    Rows are deduplicated by id and text, treating null as a regular id. Other columns are ignored.
    """
    templates_df = _build_template_table(docs.sparkSession, templates, min_containment)
    stats = figures(
        templates_df,
        similarity="coalesce(min(needed / (2 * stride + size(shingles) - needed)), 1)",
        shingles="coalesce(sum(size(shingles)), 0)",
    )
    num_bands = min_lsh_bands(stats.similarity, collision_probability)
    join_hint = (
        "broadcast"
        if stats.shingles + num_bands * len(templates) <= _MAX_BROADCAST_ROWS
        else "merge"
    )

    shingles = templates_df.select(
        "stride", "needed", explode("shingles").alias("shingle")
    )
    shingle_lookup = shingles.groupBy("shingle", "stride").agg(
        F.min("needed").alias("needed")
    )
    windows = _windows(docs, shingle_lookup.hint(join_hint)).withColumn(
        "band", explode(_band_keys("hits.shingle", num_bands))
    )
    template_bands = templates_df.select(
        "template", "stride", explode(_band_keys("shingles", num_bands)).alias("band")
    )
    candidates = (
        windows.join(template_bands.hint(join_hint), ["stride", "band"])
        .drop("band")
        .distinct()
    )
    return _select_best_matches(
        _verify_candidates(
            candidates.join(templates_df.drop("stride").hint(join_hint), "template")
        )
    )


def _shingle_hashes(text_col: str) -> Column:
    """Return the text's shingle hashes, ordered by starting word."""

    def hash_shingles(tokens: Column) -> Column:
        starts = F.slice(tokens, _SHINGLE_WORDS, size(tokens))
        return transform(
            starts,
            lambda _, i: xxhash64(
                *(tokens[i + offset] for offset in range(_SHINGLE_WORDS))
            ),
        )

    return let(words(text_col), hash_shingles)


def _build_template_table(
    spark: SparkSession, templates: Sequence[LicenseTemplate], min_containment: float
) -> DataFrame:
    """Build one row per template with its distinct `shingles`, minimum match count (`needed`) and window `stride`."""
    template_array = from_json(
        lit(json.dumps([list(template) for template in templates])),
        "array<array<string>>",
    )
    fields = (
        col("fields")[i].alias(name) for i, name in enumerate(LicenseTemplate._fields)
    )
    return materialize(
        spark.range(1, numPartitions=1)
        .select(posexplode(template_array).alias("template", "fields"))
        .select("template", *fields)
        .withColumn("shingles", _shingle_hashes("text"))
        .filter("size(shingles) > 0")
        .withColumn("stride", expr("shiftleft(1, length(bin(size(shingles) - 1)))"))
        .withColumn("shingles", array_distinct("shingles"))
        .withColumn("needed", F.ceil(F.round(size("shingles") * min_containment, 9)))
        .drop("text")
    )


def _windows(docs: DataFrame, shingle_lookup: DataFrame) -> DataFrame:
    """Collect template shingle `hits` per two-stride window, dropping windows with too few to match any template."""
    # Fix the partition count: hashing the windows dominates the cost, but Spark would size partitions by bytes.
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        docs.select("doc_id", "text", xxhash64("text").alias("text_hash"))
        .select(
            *_DOCUMENT_KEY,
            posexplode(_shingle_hashes("text")).alias("position", "shingle"),
        )
        .join(shingle_lookup, "shingle")
        .withColumn(
            "window",
            expr(
                "explode(sequence(greatest(position DIV stride - 1, 0), position DIV stride))"
            ),
        )
        .groupBy(*_DOCUMENT_KEY, "stride", "window")
        .agg(
            collect_set(struct("position", "shingle")).alias("hits"),
            F.min("needed").alias("needed"),
        )
        .filter("size(array_distinct(hits.shingle)) >= needed")
        .drop("needed")
        .repartition(num_partitions, *_DOCUMENT_KEY)
    )


def _band_keys(shingles_col: str, num_bands: int) -> Column:
    def hash_band(band: Column) -> Column:
        def minhash(row: int) -> Column:
            return array_min(
                transform(
                    shingles_col,
                    lambda shingle: xxhash64(band * ROWS_PER_BAND + row, shingle),
                )
            )

        return xxhash64(band, *map(minhash, range(ROWS_PER_BAND)))

    return transform(sequence(lit(1), lit(num_bands)), hash_band)


def _verify_candidates(candidates: DataFrame) -> DataFrame:
    num_matched = size(array_intersect("shingles", "hits.shingle"))
    positions = F.filter("hits", lambda hit: array_contains("shingles", hit.shingle))[
        "position"
    ]
    match = make_struct(
        weakness=size("shingles") - 2 * num_matched,
        start_word=array_min(positions),
        end_word=array_max(positions) + _SHINGLE_WORDS,
        containment=num_matched / size("shingles"),
        license=col("license"),
        category=col("category"),
    )
    return candidates.filter(num_matched >= col("needed")).select(
        *_DOCUMENT_KEY, "license", match.alias("match")
    )


def _select_best_matches(matches: DataFrame) -> DataFrame:
    """Keep the best match per document and license, suppressing those mostly overlapped by a better one.

    Related licenses share most of their wording, so one notice often matches several.
    """

    def suppresses(other: Column, match: Column) -> Column:
        overlap = least(other.end_word, match.end_word) - greatest(
            other.start_word, match.start_word
        )
        return (other.weakness < match.weakness) & (
            2 * overlap > match.end_word - match.start_word
        )

    per_license = matches.groupBy(*_DOCUMENT_KEY, "license").agg(
        F.min("match").alias("match")
    )
    per_document = per_license.groupBy(*_DOCUMENT_KEY).agg(
        collect_list("match").alias("matches")
    )
    unsuppressed = F.filter(
        "matches",
        lambda match: ~exists("matches", lambda other: suppresses(other, match)),
    )
    best_matches = per_document.select("doc_id", inline(unsuppressed))
    return best_matches.select(
        "doc_id", "license", "category", "containment", "start_word", "end_word"
    )
