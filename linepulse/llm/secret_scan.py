"""Detect and redact credentials in text.

Three kinds are detected by regex and are always reported:

* `assign`: a value of 12 or more characters assigned to a key such as password or token, including the key.
* `access`: an access key id, AKIA followed by 14 or more uppercase letters or digits.
* `hex`: 16 or more lowercase hexadecimal digits.

Other secrets are detected by entropy. A sliding window scans every run of a character class, and spans
whose Shannon entropy reaches the class's threshold are reported unless they are allow-listed.
Both detectors may report the same secret. Scanning needs no shuffle and is linear in the text length.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from math import log2

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, make_valid_utf8

from linepulse.llm.columns import null_to_empty

_ASSIGNMENT_PATTERN = re.compile(
    r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *+[:=] *+["']?([a-z0-9+/_.=-]+)"""
)
_MIN_VALUE_LENGTH = 12
_SECRET_PATTERNS = {
    "access": re.compile("AKIA[A-Z0-9]{14,}"),
    "hex": re.compile("[0-9a-f]{16,}"),
}
PATTERN_BASED_KINDS = ("assign", *_SECRET_PATTERNS)

_SPANS_ARROW_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int32(), "end": pa.int32()})
)


@dataclass(frozen=True)
class CharacterClass:
    """Entropy rule for runs of `alphabet` (regex character class syntax), with a threshold of `bits` per character."""

    kind: str
    alphabet: str
    window: int
    bits: float


# Smallest alphabet first. Over 90% of window-length random strings reach their class's threshold.
CHARACTER_CLASSES = (
    CharacterClass("entropy_hex", "0-9A-Fa-f", window=20, bits=3.0),
    CharacterClass("entropy_base36", "0-9A-Z", window=20, bits=3.5),
    CharacterClass("entropy_base64", "0-9A-Za-z+/_-", window=24, bits=3.95),
)

# Known false positives: high-entropy strings that are not secrets.
ALLOW_LIST = (
    r"[0-9A-Fa-f]{8}(?:-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}",  # UUIDs
    r"sha(?:1|256|384|512)-.*",  # integrity digests
    r"[/_-]*+(?:(?:(?:[A-Z]?[a-z]{2,}+)++|[A-Z]++|[a-z]?[0-9]++|[a-z])(?:[/_+-]++|$))++",  # words, numbers, paths
    r"(?i:.*(?:example|placeholder|abcdefgh|01234567).*)",  # placeholders and sequential characters
)


@dataclass(frozen=True)
class SecretScanner:
    """Configurable secret scanner. Entropy detection ignores spans within runs that fully match `allow_list`."""

    classes: tuple[CharacterClass, ...] = CHARACTER_CLASSES
    allow_list: tuple[str, ...] = ALLOW_LIST

    def scan(self, text: str) -> list[tuple[str, int, int]]:
        """Return (kind, start, end) for each secret, sorted by start and then by kind in definition order."""
        spans = [
            ("assign", *match.span())
            for match in _ASSIGNMENT_PATTERN.finditer(text)
            if len(match[1]) >= _MIN_VALUE_LENGTH
        ]
        spans += [
            (kind, *match.span())
            for kind, regex in _SECRET_PATTERNS.items()
            for match in regex.finditer(text)
        ]
        min_window = min(
            (character_class.window for character_class in self.classes),
            default=len(text) + 1,
        )
        for candidate in re.finditer(rf"(?<![!-~])[!-~]{{{min_window},}}", text):
            offset = candidate.start()
            spans += [
                (kind, offset + start, offset + end)
                for kind, start, end in self._random_stretches(candidate[0])
            ]
        return sorted(spans, key=lambda span: span[1])

    def _random_stretches(self, candidate: str) -> Iterator[tuple[str, int, int]]:
        """Yield high-entropy spans, each labelled with the narrowest character class that detects it."""
        runs = [
            (character_class, run)
            for character_class in self.classes
            for run in re.finditer(
                f"[{character_class.alphabet}]{{{character_class.window},}}", candidate
            )
        ]
        skip_mask = bytearray(len(candidate))
        for _, run in runs:
            if any(re.fullmatch(pattern, run[0]) for pattern in self.allow_list):
                skip_mask[run.start() : run.end()] = b"\1" * len(run[0])
        for character_class, run in runs:
            for span in _find_high_entropy_spans(run[0], character_class):
                start, end = (run.start() + position for position in span)
                if not all(skip_mask[start:end]):
                    skip_mask[start:end] = b"\1" * (end - start)
                    yield character_class.kind, start, end


DEFAULT_SCANNER = SecretScanner()


def window_entropies(run: str, window: int) -> Iterator[float]:
    """Yield the Shannon entropy, in bits per character, of each sliding window of length `window` over `run`.

    Entropy is log2(n) minus the mean of log2(count) over the window's characters. Each step changes only
    two counts, so the sum is updated incrementally instead of being recomputed.
    """
    weight_by_count = [count * log2(count or 1) for count in range(window + 1)]
    counts, weight_sum = Counter(), 0.0
    for position, new_char in enumerate(run):
        if position >= window:
            old_char = run[position - window]
            weight_sum += (
                weight_by_count[counts[old_char] - 1]
                - weight_by_count[counts[old_char]]
            )
            counts[old_char] -= 1
        weight_sum += (
            weight_by_count[counts[new_char] + 1] - weight_by_count[counts[new_char]]
        )
        counts[new_char] += 1
        if position >= window - 1:
            yield log2(window) - weight_sum / window


def with_secrets(
    docs: DataFrame, scanner: SecretScanner = DEFAULT_SCANNER
) -> DataFrame:
    """Add `secrets`: the `kind`, `start` and exclusive `end` of each secret in `text`, with offsets in code points.

    Null or empty text gives an empty array. All rows are kept, including duplicates; any existing `secrets` is replaced.
    """

    @arrow_udf("array<struct<kind string, start int, end int>>")
    def find_secret_spans(texts: pa.Array) -> pa.Array:
        return pa.array(
            [scanner.scan(text.as_py()) for text in texts], _SPANS_ARROW_TYPE
        )

    return docs.withColumn("secrets", find_secret_spans(_sanitise_text("text")))


def redact_secrets(
    docs: DataFrame, scanner: SecretScanner = DEFAULT_SCANNER, mask: str = "[REDACTED]"
) -> DataFrame:
    """Replace each secret in `text` with `mask`, merging overlapping spans. Other content and nulls are preserved."""

    def redact_text(text: str) -> str | None:
        parts, position = [], 0
        for _, start, end in scanner.scan(text):
            if start >= position:
                parts.append(text[position:start])
            position = max(position, end)
        return mask.join([*parts, text[position:]]) if parts else None

    @arrow_udf("string")
    def redact_batch(texts: pa.Array) -> pa.Array:
        return pa.array([redact_text(text.as_py()) for text in texts], pa.string())

    return docs.withColumn(
        "text", coalesce(redact_batch(_sanitise_text("text")), "text")
    )


def _sanitise_text(column: str) -> Column:
    return make_valid_utf8(null_to_empty(column))


def _find_high_entropy_spans(
    run: str, character_class: CharacterClass
) -> list[list[int]]:
    """Merge high-entropy windows into spans, extending them to any run boundary less than one window away."""
    window, spans = character_class.window, []
    for start, entropy in enumerate(window_entropies(run, window)):
        if entropy >= character_class.bits:
            end = start + window if start + 2 * window <= len(run) else len(run)
            if spans and start <= spans[-1][1]:
                spans[-1][1] = end
            else:
                spans.append([start if start >= window else 0, end])
    return spans
