"""A SentencePiece model as a weighted finite-state transducer from characters to token ids.

Three transducers are composed in order, and their states are expanded lazily:

* The normaliser applies the model's character map, longest match first, and its whitespace rules.
  It is unweighted and has one path for each input.
* The lexicon reads normalised characters and emits each piece on an arc weighted by its negated score.
  An out-of-vocabulary character has a fallback arc, which emits its UTF-8 bytes or the unknown id.
* For a BPE model, a filter tracks the previous piece and gives the next one infinite weight unless BPE
  merging would reproduce that pair. A sequence is a valid BPE tokenisation if every adjacent pair is
  (Berglund, Martens and van der Merwe, "Constructing a BPE tokenization DFA", 2024).

The shortest path in the tropical (min-plus) semiring then yields the same ids as SentencePiece,
for both unigram and BPE models.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import lru_cache
from itertools import pairwise
from math import inf
from pathlib import Path
from sys import intern
from typing import Self

import numpy as np
from sentencepiece import SentencePieceNormalizer
from sentencepiece.sentencepiece_model_pb2 import ModelProto

# Represents a space in model files. In this module, pieces and normalised text use a literal space.
WORD_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"

# SentencePiece scores an unknown character this far below the lowest-scoring piece.
_UNKNOWN_PENALTY = 10.0
_ARC_CACHE_SIZE = 2**18
_NO_PATH = (inf, "", (), None)
_CONTINUATION_BYTES = slice(0x80, 0xC0)

# (length in characters, piece or '' for a fallback, weight, output ids in reverse order)
Arc = tuple[int, str, float, tuple[int, ...]]


@dataclass(frozen=True)
class Vocabulary:
    """The vocabulary and normaliser settings parsed from a model file.

    Attributes:
        pieces: the id and weight of each normal piece.
        spellings: the bytes that each id decodes to.
        byte_ids: the id of each byte value; empty if the model has no byte fallback.
        rewrites: the normaliser's character map.
    """

    pieces: dict[str, tuple[int, float]]
    spellings: list[bytes]
    byte_ids: dict[int, int]
    rewrites: dict[str, str]
    unknown_id: int
    is_bpe: bool
    adds_prefix: bool
    squeezes_spaces: bool


def load_vocabulary(path: str | Path) -> Vocabulary:
    """Load a `.model` file. Raises ValueError if it uses a feature the transducer does not support."""
    model = ModelProto.FromString(Path(path).read_bytes())
    trainer = model.trainer_spec
    normaliser = model.normalizer_spec
    piece_type = ModelProto.SentencePiece
    pieces, token_bytes, byte_ids = {}, [], {}
    for token_id, entry in enumerate(model.pieces):
        if entry.type == piece_type.NORMAL:
            pieces[piece := entry.piece.replace(WORD_MARKER, " ")] = (
                token_id,
                -entry.score,
            )
            token_bytes.append(piece.encode())
        elif entry.type == piece_type.BYTE:
            token_bytes.append(
                bytes.fromhex(entry.piece.removeprefix("<0x").removesuffix(">"))
            )
            byte_ids[token_bytes[-1][0]] = token_id
        else:
            token_bytes.append(
                trainer.unk_surface.encode()
                if entry.type == piece_type.UNKNOWN
                else b""
            )

    unsupported = {
        "a word or character model": trainer.model_type
        not in (trainer.UNIGRAM, trainer.BPE),
        "user-defined or unused pieces": any(
            entry.type in (piece_type.USER_DEFINED, piece_type.UNUSED)
            for entry in model.pieces
        ),
        "spaces at the ends of words": trainer.treat_whitespace_as_suffix,
        "unescaped spaces": not normaliser.escape_whitespaces,
    }
    if used := [feature for feature, is_used in unsupported.items() if is_used]:
        raise ValueError(f"{path} has {' and '.join(used)}, which cannot be compiled")
    flags = (
        trainer.model_type == trainer.BPE,
        normaliser.add_dummy_prefix,
        normaliser.remove_extra_whitespaces,
    )
    rewrites = (
        SentencePieceNormalizer(model_file=str(path)).Decompile()
        if normaliser.precompiled_charsmap
        else []
    )
    return Vocabulary(
        pieces, token_bytes, byte_ids, dict(rewrites), trainer.unk_id, *flags
    )


class Transducer:
    """A lazily expanded transducer. Each lexicon state is the longest input suffix that is a prefix of some piece."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._weights = {
            piece: weight for piece, (_, weight) in vocabulary.pieces.items()
        }
        self._states = {
            piece[:length]
            for piece in self._weights
            for length in range(1, len(piece) + 1)
        }
        self._fallback_weight = (
            max(self._weights.values(), default=0) + _UNKNOWN_PENALTY
        )
        self._rewritable = _compile_rewrite_pattern(vocabulary.rewrites)
        self._longest_rewrite = max(map(len, vocabulary.rewrites), default=0)
        self._step = lru_cache(_ARC_CACHE_SIZE)(self._expand_lexicon)
        self._filter_weight = lru_cache(_ARC_CACHE_SIZE)(self._expand_filter)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        """Release the state caches, since a Python worker outlives its task."""
        del self._step, self._filter_weight

    def normalised(self, text: str) -> str:
        """Apply the model's character map and whitespace rules to `text`."""
        if self._vocabulary.rewrites:
            text = self._rewritable.sub(
                lambda match: "".join(self._rewritten(match[0])), text
            )
        if self._vocabulary.squeezes_spaces:
            text = re.sub(" +", " ", text).lstrip(" ").rstrip(f" {WORD_MARKER}")
        return (f" {text}" if text and self._vocabulary.adds_prefix else text).replace(
            WORD_MARKER, " "
        )

    def bridged_bytes(self) -> np.ndarray:
        """Return a mask of the normalised byte pairs an arc can span. Any other pair is always a token boundary."""
        can_span = np.zeros((256, 256), bool)
        can_span[:, _CONTINUATION_BYTES] = True
        for first, second in {
            pair for piece in self._weights for pair in pairwise(piece.encode())
        }:
            can_span[first, second] = True
        return can_span

    def shortest_paths(self, words: Iterable[str]) -> Iterator[list[int]]:
        """Compose with each normalised word and yield the token ids on its shortest path.

        `best_paths` holds the best path to each position as (weight, last piece, ids, backpointer). One per position
        is enough, as the filter accepts only one. Sorted words reuse the paths over their common prefix.
        """
        step = self._step
        filter_weight = self._filter_weight
        prev_word = ""
        states = [""]
        best_paths = [(0.0, "", (), None)]
        for word in words:
            prefix_length = 0
            for char, prev_char in zip(word, prev_word):
                if char != prev_char:
                    break
                prefix_length += 1
            del states[prefix_length + 1 :], best_paths[prefix_length + 1 :]
            state = states[-1]
            for next_char in word[prefix_length:]:
                state, arcs = step(state + next_char)
                min_distance, shortest = inf, _NO_PATH
                for length, piece, weight, ids in arcs:
                    parent = best_paths[-length]
                    # The filter only adds weight, so skip it for arcs that already cannot improve on the best path.
                    if (
                        distance := parent[0] + weight
                    ) < min_distance and not filter_weight(parent[1], piece):
                        min_distance = distance
                        shortest = (distance, piece, ids, parent)
                states.append(state)
                best_paths.append(shortest)
            reversed_ids = []
            path = best_paths[-1]
            prev_word = word
            while path:
                _, _, ids, path = path
                reversed_ids += ids
            yield reversed_ids[::-1]

    def _rewritten(self, cluster: str) -> Iterator[str]:
        rewrites, start = self._vocabulary.rewrites, 0
        while start < len(cluster):
            ends = range(min(start + self._longest_rewrite, len(cluster)), start, -1)
            match = next(
                (cluster[start:end] for end in ends if cluster[start:end] in rewrites),
                cluster[start],
            )
            yield rewrites.get(match, match)
            start += len(match)

    def _expand_lexicon(self, text: str) -> tuple[str, list[Arc]]:
        """Return the next state and its incoming arcs, longest first. `text` is a state plus one input character."""
        vocabulary = self._vocabulary
        suffixes = [text[start:] for start in range(len(text))]
        pieces = [suffix for suffix in suffixes if suffix in self._weights]
        arcs = [
            (
                len(piece),
                intern(piece),
                self._weights[piece],
                vocabulary.pieces[piece][:1],
            )
            for piece in pieces
        ]
        if text[-1] not in self._weights:
            fallback_ids = (
                tuple(map(vocabulary.byte_ids.get, text[-1].encode()[::-1]))
                if vocabulary.byte_ids
                else ()
            )
            arcs.append(
                (1, "", self._fallback_weight, fallback_ids or (vocabulary.unknown_id,))
            )
        return next((suffix for suffix in suffixes if suffix in self._states), ""), arcs

    def _expand_filter(self, left: str, right: str) -> float:
        """Return 0 if merging the pieces' characters, lowest weight first, reproduces both pieces; else infinity."""
        if not self._vocabulary.is_bpe:
            return 0.0
        symbols = [*left, *right]
        get_weight = self._weights.get
        weights = [
            get_weight(first + second, inf) for first, second in pairwise(symbols)
        ]
        while weights and (min_weight := min(weights)) < inf:
            del weights[position := weights.index(min_weight)]
            symbols[position] = merged = symbols[position] + symbols.pop(position + 1)
            if position > 0:
                weights[position - 1] = get_weight(symbols[position - 1] + merged, inf)
            if position < len(weights):
                weights[position] = get_weight(merged + symbols[position + 1], inf)
        return 0.0 if symbols == [piece for piece in (left, right) if piece] else inf


def _compile_rewrite_pattern(rewrites: dict[str, str]) -> re.Pattern:
    """Compile a regex matching a character followed by any that could continue a rule, or one with its own rule."""

    def build_char_class(chars: set[str]) -> str:
        return f"[{re.escape(''.join(chars))}]" if chars else r"[^\s\S]"

    continuation_class = build_char_class(
        {char for source in rewrites for char in source[1:]}
    )
    return re.compile(
        f"(?s).{continuation_class}+|{build_char_class({source for source in rewrites if len(source) == 1})}"
    )
