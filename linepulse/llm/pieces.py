"""SentencePiece encoding and decoding of whole texts.

If no piece can span two adjacent bytes, every tokenisation has a boundary between them. A text's shortest
path is therefore the concatenation of the shortest paths of the words between such boundaries. Each task
splits a batch of texts into these words, runs each distinct word through the transducer once, and gathers
the token ids with Arrow. No shuffle is required.
"""

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, make_valid_utf8

from linepulse.llm.batches import list_lengths, split_by_cost
from linepulse.llm.columns import null_to_empty, with_struct_fields
from linepulse.llm.transducer import Transducer, Vocabulary

_BYTES_PER_BATCH = 9 * 2**20
_IDS_PER_BATCH = 1_000_000


def with_token_ids(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenise `text`, adding `token_ids`, `n_tokens` and `round_trip` (whether the ids decode back to the text).

    The round trip succeeds unless the model's normaliser changes the text (as it always does for a literal
    U+2581), or the model has no byte fallback and encounters an unknown character.

    Null or empty text produces no ids. All rows are kept, including duplicates, and existing columns with
    these names are overwritten.
    """

    @arrow_udf("token_ids array<int>, n_tokens long, round_trip boolean")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        token_bytes = pa.array(vocabulary.spellings)
        with Transducer(vocabulary) as transducer:
            joinable_pairs = transducer.bridged_bytes()
            for batch in batches:
                for texts in split_by_cost(
                    batch, pc.binary_length(batch).to_numpy(), _BYTES_PER_BATCH
                ):
                    ids = _encode_batch(
                        _words(texts, transducer, joinable_pairs), transducer
                    )
                    ids = (
                        ids
                        if vocabulary.byte_ids
                        else _collapse_unknown_tokens(ids, vocabulary.unknown_id)
                    )
                    fields = [
                        ids,
                        list_lengths(ids),
                        pc.equal(
                            _decode_batch(ids, token_bytes, vocabulary),
                            texts.cast(pa.binary()),
                        ),
                    ]
                    yield pa.StructArray.from_arrays(
                        fields, ["token_ids", "n_tokens", "round_trip"]
                    )

    return with_struct_fields(docs, encode(make_valid_utf8(null_to_empty("text"))))


def decode_token_ids(token_ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Decode an array of token ids to text.

    Control ids produce no output, and null or out-of-range ids decode as the unknown token. Invalid UTF-8
    sequences become U+FFFD. A null array returns null.
    """

    @arrow_udf("binary")
    def decode(ids: pa.Array) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        valid_ids = np.where(
            (flat_ids >= 0) & (flat_ids < len(vocabulary.spellings)),
            flat_ids,
            vocabulary.unknown_id,
        )
        texts = _decode_batch(
            _to_list_array(valid_ids, list_lengths(ids)),
            pa.array(vocabulary.spellings),
            vocabulary,
        )
        return pc.if_else(ids.is_valid(), texts, None)

    return make_valid_utf8(decode(token_ids).cast("string"))


def _words(
    texts: pa.StringArray, transducer: Transducer, joinable_pairs: np.ndarray
) -> pa.ListArray:
    """Normalise each text and split it between adjacent bytes that are not marked in `joinable_pairs`."""
    normalised = [transducer.normalised(text.as_py()).encode() for text in texts]
    text_offsets = np.cumsum([0, *map(len, normalised)])
    text_bytes = np.frombuffer(b"".join(normalised), np.uint8)
    is_boundary = np.ones(len(text_bytes) + 1, bool)
    is_boundary[1:-1] = ~joinable_pairs[text_bytes[:-1], text_bytes[1:]]
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(text_bytes)
    )
    return pa.ListArray.from_arrays(np.searchsorted(word_offsets, text_offsets), words)


def _encode_batch(texts: pa.ListArray, transducer: Transducer) -> pa.ListArray:
    words = texts.values.dictionary_encode()
    sort_order = pc.sort_indices(words.dictionary)
    paths = transducer.shortest_paths(
        words.dictionary.take(sort_order).to_numpy(zero_copy_only=False)
    )
    ids, lengths = array("i"), array("i")
    for path in paths:
        ids.fromlist(path)
        lengths.append(len(path))
    ids_by_word = (
        _to_list_array(np.asarray(ids), np.asarray(lengths))
        .take(pc.sort_indices(sort_order))
        .take(words.indices)
    )
    return pa.ListArray.from_arrays(
        ids_by_word.offsets.take(texts.offsets), ids_by_word.values
    )


def _collapse_unknown_tokens(ids: pa.ListArray, unknown_id: int) -> pa.ListArray:
    """Collapse consecutive unknown tokens within each text into one."""
    flat_ids = ids.values.to_numpy()
    text_indices = ids.value_parent_indices().to_numpy()
    keep_mask = (
        (flat_ids != unknown_id)
        | (np.diff(flat_ids, prepend=-1) != 0)
        | (np.diff(text_indices, prepend=-1) != 0)
    )
    return _to_list_array(
        flat_ids[keep_mask], np.bincount(text_indices[keep_mask], minlength=len(ids))
    )


def _decode_batch(
    ids: pa.ListArray, token_bytes: pa.BinaryArray, vocabulary: Vocabulary
) -> pa.BinaryArray:
    chunks = split_by_cost(ids, list_lengths(ids), _IDS_PER_BATCH)
    decoded = [
        pc.binary_join(
            _to_list_array(token_bytes.take(chunk.flatten()), list_lengths(chunk)), b""
        )
        for chunk in chunks
    ]
    texts = pa.chunked_array(decoded, pa.binary()).combine_chunks()
    if not vocabulary.adds_prefix:
        return texts
    return pc.if_else(
        pc.starts_with(texts, " "), pc.binary_replace_slice(texts, 0, 1, ""), texts
    )


def _to_list_array(values: pa.Array | np.ndarray, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(np.concatenate([[0], np.cumsum(lengths)]), values)
