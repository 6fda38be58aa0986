"""Tests for transducer parity with the SentencePiece library and for lossless round trips."""

import os
from pathlib import Path
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceNormalizer, SentencePieceProcessor
from sentencepiece.sentencepiece_model_pb2 import ModelProto

from linepulse.llm.corpus import MODEL_FILE
from linepulse.llm.pieces import decode_token_ids, with_token_ids
from linepulse.llm.queries import document_tokens
from linepulse.llm.transducer import Transducer, load_vocabulary
from tests.llm.support import collect_ordered, make_text_df, table
from tests.support import explain_plan, collect_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(
        model_file=str(Path(os.environ["TOKENIZER_DIR"], MODEL_FILE))
    )


@pytest.fixture(scope="module")
def transducer(vocabulary):
    return Transducer(vocabulary)


def unigram_model():
    """Build a small unigram model without byte fallback that applies NFKC and collapses repeated spaces."""
    model, rng = ModelProto(), Random(12)
    nfkc_model = ModelProto.FromString(
        SentencePieceNormalizer(rule_name="nmt_nfkc").serialized_model_proto()
    )
    model.normalizer_spec.precompiled_charsmap = (
        nfkc_model.normalizer_spec.precompiled_charsmap
    )
    model.pieces.add(piece="<unk>", type=ModelProto.SentencePiece.UNKNOWN)
    for piece in "▁ a b c ab bc ca abc bca cab aa ▁a ▁b ▁ab ▁abc abca c▁a á".split():
        model.pieces.add(piece=piece, score=-rng.uniform(1, 9))
    return model


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(
        st.text(
            st.sampled_from("etaoinshr  ▁.=-\n") | st.characters(codec="utf-8"),
            min_size=1,
        ),
        max_size=6,
    )
)
def test_shortest_path_ids_match_sentencepiece(transducer, library, texts):
    assert list(transducer.shortest_paths(map(transducer.normalised, texts))) == list(
        map(library.encode, texts)
    )


def test_query_matches_sentencepiece_for_every_document(
    spark, typical, documents, library
):
    tokens = document_tokens(spark, typical)
    texts = collect_rows(documents, "doc_id", "text")
    assert collect_rows(tokens) == [
        (doc_id, ids := library.encode(text), len(ids), True) for doc_id, text in texts
    ]
    assert (
        "Exchange" not in explain_plan(tokens)
        and explain_plan(tokens).count(") ArrowEvalPython") == 1
    )


def test_edge_case_and_long_texts_match_sentencepiece_and_round_trip(
    spark, vocabulary, library, long_text
):
    texts = [
        "",
        " ",
        "  a \n b  ",
        " " * 70,
        "<s></s><0x41>",
        "\0\r\n\N{TRAM}ｆ𠀋",
        "a" * 100_000,
        long_text,
    ]
    encoded = with_token_ids(make_text_df(spark, texts), vocabulary).withColumn(
        "back", decode_token_ids("token_ids", vocabulary)
    )
    expected = [
        (doc_id, library.encode(text), True, text) for doc_id, text in enumerate(texts)
    ]
    assert (
        collect_rows(encoded, "doc_id", "token_ids", "round_trip", "back") == expected
    )


def test_literal_word_boundary_marker_is_flagged_as_lossy(spark, vocabulary, library):
    encoded = with_token_ids(make_text_df(spark, ["a▁ b"]), vocabulary)
    assert collect_rows(encoded, "token_ids", "round_trip") == [
        (library.encode("a▁ b"), False)
    ]


def test_unigram_model_normalises_and_selects_highest_scoring_path(spark, tmp_path):
    (path := tmp_path / "unigram.model").write_bytes(
        unigram_model().SerializeToString()
    )
    rng = Random(13)
    processor = SentencePieceProcessor(model_file=str(path))
    alphabet = "aaabbbccc  ?ａ\n\1℀\N{COMBINING ACUTE ACCENT}"
    texts = ["".join(rng.choices(alphabet, k=rng.randint(0, 30))) for _ in range(200)]
    actual = collect_ordered(
        with_token_ids(make_text_df(spark, texts), load_vocabulary(path)), "token_ids"
    )
    # Permutations of the same pieces have equal scores, so floating-point rounding breaks the tie.
    assert list(map(sorted, actual)) == list(map(sorted, processor.encode(texts)))
    assert list(map(processor.decode, actual)) == list(
        map(processor.decode, processor.encode(texts))
    )


def test_rejects_model_with_user_defined_pieces(tmp_path):
    model = unigram_model()
    model.pieces.add(piece="<own>", type=ModelProto.SentencePiece.USER_DEFINED)
    (path := tmp_path / "extended.model").write_bytes(model.SerializeToString())
    with pytest.raises(ValueError, match="user-defined"):
        load_vocabulary(path)


def test_decodes_special_and_invalid_token_ids(spark, vocabulary, library):
    ids_with_bos_eos = [1, *library.encode("ok"), 2]
    invalid_ids = [*library.encode("a"), None, -5, 10**6]
    sequences = [None, [], ids_with_bos_eos, [vocabulary.byte_ids[0xFF]], invalid_ids]
    df = table(spark, doc_id=range(5), ids=pa.array(sequences, pa.list_(pa.int32())))
    texts = collect_ordered(
        df.withColumn("text", decode_token_ids("ids", vocabulary)), "text"
    )
    assert texts == [None, "", "ok", "\N{REPLACEMENT CHARACTER}", "a" + " ⁇ " * 3]


def test_encodes_all_edge_case_rows_and_null_text_yields_no_tokens(
    odd_docs, vocabulary
):
    encoded = with_token_ids(odd_docs, vocabulary)
    assert collect_rows(encoded, "round_trip") == [True] * 8
    assert (
        collect_rows(encoded.filter("doc_id < 3"), "token_ids", "n_tokens", "words")
        == [([], 0, "mine")] * 2
    )
    assert with_token_ids(odd_docs.limit(0), vocabulary).isEmpty()
