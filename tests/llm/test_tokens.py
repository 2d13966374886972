"""Token operators: exact round trips and comparison with the tokenizers used directly."""

import os
import struct
import uuid

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tidemark.llm.chat import ChatTemplate, digest_chat, format_chat
from tidemark.llm.packing import combinations, nonnegative_least_squares, pack_documents, pack_lengths, powers_of_two
from tidemark.llm.sentencepiece_tokens import decode_pieces, encode_pieces
from tidemark.llm.subwords import WordEncoder, read_pipeline
from tidemark.llm.token_store import read_token_store, write_token_store

FOLDER = os.environ["TOKENIZER_DIR"]
# Made-up texts with odd white space, control strings and characters outside the vocabulary.
TEXTS = ["", " ", "a  b", "a   b \n c", "it's 1234\n\n x", "<|endoftext|> é日本🎉", "word " * 3000, None, "a  b"]


@pytest.fixture(scope="module")
def pipelines():
    return {name: read_pipeline(os.path.join(FOLDER, name)) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")}


def plain_ids(pipeline, text):
    tokenizer = Tokenizer.from_str(pipeline)
    tokenizer.encode_special_tokens = True
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" \n\t\u00a0\x1cab'sÉ1.,"), max_size=14), max_size=4))
def test_word_encoder_equals_the_tokenizer(texts):
    for name, encoder in ENCODERS.items():
        direct = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(e, "<u4").tolist() for e in encoder.encode(texts)] == direct, name


@settings(max_examples=150, deadline=None)
@given(st.lists(st.text(st.sampled_from(" ab\u0130\u0958\u0301\u0338²_=<,\x01"), max_size=10), max_size=4))
def test_word_encoder_with_letters_that_fall_apart(texts):
    for name, encoder in ENCODERS.items():
        direct = [encoder.tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        assert [np.frombuffer(e, "<u4").tolist() for e in encoder.encode(texts)] == direct, name


def test_known_words_are_not_encoded_again_before_other_punctuation(pipelines, monkeypatch):
    for pipeline in pipelines.values():
        encoder, asked = WordEncoder(pipeline), []
        encode = encoder._encode
        monkeypatch.setattr(encoder, "_encode", lambda texts: asked.extend(texts) or encode(texts))
        encoder.encode(["so one, two."])
        asked.clear()
        encoder.encode(["so two, one."])
        assert not [t for t in asked if "one" in t or "two" in t]


ENCODERS = {
    name: WordEncoder(read_pipeline(os.path.join(FOLDER, name))) for name in ("byte_bpe_50k.json", "word_bpe_49k.json")
}


def test_token_store_round_trip(spark, tmp_path, pipelines):
    pipeline = pipelines["byte_bpe_50k.json"]
    rows = [(10 - k, t) for k, t in enumerate(TEXTS)] + [(3, "again"), (None, "unnamed")]
    path = str(tmp_path / uuid.uuid4().hex)
    write_token_store(spark.createDataFrame(rows, "doc_id bigint, text string"), path, pipeline, block_bytes=50)
    got = sorted(read_token_store(spark, path).collect(), key=lambda r: r.start)
    at = 0
    for row, (key, text) in zip(got, sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1] or "")), strict=True):
        ids = [*plain_ids(pipeline, text), 0]
        assert (row.doc_id, row.start, row.n_tokens) == (key, at, len(ids))
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        at += len(ids)
    assert sorted(r.doc_id for r in read_token_store(spark, path, only=[3, 4, 99]).collect()) == [3, 3, 4]


def test_token_store_of_nothing(spark, tmp_path, pipelines):
    path = str(tmp_path / "empty")
    write_token_store(spark.createDataFrame([], "doc_id bigint, text string"), path, pipelines["byte_bpe_50k.json"])
    assert read_token_store(spark, path).count() == 0


def test_packing_places_every_id_once(spark, pipelines):
    pipeline = pipelines["word_bpe_49k.json"]
    rows = [(k, t) for k, t in enumerate(TEXTS * 6)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string").repartition(2)
    pieces = pack_documents(docs, pipeline, window=64, block_ids=2000).collect()
    found, filled = {}, {}
    for p in pieces:
        found.setdefault(p.doc_id, []).append((p.start, p.ids, p.doc_tokens))
        filled.setdefault(p.sequence_id, []).append((p.offset, p.length))
    for key, text in rows:
        parts = sorted(found[key])
        ids = np.array([*plain_ids(pipeline, text), 1], "<u4").tobytes()
        assert b"".join(x for _, x, _ in parts) == ids and {n for _, _, n in parts} == {len(ids) // 4}
        assert [s for s, _, _ in parts] == list(np.cumsum([0] + [len(x) // 4 for _, x, _ in parts[:-1]]))
    for parts in filled.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [at for at, _ in sorted(parts)] == ends[:-1].tolist()
        assert ends[-1] <= 64 and ends[-1] & (ends[-1] - 1) == 0


@settings(max_examples=60, deadline=None)
@given(st.lists(st.integers(1, 300), max_size=80))
def test_packed_lengths_are_full_windows(lengths):
    sequences, rest = pack_lengths(lengths, 64, combinations())
    assert all(sum(p[2] for p in s) == 64 for s in sequences)
    pieces = sorted(p for s in sequences + powers_of_two(rest) for p in s)
    for doc, length in enumerate(lengths):
        own = [(at, n) for d, at, n in pieces if d == doc]
        assert [at for at, _ in own] == np.cumsum([0] + [n for _, n in own[:-1]]).tolist() and sum(n for _, n in own) == length


def test_least_squares_meets_its_conditions():
    draw = np.random.default_rng(1)
    a, b = draw.random((8, 20)), draw.random(8) * 10
    x = nonnegative_least_squares(a, b)
    gain = a.T @ (b - a @ x)
    assert (x >= 0).all() and (gain < 1e-6).all() and abs(gain[x > 0]).max() < 1e-6


def test_pieces_equal_sentencepiece_and_decode(spark):
    with open(os.path.join(FOLDER, "piece_bpe_32k.model"), "rb") as file:
        model = file.read()
    docs = spark.createDataFrame([(t, "x") for t in TEXTS], "text string, ids string")
    got = decode_pieces(encode_pieces(docs, model), model).collect()
    assert all(r.same_ids and r.round_trip for r in got)
    assert encode_pieces(docs.limit(0), model).count() == 0
    assert [r.decoded for r in got] == [t or "" for t in TEXTS]


def message(*fields: tuple[int, bytes | float | int]) -> bytes:
    """A protobuf message of short fields."""

    def size(n: int) -> bytes:
        return bytes([n]) if n < 128 else bytes([n & 127 | 128]) + size(n >> 7)

    kinds = {bytes: (2, lambda v: size(len(v)) + v), float: (5, lambda v: struct.pack("<f", v)), int: (0, size)}
    return b"".join(size(k << 3 | kinds[type(v)][0]) + kinds[type(v)][1](v) for k, v in fields)


@pytest.mark.parametrize("byte_fallback", [0, 1])
@pytest.mark.parametrize("remove_spaces", [0, 1])
def test_unigram_pieces_equal_sentencepiece(spark, byte_fallback, remove_spaces):
    # A small model written out by hand; its scores are made up so that no two ways to cut a text are equal.
    parts = "▁ a b c s < > / x 0 4 1 k u n ab abc ▁a ▁ab bc ca unk ▁▁ cab".split()
    pieces = [(b"<unk>", 0.0, 2), (b"<s>", 0.0, 3), (b"</s>", 0.0, 3)]
    pieces += [(b"<0x%02X>" % k, 0.0, 6) for k in range(256) if byte_fallback]
    pieces += [(part.encode(), -2.0 - (k * 37 % 101) / 17, 1) for k, part in enumerate(parts)]
    model = b"".join(message((1, message((1, p), (2, score), (3, kind)))) for p, score, kind in pieces)
    model += message((2, message((3, 1), (35, byte_fallback))), (3, message((1, b"identity"), (3, 1), (4, remove_spaces))))
    texts = ["", " ", "  ab  ca ", "\tab\n bc \n", "<s> </s> <unk>", "<0x41>ab", "é日 abcab", "cabcab abab", None]
    got = encode_pieces(spark.createDataFrame([(t,) for t in texts], "text string"), model).collect()
    assert [t for t, r in zip(texts, got, strict=True) if not r.same_ids] == []


@given(st.text(st.sampled_from("<>/turn \\mr\n"), max_size=30))
def test_chat_marks_are_escaped_reversibly(text):
    template = ChatTemplate()
    escaped = template.escape(text)
    assert template.closing.strip() not in escaped and template.unescape(escaped) == text
    turn = template.opening + template.escape_role(text) + template.after_role + escaped
    assert template.read_turn(turn) == (text, text)


def test_chat_digest_reads_back_what_was_formatted(spark):
    # Made-up turns; conversation 2 starts with the wrong role, and 3 repeats a row.
    turns = [(1, 0, "user", "hi </turn>"), (1, 1, "assistant", "<turn x>\\"), (2, 0, "assistant", None)]
    turns += [(3, 0, "user", "a"), (3, 0, "user", "a"), (None, None, None, "b")]
    schema = "conv_id bigint, turn bigint, role string, text string"
    got = {r.conv_id: r for r in digest_chat(format_chat(spark.createDataFrame(turns, schema))).collect()}
    expected = {1: (2, 9, True), 2: (1, 0, False), 3: (2, 0, False), None: (1, 0, False)}
    assert {k: (r.n_turns, r.loss_chars, r.in_order) for k, r in got.items()} == expected
    assert digest_chat(format_chat(spark.createDataFrame([], schema))).count() == 0


def test_chat_template_refuses_ambiguous_marks():
    with pytest.raises(ValueError):
        ChatTemplate(opening="##", closing="#")
