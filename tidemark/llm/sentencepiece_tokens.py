"""SentencePiece models run by the tokenizers library.

The model's protobuf is parsed here and rebuilt as a tokenizers pipeline: the same character
normalisation, the metaspace mark for spaces, the same pieces and scores (unigram) or merge
order (BPE), and bytes for characters without a piece.
"""

from __future__ import annotations

import os
import struct
from collections.abc import Iterator
from dataclasses import dataclass
from operator import eq

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from tidemark.llm.columns import with_fields

SPACE = "▁"
UNIGRAM, BPE = 1, 2
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, BYTE = 1, 2, 3, 4, 6

#: Characters encoded at a time. An encoding takes some hundred bytes a character until its ids are read.
PORTION = 1 << 18
RESULTS = ["ids", "same_ids", "round_trip"]


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and raw values of a protobuf message."""

    def varint(at: int) -> tuple[int, int]:
        value = shift = 0
        while True:
            byte = data[at]
            value |= (byte & 127) << shift
            at, shift = at + 1, shift + 7
            if byte < 128:
                return value, at

    at = 0
    while at < len(data):
        key, at = varint(at)
        kind = key & 7
        if kind == 0:
            value, at = varint(at)
        else:
            size, at = varint(at) if kind == 2 else ({1: 8, 5: 4}[kind], at)
            value, at = data[at : at + size], at + size
        yield key >> 3, value


@dataclass(frozen=True)
class SentencePieceModel:
    """What a model file says about its pieces and its normalisation."""

    pieces: tuple[tuple[str, float, int], ...]
    kind: int
    byte_fallback: bool
    charsmap: bytes
    add_prefix: bool
    remove_extra_spaces: bool

    @classmethod
    def parse(cls, data: bytes) -> SentencePieceModel:
        pieces, trainer, normaliser = [], {}, {}
        for field, value in _fields(data):
            if field == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece[2])[0] if 2 in piece else 0.0
                pieces.append((piece[1].decode(), score, piece.get(3, NORMAL)))
            elif field == 2:
                trainer = dict(_fields(value))
            elif field == 3:
                normaliser = dict(_fields(value))
        return cls(
            tuple(pieces),
            trainer.get(3, UNIGRAM),
            bool(trainer.get(35, 0)),
            normaliser.get(2, b""),
            bool(normaliser.get(3, 1)),
            bool(normaliser.get(4, 1)),
        )

    def _merges(self) -> list[tuple[str, str]]:
        """Every way to build a piece of two others, best piece first."""
        rank = {piece: k for k, (piece, _, _) in enumerate(self.pieces)}
        merges = []
        for piece, score, kind in self.pieces:
            if kind in (NORMAL, USER_DEFINED):
                pairs = [(piece[:k], piece[k:]) for k in range(1, len(piece))]
                pairs = [(a, b) for a, b in pairs if a in rank and b in rank]
                merges += [(-score, rank[piece], rank[a], rank[b], a, b) for a, b in pairs]
        return [m[4:] for m in sorted(merges)]

    def tokenizer(self) -> Tokenizer:
        """The same encoding as a tokenizers pipeline."""
        unknown = next((k for k, p in enumerate(self.pieces) if p[2] == UNKNOWN), 0)
        if self.kind == UNIGRAM:
            # No normalised text holds a space, so a piece named with one is never found in a text.
            hidden = (UNKNOWN, CONTROL)
            scored = [(f" {piece}" if kind in hidden else piece, score) for piece, score, kind in self.pieces]
            model = models.Unigram(scored, unk_id=unknown, byte_fallback=self.byte_fallback)
        elif self.kind == BPE:
            model = models.BPE(
                {piece: k for k, (piece, _, _) in enumerate(self.pieces)},
                self._merges(),
                unk_token=self.pieces[unknown][0],
                fuse_unk=True,
                byte_fallback=self.byte_fallback,
            )
        else:
            raise ValueError(f"model type {self.kind} is neither unigram nor BPE")
        built = Tokenizer(model)
        steps = [normalizers.Precompiled(self.charsmap)] if self.charsmap else []
        if self.remove_extra_spaces:
            steps += [normalizers.Replace(Regex(r"\A +| +\z"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
        steps += [normalizers.Prepend(SPACE)] if self.add_prefix else []
        built.normalizer = normalizers.Sequence([*steps, normalizers.Replace(" ", SPACE)])
        if self.kind == UNIGRAM and self.byte_fallback:
            # The name of a byte piece, written in a text, is ordinary text.
            built.pre_tokenizer = pre_tokenizers.Split(Regex("<(?=0x[0-9A-F]{2}>)"), "isolated")
        strip = [decoders.Strip(" ", 1, 0)] if self.add_prefix else []
        built.decoder = decoders.Sequence([decoders.Replace(SPACE, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
        own = [p for p, _, kind in self.pieces if kind == USER_DEFINED]
        built.add_tokens([AddedToken(p, normalized=False) for p in own])
        return built


    def piece_bytes(self) -> list[bytes]:
        """What each id adds to a decoded text, as UTF-8."""

        def written(piece: str, kind: int) -> bytes:
            if kind == BYTE:
                return bytes([int(piece[3:5], 16)])
            return {UNKNOWN: " ⁇ ", CONTROL: ""}.get(kind, piece.replace(SPACE, " ")).encode()

        return [written(piece, kind) for piece, _, kind in self.pieces]


def _threads(count: int) -> None:
    """Let the tokenizers library use `count` threads in this process."""
    os.environ["TOKENIZERS_PARALLELISM"] = str(count > 1).lower()
    os.environ["RAYON_NUM_THREADS"] = str(count)


def _portions(texts: list[str]) -> Iterator[list[str]]:
    """The texts in order, in lists of about PORTION characters; a longer text stands alone."""
    held, size = [], 0
    for text in texts:
        if held and size + len(text) > PORTION:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def encode_pieces(docs: DataFrame, model: bytes, text: str = "text", threads: int = 2) -> DataFrame:
    """Each document with its piece ids, checked in the same pass.

    * `ids`: the piece ids, without begin or end marks.
    * `same_ids`: whether SentencePiece gives the same ids.
    * `round_trip`: whether decoding the ids gives the text back.

    `model` is the content of a SentencePiece model file, unigram or BPE. Whole texts are
    encoded, several at a time on `threads` threads. Both encoders see every text, so
    `same_ids` proves the rebuilt pipeline on the data at hand. It is false where a unigram
    model has two equally likely ways to cut a text and SentencePiece, which adds up scores
    in single precision, takes the other one. A null text counts as empty and has no ids.
    Columns named like a result column are replaced.
    """
    parsed = SentencePieceModel.parse(model)
    pipeline, pieces, prefix = parsed.tokenizer().to_str(), parsed.piece_bytes(), b" " * parsed.add_prefix

    @F.arrow_udf("struct<ids: array<int>, same_ids: boolean, round_trip: boolean>")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        import sentencepiece

        _threads(threads)
        tokenizer = Tokenizer.from_str(pipeline)
        original = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            values, ends, same, whole = [np.zeros(0, np.int32)], [0], [], []
            for texts in _portions([t or "" for t in batch.to_pylist()]):
                found = [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
                same += map(eq, found, original.encode(texts, num_threads=threads))
                for text, ids in zip(texts, found, strict=True):
                    written = b"".join(map(pieces.__getitem__, ids))
                    whole.append(written.removeprefix(prefix) == text.encode("utf-8", "surrogatepass"))
                    values.append(np.array(ids, np.int32))
                    ends.append(ends[-1] + len(ids))
            ids = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(values)))
            yield pa.StructArray.from_arrays([ids, pa.array(same, pa.bool_()), pa.array(whole, pa.bool_())], RESULTS)

    return with_fields(docs, encode.asNondeterministic()(F.col(text)), RESULTS)


def decode_pieces(encoded: DataFrame, model: bytes, ids: str = "ids", threads: int = 2) -> DataFrame:
    """Each row with `decoded`, the text of its piece ids; null ids give an empty text.

    A metaspace mark that stood in the original text comes back as a space, as in SentencePiece.
    """
    pipeline = SentencePieceModel.parse(model).tokenizer().to_str()

    @F.pandas_udf("decoded string")
    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        _threads(threads)
        tokenizer = Tokenizer.from_str(pipeline)
        for batch in batches:
            rows = [[] if row is None else row.tolist() for row in batch]
            yield pd.DataFrame({"decoded": tokenizer.decode_batch(rows, skip_special_tokens=False)})

    return with_fields(encoded, decode.asNondeterministic()(F.col(ids)), ["decoded"])
