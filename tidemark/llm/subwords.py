"""Fast subword encoding: each distinct word is encoded once and remembered."""

from __future__ import annotations

import os
import re
from collections.abc import Iterable
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer


class WordIds(NamedTuple):
    """Ids of a list of words, laid end to end, and where those of each word end."""

    ids: np.ndarray
    ends: np.ndarray

    def of(self, words: np.ndarray) -> WordIds:
        """Ids of the words at these places of the list, in this order."""
        begins = np.concatenate([[0], self.ends[:-1]])[words] if len(words) else words
        sizes = self.ends[words] - begins
        ends = np.cumsum(sizes)
        return WordIds(self.ids[np.repeat(begins - (ends - sizes), sizes) + np.arange(sizes.sum())], ends)

    def and_then(self, more: WordIds) -> WordIds:
        return WordIds(np.concatenate([self.ids, more.ids]), np.concatenate([self.ends, more.ends + len(self.ids)]))


NO_WORDS = WordIds(np.empty(0, "<u4"), np.empty(0, np.int64))


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """What lies between the spaces of texts: the distinct words, as each one's place among them, and how many a text has.

    Returns places, numbers and distinct words; a null text has none.
    """
    split = pc.split_pattern(texts, " ")
    words = split.flatten().dictionary_encode()
    return words.indices.to_numpy(), pc.fill_null(pc.list_value_length(split), 0).to_numpy().astype(np.int64), words.dictionary


class WordEncoder:
    """Encodes whole texts with a tokenizers pipeline that never joins text across a space.

    Byte-level and word-level BPE pipelines split a text before every space that ends a run of
    white space, so the ids of a text are those of its space-separated words put together.
    They also split between letters and punctuation. Texts repeat many of their words, and each is
    encoded once. Texts with a space inside a longer run of white space, or at the end of one,
    are encoded as a whole instead.
    """

    INNER_SPACE = re.compile(r"\s \s|\s \Z")
    PUNCTUATED = re.compile(r"([^\W\d_]+)([!-/:-@[-`{-~]+)")

    def __init__(self, pipeline: str, most_words: int = 1_000_000) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on every core already
        self.tokenizer = Tokenizer.from_str(pipeline)
        self.tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
        self.most_words = most_words
        self.place: dict[str, int] = {}
        self.known = NO_WORDS
        names = self.tokenizer.get_vocab()
        self.opens, self.closes = np.zeros((2, max(names.values(), default=0) + 1), bool)
        self.opens[[k for name, k in names.items() if name.startswith("Ġ")]] = True
        self.closes[[k for name, k in names.items() if name.endswith("</w>")]] = True

    def _encode(self, texts: list[str]) -> WordIds:
        found = [np.empty(0, "<u4")]
        for k in range(0, len(texts), 500):  # the library's results take far more memory than their ids
            part = self.tokenizer.encode_batch_fast(texts[k : k + 500], add_special_tokens=False)
            found += [np.array(e.ids, "<u4") for e in part]
        return WordIds(np.concatenate(found), np.cumsum([len(ids) for ids in found[1:]], dtype=np.int64))

    def _encode_letters(self, words: list[str]) -> WordIds:
        """Ids of words of letters after a space: many in one text, cut where an id opens or closes a word."""
        ids = self._encode([" " + " ".join(words[k : k + 100]) for k in range(0, len(words), 100)]).ids
        for ends in (np.append(np.flatnonzero(self.opens[ids])[1:], len(ids)), np.flatnonzero(self.closes[ids]) + 1):
            if len(ends) == len(words):
                return WordIds(ids, ends)
        return self._encode([" " + w for w in words])

    def _remember(self, words: list[str], ids: WordIds) -> None:
        self.place.update(zip(words, range(len(self.place), len(self.place) + len(words)), strict=True))
        self.known = self.known.and_then(ids)

    def _places(self, words: Iterable[str]) -> np.ndarray:
        return np.fromiter(map(self.place.__getitem__, words), np.int64)

    def after_space(self, words: pa.Array) -> WordIds:
        """Ids of these distinct words, each as it is encoded after a space."""
        if len(self.place) > self.most_words:
            self.place, self.known = {}, NO_WORDS
        asked = words.to_numpy(zero_copy_only=False).tolist()
        new = [w for w in asked if w not in self.place]
        letters, punctuated, others = {w for w in new if w.isalpha()}, [], []
        for word in new:
            if word not in letters:
                parts = self.PUNCTUATED.fullmatch(word)
                if parts and parts[1].isalpha():
                    punctuated.append(parts.groups())
                else:
                    others.append(word)
        letters.update(w for w, _ in punctuated if w not in self.place)
        self._remember(list(letters), self._encode_letters(list(letters)))
        self._remember(others, self._encode([" " + w for w in others]))
        marks = {mark: k for k, mark in enumerate({m for _, m in punctuated})}
        both = np.empty(2 * len(punctuated), np.int64)
        both[::2] = self._places(w for w, _ in punctuated)
        both[1::2] = [len(self.place) + marks[m] for _, m in punctuated]
        ids, ends = self.known.and_then(self._encode(list(marks))).of(both)
        self._remember([w + m for w, m in punctuated], WordIds(ids, ends[1::2]))
        return self.known.of(self._places(asked))

    def encode(self, texts: list[str]) -> list[bytes]:
        """Ids of each text as little-endian unsigned 32-bit integers."""
        split = [(t, "", "") if self.INNER_SPACE.search(t) else t.partition(" ") for t in texts]
        places, numbers, words = split_words(pa.array([rest if space else None for _, space, rest in split], pa.string()))
        ids, ends = self.after_space(words).of(places)
        ends = np.concatenate([[0], ends])[np.concatenate([[0], np.cumsum(numbers)])] * 4
        first = self._encode([start for start, _, _ in split])
        firsts = np.concatenate([[0], first.ends]) * 4
        head, tail = first.ids.tobytes(), ids.tobytes()
        return [
            head[a:b] + tail[c:d] for a, b, c, d in zip(firsts[:-1], firsts[1:], ends[:-1], ends[1:], strict=True)
        ]


@lru_cache(maxsize=1)
def shared_encoder(pipeline: str) -> WordEncoder:
    """The encoder of this process: a Python worker runs one task after another, and remembers the words of all."""
    return WordEncoder(pipeline)


def read_pipeline(path: str) -> str:
    """Content of a tokenizers JSON file, to be sent along to the executors."""
    with open(path, encoding="utf-8") as file:
        return file.read()
