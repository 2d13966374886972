"""Quality rules: text that compresses far better or worse than prose of its length is rejected.

Prose of a given length compresses to a narrow range of sizes. Repetitive text, lists
and decorated text fall below the range; encoded or random text lies above it. The range
depends on the length, so the limits are given at a few lengths and read off between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import with_fields

SPACES = " \t\n\r\x0b\x0c"
SYMBOLS = "#*$%&|<>"

FIELDS = {
    "n_words": "long",
    "word_chars": "long",
    "n_symbols": "long",
    "n_dup_lines": "long",
    "n_repeat_words": "long",
    "compression_ratio": "double",
    "odd_chunks": "double",
    "base_failed": "boolean",
    "kept": "boolean",
}


@dataclass(frozen=True)
class CompressionLimits:
    """Accepted compressed share of a text, by its size in UTF-8 bytes.

    `bands` holds (bytes, lowest share, highest share), read off linearly in the logarithm
    of the size. The values suit running prose at zstandard level 3. Texts above `chunk_bytes`
    are also cut into as few equal chunks of at most that size as cover them, and go when more
    than `odd_share` of the chunks lie outside the band of their size, widened by `chunk_slack`
    because a chunk may be cut anywhere.
    """

    bands: tuple[tuple[int, float, float], ...] = (
        (256, 0.545, 0.95),
        (512, 0.515, 0.80),
        (1024, 0.477, 0.72),
        (2048, 0.450, 0.68),
        (4096, 0.430, 0.66),
        (8192, 0.413, 0.64),
        (16384, 0.400, 0.62),
        (32768, 0.385, 0.61),
        (131072, 0.350, 0.60),
    )
    chunk_bytes: int = 4096
    chunk_slack: float = 0.02
    odd_share: float = 0.5
    level: int = 3

    def band(self, size: int | np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        at, low, high = (np.array(x, float) for x in zip(*self.bands, strict=True))
        x = np.log(np.maximum(size, 1))
        return np.interp(x, np.log(at), low), np.interp(x, np.log(at), high)


def repeated_words(words: list[bytes]) -> int:
    """Words covered by a three-word window that occurs at least twice, first occurrence included."""
    if len(words) < 4:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], np.int64)
    _, pairs = np.unique(ids[:-2] * len(seen) + ids[1:-1], return_inverse=True)
    _, at, counts = np.unique(pairs * len(seen) + ids[2:], return_inverse=True, return_counts=True)
    again = counts[at] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


def repeated_lines(text: str) -> int:
    """Lines with a word that equal an earlier line."""
    seen: set[str] = set()
    again = 0
    for line in text.split("\n"):
        if line in seen:
            again += 1
        elif line.strip(SPACES):
            seen.add(line)
    return again


def _judge(text: str, limits: CompressionLimits, compressor: zstandard.ZstdCompressor) -> tuple:
    data = text.encode("utf-8", "surrogatepass")
    words = data.split()  # on bytes this splits at exactly the six characters of SPACES
    n_repeat = repeated_words(words)
    failed = len(words) < 50 or 100 * n_repeat > 50 * len(words)
    ratio = len(compressor.compress(data)) / max(1, len(data))
    low, high = limits.band(len(data))
    odd = 0.0
    if len(data) > limits.chunk_bytes:
        n = -(-len(data) // limits.chunk_bytes)
        edges = [len(data) * k // n for k in range(n + 1)]
        sizes = np.diff(edges)
        shares = np.array([len(compressor.compress(data[a:b])) for a, b in pairwise(edges)]) / sizes
        chunk_low, chunk_high = limits.band(sizes)
        odd = float(((shares < chunk_low - limits.chunk_slack) | (shares > chunk_high + limits.chunk_slack)).mean())
    kept = not failed and bool(low <= ratio <= high) and odd <= limits.odd_share
    return (
        len(words),
        len(text) - sum(map(text.count, SPACES)),
        sum(map(text.count, SYMBOLS)),
        repeated_lines(text),
        n_repeat,
        ratio,
        odd,
        failed,
        kept,
    )


def judge_quality(docs: DataFrame, text: str = "text", limits: CompressionLimits | None = None) -> DataFrame:
    """Each document with its text statistics and the verdict `kept`.

    `base_failed` marks texts of under 50 words and texts of which over half the words lie in
    repeated three-word windows; such texts are never kept. The others are kept if their
    compressed share lies within the limits, as a whole and in most of their chunks.

    Whole texts are read, whatever their length. A null or empty text has no words and is
    not kept. Repeated rows are judged each for itself. Columns named like a result column
    are replaced; all others pass through.
    """
    chosen = limits or CompressionLimits()

    @F.pandas_udf(", ".join(f"{name} {kind}" for name, kind in FIELDS.items()))
    def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        compressor = zstandard.ZstdCompressor(level=chosen.level)
        for batch in texts:
            yield pd.DataFrame([_judge(t or "", chosen, compressor) for t in batch], columns=list(FIELDS))

    return with_fields(docs, judge.asNondeterministic()(F.col(text)), list(FIELDS))
