"""Quality classifier: does a text compress better beside good or beside bad examples?

Two zstandard dictionaries are made of labelled good and bad texts. A text like the good
ones becomes smaller with the good dictionary, and the normalised difference of the two
sizes says which side it resembles. The same is done for the text's letter shapes (every run
of lower-case, upper-case or digit characters as one), which shows layout and decoration in
any language. A logistic curve fitted on other labelled rows turns the differences into a
probability.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import with_fields

_SHAPES = bytes.maketrans(
    bytes(range(65, 91)) + bytes(range(97, 123)) + bytes(range(48, 58)) + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"0" * 10 + b"a" * 128,
)
_RUNS = re.compile(rb"([Aa0])\1+")


def letter_shape(data: bytes) -> bytes:
    """The text with each run of lower-case, upper-case or digit characters as one sign."""
    return _RUNS.sub(rb"\1", data.translate(_SHAPES))


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """Equal shares of all texts, each a stretch from anywhere in its text.

    What short texts leave of their shares goes to the longer ones.
    """
    shares, left = {}, size
    for k, at in enumerate(sorted(range(len(texts)), key=lambda i: len(texts[i]))):
        shares[at] = min(len(texts[at]), left // (len(texts) - k))
        left -= shares[at]
    starts = (zlib.crc32(t) % (len(t) - shares[k] + 1) for k, t in enumerate(texts))
    return b"".join(t[start : start + shares[k]] for k, (t, start) in enumerate(zip(texts, starts, strict=True)))


class _Sizes:
    """Compressed sizes beside the good and the bad examples."""

    def __init__(self, dictionaries: tuple[bytes, ...], chunk: int, level: int) -> None:
        self.chunk = chunk
        self.compressors = []
        for data in dictionaries:
            examples = zstandard.ZstdCompressionDict(data, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            examples.precompute_compress(level)
            self.compressors.append(zstandard.ZstdCompressor(dict_data=examples, write_content_size=False))

    def features(self, text: str) -> list[float]:
        data = text.encode("utf-8", "surrogatepass")
        found = []
        for form, (bad, good) in ((data, self.compressors[:2]), (letter_shape(data), self.compressors[2:])):
            # Chunks keep every part of a long text near the examples.
            parts = [form[k : k + self.chunk] for k in range(0, max(1, len(form)), self.chunk)]
            with_bad = sum(len(bad.compress(p)) for p in parts)
            with_good = sum(len(good.compress(p)) for p in parts)
            found += [
                (with_bad - with_good) / (with_bad + with_good),
                float(np.log(min(with_bad, with_good) / max(1, len(data)))),
            ]
        return [*found, float(np.log1p(len(data)))]


def _fit_logistic(x: np.ndarray, y: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Weights of a logistic regression, the constant last, by Newton's method."""
    a = np.c_[x, np.ones(len(x))]
    w = np.zeros(a.shape[1])
    penalty = ridge * len(y) * np.eye(a.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ w, -30, 30)))
        step = np.linalg.solve((a.T * (p * (1 - p))) @ a + penalty, a.T @ (p - y) + penalty @ w)
        w -= step
        if np.abs(step).max() < 1e-6:
            break
    return w


@dataclass(frozen=True)
class CompressionClassifier:
    """A fitted classifier: four dictionaries and the calibration."""

    dictionaries: tuple[bytes, ...]
    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    chunk: int
    level: int

    def score(self, docs: DataFrame, text: str = "text") -> DataFrame:
        """Each document with `score`, the probability of the good label, and `predicted`, 1 from 0.5 on.

        Whole texts are read. A null text counts as empty, and an empty text has a score as
        well. Equal texts have equal scores. Columns named score or predicted are replaced.
        """
        model = self

        @F.pandas_udf("score double, predicted int")
        def judge(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            sizes = _Sizes(model.dictionaries, model.chunk, model.level)
            for batch in texts:
                x = np.array([sizes.features(t or "") for t in batch]).reshape(len(batch), -1)
                yield model._scores(x)

        return with_fields(docs, judge.asNondeterministic()(F.col(text)), ["score", "predicted"])

    def _scores(self, x: np.ndarray) -> pd.DataFrame:
        z = (x - self.centre) / self.scale @ self.weights[:-1] + self.weights[-1] if len(x) else np.zeros(0)
        p = 1 / (1 + np.exp(-np.clip(z, -30, 30)))
        return pd.DataFrame({"score": p, "predicted": (p >= 0.5).astype("int32")})


def sample_labels(labels: DataFrame, key: str, label: str, per_class: int = 1500) -> DataFrame:
    """At most `per_class` keys of each label 0 and 1, the same on every run: (key, label).

    A key labelled more than once counts once, with its lowest label. Null keys or labels are left out.
    """
    known = (
        labels.where(F.col(key).isNotNull() & F.col(label).isin(0, 1))
        .groupBy(key)
        .agg(F.min(label).alias(label))
    )
    taken = [known.where(F.col(label) == k).orderBy(F.xxhash64(key), key).limit(per_class) for k in (0, 1)]
    return taken[0].unionByName(taken[1])


def fit_classifier(
    examples: DataFrame,
    text: str = "text",
    label: str = "label",
    dictionary_bytes: int = 1 << 17,
    chunk: int = 2048,
    level: int = 3,
) -> CompressionClassifier:
    """Fit on labelled texts (1 good, 0 bad), which come to the driver: pass a bounded sample.

    Half of the texts make the dictionaries and the other half the calibration, since a text
    that lies in a dictionary compresses too well. Texts that begin alike fall in the same half,
    so that copies do not spoil this. Without both labels every score is 0.5.
    """
    rows = sorted({(int(r[1]), (r[0] or "")) for r in examples.select(text, label).collect()})
    halves: list[list[list[str]]] = [[[], []], [[], []]]
    for side, words in rows:
        halves[zlib.crc32(words[:64].encode("utf-8", "surrogatepass")) % 2][side].append(words)
    plain = [[t.encode("utf-8", "surrogatepass") for t in side] for side in halves[0]]
    shaped = [[letter_shape(t) for t in side] for side in plain]
    dictionaries = tuple(_dictionary(side, dictionary_bytes) or b" " * 16 for side in (*plain, *shaped))
    rest = [(t, side) for side in (0, 1) for t in halves[1][side]]
    sizes = _Sizes(dictionaries, chunk, level)
    if len({side for _, side in rest}) < 2:
        width = len(sizes.features(""))
        return CompressionClassifier(
            dictionaries, np.zeros(width), np.ones(width), np.zeros(width + 1), chunk, level
        )
    x = np.array([sizes.features(t) for t, _ in rest])
    centre, scale = x.mean(0), x.std(0) + 1e-9
    weights = _fit_logistic((x - centre) / scale, np.array([side for _, side in rest], float))
    return CompressionClassifier(dictionaries, centre, scale, weights, chunk, level)
