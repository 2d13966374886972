"""Packing token sequences: windows filled by combinations of lengths found by least squares.

Documents longer than the window are cut, and their full windows stand alone. What remains of
each document has a length below the window. All combinations of up to four lengths that fill
a window are enumerated; non-negative least squares finds how often to use each so that
together they match the histogram of lengths; the counts are rounded down and carried out. The
documents left over are cut to fill the gaps and then laid end to end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.subwords import shared_encoder
from tidemark.llm.token_store import texts_in_parts

PIECES = [
    ("doc_id", "bigint", pa.int64()),
    ("start", "bigint", pa.int64()),
    ("length", "bigint", pa.int64()),
    ("doc_tokens", "bigint", pa.int64()),
    ("sequence_id", "bigint", pa.int64()),
    ("offset", "bigint", pa.int64()),
    ("ids", "binary", pa.binary()),
]

#: Length classes per window; a class holds lengths up to its multiple of window / CLASSES.
CLASSES = 32
DEPTH = 4


def combinations(total: int = CLASSES, depth: int = DEPTH) -> np.ndarray:
    """One column per way to write `total` as a sum of 1 to `depth` classes, rows counting each class."""

    def parts(left: int, count: int, least: int) -> Iterator[list[int]]:
        if count == 1:
            yield [left]
            return
        for first in range(least, left // count + 1):
            for rest in parts(left - first, count - 1, first):
                yield [first, *rest]

    found = [p for count in range(1, depth + 1) for p in parts(total, count, 1)]
    return np.array([np.bincount(p, minlength=total + 1)[1:] for p in found], float).T


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """x >= 0 that minimises |a x - b|, by the active-set method."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    tolerance = 1e-9 * max(1.0, float(np.abs(b).sum()))
    for _ in range(3 * a.shape[0]):
        gain = a.T @ (b - a @ x)
        gain[used] = -np.inf
        best = int(np.argmax(gain))
        if gain[best] <= tolerance:
            break
        used[best] = True
        while True:
            trial = np.zeros(len(x))
            trial[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            low = used & (trial <= 1e-12)
            if not low.any():
                x = trial
                break
            step = np.min(x[low] / (x[low] - trial[low] + 1e-300))
            x = x + max(0.0, step) * (trial - x)
            used &= x > 1e-12
            x[~used] = 0.0
            if not used.any():
                break
    return x


#: A piece of a document: its number in the list of documents, first id, number of ids.
Piece = tuple[int, int, int]


def pack_lengths(lengths: list[int], window: int, ways: np.ndarray) -> tuple[list[list[Piece]], list[Piece]]:
    """Full sequences of exactly `window` ids, and the pieces of under one window that are left.

    `ways` are the combinations of length classes that fill a window.
    """
    sequences: list[list[Piece]] = []
    classes: list[list[Piece]] = [[] for _ in range(CLASSES)]
    for doc, length in enumerate(lengths):
        whole = length // window * window
        sequences += [[(doc, at, window)] for at in range(0, whole, window)]
        if length > whole:
            classes[-(-(length - whole) * CLASSES // window) - 1].append((doc, whole, length - whole))

    planned: list[list[Piece]] = []
    counts = np.floor(nonnegative_least_squares(ways, np.array([len(c) for c in classes], float)) + 1e-6).astype(int)
    for way in np.argsort(-counts, kind="stable"):
        needed = [(k, int(n)) for k, n in enumerate(ways[:, way]) if n]
        for _ in range(min([counts[way], *(len(classes[k]) // n for k, n in needed)])):
            planned.append([classes[k].pop() for k, n in needed for _ in range(n)])

    rest = [piece for pieces in classes for piece in pieces]
    gap = sum(window - sum(p[2] for p in s) for s in planned)
    spare = sum(p[2] for p in rest)
    while gap > spare:  # too little is left to fill every gap, so some sequences are taken apart again
        broken = planned.pop()
        held = sum(p[2] for p in broken)
        gap, spare = gap - (window - held), spare + held
        rest += broken

    def fill(sequence: list[Piece]) -> None:
        free = window - sum(p[2] for p in sequence)
        while free and rest:
            doc, at, length = rest.pop()
            if length > free:
                rest.append((doc, at + free, length - free))
            sequence.append((doc, at, min(length, free)))
            free -= min(length, free)

    for sequence in planned:
        fill(sequence)
    spare = sum(p[2] for p in rest)
    for _ in range(spare // window):
        fill(last := [])
        planned.append(last)
    return sequences + planned, rest


def powers_of_two(pieces: list[Piece]) -> list[list[Piece]]:
    """The last pieces of a task as sequences whose lengths are powers of two, so that none needs padding."""
    left, total = list(pieces), sum(p[2] for p in pieces)
    sequences = []
    while total:
        free = 1 << (total.bit_length() - 1)
        total -= free
        sequences.append([])
        while free:
            doc, at, length = left.pop()
            if length > free:
                left.append((doc, at + free, length - free))
            sequences[-1].append((doc, at, min(length, free)))
            free -= min(length, free)
    return sequences


def pack_documents(
    docs: DataFrame,
    pipeline: str,
    key: str = "doc_id",
    text: str = "text",
    end_id: int = 1,
    window: int = 2048,
    block_ids: int = 4_000_000,
) -> DataFrame:
    """Pieces of all documents, packed into sequences of `window` ids.

    Each whole text is encoded and followed by `end_id`; a null text counts as empty. Every id
    lies in exactly one piece: `length` ids of document `doc_id` from its id `start` on, lying at
    `offset` of sequence `sequence_id`; `doc_tokens` counts the document's ids, and `ids` holds
    the piece's own as little-endian unsigned 32-bit integers.

    A task packs about `block_ids` ids at a time and carries what is left over to the next block.
    Its last sequences have lengths that are powers of two, so no sequence needs padding.
    Repeated keys are packed each for itself. `pipeline` is the content of a tokenizers JSON file.
    """
    if window % CLASSES:
        raise ValueError(f"the window must be a multiple of {CLASSES}")
    ways = combinations()
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(pipeline)
        sequence = TaskContext.get().partitionId() << 40
        # A document waiting to be packed: key, ids before those held, ids of the whole document, ids held.
        waiting: list[tuple] = []

        def rows(sequences: list[list[Piece]]) -> Iterator[pa.RecordBatch]:
            nonlocal sequence
            found = []
            for pieces in sequences:
                offset = 0
                for doc, at, length in pieces:
                    name, before, total, ids = waiting[doc]
                    found.append((name, before + at, length, total, sequence, offset, ids[4 * at : 4 * (at + length)]))
                    offset += length
                sequence += 1
            for k in range(0, len(found), 2000):
                columns = zip(*found[k : k + 2000], strict=True)
                arrays = [pa.array(c, kind) for c, (_, _, kind) in zip(columns, PIECES, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, [name for name, _, _ in PIECES])

        held = 0
        for keys, texts in texts_in_parts(batches):
            for name, ids in zip(keys, encoder.encode(texts), strict=True):
                waiting.append((name, 0, len(ids) // 4 + 1, ids + end))
                held += waiting[-1][2]
            if held >= block_ids:
                sequences, rest = pack_lengths([len(w[3]) // 4 for w in waiting], window, ways)
                yield from rows(sequences)
                parts = [(waiting[doc], at, length) for doc, at, length in rest]
                waiting = [(w[0], w[1] + at, w[2], w[3][4 * at : 4 * (at + n)]) for w, at, n in parts]
                held = sum(len(w[3]) // 4 for w in waiting)
        sequences, rest = pack_lengths([len(w[3]) // 4 for w in waiting], window, ways)
        yield from rows(sequences + powers_of_two(rest))

    chosen = docs.select(F.col(key).cast("long").alias("doc_id"), F.col(text).alias("text"))
    return chosen.mapInArrow(pack, ", ".join(f"{name} {kind}" for name, kind, _ in PIECES))
