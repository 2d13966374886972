"""Near-duplicate documents by weighted MinHash signatures of their word shingles.

A document is the multiset of its five-word shingles. Darts are thrown at every shingle by
hashing: each occurrence is a region of its own, hit at hashed times. Every dart falls on one
of the signature's coordinates, and the earliest dart on a coordinate is kept. Two documents
agree on a coordinate with a probability equal to their weighted Jaccard similarity, and the
cost is one hash per shingle plus the darts thrown, not one per shingle and coordinate.

Documents meet if they agree on a whole band of coordinates. Each is first compared exactly with
two of those it meets, which joins groups of copies however large they are. Then all pairs that
meet and are not in one class yet are looked at in blocks, and compared exactly if their
signatures agree often enough. A block gives no more links than it takes to join its documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DoubleType

from tidemark.llm.components import component_ids
from tidemark.llm.scratch import saved

SHINGLE_WORDS = 5


@dataclass(frozen=True)
class Banding:
    """Signature of `bands` times `rows` coordinates; documents meet if they agree on a whole band.

    With 24 bands of 6, two documents of similarity 0.8 meet with a probability of 0.999.
    """

    bands: int = 24
    rows: int = 6


def _mix(x: np.ndarray) -> np.ndarray:
    """Well spread 64-bit hash of 64-bit integers."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        if len(self) > 500_000:
            self.clear()
        self[word] = found = xxhash.xxh3_64_intdigest(word)
        return found


def shingle_units(words: list[bytes], known: WordHashes) -> np.ndarray:
    """One hash for each occurrence of each five-word shingle, sorted; shorter texts are one shingle.

    The second occurrence of a shingle has another hash than the first, and so on, so that
    comparing these sets compares the multisets of shingles. `known` remembers word hashes.
    """
    if not words:
        return np.zeros(0, np.uint64)
    hashes = np.array([known[w] for w in words], np.uint64)
    count = max(1, len(words) - SHINGLE_WORDS + 1)
    mixed = np.zeros(count, np.uint64)
    for k in range(min(SHINGLE_WORDS, len(words))):
        mixed = _mix(mixed * np.uint64(3) + hashes[k : k + count] + np.uint64(k + 1))
    mixed.sort()
    start = np.r_[True, mixed[1:] != mixed[:-1]]
    occurrence = np.arange(count) - np.maximum.accumulate(np.where(start, np.arange(count), 0))
    return np.sort(np.where(occurrence == 0, mixed, _mix(mixed + occurrence.astype(np.uint64))))


def dart_signatures(units: list[np.ndarray], size: int) -> np.ndarray:
    """A row of `size` coordinates for each document, from the hashes of its shingle occurrences.

    The darts at a unit come at the times of a Poisson process, drawn one after the other from
    its hash. Only darts before a limit are drawn, set so that they cover all coordinates of most
    documents; for the others the limit is doubled. Earlier darts stay the same under any limit,
    so the limit does not affect the result.
    """
    signatures = np.zeros((len(units), size), np.uint64)
    weights = np.array([len(u) for u in units])
    waiting = np.flatnonzero(weights)
    darts = size * (np.log(size) + 4.0)
    while len(waiting):
        limit = darts / weights[waiting]
        owner = np.repeat(np.arange(len(waiting)), weights[waiting])
        seed = np.concatenate([units[k] for k in waiting])
        time = np.zeros(len(seed))
        found = []
        while len(seed):
            seed = _mix(seed + np.uint64(0x9E3779B97F4A7C15))
            time = time - np.log(((seed >> np.uint64(11)).astype(float) + 0.5) * 2.0**-53)
            hit = time < limit[owner]
            owner, seed, time = owner[hit], seed[hit], time[hit]
            found.append((owner, seed, time))
        at, dart, when = (np.concatenate(c) for c in zip(*found, strict=True))
        mark = _mix(dart ^ np.uint64(0xD6E8FEB86659FD93))
        cell = at * size + (mark % np.uint64(size)).astype(np.int64)
        last_first = np.argsort(-when, kind="stable")  # the earliest dart on a cell is written last
        kept, hit = np.zeros(len(waiting) * size, np.uint64), np.zeros(len(waiting) * size, bool)
        kept[cell[last_first]] = mark[last_first]
        hit[cell] = True
        full = hit.reshape(-1, size).all(1)
        signatures[waiting[full]] = kept.reshape(-1, size)[full]
        waiting, darts = waiting[~full], 2 * darts
    return signatures


def _band_keys(signatures: np.ndarray, banding: Banding) -> np.ndarray:
    parts = signatures.reshape(len(signatures), banding.bands, banding.rows)
    keys = np.broadcast_to(np.arange(banding.bands, dtype=np.uint64), parts.shape[:2]).copy()
    for k in range(banding.rows):
        keys = _mix(keys * np.uint64(3) + parts[:, :, k])
    return keys.view(np.int64)


def _split(text: str | None) -> list[bytes]:
    return (text or "").encode("utf-8", "surrogatepass").split()


def _sketches(docs: DataFrame, banding: Banding) -> DataFrame:
    """Per document its content hash (null without words), band keys and signature, a byte per coordinate."""

    @F.pandas_udf("content string, bands array<bigint>, signature binary")
    def sketch(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known = WordHashes()
        for batch in batches:
            content, bands, short = [], [], []
            for start in range(0, len(batch), 500):
                texts = [_split(t) for t in batch.iloc[start : start + 500]]
                content += [xxhash.xxh3_128_hexdigest(b" ".join(words)) if words else None for words in texts]
                signatures = dart_signatures([shingle_units(w, known) for w in texts], banding.bands * banding.rows)
                bands += list(_band_keys(signatures, banding))
                short += [row.tobytes() for row in (signatures >> np.uint64(56)).astype(np.uint8)]
            columns = {"content": content, "bands": bands, "signature": short}
            yield pd.DataFrame({name: pd.Series(values, dtype=object) for name, values in columns.items()})

    return docs.withColumn("s", sketch.asNondeterministic()("text")).select("doc_id", "s.*")


#: Bits of the filter that tells which texts are needed again: 8 MB, whatever the number of documents.
FILTER_BITS = 2**26


def _shingles_of(docs: DataFrame, wanted: DataFrame) -> DataFrame:
    """Shingle hashes of the wanted documents, and of a few others that share a bit with one: doc_id, units.

    The filter has a fixed size. It spares the others' texts a shuffle; no wanted document is missed.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(FILTER_BITS))
    bit = F.expr("shiftleft(1L, int(slot % 64))")
    words = wanted.select(slot.alias("slot")).groupBy(F.floor(F.col("slot") / 64).alias("word")).agg(F.bit_or(bit).alias("bits"))
    found = words.toPandas()
    bits = np.zeros(FILTER_BITS // 64, np.int64)
    bits[found["word"].to_numpy(np.int64)] = found["bits"].to_numpy(np.int64)
    known_bits = docs.sparkSession.sparkContext.broadcast(bits)

    @F.pandas_udf(BinaryType())
    def units(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        known = WordHashes()
        for slots, texts in batches:
            at = slots.to_numpy(np.int64)
            needed = (known_bits.value[at // 64] >> (at % 64)) & 1
            # Half of each hash is enough to compare two documents.
            yield pd.Series(
                [
                    np.unique((shingle_units(_split(t), known) >> np.uint64(32)).astype("<u4")).tobytes() if n else None
                    for n, t in zip(needed, texts, strict=True)
                ],
                dtype=object,
            )

    found_units = docs.where("doc_id is not null").select("doc_id", units.asNondeterministic()(slot, "text").alias("units"))
    return saved(found_units.where("units is not null"), "units").dropDuplicates(["doc_id"])


def _share(x: np.ndarray, y: np.ndarray) -> float:
    """Similarity of two documents, given as sorted shingle hashes."""
    both = len(np.intersect1d(x, y, assume_unique=True))
    return both / max(1, len(x) + len(y) - both)


@F.pandas_udf(DoubleType())
def _similarity(left: pd.Series, right: pd.Series) -> pd.Series:
    found = [_share(np.frombuffer(a, "<u4"), np.frombuffer(b, "<u4")) for a, b in zip(left, right, strict=True)]
    return pd.Series(found, dtype=float)


TILES = "tile bigint, band bigint, first bigint, last bigint, ids binary, classes binary, signatures binary, sizes binary, units binary"
#: A tile ends when its shingles take this many bytes, so that long documents make small tiles.
TILE_BYTES = 8_000_000


class Tile:
    """Documents that share a band: ids, classes, signatures and shingles."""

    def __init__(self, ids: bytes, classes: bytes, signatures: bytes, sizes: bytes, units: bytes):
        self.ids, self.classes = np.frombuffer(ids, np.int64), np.frombuffer(classes, np.int64)
        self.signatures = np.frombuffer(signatures, np.uint8).reshape(len(self.ids), -1)
        self.units = np.split(np.frombuffer(units, "<u4"), np.cumsum(np.frombuffer(sizes, np.int64))[:-1])


def joining_links(a: Tile, b: Tile, agree: int, least: float) -> Iterator[tuple[int, int]]:
    """Links between documents of two tiles, as many as it takes to join all that links join.

    Pairs are compared unless their documents are in one class, or have come into one, or their
    signatures agree on fewer than `agree` coordinates.
    """
    of_a, of_b = a.classes.copy(), b.classes.copy()
    for row, signature in enumerate(a.signatures):
        shared = np.count_nonzero(b.signatures == signature, axis=1)
        near = np.flatnonzero((shared >= agree) & (of_b != of_a[row]))
        for other in near[np.argsort(-shared[near], kind="stable")]:
            if of_b[other] != of_a[row] and _share(a.units[row], b.units[other]) >= least:
                yield int(a.ids[row]), int(b.ids[other])
                joined, kept = of_b[other], of_a[row]
                of_a[of_a == joined], of_b[of_b == joined] = kept, kept


def _links_between_classes(members: DataFrame, agree: int, least: float, tile: int = 1024) -> DataFrame:
    """Links that join documents of one band but of different classes: a, b.

    `members` has band, class_id, doc_id, signature and units. Bands are cut into tiles of at most
    `tile` members, sorted by class, so that a large band is spread over tasks and tiles of one
    class are skipped.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[tuple] = []
        size = 0

        def whole() -> pa.RecordBatch:
            bands, classes, ids, signatures, units = zip(*held, strict=True)
            packed = [np.array(x, np.int64).tobytes() for x in (ids, classes)]
            name = xxhash.xxh3_64_intdigest(packed[0], bands[0] & 0xFFFFFFFF) >> 1
            sizes = np.array([len(u) // 4 for u in units], np.int64).tobytes()
            row = (name, bands[0], classes[0], classes[-1], *packed, b"".join(signatures), sizes, b"".join(units))
            return pa.RecordBatch.from_pylist([dict(zip([f.split()[0] for f in TILES.split(", ")], row, strict=True))])

        for batch in batches:
            for start in range(0, batch.num_rows, 100):
                for row in zip(*(c.to_pylist() for c in batch.slice(start, 100).columns), strict=True):
                    if held and (row[0] != held[0][0] or len(held) == tile or size > TILE_BYTES):
                        yield whole()
                        held, size = [], 0
                    held.append(row)
                    size += len(row[-1])
        if held:
            yield whole()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                values = [c[k].as_py() for c in batch.columns]
                half = len(values) // 2
                links = list(joining_links(Tile(*values[:half]), Tile(*values[half:]), agree, least))
                if links:
                    yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*links, strict=True)], ["a", "b"])

    order = ["band", "class_id", "doc_id"]
    ordered = members.select(*order, "signature", "units").repartitionByRange(*order).sortWithinPartitions(*order)
    tiles = saved(ordered.mapInArrow(cut, TILES), "band-tiles")
    left, right = (
        tiles.select("band", *[F.col(c).alias(f"{c}_{side}") for c in tiles.columns if c != "band"]) for side in "ab"
    )
    one_class = (F.col("first_a") == F.col("last_a")) & (F.col("first_b") == F.col("last_b")) & (F.col("first_a") == F.col("first_b"))
    work = left.join(right, "band").where((F.col("tile_a") <= F.col("tile_b")) & ~one_class)
    columns = [f"{c}_{side}" for side in "ab" for c in ("ids", "classes", "signatures", "sizes", "units")]
    return work.select(columns).mapInArrow(compare, "a bigint, b bigint")


def near_duplicate_classes(docs: DataFrame, least: float = 0.8, banding: Banding | None = None) -> DataFrame:
    """Class of every document: (doc_id, class_id, kept).

    Takes doc_id and text. Documents are linked if their weighted Jaccard similarity over
    five-word shingles is `least` or more; a class holds all that links connect, is named by its
    smallest doc_id, and only that document is kept. Words are parted by white space and compared
    as they are written.

    Texts of the same words are grouped first, so copies take part as one. In every band, each
    text is then compared with the smallest and the largest document that share it, which joins
    large groups of near copies. Of the pairs in a band that are in different classes after that,
    all are compared whose signatures agree on nearly `least` of the coordinates, except where other
    links have joined them meanwhile.

    Rows of one doc_id are one document. Documents without words are classes of their own. Rows
    without a doc_id cannot be named and come back with a null class, kept.
    """
    chosen = banding or Banding()
    named = docs.select("doc_id", "text")
    sketches = saved(_sketches(named, chosen), "sketches")
    known = sketches.where("doc_id is not null and content is not null")
    texts = saved(known.groupBy("content").agg(F.min("doc_id").alias("text_id")), "texts")

    one = known.join(texts, "content").where("doc_id = text_id").dropDuplicates(["doc_id"])
    members = one.select("doc_id", F.explode("bands").alias("band")).distinct()
    ends = members.groupBy("band").agg(F.min("doc_id").alias("low"), F.max("doc_id").alias("high")).where("low < high")
    met = saved(members.join(ends, "band"), "met")
    pairs = (
        met.select(F.explode(F.array("low", "high")).alias("a"), F.col("doc_id").alias("b"))
        .where("a <> b")
        .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
        .distinct()
    )
    # Everyone who meets another is in a pair.
    units = _shingles_of(named, met.select("doc_id"))
    of_a, of_b = (units.select(F.col("doc_id").alias(c), F.col("units").alias(f"units_{c}")) for c in "ab")
    similar = _similarity.asNondeterministic()("units_a", "units_b")
    compared = pairs.join(of_a, "a").join(of_b, "b").withColumn("similarity", similar)
    links = saved(compared.where(F.col("similarity") >= least).select("a", "b"), "links")
    classes = component_ids(links).select(F.col("id").alias("doc_id"), F.col("component").alias("class_id"))

    placed = met.select("band", "doc_id").join(classes, "doc_id", "left")
    placed = saved(placed.withColumn("class_id", F.coalesce("class_id", "doc_id")), "placed")
    open_bands = placed.groupBy("band").agg(F.min("class_id").alias("x"), F.max("class_id").alias("y")).where("x < y")
    apart = placed.join(open_bands, "band", "left_semi").join(one.select("doc_id", "signature"), "doc_id")
    # Four standard deviations below the share of coordinates on which texts of that similarity agree.
    size = chosen.bands * chosen.rows
    agree = int(size * least - 4 * np.sqrt(size * least * (1 - least)))
    others = saved(_links_between_classes(apart.join(units, "doc_id"), agree, least), "links")
    classes = component_ids(links.unionByName(others)).withColumnRenamed("id", "text_id")

    class_of_text = texts.join(classes, "text_id", "left").select(
        "content", F.coalesce("component", "text_id").alias("class_id")
    )
    found = sketches.select("doc_id", "content").join(class_of_text, "content", "left")
    class_id = F.coalesce("class_id", "doc_id")
    return (
        found.select("doc_id", class_id.alias("class_id"))
        .groupBy("doc_id")
        .agg(F.min("class_id").alias("class_id"))
        .select("doc_id", "class_id", F.coalesce(F.col("doc_id") == F.col("class_id"), F.lit(True)).alias("kept"))
    )
