"""How likely a text is under a language model learned from the corpus.

Two sources are mixed word by word: the counts of all words in all training documents, and a
small self-attention model over subword ids, which knows the words' spelling and takes the
preceding text into account. Every training document of the corpus trains the attention model:
each block trains on from the same weights, and the blocks' weights are averaged.

Documents are dealt into blocks by a hash. A block counts its own distinct words, the counts are
added up over all blocks, and each block gets back those of its words only. No table of all
words is ever held in one place.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.attention_model import (
    Weights,
    batches,
    id_classes,
    log_probabilities,
    new_weights,
    train,
)
from tidemark.llm.columns import crc32_mod
from tidemark.llm.scratch import saved
from tidemark.llm.subwords import NO_WORDS, WordEncoder, WordIds, split_words

SMOOTHING = 0.1
WINDOW, CONTEXT, WIDTH = 64, 8, 16
SINGLE, SHARED = 112, 16

#: Upper-case ASCII letters become lower case, and the six white-space characters a space.
_FOLD = bytes.maketrans(bytes(range(65, 91)) + b"\t\n\r\x0b\x0c", bytes(range(97, 123)) + b" " * 5)

#: Weight of the attention model in the mixture, and of an id's overall share in its share after a class.
ATTENTION_SHARE = 0.35
PRIOR = 20.0

COUNTED = "block bigint, word bigint, n bigint, ids binary"
LEARNED = "block bigint, n bigint, ids binary, weights binary"
SCORED = (
    "doc_id bigint, held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint,"
    " base_score double, score double"
)


def words_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words between white space, with A-Z in lower case: each one's place among the distinct words, their number per text."""
    whole = pa.concat_arrays(texts.fill_null("").cast(pa.string()).chunks or [pa.array([], pa.string())])
    valid, ends, data = whole.buffers()
    folded = pa.py_buffer((data.to_pybytes() if data else b"").translate(_FOLD))
    places, numbers, words = split_words(pa.Array.from_buffers(pa.string(), len(whole), [valid, ends, folded], offset=whole.offset))
    real = pc.not_equal(words, "").to_numpy(zero_copy_only=False)  # nothing lies between two spaces
    kept = real[places] if len(places) else np.empty(0, bool)
    text = np.repeat(np.arange(len(numbers)), numbers)
    return (np.cumsum(real) - 1)[places[kept]], np.bincount(text[kept], minlength=len(numbers)), words.filter(pa.array(real))


def _hashes(words: pa.Array) -> np.ndarray:
    found = (xxhash.xxh3_64_intdigest(w) - (1 << 63) for w in words.cast(pa.binary()).to_numpy(zero_copy_only=False))
    return np.fromiter(found, np.int64, len(words))


class HashedWords:
    """Encodes words and remembers their ids by the words' hashes, in a fraction of the memory of the words themselves."""

    def __init__(self, pipeline: str, most_words: int = 1_000_000) -> None:
        self.encoder = WordEncoder(pipeline, most_words=0)
        self.most_words = most_words
        self.forget()

    def forget(self) -> None:
        self.hashes = self.rows = np.empty(0, np.int64)
        self.ids = NO_WORDS

    def of(self, words: pa.Array, hashes: np.ndarray) -> WordIds:
        """Ids of these distinct words, each as it is encoded after a space."""
        if len(self.hashes) > self.most_words:
            self.forget()
        new = np.flatnonzero(~np.isin(hashes, self.hashes))
        parts = [self.ids]
        for k in range(0, len(new), 20_000):  # the encoder holds the words of one call as Python strings
            parts.append(self.encoder.after_space(words.take(pa.array(new[k : k + 20_000]))))
        begins = np.cumsum([0, *(len(part.ids) for part in parts[:-1])])
        ends = [part.ends + begin for part, begin in zip(parts, begins, strict=True)]
        self.ids = WordIds(np.concatenate([part.ids for part in parts]), np.concatenate(ends))
        known = np.concatenate([self.hashes, hashes[new]])
        order = np.argsort(known, kind="stable")
        self.rows = np.concatenate([self.rows, np.arange(len(self.rows), len(known))])[order]
        self.hashes = known[order]
        return self.ids.of(self.rows[np.searchsorted(self.hashes, hashes)])


@lru_cache(maxsize=1)
def _hashed_words(pipeline: str) -> HashedWords:
    """The words of this process: a Python worker runs one task after another, and remembers the words of all."""
    return HashedWords(pipeline)


def _binary(ids: WordIds) -> pa.Array:
    """Ids of each word as little-endian unsigned 32-bit integers."""
    offsets = np.concatenate([[0], 4 * ids.ends]).astype("<i4")
    return pa.Array.from_buffers(pa.binary(), len(ids.ends), [None, pa.py_buffer(offsets), pa.py_buffer(ids.ids.astype("<u4"))])


def _from_binary(column: pa.ChunkedArray) -> WordIds:
    """Words stored by `_binary`."""
    sizes = pc.binary_length(column).to_numpy().astype(np.int64) // 4
    return WordIds(np.frombuffer(b"".join(column.to_pylist()), "<u4"), np.cumsum(sizes))


class BlockWords:
    """Training count and ids of the words of one block, and of the end that closes every text."""

    def __init__(self, counted: pa.Table, end_id: int, ends: int) -> None:
        words = counted["word"].to_numpy()
        self.order = np.argsort(words)
        self.words = words[self.order]
        self.count = np.append(counted["c"].to_numpy(), ends)
        self.ids = _from_binary(counted["ids"]).and_then(WordIds(np.array([end_id], "<u4"), np.ones(1, np.int64)))

    def of(self, texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
        """Places of all words of these texts, each text between two ends, and how many places a text has."""
        places, numbers, words = words_of(texts)
        rows = self.order[np.searchsorted(self.words, _hashes(words))] if len(words) else places
        last = np.cumsum(numbers)
        return np.insert(rows[places], np.concatenate([last - numbers, last]), len(self.count) - 1), numbers + 2

    def sequences(self, places: np.ndarray, numbers: np.ndarray) -> tuple[WordIds, np.ndarray]:
        """Ids of these places, and how many ids of each text follow another."""
        ids = self.ids.of(places)
        return ids, np.diff(ids.ends[np.cumsum(numbers) - 1], prepend=0) - 1


def _id_counts(totals: DataFrame, size: int) -> np.ndarray:
    """How often each id occurs in all training documents, from one row per word with its count `c` and `ids`."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = np.zeros(size)
        for batch in batches:
            of_word = batch["ids"].to_pylist()
            ids = np.frombuffer(b"".join(of_word), "<u4")
            found += np.bincount(ids, np.repeat(batch["c"].to_numpy(), [len(i) // 4 for i in of_word]), size)
        at = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays([pa.array(at, pa.int64()), pa.array(found[at].astype(np.int64))], ["id", "n"])

    counts = np.zeros(size, np.int64)
    for row in totals.select("c", "ids").mapInArrow(count, "id bigint, n bigint").groupBy("id").agg(F.sum("n")).collect():
        counts[row[0]] = row[1]
    return counts


def _sparse(counts: np.ndarray) -> bytes:
    """The counts above 0, after the distance of each from the one before: small numbers, which Spark compresses well."""
    at = np.flatnonzero(counts)
    return np.concatenate([np.diff(at, prepend=0), counts[at]], dtype="<i8").tobytes()


def _dense(parts: pa.Array | pa.ChunkedArray, size: int) -> np.ndarray:
    """Sum of counts stored by `_sparse`."""
    total = np.zeros(size, np.int64)
    for part in parts:
        distances, counts = np.frombuffer(part.as_buffer(), "<i8").reshape(2, -1)
        total[np.cumsum(distances)] += counts
    return total


def _sum_of_blocks(rows: DataFrame, blocks: int, size: int, together: int = 8) -> np.ndarray:
    """Sum of the counts `ids` of all blocks, added up in levels: no task holds more than `together` of them."""

    def add(key: tuple, table: pa.Table) -> pa.Table:
        return pa.table({"block": [key[0].as_py()], "ids": [_sparse(_dense(table["ids"], size))]})

    rows = rows.select("block", "ids")
    while blocks > 1:
        groups = rows.withColumn("block", F.floor(F.col("block") / together)).groupBy("block")
        rows, blocks = groups.applyInArrow(add, "block bigint, ids binary"), -(-blocks // together)
    return _dense(pa.array([r.ids for r in rows.collect()], pa.binary()), size)


def _log_shares(followed: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Logarithm of each id's share among the ids of its class, for every class that may come before."""
    used = followed.sum(0) + SMOOTHING
    overall = used / np.bincount(classes, weights=used)[classes]
    shares = np.empty(followed.shape, "f4")
    for before, counts in enumerate(followed):
        in_class = np.bincount(classes, weights=counts, minlength=len(followed))[classes]
        shares[before] = np.log((counts + PRIOR * overall) / (in_class + PRIOR))
    return shares


def _pack(w: Weights) -> bytes:
    return b"".join(w[name].astype("<f4").tobytes() for name in sorted(w))


def _unpack(data: np.ndarray, like: Weights) -> Weights:
    found, at = {}, 0
    for name in sorted(like):
        found[name] = data[at : at + like[name].size].reshape(like[name].shape).astype("f4")
        at += like[name].size
    return found


def _mean_weights(rows: DataFrame, like: Weights) -> Weights:
    """Mean of all blocks' weights by the ids they were trained on; first within groups of blocks."""

    def mean(key: tuple, table: pa.Table) -> pa.Table:
        total, n = 0.0, 0
        for weights, trained in zip(table["weights"], table["n"], strict=True):
            total, n = total + trained.as_py() * np.frombuffer(weights.as_py(), "<f4").astype(float), n + trained.as_py()
        return pa.table({"n": [n], "total": [(total / max(1, n)).tobytes()]})

    groups = rows.withColumn("g", F.col("block") % 256).groupBy("g").applyInArrow(mean, "n bigint, total binary").collect()
    weight = sum(r.n for r in groups)
    if not weight:
        return like
    return _unpack(sum(np.frombuffer(r.total) * (r.n / weight) for r in groups), like)


def score_texts(
    docs: DataFrame,
    pipeline: str,
    end_id: int,
    held_out_fold: int = 0,
    folds: int = 10,
    first_docs: int = 500,
    block_bytes: int = 1 << 23,
) -> DataFrame:
    """Each document's log10 probability: one row per document.

    Takes doc_id and text. Documents whose CRC-32 of doc_id leaves `held_out_fold` by `folds` are
    scored but not learned from. The tokens of a text are its words, A-Z in lower case, and one
    end. `base_score` is the smoothed share of every token among the `train_tokens`; `n_known`
    counts the tokens that occur there. `score` is the mixture's: for each word, the weighted mean
    of its base probability and of what the attention model gives to its subword ids. The model
    predicts the class of an id; the id's share in the class, after the class before it, comes
    from the counts of all training documents. As in the base, all unknown words share one
    smoothed count.

    All texts are counted, learned from and scored whole. The classes come from the counts of all
    training documents. About `first_docs` documents give the attention model the weights it
    starts from; every block then trains it on all of its training documents. `pipeline` is the
    content of a tokenizers JSON file, and `end_id` an id of it that stands for the end.

    A null text counts as empty and has one token, its end. Documents without a doc_id are learned
    from. Repeated rows are documents of their own. Without training documents `train_tokens` is
    0 and every token has the same share.
    """
    held_out = F.coalesce(crc32_mod("doc_id", folds) == held_out_fold, F.lit(False))
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", held_out.alias("held_out"))
    size = rows.agg(F.sum(F.octet_length("text")), F.count("*"), F.count_if(~F.col("held_out"))).first()
    blocks = max(1, -(-(size[0] or 0) // block_bytes))
    train_docs = size[2]
    dealt = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "text"), F.lit(blocks)))

    classes_total = SINGLE + SHARED
    encoder = WordEncoder(pipeline)
    vocabulary = max(encoder.tokenizer.get_vocab_size(), end_id + 1)

    def count(key: tuple, table: pa.Table) -> pa.Table:
        """Training count and ids of a block's words."""
        places, numbers, words = words_of(table["text"])
        learned = np.repeat(~table["held_out"].to_numpy(), numbers)
        hashes = _hashes(words)
        return pa.table(
            {
                "block": pa.array([key[0].as_py()] * len(words), pa.int64()),
                "word": pa.array(hashes, pa.int64()),
                "n": pa.array(np.bincount(places[learned], minlength=len(words)), pa.int64()),
                "ids": _binary(_hashed_words(pipeline).of(words, hashes)),
            }
        )

    per_block = saved(dealt.groupBy("block").applyInArrow(count, COUNTED), "counts")
    in_all = F.sum("n").over(Window.partitionBy("word"))  # a word has one row per block at most
    first_row = F.row_number().over(Window.partitionBy("word").orderBy("block")) == 1
    totals = saved(per_block.select("*", in_all.alias("c"), first_row.alias("first_row")), "totals")
    sums = totals.agg(F.sum("n"), F.count_if(F.col("first_row") & (F.col("c") > 0))).first()
    n_all, distinct = (sums[0] or 0) + train_docs, sums[1] + (train_docs > 0)
    counted = totals.select("block", "word", "c", "ids").groupBy("block")

    of_id = _id_counts(totals.where("first_row"), vocabulary)
    of_id[end_id] += 2 * train_docs  # each text lies between two end marks
    classes = id_classes(of_id, SINGLE, SHARED)
    every = max(1, size[1] // first_docs)
    chosen = rows.where((F.pmod(F.xxhash64("doc_id"), F.lit(every)) == 0) & ~F.col("held_out")).select("text")
    texts = [(r[0] or "").encode().translate(_FOLD).decode().split(" ") for r in chosen.limit(2 * first_docs).collect()]
    encoded = encoder.encode([" " + " ".join(filter(None, words)) for words in texts])
    end = np.array([end_id], "<u4").tobytes()
    ids = np.frombuffer(b"".join(part for e in encoded for part in (end, e, end)), "<u4")
    lengths = np.array([len(e) // 4 + 1 for e in encoded], np.int64)
    first = train(new_weights(classes_total, WINDOW, WIDTH), classes[ids], lengths, CONTEXT, rounds=4, rate=8e-3)

    def learn(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        """Counts of a block's id pairs, and the weights after training on all its training documents."""
        block = BlockWords(counts, end_id, train_docs)
        pairs = np.zeros(classes_total * vocabulary, np.int32)
        texts = texts.filter(pc.invert(texts["held_out"]))
        seen, lengths = [np.empty(0, np.uint8)], [np.empty(0, np.int64)]
        for start in range(0, texts.num_rows, 500):
            (ids, _), n = block.sequences(*block.of(texts["text"].slice(start, 500)))
            seen.append(classes[ids].astype(np.uint8))
            np.add.at(pairs, seen[-1][:-1].astype(np.int64) * vocabulary + ids[1:], 1)
            lengths.append(n)
        each = np.concatenate(lengths)
        trained = _pack(train(first, np.concatenate(seen), each, CONTEXT, rate=1e-3)) if len(each) else b""
        return pa.table({"block": [key[0].as_py()], "n": [int(each.sum())], "ids": [_sparse(pairs)], "weights": [trained]})

    extra = saved(dealt.groupBy("block").cogroup(counted).applyInArrow(learn, LEARNED), "weights")
    weights = _mean_weights(extra.where("n > 0").select("block", "n", "weights"), first)

    followed = _sum_of_blocks(extra, blocks, classes_total * vocabulary).reshape(classes_total, vocabulary)
    share = _log_shares(followed, classes)
    divisor = n_all + SMOOTHING * (distinct + 1)

    def score(key: tuple, texts: pa.Table, counts: pa.Table) -> pa.Table:
        block = BlockWords(counts, end_id, train_docs)
        base = np.log((block.count + SMOOTHING) / divisor)
        found = [np.empty((0, 4))]
        for start in range(0, texts.num_rows, 500):
            places, numbers = block.of(texts["text"].slice(start, 500))
            (ids, ends), lengths = block.sequences(places, numbers)
            seen = classes[ids]
            by_id = np.zeros(len(ids))
            for before, following, scored, at in batches(seen, lengths, WINDOW, CONTEXT, 64):
                by_id[at + 1] = log_probabilities(weights, before, following, scored)
            by_id[1:] += share[seen[:-1], ids[1:]]
            spelled = np.add.reduceat(by_id, np.concatenate([[0], ends[:-1]]))
            mixed = np.logaddexp(base[places] + np.log(1 - ATTENTION_SHARE), spelled + np.log(ATTENTION_SHARE))
            each = np.stack([np.ones(len(places)), block.count[places] > 0, base[places] / np.log(10), mixed / np.log(10)], 1)
            firsts = np.cumsum(numbers) - numbers
            each[firsts] = 0  # the end before a text is not its own
            found.append(np.add.reduceat(each, firsts))
        n_tokens, n_known, base_score, score = np.concatenate(found).T
        return pa.table(
            {
                "doc_id": texts["doc_id"],
                "held_out": texts["held_out"],
                "n_tokens": n_tokens.astype(np.int64),
                "n_known": n_known.astype(np.int64),
                "train_tokens": np.full(len(score), n_all, np.int64),
                "base_score": base_score,
                "score": score,
            }
        )

    return dealt.groupBy("block").cogroup(counted).applyInArrow(score, SCORED)
