"""Near duplicates, linked embeddings, components and the language model against brute force."""

import os
import tracemalloc
import zlib

import numpy as np
import pyarrow as pa
import pytest

from tidemark.llm import language_model
from tidemark.llm.attention_model import batches, windows
from tidemark.llm.components import component_ids
from tidemark.llm.embedding_links import embedding_links
from tidemark.llm.language_model import score_texts
from tidemark.llm.near_duplicates import WordHashes, dart_signatures, near_duplicate_classes, shingle_units
from tidemark.llm.subwords import WordEncoder, read_pipeline


def components(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        x, y = find(a), find(b)
        parent[max(x, y)] = min(x, y)
    return {n: find(n) for n in nodes}


def test_components_of_chains_and_stars(spark):
    links = [(k, k + 1) for k in range(60)] + [(100, 100 + k) for k in range(1, 40)] + [(7, 7), (200, 201), (201, 200)]
    got = {r.id: r.component for r in component_ids(spark.createDataFrame(links, "a bigint, b bigint")).collect()}
    assert got == components({n for link in links for n in link}, links)
    assert component_ids(spark.createDataFrame([], "a bigint, b bigint")).count() == 0


def test_signatures_agree_as_often_as_texts_are_similar():
    words = [b"w%d" % k for k in range(600)]
    units = [shingle_units(w, WordHashes()) for w in (words[:500], words[100:])]
    a, b = dart_signatures([*units, np.zeros(0, np.uint64)], 4000)[:2]
    both = len(np.intersect1d(*units))
    assert (a == b).mean() == pytest.approx(both / (992 - both), abs=0.04)


def test_near_duplicate_classes(spark):
    draw = np.random.default_rng(5)
    base = [[f"w{x}" for x in draw.integers(0, 5000, 200)] for _ in range(12)]
    near = [[*b[:100], "changed", *b[101:]] for b in base[:6]]
    half = [[*b[:100], *(f"v{x}" for x in draw.integers(0, 5000, 100))] for b in base[6:]]
    texts = [" ".join(w) for w in base + near + half]
    rows = [(k, t, "x") for k, t in enumerate([*texts, texts[0] + " ", "a b", "a  b", "", None])]
    docs = spark.createDataFrame([*rows, rows[3], (None, "a b", "x")], "doc_id bigint, text string, class_id string")
    got = {r.doc_id: r for r in near_duplicate_classes(docs).collect()}
    expected = {k: k for k in range(29)} | {12 + k: k for k in range(6)} | {24: 0, 26: 25}
    assert {k: r.class_id for k, r in got.items() if k is not None} == expected
    assert all(r.kept == (k is None or expected[k] == k) for k, r in got.items())


def test_near_duplicates_among_texts_of_shared_paragraphs(spark):
    """Many texts meet without being near duplicates; all planted ones must be found and no others."""
    draw = np.random.default_rng(8)
    stock = [" ".join(f"p{p}w{x}" for x in draw.integers(0, 50, 60)) for p in range(12)]
    texts = [[stock[p] for p in draw.choice(12, 5, replace=False)] for _ in range(600)]
    for k in range(0, 120, 2):  # a near copy with a few words changed
        words = " ".join(texts[k]).split()
        for at in draw.choice(len(words), 3, replace=False):
            words[at] = f"changed{k}"
        texts[k + 1] = [" ".join(words)]
    texts = [" ".join(t) for t in texts]
    units = [shingle_units(t.encode().split(), WordHashes()) for t in texts]
    links = []
    for a in range(600):
        for b in range(a):
            both = len(np.intersect1d(units[a], units[b], assume_unique=True))
            if both / (len(units[a]) + len(units[b]) - both) >= 0.8:
                links.append((b, a))
    got = near_duplicate_classes(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"))
    assert len(links) >= 60 and {r.doc_id: r.class_id for r in got.collect()} == components(range(600), links)


@pytest.mark.parametrize("tile", [5, 1024])
def test_embedding_links_equal_brute_force(spark, tile):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(6, 12))
    rows = [(k, (centres[k % 6] + draw.normal(size=12) * 0.12).tolist(), k % 2) for k in range(120)]
    odd = [None, [], [0.0] * 12, [float("nan")] * 12, [None] * 12, [1.0, 2.0]]
    rows += [(200 + k, v, 0) for k, v in enumerate(odd)] + [(300, rows[0][1], None), (301, rows[0][1], 0), rows[5]]
    got = {r.vec_id: r for r in embedding_links(spark.createDataFrame(rows, "vec_id bigint, embedding array<double>, label int"), tile=tile).collect()}
    usable = {k: (np.array(v) / np.linalg.norm(v), label) for k, v, label in rows if k < 200 or k == 301}
    links = [
        (a, b) for a, (x, p) in usable.items() for b, (y, q) in usable.items() if a < b and p == q and x @ y >= 0.98
    ]
    expected = components({r[0] for r in rows}, links)
    assert links and {k: r.component_id for k, r in got.items()} == expected
    assert {k: r.n_links for k, r in got.items()} == {k: sum(k in link for link in links) for k in expected}


def test_windows_score_every_position_once():
    lengths = np.array([1, 7, 8, 9, 30])
    at, scored = windows(lengths, 8, 3)
    assert sorted(at[scored]) == list(range(lengths.sum()))


def test_batches_need_little_memory_for_many_sequences():
    lengths = np.full(20_000, 63)
    classes = np.zeros(64 * len(lengths), np.uint8)
    tracemalloc.start()
    places = sum(len(at) for *_, at in batches(classes, lengths, 64, 8, 512))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert places == lengths.sum() and peak < 8 * len(classes)


def test_language_model_base_and_gain(spark):
    draw = np.random.default_rng(3)
    sets = [[f"{c}{x}" for x in "abcdefghij"] for c in ("on", "ra")]  # two made-up languages
    rows = [(k, " ".join(draw.choice(sets[k % 2], 80)).title()) for k in range(300)] + [(400, None), (401, ""), (None, "x Y")]
    pipeline = read_pipeline(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    got = score_texts(docs, pipeline, 50256, block_bytes=20_000).collect()
    held = {k: k is not None and zlib.crc32(str(k).encode()) % 10 == 0 for k, _ in rows}
    tokens = {k: [*(t or "").lower().split(), "</end>"] for k, t in rows}
    counts = {}
    for k, words in tokens.items():
        for w in words if not held[k] else []:
            counts[w] = counts.get(w, 0) + 1
    total = sum(counts.values())
    for r in got:
        c = np.array([counts.get(w, 0) for w in tokens[r.doc_id]])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(c), (c > 0).sum(), total)
        assert r.base_score == pytest.approx(np.log10((c + 0.1) / (total + 0.1 * (len(counts) + 1))).sum())
    unseen = [r for r in got if r.held_out]
    assert sum(r.score for r in unseen) > sum(r.base_score for r in unseen)


def test_language_model_learns_from_every_training_document(spark, monkeypatch):
    pipeline = read_pipeline(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    learned = []

    def mean_weights(rows, like):
        learned.extend(rows.collect())
        return like

    monkeypatch.setattr(language_model, "_mean_weights", mean_weights)
    rows = [(k, "one two") for k in range(60)]  # made-up texts of two ids and an end
    score_texts(spark.createDataFrame(rows, "doc_id bigint, text string"), pipeline, 50256, block_bytes=200)
    assert sum(r.n for r in learned) == 3 * sum(zlib.crc32(str(k).encode()) % 10 != 0 for k, _ in rows)


def test_language_model_without_training_documents(spark):
    pipeline = read_pipeline(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    held_out = next(k for k in range(100) if zlib.crc32(str(k).encode()) % 10 == 0)
    docs = spark.createDataFrame([(held_out, "a b")], "doc_id bigint, text string")
    assert score_texts(docs.limit(0), pipeline, 50256).collect() == []
    (got,) = score_texts(docs, pipeline, 50256).collect()
    assert (got.held_out, got.n_tokens, got.n_known, got.train_tokens) == (True, 3, 0, 0)
    assert got.base_score == pytest.approx(0.0) and np.isfinite(got.score)


def test_remembered_words_need_little_memory():
    pipeline = read_pipeline(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    words = pa.array([f"made{k}up" for k in range(100_000)])
    hashes = language_model._hashes(words)
    remembered = language_model.HashedWords(pipeline)
    tracemalloc.start()
    first = remembered.of(words[:60_000], hashes[:60_000])
    both = remembered.of(words[30_000:], hashes[30_000:])
    del first
    kept = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    expected = WordEncoder(pipeline).after_space(words[30_000:])
    assert np.array_equal(both.ids, expected.ids) and np.array_equal(both.ends, expected.ends)
    assert kept < 100 * len(words)  # the words as Python strings with their places take over 200 bytes each


def test_counts_of_many_blocks_are_added_up_in_levels(spark):
    draw = np.random.default_rng(4)
    counts = draw.poisson(0.3, (70, 50))
    rows = spark.createDataFrame([(k, bytearray(language_model._sparse(c))) for k, c in enumerate(counts)], "block bigint, ids binary")
    assert np.array_equal(language_model._sum_of_blocks(rows, 70, 50, together=4), counts.sum(0))
    assert not language_model._sum_of_blocks(rows.limit(0), 70, 50).any()
