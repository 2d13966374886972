"""Text operators on small made-up rows: odd values, repeated rows and clashing columns included."""

import numpy as np
import pytest

from tidemark.llm.compression_classifier import _dictionary, fit_classifier, letter_shape, sample_labels
from tidemark.llm.compression_rules import CompressionLimits, judge_quality
from tidemark.llm.main_text import default_tree, extract_main_text, fit_tree, main_text, text_blocks

# Made-up prose, decorated junk and repetition for the tests.
WORDS = "stone river bridge harbour winter market lantern copper letter garden window silver orchard thunder".split()


def prose(seed: int, words: int = 300) -> str:
    draw = np.random.default_rng(seed)
    return " ".join(
        "".join(draw.choice(list("aeioulnrst"), draw.integers(2, 9))) if draw.random() < 0.6 else str(draw.choice(WORDS))
        for _ in range(words)
    )


def test_main_text_keeps_the_article_only(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href='/'>Home</a></nav>"
        "<div class=\"cookie-banner\"><p>We use cookies to remember you and what you have read on every page here.</p></div>"
        "<article><h1>A &amp; B</h1><p>One\n  <b>two</b>&nbsp;three.</p><p>Ti.</p></article>"
        "<div id='comments'><p>I have read this twice and still do not agree with a single word of it, sorry.</p></div>"
        "<footer>&copy; all rights reserved</footer></body></html>"
    )
    rows = [(1, page, "old"), (1, page, "old"), (2, None, "x"), (3, "", "x"), (4, "<<<p &", "x"), (5, "<p " * 3000, "x")]
    got = extract_main_text(spark.createDataFrame(rows, "page_id int, html string, text string")).collect()
    assert len(got) == 6
    assert [r.text for r in got[:4]] == ["A & B\nOne two three.\nTi."] * 2 + ["", ""]
    assert all(r.n_chars == len(r.text) for r in got)
    assert extract_main_text(spark.createDataFrame([], "html string")).count() == 0


# Made-up page parts for the tests.
NAV = "<nav><a href='/'>Home</a> <a href='/n'>News</a></nav>"
LONG = "The ferry runs on every day of the week, except in winter when ice closes the channel for some days."
NOTE = "Our winter boots are made by hand from the best leather and sent to your door before the first snow."


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (f"<p>{LONG}</p>", LONG),
        (f"<body>{NAV}<p>{LONG}</p><p>{LONG}</p></body>", f"{LONG}\n{LONG}"),
        (f"<body><form>{NAV}<article><h1>Ice</h1><p>So.</p></article><footer>{NOTE}</footer></form></body>", "Ice\nSo."),
        (f"<body><form>{NAV}<div><p>{LONG}</p></div><div class='comments'>{NOTE}</div></form></body>", LONG),
        (f"<body><article><p>So.</p><form><p>{NOTE}</p></form></article></body>", "So."),
        (f"<div class='article-with-sidebar'><p>{LONG}</p><div class='sidebar'>{NOTE}</div></div>", LONG),
        (f"<body>{NAV}<div class='ad-free'><p>{LONG}</p></div></body>", LONG),
        (f"<body>{NAV}<div class='widget-page'><h1>Ice</h1><p>{LONG}</p></div></body>", f"Ice\n{LONG}"),
        (f"<body>{NAV}<div class='ad'>{NOTE}</div><article></article><footer>{NOTE}</footer></body>", ""),
        (f"<div><a href='/'>Home</a></div><h1>Ice</h1><p>{LONG}</p><div>Printed in June</div>", f"Ice\n{LONG}"),
        ("<form>" * 3000 + f"<p>{LONG}</p>", LONG),
    ],
)
def test_misleading_marks_do_not_hide_the_article(page, text):
    assert main_text(page, default_tree()) == text


def test_word_count_and_links_decide_in_unmarked_pages():
    used = default_tree().feature
    assert {0, 1} <= set(used[used >= 0])


def test_blocks_know_their_links():
    first, second = text_blocks("<p>a <a href=x>b c</a> d</p>e")
    assert (first.text, first.words, first.linked_words, second.text) == ("a b c d", 4, 2, "e")


def test_tree_separates_what_can_be_separated():
    x = np.array([[0.0, 5], [1, 5], [2, 1], [3, 1], [4, 5], [5, 5]])
    y = np.array([0.0, 0, 1, 1, 0, 0])
    assert (fit_tree(x, y).classify(x) == y.astype(bool)).all()


def brute_statistics(text):
    words = text.encode().split()
    windows = [tuple(words[k : k + 3]) for k in range(len(words) - 2)]
    covered = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
    lines = text.split("\n")
    repeated = sum(bool(x.strip(" \t\r\x0b\x0c")) and x in lines[:k] for k, x in enumerate(lines))
    return len(words), sum(len(w.decode()) for w in words), sum(text.count(c) for c in "#*$%&|<>"), repeated, len(covered)


def test_quality_statistics_match_a_plain_count(spark):
    texts = ["", " \n ", "a b c a b c", "a a a a a", "x\nx\n\n\nx y\x0bz\u00a0w", "# é|<\tü", prose(1), "The The " * 80]
    rows = [(k, t, True) for k, t in enumerate([*texts, None])]
    got = judge_quality(spark.createDataFrame(rows, "doc_id int, text string, kept boolean")).orderBy("doc_id").collect()
    for row, text in zip(got, [*texts, ""], strict=True):
        assert (row.n_words, row.word_chars, row.n_symbols, row.n_dup_lines, row.n_repeat_words) == brute_statistics(text)
        assert row.base_failed == (row.n_words < 50 or 100 * row.n_repeat_words > 50 * row.n_words)
    assert not any(r.kept for r in got if r.base_failed)


def test_repetition_is_rejected_by_its_compressed_share(spark):
    line = prose(3, 40)
    repeated = "\n".join(f"{k} {line} {k * k}" for k in range(60))
    got = judge_quality(spark.createDataFrame([(repeated,)], "text string")).first()
    assert got.compression_ratio < 0.2 and not got.kept


def test_every_part_of_a_text_is_judged(spark):
    line = prose(5, 30)
    repeated = "\n".join(f"{k} {line} {k * k}" for k in range(25))
    texts = [prose(7, 700), prose(8, 650) + "\n" + repeated, repeated + "\n" + prose(8, 650)]
    limits = CompressionLimits(bands=((256, 0.35, 1.0),), chunk_bytes=2048)
    got = judge_quality(spark.createDataFrame([(t,) for t in texts], "text string"), limits=limits).collect()
    assert [r.odd_chunks > 0 for r in got] == [False, True, True]


def test_classifier_separates_unseen_texts(spark):
    def junk(k):
        return " ".join(f"{w}{'$$$' if i % 2 else '###'}" for i, w in enumerate(prose(k, 120).split()))

    rows = [(prose(k), 1) for k in range(60)] + [(junk(k), 0) for k in range(60, 120)]
    model = fit_classifier(spark.createDataFrame(rows, "text string, label int"))
    new = [(prose(500 + k), "good") for k in range(20)] + [(junk(600 + k), "bad") for k in range(20)] + [(None, "none"), ("", "none")]
    got = model.score(spark.createDataFrame(new, "text string, score string")).collect()
    assert [r.predicted for r in got[:40]] == [1] * 20 + [0] * 20
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in got)
    assert got[40].score == got[41].score


def test_classifier_without_labels_is_undecided(spark):
    model = fit_classifier(spark.createDataFrame([], "text string, label int"))
    assert model.score(spark.createDataFrame([("a",)], "text string")).first().score == pytest.approx(0.5)


def test_label_sample_is_bounded_and_skips_nulls(spark):
    rows = [(k, k % 2) for k in range(50)] + [(None, 1), (60, None), (0, 0)]
    got = sample_labels(spark.createDataFrame(rows, "k int, v int"), "k", "v", per_class=10).collect()
    assert len(got) == 20 == len({r.k for r in got})


def test_examples_come_from_all_texts():
    texts = [bytes([65 + k]) * size for k, size in enumerate((0, 5, 400, 300, 1000))]
    got = _dictionary(texts, 305)
    assert [got.count(bytes([65 + k])) for k in range(5)] == [0, 5, 100, 100, 100]


def test_letter_shape():
    assert letter_shape("Été AB12-x".encode()) == b"a A0-a"
