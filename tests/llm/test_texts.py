"""Operators that look at one text at a time, against plain versions of the same rules."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from ledgerline.llm import fingerprints, html_text, packing, quality, shingles, token_counts, toxicity

SCHEMA = "doc_id long, text string, source string, n_words string, _copy int"
# Made-up rows: no text, no words, a repeated row, a null id and source, columns named like the results'.
ODD = [(1, None, "a", "x", 1), (2, "", "a", "x", 1), (3, " \n\t", None, "x", 1), (4, "one two", "b", "x", 1), (4, "one two", "b", "x", 1), (None, "ü " * 300, None, None, None)]


@pytest.fixture(scope="module")
def odd(spark):
    return spark.createDataFrame(ODD, SCHEMA)


def words(seed, n, pool=40):
    rng = random.Random(seed)
    return [f"w{rng.randrange(pool)}" for _ in range(n)]


def test_repeated_words_match_a_count_of_every_window():
    for seed in range(200):
        text = [w.encode() for w in words(seed, seed % 23, 3)]
        windows = [tuple(text[i : i + 3]) for i in range(len(text) - 2)]
        inside = {i + j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        assert quality.repeated_words(text) == len(inside)


def test_measures(spark, odd):
    assert quality.measure("a b\na b\n\n é|\xa0x".encode()) == (5, 8, 1, 1, 0)
    rows = quality.measured(odd, keep_text=False).select("n_words", "base_failed").collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 2, 2, 300] and all(r.base_failed for r in rows)


def test_host_that_mostly_fails_is_rejected_but_a_small_one_is_not(spark):
    good, bad = " ".join(f"word{i}" for i in range(80)), "short"
    rows = [("good", good)] * 40 + [("good", bad)] * 2 + [("junk", bad)] * 40 + [("junk", good)] * 2 + [(None, good)] * 5 + [("new", bad), ("new", good)]
    docs = spark.createDataFrame(rows, "source string, text string")
    kept = Counter(r.source for r in quality.kept_documents(docs).collect())
    assert kept == {"good": 40, None: 5, "new": 1}
    assert quality.kept_documents(docs.limit(0)).count() == 0


def test_token_counts_match_a_search_over_all_cuts():
    scores = {"▁": -3.0, "▁a": -2.0, "ab": -2.5, "b": -1.5, "a": -2.2, "aba": -3.1, "bb": -4.0}
    counts = token_counts.WordCounts(scores, most_nodes=30)

    def best(text):
        if not text:
            return 0.0, 0
        options = []
        for n in range(1, len(text) + 1):
            piece = text[-n:]
            cost = scores.get(piece)
            if cost is not None or n == 1:
                before = best(text[:-n])
                size = 1 if cost is not None else len(piece.encode())
                options.append((before[0] + (cost if cost is not None else size * counts.per_byte), n, before[1] + size))
        top = max(options, key=lambda o: (round(o[0], 9), o[1]))
        return top[0], top[2]

    rng = random.Random(2)
    for _ in range(150):
        word = "".join(rng.choice("abü") for _ in range(rng.randint(1, 8)))
        assert counts.count(f"{word} {word}".encode()) == (2, 2 * best("▁" + word)[1])


def test_token_counts_of_odd_rows(spark, odd):
    rows = token_counts.token_counts(odd).collect()
    assert [r.n_words for r in rows] == [0, 0, 0, 2, 2, 300] and rows[0].n_tokens == 0 and rows[3].n_tokens >= 2


def test_packing_gives_back_the_tokenizers_ids(spark, odd):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    texts = ["It's THE end<|endoftext|>, isn't it?! $$5.00 á Ünï,", "x" * 5000, " ".join(words(1, 3000, 900)), "<|EndOfText|>", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string")
    pieces = sorted(packing.packed(docs).collect(), key=lambda r: (r.doc_id, r.start))
    for doc_id, text in enumerate(texts):
        own = [p for p in pieces if p.doc_id == doc_id]
        ids = np.frombuffer(b"".join(bytes(p.ids) for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [p.start for p in own] == np.cumsum([0, *[p.length for p in own]])[:-1].tolist()
    assert all(p.length & (p.length - 1) == 0 and p.length <= 2048 for p in pieces)
    assert len({p.sequence_id for p in pieces}) == len(pieces)
    assert packing.packed(odd).count() >= len(ODD)


def test_fingerprints_estimate_the_share_of_common_shingles(spark, odd):
    errors = []
    for seed in range(60):
        a = words(seed, 400, 5000)
        b = a[: 40 + 6 * seed] + words(seed + 1000, 300, 5000)
        one, other = (shingles.shingle_set(" ".join(x).encode()) for x in (a, b))
        common = len(np.intersect1d(one, other))
        found = fingerprints.likeness(*(fingerprints.fingerprint(" ".join(x).encode()) for x in (a, b)))
        errors.append(found - common / (len(one) + len(other) - common))
    assert abs(np.mean(errors)) < 0.01 and np.std(errors) < 0.04
    prints = [r.fingerprint for r in fingerprints.fingerprinted(odd).collect()]
    assert prints[0] == prints[1] == prints[2] == "" and prints[3] == prints[4]


@pytest.mark.parametrize("block_rows", [2, 1000])
def test_next_text_runs_through_all_documents(spark, block_rows):
    docs = spark.createDataFrame([(i * i, f"text {i}") for i in range(11)], "doc_id long, text string")
    rows = fingerprints.with_next_text(docs, block_rows).collect()
    assert {(r.text, r.next_text) for r in rows} == {(f"text {i}", f"text {(i - 1) % 11}") for i in range(11)} and len(rows) == 11
    assert fingerprints.with_next_text(docs.limit(0)).count() == 0


def test_main_text_of_a_page():
    page = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var a="</p>";</script></head><body>
    <header>Site</header><nav><a href="/">Home</a></nav><div class="ad">Buy</div><div id="cookie-notice">Accept</div>
    <article><header><h1>Big&nbsp;&amp;  <i>small</i></h1></header><p><b>First<br><p>Sec<em>ond</em> line <span class="ad">ad</span> &lt;3
    <form><input name="q">Search</form><aside>See also</aside><ul><li>One<li>Two</ul>
    <section class="comments"><article>Nice post</article></section></article><footer>&copy;</footer></body>"""
    assert html_text.main_blocks(page)[0] == ["Big & small", "First", "Second line <3", "One", "Two"]
    assert html_text.main_blocks("just text <b")[0] == ["just text"]


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content with-sidebar"><article><p>Story</p></article></div>',
        '<div id="main" class="no-sidebar page-with-menu"><p>Story</p></div><div class="post-navigation wide">Home</div>',
        '<article class="post tag-search category-social"><p>Story</p></article><div class="related"><article>Teaser</article></div>',
        '<div class="banner"><div><main><p>Story</p></main></div>Win!</div><p id="cookie_notice">Accept</p>',
        '<p>Story</p><div class="sidebar-left">Links</div><div role="search">Find</div><ul class="comment-list"><li>Nice</ul>',
    ],
)
def test_articles_stay_whatever_the_names_around_them(page):
    assert html_text.main_blocks(page)[0] == ["Story"]


def test_unmarked_menus_are_removed_from_a_host_with_copies(spark):
    """Made-up host: 15 articles and 15 edited copies of one, all within the same unmarked menu and footer."""
    def page(words):
        return f"<div><ul><li>Home</li><li>News</li></ul></div><p>{words}</p><p>{words[::-1]}</p><div>All rights reserved</div>"

    copied = words(99, 200, 5000)
    own = [" ".join(words(i, 60, 5000)) for i in range(15)] + [" ".join([*copied[: 10 * i], f"edit{i}", *copied[10 * i :]]) for i in range(15)]
    rows = [(i, f"http://Plain.example/{i}", page(text), f"{text}\n{text[::-1]}", "x") for i, text in enumerate(own)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, expected string, text string")
    assert html_text.extracted(pages).filter("text != expected").count() == 0
    assert html_text.extracted(pages.limit(0)).count() == 0


def test_templates_are_removed_but_copied_articles_stay(spark):
    def article(i):
        return f"<article><p>story {i} of its own</p><div>Follow us everywhere</div></article>"

    rows = [(i, f"http://a.example/{i}", article(i)) for i in range(12)] + [(100 + i, f"http://b.example/{i}", article(7)) for i in range(30)]
    rows += [(200, None, article(1)), (201, "no address", None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    texts = {r.page_id: r.text for r in html_text.extracted(pages).collect()}
    assert texts[3] == "story 3 of its own"
    assert texts[105] == "story 7 of its own\nFollow us everywhere" == texts[100]
    assert texts[200].endswith("everywhere") and texts[201] == "" and len(texts) == len(rows)


def test_paragraphs_that_edited_copies_share_are_no_template(spark):
    paragraphs = [" ".join(f"w{k}-{i}" for i in range(30)) for k in range(10)]
    rows = []
    for i in range(20):
        copy = [p.replace(f"w{i % 10}-15", f"edited{i}") for p in paragraphs]
        rows.append((i, f"http://copies.example/{i}", "".join(f"<p>{p}</p>" for p in copy), "\n".join(copy)))
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, expected string")
    assert html_text.extracted(pages).filter("text != expected").count() == 0


def test_chain_finds_unseen_toxic_texts():
    # Made-up texts: the word "vile" marks toxic ones, "spam" bad ones.
    rng = random.Random(5)
    texts, bad, toxic = [], [], []
    for i in range(600):
        own = words(i, 60, 300)
        bad.append(int(rng.random() < 0.3))
        toxic.append(int(rng.random() < 0.2))
        texts.append(" ".join(own + ["Spam,"] * bad[-1] + ["VILE!"] * toxic[-1]).encode())
    models = toxicity.fit_chain(texts[:400], {"bad": bad[:400], "toxic": toxic[:400]})
    for text, truth in zip(texts[400:], toxic[400:], strict=True):
        seen = toxicity.words_of(text)
        assert (models["toxic"].probability(seen, [models["bad"].probability(seen, [])]) > 0.5) == bool(truth)


def test_chain_without_examples_or_with_one_class(spark, odd):
    for texts, labels in (([], []), ([b"a b"] * 5, [0] * 5)):
        rows = toxicity.scored(odd, toxicity.fit_chain(texts, {"bad": labels, "toxic": labels})).collect()
        assert len(rows) == len(ODD) and all(0 <= r.p_toxic <= 0.5 for r in rows)
