"""Token files, token alignment and vector codes, against plain versions of the same rules."""

import os
import random
from collections import Counter

import numpy as np
import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from ledgerline.llm import alignment, elias_fano, queries, token_files, vector_codes, vocabularies


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


# Made-up texts: special tokens as text, marks and folds that need care, scripts old and new, only white space.
TEXTS = [
    "It's THE end<|endoftext|>, isn't it?! $$5.00 á Ünï, <|startoftext|>x",
    "ΟΔΟΣ ΑΣ İx ½²Ⅷ 漢字かな x\x1cy\x00 𝟘𞓀 ꟛ 👩‍👩‍👧",
    "a b c\n\n\td  e",
    " \n",
    "",
    None,
    "x" * 5000 + " " + "y z " * 3000,
    "▁ </s><s><unk><0x41>",
]


def test_word_ids_are_those_of_the_tokenizers_library(folder, monkeypatch):
    path = os.path.join(folder, "word_bpe_49k.json")
    rng = random.Random(3)
    texts = [t or "" for t in TEXTS] + ["".join(rng.choice("ab'sS.,1 é\nΣ́<|") for _ in range(rng.randrange(40))) for _ in range(500)]
    expected = [e.ids for e in Tokenizer.from_file(path).encode_batch(texts, add_special_tokens=False)]
    vocabulary = vocabularies.WordVocabulary(path)
    for limit in (10**9, 0):  # With and without words remembered from before.
        monkeypatch.setattr(vocabularies, "REMEMBERED_BYTES", limit)
        found = [ids for at in range(0, len(texts), 50) for ids in vocabulary.encode([t.encode() for t in texts[at : at + 50]])]
        assert [np.frombuffer(ids, "<u4").tolist() for ids in found] == expected


def test_each_different_word_is_looked_up_once(folder):
    class Counted(dict):
        looked_up = 0

        def get(self, word):
            self.looked_up += 1
            return super().get(word)

    vocabulary = vocabularies.WordVocabulary(os.path.join(folder, "word_bpe_49k.json"))
    vocabulary.known = Counted()
    first, second, third = vocabulary.encode([b"one two two", None, b"two\tone " * 1000])
    assert vocabulary.known.looked_up <= 3  # White space at an end leaves an empty word.
    assert len(first) == 12 and second == b"" and third == (first[4:8] + first[:4]) * 1000


def test_byte_ids_are_those_of_the_tokenizers_library(folder):
    path = os.path.join(folder, "byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    vocabulary = vocabularies.ByteVocabulary(path)
    for text in [t or "" for t in TEXTS] + ["a" + " " * 150_000 + "b"]:
        ids = vocabulary.encode(text).tolist()
        assert ids == tokenizer.encode(text, add_special_tokens=False).ids
        assert b"".join(vocabulary.tokens[i] for i in ids) == text.encode()


@pytest.mark.parametrize(("n", "top"), [(0, 0), (1, 2**64 - 1), (5, 3), (700, 10**6), (257, 0), (70_000, 2**50)])
def test_compressed_numbers_come_back(n, top):
    rng = np.random.default_rng(n)
    numbers = np.sort(rng.integers(0, top, n, dtype=np.uint64, endpoint=True))
    data = elias_fano.encoded(numbers)
    found = elias_fano.Numbers(data)
    assert len(found) == n and (found.part(0, n) == numbers).all()
    for start in rng.integers(0, n, 30) if n else []:
        end = int(rng.integers(start, n + 1))
        assert found[int(start)] == numbers[start] and (found.part(int(start), end) == numbers[start:end]).all()
    if n > 1000:
        assert 8 * len(data) / n < 2.2 + np.log2(top / n)


def test_token_files_give_back_every_document(spark, folder, scratch):
    rng = random.Random(4)
    rows = [(-(2**63), "lowest"), (2**63 - 1, "highest"), (None, "no id"), (None, None), (7, "same id"), (7, "and other text"), (7, "same id")]
    rows += [(i * 3, TEXTS[i % len(TEXTS)]) for i in range(10, 400)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*row, 1) for row in rows], "doc_id long, text string, start int").repartition(5)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")  # Several files for few rows.
    files = token_files.written(docs, scratch)
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    found = sorted(token_files.documents(files).collect(), key=lambda r: r.start)
    assert files.count() > 1 and [r.start for r in found] == np.cumsum([0, *(r.n_tokens for r in found)])[:-1].tolist()
    ids = [r.doc_id for r in found]
    assert ids[:2] == [None, None] and ids[2:] == sorted(row[0] for row in rows if row[0] is not None)
    tokenizer = Tokenizer.from_file(os.path.join(folder, "word_bpe_49k.json"))
    encoded = {text: (*tokenizer.encode(text or "", add_special_tokens=False).ids, 2) for _, text in rows}
    expected = Counter((doc_id, encoded[text]) for doc_id, text in rows)
    assert Counter((r.doc_id, tuple(np.frombuffer(r.ids, "<u4").tolist())) for r in found) == expected
    one = token_files.TokenFile(files.orderBy("part").first().path)
    assert one.document(2).tolist() == np.frombuffer(found[2].ids, "<u4").tolist()
    assert token_files.documents(token_files.written(docs.limit(0), scratch)).count() == 0


def plain_alignment(a, b):
    """Groups and links of two lists of (id, bytes), token by token."""
    spans = []
    for tokens in (a, b):
        ends = np.cumsum([len(t) for _, t in tokens]).tolist()
        spans.append([(i, end - len(t), end) for (i, t), end in zip(tokens, ends, strict=True)])
    links = [(i, j) for i, s, e in spans[0] for j, t, f in spans[1] if s < f and t < e]
    groups, begin = [], 0
    for cut in sorted({e for *_, e in spans[0]} & {e for *_, e in spans[1]}):
        groups.append("|".join(",".join(str(i) for i, s, e in side if begin <= s and e <= cut) for side in spans))
        begin = cut
    return ";".join(groups), links


def test_alignment_matches_a_comparison_of_all_tokens(spark, folder):
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    tokens = [v(os.path.join(folder, f)).tokens for v, f in ((vocabularies.byte_vocabulary, "byte_bpe_50k.json"), (vocabularies.piece_vocabulary, "piece_bpe_32k.model"))]
    rng = random.Random(8)
    texts = [t[:300] if t else t for t in TEXTS] + ["".join(rng.choice(["the ", "un", "aligned", "é", " 12", "\n", "👩"]) for _ in range(25)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], "doc_id int, text string, pairs string")
    found = alignment.aligned(docs)
    expected, counts = {}, Counter()
    for i, text in enumerate(texts):
        own = [[(int(t), side[t]) for t in ids] for side, ids in zip(tokens, (a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)), strict=True)] if text else [[], []]
        if any(b"".join(t for _, t in side) != f" {text}".encode() for side in own):
            own = [[], []]
        expected[i] = (len(own[0]), len(own[1]), *plain_alignment(*own))
        counts.update(set(expected[i][3]))
    rows = {r.doc_id: r for r in found.collect()}
    assert {i: (r.n_a, r.n_b, r.groups) for i, r in rows.items()} == {i: e[:3] for i, e in expected.items()}
    assert all(r.n_groups == (r.groups.count(";") + 1 if r.groups else 0) for r in rows.values()) and rows[7].n_a == 0
    most = {}
    for (one, _), n in counts.items():
        most[one] = max(n, most.get(one, 0))
    for most_sent in (3, 10**6):  # Nearly all pairs joined by a shuffle, or none.
        figures = {r.doc_id: r for r in alignment.rated(found, alignment.pair_counts(found), "doc_id", most_sent).collect()}
        assert {i: (r.n_links, r.n_best, r.count_sum) for i, r in figures.items()} == {
            i: (len(links), sum(counts[x] == most[x[0]] for x in links), sum(counts[x] for x in links)) for i, (*_, links) in expected.items() if links
        }
    assert alignment.aligned(docs.limit(0)).count() == 0


@pytest.mark.parametrize("spread", [3, 40, 100_000])
def test_nearest_entries_match_all_distances(spread):
    rng = np.random.default_rng(spread)
    for entries, dimensions in ((64, 4), (64, 1), (7, 3), (1, 2)):
        book = rng.integers(-spread, spread, (entries, dimensions))
        points = np.concatenate([rng.integers(-2 * spread, 2 * spread, (500, dimensions)), book])
        distances = ((points[:, None] - book) ** 2).sum(axis=2)
        best, distance = vector_codes.Codebook(book).nearest(points)
        assert (best == distances.argmin(axis=1)).all() and (distance == distances.min(axis=1)).all()


def test_codebooks_match_plain_rounds_over_all_vectors(spark):
    rng = np.random.default_rng(6)
    vectors = rng.normal(0, 0.2, (300, 8)).round(2)
    vectors[100:200] = vectors[100]  # Made-up copies: a third of all rows.
    rows = [(i * 7 % 300, v.tolist(), "x") for i, v in enumerate(vectors)]
    odd = [(None, None, "x"), (-1, [None] * 8, "x"), (-2, [0.0] * 7 + [float("nan")], "x"), (-3, [float("-inf")] * 8, None)]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, code string").repartition(4)
    usable = vector_codes.usable(table)
    codebooks = vector_codes.fitted(usable, parts=4)
    points = np.floor(256 * np.array([v for _, v, _ in sorted(rows)], np.float32)).astype(np.int64).reshape(300, 4, 2)
    expected = points[:64].copy()
    for step in range(3):
        nearest = ((points[:, None] - expected) ** 2).sum(axis=3).argmin(axis=1)
        if step < 2:
            for part, entry in np.ndindex(4, 64):
                own = points[nearest[:, part] == entry, part]
                expected[entry, part] = own.sum(axis=0) // len(own) if len(own) else expected[entry, part]
    assert (codebooks == expected.transpose(1, 0, 2)).all()
    codes = {r.vec_id: r for r in vector_codes.coded(usable, codebooks).collect()}
    assert len(codes) == 300 and all(list(codes[i].code) == nearest[i].tolist() for i in range(300))
    assert codes[5].error == ((points[5] - expected[nearest[5], range(4)]) ** 2).sum()
    none = usable.limit(0)
    assert vector_codes.coded(none, vector_codes.fitted(none)).count() == 0


def test_queries_return_a_row_for_each_row(spark, data_dir):
    tables = f"{data_dir}/sf0.001"
    docs, vectors = (spark.read.parquet(f"{tables}/{name}.parquet").count() for name in ("documents", "embeddings"))
    assert queries.token_file_documents(spark, tables).select("doc_id", "start", "n_tokens", "ids_crc32").distinct().count() == docs
    assert queries.aligned_tokens(spark, tables).filter("n_groups <= n_a and n_links >= n_a and n_best <= n_links").count() == docs
    codes = queries.vector_codes_by_label(spark, tables)
    assert codes.filter("length(code) = 32 and error <= label_error").count() == vectors
