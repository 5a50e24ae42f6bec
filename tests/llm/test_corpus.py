"""Operators that compare documents, against brute force on small made-up corpora."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerline.llm import bwt_index, mixing, near_dedup, repeats, sharding
from ledgerline.llm.shingles import shingle_set
from ledgerline.operators.components import components

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def made_up(seed, n):
    """Documents with copies, edited copies, shared passages, and missing or repeated values."""
    rng = random.Random(seed)

    def new(k):
        return [f"{rng.choice('abcdefgh')}{rng.randrange(4000)}" for _ in range(k)]

    passage, texts = new(90), []
    for i in range(n):
        kind = i % 6
        text = new(rng.randrange(60, 200))
        if kind == 1:
            text = texts[-1].split()
        elif kind == 2:
            text = [w if rng.random() > 0.03 else "edited" for w in texts[-1].split()]
        elif kind == 3:
            text = text[:30] + passage[rng.randrange(10) :] + text[30:]
        texts.append(" ".join(text))
    rows = [(i, text, "en", rng.choice(["s1", "s2", None]), len(text)) for i, text in enumerate(texts)]
    return rows + [(n, None, None, "s1", None), (n + 1, "", None, None, 0), (n + 2, "a b", "en", "s2", 3), rows[0], (None, "c " * 300, "en", "s1", 600), (None, "c " * 300, "en", "s1", 600)]


@pytest.fixture(scope="module")
def rows():
    return made_up(3, 90)


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS).repartition(5)


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(200)] + [(1000 + i, 1001 + i) for i in range(40)] + [(5, 5)]
    root = {x: x for pair in links for x in pair}
    for _ in range(60):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    found = {r.node: r.root for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {x: r for x, r in root.items() if x != r}


def test_near_duplicates_match_a_comparison_of_all_pairs(docs, rows):
    def shingles(text):
        words = (text or "").lower().split()
        return frozenset(tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))) if words else frozenset()

    known = {r[0]: shingles(r[1]) for r in rows if r[0] is not None}
    root = {i: i for i in known}
    for _ in range(4):
        for i, a in known.items():
            for j, b in known.items():
                if a and b and 4 * len(a & b) >= 3 * len(a | b):
                    root[i] = root[j] = min(root[i], root[j])
    result = near_dedup.near_duplicates(docs).collect()
    assert len(result) == len(rows)
    for r in result:
        if r.doc_id is not None:
            assert (r.n_shingles, r.component_id, r.kept) == (len(known[r.doc_id]), root[r.doc_id], root[r.doc_id] == r.doc_id)
    left = Counter(r.doc_id for r in near_dedup.one_of_each(docs).collect())
    assert left == Counter([*set(root.values()), None])


def test_edited_copies_of_edited_copies_are_one_group(spark):
    rng = random.Random(8)
    texts = [[f"w{i}" for i in range(204)]]
    for i in range(1, 6_000):
        text = list(rng.choice(texts))
        for k in rng.sample(range(204), rng.randint(2, 5)):
            text[k] = f"e{i}-{k}"
        texts.append(text)
    docs = spark.createDataFrame([(i, " ".join(text)) for i, text in enumerate(texts)], "doc_id long, text string")
    assert near_dedup.near_duplicates(docs.repartition(8)).filter("component_id != 0").count() == 0


def test_letters_on_one_form_are_not_compared_in_pairs(spark):
    form = " ".join(f"form{i}" for i in range(170))

    def met(letters):
        texts = [" ".join(f"own{i}x{j}" for j in range(30)) + " " + form for i in range(letters)]
        assert not near_dedup.similar(texts[0].encode(), texts[1].encode())
        assert near_dedup.similar(texts[0].encode(), texts[1].encode(), percent=70)
        counts = np.zeros(1 << near_dedup.SLOT_BITS, np.int32)
        for text in texts:
            np.add.at(counts, shingle_set(text.encode()) >> np.uint64(64 - near_dedup.SLOT_BITS), 1)
        rows = []
        for i, text in enumerate(texts):
            n, rare = near_dedup.rarest(text.encode(), counts)
            rows += [(i, n, n - place, int(shingle)) for place, shingle in enumerate(rare)]
        smaller, larger = near_dedup.rare_shingle_sides(spark.createDataFrame(rows, "node long, n int, left int, shingle long"))
        return smaller.join(larger, ["shingle", "size_class"]).count()

    assert 0 < met(120) <= 2.1 * met(60)


def test_windows_found_by_the_index_match_a_count():
    rng = random.Random(4)
    for width in (1, 2, 5, 9) * 25:
        strings = [bytes(rng.choice(b"ab\0") for _ in range(rng.randrange(30))) for _ in range(rng.randint(1, 6))]
        times = Counter(s[i : i + width] for s in strings for i in range(len(s) - width + 1))
        expected = [[times[s[i : i + width]] > 1 for i in range(len(s) - width + 1)] for s in strings]
        assert [x.tolist() for x in bwt_index.repeated_windows(strings, width)] == expected


@pytest.mark.parametrize("most_strings", [1_000, 3, 1])
def test_long_repeats_match_a_count_of_all_windows(spark, docs, rows, monkeypatch, most_strings):
    monkeypatch.setattr(repeats, "MOST_STRINGS", most_strings)
    texts = [(r[1] or "").encode() for r in rows]
    times = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    expected = Counter()
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if times[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        kept = bytes(c for c, g in zip(text, gone, strict=True) if not g)
        expected[len(text), sum(gone), len([s for s in bytes(gone).split(b"\0") if s]), kept] += 1
    found = Counter((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.deduplicated(docs).collect())
    assert found == expected


@pytest.mark.parametrize("most_strings", [1_000, 3, 1])
def test_shorter_passages_are_counted_and_stay(spark, rows, monkeypatch, most_strings):
    monkeypatch.setattr(repeats, "MOST_STRINGS", most_strings)
    rng = random.Random(8)

    def new(k):
        return " ".join(f"{rng.choice('abcdefgh')}{rng.randrange(1000, 4000)}" for _ in range(k))

    # Made-up texts: one passage of 55 words in two texts, one of 45, and phrases that come again soon in one text.
    long, short, phrases = new(55), new(45), [new(12), new(17), new(23)]
    texts = [f"{new(40)} {shared} {new(30 * i)}".strip() for i, shared in enumerate([long, long, short, short, new(55)])]
    texts += [" ".join(rng.choice(phrases) for _ in range(9)) for _ in range(6)]
    docs = spark.createDataFrame([(i, text) for i, text in enumerate([*texts, *(r[1] for r in rows)])], "doc_id long, text string")
    all_texts = {r.doc_id: (r.text or "").encode() for r in docs.collect()}

    def covered(width):
        times = Counter(t[i : i + width] for t in all_texts.values() for i in range(len(t) - width + 1))
        for doc_id, text in all_texts.items():
            gone = bytearray(len(text))
            for i in range(len(text) - width + 1):
                if times[text[i : i + width]] > 1:
                    gone[i : i + width] = b"\1" * width
            yield doc_id, "".join(chr(c) if g else "\0" for c, g in zip(text, gone, strict=True)).split("\0")

    passages = {doc_id: sum(len(part.split()) > 50 for part in parts) for doc_id, parts in covered(250)}
    removed = {doc_id: sum(map(len, parts)) for doc_id, parts in covered(400)}
    assert [passages[i] for i in range(5)] == [1, 1, 0, 0, 0] and not any(removed[i] for i in range(5))
    found = repeats.deduplicated(docs.repartition(5), passages=True).collect()
    assert {r.doc_id: (r.n_passages, r.n_removed) for r in found} == {i: (passages[i], removed[i]) for i in all_texts}


def test_shared_passages_go_by_their_number_of_words(spark):
    def prose(seed, n):
        return " ".join(f"w{seed}x{i}" for i in range(n))

    long, short = prose("long", 55), prose("short", 45)
    rows = [(i, f"{prose(i, 80)} {shared} {prose(i + 10, 80)}") for i, shared in enumerate([long, long, short, short, ""])] + [(5, None), (6, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("n_chars", F.char_length("text"))
    left = {r.doc_id: r for r in repeats.remaining_documents(docs, window=250, least_words=50).collect()}
    assert all("wlongx" not in left[i].text and left[i].text.split()[:79] == prose(i, 79).split() for i in (0, 1))
    assert all(left[i].text == rows[i][1] for i in (2, 3, 4)) and left[0].n_chars == len(left[0].text) and len(left) == 7


def test_targets_match_repeated_resharing(spark, docs):
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    own = {r.source: r.n for r in sizes.groupBy("source").agg(F.sum("size").alias("n")).collect()}
    names = sorted(own, key=lambda s: (s is None, s))
    weight = dict(zip(names, (3, 1, 2), strict=True))
    for share in (0.3, 1.5, 1.9):
        full, target = set(), {}
        while True:
            rest = share * sum(own.values()) - sum(2 * own[s] for s in full)
            free = [s for s in names if s not in full]
            target = {s: 2 * own[s] if s in full else rest * weight[s] / sum(weight[f] for f in free) for s in names}
            over = {s for s in free if target[s] > 2 * own[s]}
            if not over:
                break
            full |= over
        found = {r.source: r.target for r in mixing.source_targets(sizes, share=share).collect()}
        assert found == pytest.approx(target)


def test_mix_comes_near_its_targets_and_repeats_itself(spark, docs):
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    targets = mixing.source_targets(sizes)
    taken = mixing.copies(sizes, targets)
    for r in taken.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("n"), F.first("target").alias("target"), F.max("copies").alias("most")).collect():
        assert abs(r.n - r.target) <= 0.05 * r.target and r.most <= 2
    first, again = (Counter(map(tuple, mixing.mixed(d).collect())) for d in (docs, docs.repartition(3)))
    assert first == again and mixing.mixed(docs.limit(0)).count() == 0
    assert sum(len((r[1] or "").split()) * n for r, n in first.items()) == taken.agg(F.sum(F.col("copies") * F.col("size"))).first()[0]


def test_shards_are_balanced_and_growing_moves_slots_to_the_new_one_only(spark):
    records = spark.range(5_000).select(F.col("id").alias("doc_id"), (F.col("id") % 97 + 1).alias("size"), sharding.slot_of("id", 512).alias("virtual_slot"))
    loads = sharding.slot_loads(records)
    slots = sharding.balanced_map(loads, 16)
    rows = sharding.placed(records, slots, loads, ["doc_id"]).collect()
    by_shard = {}
    for r in rows:
        by_shard.setdefault(r.shard, []).append(r)
    sizes = [sum(r.size for r in own) for own in by_shard.values()]
    assert len(rows) == 5_000 and len(sizes) == 16 and max(sizes) - min(sizes) < 0.02 * max(sizes)
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by_shard.values())
    before = {r.virtual_slot: r.shard for r in slots.collect()}
    after = {r.virtual_slot: (r.version, r.shard) for r in sharding.grown_map(slots, loads, 16).collect()}
    moved = {s for s, (_, shard) in after.items() if shard != before[s]}
    assert {after[s] for s in moved} == {(2, 16)} and 0.03 < len(moved) / len(before) < 0.09


def test_pipeline_on_odd_and_empty_documents(spark, rows, scratch):
    spark.createDataFrame(rows, DOCS).write.parquet(f"{scratch}/some/documents.parquet")
    spark.createDataFrame([], DOCS).write.parquet(f"{scratch}/none/documents.parquet")
    pieces = corpus_pipeline.run(spark, f"{scratch}/some")
    assert pieces.count() > 50 and pieces.filter("length != bucket or offset != 0").count() == 0
    assert corpus_pipeline.run(spark, f"{scratch}/none").count() == 0


def test_common_shingles_are_counted_over_all_texts(spark):
    texts = spark.range(20_001).select(F.col("id").alias("node"), F.lit(b"one two three four five").alias("text"))
    assert near_dedup.slot_counts(texts).sum() == 20_001
