"""Each operator against a brute-force version on small rows, odd ones included.

All texts, labels and vectors here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerlake.llm import (
    decontamination, lines, mixing, near_duplicates, neighbours, passages, quality, sharding, tokens, toxicity,
)
from ledgerlake.llm.components import components

WORDS = [f"w{i}" for i in range(400)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


@pytest.fixture(scope="module")
def odd_texts():
    base = prose(1, 200)
    edited = base.split()
    edited[100] = "other"
    return [
        (0, base), (1, base), (2, " ".join(edited)), (3, None), (4, ""), (5, " \t\n "), (6, "one"), (7, "one"),
        (8, prose(2, 60) + " " + " ".join(base.split()[20:90])), (9, "ha " * 3000), (10, "É " + prose(3, 5000)), (11, prose(4, 49)),
    ]


def test_passages_match_brute_force(texts, odd_texts):
    first, want = {}, {}
    for i, text in odd_texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        gone = set()
        for k in range(len(words) - 49):
            if first.setdefault(tuple(words[k : k + 50]), i) < i:
                gone |= set(range(k, k + 50))
        want[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    got = {r.doc_id: (r.n_words, r.n_removed, r.text) for r in passages.without_repeats(texts(odd_texts)).collect()}
    assert got == want
    assert got[1][1] == 200


def test_rows_with_equal_ids_keep_their_own_passages(texts):
    shared = prose(90, 60)
    rows = [(1, shared), (2, prose(91, 300)), (2, prose(92, 80) + " " + shared), (2, shared), (2, shared), (2, prose(91, 300)), (None, shared), (3, prose(91, 300))]
    got = sorted((r.doc_id or 0, r.n_words, r.n_removed) for r in passages.without_repeats(texts(rows)).collect())
    assert got == [(0, 60, 0), (1, 60, 0), (2, 60, 60), (2, 60, 60), (2, 140, 60), (2, 300, 0), (2, 300, 0), (3, 300, 300)]


@pytest.mark.parametrize("n", [2, 5])
def test_near_duplicates_match_all_pairs(texts, odd_texts, n):
    variants = []
    for seed in range(40):
        words = prose(50, 120).split()
        for k in random.Random(seed).sample(range(120), seed % 12):
            words[k] = f"x{seed}"
        variants.append((100 + seed, " ".join(words)))
    rows = odd_texts + variants
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(words[k : k + n]) for k in range(max(1, len(words) - n + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(texts(rows), n).collect()}
    assert {i: r.component_id for i, r in got.items()} == group
    assert {i: r.n_shingles for i, r in got.items()} == {i: len(s) for i, s in sets.items()}
    assert all(r.kept == (r.component_id == i) for i, r in got.items())


def test_one_pair_connects_two_groups_of_copies(spark):
    # per key, copies 0 and 1 and copies 2 and 3, of which only 1 and 3 are alike across
    shared = list(range(80))
    sets = [shared + list(range(100, 118)), shared + list(range(100, 109)), shared + list(range(200, 218)), shared + list(range(200, 209))]
    alike = {(a, b) for a in range(4) for b in range(4) if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})}
    assert alike == {(a, b) for a in range(4) for b in range(4)} - {(0, 2), (2, 0)} - {(0, 3), (3, 0)} - {(1, 2), (2, 1)}
    rows = [(key, 4 * key + k) for key in range(60) for k in random.Random(key).sample(range(4), 4)]
    docs = spark.createDataFrame(rows, "key long, doc_id long")
    full = spark.createDataFrame([(doc, sets[doc % 4]) for _, doc in rows], "doc_id long, shingles array<long>")
    links = near_duplicates._compared(docs, docs, full)
    assert {r.node: r.component for r in components(links).collect()} == {doc: 4 * key for key, doc in rows}


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(0, 30)] + [(100, i) for i in range(101, 140)] + [(7, 7), (1, 0)]
    got = {r.node: r.component for r in components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**dict.fromkeys(range(31), 0), **dict.fromkeys(range(100, 140), 100)}


def test_mixture_meets_targets_within_three_uses(texts):
    rows = [(i, prose(i, 1 + i % 90)) for i in range(300)] + [(900, None), (901, "")]
    docs = texts(rows)
    got = mixing.mixture(docs, block=64).toPandas()
    again = mixing.mixture(docs.repartition(5), block=64).toPandas()
    assert got.sort_values("doc_id").taken.tolist() == again.sort_values("doc_id").taken.tolist()
    assert (got.taken <= 3 * got["size"]).all() and len(got) == 302
    per = got.groupby("source_size").agg(taken=("taken", "sum"), target=("target", "first"))
    assert ((per.taken - per.target).abs() <= 1).all()
    assert got.taken.sum() == pytest.approx(got["size"].sum(), abs=3)


def test_targets_stop_at_three_times_the_source(spark):
    sizes = spark.createDataFrame([("a", 1000), ("b", 10), (None, 500)], "source string, size long")
    got = {r.source: r.target for r in mixing.targets(sizes).collect()}
    # weights 1, 2, 3: b is full at 30, and the other 1480 go 1 to 3
    assert got == pytest.approx({"a": 370.0, "b": 30.0, None: 1110.0})


@pytest.mark.parametrize("most_words", [decontamination.MOST_WORDS, 20])
def test_contamination_matches_brute_force(spark, texts, monkeypatch, most_words):
    monkeypatch.setattr(decontamination, "MOST_WORDS", most_words)
    items = [(1, prose(70, 30)), (2, "Short, ITEM!"), (3, None), (4, "..."), (5, prose(70, 30))]
    benchmark = spark.createDataFrame(items, "item_id int, text string")
    rows = [
        (0, prose(71, 20) + " " + " ".join(prose(70, 30).split()[5:25])), (1, "a short item"), (2, None), (3, prose(70, 12)),
        (4, prose(72, 900) + " short-item"), (5, ""),
    ]
    clean = lambda text: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").lower())
    want = {}
    for i, text in rows:
        words, hit, found = clean(text), set(), set()
        for item, passage in items:
            p = clean(passage)
            n = min(13, len(p))
            for a in range(len(p) - n + 1 if n else 0):
                for b in range(len(words) - n + 1):
                    if words[b : b + n] == p[a : a + n]:
                        hit |= set(range(b, b + n))
                        found.add(str(item))
        digest = hashlib.sha256(",".join(sorted(found)).encode()).hexdigest()
        want[i] = (len(words), len(hit), len(found), digest, bool(hit) and 20 * len(hit) >= len(words))
    got = decontamination.contamination(texts(rows), benchmark).collect()
    assert {r.doc_id: tuple(r)[1:6] for r in got} == want
    assert want[0][2] == 2 and not want[4][4]


def test_neighbours_match_brute_force(spark):
    x = np.random.default_rng(1).normal(size=(300, 12)).astype(np.float32)
    x[40:80] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(500, None), (600, [0.0] * 12), (700, [float("nan")] * 12), (800, [1.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = neighbours.nearest(vectors, vectors.filter("vec_id % 20 = 0")).toPandas()
    assert set(got.query_id) == set(range(0, 300, 20))
    for query, found in got.groupby("query_id"):
        d = np.sqrt(((x.astype(float) - x[query].astype(float)) ** 2).sum(1))
        best = sorted((d[i], i) for i in range(300) if i != query)[:10]
        found = found.sort_values("rank")
        assert found.vec_id.tolist() == [i for _, i in best]
        assert found.score.tolist() == [s for s, _ in best]


def test_far_vectors_change_no_neighbours(spark):
    x = np.random.default_rng(2).normal(size=(300, 64)).astype(np.float32)
    near = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    far = spark.range(1000, 7000).select(F.col("id").alias("vec_id"), F.array(*[F.randn(i) * 1e6 for i in range(64)]).alias("embedding"))
    found = lambda vectors: neighbours.nearest(vectors, near).orderBy("query_id", "rank").collect()
    alone = found(near)
    assert len(alone) == 3000
    assert found(near.unionByName(far.withColumn("embedding", F.col("embedding").cast("array<float>")))) == alone


def test_few_vectors_are_all_found(spark):
    x = np.vstack([np.eye(64), -np.eye(64)])[[0, 64, 3, 70]]
    vectors = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<float>")
    found = neighbours.nearest(vectors, vectors).groupBy("query_id").count()
    assert sorted(map(tuple, found.collect())) == [(i, 3) for i in range(4)]


def test_one_more_shard_takes_only_into_itself(texts, odd_texts):
    got = sharding.sharded(texts([*odd_texts, *[(i, "x") for i in range(1000, 1400)]]), shards=5).toPandas()
    assert ((got.grown_shard == got.shard) | (got.grown_shard == 5)).all()
    for _, shard in got.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
        assert 50 < len(shard) < 120


def test_token_counts_match_whole_encoding(texts, odd_texts, monkeypatch):
    sentencepiece = pytest.importorskip("sentencepiece")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    rows = [*odd_texts, (20, "  two  blanks "), (21, "<s> special </s>"), (22, prose(9, 60_000))]
    got = {r.doc_id: (r.n_bytes, r.n_tokens, r.over_limit) for r in tokens.token_counts(texts(rows), path).collect()}
    for i, text in rows:
        n = len(model.encode(text or ""))
        assert got[i] == (len((text or "").encode()), n, n > 4096)


def test_repeated_lines_keep_the_first(texts):
    line = "the quick brown fox jumps over the lazy dog while seven wizards quietly mix strange potions at night"
    line += " until the old clock in the tower strikes twelve"
    near = line.replace("seven", "eight")
    rows = [(3, f"{near}\nunique line of the third"), (1, f"intro\n\n{line}\n\n{line.upper()}"), (2, None), (4, ""), (5, "***\n***")]
    got = {r.doc_id: (r.n_lines, r.n_removed, r.text) for r in lines.without_repeated_lines(texts(rows)).collect()}
    assert got == {
        1: (5, 1, f"intro\n\n{line}\n"), 2: (0, 0, None), 3: (2, 1, "unique line of the third"), 4: (1, 0, ""), 5: (2, 1, "***"),
    }


def test_repeated_lines_match_all_pairs(texts):
    variants = []
    for seed in range(60):
        words = [f"{w}{'abcdefghijkl'[: k % 12]}" for k, w in enumerate(prose(80 + seed % 3, 30).split())]
        for k in random.Random(seed).sample(range(30), seed % 6):
            words[k] = f"changed{seed}"
        variants.append(" ".join(words))
    rows = [(i, "\n".join(variants[i * 4 : i * 4 + 4])) for i in range(15)] + [(50, "Überall 27 häuser\n--\n--\nüberall 27 häuser")]

    def shingles(line):
        return {line[k : k + 9] for k in range(max(1, len(line) - 8))}

    places = [(i, at, shingles(line.lower())) for i, text in rows for at, line in enumerate(text.split("\n"))]
    group = list(range(len(places)))
    for _ in range(8):
        for a, (_, _, x) in enumerate(places):
            for b, (_, _, y) in enumerate(places):
                if 100 * len(x & y) >= 80 * len(x | y):
                    group[a] = group[b] = min(group[a], group[b])
    kept = {(i, at) for k, (i, at, _) in enumerate(places) if group[k] == k}
    want = {i: "\n".join(line for at, line in enumerate(text.split("\n")) if (i, at) in kept) for i, text in rows}
    assert 5 < len(kept) < 50
    assert {r.doc_id: r.text for r in lines.without_repeated_lines(texts(rows)).collect()} == want


def test_lines_compare_every_character(texts):
    notice = "this notice about opening hours of the town library was last changed by the office on {} and holds until further notice for all readers, guests and staff of the main building and its two branches"
    rows = [(1, notice.format("2021-03-14")), (2, notice.format("2019-12-05")), (3, "result: " + "+" * 21), (4, "result: ++" + "-" * 23)]
    got = {r.doc_id: r.n_removed for r in lines.without_repeated_lines(texts(rows)).collect()}
    assert got == {1: 0, 2: 1, 3: 0, 4: 0}


def test_every_run_counts_in_toxicity_ratios(spark, texts):
    draw = random.Random(5)
    words = sorted({"".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=4)) for _ in range(20_000)})
    ratios = spark.createDataFrame([(int.from_bytes(f"{w} ".encode(), "big"), 5.0) for w in words], "code long, counted double")
    rows = [(i, " ".join(words[i::20])) for i in range(20)] + [(0, "1 2"), (30, None)]
    slices = toxicity.sliced(texts(rows))
    scored = toxicity.compared(slices, toxicity.asked(slices), ratios.withColumn("backed_off", F.lit(0.0)))
    got = sorted((r.doc_id, r.n_words, r.clear + r.faint + r.backed_off) for r in scored.collect())
    assert got == sorted([(i, len(words[i::20]), 5.0) for i in range(20)] + [(0, 2, 0.0), (30, 0, 0.0)])


def test_toxicity_on_held_out_texts(spark, texts):
    rows = [(i, prose(i, 40) + (" vile rotten" if i % 4 == 0 else "")) for i in range(600)] + [(900, None), (901, "")]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(600)] + [(900, None)], "doc_id long, toxic int")
    got = toxicity.toxicity(texts(rows), labels).toPandas().set_index("doc_id")
    held = got[got.held_out & (got.index < 600)]
    assert len(held) > 100 and ((held.predicted == 1) == (held.index % 4 == 0)).mean() > 0.98
    assert got.score.between(0, 1).all() and (got.predicted[[900, 901]] == 0).all()


def test_quality_on_unlabelled_texts(spark, texts):
    rows = [(i, prose(i, 50) if i % 3 else "BUY!! NOW!! " * 20) for i in range(300)] + [(900, None)]
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(0, 150)], "doc_id long, quality int")
    got = quality.scores(texts(rows), labels).toPandas().set_index("doc_id")
    rest = got.loc[150:299]
    assert (rest.kept == (rest.index % 3 > 0)).mean() > 0.98
    assert len(quality.good_documents(texts(rows), labels).columns) == 5


def test_empty_tables(spark, texts):
    none = texts([])
    labels = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    benchmark = spark.createDataFrame([], "item_id int, text string")
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for result in (
        passages.without_repeats(none), near_duplicates.near_duplicates(none), mixing.mixture(none),
        lines.without_repeated_lines(none), decontamination.contamination(none, benchmark), neighbours.nearest(vectors, vectors),
        toxicity.toxicity(none, labels), sharding.sharded(none), quality.scores(none, labels),
    ):
        assert result.count() == 0
