"""Importance resampling against a plain version on small rows. All texts are made up."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib

import pytest

from ledgerlake.llm import resampling

WORDS = [f"w{i}" for i in range(60)] + ["été", "größe"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + draw.choice(["", "", ",", " -- "]) for _ in range(n))


def features(text, longest):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    runs = [" ".join(words[k : k + n]) for n in range(1, longest + 1) for k in range(len(words) - n + 1)]
    return len(words), runs


@pytest.mark.parametrize("longest, buckets", [(1, 10_000), (3, 500)])
def test_matches_plain_version(spark, texts, longest, buckets):
    rows = [(i, prose(i, 10 + i % 50)) for i in range(200)]
    rows += [(500, None), (501, ""), (502, " .,\n"), (503, "É W1 w1.W2"), (504, prose(3, 9000)), (505, prose(7, 40)), (505, prose(7, 40))]
    items = [(1, "w1 w2 w3 größe w5"), (2, None), (3, prose(9, 30))]
    docs, target = [features(t, longest) for _, t in rows], [features(t, longest) for _, t in items]
    bucket = lambda run: zlib.crc32(run.encode()) % buckets
    s, t = [0] * buckets, [0] * buckets
    for counts, found in ((s, docs), (t, target)):
        for _, runs in found:
            for run in runs:
                counts[bucket(run)] += 1
    gain = [math.floor(1000 * math.log((b + 1) * (sum(s) + buckets) / ((a + 1) * (sum(t) + buckets)))) for a, b in zip(s, t)]
    want = []
    for (i, _), (n_words, runs) in zip(rows, docs):
        weight = sum(gain[bucket(run)] for run in runs) // len(runs) if runs else 0
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        want.append([i, len(runs), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), None, n_words])
    enough = sorted((x for x in want if x[5] >= 20), key=lambda x: (-x[3], x[0]))
    for rank, x in enumerate(enough[: len(enough) * 10 // 100], 1):
        x[4] = rank
    got = resampling.ranked(texts(rows), spark.createDataFrame(items, "item_id int, text string"), longest=longest, buckets=buckets)
    none_last = lambda x: tuple(math.inf if v is None else v for v in x)
    assert sorted(((r.doc.doc_id, *r[1:]) for r in got.collect()), key=none_last) == sorted((tuple(x[:5]) for x in want), key=none_last)


def test_drawn_documents_keep_their_columns(spark, texts):
    docs = texts([(i, prose(i, 30)) for i in range(50)]).withColumnRenamed("size", "score")
    target = spark.createDataFrame([("w1 w2",)], "text string")
    got = resampling.resampled(docs, target, percent=20)
    assert got.columns == docs.columns and got.count() == 10


def test_empty_tables(spark, texts):
    empty = spark.createDataFrame([], "text string")
    assert resampling.ranked(texts([]), empty).count() == 0
    assert resampling.ranked(texts([(1, prose(1, 30))]), empty, percent=100).head()["rank"] == 1
