"""Phrase mining against a plain count on small rows. All texts are made up."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from ledgerlake.llm import collocations

FIXED = ["new york city", "new york", "per cent", "étude de cas", "of the"]


def prose(seed: int, n: int) -> str:
    draw = random.Random(seed)
    words = [f"w{i}" for i in range(25)] + FIXED
    return "".join(draw.choice(words) + draw.choice([" "] * 8 + [", ", "\t", " . "]) for _ in range(n))


def mined(rows, longest, least, covered, top):
    f, n = Counter(), Counter()
    for text, lang in rows:
        lang = lang or "und"
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang] += len(words)
            f.update((lang, *words[k : k + m]) for m in range(1, longest + 1) for k in range(len(words) - m + 1))
    found = {p: a for p, a in f.items() if len(p) > 2 and a >= least}
    covers = Counter()
    for (lang, *words), a in found.items():
        for m in range(2, len(words)):
            for k in range(len(words) - m + 1):
                inner = (lang, *words[k : k + m])
                covers[inner] = max(covers[inner], a)
    out = []
    for lang in n:
        rank = []
        for p, a in found.items():
            if p[0] == lang and 100 * covers[p] < covered * a:
                cuts = [(f[p[: k + 1]], f[(lang, *p[k + 1 :])]) for k in range(1, len(p) - 1)]
                score, _, l, r = min((10**6 * a * a // (l * r), k, l, r) for k, (l, r) in enumerate(cuts))
                rank.append((-score, -a, " ".join(p[1:]).encode(), l, r))
        out += [(lang, k, p.decode(), -a, l, r, n[lang], -s) for k, (s, a, p, l, r) in enumerate(sorted(rank)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("longest, least, covered, top, group", [(3, 10, 50, 2000, 2_000_000), (4, 3, 60, 40, 100), (2, 5, 50, 2000, 3000)])
def test_matches_plain_count(spark, monkeypatch, longest, least, covered, top, group):
    monkeypatch.setattr(collocations, "GROUP", group)
    monkeypatch.setattr(collocations, "GATHERED", group)
    rows = [(prose(i, 60), ["en", "de", None][i % 3]) for i in range(90)]
    rows += [(None, "en"), ("", "en"), (" .,\n", None), ("one", "xx"), (prose(5, 8000), "en"), ("New YORK", "de"), ("New YORK", "de")]
    docs = spark.createDataFrame([(*row, 1, "x") for row in rows], "text string, lang string, n int, words string").repartition(3)
    got = collocations.collocations(docs, longest, least, covered, top).collect()
    assert sorted(map(tuple, got)) == mined(rows, longest, least, covered, top)
    assert len(got) > 50


def test_empty_table(texts):
    assert collocations.collocations(texts([])).count() == 0
    assert collocations.collocations(texts([(1, None), (2, "a b")])).count() == 0
