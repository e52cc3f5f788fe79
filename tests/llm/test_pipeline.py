"""The stages of the corpus pipeline, alone on small made-up rows and together on the test tables."""

from __future__ import annotations

import random
from collections import Counter

import corpus_pipeline
from ledgerlake.llm import decontamination, mixing, near_duplicates, quality, sharding
from ledgerlake.sources.tables import read_table

WORDS = [f"word{i}" for i in range(300)]


def prose(seed: int, n: int) -> str:
    return " ".join(random.Random(seed).choices(WORDS, k=n))


def test_quality_stage_with_odd_labels_and_rows(spark):
    rows = [(i, prose(i, 60) if i % 4 else prose(i, 30) + " cheap casino offer" * 5, "a", "en", 1) for i in range(400)]
    rows += [(1, rows[1][1], "a", "en", 1), (900, None, None, None, 1), (901, "", "a", None, 1), (None, prose(3, 50), "a", "en", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, lang string, score int")
    marks = [(i, int(i % 4 > 0)) for i in range(200)]
    # repeated, contradictory and missing labels
    labels = spark.createDataFrame(marks + marks[:50] + [(300, 1), (300, 0), (301, None), (None, 1)], "doc_id long, quality int")
    scored = quality.scores(docs, labels).toPandas()
    assert len(scored) == len(rows) and scored[["score", "content_score", "page_score"]].notna().all().all()
    rest = scored[scored.doc_id.between(200, 399)]
    assert (rest.kept == (rest.doc_id % 4 > 0)).mean() > 0.97
    kept = quality.good_documents(docs, labels)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect())[1] == 2
    assert quality.scores(docs, labels.limit(0)).filter("score <> 0.5 OR NOT kept").count() == 0


def test_one_of_each_group_stays(spark):
    docs = spark.createDataFrame([(i, prose(i // 3, 80), i) for i in range(30)] + [(90, None, 0), (91, "", 0)], "doc_id long, text string, kept int")
    got = near_duplicates.distinct_documents(docs)
    assert got.columns == docs.columns and sorted(r.doc_id for r in got.collect()) == [*range(0, 30, 3), 90, 91]


def test_contaminated_documents_go(spark):
    item = prose(1, 40)
    docs = spark.createDataFrame([(1, prose(2, 20) + " " + item), (2, prose(3, 60)), (3, None), (3, None)], "doc_id long, text string")
    got = decontamination.decontaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert sorted(r.doc_id for r in got.collect()) == [2, 3, 3]


def test_short_passages_are_cut_out(spark):
    item = prose(1, 13)
    before, after = "«Été» " + prose(2, 300) + ",", ".\n" + prose(3, 300) + " 😀 end!\n" + " " * 300_000
    docs = spark.createDataFrame([(1, f"{before} {item.upper()}{after}", 5), (2, " as it is. ", 6)], "doc_id long, text string, spans int")
    got = decontamination.decontaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert got.columns == docs.columns
    # the separators before a word go with it
    assert {r.doc_id: (r.text, r.spans) for r in got.collect()} == {1: (before[:-1] + after, 5), 2: (" as it is. ", 6)}


def test_repeated_rows_and_clashing_columns_in_the_mix(spark):
    rows = [(i, prose(i, 50), "ab"[i % 2], i, i) for i in range(40)] + [(7, prose(7, 50), "b", 7, 7)] * 2 + [(99, None, "a", 0, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, copies int, doc int")
    got = mixing.mixed(docs)
    uses = Counter(r.doc_id for r in got.collect())
    assert got.columns == docs.columns and 99 not in uses
    assert uses[7] <= 3 * mixing.MOST and max(n for i, n in uses.items() if i != 7) <= mixing.MOST


def test_every_document_gets_a_shard(spark):
    docs = spark.createDataFrame([(i, prose(i, 5), 1) for i in range(50)] + [(1, None, 2)], "doc_id long, text string, shard int")
    assert sharding.sharded_documents(docs).count() == 51


def test_whole_run(spark, small):
    got = corpus_pipeline.run(spark, small).toPandas()
    docs = read_table(spark, small, "documents").toPandas().set_index("doc_id")
    assert 0.3 * len(docs) < got.doc_id.nunique() < len(docs)
    assert got.groupby("doc_id").size().max() <= mixing.MOST
    assert all(docs.text[i] == text for i, text in zip(got.doc_id, got.text))
    assert got["shard"].between(0, 39).all()
