"""Benchmark passages planted in documents are found, with substituted words too; clean documents are left alone."""

from __future__ import annotations

from tests.llm.rows import documents, prose
from vatline.llm import decontamination

ITEMS = {1: prose(101, 20), 2: prose(102, 50), 3: "only four short words", 4: "Repeated, words: " + "again " * 12}


def benchmark(spark, items=None):
    return spark.createDataFrame([*(items or ITEMS).items(), (5, None)], "item_id long, text string")


def found(spark, texts, items=None, **options):
    leaks = decontamination.benchmark_leaks(documents(spark, texts), benchmark(spark, items), **options)
    return {(r.doc_id, r.item_id): round(r.share, 2) for r in leaks.collect()}


def test_exact_passages_in_other_case_and_punctuation(spark):
    texts = {
        10: f"{prose(1, 300)} {ITEMS[1]} {prose(2, 300)}",
        11: ITEMS[2].upper().replace(" ", ", "),
        12: f"{ITEMS[1]}\n{prose(3, 20)}\n{ITEMS[2]}",
        13: prose(4, 2000),
        14: "so only four short words here",
    }
    assert found(spark, texts) == {(10, 1): 1, (11, 2): 1, (12, 1): 1, (12, 2): 1}


def test_substituted_inserted_and_missing_words(spark):
    words = ITEMS[2].split()
    substituted = [w if k % 7 else "other" for k, w in enumerate(words)]
    inserted = words[:25] + ["more", "words"] + words[25:]
    missing = words[:20] + words[23:]
    texts = {20: " ".join(substituted), 21: " ".join(inserted), 22: " ".join(missing), 23: " ".join(words[:20]) + prose(5, 50)}
    shares = found(spark, texts)
    assert set(shares) == {(20, 2), (21, 2), (22, 2)}
    assert shares[21, 2] == 1 and 0.8 < shares[20, 2] < 0.9 and shares[22, 2] == 0.94


def test_long_passages_of_longer_items(spark):
    items = {1: prose(111, 59), 2: prose(112, 400)}
    short, long = items[1].split(), items[2].split()
    changed = [w if k % 7 else "other" for k, w in enumerate(long[100:300])]
    texts = {
        30: " ".join([prose(11, 200), *short[20:50], prose(12, 200)]),
        31: " ".join([prose(13, 200), *changed, prose(14, 200)]),
        32: " ".join([prose(15, 200), *long[100:115], prose(16, 200)]),
    }
    assert set(found(spark, texts, items)) == {(30, 1), (31, 2)}


def test_phrases_far_apart_are_no_passage(spark):
    items = {1: prose(113, 15)}
    words = items[1].split()
    texts = {
        40: " ".join([*words[:7], prose(17, 4000), *words[8:]]),
        41: " ".join([*words[:7], prose(18, 5), *words[8:]]),
    }
    assert set(found(spark, texts, items)) == {(41, 1)}


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "Only four short words", 2: "長い川の向こうに古い町がある"}
    texts = {50: "only four, short words!", 51: "so only four short words here", 52: f"昨日の話。{items[2]}。また明日", 53: "短い文です"}
    assert found(spark, texts, items) == {(50, 1): 1, (52, 2): 1}


def test_leaking_documents_go_and_others_stay(spark):
    rows = [(1, ITEMS[1]), (1, ITEMS[1]), (2, None), (3, ""), (None, "clean text"), (4, prose(7, 100)), (4, prose(7, 100))]
    kept = decontamination.drop_leaking_documents(documents(spark, rows), benchmark(spark))
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["2", "3", "4", "4", "None"]


def test_an_empty_benchmark_finds_nothing(spark):
    empty = spark.createDataFrame([], "item_id long, text string")
    assert decontamination.benchmark_leaks(documents(spark, {1: prose(1, 50)}), empty).count() == 0
