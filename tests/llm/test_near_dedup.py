"""Near-duplicate groups against a comparison of all pairs of shingle sets."""

from __future__ import annotations

import random
import re
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import documents, lower_ascii, prose
from vatline.llm import near_dedup
from vatline.llm.components import connected_components


def shingles(text: str | None) -> frozenset:
    words = re.findall(r"[^\x20\x09-\x0D]+", lower_ascii(text or ""))
    if len(words) < 5:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[k:k + 5]) for k in range(len(words) - 4))


def smallest_reachable(nodes, links) -> dict:
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def varied_copies() -> dict[int, str]:
    """Forty texts, each with copies in which up to a tenth of the words differ, and chains of small edits."""
    pick = random.Random(8)
    texts, number = {}, 0
    for base in range(40):
        words = prose(base, pick.randrange(60, 300)).split()
        for _ in range(pick.randrange(1, 9)):
            for _ in range(pick.randrange(0, 4)):
                words[pick.randrange(len(words))] = f"x{pick.randrange(10**6)}"
            texts[number] = " ".join(words).upper() if number % 3 == 0 else " ".join(words)
            number += 1
    # Texts that share a passage but are no copies.
    shared = prose(999, 40)
    return texts | {1000 + k: f"{shared} {prose(2000 + k, 40)}" for k in range(30)}


@pytest.mark.parametrize("percent", [80, 85])
def test_groups_equal_those_of_all_pairs(spark, percent):
    texts = varied_copies() | {5000: None, 5001: "", 5002: " \n", 5003: "One two", 5004: "one\ttwo", 5005: "one two three"}
    sets = {i: shingles(t) for i, t in texts.items()}
    links = [(a, b) for a, b in combinations(texts, 2)
             if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept)
           for r in near_dedup.near_duplicate_report(documents(spark, texts), percent).collect()}
    expected = smallest_reachable(texts, links)
    assert got == {i: (len(sets[i]), expected[i], expected[i] == i) for i in texts}


def test_estimate_follows_the_similarity(spark):
    words = prose(1, 2000).split()
    changed = words[:1700] + prose(2, 300).split()
    a, b = " ".join(words), " ".join(changed)
    true = len(shingles(a) & shingles(b)) / len(shingles(a) | shingles(b))
    rows = documents(spark, {1: a, 2: b}).select(F.col("doc_id"), "text", F.lit(0).cast("long")).mapInArrow(
        near_dedup.sketch, near_dedup.SKETCH_DDL)
    pair = rows.where("id = 1").select(F.col("bits").alias("x")).crossJoin(rows.where("id = 2").select(F.col("bits").alias("y")))
    estimate = pair.select(near_dedup.estimate(F.col("x"), F.col("y")).alias("e")).first().e
    assert abs(estimate - true) < 0.15
    fine = documents(spark, {1: a, 2: b}).select("doc_id", "text").mapInArrow(near_dedup.fine_sketch, "node long, fine array<long>")
    pair = fine.where("node = 1").select(F.col("fine").alias("x")).crossJoin(fine.where("node = 2").select(F.col("fine").alias("y")))
    assert abs(pair.select(near_dedup.fine_estimate(F.col("x"), F.col("y")).alias("e")).first().e - true) < 0.08


def test_rows_without_or_with_repeated_ids(spark):
    long = prose(5, 100)
    rows = [(None, long), (None, long), (3, long + " end"), (None, "alone here"), (7, "first version of it"), (7, "another version"),
            (8, None), (8, None)]
    groups = near_dedup.near_groups(documents(spark, rows)).collect()
    assert len(groups) == len(rows)
    assert sorted((r.doc_id or -1, r.component_id or -1) for r in groups) == [
        (-1, -1), (-1, 3), (-1, 3), (3, 3), (7, 7), (7, 7), (8, 8), (8, 8)]
    kept = near_dedup.drop_near_copies(documents(spark, rows))
    assert {(r.doc_id, r.text) for r in kept.collect()} >= {(3, long + " end"), (None, "alone here")}
    assert kept.where("doc_id is null").count() == 1


def test_every_text_of_a_repeated_id_is_compared(spark):
    one, other = sorted([prose(21, 100), prose(22, 100)])
    for rows in ([(3, one), (3, other), (7, other), (9, other + " end")], [(3, one), (3, other), (7, one + " end"), (9, other + " end")]):
        groups = near_dedup.near_groups(documents(spark, rows)).collect()
        assert sorted((r.doc_id, r.component_id) for r in groups) == [(i, 3) for i, _ in rows]


def test_components_of_random_links(spark):
    pick = random.Random(2)
    links = [(pick.randrange(300), pick.randrange(300)) for _ in range(220)] + [(k, k + 1) for k in range(400, 460)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    linked = {n for a, b in links if a != b for n in (a, b)}
    expected = smallest_reachable({n for link in links for n in link}, links)
    assert got == {n: expected[n] for n in linked}
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
