"""Exact deduplication against a plain grouping of whole texts."""

from __future__ import annotations

import hashlib
import re
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import ODD_TEXTS, documents, prose
from vatline.llm import chunks, exact_dedup


def normalised(text: str | None) -> str:
    return re.sub(r"[\x20\x09-\x0D]+", " ", text or "")


LONG = prose(3, 30_000)
COPIES = [(21, LONG), (20, LONG.replace(" ", "\n\t")), (22, LONG + "."), (23, "é" * 100_000), (24, "é" * 100_000)]


def test_groups_equal_a_plain_grouping(spark):
    rows = ODD_TEXTS + COPIES
    groups = defaultdict(list)
    for i, text in rows:
        groups[normalised(text)].append(i)
    expected = sorted(
        (i or 0, min((x for x in groups[normalised(t)] if x is not None), default=0), len(groups[normalised(t)]),
         hashlib.sha256(normalised(t).encode()).hexdigest()) for i, t in rows)
    got = exact_dedup.exact_groups(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.keep_id or 0, r.group_size, r.text_sha256) for r in got) == expected
    kept = defaultdict(int)
    for r in got:
        kept[r.text_sha256] += r.kept
        assert not r.kept or r.doc_id == r.keep_id
    assert set(kept.values()) == {1}


def test_one_row_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ODD_TEXTS + COPIES).withColumn("source", F.lit("s"))
    kept = exact_dedup.drop_exact_copies(docs)
    assert kept.columns == docs.columns
    texts = [normalised(r.text) for r in kept.collect()]
    assert sorted(texts) == sorted({normalised(t) for _, t in ODD_TEXTS + COPIES})


def test_shared_chunk_identifiers_lead_to_the_next_kind(spark):
    docs = documents(spark, {1: "one", 2: "two", 3: "one"})

    def same(chunk):
        return F.lit("same")

    got = exact_dedup.exact_groups(docs, identifiers=(same, exact_dedup.long_identifier)).collect()
    assert {r.doc_id: r.keep_id for r in got} == {1: 1, 2: 2, 3: 1}
    with pytest.raises(ValueError):
        exact_dedup.exact_groups(docs, identifiers=(same,))


def test_chunks_join_to_the_text_and_move_with_their_content():
    text = prose(4, 20_000)
    [whole, shifted] = [lists for lists in chunks.chunk_lists(pa.array([text, "inserted " + text, "", "é" * 200_000]))][0][:2]
    assert "".join(whole.as_py()) == text
    assert len(set(whole.as_py()) - set(shifted.as_py())) <= 2
    data = np.frombuffer(("é" * 200_000).encode(), np.uint8)
    cuts = chunks.cut_points(data, np.array([0, len(data)]))
    assert cuts[0] == 0 and cuts[-1] == len(data) and (cuts % 2 == 0).all() and np.diff(cuts).max() <= (1 << 16) + 2
