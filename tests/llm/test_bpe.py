"""Byte-pair encoding gives the ids of a reference encoder, and decoding gives the text back."""

from __future__ import annotations

import base64
import hashlib
import os
import time
import weakref
from functools import lru_cache
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.rows import ODD_TEXTS, documents
from vatline.llm import bpe


def ranks_file() -> bytes:
    with open(os.path.join(os.environ["TOKENIZER_DIR"], bpe.RANKS_FILE), "rb") as file:
        return file.read()


@lru_cache(maxsize=1)
def both() -> tuple[tiktoken.Encoding, bpe.Codec]:
    ranks = {base64.b64decode(t): int(r) for t, r in map(bytes.split, ranks_file().splitlines())}
    reference = tiktoken.Encoding("reference", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    return reference, bpe.Codec(ranks_file())


def encode(codec: bpe.Codec, texts: list[str]) -> list[bytes]:
    data = [t.encode() for t in texts]
    return codec.encode(np.frombuffer(b"".join(data), np.uint8), np.cumsum([0, *map(len, data)]))


@settings(max_examples=150, deadline=None)
@given(st.lists(st.one_of(
    st.text(st.characters(exclude_categories=["Cs"]), max_size=40),
    st.text("aab'sll  \n\t1é 　\x1c\x85 ", max_size=40)), min_size=1, max_size=5))
def test_ids_equal_the_reference_encoder(texts):
    reference, codec = both()
    encoded = encode(codec, texts)
    assert [np.frombuffer(e, np.uint32).tolist() for e in encoded] == [reference.encode_ordinary(t) for t in texts]
    assert codec.decode(encoded) == [t.encode() for t in texts]


def test_long_words_of_one_letter():
    reference, codec = both()
    texts = ["a" * n for n in (1, 2, 3, 7, 1000, 5001)] + ["ab" * 2000, "é" * 999]
    assert [np.frombuffer(e, np.uint32).tolist() for e in encode(codec, texts)] == list(map(reference.encode_ordinary, texts))


def test_report_and_token_column(spark):
    reference, _ = both()
    rows = [(i, t) for i, t in ODD_TEXTS if i != 9]
    expected = []
    for i, text in rows:
        ids = np.array(reference.encode_ordinary(text or ""), np.uint32)
        expected.append((i or 0, len(ids), hashlib.sha256(ids.tobytes()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest()))
    got = bpe.token_report(documents(spark, rows)).collect()
    assert sorted((r.doc_id or 0, r.n_tokens, r.ids_sha256, r.decoded_sha256) for r in got) == sorted(expected)
    tokens = bpe.tokenise(documents(spark, {1: "Some text", 2: None})).collect()
    assert {r.doc_id: r.token_ids for r in tokens} == {1: reference.encode_ordinary("Some text"), 2: []}


def test_words_in_use_stay_remembered(monkeypatch):
    monkeypatch.setattr(bpe, "KNOWN_BYTES", 4000)
    codec, learned = bpe.Codec(ranks_file()), []
    contract = codec._contract
    monkeypatch.setattr(codec, "_contract", lambda words, data: (learned.extend(words), contract(words, data)))
    for k in range(12):
        encode(codec, [" qzxvqzxv" + "".join(f" qj{chr(97 + k)}x{chr(97 + n)}zq" for n in range(12))])
    assert learned.count(" qzxvqzxv") == 1
    assert len(codec._known) + len(codec._older) < 60


def test_a_codec_serves_the_next_task_and_is_freed_when_none_follows(monkeypatch):
    built, codec = [], bpe.Codec
    monkeypatch.setattr(bpe, "Codec", lambda ranks: (made := codec(ranks), built.append(weakref.ref(made)))[0])
    ranks = SimpleNamespace(value=ranks_file())
    batch = pa.RecordBatch.from_pydict({"text": ["Some text", None]})

    def encode_then_decode():
        [encoded] = bpe.add_token_ids(iter([batch]), "text", ranks)
        [decoded] = bpe.put_texts(iter([encoded]), "text", ranks)
        assert decoded.column("text").to_pylist() == ["Some text", None]

    monkeypatch.setattr(bpe, "KEPT_SECONDS", 60)
    encode_then_decode()
    assert len(built) == 1 and built[0]()
    monkeypatch.setattr(bpe, "KEPT_SECONDS", 0.1)
    encode_then_decode()
    assert len(built) == 1
    until = time.monotonic() + 20
    while built[0]() and time.monotonic() < until:
        time.sleep(0.05)
    assert built[0]() is None
