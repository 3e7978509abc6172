"""Byte-level byte-pair encoding and decoding with DuckDB inside each task.

Texts are cut at spaces into runs, and each distinct run is split into words by
a pattern.  Words that are tokens themselves are looked up; the others go to
DuckDB as one row per token position.  A recursive
query joins neighbouring positions with the merge table and contracts, in every
word at once, the pair of the lowest rank, until no pair of any word can be
merged.  Decoding joins token positions with the vocabulary and puts the pieces
together in order.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from functools import lru_cache
from itertools import chain
from threading import Timer

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from vatline.llm.arrays import slices

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS_FILE = "byte_bpe_multi_50k.tiktoken"
# Words are remembered up to about so many bytes, each with the overhead of its entry; those not met again since
# half of that was filled are forgotten.  New ones are contracted together up to so many bytes of text.
KNOWN_BYTES = 100_000_000
ENTRY_BYTES = 200
LEARNED_AT_ONCE = 300_000
# Texts are decoded together up to about so many tokens.
IDS_AT_ONCE = 250_000
# A worker keeps its codec for so many seconds after a task.
KEPT_SECONDS = 5
# Pieces are partial UTF-8, so DuckDB gets each byte as the character 256 + byte.
BYTE_SHIFT = 256
# First bytes of the characters that count as white space in UTF-8.
MAY_BE_SPACE = np.zeros(256, bool)
MAY_BE_SPACE[[*range(0x09, 0x0E), *range(0x1C, 0x21), 0xC2, 0xE1, 0xE2, 0xE3]] = True

# A pair's rank is the id of the token that it makes.  `pos` counts over all words.  Where hits overlap, as in a
# run of one letter, every second one is taken, from the left.  All places of a word's lowest
# pair are taken at once.  A merged token may form a pair of still lower rank, which one-by-one merging would take
# first; for this vocabulary the tests find no word where that gives other ids.
# Each position is kept once, with its latest token; a position merged into the one before it has none.
CONTRACT_SQL = """
WITH RECURSIVE parts(pos, word, token) USING KEY (pos) AS (
    SELECT pos, word, token FROM byte_tokens
    UNION ALL (
        WITH neighbours AS MATERIALIZED (
            SELECT *, lead(token) OVER w AS next_token, lead(pos) OVER w AS next_pos, lead(word) OVER w AS next_word
            FROM parts WHERE token IS NOT NULL WINDOW w AS (ORDER BY pos)
        ), pairs AS MATERIALIZED (
            SELECT n.word, n.pos, n.next_pos, m.merged
            FROM neighbours n JOIN merges m ON m.first = n.token AND m.second = n.next_token
            WHERE n.next_word = n.word
        ), lowest AS MATERIALIZED (
            SELECT word, min(merged) AS merged FROM pairs GROUP BY word
        ), hits AS (
            SELECT *, row_number() OVER w AS n, coalesce(lag(next_pos) OVER w <> pos, true) AS starts_run
            FROM pairs SEMI JOIN lowest USING (word, merged) WINDOW w AS (ORDER BY pos)
        ), taken AS MATERIALIZED (
            SELECT pos, next_pos, merged FROM hits
            QUALIFY (n - max(if(starts_run, n, 0)) OVER (ORDER BY pos ROWS UNBOUNDED PRECEDING)) % 2 = 0
        )
        SELECT n.pos, n.word, if(gone.next_pos IS NULL, coalesce(t.merged, n.token), NULL)
        FROM neighbours n
        SEMI JOIN lowest l ON l.word = n.word
        LEFT JOIN taken t ON t.pos = n.pos
        LEFT JOIN taken gone ON gone.next_pos = n.pos
    )
)
SELECT word, token FROM parts WHERE token IS NOT NULL ORDER BY pos
"""

DECODE_SQL = """
SELECT coalesce(string_agg(v.piece, '' ORDER BY t.pos), '') FROM ids t JOIN vocabulary v ON v.token = t.token
"""


def _run_borders(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sorted borders of texts and of runs within them.

    A run starts where the pattern begins a word in any case: at a space with
    another character than white space after it.
    """
    border = np.zeros(len(data) + 1, bool)
    border[:-2] = (data[:-1] == 0x20) & ~MAY_BE_SPACE[data[1:]]
    # After a text's last character comes nothing, whatever the next text begins with.
    border[offsets[1:] - 1] = False
    border[offsets] = True
    return np.flatnonzero(border)


class Codec:
    """Encoder and decoder for one file of token ranks (lines of base64 token and rank)."""

    def __init__(self, ranks_file: bytes):
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
        self._pattern = regex.compile(PATTERN)
        self._byte_ids = np.array([ranks[bytes([b])] for b in range(256)], np.int32)
        self._tokens: dict[str, bytes] = {}
        for token, rank in ranks.items():
            try:
                self._tokens[token.decode()] = np.uint32(rank).tobytes()
            except UnicodeDecodeError:
                pass  # Part of a character: never a word by itself.
        self._known: dict[str, bytes] = {}
        self._older: dict[str, bytes] = {}
        self._known_bytes = 0
        pairs = [(ranks[t[:k]], ranks[t[k:]], rank) for t, rank in ranks.items() for k in range(1, len(t))
                 if t[:k] in ranks and t[k:] in ranks]
        self._db = duckdb.connect(":memory:", config={"threads": 1, "memory_limit": "150MB"})
        first, second, merged = (np.array(x, np.int32) for x in zip(*pairs))
        self._table("merge_rows", first=first, second=second, merged=merged)
        self._db.execute("CREATE TABLE merges AS SELECT * FROM merge_rows")
        self._sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        self._sizes[list(ranks.values())] = [len(t) for t in ranks]
        self._table("piece_rows", token=np.array(list(ranks.values()), np.int32),
                    piece=["".join(chr(BYTE_SHIFT + b) for b in t) for t in ranks])
        self._db.execute("CREATE TABLE vocabulary AS SELECT * FROM piece_rows")

    def _table(self, name: str, **columns) -> None:
        self._db.register(name, pa.table(columns))

    def _learn(self, words: list[str]) -> None:
        """Contract new words, in portions that keep DuckDB's tables small, and remember their ids."""
        data = [w.encode() for w in words]
        ends = np.cumsum([0, *map(len, data)])
        portion = np.flatnonzero(np.diff(ends[:-1] // LEARNED_AT_ONCE, prepend=-1)).tolist()
        for start, stop in zip(portion, [*portion[1:], len(words)]):
            self._contract(words[start:stop], data[start:stop])
        self._db.unregister("byte_tokens")

    def _contract(self, words: list[str], data: list[bytes]) -> None:
        sizes = np.fromiter(map(len, data), np.int64, len(data))
        word = np.repeat(np.arange(len(data), dtype=np.int32), sizes)
        everything = np.frombuffer(b"".join(data), np.uint8)
        self._table("byte_tokens", word=word, pos=np.arange(len(everything), dtype=np.int32),
                    token=self._byte_ids[everything])
        out = self._db.sql(CONTRACT_SQL).to_arrow_table()
        ids = out.column("token").to_numpy().astype(np.uint32).tobytes()
        ends = 4 * np.searchsorted(out.column("word").to_numpy(), np.arange(len(data)), side="right")
        start = 0
        for w, end in zip(words, ends.tolist()):
            self._known[w] = ids[start:end]
            start = end

    def _unknown(self, words: Iterable[str]) -> list[str]:
        """Words that are neither remembered nor tokens; the others are remembered from now on."""
        absent = [word for word in words if word not in self._known]
        unknown = []
        for word in absent:
            ids = self._older.get(word) or self._tokens.get(word)
            if ids is None:
                unknown.append(word)
            else:
                self._known[word] = ids
        return unknown

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> list[bytes]:
        """Token ids, as little-endian unsigned 32-bit integers, of each text of UTF-8 bytes laid end to end."""
        if not len(data):
            return [b""] * (len(offsets) - 1)
        cuts = _run_borders(data, offsets)
        runs = pa.Array.from_buffers(pa.string(), len(cuts) - 1,
                                     [None, pa.py_buffer(cuts.astype(np.int32)), pa.py_buffer(data)]).dictionary_encode()
        distinct = runs.dictionary.to_numpy(zero_copy_only=False).tolist()
        if self._known_bytes > KNOWN_BYTES // 2:
            self._older, self._known, self._known_bytes = self._known, {}, 0
        before = len(self._known)
        split = {run: self._pattern.findall(run) for run in self._unknown(distinct)}
        new = self._unknown(set(chain.from_iterable(split.values())))
        if new:
            self._learn(sorted(new))
        for run, words in split.items():
            if len(words) > 1:
                self._known[run] = b"".join(map(self._known.__getitem__, words))
        self._known_bytes += sum(map(len, split)) + ENTRY_BYTES * (len(self._known) - before)
        encoded = list(map(self._known.__getitem__, distinct))
        # The ids of all runs in the order of the texts, taken from those of the distinct runs laid end to end.
        sizes = np.fromiter(map(len, encoded), np.int64, len(encoded)) // 4
        order = runs.indices.to_numpy()
        ends = np.concatenate([[0], np.cumsum(sizes[order])])
        shift = (np.cumsum(sizes) - sizes)[order] - ends[:-1]
        ids = np.frombuffer(b"".join(encoded), np.uint32)[np.repeat(shift, sizes[order]) + np.arange(ends[-1])].tobytes()
        at = (4 * ends[np.searchsorted(cuts, offsets)]).tolist()
        return [ids[start:end] for start, end in zip(at[:-1], at[1:])]

    def decode(self, encoded: list[bytes]) -> list[bytes]:
        """The bytes that each list of ids stands for."""
        ids = np.frombuffer(b"".join(encoded), np.uint32).astype(np.int32)
        self._table("ids", pos=np.arange(len(ids), dtype=np.int64), token=ids)
        [(shifted,)] = self._db.sql(DECODE_SQL).fetchall()
        data = (np.frombuffer(shifted.encode("utf-16-le"), np.uint16) - BYTE_SHIFT).astype(np.uint8).tobytes()
        ends = np.concatenate([[0], np.cumsum(self._sizes[ids])])[np.cumsum([0, *(len(e) // 4 for e in encoded)])]
        return [data[start:end] for start, end in zip(ends[:-1], ends[1:])]


@lru_cache(maxsize=1)
def _built(ranks_file: bytes) -> Codec:
    return Codec(ranks_file)


def _forget() -> None:
    _built.cache_clear()
    pa.default_memory_pool().release_unused()


_forgetting = Timer(0, _forget)


@contextmanager
def _codec(ranks_file: bytes) -> Iterator[Codec]:
    """The codec for one task.

    The worker's next task finds it with all words that it remembers.  If none
    follows soon, its memory is freed for other stages, since Spark lets idle
    workers live on.
    """
    global _forgetting
    _forgetting.cancel()
    try:
        yield _built(ranks_file)
    finally:
        _forgetting.cancel()
        _forgetting = Timer(KEPT_SECONDS, _forget)
        _forgetting.daemon = True
        _forgetting.start()


def _encoded(batch: pa.RecordBatch, column: str, codec: Codec) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    at = batch.schema.get_field_index(column)
    texts = pc.fill_null(batch.column(at), "")
    for data, offsets, rows in slices(texts):
        yield batch.slice(rows.start, rows.stop - rows.start), codec.encode(data, offsets)


def add_token_ids(batches: Iterator[pa.RecordBatch], column: str, ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Append `token_ids` to each batch."""
    with _codec(ranks.value) as codec:
        for batch in batches:
            for part, encoded in _encoded(batch, column, codec):
                places = np.concatenate([[0], np.cumsum([len(e) // 4 for e in encoded])]).astype(np.int32)
                ids = np.frombuffer(b"".join(encoded), np.uint32).astype(np.int32)
                yield part.append_column("token_ids", pa.ListArray.from_arrays(pa.array(places), pa.array(ids)))


def put_texts(batches: Iterator[pa.RecordBatch], column: str, ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    """Replace the texts of each batch by those that `token_ids` stand for."""
    with _codec(ranks.value) as codec:
        for batch in batches:
            at = batch.schema.get_field_index(column)
            sizes = pc.fill_null(pc.list_value_length(batch.column("token_ids")), 0).to_numpy(zero_copy_only=False)
            cuts = np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // IDS_AT_ONCE)) + 1
            for start, end in zip([0, *cuts.tolist()], [*cuts.tolist(), len(batch)]):
                part = batch.slice(start, end - start)
                encoded = [b"" if ids.values is None else ids.values.to_numpy().astype(np.uint32).tobytes()
                           for ids in part.column("token_ids")]
                texts = [text.decode() if old else None for text, old in zip(codec.decode(encoded), part.column(at).is_valid().to_pylist())]
                yield part.set_column(at, part.schema.field(at), pa.array(texts, part.schema.field(at).type))


def _digests(batches: Iterator[pa.RecordBatch], ranks: Broadcast) -> Iterator[pa.RecordBatch]:
    with _codec(ranks.value) as codec:
        for batch in batches:
            for part, encoded in _encoded(batch, "text", codec):
                yield pa.RecordBatch.from_pydict({
                    "doc_id": part.column(0),
                    "n_tokens": pa.array([len(e) // 4 for e in encoded], pa.int64()),
                    "ids_sha256": [hashlib.sha256(e).hexdigest() for e in encoded],
                    "decoded_sha256": [hashlib.sha256(t).hexdigest() for t in codec.decode(encoded)],
                })


def _ranks(df: DataFrame, tokenizer_dir: str | None) -> Broadcast:
    """The rank file, read once by the driver; its size is that of the vocabulary."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        return df.sparkSession.sparkContext.broadcast(file.read())


def tokenise(df: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Add `token_ids` (array of int) for every row; null and empty texts have no tokens.

    `tokenizer_dir` holds the rank file and defaults to $TOKENIZER_DIR.  An
    earlier column named `token_ids` is replaced.
    """
    df = df.drop("token_ids")
    ranks = _ranks(df, tokenizer_dir)
    schema = StructType([*df.schema.fields, StructField("token_ids", ArrayType(IntegerType()))])
    return df.mapInArrow(lambda batches: add_token_ids(batches, text_col, ranks), schema)


def detokenise(df: DataFrame, text_col: str = "text", tokenizer_dir: str | None = None) -> DataFrame:
    """Replace the texts by those decoded from `token_ids`; null texts stay null."""
    ranks = _ranks(df, tokenizer_dir)
    return df.mapInArrow(lambda batches: put_texts(batches, text_col, ranks), df.schema)


def token_report(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Per document: number of tokens, SHA-256 of the ids and of the text decoded from them."""
    ranks = _ranks(documents, tokenizer_dir)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(
        lambda batches: _digests(batches, ranks),
        f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")
