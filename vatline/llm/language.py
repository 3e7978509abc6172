"""Language identification by cross-parsing.

Each language has a suffix automaton of a bounded sample of labelled text.  A
new text is cut into phrases, each the longest piece that occurs somewhere in
the language's sample.  A text in that language needs few phrases, so the
language with the fewest, normalised by sample length, wins.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vatline.llm.arrays import slices

# Bounds of the labelled sample: pieces per language and characters per piece.
PIECES = 400
PIECE_CHARS = 150
# Symbols with a number of their own; rarer letters match nothing.
ALPHABET = 250
# Symbols parsed in one lane; each lane begins a new phrase.
LANE = 256
UNDETERMINED = "und"


@dataclass(frozen=True)
class Automaton:
    """Transitions of a suffix automaton, flat: state * width + symbol; 0 is the start and means no match."""

    table: np.ndarray
    width: int
    length: int


def suffix_automaton(symbols: list[int], width: int) -> Automaton:
    """Automaton that accepts exactly the substrings of the given symbols."""
    table: list[list[int]] = [[0] * width]
    link, length = [-1], [0]
    last = 0
    for symbol in symbols:
        new = len(table)
        table.append([0] * width)
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and not table[at][symbol]:
            table[at][symbol] = new
            at = link[at]
        if at != -1:
            target = table[at][symbol]
            if length[target] == length[at] + 1:
                link[new] = target
            else:
                copy = len(table)
                table.append(table[target][:])
                length.append(length[at] + 1)
                link.append(link[target])
                while at != -1 and table[at][symbol] == target:
                    table[at][symbol] = copy
                    at = link[at]
                link[target] = link[new] = copy
        last = new
    return Automaton(np.array(table, np.int32).ravel(), width, len(symbols))


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For every code point its lower-case letter, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(k)).isalpha() else 0 for k in range(0x110000)], np.uint32)


def _code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le", "replace"), np.uint32)


class Identifier:
    """Parses texts against the samples (language, text) of several languages."""

    def __init__(self, samples: tuple[tuple[str, str], ...]):
        self.languages = [language for language, _ in samples]
        letters = _letters()
        found = [letters[_code_points(np.frombuffer(text.encode(), np.uint8))] for _, text in samples]
        common = [c for c, _ in Counter(np.concatenate(found).tolist()).most_common() if c][:ALPHABET] if found else []
        # Symbol 0 is any run of other characters, 1 a letter outside the alphabet.
        self._symbols = np.ones(0x110000, np.uint8)
        self._symbols[0] = 0
        self._symbols[common] = np.arange(2, len(common) + 2)
        self._symbols = self._symbols[letters]
        self._automata = []
        for points in found:
            symbols = self._symbols[points] if len(points) else points
            self._automata.append(suffix_automaton(self._squeezed(symbols)[0].tolist(), len(common) + 2))

    @staticmethod
    def _squeezed(symbols: np.ndarray, borders: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
        keep = np.ones(len(symbols), bool)
        keep[1:] = (symbols[1:] != 0) | (symbols[:-1] != 0)
        if borders is not None:
            keep[borders[borders < len(keep)]] = True
        return symbols[keep], np.concatenate([[0], np.cumsum(keep)])

    def phrases(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Phrases per text and language, and whether each text has a letter."""
        starts_char = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])
        borders = starts_char[offsets]
        symbols, place = self._squeezed(self._symbols[_code_points(data)], borders)
        at = place[borders]
        sizes = np.diff(at)
        letters = np.concatenate([[0], np.cumsum(symbols > 0)])
        has_letter = letters[at[1:]] > letters[at[:-1]]
        lanes = -(-sizes // LANE)
        text = np.repeat(np.arange(len(sizes)), lanes)
        first = at[text] + (np.arange(len(text)) - np.repeat(np.cumsum(lanes) - lanes, lanes)) * LANE
        size = np.minimum(LANE, at[text + 1] - first)
        # Longest lanes first, so that the lanes still running are always a prefix.
        order = np.argsort(-size, kind="stable")
        first, size, text = first[order], size[order], text[order]
        running = np.searchsorted(-size, -np.arange(LANE), side="left")
        counts = np.zeros((len(self.languages), len(sizes)))
        for k, automaton in enumerate(self._automata):
            state = np.zeros(len(first), np.int64)
            found = np.zeros(len(first), np.int64)
            for step in range(LANE):
                n = running[step]
                if not n:
                    break
                symbol = symbols[first[:n] + step]
                then = automaton.table[state[:n] * automaton.width + symbol]
                stuck = then == 0
                # A phrase begins at the start, after a symbol that the sample lacks, and where the last one ends.
                found[:n] += stuck | (state[:n] == 0)
                state[:n] = np.where(stuck, automaton.table[symbol], then)
            counts[k] = np.bincount(text, found, len(sizes))
        return counts, has_letter

    def predict(self, data: np.ndarray, offsets: np.ndarray) -> tuple[list[str], np.ndarray]:
        """Language of each text, and by what share it needs fewer phrases than the runner-up."""
        counts, has_letter = self.phrases(data, offsets)
        if not self.languages:
            return [UNDETERMINED] * len(has_letter), np.zeros(len(has_letter))
        cost = counts * np.array([[math.log2(a.length + 2)] for a in self._automata])
        best = cost.argmin(axis=0)
        ranked = np.sort(cost, axis=0)
        second = ranked[1] if len(ranked) > 1 else np.full(len(best), np.inf)
        score = np.where(has_letter, 1 - ranked[0] / np.maximum(second, 1e-9), 0.0)
        return [self.languages[b] if ok else UNDETERMINED for b, ok in zip(best, has_letter)], np.clip(score, 0, 1)


_identifier = lru_cache(maxsize=1)(Identifier)


def _predict(batches: Iterator[pa.RecordBatch], samples: Broadcast) -> Iterator[pa.RecordBatch]:
    identifier = _identifier(samples.value)
    for batch in batches:
        for data, offsets, rows in slices(batch.column(1)):
            languages, scores = identifier.predict(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(rows.start, len(languages)), pa.array(languages, pa.string()), pa.array(scores)],
                names=["id", "lang_pred", "score"])


def labelled_samples(labelled: DataFrame, text_col: str = "text", lang_col: str = "lang") -> tuple[tuple[str, str], ...]:
    """Up to PIECES pieces of PIECE_CHARS characters per language, from places all over its texts.

    Texts and places are chosen by a hash of the text, so the same rows always
    give the same sample.
    """
    order = F.xxhash64(text_col, F.lit("sample"))
    start = F.pmod(order, F.greatest(F.char_length(text_col) - PIECE_CHARS, F.lit(1))).cast("int") + 1
    pieces = labelled.where(F.col(lang_col).isNotNull() & F.col(text_col).isNotNull()).select(
        F.col(lang_col).alias("lang"), order.alias("order"),
        F.col(text_col).substr(start, F.lit(PIECE_CHARS)).alias("piece"))
    chosen = pieces.withColumn("n", F.row_number().over(Window.partitionBy("lang").orderBy("order", "piece"))).where(
        F.col("n") <= PIECES)
    rows = chosen.groupBy("lang").agg(F.sort_array(F.collect_list("piece")).alias("pieces")).orderBy("lang").collect()
    return tuple((row["lang"], "\n".join(row["pieces"])) for row in rows)


def identify_language(df: DataFrame, samples: tuple[tuple[str, str], ...], id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """(id, lang_pred, score) for every row, from its whole text.

    `score` (0 to 1) is the share of phrases saved against the second-best
    language.  Texts that are null or have no letter get `und` and 0, as do all
    texts if there are no samples.  Ties go to the first language by name.
    """
    shared = df.sparkSession.sparkContext.broadcast(samples)
    id_type = df.schema[id_col].dataType.simpleString()
    return df.select(F.col(id_col).alias("id"), text_col).mapInArrow(
        lambda batches: _predict(batches, shared), f"id {id_type}, lang_pred string, score double"
    ).withColumnRenamed("id", id_col)


def fold(doc_id: Column, folds: int) -> Column:
    """A stable fold number from the id's digits."""
    return F.pmod(F.crc32(F.coalesce(doc_id.cast("string"), F.lit(""))), F.lit(folds))


def language_report(documents: DataFrame) -> DataFrame:
    """Predicted language of every document; a third of the ids is held out of learning."""
    held_out = fold(F.col("doc_id"), 3) == 1
    samples = labelled_samples(documents.where(~held_out))
    return identify_language(documents, samples).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score")
