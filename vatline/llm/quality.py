"""Quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

Words are runs of letters, digits or signs, so marks glued to a word count as
words of their own.  A text is the sparse vector of the shares that its hashed
words and word pairs have; its score is the logistic function of the dot
product with the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vatline.llm.arrays import slices
from vatline.llm.language import fold
from vatline.llm.words import ngram_hashes, word_hashes

SLOTS_BITS = 18
# Bound of the labelled sample that the model is fitted on.
EXAMPLES = 6000
THRESHOLD = 0.3
# Every word that follows itself counts as this one pair.
REPEATED = np.uint64(0x5EED5EED5EED5EED)

_CLASSES = np.full(256, 3, np.uint8)  # signs
_CLASSES[[0x20, *range(0x09, 0x0E)]] = 0
_CLASSES[0x30:0x3A] = 2
_CLASSES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = 1


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slots of all words and word pairs of each text, and where each text's slots begin."""
    words, at = word_hashes(data, offsets, _CLASSES, lower=False)
    pairs, pairs_at = ngram_hashes(words, at, 2)
    first = np.arange(len(pairs)) + np.repeat(at[:-1] - pairs_at[:-1], np.diff(pairs_at))
    pairs[words[first] == words[np.minimum(first + 1, len(words) - 1)]] = REPEATED
    total = at + pairs_at
    slots = np.empty(total[-1], np.int32)
    in_words = np.arange(len(words)) + np.repeat(pairs_at[:-1], np.diff(at))
    in_pairs = np.arange(len(pairs)) + np.repeat(at[1:], np.diff(pairs_at))
    shift = np.uint64(64 - SLOTS_BITS)
    slots[in_words] = words >> shift
    slots[in_pairs] = pairs >> shift
    return slots, total


@dataclass(frozen=True)
class Model:
    """Weight of every slot, and the weight of a constant feature."""

    weights: np.ndarray
    bias: float

    def scores(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Probability of label 1; an empty text has only the constant feature."""
        slots, at = features(data, offsets)
        sums = np.concatenate([[0.0], np.cumsum(self.weights[slots], dtype=np.float64)])
        dots = (sums[at[1:]] - sums[at[:-1]]) / np.maximum(np.diff(at), 1)
        return 1 / (1 + np.exp(-np.clip(dots + self.bias, -35, 35)))


def fit(vectors: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, epochs: int = 4, alpha: float = 60.0, beta: float = 1.0,
        l1: float = 0.002, l2: float = 0.001) -> Model:
    """Fit by FTRL-proximal to sparse vectors (slots, shares).

    Each slot has its own learning rate, and slots without enough evidence weigh 0.
    """
    z, n = np.zeros(2**SLOTS_BITS), np.zeros(2**SLOTS_BITS)
    bias = bias_squares = 0.0

    def weights(z: np.ndarray, n: np.ndarray) -> np.ndarray:
        return np.where(np.abs(z) > l1, -(z - np.sign(z) * l1) / ((beta + np.sqrt(n)) / alpha + l2), 0.0)

    order = np.random.default_rng(0)
    for _ in range(epochs):
        for k in order.permutation(len(vectors)):
            used, shares = vectors[k]
            w = weights(z[used], n[used])
            p = 1 / (1 + np.exp(-np.clip(w @ shares + bias, -35, 35)))
            error = p - labels[k]
            gradient = error * shares
            rate = (np.sqrt(n[used] + gradient**2) - np.sqrt(n[used])) / alpha
            z[used] += gradient - rate * w
            n[used] += gradient**2
            bias_squares += error**2
            bias -= 0.1 * error / (1 + np.sqrt(bias_squares))
    return Model(weights(z, n).astype(np.float32), float(bias))


def _feature_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows (label, text) to (label, distinct slots, their shares)."""
    for batch in batches:
        for data, offsets, rows in slices(batch.column(1)):
            slots, at = features(data, offsets)
            sizes = np.diff(at)
            text = np.repeat(np.arange(len(sizes)), sizes)
            used, counts = np.unique((text << SLOTS_BITS) | slots, return_counts=True)
            text = used >> SLOTS_BITS
            lists_at = pa.array(np.searchsorted(text, np.arange(len(sizes) + 1)).astype(np.int32))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(rows.start, len(sizes)),
                pa.ListArray.from_arrays(lists_at, pa.array((used & (2**SLOTS_BITS - 1)).astype(np.int32))),
                pa.ListArray.from_arrays(lists_at, pa.array((counts / sizes[text]).astype(np.float32))),
            ], names=["label", "slots", "shares"])


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality", examples: int = EXAMPLES) -> Model:
    """Fit on up to `examples` labelled documents, chosen by a hash of their id.

    Rows with a null id, text or label are not learned from.  Without any
    example every text scores 0.5.
    """
    order = F.xxhash64(id_col, F.lit("train"))
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("label")).orderBy(order, id_col).limit(examples)
    # At most `examples` short rows, whatever the size of the corpus.
    rows = documents.select(id_col, text_col).where(F.col(text_col).isNotNull()).join(F.broadcast(chosen), id_col).select("label", text_col)
    found = rows.mapInArrow(_feature_rows, "label int, slots array<int>, shares array<float>").toArrow()
    # The vectors are views of the received data.
    vectors = [(slots.values.to_numpy(), shares.values.to_numpy()) for slots, shares in zip(found["slots"], found["shares"])]
    return fit(vectors, found["label"].to_numpy().astype(float))


def _score(batches: Iterator[pa.RecordBatch], at: int, model: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for data, offsets, rows in slices(batch.column(at)):
            part = batch.slice(rows.start, rows.stop - rows.start)
            yield part.append_column("score", pa.array(model.value.scores(data, offsets)))


def add_scores(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that a text is of good quality, from its whole text.

    Null texts count as empty.  An earlier column named `score` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop("score")
    at = df.columns.index(text_col)
    return df.mapInArrow(
        lambda batches: _score(batches, at, shared), StructType([*df.schema.fields, StructField("score", DoubleType())]))


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality score of every document; a fifth of the ids is held out of learning."""
    held_out = fold(F.col("doc_id"), 5) == 0
    model = train(documents, labels.where(~held_out))
    narrow = documents.select("doc_id", "text")
    return add_scores(narrow, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
