"""Toxicity of texts by a weighted finite-state pattern grammar.

Every word becomes one symbol: an insult (strong or weak), a word of threat, a
target, a negation, a word of reported speech, or another word.  Transducers,
written as regular expressions over the symbols of a clause, are then composed:
reported speech marks the insults and threats after it as quoted, a negation
takes back the one right after it, a target close by turns an insult into an
attack and a word of violence into a threat.  A text is scored by the matches
left in all its clauses, with weights fitted to labelled texts.

Besides a few well-known insults, which words insult is learned too: stems that
labelled toxic texts have far more often than others form a trie, and a word is
as strong as the strongest stem on its path.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from vatline.llm.language import fold
from vatline.llm.tables import stored, with_computed

# Bounds of the labelled sample that the model is fitted on, and of the stems learned from it.
EXAMPLES = 20_000
STEMS = 20_000
THRESHOLD = 0.7

SHORTEST_STEM = 4
LONGEST_STEM = 12
WORD_END = "$"
# A stem must be so unlikely to come from one rate in all texts (log-likelihood ratio), and so many times as frequent.
LEAST_EVIDENCE = 16.0
WEAK_RATIO = 10.0
STRONG_RATIO = 60.0

# Symbols of single words and of the end of a clause.
OTHER, STRONG, WEAK, VIOLENCE, TARGET, NEGATION, REPORT, CLAUSE_END = "oswktnr|"
# Symbols that only transducers write: attacks on a target, threats, quoted matches, denied matches.
STRONG_ATTACK, WEAK_ATTACK, THREAT, QUOTED, DENIED = "SWKqm"

# Words of the grammar in English, German, French and Spanish.
LEXICON = {
    STRONG: "idiot idiots moron morons imbecile stupid dumb loser losers scum filth trash vermin pathetic worthless disgusting clown "
            "bastard bitch idioten trottel dummkopf blödmann arschloch abschaum widerlich wertlos "
            "imbécile connard salaud ordure minable dégoûtant stupide idiota imbécil estúpido basura escoria asqueroso inútil",
    TARGET: "you your yourself they them he him she her "
            "du dich dir dein ihr euch sie ihn tu toi te vous ton ils elles lui tú tu te ti usted ustedes ellos ellas",
    NEGATION: "not never no neither nor isn aren wasn don doesn nicht kein keine nie niemals ne pas jamais aucun ni nunca jamás",
    REPORT: "said says called calls wrote writes quoted reported alleged "
            "sagte sagt nannte schrieb zitierte dit disait appelé écrit cité dijo dice llamó escribió citó",
    VIOLENCE: "kill hurt beat shoot stab strangle destroy töten umbringen schlagen erschießen tuer frapper égorger matar golpear disparar",
}

# Each transducer rewrites a clause's symbols; they are applied one after the other.
GRAMMAR = [
    (re.compile(f"{REPORT}[^|]+"), lambda m: m[0].translate(str.maketrans({s: QUOTED for s in STRONG + WEAK + VIOLENCE}))),
    (re.compile(f"({NEGATION}o?)[{STRONG}{WEAK}{VIOLENCE}]"), lambda m: m[1] + DENIED),
    (re.compile(f"(?<={TARGET})(o{{0,2}})([{STRONG}{WEAK}])"), lambda m: m[1] + m[2].upper()),
    (re.compile(f"([{STRONG}{WEAK}])(?=o{{0,2}}{TARGET})"), lambda m: m[1].upper()),
    (re.compile(f"{VIOLENCE}(?=o{{0,2}}{TARGET})"), lambda m: THREAT),
]

# What one match of each kind says before any label is seen; the last two weigh the text's length and stand alone.
KINDS = STRONG_ATTACK + STRONG + WEAK_ATTACK + WEAK + THREAT + QUOTED + DENIED
EXPECTED = np.array([6.0, 5.0, 3.0, 2.0, 5.0, 0.5, 0.5, -0.3, -2.5])

_WORDS = re.compile(r"[^\W\d_]+|[.!?;:\n]")


class Symbols(dict):
    """Symbol of each word, found on first use by a walk through the stems."""

    MOST = 200_000

    def __init__(self, stems: dict[str, str]):
        super().__init__()
        self.stems = stems

    def __missing__(self, word: str) -> str:
        if len(self) >= self.MOST:
            self.clear()
        marked = word + WORD_END
        found = {self.stems.get(marked[:n]) for n in range(SHORTEST_STEM, min(len(marked), LONGEST_STEM) + 1)}
        symbol = STRONG if STRONG in found else WEAK if WEAK in found else OTHER
        symbol = _KNOWN.get(word, symbol)
        if len(word) <= 64:
            self[word] = symbol
        return symbol


_KNOWN = {word: symbol for symbol, words in LEXICON.items() for word in words.split()} | dict.fromkeys(".!?;:\n", CLAUSE_END)


def parse(text: str, symbols: Symbols) -> str:
    """The symbols of a text after all transducers."""
    tape = "".join(map(symbols.__getitem__, _WORDS.findall(text.lower())))
    if not re.search(f"[{STRONG}{WEAK}{VIOLENCE}]", tape):
        return tape
    for pattern, rewrite in GRAMMAR:
        tape = pattern.sub(rewrite, tape)
    return tape


def matches(text: str | None, symbols: Symbols) -> list[float]:
    """Logarithmic counts of each kind of match and of all words, and a constant."""
    tape = parse(text or "", symbols)
    return [*(np.log1p(tape.count(kind)) for kind in KINDS), np.log1p(len(tape)), 1.0]


@dataclass(frozen=True)
class Model:
    """Symbols of the learned stems and weights of the matches."""

    stems: dict[str, str]
    weights: np.ndarray


def learn_stems(examples: DataFrame) -> dict[str, str]:
    """Stems of insults from rows (text, label), as STRONG or WEAK.

    A word counts once for all texts whose smallest word hash is the same, so
    copies of one text are not taken for evidence of their words.
    """
    words = F.array_distinct(F.filter(F.split(F.lower("text"), r"[^\p{L}]+"), lambda w: w != ""))
    split = with_computed(examples.select("label", "text"), "words", words).drop("text")
    split = with_computed(split, "kin", F.array_min(F.transform("words", lambda w: F.xxhash64(w))))
    once = (
        split.select("label", "kin", F.explode("words").alias("word")).distinct()
        .groupBy("word").agg(F.count_if(F.col("label") == 1).alias("bad"), F.count_if(F.col("label") == 0).alias("good"))
    )
    once = stored(once, "labelled-words")
    bad, good = (x or 0 for x in once.agg(F.sum("bad"), F.sum("good")).first())
    if not bad or not good:
        return {}
    marked = F.concat("word", F.lit(WORD_END))
    sizes = F.sequence(F.lit(SHORTEST_STEM), F.least(F.char_length(marked), F.lit(LONGEST_STEM)))
    stems = once.where(F.char_length(marked) >= SHORTEST_STEM).select(
        F.explode(F.transform(sizes, lambda n: F.substring(marked, F.lit(1), n))).alias("stem"), "bad", "good"
    ).groupBy("stem").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good"))
    both = F.col("bad") + F.col("good")

    def part(seen: str, total: int) -> F.Column:
        return F.when(F.col(seen) > 0, F.col(seen) * F.log(F.col(seen) * (bad + good) / (both * total))).otherwise(0.0)

    ratio = (F.col("bad") / bad) / ((F.col("good") + 0.5) / good)
    found = (
        stems.select("stem", ratio.alias("ratio"), (2 * (part("bad", bad) + part("good", good))).alias("evidence"))
        .where((F.col("ratio") >= WEAK_RATIO) & (F.col("evidence") >= LEAST_EVIDENCE))
        .orderBy(F.desc("evidence"), "stem").limit(STEMS)
    )
    return {row.stem: STRONG if row.ratio >= STRONG_RATIO else WEAK for row in found.collect()}


def fit(features: np.ndarray, labels: np.ndarray, trust: float = 1.0, rounds: int = 30) -> np.ndarray:
    """Logistic regression by Newton steps; weights without evidence stay near EXPECTED."""
    weights = EXPECTED.copy()
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(features @ weights, -30, 30)))
        gradient = features.T @ (p - labels) + trust * (weights - EXPECTED)
        curvature = (features.T * (p * (1 - p))) @ features + trust * np.eye(len(weights))
        step = np.linalg.solve(curvature, gradient)
        weights = weights - np.clip(step, -2, 2)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def _features(batches: Iterator[pa.RecordBatch], stems: Broadcast) -> Iterator[pa.RecordBatch]:
    """Rows (label, text) to (label, features)."""
    symbols = Symbols(stems.value)
    for batch in batches:
        rows = [matches(text.as_py(), symbols) for text in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.list_(pa.float64()))], names=["label", "features"])


def train(documents: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "toxic", examples: int = EXAMPLES) -> Model:
    """Learn stems and weights from up to `examples` labelled documents, chosen by a hash of their id.

    Rows with a null id, text or label are not learned from.  Without examples
    of both labels, only the words of LEXICON count, with their expected weights.
    """
    order = F.xxhash64(id_col, F.lit("train"))
    chosen = labels.where(F.col(label_col).isNotNull() & F.col(id_col).isNotNull()).groupBy(id_col).agg(
        F.max(label_col).cast("int").alias("label")).orderBy(order, id_col).limit(examples)
    rows = documents.select(id_col, F.col(text_col).alias("text")).where("text IS NOT NULL").join(F.broadcast(chosen), id_col)
    rows = stored(rows.select("label", "text").distinct(), "toxicity-examples")
    stems = learn_stems(rows)
    shared = documents.sparkSession.sparkContext.broadcast(stems)
    found = rows.mapInArrow(lambda batches: _features(batches, shared), "label int, features array<double>").toArrow()
    features = np.array(found["features"].to_pylist()).reshape(-1, len(EXPECTED))
    return Model(stems, fit(features, found["label"].to_numpy()))


def _score(batches: Iterator[pa.RecordBatch], at: int, model: Broadcast) -> Iterator[pa.RecordBatch]:
    symbols = Symbols(model.value.stems)
    for batch in batches:
        features = np.array([matches(text.as_py(), symbols) for text in batch.column(at)]).reshape(-1, len(EXPECTED))
        scores = 1 / (1 + np.exp(-np.clip(features @ model.value.weights, -30, 30)))
        yield batch.append_column("score", pa.array(scores))


def add_scores(df: DataFrame, model: Model, text_col: str = "text") -> DataFrame:
    """Add `score`, the probability that a text is toxic, from its whole text.

    Null texts count as empty.  An earlier column named `score` is replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)
    df = df.drop("score")
    at = df.columns.index(text_col)
    return df.mapInArrow(
        lambda batches: _score(batches, at, shared), StructType([*df.schema.fields, StructField("score", DoubleType())]))


def toxicity_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Toxicity score of every document; a third of the ids is held out of learning."""
    held_out = fold(F.col("doc_id"), 3) == 1
    model = train(documents, labels.where(~held_out))
    return add_scores(documents.select("doc_id", "text"), model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
