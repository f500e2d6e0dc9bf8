"""Toxicity of documents, read through leetspeak, spacing and repetition.

Writers hide insults as ``1d!ot``, ``i d i o t`` or ``idiooot``. Such a spelling
is taken as the noisy form of a word: each character opens a few readings, the
readings form a lattice, and the Viterbi path under a character language model
is the restored word. Restored and plain words are then scored alike.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches

# Letters that a digit or sign may stand for.
READINGS = {
    "0": "o", "1": "il", "2": "z", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g",
    "@": "a", "$": "s", "!": "i", "|": "il", "+": "t", "(": "c", "€": "e", "£": "l",
}
EDGES = ".,;:?!\"'()[]{}<>#%&*|-_=/\\~`^"
SPACED = re.compile(r"(?<!\S)(?:\S\s){3,}\S(?!\S)")
DECORATED = re.compile(r"([^\w\s])\1\1+$")
TRIPLE = re.compile(r"(.)\1\1")
STEM = 5
CACHE_WORDS = 1_000_000
HELD_FEATURES = 500_000


def plain(word: str) -> str:
    """A lower-cased word without the punctuation around it."""
    return DECORATED.sub("", word).strip(EDGES) or ""


def is_noisy(word: str) -> bool:
    return not word.isalpha() or TRIPLE.search(word) is not None


def features(word: str) -> list[str]:
    """What a word is scored by: itself, and its stem if it has an ending."""
    return [word, word[:STEM] + "*"] if len(word) > STEM else [word, word + "*"]


@dataclass
class Model:
    """Character trigram counts, and the chance of toxicity that each telling feature carries."""

    trigrams: dict[str, int]
    weights: dict[str, float]
    prior: float
    contexts: Counter = field(default_factory=Counter)

    def __post_init__(self):
        for gram, n in self.trigrams.items():
            self.contexts[gram[:2]] += n

    def cost(self, context: str, char: str) -> float:
        return -math.log((self.trigrams.get(context + char, 0) + 0.01) / (self.contexts.get(context, 0) + 1))

    def restore(self, noisy: str) -> str:
        """The likeliest word behind a noisy spelling: the Viterbi path through its character lattice."""
        paths = {"^^": (0.0, "")}  # last two characters -> cost and text of the best path there
        for run in re.finditer(r"(.)\1*", noisy):
            char, n = run[1], len(run[0])
            if char.isalpha():
                steps = [(char, 2.0 if n == 2 else 0.0), (char * 2, 1.0 if n > 2 else 0.0)][: min(n, 2)]
            else:
                readings = READINGS.get(char, "")
                steps = [(c * k, 0.5) for c in readings for k in range(1, min(n, 2) + 1)] + [("", 12.0 if readings else 1.0)]
            reached: dict[str, tuple[float, str]] = {}
            for context, (cost, text) in paths.items():
                for letters, extra in steps:
                    last, total = context, cost + extra
                    for letter in letters:
                        total += self.cost(last, letter)
                        last = last[1] + letter
                    if last not in reached or total < reached[last][0]:
                        reached[last] = (total, text + letters)
            paths = reached
        return min((cost + self.cost(last, "$"), text) for last, (cost, text) in paths.items())[1]

    def evidence(self, word: str) -> tuple[str, float] | None:
        """The strongest telling feature of a word as written, or None."""
        word = plain(word)
        if not word:
            return None
        if is_noisy(word):
            word = self.restore(word)
        known = [(self.weights[f], f) for f in features(word) if f in self.weights]
        return max(known)[::-1] if known else None

    def spaced_evidence(self, run: str) -> list[tuple[str, float]]:
        """Telling words inside letters that were written apart."""
        text = self.restore("".join(run.split()).lower())
        return [(f, w) for f, w in self.weights.items() if len(f.rstrip("*")) >= 4 and f.rstrip("*") in text]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per feature, the toxic and clean documents that hold it; per character trigram, its count.

    Counts are passed on whenever many features are held, so a key may come more than once.
    """
    toxic, clean = Counter(), Counter()
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = {plain(w) for w in (text or "").lower().split()}
            found = {f for w in words if w and not is_noisy(w) for f in features(w)}
            (toxic if label else clean).update(found)
        if len(toxic) + len(clean) > HELD_FEATURES:
            yield _counted(toxic, clean)
            toxic, clean = Counter(), Counter()
    yield _counted(toxic, clean)


def _counted(toxic: Counter, clean: Counter) -> pa.RecordBatch:
    grams = Counter()
    for counts in (toxic, clean):
        for word, n in counts.items():
            if word[-1] != "*":
                whole = f"^^{word}$"
                for i in range(len(whole) - 2):
                    grams[whole[i : i + 3]] += n
    keys = list(toxic.keys() | clean.keys())
    columns = [
        ["word"] * len(keys) + ["gram"] * len(grams), keys + list(grams),
        [toxic[k] for k in keys] + list(grams.values()), [clean[k] for k in keys] + [0] * len(grams),
    ]
    kinds = [pa.string(), pa.string(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=["kind", "key", "toxic", "clean"])


def train(
    docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
) -> Model:
    """Learn from every labelled document.

    A feature counts as telling if it appears in enough toxic documents and at
    least four fifths of the documents that hold it are toxic. Rows with a null id or
    label are left out. Without any toxic row every document scores the prior.
    The model stays small however many documents there are: "enough" grows with
    the toxic ones, and the alphabet bounds the character trigrams.
    """
    chosen = labels.select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")).dropna().distinct()
    # Texts stream past a hash table of their partition's labels, which may be too many to broadcast.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    labelled = texts.join(chosen.hint("shuffle_hash"), "id").select("text", "label")
    counts = map_batches(labelled, _count, "kind string, key string, toxic bigint, clean bigint").groupBy("kind", "key").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    n_toxic, n = chosen.agg(F.coalesce(F.sum("label"), F.lit(0)), F.count("*")).first()
    least = max(4, n_toxic // 50)
    telling = F.expr(f"kind = 'gram' or toxic >= {least} and toxic >= 4 * clean")
    found = counts.where(telling).collect()
    weights = {r["key"]: min(0.995, r["toxic"] / (r["toxic"] + r["clean"] + 1)) for r in found if r["kind"] == "word"}
    return Model({r["key"]: r["toxic"] for r in found if r["kind"] == "gram"}, weights, (n_toxic + 1) / (n + 2) / 4)


def _scorer(shared):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model: Model = shared.value
        cache: dict[str, tuple[str, float] | None] = {}
        for batch in batches:
            scores = []
            for text in batch.column(1).fill_null("").to_pylist():
                text = text.lower()
                words = set(text.split())
                if len(cache) > CACHE_WORDS:
                    cache.clear()
                for word in words:
                    if word not in cache:
                        cache[word] = model.evidence(word)
                found = dict(filter(None, map(cache.__getitem__, words)))
                for run in SPACED.finditer(text):
                    found.update(model.spaced_evidence(run[0]))
                scores.append(1 - (1 - model.prior) * math.prod(1 - w for w in found.values()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], names=["id", "score"])

    return score


def score_toxicity(docs: DataFrame, model: Model, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id and ``score``, the chance from 0 to 1 that the whole text is toxic.

    Null and empty texts hold no evidence and score the prior. Repeated rows each
    get their score; an empty table gives no rows; other columns are not read.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return map_batches(rows, _scorer(shared), f"id {rows.schema['id'].dataType.simpleString()}, score double").withColumnRenamed("id", id_col)
