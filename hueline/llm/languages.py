"""Language identification by rank order of character n-grams.

A language's profile lists its most frequent n-grams, most frequent first. A
document's own list is compared to each profile by the out-of-place distance:
how many places each n-gram has moved, and the length of a profile for one
that is not in it. The nearest profile names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches

LONGEST = 3  # characters of an n-gram; three code points fit one 64-bit number
SLICE_CHARS = 1 << 20
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """For each code point whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def count_grams(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams of a text's words, each word with a blank on either side, and their counts.

    An n-gram is a number made of its code points. Blanks alone are none, and
    none reaches from one word into the next. Very long texts are counted in slices.
    """
    points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "surrogatepass"), np.uint32).astype(np.int64)
    points = np.where(_letters()[points], points, 32)
    points = np.append(points[np.append(True, (points[1:] != 32) | (points[:-1] != 32))], np.zeros(LONGEST - 1, np.int64))
    grams, counts = [], []
    for at in range(0, len(points) - LONGEST + 1, SLICE_CHARS):
        end = min(at + SLICE_CHARS, len(points) - LONGEST + 1)
        one, two, three = (points[at + i : end + i] for i in range(LONGEST))
        pair = one << 21 | two
        found = np.concatenate([one[one != 32], pair[two != 0], (pair << 21 | three)[(two != 32) & (three != 0)]])
        for values, into in zip(np.unique(found, return_counts=True), (grams, counts)):
            into.append(values)
    if len(grams) == 1:
        return grams[0], counts[0]
    distinct, at = np.unique(np.concatenate(grams), return_inverse=True)
    return distinct, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def ranked(grams: np.ndarray, counts: np.ndarray, size: int) -> np.ndarray:
    """The ``size`` most frequent n-grams, most frequent first, equally frequent ones in order of their characters."""
    return grams[np.argsort(-counts, kind="stable")[:size]]


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        langs = np.array(batch.column(0).to_pylist(), object)
        for lang in sorted(set(langs)):
            texts = [t for t in batch.column(1).filter(pa.array(langs == lang)).to_pylist() if t]
            grams, counts = count_grams("\n".join(texts))
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(grams), pa.string()), pa.array(grams), pa.array(counts)], names=["lang", "gram", "n"])


def learn_profiles(docs: DataFrame, size: int = 400, text_col: str = "text", lang_col: str = "lang", most: int = 10_000) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language in ``docs``, most frequent first.

    All texts count, in sums that combine before the shuffle. Rows with a null
    text or language are left out; a language whose texts hold no letter has no
    profile. The profiles come to the driver, so more than ``most`` languages are
    an error: the column then holds something else.
    """
    rows = docs.select(F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")).where("lang is not null and text is not null")
    counted = map_batches(rows, _count, "lang string, gram bigint, n bigint").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    best = counted.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in best.groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("rank", "gram"))).alias("grams")).limit(most + 1).toLocalIterator():
        profiles[row.lang] = [gram for _, gram in row.grams]
    if len(profiles) > most:
        raise ValueError(f"more than {most} languages")
    return dict(sorted(profiles.items()))


class Profiles:
    """Profiles as a table of places: a row for each n-gram of any profile, a column for each language."""

    def __init__(self, profiles: dict[str, list[int]], size: int):
        self.names, self.size = list(profiles), size
        self.grams = np.unique(np.fromiter((g for grams in profiles.values() for g in grams), np.int64))
        self.places = np.full((len(self.grams) + 1, len(profiles)), -1, np.int32)  # the last row: in no profile
        for column, grams in enumerate(profiles.values()):
            self.places[np.searchsorted(self.grams, grams), column] = np.arange(len(grams))

    def distances(self, text: str) -> np.ndarray | None:
        """The mean out-of-place distance to each language, from 0 (same order) to 1 (nothing shared)."""
        grams = ranked(*count_grams(text), self.size)
        if not len(grams) or not self.names:
            return None
        at = np.searchsorted(self.grams, grams)
        at[np.append(self.grams, -1)[at] != grams] = len(self.grams)
        places = self.places[at]
        moved = np.where(places < 0, self.size, np.abs(places - np.arange(len(grams))[:, None]))
        return moved.mean(axis=0) / self.size


def _name(profiles):
    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = profiles.value
        for batch in batches:
            langs, scores = [], []
            for text in batch.column(1).to_pylist():
                distances = known.distances(text or "")
                langs.append(UNKNOWN if distances is None else known.names[int(distances.argmin())])
                scores.append(0.0 if distances is None else 1 - float(distances.min()))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(langs, pa.string()), pa.array(scores, pa.float64())], names=["id", "lang_pred", "score"])

    return worker


def identify_languages(docs: DataFrame, profiles: dict[str, list[int]], size: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the id, ``lang_pred`` and ``score``, how well the text's n-grams keep the profile's order (0 to 1).

    A text that is null or has no letter is ``und`` with score 0, as is any text
    when there are no profiles. Of equally near languages the first by name
    counts. Rows with equal or null ids each get their own result; other columns are not read.
    """
    shared = docs.sparkSession.sparkContext.broadcast(Profiles(profiles, size))
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    return map_batches(rows, _name(shared), f"id {kind}, lang_pred string, score double").withColumnRenamed("id", id_col)
