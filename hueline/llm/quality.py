"""Quality rules: text statistics, fixed limits, and robust multivariate outliers.

Beside two fixed limits, a document is judged against its own language and
source: of all halves of their documents, the one whose statistics scatter least
(the minimum covariance determinant) defines a centre and a scatter, and a
document too far from the centre, in Mahalanobis distance, is rejected. Bad
documents cannot shift estimates that only the most central share of rows makes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches, materialize

WINDOW = 8
SPACE, SYMBOLS, CAPITALS = b" \t\n\r\x0b\x0c", b"#*$%&|<>", bytes(range(65, 91))
MARKS = bytes(c for c in range(33, 127) if not chr(c).isalnum())
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_distinct_words"]

_FACTORS = np.random.default_rng(8).integers(1, 2**63, WINDOW, np.uint64) * np.uint64(2) + np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """Words that lie in a window of eight which the text holds more than once."""
    n = len(words) - WINDOW + 1
    if n < 2:
        return 0
    hashes = np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64)
    keys = sum(hashes[i : i + n] * _FACTORS[i] for i in range(WINDOW))
    order = np.sort(keys)
    again = order[1:][order[1:] == order[:-1]]
    if not len(again):
        return 0
    at = np.flatnonzero(np.isin(keys, again))
    windows = [tuple(words[i : i + WINDOW]) for i in at]  # equal hashes are compared as words
    seen = Counter(windows)
    inside = np.zeros(len(words) + 1, np.int64)
    starts = np.array([i for i, w in zip(at, windows) if seen[w] > 1], np.int64)
    inside[starts] += 1
    inside[starts + WINDOW] -= 1
    return int((np.cumsum(inside) > 0).sum())


def text_counts(text: bytes, chars: int) -> tuple[int, ...]:
    """The statistics named in ``COUNTS`` for one text of ``chars`` code points."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip(SPACE)]
    without = lambda drop: len(text) - len(text.translate(None, drop))
    return (
        len(words), chars - without(SPACE), without(SYMBOLS), len(lines) - len(set(lines)),
        repeated_words(words), without(CAPITALS), without(MARKS), len(set(words)),
    )


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(4).fill_null("")
        raw = texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).to_pylist()
        found = np.array([text_counts(t, n) for t, n in zip(raw, pc.utf8_length(texts).to_pylist())], np.int64).reshape(-1, len(COUNTS))
        yield pa.RecordBatch.from_arrays([*batch.columns[:4], *map(pa.array, found.T)], names=["id", "lang", "source", "text_hash", *COUNTS])


# What is measured of a document. Each of these varies from text to text, so that its
# spread can be estimated. Rates count 50 more words of five letters, one in five of them
# with a mark and a capital: in short texts they would swing by chance alone.
FEATURES = [
    "ln(1 + n_words)",
    "ln((word_chars + 250) / (n_words + 50))",
    "sqrt((n_marks + 10) / (word_chars + 250))",
    "sqrt((n_capitals + 10) / (word_chars + 250))",
    "ln((n_distinct_words + 50) / (n_words + 50))",
]


def _distance(center: str, inverse: str) -> Column:
    """The squared Mahalanobis distance of the column ``x`` from ``center``."""
    n = len(FEATURES)
    terms = [
        f"{2 if i < j else 1} * {inverse}[{i * n + j}] * (x[{i}] - {center}[{i}]) * (x[{j}] - {center}[{j}])"
        for i in range(n) for j in range(i, n)
    ]
    return F.expr(" + ".join(terms))


def _invert(spread: list[float], scale: float) -> Callable[[Iterator], Iterator]:
    """Centre, inverse scatter and its log determinant from each group's sums.

    A tenth of the scatter is the whole table's, ``spread``, and more where few rows
    were summed, so that the matrix of a few or of nearly equal texts can be inverted too.
    """
    n = len(FEATURES)

    def invert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            center, inverse, volume = [], [], []
            for row in batch.select(["rows", "sums", "products"]).to_pylist():
                mean = np.array(row["sums"]) / row["rows"]
                square = np.zeros((n, n))
                square[np.triu_indices(n)] = row["products"]
                square = square + np.triu(square, 1).T
                common = max(0.1, n / (n + row["rows"]))
                scatter = (1 - common) * scale * (square / row["rows"] - np.outer(mean, mean)) + common * np.diag(spread)
                center.append(mean.tolist())
                inverse.append(np.linalg.inv(scatter).ravel().tolist())
                volume.append(float(np.linalg.slogdet(scatter)[1]))
            doubles = pa.list_(pa.float64())
            columns = [*batch.columns[:3], pa.array(center, doubles), pa.array(inverse, doubles), pa.array(volume, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, names=["lang", "source", "start", "center", "inverse", "volume"])

    return invert


SALTS = 16
HANDFUL = 12


def salted(groups: DataFrame) -> DataFrame:
    """Each group's row once for every salt."""
    return groups.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))


def robust_scatter(stats: DataFrame, core: float, starts: int, steps: int) -> DataFrame:
    """Per language and source the ``center`` and ``inverse`` scatter of the share ``core`` of rows that scatters least.

    ``stats`` holds ``lang, source, text_hash, x, salt``. The search begins at the medians and at
    ``starts - 1`` random handfuls of rows. From each it repeats the concentration
    step, keeping the rows nearest to the centre and estimating again; the result
    with the smallest determinant stays. All rows take part, as sums that combine
    before any shuffle, so a source of any size is spread over all tasks.
    """
    n, by = len(FEATURES), ["lang", "source"]
    at = [F.col("x")[i] for i in range(n)]
    grid = np.linspace(0, 1, 41).tolist()
    found = stats.agg(*[F.percentile_approx(x, grid, 1000) for x in at]).first()
    # The shortest range that holds half of the rows, as the variance of a normal curve: up to half of the table may lie elsewhere.
    spread = [max(1e-6, min((b - a) / 1.349 for a, b in zip(q, q[20:])) ** 2) if q else 1.0 for q in found]
    # The core of a normal cloud is narrower than the whole; chi-square draws give the factor back.
    draws = np.sort(np.random.default_rng(1).chisquare(n, 200_001))
    scale = float(core / (draws[: int(core * len(draws))].sum() / len(draws) / n))

    def estimate(rows: DataFrame, scale: float) -> DataFrame:
        sums = rows.groupBy(*by, "start").agg(
            F.count("*").alias("rows"), F.array(*map(F.sum, at)).alias("sums"),
            F.array(*[F.sum(at[i] * at[j]) for i in range(n) for j in range(i, n)]).alias("products"),
        )
        return map_batches(sums, _invert(spread, scale), "lang string, source string, start int, center array<double>, inverse array<double>, volume double")

    around = [1 / spread[i] if i == j else 0.0 for i in range(n) for j in range(n)]
    medians = stats.groupBy(by).agg(F.array(*[F.percentile_approx(x, 0.5, 1000) for x in at]).alias("center")).select(
        *by, F.lit(0).alias("start"), "center", F.array(*map(F.lit, around)).alias("inverse"), F.lit(0.0).alias("volume"))
    drawn = F.row_number().over(Window.partitionBy(by).orderBy(F.xxhash64("text_hash"), "text_hash"))
    handfuls = stats.withColumn("drawn", drawn).where(F.col("drawn") <= (starts - 1) * HANDFUL)
    handfuls = handfuls.withColumn("start", (1 + F.col("drawn") % max(1, starts - 1)).cast("int"))
    model = materialize(medians.unionByName(estimate(handfuls, 1.0)), "centres")
    for _ in range(steps):
        near = stats.join(salted(model), [*by, "salt"]).withColumn("d", _distance("center", "inverse")).select(*by, "salt", "start", "x", "d")
        limits = near.groupBy(*by, "start").agg(F.percentile_approx("d", core, 1000).alias("limit"))
        model = materialize(estimate(near.join(salted(limits), [*by, "start", "salt"]).where("d <= limit"), scale), "centres")
    best = F.min_by(F.struct("center", "inverse"), F.struct("volume", "start"))
    return model.groupBy(by).agg(best.alias("best")).select(*by, "best.*")


def judge_quality(
    docs: DataFrame, beyond: float = 0.05, core: float = 0.55, starts: int = 4, steps: int = 3, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per row: the id, its text statistics, ``base_failed``, ``distance`` and ``kept``.

    ``base_failed``: fewer than 20 words, or over 30% of them in repeated windows
    of eight. Of the others, a document is kept if it is not too far from the bulk
    of its language and source. The limit is Chebyshev's: whatever its shape, no
    distribution has more than the share ``beyond`` of its rows at a squared
    Mahalanobis distance over the number of statistics / ``beyond``. The
    estimates take every different text that passes the fixed limits, once; their ``core``, just over half, stays
    clean while fewer than the others are alike and bad. Null texts have no
    words and fail; a null language or source is a group like any other. Repeated
    rows each get their verdict; an empty table gives no rows; other columns are
    not read.
    """
    name = lambda c: F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c)
    rows = docs.select(F.col(id_col).alias("id"), name("lang"), name("source"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    counted = map_batches(rows, _count, f"id {kind}, lang string, source string, text_hash bigint, " + ", ".join(f"{c} bigint" for c in COUNTS))
    stats = materialize(
        counted.withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words"))
        .withColumn("x", F.array(*[F.expr(f) for f in FEATURES]))
        # A large source meets its estimates in several tasks: rows and estimates join on a salt as well, by id, as copies are alike in all else.
        .withColumn("salt", F.pmod(F.xxhash64("id"), F.lit(SALTS)).cast("int")), "statistics",
    )
    texts = stats.where("not base_failed").groupBy("lang", "source", "text_hash").agg(F.first("x").alias("x"))
    texts = materialize(texts.withColumn("salt", F.pmod("text_hash", F.lit(SALTS)).cast("int")), "texts")
    model = robust_scatter(texts, core, starts, steps)
    judged = stats.join(salted(model), ["lang", "source", "salt"], "left").withColumn("distance", _distance("center", "inverse"))
    return judged.select(
        F.col("id").alias(id_col), *COUNTS, "base_failed", "distance",
        F.when(F.col("base_failed"), False).otherwise(F.col("distance") <= len(FEATURES) / beyond).alias("kept"),
    )
