"""Collocations: phrases whose words occur together far more often than apart.

Every position of a text starts a suffix, of which the first few words count.
Equal suffixes of one block of text are merged, then all suffixes are routed by
their leading words, so that each meets its like in one bucket. There a
multikey three-way quicksort of pointers to the suffixes splits off what is
equal, word by word: the size of an equal part is the count of a phrase, and a
part too small to hold a frequent phrase is given up unsorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count, starmap

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches, materialize

BREAKS = b".,;:!?\n\x0b\x0c\r"  # end a piece; no phrase reaches across
BLOCK_BYTES = 5_000_000  # of text; about a million words in most languages
BLOCK_WORDS = 1_000_000
BUCKET_ROWS = 250_000
HOT_WORDS = 1000  # words that each make at least one in so many of all; there cannot be more of them

_MARK = b"\xff"  # never occurs in UTF-8
_TO_MARKS = bytes.maketrans(BREAKS, _MARK * len(BREAKS))


def _blocks(batches: Iterator[pa.RecordBatch], depth: int) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """Blocks of about a million words of one language: the language, its distinct
    words, their numbers in order of the text, and which positions start a suffix.

    The mark between pieces is word 0. A very long text is spread over several
    blocks. Each part also holds the words that complete its last suffixes; those
    start suffixes in the next.
    """
    texts: dict[str, bytearray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            block = texts.setdefault(lang, bytearray())
            block += text + _MARK
            if len(block) >= BLOCK_BYTES:
                yield from _numbered_words(lang, texts.pop(lang), depth)
    for lang, block in texts.items():
        yield from _numbered_words(lang, block, depth)


def _numbered_words(lang: str, text: bytearray, depth: int) -> Iterator[tuple[str, list[bytes], np.ndarray, np.ndarray]]:
    """The blocks of one run of texts, each of which ends with a mark."""
    pieces = text.lower().translate(_TO_MARKS).replace(_MARK, b" \xff ").strip()
    # Arrow cuts strings only, and at the same ASCII white space as bytes.split(); it doesn't look at other bytes.
    mark, pieces = (pa.array([x], pa.large_binary()).cast(pa.large_string(), safe=False) for x in (_MARK, pieces))
    words = pc.ascii_split_whitespace(pieces).flatten()
    del pieces
    size = -(-len(words) // max(1, round(len(words) / BLOCK_WORDS)))
    for at in range(0, len(words), size):
        part = pa.concat_arrays([mark, words[at : at + size + depth - 1]]).dictionary_encode()
        if at + size >= len(words):
            words = mark  # the last part has its own copy
        distinct, numbers = part.dictionary.cast(pa.large_binary()).to_pylist(), part.indices.to_numpy()
        del part
        pa.default_memory_pool().release_unused()
        yield lang, distinct, numbers, np.arange(len(numbers)) <= size


def word_keys(lang: str, words: list[bytes], seed: int) -> np.ndarray:
    """One 64-bit number for each word of a language; 0 for the mark, which comes first."""
    keys = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in words), np.uint64, len(words))
    keys ^= np.uint64(xxhash.xxh64_intdigest(lang, seed + 1))
    keys[0] = 0
    return keys.view(np.int64)


def _count_words(seed: int):
    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, words, numbers, starts in _blocks(batches, 1):
            counts = np.bincount(numbers[starts], minlength=len(words))[1:]
            yield pa.RecordBatch.from_arrays(
                [pa.array([lang] * len(counts), pa.string()), pa.array(words[1:], pa.binary()), pa.array(word_keys(lang, words, seed)[1:]), pa.array(counts)],
                names=["lang", "word", "key", "n"],
            )

    return worker


def merged_suffixes(numbers: np.ndarray, starts: np.ndarray, distinct: int, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct suffixes of two words or more in a block, as rows of ``depth`` word numbers, and how often each occurs."""
    columns, padded = [numbers], np.concatenate([numbers, np.zeros(depth, np.int32)])
    for ahead in range(1, depth):
        columns.append(np.where(columns[-1] == 0, 0, padded[ahead : ahead + len(numbers)]))
    held = starts & (columns[0] > 0) & (columns[1] > 0)
    columns = [c[held] for c in columns]
    key, size = columns[0].astype(np.int64), distinct
    for column in columns[1:]:
        if size * distinct >= 2**63:
            found, key = np.unique(key, return_inverse=True)
            size = len(found)
        key, size = key * distinct + column, size * distinct
    order = np.argsort(key)
    key = key[order]
    first = np.flatnonzero(np.concatenate([np.ones(min(len(key), 1), bool), key[1:] != key[:-1]]))
    return np.stack([c[order[first]] for c in columns]), np.diff(np.append(first, len(key)))


def _cut_suffixes(seed: int, depth: int, hot, buckets: int):
    def cut(lang: str, words: list[bytes], numbers: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        rows, counts = merged_suffixes(numbers, starts, len(words), depth)
        keys = word_keys(lang, words, seed)
        frequent = np.isin(keys, hot.value)
        # Two hot words may start a large share of all suffixes: the words behind them route as well.
        spread = frequent[rows[0]] & frequent[rows[1]]
        rows = keys[rows]
        route = rows[0].view(np.uint64) * np.uint64(3) + rows[1].view(np.uint64)
        for more in rows[2:]:
            route = np.where(spread, route * np.uint64(5) + more.view(np.uint64), route)
        route = (route ^ (route >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)
        return pa.RecordBatch.from_arrays(
            [pa.array((route % np.uint64(buckets)).astype(np.int64)), pa.array(spread), *map(pa.array, rows), pa.array(counts)],
            names=["bucket", "spread", *_names(depth), "n"],
        )

    # starmap lets go of a block before the next is made.
    return lambda batches: starmap(cut, _blocks(batches, depth))


def _names(depth: int) -> list[str]:
    return [f"k{i}" for i in range(1, depth + 1)]


def frequent_prefixes(suffixes: np.ndarray, counts: np.ndarray, least: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Prefixes of two words or more that at least ``least`` suffixes share.

    ``suffixes`` has a row for each word position, 0 where a suffix has ended,
    and ``counts`` says how often each occurs. Yields the prefixes' length, for
    each a suffix that starts with it, and its count.

    Multikey three-way quicksort: a part of the pointers is split into those
    whose word at the part's depth is less than, equal to or greater than a pivot's; the
    equal go on with their next word. All parts are split at the same time, and those
    below ``least`` are dropped.
    """
    depth = len(suffixes)
    pointers, sizes = np.arange(len(counts)), np.array([len(counts)])
    levels = np.zeros(1, np.int64)
    while len(pointers):
        ends = np.cumsum(sizes)
        level = np.repeat(levels, sizes)
        word = suffixes[level, pointers]
        pivot = np.repeat(word[ends - (sizes + 1) // 2], sizes)
        part = np.repeat(np.arange(len(sizes)), sizes)
        kept = []
        for side, inside in enumerate((word < pivot, word == pivot, word > pivot)):
            own, of = pointers[inside], part[inside]
            if not len(own):
                continue
            first = np.flatnonzero(np.concatenate([[True], of[1:] != of[:-1]]))
            size, total, at = np.diff(np.append(first, len(own))), np.add.reduceat(counts[own], first), levels[of[first]]
            keep = total >= least
            if side == 1:
                keep &= suffixes[at, own[first]] != 0
                at = at + 1
                for length in range(2, depth + 1):
                    found = keep & (at == length)
                    if found.any():
                        yield length, own[first[found]], total[found]
                keep &= at < depth
            kept.append((own[np.repeat(keep, size)], size[keep], at[keep]))
        pointers, sizes, levels = (np.concatenate(x) for x in zip(*kept))


def _sort_bucket(depth: int, least: int):
    def worker(table: pa.Table) -> pa.Table:
        suffixes = np.stack([table[name].to_numpy() for name in _names(depth)])
        counts, spread = table["n"].to_numpy(), table["spread"].to_numpy()
        found = []
        # Spread suffixes share only whole phrases with their bucket: counts of their beginnings are parts of sums.
        for inside, enough in ((~spread, least), (spread, 1)):
            own, n = suffixes[:, inside], counts[inside]
            for length, at, total in frequent_prefixes(own, n, enough):
                whole = total >= (least if length == depth else enough)
                prefix = own[:, at[whole]]
                prefix[length:] = 0
                found.append(np.vstack([prefix, total[whole]]))
        columns = np.hstack(found) if found else np.zeros((depth + 1, 0), np.int64)
        return pa.table(list(map(pa.array, columns)), names=[*_names(depth), "a"])

    return worker


def count_words(texts: DataFrame) -> tuple[DataFrame, int]:
    """Occurrences ``n`` of each ``word`` per ``lang`` with its ``key``, and the seed of the keys.

    Should two words share a key, which hardly happens below billions of
    distinct words, all keys are made anew from the next seed.
    """
    for seed in count():
        parts = map_batches(texts, _count_words(seed), "lang string, word binary, key bigint, n bigint")
        words = materialize(parts.groupBy("lang", "word", "key").agg(F.sum("n").alias("n")), "words")
        if words.groupBy("key").agg(F.count("*").alias("words")).where("words > 1 or key = 0").isEmpty():
            return words, seed


def count_phrases(texts: DataFrame, words: DataFrame, seed: int, depth: int, least: int) -> DataFrame:
    """Phrases of 2 to ``depth`` words with at least ``least`` occurrences ``a``, as word keys ``k1``, ``k2``, ... (0 behind the last)."""
    total = words.agg(F.sum("n")).first()[0] or 0
    hot = [row.key for row in words.where(F.col("n") * HOT_WORDS >= total).select("key").collect()]
    shared = texts.sparkSession.sparkContext.broadcast(np.array(hot, np.int64))
    keys = "".join(f"{name} bigint, " for name in _names(depth))
    suffixes = map_batches(texts, _cut_suffixes(seed, depth, shared, 1 + total // BUCKET_ROWS), f"bucket bigint, spread boolean, {keys}n bigint")
    found = suffixes.groupBy("bucket").applyInArrow(_sort_bucket(depth, least), f"{keys}a bigint")
    return found.groupBy(_names(depth)).agg(F.sum("a").alias("a")).where(F.col("a") >= least)


def mine_phrases(
    docs: DataFrame, top: int = 2000, least: int = 10, depth: int = 3, inside_percent: int = 50, text_col: str = "text", lang_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    Candidates are phrases of 2 to ``depth`` words inside a piece of text (a line
    or what stands between punctuation marks) that occur ``a >= least`` times.
    Cutting one in two parts with ``l`` and ``r`` occurrences gives the score
    ``floor(1000000 * a * a / (l * r))``; the lowest-scoring cut counts, of equal
    ones the first. A candidate is left out if a longer one holds it and has at least
    ``inside_percent`` of its occurrences. ``n`` is the language's number of words.

    Letters A-Z count as lower case. Null texts count as empty, a null language
    as ``und``; repeated rows count as often as they occur; ties in score and ``a`` go by the
    phrase's bytes. Other columns are not read. An empty table gives no rows.
    """
    texts = docs.select(F.coalesce(F.col(lang_col).cast("string"), F.lit("und")).alias("lang"), F.col(text_col).cast("binary").alias("text")).where("length(text) > 0")
    words, seed = count_words(texts)
    phrases = materialize(count_phrases(texts, words, seed, depth, least), "phrases")
    names = _names(depth)
    frequent = words.where(F.col("n") >= least)

    def part(first: int, last: int) -> list:
        """The keys of the words ``first`` to ``last`` of a phrase, as a phrase of their own."""
        return [F.col(names[i - 1]) for i in range(first, last + 1)] + [F.lit(0).cast("bigint")] * (depth - 1 - last + first)

    longer = None
    for first in range(1, depth):
        for last in range(first + 1, depth + 1):
            if (first, last) != (1, depth):
                # Of the phrases that reach further than these words: what they hold, and how often.
                reach = F.col(names[last - 1]) != 0
                if first == 1:
                    reach &= F.col(names[last]) != 0
                held = phrases.where(reach).select(*[k.alias(n) for k, n in zip(part(first, last), names)], F.col("a").alias("within"))
                longer = held if longer is None else longer.union(held)
    found = phrases
    if longer is not None:
        found = found.join(longer.groupBy(names).agg(F.max("within").alias("within")), names, "left").where(f"within is null or 100 * within < {inside_percent} * a")

    for i, name in enumerate(names, 1):
        found = found.join(frequent.select(F.col("key").alias(name), F.struct("lang", F.col("word").cast("string").alias("word"), "n").alias(f"w{i}")), name, "left")
    for cut in range(1, depth):
        for side, (first, last) in (("l", (1, cut)), ("r", (cut + 1, depth))):
            single = F.col(f"w{first}.n")
            if first == last:
                found = found.withColumn(f"{side}{cut}", single)
                continue
            parts = phrases.select(*[F.col(n).alias(f"_{n}") for n in names], F.col("a").alias("_a"))
            on = [k == F.col(f"_{n}") for k, n in zip(part(first, last), names)]
            found = found.join(parts, on, "left").withColumn(f"{side}{cut}", F.coalesce("_a", single)).drop(*parts.columns)

    exact = lambda column: f"cast({column} as decimal(15, 0))"
    cuts = [
        f"case when {names[cut]} <> 0 then struct((1000000BD * {exact('a')} * {exact('a')}) div ({exact(f'l{cut}')} * {exact(f'r{cut}')}) as score, "
        f"{cut} as cut, l{cut} as l, r{cut} as r) end"
        for cut in range(1, depth)
    ]
    scored = found.select(
        "w1.lang", F.concat_ws(" ", *[f"w{i}.word" for i in range(1, depth + 1)]).alias("phrase"), "a",
        F.expr(f"array_min(array({', '.join(cuts)}))").alias("best"),
    ).select("lang", "phrase", "a", "best.l", "best.r", "best.score")

    best = [F.desc("score"), F.desc("a"), "phrase"]
    spread = scored.withColumn("salt", F.pmod(F.xxhash64("phrase"), F.lit(64)))
    for by in (["lang", "salt"], ["lang"]):  # a language's best phrases are among the best of its shares
        spread = spread.withColumn("rank", F.row_number().over(Window.partitionBy(by).orderBy(best)).cast("bigint")).where(F.col("rank") <= top)
    sizes = words.groupBy("lang").agg(F.sum("n").alias("n"))
    return spread.join(sizes, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
