"""Scoring texts under a trigram model with Katz backoff, learnt from the corpus itself.

Counts are Good-Turing discounted. What a context's discounts leave over goes to the
words not seen after it, in proportion to their chance after the context without its
first word, and so on down to single words; backoff weights make each context sum to one.

Words, pairs and triples outgrow any one machine, so none is broadcast. Texts are
coded into blocks of word numbers. A block asks the owners of its words, then of its
pairs, then of its triples, for their counts, once for each distinct one; owners add
up the requests of all blocks and answer each. Most pairs stand in one block alone;
it then has all triples that begin with them and asks nobody. Answers and blocks are
tables of packed arrays in the shared folder.
"""

from __future__ import annotations

import pickle
from collections import defaultdict
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from hueline.llm.arrays import pack, unpack
from hueline.llm.tables import map_batches, materialize
from hueline.session import ship_package

BLOCK_BYTES = 8 << 20
DISCOUNTED = 5  # counts above this are taken as they are
LEFT_OUT = 1  # marks contexts with triples too rare to keep, beside a bit for each discounted count
END, START = b" ", b"\t"  # cannot be words
ROW = "block bigint, kind string, bucket int, data binary, seen array<bigint>"
SCHEMA = pa.schema([("block", pa.int64()), ("kind", pa.string()), ("bucket", pa.int32()), ("data", pa.binary()), ("seen", pa.list_(pa.int64()))])


def table(rows: list[tuple]) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)


def discounts(seen: list[int]) -> np.ndarray:
    """Good-Turing factors for counts 0 to ``DISCOUNTED``, from how many items were seen 1, 2, ... times.

    A factor that the counts do not support (small corpora have gaps) is 1.
    """
    n = np.array([0, *seen], float)
    factors = np.ones(DISCOUNTED + 1)
    last = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1] if n[1] else 1.0
    if last < 1:
        for r in range(1, DISCOUNTED + 1):
            if n[r]:
                factor = ((r + 1) * n[r + 1] / n[r] / r - last) / (1 - last)
                factors[r] = factor if 0 < factor < 1 else 1.0
    return factors


def discounted(counts: np.ndarray, factors: np.ndarray) -> np.ndarray:
    return counts * np.append(factors, 1.0)[np.minimum(counts, DISCOUNTED + 1)]


class Unigrams:
    """Discounted word probabilities; what is left over belongs to the unknown word."""

    def __init__(self, total: int, seen: list[int]):
        self.factors = discounts(seen)
        left = sum(n * r * (1 - self.factors[r]) for r, n in enumerate(seen[:DISCOUNTED], 1))
        self.total = total + (1 if left <= 0 else 0)
        self.unknown = (left if left > 0 else 1) / self.total

    def __call__(self, counts: np.ndarray) -> np.ndarray:
        return np.where(counts > 0, discounted(counts, self.factors) / self.total, self.unknown)


def _code_block(name: int, batches: list[pa.RecordBatch], buckets: int) -> list[tuple]:
    """One block's texts as word numbers, and its words with their training counts for each bucket."""
    number = defaultdict(count().__next__)
    number[END], number[START]
    parts, held = [], []
    for batch in batches:
        for text in batch.column(2).to_pylist():
            parts.append(np.fromiter(map(number.__getitem__, [*text.lower().split(), END]), np.int64))
        held += batch.column(1).to_pylist()
    lengths, codes = np.array([len(p) for p in parts]), np.concatenate(parts)
    training = np.repeat(~np.array(held, bool), lengths)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, number), np.uint64, len(number))
    counts = np.bincount(codes[training], minlength=len(number))
    owner = (hashes % np.uint64(buckets)).astype(np.int64)
    order = np.argsort(owner, kind="stable")  # words are renumbered so that a bucket's stand together
    place = np.empty_like(order)
    place[order] = np.arange(len(order))
    sizes = np.bincount(owner, minlength=buckets)
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, pa.schema([batches[0].schema.field(0)])) as writer:
        for batch in batches:
            writer.write_batch(batch.select([0]))
    ids = sink.getvalue().to_pybytes()
    data = pickle.dumps((ids, np.array(held, bool), pack(lengths, place.astype(np.int32)[codes], sizes, place[:2])), protocol=5)
    rows = [(name, "text", None, data, None)]
    for bucket, part in enumerate(np.split(order, np.cumsum(sizes)[:-1])):
        if len(part):
            rows.append((name, "words", bucket, pack(hashes[part], counts[part]), None))
    return rows


def _coder(buckets: int):
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        name = TaskContext.get().partitionId() << 32
        held, size = [], 0
        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size >= BLOCK_BYTES:
                yield from table(_code_block(name, held, buckets)).to_batches(max_chunksize=64)
                held, size, name = [], 0, name + 1
        if sum(len(b) for b in held):
            yield from table(_code_block(name, held, buckets)).to_batches(max_chunksize=64)

    return code


def tally(counts: np.ndarray) -> list[int]:
    """How many items were seen 1, 2, ... times, up to one past the discounted counts."""
    return np.bincount(np.minimum(counts, DISCOUNTED + 2), minlength=DISCOUNTED + 3)[1 : DISCOUNTED + 2].tolist()


def _word_owner(buckets: int):
    def answer(requests: pa.Table) -> pa.Table:
        """Number the bucket's words, frequent ones first, and add up their counts."""
        bucket = requests.column("bucket")[0].as_py()
        asked = [unpack(d) for d in requests.column("data").to_pylist()]
        words, at = np.unique(np.concatenate([a[0] for a in asked]), return_inverse=True)
        totals = np.bincount(at, np.concatenate([a[1] for a in asked]), len(words)).astype(np.int64)
        rank = np.empty(len(words), np.int64)
        rank[np.argsort(-totals, kind="stable")] = np.arange(len(words))
        rows = [(None, "seen", bucket, None, [int(totals.sum()), int((totals > 0).sum()), *tally(totals)])]
        cuts = np.cumsum([len(a[0]) for a in asked])[:-1]
        for block, part in zip(requests.column("block").to_pylist(), np.split(at, cuts)):
            rows.append((block, "numbers", bucket, pack(rank[part] * buckets + bucket, totals[part]), None))
        return table(rows)

    return answer


def _sort(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Numbers from 0 in order, and where each stood, equal ones as they came; ``keys`` is used up.

    They are sorted with their position in the low bits, where these fit: less time and memory than ``np.argsort``.
    """
    bits = len(keys).bit_length()
    if int(keys.max(initial=0)).bit_length() + bits > 63:
        order = np.argsort(keys, kind="stable")
        return keys[order], order
    keys <<= bits
    keys |= np.arange(len(keys))
    keys.sort()
    order = (keys & ((1 << bits) - 1)).astype(np.int32 if bits < 32 else np.int64)
    keys >>= bits
    return keys, order


def _distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The distinct keys in order, where each stands first, and each key's place among them; ``keys`` is used up."""
    keys, order = _sort(keys)
    new = np.ones(len(keys), bool)
    np.not_equal(keys[1:], keys[:-1], out=new[1:])
    at = np.empty_like(order)
    at[order] = np.cumsum(new, dtype=order.dtype) - 1
    return keys[new], order[new], at


def _runs(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal keys starts, and its length."""
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return starts, np.diff(starts, append=len(keys))


def _weigh(times: np.ndarray, factors: np.ndarray, kinds: np.ndarray, unseen: np.ndarray, *sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """What each context's counts are divided by, and its backoff weight where a word unseen after it needs one.

    A context whose words seen leave nothing over is counted once more, for the words not seen after it.
    """
    *few, large, covered = sums
    leaves = LEFT_OUT + sum(1 << r for r in range(1, DISCOUNTED + 1) if factors[r] < 1)
    times = times + (kinds & leaves == 0)
    taken = large + sum(r * factors[r] * n for r, n in enumerate(few, 1))
    backoff = np.zeros(len(times))
    backoff[unseen] = (1 - taken / times[unseen]) / (1 - covered)
    return times, backoff


class Block:
    """One block's texts with the numbers and counts of its words, and its distinct word pairs.

    Pairs are ordered by the bucket of their first word, triples by that of their first two, as are requests and answers.
    Triples whose first two words no other block has come last.
    """

    def __init__(self, rows: pa.Table, buckets: int):
        self.buckets, self.name = buckets, rows.column("block")[0].as_py()
        self.answers = {(kind, bucket): data for kind, bucket, data in zip(*(rows.column(c).to_pylist() for c in ("kind", "bucket", "data")))}
        self.ids, self.held, packed = pickle.loads(self.answers.pop(("text", None)))
        self.lengths, self.codes, sizes, (end, start) = unpack(packed)
        self.numbers, self.counts = self.answered("numbers", sizes)
        self.begin = np.cumsum(self.lengths) - self.lengths
        self.training = np.repeat(~self.held, self.lengths)
        pairs = np.empty(len(self.codes), np.int64)
        pairs[1:] = self.codes[:-1]
        pairs[self.begin] = start
        pairs *= len(self.numbers)
        pairs += self.codes
        pairs, _, self.at = _distinct(pairs)
        self.first, self.second = (half.astype(np.int32) for half in np.divmod(pairs, len(self.numbers)))
        self.sizes = np.bincount(self.numbers[self.first] % buckets, minlength=buckets)  # a bucket's words stand together
        self.context = self.counts.copy()
        self.context[start] = self.counts[end]  # each text starts once and ends once

    def answered(self, kind: str, sizes: np.ndarray, *own: list[np.ndarray]) -> list[np.ndarray]:
        """The owners' answers, joined bucket by bucket, and behind them the block's own."""
        parts = [unpack(self.answers.pop((kind, b))) for b in np.flatnonzero(sizes).tolist()] + [*own]
        for part in parts:
            part.reverse()
        return [np.concatenate([part.pop() for part in parts]) for _ in range(len(parts[0]))]

    def weigh_pairs(self, unigrams: Unigrams, factors: np.ndarray) -> None:
        """Each pair's count, the count of its first word as a context, and the chance of its second word there."""
        self.pair_counts, self.alone, *sums = self.answered("pair counts", self.sizes)
        starts, runs = _runs(self.first)
        times, backoff = _weigh(self.context[self.first[starts]], factors, *sums)
        self.times, backoff = np.repeat(times, runs), np.repeat(backoff, runs)
        self.chance = backoff
        self.chance *= unigrams(self.counts)[self.second]
        seen = self.pair_counts > 0
        self.chance[seen] = discounted(self.pair_counts[seen], factors) / self.times[seen]

    def pair_owners(self) -> np.ndarray:
        """The bucket that counts the triples beginning with each pair; one past the last for pairs that no other block has."""
        mixed = self.numbers[self.first]
        mixed *= 0x9E3779B97F4A7
        mixed += self.numbers[self.second]
        mixed ^= mixed >> 29
        mixed %= self.buckets
        mixed[self.alone] = self.buckets
        return mixed.astype(np.int32)

    def find_triples(self) -> None:
        """Distinct triples whose first two words training has: as two pairs that share the middle word."""
        follows = np.zeros(len(self.codes), bool)
        follows[1:] = (self.pair_counts > 0)[self.at[:-1]]
        follows[self.begin] = False
        self.third = np.flatnonzero(follows).astype(self.at.dtype)
        owner = self.pair_owners()
        by_second = owner * (self.numbers.max() + 1) + self.numbers[self.second]  # equal second words side by side pack well
        _, order = _sort(by_second)
        triples = np.empty(len(order), np.int64)
        triples[order] = np.arange(len(order))
        triples = triples[self.at[self.third - 1]]
        triples *= len(order)
        triples += self.at[self.third]
        triples, _, self.triple_at = _distinct(triples)
        self.last = (triples % len(order)).astype(order.dtype)
        triples //= len(order)
        self.pair = order[triples]
        sizes = np.bincount(owner[self.pair], minlength=self.buckets + 1)
        self.triple_sizes, self.asked = sizes[:-1], len(triples) - sizes[-1]
        self.here = np.bincount(self.triple_at[self.training[self.third]], minlength=len(triples))

    def own_triples(self, least: int) -> list[np.ndarray]:
        """What an owner would answer on the triples whose first two words no other block has."""
        starts, runs = _runs(self.pair[self.asked :])
        context = np.repeat(np.arange(len(starts)), runs)
        counts, kinds, sums = _context_sums(context, self.here[self.asked :], self.chance[self.last[self.asked :]], len(starts), least)
        unseen = np.bincount(context[counts == 0], minlength=len(starts)) > 0
        return [counts, kinds, unseen, *[s[unseen] for s in sums]]

    def token_chances(self, factors: np.ndarray, least: int) -> np.ndarray:
        """Each token's chance after the two words before it."""
        if not len(self.third):
            return self.chance[self.at]
        counts, *sums = self.answered("triple counts", self.triple_sizes, self.own_triples(least))
        starts, runs = _runs(self.pair)
        times, backoff = _weigh(self.pair_counts[self.pair[starts]], factors, *sums)
        after_two = np.repeat(backoff, runs)
        after_two *= self.chance[self.last]
        kept = counts > 0
        after_two[kept] = discounted(counts[kept], factors) / np.repeat(times, runs)[kept]
        chances = self.chance[self.at]
        chances[self.third] = after_two[self.triple_at]
        return chances


def _pair_asker(buckets: int):
    def ask(rows: pa.Table) -> pa.Table:
        block, out = Block(rows, buckets), []
        here = np.bincount(block.at[block.training], minlength=len(block.first))
        stop = np.cumsum(block.sizes)
        for bucket in np.flatnonzero(block.sizes).tolist():
            part = slice(stop[bucket] - block.sizes[bucket], stop[bucket])
            starts, runs = _runs(block.first[part])
            second = block.second[part]
            data = pack(block.numbers[block.first[part][starts]], runs, block.numbers[second], block.counts[second], here[part])
            out.append((block.name, "pairs", bucket, data, None))
        return table(out)

    return ask


def _sums(owner: np.ndarray, totals: np.ndarray, chances: np.ndarray, contexts: int) -> list[np.ndarray]:
    """Per context, of the words seen after it: how many were seen 1, 2, ... times, the sum of larger counts, and of the chances without it."""
    few = [np.bincount(owner[totals == r], minlength=contexts) for r in range(1, DISCOUNTED + 1)]
    large, seen = totals > DISCOUNTED, totals > 0
    return [
        *few, np.bincount(owner[large], totals[large], contexts).astype(np.int64),
        np.bincount(owner[seen], chances[seen], contexts).astype(np.float64),
    ]


def _context_sums(context: np.ndarray, totals: np.ndarray, chances: np.ndarray, contexts: int, least: int) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """The counts kept, those of ``least`` or more; per context, which of them occur, as bits, and the sums of ``_sums``."""
    left_out = np.bincount(context[(totals > 0) & (totals < least)], minlength=contexts) > 0
    kept = np.where(totals < least, 0, totals)
    sums = _sums(context, kept, chances, contexts)
    return kept, (left_out * LEFT_OUT + sum((n > 0) << r for r, n in enumerate(sums[:DISCOUNTED], 1))).astype(np.uint8), sums


def _pair_owner(unigrams: Unigrams):
    def answer(requests: pa.Table) -> pa.Table:
        """Add up the pairs, tell which of them one block alone has, and sum for each first word what the pairs seen take.

        Sums go only to blocks with a pair that training has not.
        """
        asked = [unpack(d) for d in requests.column("data").to_pylist()]
        firsts, _, first_at = _distinct(np.concatenate([a[0] for a in asked]))
        first = np.repeat(first_at.astype(np.int64), np.concatenate([a[1] for a in asked]))
        second, _, second_at = _distinct(np.concatenate([a[2] for a in asked]))
        pairs, one, at = _distinct(first * len(second) + second_at)
        totals = np.bincount(at, np.concatenate([a[4] for a in asked]), len(pairs)).astype(np.int64)
        alone = np.bincount(at, minlength=len(pairs)) == 1
        chances = unigrams(np.concatenate([a[3] for a in asked])[one])
        _, kinds, sums = _context_sums(first[one], totals, chances, len(firsts), 1)
        rows, pair_from, first_from = [(None, "seen", None, None, tally(totals))], 0, 0
        for block, bucket, a in zip(requests.column("block").to_pylist(), requests.column("bucket").to_pylist(), asked):
            mine = first_at[first_from : first_from + len(a[0])]
            pair = at[pair_from : pair_from + len(a[2])]
            counts = totals[pair]
            unseen = np.logical_or.reduceat(counts == 0, np.cumsum(a[1]) - a[1])
            rows.append((block, "pair counts", bucket, pack(counts, alone[pair], kinds[mine], unseen, *[s[mine[unseen]] for s in sums]), None))
            pair_from, first_from = pair_from + len(a[2]), first_from + len(a[0])
        return table(rows)

    return answer


def _triple_asker(buckets: int, unigrams: Unigrams, factors: np.ndarray):
    def ask(rows: pa.Table) -> pa.Table:
        block = Block(rows, buckets)
        block.weigh_pairs(unigrams, factors)
        block.find_triples()
        out = [(block.name, "seen", block.name % buckets, None, tally(block.here[block.asked :]))]
        stop = np.cumsum(block.triple_sizes)
        for bucket in np.flatnonzero(block.triple_sizes).tolist():
            part = slice(stop[bucket] - block.triple_sizes[bucket], stop[bucket])
            starts, runs = _runs(block.pair[part])
            pair, last = block.pair[part][starts], block.last[part]
            data = pack(
                block.numbers[block.first[pair]], np.diff(block.numbers[block.second[pair]], prepend=0), block.times[last[starts]], runs,
                block.numbers[block.second[last]], block.pair_counts[last], block.here[part],
            )
            out.append((block.name, "triples", bucket, data, None))
        return table(out)

    return ask


def _triple_owner(pair_factors: np.ndarray, least: int):
    def answer(requests: pa.Table) -> pa.Table:
        """Add up the triples, and sum for each first two words what the triples kept take.

        The last two words of a triple that training has are a pair that it has, so their
        chance follows from counts. Sums go only to blocks with a triple that is not kept.
        """
        rows = [(None, "seen", None, None, seen) for seen in requests.column("seen").to_pylist() if seen]
        requests = requests.filter(pc.equal(requests.column("kind"), "triples"))
        if not len(requests):
            return table(rows)
        asked = [unpack(d) for d in requests.column("data").to_pylist()]
        every = lambda i: np.concatenate([a[i] for a in asked])
        middles, _, middle_at = _distinct(np.concatenate([np.cumsum(a[1]) for a in asked]))
        firsts, _, first_at = _distinct(every(0))
        contexts, _, context_at = _distinct(first_at.astype(np.int64) * len(middles) + middle_at)
        thirds, _, third_at = _distinct(every(4))
        context = np.repeat(context_at.astype(np.int64), every(3))
        triples, one, at = _distinct(context * len(thirds) + third_at)
        totals = np.bincount(at, every(6), len(triples)).astype(np.int64)
        rows.append((None, "seen", None, None, tally(totals)))
        chances = discounted(every(5)[one], pair_factors) / np.repeat(every(2), every(3))[one]
        totals, kinds, sums = _context_sums(context[one], totals, chances, len(contexts), least)
        triple_from, context_from = 0, 0
        for block, bucket, a in zip(requests.column("block").to_pylist(), requests.column("bucket").to_pylist(), asked):
            mine = context_at[context_from : context_from + len(a[0])]
            counts = totals[at[triple_from : triple_from + len(a[4])]]
            unseen = np.logical_or.reduceat(counts == 0, np.cumsum(a[3]) - a[3])
            rows.append((block, "triple counts", bucket, pack(counts, kinds[mine], unseen, *[s[mine[unseen]] for s in sums]), None))
            triple_from, context_from = triple_from + len(a[4]), context_from + len(a[0])
        return table(rows)

    return answer


def _scorer(buckets: int, unigrams: Unigrams, pair_factors: np.ndarray, factors: np.ndarray, least: int, total: int, words: int, id_type: pa.DataType):
    def score(rows: pa.Table) -> pa.Table:
        block = Block(rows, buckets)
        block.weigh_pairs(unigrams, pair_factors)
        block.find_triples()
        add = lambda values: np.add.reduceat(values, block.begin)
        of_token = block.counts[block.codes]
        columns = [
            block.held, block.lengths, add((of_token > 0).astype(np.int64)), np.full(len(block.lengths), total),
            add(np.log10((of_token + 1) / (total + words + 1))), add(np.log10(block.token_chances(factors, least))),
        ]
        id_column = pa.ipc.open_stream(block.ids).read_all().column(0).cast(id_type)
        return pa.table([id_column, *map(pa.array, columns)], names=["id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    return score


def score_texts(docs: DataFrame, held_out_col: str, least: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: the log10 probability of the text, under a model of the rows not held out.

    Tokens are the words, A-Z lower-cased, and one end. Returns the id, ``held_out``,
    ``n_tokens``, ``n_known`` (tokens that training has), ``train_tokens``, ``base_score`` (unigrams
    with one added) and ``score``. Triples seen fewer than ``least`` times leave their share to the
    backoff. A null text is an empty one: its end alone; a null mark is not held out. Repeated
    rows are learnt and scored each; an empty table gives no rows; other columns are not read.
    """
    ship_package(docs.sparkSession)
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(held_out_col), F.lit(False)).alias("held"), F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text")
    )
    id_kind = texts.schema["id"].dataType
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = -(-size // BLOCK_BYTES) + 1
    coded = materialize(map_batches(texts, _coder(buckets), ROW), "coded")
    blocks = coded.where("kind = 'text'")
    numbers = materialize(coded.where("kind = 'words'").groupBy("bucket").applyInArrow(_word_owner(buckets), ROW), "numbers", free_shuffles=True)

    def seen(answers: DataFrame, n: int) -> list[int]:
        return [v or 0 for v in answers.where("kind = 'seen'").agg(*[F.sum(F.col("seen")[i]) for i in range(n)]).first()]

    total, words, *of_words = seen(numbers, DISCOUNTED + 3)
    unigrams = Unigrams(total, of_words)
    numbered = blocks.union(numbers.where("kind = 'numbers'"))
    pairs = numbered.groupBy("block").applyInArrow(_pair_asker(buckets), ROW)
    weights = materialize(pairs.groupBy("bucket").applyInArrow(_pair_owner(unigrams), ROW), "pairs", free_shuffles=True)
    pair_factors = discounts(seen(weights, DISCOUNTED + 1))
    paired = numbered.union(weights.where("kind = 'pair counts'"))
    triples = paired.groupBy("block").applyInArrow(_triple_asker(buckets, unigrams, pair_factors), ROW)
    longest = materialize(triples.groupBy("bucket").applyInArrow(_triple_owner(pair_factors, least), ROW), "triples", free_shuffles=True)
    factors = discounts(seen(longest, DISCOUNTED + 1))
    scorer = _scorer(buckets, unigrams, pair_factors, factors, least, total, words, to_arrow_type(id_kind))
    columns = "held_out boolean, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double"
    scored = paired.union(longest.where("kind = 'triple counts'")).groupBy("block").applyInArrow(scorer, f"id {id_kind.simpleString()}, {columns}")
    return scored.withColumnRenamed("id", id_col)
