"""Secret scans through a trigram inverted index.

A text can match a rule only if it holds the trigrams that every match of the
rule's pattern holds. Those are derived from the pattern as a Boolean query;
the postings of the needed trigrams are intersected per document, and only the
candidates are searched with the pattern itself. A rule whose pattern has no
such trigram is searched in every text. All steps are DataFrame expressions.
"""

from __future__ import annotations

import re._parser as patterns
from collections.abc import Callable
from dataclasses import dataclass
from re import _constants as kinds

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """A kind of secret: the pattern, and the least characters that one of its groups must have.

    Matches are the leftmost ones that do not overlap; those whose group is
    shorter are dropped. The pattern is one that Java and Python read alike.
    """

    kind: str
    pattern: str
    least: int = 0
    group: int = 0


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 12, 2),
    Rule("access", r"AKIA[A-Z0-9]{14,}"),
    Rule("hex", r"[0-9a-f]{16,}"),
    # From header to footer; without a footer, the header alone. No private key is longer.
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:[A-Za-z0-9+/=:,. \t\r\n-]{0,20000}?-----END [A-Z ]*PRIVATE KEY-----)?"),
    Rule("repo_token", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)

MOST_STRINGS = 64
BLOCK = 256  # items of an array that grows item by item
CHUNK = 4096  # characters
SPANS = "array<struct<start:int,order:int,end:int,kind:string>>"


def _grams(strings: set[str]) -> frozenset | None:
    """Alternatives, each the set of trigrams of one string; None if a string has none."""
    found = frozenset(frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in strings)
    return frozenset(grams for grams in found if not any(other < grams for other in found)) if frozenset() not in found else None


def trigram_query(pattern: str) -> list[frozenset[frozenset[str]]]:
    """What every match must hold: all of the clauses, each an OR over sets of trigrams.

    Walks the parsed pattern and keeps the strings that the part read so far can
    be; where they are no longer few, their trigrams become a clause. Letters
    are lower-cased, which suits patterns in either case.
    """
    clauses = set()

    def close(strings: set[str]) -> None:
        if (found := _grams(strings)) is not None:
            clauses.add(found)

    def walk(parts, strings: set[str]) -> set[str]:
        for kind, value in parts:
            choices = None
            if kind is kinds.LITERAL:
                choices = {chr(value).lower()}
            elif kind is kinds.SUBPATTERN:
                strings = walk(value[3], strings)
                continue
            elif kind is kinds.BRANCH:
                choices = whole_strings([branch for branch in value[1]])
            elif kind is kinds.MAX_REPEAT and value[:2] == (0, 1):
                inner = whole_strings([value[2]])
                choices = inner and inner | {""}
            elif kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
                choices = {chr(c).lower() for _, c in value}
            if choices is None or len(choices) * len(strings) > MOST_STRINGS:
                close(strings)
                strings = {""}
            else:
                strings = {a + b for a in strings for b in choices}
        return strings

    def whole_strings(branches) -> set[str] | None:
        """All strings that the branches can be, if only literals and choices make them up."""
        found = set()
        for branch in branches:
            before = set(clauses)
            strings = walk(branch, {"\0"})  # a mark that is lost where the strings are closed
            if clauses != before or not all(s[:1] == "\0" for s in strings):
                clauses.clear()
                clauses.update(before)
                return None
            found |= {s[1:] for s in strings}
        return found

    close(walk(patterns.parse(pattern), {""}))
    return sorted(clauses, key=sorted_text)


def sorted_text(clause: frozenset[frozenset[str]]) -> list[list[str]]:
    return sorted(sorted(grams) for grams in clause)


def candidates(texts: DataFrame, queries: dict[str, list]) -> DataFrame:
    """Per id, a Boolean column for each rule: whether its trigram query holds.

    ``texts`` has ``id`` and ``text``. The postings (trigram, id) cover the
    trigrams that the queries name; a trigram's postings stay spread over all
    tasks, and are intersected by bits set per id.
    """
    grams = sorted({g for query in queries.values() for clause in query for grams in clause for g in grams})
    texts = texts.select("id", F.lower("text").alias("lower"))
    lower = F.col("lower")
    present = F.array_compact(F.array(*[F.when(F.contains(lower, F.lit(g)), F.lit(i)) for i, g in enumerate(grams)]))
    postings = texts.select("id", F.explode(present).alias("trigram"))
    # Shifts reach 63 bits, so the trigrams of a document are gathered in as many words as needed.
    words = -(-len(grams) // 60)
    bits = [F.expr(f"bit_or(if(trigram div 60 = {w}, shiftleft(1L, trigram % 60), 0L))").alias(f"bits{w}") for w in range(words)]

    def holds(needed: frozenset[str]) -> Column:
        parts = []
        for w in range(words):
            mask = sum(1 << (i % 60) for i, g in enumerate(grams) if g in needed and i // 60 == w)
            if mask:
                parts.append(F.col(f"bits{w}").bitwiseAND(F.lit(mask)) == mask)
        return _all(parts)

    found = {kind: _all([_any([holds(grams) for grams in sorted(clause, key=sorted)]) for clause in query]) for kind, query in queries.items()}
    return postings.groupBy("id").agg(*bits).select("id", *[c.alias(kind) for kind, c in found.items()]).where(_any([F.col(k) for k in found]))


def _all(parts: list[Column]) -> Column:
    first, *rest = parts
    for part in rest:
        first = first & part
    return first


def _any(parts: list[Column]) -> Column:
    first, *rest = parts
    for part in rest:
        first = first | part
    return first


def bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once however often it occurs."""
    return F.transform(F.array(value), use)[0]


def running(items: Column, step: Callable, emit: Callable, kind: str) -> Column:
    """``emit(state, item)`` for each item of an array; the state is 0 at first, then ``step(state, item)``.

    Growing an array copies it, so results grow in blocks, joined at the end:
    time stays nearly in proportion to the items.
    """
    def results(blocks: Column) -> Column:
        def next_block(s: Column, block: Column) -> Column:
            return F.struct(F.aggregate(block, s["at"], step).alias("at"), F.concat(s["starts"], F.array(s["at"])).alias("starts"))

        def next_item(s: Column, item: Column) -> Column:
            return F.struct(step(s["at"], item).alias("at"), F.concat(s["found"], F.array(emit(s["at"], item)).cast(kind)).alias("found"))

        first = F.struct(F.lit(0).alias("at"), F.array().cast("array<int>").alias("starts"))
        inside = lambda block, at: F.aggregate(block, F.struct(at.alias("at"), F.array().cast(kind).alias("found")), next_item)["found"]
        return F.flatten(F.zip_with(blocks, F.aggregate(blocks, first, next_block)["starts"], inside))

    cut = lambda items: F.transform(F.sequence(F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(BLOCK)), lambda at: F.slice(items, at, BLOCK))
    return bound(bound(items, cut), results)


def spans(rule: Rule, order: int) -> Column:
    """The matches in ``text``: an array of (start, order, end, kind), in code points, end exclusive.

    ``split`` and ``regexp_extract_all`` walk over the same matches, so the
    lengths of what lies between them and of the matches give their places.
    """
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all("text", pattern, F.lit(0))
    measured = matches if rule.group == 0 else F.regexp_extract_all("text", pattern, F.lit(rule.group))
    gaps = bound(matches, lambda found: F.transform(F.slice(F.split("text", rule.pattern, -1), 1, F.size(found)), F.length))
    parts = F.arrays_zip(gaps.alias("gap"), F.transform(matches, F.length).alias("length"), F.transform(measured, F.length).alias("measured"))

    def span(at: Column, part: Column) -> Column:
        start = at + part["gap"]
        end = F.when(part["measured"] >= rule.least, start + part["length"])  # none if dropped
        return F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))

    found = F.filter(running(parts, lambda at, part: at + part["gap"] + part["length"], span, SPANS), lambda s: s["end"].isNotNull())
    return F.when(F.col("text").rlike(rule.pattern), found).otherwise(F.array().cast(SPANS))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text", keep: list[str] | None = None, secrets_col: str = "secrets") -> DataFrame:
    """Per row: the id, ``text``, the columns in ``keep`` and the secrets.

    ``secrets_col`` is an array of (start, order, end, kind), by start and then by the
    rules' order; places are code points, the end exclusive. A null text has
    none and comes back empty. Rows that share an id are told apart by their own text,
    null ids included. An empty table gives no rows.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"), *[F.col(c).alias(f"kept_{c}") for c in keep or []])
    flagged = texts
    if indexed:
        flags = candidates(texts, indexed).withColumnRenamed("id", "found_id")
        flagged = texts.join(flags, F.col("id").eqNullSafe(F.col("found_id")), "left")
    found = [F.when(F.col(r.kind), spans(r, i)).otherwise(F.array().cast(SPANS)) if r.kind in indexed else spans(r, i) for i, r in enumerate(rules)]
    return flagged.select(F.col("id").alias(id_col), F.col("text").alias(text_col), *[F.col(f"kept_{c}").alias(c) for c in keep or []], F.array_sort(F.concat(*found)).alias(secrets_col))


def mask_secrets(found: DataFrame, text_col: str = "text", secrets_col: str = "secrets") -> DataFrame:
    """Replace each secret in the text by its kind in angle brackets; overlapping ones by the first's."""
    text = F.col(text_col)

    def masked(chunks: Column) -> Column:
        def part(start: Column, end: Column) -> Column:
            """The text between two places, from the chunks that hold it: a place in the whole text takes long to find."""
            first, last = (F.floor(at / CHUNK).cast("int") for at in (start, end))
            head = F.substring(F.get(chunks, first), start % CHUNK + 1, F.when(first == last, end - start).otherwise(CHUNK))
            between = F.array_join(F.slice(chunks, first + 2, F.greatest(last - first - 1, F.lit(0))), "")
            tail = F.when(first < last, F.substring(F.get(chunks, last), F.lit(1), end % CHUNK))
            return F.concat(*[F.coalesce(x, F.lit("")) for x in (head, between, tail)])

        def piece(at: Column, span: Column) -> Column:
            mark = F.concat(F.lit("<"), span["kind"], F.lit(">"))
            return F.when(span["start"] >= at, F.concat(part(at, span["start"]), mark)).otherwise("")

        pieces = running(F.col(secrets_col), lambda at, span: F.greatest(at, span["end"]), piece, "array<string>")
        return F.concat(F.array_join(pieces, ""), part(F.array_max(F.transform(secrets_col, lambda s: s["end"])), F.length(text)))

    chunks = F.regexp_extract_all(text, F.lit(f"(?s).{{1,{CHUNK}}}"), F.lit(0))
    return found.withColumn(text_col, F.when(F.size(secrets_col) > 0, bound(chunks, masked)).otherwise(text))
