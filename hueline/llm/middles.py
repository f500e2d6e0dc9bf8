"""Fill-in-the-middle: texts rearranged so that a model learns to write a missing part.

A text is cut into prefix, middle and suffix, and the middle moves to the end.
Cuts count code points while texts are UTF-8 bytes. The two differ only behind
characters of several bytes, so those alone are indexed: their positions and
excess bytes. A cut is converted by one binary search, and in plain ASCII text by nothing.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hueline.llm.tables import map_batches

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
FORMS = {"psm": (PREFIX, SUFFIX, MIDDLE), "spm": (SUFFIX, PREFIX, MIDDLE)}


class Exceptions:
    """Where a UTF-8 text has characters of several bytes, and how many bytes too many up to each."""

    def __init__(self, text: bytes):
        if text.isascii():
            self.bytes = self.chars = self.excess = np.zeros(0, np.int64)
        else:
            data = np.frombuffer(text, np.uint8)
            self.bytes = np.flatnonzero(data >= 0xC0)
            lead = data[self.bytes]
            self.excess = np.cumsum(1 + (lead >= 0xE0).astype(np.int64) + (lead >= 0xF0))
            self.chars = self.bytes - np.append(0, self.excess)[:-1]
        self.length = len(text) - (int(self.excess[-1]) if len(self.excess) else 0)

    def to_bytes(self, char: int) -> int:
        """The byte at which the code point number ``char`` starts."""
        before = np.searchsorted(self.chars, char)
        return char + (int(self.excess[before - 1]) if before else 0)

    def to_chars(self, byte: int) -> int:
        """The code points in front of ``byte``, which starts one."""
        before = np.searchsorted(self.bytes, byte)
        return byte - (int(self.excess[before - 1]) if before else 0)


def rearrange(text: bytes, form: str, first: int, second: int) -> bytes:
    """``text`` cut at the bytes ``first`` and ``second``, in the order of ``form``."""
    prefix, middle, suffix = text[:first], text[first:second], text[second:]
    if form == "psm":
        return PREFIX + prefix + SUFFIX + suffix + MIDDLE + middle
    return SUFFIX + suffix + PREFIX + prefix + MIDDLE + middle


def restore(output: bytes, form: str) -> tuple[bytes, int, int]:
    """The text that ``rearrange`` was given, and the bytes of its two cuts."""
    one, two, three = FORMS[form]
    front, middle = output[len(one) :].split(three, 1)
    front, back = front.split(two, 1)
    prefix, suffix = (front, back) if form == "psm" else (back, front)
    return prefix + middle + suffix, len(prefix), len(prefix) + len(middle)


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, one, two, form in zip(*(c.to_pylist() for c in batch.columns[1:])):
            index = Exceptions(text)
            if form == "plain" or not text or any(mark in text for mark in FORMS["psm"]):
                rows.append((index.length, "plain", None, None, text))
                continue
            first, second = sorted((one % (index.length + 1), two % (index.length + 1)))
            rows.append((index.length, form, first, second - first, rearrange(text, form, index.to_bytes(first), index.to_bytes(second))))
        columns = list(zip(*rows)) or [()] * 5
        kinds = [pa.int64(), pa.string(), pa.int64(), pa.int64(), pa.binary()]
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)], names=["id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(
    docs: DataFrame, seed: str = "1:", percent: int = 90, suffix_first_percent: int = 20, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Per row: the id, ``n`` code points, ``form``, ``prefix_chars``, ``middle_chars`` and the rearranged text ``output``.

    ``percent`` of the texts are cut at two places, each equally likely anywhere;
    of those, ``suffix_first_percent`` take the form ``spm`` (``<S>`` suffix ``<P>`` prefix
    ``<M>`` middle), the others ``psm`` (``<P>`` prefix ``<S>`` suffix ``<M>`` middle). The rest stay
    ``plain``, as do texts that are empty or hold one of the marks; their lengths are null. All choices
    follow from ``seed`` and the id, so any run gives the same result. Null
    texts count as empty, a null id as empty text; repeated rows each get their result; other columns are not read.
    """
    digest = F.sha2(F.concat(F.lit(seed), F.coalesce(F.col(id_col).cast("string"), F.lit(""))).cast("binary"), 256)

    def number(group: int) -> Column:
        return F.conv(F.substring(digest, 8 * group - 7, 8), 16, 10).cast("bigint")

    form = F.when(number(3) % 100 >= percent, "plain").when(number(4) % 100 < suffix_first_percent, "spm").otherwise("psm")
    text = F.coalesce(F.col(text_col), F.lit("")).cast("binary")
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text"), number(1).alias("one"), number(2).alias("two"), form.alias("form"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, n bigint, form string, prefix_chars bigint, middle_chars bigint, output binary"
    return map_batches(rows, _rearrange, schema).withColumnRenamed("id", id_col).withColumn("output", F.col("output").cast("string"))


def restore_texts(filled: DataFrame) -> DataFrame:
    """Add to rows with ``output`` and ``form`` the original text as ``restored`` and its cuts in code points as ``restored_cuts`` (null if plain)."""
    names = filled.columns

    def worker(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, cuts = [], []
            for output, form in zip(batch.column("_output").to_pylist(), batch.column("form").to_pylist()):
                if form == "plain":
                    texts.append(output)
                    cuts.append(None)
                    continue
                text, first, second = restore(output, form)
                index = Exceptions(text)
                texts.append(text)
                cuts.append([index.to_chars(first), index.to_chars(second)])
            found = [pa.array(texts, pa.binary()), pa.array(cuts, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), *found], names=[*names, "_text", "restored_cuts"])

    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in filled.schema), "_text binary", "restored_cuts array<bigint>"])
    restored = map_batches(filled.withColumn("_output", F.col("output").cast("binary")), worker, schema)
    return restored.withColumn("restored", F.col("_text").cast("string")).drop("_text")
