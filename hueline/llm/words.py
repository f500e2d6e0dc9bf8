"""Cutting texts into words that a byte-level BPE encodes independently.

The split pattern of these tokenizers joins one space to the word behind it
and never reaches across such a space. So a text can be cut in front of each
space that touches a character other than white space; the ids of the parts,
one after the other, are the ids of the text. Each distinct word is then
encoded once and looked up everywhere else.

A word is stored as UTF-8 bytes without its leading space; ``BARE`` in front
marks a word that has none. (The byte 0xFF never occurs in UTF-8.)
"""

from __future__ import annotations

import re

import pyarrow as pa
import pyarrow.compute as pc

BARE = b"\xff"

# Unicode White_Space, as the tokenizers' patterns understand \s.
_SPACE = "\\t-\\r \\x85\\xa0\\u1680\\u2000-\\u200a\\u2028\\u2029\\u202f\\u205f\\u3000"
_CUT = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")
# The same characters for RE2, which writes code points as \x{...}.
_RE2_SPACE = "[\\t-\\r \\x{85}\\x{a0}\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"
_RUNS = f"{_RE2_SPACE} (?:{_RE2_SPACE}|$)"


def cut_texts(texts: pa.Array) -> list[list[bytes]]:
    """The words of each text, in order; null counts as empty."""
    texts = texts.fill_null("")
    runs = pc.match_substring_regex(texts, f"(?s){_RUNS}").to_pylist()
    out = []
    for text, odd in zip(texts.cast(pa.binary() if texts.type == pa.string() else pa.large_binary()).to_pylist(), runs):
        if not text:
            out.append([])
        elif odd:  # white space on both sides of a space: cut by the pattern
            found = (x.encode() for x in _CUT.findall(text.decode()))
            out.append([x[1:] if x[:1] == b" " else BARE + x for x in found])
        else:
            words = text.split(b" ")
            if words[0]:
                words[0] = BARE + words[0]
            else:
                del words[0]
            out.append(words)
    return out


def word_text(word: bytes) -> str:
    """The text that a stored word stands for."""
    return (word[1:] if word[:1] == BARE else b" " + word).decode()
