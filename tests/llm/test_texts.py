"""Phrases, languages and fill-in-the-middle against plain versions on small rows; odd rows are part of every table."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from hueline.llm import languages, middles, phrases, queries

WORDS = "The of and, garden river. stone of the quiet café née 東京 a\tb x\x0by".split(" ")
SCHEMA = "doc_id bigint, text string, lang string, word string, bucket int, n string"


@pytest.fixture(scope="module")
def rows():
    chance = random.Random(7)
    texts = [None, "", " \n ", "one", "two words", "🙂" * 9, "a <P> mark", "ab " * 30_000, "same same same " * 40]
    texts += [" ".join(chance.choice(WORDS) for _ in range(chance.randint(1, 90))) for _ in range(120)]
    texts += ["copied line, again and again"] * 25
    found = [(i, t, ("en", "fr", None)[i % 3], "clash", 1, "clash") for i, t in enumerate(texts)]
    return [*found, (None, "no id here", "en", None, None, None), (4, "two words", "fr", None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5)


def collocations(rows, depth, least, top, percent=50):
    """The phrases of all rows, found by counting every phrase."""
    counts, sizes, out = defaultdict(Counter), Counter(), []
    for _, text, lang, *_ in rows:
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall("[^ \t]+", piece)
            sizes[lang or "und"] += len(words)
            counts[lang or "und"].update(tuple(words[i : i + n]) for n in range(1, depth + 1) for i in range(len(words) - n + 1))
    for lang, f in counts.items():
        candidates = {p for p, a in f.items() if len(p) > 1 and a >= least}
        dropped = {
            longer[i : i + n] for longer in candidates for n in range(2, len(longer)) for i in range(len(longer) - n + 1)
            if 100 * f[longer] >= percent * f[longer[i : i + n]]
        }
        best = []
        for p in candidates - dropped:
            score, cut = min((10**6 * f[p] ** 2 // (f[p[:k]] * f[p[k:]]), k) for k in range(1, len(p)))
            best.append((-score, -f[p], " ".join(p).encode(), f[p[:cut]], f[p[cut:]]))
        out += [(lang, i, p.decode(), -a, l, r, sizes[lang], -s) for i, (s, a, p, l, r) in enumerate(sorted(best)[:top], 1)]
    return sorted(out)


@pytest.mark.parametrize("depth, least, top", [(3, 10, 2000), (3, 2, 15), (2, 3, 2000), (4, 3, 2000)])
def test_phrases_equal_a_count_of_every_phrase(docs, rows, depth, least, top):
    found = phrases.mine_phrases(docs, top=top, least=least, depth=depth)
    want = collocations(rows, depth, least, top)
    assert len(want) > 10
    assert sorted(map(tuple, found.collect())) == want


def test_phrases_reach_across_blocks_and_buckets(docs, rows, monkeypatch):
    monkeypatch.setattr(phrases, "BUCKET_ROWS", 500)
    blocks = phrases._blocks
    text = ("one two three four five " * 40).encode()
    import pyarrow as pa

    batch = pa.RecordBatch.from_arrays([pa.array(["en"]), pa.array([text])], names=["lang", "text"])

    def suffixes():
        found = Counter()
        for _, words, numbers, starts in blocks(iter([batch]), 3):
            held, counts = phrases.merged_suffixes(numbers, starts, len(words), 3)
            for suffix, n in zip(held.T, counts):
                found[tuple(words[i] if i else None for i in suffix)] += int(n)
        return found

    whole = suffixes()
    monkeypatch.setattr(phrases, "BLOCK_WORDS", 7)
    assert suffixes() == whole and whole.total() == 199
    assert sorted(map(tuple, phrases.mine_phrases(docs).collect())) == collocations(rows, 3, 10, 2000)


def test_words_are_cut_at_ascii_white_space_only():
    import pyarrow as pa

    # Made-up texts, some of them no valid UTF-8.
    texts = [b"", b" ", b".", b"Ab  aB\tc", b"\xc3( \xfe x", "a\u00a0b c\x85d \u2003".encode(), b"\x1ca b\x1d\x00", b"no end,"]
    batch = pa.RecordBatch.from_arrays([pa.array(["en"] * len(texts)), pa.array(texts)], names=["lang", "text"])
    [(lang, words, numbers, starts)] = phrases._blocks(iter([batch]), 3)
    assert lang == "en" and words[0] == b"\xff" and len(set(words)) == len(words) and starts.all()
    assert [words[i] for i in numbers if i] == [w for t in texts for w in t.lower().replace(b".", b" ").replace(b",", b" ").split()]


def test_quicksort_counts_equal_a_count_of_prefixes():
    chance = np.random.default_rng(3)
    suffixes, counts = chance.integers(0, 6, (4, 3000)), chance.integers(1, 4, 3000)
    for i in range(1, 4):
        suffixes[i][suffixes[i - 1] == 0] = 0
    want = Counter()
    for column, n in zip(suffixes.T, counts):
        for length in range(2, 5):
            if column[length - 1]:
                want[tuple(column[:length])] += n
    found = {tuple(suffixes[:length, i]): n for length, at, total in phrases.frequent_prefixes(suffixes, counts, 12) for i, n in zip(at, total)}
    assert found == {k: v for k, v in want.items() if v >= 12}


def plain_profile(text, size):
    """The n-grams of a text by plain counting, as texts."""
    words = re.findall(r"[^\W\d_]+", text.lower())
    counts = Counter(f" {w} "[i : i + n] for w in words for n in (1, 2, 3) for i in range(len(w) + 3 - n))
    # Blanks are shared by neighbours: each word has its own on either side, but a blank alone is no n-gram.
    del counts[" "]
    code = lambda gram: sum(ord(c) << 21 * i for i, c in enumerate(reversed(gram)))
    return sorted(counts, key=lambda g: (-counts[g], code(g)))[:size]


def test_language_profiles_and_distances_equal_plain_ones(spark):
    texts = {"en": "The garden and the river, 12 stones; the end", "fr": "Le café est né près du jardin, l'été", "de": "Über die Straße und über den Fluß"}
    docs = spark.createDataFrame([(t, lang, 1) for lang, t in texts.items()] + [(None, "xx", 1), ("12", "yy", 1), ("word", None, 1)], "text string, lang string, gram int")
    profiles = languages.learn_profiles(docs, size=50)
    decode = lambda gram: "".join(chr(gram >> s & 0x1FFFFF) for s in (42, 21, 0)).lstrip("\0")
    assert {k: [decode(g) for g in v] for k, v in profiles.items()} == {k: plain_profile(t, 50) for k, t in texts.items()}

    text = "the café, und the"
    own = plain_profile(text, 50)
    want = []
    for lang in sorted(texts):
        places = {g: i for i, g in enumerate(plain_profile(texts[lang], 50))}
        want.append(sum(abs(places[g] - i) if g in places else 50 for i, g in enumerate(own)) / len(own) / 50)
    assert languages.Profiles(profiles, 50).distances(text) == pytest.approx(want)


def test_very_long_texts_are_counted_whole(monkeypatch):
    text = "some words, of a very long text " * 50
    whole = languages.count_grams(text)
    monkeypatch.setattr(languages, "SLICE_CHARS", 100)
    for a, b in zip(whole, languages.count_grams(text)):
        assert a.tolist() == b.tolist()


def test_held_out_texts_get_their_language(spark, data_dir):
    found = queries.identify_document_languages(spark, f"{data_dir}/sf0.01").where("held_out")
    docs = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    right, total = found.join(docs, "doc_id").selectExpr("count_if(lang = lang_pred)", "count(*)").first()
    assert total > 250 and right >= 0.98 * total


def test_odd_texts_get_a_defined_language(docs, rows):
    found = languages.identify_languages(docs, languages.learn_profiles(docs)).toPandas()
    assert len(found) == len(rows)
    unknown = found[found.doc_id.isin([0, 1, 2, 5])]
    assert set(unknown.lang_pred) == {"und"} and set(unknown.score) == {0.0}
    assert found.score.between(0, 1).all()
    assert set(languages.identify_languages(docs, {}).toPandas().lang_pred) == {"und"}
    with pytest.raises(ValueError, match="languages"):
        languages.learn_profiles(docs, most=1)


def rearranged(number, text):
    """One text rearranged by plain slices of code points."""
    text = text or ""
    digest = hashlib.sha256(f"1:{'' if number is None else number}".encode()).hexdigest()
    one, two, three, four = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((one % (len(text) + 1), two % (len(text) + 1)))
    if not text or re.search("<[PSM]>", text) or three % 100 >= 90:
        return number, len(text), "plain", None, None, text, text, None
    form = "spm" if four % 100 < 20 else "psm"
    output = f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}" if form == "spm" else f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}"
    return number, len(text), form, a, b - a, output, text, [a, b]


def test_rearranged_texts_equal_plain_slices_and_restore(docs, rows):
    found = middles.restore_texts(middles.fill_in_middle(docs))
    columns = ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output", "restored", "restored_cuts"]
    want = [rearranged(i, t) for i, t, *_ in rows]
    assert {w[2] for w in want} == {"plain", "psm", "spm"}
    assert sorted(map(repr, (tuple(r) for r in found.select(columns).collect()))) == sorted(map(repr, want))


def test_cuts_convert_both_ways():
    text = "aé東🙂b" * 3 + "é"
    index = middles.Exceptions(text.encode())
    assert index.length == len(text)
    for char in range(len(text) + 1):
        byte = len(text[:char].encode())
        assert (index.to_bytes(char), index.to_chars(byte)) == (byte, char)


def test_empty_tables_give_no_rows(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert phrases.mine_phrases(empty).count() == 0
    assert languages.learn_profiles(empty) == {}
    assert languages.identify_languages(empty, {}).count() == 0
    assert middles.restore_texts(middles.fill_in_middle(empty)).count() == 0
