"""The automaton gives the tokenizer library's ids, and labels spell the text again."""

import os
import random

import pytest
import tokenizers
from hypothesis import given, settings
from hypothesis import strategies as st

from shelfwise.llm import tokenize

PATH = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD = ["", " ", "a", "aaaaaaaaaaaaa" * 40, "  \n\n  x  ", "a   b \n c\x1c \x85d", "it's we'll I'd", "<|endoftext|>", " x<|endoftext|> <|endoftext",
       "漢字 ひらがな 😀👩‍👩‍👧 ҈ ՘", "é\x00   x", "1234567 ½ ²³", "ß" * 999, "__==__" * 30 + " " * 70, "Ünïcödé wörds añadir êçé"]


@pytest.fixture(scope="module")
def library():
    return tokenizers.Tokenizer.from_file(PATH)


@pytest.fixture(scope="module")
def own():
    with open(PATH, encoding="utf-8") as f:
        return tokenize.Tokenizer(f.read())


def same(own, library, text):
    ids = memoryview(own.encode(text)).cast("i").tolist()
    assert ids == library.encode(text, add_special_tokens=False).ids


def test_odd_texts(own, library):
    for text in ODD:
        same(own, library, text)


@settings(max_examples=400, deadline=None)
@given(st.text(max_size=60) | st.text("abes tion\n'.1", max_size=60))
def test_any_text(text):
    own, library = test_any_text.pair
    same(own, library, text)


test_any_text.pair = None


@pytest.fixture(autouse=True, scope="module")
def _pair(own, library):
    test_any_text.pair = own, library


def test_common_characters_split_like_the_library():
    points = [c for c in range(0x10000) if not 0xD800 <= c < 0xE000 and not tokenize.NOT_COMMON.search(chr(c))]
    assert len(points) > 30_000
    text = "".join(f"a{chr(c)}1{chr(c)}!{chr(c)} {chr(c)}" for c in points)
    assert [m.span() for m in tokenize.WORDS.finditer(text)] == [s for _, s in tokenize.LIBRARY_SPLITTER.pre_tokenize_str(text)]


def test_small_automaton_accepts_what_merging_yields():
    rng, letters = random.Random(3), [b"a", b"b", b"c"]
    for _ in range(40):
        known, merges = list(letters), []
        while len(merges) < 12:
            u, v = rng.choice(known), rng.choice(known)
            if u + v not in known:
                merges.append((u, v))
                known.append(u + v)
        ids = {b: i for i, b in enumerate(known)}
        automaton = tokenize.Automaton({b: ids[b] for b in letters}, merges, ids)
        for _ in range(200):
            word = [rng.choice(letters) for _ in range(rng.randint(1, 12))]
            whole = b"".join(word)
            for u, v in merges:  # each merge in turn, from left to right
                i = 0
                while i + 1 < len(word):
                    if word[i] == u and word[i + 1] == v:
                        word[i:i + 2] = [u + v]
                    i += 1
            assert automaton.encode(whole) == [ids[w] for w in word]


def test_columns(spark, library):
    encode, decode, round_trip = tokenize.codec(spark, PATH)
    rows = [(i, t, "kept") for i, t in enumerate([*ODD, None, ODD[5]])]
    df = spark.createDataFrame(rows, "doc_id long, text string, token_ids string").repartition(3)
    out = df.withColumn("ids", encode("text")).withColumn("back", decode("ids")).withColumn("both", round_trip("text")).collect()
    assert len(out) == len(rows)
    for r in out:
        assert list(r.ids) == library.encode(r.text or "", add_special_tokens=False).ids
        assert (r.both.token_ids, r.both.decoded) == (r.ids, r.back)
        assert (r.back, r.token_ids) == (r.text or "", "kept")
    assert df.limit(0).select(encode("text")).count() == 0
