"""Byte-pair encoding as an automaton that accepts exactly the right tokenisations.

The automaton reads tokens.  It starts as one state with a loop for each
byte.  Every merge ``u v -> w``, in order of priority, adds a gadget: tokens
``u`` now lead to a copy of their old target that lacks the arc ``v``, and
wherever an arc ``u`` leaves, an arc ``w`` is added that leads where ``u v``
led.  After the last merge, a sequence of tokens is accepted if and only if
byte-pair encoding yields it for the text that its labels spell.

Writing out all arcs would take states times tokens entries.  A gadget is
therefore kept as what it changes, and an arc is looked up by going back
through the gadgets; found arcs stay in a transition table.
"""

from __future__ import annotations

import functools
import json
import re
from array import array
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from tokenizers import pre_tokenizers

WORDS = regex.compile(r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+""")
# Characters whose class (letter, number, blank) has not changed between Unicode versions.
# A text with any other goes through the tokenizer library's own splitter.
NOT_COMMON = regex.compile("[^\\0-՗֐-࡟඀-෿ก-๛Ḁ-₎₠-₿℀-↋"
                           "←-⏿─-⯿　-ㄯㄱ-ㆎ一-龥가-힣＀-￯]")
BLANK_RUN = re.compile(r" \s")
WORD_STARTS = re.compile(r"(?= \S)")
LIBRARY_SPLITTER = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=True)

# Words that a worker remembers, and the longest that it keeps.
REMEMBERED_WORDS = 600_000
LONGEST_REMEMBERED = 48
NEVER = 1 << 30


def byte_letters() -> dict[str, int]:
    """The letter that stands for each byte in byte-level vocabularies: printable bytes for
    themselves, all others for the code points from 256 on, in order."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}


class Automaton:
    """Transitions between tokens, and the tokens' labels."""

    def __init__(self, base: dict[bytes, int], merges: list[tuple[bytes, bytes]], ids: dict[bytes, int]):
        self.token = dict(base)  # label -> id, of tokens that some text can yield
        self.born = dict.fromkeys(base.values(), -1)  # the gadget that made the token
        self.first: dict[int, int] = {}  # w -> u and w -> v of that gadget
        self.second: dict[int, int] = {}
        self.cut: dict[tuple[int, int], int] = {}  # (u, v) -> the gadget that removed arc v after u
        self.arcs: dict[tuple[int, int], bool] = {}
        for k, (left, right) in enumerate(merges):
            u, v, w = self.token.get(left), self.token.get(right), ids[left + right]
            if u is None or v is None or not self._arc(u, v, k) or left + right in self.token:
                continue  # no text brings the two together
            self.cut[u, v] = k
            self.token[left + right], self.born[w], self.first[w], self.second[w] = w, k, u, v
        self.longest = max(map(len, self.token))

    def _arc(self, t: int, w: int, before: int = NEVER) -> bool:
        """Whether arc ``w`` leaves the state after ``t``, once the gadgets up to ``before`` are built.

        The younger of the two tokens took over its arcs when its gadget was
        built: ``t`` those after its second part, ``w`` those to its first.
        """
        while True:
            if self.cut.get((t, w), NEVER) < before:
                return False
            born_t, born_w = self.born[t], self.born[w]
            if born_t < 0 and born_w < 0:
                return True
            if born_t > born_w:
                t, before = self.second[t], born_t
            else:
                w, before = self.first[w], born_w + 1  # its gadget cut first, then added

    def encode(self, word: bytes) -> list[int]:
        """The one accepted sequence of tokens whose labels spell ``word``.

        Takes the longest arc first and goes back where no arc leads on.  Each
        beginning of the word has one accepted sequence only, so a place that
        led nowhere is never tried again.
        """
        token, arcs, n = self.token, self.arcs, len(word)
        whole = token.get(word)
        if whole is not None:
            return [whole]
        path, starts, nowhere = [], [], set()
        i, j, t = 0, min(n, self.longest), -1
        while i < n:
            while j > i:
                w = token.get(word[i:j])
                if w is not None and j not in nowhere:
                    there = t < 0 or arcs.get((t, w))
                    if there is None:
                        there = arcs[t, w] = self._arc(t, w)
                    if there:
                        break
                j -= 1
            if j > i:
                path.append(w)
                starts.append(i)
                i, j, t = j, min(n, j + self.longest), w
            else:
                nowhere.add(i)
                path.pop()
                i, j, t = starts.pop(), i - 1, path[-1] if path else -1
        return path


class Tokenizer(dict):
    """Whole texts to ids and back.  As a dict it holds the ids, as bytes, of words seen before."""

    def __init__(self, definition: str):
        super().__init__()
        spec = json.loads(definition)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        if (model["type"] != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space")
                or spec["normalizer"] or model.get("ignore_merges") or model.get("dropout")):
            raise ValueError("only plain byte-level BPE vocabularies are supported")
        self.added = {t["content"]: t["id"] for t in spec["added_tokens"]}
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in spec["added_tokens"]):
            raise ValueError("added tokens must stand for their own text only")
        letters = byte_letters()
        label = lambda s: bytes(letters[c] for c in s)
        ids = {label(s): i for s, i in model["vocab"].items() if s not in self.added}
        merges = [tuple(map(label, m.split(" ") if isinstance(m, str) else m)) for m in model["merges"]]
        self.automaton = Automaton({b: i for b, i in ids.items() if len(b) == 1}, merges, ids)
        by_id = {i: b for b, i in ids.items()} | {i: s.encode() for s, i in self.added.items()}
        self.labels = pa.array([by_id.get(i) for i in range(max(by_id) + 1)], pa.binary())
        self.split_added = regex.compile("(" + "|".join(map(regex.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

    def __missing__(self, part: str) -> bytes:
        if self.splits_like_library(part):
            words = WORDS.findall(part)
        else:
            words = [part[a:b] for _, (a, b) in LIBRARY_SPLITTER.pre_tokenize_str(part)]
        found = array("i", [t for word in words for t in self.automaton.encode(word.encode())]).tobytes()
        if len(part) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED_WORDS:
                self.clear()
                self.automaton.arcs.clear()
            self[part] = found
        return found

    @staticmethod
    def splits_like_library(text: str) -> bool:
        return text.isascii() or not NOT_COMMON.search(text)

    def encode(self, text: str) -> bytes:
        """The ids of a text as 32-bit integers.

        A blank before a visible character always begins a word, so a text
        without runs of white space that begin with a blank can be cut there.
        """
        if self.split_added and self.split_added.search(text):
            return b"".join(np.int32(self.added[part]).tobytes() if part in self.added else self.encode(part)
                            for part in self.split_added.split(text) if part)
        if not text:
            return b""
        if BLANK_RUN.search(text):
            return b"".join(map(self.__getitem__, WORD_STARTS.split(text)))
        first, *others = text.split(" ")
        return b"".join(map(self.__getitem__, [first, *[" " + x for x in others]] if first else [" " + x for x in others]))

    def encode_all(self, texts: pa.Array) -> pa.Array:
        found = [self.encode(t.as_py() or "") for t in texts]
        ends = np.cumsum([0, *(len(x) // 4 for x in found)], dtype=np.int32)
        return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(found), np.int32)))

    def decode_all(self, ids: pa.Array) -> pa.Array:
        """Emit the labels of all ids in one go; the texts' ends follow from the labels' lengths."""
        if isinstance(ids, pa.ChunkedArray):
            ids = ids.combine_chunks()
        emitted = self.labels.cast(pa.large_binary()).take(ids.flatten())
        ends = np.frombuffer(emitted.buffers()[1], np.int64, len(emitted) + 1, emitted.offset * 8)
        sizes = np.array([n or 0 for n in pa.compute.list_value_length(ids).to_pylist()], np.int64)
        cuts = ends[np.concatenate([[0], np.cumsum(sizes)])]
        data = memoryview(emitted.buffers()[2] or b"")
        return pa.array([str(data[a:b], "utf-8", "replace") for a, b in zip(cuts[:-1], cuts[1:])], pa.string())


@functools.lru_cache(maxsize=2)
def _compiled(definition: str) -> Tokenizer:
    return Tokenizer(definition)


class Codec(NamedTuple):
    """Functions on columns; ``round_trip`` gives a struct of ``token_ids`` and ``decoded``."""

    encode: Callable[[Column | str], Column]
    decode: Callable[[Column | str], Column]
    round_trip: Callable[[Column | str], Column]


def codec(spark: SparkSession, path: str) -> Codec:
    """``encode(text)``, ``decode(ids)`` and both in one pass, for the vocabulary in ``path``.

    ``path`` names a byte-level BPE file of the tokenizers library; its few
    megabytes are sent to the workers once.  ``encode`` gives an array of
    ids: whole texts, without special tokens around them; the text of an
    added token becomes its id.  A NULL or empty text has no ids.  ``decode``
    gives back the text; NULL or no ids give an empty one.
    """
    with open(path, encoding="utf-8") as f:
        definition = spark.sparkContext.broadcast(f.read())

    def encode(text: pa.Array) -> pa.Array:
        return _compiled(definition.value).encode_all(text)

    def decode(ids: pa.Array) -> pa.Array:
        return _compiled(definition.value).decode_all(ids)

    def both(text: pa.Array) -> pa.Array:
        ids = _compiled(definition.value).encode_all(text)
        return pa.StructArray.from_arrays([ids, _compiled(definition.value).decode_all(ids)], ["token_ids", "decoded"])

    # Not deterministic, so that Spark never encodes again where the ids are used twice.
    as_ids = F.arrow_udf(encode, "array<int>").asNondeterministic()
    as_text = F.arrow_udf(decode, "string")
    as_both = F.arrow_udf(both, "token_ids array<int>, decoded string").asNondeterministic()

    def on(function):
        return lambda c: function(F.col(c) if isinstance(c, str) else c)

    return Codec(on(as_ids), on(as_text), on(as_both))


def ids_text(ids: Column | str) -> Column:
    """Ids in decimal, joined by commas."""
    return F.array_join(F.col(ids).cast("array<string>") if isinstance(ids, str) else ids.cast("array<string>"), ",")
