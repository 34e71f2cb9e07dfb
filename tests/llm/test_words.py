"""Hashing many texts takes little memory at once."""

import tracemalloc

from shelfwise.llm import words


def test_memory_does_not_follow_the_number_of_texts():
    texts = [f"{i} a few words of text ".encode() * 50 for i in range(4000)]
    list(words.shingle_sets(texts[:1000]))
    tracemalloc.start()
    for _ in words.shingle_sets(iter(texts)):
        pass
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 12_000_000
