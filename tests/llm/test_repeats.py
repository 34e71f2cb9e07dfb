"""What remains equals a plain search for every string in every earlier document."""

import random

from shelfwise.llm import repeats

N = repeats.LENGTH


def searched(docs):
    first = {}
    for i, text in sorted(docs):
        for a in range(len(text) - N + 1):
            first.setdefault(text[a:a + N], i)
    for i, text in docs:
        gone = [False] * len(text)
        for a in range(len(text) - N + 1):
            if first[text[a:a + N]] < i:
                gone[a:a + N] = [True] * N
        yield i, (len(text), sum(gone), sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone)),
                  bytes(b for b, g in zip(text, gone) if not g))


def test_remaining_bytes(spark):
    rng = random.Random(8)
    text = lambda n: "".join(rng.choices("abé ", k=n))
    common = [text(n) for n in (40, 49, 50, 51, 90, 400)]
    docs = [(i, "".join(rng.choice([text(rng.randint(0, 90)), rng.choice(common)]) for _ in range(rng.randint(0, 8)))) for i in range(120)]
    docs += [(200, None), (201, ""), (202, "x" * 49), (203, "x" * 50), (204, "x" * 300), (205, "\0" * 70), (206, "a" + "\0" * 60), (199, docs[5][1]), (198, docs[5][1])]
    docs += [(300 + i, common[5][:200] + "yz"[i % 2] + common[5][200:]) for i in range(30)]
    rng.shuffle(docs)
    df = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, start string").repartition(4)
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df).collect()}
    expected = dict(searched([(i, (t or "").encode()) for i, t in docs]))
    assert {i: (got[i], expected[i]) for i in expected if got[i] != expected[i]} == {}
    assert len(got) == len(docs) and repeats.remove_repeats(df.limit(0)).count() == 0


def test_large_anchors_are_not_merged_in_one_task(spark, monkeypatch):
    monkeypatch.setattr(repeats, "MERGED_AT_ONCE", 2000)
    rng = random.Random(9)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n))
    line, ends = text(40), [text(30) for _ in range(60)]
    docs = [(i, text(60) + rng.choice(ends) + line + rng.choice(ends) + text(60)) for i in range(150)]
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(4)
    large = []
    find = repeats.large_anchors
    monkeypatch.setattr(repeats, "large_anchors", lambda found: large.append(find(found)) or large[-1])
    got = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in repeats.remove_repeats(df).collect()}
    assert got == dict(searched([(i, t.encode()) for i, t in docs]))
    assert large[0].count() > 0


def test_passages_that_only_share_a_short_anchor_are_not_merged():
    rng = random.Random(10)
    text = lambda n: "".join(rng.choices("abcdefgh ", k=n)).encode()
    short, line = text(30), text(50)
    texts = [text(40) + short + text(40), text(40) + short + text(40), text(9) + line, line + text(20), line, text(60) * 2]
    assert repeats.may_repeat(texts, [1, 2, 3, 4, 4, 5]).tolist() == [False, False, True, True, True, False]
    assert repeats.may_repeat(texts[3:], [4, 4, 5]).tolist() == [False, False, False]
    assert repeats.covered([], []).tolist() == []
