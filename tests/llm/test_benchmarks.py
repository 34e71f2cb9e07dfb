"""Hits equal a plain search for every window in every document."""

import random
import re

from shelfwise.llm import benchmarks


def own_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(doc, items, window):
    """Hit positions and items by comparing every window with every place."""
    w, hit, found = own_words(doc), set(), set()
    for item, text in items:
        v = own_words(text)
        n = min(window, len(v))
        for part in {tuple(v[i:i + n]) for i in range(len(v) - n + 1)} if v else ():
            for at in range(len(w) - n + 1):
                if tuple(w[at:at + n]) == part:
                    hit |= set(range(at, at + n))
                    found.add(item)
    return sorted(hit), found - {None}


def made_up(seed=5):
    rng = random.Random(seed)
    word = lambda: rng.choice(["the", "of", "Äpfel", "x1", "RUN", "élan", "now"])
    text = lambda n: "".join(word() + rng.choice([" ", ", ", "\n", "--"]) for _ in range(n))
    items = [(i, text(n)) for i, n in enumerate([6, 9, 4, 2, 0, 5])] + [(7, None), (None, "only nameless"), (3, text(4))]
    docs = [(i, text(rng.randint(0, 40))) for i in range(60)] + [(100, None), (101, ""), (102, "..."), (103, "ONLY, nameless!"),
                                                                 (104, items[0][1] * 30), (105, items[0][1] * 30)]
    return docs, items


def test_hits_and_removal(spark):
    docs, items = made_up()
    documents = spark.createDataFrame([(i, t, "x") for i, t in docs], "doc_id long, text string, items string").repartition(4)
    benchmark = spark.createDataFrame([(i, t, 1) for i, t in items], "item_id long, text string, doc_id int")
    expected = {i: searched(t, items, 4) for i, t in docs}
    found = {r.doc_id: (r.hit_words, set(r.item_ids)) for r in benchmarks.contamination(documents, benchmark, 4).collect()}
    assert found == {i: x for i, x in expected.items() if x[0]}
    left = benchmarks.remove_contaminated(documents, benchmark, 4)
    assert left.columns == documents.columns
    assert {r.doc_id for r in left.collect()} == {i for i, x in expected.items() if not x[0]}
    cut = {r.doc_id: r.text for r in benchmarks.remove_contaminated(documents, benchmark, 4, spans=True).collect()}
    for i, t in docs:
        hit = expected[i][0]
        assert own_words(cut[i]) == [w for k, w in enumerate(own_words(t)) if k not in hit]
        assert hit or cut[i] == t


def test_empty_tables(spark):
    docs, items = made_up()
    documents, benchmark = spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert benchmarks.contamination(documents.limit(0), benchmark).count() == 0
    assert benchmarks.contamination(documents, benchmark.limit(0)).count() == 0
    assert benchmarks.remove_contaminated(documents, benchmark.limit(0)).count() == len(docs)
