"""Groups equal those of comparing every pair of documents."""

import random

from shelfwise.llm import shingles
from tests.llm.test_embeddings import reachable


def own_set(text):
    w = (text or "").encode().lower().split()
    return {tuple(w[i:i + 5]) for i in range(len(w) - 4)} if len(w) >= 5 else {tuple(w)} if w else set()


def made_up():
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdeé", k=3))
    text = lambda n: [word() for _ in range(n)]
    docs, passage = [], text(60)
    for _ in range(40):
        base = text(rng.randint(5, 150))
        for _ in range(rng.choice([1, 1, 2, 6, 25])):  # copies with a few words changed
            copy = [word() if rng.random() < rng.choice([0, 0.01, 0.03, 0.05]) else w for w in base]
            docs.append(" ".join(copy))
    docs += [" ".join(text(rng.randint(5, 90)) + passage) for _ in range(60)]  # a passage that many share
    docs += ["", None, " \n\t", "one", "ONE ", "one two", "a b c d", "A\nb\tc d", "a b c d e", "x y z", "x y z"]
    rng.shuffle(docs)
    return list(enumerate(docs, 3))


def test_groups_equal_all_pairs(spark, monkeypatch):
    docs = made_up()
    sets = {i: own_set(t) for i, t in docs}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and sets[b]
             and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])]
    expected = reachable(sets, links)
    df = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, id int").repartition(4)
    for settings in ({}, {"SMALL": 1}, {"ROUNDS": 0}):  # large regions divided, all divided, and none
        for name, value in settings.items():
            monkeypatch.setattr(shingles, name, value)
        got = {r.doc_id: (r.n_shingles, r.component_id) for r in shingles.near_duplicates(df).collect()}
        assert got == {i: (len(sets[i]), expected[i]) for i in sets}
    left = shingles.drop_near_duplicates(df)
    assert left.columns == df.columns and {r.doc_id for r in left.collect()} == set(expected.values())
    assert shingles.near_duplicates(df.limit(0)).count() == 0


def test_needed_texts_are_all_marked(spark):
    texts = spark.range(-3000, 60_000).selectExpr("id as doc_id", "string(id) as text")
    needed = texts.filter("doc_id % 97 = 0").select("doc_id")
    found = {r.doc_id for r in shingles._marked(texts, needed).collect()}
    wanted = {r.doc_id for r in needed.collect()}
    assert wanted <= found and len(found) < 1.1 * len(wanted)
    assert shingles._marked(texts, needed.limit(0)).count() == 0
