"""Links and components equal those of comparing all pairs."""

import random

import numpy as np

from shelfwise.llm import embeddings
from shelfwise.llm.components import connected_components


def reachable(ids, links):
    """Smallest id within reach, by walking."""
    near = {i: set() for i in ids}
    for a, b in links:
        near[a].add(b)
        near[b].add(a)
    found = {}
    for i in sorted(ids):
        if i not in found:
            found[i], open_ = i, [i]
            while open_:
                for j in near[open_.pop()] - found.keys():
                    found[j] = i
                    open_.append(j)
    return found


def test_components(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(rng.randrange(90), rng.randrange(90)) for _ in range(45)] + [(7, 7), (500, 300), (500, 300), (500, 301)]
    ids = {i for link in links for i in link}
    expected = reachable(ids, links)
    got = {r.id: r.component_id for r in connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert {i: got.get(i, i) for i in ids} == expected
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0


def test_links_equal_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows, centres = [], rng.normal(size=(150, 16))
    for i in range(900):  # groups of near copies around centres, one of them large
        c = centres[0 if i % 3 == 0 else rng.integers(1, 150)]
        rows.append([i * 3, (c + rng.normal(scale=0.04, size=16)).astype(np.float32).tolist(), int(i % 2)])
    rows += [[5000 + i, rows[0][1], 0] for i in range(300)]  # exact copies
    rows += [[6000, None, 0], [6001, [0.0] * 16, 0], [6002, [0.0] * 16, 0], [6003, rows[0][1], None], [6004, [float("nan")] * 16, 1],
             [6005, [None, *rows[0][1][1:]], 0], [6006, [float("inf")] * 16, 0], [6007, [], 0], [6008, [1.0, 2.0], 0], [6009, [1.0, 2.0], 0]]
    usable = [r for r in rows if r[2] is not None and r[1] and None not in r[1] and np.isfinite(r[1]).all() and any(r[1])]
    links = set()
    for label in (0, 1):
        for size in (2, 16):
            same = [r for r in usable if r[2] == label and len(r[1]) == size]
            if same:
                v = np.array([r[1] for r in same], float)
                v /= np.linalg.norm(v, axis=1, keepdims=True)
                i, j = np.nonzero(np.triu(v @ v.T >= 0.98, 1))
                links |= {(same[a][0], same[b][0]) for a, b in zip(i, j)}
    df = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, label int, n int").repartition(5)
    got = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    assert len(got) == len(rows)
    n = {r[0]: 0 for r in rows}
    for link in links:
        for i in link:
            n[i] += 1
    assert sum(r.n_links for r in got.values()) >= 0.999 * sum(n.values())
    assert all(got[i].n_links <= n[i] for i in n)
    components = reachable(n.keys(), links)
    assert sum(got[i].component_id == components[i] for i in n) >= 0.995 * len(n)
    assert all(r.kept == (r.component_id == r.vec_id) for r in got.values())
    assert embeddings.near_duplicates(df.limit(0)).count() == 0


def test_large_groups_are_linked_across_tasks(spark):
    rng = np.random.default_rng(7)
    centre = rng.normal(size=16)
    rows = [(i, (centre + rng.normal(scale=1e-4, size=16)).tolist(), 0) for i in range(1200)]
    rows += [(5000 + i, rng.normal(size=16).tolist(), 0) for i in range(300)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int")
    parts = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "60")
    try:
        got = {r.vec_id: r for r in embeddings.near_duplicates(df).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", parts)
    assert {got[i].n_links for i in range(1200)} == {1199}
    assert {got[i].component_id for i in range(1200)} == {0}
