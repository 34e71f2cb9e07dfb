"""Roots and proofs equal those of trees that plain Python builds level by level."""

import hashlib

from shelfwise.llm import manifest
from shelfwise.session import new_run_folder

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node string, size int"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars = row[:5]
    values = [None if v is None else str(v) for v in (doc_id, source, lang, n_chars, text)]
    return sha("".join("-" if v is None else f"{len(v.encode())}:{v}" for v in values))


def tree(nodes):
    """The top node, and each node's siblings from the bottom up."""
    proofs, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for proof, i in zip(proofs, at):
            proof += nodes[i ^ 1:(i ^ 1) + 1]
        at = [i // 2 for i in at]
        nodes = [sha("".join(nodes[i:i + 2])) for i in range(0, len(nodes), 2)]
    return nodes[0], proofs


def documents(sizes):
    rows = []
    for lang, n in sizes.items():
        start = len(rows)
        rows += [((start + i) * 7 % 10007, [None, "", "Grün 👍", "x" * 9][i % 4], lang, [None, "web"][i % 2], i, "taken", 3) for i in range(n)]
    return rows


def check(spark, rows, changed=()):
    path = new_run_folder(spark, "manifest")
    manifest.build(spark.createDataFrame(rows, SCHEMA), path)
    given = [(*r[:4], r[4] + 1, *r[5:]) if r[0] in changed else r for r in rows]
    found = {r.doc_id: r for r in manifest.verify(spark.createDataFrame(given, SCHEMA), path).collect()}
    assert len(found) == len(rows)
    langs = sorted({r[2] for r in rows}, key=lambda l: (l is not None, (l or "").encode()))
    trees = {lang: sorted(r for r in rows if r[2] == lang) for lang in langs}
    tops = {lang: tree([leaf(r) for r in members]) for lang, members in trees.items()}
    root, above = tree([top for top, _ in tops.values()])
    for lang, more in zip(langs, above):
        for row, proof in zip(trees[lang], tops[lang][1]):
            got = found[row[0]]
            siblings = [s for step in got.proof for s in (step.before, step.after) if s]
            assert (got.leaf, got.subroot, got.root, siblings) == (leaf(row), tops[lang][0], root, proof + more)
            assert got.verified == (got.folded_root == root) == (row[0] not in changed)


def test_manifest_equals_plain_trees(spark):
    # One tree of a single leaf, others that just fill or overflow a stored subtree.
    rows = documents({"en": 700, None: 256, "de": 257, "É": 1, "a": 3})
    check(spark, rows, changed={rows[0][0], rows[699][0], rows[960][0]})


def test_one_language_and_one_document(spark):
    check(spark, documents({"en": 5}))
    check(spark, documents({None: 1}))


def test_gone_new_and_repeated_documents(spark):
    rows = documents({"en": 3, "fr": 2})
    path = new_run_folder(spark, "manifest")
    manifest.build(spark.createDataFrame(rows + rows[:1], SCHEMA), path)
    given = spark.createDataFrame([*rows[:4], (99, "new", "en", None, 1, "", 0)], SCHEMA)
    found = sorted((r.doc_id, r.verified, r.leaf is None, r.folded_root is None) for r in manifest.verify(given, path).collect())
    assert found == sorted([(r[0], True, False, False) for r in rows[:4] + rows[:1]]
                           + [(rows[4][0], False, False, True), (99, False, True, True)])


def test_empty_table(spark):
    path, none = new_run_folder(spark, "manifest"), spark.createDataFrame([], SCHEMA)
    manifest.build(none, path)
    assert manifest.verify(none, path).count() == 0
