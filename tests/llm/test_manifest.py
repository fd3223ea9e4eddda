"""The Merkle manifest against a plain recursive version, on made-up rows."""

from __future__ import annotations

import hashlib
import random

from assetlens.llm.manifest import build_manifest, prove_rows

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, node string, copy int"


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def leaf_of(row) -> str:
    values = [row[0], row[3], row[2], row[4], row[1]]
    texts = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in values]
    return digest("".join(texts))


def plain_tree(row: list[str]) -> tuple[str, list[list[str]]]:
    """The root of a list of hashes and the siblings of each."""
    if len(row) == 1:
        return row[0], [[]]
    root, above = plain_tree([digest("".join(row[i : i + 2])) for i in range(0, len(row), 2)])
    return root, [row[i ^ 1 : (i ^ 1) + 1] + above[i // 2] for i in range(len(row))]


def made_up_rows() -> list[tuple]:
    rng = random.Random(4)
    rows = [(i, rng.choice(["é text", "", None, "a:b"]), "en" if i < 700 else rng.choice(["de", "top", None, ""]), "x", i % 9, "n", 3) for i in range(900)]
    rows += [(1000, "alone", "fr", None, None, "n", 3), (5, "same id", "en", "x", 1, "n", 3), (5, "same id", "en", "x", 1, "n", 3)]
    rng.shuffle(rows)
    return rows


def test_trees_and_proofs_match_a_plain_version(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(5)
    manifest = build_manifest(docs)
    changed = [(*r[:4], 77, *r[5:]) if r[0] % 7 == 3 else r for r in rows]
    got = prove_rows(spark.createDataFrame([*changed, (9999, "new", "en", "x", 1, "n", 3)], SCHEMA), manifest).collect()

    groups: dict[str | None, list] = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0], leaf_of(row)))
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([h for _, h in sorted(groups[g])]) for g in order}
    root, above = plain_tree([trees[g][0] for g in order])
    assert manifest.root == root
    expected = {}
    for g, upper in zip(order, above):
        for (doc_id, leaf), proof in zip(sorted(groups[g]), trees[g][1]):
            expected.setdefault(doc_id, []).append((leaf, trees[g][0], "".join(proof + upper)))
    unknown = [r for r in got if r["doc_id"] == 9999]
    assert [tuple(r)[1:] for r in unknown] == [(None, None, None, None, False)]
    found = {}
    for r in got:
        if r["doc_id"] != 9999:
            found.setdefault(r["doc_id"], []).append((r["leaf"], r["subroot"], b"".join(r["proof"]).hex()))
            assert r["verified"] == (r["folded_root"] == root) == (r["doc_id"] % 7 != 3)
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in expected.items()}


def test_one_row_and_no_rows(spark):
    one = spark.createDataFrame([(1, "a", None, None, 1, "n", 3)], SCHEMA)
    manifest = build_manifest(one)
    row = prove_rows(one, manifest).first()
    assert row["verified"] and row["leaf"] == row["subroot"] == manifest.root and row["proof"] == []
    nothing = build_manifest(one.filter("false"))
    assert nothing.root is None
    assert prove_rows(one.filter("false"), nothing).count() == 0
    assert not prove_rows(one, nothing).first()["verified"]
