"""Near-duplicates by MinHash against a comparison of all pairs, on made-up texts."""

from __future__ import annotations

import random
import re

from assetlens.llm import minhash

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def made_up_texts() -> list[str | None]:
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(2, 7))) for _ in range(500)]
    prose = lambda n: rng.choices(vocabulary, k=n)
    texts: list[str | None] = [None, "", " \t", "one", "One", "one two", "ONE two"]
    passage = prose(30)
    for _ in range(60):
        texts.append(" ".join(prose(rng.randint(5, 120)) + passage))
    for size, most in [(3, 2), (10, 4), (120, 12)]:
        base = prose(200)
        for _ in range(size):
            near = list(base)
            for _ in range(rng.randint(0, most)):
                near[rng.randrange(len(near))] = rng.choice(vocabulary)
            texts.append(" ".join(near))
    rng.shuffle(texts)
    return texts + texts[:15]


def plain_groups(texts: list[str | None]) -> tuple[list[int], list[int]]:
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(LOWER))
        sets.append({tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} - {()}))
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            both = len(a & sets[j])
            if both and 100 * both >= 85 * (len(a) + len(sets[j]) - both) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    return [len(s) for s in sets], group


def check(spark, texts):
    rows = [(i, t, "x", 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, node string, signature int").repartition(3)
    got = sorted(tuple(r) for r in minhash.near_duplicates(docs).collect())
    sizes, groups = plain_groups(texts)
    assert got == [(i, n, g, i == g) for i, (n, g) in enumerate(zip(sizes, groups))]


def test_groups_match_all_pairs(spark):
    check(spark, made_up_texts())


def test_groups_too_large_for_one_task(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_WORDS", 3000)
    check(spark, made_up_texts())


def test_an_empty_table_and_repeated_ids(spark):
    schema = "doc_id long, text string"
    assert minhash.near_duplicates(spark.createDataFrame([], schema)).count() == 0
    same = spark.createDataFrame([(1, "a b c d e f"), (1, "a b c d e f"), (None, "a b"), (3, None)], schema)
    got = sorted((tuple(r) for r in minhash.near_duplicates(same).collect()), key=str)
    assert got == [(1, 2, 1, True), (1, 2, 1, True), (3, 0, 3, True), (None, 1, None, True)]
