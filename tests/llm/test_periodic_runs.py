"""Periodic runs against a search over every start and period, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re

from assetlens.llm.periodic_runs import periodic_runs, summarize_runs

WORD = r"[^\x20\x09-\x0D]+"


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    """Every maximal stretch that repeats its smallest period at least four times."""
    found = {}
    for q in range(1, len(words) // 4 + 1):
        i = q
        while i < len(words):
            start = i
            while i < len(words) and words[i] == words[i - q]:
                i += 1
            length = i - start + q
            if i > start and length >= max(6, 4 * q):
                found.setdefault((start - q, length), q)  # a smaller period came first
            i += 1
    return sorted((s, n, q) for (s, n), q in found.items())


def made_up_texts() -> list[str | None]:
    rng = random.Random(3)
    texts: list[str | None] = [None, "", " \n ", "a", "a a a a a", "a a a a a a", "\ta  a\na a a a b ", "é é é é é é ü"]
    for _ in range(300):
        words = rng.choices("abc" if rng.random() < 0.5 else "abcdefghijklmn", k=rng.randint(0, 40))
        for _ in range(rng.randint(0, 3)):
            block = rng.choices("abcd", k=rng.randint(1, 9))
            at = rng.randint(0, len(words))
            words[at:at] = (block * 9)[: rng.randint(1, 7 * len(block))]
        texts.append("".join(w + rng.choice([" ", "  ", "\n", "\t "]) for w in words))
    texts.append("x " * 20000 + "y")
    return texts + texts[:20]


def test_runs_match_a_plain_search(spark):
    texts = made_up_texts()
    rows = [(i, t, "x", 1) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int").repartition(2)
    found = periodic_runs(docs).cache()
    summary = {r["doc_id"]: r for r in summarize_runs(found).collect()}
    assert len(summary) == len(texts)
    for row in found.collect():
        words = re.findall(WORD, texts[row["doc_id"]] or "")
        long_text = len(words) > 5000
        runs = [(0, 20000, 1)] if long_text else plain_runs(words)
        assert [tuple(r) for r in row["runs"]] == runs, texts[row["doc_id"]][:200]
        gone = {i for s, n, q in runs for i in range(s + q, s + n)}
        collapsed = " ".join(w for i, w in enumerate(words) if i not in gone)
        assert (row["n_words"], row["collapsed"]) == (len(words), collapsed)
        told = summary[row["doc_id"]]
        best = min(runs, key=lambda r: (-r[1], r[0], r[2]), default=None)
        expected = (best[0], best[1], best[2], 1000 * best[1] // best[2]) if best else (None,) * 4
        assert tuple(told)[1:6] == (len(runs), *expected)
        lines = "".join(f"{s},{n},{q}\n" for s, n, q in runs)
        assert told["runs_sha256"] == hashlib.sha256(lines.encode()).hexdigest()
        assert told["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()


def test_an_empty_table_gives_no_rows(spark):
    assert summarize_runs(periodic_runs(spark.createDataFrame([], "doc_id int, text string"))).count() == 0
