"""Operators on text corpora against brute-force versions, on small made-up rows with odd cases."""

from __future__ import annotations

import hashlib
import json
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from assetlens.llm import decontamination, html_text, packing, pseudonyms, quality_rules, repeats, sharding, similarity
from assetlens.llm import token_counts, tool_calls
from assetlens.operators.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"
TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")


def made_up_texts() -> list[str | None]:
    """Random prose with exact and near copies, repeats inside a text, odd and empty texts."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("aeinorst", k=rng.randint(1, 7))) for _ in range(400)] + ["the", "of", "and", "é#"]
    prose = lambda n: " ".join(rng.choices(vocabulary, k=n))
    texts: list[str | None] = [prose(rng.randint(1, 300)) for _ in range(40)]
    base = prose(200).split(" ")
    for _ in range(12):
        near = list(base)
        for _ in range(rng.randint(0, 5)):
            near[rng.randrange(len(near))] = rng.choice(vocabulary)
        texts.append(" ".join(near))
    passage = prose(90)
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(4)] + [f"{passage} x {passage}"]
    texts += [None, "", " \n\t ", "one", "One TWO", "one two", "a" * 1500, "same line\nsame line\n\nsame line", prose(9000)]
    return texts + texts[:3]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(None if i == 7 else i // 2 if i > 60 else i, t, "x", 1) for i, t in enumerate(made_up_texts())]
    # columns whose names the operators use themselves
    return spark.createDataFrame(rows, "doc_id long, text string, hash string, n_words int").repartition(3).cache()


def rows_of(docs):
    return [(r["doc_id"], r["text"] or "") for r in docs.select("doc_id", "text").collect()]


def empty(docs):
    return docs.filter("false")


def test_text_measures_match_a_plain_count(docs):
    def measure(text):
        words = re.findall(WORD, text)
        windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        times = Counter(windows)
        covered = {i + k for i, w in enumerate(windows) if times[w] > 1 for k in range(3)}
        lines = [line for line in text.split("\n") if re.search(WORD, line)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        return len(words), sum(map(len, words)), symbols, len(lines) - len(set(lines)), len(covered)

    got = Counter(tuple(r)[:6] for r in quality_rules.quality_report(docs).collect())
    assert got == Counter((i, *measure(t)) for i, t in rows_of(docs))
    kept = quality_rules.keep_good_documents(docs)
    assert kept.columns == docs.columns
    assert kept.count() == quality_rules.quality_report(docs).filter("kept").count()
    assert quality_rules.quality_report(empty(docs)).count() == 0


def brute_components(rows):
    low = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
    words = [re.findall(WORD, t.translate(low)) for _, t in rows]
    sets = [{tuple(w[i : i + 5]) for i in range(len(w) - 4)} if len(w) > 4 else {tuple(w)} - {()} for w in words]
    parent = list(range(len(rows)))

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                parent[find(i)] = find(j)
    first = defaultdict(list)
    for i, (doc_id, _) in enumerate(rows):
        first[find(i)].append(doc_id)
    smallest = lambda ids: min((x for x in ids if x is not None), default=None)
    return Counter((rows[i][0], len(sets[i]), smallest(first[find(i)])) for i in range(len(rows)))


@pytest.mark.parametrize("block", [similarity.BLOCK, 4])
def test_similar_documents_match_all_pairs(docs, monkeypatch, block):
    monkeypatch.setattr(similarity, "BLOCK", block)
    assert Counter(map(tuple, similarity.similar_documents(docs).collect())) == brute_components(rows_of(docs))


def test_texts_that_only_share_a_phrase_are_not_compared(spark, monkeypatch):
    monkeypatch.setattr(similarity, "BLOCK", 4)
    compared, components = [], similarity.connected_components

    def counted(edges):
        compared.append(edges.count())
        return components(edges)

    monkeypatch.setattr(similarity, "connected_components", counted)
    phrase = " ".join(f"common{i}" for i in range(12))
    texts = [(i, f"{phrase} a{i} b{i} c{i} d{i}") for i in range(40)]
    got = similarity.similar_documents(spark.createDataFrame(texts, "doc_id long, text string")).collect()
    assert Counter(map(tuple, got)) == Counter((i, 12, i) for i in range(40))
    assert compared[0] > 20 and compared[-1] == 0


def test_only_texts_that_are_compared_are_moved(spark, monkeypatch):
    moved, rows_among = [], similarity.rows_among

    def counted(*args):
        found = rows_among(*args)
        moved.extend(r["doc_id"] for r in found.collect())
        return found

    monkeypatch.setattr(similarity, "rows_among", counted)
    texts = {i: " ".join(f"w{i}x{k}" for k in range(40)) for i in range(60)}
    texts |= {60: texts[7] + " more", **dict.fromkeys(range(61, 80), texts[7])}
    got = similarity.similar_documents(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == {i: i if i < 60 else 7 for i in texts}
    assert sorted(moved) == [7, 60]


def test_one_document_of_each_group_stays(docs):
    kept = similarity.keep_one_of_each_group(docs)
    assert kept.columns == docs.columns
    alone = brute_components(list(enumerate(t for _, t in rows_of(kept) if t.strip())))
    assert len({component for _, _, component in alone}) == sum(alone.values())
    assert similarity.similar_documents(empty(docs)).count() == 0


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 100), (200, 199)], "a long, b long")
    roots = {r["node"]: r["root"] for r in connected_components(edges).collect()}
    assert roots == {**dict.fromkeys(range(61), 0), 100: 100, 200: 199, 199: 199}


def test_repeated_strings_match_a_plain_search(docs):
    rows = [(i, t.encode()) for i, t in rows_of(docs)]
    times = Counter(b[i : i + 400] for _, b in rows for i in range(len(b) - 399))
    want = Counter()
    for doc_id, b in rows:
        covered = np.zeros(len(b) + 1, bool)
        for i in range(len(b) - 399):
            if times[b[i : i + 400]] > 1:
                covered[i : i + 400] = True
        spans = int((np.diff(covered.astype(int), prepend=0) == 1).sum())
        left = bytes(x for x, gone in zip(b, covered) if not gone)
        want[doc_id, int(covered.sum()), spans, hashlib.sha256(left).hexdigest()] += 1
    got = repeats.remove_repeats(docs).select("doc_id", "n_removed", "n_spans", F.sha2("kept", 256))
    assert Counter(map(tuple, got.collect())) == want
    assert repeats.remove_repeats(empty(docs)).count() == 0


def test_packing_is_gapless_complete_and_tight(docs):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(TOKENIZER)
    want = Counter()
    for doc_id, text in rows_of(docs):
        ids = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], "<u4")
        for k in range(0, len(ids), 2048):
            want[doc_id, k // 2048, k, len(ids[k : k + 2048]), zlib.crc32(ids[k : k + 2048].tobytes())] += 1
    packed = packing.pack_documents(docs, TOKENIZER).collect()
    assert Counter(tuple(r)[:5] for r in packed) == want
    filled = defaultdict(list)
    for r in packed:
        filled[r["sequence_id"]].append((r["offset"], r["length"]))
    for places in filled.values():
        places.sort()
        assert [o for o, _ in places] == [sum(n for _, n in places[:k]) for k in range(len(places))]
        assert sum(n for _, n in places) <= 2048
    assert len(filled) <= packing.fewest_sequences(np.array([r["length"] for r in packed]), 2048) + 1
    assert packing.pack_documents(empty(docs), TOKENIZER).count() == 0


def test_partitions_exchange_pieces(spark):
    pieces = spark.range(4000).select("id", (F.pmod(F.xxhash64("id"), F.lit(60)) + 1).alias("length"))
    packed = packing.pack_pieces(pieces, 100, pieces_per_task=500)
    loads = packed.groupBy("sequence_id").agg(F.sum("length").alias("n"), F.count("*").alias("rows"))
    total, rows, most = loads.agg(F.count("*"), F.sum("rows"), F.max("n")).first()
    lengths = np.array([r["length"] for r in pieces.collect()])
    assert rows == 4000 and most <= 100
    assert total <= packing.fewest_sequences(lengths, 100) + 2


def test_lower_bound_never_exceeds_the_best_packing():
    assert packing.fewest_sequences(np.array([51, 51, 51]), 100) == 3
    assert packing.fewest_sequences(np.array([34, 34, 34, 34, 34]), 100) == 3
    assert packing.fewest_sequences(np.array([50, 50, 25, 75]), 100) == 2


def test_shards_hold_whole_groups_in_equal_parts(docs):
    rows = sharding.shard_documents(docs, 4).collect()
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter(
        (i, len(t.encode()) + 1, zlib.crc32(t.encode())) for i, t in rows_of(docs)
    )
    shards, of_text = defaultdict(list), defaultdict(set)
    for r in rows:
        shards[r["shard"]].append(r["slot"])
        of_text[r["text_crc32"], r["size"]].add(r["shard"])
    assert all(sorted(slots) == list(range(len(slots))) for slots in shards.values())
    assert all(len(s) == 1 for s in of_text.values())
    assert sharding.least_loaded({"a": 5, "b": 4, "c": 3, "d": 3}, 2) == {"a": 0, "b": 1, "c": 1, "d": 0}
    assert sharding.shard_documents(empty(docs)).count() == 0


def test_pseudonyms_keep_format_and_links(spark):
    # made-up personal data
    rows = [
        "card 4111111111111111 or 4111-1111-1111-1111, not 4111111111111112", "call +1 (017) 555-7713.", "at 10.0.0.1",
        "joe.34@mail7.example.com and JOE.34@mail7.example.com", "born 1984-02-29, never on 1984-02-31", None, "", "plain $1",
    ]
    df = spark.createDataFrame([(r,) for r in rows], "t string")
    out = [r[0] for r in df.select(pseudonyms.pseudonymize(F.col("t"), "k")).collect()]
    cards = re.match(r"card (\d{16}) or ([\d-]{19}), not 4111111111111112$", out[0])
    assert cards[1] == cards[2].replace("-", "") != "4111111111111111"
    digits = [int(c) for c in reversed(cards[1])]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert re.fullmatch(r"call \+1 \(\d{3}\) \d{3}-\d{4}\.", out[1]) and out[1] != rows[1]
    assert re.fullmatch(r"at \d+\.\d+\.\d+\.\d+", out[2]) and out[2] != rows[2]
    first, second = out[3].split(" and ")
    assert first == second and "joe" not in first
    assert re.fullmatch(r"born \d{4}-\d\d-\d\d, never on 1984-02-31", out[4]) and "02-29" not in out[4]
    assert out[5:] == [None, "", "plain $1"]


def test_pseudonyms_at_the_end_of_a_sentence_and_for_national_numbers(spark):
    # made-up personal data
    mails = ["Write to joe@example.com.", "Or joe@mail.example.com... now", "joe@example.com.5 more"]
    numbers = [
        "(555) 123-4567", "555-123-4567", "555.123.4567", "555 223 4567", "1-800-555-0199", "020 7946 0958", "(020) 7946 0958",
        "01632 960001", "0171/1234567", "06 12 34 56 78", "555 223 4567 555 223 4568", "555-123-4567,555-123-4568 555-123-4569",
    ]
    plain = ["on 05-12-2024 10:30", "rows 200 300 4000 500", "id 0123-4567-8901-2345", "in 1200-1300", "at 05.12.20241", "0123.4567890", "INV-555-123-4567"]
    texts = mails + [f"Call {n}." for n in [*numbers, "+1 555 123 4567"]] + plain
    df = spark.createDataFrame(list(enumerate(texts)), "i int, t string")
    out = [r[1] for r in df.select("i", pseudonyms.pseudonymize(F.col("t"), "k")).orderBy("i").collect()]
    mail = r"u[0-9a-f]{24}@d[0-9a-f]{24}\.example"
    for got, form in zip(out, [rf"Write to {mail}\.", rf"Or {mail}\.\.\. now", rf"{mail}\.5 more"]):
        assert re.fullmatch(form, got)
    calls = slice(len(mails), len(texts) - len(plain))
    for before, after in zip(texts[calls], out[calls]):
        assert re.sub(r"\d", "0", after) == re.sub(r"\d", "0", before)
        assert not set(re.findall(r"\d\d{3}\b", before)) & set(re.findall(r"\d\d{3}\b", after))
    digits = [re.sub(r"\D", "", t) for t in out[calls]]
    assert digits[0] == digits[1] == digits[2] == digits[-1][1:] and digits[5] == digits[6]
    assert out[len(texts) - len(plain) :] == plain


def test_digit_permutation_is_one_to_one(spark):
    numbers = spark.range(1000).select(F.lpad(F.col("id").cast("string"), 3, "0").alias("d"))
    images = [r[0] for r in numbers.select(pseudonyms.permute_digits(F.col("d"), "k")).collect()]
    assert len(set(images)) == 1000 and all(re.fullmatch(r"\d{3}", x) for x in images)


def test_leaks_are_found_when_edited_and_common_words_are_not(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("bdefgiklmu", k=6)) for _ in range(3000)]
    item = rng.choices(vocabulary, k=40)
    edited = [rng.choice(vocabulary) if i % 7 == 3 else w.upper() + "," for i, w in enumerate(item)]
    noise = lambda: rng.choices(vocabulary, k=80)
    texts = [noise() + item + noise(), noise() + edited + noise(), noise() + item[:8] + noise(), noise()]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)] + [(9, None), (10, "")], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(item)), (1, " ".join(item)), (2, "a b"), (3, None)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r["score"] for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1)} and found[0, 1] == 1.0
    kept = decontamination.drop_leaking_documents(docs, items)
    assert {r["doc_id"] for r in kept.collect()} == {2, 3, 9, 10}
    assert decontamination.find_leaks(docs, items.filter("false")).count() == 0


def test_leaks_are_found_however_often_they_are_copied(spark):
    words = [f"w{i}" for i in range(40)]
    edited = ["other" if i % 5 == 4 else w for i, w in enumerate(words)]
    widened = words[:20] + [f"x{i}" for i in range(20)] + words[20:]
    texts = [edited] * 30 + [words, widened]
    docs = spark.createDataFrame([(i, " ".join(["before", *t, "after"])) for i, t in enumerate(texts)], "doc_id long, text string")
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in decontamination.find_leaks(docs, items).collect()}
    assert found == {**dict.fromkeys(range(30), 0.7125), 30: 1.0, 31: 0.75}


def test_alignment_matches_the_full_table():
    rng = random.Random(1)
    for _ in range(30):
        a, b = rng.choices(range(5), k=rng.randint(1, 9)), rng.choices(range(5), k=rng.randint(1, 12))
        table = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a, 1):
            for j, y in enumerate(b, 1):
                step = table[i - 1][j - 1] + (2 if x == y else -1)
                table[i][j] = max(0, step, table[i - 1][j] - 1, table[i][j - 1] - 1)
        assert decontamination.alignment_score(np.array(a), np.array(b)) == max(map(max, table)) / (2 * len(a))


def test_page_text_leaves_furniture_out():
    # a made-up page
    page = (
        '<body class="with-sidebar"><header><a href=/>Home</a> Site</header><div id="content"><h2>A &amp; B</h2>'
        "<p>The story\n of a dog.<br>It ends.<p>Second</p><div class='share'>Share</div>"
        "<section class=comments><article class=comment><p>Nice story of the day.</p></article></section></div>"
        "<aside>Side</aside><div class=cookie-notice>We use cookies</div><script>var x='<p>no</p>'</script>"
    )
    assert html_text.main_text(page) == "A & B\nThe story of a dog. It ends.\nSecond"
    assert html_text.main_text("") == html_text.main_text("<p") == ""


def test_names_in_a_page_are_only_hints():
    # made-up pages
    prose = "This is the story of a dog that went to the town and came back in the evening with a bone. " * 3
    prose = prose.strip()
    text = html_text.main_text
    assert text('<div class="page has-sidebar"><nav>Home</nav><article><h1>Dog</h1><p>It ran.</p></article></div>') == "Dog\nIt ran."
    assert text(f'<article><h2 id="related-work">Work</h2><p id="search">It ran.</p><p>{prose}</p></article>') == f"Work\nIt ran.\n{prose}"
    assert text(f'<div class="with-sidebar"><h1>Dog</h1><p>{prose}</p><div class="sidebar">More</div></div>') == f"Dog\n{prose}"
    assert text(f'<h1>Dog</h1><p>{prose}</p><div class="content">A note.</div><p>{prose}</p>') == f"Dog\n{prose}\nA note.\n{prose}"
    assert text("<article><p>It ran <span class=share>home</span></p><p class=share>Share</p></article>") == "It ran home"
    links = "<a href=/>The story of a dog that went to the town and came back</a> " * 5
    assert text(f'<article><p>{prose}</p></article><div class="related"><article>Cat</article>{links}</div>') == prose


def test_page_text_handles_null_pages(spark):
    pages = spark.createDataFrame([(1, "u", None), (None, None, "<article>x</article>")], "page_id long, url string, html string")
    assert {tuple(r) for r in html_text.extract_main_text(pages).collect()} == {(1, "u", ""), (None, None, "x")}


def test_token_counts_match_a_search_over_all_segmentations():
    scores = {"a": -2.0, "b": -2.5, "ab": -3.0, "▁": -1.0, "▁a": -2.5, "ba": -3.9, "abab": -7.5}
    counter = token_counts.TokenCounter(scores)

    def best(form):
        ways = [(0.0, 0)]
        for end in range(1, len(form) + 1):
            size = len(form[end - 1].encode())
            options = [(ways[end - 1][0] + size * counter.byte_score, ways[end - 1][1] + size)]
            options += [(ways[s][0] + scores[form[s:end]], ways[s][1] + 1) for s in range(end) if form[s:end] in scores]
            ways.append(max(options, key=lambda o: o[0]))
        return ways[-1][1]

    texts = ["abab ba", "a  b\nab é", "", "ba ab abab"]
    forms = lambda t: [w.replace(" ", "▁") for w in re.findall(r" ?[^ \n]+|\n| ", " " + t)] if t else []
    assert counter.count(texts) == [sum(map(best, forms(t))) for t in texts]


def test_token_counts_stay_close_to_the_vocabulary_s_own_encoding(spark, sf0001):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{sf0001}/documents.parquet").select("doc_id", "text")
    odd_rows = spark.createDataFrame([(-1, None), (-2, ""), (-3, "a"), (-3, "a"), (-4, "   \n\n x")], "doc_id long, text string")
    rows = docs.unionByName(odd_rows)
    got = Counter(dict.fromkeys((-1, -2), 0))
    for row in token_counts.count_tokens(rows, path).collect():
        got[row["doc_id"]] += row["n_tokens"]
    encode = token_counts.processor(path).encode
    own = {r["doc_id"]: len(encode(r["text"] or "")) for r in docs.collect()}
    assert (got[-1], got[-2], got[-3]) == (0, 0, 2) and got[-4] == len(encode("   \n\n x"))
    assert abs(sum(got[i] for i in own) / sum(own.values()) - 1) < 0.01
    assert token_counts.count_tokens(docs.limit(0), path).isEmpty()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # made-up chat turns
    call = lambda i, name, **arguments: {"id": i, "name": name, "arguments": arguments}
    turns = [
        (1, 0, "assistant", "", json.dumps([call("b", "sum", x="${a}"), call("a", "get", key="k", n=1)]), None),
        (1, 1, "tool", "5", None, "a"), (1, 2, "tool", "6", None, "b"), (1, 2, "tool", "6", None, "b"),
        (1, 3, "tool", "?", None, "zz"),
        (2, 0, "assistant", "", json.dumps([call("a", "get", n="1"), call("c", "no"), call("d", "sum", x="${e}"), call("e", "sum", x="${d}")]), None),
        (None, None, None, None, "not json", None),
    ]
    schema = "conv_id long, turn int, role string, text string, tool_calls string, tool_call_id string"
    tools = spark.createDataFrame(
        [("get", "key", "string", True), ("get", "n", "integer", False), ("sum", "x", "number", True)],
        "name string, parameter string, type string, required boolean",
    )
    rows = {(r["conv_id"], r["call_id"]): r for r in tool_calls.link_tool_calls(spark.createDataFrame(turns, schema), tools).collect()}
    assert {k: (r["status"], r["step"]) for k, r in rows.items()} == {
        (1, "a"): ("ok", 0), (1, "b"): ("ok", 1), (1, "zz"): ("no call", None), (2, "a"): ("bad arguments", 0),
        (2, "c"): ("unknown tool", 0), (2, "d"): ("circle", None), (2, "e"): ("circle", None),
    }
    assert rows[2, "a"]["faults"] == ["missing key", "type of n"]
    assert rows[1, "a"]["json"] == '{"arguments":{"key":"k","n":1},"id":"a","name":"get","result":"5"}'


def test_tool_calls_without_an_id_of_their_own_all_stay(spark):
    # made-up chat turns
    call = lambda i, x: {"id": i, "name": "sum", "arguments": {"x": x}}
    turns = [
        (1, 0, "assistant", "", json.dumps([call("call_0", 1), call(None, 2), call(None, 2)]), None),
        (1, 1, "tool", "5", None, "call_0"), (1, 2, "tool", "6", None, "call_0"), (1, 2, "tool", "7", None, None),
        (1, 2, "tool", "8", None, None), (1, 3, "assistant", "", json.dumps([call("call_0", "${call_0}")]), None),
        (1, 3, "assistant", "again", json.dumps([call("call_0", "${call_0}")]), None),
    ]
    schema = "conv_id long, turn int, role string, text string, tool_calls string, tool_call_id string"
    tools = spark.createDataFrame([("sum", "x", "number", True)], "name string, parameter string, type string, required boolean")
    rows = tool_calls.link_tool_calls(spark.createDataFrame(turns, schema), tools).collect()
    parts = [(r, json.loads(r["json"])) for r in rows]
    got = Counter((r["turn"], r["status"], r["step"], (j.get("arguments") or {}).get("x"), j.get("result")) for r, j in parts)
    assert got == Counter({
        (0, "repeated id", 0, 1, "5"): 1, (0, "no id", 0, 2, None): 2, (3, "repeated id", 1, "${call_0}", None): 2,
        (2, "repeated result", None, None, "6"): 1, (2, "no call", None, None, "7"): 1, (2, "no call", None, None, "8"): 1,
    })


def test_pseudonyms_stay_valid_and_long_secrets_go(spark):
    # every value is made up for this test
    rng = random.Random(9)
    areas = [a for a in range(1, 900) if a != 666]
    numbers = [f"{rng.choice(areas):03}-{rng.randint(1, 99):02}-{rng.randint(1, 9999):04}" for _ in range(500)]
    phones = [f"({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(0, 9999):04}" for _ in range(500)]
    mails = [f"p{i}@example.org" for i in range(200)]
    secret = "0af3" * 60
    texts = [" and ".join(row) for row in (numbers, phones, mails)] + [f"key {secret}.", None, ""]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string")
    got = [r["text"] for r in pseudonyms.pseudonymize_documents(docs, "k").orderBy("doc_id").collect()]
    new = [t.split(" and ") for t in got[:3]]
    assert all(re.fullmatch(r"(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}", n) for n in new[0])
    assert all(re.fullmatch(r"\([2-9]\d\d\) [2-9]\d\d-\d{4}", n) for n in new[1])
    for before, after in zip((numbers, phones, mails), new):
        assert len(set(before)) == len(set(after))
        assert sum(a == b for a, b in zip(before, after)) < 5
    assert secret not in got[3] and re.fullmatch(r"key [0-9a-f]{240}\.", got[3])
    assert got[4:] == [None, ""]


def test_page_text_keeps_what_follows_a_drawing_and_other_languages():
    page = '<article><p>Hello <svg class="i"/> world.</p><p>More text</p></article>'
    assert html_text.main_text(page) == "Hello world.\nMore text"
    menu = "<ul>" + "".join(f'<li><a href="/{i}">Dział {i}</a></li>' for i in range(5)) + "</ul>"
    story = "Wczoraj rano mieszkańcy małego miasteczka zobaczyli niezwykłe zjawisko nad rzeką. " * 5
    page = f"<html><body><nav>{menu}</nav><div><p>{story}</p></div><footer>Kontakt</footer></body></html>"
    assert html_text.main_text(page) == story.strip()
    chinese = "昨天早上，小镇的居民在河边看到了一个奇怪的现象。" * 12
    assert html_text.main_text(f"<nav>{menu}</nav><div><p>{chinese}</p></div>") == chinese


def test_stray_closing_tags_cost_nothing():
    import time

    took = []
    for n in (20_000, 80_000):
        begun = time.perf_counter()
        assert html_text.main_text("<div>" * n + "</b>" * n + "<article><p>Hello world.</p></article>") == "Hello world."
        took.append(time.perf_counter() - begun)
    assert took[1] < 12 * took[0]
