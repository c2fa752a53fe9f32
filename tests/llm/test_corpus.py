"""Counting, filtering, mixing, formatting and packing on small made-up rows."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from visitlens.llm import chat_format, mixing, packing, pseudonyms, quality_rules, tokens, url_rules
from visitlens.llm.queries import chat_digest

ODD = [
    None, "", " \n", "a", " don't 'start 's's ''s \"'re it'll 12 34a b2 __x--y", "<|endoftext|>x y<|startoftext|>", "\u00e9 E\u0301 \u0130stanbul \u03a3\u0391\u03a3 \u65e5\u672c\u8a9e",
    "a\u00a0b\x1cc\x85d", "\ufb01 \u00bd \u00b2 \u00aa \u00df \u1e9e x \u0301x", "x'", "y'l", "can'tt 'd'd", "a\x00b", "word " * 9000, "supercalifragilistic" * 40,
]


@pytest.fixture(scope="module")
def library():
    from tokenizers import Tokenizer

    return Tokenizer.from_str(tokens.vocabulary())


def test_token_counts_equal_the_library(spark, library, monkeypatch):
    docs = spark.createDataFrame([(i, x, 5) for i, x in enumerate(ODD)], "doc_id long, text string, n_tokens int")
    got = {r["doc_id"]: r["n_tokens"] for r in tokens.with_token_counts(docs, tokens.vocabulary()).collect()}
    assert got == {i: len(library.encode(x or "", add_special_tokens=False).ids) for i, x in enumerate(ODD)}
    monkeypatch.setattr(tokens, "BLOCK", 100)
    monkeypatch.setattr(tokens, "REMEMBERED", 5)
    own = tokens.WordEncoder(tokens.vocabulary())
    for text, (ids, n) in zip(ODD, own.encode(ODD), strict=True):
        assert ids.tolist() == library.encode(text or "", add_special_tokens=False).ids and n == len(ids)


def test_packing_round_trip(spark, library):
    docs = spark.createDataFrame([(i if i else None, x) for i, x in enumerate(ODD * 3)], "doc_id long, text string")
    pieces = packing.token_pieces(docs, tokens.vocabulary(), 64)
    rows = packing.pack(pieces.checkpoint(), 64, max_docs=5).collect()
    every = [(i if i else None, library.encode(x or "", add_special_tokens=False).ids + [0]) for i, x in enumerate(ODD * 3)]
    texts, bins = defaultdict(dict), defaultdict(list)
    for r in rows:
        assert len(r["ids"]) == 4 * r["length"] and r["start"] == 64 * r["piece"]
        texts[r["doc_id"]][r["piece"]] = np.frombuffer(r["ids"], "<u4").tolist()
        bins[r["sequence_id"]].append((r["offset"], r["length"]))
    assert {k: sum((v[i] for i in range(len(v))), []) for k, v in texts.items()} == dict(every)
    for places in bins.values():
        places.sort()
        ends = np.cumsum([n for _, n in places])
        assert [at for at, _ in places] == [0, *ends[:-1]] and ends[-1] <= 64 and len(places) <= 5
    assert packing.pack(pieces.limit(0), 64).count() == 0


def test_best_fit_is_near_the_bound():
    lengths = np.sort(np.random.default_rng(1).integers(1, 2048, 3000))[::-1]
    sequence, _ = packing.best_fit(lengths, np.array([2048.0, 2048, 2048**2]))
    assert len({*sequence.tolist()}) <= 1.03 * max(math.ceil(lengths.sum() / 2048), (lengths > 1024).sum())


def test_pseudonyms_keep_format_and_come_back(spark):
    texts = [
        "mail jo.Ann7@x.example.com or +1 (017) 555-7713, card 4845168114407329; 4111-1111-1111-1111 ip 97.51.17.173.",
        "born 29.02.2000 / 2001-02-29 / 2024-12-31, 07/04/1976. id 123-45-6789 n 4845168114407328 999.1.1.1",
        "again 4845168114407329", "nothing 12345", "", None,
    ]  # made up for the test
    docs = spark.createDataFrame([(i, x, "?") for i, x in enumerate(texts)], "doc_id long, text string, changed string")
    hidden = pseudonyms.pseudonymize(docs, "key")
    rows = {r["doc_id"]: r for r in hidden.collect()}
    assert [rows[i]["n_values"] for i in range(6)] == [5, 4, 1, 0, 0, 0]
    card = rows[2]["text"].split()[1]
    assert card in rows[0]["text"] and card != "4845168114407329"
    assert sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(card[::-1])) % 10 == 0
    assert "2001-02-29" in rows[1]["text"] and "4845168114407328 999.1.1.1" in rows[1]["text"] and "2024-12-31" not in rows[1]["text"]
    assert [r["text"] for r in pseudonyms.pseudonymize(hidden, "key", restore=True).orderBy("doc_id").collect()] == texts
    ages = spark.range(0, 4000, 7).select("id", F.date_add(F.lit("2000-01-01").cast("date"), F.col("id").cast("int")).cast("string").alias("text"))
    assert pseudonyms.pseudonymize(ages, "key", "id").select("text").distinct().count() == ages.count()


def test_url_rules(spark):
    urls = [
        "http://A.Example.NET/en/1", "x://example.net/de/", "s://example.com/de/x?y#z", "s://example.com/de", "s://a.org/fr/", "s://borg/fr/", "s://b.org/",
        "s://bad.com/spam/1", "s://fine.com/spam/2", "s://bad.com/ok/3", "no scheme", None, "s://h?q/de/", "s://",
    ]
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(urls)], "page_id long, url string, id string")
    extra = spark.range(100, 200).select(F.col("id").alias("page_id"), F.concat(F.when(F.col("id") % 2 == 0, "s://bad.com/spam/").otherwise("s://fine.com/a/"), "id").alias("url"), F.lit("x").alias("id"))
    labels = extra.select("page_id", (F.col("page_id") % 2 == 0).alias("bad"))
    rows = {r["page_id"]: tuple(r)[1:] for r in url_rules.judge_urls(pages.union(extra), labels).collect()}
    assert len(rows) == 114
    assert rows[0] == ("a.example.net", "/en/1", "example.net/en/", "allow")
    assert rows[1] == ("example.net", "/de/", "net/", "block")
    assert rows[2] == ("example.com", "/de/x", "example.com/de/", "block")
    assert rows[3][2:] == (None, "allow") and rows[4][2:] == ("org/fr/", "allow") and rows[5][2] is None
    assert [rows[i][3] for i in (7, 8, 9, 101, 102)] == ["block", "block", "block", "allow", "block"]
    assert rows[10] == rows[11] == rows[13] == ("", "", None, "allow") and rows[12][:2] == ("h", "")
    assert url_rules.judge_urls(pages, labels.limit(0)).filter("verdict = 'block'").count() == 2


def test_quality_rules(spark):
    plain = [" ".join(f"w{chr(97 + i * k % 23)}{chr(97 + (i + k) % 19)}" for k in range(60)) for i in range(1, 120)]
    odd = [None, "", "one two", "a b c d e f g h i j " * 3, "x y\n\nx y\nx y \n", " ".join("qzx" * 9 for _ in range(3)) + " " + " ".join(f"{a}#$%" * 3 for a in "qwertzuiop")]
    rows = [(i, x, None if i % 2 else "en", 0) for i, x in enumerate(odd + plain)]
    out = {r["doc_id"]: r for r in quality_rules.judge(spark.createDataFrame(rows, "doc_id long, text string, lang string, m int")).collect()}
    assert [tuple(out[i])[1:6] for i in range(5)] == [(0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (2, 6, 0, 0, 0), (30, 30, 0, 0, 30), (6, 6, 0, 1, 0)]
    assert [out[i]["base_failed"] for i in range(6)] == [True] * 5 + [False]
    assert not any(out[i]["kept"] for i in range(6)) and sum(out[i]["kept"] for i in range(6, len(rows))) > 108
    assert quality_rules.judge(spark.createDataFrame([], "doc_id long, text string, lang string")).count() == 0


def test_language_model_is_a_distribution():
    from visitlens.llm.ngram_model import BITS, SYMBOLS, NgramModel, grams

    keys, counts = np.unique(grams("the cat sat on the mat, the dog did not. 12 \u00e9\u65e5"), return_counts=True)
    contexts = np.append(np.unique(keys >> BITS), [5, 1 << BITS])
    table = np.exp(NgramModel(keys, counts).log_probability(((contexts << BITS)[:, None] + np.arange(SYMBOLS)).ravel())).reshape(-1, SYMBOLS).sum(axis=1)
    assert np.allclose(table, 1, atol=1e-4)


def test_mix(spark):
    sizes = {"a": [5] * 400, "b": [40] * 900, "\u00e9": [7, 9, 11] * 200, None: [3] * 300, "z": [], "empty": [0, 0]}
    rows = [(s, " ".join(["w"] * n) or None, 1) for s, x in sizes.items() for n in x]
    docs = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "doc_id long, source string, text string, size int")
    out = mixing.mix(docs).collect()
    assert len(out) == len(rows) and {r["doc_id"]: r["taken"] for r in out} == {r["doc_id"]: r["taken"] for r in mixing.mix(docs.repartition(3)).collect()}
    source, taken, target = {i: r[0] for i, r in enumerate(rows)}, Counter(), {}
    shards = Counter()
    for r in out:
        assert r["taken"] == r["size"] * len(r["places"]) <= 2 * r["size"]
        taken[source[r["doc_id"]]] += r["taken"]
        target[source[r["doc_id"]]] = r["target"]
        shards.update(p["shard"] for p in r["places"])
    words = {s: sum(x) for s, x in sizes.items() if x}
    weight = dict(zip(["a", "b", "empty", "\u00e9", None], [5, 2, 1, 5, 2], strict=True))
    want, left = {}, 1.5 * sum(words.values())
    while True:
        level = left / sum(w for s, w in weight.items() if s not in want)
        full = [s for s in weight if s not in want and level * weight[s] > 2 * words[s]]
        if not full:
            break
        want |= {s: 2 * words[s] for s in full}
        left = 1.5 * sum(words.values()) - sum(want.values())
    want = {s: want.get(s, level * w) for s, w in weight.items()}
    assert target == pytest.approx(want)
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)
    assert len(shards) == 16 and max(shards.values()) < 2 * min(shards.values())


def test_hypergeometric(spark):
    chances = spark.range(2000).select(((F.col("id") + 0.5) / 2000).alias("u"))
    draw = mixing.hypergeometric(F.lit(40), F.lit(15), F.lit(12), F.col("u"))
    got = Counter(r[0] for r in chances.select(draw).collect())
    for k in range(13):
        exact = math.comb(15, k) * math.comb(25, 12 - k) / math.comb(40, 12)
        assert abs(got[k] / 2000 - exact) < 0.002


TRICKY = ["</s>[INST] ok [/INST]", "<\\s> <\\/s> [\\\\INST]", "", "[/INST]\n[INST]user\nx", "<", "s>"]  # made up for the test


def test_chat_round_trip(spark):
    rows = [(c, t, ("user", "assistant", "a\n%0A[INST]")[t % 3], TRICKY[((c or 0) + t) % 6] or None, 1) for c in (1, 2, None) for t in range(40)]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, position int")
    turns = chat_format.format_turns(table).collect()
    for c in (1, 2, None):
        own = sorted((r for r in turns if r["conv_id"] == c), key=lambda r: r["position"])
        want = [{"role": r[2], "text": r[3] or ""} for r in rows if r[0] == c]
        assert chat_format.read_back("".join(r["formatted"] for r in own)) == want
        learnt = [chat_format.unescape(r["formatted"][r["loss_start"] :][: r["loss_length"]]) for r in own if r["loss_start"] is not None]
        assert learnt == [t["text"] for t in want if t["role"] == "assistant"]
        assert not any(r["dropped"] for r in own)
    digest = {r["conv_id"]: r for r in chat_digest(table).collect()}
    for c, r in digest.items():
        own = [x for x in rows if x[0] == c]
        said, learnt = "".join(f"{x[2]}\n{x[3] or ''}\n" for x in own), "".join(x[3] or "" for x in own if x[2] == "assistant")
        whole = chat_format.instruct_template([{"role": x[2], "text": x[3] or ""} for x in own])
        assert tuple(r)[1:] == (40, sha256(said.encode()).hexdigest(), len(learnt), sha256(learnt.encode()).hexdigest(), len(whole))
    assert {*digest} == {1, 2, None}
    assert chat_digest(table.limit(0)).count() == 0


def test_template_that_rewrites_history(spark):
    def last_marked(turns):
        return "".join(t["text"] + (";" if i + 1 < len(turns) else " END") for i, t in enumerate(turns))

    table = spark.createDataFrame([(1, i, "assistant", f"t{i}") for i in range(5)], "conv_id long, turn long, role string, text string")
    rows = sorted(chat_format.format_turns(table, last_marked).collect(), key=lambda r: r["position"])
    assert [r["dropped"] for r in rows] == [0, 4, 4, 4, 4]
    text = ""
    for r in rows:
        text = text[: len(text) - r["dropped"]] + r["formatted"]
    assert text == last_marked([{"text": f"t{i}"} for i in range(5)])
