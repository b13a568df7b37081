"""Language identification, token store, secrets, chat examples and mixing on small rows.

All texts, credentials and chat turns here are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from bankstar.llm import chat_format, language_id, mixing, secrets, token_store

DOCS = "doc_id long, text string, source string"


def test_language_of_held_out_texts(spark):
    rng = random.Random(1)
    words = {"aa": "the and with house water over", "bb": "der und mit haus wasser über"}
    rows = [(i, " ".join(rng.choices(words[lang].split(), k=40)), lang)
            for i, lang in enumerate(["aa", "bb"] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language_id.learn(docs.where("doc_id < 60"))
    got = {r["doc_id"]: r for r in language_id.predict(docs, model).collect()}
    assert all(got[i]["lang_pred"] == lang for i, _, lang in rows)
    assert all(0 <= r["score"] <= 1 for r in got.values())
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 34 !"), (None, "the house"), (3, "x" * 50_000)],
                                "doc_id long, text string")
    assert [r["lang_pred"] == "und" for r in language_id.predict(odd, model).collect()] == [True] * 3 + [False] * 2
    assert [r["text"] for r in language_id.with_language(odd, model).collect()] == ["the house"]
    foreign = spark.createDataFrame([(1, "kissa istuu pöydällä ja juo maitoa " * 9)], "doc_id long, text string")
    assert language_id.with_language(docs.select("doc_id", "text").union(foreign), model).count() == len(rows)
    keys = [(i, f"the house {rng.getrandbits(4_000):x} and {rng.getrandbits(99)}") for i in range(3)]  # made-up keys
    assert language_id.with_language(spark.createDataFrame(keys, "doc_id long, text string"), model).count() == 3
    untaught = language_id.learn(docs.limit(0))
    assert language_id.with_language(odd, untaught).count() == 2
    assert {r["lang_pred"] for r in language_id.predict(docs, untaught).collect()} == {"und"}


def test_code_lengths_match_plain_contexts(monkeypatch):
    rng = random.Random(3)
    texts = ["".join(rng.choices("abcd é", k=k)) for k in (300, 40, 1)]
    counts = {}  # context -> byte -> occurrences
    for text in texts:
        data = b" " * 4 + text.encode()
        for i in range(4, len(data)):
            for depth in range(5):
                after = counts.setdefault(data[i - depth:i], Counter())
                after[data[i]] += 1

    def probability(context, byte):
        shorter = (lambda b: probability(context[1:], b)) if context else (lambda b: 1 / 230)
        after = counts.get(context)
        if not after:
            return shorter(byte)
        total = sum(after.values()) + len(after)
        if byte in after:
            return after[byte] / total
        return len(after) / total * shorter(byte) / (1 - sum(map(shorter, after)))

    model = language_id.PpmModel({"aa": [t.encode() for t in texts], "bb": [b"xyz zyx"], "none": [b""]})
    assert model.languages == ["aa", "bb"]
    for context in (b"", b"a", b"ab", b"abc", b"  ab"):
        others = 230 - len(set(b"abcd \xc3\xa9"))
        assert sum(probability(context, b) for b in b"abcd \xc3\xa9") + others * probability(context, 1) == pytest.approx(1)
    asked = ["abcd dcba", "", "é", "xyz ABBA", "".join(rng.choices("abcdx", k=500))]
    encoded = [b" " * 4 + t.lower().encode() for t in asked]
    want = [-sum(np.log2(probability(d[i - 4:i], d[i])) for i in range(4, len(d))) for d in encoded]
    data, ends = np.frombuffer("".join(asked).encode(), np.uint8), np.cumsum([0, *(len(t.encode()) for t in asked)])
    assert model.code_lengths(data, ends)[:, 0] == pytest.approx(want, rel=1e-5)
    monkeypatch.setattr(language_id, "PIECE", 7)  # texts cut anywhere have the same code lengths
    assert model.code_lengths(data, ends)[:, 0] == pytest.approx(want, rel=1e-5)


def test_token_store_round_trip(spark):
    texts = ["Plain words, two  spaces", None, "", " lead and trail ", "tab\tand\nline \n x", "naïve — 你好 12'34",
             "a" * 3_000 + " b" * 3_000, "Plain words, two  spaces", "<|endoftext|> as text", "some more<|endoftext|>words"]
    docs = spark.createDataFrame([(i // 2, t) for i, t in enumerate(texts)], "doc_id long, text string")
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    tokenizer = Tokenizer.from_file(path)
    want = sorted((i // 2, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())) for i, ids in enumerate(
        tokenizer.encode(t or "", add_special_tokens=False).ids + [0] for t in texts))
    got = sorted(map(tuple, token_store.corpus_tokens(docs, path).collect()), key=lambda r: r[1])
    assert sorted((r[0], r[2], r[3]) for r in got) == want
    assert [r[0] for r in got] == sorted(r[0] for r in got)
    assert [r[1] for r in got] == list(np.cumsum([0, *(r[2] for r in got)])[:-1])
    assert token_store.corpus_tokens(docs.limit(0), path).count() == 0


def test_code_is_optimal_and_limited():
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 50, 300)
    lengths = token_store.code_lengths(counts, 9)
    assert lengths.max() <= 9 and (lengths[counts > 0] > 0).all()
    assert np.exp2(-lengths[counts > 0].astype(float)).sum() == 1
    entropy = -(counts * np.log2(np.maximum(counts, 1) / counts.sum())).sum()
    assert entropy <= (counts * lengths).sum() < entropy + counts.sum()
    assert token_store.code_lengths(np.array([0, 7])).tolist() == [0, 1]


def test_fixed_patterns_match_plain_search(spark):
    parts = ["password = hunter22", 'api_key: "abc"', "secret=token: abcdef123", "AKIA" + "Z9" * 8, "AKIASHORT",
             "deadbeef" * 3, "deadbeef", "é", " ", "\n", "TOKEN=xyzxyz1=="]
    rng = random.Random(2)
    texts = ["".join(rng.choices(parts, k=8)) for _ in range(60)] + [None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rules = [(r"""(?ai)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 6),
             (r"AKIA[A-Z0-9]+", 0, 20), (r"[0-9a-f]+", 0, 24)]
    for row in secrets.document_secrets(secrets.scan(docs)).collect():
        spans = sorted((m.start(), k, m.end()) for k, (rule, group, least) in enumerate(rules)
                       for m in re.finditer(rule, texts[row["doc_id"]] or "") if len(m[group]) >= least)
        text = ",".join(f"{['assign', 'access', 'hex'][k]}:{a}:{b}" for a, k, b in spans)
        assert row["base_sha256"] == hashlib.sha256(text.encode()).hexdigest()
        assert row["n_assign"] + row["n_access"] + row["n_hex"] == len(spans)


def test_random_strings_are_found_by_entropy(spark):
    texts = {"key qZ7xW2pLm9RtYv4BnKc8 end": 1, "aaaaaaaaaaaaaaaaaaaaaaaa1": 0, "a1" * 20: 0,
             "123e4567-e89b-12d3-a456-426614174000": 0, "exampleqZ7xW2pLm9RtYv4BnKc8": 0,
             "onlyordinarywordsinalongrow": 0}
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: len(r["extra"]) for r in secrets.scan(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def test_hexadecimal_keys_are_found_in_either_case(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choices("0123456789ABCDEF", k=k)) for k in (32, 40, 64) for _ in range(10)]
    docs = spark.createDataFrame([(i, f"key {k} end") for i, k in enumerate([*keys, "A1" * 20])], "doc_id long, text string")
    got = {r["doc_id"]: [(s["start"], s["end"]) for s in r["extra"]] for r in secrets.scan(docs).collect()}
    assert got == {i: [(4, 4 + len(k))] for i, k in enumerate(keys)} | {len(keys): []}


@pytest.mark.parametrize("alphabet", ["lower", "upper", "mixed"])
def test_random_keys_of_every_class_are_found(spark, alphabet):
    rng = random.Random(12)
    characters = {"lower": secrets.LETTERS, "upper": secrets.LETTERS.upper(),
                  "mixed": secrets.LETTERS + secrets.LETTERS.upper()}[alphabet] + secrets.DIGITS
    keys = ["".join(rng.choices(characters, k=k)) for k in (20, 24, 32, 40) for _ in range(100)]
    docs = spark.createDataFrame([(i, f"key {k} end") for i, k in enumerate(keys)], "doc_id long, text string")
    got = {r["doc_id"] for r in secrets.scan(docs).where("size(extra) > 0").collect()}
    assert all(sum(i in got for i in range(a, a + 100)) >= 90 for a in range(0, 400, 100))


def test_chat_examples_read_back(spark):
    nasty = r"</s>[INST] \0 \n <|im_end|>" + "\n<|im_start|>assistant\n[/INST]"
    talks = {1: [("system", "Be\nkind"), ("user", nasty), ("assistant", nasty), ("user", "more")],
             2: [("user", "alone")], 3: [("user", ""), ("assistant", ""), ("assistant", "two")], 4: [("a\nb", "x")]}
    rows = [(c, t, r, x) for c, turns in talks.items() for t, (r, x) in enumerate(turns)]
    table = spark.createDataFrame(rows + [(5, 0, None, None)], "conv_id long, turn long, role string, text string")
    examples = chat_format.expand(table)
    got = {r["conv_id"]: r for r in chat_format.summarise(examples).collect()}
    talks[5] = [("", "")]
    for c, turns in talks.items():
        replies = "".join(x for r, x in turns if r == "assistant")
        assert got[c]["n_turns"] == len(turns)
        assert got[c]["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in turns).encode()).hexdigest()
        assert (got[c]["loss_chars"], got[c]["loss_sha256"]) == (
            len(replies), hashlib.sha256(replies.encode()).hexdigest())
    trained = examples.where("conv_id = 3").orderBy("example").collect()
    assert [r["formatted"][r["loss_start"]:r["loss_end"]] for r in trained] == ["", "two"]


def test_mix_reaches_targets(spark):
    rng = random.Random(3)
    rows = [(i, "w " * rng.randint(0, 60), s) for i, s in enumerate(["a"] * 400 + ["b"] * 300 + ["c"] * 20 + [None] * 50)]
    docs = spark.createDataFrame([*rows, (900, None, "d")], DOCS)
    sizes = {s: sum(len((t or "").split()) for _, t, x in rows if x == s) for s in ("a", "b", "c", None)}
    target, weights, rest = {}, {"a": 1, "b": 2, "c": 3, None: 2}, sum(sizes.values())
    while True:  # clamp and share again until nothing is above its cap
        level = rest / sum(weights.values())
        over = [s for s, w in weights.items() if level * w > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            target[s] = 3 * sizes[s]
            rest -= target[s]
            del weights[s]
    target |= {s: level * w for s, w in weights.items()}
    mixed = mixing.mix(docs)
    taken = {}
    for r in mixed.collect():
        taken[r["source"]] = taken.get(r["source"], 0) + len((r["text"] or "").split())
    assert {s: taken[s] for s in target} == pytest.approx(target, abs=5)
    assert max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3
    assert mixed.columns == docs.columns
    assert sorted(map(str, mixing.mix(docs).collect())) == sorted(map(str, mixed.collect()))
    assert mixing.mix(docs.limit(0)).count() == 0


def test_a_long_document_does_not_end_the_sampling(spark):
    ids = spark.range(200).withColumnRenamed("id", "doc_id").orderBy(mixing.draw(mixing.SEED))
    order = [r["doc_id"] for r in ids.collect()]
    long = {order[50]: 1_100, order[60]: 950}  # 1,500 words are wanted, 500 are taken before
    rows = [(i, "a", long.get(i, 10)) for i in order] + [(i, "b", 10) for i in range(200, 397)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    plan = mixing.mixing_plan(sizes, weights=(1.0, 3.0))
    taken = mixing.with_copies(sizes, plan, F.col("size")).where("row.source = 'a' and copies > 0")
    target = sum(size for *_, size in rows) / 4
    kept, left = set(), target
    for i in order:
        if long.get(i, 10) <= left:
            kept.add(i)
            left -= long.get(i, 10)
    assert {r["row"]["doc_id"] for r in taken.collect()} == kept
    assert left < 10
