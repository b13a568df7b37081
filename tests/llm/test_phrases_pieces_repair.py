"""Phrase mining and conversation repair against brute force, piece encoding against the
sentencepiece library. All texts and chat turns here are made up for the tests."""

import hashlib
import heapq
import random
import re
from collections import Counter
from itertools import groupby

import numpy as np
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from bankstar.llm import conversation_repair, phrases, sentence_pieces


def plain_collocations(rows, least, best):
    counts, totals, out = {}, Counter(), []
    for lang, text in rows:
        lang = lang or "und"
        found = counts.setdefault(lang, Counter())
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            found.update(tuple(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    for lang, found in counts.items():
        frequent = {p: a for p, a in found.items() if len(p) > 1 and a >= least}
        around = Counter()
        for p, a in frequent.items():
            for part in {p[i:j] for i in range(len(p)) for j in range(i + 2, len(p) + 1)} - {p}:
                around[part] = max(around[part], a)
        scored = []
        for p, a in frequent.items():
            if around[p] < a:
                score, k = min((1000 * a * totals[lang] // (found[p[:k]] * found[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), found[p[:k]], found[p[k:]]))
        out += [(lang, rank, p.decode(), -a, left, right, totals[lang], -score)
                for rank, (score, a, p, left, right) in enumerate(sorted(scored)[:best], 1)]
    return sorted(out)


def test_collocations_match_plain_counts(spark):
    rng = random.Random(2)
    words = [f"W{i}" for i in range(12)] + ["naïve", "über-all", "x y"]
    rows = [(rng.choice(["aa", "bb", None]), "".join(
        rng.choice(words) + rng.choice([" ", " ", " ", "  ", "\t", ". ", ",", "\r\n"]) for _ in range(rng.randint(1, 60))))
        for _ in range(120)]
    rows += [("aa", None), ("aa", ""), ("cc", " ;; \n"), *[("aa", "one phrase that only stands whole")] * 30,
             ("bb", " ".join(rng.choices(words, k=20_000)))]
    docs = spark.createDataFrame(rows, "lang string, text string").withColumn("phrase", F.lit(1))
    got = phrases.collocations(docs, least=9, best=150)
    assert sorted(map(tuple, got.collect())) == plain_collocations(rows, 9, 150)
    assert phrases.collocations(docs.limit(0)).count() == 0


def test_rare_phrases_are_not_written_out(spark):
    rows = [("aa", f"one two rare{i} rare{i + 1000}") for i in range(500)]
    dictionary = phrases.parse(spark.createDataFrame(rows, "lang string, text string"))
    words = phrases.frequent_keys(dictionary, 1, None, 400)
    frequent = words | phrases.frequent_keys(dictionary, 2, words, 400)
    got = phrases.counted(dictionary, frequent).collect()
    assert {tuple(r) for r in got} == {("aa", "one", 1, 500), ("aa", "two", 1, 500), ("aa", "one two", 2, 500)}


def test_pieces_match_the_library(spark):
    model = sentence_pieces.model_file()
    library = SentencePieceProcessor(model_proto=model)
    rng = random.Random(4)
    parts = [" ", "  ", "a", "in", "the", "er", "ing", "1", "=", "▁", "\n", "é", "你", "😀", "ﬁ", "on", "\x00", "<s>", "<0x0A>"]
    texts = [None, "", " ", "  lead and trail  ", " " * 100, "aa" * 500, "\t\n", "�",
             "".join(rng.choices("abcdefgh0123", k=50_000)), " ".join(["word"] * 30_000)]
    texts += ["".join(rng.choices(parts, k=rng.randint(1, 30))) for _ in range(2_000)]
    docs = spark.createDataFrame([*enumerate(texts), (None, "no id"), (3, "again")], "doc_id long, text string")
    encoded = sentence_pieces.encode(docs.withColumn("ids", F.lit(0)), model)
    got = sentence_pieces.decode(encoded.withColumn("copy", F.col("ids")), model).collect()
    assert len(got) == len(texts) + 2
    for row in got:
        if row["doc_id"] not in (None, 3):
            want = library.encode(texts[row["doc_id"]] or "")
            assert row["copy"] == want and row["text"] == library.decode(want)
    assert sentence_pieces.encode(docs.limit(0), model).count() == 0


def test_bytes_that_are_no_character():
    model = sentence_pieces.model_of(sentence_pieces.model_file())
    ids = [3 + b for b in "你".encode()[:2]] + [model.ids["a"]] + [3 + 0xFF]
    assert model.decode(np.array(ids)) == model.library.decode(ids)


def plain_repair(rows):
    """Cheapest edits by a search over all of them, the least in ASCII order first."""
    seen, faults = set(), []
    for _, role, text in rows:
        visible = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not visible else "duplicate" if (role, text) in seen
                      else "truncated" if visible[-1] not in ".!?" else "")
        seen.add((role, text))
    heap, done = [(0, "", 0, "", ())], set()
    while True:
        cost, audit, at, roles, lines = heapq.heappop(heap)
        if at == len(rows) and re.fullmatch("(s?(ua)+)?", roles):
            break
        if (at, roles == "s", roles[-1:]) in done:
            continue
        done.add((at, roles == "s", roles[-1:]))
        options = [(2, "I", at, r, "") for r in ("user", "assistant")]
        if at < len(rows):
            _, role, text = rows[at]
            heapq.heappush(heap, (cost + 3, audit + "D", at + 1, roles, lines))
            if faults[at] in ("", "truncated"):
                more = faults[at] == "truncated"
                options += [(more, "K", at + 1, role, text)]
                options += [(2 + more, "R", at + 1, r, text) for r in ("user", "assistant")]
        for more, edit, to, role, text in options:
            if re.fullmatch("s?(ua)*u?", roles + (role[:1] or "-")):
                heapq.heappush(heap, (cost + more, audit + edit, to, roles + role[:1], (*lines, f"{role}:{text}")))
    turns = [t for t, _, _ in rows if t is not None]
    gaps = max(turns) - min(turns) + 1 - len(set(turns)) if turns else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    return (gaps, *map(faults.count, ("blank", "duplicate", "truncated")), illegal, cost, audit,
            hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_repair_is_the_cheapest(spark):
    rng = random.Random(3)
    rows = [(c, rng.choice([None, *range(12)]), rng.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
             rng.choice(["a.", "b!", "c", "d?\n", "e. ", " ", "", "a."]))
            for c in range(1_500) for _ in range(rng.randint(1, 9))]
    rows += [(-1, i, rng.choice(["user", "assistant"]), f"{i}.") for i in range(9_000)]  # held in several parts
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("fault", F.lit(1))
    got = {r[0]: tuple(r)[1:] for r in conversation_repair.summarise(conversation_repair.repair(turns)).collect()}
    for conv_id, group in groupby(rows, lambda r: r[0]):
        ordered = sorted((r[1:] for r in group), key=lambda r: (r[0] is not None, r[0] or 0, *r[1:]))
        assert got[conv_id] == plain_repair(ordered)


def test_conversations_without_turns_are_reported(spark):
    turns = spark.createDataFrame([(1, None, None, None), (2, 5, "user", "Hm.")], "conv_id long, turn long, role string, text string")
    ids = spark.createDataFrame([(1,), (2,), (3,), (3,)], "conv_id long")
    got = {r["conv_id"]: r for r in conversation_repair.repair_report(turns, ids).collect()}
    assert [(got[i]["cost"], got[i]["audit"]) for i in (1, 2, 3)] == [(3, "D"), (2, "KI"), (0, "")]
    assert got[1]["repaired_sha256"] == got[3]["repaired_sha256"] == hashlib.sha256(b"").hexdigest()
    assert conversation_repair.repair(turns.limit(0)).count() == 0
