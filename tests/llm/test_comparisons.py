"""Near duplicates, benchmark search, line dedup, vector search and the language model
against brute force on small made-up rows."""

import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankstar.llm import backoff_model, decontamination, line_dedup, near_duplicates, vector_search

DOCS = "doc_id long, text string"


def shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def prose(rng, count, vocabulary=3_000):
    return [f"w{rng.randint(0, vocabulary)}" for _ in range(count)]


@pytest.mark.parametrize("similar", [80, 85])
def test_near_duplicate_groups_match_brute_force(spark, similar):
    rng = random.Random(5)
    base = prose(rng, 120)
    texts = [" ".join(base)] * 3 + [None, "", "  ", "One two", "one TWO", "one two three"]
    for _ in range(60):  # a long list: copies with up to four edits
        copy = list(base)
        for at in rng.sample(range(110), rng.randint(0, 4)):
            copy[at:at + rng.choice([0, 1])] = prose(rng, 1)
        texts.append(" ".join(copy))
    shared = prose(rng, 40)  # a passage that many otherwise different texts share
    texts += [" ".join(shared + prose(rng, rng.randint(3, 90))) for _ in range(40)]
    other = base[:60] + prose(rng, 60)  # copies of another text that shares half of the first
    for _ in range(40):
        copy = list(other)
        for at in rng.sample(range(60, 115), rng.randint(0, 3)):
            copy[at] = prose(rng, 1)[0]
        texts.append(" ".join(copy))
    ids = rng.sample(range(1_000), len(texts))
    sets = [shingles(t) for t in texts]
    group = dict(zip(ids, ids))
    links = [(i, j) for i, a in zip(ids, sets) for j, b in zip(ids, sets)
             if a and b and 100 * len(a & b) >= similar * len(a | b)]
    for _ in ids:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    docs = spark.createDataFrame([*zip(ids, texts), (None, "no id")], DOCS)
    got = near_duplicates.find_groups(docs, similar).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == group
    assert {r["doc_id"]: r["n_shingles"] for r in got} == dict(zip(ids, map(len, sets)))
    kept = near_duplicates.without_copies(docs.withColumn("id", F.lit(1)), similar).collect()
    assert sorted(r["doc_id"] or -1 for r in kept) == sorted({*group.values(), -1})
    assert near_duplicates.find_groups(docs.limit(0)).count() == 0


def test_different_texts_under_one_id_are_one_group(spark):
    rng = random.Random(9)
    one, two, three = (prose(rng, 60) for _ in range(3))
    near = [" ".join(t[:-1]) for t in (one, two, three)]
    rows = [(7, " ".join(one)), (7, " ".join(two)), (7, " ".join(three)), (7, " ".join(one)), (7, None),
            (9, near[1]), (4, near[2]), (8, " ".join(prose(rng, 60)))]
    docs = spark.createDataFrame(rows, DOCS)
    got = {(r["doc_id"], r["component_id"]) for r in near_duplicates.find_groups(docs).where("n_shingles > 0").collect()}
    assert got == {(7, 4), (9, 4), (4, 4), (8, 8)}
    assert sorted(r["doc_id"] for r in near_duplicates.without_copies(docs).collect()) == [4, 8]


def test_benchmark_items_are_found(spark):
    rng = random.Random(6)
    items = [" ".join(prose(rng, n)) for n in (5, 20, 40, 60)] + [None, "too short"]
    edited = items[3].split()
    edited[30] = "changed"
    cut = " ".join(items[2].split()[:20])
    texts = [" ".join(prose(rng, 50)) for _ in range(5)]
    texts += [f"{texts[0]} {items[0]}", f"{items[1].upper()} {texts[1]}", f"{texts[2]}\n{items[2]}\t{items[1]} end",
              f"{texts[3]} {' '.join(edited)} {texts[3]}", f"{cut} {texts[4]}", None, "", "too short"]
    docs = spark.createDataFrame([*enumerate(texts), (None, items[1])], DOCS)
    benchmark = spark.createDataFrame([*enumerate(items), (0, items[0])], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start"], r["similarity"]) for r in
             decontamination.find_items(docs, benchmark).collect()}
    assert {k: v[0] for k, v in found.items()} == {(5, 0): 50, (6, 1): 0, (7, 2): 50, (7, 1): 90, (8, 3): 50}
    assert found[8, 3][1] == pytest.approx(51 / 61)
    kept = decontamination.without_items(docs.withColumn("item_id", F.lit(1)), benchmark)
    assert {r["doc_id"] for r in kept.collect()} == {None, 0, 1, 2, 3, 4, 9, 10, 11, 12}
    assert decontamination.find_items(docs, benchmark.limit(0)).count() == 0
    assert decontamination.find_items(docs.limit(0), benchmark).count() == 0


def test_benchmark_items_with_moved_parts_are_found(spark):
    rng = random.Random(11)
    items = [prose(rng, n) for n in (50, 100, 40)]
    around = prose(rng, 30)
    texts = [around + item[len(item) // 2:] + item[:len(item) // 2] + around for item in items[:2]]
    texts.append(around + items[2][:35])  # the text ends within the item
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], DOCS)
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["start"], r["similarity"]) for r in
             decontamination.find_items(docs, benchmark).collect()}
    assert found == {(0, 0): (30, pytest.approx(42 / 50)), (1, 1): (30, pytest.approx(92 / 100)),
                     (2, 2): (30, pytest.approx(31 / 36))}


def test_repeated_passages_go_from_the_later_document(spark):
    rng = random.Random(7)

    def line():
        return " ".join(prose(rng, 9))

    passage, other = [line() for _ in range(4)], [line() for _ in range(3)]
    texts = {3: [line(), *passage, line()], 1: [line(), *other], 7: [*other, line(), *passage, "own end"],
             9: [line(), "Yes.", line()], 8: ["Yes.", passage[0], line()], 10: [line(), "", *passage, *passage]}
    rows = [(k, "\n".join(v)) for k, v in texts.items()]
    docs = spark.createDataFrame([*rows, (20, None), (21, ""), (None, rows[0][1])], DOCS)
    got = {r["doc_id"]: r for r in line_dedup.without_repeats(docs).collect()}
    assert got[7]["text"].split("\n") == [texts[7][3], "own end"]
    assert got[10]["removed_lines"] == 8
    assert {k for k, r in got.items() if r["removed_lines"]} == {7, 10}
    assert all(got[k]["text"] == "\n".join(texts[k]) for k in (1, 3, 8, 9))
    assert got[20]["text"] is None and len(got) == len(rows) + 3
    assert line_dedup.without_repeats(docs.limit(0)).count() == 0


def test_every_repeated_passage_is_found(spark):
    rng = random.Random(10)
    pool = [" ".join(prose(rng, n)) for n in (0, 1, 3, 6, 9, 9, 12, 15, 15, 25)]
    a, b, c, d = (" ".join(prose(rng, 15)) for _ in range(4))
    texts = [[a], [b], [c], [d], [a, b, c, d], [a, b, c, d], [c, d, a, b]]
    texts += [rng.choices(pool, k=rng.randint(1, 12)) for _ in range(60)]
    runs, want = set(), {}  # all runs of lines of the documents so far
    for doc, lines in enumerate(texts):
        own = [(i, j) for i in range(len(lines)) for j in range(i + 1, len(lines) + 1)
               if sum(len(x.split()) for x in lines[i:j]) >= 20]
        want[doc] = sorted({k for i, j in own if tuple(lines[i:j]) in runs for k in range(i, j)})
        runs |= {tuple(lines[i:j]) for i, j in own}
    docs = spark.createDataFrame([(i, "\n".join(x)) for i, x in enumerate(texts)], DOCS)
    got = {r["doc_id"]: r["removed"] for r in line_dedup.find_repeats(docs).collect()}
    assert got == {doc: lines for doc, lines in want.items() if lines}
    assert got[5] == got[6] == [0, 1, 2, 3]


def test_nearest_vectors(spark):
    rng = np.random.default_rng(8)
    x = rng.normal(size=(3_000, 24))
    x[100:130] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(5_000, None), (5_050, [0.0] * 24), (5_100, [float("nan")] * 24), (5_150, [1.0]), (None, [1.0] * 24),
           (5_200, [None] * 24)]
    table = spark.createDataFrame(rows + odd, "id long, vector array<double>")
    got = vector_search.search(table, "id % 50 = 0").collect()
    u = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q in range(0, 3_000, 50):
        score = np.round(u @ u[q], 12)
        score[q] = -2
        want = np.lexsort((np.arange(len(u)), -score))[:5]
        mine = sorted((r["rank"], r["id"], r["score"]) for r in got if r["query_id"] == q)
        assert [r for r, _, _ in mine] == [1, 2, 3, 4, 5]
        assert all(abs(s - u[i] @ u[q]) < 1e-12 for _, i, s in mine)
        hits += len({*want} & {i for _, i, _ in mine})
    assert hits >= 0.9 * 5 * 60 and {r["query_id"] for r in got} == {*range(0, 3_000, 50)}
    few = vector_search.search(table.where("id < 3 or id >= 5000"), "id % 50 = 0").collect()
    assert sorted(r["id"] for r in few) == [1, 2]
    assert vector_search.search(table.limit(0), "id % 50 = 0").count() == 0


def test_backoff_scores_match_plain_counts(spark):
    rng = random.Random(9)
    texts = [" ".join(f"w{int(rng.expovariate(0.1))}" for _ in range(rng.randint(0, 80))) for _ in range(150)]
    rows = [*enumerate([*texts, None, "never seen"])]
    learned = [(d, t) for d, t in rows if zlib.crc32(str(d).encode()) % 10]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r["doc_id"]: r for r in backoff_model.score(docs, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 != 0).collect()}

    tokens = {d: [*(t or "").split(), None] for d, t in rows}
    one, two, history = Counter(), Counter(), Counter()
    for d, _ in learned:
        one.update(tokens[d])
        two.update(zip([0, *tokens[d]], tokens[d]))
        history.update([0, *tokens[d][:-1]])
    first, second = (backoff_model.discounts(np.array([0, *(sum(v == r for v in c.values()) for r in range(1, 8))]))
                     for c in (one, two))
    total = sum(one.values())
    unseen = 1 - sum(first[min(c, 6)] * c for c in one.values()) / total

    def unigram(w):
        return first[min(one[w], 6)] * one[w] / total if one[w] else unseen

    def probability(h, w):
        followers = {x: c for (g, x), c in two.items() if g == h}
        if not followers:
            return unigram(w)
        taken = sum(second[min(c, 6)] * c for c in followers.values()) / history[h]
        full = 1 - taken < 1e-6
        if w in followers:
            return second[min(followers[w], 6)] * followers[w] / (history[h] + full)
        left = 1 / (history[h] + 1) if full else 1 - taken
        return left / (1 - sum(map(unigram, followers))) * unigram(w)

    for h in (0, "w1", "w30"):  # the events of a history add up to one
        assert sum(probability(h, w) for w in [*one, "unseen"]) == pytest.approx(1)
    for d in [*range(0, 150, 6), 150, 151]:
        want = sum(math.log10(probability(h, w)) for h, w in zip([0, *tokens[d]], tokens[d]))
        assert got[d]["score"] == pytest.approx(want, rel=1e-5)
        assert (got[d]["n_tokens"], got[d]["train_tokens"]) == (len(tokens[d]), total)
        assert got[d]["n_known"] == sum(one[w] > 0 for w in tokens[d])
    assert backoff_model.score(docs, F.lit(False)).agg(F.max("n_known")).first()[0] == 0
    assert backoff_model.score(docs.limit(0), F.lit(True)).count() == 0
