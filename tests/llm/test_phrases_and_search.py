"""Near-duplicate sets, collocations and ranked search against brute force; all texts are made up."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest
from podium.llm import minhash, phrases, search

rng = random.Random(5)
WORDS = ["stone", "river", "maple", "cloud", "ember", "frost", "grain", "haven", "ivory", "jolly", "karst", "lemon", "Ñandú"]
ODD = [None, "", " \n\t ", "one", "ONE", "two words", "a b c", "a b c d", "a b c d a b c d", ". , ; !", "x" * 50_000, "\x00 \x1f a", "é" * 3]


def prose(n, words=WORDS):
    return " ".join(rng.choice(words) + rng.choice(["", "s", "ed", "ing"]) for _ in range(n))


def edited(text, changes):
    words = text.split()
    for _ in range(changes):
        words[rng.randrange(len(words))] = "changed"
    return " ".join(words)


def shingles(text, width):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or ""))
    words = [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in words]
    return {tuple(words[i:i + width]) for i in range(max(len(words) - width + 1, 1))} if words else set()


def test_groups_of_similar_sets_equal_comparing_all_pairs(spark):
    base = [prose(rng.randint(60, 400)) for _ in range(12)]
    texts = ODD + base + base[:3] + [edited(base[i % 12], i % 15) for i in range(120)]
    texts += [edited(base[0], k % 9) for k in range(60)] + [f"{base[0]} {base[1]}"]
    rng.shuffle(texts)
    rows = [(3 * i, text, 7, "x") for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, node int, digest string")
    found = {r.doc_id: r for r in minhash.near_duplicate_sets(docs, width=4).collect()}
    sets = {i: shingles(text, 4) for i, text, _, _ in rows}
    group = {i: i for i in sets}
    links = [(a, b) for a in sets for b in sets if a < b and sets[a]
             and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    while any(group[a] != group[b] for a, b in links):
        for a, b in links:
            group[a] = group[b] = min(group[a], group[b])
    assert {i: r.component for i, r in found.items()} == group
    assert {i: r.shingles for i, r in found.items()} == {i: len(s) for i, s in sets.items()}
    assert len(set(group.values())) < len(group) - 100


def test_similar_sets_of_odd_tables(spark):
    schema = "doc_id int, text string"
    assert minhash.near_duplicate_sets(spark.createDataFrame([], schema)).count() == 0
    rows = [(None, "same text"), (4, "same text"), (4, "same text"), (None, "alone"), (None, None), (5, None)]
    found = minhash.near_duplicate_sets(spark.createDataFrame(rows, schema)).collect()
    assert sorted(((r.doc_id, r.component) for r in found), key=str) == [
        (4, 4), (4, 4), (5, 5), (None, 4), (None, None), (None, None)]


def test_signatures_agree_as_often_as_sets_are_similar():
    agree = []
    for seed in range(100):
        draw = np.random.default_rng(seed).integers(0, 1 << 63, 500).astype(np.uint64)
        # 300 shared elements of 500: similarity 0.6
        sets = [np.concatenate([draw[:300], draw[300:400]]), np.concatenate([draw[:300], draw[400:]])]
        a, b = minhash.signatures(np.concatenate(sets), np.repeat([0, 1], 400), 2)
        agree.append((a == b).mean())
    assert abs(np.mean(agree) - 0.6) < 0.01
    assert np.std(agree) < math.sqrt(0.6 * 0.4 / minhash.SIZE)
    lone = minhash.signatures(np.array([7], np.uint64), np.array([0]), 1)[0]
    assert sorted(np.floor(lone)) == list(range(minhash.SIZE))


def collocations_by_hand(rows, least, most, covered=80):
    counts, result = {}, []
    for lang, text in rows:
        mine = counts.setdefault(lang or "und", Counter())
        folded = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", folded):
            words = re.findall(r"[^\x20\x09]+", piece)
            for k in range(1, 5):
                mine.update(tuple(words[i:i + k]) for i in range(len(words) - k + 1))
    for lang, mine in counts.items():
        n = sum(f for phrase, f in mine.items() if len(phrase) == 1)
        rated = {p: min((2_000_000 * f // (mine[p[:k]] + mine[p[k:]]), k, mine[p[:k]], mine[p[k:]]) for k in range(1, len(p)))
                 for p, f in mine.items() if len(p) > 1 and f >= least}
        kept = [p for p in rated if not any(
            len(q) > len(p) and 100 * mine[q] >= covered * mine[p] and any(q[i:i + len(p)] == p for i in range(len(q))) for q in rated)]
        kept.sort(key=lambda p: (-rated[p][0], -mine[p], " ".join(p).encode()))
        result += [(lang, i + 1, " ".join(p), mine[p], rated[p][2], rated[p][3], n, rated[p][0]) for i, p in enumerate(kept[:most])]
    return sorted(result)


@pytest.mark.parametrize("hot", [0, 3, 64])
def test_collocations_equal_counting_every_phrase(spark, monkeypatch, hot):
    monkeypatch.setattr(phrases, "HOT_WORDS", hot)
    fixed = ["New York City hall", "in spite of", "river bank"]
    rows = []
    for i in range(300):
        parts = [rng.choice([prose(rng.randint(1, 5), WORDS[:6]), rng.choice(fixed)]) for _ in range(12)]
        rows.append((rng.choice(["en", "de", None]), "".join(p + rng.choice([" ", "\t", ", ", "\n", ". "]) for p in parts)))
    rows += [("en", text) for text in ODD] + [("fr", None)] + rows[:20]
    docs = spark.createDataFrame([(*r, "x", 1) for r in rows], "lang string, text string, words string, times int")
    for least, most in ((10, 2000), (30, 5)):
        found = phrases.collocations(docs, least=least, most=most)
        assert sorted(tuple(r) for r in found.collect()) == collocations_by_hand(rows, least, most)
    assert phrases.collocations(docs.limit(0)).count() == 0


def ranked_by_hand(docs, items, most):
    def terms(text):
        return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")]

    counts = [(key, Counter(terms(text))) for key, text in docs]
    filled = [c for _, c in counts if c]
    total, holding = sum(sum(c.values()) for c in filled), Counter(t for c in filled for t in c)
    result = []
    for item, text in items:
        scored = []
        for key, c in counts:
            n = sum(c.values())
            damping = 10 + 90 * n * len(filled) // total
            score = sum(math.floor(1000 * math.log((2 * len(filled) + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 8 * damping)) for t in set(terms(text)) if t in c)
            if score:
                scored.append((-score, key))
        result += [(item, rank + 1, key, -score) for rank, (score, key) in enumerate(sorted(scored)[:most])]
    return sorted(result)


@pytest.mark.parametrize("query_chars", [4_000_000, 500])
def test_ranked_documents_equal_scoring_every_document(spark, monkeypatch, query_chars):
    monkeypatch.setattr(search, "QUERY_CHARS", query_chars)
    docs = [(i, prose(rng.choice([3, 40, 400])) + rng.choice(["", " 12-34", "ÄÖ_x"])) for i in range(700)]
    docs += [(1000 + i, docs[i][1]) for i in range(40)] + [(2000 + i, text) for i, text in enumerate(ODD)]
    items = [(i, prose(rng.randint(1, 40)) + " 12 ÄÖ") for i in range(30)] + [(50, None), (51, "?!"), (52, "unseen"), (53, "one one ONE")]
    found = search.rank_documents(
        spark.createDataFrame([(*d, 1) for d in docs], "doc_id bigint, text string, score int").repartition(5),
        spark.createDataFrame([(*i, 1) for i in items], "item_id int, text string, doc_id int"))
    assert sorted(tuple(r) for r in found.collect()) == ranked_by_hand(docs, items, 10)


def test_ranked_documents_of_odd_tables(spark):
    empty = spark.createDataFrame([], "doc_id int, item_id int, text string")
    some = spark.createDataFrame([(None, None, "river"), (None, None, "river"), (3, 3, "river bank")], empty.schema)
    assert search.rank_documents(empty, some).count() == 0
    assert search.rank_documents(some, empty).count() == 0
    found = search.rank_documents(some, some, most=2).collect()
    assert sorted((r.item_id or 0, r.rank, r.doc_id) for r in found) == [(0, 1, None), (0, 2, None), (3, 1, 3), (3, 2, None)]
