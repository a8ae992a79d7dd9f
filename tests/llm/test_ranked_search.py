"""Ranked search against scoring every document, on rows made up for these tests."""

import math
import random
import re
from collections import Counter

import pytest

from donorloom.llm import ranked_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall("".join(c.lower() if c.isascii() else c for c in text or ""))


def ranked_by_all_documents(documents, items, top=10):
    found = {i: Counter(terms(t)) for i, t in documents if terms(t)}
    n, total = len(found), sum(sum(c.values()) for c in found.values())
    df = Counter(t for c in found.values() for t in c)
    want = []
    for item, text in items:
        scores = []
        for i, c in found.items():
            m = 25 + 75 * sum(c.values()) * n // total
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text))
            if score > 0:
                scores.append((-score, i))
        want += [(item, rank, i, -score) for rank, (score, i) in enumerate(sorted(scores)[:top], 1)]
    return sorted(want)


@pytest.fixture(scope="module")
def tables():
    """Invented texts whose words have very uneven frequencies, many copies, and odd rows."""
    rng = random.Random(6)
    words = [f"{a}{b}" for a in ("Ka", "éo", "mi", "Z3", "ру") for b in "abcdefghijklmnop"]
    text = lambda n: "".join(words[min(int(rng.expovariate(0.08)), 79)] + rng.choice([" ", ", ", "\n", "-"]) for _ in range(n))
    texts = [text(rng.randrange(1, 120)) for _ in range(700)]
    texts += [texts[0]] * 60 + [None, "", "?! ...", "Kaa " * 5000, texts[1] * 40]
    documents = [(5 * i - 300, t) for i, t in enumerate(texts)]
    rng.shuffle(documents)
    items = [(i, text(rng.randrange(1, 30))) for i in range(40)] + [(40, texts[0]), (41, texts[1]), (42, None), (43, "--"), (44, "unheard of"), (45, "Kaa Kaa KAA")]
    return documents, items


@pytest.mark.parametrize("per_tree", [16_384, 100])
def test_best_documents_equal_scoring_all(spark, tables, monkeypatch, per_tree):
    documents, items = tables
    trees = ranked_search.DOCUMENTS_PER_TREE
    monkeypatch.setattr(ranked_search, "DOCUMENTS_PER_TREE", per_tree)
    monkeypatch.setattr(ranked_search, "ITEMS_PER_BLOCK", 30 if per_tree < trees else 20_000)
    rows = spark.createDataFrame([(*d, 1, "x") for d in documents], "doc_id long, text string, score int, item_id string").repartition(3)
    asked = spark.createDataFrame(items + items[:3], "item_id int, text string")
    got = sorted(map(tuple, ranked_search.best_documents(rows, asked).collect()))
    assert got == ranked_by_all_documents(documents, items)


def test_nothing_to_find(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    item = spark.createDataFrame([(1, "a word")], "item_id int, text string")
    one = spark.createDataFrame([(1, "a word"), (None, "a"), (2, None)], "doc_id long, text string")
    assert ranked_search.best_documents(none, item).collect() == []
    assert ranked_search.best_documents(one, item.limit(0)).collect() == []
    assert ranked_search.best_documents(one, item.selectExpr("item_id", "cast(null as string) text")).collect() == []
    assert {r.doc_id for r in ranked_search.best_documents(one, item).collect()} == {1, None}
