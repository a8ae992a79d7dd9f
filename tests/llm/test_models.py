"""Learnt models and page layout, on small inputs made up for these tests."""

import itertools
import random
import time

import numpy as np
import pytest

from donorloom.llm import line_quality, matching_model
from donorloom.llm.page_text import visible_text


def test_line_marginals_equal_enumeration():
    rng = np.random.default_rng(2)
    at, support, coupling = np.array([0, 1, 5, 8]), rng.normal(size=8), 0.7
    good, agree = line_quality.marginals(support, at, coupling)
    for a, b in zip(at[:-1], at[1:]):
        total, marked, same = 0.0, np.zeros(b - a), np.zeros(b - a)
        for y in itertools.product((0, 1), repeat=b - a):
            y = np.array(y)
            equal = np.append(y[1:] == y[:-1], True)
            p = np.exp(support[a:b] @ y + coupling * equal[:-1].sum())
            total, marked, same = total + p, marked + p * y, same + p * equal
        assert np.allclose(good[a:b], marked / total) and np.allclose(agree[a:b], same / total)


def test_quality_of_documents_never_seen(spark):
    rng = random.Random(4)
    plain = lambda: " ".join(rng.choice(["the", "house", "was", "old.", "Rain", "fell"]) for _ in range(12))
    junk = lambda: "### ".join(rng.choice(["buy", "NOW!!", "$$$", "win"]) for _ in range(12))
    rows = [(i, "\n".join((plain if i % 3 else junk)() for _ in range(rng.randint(1, 6))), int(i % 3 > 0)) for i in range(300)]
    documents = spark.createDataFrame([r[:2] for r in rows] + [(None, None), (1000, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows] + [(None, 1), (7, None)], "doc_id long, quality int")
    model = line_quality.train(documents, labels)
    got = line_quality.scored(documents.withColumn("held_out", line_quality.fold("doc_id", 5) == 0), model).collect()
    assert len(got) == 302 and all(0 <= r.score <= 1 for r in got)
    held = [r for r in got if r.held_out and r.doc_id is not None and r.doc_id < 300]
    assert len(held) > 30 and all((r.score >= 0.3) == (r.doc_id % 3 > 0) for r in held)


def probability(history, byte, counts, order):
    """Reference model: escapes with exclusion over a dictionary of contexts."""
    p, excluded = 1.0, set()
    for k in range(order, -1, -1):
        seen = {b: n for b, n in counts.get(history[len(history) - k:], {}).items() if b not in excluded}
        if not seen:
            continue
        total = sum(seen.values())
        if byte in seen:
            return p * (seen[byte] - 0.5) / total
        p *= 0.5 * len(seen) / total
        excluded |= set(seen)
    return p / (256 - len(excluded))


def test_likelihood_equals_a_context_dictionary(spark):
    texts = ["the cat  sat", "The hat\nsat on the cat", "", None, "a dog", "the the the", "zebra é"]
    training = [True, True, True, False, True, False, False]
    rows = [(i, t, x, i % 2) for i, (t, x) in enumerate(zip(texts, training))]
    got = {r.doc_id: r for r in matching_model.scores(spark.createDataFrame(rows, "doc_id long, text string, training boolean, block long")).collect()}
    order, counts = matching_model.ORDER, {}
    form = lambda t: bytes(order) + b"".join(w.encode() + b" " for w in (t or "").lower().split()) + b"\n"
    for text, learnt in zip(texts, training):
        data = form(text)
        for i in range(order, len(data)) if learnt else ():
            for k in range(order + 1):
                own = counts.setdefault(data[i - k:i], {})
                own[data[i]] = own.get(data[i], 0) + 1
    for i, text in enumerate(texts):
        data = form(text)
        want = sum(np.log10(probability(data[k - order:k], data[k], counts, order)) for k in range(order, len(data)))
        assert got[i].score == pytest.approx(want)
    every = [probability(b"the c", b, counts, order) for b in range(256)]
    assert sum(every) == pytest.approx(1)


def test_page_layout():
    page = """<title>no</title><p>Hello <b>big</b>  world<br>next<p>Second<ul><li>a<li>b<ol><li>x<li>y</ol><li>c</ul>tail
    <table><tr><th>Name<th>Qty<tr><td>Apple pie<td>3<tr><td>Fig<td>12</table><div hidden>no</div><i style="display: none">no</i><pre>a  b
  c</pre>&amp; &eacute;<script>"</p>"</script>"""
    assert visible_text(page) == ("Hello big world\nnext\n\nSecond\n\n- a\n- b\n  1. x\n  2. y\n- c\n\ntail\n\n"
                                  "Name       Qty\nApple pie  3\nFig        12\n\na  b\n  c\n\n& é")


@pytest.mark.parametrize("page, text", [(None, ""), ("", ""), ("</p></td>x", "x"), ("<![if x]>a", "a"), ("<div>" * 20000 + "deep", "deep"), ("<td>cell", "cell"), ("<script>open", ""),
                                        ("a<b", "a"), ("a < b & c", "a < b & c"), ("a<!-->b<!-- c", "ab"), ("x<p title='>'>y<p title='z>", "x\n\ny"), ("AT&amp", "AT&"), ("<", "<")])
def test_broken_pages(page, text):
    assert visible_text(page) == text


@pytest.mark.parametrize("piece", ["<a ", '<a b="', "<!--", "</a", "<a b='x>"])
def test_tags_without_end_take_linear_time(piece):
    begin = time.process_time()
    assert visible_text("first " + piece * 100_000) == "first"
    assert time.process_time() - begin < 5


def test_cells_line_up_beside_long_and_wide_ones():
    long = "word " * 20
    page = f"<table><tr><th colspan=2>both<th>third<tr><td>a<td>bbbb<td>c<tr><td>{long}<td>d<td>e<tr><td>aaa<td>b<td>f</table>"
    assert visible_text(page).split("\n") == ["both       third", "a    bbbb  c", long.strip() + "  d  e", "aaa  b     f"]
