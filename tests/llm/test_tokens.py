"""Token id files and token alignment against direct encoding, on rows made up for these tests."""

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from donorloom.llm import alignment, token_files
from donorloom.llm.staging import Stage
from donorloom.llm.word_ids import WordEncoder, tokenizer_file
from donorloom.llm.words import chunks

BYTE_LEVEL, PIECES = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("piece_bpe_32k.model")


@pytest.fixture(scope="module")
def texts():
    """Invented texts: plain words, letters of many scripts, controls, special tokens, null, empty and long ones."""
    rng = random.Random(4)
    letters = "aZÀİıßẞΣσςéÉ  　\t\n.,!'\"(s'st0١²中ñ\x00\x1c<|>ŉǅﬁK🙂"
    odd = ["".join(rng.choice(letters) for _ in range(rng.randrange(1, 40))) for _ in range(150)]
    plain = [" ".join(rng.choice("the reader's House was (very) old, été Über straße 1234".split()) for _ in range(30)) for _ in range(30)]
    return odd + plain + plain[:4] + [None, "", " ", "a <|endoftext|> b", "<s> x </s>", "one▁two", "x " * 4000, "long" * 3000, "i̇(İ("]


@pytest.fixture(scope="module")
def documents(spark, texts):
    """Rows with ids out of order and a column of the same name as a result."""
    rows = [(3 * i - 40, t, "x") for i, t in enumerate(texts)]
    random.Random(1).shuffle(rows)
    return spark.createDataFrame(rows, "doc_id long, text string, file string").repartition(3)


def test_remembered_words_give_the_tokenizer_s_ids(texts):
    encoder = WordEncoder(tokenizer_file(), most_words=50)
    for _ in range(3):
        for part in chunks(pa.array(texts), 2000):
            ids, at = encoder.encode(part)
            for i, row in enumerate(range(part.rows.start, part.rows.stop)):
                assert ids[at[i]:at[i + 1]].tolist() == encoder.tokenizer.encode(texts[row] or "", add_special_tokens=False).ids


@pytest.mark.parametrize("n", [0, 1, 511, 512, 513, 5000])
def test_any_token_of_a_file(n):
    rng = np.random.default_rng(n)
    ids = (rng.integers(0, 2**32, n) >> rng.integers(0, 32, n)).astype(np.uint32)
    file = token_files.TokenFile(pa.BufferReader(token_files.packed(ids)))
    assert len(file) == n and file.read(0, n).tolist() == ids.tolist()
    for _ in range(50 if n else 0):
        first = int(rng.integers(0, n))
        length = int(rng.integers(0, n - first + 1))
        assert file[first] == ids[first] and file.read(first, length).tolist() == ids[first:first + length].tolist()
    with pytest.raises(IndexError):
        file.read(n, 1)


def test_token_files_round_trip(spark, documents):
    folder = f"{Stage(spark).folder}/tokens"
    directory = token_files.write_tokens(documents, folder, tokenizer_file(), tokens_per_file=1000)
    assert directory.select("file").distinct().count() > 4
    got = {r.doc_id: r for r in token_files.read_tokens(directory, folder, tokens_per_task=2000).collect()}
    tokenizer, start = WordEncoder(tokenizer_file()).tokenizer, 0
    for doc_id, text, _ in sorted(documents.collect()):
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        row = got.pop(doc_id)
        assert (row.start, row.n_tokens, np.frombuffer(row.ids, "<u4").tolist()) == (start, len(ids), ids)
        start += len(ids)
    assert not got
    one = token_files.read_tokens(directory.filter("doc_id = 35"), folder).collect()
    assert len(one) == 1 and len(one[0].ids) == 4 * one[0].n_tokens


def test_token_files_of_repeated_null_and_no_ids(spark):
    rows = [(7, "same text"), (7, "same text"), (None, "no id"), (7, None)]
    folder = f"{Stage(spark).folder}/tokens"
    directory = token_files.write_tokens(spark.createDataFrame(rows, "doc_id int, text string"), folder, tokenizer_file())
    got = token_files.read_tokens(directory, folder).orderBy("start").collect()
    assert [r.doc_id for r in got] == [None, 7, 7, 7]
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got[:-1])]).tolist()
    folder = f"{Stage(spark).folder}/tokens"
    empty = token_files.write_tokens(spark.createDataFrame([], "doc_id int, text string"), folder, tokenizer_file())
    assert token_files.read_tokens(empty, folder).collect() == []


def spans(ids, token_bytes):
    end, out = 0, []
    for i in ids:
        out.append((i, end, end + len(token_bytes[i])))
        end = out[-1][2]
    return out


def aligned_by_all_pairs(text, both):
    """Tokens, overlaps and links of one text, each A token held against each B token."""
    left, right = both.left, both.right
    if not text:
        return [], [], [], []
    a = spans(left.whole.encode(" " + text, add_special_tokens=False).ids, left.bytes)
    b = spans(right.model.encode(text), right.bytes)
    if any(b"".join(side.bytes[t[0]] for t in x) != b" " + text.encode() for side, x in ((left, a), (right, b))):
        return [], [], [], []
    over = [(i, j) for i, x in enumerate(a) for j, y in enumerate(b) if x[1] < y[2] and y[1] < x[2]]
    return a, b, over, [(i, j) for i, j in over if a[i][2] == b[j][2]]


def test_alignment_equals_all_pairs(spark, documents):
    rows = [r for r in documents.select("doc_id", "text").collect() if len(r.text or "") < 3000]
    some = documents.filter("length(coalesce(text, '')) < 3000")
    both = alignment.aligner(BYTE_LEVEL, PIECES)
    want = {r.doc_id: aligned_by_all_pairs(r.text, both) for r in rows}
    assert sum(not a for a, *_ in want.values()) >= 3
    for r in alignment.overlaps(some, BYTE_LEVEL, PIECES).collect():
        a, b, over, links = want[r.doc_id]
        assert (r.a_ids, r.b_ids) == ([x[0] for x in a], [x[0] for x in b])
        assert [(x.a, x.b) for x in r.overlaps] == over and [(x.a, x.b) for x in r.overlaps if x.linked] == links

    count = Counter((a[i][0], b[j][0]) for a, b, _, links in want.values() for i, j in links)
    most = Counter()
    for (_, y), n in count.items():
        most[y] = max(most[y], n)
    got = alignment.agreement(some, BYTE_LEVEL, PIECES).collect()
    assert len(got) == len(rows)
    for r in got:
        a, b, over, links = want[r.doc_id]
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        cuts = [(-1, -1), *links]
        groups = ";".join("|".join(",".join(str(x[0]) for x in side[low + 1:high + 1]) for side, low, high in ((a, i, k), (b, j, m)))
                          for (i, j), (k, m) in zip(cuts, cuts[1:]))
        assert (r.n_a, r.n_b, r.n_groups, r.n_links, r.n_overlaps) == (len(a), len(b), len(links), len(links), len(over))
        assert (r.n_best, r.count_sum) == (sum(count[p] == most[p[1]] for p in pairs), sum(count[p] for p in pairs))
        assert r.groups_sha256 == (hashlib.sha256(groups.encode()).hexdigest() if a else "")


def test_alignment_of_long_and_no_texts(spark, documents):
    for r in alignment.agreement(documents.filter(F.length("text") >= 3000), BYTE_LEVEL, PIECES).collect():
        assert r.n_a and r.n_b and r.n_groups
    assert alignment.agreement(documents.limit(0), BYTE_LEVEL, PIECES).collect() == []
    assert alignment.overlaps(documents.limit(0), BYTE_LEVEL, PIECES).collect() == []
