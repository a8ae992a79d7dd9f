"""Operators over documents against brute force, on small rows made up for these tests."""

import itertools
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from donorloom.llm import contamination, jobs, line_dedup, marks, near_duplicates, ngram_ratio, packing, resharding, token_counts, word_ids
from donorloom.llm.counters import hashed_counts
from donorloom.llm.staging import Stage
from donorloom.llm.words import chunks, split_words

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, id long, n int"


def lower(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def shingle_set(text):
    w = WORD.findall(lower(text))
    return {tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, edited copies, shared lines, short, empty, null and long ones."""
    rng = random.Random(3)
    vocabulary = [a + b for a in "ba ko Mi lu Éa zö ".split() for b in ("n", "rt", "s.", "li", "")]
    sentence = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    base = [sentence(60) for _ in range(12)]
    edited = []
    for text in base[:6]:
        for edits in (1, 2, 3, 4):
            words = text.split(" ")
            for _ in range(edits):
                words[rng.randrange(60)] = rng.choice(vocabulary)
            edited.append(" ".join(words))
    lines = [sentence(9) for _ in range(5)]
    mixed = ["\n".join(rng.choice(lines + [sentence(11), "", "ok"]) for _ in range(6)) for _ in range(15)]
    odd = [None, "", " \n\t ", "one", "ONE", "one two three", "a b", "x " * 3000, sentence(5000), "\n".join(["same line of text here"] * 3)]
    return base + edited + mixed + base[:3] + odd


@pytest.fixture(scope="module")
def documents(spark, texts):
    rows = [(i, t, -i, None) for i, t in enumerate(texts)] + [(None, "no id here at all", 0, 1)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def groups_by_all_pairs(sets):
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    group, before = list(range(len(sets))), None
    while group != before:
        before = group[:]
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    return group


def test_near_duplicates_equal_all_pairs(documents, texts):
    sets = [shingle_set(t) for t in texts]
    group = groups_by_all_pairs(sets)
    got = {r.doc_id: r for r in near_duplicates.near_duplicates(documents).collect()}
    assert [got[i].component_id for i in range(len(sets))] == group
    assert [got[i].n_shingles for i in range(len(sets))] == [len(s) for s in sets]
    assert [got[i].kept for i in range(len(sets))] == [g == i for i, g in enumerate(group)]
    assert got[None].kept and got[None].component_id is None


def test_many_edited_copies_of_one_text(spark):
    """Invented copies around the threshold: some are linked, some only over others, some not at all."""
    rng = random.Random(8)
    words = [f"w{rng.randrange(400)}" for _ in range(150)]
    texts = []
    for _ in range(160):
        copy = words[:]
        for _ in range(rng.randrange(2, 9)):
            copy[rng.randrange(150)] = f"new{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    group = groups_by_all_pairs([shingle_set(t) for t in texts])
    assert 10 < len(set(group)) < 150
    found = near_duplicates.near_duplicates(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert [r.component_id for r in found.orderBy("doc_id").collect()] == group


def test_repeated_lines_equal_all_pairs(documents, texts):
    earlier, want = [], {}
    for i, text in enumerate(texts):
        for k, line in enumerate((text or "").split("\n")):
            s = shingle_set(line)
            if not s:
                continue
            if any(100 * len(s & t) >= 75 * len(s | t) for t in earlier):
                want.setdefault(i, []).append(k)
            earlier.append(s)
    repeated = line_dedup.repeated_lines(documents)
    assert {r.doc_id: r.repeated for r in repeated.collect()} == want
    cut = {r.doc_id: r.text for r in line_dedup.without_lines(documents, repeated).collect()}
    for i, text in enumerate(texts):
        kept = None if text is None else "\n".join(x for k, x in enumerate(text.split("\n")) if k not in want.get(i, []))
        assert cut[i] == kept


def test_rarity_of_a_shingle_is_the_same_in_every_line(spark):
    """Invented lines that share runs of words, next to short lines, in two different texts."""
    texts = ["a b c d e f\nq\nz z", "x\ny a b c d e f g\n\na b c d e"]
    rarity = line_dedup.Rarity.of_corpus(spark.createDataFrame([(t,) for t in texts * 3 + [None, ""]], "text string"))
    seen = {}
    for part in chunks(pa.array(texts), 1):
        lines = line_dedup.split_lines(part, 5)
        for shingle, rank in zip(lines.found.tolist(), rarity.of(lines, 5).tolist()):
            assert seen.setdefault(shingle, rank) == rank
    assert len(seen) == 7 and min(seen.values()) == 8 and max(seen.values()) > 8


def test_lines_three_quarters_alike_are_repeated(spark):
    words = [f"word{i}" for i in range(19)]
    texts = [" ".join(words[:16]), " ".join(words[1:17] + ["more"]), " ".join(words[:12] + words[16:])]
    sets = [shingle_set(t) for t in texts]
    assert 75 <= 100 * len(sets[0] & sets[1]) / len(sets[0] | sets[1]) < 80 and 4 * len(sets[0] & sets[2]) < 3 * len(sets[0] | sets[2])
    repeated = line_dedup.repeated_lines(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"))
    assert {r.doc_id: r.repeated for r in repeated.collect()} == {1: [0]}


def test_documents_go_only_when_no_words_are_left(spark):
    """Invented documents that share one footer."""
    footer = "written down by the village choir"
    texts = [f"A first text of many words\n{footer}", f"apple\nfig tart\n{footer}", f"春眠不覺曉處處聞啼鳥\n{footer}", f" \n{footer}", footer, "", None]
    documents = spark.createDataFrame([(i, t, len(t or "")) for i, t in enumerate(texts)], "doc_id long, text string, n_chars int")
    left = {r.doc_id: r.text for r in corpus_pipeline.new_lines(spark, documents, "").collect()}
    assert left == {0: texts[0], 1: "apple\nfig tart", 2: "春眠不覺曉處處聞啼鳥", 5: "", 6: None}


def test_contained_items_equal_brute_force(spark, documents, texts):
    long = texts[-2].split(" ")
    items = [" ".join(long[k:k + n]) for k, n in ((0, 12), (700, 30), (4900, 100), (10, 5))] + [None, "", "one", "not in any text at all", texts[0]]
    items.append(" ".join(long[50:90]) + " something else is here")
    want = {(d, i): len(shingle_set(x) & shingle_set(t)) for i, x in enumerate(items) for d, t in enumerate(texts)
            if shingle_set(x) and 100 * len(shingle_set(x) & shingle_set(t)) >= 75 * len(shingle_set(x))}
    found = contamination.contained_items(documents, spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r.doc_id, r.item_id): r.n_shared for r in found.collect()} == want


def test_items_in_several_blocks(spark, documents, texts, monkeypatch):
    items = spark.createDataFrame([(i, texts[i]) for i in range(6)], "item_id long, text string")
    whole = {tuple(r) for r in contamination.contained_items(documents, items).collect()}
    monkeypatch.setattr(contamination, "SHINGLES_PER_BLOCK", 100)
    assert {tuple(r) for r in contamination.contained_items(documents, items).collect()} == whole


def test_packed_pieces_hold_every_token(spark, documents, texts):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(word_ids.tokenizer_file())
    pieces = packing.token_pieces(documents.filter("doc_id is not null"), word_ids.tokenizer_file(), max_tokens=256)
    rows = packing.pack(pieces, 100, packing.Capacity(256)).collect()
    for i, text in enumerate(texts):
        own = b"".join(r.ids for r in sorted((r for r in rows if r.doc_id == i), key=lambda r: r.start))
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert own == b"".join(x.to_bytes(4, "little") for x in ids)
    sequences = {}
    for r in rows:
        sequences.setdefault(r.sequence_id, []).append((r.offset, r.length))
    for placed in sequences.values():
        placed.sort()
        assert [a for a, _ in placed] == [sum(n for _, n in placed[:k]) for k in range(len(placed))]
        assert sum(n for _, n in placed) <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 * 1.03 + 1


def test_blocks_follow_the_number_of_pieces(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(packing, "PIECES_PER_BLOCK", 10)
    documents = spark.createDataFrame([(i, "x " * 40000, 80000) for i in range(4)], "doc_id long, text string, n_chars int")
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    for rows in (jobs.pack_documents(spark, str(tmp_path)), corpus_pipeline.training_sequences(spark, documents, str(tmp_path))):
        found = [r.sequence_id >> 32 for r in rows.select("sequence_id").collect()]
        assert len(found) >= 36 and len(set(found)) > 1


@pytest.mark.parametrize("rule", ["norm", "dot"])
def test_best_fit_keeps_every_capacity(rule):
    import numpy as np

    lengths = np.random.default_rng(1).integers(1, 100, 500)
    bins, _ = packing.best_fit(lengths, packing.Capacity(100, documents=3, attention=99**2), rule=rule)
    for b in set(bins):
        own = lengths[bins == b]
        assert own.sum() <= 100 and len(own) <= 3 and (own**2).sum() <= 99**2
    with pytest.raises(ValueError):
        packing.best_fit(np.array([101]), packing.Capacity(100))


def test_rule_counts_equal_brute_force(spark, documents, texts):
    import numpy as np

    got = {r.doc_id: r for r in ngram_ratio.judged(documents, np.zeros(ngram_ratio.BUCKETS)).collect()}
    for i, text in enumerate(texts):
        w, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        runs = Counter(tuple(w[k:k + 5]) for k in range(len(w) - 4))
        inside = {k + j for k in range(len(w) - 4) for j in range(5) if runs[tuple(w[k:k + 5])] > 1}
        want = (len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))
        assert tuple(got[i][c] for c in ngram_ratio.RULES) == want
        assert got[i].kept == (len(w) >= 10 and 5 * len(inside) <= len(w))


def test_toxic_documents_go_in_every_language(spark, tmp_path):
    """Invented prose in two made-up languages of unequal share; insults are made up too."""
    rng = random.Random(6)
    words = {"aa": "the house was old and rain fell on it".split(), "bb": "zog mivu pelk durn quax yib".split()}
    documents, labels = [], []
    for i in range(1200):
        lang, toxic = "aa" if i % 4 else "bb", i % 10 == 0
        text = [rng.choice(words[lang]) + str(rng.randrange(10)) for _ in range(80)]
        if toxic:
            text[::8] = ["grumblewit"] * 10
        documents.append((i, " ".join(text), lang))
        labels.append((i, 1, int(toxic)))
    spark.createDataFrame(documents, "doc_id long, text string, lang string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    kept = {r.doc_id for r in jobs.quality_verdicts(spark, str(tmp_path)).filter("kept").collect()}
    assert not [i for i in kept if i % 10 == 0]
    assert len(kept) > 0.95 * 1080


def test_equal_texts_get_equal_verdicts(spark):
    """Invented texts, each many times among others of other lengths, one of them just at the threshold."""
    import numpy as np

    rng = random.Random(9)
    texts = [" ".join(f"{rng.choice('abcdefg')}{rng.randrange(99)}" for _ in range(rng.randrange(12, 90))) for _ in range(300)]
    rows = [(i, texts[rng.randrange(300)], "xx") for i in range(1500)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(7)
    ratios = np.random.default_rng(1).normal(size=ngram_ratio.BUCKETS)
    verdicts = {}
    for r in ngram_ratio.judged(documents, ratios, documents.filter("doc_id % 2 = 0"), language_column="lang").collect():
        verdicts.setdefault(rows[r.doc_id][1], set()).add((r.log_ratio, r.kept))
    assert all(len(v) == 1 for v in verdicts.values())
    assert {kept for v in verdicts.values() for _, kept in v} == {True, False}


def test_shards_are_even_gapless_and_move_little(spark):
    rng = random.Random(5)
    rows = [(i, rng.choice([1, 20, 300, 4000]), 0 if i % 3 else i % 7) for i in range(3000)]
    placed = resharding.reshard(spark.createDataFrame(rows, "doc_id long, size long, old int"), "doc_id", "size", "old", 5).collect()
    total = sum(r[1] for r in rows)
    held = [[r for r in placed if r.shard == s] for s in range(5)]
    assert sorted(r.doc_id for r in placed) == list(range(3000))
    assert all(abs(sum(r.size for r in h) - total / 5) < 4000 for h in held)
    assert all(sorted(r.slot for r in h) == list(range(len(h))) for h in held)
    old = Counter()
    for _, size, shard in rows:
        old[shard] += size
    least = sum(n - (min(n, total / 5) if s < 5 else 0) for s, n in old.items())
    flows = 7 + 5 - 1  # a solution has no more, and each ends within a document
    assert sum(r.size for r in placed if r.shard != r.old) <= least + flows * 4000


def test_rewritten_shards_give_back_every_row(spark, tmp_path):
    """Invented rows, some without a size, a shard or a text, some twice."""
    rng = random.Random(4)
    rows = [(i // 2 if i < 40 else i, f"text {i // 2 if i < 40 else i}" * rng.choice([1, 5, 200]) if i % 11 else None, None if i % 50 == 7 else 9 * i % 301, None if i % 60 == 1 else i % 3 * 2)
            for i in range(2000)]
    table = spark.createDataFrame(rows, "doc_id long, text string, size long, old int")
    placed = resharding.reshard(table.drop("text"), "doc_id", "size", "old", 6)
    assert placed.count() == 2000
    files = f"{tmp_path}/shards"
    affected = resharding.rewrite_affected(table, placed, "doc_id", "size", "old", 6, files)
    assert affected == list(range(6))
    found = spark.read.parquet(files)
    assert Counter((r.doc_id, r.text, r.size, r.old) for r in found.collect()) == Counter((i, t, size or 0, old or 0) for i, t, size, old in rows)
    want = Counter((r.doc_id, r.shard) for r in placed.collect())
    assert sum((want - Counter((r.doc_id, r.shard) for r in found.collect())).values()) <= 2


def test_shard_job_reads_its_files_back(spark, tmp_path):
    import zlib

    texts = [None, "", "é" * 50, *(f"made up {i} " * (i % 40) for i in range(500))]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    found = jobs.shard_documents(spark, str(tmp_path)).collect()
    assert {r.doc_id: (r["size"], r.text_crc32) for r in found} == {i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode())) for i, t in enumerate(texts)}
    for shard in range(16):
        assert sorted(r.slot for r in found if r.shard == shard) == list(range(sum(r.shard == shard for r in found)))


def test_flow_has_the_least_cost():
    import numpy as np

    cost = np.array([[0.0, 2, 5], [1, 0, 1]])
    flow = resharding.minimum_cost_flow([10, 4], [3, 6, 5], cost)
    assert flow.sum(1).tolist() == [10, 4] and (flow.sum(0) <= [3, 6, 5]).all()
    best = min((a * 0 + b * 2 + c * 5 + x * 1 + y * 0 + z * 1) for a in range(4) for b in range(7) for c in [10 - a - b] if 0 <= c <= 5
               for x in range(4 - a) for y in range(7 - b) for z in [4 - x - y] if 0 <= z <= 5 - c)
    assert (flow * cost).sum() == best


def test_piece_counts_equal_all_cuts():
    pieces = token_counts.Pieces.ranked(["a", "b", "ab", "ba", "aba", "bb", "_a", "_", "c"])

    def best(word):
        cuts = [(0.0, 0)] if not word else []
        for n in range(1, len(word) + 1):
            own = pieces.scores.get(word[:n])
            rest = best(word[n:])
            if own is not None:
                cuts.append((rest[0] + own, rest[1] - 1))
            if n == 1:
                size = len(word[0].encode())
                cuts.append((rest[0] + size * pieces.byte, rest[1] - size))
        return max(cuts)

    words = sorted({"_" + "".join(w) for n in range(5) for w in itertools.product("abé", repeat=n)})
    assert token_counts.piece_counts(words, pieces) == [-best(w)[1] for w in words]


def test_known_words_are_cut_once_and_the_frequent_ones_stay(monkeypatch):
    cut = []
    counted = token_counts.piece_counts
    monkeypatch.setattr(token_counts, "piece_counts", lambda words, pieces: cut.append(words) or counted(words, pieces))
    counts = token_counts.WordCounts(token_counts.Pieces.ranked(["▁", "a", "b", "ab"]), most_words=2)
    for text, expected in [("ab b ab", [2, 2, 2]), ("b é b", [2, 3, 2]), ("b", [2]), ("ab", [2])]:
        part = next(chunks(pa.array([text])))
        assert counts.of(part, split_words(part)).tolist() == expected
    assert [sorted(words) for words in cut] == [["▁ab", "▁b"], ["▁é"], ["▁ab"]]


@pytest.mark.parametrize("operator", [
    near_duplicates.near_duplicates, line_dedup.repeated_lines,
    lambda d: packing.pack(packing.token_pieces(d, word_ids.tokenizer_file()), 0),
    lambda d: token_counts.token_counts(d, word_ids.tokenizer_file("piece_bpe_32k.model")),
    lambda d: resharding.reshard(d.select("doc_id", F.lit(1).alias("size"), F.lit(0).alias("old")), "doc_id", "size", "old", 3),
])
def test_empty_tables_give_no_rows(documents, operator):
    assert operator(documents.limit(0)).count() == 0


def test_wanted_lines_take_one_python_worker_per_task(spark):
    lines = spark.createDataFrame([(i, i, i, 2, [7, 100 + i]) for i in range(40)], "id long, set1 long, set2 long, n int, prefix array<long>")
    shared = line_dedup.shared_prefixes(lines, lines.filter("id < 3").select("id"), Stage(spark))
    assert shared._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {(r["id"], *r["prefix"][0]) for r in shared.filter("id < 3").collect()} == {(i, 0, 7) for i in range(3)}


@pytest.mark.parametrize("bits", [1 << 15, 1 << 20])  # with the fewer bits, marks name many other lines too
def test_lines_are_taken_out_where_the_texts_are(spark, monkeypatch, bits):
    monkeypatch.setattr(marks, "LEAST_BITS", bits)
    monkeypatch.setattr(marks, "MOST_BITS", bits)
    lines = [f"line {i}" for i in range(3000)]  # made up for this test
    rows = [(i, "\n".join(lines[i:])) for i in range(20)] + [(20, None), (21, ""), (None, "line 0\n"), (1, "x\ny\nz")]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    repeated = {1: [0, 2], 2: [2500], 3: list(range(2997))}
    cut = line_dedup.without_lines(documents, spark.createDataFrame(list(repeated.items()), "doc_id long, repeated array<int>"), removed_column="removed")
    expected = [(i, t and "\n".join(x for n, x in enumerate(t.split("\n")) if n not in repeated.get(i, [])), repeated.get(i, [])) for i, t in rows]
    assert sorted(map(repr, map(tuple, cut.collect()))) == sorted(map(repr, expected))


def test_lines_with_high_numbers_are_marked(spark):
    documents = spark.createDataFrame([(1, "\n" * 3000 + "a b")], "id long, text string")  # made up for this test
    sets = line_dedup.full_sets(documents, documents.selectExpr("id", "3000 AS line"), 5)
    assert [(r.id.id, r.id.line, len(r.shingles)) for r in sets.collect()] == [(1, 3000, 1)]


def test_most_texts_stay_where_they_are(spark):
    documents = spark.createDataFrame([(i, f"a{i}\nb") for i in range(9)], "doc_id long, text string")
    repeated = spark.createDataFrame([(i, [1]) for i in range(1, 9)], "doc_id long, repeated array<int>")
    plan = line_dedup.without_lines(documents, repeated)._jdf.queryExecution().optimizedPlan()
    assert plan.nodeName() == "Union" and "Join" not in plan.children().head().toString()


def test_counts_of_many_tasks_and_slices_add_up(spark):
    numbers = spark.range(0, 3000, numPartitions=7)
    counts = hashed_counts(numbers.selectExpr("id % 1500 n"), lambda batch: iter([batch["n"].to_numpy()]), 2000)
    assert counts.tolist() == [2.0] * 1500 + [0.0] * 500


def test_wanted_rows_and_their_sets_take_one_python_worker_per_task(spark):
    docs = spark.createDataFrame([(i, f"{i} b c d e f") for i in range(40)], "id long, text string")
    wanted = docs.filter("id < 3").select("id")
    sets = near_duplicates.shingle_sets(docs, among=wanted)
    assert sets._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1
    assert {r["id"]: len(r["shingles"]) for r in sets.join(wanted, "id").collect()} == {0: 2, 1: 2, 2: 2}
