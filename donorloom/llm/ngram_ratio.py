"""Quality rules and a target-likeness verdict for every document.

The hashed byte quadruples of a text are draws from one of two
multinomials: one counted over documents that are trusted, one over all.  The
mean log ratio of their probabilities says how much more the text resembles the
trusted documents.  The second is counted over the whole corpus, the first over a
bounded number of trusted documents, both in tables of fixed size.

A text stays if it scores no lower than nearly all trusted documents of its
language that were not counted.  The share of a language among the trusted
documents shifts all its scores alike, so one threshold for all languages would
be too low for most.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .counters import hashed_counts
from .staging import Stage
from .words import SHINGLE_WORDS, Texts, chunks, mix, shingles, span_hashes, split_words

BUCKETS = 1 << 16
#: At most so many trusted documents are counted, drawn by a hash of their ids.
TRUSTED_DOCUMENTS = 10_000
LOST_SHARE = 0.01
#: The threshold of all languages weighs as much as so many documents of the language itself.
PRIOR_DOCUMENTS = 20
#: Log ratios are whole multiples of this, so that sums do not depend on their order.
UNIT = 2.0**-32
#: Scores per unit in which thresholds are told apart.
STEPS = 10_000
RULES = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))


def ngrams(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of all byte quadruples of each text, and where each text's begin."""
    data = texts.data.astype(np.uint64)
    n = max(0, len(data) - 3)
    code = data[:n] << np.uint64(24) | data[1:n + 1] << np.uint64(16) | data[2:n + 2] << np.uint64(8) | data[3:n + 3]
    inside = np.ones(n, bool)
    for k in range(1, 4):
        edges = texts.at[1:-1] - k
        inside[edges[(edges >= 0) & (edges < n)]] = False
    first = np.concatenate([[0], np.cumsum(inside)])[np.minimum(texts.at, n)]
    return (mix(code[inside]) % np.uint64(BUCKETS)).astype(np.int64), first


def log_ratios(documents: DataFrame, trusted: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> np.ndarray:
    """Log probability in the ``trusted`` documents (a table with their ids) less
    that in all ``documents``, per bucket, each smoothed by half a count.  Of the trusted
    ones ``TRUSTED_DOCUMENTS`` at most are counted."""
    ids = trusted.select(F.col(id_column).alias("id")).distinct().orderBy(F.xxhash64("id"), "id").limit(TRUSTED_DOCUMENTS).withColumn("trusted", F.lit(1))
    rows = documents.select(F.col(id_column).alias("id"), F.col(text_column).cast("string").alias("text")).join(F.broadcast(ids), "id", "left")

    def count(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        target = batch.column(1).is_valid().to_numpy(zero_copy_only=False)
        for part in chunks(batch.column(0)):
            found, first = ngrams(part)
            yield found + np.repeat(target[part.rows] * BUCKETS, np.diff(first))

    other, target = hashed_counts(rows.select("text", "trusted"), count, 2 * BUCKETS).reshape(2, BUCKETS)
    share = lambda n: np.log((n + 0.5) / (n.sum() + 0.5 * BUCKETS))
    return share(target) - share(target + other)


def rule_counts(texts: Texts) -> np.ndarray:
    """Per text: its words; the characters in them; symbols ``#*$%&|<>``; lines
    with a word that equal an earlier line; words inside runs of five that the
    text holds more than once."""
    data, at, n = texts.data, texts.at, len(texts.at) - 1
    words = split_words(texts)
    out = np.zeros((n, len(RULES)), np.int64)
    out[:, 0] = counts = np.diff(words.first)
    if not len(words.starts):
        return out
    total = lambda mask, edges: np.diff(np.concatenate([[0], np.cumsum(mask, dtype=np.int64)])[edges])
    blank_free = total((data & 0xC0) != 0x80, np.stack([words.starts, words.ends], 1).ravel())[::2]
    out[:, 1] = total(blank_free, words.first) if len(blank_free) else 0
    out[:, 2] = total(_SYMBOL[data], at)

    breaks = np.flatnonzero(data == 0x0A)
    begins = np.unique(np.concatenate([at[:-1][counts > 0], breaks + 1]))
    begins = begins[begins < len(data)]
    stops = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, begins)], at[np.searchsorted(at, begins, "right")])
    full = np.searchsorted(words.starts, begins) < np.searchsorted(words.starts, stops)
    begins, stops = begins[full], stops[full]
    text = np.searchsorted(at, begins, "right") - 1
    _, earliest = np.unique(_within(span_hashes(data, begins, stops), text), return_index=True)
    out[:, 3] = np.bincount(text, minlength=n) - np.bincount(text[earliest], minlength=n)

    found, first = shingles(words, SHINGLE_WORDS)
    runs = np.diff(first)
    place = np.repeat(words.first[:-1] - first[:-1], runs) + np.arange(len(found))
    _, which, times = np.unique(_within(found, np.repeat(np.arange(n), runs)), return_inverse=True, return_counts=True)
    again = place[times[which] > 1]
    depth = np.zeros(len(words.starts) + 1, np.int64)
    depth[again] += 1
    depth[again + SHINGLE_WORDS] -= 1
    out[:, 4] = total(np.cumsum(depth[:-1]) > 0, words.first)
    return out


def _within(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Hashes that are equal only within one text."""
    return mix(hashes + text.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))


def lowest(steps: DataFrame) -> DataFrame:
    """Per ``_of``: ``n``, its documents, and ``low``, the score that all but ``LOST_SHARE`` of them
    reach, from the number ``n`` of documents in each ``step`` of scores."""
    upwards = Window.partitionBy("_of").orderBy("step")
    reached = steps.select("_of", "step", F.sum("n").over(upwards).alias("below"), F.sum("n").over(Window.partitionBy("_of")).alias("n"))
    return reached.filter(F.col("below") > LOST_SHARE * F.col("n")).groupBy("_of").agg(F.max("n").alias("n"), (F.min("step") / STEPS).alias("low"))


def judged(documents: DataFrame, ratios: np.ndarray, uncounted: DataFrame | None = None, id_column: str = "doc_id", text_column: str = "text",
           language_column: str | None = None) -> DataFrame:
    """Per document: the counts of :func:`rule_counts`; ``base_failed``, fewer than
    10 words or over a fifth of them in repeated runs; ``log_ratio``, the mean
    over its n-grams; and ``kept``, neither failed nor below its threshold.
    Null and empty texts have no words and fail; a ratio over no n-grams is 0.

    ``uncounted``: a table with the ids of trusted documents that ``ratios`` were
    not counted over.  A threshold is the score below which ``LOST_SHARE`` of those that
    pass the rules lie.  That of the document's language is averaged with that of all
    languages, which weighs as much as ``PRIOR_DOCUMENTS`` documents.  Without such documents
    only the rules decide.  Equal texts in one language always get equal verdicts.
    """
    whole = np.rint(ratios / UNIT).astype(np.int64)
    kind = documents.schema[id_column].dataType.simpleString()

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in chunks(batch.column(1)):
                counts = rule_counts(part)
                found, first = ngrams(part)
                sums = np.concatenate([[0], np.cumsum(whole[found])])
                ratio = np.diff(sums[first]) * UNIT / np.maximum(np.diff(first), 1)
                failed = (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0)[part.rows], *(pa.array(c) for c in counts.T), pa.array(failed), pa.array(ratio), batch.column(2)[part.rows]],
                    [id_column, *RULES, "base_failed", "log_ratio", "_language"])

    rules = ", ".join(f"{c} long" for c in RULES)
    language = F.col(language_column) if language_column else F.lit(None)
    scored = (documents.select(id_column, F.col(text_column).cast("string"), language.cast("string"))
              .mapInArrow(judge, f"`{id_column}` {kind}, {rules}, base_failed boolean, log_ratio double, _language string"))
    if uncounted is None:
        return scored.drop("_language").withColumn("kept", ~F.col("base_failed"))
    scored = Stage(documents.sparkSession).write(scored, "scored")
    known = scored.filter("not base_failed").join(uncounted.select(id_column).distinct(), id_column)
    steps = known.groupBy(F.col("_language").alias("_of"), F.floor(F.col("log_ratio") * STEPS).alias("step")).agg(F.count("*").alias("n"))
    overall = lowest(steps.groupBy("step").agg(F.sum("n").alias("n")).withColumn("_of", F.lit(None).cast("string"))).first()
    own = lowest(steps).withColumn("_threshold", (F.col("low") * F.col("n") + F.lit(overall["low"] if overall else 0.0) * PRIOR_DOCUMENTS) / (F.col("n") + PRIOR_DOCUMENTS))
    threshold = F.coalesce("_threshold", F.lit(overall["low"] if overall else float("-inf")))
    return (scored.join(F.broadcast(own), F.col("_language").eqNullSafe(F.col("_of")), "left")
            .withColumn("kept", ~F.col("base_failed") & (F.col("log_ratio") >= threshold))
            .select(id_column, *RULES, "base_failed", "log_ratio", "kept"))
