"""From crawled documents to packed training sequences.

Five stages, each over all that the one before kept: documents of low quality
go, lines seen earlier in the corpus are cut, one document of each group of
near-duplicates stays, documents that hold benchmark items go, and the rest is
packed into sequences of token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from donorloom.llm import contamination, line_dedup, line_quality, near_duplicates, packing, word_ids
from donorloom.llm.staging import Stage
from donorloom.sources.tables import read_table

LEAST_QUALITY = 0.3


def good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score reaches ``LEAST_QUALITY``."""
    model = line_quality.train(docs, read_table(spark, sf_dir, "labels"))
    return line_quality.scored(docs, model, score_column="_score").filter(F.col("_score") >= LEAST_QUALITY).drop("_score")


def new_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without the lines that match earlier ones.  A document that lost
    lines goes if no words are left of it."""
    repeated = line_dedup.repeated_lines(docs)
    cut = line_dedup.without_lines(docs.withColumn("_whole", F.length("text")), repeated)
    cut = cut.filter(F.col("_whole").isNull() | (F.length("text") == F.col("_whole")) | F.col("text").rlike(r"\S"))
    return cut.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)


def distinct_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates."""
    others = near_duplicates.near_duplicates(docs).filter("not kept").select("doc_id")
    return docs.join(others, "doc_id", "left_anti").select(*docs.columns)


def clean_of_benchmarks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    found = contamination.contained_items(docs, read_table(spark, sf_dir, "benchmark")).select("doc_id").distinct()
    return docs.join(found, "doc_id", "left_anti").select(*docs.columns)


def training_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents as token ids, packed: one row per piece with its sequence and offset."""
    pieces = Stage(spark).write(packing.token_pieces(docs, word_ids.tokenizer_file()), "pieces")
    return packing.pack(pieces, pieces.count())


STAGES = [
    ("quality classifier", good_documents),
    ("line dedup", new_lines),
    ("near-duplicates", distinct_documents),
    ("benchmark decontamination", clean_of_benchmarks),
    ("packing", training_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents`` in ``sf_dir``, each written and read again."""
    stage = Stage(spark)
    docs = read_table(spark, sf_dir, "documents")
    for name, step in STAGES:
        docs = stage.write(step(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
