"""Named jobs over a folder of tables: documents, labels, benchmark, pages.

Each job takes a session and the folder, applies one operator to a whole table
and returns its result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from . import alignment, contamination, line_dedup, line_quality, matching_model, near_duplicates, ngram_ratio, packing, page_text, ranked_search, resharding, token_counts, token_files, word_ids
from .staging import Stage


def pack_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in sequences of at most 4,096 tokens: one row per piece,
    with a checksum of its token ids and its place."""
    documents = read_table(spark, folder, "documents")
    pieces = packing.token_pieces(documents, word_ids.tokenizer_file())
    digest = Stage(spark).write(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), "pieces")
    return packing.pack(digest, digest.count())


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with at least 75% of their five-word shingles in
    common, directly or over others; the first of each group is kept."""
    return near_duplicates.near_duplicates(read_table(spark, folder, "documents"))


def benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the items found in each."""
    return contamination.contained_items(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines that match an earlier line of the corpus,
    with the numbers of the lines taken out."""
    documents = read_table(spark, folder, "documents")
    repeated = line_dedup.repeated_lines(documents)
    return line_dedup.without_lines(documents.select("doc_id", "text"), repeated, removed_column="removed_lines")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality score of every document, from a model of the quality labels
    that never saw the held-out fifth."""
    documents = read_table(spark, folder, "documents")
    model = line_quality.train(documents, read_table(spark, folder, "labels"))
    score = line_quality.scored(documents.select("doc_id", "text"), model)
    return score.select("doc_id", (line_quality.fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of every document, and whether it stays: it passes the rules
    and resembles the documents labelled good and not toxic.  Half of these are
    counted, the other half sets the thresholds."""
    documents = read_table(spark, folder, "documents")
    trusted = read_table(spark, folder, "labels").filter("quality = 1 and coalesce(toxic, 0) = 0")
    counted = line_quality.fold("doc_id", 2) == 1
    ratios = ngram_ratio.log_ratios(documents, trusted.filter(counted))
    return ngram_ratio.judged(documents, ratios, trusted.filter(~counted), language_column="lang")


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in 16 shards of near equal bytes, moving as few as possible.
    A document's present shard is the number of its part file, modulo 16.  Shards that
    change are written anew, and sizes and checksums come from the files as they are then."""
    stage, result = Stage(spark), Stage(spark)
    text = F.coalesce("text", F.lit("")).cast("binary")
    digest = {"size": (F.length(text) + 1).cast("long"), "text_crc32": F.crc32(text)}
    part = F.regexp_extract(F.element_at(F.split("_metadata.file_path", "/"), -1), r"^part-(\d+)", 1)
    rows = read_table(spark, folder, "documents").select(
        "doc_id", "text", F.coalesce(part.try_cast("long") % 16, F.lit(0)).cast("int").alias("old_shard")).withColumns(digest)
    placed = resharding.reshard(rows.drop("text"), "doc_id", "size", "old_shard", 16)
    files = f"{stage.folder}/shards"
    affected = resharding.rewrite_affected(rows, placed, "doc_id", "size", "old_shard", 16, files)
    now = rows.filter(~F.col("old_shard").isin(affected)).withColumn("shard", F.col("old_shard"))
    if affected:
        now = now.unionByName(spark.read.schema(now.schema).parquet(files).withColumns(digest))
    now = result.write(resharding.in_blocks(now.drop("text"), rows.drop("text").columns, "doc_id"), "digest")
    stage.clear()
    return resharding.with_slots(now, "shard").select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"), "old_shard")


BLOCK_BYTES = 32 << 20


def document_likelihood(spark: SparkSession, folder: str) -> DataFrame:
    """The log probability of every document under a model by partial matching
    and under word frequencies, both learnt without the held-out tenth."""
    documents = read_table(spark, folder, "documents")
    mean = documents.agg(F.avg(F.octet_length("text"))).first()[0] or 0
    rows = max(1, int(BLOCK_BYTES / (mean + 1)))
    held_out = line_quality.fold("doc_id", 10) == 0
    blocks = documents.select(F.struct("doc_id", held_out.alias("held_out")).alias("id"), "text", (~held_out).alias("training"),
                              F.xxhash64("_metadata.file_path", F.floor(F.col("_metadata.row_index") / rows)).alias("block"))
    return matching_model.scores(blocks, "id").select("id.*", "n_tokens", "n_known", "train_tokens", "base_score", "score")


def web_page_text(spark: SparkSession, folder: str) -> DataFrame:
    """The visible text of every page."""
    return page_text.page_texts(read_table(spark, folder, "pages").select("page_id", "url", "html"))


def document_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Words and word pieces of every document."""
    return token_counts.token_counts(read_table(spark, folder, "documents"), word_ids.tokenizer_file("piece_bpe_32k.model"))


def token_id_files(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as token ids in directly addressable files: each one's place in
    the corpus and the checksum of the ids that its file gives back."""
    stage, result = Stage(spark), Stage(spark)
    files = f"{stage.folder}/tokens"
    directory = token_files.write_tokens(read_table(spark, folder, "documents"), files, word_ids.tokenizer_file())
    read = token_files.read_tokens(directory, files)
    digest = result.write(read.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")), "digest")
    stage.clear()
    return digest


def tokenizer_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """How a byte-level and a word-piece tokenizer cut every document: common
    groups of tokens, and how usual the linked tokens are in the whole corpus."""
    return alignment.agreement(read_table(spark, folder, "documents"), word_ids.tokenizer_file("byte_bpe_50k.json"),
                               word_ids.tokenizer_file("piece_bpe_32k.model"))


def documents_for_items(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best documents for each benchmark item, by weighted common terms."""
    return ranked_search.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
