"""The operators of this package, each applied to its whole table.

Every function takes (spark, tables_dir) and reads ``<tables_dir>/<table>.parquet``.
The tokenizer files lie in the folder that TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from segmentry.llm import decontaminate, hamming, huffman, jaccard, linedup, maxent, packing, quality, secrets, urlfilter, warc
from segmentry.session import new_run_dir


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def word_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as Huffman-coded token files and read them back."""
    folder = new_run_dir(spark, "tokens")
    huffman.write_corpus(_table(spark, tables_dir, "documents"), word_tokenizer(), folder)
    return huffman.read_corpus(spark, folder)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the corpus into sequences of at most 2,048 tokens."""
    return packing.pack(_table(spark, tables_dir, "documents"), word_tokenizer())


def secret_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents, with how many are live and how many copied examples."""
    return secrets.find_secrets(_table(spark, tables_dir, "documents"), new_run_dir(spark, "secrets"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by the labels of four fifths of them."""
    documents = _table(spark, tables_dir, "documents").select("doc_id", "text")
    model = quality.train(documents, _table(spark, tables_dir, "labels"))
    return quality.score(documents, model).select(
        "doc_id", quality.held_out().alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def capture_histories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all pages to WARC archives and merge the archives' sorted captures into one index."""
    folder = new_run_dir(spark, "warc")
    warc.write_archives(_table(spark, tables_dir, "pages"), f"{folder}/archives")
    warc.read_captures(spark, f"{folder}/archives").write.parquet(f"{folder}/runs")
    return warc.merge_index(spark.read.parquet(f"{folder}/runs")).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key", "captured_at", "archive", "place")


def nearest_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten nearest embeddings by binary code, for every id divisible by 100."""
    folder = new_run_dir(spark, "codes")
    hamming.codes(_table(spark, tables_dir, "embeddings")).write.parquet(folder)
    table = spark.read.parquet(folder)
    return hamming.nearest(table, table.where("vec_id % 100 = 0"))


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents without the lines that an earlier one has, up to one word."""
    return linedup.drop_repeated_lines(_table(spark, tables_dir, "documents").select("doc_id", "text"), new_run_dir(spark, "lines"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark items in documents, one row for each item in a document."""
    found = decontaminate.find_leaks(_table(spark, tables_dir, "documents").select("doc_id", "text"), _table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", F.explode("leaks").alias("leak")).select("doc_id", "leak.*")


def text_probabilities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log probability of every document by a model of nine tenths of them."""
    documents, folder = _table(spark, tables_dir, "documents").select("doc_id", "text"), new_run_dir(spark, "model")
    model = maxent.train(documents.where(~maxent.held_out()), f"{folder}/counts")
    return maxent.score(documents, model, spark.read.parquet(f"{folder}/counts"), f"{folder}/scores")


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The class of near duplicates of every document, and how many documents it is linked to."""
    return jaccard.near_duplicates(_table(spark, tables_dir, "documents"), new_run_dir(spark, "near")).select("doc_id", "class_id", "n_links")


#: Sites to block or to allow whatever else they contain.
SITES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}
#: Words by which gambling, sham medicine, adult, advertising and spam sites name themselves.
JUNK = {f"^{word}^": "block" for word in (
    "casino", "poker", "betting", "bets", "jackpot", "slots", "pills", "viagra", "porn", "xxx", "adult", "ads", "adserver", "spam")}


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages to block and which to allow by their address."""
    return urlfilter.judge(_table(spark, tables_dir, "pages"), SITES, JUNK)
