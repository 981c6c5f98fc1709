"""Jobs over a folder of tables: each reads its whole table and applies one operator."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelrank.llm import alignment, extraction, fingerprints, line_dedup, mixing, packing, quality, repeats, simhash, token_counts, token_files, toxicity, url_filter
from reelrank.llm.common import qualified, word_count
from reelrank.session import cut_lineage, shared_dir

#: Hosts and paths that a crawl may use (true) or not.
URL_RULES = {"net/": False, "example.net/en/": True, "example.com/de/": False, "org/fr/": True}


def _documents(spark: SparkSession, base: str) -> DataFrame:
    return spark.read.parquet(f"{base}/documents.parquet")


def _tokenizer(path: str | None, name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file: ``path``, or ``name`` in the folder TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], name)


def pack_documents(spark: SparkSession, base: str) -> DataFrame:
    """Place every document, in pieces of up to 2,048 words, in training sequences, near
    duplicates in different ones."""
    docs = _documents(spark, base)
    groups = (simhash.near_duplicates(docs).groupBy(F.col("doc_id").alias("_id"))
              .agg(F.min(F.coalesce("component_id", F.xxhash64("fingerprint"))).alias("near_group")))
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("n_words"))
    grouped = cut_lineage(sizes.join(groups, F.col("doc_id").eqNullSafe(F.col("_id"))).drop("_id"))
    return packing.pack(grouped, length=F.col("n_words"), cluster=F.col("near_group"))


def count_document_pieces(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Greedy word-piece count of every document."""
    return token_counts.count_pieces(_documents(spark, base), _tokenizer(tokenizer))


def document_token_files(spark: SparkSession, base: str, tokenizer: str | None = None) -> DataFrame:
    """Write every document's token ids to Arrow files and list what the files hold."""
    out = qualified(spark, shared_dir(spark, "token-files", uuid.uuid4().hex))
    return token_files.read_token_files(
        spark, token_files.write_token_files(_documents(spark, base), out, _tokenizer(tokenizer)))


def mix_documents(spark: SparkSession, base: str) -> DataFrame:
    """How often a mix with fixed source weights takes each document."""
    return mixing.mix_report(_documents(spark, base))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    return quality.quality_report(_documents(spark, base))


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(_documents(spark, base))


def dedup_document_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every document without the lines that repeat an earlier one."""
    return line_dedup.dedup_lines(_documents(spark, base)).select("doc_id", "n_lines_dropped", "text")


def document_fingerprints(spark: SparkSession, base: str) -> DataFrame:
    """Weighted-sampling fingerprints of every document and of an edited version of it."""
    return fingerprints.edited_fingerprints(_documents(spark, base))


def page_articles(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return extraction.extract_articles(spark.read.parquet(f"{base}/pages.parquet"))


def document_toxicity(spark: SparkSession, base: str) -> DataFrame:
    """Toxicity score of every document, learned from the label table."""
    return toxicity.score_texts(_documents(spark, base), spark.read.parquet(f"{base}/labels.parquet"))


def document_token_alignment(spark: SparkSession, base: str, byte_tokenizer: str | None = None,
                             piece_tokenizer: str | None = None) -> DataFrame:
    """How the tokens of a byte-level and of a piece tokenizer lie over each other in every document."""
    with open(_tokenizer(byte_tokenizer), encoding="utf-8") as bytes_, open(_tokenizer(piece_tokenizer, "piece_bpe_32k.model"), "rb") as pieces:
        return alignment.align_tokens(_documents(spark, base), bytes_.read(), pieces.read())


def document_repeats(spark: SparkSession, base: str) -> DataFrame:
    """Periodic runs of words in every document, with every tenth document made to repeat itself."""
    return repeats.find_repeats(_documents(spark, base), loop=True)


def page_verdicts(spark: SparkSession, base: str, rules: dict[str, bool] = URL_RULES) -> DataFrame:
    """Whether the address rules allow or block every web page."""
    table = spark.createDataFrame(list(rules.items()), "rule string, allow boolean")
    return url_filter.judge_urls(spark.read.parquet(f"{base}/pages.parquet"), table)
