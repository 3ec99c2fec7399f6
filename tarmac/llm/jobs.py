"""The text operators applied to the corpus tables of a folder, one function of (spark, folder) each."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm import (bpe, decontaminate, jaccard, language, packing, phrases, pii, quality, resampling, toxicity, urls,
                        warc, wrappers)
from tarmac.session import new_work_dir

ARCHIVE_DATE = "2026-06-01T00:00:00Z"
SEQUENCE_TOKENS = 1024
END_TOKEN = 2


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from the labelled ones outside the test fold."""
    docs = table(spark, folder, "documents")
    lexicon = toxicity.learn(docs, table(spark, folder, "labels").where(~language.held_out()))
    return (toxicity.toxicity(docs, lexicon)
            .select("doc_id", language.held_out().alias("held_out"), "score", "predicted", F.size("passages").cast("long").alias("n_passages")))


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that every document belongs to."""
    return jaccard.near_duplicates(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Surface counts and quality verdict of every document; the trusted ones are those labelled as good."""
    docs = table(spark, folder, "documents")
    ratio = quality.ratios(docs, table(spark, folder, "labels").where("quality = 1"))
    report = quality.quality(docs, ratio)
    return report.select(*[c for c in report.columns if c != "score"], "score")


def document_language(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document, learned from the rows outside the test fold."""
    docs = table(spark, folder, "documents")
    learned = language.profiles(docs.where(~language.held_out()))
    return language.identify(docs, learned).select("doc_id", language.held_out().alias("held_out"), "lang_pred", "score")


def document_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages of ten words found in every document."""
    report = decontaminate.contamination(table(spark, folder, "documents"), decontaminate.automata(table(spark, folder, "benchmark")))
    return report.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                         F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Spans of personal data, and of the terms that disclose it, in every document."""
    docs = table(spark, folder, "documents")
    found = pii.personal_data(docs, pii.disclosing_terms(docs))

    def listed(kind: str) -> Column:
        return F.transform(kind, lambda s: F.concat_ws(":", F.lit(kind), s[0], s[1]))

    base = F.concat(*map(listed, pii.KINDS))
    return found.select("doc_id", *(F.size(k).cast("long").alias(f"n_{k}") for k in pii.KINDS),
                        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"), F.array_join(F.concat(base, listed(pii.TERM)), ",").alias("spans"))


def _tokenizer() -> str:
    """The byte-level BPE file of 50k tokens in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def document_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Token count and digests of every document, encoded and decoded again.

    ``tokenizer`` is a byte-level BPE file, by default the 50k vocabulary in the folder ``TOKENIZER_DIR`` names.
    """
    tokenizer = tokenizer or _tokenizer()
    both = bpe.round_trip(table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    return both.select("doc_id", F.expr("octet_length(tokens) div 4").alias("n_tokens"), F.sha2("tokens", 256).alias("ids_sha256"),
                       F.sha2("text", 256).alias("decoded_sha256"))


# Longest rule first wins; a host stands for itself and all its subdomains, a path for all that begin with it.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def page_url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Host, path and verdict of every page's URL."""
    return urls.judge(table(spark, folder, "pages"), spark.createDataFrame(URL_RULES, "host string, path string, verdict string"))


def page_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write every page to WARC archives and read them back."""
    path = new_work_dir(spark, "warc")
    warc.write_archive(table(spark, folder, "pages"), path, ARCHIVE_DATE)
    return warc.read_archive(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url")


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """The article's text of every page."""
    pages = table(spark, folder, "pages")
    return wrappers.extract(pages, wrappers.infer_wrappers(pages)).withColumn("n_chars", F.length("text").cast("long"))


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language."""
    return phrases.collocations(table(spark, folder, "documents"))


def document_packing(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Place of every piece of every document in training sequences of 1024 tokens; ``tokenizer`` as in ``document_tokens``."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    pieces = packing.token_pieces(docs, tokenizer or _tokenizer(), SEQUENCE_TOKENS, END_TOKEN)
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"))
    return packing.pack(digests, SEQUENCE_TOKENS)


def document_resampling(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted draw of a quarter of the documents, likelier the more they read like the benchmark."""
    drawn = resampling.resample(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
