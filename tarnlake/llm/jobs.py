"""Jobs over the text, page and vector tables of a folder, ready to run.

Each takes a session and the folder that holds the tables as
``<name>.parquet`` and returns a row per row of its table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarnlake.llm import exact_copies, html_text, mixing, neighbours, pieces, quality, secrets, simhash, toxicity, url_filter, vector_codes, warc
from tarnlake.session import configure, run_folder

#: Sites that a crawl takes or leaves by host and path.
SITE_RULES = [("org", "/", True), ("example.org", "/es/", False), ("example.org", "/en/1", False),
              ("com", "/fr/", True), ("com", "/de/", False)]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return configure(spark).read.parquet(f"{folder}/{name}.parquet")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document and whether it is good enough to keep."""
    documents = _table(spark, folder, "documents")
    return quality.judge(documents, quality.train_on(documents, _table(spark, folder, "labels")))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of each document and the group of near copies it belongs to."""
    return simhash.group_near_copies(_table(spark, folder, "documents"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds credentials."""
    return secrets.find_secrets(_table(spark, folder, "documents"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth one."""
    return neighbours.nearest(_table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0, 20)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether a crawl takes each page, by its address alone."""
    rules = [url_filter.site_rule(*rule) for rule in SITE_RULES]
    return url_filter.judge(_table(spark, folder, "pages"), rules + url_filter.WORD_RULES)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of each page, without what surrounds it."""
    return html_text.extract(_table(spark, folder, "pages"))


def piece_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Vocabulary ids of each document, checked by decoding them."""
    return pieces.encode_documents(_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def held_out() -> F.Column:
    """A fifth of the documents, by id, whose labels are never learned from."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is toxic, learned from the labels that are not held out."""
    documents, labels = _table(spark, folder, "documents"), _table(spark, folder, "labels")
    scored = toxicity.score(documents, toxicity.train_on(documents, labels.where(~held_out())))
    return scored.select("doc_id", held_out().alias("held_out"), "score", "predicted")


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of each document."""
    return mixing.mix_report(_table(spark, folder, "documents"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page written to web archives and read back from them."""
    archives = run_folder(spark, "archives")
    warc.write_archives(_table(spark, folder, "pages"), archives)
    return warc.read_archives(spark, archives).select(
        "page_id", F.col("length").alias("payload_bytes"), F.col("digest").alias("payload_digest"),
        F.col("kind").alias("record_type"), "refers_to")


def coded_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Each vector as four code numbers, with what the codes lose."""
    return vector_codes.compress(_table(spark, folder, "embeddings"))


def text_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of exact copies that each document belongs to, and which one of it stays."""
    return exact_copies.group_exact_copies(_table(spark, folder, "documents"))
