"""One function per corpus job, ``(spark, folder of tables) -> DataFrame``.

The folder holds ``documents``, ``labels``, ``pages`` and ``embeddings`` as
Parquet tables.  Every job works on its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicflow.llm import main_text, mixing, packing, passage_dedup, quality_rules, secret_scan, simhash, toxicity, url_reputation, vector_search, web_archive
from civicflow.llm.staging import stage
from civicflow.session import new_workspace
from civicflow.sources.tables import read_table

URL_RULES = (
    url_reputation.Rule("allow", "org", "/"),
    url_reputation.Rule("block", "example.org", "/es/"),
    url_reputation.Rule("block", "example.org", "/en/1"),
    url_reputation.Rule("allow", "com", "/fr/"),
    url_reputation.Rule("block", "com", "/de/"),
)


def mixed_sources(spark: SparkSession, root: str) -> DataFrame:
    """How many words of each document a mix of sources at weights 1, 2, 3 takes."""
    sizes = stage(mixing.document_sizes(read_table(spark, root, "documents")), "mix-sizes")
    return mixing.mix(sizes, mixing.source_targets(sizes)).select("doc_id", "size", "source_size", "target", "taken", "source")


def quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts per document and whether the fixed and the learned quality rules keep it."""
    return quality_rules.judge_documents(read_table(spark, root, "documents"), read_table(spark, root, "labels"))


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Allow or block every page's URL by rules, then by its host's record of pages with text of labelled documents."""
    pages, docs = read_table(spark, root, "pages"), read_table(spark, root, "documents")
    labels = read_table(spark, root, "labels").select("doc_id", ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_reputation.judge_urls(pages.select("page_id", "url"), url_reputation.outcomes_by_text(pages, docs, labels), URL_RULES)


def removed_passages(spark: SparkSession, root: str) -> DataFrame:
    """Per document, how many words lie in passages of 50 words that an earlier document holds."""
    return passage_dedup.remove_repeated_passages(read_table(spark, root, "documents"), with_text=False)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint of each document and the group of near duplicates it belongs to."""
    groups = simhash.near_duplicates(read_table(spark, root, "documents"))
    fingerprint = F.lpad(F.lower(F.hex("code")), 16, "0")
    return groups.select("doc_id", fingerprint.alias("fingerprint"), "component_id")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The five vectors of highest inner product for every fiftieth vector, over all vectors."""
    vectors = read_table(spark, root, "embeddings").select("vec_id", vector_search.quantized(F.col("embedding")).alias("weights"))
    return vector_search.top_k(vectors, F.col("vec_id") % 50 == 0)


def archived_pages(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to web archives that hold equal payloads once, and list what they hold."""
    path = new_workspace(spark, "web-archives")
    web_archive.write_archives(read_table(spark, root, "pages").select("page_id", "url", "html"), path)
    records = web_archive.read_archives(spark, path)
    return records.select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Where each piece of every tokenised document goes in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, root, "documents"))


def page_texts(spark: SparkSession, root: str) -> DataFrame:
    """The article text of every web page, without the host's page furniture."""
    texts = main_text.extract_main_text(read_table(spark, root, "pages").select("page_id", "url", "html"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """Chance that each document is toxic, learned without a fixed quarter of the documents."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2, F.lit(False))
    labels = read_table(spark, root, "labels").where(~held_out)
    scores = toxicity.score_documents(read_table(spark, root, "documents"), labels)
    predicted = (F.col("score") >= 0.3).cast("int")
    return scores.select("doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted"), "passages")


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Where each document holds credentials, with a digest of those that fixed patterns find."""
    rows, secrets = secret_scan.find_secrets(read_table(spark, root, "documents"))
    spans = secret_scan.list_spans(rows, secrets)
    return spans.select("doc_id", "n_assign", "n_access", "n_hex", F.sha2("base_spans", 256).alias("base_sha256"), "spans")
