"""One function per operator that applies it to its table in a folder of Parquet tables."""

from __future__ import annotations

import hashlib
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.decontamination import benchmark_passages
from quarry.llm.html_extraction import extract_main_text
from quarry.llm.license_scan import find_licenses
from quarry.llm.masked_scoring import score_documents
from quarry.llm.middle_filling import digest_pieces, fill_in_middle
from quarry.llm.quality_rules import judge_documents
from quarry.llm.secret_scan import ACCESS, ASSIGN, ENTROPY, HEX, find_secrets
from quarry.llm.sequence_packing import pack_documents
from quarry.llm.simhash_dedup import near_duplicate_groups
from quarry.llm.source_mixing import mix_sources
from quarry.llm.substring_dedup import remove_repeated_passages
from quarry.llm.vector_codes import encode_vectors, train_codebooks
from quarry.llm.warc_bundles import read_bundles, write_bundles
from quarry.session import cut_lineage, require_checkpoint_dir
from quarry.sources.tables import read_table


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document once passages of 35 repeated words are removed."""
    kept = remove_repeated_passages(read_table(spark, tables_dir, "documents"), min_words=35)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"), "factors")


def simhash_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate group of every document: three-word shingles, up to three differing bits."""
    groups = near_duplicate_groups(read_table(spark, tables_dir, "documents"), shingle_words=3, max_distance=3)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents contain ten consecutive words of a benchmark item, and of which items."""
    found = benchmark_passages(
        read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"), window_words=10
    )
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The quality counts of every document, whether the rules keep it, and its text without repeated lines."""
    judged = judge_documents(read_table(spark, tables_dir, "documents"))
    counts = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return judged.select("doc_id", *counts, "base_failed", "kept", "n_boilerplate_words", F.sha2("text", 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The licences that every document names, and where the base phrases stand."""
    found = find_licenses(read_table(spark, tables_dir, "documents"))
    base, detected = F.col("base"), F.col("detections")
    joined = lambda labels: F.array_join(F.array_sort(F.array_distinct(labels)), ",")
    return found.select(
        "doc_id",
        "n_words",
        F.size(base).cast("long").alias("n_base"),
        F.array_min(base["start"]).alias("first_word"),
        F.array_max(base["start"]).alias("last_word"),
        joined(base["label"]).alias("base_labels"),
        joined(F.concat(base["label"], detected["label"])).alias("labels"),
        "score",
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every document holds credentials, by kind and place."""
    found = find_secrets(read_table(spark, tables_dir, "documents"))
    of_kind = lambda kind: F.filter("spans", lambda s: s["kind"] == kind)
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    return found.select(
        "doc_id",
        *(F.size(of_kind(kind)).cast("long").alias(f"n_{kind}") for kind in (ASSIGN, ACCESS, HEX)),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] != ENTROPY)), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = read_table(spark, tables_dir, "pages")
    found = extract_main_text(pages.select(F.struct("page_id", "url").alias("page"), "html"), id_column="page")
    return found.select("page.page_id", "page.url", "text", F.length("text").cast("long").alias("n_chars"))


def archived_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What the archives of all web pages hold, read back from the files."""
    pages = read_table(spark, tables_dir, "pages")
    folder = f"{require_checkpoint_dir(spark).rstrip('/')}/archives/{uuid.uuid4().hex}"
    write_bundles(pages, folder)
    id_type = pages.schema["page_id"].dataType
    return read_bundles(spark, folder).select(
        F.col("page_id").cast(id_type),
        "payload_bytes",
        "payload_digest",
        "record_type",
        F.col("refers_to").cast(id_type),
    )


def _tokenizer(folder: str | None) -> str:
    """The public tokenizer in ``folder``, by default the one that the environment variable ``TOKENIZER_DIR`` names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def language_model_scores(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """How likely every document is under a masked language model of the whole corpus, token by token."""
    return score_documents(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir))


def source_mixture(spark: SparkSession, tables_dir: str) -> DataFrame:
    """In which passes and blocks of an even training mixture every document stands."""
    mixed = mix_sources(read_table(spark, tables_dir, "documents"))
    return mixed.select("doc_id", "source", "mix_weight", "mix_words", "mix_pass", "mix_block", "mix_order")


def training_sequences(spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every part of every document stands in training sequences of 1,024 tokens."""
    packed = pack_documents(read_table(spark, tables_dir, "documents"), _tokenizer(tokenizer_dir), window=1024)
    return packed.select(
        "doc_id",
        "start",
        (F.octet_length("ids") / 4).cast("long").alias("length"),
        F.crc32("ids").alias("ids_crc32"),
        F.col("document_ids").alias("doc_tokens"),
        "sequence_id",
        "offset",
    )


def middle_filling_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The form of every document as a text for filling in the middle, and digests of it and of the restored original."""
    found = digest_pieces(fill_in_middle(read_table(spark, tables_dir, "documents")))
    return found.select(
        "doc_id",
        F.col("document.n_lines").alias("n"),
        "document.form",
        "document.prefix_chars",
        "document.middle_chars",
        "output_sha256",
        "restored_sha256",
    )


def vector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 16-byte code of every embedding, its error, and that of all embeddings with its label."""
    vectors = read_table(spark, tables_dir, "embeddings")
    codebooks = train_codebooks(vectors)
    listed = ",".join(str(x) for entries in codebooks for x in entries.ravel().tolist())
    rows = vectors.select(F.struct("vec_id", "label").alias("row"), "embedding")
    coded = cut_lineage(encode_vectors(rows, codebooks, id_column="row").select("row.*", "code", "error"))
    by_label = coded.groupBy(F.col("label").alias("same")).agg(F.try_sum("error").alias("label_error"))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("same"))).select(
        "vec_id",
        F.lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        F.lit(hashlib.sha256(listed.encode()).hexdigest()).alias("codebooks_sha256"),
    )
