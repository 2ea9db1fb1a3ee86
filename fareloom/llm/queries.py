"""Queries that run each corpus operator on a directory of tables, with the signature ``(spark, data_dir)``.

The directory contains ``<name>.parquet`` for ``documents`` (doc_id, text, lang, source, n_chars), ``labels``
(doc_id, quality), ``benchmark`` (item_id, text) and ``pages`` (page_id, url, html). The 20% of documents
that a query marks as ``held_out`` are excluded from training, so they can be used for unbiased evaluation.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareloom.llm.columns import in_fold
from fareloom.llm.decontamination import find_overlap
from fareloom.llm.html_extraction import train_text_extractor
from fareloom.llm.language_id import train_language_identifier
from fareloom.llm.language_model import train_language_model
from fareloom.llm.packing import pack_pieces, tokenize_pieces, with_checksums
from fareloom.llm.pseudonyms import pseudonymize
from fareloom.llm.quality_classifier import QualityClassifier, train_quality_classifier
from fareloom.llm.quality_rules import apply_quality_rules
from fareloom.llm.simhash import near_duplicate_groups
from fareloom.llm.warc import read_archives, resolve_revisits, write_archives
from fareloom.sources.files import StoragePath
from fareloom.sources.scratch import create_scratch_folder

log = logging.getLogger(__name__)

CLASSIFIER_FOLD, LANGUAGE_MODEL_FOLD = 0, 1
SECRET_CONF_KEY = "spark.fareloom.pseudonyms.secret"
# This key is public and provides no protection. It is only for trying the queries on sample data.
DEMO_KEY = "demonstration"
TASK_BYTES = 2 * 1024 * 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_texts(
    spark: SparkSession, data_dir: str, name: str, *columns: str
) -> DataFrame:
    """Read the given columns of a text table.

    Text processing is expensive per byte, so tables too small to be split on read are repartitioned.
    """
    df = read_table(spark, data_dir, name).select(*columns)
    n_partitions = StoragePath(spark, f"{data_dir}/{name}.parquet").size() // TASK_BYTES
    return (
        df.repartition(n_partitions)
        if 1 < n_partitions <= spark.sparkContext.defaultParallelism
        else df
    )


def get_pseudonym_key(spark: SparkSession) -> str:
    key = spark.conf.get(SECRET_CONF_KEY, DEMO_KEY)
    if key == DEMO_KEY:
        log.warning(
            "%s is not set, so anyone can reverse these pseudonyms", SECRET_CONF_KEY
        )
    return key


def fit_quality_classifier(spark: SparkSession, data_dir: str) -> QualityClassifier:
    labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold("doc_id", CLASSIFIER_FOLD)
    )
    return train_quality_classifier(
        read_texts(spark, data_dir, "documents", "doc_id", "text"), labels
    )


def build_packing_layout(docs: DataFrame) -> DataFrame:
    """Return the packed position of each document chunk, with a checksum in place of its token ids."""
    return pack_pieces(with_checksums(tokenize_pieces(docs)).drop("ids"))


def extract_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main content, removing markup, menus, adverts and comments."""
    pages = read_texts(spark, data_dir, "pages", "page_id", "url", "html")
    extracted = train_text_extractor(pages).extract(pages)
    return extracted.select(
        "page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars")
    )


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages to WARC files, read them back and return each page's record metadata."""
    path = (create_scratch_folder(spark, "archives") / "pages").path
    write_archives(read_texts(spark, data_dir, "pages", "page_id", "url", "html"), path)
    read_error = F.raise_error(F.concat_ws(": ", "file", "problem"))
    records = read_archives(spark, path).select(
        "record_id",
        "record_type",
        "refers_to",
        F.col("page_id").cast("bigint"),
        F.when(F.col("problem").isNull(), F.length("payload"))
        .otherwise(read_error)
        .cast("bigint")
        .alias("payload_bytes"),
        "payload_digest",
    )
    return resolve_revisits(
        records, ["page_id", "payload_bytes", "payload_digest"]
    ).select(
        "page_id",
        "original.payload_bytes",
        "original.payload_digest",
        "record_type",
        F.when(F.col("record_type") == "revisit", F.col("original.page_id")).alias(
            "refers_to"
        ),
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 4,096-token sequences and return each chunk's position."""
    return build_packing_layout(
        read_texts(spark, data_dir, "documents", "doc_id", "text")
    )


def score_fluency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model of the corpus and its unigram baseline."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text")
    held_out = in_fold("doc_id", LANGUAGE_MODEL_FOLD)
    model = train_language_model(docs.filter(~held_out))
    train_tokens = F.lit(model.train_tokens).cast("bigint").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and hash the matching item ids."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text")
    return find_overlap(docs, read_table(spark, data_dir, "benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate group."""
    groups = near_duplicate_groups(
        read_texts(spark, data_dir, "documents", "doc_id", "text")
    )
    return groups.select(
        "doc_id",
        F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        "component_id",
    )


def identify_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using only its text."""
    docs = read_texts(spark, data_dir, "documents", "doc_id", "text", "lang")
    held_out = in_fold("doc_id", CLASSIFIER_FOLD)
    predictions = train_language_identifier(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def check_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether enough text remains after per-source boilerplate removal."""
    results = apply_quality_rules(
        read_texts(spark, data_dir, "documents", "doc_id", "text", "source")
    )
    metric_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return results.select(
        "doc_id", *metric_columns, "base_failed", "kept", "n_removed_lines", "depleted"
    )


def pseudonymize_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pseudonymize the PII in each document, using the secret configured under ``SECRET_CONF_KEY``."""
    pseudonymized = pseudonymize(
        read_texts(spark, data_dir, "documents", "doc_id", "text"),
        get_pseudonym_key(spark),
    )
    kinds = F.array_join(F.sort_array(F.array_distinct("pseudonyms.kind")), ",").alias(
        "kinds"
    )
    return pseudonymized.select(
        "doc_id", "text", F.size("pseudonyms").cast("bigint").alias("n_replaced"), kinds
    )


def classify_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability of being labelled good and whether it meets the threshold."""
    scored = fit_quality_classifier(spark, data_dir).score(
        read_texts(spark, data_dir, "documents", "doc_id", "text")
    )
    return scored.select(
        "doc_id",
        in_fold("doc_id", CLASSIFIER_FOLD).alias("held_out"),
        "score",
        "predicted",
    )
