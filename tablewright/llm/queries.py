"""Corpus reports: each applies one operator to a full table in a data directory.

They return counts and digests, which are cheap to store and compare. For the underlying texts,
spans and ids, call the operators directly.
"""

import json
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    lit,
    sha2,
    size,
    transform,
    when,
    xxhash64,
)

from tablewright.llm.chosen_path import SimilarityOptions
from tablewright.llm.corpus import read_corpus_table, select_texts
from tablewright.llm.decontamination import find_contamination
from tablewright.llm.language_model import score_documents, train_language_model
from tablewright.llm.near_duplicates import cluster_near_duplicates
from tablewright.llm.packing import PackingRules, pack_documents
from tablewright.llm.quality import evaluate_quality
from tablewright.llm.repeats import remove_repeats
from tablewright.llm.secret_scan import PATTERN_KINDS, scan_secrets
from tablewright.llm.token_store import StoreOptions, read_tokens, write_tokens
from tablewright.llm.tokenizer import broadcast_encoder, token_count
from tablewright.llm.tool_calls import format_chats
from tablewright.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import resolve_output_dir


def near_duplicate_report(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Report each document's near-duplicate cluster and whether deduplication keeps it."""
    docs = read_corpus_table(spark, data_dir)
    return cluster_near_duplicates(docs, SimilarityOptions(shingle_words, threshold))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word, symbol and repetition counts and its quality rule violations.

    ``base_failed`` flags documents that are too short or too repetitive.
    """
    return evaluate_quality(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        expr("n_words < 20 OR 100 * n_repeat_words > 30 * n_words").alias(
            "base_failed"
        ),
        "kept",
        array_join("broken_rules", ",").alias("broken_rules"),
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. One of five folds is ``held_out`` from training."""
    docs = read_corpus_table(spark, data_dir)
    return score_toxicity(docs, train_toxicity_from_dir(docs, data_dir)).select(
        "doc_id",
        (_assign_fold(5) == 0).alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        size("passages").alias("n_passages"),
    )


def train_toxicity_from_dir(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Train on the labels in ``data_dir``, holding out one of five folds for evaluation."""
    labels = read_corpus_table(docs.sparkSession, data_dir, "labels")
    return train_toxicity(docs, labels.filter(_assign_fold(5) != 0))


def packing_report(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 2048,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Report the training sequence and offset assigned to each piece of each document.

    No sequence holds two members of the same :func:`near_duplicate_report` cluster. Rows with a
    null id or no words are not clustered there, so they fall back to exact text matching.
    """
    sizes = document_sizes(read_corpus_table(spark, data_dir), tokenizer_file)
    clusters = near_duplicate_report(spark, data_dir).filter("n_shingles > 0")
    joined = join_lookup(
        sizes, clusters[["doc_id", "component_id"]].distinct(), "doc_id", balanced=True
    )
    clustered = joined.withColumn("cluster", coalesce("component_id", "cluster"))
    return pack_documents(clustered, PackingRules(capacity))


def document_sizes(docs: DataFrame, tokenizer_file: str | None = None) -> DataFrame:
    """Build the packing input: token counts including one EOS token, with the text hash as cluster.

    A null or empty text counts only the EOS token and has a null cluster.
    """
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)
    return select_texts(docs, "source").select(
        "doc_id",
        "source",
        when(length("text") > 0, xxhash64("text")).alias("cluster"),
        (token_count(encoder) + 1).alias("n_tokens"),
    )


def repeat_report(
    spark: SparkSession, data_dir: str, min_bytes: int = 400, passage_words: int = 50
) -> DataFrame:
    """Report each document's bytes in long repeated substrings and a digest of the remaining text.

    ``n_passage_words`` counts the words in repeats of at least ``passage_words`` words, including
    repeats with too few bytes to be removed.
    """
    return remove_repeats(
        read_corpus_table(spark, data_dir), min_bytes, passage_words
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("remainder")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("remainder", 256).alias("kept_sha256"),
        expr("aggregate(passages, 0L, (n, p) -> n + p.end - p.start)").alias(
            "n_passage_words"
        ),
    )


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap benchmark passages, and the items it matches."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return find_contamination(read_corpus_table(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        size("hit_words").cast("long").alias("n_hit"),
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        "contaminated",
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secrets as ``kind:start:end``, with a count per pattern-based kind."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    def format_spans(secrets: Column) -> Column:
        spans = transform(
            secrets, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(spans, ",")

    return scan_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in PATTERN_KINDS
        ),
        sha2(format_spans(filter_by_kind(*PATTERN_KINDS)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
    )


def language_model_report(
    spark: SparkSession, data_dir: str, order: int = 4
) -> DataFrame:
    """Report each document's log10 probability. One of seven folds is ``held_out`` from training.

    ``score`` comes from the PPM model and ``base_score`` from the word unigram model.
    """
    docs = read_corpus_table(spark, data_dir)
    held_out = _assign_fold(7) == 2
    model = train_language_model(docs.filter(~held_out), order)
    return score_documents(docs, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        col("word_score").alias("base_score"),
        col("byte_score").alias("score"),
        "bits_per_symbol",
    )


def token_store_report(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    tokenizer_file: str | None = None,
) -> DataFrame:
    """Write all documents to a new token store, read them back and report a checksum for each."""
    store_dir = resolve_output_dir(spark, out_dir, data_dir)
    write_tokens(
        read_corpus_table(spark, data_dir), store_dir, StoreOptions(tokenizer_file)
    )
    stored_docs = read_tokens(spark, store_dir, as_bytes=True)
    return stored_docs.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def chat_report(spark: SparkSession, data_dir: str, tools_file: str) -> DataFrame:
    """Return each conversation message as canonical JSON, with tool calls linked and validated.

    ``tools_file`` holds a JSON object mapping each tool's name to the schema of its arguments.
    """
    tool_schemas = json.loads(Path(tools_file).read_text(encoding="utf-8"))
    return format_chats(
        read_corpus_table(spark, data_dir, "conversations"), tool_schemas
    )


def _assign_fold(n_folds: int) -> Column:
    return crc32(col("doc_id").cast("string")) % n_folds
