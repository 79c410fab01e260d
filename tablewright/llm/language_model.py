"""Score documents with a byte-level PPM model pretrained on a full corpus.

A word unigram model with add-one smoothing is trained and applied in the same passes as a baseline.

The model is an unpruned count table of any size. For scoring, its most frequent entries are
broadcast, so nearly all bytes and words are scored map-side. The remaining keys are joined to the
full table, so the broadcast size affects performance but never the scores.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    expr,
    floor,
    isnull,
    lit,
    log10,
    log2,
    monotonically_increasing_id,
    pmod,
    shiftright,
)

from tablewright.llm import arrays, ppm
from tablewright.llm.corpus import (
    map_texts,
    rebatch_by_text_size,
    select_texts,
    flatten_result,
)
from tablewright.llm.ppm import Counts
from tablewright.llm.words import Words
from tablewright.operators.joins import join_lookup
from tablewright.sources.scratch import stage, temporary_staging

# Maximum number of entries to broadcast, applied separately to words and n-grams.
BROADCAST_ENTRIES = 1_000_000

# A task flushes its partial counts once they exceed this many entries.
_TASK_ENTRIES = 1 << 20

# Key of the end-of-text token. The keys of real words are 64-bit hashes.
_END_WORD = 0

_FIELDS = (
    "n_tokens long, word_score double, rare_words array<long>,"
    " n_symbols long, byte_score double, rare_grams array<long>"
)


@dataclass(frozen=True)
class LanguageModel:
    """A model backed by corpus ``counts`` (``is_word``, ``key``, ``n``). Save that table to reuse it."""

    counts: DataFrame
    order: int

    @property
    def train_tokens(self) -> int:
        """Number of words in the training corpus, including one end-of-text token per text."""
        return sum(bucket.total for bucket in self._bands if bucket.is_word)

    def entries(self, is_word: bool) -> int:
        """Return the number of distinct words or n-grams."""
        return sum(
            bucket.entries for bucket in self._bands if bucket.is_word == is_word
        )

    def frequent(self, is_word: bool) -> DataFrame:
        """Return up to ``BROADCAST_ENTRIES`` of the most frequent words or n-grams."""
        entries_df = self.counts.where(col("is_word") == is_word)
        num_entries = 0
        for bucket in (bucket for bucket in self._bands if bucket.is_word == is_word):
            num_entries += bucket.entries
            if num_entries > BROADCAST_ENTRIES:
                return entries_df.where(col("n") > bucket.most)
        return entries_df

    def word_scores(self, words: DataFrame) -> DataFrame:
        """Return ``key`` and log10 ``score`` for the given word counts."""
        return words.select(
            "key", (log10(col("n") + 1) + self.unknown_score).alias("score")
        )

    @property
    def unknown_score(self) -> float:
        """The log10 probability of an out-of-vocabulary word."""
        return -math.log10(self.train_tokens + self.entries(True) + 1)

    def gram_scores(self, ngrams: DataFrame) -> DataFrame:
        """Return ``key`` and log10 ``score`` for any distinct n-grams, computed per trie branch."""
        pair_counts_bc, order = self._trunk, self.order

        def score_group(rows: pa.Table) -> pa.Table:
            keys = rows["key"].to_numpy()
            counts = rows["n"].to_numpy()
            query_keys = np.sort(keys[counts == 0])
            is_model_entry = counts > 0
            branch_counts = Counts(keys[is_model_entry], counts[is_model_entry])
            scores = ppm.log10_probabilities(
                query_keys, branch_counts, pair_counts_bc.value, order
            )
            return pa.table({"key": query_keys, "score": scores})

        parallelism = ngrams.sparkSession.sparkContext.defaultParallelism
        num_groups = max(4 * parallelism, 16 * self.entries(False) // _TASK_ENTRIES)
        branch_key = shiftright("key", ppm.SYMBOL_BITS).bitwiseAND(
            ppm.symbol_mask(ppm.BRANCH_ORDER)
        )
        return (
            self.counts.where("NOT is_word")
            .select("key", "n")
            .union(ngrams.select("key", lit(0)))
            .withColumn("branches", pmod(F.hash(branch_key), lit(num_groups)))
            .groupBy("branches")
            .applyInArrow(score_group, "key long, score double")
        )

    @cached_property
    def _bands(self) -> list:
        """Log-scale histogram of the counts, in descending order of count."""
        histogram = self.counts.groupBy("is_word", floor(8 * log2("n"))).agg(
            count("*").alias("entries"),
            F.sum("n").alias("total"),
            F.max("n").alias("most"),
        )
        return sorted(histogram.collect(), key=lambda bucket: -bucket.most)

    @cached_property
    def _trunk(self) -> Broadcast:
        """Broadcast counts of symbol pairs, with at most 257 ** 2 entries."""
        pair_key = col("key").bitwiseAND(ppm.symbol_mask(ppm.BRANCH_ORDER))
        pairs = (
            self.counts.where("NOT is_word").groupBy(pair_key).agg(F.sum("n")).toArrow()
        )
        pair_counts = Counts.total(*(column.to_numpy() for column in pairs.columns))
        return self.counts.sparkSession.sparkContext.broadcast(pair_counts)


def train_language_model(docs: DataFrame, order: int = 4) -> LanguageModel:
    """Train a model by counting all words and all byte n-grams with ``order`` bytes of context.

    A-Z is lowercased, and words are split on ASCII whitespace. Every text, even if empty or null,
    is terminated by an end-of-text token and an end symbol. Duplicate rows are counted each time.
    """
    if not 1 <= order <= ppm.MAX_ORDER:
        raise ValueError(f"The order must be from 1 to {ppm.MAX_ORDER}")

    def count_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = _KeyCounter(is_word=True), _KeyCounter(is_word=False)
        for batch in rebatch_by_text_size(batches):
            for counter, (keys, _) in zip(
                counters, _extract_keys(batch["text"], order)
            ):
                yield from counter.add(keys)
        yield from (counter.flush() for counter in counters)

    texts = select_texts(docs).select("text")
    partial_counts = texts.mapInArrow(count_keys, "is_word boolean, key long, n long")
    counts = partial_counts.groupBy("is_word", "key").agg(F.sum("n").alias("n"))
    return LanguageModel(stage(counts), order)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return each row's ``doc_id``, the log10 probability of its full text, and related metrics.

    ``byte_score`` and ``bits_per_symbol`` come from the PPM model, and ``word_score`` from the
    unigram model. ``n_known`` is how many of the ``n_tokens`` are in the vocabulary. A null or empty
    text is scored on its end-of-text marker alone. Rows are scored independently, even with null or
    duplicate ids. Other columns are ignored, and an empty input returns no rows. An empty model
    assigns equal probability to all bytes.
    """
    with temporary_staging() as stage_result:
        partial_scores = stage(_score_frequent_keys(select_texts(docs), model))
        words = partial_scores.select("row", explode("rare_words").alias("key"))
        ngrams = partial_scores.select("row", explode("rare_grams").alias("key"))
        word_scores = model.word_scores(model.counts.where("is_word"))
        ngram_scores = stage(model.gram_scores(ngrams.select("key").distinct()))
        rare_words = join_lookup(words, word_scores, "key", row_id="row").groupBy("row")
        rare_ngrams = join_lookup(ngrams, ngram_scores, "key", row_id="row").groupBy(
            "row"
        )
        word_sums = rare_words.agg(
            count_if(isnull("score")).alias("unknown"),
            F.sum(coalesce("score", lit(model.unknown_score))).alias("rare_word_score"),
        )
        ngram_sums = rare_ngrams.agg(F.sum("score").alias("rare_byte_score"))
        scores = (
            partial_scores.join(word_sums, "row", "left")
            .join(ngram_sums, "row", "left")
            .selectExpr(
                "doc_id",
                "n_tokens",
                "n_tokens - coalesce(unknown, 0) AS n_known",
                "word_score + coalesce(rare_word_score, 0) AS word_score",
                "n_symbols",
                "byte_score + coalesce(rare_byte_score, 0) AS byte_score",
            )
        )
        bits_per_symbol = expr("-byte_score / log10(2) / n_symbols")
        return stage_result(scores.withColumn("bits_per_symbol", bits_per_symbol))


def _score_frequent_keys(texts: DataFrame, model: LanguageModel) -> DataFrame:
    """Sum each text's scores for the broadcast keys, list its other keys, and add a unique ``row`` id."""
    score_dfs = model.word_scores(model.frequent(True)), model.gram_scores(
        model.frequent(False)
    )
    arrow_tables = (df.toArrow() for df in score_dfs)
    lookups = [
        (pd.Index(t["key"].to_numpy()), np.append(t["score"], 0.0))
        for t in arrow_tables
    ]
    lookups_bc = texts.sparkSession.sparkContext.broadcast(lookups)
    order = model.order

    def score_chunk(chunk: pa.Array) -> list:
        columns = []
        for (keys, offsets), (key_index, scores) in zip(
            _extract_keys(chunk, order), lookups_bc.value
        ):
            score_indices = key_index.get_indexer(keys)
            rare_positions = np.flatnonzero(score_indices < 0)
            rare_keys = arrays.list_array(
                keys[rare_positions], np.searchsorted(rare_positions, offsets)
            )
            columns += (
                np.diff(offsets),
                arrays.row_sums(scores[score_indices], offsets),
                rare_keys,
            )
        return columns

    partial_scores = flatten_result(texts, map_texts(score_chunk, _FIELDS))
    return partial_scores.withColumn("row", monotonically_increasing_id())


def _extract_keys(
    texts: pa.Array, order: int
) -> tuple[tuple[np.ndarray, np.ndarray], ...]:
    """Return ``(keys, offsets)`` for the texts' words and for their byte n-grams."""
    words = Words(texts)
    keys = np.insert(words.hashes().view(np.int64), words.offsets[1:], _END_WORD)
    return (keys, words.offsets + np.arange(len(texts) + 1)), ppm.extract_ngrams(
        texts, order
    )


class _KeyCounter:
    """Counts keys within a task using bounded memory."""

    def __init__(self, is_word: bool):
        self._is_word, self._parts = is_word, []

    def add(self, keys: np.ndarray) -> Iterator[pa.RecordBatch]:
        self._parts.append(np.unique(keys, return_counts=True))
        if (
            sum(len(unique_keys) for unique_keys, _ in self._parts)
            > 1.5 * _TASK_ENTRIES
        ):
            self._parts = [self._total()]
            if len(self._parts[0].keys) > _TASK_ENTRIES:
                yield self.flush()

    def flush(self) -> pa.RecordBatch:
        (keys, counts), self._parts = self._total(), []
        is_word = np.full(len(keys), self._is_word)
        return pa.record_batch({"is_word": is_word, "key": keys, "n": counts})

    def _total(self) -> Counts:
        return Counts.total(
            *np.concatenate([np.zeros((2, 0), np.int64), *self._parts], axis=1)
        )
