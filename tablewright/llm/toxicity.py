"""Detect toxic passages as high-scoring segments of a text's token log-odds.

Training learns from labelled documents which words and word stems are far more frequent in toxic
ones. Each token is scored with the log-odds of its term; out-of-vocabulary tokens score slightly
below zero. A linear scan finds all maximal-scoring segments, an extreme-value distribution
identifies those unlikely to occur in clean text of the same length, and their total surprisal is
calibrated to a probability.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    broadcast,
    col,
    concat,
    desc,
    explode,
    length,
    lit,
    ln,
    log1p,
    pmod,
    substring,
    when,
    xxhash64,
)

from tablewright.llm import arrays
from tablewright.llm.corpus import (
    map_texts,
    rebatch_by_text_size,
    select_texts,
    flatten_result,
    semi_join_ids,
)
from tablewright.llm.near_duplicates import cluster_near_duplicates
from tablewright.llm.segments import ExtremeValueLaw, maximal_segments
from tablewright.llm.words import ALPHANUMERIC, Words, shingle_hashes
from tablewright.sources.scratch import stage, temporary_staging

# A term is either a stem (a byte prefix of a word) or a whole word followed by a space.
_STEM_BYTES = range(3, 9)

# Number of words on each side of a word that make up its context.
_CONTEXT_WORDS = 2

# Contexts are hash-partitioned into shards, with one shard per this many bytes of text.
_SHARD_BYTES = 4 << 20

# Scores are summed as fixed-point integers so that totals don't depend on other texts in the batch.
_SCALE = 10**6

_RESULT_SCHEMA = (
    "score double, evidence double,"
    " passages array<struct<start: long, end: long, log_odds: double, e_value: double>>"
)


@dataclass(frozen=True)
class ToxicityOptions:
    """Training options for the toxicity model.

    Attributes:
        max_training_docs: above this many labels, a hash-based sample is used.
        max_terms: maximum lexicon size; the terms with the strongest support are kept.
        prior_uses: weight of the Dirichlet prior per term, split between the two classes
            in proportion to their token counts.
        least_odds: minimum ratio of a term's likelihood in toxic text to that in clean text.
        max_e_value: maximum E-value (expected number of chance hits) of a significant passage.
    """

    max_training_docs: int = 1_000_000
    max_terms: int = 50_000
    prior_uses: float = 1.0
    least_odds: float = 20.0
    max_e_value: float = 0.05


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with per-term log-odds and calibration parameters.

    The last entry of ``log_odds`` applies to all out-of-vocabulary tokens.
    """

    terms: pa.Array
    log_odds: np.ndarray
    law: ExtremeValueLaw
    max_e_value: float
    intercept: float = 0.0
    slope: float = 0.0

    def assess(self, text: Column | str = "text") -> Column:
        """Return a struct of ``score`` (0 to 1), ``evidence`` and the significant ``passages``.

        Passage offsets are in UTF-8 bytes, end exclusive. A null or empty text has no evidence and
        gets the lowest score.
        """
        broadcast_model = SparkSession.active().sparkContext.broadcast(self)
        return map_texts(
            lambda texts: broadcast_model.value.scan(texts), _RESULT_SCHEMA, text
        )

    def scan(self, texts: pa.Array) -> list:
        """Compute the fields of :meth:`assess` for a batch of texts."""
        words = Words(texts, ALPHANUMERIC)
        scores = self._token_scores(words)
        prefix_sums = arrays.sizes_to_offsets(scores)
        positive_indices = np.flatnonzero(scores > 0)
        offsets = np.searchsorted(positive_indices, words.offsets)
        evidence = np.zeros(len(texts))
        passages = [[] for _ in range(len(texts))]
        for row in np.flatnonzero(np.diff(offsets)):
            indices = positive_indices[offsets[row] : offsets[row + 1]]
            text_start = words.text_offsets[row]
            positive_steps = zip(
                indices.tolist(),
                prefix_sums[indices].tolist(),
                prefix_sums[indices + 1].tolist(),
            )
            token_count = words.offsets[row + 1] - words.offsets[row]
            max_surprisal = 0.0
            for start, end, segment_score in maximal_segments(positive_steps):
                surprisal = self.law.surprise(segment_score / _SCALE, token_count)
                max_surprisal = max(max_surprisal, surprisal)
                if surprisal >= -math.log(self.max_e_value):
                    evidence[row] += surprisal
                    span = (
                        words.starts[start] - text_start,
                        words.ends[end - 1] - text_start,
                    )
                    passages[row].append(
                        (*span, segment_score / _SCALE, math.exp(-surprisal))
                    )
            evidence[row] = max(evidence[row], max_surprisal)
        return [
            _sigmoid(self.intercept + self.slope * np.log1p(evidence)),
            evidence,
            passages,
        ]

    def _token_scores(self, words: Words) -> np.ndarray:
        """Score each token by its longest prefix match in the lexicon."""
        tokens = words.strings().dictionary_encode()
        whole_words = pc.binary_join_element_wise(tokens.dictionary, b"", b" ")
        prefixes = [
            whole_words,
            *(pc.binary_slice(whole_words, 0, size) for size in reversed(_STEM_BYTES)),
        ]
        term_indices = pc.coalesce(
            *(pc.index_in(prefix, self.terms) for prefix in prefixes), len(self.terms)
        )
        scores = np.round(self.log_odds * _SCALE).astype(np.int64)
        return scores[term_indices.to_numpy()][tokens.indices.to_numpy()]


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and the fields of :meth:`ToxicityModel.assess` for each row.

    Scores depend only on the text, which is never truncated. Null and duplicate ids pass through,
    other columns are ignored, and empty input gives empty output.
    """
    return flatten_result(select_texts(docs), model.assess())


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows that score below the threshold, keeping all columns."""
    return docs.filter(model.assess()["score"] < threshold)


def train_toxicity(
    docs: DataFrame, labels: DataFrame, options: ToxicityOptions = ToxicityOptions()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Label rows containing nulls are ignored, and a document with conflicting labels counts as toxic.
    If no term is significant, e.g. when a class has no examples, every text scores roughly the
    toxic base rate. Near duplicates with the same label count as one example, for both the lexicon
    and the calibration.
    """
    with temporary_staging():
        sample_df = stage(_sample_labels(labels, options.max_training_docs))
        deduplicated_df = stage(_deduplicate_labels(docs, sample_df))
        training_df = select_texts(docs).join(broadcast(deduplicated_df), "doc_id")
        model = _learn_lexicon(stage(_count_word_occurrences(training_df)), options)
        log_evidence = F.round(log1p(model.assess()["evidence"]), 2)
        histogram = training_df.groupBy(log_evidence, "toxic").count().collect()
    intercept, slope = _fit_logistic(
        *np.array(sorted(histogram), float).reshape(-1, 3).T
    )
    return replace(model, intercept=intercept, slope=slope)


def _sample_labels(labels: DataFrame, max_docs: int) -> DataFrame:
    valid_df = labels.select("doc_id", col("toxic").cast("boolean")).dropna()
    num_buckets = max(1, math.ceil(valid_df.count() / max_docs))
    sample_df = valid_df.filter(pmod(xxhash64("doc_id"), lit(num_buckets)) == 0)
    return sample_df.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))


def _deduplicate_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Keep the lowest ``doc_id`` per label in each near-duplicate cluster."""
    return (
        cluster_near_duplicates(semi_join_ids(docs, labels))
        .join(broadcast(labels), "doc_id")
        .groupBy("component_id", "toxic")
        .agg(F.min("doc_id").alias("doc_id"))
        .select("doc_id", "toxic")
    )


def _count_word_occurrences(training_df: DataFrame) -> DataFrame:
    """Count the independent occurrences of each ``word`` in ``toxic`` and ``clean`` documents.

    A word is counted once per distinct context, compared by 64-bit hash, so that a passage repeated
    across toxic documents doesn't make all its rare words look toxic. One neighbour would be too
    little context: frequent words repeat neighbours by chance, especially in a large corpus.
    """
    total_length = training_df.agg(F.sum(length("text"))).first()[0] or 0
    num_shards = total_length // _SHARD_BYTES + 1

    def shard_by_context(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_text_size(batches, 2 << 20):
            words = Words(batch["text"], ALPHANUMERIC)
            word_hashes = words.hashes()
            text_indices = arrays.offsets_to_row_indices(words.offsets)
            context_hashes = _hash_word_contexts(word_hashes, text_indices)
            is_toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            group_keys = 2 * (context_hashes % num_shards) + is_toxic[text_indices]
            # Emit one row per shard and label, with equal words adjacent, to keep the shuffle small.
            order = np.lexsort((word_hashes, group_keys))
            run_offsets = arrays.run_offsets(arrays.changes(group_keys[order]))
            unique_keys = group_keys[order[run_offsets[:-1]]]
            sorted_words = words.strings().take(order)
            yield pa.record_batch(
                {
                    "shard": unique_keys // 2,
                    "is_toxic": unique_keys % 2 == 1,
                    "words": pc.binary_join(
                        arrays.list_array(sorted_words, run_offsets), b" "
                    ),
                    "contexts": arrays.list_array(context_hashes[order], run_offsets),
                }
            )

    def count_distinct_contexts(group: pa.Table) -> pa.Table:
        _, first_indices = np.unique(
            pc.list_flatten(group["contexts"]).to_numpy(), return_index=True
        )
        words = pc.list_flatten(pc.split_pattern(group["words"], " ")).take(
            first_indices
        )
        unique_words, counts = pc.value_counts(words).flatten()
        is_toxic = pa.repeat(group["is_toxic"][0], len(unique_words))
        return pa.table({"word": unique_words, "is_toxic": is_toxic, "n": counts})

    return (
        training_df.select("text", "toxic")
        .mapInArrow(
            shard_by_context,
            "shard long, is_toxic boolean, words binary, contexts array<long>",
        )
        .groupBy("shard", "is_toxic")
        .applyInArrow(count_distinct_contexts, "word binary, is_toxic boolean, n long")
        .groupBy("word", "is_toxic")
        .agg(F.sum("n").alias("uses"))
        .selectExpr(
            "word", "IF(is_toxic, uses, 0) AS toxic", "IF(is_toxic, 0, uses) AS clean"
        )
    )


def _hash_word_contexts(
    word_hashes: np.ndarray, text_indices: np.ndarray
) -> np.ndarray:
    """Hash each word with its context. Zero padding stops contexts from spanning two texts."""
    positions = np.arange(len(text_indices)) + _CONTEXT_WORDS * text_indices
    width = 2 * _CONTEXT_WORDS + 1
    padded = np.zeros(positions.max(initial=0) + width, np.uint64)
    padded[positions + _CONTEXT_WORDS] = word_hashes
    return shingle_hashes(padded, width)[positions].view(np.int64)


def _learn_lexicon(
    word_counts_df: DataFrame, options: ToxicityOptions
) -> ToxicityModel:
    toxic_total, clean_total, vocab_size = word_counts_df.agg(
        F.sum("toxic"), F.sum("clean"), F.count("*")
    ).first()
    if not (toxic_total and clean_total):
        empty_terms = pa.array([], pa.binary())
        return ToxicityModel(
            empty_terms, np.zeros(1), ExtremeValueLaw(), options.max_e_value
        )
    totals = np.array([toxic_total, clean_total])
    class_priors = totals / totals.sum()
    terms = _prune_redundant_stems(
        _select_significant_terms(
            word_counts_df, *class_priors.tolist(), vocab_size, options
        )
    )

    counts = (
        np.array(list(terms.values()), float).reshape(-1, 2)
        + options.prior_uses * class_priors
    )
    # A token counts for its longest term only, so terms that extend another add no new tokens.
    is_root_term = np.array(
        [not any(stem in terms for stem in _stems(term)) for term in terms], bool
    )
    oov_counts = np.maximum(totals - counts[is_root_term].sum(axis=0), class_priors)
    toxic_probs, clean_probs = (np.vstack([counts, oov_counts]) / totals).T
    log_odds = np.log(toxic_probs / clean_probs)
    disjoint_mask = np.append(is_root_term, True)
    distribution = ExtremeValueLaw.of_log_odds(
        log_odds[disjoint_mask], clean_probs[disjoint_mask]
    )
    return ToxicityModel(
        pa.array(list(terms), pa.binary()), log_odds, distribution, options.max_e_value
    )


def _select_significant_terms(
    word_counts_df: DataFrame,
    toxic_prior: float,
    clean_prior: float,
    num_tests: int,
    options: ToxicityOptions,
) -> dict[bytes, tuple[int, int]]:
    """Return (toxic, clean) counts for terms strongly and significantly associated with toxicity.

    A term is significant if its likelihood ratio exceeds the number of words tested.
    """
    word = col("word")
    toxic = col("toxic")
    clean = col("clean")
    stems = [
        when(length(word) >= size, substring(word, 1, size)) for size in _STEM_BYTES
    ]
    candidate_terms = array_compact(array(concat(word, lit(b" ")), *stems))

    def log_likelihood_ratio(count: Column, prior: float) -> Column:
        return when(count > 0, count * ln(count / (toxic + clean) / prior)).otherwise(0)

    odds = (toxic / toxic_prior + options.prior_uses) / (
        clean / clean_prior + options.prior_uses
    )
    significant_df = (
        word_counts_df.select(explode(candidate_terms).alias("term"), toxic, clean)
        .groupBy("term")
        .agg(F.sum(toxic).alias("toxic"), F.sum(clean).alias("clean"))
        .withColumn(
            "support",
            log_likelihood_ratio(toxic, toxic_prior)
            + log_likelihood_ratio(clean, clean_prior),
        )
        .filter((odds >= options.least_odds) & (col("support") >= math.log(num_tests)))
        .orderBy(desc("support"), "term")
        .limit(options.max_terms)
    )
    return {bytes(row.term): (row.toxic, row.clean) for row in significant_df.collect()}


def _prune_redundant_stems(
    terms: dict[bytes, tuple[int, int]],
) -> dict[bytes, tuple[int, int]]:
    """Drop stems whose toxic occurrences mostly come from a single longer term."""
    redundant_stems = {
        stem
        for term, (toxic_count, _) in terms.items()
        for stem in _stems(term)
        if stem in terms and 2 * toxic_count > terms[stem][0]
    }
    return {
        term: counts for term, counts in terms.items() if term not in redundant_stems
    }


def _stems(term: bytes) -> list[bytes]:
    return [term[:size] for size in _STEM_BYTES if size < len(term)]


def _fit_logistic(
    log_evidence: np.ndarray, labels: np.ndarray, counts: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling to a histogram with Newton's method and return the intercept and slope."""
    positives = counts @ labels
    negatives = counts @ (1 - labels)
    if len(set(log_evidence)) < 2:
        return math.log((positives + 0.5) / (negatives + 1)), 0.0
    target = np.where(labels, (positives + 1) / (positives + 2), 1 / (negatives + 2))
    features = np.stack([np.ones_like(log_evidence), log_evidence])
    weights = np.zeros(2)
    for _ in range(100):
        fitted = _sigmoid(weights @ features)
        hessian = (
            features * counts * fitted * (1 - fitted)
        ) @ features.T + 1e-9 * np.eye(2)
        step = np.linalg.solve(hessian, features @ (counts * (target - fitted)))
        weights += step / max(1, np.abs(step).max())
    return float(weights[0]), float(weights[1])


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))
