"""Rule-based quality filtering: a table of thresholds, compiled into one Spark projection.

No Python runs on the executors, and each row is evaluated independently.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from tablewright.functions.columns import any_of, let
from tablewright.llm.corpus import flatten_result
from tablewright.operators.sizing import repartition_small_input

REPEAT_WINDOW = 8

# Common function words of English, German, French and Spanish.
STOP_WORDS = """
    the of and to a in is that it for was on with as be by this are at from have
    der die und den von zu das mit sich des für auf im ist dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au pas avec
    el y los se del las por con una no su para es al lo
""".split()

# Maps each ratio to its (numerator, denominator) counts.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """Inclusive bounds for one of the ``RATIOS`` or their underlying counts."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self):
        if self.measure not in set(RATIOS).union(*RATIOS.values()):
            raise ValueError(f"Unknown quality measure {self.measure!r}")

    def is_broken(self, counts: Column) -> Column:
        """Check if the measure is out of bounds. A zero denominator gives null, not a violation."""
        if self.measure in RATIOS:
            value = try_divide(*(counts[name] for name in RATIOS[self.measure]))
        else:
            value = counts[self.measure]
        too_low = [] if self.at_least is None else [value < self.at_least]
        too_high = [] if self.at_most is None else [value > self.at_most]
        return any_of(too_low + too_high)


DEFAULT_RULES = (
    QualityRule("n_words", at_least=20),
    QualityRule("mean_word_length", at_least=2, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("exclamations_per_word", at_most=0.2),
    QualityRule("stop_word_share", at_least=0.02),
    QualityRule("repeated_word_share", at_most=0.3),
    QualityRule("duplicate_line_share", at_most=0.5),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.3),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id`` and the fields of :func:`quality` for each input row.

    Each row is evaluated independently on its full text, so null and duplicate ids pass through,
    and empty input gives empty output. Other columns are ignored.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"), "doc_id")
    return flatten_result(texts, quality(col("text"), rules, stop_words))


def quality(
    text: Column,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> Column:
    """Return a struct with the counts for the full text, its ``broken_rules`` and a ``kept`` flag.

    Words are split on ASCII whitespace, and blank lines are not counted. A null text is treated
    as empty, so all its counts are 0.
    """

    def apply_rules(counts: Column) -> Column:
        violations = [when(rule.is_broken(counts), rule.measure) for rule in rules]
        broken_rules = array_compact(array(*violations).cast("array<string>"))
        count_names = dict.fromkeys(
            name for pair in RATIOS.values() for name in reversed(pair)
        )
        return struct(
            *(counts[name].cast("long").alias(name) for name in count_names),
            broken_rules.alias("broken_rules"),
            (size(broken_rules) == 0).alias("kept"),
        )

    text = coalesce(text.cast("string"), lit(""))
    words = array_remove(split(regexp_replace(text, r"[\x09-\x0D]", " "), " "), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    counts = let(
        words,
        lambda w: let(lines, lambda ls: _compute_text_counts(text, w, ls, stop_words)),
    )
    return let(counts, apply_rules)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Iterable[str]
) -> Column:
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def count_matching_lines(pattern: str) -> Column:
        return size(F.filter(lines, lambda line: line.rlike(pattern)))

    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
        "n_stop_words": size(F.filter(words, lambda word: word.isin(stop_word_forms))),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_bullet_lines": count_matching_lines(r"^\s*[-*•]\s"),
        "n_ellipsis_lines": count_matching_lines(r"[.…](?<=\.\.\.|…)\s*$"),
    }
    return struct(*(count.alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a ``REPEAT_WINDOW``-word window that occurs more than once.

    Most texts have no repeats, so the sort is skipped when all window hashes are distinct.
    """
    starts = sequence(lit(0), size(words) - REPEAT_WINDOW)
    hashes = transform(
        starts, lambda start: xxhash64(F.slice(words, start + 1, REPEAT_WINDOW))
    )

    def build_window(start: Column) -> Column:
        content = concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW))
        return struct(content.alias("content"), start.alias("at"))

    def find_repeat_starts(windows: Column) -> Column:
        def is_duplicate(window: Column, index: Column) -> Column:
            return any_of(
                window.content == get(windows, index + step).content for step in (-1, 1)
            )

        return sort_array(F.filter(windows, is_duplicate)["at"])

    def count_covered_words(repeat_starts: Column) -> Column:
        def count_newly_covered(start: Column, index: Column) -> Column:
            return least(start - get(repeat_starts, index - 1), lit(REPEAT_WINDOW))

        return aggregate(
            transform(repeat_starts, count_newly_covered),
            lit(0),
            lambda acc, x: acc + x,
        )

    return (
        when(size(words) <= REPEAT_WINDOW, 0)
        .when(size(array_distinct(hashes)) == size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(sort_array(transform(starts, build_window)), find_repeat_starts),
                count_covered_words,
            )
        )
    )
