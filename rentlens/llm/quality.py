"""Quality rules with thresholds calibrated to a target false rejection rate, using built-in DataFrame operations.

All rules share a sequence of increasingly strict levels. In each stratum, documents labelled good are the holdout for
the null hypotheses "this level rejects more than `risk` of the good documents", each checked with an exact binomial
test. The levels are nested, so fixed-sequence testing from lenient to strict, stopping at the first failure, needs no
correction; a Bonferroni correction is applied across strata. With probability `confidence`, every level that passes
therefore meets the risk bound in all strata simultaneously, and any of them may be chosen.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.corpus import WORD_PATTERN, stored, extract_words
from rentlens.operators.joins import null_safe_join

NUM_LEVELS = 24
REPEAT_WINDOW = 5


@dataclass(frozen=True)
class QualityRule:
    """Rejects a text whose `measure` exceeds a cutoff between `lenient` and `strict`.

    `measure` is a SQL expression over the output of `compute_text_statistics`.
    """

    name: str
    measure: str
    lenient: float
    strict: float

    def cutoffs(self) -> list[float]:
        """Return geometrically spaced cutoffs for levels 1 to NUM_LEVELS."""
        return [
            self.lenient * (self.strict / self.lenient) ** (step / (NUM_LEVELS - 1))
            for step in range(NUM_LEVELS)
        ]

    def first_failed_level(self) -> Column:
        """Return the lowest level that rejects the text, or NUM_LEVELS + 1 if none does."""
        return (
            F.size(
                F.filter(
                    F.lit(self.cutoffs()), lambda cutoff: F.expr(self.measure) <= cutoff
                )
            )
            + 1
        )


DEFAULT_RULES = (
    QualityRule("symbols", "n_symbols / greatest(n_words, 1)", 2.0, 0.05),
    QualityRule("capitals", "n_capitals / greatest(word_chars, 1)", 0.9, 0.3),
    QualityRule("non_letters", "n_non_letters / greatest(word_chars, 1)", 0.8, 0.25),
    QualityRule("long_words", "word_chars / greatest(n_words, 1)", 40.0, 14.0),
    QualityRule("repeated_lines", "n_dup_lines / greatest(n_lines, 1)", 0.9, 0.3),
)


def compute_text_statistics(
    docs: DataFrame, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` and the counts used by the quality rules, without a shuffle. Null text is treated as empty.

    n_dup_lines counts non-blank lines that duplicate an earlier line. n_repeat_words counts words covered by a
    5-gram that occurs more than once in the text, compared by 64-bit hash.
    """
    text = F.col("text")
    words = F.col("words")
    lines = F.col("lines")
    parsed = docs.select(
        F.struct(*keep_cols).alias("carried"), F.coalesce(text, F.lit("")).alias("text")
    )
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    parsed = parsed.withColumns(
        {"words": extract_words(text), "lines": non_blank_lines}
    )
    starts = F.slice(
        F.sequence(F.lit(0), F.size(words)),
        1,
        F.greatest(F.size(words) - REPEAT_WINDOW + 1, F.lit(0)),
    )
    window_hashes = F.transform(
        starts,
        lambda i: F.xxhash64(*(F.get(words, i + j) for j in range(REPEAT_WINDOW))),
    )
    special_chars = F.array_join(extract_words(text, r"[^a-z\x20\x09-\x0D]+"), "")
    parsed = parsed.withColumns({"windows": window_hashes, "unusual": special_chars})
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": F.regexp_count("unusual", F.lit("[#*$%&|<>]")),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_words_in_repeats(F.col("windows")),
        "n_lines": F.size(lines),
        "n_capitals": F.regexp_count("unusual", F.lit(r"\p{Lu}")),
        "n_non_letters": F.regexp_count("unusual", F.lit(r"[^\p{L}\p{M}]")),
    }
    return parsed.select(
        "carried.*", *(count.cast("long").alias(name) for name, count in counts.items())
    )


def _count_words_in_repeats(window_hashes: Column) -> Column:
    """Count the words covered by windows whose hash occurs more than once."""

    def find_repeat_starts(sorted_windows: Column) -> Column:
        def is_duplicate(window: Column, i: Column) -> Column:
            return (F.get(sorted_windows, i - 1).hash == window.hash) | (
                F.get(sorted_windows, i + 1).hash == window.hash
            )

        return F.sort_array(F.filter(sorted_windows, is_duplicate).start)

    def count_covered_words(starts: Column) -> Column:
        increments = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(increments, F.lit(0), lambda acc, x: acc + x)

    sorted_windows = F.sort_array(
        F.transform(
            window_hashes, lambda x, i: F.struct(x.alias("hash"), i.alias("start"))
        )
    )
    # A one-element array binds the value to a lambda variable, so it is evaluated once rather than per element.
    count = F.transform(
        F.transform(F.array(sorted_windows), find_repeat_starts), count_covered_words
    )[0]
    return F.when(
        F.size(F.array_distinct(window_hashes)) == F.size(window_hashes), 0
    ).otherwise(count)


def max_allowed_rejections(trials: Column, risk: float, alpha: Column) -> Column:
    """Return the largest k with P[Binomial(trials, risk) <= k] <= alpha, or -1. `alpha` must be below 0.5.

    Terms are computed by recurrence in log space, in fixed-size blocks, so any number of trials is safe.
    """
    block_size = 1024

    def add_term(acc: Column, k: Column) -> Column:
        tail = acc.tail + F.exp(acc.log_term)
        log_term = (
            acc.log_term + F.log((trials - k) / (k + 1)) + math.log(risk / (1 - risk))
        )
        max_rejections = F.when(tail <= alpha, k).otherwise(acc.tolerated)
        return F.struct(
            log_term.alias("log_term"),
            tail.alias("tail"),
            max_rejections.alias("tolerated"),
        )

    def add_block(acc: Column, start: Column) -> Column:
        return F.aggregate(F.sequence(start, start + block_size - 1), acc, add_term)

    initial = F.struct(trials * math.log1p(-risk), F.lit(0), F.lit(-1)).cast(
        "struct<log_term double, tail double, tolerated long>"
    )
    return F.aggregate(
        F.sequence(F.lit(0), F.ceil(trials * risk), F.lit(block_size)),
        initial,
        add_block,
    ).tolerated


def calibrate_levels(holdout: DataFrame, risk: float, confidence: float) -> DataFrame:
    """Select a level for each stratum from labelled rows (stratum, first_failed, good).

    Among the levels that pass the test, pick the one that maximizes bad minus good rejections, breaking ties toward
    the most lenient. Strata with too few good documents to pass the test, or with no positive gain, are omitted.
    """
    aggs = F.count_if("good").alias("good"), F.count_if(~F.col("good")).alias("bad")
    level_counts = stored(
        holdout.groupBy("stratum", F.col("first_failed").alias("level")).agg(*aggs),
        "holdout",
    )
    alpha = (1 - confidence) / max(level_counts.select("stratum").distinct().count(), 1)
    strata = level_counts.groupBy("stratum").agg(F.sum("good").alias("n_good"))
    strata = stored(
        strata.withColumn(
            "tolerated", max_allowed_rejections(F.col("n_good"), risk, F.lit(alpha))
        ),
        "bounds",
    )
    level_window = Window.partitionBy("stratum").orderBy("level")
    rejected = {
        f"{label}_rejected": F.sum(label).over(level_window)
        for label in ("good", "bad")
    }
    levels = null_safe_join(
        level_counts.withColumns(rejected), strata, ["stratum"]
    ).filter(F.col("level") <= NUM_LEVELS)
    gain = F.col("bad_rejected") - F.col("good_rejected")
    level_stats = F.struct(
        "level", "n_good", "tolerated", "good_rejected", "bad_rejected"
    )
    passed = levels.filter(
        (F.col("good_rejected") <= F.col("tolerated")) & (gain > 0)
    ).groupBy("stratum")
    return passed.agg(
        F.max_by(level_stats, F.struct(gain, -F.col("level"))).alias("best")
    ).select("stratum", "best.*")


def evaluate_quality(
    docs: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    risk: float = 0.05,
    confidence: float = 0.95,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Return doc_id, stratum, the `compute_text_statistics` counts, base_failed, level, failed_rules and kept per row.

    Texts with fewer than 10 words, including null and empty texts, or with over 20% of their words in repeats fail
    the base check. The rest are checked against the rules at their stratum's level, calibrated on `labels` (doc_id,
    quality, 1 for good). The risk bound applies only to texts that pass the base check. Level 0 rejects nothing.

    Null is treated as its own stratum. Null labels are ignored, and conflicting labels count as good. Rows with null
    or duplicate ids are each evaluated, but a document counts once in calibration. Texts are never truncated and other
    columns are ignored. Without labels the level is 0, and empty input returns no rows.
    """
    stats = compute_text_statistics(
        docs.select("doc_id", "text", F.col(stratum_col).alias("stratum")),
        ["doc_id", "stratum"],
    )
    base_failed = (F.col("n_words") < 10) | (
        100 * F.col("n_repeat_words") > 20 * F.col("n_words")
    )
    stats = stored(stats, "text-statistics").withColumn("base_failed", base_failed)

    doc_labels = (
        labels.groupBy("doc_id").agg((F.max("quality") == 1).alias("good")).dropna()
    )
    first_failed = F.least(
        F.lit(NUM_LEVELS + 1), *(rule.first_failed_level() for rule in rules)
    )
    holdout = (
        stats.filter(~F.col("base_failed"))
        .join(doc_labels, "doc_id")
        .groupBy("doc_id", "stratum", "good")
    )
    levels = calibrate_levels(
        holdout.agg(F.min(first_failed).alias("first_failed")), risk, confidence
    )
    levels = stored(levels.select("stratum", "level"), "levels")

    evaluated = null_safe_join(stats, levels, ["stratum"], "left").fillna({"level": 0})
    failed_rules = [
        F.when(rule.first_failed_level() <= F.col("level"), rule.name) for rule in rules
    ]
    evaluated = evaluated.withColumn(
        "failed_rules", F.array_compact(F.array(*failed_rules))
    )
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )
