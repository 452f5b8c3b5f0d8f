"""Corpus resampling to target weights by iterative proportional fitting, using built-in DataFrame operations.

Tokens are summed per cell, a combination of dimensions such as source, language and topic. Raking scales the cells to
each dimension's targets in turn until all marginals converge. Of all mixes with those marginals, the result is the
closest to the original corpus. A cell's sampling rate is its fitted token count divided by its actual token count.
"""

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentlens.llm.corpus import (
    broadcast_if_small,
    self_cleaning,
    stored,
    uniform,
    extract_words,
)
from rentlens.operators.joins import null_safe_join

log = logging.getLogger(__name__)

# Explicit weights per value, or an exponent applied to the corpus token counts: 1 preserves them, 0 is uniform.
Target = Mapping[object, float] | float

BALANCED_TARGETS = {"source": 0.5, "lang": 0.7, "topic": 0.7}


def lexical_topic(words: Column, n_topics: int = 8) -> Column:
    """Approximate a topic label by hashing the most frequent word of at least eight bytes into a bucket.

    Ties are broken by the lowest hash. Returns null if the text has no such word.
    """

    def update_mode(acc: Column, word_hash: Column) -> Column:
        run_length = F.when(word_hash == acc.word, acc.run + 1).otherwise(1)
        mode = F.when(run_length > acc.most, word_hash).otherwise(acc.best)
        max_count = F.greatest(run_length, acc.most)
        return F.struct(
            word_hash.alias("word"),
            run_length.alias("run"),
            mode.alias("best"),
            max_count.alias("most"),
        )

    def assign_bucket(acc: Column) -> Column:
        return F.when(acc.most > 0, F.pmod(acc.best, F.lit(n_topics)))

    hashes = F.transform(
        F.filter(words, lambda word: F.octet_length(word) >= 8),
        lambda word: F.hash(word),
    )
    initial_state = F.expr("named_struct('word', 0, 'run', 0, 'best', 0, 'most', 0)")
    return F.aggregate(F.sort_array(hashes), initial_state, update_mode, assign_bucket)


def profile_documents(docs: DataFrame) -> DataFrame:
    """Return doc_id, source, lang, a `lexical_topic` and n_tokens, the full word count; a null text has no words."""
    tokenized = docs.select(
        "doc_id", "source", "lang", extract_words(F.col("text")).alias("words")
    )
    profile_cols = {
        "topic": lexical_topic(F.col("words")),
        "n_tokens": F.size("words").cast("long"),
    }
    return stored(tokenized.withColumns(profile_cols).drop("words"), "profiles")


@self_cleaning
def rake(
    cells: DataFrame, targets: Mapping[str, Target], tolerance: float, max_sweeps: int
) -> DataFrame:
    """Add `share`, the fitted fraction of the mix, to cells that have the dimension columns and positive `tokens`.

    Iteration stops once every marginal is within relative `tolerance` of its target. Empty cells can make the
    targets infeasible, in which case a warning is logged and the result of the last sweep is returned.
    """
    cells = stored(cells, "cells")
    n_cells = cells.count()
    target_shares = {
        dim: stored(_compute_target_shares(cells, dim, target), "targets")
        for dim, target in targets.items()
    }
    fitted = cells.withColumn("share", F.col("tokens").cast("double"))
    for _ in range(max_sweeps):
        fitted = fitted.withColumn("misfit", F.lit(0.0))
        for dim in targets:
            shares = fitted.select(dim, "share").unionByName(
                target_shares[dim], allowMissingColumns=True
            )
            factors = shares.groupBy(dim).agg(
                F.try_divide(F.sum("wanted"), F.sum("share")).alias("factor")
            )
            updated_cols = {
                "share": F.col("share") * F.coalesce("factor", F.lit(0.0)),
                "misfit": F.greatest("misfit", F.abs(F.col("factor") - 1)),
            }
            fitted = (
                null_safe_join(fitted, broadcast_if_small(factors, n_cells), [dim])
                .withColumns(updated_cols)
                .drop("factor")
            )
        fitted = stored(fitted, "raked")
        if (max_error := fitted.agg(F.max("misfit")).first()[0] or 0) <= tolerance:
            break
    else:
        log.warning(
            "The targets are not met after %d sweeps; a marginal is off by %.2g",
            max_sweeps,
            max_error,
        )
    return fitted.drop("misfit")


def _compute_target_shares(cells: DataFrame, dim: str, target: Target) -> DataFrame:
    """Return the normalised target share (`wanted`) of each value present in the dimension."""
    if isinstance(target, Mapping):
        weight_exprs = (
            F.when(F.col(dim).eqNullSafe(value), float(weight))
            for value, weight in target.items()
        )
        weight = F.coalesce(*weight_exprs, F.lit(0.0))
    else:
        weight = F.pow("tokens", F.lit(target))
    weights = (
        cells.groupBy(dim)
        .agg(F.sum("tokens").alias("tokens"))
        .select(dim, weight.alias("weight"))
    )
    return weights.select(
        dim,
        F.try_divide("weight", weights.agg(F.sum("weight")).scalar()).alias("wanted"),
    )


def mix_corpus(
    docs: DataFrame,
    targets: Mapping[str, Target] = BALANCED_TARGETS,
    budget: float = 0.5,
    seed: str = "mix",
    tolerance: float = 1e-3,
    max_sweeps: int = 50,
) -> DataFrame:
    """Add `rate` and `copies` to rows with doc_id, n_tokens and a column for each target dimension.

    The expected token count of the mix is `budget` times that of the corpus. A document is sampled with probability
    `rate`; above 1, the integer part gives guaranteed copies and the fractional part is sampled. The random draw
    depends only on doc_id and seed, so rows with the same id, including null, get the same draw.

    Null is a distinct value in every dimension. Values without a specified weight get zero, and the weights of absent
    values are redistributed. Rows without tokens get no copies. Existing rate and copies columns are replaced, and
    empty input returns no rows.
    """
    keys = {dim: f"dimension_{i}" for i, dim in enumerate(targets)}
    keyed = docs.select(
        F.struct("*").alias("row"),
        *(F.col(dim).alias(key) for dim, key in keys.items()),
    )
    cells = (
        keyed.filter("row.n_tokens > 0")
        .groupBy(*keys.values())
        .agg(F.sum("row.n_tokens").alias("tokens"))
    )
    fitted = rake(
        cells,
        {keys[dim]: target for dim, target in targets.items()},
        tolerance,
        max_sweeps,
    )
    n_cells, total_tokens = fitted.agg(F.count("*"), F.sum("tokens")).first()
    rates = fitted.select(
        *keys.values(),
        (F.col("share") * (budget * (total_tokens or 0)) / F.col("tokens")).alias(
            "rate"
        ),
    )
    with_rates = null_safe_join(
        keyed, broadcast_if_small(rates, n_cells), list(keys.values()), "left"
    )
    rate = F.when(F.col("row.n_tokens") > 0, F.col("rate")).otherwise(0.0)
    copies = F.ceil(rate - uniform(F.col("row.doc_id"), seed))
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in ("rate", "copies")
    )
    return with_rates.select(
        *passthrough_cols, rate.alias("rate"), copies.alias("copies")
    )
