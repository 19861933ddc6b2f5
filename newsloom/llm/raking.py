"""Iterative proportional fitting (raking) of sampling probabilities to multiple marginals.

See Deming and Stephan, "On a least squares adjustment of a sampled frequency table when the
expected marginal totals are known", 1940. A cell's probability is the product of one factor per
dimension, capped at 1 because documents are sampled without replacement.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newsloom.functions.columns import literal
from newsloom.llm.frames import join_stored
from newsloom.operators.joins import lookup
from newsloom.settings import BROADCAST_BYTES
from newsloom.workspace import MaterializedTable, store

# Keeps the scale factors finite when the marginal targets conflict.
_MAX_SCALE_FACTOR = 1e12


@dataclass(frozen=True)
class Marginal:
    """Target distribution of tokens over the values of one ``column``.

    ``weights`` maps each value, as a string, to its relative weight. Unlisted values and null each
    get ``other_weight``. Without ``weights``, a value's weight is its token count raised to
    ``exponent``, so 1 preserves the input distribution and 0 makes it uniform.
    """

    column: str | Column
    weights: Mapping[str, float] | None = None
    other_weight: float = 0.0
    exponent: float = 0.5

    def weight(self, value: Column, tokens: Column) -> Column:
        """Return the relative weight of a value with the given token count."""
        if self.weights is None:
            return F.pow(tokens, self.exponent)
        weight_map = F.expr(literal(dict(self.weights), "map<string, double>"))
        return F.coalesce(weight_map[value], F.lit(float(self.other_weight)))


@dataclass(frozen=True)
class RakingConfig:
    """Stopping criteria: all marginals are within relative ``tolerance``, or ``sweeps`` passes have run."""

    tolerance: float = 1e-4
    sweeps: int = 100


def calibrate(
    cells: DataFrame,
    marginals: Sequence[Marginal],
    token_fraction: float,
    config: RakingConfig,
) -> DataFrame:
    """Compute a sampling ``probability`` for each ``cell`` (one value per marginal) from its ``tokens``.

    In expectation, the sample contains ``token_fraction`` of all tokens, distributed according to
    the marginals. A value with too few tokens is sampled in full, and its shortfall is
    redistributed proportionally over the other values. Small cell tables are fitted in memory and
    large ones with joins; both give the same result.
    """
    table = store(cells.filter("tokens > 0"), tokens=F.expr("coalesce(sum(tokens), 0)"))
    budget = token_fraction * table.totals["tokens"]
    with_targets = table.frame
    for axis, marginal in enumerate(marginals):
        with_targets = with_targets.withColumn(f"value_{axis}", F.col("cell")[axis])
        targets = _compute_marginal_targets(table.frame, axis, marginal, budget)
        with_targets = lookup(
            with_targets, targets, [f"value_{axis}"], size_bound=table.size
        )
    materialized = store(with_targets)
    fits_in_memory = materialized.size <= BROADCAST_BYTES.of(cells.sparkSession)
    fitted = (_rake_in_memory if fits_in_memory else _rake_by_joins)(
        materialized, len(marginals), config
    )
    return fitted.selectExpr("cell", "least(factor, 1) AS probability")


def _compute_marginal_targets(
    cells: DataFrame, axis: int, marginal: Marginal, budget: float
) -> DataFrame:
    """Allocate the token budget by weighted water-filling, capping each value at its token count."""
    values = (
        cells.groupBy(F.col("cell")[axis].alias("value"))
        .agg(F.sum("tokens").alias("tokens"))
        .withColumn("weight", marginal.weight(F.col("value"), F.col("tokens")))
    )
    tokens_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = F.col("tokens") <= tokens_per_weight * F.col("weight")
        num_capped, capped_tokens, uncapped_weight = values.agg(
            F.count_if(is_capped),
            F.sum(F.when(is_capped, F.col("tokens"))),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            target = F.least("tokens", tokens_per_weight * F.col("weight"))
            return values.select("value", target).toDF(
                f"value_{axis}", f"target_{axis}"
            )
        tokens_per_weight = (budget - (capped_tokens or 0)) / uncapped_weight
        prev_num_capped = num_capped


def _rake_in_memory(
    cells: MaterializedTable, num_axes: int, config: RakingConfig
) -> DataFrame:
    table = cells.frame.toArrow().combine_chunks()
    tokens = table["tokens"].to_numpy()
    factors = np.ones(len(table))
    value_columns = (
        table[f"value_{axis}"].combine_chunks() for axis in range(num_axes)
    )
    groups = [
        column.dictionary_encode("encode").indices.to_numpy()
        for column in value_columns
    ]
    targets = [table[f"target_{axis}"].to_numpy() for axis in range(num_axes)]
    for _ in range(config.sweeps):
        error = 0.0
        for group, target in zip(groups, targets):
            expected_tokens = np.bincount(group, tokens * np.minimum(factors, 1))[group]
            ratios = np.divide(
                target,
                expected_tokens,
                out=np.ones(len(table)),
                where=expected_tokens > 0,
            )
            factors = np.minimum(factors * ratios, _MAX_SCALE_FACTOR)
            error = np.abs(ratios - 1).max(initial=error)
        if error <= config.tolerance:
            break
    fitted = table.select(["cell"]).append_column("factor", [factors])
    return cells.frame.sparkSession.createDataFrame(fitted)


def _rake_by_joins(
    cells: MaterializedTable, num_axes: int, config: RakingConfig
) -> DataFrame:
    fitted = cells.frame.withColumn("factor", F.lit(1.0))
    for _ in range(config.sweeps):
        error = 0.0
        for axis in range(num_axes):
            ratio_sql = f"coalesce(try_divide(max(target_{axis}), sum(tokens * least(factor, 1))), 1)"
            ratios = store(
                fitted.groupBy(f"value_{axis}").agg(F.expr(ratio_sql).alias("ratio")),
                error=F.expr("coalesce(max(abs(ratio - 1)), 0)"),
            )
            scaled_factor = F.least(F.expr("factor * ratio"), F.lit(_MAX_SCALE_FACTOR))
            fitted = join_stored(fitted, ratios, [f"value_{axis}"])
            fitted = fitted.withColumn("factor", scaled_factor).drop("ratio")
            error = max(error, ratios.totals["error"])
        fitted = store(fitted).frame
        if error <= config.tolerance:
            break
    return fitted
