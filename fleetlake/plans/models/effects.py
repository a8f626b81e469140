"""An additive model of categorical effects, fitted with grouped aggregates.

Intended for log-scale targets, where factors such as street, hour and driver have multiplicative
effects. Effects are stored as DataFrames, so the model scales to millions of buses or stations.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fleetlake.functions.numeric import clamp
from fleetlake.scratch import materialize

# Clip residuals to limit the influence of outliers such as breakdowns and sensor faults.
MAX_RESIDUAL = 0.7

# Residuals are summed as integer multiples of this value, so the fit is independent of row order.
_RESOLUTION = 1e-5

Factor = tuple[str, ...]


@dataclass(frozen=True)
class EffectsModel:
    """An additive model with an intercept and one table of ``effect`` by level per factor."""

    intercept: float
    effects: Mapping[Factor, DataFrame]

    @classmethod
    def fit(
        cls, examples: DataFrame, target_col: str, priors: Mapping[Factor, int]
    ) -> "EffectsModel":
        """Fit each factor, in the given order, to the residuals of the preceding factors.

        A factor's prior is a pseudo-count of zero-effect examples added to each level, which
        shrinks rare levels towards zero. Scans ``examples`` once per factor.
        """
        global_mean = examples.agg(_shrunken_mean(F.col(target_col), prior=0)).first()[
            0
        ]
        model = cls(global_mean or 0.0, {})
        for factor, prior in priors.items():
            effect_size = _shrunken_mean(clipped_residual(target_col), prior).alias(
                "effect"
            )
            by_level = model.estimate(examples).groupBy(*factor)
            effect_df = materialize(by_level.agg(effect_size))
            model = cls(model.intercept, {**model.effects, factor: effect_df})
        return model

    def estimate(self, df: DataFrame) -> DataFrame:
        """Add the prediction as ``estimate``. Null and unseen levels contribute zero."""
        df = df.withColumn("estimate", F.lit(self.intercept))
        updated_estimate = F.col("estimate") + F.coalesce("effect", F.lit(0.0))
        for factor, effect_df in self.effects.items():
            df = df.join(effect_df, list(factor), "left").withColumn(
                "estimate", updated_estimate
            )
            df = df.drop("effect")
        return df


def clipped_residual(target_col: str) -> Column:
    """Return ``target_col`` minus ``estimate``, clipped to +/- ``MAX_RESIDUAL``."""
    return clamp(F.col(target_col) - F.col("estimate"), -MAX_RESIDUAL, MAX_RESIDUAL)


def _shrunken_mean(value: Column, prior: int) -> Column:
    total = F.sum(F.rint(value / _RESOLUTION).cast("bigint")) * _RESOLUTION
    return F.try_divide(total, F.count("*") + prior)
