"""Atmospheric blur ("seeing") per instrument. Values of zero or less mean it was not measured."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domewatch.functions.values import try_parse_number
from domewatch.operators.columns import with_pushdown_barrier

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1_000
MIN_DISTINCT_AIRMASSES = 3


def _filter_valid_seeing(observations: DataFrame) -> DataFrame:
    typed = with_pushdown_barrier(
        observations, seeing=try_parse_number(F.col("seeing"))
    )
    return typed.filter(F.col("seeing") > 0)


def seeing_quantiles(observations: DataFrame) -> DataFrame:
    """Estimate p10, p50 and p90 seeing per instrument using bounded-size, mergeable sketches."""
    quantiles = F.percentile_approx("seeing", [0.1, 0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _filter_valid_seeing(observations)
        .groupBy("instrument")
        .agg(
            F.count("*").alias("n_values"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(("p10", "p50", "p90"))
            ),
        )
    )


def fit_seeing_airmass(observations: DataFrame) -> DataFrame:
    """Fit ``seeing = zenith_seeing * airmass ** exponent`` per instrument by log-log regression.

    The fit uses partial aggregation, so an instrument's frames are never shuffled to a single task.
    """
    x, y = F.col("log_airmass"), F.col("log_seeing")
    slope = F.regr_slope(y, x)
    residual_variance = F.greatest(F.var_pop(y) - slope * F.covar_pop(y, x), F.lit(0.0))
    has_enough_airmasses = F.count_distinct("airmass") >= MIN_DISTINCT_AIRMASSES
    return (
        with_pushdown_barrier(
            _filter_valid_seeing(observations),
            airmass=try_parse_number(F.col("airmass")),
        )
        .filter(F.col("instrument").isNotNull() & (F.col("airmass") >= 1))
        .withColumns({"log_airmass": F.ln("airmass"), "log_seeing": F.ln("seeing")})
        .groupBy("instrument")
        .agg(
            F.count("*").alias("n_rows"),
            F.when(has_enough_airmasses, F.exp(F.regr_intercept(y, x))).alias(
                "zenith_seeing"
            ),
            F.when(has_enough_airmasses, slope).alias("exponent"),
            F.when(has_enough_airmasses, F.sqrt(residual_variance)).alias("rmse"),
        )
    )
