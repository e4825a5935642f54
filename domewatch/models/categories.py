"""Back-off count model that predicts a frame's category from its set-up.

Set-up features are ordered from most to least informative. Each prefix of that list is a context,
whose rule predicts its most frequent training category. A frame uses the rule of its longest
context with enough support. Rules are stored in a DataFrame, so cardinality is not limited.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domewatch.functions.values import try_parse_number, try_parse_timestamp
from domewatch.operators.skew import skew_join
from domewatch.workspace import truncate_lineage

# Minimum support (frames of the predicted category) for rules more specific than obs_type.
MIN_FRAMES = 3

_OPTICS_COLUMNS = ("filter", "grism", "grating", "slit")


@dataclass(frozen=True)
class CategoryModel:
    rules: DataFrame
    """The ``predicted`` category of each ``context``."""

    def predict(self, observations: DataFrame) -> DataFrame:
        """Add ``predicted``: a category seen in training, or null if there were none."""
        with_features = observations.withColumn("_setup", _setup_features())
        contexts = (
            with_features.select("_setup")
            .distinct()
            .select("_setup", _explode_setup_prefixes())
        )
        predictions = (
            skew_join(contexts, self.rules, ["context"])
            .groupBy("_setup")
            .agg(F.max_by("predicted", F.size("context")).alias("predicted"))
        )
        with_predictions = skew_join(with_features, predictions, ["_setup"], "left")
        return with_predictions.select(*observations.columns, "predicted")


def train_category_model(observations: DataFrame) -> CategoryModel:
    """Train on all frames that have a category. Ties go to the category that sorts first."""
    most_frequent = F.min_by("category", F.struct(-F.col("n_frames"), "category"))
    rules = (
        observations.filter(F.col("category").isNotNull())
        .groupBy(_setup_features().alias("_setup"), "category")
        .count()
        .select(_explode_setup_prefixes(), "category", "count")
        .groupBy("context", "category")
        .agg(F.sum("count").alias("n_frames"))
        .groupBy("context")
        .agg(most_frequent.alias("predicted"), F.max("n_frames").alias("support"))
        .filter((F.size("context") <= 1) | (F.col("support") >= MIN_FRAMES))
    )
    return CategoryModel(truncate_lineage(rules.drop("support")))


def predict_categories(
    observations: DataFrame, train_before: str = "2024-01-01"
) -> DataFrame:
    """Train on the categorised frames taken before a date, and add ``predicted`` to all others."""
    is_before_cutoff = try_parse_timestamp(F.col("obs_timestamp")) < F.lit(
        train_before
    ).cast("timestamp_ntz")
    is_training = F.coalesce(
        F.col("category").isNotNull() & is_before_cutoff, F.lit(False)
    )
    model = train_category_model(observations.filter(is_training))
    return model.predict(observations.filter(~is_training))


def _setup_features() -> Column:
    """Build the feature array. Log exposure time is binned at three increasing resolutions."""
    log_exposure = F.log10(try_parse_number(F.col("exposition_time")))
    features = (
        F.col("obs_type"),
        F.floor((log_exposure + 1) / 2),
        try_parse_number(F.col("airmass")) >= 1,
        F.floor(log_exposure * 2),
        F.col("obs_nature"),
        F.col("instrument"),
        F.floor(log_exposure * 10),
        *map(F.col, _OPTICS_COLUMNS),
    )
    return F.array(*(feature.cast("string") for feature in features))


def _explode_setup_prefixes() -> Column:
    lengths = F.sequence(F.lit(0), F.size("_setup"))
    return F.explode(F.transform(lengths, lambda n: F.slice("_setup", 1, n))).alias(
        "context"
    )
