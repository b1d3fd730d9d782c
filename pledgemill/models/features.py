"""Feature engineering for the classifiers: labelling, category encoding and scaling."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pledgemill.errors import TrainingDataError
from pledgemill.functions.measures import is_successful
from pledgemill.functions.times import UNKNOWN_LAUNCH_DAY, epoch_seconds
from pledgemill.operators.joins import Lookup
from pledgemill.operators.ranking import with_row_numbers
from pledgemill.sources.scratch import checkpoint

CATEGORY_CODE_COLUMN = "category_code"


@dataclass(frozen=True)
class Features:
    """A model's input columns: numeric features and at most one categorical feature."""

    numeric: tuple[str, ...]
    category: str | None = None

    @property
    def columns(self) -> list[str]:
        return [*self.numeric, self.category] if self.category else list(self.numeric)

    @property
    def encoded_columns(self) -> list[str]:
        """The feature columns, with the categorical column replaced by its code column."""
        return (
            [*self.numeric, CATEGORY_CODE_COLUMN]
            if self.category
            else list(self.numeric)
        )

    def available_in(self, df: DataFrame) -> "Features":
        """Return the subset of features present in `df`."""
        available = Features(
            tuple(name for name in self.numeric if name in df.columns),
            self.category if self.category in df.columns else None,
        )
        if not available.columns:
            raise TrainingDataError(f"The table has none of {', '.join(self.columns)}.")
        return available


# The number of backers is known only once a campaign is over, so models on these features explain
# outcomes in hindsight. Use PRELAUNCH_FEATURES for forecasting.
HINDSIGHT_FEATURES = Features(("usd_goal_real", "backers"), "main_category")
PRELAUNCH_FEATURES = Features(
    ("log_goal", "log_days", "launch_unknown", "ends_first"), "main_category"
)


def with_target(campaigns: DataFrame) -> DataFrame:
    """Add `target`: 1 for a successful campaign, 0 otherwise."""
    return campaigns.withColumn("target", is_successful().cast("int"))


def with_prelaunch_features(campaigns: DataFrame) -> DataFrame:
    """Add signed logs of the goal and planned duration in days, and two invalid-date flags.

    The flags absorb the effect of a placeholder launch date or a deadline before the launch, so
    that these durations do not bias the fit for valid ones.
    """
    launched = F.col("launched")
    seconds = epoch_seconds(F.col("deadline")) - epoch_seconds(launched)
    days = seconds.cast("double") / (24 * 60 * 60)
    goal = F.col("usd_goal_real")
    return campaigns.withColumns(
        {
            "log_goal": F.signum(goal) * F.log1p(F.abs(goal)),
            "log_days": F.signum(days) * F.log1p(F.abs(days)),
            "launch_unknown": (launched.cast("date") == F.lit(UNKNOWN_LAUNCH_DAY)).cast(
                "double"
            ),
            "ends_first": (days < 0).cast("double"),
        }
    )


def labelled_rows(
    campaigns: DataFrame, features: Features = HINDSIGHT_FEATURES
) -> DataFrame:
    """Return the id, features and target of every campaign with no missing features."""
    complete = campaigns.dropna(subset=features.columns)
    return with_target(complete).select("id", *features.columns, "target")


def category_codes(df: DataFrame, category: str) -> Lookup:
    """Assign zero-based codes to a column's distinct non-null values, in code-point order."""
    labels = df.select(category).dropna().distinct()
    indexed = with_row_numbers(labels, [category], CATEGORY_CODE_COLUMN)
    return Lookup(
        checkpoint(
            indexed.withColumn(
                CATEGORY_CODE_COLUMN, F.col(CATEGORY_CODE_COLUMN).cast("int")
            )
        ),
        [category],
    )


def label_encode(df: DataFrame, codes: Lookup | None) -> DataFrame:
    """Add `category_code` from the `category_codes` lookup, if any. Unknown categories get null."""
    return df if codes is None else codes.join(df)


@dataclass(frozen=True)
class Scaling:
    """The mean and population standard deviation used to standardise each column."""

    means: Mapping[str, float] = field(default_factory=dict)
    scales: Mapping[str, float] = field(default_factory=dict)

    @classmethod
    def fit(cls, train_df: DataFrame, columns: Sequence[str]) -> "Scaling":
        """Fit on the training data in one pass. A standard deviation of 0 is replaced with 1."""
        if not columns:
            return cls()
        means, stddevs = train_df.agg(
            F.array(
                *[_unless_constant(name, F.avg(name), F.min(name)) for name in columns]
            ),
            F.array(
                *[
                    _unless_constant(name, F.stddev_pop(name), F.lit(0.0))
                    for name in columns
                ]
            ),
        ).first()
        return cls(
            {name: mean or 0.0 for name, mean in zip(columns, means)},
            {name: stddev or 1.0 for name, stddev in zip(columns, stddevs)},
        )

    @classmethod
    def fit_weighted(
        cls, weighted_df: DataFrame, columns: Sequence[str], weight: Column
    ) -> "Scaling":
        """Like `fit`, but each row represents `weight` identical training rows."""
        if not columns:
            return cls()

        def weighted_mean(value: Column) -> Column:
            average = F.sum(value * weight.cast("double")) / F.sum(weight)
            return _unless_constant(value, average, F.min(value))

        means = dict(
            zip(
                columns,
                weighted_df.agg(
                    *[weighted_mean(F.col(name)) for name in columns]
                ).first(),
            )
        )
        stddev_exprs = [
            F.sqrt(weighted_mean((F.col(name) - means[name]) ** 2)) for name in columns
        ]
        stddevs = zip(columns, weighted_df.agg(*stddev_exprs).first())
        return cls(means, {name: stddev or 1.0 for name, stddev in stddevs})

    def standardised(self, name: str) -> Column:
        """Return the z-score of a column."""
        return (F.col(name) - self.means[name]) / self.scales[name]


def _unless_constant(
    value: Column | str, statistic: Column, fallback: Column
) -> Column:
    """Return `statistic`, or `fallback` if `value` is constant.

    Rounding error in a sum could otherwise give a constant column a nonzero standard deviation.
    """
    return F.when(F.min(value) < F.max(value), statistic).otherwise(fallback)


def input_column(name: str) -> str:
    """Return the name of the MLlib input column that `with_model_inputs` adds for a feature."""
    return f"_input_{name}"


def with_model_inputs(
    encoded_df: DataFrame, features: Features, scaling: Scaling
) -> DataFrame:
    """Add numeric MLlib inputs. MLlib rejects nulls, so they become -1, never a category code."""

    def build_input(name: str) -> Column:
        value = scaling.standardised(name) if name in scaling.means else F.col(name)
        return F.coalesce(value.cast("double"), F.lit(-1.0))

    return encoded_df.withColumns(
        {input_column(c): build_input(c) for c in features.encoded_columns}
    )
