"""Predict from an interface's past readings whether it will be down in the coming week."""

from datetime import timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import interfaces, times
from netsieve.operators.audit import INTERFACE_KEY
from netsieve.operators.ordered import SLICE, Ordering
from netsieve.session import materialize

WEEK = times.to_micros(timedelta(days=7))

_N_FEATURES = 4
_RISK_DIGITS = 6


def _weekly_counts(readings: DataFrame) -> DataFrame:
    """Count distinct down readings per interface and week, numbering weeks backwards.

    Week 0 is the 7 days up to the latest reading, both ends inclusive; week 1 is the week before.
    """
    age = readings.agg(F.max(F.unix_micros("polled_at"))).scalar() - F.unix_micros(
        "polled_at"
    )
    week = F.call_function("div", age - 1, F.lit(WEEK)).alias("week")
    down_id = F.when(interfaces.is_down(), F.col("reading_id")).alias("down_id")
    return (
        readings.select(*INTERFACE_KEY, week, down_id, "admin_up")
        .groupBy(*INTERFACE_KEY, "week")
        .agg(
            F.count_distinct("down_id").alias("n_down"),
            F.bool_or("admin_up").alias("enabled"),
        )
    )


def _build_training_example(week: int) -> Column:
    """Build a struct of features from before ``week`` (``inputs``) and its label (``went_down``).

    The result is null if the interface has no readings before that week.
    """
    is_past = F.col("week") > week
    was_down = F.col("n_down") > 0
    n_weeks = F.max("week") - week
    # Use rates rather than counts so that the model generalizes to longer histories.
    features = F.array(
        F.log1p(F.try_divide(F.sum(F.when(is_past, F.col("n_down"))), n_weeks)),
        F.try_divide(F.count_if(is_past & was_down), n_weeks),
        F.try_divide(F.count_if(is_past & F.col("enabled")), F.count_if(is_past)),
        F.count_if((F.col("week") == week + 1) & was_down),
    )
    went_down = F.bool_or((F.col("week") == week) & was_down)
    return F.when(
        n_weeks > 0, F.struct(features.alias("inputs"), went_down.alias("went_down"))
    )


def examples(readings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return training examples for the second-to-last week and test examples for the last."""
    all_examples = materialize(
        _weekly_counts(readings)
        .groupBy(INTERFACE_KEY)
        .agg(
            _build_training_example(1).alias("past"),
            _build_training_example(0).alias("last"),
        )
    )
    train_df, test_df = (
        all_examples.dropna(subset=name).select(*INTERFACE_KEY, f"{name}.*")
        for name in ("past", "last")
    )
    return train_df, test_df


def train(train_df: DataFrame) -> LogisticRegressionModel:
    """Fit a logistic regression to the training set from ``examples``.

    Most examples are duplicates, so they are deduplicated and weighted by count before fitting.
    One all-zero example per class is added as a prior, so the model can be fitted on any history.
    """
    zero_features = F.array_repeat(F.lit(0.0), _N_FEATURES)
    prior = train_df.sparkSession.range(2, numPartitions=1).select(
        zero_features, F.col("id") == 1
    )
    with_prior = train_df.select("inputs", "went_down").union(prior)
    example_counts = with_prior.groupBy(with_prior.columns).count()
    weighted = example_counts.select(
        array_to_vector("inputs").alias("features"),
        F.col("went_down").cast("double").alias("label"),
        "count",
    )
    regression = LogisticRegression(
        regParam=0.001, maxIter=25, tol=1e-5, weightCol="count"
    )
    return regression.fit(materialize(weighted))


def predict(model: LogisticRegressionModel, df: DataFrame) -> DataFrame:
    """Return the predicted ``risk`` and the actual label for each example."""
    scored = model.transform(df.withColumn("features", array_to_vector("inputs")))
    risk = F.round(vector_to_array("probability")[1], _RISK_DIGITS)
    return scored.select(*INTERFACE_KEY, risk.alias("risk"), "went_down")


def area_under_curve(predictions: DataFrame) -> DataFrame:
    """Return one row with the class counts and the ROC ``auc``, counting ties as half."""
    counts_by_risk = (
        predictions.groupBy("risk")
        .agg(
            F.count_if("went_down").alias("n_down"),
            F.count_if(~F.col("went_down")).alias("n_up"),
        )
        .withColumn(SLICE, F.floor(F.col("risk") * 100))
    )
    ranked = Ordering([], ["risk"]).sum_before(counts_by_risk, "n_lower", F.col("n_up"))
    u_statistic = F.sum(F.col("n_down") * (F.col("n_lower") + F.col("n_up") / 2))
    return ranked.agg(
        F.sum("n_down").alias("n_down"),
        F.sum("n_up").alias("n_up"),
        F.try_divide(F.try_divide(u_statistic, F.sum("n_down")), F.sum("n_up")).alias(
            "auc"
        ),
    )
