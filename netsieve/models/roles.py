"""Predict a device's role from its design."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StringIndexer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from netsieve.functions import interfaces, ipv4
from netsieve.functions.arrays import length_of
from netsieve.session import materialize

_POINT_TO_POINT_MASKS = ("255.255.255.252", "255.255.255.254")


def count_by_type() -> list[Column]:
    """Count a design's interfaces, returning one column per known interface type."""

    def count_with_prefix(prefix: str) -> Column:
        return length_of(
            F.filter("interfaces.name", lambda name: name.startswith(prefix))
        )

    return [count_with_prefix(prefix) for prefix in interfaces.TYPES]


def design_features(designs: DataFrame) -> DataFrame:
    """Extract log-scaled structural features (``counts``) from each host's design."""
    areas = F.array_compact(
        F.transform("interfaces.ospf_config.area", ipv4.id_to_number)
    )
    array_columns = [
        F.col("interfaces"),
        F.filter(
            "interfaces.ipv4", lambda address: ipv4.is_public(ipv4.to_number(address))
        ),
        F.filter("interfaces.mask", lambda mask: mask.isin(*_POINT_TO_POINT_MASKS)),
        F.filter("interfaces.mtu", lambda mtu: mtu > interfaces.DEFAULT_MTU),
        F.filter("interfaces.description", lambda text: text.startswith("link to ")),
        F.filter(areas, lambda area: area == 0),
        F.array_distinct(areas),
        F.col("ospf.no_passives"),
        F.col("ospf.nets"),
        F.col("keychains"),
    ]
    counts = [*count_by_type(), *map(length_of, array_columns)]
    return designs.select("host", F.array(*map(F.log1p, counts)).alias("counts"))


def train(train_df: DataFrame) -> PipelineModel:
    """Fit a multinomial logistic regression that predicts ``device_role`` from ``counts``.

    Training uses no randomness, so it is independent of partitioning, and regularization prevents
    overfitting to incorrect labels. Identical examples are deduplicated and weighted by count.
    """
    example_counts = materialize(train_df.groupBy("counts", "device_role").count())
    stages = [
        StringIndexer(
            inputCol="device_role", outputCol="label", stringOrderType="alphabetAsc"
        ),
        LogisticRegression(regParam=0.01, maxIter=30, tol=1e-4, weightCol="count"),
    ]
    return Pipeline(stages=stages).fit(
        example_counts.withColumn("features", array_to_vector("counts"))
    )


def predict(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Replace ``counts`` with ``predicted_role`` and the prediction's ``confidence``."""
    indexer, classifier = model.stages
    scored = classifier.transform(
        features.withColumn("features", array_to_vector("counts"))
    )
    return scored.select(
        *features.drop("counts").columns,
        F.get(F.lit(indexer.labels), F.col("prediction").cast("int")).alias(
            "predicted_role"
        ),
        F.round(F.array_max(vector_to_array("probability")), 6).alias("confidence"),
    )


def with_null_predictions(features: DataFrame) -> DataFrame:
    """Return null predictions in the schema of ``predict``, for fleets without training labels."""
    return features.drop("counts").withColumns(
        {
            "predicted_role": F.lit(None).cast("string"),
            "confidence": F.lit(None).cast("double"),
        }
    )
