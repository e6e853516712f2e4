"""Learn roles, outage risks, profiles, config baselines and templates from fleet data."""

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netsieve.models import anomalies, outages, profiles, roles, templates
from netsieve.session import materialize
from netsieve.sources.fleet import Fleet, Source
from netsieve.sources.results import Results

# Hold out every fifth inventory position as a test set for measuring accuracy.
_HOLDOUT_STEP = 5


def role_classifier(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Predict device roles from designs to fill in missing roles and flag likely mislabels.

    Saves the model as ``role_model`` and its holdout accuracy as ``role_accuracy``. Skips training
    if a saved model is available in the source's previous results.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    split = (
        F.when(F.isnull("device_role"), "unlabelled")
        .when(F.col("host_pos") % _HOLDOUT_STEP == 0, "test")
        .otherwise("train")
    )
    labels = fleet.hosts.select("host", split.alias("split"), "device_role")
    hosts = materialize(labels.join(roles.design_features(fleet.designs), "host"))
    training = hosts.filter(F.col("split") == "train")
    if model_path := fleet.earlier_model("role_model"):
        model = PipelineModel.load(model_path)
    elif training.isEmpty():
        return roles.with_null_predictions(hosts)
    else:
        model = roles.train(training)
        results.versions("role_model").publish(model.save)
    predictions = roles.predict(model, hosts)
    is_correct = (F.col("predicted_role") == F.col("device_role")).cast("double")
    accuracy = predictions.filter(F.col("split") == "test").agg(
        F.count("*").alias("n_test"), F.avg(is_correct).alias("accuracy")
    )
    results.table("role_accuracy").replace(accuracy)
    return predictions


def link_outage_forecast(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Predict each interface's outage risk in the final week from earlier readings.

    The model is trained on the same task shifted back one week, to avoid leakage from the forecast
    week. Saves the model as ``outage_model`` and its ROC AUC as ``outage_auc``. Skips training if
    a saved model is available in the source's previous results.
    """
    fleet = Fleet(spark, source)
    results = Results(spark, out_dir)
    training_examples, test_examples = outages.examples(fleet.readings)
    if model_path := fleet.earlier_model("outage_model"):
        model = LogisticRegressionModel.load(model_path)
    else:
        model = outages.train(training_examples)
        results.versions("outage_model").publish(model.save)
    forecast = results.table("outage_forecast").replace(
        outages.predict(model, test_examples)
    )
    results.table("outage_auc").replace(outages.area_under_curve(forecast))
    return forecast


def device_profiles(
    spark: SparkSession, source: Source, *, max_profiles: int = 8
) -> DataFrame:
    """Cluster devices with similar designs into profiles that could share a template."""
    return profiles.cluster_device_profiles(Fleet(spark, source).designs, max_profiles)


def config_anomalies(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Rank devices by how anomalous their config is for their role, with the contributing lines.

    Overwrites the ``config_norms`` table with each line's relative frequency per role.
    """
    fleet = Fleet(spark, source)
    features = materialize(
        anomalies.extract_device_features(fleet.config_files, fleet.hosts)
    )
    frequencies = (
        Results(spark, out_dir)
        .table("config_norms")
        .replace(anomalies.compute_feature_frequencies(features))
    )
    return anomalies.score(features, frequencies)


def template_induction(
    spark: SparkSession, source: Source, out_dir: str | None = None
) -> DataFrame:
    """Split running configs into shared templates and per-device parameter values.

    Rendering a device's lines in order reconstructs its config, except for comments, whitespace
    and secrets. Overwrites the ``templates`` and ``device_lines`` tables.
    """
    results = Results(spark, out_dir)
    lines = materialize(templates.split_lines(Fleet(spark, source).config_files))
    learned_templates = results.table("templates").replace(
        templates.induce_templates(lines)
    )
    return results.table("device_lines").replace(
        templates.match_templates(lines, learned_templates)
    )
