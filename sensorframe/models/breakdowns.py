"""Classifiers for breakdown risk and breakdown cause."""

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorframe.functions.times import HOUR, MINUTE, midnight
from sensorframe.models.condition import (
    CONDITION,
    DEFAULT_CUT,
    machine_condition,
    with_features,
    with_prior,
)
from sensorframe.operators.asof import asof_join
from sensorframe.plans.maintenance.alerts import WARNING_HOURS, with_breakdown_label
from sensorframe.schemas import MACHINE_ID, WINDOW_END, WINDOW_START
from sensorframe.sources.register import breakdowns
from sensorframe.sources.scratch import materialize, new_scratch_path
from sensorframe.sources.tables import read_feeds, read_table


def fit_risk(
    condition: DataFrame, orders: DataFrame, cut: dt.datetime, model_path: str
) -> None:
    """Fit a logistic regression on `machine_condition` to predict a breakdown within six hours.

    Trains only on hours whose outcome was fully known at the cutoff. Saves the model to `model_path`, which must not
    already exist.
    """
    eligible_hours = condition.filter(
        F.col(WINDOW_END) <= cut - dt.timedelta(hours=WARNING_HOURS)
    )
    examples = with_features(
        with_breakdown_label(eligible_hours, orders), CONDITION
    ).withColumn("label", F.col("broke_down").cast("double"))
    train_df = materialize(
        with_prior(examples, len(CONDITION), {"label": 0.0}, {"label": 1.0})
    )
    LogisticRegression(regParam=0.003).fit(train_df).save(model_path)


def score_risk(condition: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to score each machine-hour's ``risk`` of a breakdown within six hours of the window end."""
    scored = LogisticRegressionModel.load(model_path).transform(
        with_features(condition, CONDITION)
    )
    return scored.select(
        MACHINE_ID, WINDOW_START, vector_to_array("probability")[1].alias("risk")
    )


def breakdown_risk_model(
    spark: SparkSession, data_dir: str, cut: dt.date = DEFAULT_CUT
) -> DataFrame:
    """Return the predicted breakdown risk and actual outcome for each machine-hour from the cutoff onward."""
    orders = read_table(spark, data_dir, "maintenance_orders")
    condition = materialize(machine_condition(*read_feeds(spark, data_dir)))
    model_path = new_scratch_path(spark, "risk-model")
    fit_risk(condition, orders, midnight(cut), model_path)
    risk_scores = score_risk(
        condition.filter(F.col(WINDOW_START) >= midnight(cut)), model_path
    )
    return with_breakdown_label(risk_scores, orders).select(
        MACHINE_ID, WINDOW_START, "broke_down", "risk"
    )


def condition_at_breakdowns(
    log: DataFrame, vibration: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each breakdown with condition ``features`` from the machine's last ten-minute window that ended before it.

    All features default to 0 if there is no such window in the preceding six hours.
    """
    events = breakdowns(orders).select("order_id", MACHINE_ID, "started_at", "cause")
    condition = machine_condition(log, vibration, 10 * MINUTE).drop(WINDOW_START)
    starts = events.select(MACHINE_ID, "started_at").distinct()
    matched = asof_join(
        starts,
        condition,
        [MACHINE_ID],
        "started_at",
        WINDOW_END,
        6 * HOUR,
        block_seconds=24 * HOUR,
    )
    enriched = events.join(matched.fillna(0.0, CONDITION), [MACHINE_ID, "started_at"])
    return with_features(enriched, CONDITION).select(*events.columns, "features")


def fit_causes(events: DataFrame) -> PipelineModel | None:
    """Fit a multinomial logistic regression that adds ``predicted_cause``. Return None if no cause is known."""
    examples = events.filter(F.isnotnull("cause"))
    if examples.isEmpty():
        return None
    indexer = StringIndexer(
        inputCol="cause", outputCol="label", stringOrderType="alphabetAsc"
    ).fit(examples)
    classifier = LogisticRegression(family="multinomial", regParam=0.02)
    label_converter = IndexToString(
        inputCol="prediction",
        outputCol="predicted_cause",
        labels=indexer.labelsArray[0],
    )
    return Pipeline(stages=[classifier, label_converter]).fit(
        indexer.transform(examples)
    )


def breakdown_cause_model(
    spark: SparkSession, data_dir: str, cut: dt.date = DEFAULT_CUT
) -> DataFrame:
    """Predict the cause of each breakdown from the cutoff onward, using the readings that preceded it."""
    orders = read_table(spark, data_dir, "maintenance_orders")
    events = materialize(condition_at_breakdowns(*read_feeds(spark, data_dir), orders))
    is_train = F.col("started_at") < midnight(cut)
    model = fit_causes(events.filter(is_train))
    test_df = events.filter(~is_train)
    scored = (
        model.transform(test_df)
        if model
        else test_df.withColumn("predicted_cause", F.lit(None).cast("string"))
    )
    return scored.select("order_id", MACHINE_ID, "cause", "predicted_cause")
