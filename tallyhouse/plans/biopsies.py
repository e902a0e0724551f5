"""Classify biopsies as malignant or benign from their cell measurements."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.recoding import if_else
from tallyhouse.operators.classification import confusion_matrix, fit_classifier
from tallyhouse.operators.rows import filter_by_values
from tallyhouse.operators.snapshots import checkpoint
from tallyhouse.sources.tables import read_table

log = logging.getLogger(__name__)

BENIGN, MALIGNANT = "B", "M"
MEASUREMENT_SUFFIXES = ("_mean", "_se", "_worst")


def score_holdout(biopsies: DataFrame) -> DataFrame:
    """Train on the labelled biopsies of the main cohort, and score every holdout biopsy."""
    feature_columns = [
        name for name in biopsies.columns if name.endswith(MEASUREMENT_SUFFIXES)
    ]
    training = _filter_labelled(filter_by_values(biopsies, "cohort", "main"))
    model = fit_classifier(training, feature_columns, F.col("diagnosis") == MALIGNANT)
    return (
        filter_by_values(biopsies, "cohort", "holdout")
        .select("biopsy_id", "diagnosis", model.probability().alias("probability_m"))
        .withColumn(
            "predicted", if_else(F.col("probability_m") >= 0.5, MALIGNANT, BENIGN)
        )
    )


def holdout_report(predictions: DataFrame) -> DataFrame:
    """Compute the confusion matrix and accuracy for predictions on labelled biopsies."""
    return confusion_matrix(_filter_labelled(predictions), "diagnosis", "predicted")


def biopsy_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the holdout biopsies, and log the confusion matrix and accuracy."""
    predictions = checkpoint(score_holdout(read_table(spark, data_dir, "biopsies")))
    if rows := sorted(holdout_report(predictions).collect()):
        matrix = {f"{row.diagnosis} as {row.predicted}": row.row_count for row in rows}
        log.info("Holdout accuracy %.4f, confusion matrix %s", rows[0].accuracy, matrix)
    return predictions


def biopsy_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count holdout biopsies by diagnosis and prediction, and include the overall accuracy."""
    return holdout_report(score_holdout(read_table(spark, data_dir, "biopsies")))


def _filter_labelled(biopsies: DataFrame) -> DataFrame:
    return filter_by_values(biopsies, "diagnosis", BENIGN, MALIGNANT)
