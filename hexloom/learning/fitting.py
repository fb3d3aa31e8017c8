"""Helpers for fitting Spark ML models that must be serialized to executors."""

from pyspark.ml import Estimator, Model
from pyspark.sql import DataFrame


def fit_without_summary(estimator: Estimator, train_df: DataFrame) -> Model:
    """Fit a model and drop its training summary.

    A binary classifier's summary references the session, which Spark 4.1 cannot serialize once a
    query has used an ``Observation``. Keeping the summary would then make inference fail.
    """
    model = estimator.fit(train_df)
    model._java_obj.setSummary(train_df.sparkSession._jvm.scala.Option.empty())
    return model
