"""Predict a transaction's gas usage and failure risk from features known before it is sent.

Both models are linear over hashed categorical features, so they have a fixed size and tolerate unseen values.
Training rows with identical features are first aggregated into one weighted row.
"""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml import Estimator, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession

from hexloom.functions import payloads
from hexloom.functions.quantities import to_double, to_long
from hexloom.functions.sql import literal, named
from hexloom.learning.fitting import fit_without_summary
from hexloom.operators.joins import union_all
from hexloom.operators.versions import get_latest_versions
from hexloom.sources.lake import Lake
from hexloom.sources.scratch import Staged, stage

TRAIN_UNTIL = datetime(2024, 2, 12)
NUM_HASHED_FEATURES = 2**16
MAX_ITERATIONS = 25

# Gas cost of a plain payment; the fallback prediction when there is no training data.
BASE_GAS = 21_000


def _log_bucket(value: str, buckets_per_doubling: int) -> str:
    return f"string(floor({buckets_per_doubling} * log2(1 + {value})))"


_METHOD = f"IF(to_address IS NULL, 'create', {payloads.selector()})"
_INPUT_SIZE = "coalesce(octet_length(input), 0)"

GAS_FEATURES = {
    "method": _METHOD,
    "contract_method": f"concat({payloads.complete_selector()}, to_address)",
    "method_size": f"concat({_METHOD}, ' ', {_log_bucket(_INPUT_SIZE, 3)})",
    "log_size": f"log1p({_INPUT_SIZE} / 500)",
}

RISK_FEATURES = {
    "method": _METHOD,
    "sender": "from_address",
    "contract": "IF(input = '0x', NULL, to_address)",
    "method_gas": f"concat({_METHOD}, ' ', {_log_bucket(to_double('gas'), 3)})",
    "priority": _log_bucket(to_double("max_priority_fee_per_gas"), 1),
    "pays": f"string({to_double('value')} > 0)",
}


def _split_train_test(
    lake: Lake, features: Mapping[str, str], outcome: str, train_until: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split transactions with a non-null ``outcome`` into train (arrived before ``train_until``) and test sets."""
    columns = (
        f"{expr} AS {name}" for name, expr in {**features, "outcome": outcome}.items()
    )
    transactions = stage(
        get_latest_versions(
            lake.table("raw_transactions"), ["transaction_hash"], *columns
        ).filter("outcome IS NOT NULL")
    )
    is_train = f"arrived_at < {literal(train_until)}"
    return transactions.filter(is_train), transactions.filter(f"NOT {is_train}")


def _fit_pipeline(
    labelled_df: DataFrame,
    features: Mapping[str, str],
    estimator: Estimator,
    penalty: float,
    priors: str,
) -> PipelineModel:
    """Fit an estimator on hashed features, with a ridge ``penalty`` worth that many rows regardless of dataset size.

    ``priors`` are the labels of synthetic featureless rows that keep the fit well-defined, even for empty input.
    """
    hasher = FeatureHasher(
        inputCols=list(features), outputCol="features", numFeatures=NUM_HASHED_FEATURES
    )
    train_df = union_all(
        [
            labelled_df,
            labelled_df.sparkSession.sql(
                f"SELECT explode(array({priors})) AS label, 1L AS weight"
            ),
        ]
    )
    with Staged(train_df, weight="sum(weight)") as staged:
        estimator = estimator.setParams(
            weightCol="weight",
            regParam=penalty / staged.metrics["weight"],
            standardization=False,
            maxIter=MAX_ITERATIONS,
        )
        return PipelineModel(
            [hasher, fit_without_summary(estimator, hasher.transform(staged.rows))]
        )


def gas_used_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit a log-linear regression on earlier successful transactions and return actual and predicted gas for later ones."""
    gas_used = f"IF(status = '0x1', nullif({to_long('gas_used')}, 0), NULL)"
    train_df, test_df = _split_train_test(
        Lake.of(spark, data_dir), GAS_FEATURES, gas_used, train_until
    )
    labelled_df = train_df.groupBy(*GAS_FEATURES).agg(
        *named(label="avg(ln(outcome))", weight="count(*)")
    )
    model = _fit_pipeline(
        labelled_df,
        GAS_FEATURES,
        LinearRegression(solver="l-bfgs"),
        penalty=0.3,
        priors=f"ln({BASE_GAS})",
    )
    return model.transform(test_df).selectExpr(
        "transaction_hash", "outcome AS gas_used", "exp(prediction) AS predicted_gas"
    )


def failure_risk_model(
    spark: SparkSession, data_dir: str, train_until: datetime = TRAIN_UNTIL
) -> DataFrame:
    """Fit a logistic regression on earlier transactions and return the outcome and predicted failure risk for later ones."""
    has_failed = "CASE status WHEN '0x0' THEN true WHEN '0x1' THEN false END"
    train_df, test_df = _split_train_test(
        Lake.of(spark, data_dir), RISK_FEATURES, has_failed, train_until
    )
    labelled_df = train_df.groupBy(*RISK_FEATURES, *named(label="double(outcome)")).agg(
        *named(weight="count(*)")
    )
    model = _fit_pipeline(
        labelled_df, RISK_FEATURES, LogisticRegression(), penalty=3.0, priors="0D, 1D"
    )
    predictions = model.transform(test_df).withColumn(
        "risk", vector_to_array("probability")[1]
    )
    return predictions.selectExpr("transaction_hash", "outcome AS failed", "risk")
