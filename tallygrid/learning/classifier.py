"""Predict high-value transactions from item count and description, without using the total."""

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallygrid.functions.numbers import is_finite
from tallygrid.operators.transactions.descriptions import description_words
from tallygrid.operators.transactions.rule import (
    DEFAULT_RULE,
    ValueRule,
    drop_null_rows,
)
from tallygrid.sources import filesystem

# Item counts are encoded as cumulative threshold indicators, so rare large counts share features.
_ITEM_COUNT_THRESHOLDS = (1, 2, 3, 4, 5, 6, 8, 10, 15, 25)


def split_by_time(
    transactions_df: DataFrame, test_days: int = 7
) -> tuple[DataFrame, DataFrame]:
    """Split transactions into training and test sets, holding out the last ``test_days`` days.

    Rows without a timestamp or a finite total are dropped.
    """
    valid_df = drop_null_rows(transactions_df, "trans_at").filter(
        is_finite(F.col("trans_total"))
    )
    max_date = valid_df.agg(F.to_date(F.max("trans_at"))).first()[0]
    is_test = F.to_date("trans_at") > F.date_sub(F.lit(max_date), test_days)
    return valid_df.filter(~is_test), valid_df.filter(is_test)


def train_classifier(
    train_df: DataFrame,
    model_path: str,
    rule: ValueRule = DEFAULT_RULE,
    n_features: int = 1 << 16,
) -> None:
    """Fit a logistic regression on transactions with totals and save it to a new directory.

    Terms are hashed into ``n_features`` buckets, so model size is independent of vocabulary size.
    """
    spark = train_df.sparkSession
    filesystem.require_absent(spark, model_path)
    # Laplace smoothing: one blank example per class keeps the model well defined even if the
    # training data is empty or has only one class.
    prior_df = spark.range(2, numPartitions=1).toDF("label")
    examples_df = train_df.select(
        "trans_num_items", "trans_desc", rule.is_high().cast("long").alias("label")
    ).unionByName(prior_df, allowMissingColumns=True)
    # An L2 penalty of 1/n is a standard normal prior on each weight, which limits overfitting to
    # rare words.
    estimator = LogisticRegression(
        regParam=1 / examples_df.count(), standardization=False, tol=1e-3
    )
    estimator.fit(_with_features(examples_df, n_features)).save(model_path)


def score_transactions(transactions_df: DataFrame, model_path: str) -> DataFrame:
    """Use a saved model to add the ``probability`` that each transaction is high-value."""
    model = LogisticRegressionModel.load(model_path)
    scored_df = model.transform(_with_features(transactions_df, model.numFeatures))
    probability = vector_to_array("probability")[1].alias("probability")
    return scored_df.select(*transactions_df.columns, probability)


def backtest_classifier(
    transactions_df: DataFrame,
    model_path: str,
    rule: ValueRule = DEFAULT_RULE,
    test_days: int = 7,
) -> DataFrame:
    """Train on all but the last ``test_days`` days and score the held-out rows.

    Returns the test set with ``is_high`` and ``probability`` columns.
    """
    train_df, test_df = split_by_time(transactions_df, test_days)
    train_classifier(train_df, model_path, rule)
    return score_transactions(test_df.withColumn("is_high", rule.is_high()), model_path)


def _with_features(transactions_df: DataFrame, n_features: int) -> DataFrame:
    """Hash the description words, first word and item count thresholds into ``features``.

    The synthetic terms contain spaces to keep them distinct from description words.
    """
    threshold_terms = F.lit(
        [f"at least {threshold} items" for threshold in _ITEM_COUNT_THRESHOLDS]
    )
    n_thresholds_met = sum(
        F.when(F.col("trans_num_items") >= t, 1).otherwise(0)
        for t in _ITEM_COUNT_THRESHOLDS
    )
    first_word = F.array(F.concat_ws(" ", F.lit("starts with"), F.get("_words", 0)))
    terms_df = transactions_df.withColumn("_words", description_words()).withColumn(
        "_terms",
        F.concat("_words", first_word, F.slice(threshold_terms, 1, n_thresholds_met)),
    )
    return HashingTF(
        inputCol="_terms", outputCol="features", numFeatures=n_features
    ).transform(terms_df)
