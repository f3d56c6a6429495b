"""Predict which rentals will incur a late fee.

The model is a logistic regression with one effect per level of a few categorical factors. Factors are fitted
sequentially, each with a regularised Newton step on the residuals of the previous ones, which takes a single
grouped aggregation. The effects are stored as tables and joined in, since there is one for every customer.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.fees import days_late
from reelmart.functions.timestamps import TimestampLike, timestamp_literal
from reelmart.operators.lookups import skew_aware_join
from reelmart.plans.pricing import with_rental_rate
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize_and_measure
from reelmart.sources.table_store import TableStore

# Each factor's level, using only data known at checkout. Wrapping it in a struct makes null an ordinary level.
FACTORS = {
    "terms": "struct(dayofweek(rental_date) AS weekday, rental_rate)",
    "customer": "struct(customer_id)",
}
# L2 penalty (the inverse of an effect's prior variance). It shrinks the effects of rare levels toward zero.
REGULARISATION = 1.0


def predict_late_return(
    spark: SparkSession,
    source_dir: str,
    cutoff: TimestampLike,
    model_dir: str | None = None,
) -> DataFrame:
    """Train on rentals returned before ``cutoff``, save the model, and score rentals starting at or after it."""
    source = Source(spark, source_dir)
    model_store = source.open_target(model_dir)
    train(source, model_store, cutoff)
    return score_late_return(spark, source_dir, model_store.location, since=cutoff)


def score_late_return(
    spark: SparkSession, source_dir: str, model_dir: str, since: TimestampLike
) -> DataFrame:
    """Use a saved model to predict the late-return probability of each rental starting at or after ``since``."""
    source = Source(spark, source_dir)
    model_store = TableStore(spark, model_dir)
    effects = {factor: model_store.read(f"effect_{factor}") for factor in FACTORS}
    rentals = _with_factor_levels(
        source,
        source["rental"].filter(F.col("rental_date") >= timestamp_literal(since)),
    )
    scored = rentals.withColumn("log_odds", F.lit(model_store.marks["intercept"]))
    for factor in FACTORS:
        scored = _add_effect(scored, factor, effects[factor])
    return scored.select("rental_id", _probability().alias("late_probability"))


def train(source: Source, model_store: TableStore, cutoff: TimestampLike) -> None:
    """Fit the model and commit it as the latest version in ``model_store``."""
    cutoff_ts = timestamp_literal(cutoff)
    returned_rentals = source["rental"].filter(
        (F.col("rental_date") < cutoff_ts) & (F.col("return_date") < cutoff_ts)
    )
    is_late = (days_late("rental_date", "return_date") > 0).cast("int")
    examples, intercept = materialize_and_measure(
        _with_factor_levels(source, returned_rentals).select(
            *FACTORS, is_late.alias("late")
        ),
        F.expr("ln((count_if(late = 1) + 1) / (count_if(late = 0) + 1))"),
    )
    examples = examples.withColumn("log_odds", F.lit(intercept))
    predicted = _probability()
    newton_step = F.sum(F.col("late") - predicted) / (
        F.sum(predicted * (1 - predicted)) + REGULARISATION
    )
    with model_store.transaction() as txn:
        txn.marks["intercept"] = intercept
        for factor in FACTORS:
            txn.drop(f"effect_{factor}")
            effects = examples.groupBy(factor).agg(newton_step.alias("effect"))
            examples = _add_effect(
                examples, factor, txn.append_and_read(f"effect_{factor}", effects)
            )


def _with_factor_levels(source: Source, rentals: DataFrame) -> DataFrame:
    return with_rental_rate(source, rentals).withColumns(
        {factor: F.expr(level) for factor, level in FACTORS.items()}
    )


def _add_effect(df: DataFrame, factor: str, effects: DataFrame) -> DataFrame:
    joined = skew_aware_join(df, effects, [factor])
    return joined.withColumn("log_odds", F.expr("log_odds + coalesce(effect, 0)")).drop(
        "effect"
    )


def _probability() -> Column:
    return F.expr("1 / (1 + exp(-log_odds))")
