"""Segment customers by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.money import total_or_zero, sum_amounts
from reelmart.functions.timestamps import (
    TimestampLike,
    calendar_date,
    resolve_job_timestamp,
)
from reelmart.sources.operational import Source
from reelmart.sources.scratch import materialize_and_measure

FEATURE_COLUMNS = ("rentals", "idle_days", "paid")
# A standard deviation below this is floating-point noise on a constant feature.
_MIN_STDDEV = 1e-9


def customer_segments(
    spark: SparkSession,
    source_dir: str,
    as_of: TimestampLike = "now",
    segments: int = 5,
) -> DataFrame:
    """Cluster customers with k-means, numbering the segments in ascending order of spending.

    Features are log-transformed and standardized so that outliers such as shared accounts do not skew the centroids.
    """
    moments = F.array(
        *(
            F.array(F.avg(F.log1p(name)), F.stddev_pop(F.log1p(name)))
            for name in FEATURE_COLUMNS
        )
    )
    customers, stats = materialize_and_measure(
        build_customer_features(Source(spark, source_dir), as_of), moments
    )
    if customers.isEmpty():
        return customers.withColumn("segment", F.lit(0))
    standardized = (
        (F.log1p(name) - mean) / stddev if stddev > _MIN_STDDEV else F.lit(0.0)
        for name, (mean, stddev) in zip(FEATURE_COLUMNS, stats, strict=True)
    )
    features = customers.withColumn("features", array_to_vector(F.array(*standardized)))
    # The block solver fails when there are fewer distinct points than segments.
    model = KMeans(k=segments, seed=1, maxIter=50, tol=0.01, solver="row").fit(features)
    spending = [
        centroid[FEATURE_COLUMNS.index("paid")] for centroid in model.clusterCenters()
    ]
    clusters_by_spending = sorted(range(len(spending)), key=spending.__getitem__)
    segment = F.array_position(F.lit(clusters_by_spending), F.col("prediction")) - 1
    return model.transform(features).select(
        *customers.columns, segment.cast("int").alias("segment")
    )


def build_customer_features(source: Source, as_of: TimestampLike) -> DataFrame:
    """Compute the rental count, days since the last rental and total paid for each customer with a dated rental."""
    idle_days = F.datediff(
        calendar_date(resolve_job_timestamp(source.spark, as_of)),
        calendar_date(F.max("rental_date")),
    )
    rental_stats = (
        source["rental"]
        .dropna(subset=["customer_id", "rental_date"])
        .groupBy("customer_id")
        .agg(
            F.count("*").alias("rentals"),
            F.greatest(idle_days, F.lit(0)).alias("idle_days"),
        )
    )
    payment_totals = (
        source["payment"]
        .groupBy("customer_id")
        .agg(sum_amounts("amount").alias("paid"))
        .filter("paid > 0")
    )
    return rental_stats.join(payment_totals, "customer_id", "left").withColumn(
        "paid", total_or_zero("paid")
    )
