"""Customer value segmentation by booking frequency and average spend per booking."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from nightledger.models.features import SEED
from nightledger.operators.rules import drop_null_rows
from nightledger.plans.kpis import kpi_customer_value
from nightledger.sources.scratch import cached, materialize, materialized

NUM_SEGMENTS = 5

_FEATURE_COLUMNS = ("log_bookings", "log_ticket")

# K-means can converge with an empty cluster, in which case it is retried with a different initialization.
_INIT_MODES = ("k-means||", "random", "random", "random", "random")


def segment_customers(
    customer_value_df: DataFrame, num_segments: int = NUM_SEGMENTS
) -> DataFrame:
    """Cluster customers with k-means on log-transformed booking count and average ticket.

    Segments are numbered from 1 by ascending ticket. Customers with identical features are aggregated into one
    weighted point for fitting.
    """
    customers_df = drop_null_rows(customer_value_df, ["avg_ticket"]).select(
        "customer_id",
        F.log1p("bookings_count").alias("log_bookings"),
        F.log1p("avg_ticket").alias("log_ticket"),
    )
    customers_df = materialize(customers_df, "customers")
    with materialized(
        customers_df.groupBy(*_FEATURE_COLUMNS).count(), "points"
    ) as agg_df, cached(_with_feature_vector(agg_df)) as points_df:
        k = min(num_segments, points_df.count())
        if k < 2:
            return customers_df.withColumn("segment", F.lit(1))
        model, cluster_ids = _fit_nonempty_clusters(points_df, k)
    segment = F.array_position(F.lit(cluster_ids), F.col("prediction")).cast("int")
    return model.transform(_with_feature_vector(customers_df)).select(
        *customers_df.columns, segment.alias("segment")
    )


def _fit_nonempty_clusters(
    points_df: DataFrame, k: int
) -> tuple[KMeansModel, list[int]]:
    """Return a model with ``k`` non-empty clusters, and its cluster IDs sorted by mean log ticket, then log bookings."""
    centroid_exprs = [
        (F.sum(F.col(name) * F.col("count")) / F.sum("count")).alias(name)
        for name in _FEATURE_COLUMNS
    ]
    for attempt, init_mode in enumerate(_INIT_MODES):
        kmeans = KMeans(
            k=k,
            weightCol="count",
            initMode=init_mode,
            seed=SEED + attempt,
            maxIter=100,
            tol=2e-3,
        )
        model = kmeans.fit(points_df)
        clusters = (
            model.transform(points_df)
            .groupBy("prediction")
            .agg(*centroid_exprs)
            .take(k)
        )
        if len(clusters) == k:
            clusters.sort(
                key=lambda cluster: (cluster.log_ticket, cluster.log_bookings)
            )
            return model, [cluster.prediction for cluster in clusters]
    raise RuntimeError(
        f"K-means left a segment empty in each of {len(_INIT_MODES)} starts."
    )


def _with_feature_vector(df: DataFrame) -> DataFrame:
    return df.withColumn("features", array_to_vector(F.array(*_FEATURE_COLUMNS)))


def customer_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to one of five value segments."""
    return segment_customers(kpi_customer_value(spark, data_dir))
