"""Quality of experience (QoE) segments: k-means clusters of plays by startup time, stall time and bitrate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, lit, log1p, zeroifnull

from playledger.functions.values import MILLION
from playledger.operators import sessions
from playledger.sources.workspace import cached

_METRIC_COLUMNS = ("startup_ms", "stall_ms", "bitrate_kbps")


def compute_qoe_metrics(events: DataFrame) -> DataFrame:
    """Return startup time, stall time and mean bitrate for each session with a startup time and a bitrate report."""
    summaries = sessions.summarize(
        events,
        [
            "attempt_client_ms",
            "play_client_ms",
            "stall_ms",
            "bitrate_millionths",
            "bitrate_reports",
        ],
    )
    return summaries.select(
        "sessid",
        sessions.startup_ms().alias("startup_ms"),
        zeroifnull("stall_ms").alias("stall_ms"),
        (col("bitrate_millionths") / MILLION / col("bitrate_reports")).alias(
            "bitrate_kbps"
        ),
    ).dropna()


def cluster_plays(plays: DataFrame, n_clusters: int = 4, n_init: int = 3) -> DataFrame:
    """Add a ``cluster`` column to the output of :func:`compute_qoe_metrics`. The input is scanned several times.

    The metrics have long tails and different units, so they are log-transformed and standardized first.
    K-means can converge to a poor local optimum, so the lowest-cost model of ``n_init`` runs is used.
    """
    if plays.isEmpty():
        return plays.withColumn("cluster", lit(0))
    log_df = plays.withColumn(
        "logs", array_to_vector(array(*map(log1p, _METRIC_COLUMNS)))
    )
    scaled_df = (
        StandardScaler(inputCol="logs", outputCol="features", withMean=True)
        .fit(log_df)
        .transform(log_df)
    )
    kmeans = KMeans(k=n_clusters, tol=0.01, predictionCol="cluster")
    with cached(scaled_df.select("features")) as train_df:
        models = [kmeans.fit(train_df, {kmeans.seed: seed}) for seed in range(n_init)]
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return best_model.transform(scaled_df).select(*plays.columns, "cluster")
