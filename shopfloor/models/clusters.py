"""K-means clustering of machines by rejection rate, wastage and workload."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, count, least, lit, log, stddev_pop

from shopfloor.functions import measures as m
from shopfloor.sources.scratch import materialize


def cluster_machines(
    records: DataFrame, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Return each machine's metrics and ``cluster_no``, numbered by ascending rejection rate."""
    is_valid = (least("processed_qty", "produced_qty") > 0) & (
        F.col("rejected_qty") >= 0
    )
    machines = materialize(
        records.where(F.col("machine_code").isNotNull() & is_valid)
        .groupBy("machine_code")
        .agg(
            count("*").alias("records"),
            m.percent(F.sum("rejected_qty"), F.sum(m.units())).alias(
                "rejection_percent"
            ),
            m.percent(F.sum(m.wastage()), F.sum("processed_qty")).alias(
                "wastage_percent"
            ),
        )
    )
    features = _standardize_features(
        machines, [F.col("rejection_percent"), F.col("wastage_percent"), log("records")]
    )
    if not features:
        return machines.withColumn("cluster_no", lit(0))

    features_df = machines.withColumn("features", array_to_vector(array(*features)))
    model = KMeans(k=num_clusters, seed=seed, tol=0.01).fit(features_df)
    centroids = [tuple(centroid) for centroid in model.clusterCenters()]
    cluster_ranks = lit([sorted(centroids).index(centroid) for centroid in centroids])
    cluster_no = cluster_ranks[F.col("prediction")].alias("cluster_no")
    return model.transform(features_df).select(*machines.columns, cluster_no)


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale features to zero mean and unit variance, dropping constant ones as uninformative."""
    stats = df.select(*(array(avg(col), stddev_pop(col)) for col in features)).first()
    return [
        (feature - mean) / stddev
        for feature, (mean, stddev) in zip(features, stats, strict=True)
        if stddev
    ]
