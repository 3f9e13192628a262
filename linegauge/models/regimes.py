"""Operating regimes: clusters of station days with similar average duration and defect rate."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linegauge.functions.measures import is_defective
from linegauge.schemas import DURATION
from linegauge.sources.scratch import checkpoint
from linegauge.sources.tables import Table
from linegauge.warehouse.cleansing import filter_dated_rows

_MEASURES = ("avg_seconds", "defect_rate")


def cluster_station_days(
    log: DataFrame, centroid_table: Table, num_clusters: int = 5, seed: int = 0
) -> DataFrame:
    """Assign each station day a ``cluster`` by k-means on its standardised measures, and overwrite ``centroid_table``."""
    station_days = checkpoint(
        filter_dated_rows(log, "station_id", DURATION)
        .groupBy("station_id", F.col("timestamp").cast("date").alias("day"))
        .agg(
            F.avg(DURATION).alias("avg_seconds"),
            F.avg(is_defective().cast("int")).alias("defect_rate"),
        )
    )
    stats = station_days.agg(
        *[F.struct(F.avg(name), F.stddev_pop(name)) for name in _MEASURES]
    ).first()
    standardised = {
        f"standard_{name}": (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
        for name, (mean, stddev) in zip(_MEASURES, stats)
    }
    features_df = station_days.withColumns(standardised)
    if any(stddev for _, stddev in stats):
        features_df = VectorAssembler(
            inputCols=list(standardised), outputCol="features"
        ).transform(features_df)
        model = KMeans(
            k=num_clusters, seed=seed, predictionCol="cluster", maxIter=100, tol=1e-3
        ).fit(features_df)
        clustered = model.transform(features_df)
    else:
        clustered = features_df.withColumn("cluster", F.lit(0))
    centroid_aggs = [F.avg(name).alias(name) for name in (*_MEASURES, *standardised)]
    centroid_table.overwrite(
        clustered.groupBy("cluster").agg(
            F.count("*").alias("station_days"), *centroid_aggs
        )
    )
    return clustered.select(*station_days.columns, "cluster")
