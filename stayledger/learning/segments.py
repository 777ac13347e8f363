"""Market segmentation: cluster listings by price, occupancy and capacity."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayledger.functions.columns import alias_columns
from stayledger.functions.measures import is_active
from stayledger.session import materialize

# A standard deviation below this is rounding noise, which standardisation would amplify.
_MIN_STDDEV = 1e-9


def segment_listings(
    listings: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Average each listing's features over its active months and assign a k-means ``segment`` on their z-scores."""
    feature_aggs = {
        "avg_log_price": F.avg(F.log("price")),
        "avg_stays": F.avg("stays_in_month"),
        "avg_accommodates": F.avg("accommodates"),
    }
    active = listings.filter(
        is_active() & (F.col("price") > 0) & F.col("accommodates").isNotNull()
    )
    listing_features = materialize(
        active.groupBy("listing_id").agg(*alias_columns(**feature_aggs)), "listings"
    )
    feature_stats = listing_features.select(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_aggs)
    ).first()
    scaled_cols = [
        (F.col(name) - mean) / stddev
        for name, (mean, stddev) in zip(feature_aggs, feature_stats)
        if stddev and stddev > _MIN_STDDEV
    ]
    if not scaled_cols:
        return listing_features.withColumn("segment", F.lit(0))
    training_data = listing_features.withColumn(
        "features", array_to_vector(F.array(*scaled_cols))
    )
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.02, maxIter=50, predictionCol="segment"
    )
    return kmeans.fit(training_data).transform(training_data).drop("features")
