"""Segment users by browsing, purchasing and visit frequency."""

import logging
from functools import reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    bit_count,
    lit,
    log1p,
    stddev_pop,
    struct,
    unix_date,
)

from cartlake.functions.events import FUNNEL_STEPS, funnel_counts, all_not_null
from cartlake.operators.idsets import bit_mask, bitmap_union_agg, word_index
from cartlake.operators.totals import sum_by_key
from cartlake.sources.scratch import materialize

SEGMENT_FEATURES = (*FUNNEL_STEPS, "active_days")

log = logging.getLogger(__name__)


def user_segments(
    lake_rows: DataFrame, num_segments: int = 5, seed: int = 7
) -> DataFrame:
    """Cluster users with k-means on their log-transformed, standardised `SEGMENT_FEATURES`.

    Many users have identical counts, so the model is fitted on distinct feature vectors weighted by user count.
    This has the same optimum as clustering individual users.
    """
    day = unix_date("event_date")
    period_counts = (
        lake_rows.filter(all_not_null("user_id"))
        .groupBy("user_id", word_index(day).alias("period"))
        .agg(
            *funnel_counts(),
            bit_count(bitmap_union_agg(bit_mask(day))).alias("active_days")
        )
    )
    users = materialize(sum_by_key(["user_id"], period_counts.drop("period")))
    points = materialize(users.groupBy(*SEGMENT_FEATURES).count())
    if points.count() < 2:
        return users.withColumn("segment", lit(0))
    features = _standardise_features(users)
    kmeans = KMeans(k=num_segments, seed=seed, weightCol="count", maxIter=100, tol=5e-3)
    model = kmeans.fit(
        points.select(array_to_vector(array(*features)).alias("features"), "count")
    )
    if model.summary.numIter >= kmeans.getMaxIter():
        log.warning(
            "k-means stopped after %d passes; its centres may not have settled",
            model.summary.numIter,
        )
    centres = model.clusterCenters()
    distances = array(
        *(
            reduce(
                add,
                (
                    F.pow(feature - float(value), 2)
                    for feature, value in zip(features, centre)
                ),
            )
            for centre in centres
        )
    )
    nearest = array_position("distances", array_min("distances")) - 1
    return users.withColumn("distances", distances).select(
        *users.columns, nearest.cast("int").alias("segment")
    )


def _standardise_features(users: DataFrame) -> list[Column]:
    log_cols = [log1p(name) for name in SEGMENT_FEATURES]
    stats = users.agg(
        *(
            struct(avg(col), stddev_pop(col), F.min(col) < F.max(col))
            for col in log_cols
        )
    ).first()
    return [
        (col - mean) / std if has_variance else lit(0.0)
        for col, (mean, std, has_variance) in zip(log_cols, stats)
    ]
