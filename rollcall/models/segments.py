"""Segment taxpayers by filing pattern, such as steady, quarterly or lapsed."""

from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.sql import exprs
from rollcall.operators.calendar import Calendar
from rollcall.operators.strips import build_presence_bitmaps, count_present_expr
from rollcall.session import stage

_PATTERNS_PER_TASK = 100_000
_FEATURES = "transform(split(strip, ''), mark -> IF(mark = '1', 1D, 0D)) AS features"


def segment_filing_patterns(
    presence: DataFrame,
    segments: int = 6,
    months: int = 24,
    seed: int = 0,
    calendar: Calendar | None = None,
) -> DataFrame:
    """Cluster ids with k-means on their presence in the latest loaded months.

    The model is fitted on distinct patterns weighted by id count, so iteration cost does not grow
    with the registry. ``distance`` is the squared distance to the segment's centroid.
    """
    calendar = calendar or Calendar.of(presence)
    recent_calendar = Calendar(calendar.periods[-months:])
    bitmaps = stage(
        build_presence_bitmaps(
            recent_calendar.within(presence), recent_calendar
        ).select("niu_id", "strip"),
        "strips",
    )
    patterns = stage(bitmaps.groupBy("strip").count(), "patterns")
    pattern_count = patterns.count()
    if pattern_count < 2:
        return bitmaps.selectExpr(
            "niu_id",
            f"{count_present_expr()} AS months_present",
            "0 AS segment",
            "0D AS distance",
        )

    # Initialisation samples by row position, so make partitioning and row order deterministic.
    patterns = patterns.repartition(
        pattern_count // _PATTERNS_PER_TASK + 1, "strip"
    ).sortWithinPartitions("strip")
    patterns = patterns.selectExpr("count", _FEATURES)
    # Random initialisation on distinct patterns always yields k centroids, unlike the default k-means||.
    k = min(segments, pattern_count)
    kmeans = KMeans(
        k=k,
        initMode="random",
        weightCol="count",
        predictionCol="segment",
        maxIter=100,
        seed=seed,
    )
    model = kmeans.fit(patterns)

    mean_exprs = (
        f"sum(features[{index}] * count) / sum(count)"
        for index in range(len(recent_calendar))
    )
    centroids = (
        model.transform(patterns)
        .groupBy("segment")
        .agg(*exprs(f"array({', '.join(mean_exprs)}) AS centre"))
    )
    assignments = model.transform(bitmaps.selectExpr("*", _FEATURES))
    # Safe to broadcast: there is only one row per segment.
    return assignments.join(F.broadcast(centroids), "segment").selectExpr(
        "niu_id",
        f"{count_present_expr()} AS months_present",
        "segment",
        "aggregate(zip_with(features, centre, (x, c) -> (x - c) * (x - c)), 0D, (sum, d) -> sum + d) AS distance",
    )
