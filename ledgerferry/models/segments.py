"""Client segmentation by recency, frequency and monetary value (RFM)."""

from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count_distinct,
    datediff,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from ledgerferry.functions import money
from ledgerferry.functions.dates import date_literal
from ledgerferry.reports.booked import DEFAULT_AS_OF, booked_sales
from ledgerferry.sources.erp import Erp
from ledgerferry.sources.scratch import materialize

RFM_COLUMNS = ["recency_days", "n_invoices", "revenue"]
# Grid cells per standard deviation.
GRID_STEPS = 32


def compute_rfm(erp: Erp, as_of: date = DEFAULT_AS_OF) -> DataFrame:
    """Compute days since the last invoice, invoice count and revenue for each client."""
    return (
        booked_sales(erp, last=as_of)
        .filter(col("fk_soc").isNotNull())
        .groupBy(col("fk_soc").alias("client_id"))
        .agg(
            datediff(date_literal(as_of), F.max("datef").cast("date")).alias(
                "recency_days"
            ),
            count_distinct("invoice_id").alias("n_invoices"),
            money.sum_or_zero("total_ht").alias("revenue"),
        )
    )


def segment(rfm_df: DataFrame, n_segments: int = 4) -> DataFrame:
    """Add a `segment` column using k-means. Segments are numbered from 1 by descending revenue."""
    rfm_df = materialize(rfm_df)
    features = _standardized_log_features(rfm_df)
    if not features:
        return rfm_df.withColumn("segment", lit(1))

    # Bin features into a fine weighted grid so k-means iteration cost does not grow with the data.
    cell = array(*[F.round(feature * GRID_STEPS) / GRID_STEPS for feature in features])
    counts = rfm_df.groupBy(cell.alias("cell")).count().sortWithinPartitions("cell")
    grid = materialize(counts).withColumn("features", array_to_vector(col("cell")))
    model = KMeans(k=n_segments, weightCol="count", seed=0, maxIter=50, tol=0.01).fit(
        grid
    )
    centroids = sorted(model.clusterCenters(), key=lambda centroid: -centroid[-1])
    distances = array(
        *[_squared_distance(features, centroid.tolist()) for centroid in centroids]
    )
    nearest_cluster = array_position(distances, array_min(distances))
    return rfm_df.withColumn("segment", nearest_cluster.cast("int"))


def _standardized_log_features(rfm_df: DataFrame) -> list[Column]:
    """Return standardized, log-scaled RFM features, dropping any with zero variance.

    Log scaling is needed because the raw values span orders of magnitude.
    """
    log_features = [
        log1p(greatest(col(name).cast("double"), lit(0.0))) for name in RFM_COLUMNS
    ]
    stats = rfm_df.select(*[array(avg(x), stddev_pop(x)) for x in log_features]).first()
    return [
        (x - mean) / std
        for x, (mean, std) in zip(log_features, stats, strict=True)
        if std
    ]


def _squared_distance(features: list[Column], centroid: list[float]) -> Column:
    return sum((x - c) ** 2 for x, c in zip(features, centroid, strict=True))
