"""Approximate distribution of cultivated area per district.

``percentile_approx`` keeps a mergeable quantile summary per group: map tasks
build partial summaries and only those are shuffled, so a district holding a
third of the rows costs no more shuffle than any other. With accuracy ``A`` the
returned value's rank is within ``n / A`` of the exact one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILES = (0.1, 0.5, 0.9)
ACCURACY = 10_000


def extent_quantiles(stages: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Per source: number of stage-4 holdings and the 10th, 50th and 90th percentile of their extent."""
    rows = stages.where((F.col("last_stage") >= 4) & F.col("size_class_id").isNotNull())
    agg = rows.groupBy("source").agg(
        F.count(F.lit(1)).alias("holdings"),
        F.percentile_approx("extent", list(QUANTILES), accuracy).alias("_q"),
    )
    return agg.select("source", "holdings", *[F.col("_q")[i].alias(f"p{int(q * 100)}") for i, q in enumerate(QUANTILES)])
