"""Reports under the older cleaning profiles, and the three profiles side by side.

The second profile's district report joins each class's tenure counts back to
every holding and keeps the distinct rows. That equals the per-class crosstab
in which holdings without a class form a class of their own (null id), so it is
computed from the per-source totals directly, without the join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.classes import HOLDING_SIZES
from padron.operators import holdings as H
from padron.operators import tabulate as TB
from padron.session import materialize
from padron.sources.tables import CROPS, MACHINES


def district_report_v2(raw: DataFrame) -> DataFrame:
    """Per source, stage 4 or 5 and class (null for holdings without one): holders, sums and tenure counts."""
    staged = H.staged_returns(raw, H.V2).where(F.col("drop_reason").isNull())
    measures, counts = ("extent", *CROPS, *MACHINES), ("holders", *[name for _, name, _ in TB.TENURES])
    # The returns are cleaned and summed once; stage 4 then takes the holdings that end at 4 and at 5.
    ended = staged.where(F.col("last_stage") >= 4).groupBy("source", "size_class_id", "last_stage").agg(
        F.count("holder").alias("holders"),
        *[F.sum(c).alias(c) for c in measures],
        *[F.count_if(F.col("tenure") == code).alias(name) for code, name, _ in TB.TENURES],
    )
    reached = ended.withColumn("stage", F.explode(F.sequence(F.lit(4), F.col("last_stage"))))
    out = reached.groupBy("source", "stage", "size_class_id").agg(
        *[F.coalesce(F.sum(c), F.lit(0.0)).alias(c) for c in measures], *[F.sum(c).alias(c) for c in counts]
    )
    return out.select(
        "source", "stage", "size_class_id", HOLDING_SIZES.label(F.col("size_class_id")).alias("size_class"),
        "holders", "extent", *CROPS, *MACHINES, "tenants", "sharecroppers", "owners",
    )


def older_profile_funnel(sheets: DataFrame) -> DataFrame:
    """``profile, source, stage, stage_name, rows``: imported district sheets under the two profiles made for them."""
    returns = sheets.withColumn("loaded_at", F.lit(None).cast("timestamp"))
    parts = []
    for profile in (H.V1, H.V2):
        stages = H.staged_returns(returns, profile).groupBy("source", "last_stage").agg(F.count(F.lit(1)).alias("holdings"))
        parts.append(TB.funnel_report(stages).select(F.lit(profile.name).alias("profile"), "source", "stage", "stage_name", "rows"))
    return parts[0].union(parts[1])


def combined_report(totals: DataFrame) -> DataFrame:
    """The combined three tables in one row per class: sizes and crops, mean share, tenure pairs."""
    stage4 = TB.class_table(totals, 4)
    crops = TB.combined_crop_table(stage4)
    tenure = TB.combined_tenure_table(TB.district_tenure_pivot(stage4))
    return crops.join(tenure, "size_class_id").orderBy("size_class_id")


def _totals_by_profile(raw: DataFrame) -> dict[str, DataFrame]:
    """The per-source totals under each profile.

    The first two profiles read cells alike, and only the second drops returns, so one reading serves both.
    """
    read = H.with_stage(H.clean_returns(raw, H.V2), H.V2).withColumn("dropped", F.col("drop_reason").isNotNull())
    first = materialize(TB.holding_totals(read, "dropped"))
    second = first.withColumn("last_stage", F.when(~F.col("dropped"), F.col("last_stage")))
    return {"v1": first, "v2": second, "v3": materialize(TB.holding_totals(H.staged_returns(raw, H.V3)))}


def profile_comparison(raw: DataFrame) -> DataFrame:
    """Funnel counts and the flagship table under each profile, side by side in long form.

    ``table`` is ``funnel`` (``key`` = stage, ``holdings`` = surviving rows) or
    ``size`` (``key`` = size class id, with extent and mean share).
    """
    parts = []
    for name, totals in _totals_by_profile(raw).items():
        funnel = TB.combined_funnel(TB.funnel_report(totals)).select(
            F.lit(name).alias("profile"), F.lit("funnel").alias("table"), F.col("stage").alias("key"),
            F.col("rows").alias("holdings"), F.lit(None).cast("double").alias("extent"),
            F.lit(None).cast("double").alias("mean_share_pct"),
        )
        sizes = TB.combined_size_table(TB.area_share(TB.class_table(totals, 4))).select(
            F.lit(name).alias("profile"), F.lit("size").alias("table"), F.col("size_class_id").alias("key"),
            "holdings", "extent", "mean_share_pct",
        )
        parts += [funnel, sizes]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
