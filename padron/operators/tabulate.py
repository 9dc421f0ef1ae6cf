"""Per-district and combined tables of the holdings census.

All tables come from one small aggregate, ``holding_totals``: counts and sums per
source, funnel stage, size class and tenure code. It is computed with a single
shuffle whose map side pre-aggregates, so a very large district costs no more
shuffle than a small one. Every report is then a cheap reshaping of a table with
at most a few hundred rows per source.

``source`` is the district file. Combined tables add districts up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from padron.functions.classes import HOLDING_SIZES
from padron.operators.holdings import NUMERIC_CELLS, STAGE_DESCRIPTIONS, STAGE_NAMES
from padron.sources.tables import CROPS, MACHINES

SUMMED = NUMERIC_CELLS
# Tenure codes and the report columns they feed, in the report order A, M, P.
TENURES = (("A", "tenants", "tenant_extent"), ("M", "sharecroppers", "sharecropper_extent"), ("P", "owners", "owner_extent"))


def holding_totals(staged: DataFrame, *by: str) -> DataFrame:
    """Counts and sums per source, last stage, size class and tenure (tenure kept from stage 4).

    ``staged`` is the output of ``staged_returns``: dropped returns have a null
    stage and only mark their source as present. Only measures that it has are summed. ``by`` names
    further columns to keep apart.
    """
    tenure_key = F.when(F.col("last_stage") >= 4, F.col("tenure"))
    return staged.groupBy("source", "last_stage", "size_class_id", tenure_key.alias("tenure"), *by).agg(
        F.count(F.lit(1)).alias("holdings"), *[F.sum(c).alias(c) for c in SUMMED if c in staged.columns]
    )


def _stage_rows(totals: DataFrame, min_stage: int) -> DataFrame:
    return totals.where((F.col("last_stage") >= min_stage) & F.col("size_class_id").isNotNull())


def _sum0(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0))


def _sum0d(c: Column) -> Column:
    return F.coalesce(F.sum(c), F.lit(0.0))


def _class_aggregates(measures: list[str]) -> list[Column]:
    aggs = [_sum0(F.col("holdings")).alias("holdings")]
    aggs += [_sum0d(F.col(c)).alias(c) for c in measures]
    for code, count_name, extent_name in TENURES:
        aggs.append(_sum0(F.when(F.col("tenure") == code, F.col("holdings"))).alias(count_name))
        aggs.append(_sum0d(F.when(F.col("tenure") == code, F.col("extent"))).alias(extent_name))
    return aggs


def sources_of(totals: DataFrame) -> DataFrame:
    return totals.select("source").distinct()


def class_grid(sources: DataFrame, scheme=HOLDING_SIZES) -> DataFrame:
    """Every source with every class of the scheme."""
    return sources.select("source", F.explode(F.sequence(F.lit(1), F.lit(scheme.size))).alias("size_class_id"))


def class_table(totals: DataFrame, min_stage: int) -> DataFrame:
    """Per source and each of the nine classes: holdings of stage >= ``min_stage``, sums and tenure splits.

    A class without holdings has zeros; a source without such holdings still has
    its nine rows.
    """
    aggregates = _class_aggregates([c for c in SUMMED if c in totals.columns])
    occupied = _stage_rows(totals, min_stage).groupBy("source", "size_class_id").agg(*aggregates)
    grid = class_grid(sources_of(totals))
    joined = grid.join(occupied, ["source", "size_class_id"], "left")
    zero = {c: (0 if c in ("holdings", "tenants", "sharecroppers", "owners") else 0.0) for c in occupied.columns[2:]}
    return joined.fillna(zero)


def funnel_report(totals: DataFrame) -> DataFrame:
    """Per source and stage 0 to 5: holdings surviving that stage of the funnel."""
    per_source = totals.groupBy("source").agg(
        *[_sum0(F.when(F.col("last_stage") >= k, F.col("holdings"))).alias(f"stage_{k}") for k in range(6)]
    )
    stages = F.array(*[F.struct(F.lit(k).alias("stage"), F.col(f"stage_{k}").alias("rows")) for k in range(6)])
    names = F.array(*[F.lit(x) for x in STAGE_NAMES])
    descriptions = F.array(*[F.lit(x) for x in STAGE_DESCRIPTIONS])
    return per_source.select("source", F.inline(stages)).select(
        "source",
        "stage",
        F.element_at(names, F.col("stage") + 1).alias("stage_name"),
        F.element_at(descriptions, F.col("stage") + 1).alias("description"),
        F.col("rows").cast("bigint").alias("rows"),
    )


def combined_funnel(funnel: DataFrame) -> DataFrame:
    """Over all sources: holdings surviving each stage (all six stages, even with no sources)."""
    stages = funnel.groupBy("stage").agg(F.sum("rows").alias("rows"))
    domain = _domain("stage", range(6), funnel.sparkSession)
    names = F.array(*[F.lit(x) for x in STAGE_NAMES])
    return domain.join(stages, "stage", "left").select(
        "stage",
        F.element_at(names, F.col("stage") + 1).alias("stage_name"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


def _domain(name: str, values, spark) -> DataFrame:
    return spark.createDataFrame([(int(v),) for v in values], f"{name} int")


def area_share(classes: DataFrame) -> DataFrame:
    """Each class's percentage of its source's extent; null when the source's extent is 0."""
    total = F.sum("extent").over(Window.partitionBy("source"))
    return classes.select(
        "source",
        F.col("size_class_id").cast("int").alias("size_class_id"),
        F.col("holdings").cast("bigint").alias("holdings"),
        F.col("extent").cast("double").alias("extent"),
        (F.try_divide(F.col("extent"), total) * F.lit(100.0)).alias("share_pct"),
    )


def _with_all_classes(df: DataFrame, spark) -> DataFrame:
    domain = _domain("size_class_id", HOLDING_SIZES.ids(), spark)
    return domain.join(df, "size_class_id", "left")


def combined_size_table(shares: DataFrame) -> DataFrame:
    """Per class over all sources: holdings, extent and the mean of the sources' shares."""
    per_class = shares.groupBy("size_class_id").agg(
        F.sum("holdings").alias("holdings"), F.sum("extent").alias("extent"), F.avg("share_pct").alias("mean_share_pct")
    )
    return _with_all_classes(per_class, shares.sparkSession).select(
        "size_class_id",
        HOLDING_SIZES.label(F.col("size_class_id")).alias("size_class"),
        F.coalesce(F.col("holdings"), F.lit(0)).cast("bigint").alias("holdings"),
        F.coalesce(F.col("extent"), F.lit(0.0)).alias("extent"),
        "mean_share_pct",
    )


def combined_crop_table(classes: DataFrame) -> DataFrame:
    """Per class over all sources: holdings, extent, the five crops and the mean share."""
    shares = area_share(classes).select("source", "size_class_id", "share_pct")
    with_share = classes.join(shares, ["source", "size_class_id"])
    per_class = with_share.groupBy("size_class_id").agg(
        F.sum("holdings").alias("holdings"),
        F.sum("extent").alias("extent"),
        *[F.sum(c).alias(c) for c in CROPS],
        F.avg("share_pct").alias("mean_share_pct"),
    )
    return _with_all_classes(per_class, classes.sparkSession).select(
        "size_class_id",
        HOLDING_SIZES.label(F.col("size_class_id")).alias("size_class"),
        F.coalesce(F.col("holdings"), F.lit(0)).cast("bigint").alias("holdings"),
        F.coalesce(F.col("extent"), F.lit(0.0)).alias("extent"),
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) for c in CROPS],
        "mean_share_pct",
    )


def district_tenure_pivot(classes: DataFrame) -> DataFrame:
    """Per source and class: holders and hectares under each tenure, A, M, P."""
    cols = [x for _, c, e in TENURES for x in (F.col(c).cast("bigint").alias(c), F.col(e).cast("double").alias(e))]
    return classes.select("source", F.col("size_class_id").cast("int").alias("size_class_id"), *cols)


def combined_tenure_table(pivot: DataFrame) -> DataFrame:
    """Per class over all sources: holders and hectares under each tenure."""
    sums = []
    for _, c, e in TENURES:
        sums += [F.sum(c).alias(c), F.sum(e).alias(e)]
    per_class = pivot.groupBy("size_class_id").agg(*sums)
    out = [F.col("size_class_id")]
    for _, c, e in TENURES:
        out += [F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c), F.coalesce(F.col(e), F.lit(0.0)).alias(e)]
    return _with_all_classes(per_class, pivot.sparkSession).select(*out)


def tenure_crosstab(totals: DataFrame, stages=(4, 5)) -> DataFrame:
    """Per source, stage and occupied class: counts of A, M, P holdings and the class's extent."""
    parts = []
    for k in stages:
        part = _stage_rows(totals, k).groupBy("source", "size_class_id").agg(
            *[_sum0(F.when(F.col("tenure") == code, F.col("holdings"))).cast("bigint").alias(name) for code, name, _ in TENURES],
            _sum0d(F.col("extent")).alias("extent"),
        )
        parts.append(part.select("source", F.lit(k).alias("stage"), "size_class_id", "tenants", "sharecroppers", "owners", "extent"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_summary(totals: DataFrame, stages=(4, 5)) -> DataFrame:
    """Per source, stage and each class: holdings and the sums of extent, crops and machines."""
    parts = []
    for k in stages:
        t = class_table(totals, k)
        parts.append(
            t.select(
                "source",
                F.lit(k).alias("stage"),
                F.col("size_class_id").cast("int").alias("size_class_id"),
                HOLDING_SIZES.label(F.col("size_class_id")).alias("size_class"),
                F.col("holdings").cast("bigint").alias("holdings"),
                *[F.col(c).cast("double").alias(c) for c in ("extent", *CROPS, *MACHINES)],
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def holding_class_counts(stages: DataFrame, totals: DataFrame) -> DataFrame:
    """Each stage-4 holding with the A, M, P counts of its source and class."""
    counts = tenure_crosstab(totals, stages=(4,)).select("source", "size_class_id", "tenants", "sharecroppers", "owners")
    rows = stages.where((F.col("last_stage") >= 4) & F.col("size_class_id").isNotNull())
    return rows.join(counts, ["source", "size_class_id"], "left").select(
        "source", "row_no", "loaded_at", "size_class_id", "tenants", "sharecroppers", "owners"
    )
