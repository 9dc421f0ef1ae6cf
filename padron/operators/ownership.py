"""Land ownership from the 1914 land registers.

A register workbook lists parcels: photo, record number, district, owner's
surname and given name, surface in square metres and a ``prop`` mark. Files use
one of two header sets. A file is *accepted* when its header row contains every
header of a set (exact text; order and extra headers do not matter), and its
parcels are bound to fixed names by the position of those headers.

Owners are identified by ``surname + ' ' + given name`` within a file, so
namesakes merge and all nameless parcels form the owner ``- -``. Hectares are
rounded to hundredths per parcel and summed as integer hundredths, so totals do
not depend on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from padron.functions.classes import OWNER_SIZES
from padron.functions.codes import owner_key, trimmed
from padron.functions.numbers import DECIMAL_NUMERAL

FIELDS = ("photo", "record_no", "district", "surname", "given_name", "surface", "prop")
# The two accepted header sets, in field order: photo, record number, district,
# surname, given name, surface in square metres, prop mark.
HEADER_SETS = (
    ("foto ", "N° registro", "partido", "Apellido", "Nombre", "Sup.", "prop"),
    ("foto ", "N° registro", "partido", "Propietario Apellido", "Nombre", "Superficie", "prop"),
)
# Parcels marked with this prop code do not count for ownership.
EXCLUDED_PROP = "E"
# Parcels must have more than this many hectares, after rounding, to count.
MIN_HECTARES = 1.0


def _has_all(headers: Column, wanted: tuple[str, ...]) -> Column:
    return F.size(F.array_except(F.array(*[F.lit(h) for h in wanted]), headers)) == 0


def header_set(headers: Column) -> Column:
    """1 or 2 for the first header set the file carries in full, else null."""
    out = None
    for i, wanted in enumerate(HEADER_SETS, start=1):
        test = F.coalesce(_has_all(headers, wanted), F.lit(False))
        out = F.when(test, F.lit(i)) if out is None else out.when(test, F.lit(i))
    return out


def bound_positions(headers: Column, set_id: Column) -> dict[str, Column]:
    """1-based position of each field's header in the file (first occurrence)."""
    out = {}
    for k, field in enumerate(FIELDS):
        chain = None
        for i, wanted in enumerate(HEADER_SETS, start=1):
            pos = F.array_position(headers, wanted[k]).cast("int")
            chain = F.when(set_id == i, pos) if chain is None else chain.when(set_id == i, pos)
        out[field] = chain
    return out


def register_file_check(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Per register file: the header set it carries (or null), acceptance and its parcel count."""
    counts = rows.groupBy("source").agg(F.count(F.lit(1)).alias("parcel_rows"))
    checked = files.select("source", "sheet", header_set(F.col("headers")).alias("header_set"))
    return checked.join(counts, "source", "left").select(
        "source",
        "sheet",
        "header_set",
        F.col("header_set").isNotNull().alias("accepted"),
        F.coalesce(F.col("parcel_rows"), F.lit(0)).cast("bigint").alias("parcel_rows"),
    )


def accepted_files(files: DataFrame) -> DataFrame:
    """Accepted files with the position of every field's header."""
    with_set = files.select("source", "headers", header_set(F.col("headers")).alias("header_set"))
    pos = bound_positions(F.col("headers"), F.col("header_set"))
    return with_set.where(F.col("header_set").isNotNull()).select(
        "source", "header_set", *[pos[f].alias(f"pos_{f}") for f in FIELDS]
    )


def rejected_files(files: DataFrame) -> DataFrame:
    """Files that carry neither header set, reported as missing required columns."""
    return files.where(header_set(F.col("headers")).isNull()).select(
        "source", "sheet", F.lit("missing required columns").alias("reason")
    )


def register_header_inventory(files: DataFrame) -> DataFrame:
    """Every header of every file, with a normalised form and the field it binds to."""
    set_id = header_set(F.col("headers"))
    pos = bound_positions(F.col("headers"), set_id)
    bound = files.select("source", "headers", *[pos[f].alias(f"pos_{f}") for f in FIELDS])
    exploded = bound.select("source", *[f"pos_{f}" for f in FIELDS], F.posexplode("headers").alias("position", "header"))
    binding = None
    for f in FIELDS:
        test = F.col(f"pos_{f}") == F.col("position") + 1
        binding = F.when(test, F.lit(f)) if binding is None else binding.when(test, F.lit(f))
    return exploded.select(
        "source",
        F.col("position").cast("int").alias("position"),
        "header",
        F.lower(trimmed(F.col("header"))).alias("header_norm"),
        binding.alias("bound_to"),
    )


def hundredths(surface: Column) -> Column:
    """Surface text in square metres to whole hundredths of a hectare, rounded half to even."""
    digits = F.regexp_extract(surface, DECIMAL_NUMERAL, 1)
    m2 = F.when(digits != "", digits.try_cast("double"))
    return F.rint(m2 / F.lit(10000.0) * F.lit(100.0))


def bind_register_rows(files: DataFrame, rows: DataFrame) -> DataFrame:
    """Parcel rows of accepted files bound to fixed names, with hectares and owner key."""
    accepted = accepted_files(files)
    joined = rows.join(accepted, "source")

    def cell(field: str) -> Column:
        return F.try_element_at(F.col("cells"), F.col(f"pos_{field}"))

    bound = joined.select(
        "source",
        "row_no",
        F.coalesce(cell("photo"), F.lit("-")).alias("photo"),
        cell("record_no").alias("record_no"),
        cell("district").alias("district"),
        cell("surname").alias("surname"),
        cell("given_name").alias("given_name"),
        cell("surface").alias("surface_raw"),
        cell("prop").alias("prop"),
    )
    return bound.select(
        "*",
        (hundredths(F.col("surface_raw")) / F.lit(100.0)).alias("hectares"),
        owner_key(F.col("surname"), F.col("given_name")).alias("owner"),
    )


def counting_rows(bound: DataFrame) -> DataFrame:
    """Bound rows over one hectare after rounding and not marked ``E``; a missing mark counts."""
    return bound.where((F.col("hectares") > F.lit(MIN_HECTARES)) & ~F.col("prop").eqNullSafe(F.lit(EXCLUDED_PROP)))


def eligible_parcels(bound: DataFrame) -> DataFrame:
    """The parcels that count for ownership."""
    return counting_rows(bound).select("source", "row_no", "owner", "hectares", "prop")


def owner_totals(eligible: DataFrame) -> DataFrame:
    """Per file and owner key: parcel count and total hectares, summed exactly in hundredths."""
    cents = F.rint(F.col("hectares") * F.lit(100.0)).cast("long")
    return eligible.groupBy("source", "owner").agg(
        F.count(F.lit(1)).alias("parcels"), F.sum(cents).alias("_cents")
    ).select("source", "owner", "parcels", (F.col("_cents") / F.lit(100.0)).alias("hectares"))


def _classed(totals: DataFrame) -> DataFrame:
    cents = F.rint(F.col("hectares") * F.lit(100.0)).cast("long")
    return totals.select(
        "source", OWNER_SIZES.class_id(F.col("hectares")).alias("size_class_id"), cents.alias("_cents")
    )


def ownership_report(totals: DataFrame) -> DataFrame:
    """Per file and occupied owner class: owners and their hectares."""
    per_class = _classed(totals).groupBy("source", "size_class_id").agg(
        F.count(F.lit(1)).alias("owners"), F.sum("_cents").alias("_cents")
    )
    return per_class.select(
        "source",
        "size_class_id",
        OWNER_SIZES.label(F.col("size_class_id")).alias("size_class"),
        "owners",
        (F.col("_cents") / F.lit(100.0)).alias("hectares"),
    )


def combined_ownership_report(report: DataFrame) -> DataFrame:
    """Per occupied owner class over all files; an owner in two files counts twice."""
    cents = F.rint(F.col("hectares") * F.lit(100.0)).cast("long")
    per_class = report.groupBy("size_class_id").agg(F.sum("owners").alias("owners"), F.sum(cents).alias("_cents"))
    return per_class.select(
        "size_class_id",
        OWNER_SIZES.label(F.col("size_class_id")).alias("size_class"),
        F.col("owners").cast("bigint").alias("owners"),
        (F.col("_cents") / F.lit(100.0)).alias("hectares"),
    )


def multi_file_owners(totals: DataFrame) -> DataFrame:
    """Owner keys present in two or more files, with their files, parcels and hectares."""
    cents = F.rint(F.col("hectares") * F.lit(100.0)).cast("long")
    per_owner = totals.groupBy("owner").agg(
        F.count(F.lit(1)).alias("files"), F.sum("parcels").alias("parcels"), F.sum(cents).alias("_cents")
    )
    return per_owner.where(F.col("files") >= 2).select(
        "owner", "files", F.col("parcels").cast("bigint").alias("parcels"), (F.col("_cents") / F.lit(100.0)).alias("hectares")
    )


def distinct_owners_approx(eligible: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Per file, a HyperLogLog estimate of the number of distinct owner keys."""
    return eligible.groupBy("source").agg(
        F.approx_count_distinct("owner", rsd=relative_error).cast("double").alias("owners_estimate")
    )


def ownership_concentration(totals: DataFrame) -> DataFrame:
    """Per file: owners, hectares, Gini coefficient, and the share of the largest tenth of owners.

    Owners with equal totals are counted together first, so a file is ranked by its distinct
    totals rather than owner by owner.
    """
    cents = F.rint(F.col("hectares") * F.lit(100.0)).cast("long")
    sizes = totals.groupBy("source", cents.alias("size")).agg(F.count(F.lit(1)).alias("same"))
    upward = Window.partitionBy("source").orderBy("size").rowsBetween(Window.unboundedPreceding, 0)
    every = Window.partitionBy("source")
    ranked = sizes.withColumn("upto", F.sum("same").over(upward)).withColumn("owners", F.sum("same").over(every))
    # Ranks below + 1 to upto share one size; the ranks' weights 2i - n - 1 add up to same * (upto + below - n).
    below, exact = F.col("upto") - F.col("same"), "decimal(38,0)"
    weight = (F.col("upto") + below - F.col("owners")).cast("decimal(18,0)")
    in_tenth = F.greatest(F.lit(0), F.least(F.col("same"), F.col("upto") - (F.col("owners") - F.ceil(F.col("owners") / 10))))
    sums = ranked.groupBy("source", "owners").agg(
        F.sum(F.col("size") * F.col("same")).alias("area"),
        F.sum((F.col("size") * F.col("same")).cast("decimal(19,0)") * weight).cast(exact).alias("spread"),
        F.sum(F.col("size") * in_tenth).alias("top"),
    )
    return sums.select(
        "source", "owners", (F.col("area") / 100.0).alias("hectares"),
        (F.col("spread").cast("double") / (F.col("owners") * F.col("area").cast("double"))).alias("gini"),
        (100.0 * F.col("top") / F.col("area")).alias("top_tenth_pct"),
    )
