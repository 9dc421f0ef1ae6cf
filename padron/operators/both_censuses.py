"""What the returns of 1895 and the registers and persons of 1914 say together: names, owners and districts.

Names and districts meet in their plain form (``padron.functions.names``). Rows are counted under their spellings
first, so only distinct spellings are brought into that form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from padron.functions.names import filled, plain_form
from padron.operators import holdings as H
from padron.operators.demography import FARMER_OCCUPATIONS
from padron.operators.ownership import counting_rows


def _cents(hectares: str) -> Column:
    """Hectares as whole hundredths, which add up exactly."""
    return F.rint(F.col(hectares) * F.lit(100.0)).cast("long")


def holding_district(source: Column) -> Column:
    """The district that a file of returns is named after: ``san_cuperiga.xlsx`` is ``san cuperiga``."""
    return plain_form(F.translate(F.regexp_replace(source, r"\.xlsx\z", ""), "_", " "))


def named_parcels(bound: DataFrame) -> DataFrame:
    """``district, name, parcels, cents`` over the counting parcels, names being given name and surname."""
    parts = ("district", "given_name", "surname")
    spelled = counting_rows(bound).groupBy(*parts).agg(F.count(F.lit(1)).alias("parcels"), F.sum(_cents("hectares")).alias("cents"))
    plain = spelled.select(*[plain_form(F.col(c)).alias(c) for c in parts], "parcels", "cents")
    whole = plain.where(filled(F.col("district")) & filled(F.col("given_name")) & filled(F.col("surname")))
    name = F.concat_ws(" ", "given_name", "surname").alias("name")
    return whole.groupBy("district", name).agg(F.sum("parcels").alias("parcels"), F.sum("cents").alias("cents"))


def landholders(returns: DataFrame, bound: DataFrame) -> DataFrame:
    """Names with a farm in a district's returns of 1895 and land in its registers of 1914, with both areas.

    ``returns`` are current raw returns, one version of each row. Namesakes within a district merge.
    """
    clean = H.clean_holdings(returns)
    spelled = clean.groupBy("source", "holder").agg(F.count(F.lit(1)).alias("holdings"), F.sum("extent").alias("extent"))
    farms = (
        spelled.select(holding_district(F.col("source")).alias("district"), plain_form(F.col("holder")).alias("name"), "holdings", "extent")
        .where(filled(F.col("district")) & filled(F.col("name")))
        .groupBy("district", "name").agg(F.sum("holdings").alias("holdings"), F.coalesce(F.sum("extent"), F.lit(0.0)).alias("extent"))
    )
    return farms.join(named_parcels(bound), ["district", "name"]).select(
        "district", "name", "holdings", "extent", "parcels", (F.col("cents") / 100.0).alias("hectares")
    )


def _without_one(name: Column) -> Column:
    """The name itself, and with each single character left out."""
    shorter = F.transform(
        F.sequence(F.lit(1), F.length(name)), lambda i: F.concat(F.substring(name, F.lit(1), i - 1), F.substring(name, i + 1, F.length(name)))
    )
    return F.array_distinct(F.array_append(shorter, name))


def _swapped(a: Column, b: Column) -> Column:
    """Whether two neighbouring characters changed places between texts of equal length."""
    letter = lambda text, i: F.substring(text, i, F.lit(1))
    differing = F.filter(F.sequence(F.lit(1), F.length(a)), lambda i: letter(a, i) != letter(b, i))
    i, j = F.get(differing, F.lit(0)), F.get(differing, F.lit(1))
    return (F.size(differing) == 2) & (j == i + 1) & (letter(a, i) == letter(b, j)) & (letter(a, j) == letter(b, i))


def name_variants(bound: DataFrame) -> DataFrame:
    """Pairs of owners' names in a district that differ by one slip: a character added, dropped, replaced or two swapped.

    Any such pair becomes equal when at most one character is left out of each name. Names therefore meet under what
    remains of them, and only those few are compared.
    """
    names = named_parcels(bound)
    left_over = names.select("district", "name", F.explode(_without_one(F.col("name"))).alias("rest"))
    keyed = left_over.select(F.xxhash64("district", "rest").alias("key"), "district", "name")
    other = keyed.select("key", F.col("district").alias("other_district"), F.col("name").alias("variant"))
    met = keyed.join(other, "key").where((F.col("district") == F.col("other_district")) & (F.col("name") < F.col("variant")))
    pairs = met.select("district", "name", "variant").distinct()
    slips = F.levenshtein("name", "variant")
    same_length = F.length("name") == F.length("variant")
    one_slip = pairs.where((slips == 1) | ((slips == 2) & same_length & _swapped(F.col("name"), F.col("variant"))))
    variants = names.select(
        "district", F.col("name").alias("variant"), F.col("parcels").alias("variant_parcels"), (F.col("cents") / 100.0).alias("variant_hectares")
    )
    return one_slip.join(names, ["district", "name"]).join(variants, ["district", "variant"]).select(
        "district", "name", "variant", "parcels", (F.col("cents") / 100.0).alias("hectares"), "variant_parcels", "variant_hectares"
    )


PANEL_COLUMNS = ("persons_1895", "persons_1914", "farmers_1895", "farmers_1914", "holdings", "extent", "owners", "cents")


def district_panel(returns: DataFrame, rural_1895: DataFrame, rural_1914: DataFrame, bound: DataFrame) -> DataFrame:
    """Per district: rural persons and farmers of both years, farms and their extent in 1895, owners and their land in 1914.

    ``returns`` are current raw returns. A district counts if it has any of these, with 0 for what it lacks.
    """
    parts = []
    for year, rural in ((1895, rural_1895), (1914, rural_1914)):
        farmer = F.col("occupation").isin(*FARMER_OCCUPATIONS)
        counts = rural.groupBy("district").agg(F.count(F.lit(1)).alias(f"persons_{year}"), F.count_if(farmer).alias(f"farmers_{year}"))
        parts.append(counts.withColumn("district", plain_form(F.col("district"))))
    farms = H.holding_stages(returns).where((F.col("last_stage") >= 4) & F.col("size_class_id").isNotNull())
    farms = farms.groupBy("source").agg(F.count(F.lit(1)).alias("holdings"), F.sum("extent").alias("extent"))
    parts.append(farms.select(holding_district(F.col("source")).alias("district"), "holdings", "extent"))
    # An owner can appear under several spellings of the district.
    spelled = counting_rows(bound).groupBy("district", "owner").agg(F.sum(_cents("hectares")).alias("cents"))
    owned = spelled.groupBy(plain_form(F.col("district")).alias("district"), "owner").agg(F.sum("cents").alias("cents"))
    parts.append(owned.groupBy("district").agg(F.count(F.lit(1)).alias("owners"), F.sum("cents").alias("cents")))
    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    panel = every.where(filled(F.col("district"))).groupBy("district").agg(
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in PANEL_COLUMNS]
    )
    return panel.select(
        "district", *[F.col(c).cast("bigint").alias(c) for c in PANEL_COLUMNS[:5]], F.col("extent").cast("double").alias("extent"),
        F.col("owners").cast("bigint").alias("owners"), (F.col("cents") / 100.0).alias("hectares"),
    )


def occupation_shift(rural_1895: DataFrame, rural_1914: DataFrame) -> DataFrame:
    """Per district found in both years and occupation: persons and their share in each year, and the change in points."""
    years = (1895, 1914)
    every = None
    for year, rural in zip(years, (rural_1895, rural_1914)):
        counts = rural.groupBy("district", "occupation").agg(F.count(F.lit(1)).alias(f"persons_{year}"))
        every = counts if every is None else every.unionByName(counts, allowMissingColumns=True)
    plain = every.select(plain_form(F.col("district")).alias("district"), plain_form(F.col("occupation")).alias("occupation"), "persons_1895", "persons_1914")
    counted = plain.where(filled(F.col("district")) & filled(F.col("occupation"))).groupBy("district", "occupation").agg(
        *[F.coalesce(F.sum(f"persons_{y}"), F.lit(0)).alias(f"persons_{y}") for y in years]
    )
    in_district = Window.partitionBy("district")
    totals = counted.withColumns({f"all_{y}": F.sum(f"persons_{y}").over(in_district) for y in years})
    shared = totals.where((F.col("all_1895") > 0) & (F.col("all_1914") > 0)).withColumns(
        {f"share_{y}": F.lit(100.0) * F.col(f"persons_{y}") / F.col(f"all_{y}") for y in years}
    )
    shift = F.round(F.col("share_1914") - F.col("share_1895"), 6).alias("shift_points")
    return shared.select("district", "occupation", "persons_1895", "persons_1914", "share_1895", "share_1914", shift)
