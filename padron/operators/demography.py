"""Rural demography of the 1895 population returns.

All tables start from the rural persons with a district (``setting`` exactly
``Rural``). Spellings are compared exactly, as transcribed: an upper-case or
decomposed district is a separate district. Counts are grouped by district in
one aggregate instead of one scan per district.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from padron.functions.numbers import plain_number

RURAL = "Rural"
# Occupations that make a person a farmer: smallholder, farmer, rancher.
FARMER_OCCUPATIONS = ("chacarero", "agricultor", "estanciero")
MINOR_AGE = 14
YES = "si"
# Sex codes counted as girls and boys (the composed "ó").
GIRL = "Mujer"
BOY = "Varón"


def rural_persons(persons: DataFrame) -> DataFrame:
    """Rural persons with a district; occupation lower-cased, age read as a number."""
    return persons.where((F.col("setting") == RURAL) & F.col("district").isNotNull()).select(
        "source",
        "row_no",
        "district",
        F.lower(F.col("occupation")).alias("occupation"),
        "birthplace",
        plain_number(F.col("age")).alias("age"),
        "literate",
        "in_school",
        "sex",
    )


def district_occupations(rural: DataFrame) -> DataFrame:
    return (
        rural.where(F.col("occupation").isNotNull())
        .groupBy("district", "occupation")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def district_birthplaces(rural: DataFrame) -> DataFrame:
    return (
        rural.where(F.col("birthplace").isNotNull())
        .groupBy("district", "birthplace")
        .agg(F.count(F.lit(1)).alias("persons"))
    )


def farmer_origins(rural: DataFrame) -> DataFrame:
    farmers = rural.where(F.col("occupation").isin(*FARMER_OCCUPATIONS) & F.col("birthplace").isNotNull())
    return farmers.groupBy("district", "birthplace").agg(F.count(F.lit(1)).alias("persons"))


def minor_indicators(rural: DataFrame) -> DataFrame:
    """Per district, among minors: shares literate, at school and with an occupation; counts by sex.

    Every district keeps its row, with null shares when it has no minors.
    """
    minor = F.coalesce(F.col("age") < F.lit(MINOR_AGE), F.lit(False))
    counts = rural.groupBy("district").agg(
        F.count_if(minor).alias("minors"),
        F.count_if(minor & (F.col("literate") == YES)).alias("_literate"),
        F.count_if(minor & (F.col("in_school") == YES)).alias("_school"),
        F.count_if(minor & F.col("occupation").isNotNull()).alias("_occupied"),
        F.count_if(minor & (F.col("sex") == GIRL)).alias("girls"),
        F.count_if(minor & (F.col("sex") == BOY)).alias("boys"),
    )

    def share(c: str):
        return F.try_divide(F.col(c).cast("double"), F.col("minors").cast("double"))

    return counts.select(
        "district",
        share("_literate").alias("literate_share"),
        share("_school").alias("school_share"),
        share("_occupied").alias("occupation_share"),
        "minors",
        "girls",
        "boys",
    )


def district_counts(rural: DataFrame) -> DataFrame:
    """``district, table, value, persons``: the three count tables of every district from one reading of the persons."""
    farmer = F.col("occupation").isin(*FARMER_OCCUPATIONS)
    values = {"occupation": F.col("occupation"), "birthplace": F.col("birthplace"), "farmer_birthplace": F.when(farmer, F.col("birthplace"))}
    tagged = F.array(*[F.struct(F.lit(table).alias("table"), value.alias("value")) for table, value in values.items()])
    return (
        rural.select("district", F.inline(tagged)).where(F.col("value").isNotNull())
        .groupBy("district", "table", "value").agg(F.count(F.lit(1)).alias("persons"))
    )


def demography_report(counts: DataFrame) -> DataFrame:
    """The three count tables added up over districts, tagged by table."""
    return counts.groupBy("table", "value").agg(F.sum("persons").cast("bigint").alias("persons"))
