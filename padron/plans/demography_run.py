"""Demography workbooks: one four-sheet workbook per district and a combined one.

Each district workbook holds its minors row and its occupation, birthplace and
farmer-birthplace counts; the combined workbook ``aggregated_counts`` holds every
district's minors row and the counts added over districts. Workbooks are encoded
on the executors, one task per workbook, the combined one into a folder of its own, so that
no district's name can clash with it; the returned manifest lists every sheet
written with its number of data rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from padron.operators import demography as DG
from padron.session import materialize
from padron.sources.workbooks import sheet_placeholders, tag_table, write_workbooks

COMBINED_WORKBOOK = "aggregated_counts"
# Sheet names of a district workbook and of the combined workbook, in order.
DISTRICT_SHEETS = ("Menores Info", "Profesion Counts", "Nacimiento Counts", "Agricultores Profesion")
COMBINED_SHEETS = ("Aggregated Menores Info", "Aggregated Profesion Counts", "Aggregated Nacimiento Counts", "Agricultores Profesion")


def _file_name(name):
    """A file name of its own for every district name.

    Characters that file systems refuse, ``%``, and blanks and dots at either end are
    written as ``%`` and their code, as in web addresses.
    """
    characters = F.split(name, "")
    last = F.length(name) - 1

    def written(c, place):
        at_edge = ((place == 0) | (place == last)) & c.rlike(r"^[\s.]$")
        return F.when(at_edge | c.rlike(r'^[\\/:*?"<>|%\x00-\x1f]$'), F.concat(F.lit("%"), F.hex(F.encode(c, "UTF-8")))).otherwise(c)

    return F.concat(F.array_join(F.transform(characters, written), ""), F.lit(".xlsx"))


def write_district_workbooks(spark: SparkSession, persons: DataFrame, out_dir: str) -> DataFrame:
    rural = DG.rural_persons(persons)
    # Every sheet comes from these two small tables, so the persons are read twice in all.
    minors, counts = materialize(DG.minor_indicators(rural)), materialize(DG.district_counts(rural))
    occupations, birthplaces, farmers = (
        counts.where(F.col("table") == table).withColumnRenamed("value", name)
        for table, name in (("occupation", "occupation"), ("birthplace", "birthplace"), ("farmer_birthplace", "birthplace"))
    )
    combined = DG.demography_report(counts)

    district = F.col("district")
    file = _file_name(district)
    tables = [
        tag_table(minors, district, file, DISTRICT_SHEETS[0], 0, order=["district"]),
        tag_table(occupations, district, file, DISTRICT_SHEETS[1], 1, order=["occupation"], columns=["occupation", "persons"]),
        tag_table(birthplaces, district, file, DISTRICT_SHEETS[2], 2, order=["birthplace"], columns=["birthplace", "persons"]),
        tag_table(farmers, district, file, DISTRICT_SHEETS[3], 3, order=["birthplace"], columns=["birthplace", "persons"]),
    ]
    books = minors.select(district.alias("workbook"), file.alias("file"))
    tables += [
        sheet_placeholders(books, DISTRICT_SHEETS[1], 1, ["occupation", "persons"]),
        sheet_placeholders(books, DISTRICT_SHEETS[2], 2, ["birthplace", "persons"]),
        sheet_placeholders(books, DISTRICT_SHEETS[3], 3, ["birthplace", "persons"]),
    ]
    name = F.lit(COMBINED_WORKBOOK)
    file_all = F.lit(f"combined/{COMBINED_WORKBOOK}.xlsx")
    tables += [
        tag_table(minors, name, file_all, COMBINED_SHEETS[0], 0, order=["district"]),
        tag_table(combined.where(F.col("table") == "occupation").withColumnRenamed("value", "occupation"), name, file_all, COMBINED_SHEETS[1], 1, order=["occupation"], columns=["occupation", "persons"]),
        tag_table(combined.where(F.col("table") == "birthplace").withColumnRenamed("value", "birthplace"), name, file_all, COMBINED_SHEETS[2], 2, order=["birthplace"], columns=["birthplace", "persons"]),
        tag_table(combined.where(F.col("table") == "farmer_birthplace").withColumnRenamed("value", "birthplace"), name, file_all, COMBINED_SHEETS[3], 3, order=["birthplace"], columns=["birthplace", "persons"]),
    ]
    combined_book = spark.range(1).select(name.alias("workbook"), file_all.alias("file"))
    for i, sheet in enumerate(COMBINED_SHEETS):
        header = list(minors.columns) if i == 0 else (["occupation", "persons"] if i == 1 else ["birthplace", "persons"])
        tables.append(sheet_placeholders(combined_book, sheet, i, header))
    tagged = tables[0]
    for t in tables[1:]:
        tagged = tagged.unionByName(t)
    return write_workbooks(tagged, out_dir).select("workbook", "sheet", "rows")
