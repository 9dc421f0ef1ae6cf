"""padron: clean and tabulate transcribed census returns with Spark.

The package turns raw, all-text census returns into typed tables and summary
reports, as composable DataFrame functions:

* ``functions``  column builders (numeric parsing, inline units, codes, size classes)
* ``operators``  DataFrame -> DataFrame steps per workload (holdings, ownership,
  demography, families)
* ``sources``    readers and writers (Parquet tables, spreadsheet workbooks, CSV rosters)
* ``plans``      end-to-end jobs that read a folder and write every output table
* ``streaming``  incremental versions of the jobs for returns that keep landing
* ``queries``    one function per named query, taking ``(spark, tables_dir)``
"""

__all__ = ["functions", "operators", "sources", "plans", "streaming", "queries"]
