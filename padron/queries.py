"""Named queries: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``tables_dir`` holds the raw census tables as ``<name>.parquet``. Queries that
must also write tables write them to a fresh folder under the session's output
root (see ``padron.session``) and return what they wrote, read back.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from padron import session as SS
from padron.operators import both_censuses as BC
from padron.operators import demography as DG
from padron.operators import district_sheets as DS
from padron.operators import families as FM
from padron.operators import holdings as H
from padron.operators import ownership as OW
from padron.operators import quantiles as QN
from padron.operators import returns as RT
from padron.operators import tabulate as TB
from padron.sources.tables import read_table, table_path


def _returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "holding_returns")


def _totals(spark: SparkSession, tables_dir: str, profile=H.V3) -> DataFrame:
    """The per-source totals behind every holdings table, computed once.

    The totals are a few hundred rows per source; keeping them lets each report
    read them instead of cleaning the returns again for every table it derives.
    """
    return SS.cache_small(TB.holding_totals(H.staged_returns(_returns(spark, tables_dir), profile)))


def _extent_totals(returns: DataFrame) -> DataFrame:
    """The per-source totals of holdings that reach stage 4, with no other cell read than the extent."""
    return SS.cache_small(TB.holding_totals(H.staged_returns(returns, H.V3, cells=("extent",))))


def _stage_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-source totals with all stages, of which only the extent and the tested crops are read."""
    cells = ("extent", *[cell for cell, _ in H.V3.crop_tests])
    return SS.cache_small(TB.holding_totals(H.staged_returns(_returns(spark, tables_dir), H.V3, cells)))


# Holdings, 1895: cleaning -------------------------------------------------


def parsed_measure_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null area cell, read as a plain number and by the inline-unit rules."""
    return H.parsed_measure_cells(_returns(spark, tables_dir))


def clean_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw returns to typed holdings in hectares (default profile); writes the clean table and the quarantine."""
    from padron.plans.holdings_run import clean_holdings_job

    out = SS.job_output_dir(spark, "clean_holdings")
    return clean_holdings_job(spark, table_path(tables_dir, "holding_returns"), out)


def clean_holdings_v1(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed holdings by the first, positional profile."""
    return H.clean_holdings(_returns(spark, tables_dir), H.V1)


def clean_holdings_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed holdings by the second profile."""
    return H.clean_holdings(_returns(spark, tables_dir), H.V2)


def rejected_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Returns dropped by cleaning, with the reason."""
    return H.rejected_returns(_returns(spark, tables_dir), H.V3)


def cell_parse_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Kept holdings whose cells could not all be read as numbers."""
    return H.cell_parse_audit(_returns(spark, tables_dir), H.V3)


def holding_stages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean holdings with their funnel stage and size class; writes the stage subsets per source."""
    from padron.plans.holdings_run import holding_stages_job

    out = SS.job_output_dir(spark, "holding_stages")
    stages = holding_stages_job(spark, table_path(tables_dir, "holding_returns"), out)
    return stages.select("source", "row_no", "loaded_at", "tenure", "extent", "last_stage", "size_class_id")


def tenure_code_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw tenure spellings, their codes and whether the funnel accepts them."""
    return H.tenure_code_profile(_returns(spark, tables_dir), H.V3)


def unit_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw unit spellings and the factor each receives."""
    return H.unit_profile(_returns(spark, tables_dir), H.V3)


# Holdings, 1895: tables ---------------------------------------------------


def funnel_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district file, holdings surviving each of the six quality stages."""
    return TB.funnel_report(_stage_totals(spark, tables_dir))


def combined_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings surviving each quality stage over all district files."""
    return TB.combined_funnel(TB.funnel_report(_stage_totals(spark, tables_dir)))


def area_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each size class's share of its district's cultivated area (stage 4)."""
    return TB.area_share(TB.class_table(_extent_totals(_returns(spark, tables_dir)), 4))


def combined_size_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdings, hectares and mean district share per size class: the flagship table."""
    return TB.combined_size_table(TB.area_share(TB.class_table(_extent_totals(_returns(spark, tables_dir)), 4)))


def district_tenure_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district and size class, holders and hectares under each tenure."""
    return TB.district_tenure_pivot(TB.class_table(_extent_totals(_returns(spark, tables_dir)), 4))


def combined_tenure_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holders and hectares per size class and tenure over all districts."""
    return TB.combined_tenure_table(TB.district_tenure_pivot(TB.class_table(_extent_totals(_returns(spark, tables_dir)), 4)))


def tenure_crosstab(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, stage 4 or 5 and occupied class: A, M, P counts and extent."""
    return TB.tenure_crosstab(_totals(spark, tables_dir))


def district_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, stage 4 or 5 and each class: holdings and sums of area, crops and machines."""
    return TB.class_summary(_totals(spark, tables_dir))


def holding_class_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each stage-4 holding with the A, M, P counts of its district's size class."""
    staged = H.staged_returns(_returns(spark, tables_dir), H.V3)
    kept = staged.where(staged.drop_reason.isNull())
    return TB.holding_class_counts(kept, _totals(spark, tables_dir))


def combined_crop_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per size class over all districts: holdings, hectares, the five crops and the mean share."""
    return TB.combined_crop_table(TB.class_table(_totals(spark, tables_dir), 4))


def combined_report_workbook(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined tables by size, crops and tenure as one workbook; its numbers as read back."""
    from padron.plans.report_workbooks import combined_report_workbook as write

    stage4 = TB.class_table(_totals(spark, tables_dir), 4)
    tables = [
        TB.combined_size_table(TB.area_share(stage4)), TB.combined_crop_table(stage4),
        TB.combined_tenure_table(TB.district_tenure_pivot(stage4)),
    ]
    return write(spark, tables, SS.job_output_dir(spark, "combined_report_workbook"))


# District workbooks, 1895 --------------------------------------------------------


def import_district_sheets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of district workbooks in both layouts as one written table of raw returns; lists rejected files."""
    files, rows = read_table(spark, tables_dir, "district_files"), read_table(spark, tables_dir, "district_rows")
    out = SS.job_output_dir(spark, "district_sheets")
    SS.write_partitioned(DS.rejected_sheets(files), os.path.join(out, "rejected_files"))
    return SS.write_table(DS.import_district_sheets(files, rows), os.path.join(out, "returns"), "source")


def older_profile_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per older cleaning profile and district workbook, rows surviving each quality stage, pasture counting as a crop."""
    from padron.plans.profiles import older_profile_funnel as funnel

    files, rows = read_table(spark, tables_dir, "district_files"), read_table(spark, tables_dir, "district_rows")
    return funnel(DS.import_district_sheets(files, rows))


def district_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district workbook, its layout and whether tenure and area stand in place; writes those that need a look."""
    files, rows = read_table(spark, tables_dir, "district_files"), read_table(spark, tables_dir, "district_rows")
    out = SS.job_output_dir(spark, "district_file_check")
    checked = SS.write_table(DS.district_file_check(files, rows), os.path.join(out, "files"))
    SS.write_partitioned(checked.where("layout IS NULL OR NOT in_place"), os.path.join(out, "files_to_review"))
    return checked


# Land ownership, 1914 ---------------------------------------------------------


def _registers(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, tables_dir, "register_files"), read_table(spark, tables_dir, "register_rows")


def _owner_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    files, rows = _registers(spark, tables_dir)
    return OW.owner_totals(OW.eligible_parcels(OW.bind_register_rows(files, rows)))


def register_file_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which accepted header set each register file carries; writes the list of rejected files."""
    files, rows = _registers(spark, tables_dir)
    SS.write_partitioned(OW.rejected_files(files), os.path.join(SS.job_output_dir(spark, "register_file_check"), "rejected_files"))
    return OW.register_file_check(files, rows)


def register_header_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every header of every register file, normalised, with its binding."""
    files, _ = _registers(spark, tables_dir)
    return OW.register_header_inventory(files)


def bind_register_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcel rows of accepted files bound to fixed names, with hectares and owner key."""
    files, rows = _registers(spark, tables_dir)
    return OW.bind_register_rows(files, rows)


def eligible_parcels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parcels that count for ownership."""
    files, rows = _registers(spark, tables_dir)
    return OW.eligible_parcels(OW.bind_register_rows(files, rows))


def owner_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register file and owner: parcels and hectares."""
    return _owner_totals(spark, tables_dir)


def ownership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register file: owners and hectares by owner size class; one table written per file."""
    from padron.plans.ownership_run import ownership_run

    out = SS.job_output_dir(spark, "ownership_report")
    return ownership_run(
        spark, table_path(tables_dir, "register_files"), table_path(tables_dir, "register_rows"), out, workbooks=True
    )


def combined_ownership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership distributions added over all accepted register files."""
    return OW.combined_ownership_report(OW.ownership_report(_owner_totals(spark, tables_dir)))


def multi_file_owners(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Owner keys holding eligible parcels in two or more register files."""
    return OW.multi_file_owners(_owner_totals(spark, tables_dir))


def ownership_concentration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register file, how unequally land is held: Gini coefficient and the largest tenth's share."""
    return OW.ownership_concentration(_owner_totals(spark, tables_dir))


def distinct_owners_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per register file, an estimate of the number of distinct owners."""
    files, rows = _registers(spark, tables_dir)
    return OW.distinct_owners_approx(OW.eligible_parcels(OW.bind_register_rows(files, rows)))


# Rural demography, 1895 -------------------------------------------------------


def _rural(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DG.rural_persons(read_table(spark, tables_dir, "person_returns"))


def rural_persons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rural persons with a district, typed: the base of every demography table."""
    return _rural(spark, tables_dir)


def district_occupations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rural persons per district and occupation."""
    return DG.district_occupations(_rural(spark, tables_dir))


def district_birthplaces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rural persons per district and birthplace."""
    return DG.district_birthplaces(_rural(spark, tables_dir))


def farmer_origins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rural farmers per district and birthplace."""
    return DG.farmer_origins(_rural(spark, tables_dir))


def minor_indicators(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district: literacy, schooling and occupation shares of rural minors."""
    return DG.minor_indicators(_rural(spark, tables_dir))


def demography_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occupation, birthplace and farmer-birthplace counts added over districts."""
    return DG.demography_report(DG.district_counts(_rural(spark, tables_dir)))


# Both censuses ------------------------------------------------------------------


def _bound_registers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return OW.bind_register_rows(*_registers(spark, tables_dir))


def landholders_1895_1914(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names with a farm in a district in 1895 and land in it in 1914, with both areas."""
    return BC.landholders(RT.current_returns(_returns(spark, tables_dir)), _bound_registers(spark, tables_dir))


def owner_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landowners of 1914 whose names differ by one slip of the pen within a district."""
    return BC.name_variants(_bound_registers(spark, tables_dir))


def _rural_1914(spark: SparkSession, tables_dir: str) -> DataFrame:
    return DG.rural_persons(read_table(spark, tables_dir, "person_returns_1914"))


def district_panel_1895_1914(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, people, farmers, farms, owners and land in both census years; written as a table."""
    returns = RT.current_returns(_returns(spark, tables_dir))
    panel = BC.district_panel(returns, _rural(spark, tables_dir), _rural_1914(spark, tables_dir), _bound_registers(spark, tables_dir))
    return SS.write_table(panel, os.path.join(SS.job_output_dir(spark, "district_panel"), "panel"))


def district_occupation_shift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How the occupations of rural people changed in each district between the two censuses."""
    return BC.occupation_shift(_rural(spark, tables_dir), _rural_1914(spark, tables_dir))


# Families, 1895 -----------------------------------------------------------------


def _families(spark: SparkSession, tables_dir: str):
    return FM.reconstruct(read_table(spark, tables_dir, "roster_lines"))


def family_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each roster person with the family label reconstructed from mothers and children."""
    return _families(spark, tables_dir)[3]


def roster_anchors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mothers found in the rosters, with the head's surname and their run of children."""
    return FM.roster_anchors(_families(spark, tables_dir)[1])


def child_runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each mother paired with every child of her run."""
    return _families(spark, tables_dir)[2].select("source", "anchor_row_no", "child_row_no")


def family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per family label: persons, persons with an age and mean age; writes the labelled roster too."""
    from padron.plans.families_run import family_run

    return family_run(spark, table_path(tables_dir, "roster_lines"), SS.job_output_dir(spark, "family_report"))


def family_run_outputs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every roster line with given name, surname, age and family label, as the family job writes it."""
    from padron.plans.families_run import write_labelled_roster

    return write_labelled_roster(spark, table_path(tables_dir, "roster_lines"), SS.job_output_dir(spark, "family_run_outputs"))


def booklet_family_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per roster and family label: persons, persons with an age and mean age."""
    return FM.booklet_family_report(_families(spark, tables_dir)[3])


# Repeats, corrections and quantiles ------------------------------------------------


def dedupe_returns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holding returns with loaded-twice copies collapsed; written, then read back."""
    out = SS.job_output_dir(spark, "dedupe_returns")
    return SS.write_table(RT.dedupe_returns(_returns(spark, tables_dir)), out, "source")


def merge_return_corrections(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current returns: the table merged into a current-returns table keyed by file and row."""
    table = SS.job_output_dir(spark, "current_returns")
    return RT.merge_batch(spark, _returns(spark, tables_dir), table)


def current_combined_size_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship size table over the current returns (corrections applied, copies once)."""
    current = merge_return_corrections(spark, tables_dir)
    return TB.combined_size_table(TB.area_share(TB.class_table(_extent_totals(current), 4)))


def extent_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district, approximate 10th, 50th and 90th percentiles of stage-4 cultivated area."""
    return QN.extent_quantiles(H.holding_stages(_returns(spark, tables_dir), H.V3))


# End-to-end jobs ----------------------------------------------------------------------


def holdings_census_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole holdings run into a fresh folder; returns the combined crop table."""
    from padron.plans.holdings_run import holdings_census_run as run

    return run(spark, table_path(tables_dir, "holding_returns"), SS.job_output_dir(spark, "holdings_census_run"))


def write_district_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Demography workbooks per district and combined; returns the manifest of sheets."""
    from padron.plans.demography_run import write_district_workbooks as run

    persons = read_table(spark, tables_dir, "person_returns")
    return run(spark, persons, SS.job_output_dir(spark, "district_workbooks"))


# Streams ------------------------------------------------------------------------------


def stream_clean_holdings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean holdings appended by a stream over the landed returns; read back after it has caught up."""
    from padron.streaming import holdings_stream as HS

    out = SS.job_output_dir(spark, "stream_clean_holdings")
    HS.run(HS.start_clean_holdings(spark, table_path(tables_dir, "holding_returns"), out))
    return HS.read_clean_holdings(spark, out)


def stream_funnel_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The per-source funnel kept by a running count over the landed returns."""
    from padron.streaming import holdings_stream as HS

    out = SS.job_output_dir(spark, "stream_funnel_counts")
    HS.run(HS.start_funnel_counts(spark, table_path(tables_dir, "holding_returns"), out))
    return HS.read_funnel(spark, out)


def stream_intake_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows landed per source and UTC day, with those landing over a day after the source's first row."""
    from padron.streaming import holdings_stream as HS

    out = SS.job_output_dir(spark, "stream_intake_counts")
    HS.run(HS.start_intake_counts(spark, table_path(tables_dir, "holding_returns"), out))
    return HS.read_intake_counts(spark, out)


def stream_loading_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The sittings in which each file's returns were loaded, followed by a stream over the landed returns."""
    from padron.streaming import holdings_stream as HS
    from padron.streaming import sessions_stream as ST

    out = SS.job_output_dir(spark, "stream_loading_sessions")
    HS.run(ST.start_loading_sessions(spark, table_path(tables_dir, "holding_returns"), out))
    return ST.read_sessions(spark, out)


def incremental_ownership_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ownership report built file by file as register files land."""
    from padron.streaming import holdings_stream as HS
    from padron.streaming import ownership_stream as OS

    out = SS.job_output_dir(spark, "incremental_ownership_report")
    files, rows = table_path(tables_dir, "register_files"), table_path(tables_dir, "register_rows")
    HS.run(OS.start_incremental_ownership(spark, files, rows, out))
    return OS.read_report(spark, out)


# Profiles, imputation and report workbooks -----------------------------------------------


def district_report_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per district report under the second profile, holdings without a class kept as their own row."""
    from padron.plans.profiles import district_report_v2 as report

    return report(_returns(spark, tables_dir))


def combined_report_v2(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined three tables under the second profile, one row per class."""
    from padron.plans.profiles import combined_report

    return combined_report(_totals(spark, tables_dir, H.V2))


def profile_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Funnel counts and size tables of the three cleaning profiles side by side."""
    from padron.plans.profiles import profile_comparison as compare

    returns = _returns(spark, tables_dir)
    return compare(returns)


def impute_missing_tenure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted tenure for holdings whose tenure is missing or unreadable."""
    from padron.operators.impute import impute_missing_tenure as impute

    clean = H.clean_holdings(_returns(spark, tables_dir), H.V3)
    # Training reads its rows many times, so they are dealt to parts of bounded size, whatever the size of the input files.
    return impute(SS.materialize(clean.hint("rebalance")))


def write_report_workbooks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run the holdings job, then write every district's workbooks; returns the manifest."""
    from padron.plans.holdings_run import holdings_census_run as run
    from padron.plans.report_workbooks import write_report_workbooks as write

    out = SS.job_output_dir(spark, "report_workbooks")
    run(spark, table_path(tables_dir, "holding_returns"), os.path.join(out, "run"))
    return write(spark, os.path.join(out, "run"), os.path.join(out, "workbooks"))
