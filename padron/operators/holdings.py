"""Cleaning the 1895 farm-holding returns.

A holding return is one line of a district's agricultural census: holder, tenure,
cultivated extent with its unit, five crop areas and seven machine counts, all
typed as text. Cleaning turns each kept line into one typed holding in hectares.

Three cleaning *profiles* exist, because the returns have been cleaned under
three successive rule sets that differ in details (which cells are checked for
``?``, which are scaled by the row unit, the arithmetic of the factors, ...), and
results must stay comparable with each of them. ``V3`` is the default.
Every step here is a per-row column expression: cleaning never shuffles, and a
holding never depends on any other row.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from padron.functions.classes import HOLDING_SIZES
from padron.functions.codes import TENURE_CODES, tenure_code
from padron.functions.numbers import comma_number, plain_number
from padron.functions.units import (
    CELL_RULES,
    ROW_UNITS_DIVIDE,
    ROW_UNITS_MULTIPLY,
    RowUnits,
    rule_fields,
    rule_index,
    rule_number,
    rule_token_of,
    rule_value_of,
)
from padron.sources.tables import HOLDING_CELLS, MACHINES, MEASURES

NUMERIC_CELLS = (*MEASURES, *MACHINES)
# Cells checked for an illegible mark: the extent, the five crops and the seven machines.
CHECKED_CELLS = NUMERIC_CELLS
ILLEGIBLE_MARK = "?"

CLEAN_COLUMNS = (
    "source",
    "row_no",
    "loaded_at",
    "holder",
    "tenure",
    "unit",
    "extent_present",
    *NUMERIC_CELLS,
)


@dataclass(frozen=True)
class HoldingProfile:
    """How one generation of the cleaning rules reads a holding return.

    Cells are named by their position in the return (see ``HOLDING_CELLS``).
    """

    name: str
    drop_blank_rows: bool
    illegible_cells: tuple[str, ...]
    scaled_cells: tuple[str, ...]
    rule_cells: tuple[str, ...]
    row_units: RowUnits
    # True: the row unit applies only when the extent is present, and any present
    # unit then becomes "H". False: only the known unit codes apply and become "H".
    unit_needs_extent: bool
    # True: "12,5" is read before scaling, so it is scaled. False: only a plain
    # "12.5" is scaled; a comma number is read afterwards, unscaled.
    comma_before_scaling: bool
    # True: stage 2 tests that an extent was written; False: that it was read as a number.
    stage2_on_raw_extent: bool
    # Stage 5: the holding passes when any listed cell reaches its threshold.
    crop_tests: tuple[tuple[str, float], ...]
    cell_rules: tuple = CELL_RULES
    # Numeric cells beyond those of every return; missing where the returns lack them.
    further_cells: tuple[str, ...] = ()

    @property
    def numeric_cells(self) -> tuple[str, ...]:
        return (*NUMERIC_CELLS, *self.further_cells)


# Sheet columns of the older workbooks: between the unit and the crops stand nationality and
# persons, which are not used, and pasture.
OLDER_CELLS = (*HOLDING_CELLS[:4], None, None, "pasture", *HOLDING_CELLS[4:])


def _positions(*idx: int, layout: tuple[str | None, ...] = HOLDING_CELLS) -> tuple[str, ...]:
    return tuple(layout[i] for i in idx if layout[i] is not None)


# Third profile, the default: extent and crops scaled and read by rules.
V3 = HoldingProfile(
    name="v3",
    drop_blank_rows=True,
    illegible_cells=_positions(2, *range(4, 16)),
    scaled_cells=_positions(2, *range(4, 9)),
    rule_cells=_positions(2, *range(4, 9)),
    row_units=ROW_UNITS_MULTIPLY,
    unit_needs_extent=True,
    comma_before_scaling=True,
    stage2_on_raw_extent=True,
    crop_tests=(("wheat", 1.0), ("maize", 1.0), ("flax", 1.0), ("barley", 10.0)),
)

# First profile: older layout, no blank-row or "?" drop, rules on positions 5 to 18.
V1 = HoldingProfile(
    name="v1",
    drop_blank_rows=False,
    illegible_cells=(),
    scaled_cells=_positions(2, *range(7, 18), layout=OLDER_CELLS),
    rule_cells=_positions(*range(5, 19), layout=OLDER_CELLS),
    row_units=ROW_UNITS_DIVIDE,
    unit_needs_extent=False,
    comma_before_scaling=False,
    stage2_on_raw_extent=False,
    crop_tests=(*((c, 1.0) for c in _positions(7, 8, 9, layout=OLDER_CELLS)), ("pasture", 10.0)),
    further_cells=("pasture",),
)

# Second profile: the first one plus the "?" check on positions 2 and 7 to 17.
V2 = HoldingProfile(
    name="v2",
    drop_blank_rows=False,
    illegible_cells=_positions(2, *range(7, 18), layout=OLDER_CELLS),
    scaled_cells=V1.scaled_cells,
    rule_cells=V1.rule_cells,
    row_units=ROW_UNITS_DIVIDE,
    unit_needs_extent=False,
    comma_before_scaling=False,
    stage2_on_raw_extent=False,
    crop_tests=V1.crop_tests,
    further_cells=V1.further_cells,
)

PROFILES = {"v1": V1, "v2": V2, "v3": V3}


def is_blank(ward: str = "ward") -> Column:
    """The ward and all sixteen data cells are missing."""
    cols = [F.col(ward), *[F.col(c) for c in HOLDING_CELLS]]
    return F.coalesce(*cols).isNull()


def illegible_columns(cells: tuple[str, ...]) -> Column:
    """Names of the cells that hold exactly the illegible mark, in table order."""
    if not cells:
        return F.array().cast("array<string>")
    return F.array_compact(F.array(*[F.when(F.col(c) == ILLEGIBLE_MARK, F.lit(c)) for c in cells]))


def drop_reason(profile: HoldingProfile = V3) -> Column:
    """``blank`` or ``illegible`` for a return that cleaning drops, else null."""
    reason = F.lit(None).cast("string")
    if profile.illegible_cells:
        any_mark = F.lit(False)
        for c in profile.illegible_cells:
            any_mark = any_mark | F.coalesce(F.col(c) == ILLEGIBLE_MARK, F.lit(False))
        reason = F.when(any_mark, F.lit("illegible"))
    if profile.drop_blank_rows:
        reason = F.when(is_blank(), F.lit("blank")).otherwise(reason)
    return reason


def _unit_applies(profile: HoldingProfile) -> Column:
    if profile.unit_needs_extent:
        return F.col("unit").isNotNull() & F.col("extent").isNotNull()
    return F.col("unit").isin(*profile.row_units.codes())


def typed_returns(raw: DataFrame, profile: HoldingProfile = V3, cells: tuple[str, ...] | None = None) -> DataFrame:
    """Raw returns plus their drop reason and typed cells: those of the profile, or only ``cells``.

    The plain numeric parse of the cells is ordinary generated code. The
    inline-unit rules, needed only where the plain parse fails, run as one
    ``transform`` over the rule cells, so each regex runs once per cell. Typed
    values leave through a one-row generator: filters on them cannot be pushed
    below it, so the parsing is never repeated inside a filter. The typed value of
    cell ``c`` is ``_v_c``; raw cells keep their names.
    """
    raw = raw.withColumns({c: F.lit(None).cast("string") for c in profile.further_cells if c not in raw.columns})
    numeric_cells = cells or profile.numeric_cells
    plain = comma_number if profile.comma_before_scaling else plain_number
    rule_cells = [c for c in numeric_cells if c in profile.rule_cells]
    step = raw.select(
        "*",
        drop_reason(profile).alias("_drop_reason"),
        illegible_columns(profile.illegible_cells).alias("_illegible"),
        _unit_applies(profile).alias("_applies"),
        *[plain(F.col(c)).alias(f"_p_{c}") for c in numeric_cells],
    )
    if rule_cells:
        # Only a cell that failed the plain parse and holds a digit can match a rule.
        pending = F.array(*[F.when(F.col(f"_p_{c}").isNull() & F.col(c).rlike("[0-9]"), F.col(c)) for c in rule_cells])
        fields = F.transform(pending, lambda x: rule_fields(x, profile.cell_rules))
        parts = F.transform(fields, lambda f: F.struct(rule_index(f).alias("k"), rule_number(f).alias("n")))
        rules = F.transform(parts, lambda q: rule_value_of(q["k"], q["n"], profile.cell_rules))
        step = step.withColumn("_rules", rules)
    values = []
    for c in numeric_cells:
        p = F.col(f"_p_{c}")
        options = [F.when(F.col("_applies"), profile.row_units.scale(p, F.col("unit"))).otherwise(p) if c in profile.scaled_cells else p]
        if c in rule_cells:
            options.append(F.col("_rules")[rule_cells.index(c)])
        if not profile.comma_before_scaling:
            options.append(comma_number(F.col(c)))
        values.append((F.coalesce(*options) if len(options) > 1 else options[0]).alias(f"_v_{c}"))
    # One generated row per return: filters on typed values stop here.
    generated = step.select("*", F.inline(F.array(F.struct(*values))))
    return generated.drop(*[f"_p_{c}" for c in numeric_cells], *(["_rules"] if rule_cells else []))


def cleaned_columns(cells: tuple[str, ...]) -> dict[str, Column]:
    """The typed holding columns, as expressions over ``typed_returns`` output."""
    out: dict[str, Column] = {
        "tenure": tenure_code(F.col("tenure")),
        "unit": F.when(F.col("_applies"), F.lit("H")).otherwise(F.col("unit")),
        "extent_present": F.col("extent").isNotNull(),
    }
    for cell in cells:
        out[cell] = F.col(f"_v_{cell}")
    return out


def clean_returns(raw: DataFrame, profile: HoldingProfile = V3, cells: tuple[str, ...] | None = None) -> DataFrame:
    """Every raw return with its drop reason (null when kept) and its typed columns, of the numeric ones only ``cells`` if given."""
    cols = cleaned_columns(cells or profile.numeric_cells)
    return typed_returns(raw, profile, cells).select(
        "source",
        "row_no",
        "loaded_at",
        "holder",
        F.col("_drop_reason").alias("drop_reason"),
        F.col("_illegible").alias("illegible_columns"),
        *[column.alias(c) for c, column in cols.items()],
    )


def clean_holdings(raw: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """Raw holding returns to typed holdings in hectares, one row per kept return."""
    cleaned = clean_returns(raw, profile)
    return cleaned.where(F.col("drop_reason").isNull()).select(*CLEAN_COLUMNS, *profile.further_cells)


def rejected_returns(raw: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """The returns that cleaning drops, with the reason and the illegible cells."""
    reason = drop_reason(profile)
    columns = F.when(reason == "blank", F.array().cast("array<string>")).otherwise(illegible_columns(profile.illegible_cells))
    return raw.where(reason.isNotNull()).select(
        "source", "row_no", "loaded_at", reason.alias("reason"), columns.alias("columns")
    )


# Quality funnel: stage names and descriptions, stage 0 to stage 5.
STAGE_NAMES = (
    "0_tabla_original",
    "1_filtro_titular_(nonulo)",
    "2_filtro_extension_(nonulo)",
    "3_filtro_tipo_(nonulos)",
    "4_filtro_tipo_AMP",
    "5_filtro_cultivo_(_1)",
)
STAGE_DESCRIPTIONS = (
    "Tabla original, con todas las EAPs incluyendo las que no tienen tipo de tenencia y extensión",
    "Tabla con EAPs con titular no nulo",
    "Tabla con extension no nula",
    "Tabla con EAPs con tipo de tenencia no nulo",
    "Tabla con EAPs con tenencia A, M o P",
    "Tabla con EAPs con al menos una hectárea de cultivo o pastura",
)


def crop_test(profile: HoldingProfile = V3) -> Column:
    test = F.lit(False)
    for cell, threshold in profile.crop_tests:
        test = test | F.coalesce(F.col(cell) >= F.lit(threshold), F.lit(False))
    return test


def last_stage(profile: HoldingProfile = V3, crops: bool = True) -> Column:
    """Highest funnel stage whose test and all earlier tests the holding passes; without ``crops``, up to stage 4."""
    extent_ok = F.col("extent_present") if profile.stage2_on_raw_extent else F.col("extent").isNotNull()
    return (
        F.when(F.col("holder").isNull(), F.lit(0))
        .when(~extent_ok, F.lit(1))
        .when(F.col("tenure").isNull(), F.lit(2))
        .when(~F.upper(F.col("tenure")).isin(*TENURE_CODES), F.lit(3))
        .when(~crop_test(profile) if crops else F.lit(True), F.lit(4))
        .otherwise(F.lit(5))
    )


def with_stage(clean: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """Adds ``last_stage`` and ``size_class_id`` to clean holdings."""
    return clean.withColumns(
        {"last_stage": last_stage(profile), "size_class_id": HOLDING_SIZES.class_id(F.col("extent"))}
    )


def holding_stages(raw: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """Each clean holding with its funnel stage and size class."""
    return with_stage(clean_holdings(raw, profile), profile)


def staged_returns(raw: DataFrame, profile: HoldingProfile = V3, cells: tuple[str, ...] | None = None) -> DataFrame:
    """Every raw return: typed, staged and classed when kept; stage null when dropped.

    ``cells`` names the numeric cells to read, the extent among them. Stages end at 4 if it lacks the tested crops.

    Keeping the dropped returns lets per-source reports list a source whose
    returns were all dropped.
    """
    cleaned = clean_returns(raw, profile, cells)
    kept = F.col("drop_reason").isNull()
    crops = cells is None or {cell for cell, _ in profile.crop_tests} <= set(cells)
    return cleaned.withColumns(
        {
            "last_stage": F.when(kept, last_stage(profile, crops)),
            "size_class_id": F.when(kept, HOLDING_SIZES.class_id(F.col("extent"))),
        }
    )


def parsed_measure_cells(raw: DataFrame) -> DataFrame:
    """Every non-null area cell read by plain parsing and by the inline-unit rules."""
    cells = F.array(*[F.struct(F.lit(c).alias("measure"), F.col(c).alias("raw")) for c in MEASURES])
    exploded = raw.select("source", "row_no", "loaded_at", F.inline(cells)).where(F.col("raw").isNotNull())
    fields = exploded.select("*", rule_fields(F.col("raw")).alias("_fields"))
    parts = fields.select("*", rule_index(F.col("_fields")).alias("_k"), rule_number(F.col("_fields")).alias("_n"))
    return parts.select(
        "source",
        "row_no",
        "loaded_at",
        "measure",
        "raw",
        comma_number(F.col("raw")).alias("plain"),
        rule_token_of(F.col("_k"), F.col("_n")).alias("rule_token"),
        rule_value_of(F.col("_k"), F.col("_n")).alias("rule_value"),
    )


def cell_parse_audit(raw: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """Kept holdings with at least one cell whose text could not be read as a number."""
    typed = typed_returns(raw, profile).where(F.col("_drop_reason").isNull())
    bad = {c: F.col(c).isNotNull() & F.col(f"_v_{c}").isNull() for c in NUMERIC_CELLS}
    bad_columns = F.array_compact(F.array(*[F.when(bad[c], F.lit(c)) for c in NUMERIC_CELLS]))
    raw_values = F.array_compact(F.array(*[F.when(bad[c], F.col(c)) for c in NUMERIC_CELLS]))
    return (
        typed.select("source", "row_no", "loaded_at", bad_columns.alias("bad_columns"), raw_values.alias("raw_values"))
        .where(F.size("bad_columns") > 0)
    )


def tenure_code_profile(raw: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """How each raw tenure spelling maps to a code, and whether the funnel accepts it."""
    kept = raw.where(drop_reason(profile).isNull())
    counts = kept.groupBy(F.col("tenure").alias("tenure_raw")).agg(F.count(F.lit(1)).alias("holdings"))
    code = tenure_code(F.col("tenure_raw"))
    return counts.select(
        "tenure_raw",
        code.alias("code"),
        F.coalesce(code.isin(*TENURE_CODES), F.lit(False)).alias("accepted"),
        "holdings",
    )


def unit_profile(raw: DataFrame, profile: HoldingProfile = V3) -> DataFrame:
    """Raw unit spellings with the factor each receives and how many rows it scales."""
    kept = raw.where(drop_reason(profile).isNull())
    counts = kept.groupBy(F.col("unit").alias("unit_raw")).agg(
        F.count(F.lit(1)).alias("holdings"),
        F.count_if(_unit_applies(profile)).alias("scaled"),
    )
    return counts.select("unit_raw", profile.row_units.factor(F.col("unit_raw")).alias("factor"), "holdings", "scaled")
