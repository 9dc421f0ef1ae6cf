"""Reference SQL (DuckDB dialect) for the family queries, over ``roster_lines``.

Written directly from the definition: each anchor's run stops at the first later
row of her roster that does not carry the head's surname with an age below hers.
"""

from __future__ import annotations

_ROWS = (
    "SELECT source, row_no, "
    "CASE WHEN regexp_extract(name, '(\\S+)\\s*$', 1) <> '' THEN regexp_extract(name, '(\\S+)\\s*$', 1) END AS surname, "
    "TRY_CAST(NULLIF(regexp_extract(age, '^\\s*([+-]?(?:\\d+\\.?\\d*|\\.\\d+))\\s*$', 1), '') AS DOUBLE) AS age, "
    "children, sex, marital_status, row_number() OVER (PARTITION BY source ORDER BY row_no) AS pos FROM roster_lines"
)

_ANCHORS = (
    f"WITH t AS ({_ROWS}), "
    "s AS (SELECT *, lag(surname) OVER w AS prev_surname, lag(row_no) OVER w AS prev_row_no, "
    "coalesce(lag(sex) OVER w = 'Male' AND lag(marital_status) OVER w = 'Married', false) AS prev_married_man "
    "FROM t WINDOW w AS (PARTITION BY source ORDER BY pos)), "
    "a AS (SELECT * FROM s WHERE pos > 1 AND children IS NOT NULL AND sex = 'Female' "
    "AND marital_status IN ('Married', 'Single')), "
    "e AS (SELECT a.source, a.row_no AS anchor_row_no, a.pos, a.age, a.prev_surname AS head_surname, a.prev_row_no, "
    "a.prev_married_man, coalesce((SELECT min(x.pos) FROM t x WHERE x.source = a.source AND x.pos > a.pos "
    "AND NOT coalesce(x.surname = a.prev_surname AND x.age < a.age, false)), "
    "(SELECT max(y.pos) + 1 FROM t y WHERE y.source = a.source)) - a.pos - 1 AS run_length FROM a) "
)

# The mothers found in the rosters, with the head's surname and their run of children.
ROSTER_ANCHORS_SQL = (
    _ANCHORS + "SELECT source, anchor_row_no AS row_no, age, head_surname, run_length::BIGINT AS run_length, "
    "run_length > 0 AS has_child FROM e"
)

_PAIRS = (
    "p AS (SELECT e.source, e.anchor_row_no, t.row_no AS child_row_no, e.head_surname FROM e JOIN t "
    "ON t.source = e.source AND t.pos > e.pos AND t.pos <= e.pos + e.run_length) "
)

# Each mother paired with every child of her run.
CHILD_RUNS_SQL = _ANCHORS + ", " + _PAIRS + "SELECT source, anchor_row_no, child_row_no FROM p"

_LABELS = (
    _ANCHORS + ", " + _PAIRS + ", "
    "ev AS (SELECT source, prev_row_no AS row_no, 1 AS rule, head_surname AS label FROM e "
    "WHERE (run_length > 0 OR prev_married_man) AND head_surname IS NOT NULL "
    "UNION ALL SELECT source, anchor_row_no, 2, head_surname FROM e WHERE run_length > 0 "
    "UNION ALL SELECT source, child_row_no, 3, head_surname FROM p), "
    "ch AS (SELECT source, row_no, arg_min(label, rule) AS family FROM ev GROUP BY 1, 2), "
    "l AS (SELECT t.source, t.row_no, t.surname, t.age, coalesce(ch.family, '') AS family FROM t "
    "LEFT JOIN ch USING (source, row_no)) "
)

# Every roster row with its family label.
FAMILY_LABELS_SQL = _LABELS + "SELECT source, row_no, surname, age, family FROM l"

# Per family label over all rosters.
FAMILY_REPORT_SQL = _LABELS + "SELECT family, count(*) AS persons, count(age) AS aged, avg(age) AS mean_age FROM l GROUP BY 1"

# Per roster and family label.
BOOKLET_FAMILY_REPORT_SQL = (
    _LABELS + "SELECT source, family, count(*) AS persons, count(age) AS aged, avg(age) AS mean_age FROM l GROUP BY 1, 2"
)

# Every roster line with its names, age and family label.
LABELLED_ROSTER_SQL = (
    "SELECT r.source, r.row_no, r.name, regexp_replace(r.name, ' [^ ]*$', '') AS given_name, f.surname, f.age, "
    "r.children, r.sex, r.marital_status, f.family FROM roster_lines r JOIN (" + FAMILY_LABELS_SQL + ") f USING (source, row_no)"
)
