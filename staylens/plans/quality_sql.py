"""SQL equivalents of the jobs in :mod:`staylens.plans.quality`."""

from staylens.plans.terms_sql import (
    LABELLED_CUSTOMERS,
    RECORDS,
    cells,
    count_where,
    number,
    present,
)
from staylens.schema import CATEGORIES, INPUTS, LABEL, NUMERIC_INPUTS

_UNREADABLE = f"""
    feature IN {NUMERIC_INPUTS} AND {present("cell")} IS NOT NULL AND {number("cell")} IS NULL"""

DUPLICATE_AUDIT = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature AS column_name,
               max(if(cell IS NULL, n, 0)) AS n_null, count(cell) AS n_distinct,
               count(cell) FILTER (WHERE n > 1) AS n_repeated,
               max(if(cell IS NULL, 0, n)) AS top_count
        FROM (SELECT feature, cell, count(*) AS n
              FROM {cells(table, ["customer_id", *CATEGORIES, LABEL])} GROUP BY 1, 2)
        GROUP BY feature""" for table in ("churn_source", "scoring_feed")
)

CHURN_RATE_BY_VALUE = f"""
    WITH members AS (
        SELECT feature, {present("cell")} AS category, exited
        FROM {cells(LABELLED_CUSTOMERS, CATEGORIES)}
        UNION ALL SELECT 'all', NULL, exited FROM (SELECT 1) LEFT JOIN {LABELLED_CUSTOMERS} ON true)
    SELECT feature, category, {count_where("exited = '0'")} AS n_stayers,
           {count_where("exited = '1'")} AS n_leavers, avg(exited::INTEGER) AS churn_rate,
           churn_rate / (SELECT nullif(avg(exited::INTEGER), 0) FROM {LABELLED_CUSTOMERS}) AS lift
    FROM members GROUP BY 1, 2"""

MISSING_VALUE_REPORT = f"""
    SELECT batch_date, feature, count(*) AS n_records, count(*) - count(cell) AS n_null,
           count(cell) - count({present("cell")}) AS n_placeholder,
           {count_where(_UNREADABLE)} AS n_unreadable,
           (n_null + n_placeholder + n_unreadable) / n_records AS filled_share
    FROM {cells(RECORDS, INPUTS)} GROUP BY 1, 2"""

QUARANTINE_BAD_RECORDS = f"""
    SELECT record_id, feature AS column_name, batch_date,
           CASE WHEN feature = 'customer_id' AND cell IS NULL THEN 'no_id'
                WHEN feature = 'exited' AND {present("cell")} NOT IN ('0', '1') THEN 'bad_label'
                WHEN {_UNREADABLE} THEN 'unreadable' END AS problem,
           cell AS raw_value
    FROM {cells(RECORDS, ["customer_id", *NUMERIC_INPUTS, LABEL])} WHERE problem IS NOT NULL"""
