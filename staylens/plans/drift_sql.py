"""Reference SQL queries for :mod:`staylens.plans.drift`."""

from staylens.plans.terms_sql import (
    LABELLED_RECORDS,
    RECORDS,
    cells,
    codes,
    count_where,
    number,
    present,
    scoring_ctes,
)
from staylens.schema import CATEGORIES, INPUTS

_LIVE_CODES = "(FROM model_codes WHERE model_name = 'live')"

UNSEEN_CATEGORIES = f"""
    SELECT feature, category, count(*) AS n_records, count(DISTINCT customer_id) AS n_customers,
           min(batch_date) AS first_batch
    FROM (SELECT *, {present("cell")} AS category FROM {cells(RECORDS, CATEGORIES)})
    ANTI JOIN {_LIVE_CODES} USING (feature, category) WHERE category IS NOT NULL GROUP BY 1, 2"""

DICTIONARY_REFIT_CHANGES = f"""
    SELECT feature, category, saved.code AS old_code, learned.code AS new_code,
           CASE WHEN old_code IS NULL THEN 'added' WHEN new_code IS NULL THEN 'removed'
                WHEN old_code = new_code THEN 'same' ELSE 'moved' END AS status
    FROM {_LIVE_CODES} saved FULL JOIN {codes("churn_source")} learned USING (feature, category)"""


def _parsed_cells(table: str) -> str:
    return f"""(SELECT *, if(feature IN {CATEGORIES}, {present("cell")}, NULL) AS text,
                       if(feature IN {CATEGORIES}, NULL, {number("cell")}) AS x
                FROM {cells(table, INPUTS)})"""


_BIN = """CASE WHEN text IS NOT NULL THEN coalesce(list_position(commonest[:10], text), 0)
               WHEN x IS NOT NULL THEN coalesce(len(list_filter(edges, lambda edge: edge < x)), 0)
               ELSE -1 END"""

FEATURE_DRIFT = f"""
    WITH training AS (FROM {_parsed_cells("churn_source")}),
    limits AS (
        FROM (SELECT feature,
                     list_transform(range(1, 10), lambda k: xs[(k * len(xs) + 9) // 10]) AS edges
              FROM (SELECT feature, list(x ORDER BY x) AS xs
                    FROM training WHERE x IS NOT NULL GROUP BY 1))
        FULL JOIN (SELECT feature, list(text ORDER BY n DESC, text) AS commonest
                   FROM (SELECT feature, text, count(*) AS n
                         FROM training WHERE text IS NOT NULL GROUP BY 1, 2)
                   GROUP BY 1) USING (feature)),
    expected AS (
        SELECT feature, bin, greatest(avg((own_bin = bin)::INTEGER), 0.0001) AS s
        FROM (SELECT feature, {_BIN} AS own_bin FROM training LEFT JOIN limits USING (feature)),
             range(-1, 11) AS bins(bin)
        GROUP BY ALL),
    observed AS (
        SELECT batch_date, feature, bin, count(*) AS n_records,
               greatest(avg((own_bin = bin)::INTEGER), 0.0001) AS b
        FROM (SELECT batch_date, feature, {_BIN} AS own_bin
              FROM {_parsed_cells(RECORDS)} LEFT JOIN limits USING (feature)), range(-1, 11) AS bins(bin)
        GROUP BY ALL)
    SELECT batch_date, feature, n_records, sum((b - s) * ln(b / s)) AS psi
    FROM observed JOIN expected USING (feature, bin) GROUP BY ALL"""

RECOUNT_FOREST_NODES = f"""{scoring_ctes(LABELLED_RECORDS, "record_id", None)}
    SELECT model_name, tree_no, node_no, {count_where("exited = '0'")} AS new_n0,
           {count_where("exited = '1'")} AS new_n1, rate AS train_rate,
           avg(exited::INTEGER) AS new_rate
    FROM nodes LEFT JOIN walk USING (model_name, tree_no, node_no)
    LEFT JOIN inputs USING (record_id) GROUP BY model_name, tree_no, node_no, rate"""
