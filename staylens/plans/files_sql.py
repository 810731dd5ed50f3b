"""SQL equivalents of the jobs in :mod:`staylens.plans.files`."""

from staylens.plans.files import DECLARED_COLUMNS, DELIVERED_COLUMNS
from staylens.plans.terms_sql import sql_list, aliased_list, present, value
from staylens.schema import INPUTS, LABEL, NUMERIC_INPUTS

_LINES = """(
    SELECT *, line_no = min(line_no) OVER (PARTITION BY file_name) AS is_header,
           list_transform(
               regexp_extract_all(if(is_header, ltrim(line_text, chr(65279)), line_text) || ',',
                                  '("[^"]*"|[^,]*),', 1),
               lambda field: nullif(regexp_replace(field, '^"(.*)"$', '\\1'), '')) AS fields
    FROM scoring_lines WHERE trim(line_text, ' ') != '')"""

_HEADERS = f"(SELECT file_name, fields AS names FROM {_LINES} WHERE is_header)"

DATA_LINES = f"""(
    SELECT *, {aliased_list(DELIVERED_COLUMNS, lambda name: f"fields[list_position(names, '{name}')]")}
    FROM {_LINES} JOIN {_HEADERS} USING (file_name) WHERE NOT is_header)"""

CSV_SCAN = f"SELECT file_name, {sql_list(DELIVERED_COLUMNS)} FROM {DATA_LINES}"

CSV_INFER_TYPES = f"""
    SELECT file_name, column_name, count(text) AS n_values,
           CASE WHEN count(text) = 0 THEN 'empty'
                WHEN bool_and(regexp_full_match(text, '[+-]?[0-9]+')
                              AND try_cast(text AS BIGINT) IS NOT NULL)
                     FILTER (WHERE text IS NOT NULL) THEN 'bigint'
                WHEN bool_and(text IN ('NaN', 'Infinity', '-Infinity') OR regexp_full_match(
                         text, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?')) THEN 'double'
                ELSE 'string' END AS inferred_type
    FROM (SELECT file_name, column_name,
                 trim(fields[list_position(names, column_name)], ' ') AS text
          FROM (SELECT DISTINCT file_name, unnest(names) AS column_name FROM {_HEADERS})
          LEFT JOIN {DATA_LINES} USING (file_name) WHERE column_name IS NOT NULL)
    GROUP BY file_name, column_name"""

_TYPED = {
    "customer_id": "if(l.customer_id SIMILAR TO '[0-9]{1,18}', l.customer_id, NULL)::BIGINT",
    **{name: value(name, "l") for name in INPUTS},
    LABEL: "if(l.exited IN ('0', '1'), l.exited, NULL)::INTEGER",
}
_N_BAD_CELLS = " + ".join(
    f"({present(f'l.{name}')} IS NOT NULL AND {_TYPED[name]} IS NULL)::INTEGER"
    for name in ("customer_id", *NUMERIC_INPUTS, LABEL)
)

CSV_TYPED_LOAD = f"""
    SELECT file_name, line_no, {aliased_list(DECLARED_COLUMNS, _TYPED.get)}, {_N_BAD_CELLS} AS n_bad_cells,
           n_bad_cells > 0 OR len(fields) != len(names) AS quarantined
    FROM {DATA_LINES} l"""

TYPED_SOURCE = (
    "SELECT customer_id, given_name, age, gender, balance, churn FROM typed_customers"
)

CSV_EXPORT = f"""
    SELECT customer_id, {aliased_list((*INPUTS, LABEL), lambda name: f"nullif({name}, '')")}
    FROM churn_source"""
