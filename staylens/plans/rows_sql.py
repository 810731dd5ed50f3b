"""SQL equivalents of the jobs in :mod:`staylens.plans.rows`."""

from staylens.plans.terms_sql import RECORDS, sql_list, scoring_ctes
from staylens.schema import INPUTS

ROW_NUMBERS = """
    SELECT row_number() OVER (ORDER BY batch_date, record_id) - 1 AS row_no,
           batch_date, record_id, customer_id
    FROM scoring_feed"""

RESTORE_ORDER = f"""{scoring_ctes(RECORDS, "record_id")}
    SELECT row_no, batch_date, record_id, prediction, probability
    FROM ({ROW_NUMBERS}) JOIN scored USING (batch_date, record_id) ORDER BY row_no"""

LIMIT_ROWS = f"""
    SELECT batch_date, record_id, customer_id, {sql_list(INPUTS)}
    FROM {RECORDS} ORDER BY batch_date, record_id LIMIT 5"""
