"""SQL equivalents of the jobs in :mod:`staylens.plans.scoring`."""

from staylens.plans.files_sql import DATA_LINES
from staylens.plans.terms_sql import explaining, scoring_ctes
from staylens.schema import INPUTS

PREDICT_CHURN = f"""{scoring_ctes("churn_source", "customer_id", None)}
    SELECT model_name, customer_id, prediction, probability FROM scored"""

_ACCEPTED_LINES = f"""(
    SELECT *, row_number() OVER (ORDER BY file_name, line_no) AS line_id,
           row_number() OVER (PARTITION BY file_name ORDER BY line_no) - 1 AS row_no
    FROM {DATA_LINES} WHERE list_has_all(names, {list(INPUTS)}))"""

SCORE_DELIVERED_FILES = f"""{explaining(_ACCEPTED_LINES, "line_id")}
    SELECT file_name, row_no, customer_id, prediction, probability, top_1_feat, top_1_feat_shap
    FROM explained"""
