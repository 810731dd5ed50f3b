"""SQL equivalents of the plans in :mod:`staylens.plans.explanations`."""

from staylens.plans.explanations import DISCRETE_FEATURES
from staylens.plans.terms_sql import RECORDS, count_where, explaining, present
from staylens.schema import CANDIDATE

SHAP_VALUES = f"""{explaining("churn_source", "customer_id", CANDIDATE)}
    SELECT customer_id, feature, feature_value, contribution, base_value
    FROM contributions JOIN forests USING (model_name)"""

TOP_K_REASONS = f"""{explaining("churn_source", "customer_id")}
    SELECT customer_id, reason_rank, feature, contribution
    FROM contributions WHERE reason_rank <= 5"""

CONTRIBUTION_BY_VALUE = f"""{explaining("churn_source", "customer_id")}
    SELECT feature, feature_value, count(*) AS n_customers, avg(contribution) AS mean_contribution,
           min(contribution) AS min_contribution, max(contribution) AS max_contribution
    FROM contributions WHERE feature IN {DISCRETE_FEATURES} GROUP BY 1, 2"""

GLOBAL_FEATURE_IMPORTANCE = f"""{explaining(RECORDS, "record_id")}
    SELECT feature, avg(abs(contribution)) AS mean_abs_contribution,
           {count_where("reason_rank <= 5")} AS n_top_five,
           row_number() OVER (ORDER BY round(mean_abs_contribution, 12) DESC, feature_no)::INTEGER
               AS importance_rank
    FROM contributions GROUP BY feature, feature_no"""

REASONS_BY_GEOGRAPHY = f"""{explaining(RECORDS, "record_id")},
    flagged AS (
        SELECT record_id, {present("geography")} AS geography FROM scored WHERE prediction = 1)
    SELECT geography, reason_rank, feature, count(*) AS n_records,
           n_records / sum(n_records) OVER (PARTITION BY geography, reason_rank) AS record_share,
           avg(contribution) AS mean_contribution
    FROM flagged JOIN contributions USING (record_id) WHERE reason_rank <= 5 GROUP BY 1, 2, 3"""
