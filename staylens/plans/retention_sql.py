"""SQL equivalents of the jobs in :mod:`staylens.plans.retention`."""

from staylens.plans.terms_sql import (
    RECORDS,
    explaining,
    latest_records,
    aliased_list,
    number,
    scoring_ctes,
    value,
)

_FILLED = aliased_list(
    ["geography", "gender", "balance"],
    lambda name: f"coalesce({value(name, 's')}, f.{name})",
)

RETENTION_CALL_LIST = f"""{explaining(latest_records(RECORDS), "record_id")}
    SELECT geography, row_number() OVER (
               PARTITION BY geography ORDER BY probability::DECIMAL(10, 9) DESC, customer_id
           )::INTEGER AS risk_rank,
           customer_id, record_id, probability, top_1_feat, top_2_feat, top_3_feat
    FROM (SELECT s.* REPLACE ({_FILLED}) FROM explained s JOIN model_fills f USING (model_name))
    WHERE prediction = 1 QUALIFY risk_rank <= 100"""

SEGMENT_RISK_SUMMARY = f"""{scoring_ctes(latest_records(RECORDS), "record_id")}
    SELECT geography, gender, count(*) AS n_customers, sum(prediction)::BIGINT AS n_flagged,
           sum(probability) AS expected_leavers, sum(probability * balance) AS balance_at_risk
    FROM (SELECT s.* REPLACE ({_FILLED}) FROM scored s JOIN model_fills f USING (model_name))
    GROUP BY CUBE (geography, gender)"""

_DATED_RECORDS = f"(FROM {RECORDS} WHERE customer_id IS NOT NULL AND as_of IS NOT NULL)"

PREDICTION_FLIPS = f"""{explaining(_DATED_RECORDS, "record_id")},
    flips AS (
        SELECT record_id, customer_id, lag(record_id) OVER history AS previous_record_id,
               prediction, probability, lag(probability) OVER history AS previous_probability
        FROM scored WINDOW history AS (PARTITION BY customer_id ORDER BY as_of, record_id)
        QUALIFY prediction != lag(prediction) OVER history)
    SELECT flips.*, later.feature AS driver_feature,
           later.contribution - earlier.contribution AS driver_change
    FROM flips JOIN contributions later USING (record_id) JOIN contributions earlier
      ON earlier.record_id = previous_record_id AND earlier.feature = later.feature
    QUALIFY row_number() OVER (
        PARTITION BY flips.record_id ORDER BY round(abs(driver_change), 12) DESC, later.feature_no
    ) = 1"""

_ACTIVATION_SCENARIOS = f"""(
    SELECT * REPLACE (active::VARCHAR AS is_active_member), 2 * customer_id + active AS case_id
    FROM churn_source, (VALUES (0), (1)) AS cases(active) WHERE {number("is_active_member")} = 0)"""

WHAT_IF_ACTIVATION = f"""{scoring_ctes(_ACTIVATION_SCENARIOS, "case_id")}
    SELECT customer_id, a.probability, b.probability AS probability_if_active,
           a.prediction = 1 AND b.prediction = 0 AS no_longer_flagged
    FROM scored a JOIN scored b USING (customer_id) WHERE a.active = 0 AND b.active = 1"""

WARNING_LEAD_TIME = f"""{scoring_ctes(_DATED_RECORDS, "record_id")},
    leavers AS (SELECT customer_id, min(as_of) AS left_at FROM scored WHERE exited = '1' GROUP BY 1)
    SELECT l.customer_id, left_at, count(record_id) AS n_earlier,
           count(*) FILTER (WHERE prediction = 1) AS n_warnings,
           (left_at::DATE - min(as_of::DATE) FILTER (WHERE prediction = 1))::INTEGER AS lead_days,
           arg_max(probability, (as_of, record_id)) AS last_probability
    FROM leavers l LEFT JOIN scored s ON s.customer_id = l.customer_id AND as_of < left_at
    GROUP BY l.customer_id, left_at"""
