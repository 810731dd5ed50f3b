"""SQL equivalents of the plans in :mod:`staylens.plans.evaluation`."""

from staylens.plans.terms_sql import (
    LABELLED_CUSTOMERS,
    LABELLED_RECORDS,
    RECORDS,
    cells,
    count_where,
    present,
    scoring_ctes,
)

_N_CHURNED = count_where("exited = '1'")
_N_RETAINED = count_where("exited = '0'")
_ROUNDED_PROBABILITY = "probability::DECIMAL(10, 9)"

CONFUSION_AND_ACCURACY = f"""{scoring_ctes(LABELLED_CUSTOMERS, "customer_id", None)}
    SELECT model_name, truth AS exited, guess AS prediction,
           {count_where("s.exited::INTEGER = truth AND s.prediction = guess")} AS n_rows,
           avg((s.exited::INTEGER = s.prediction)::INTEGER) AS accuracy
    FROM forests LEFT JOIN scored s USING (model_name),
         (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pairs(truth, guess)
    GROUP BY model_name, truth, guess"""

SEGMENT_ERROR_RATES = f"""{scoring_ctes(LABELLED_RECORDS, "record_id")}
    SELECT feature, {present("cell")} AS category, count(*) AS n_records,
           avg((exited::INTEGER = prediction)::INTEGER) AS accuracy,
           avg(prediction) AS flagged_share,
           avg(prediction) FILTER (WHERE exited = '0') AS false_positive_rate,
           avg(1 - prediction) FILTER (WHERE exited = '1') AS false_negative_rate
    FROM {cells("scored", ["geography", "gender"])} GROUP BY 1, 2"""

THRESHOLD_SWEEP = f"""{scoring_ctes(LABELLED_RECORDS, "record_id")}
    SELECT threshold_pct,
           {count_where("flagged AND exited = '1'")} AS tp,
           {count_where("flagged AND exited = '0'")} AS fp,
           {count_where("NOT flagged AND exited = '1'")} AS fn,
           {count_where("NOT flagged AND exited = '0'")} AS tn,
           tp / nullif(tp + fp, 0) AS precision_rate, tp / nullif(tp + fn, 0) AS recall_rate,
           2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
    FROM (SELECT pct::INTEGER AS threshold_pct, exited, {_ROUNDED_PROBABILITY} * 100 > pct AS flagged
          FROM range(1, 100) AS cutoffs(pct) LEFT JOIN scored ON true)
    GROUP BY threshold_pct"""

ROC_AREA = f"""{scoring_ctes(LABELLED_RECORDS, "record_id", None)},
    ranked AS (SELECT model_name, record_id, exited, {_ROUNDED_PROBABILITY} AS p FROM scored),
    per_leaver AS (
        SELECT model_name, leaver.record_id,
               avg(sign(leaver.p - other.p) / 2 + 0.5) FILTER (WHERE other.exited = '0') AS wins,
               avg(other.exited::INTEGER) FILTER (WHERE other.p >= leaver.p) AS leaver_share
        FROM ranked leaver JOIN ranked other USING (model_name)
        WHERE leaver.exited = '1' GROUP BY ALL)
    SELECT model_name, {_N_CHURNED} AS n_leavers, {_N_RETAINED} AS n_stayers,
           avg(wins) AS roc_area, avg(leaver_share) AS average_precision
    FROM forests LEFT JOIN ranked USING (model_name)
    LEFT JOIN per_leaver USING (model_name, record_id) GROUP BY model_name"""

LIFT_DECILES = f"""{scoring_ctes(LABELLED_CUSTOMERS, "customer_id")}
    SELECT decile::INTEGER AS decile, count(*) AS n_customers, {_N_CHURNED} AS n_leavers,
           n_leavers / n_customers AS churn_rate,
           churn_rate / nullif(sum(n_leavers) OVER () / sum(n_customers) OVER (), 0) AS lift,
           sum(n_leavers) OVER (ORDER BY decile) / nullif(sum(n_leavers) OVER (), 0)
               AS captured_share
    FROM (SELECT exited, 1 + 10 * (row_number() OVER (ORDER BY {_ROUNDED_PROBABILITY} DESC, customer_id) - 1)
                             // count(*) OVER () AS decile
          FROM scored)
    GROUP BY decile"""

CALIBRATION_BINS = f"""{scoring_ctes(LABELLED_RECORDS, "record_id", None)}
    SELECT model_name, least(floor({_ROUNDED_PROBABILITY} * 10), 9)::INTEGER AS bin_no, count(*) AS n_records,
           avg(exited::INTEGER) AS churn_rate, avg(probability) AS mean_probability,
           avg((probability - exited::INTEGER) ** 2) AS brier_score
    FROM scored GROUP BY 1, 2"""

COMPARE_MODELS = f"""{scoring_ctes(RECORDS, "record_id", None)},
    both_models AS (
        SELECT a.prediction AS live_prediction, b.prediction AS candidate_prediction, a.exited,
               abs(a.probability - b.probability) AS gap
        FROM scored a JOIN scored b USING (record_id)
        WHERE a.model_name = 'live' AND b.model_name = 'candidate')
    SELECT live_prediction, candidate_prediction, count(gap) AS n_records,
           {_N_RETAINED} AS n_stayers, {_N_CHURNED} AS n_leavers, avg(gap) AS mean_abs_gap
    FROM (VALUES (0, 0), (0, 1), (1, 0), (1, 1)) AS pairs(live_prediction, candidate_prediction)
    LEFT JOIN both_models USING (live_prediction, candidate_prediction) GROUP BY 1, 2"""
