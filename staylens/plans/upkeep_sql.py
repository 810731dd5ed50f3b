"""Reference SQL for the results of :mod:`staylens.plans.upkeep`."""

from staylens.plans.terms_sql import (
    LABELLED_RECORDS,
    RECORDS,
    count_where,
    sql_list,
    latest_records,
    scoring_ctes,
)
from staylens.schema import INPUTS

SCORE_BATCHES_WITH_RESTART = f"""{scoring_ctes(RECORDS, "record_id")}
    SELECT record_id, batch_date, customer_id, prediction, probability FROM scored"""

UPSERT_LATEST_SCORES = f"""{scoring_ctes(latest_records(RECORDS), "record_id")}
    SELECT customer_id, record_id, batch_date, as_of AT TIME ZONE 'UTC' AS as_of,
           prediction, probability
    FROM scored"""

MERGE_TRAINING_TABLE = f"""
    WITH news AS (SELECT customer_id, {sql_list(INPUTS)}, exited FROM {latest_records(LABELLED_RECORDS)})
    SELECT *, 'kept' AS origin FROM churn_source ANTI JOIN news USING (customer_id)
    UNION ALL SELECT *, 'updated' FROM news SEMI JOIN churn_source USING (customer_id)
    UNION ALL SELECT *, 'inserted' FROM news ANTI JOIN churn_source USING (customer_id)"""

EVALUATION_HISTORY = f"""{scoring_ctes(RECORDS, "record_id", None)}
    SELECT model_name, batch_date,
           {count_where("exited = '1' AND prediction = 1")} AS tp,
           {count_where("exited = '1' AND prediction = 0")} AS fn,
           {count_where("exited = '0' AND prediction = 1")} AS fp,
           {count_where("exited = '0' AND prediction = 0")} AS tn,
           (tp + tn) / nullif(tp + fn + fp + tn, 0) AS accuracy
    FROM scored GROUP BY model_name, batch_date"""
