"""Reference SQL queries for :mod:`staylens.plans.columns`."""

from staylens.plans.features_sql import PREPARE_FEATURES
from staylens.plans.terms_sql import (
    LABELLED_CUSTOMERS,
    cells,
    sql_list,
    number,
    prepared_features,
    present,
    rounded_mean,
    value,
)
from staylens.schema import FEATURES, INPUTS, NUMERIC_INPUTS

DROP_COLUMNS = "SELECT * EXCLUDE (customer_id) FROM churn_source"

FEATURE_LABEL_SPLIT = f"""
    SELECT customer_id, {sql_list(INPUTS)}, exited::DOUBLE AS label FROM {LABELLED_CUSTOMERS}"""

_LIVE_FILLS = "(FROM model_fills WHERE model_name = 'live')"

SELECT_FEATURES = f"""
    SELECT {sql_list(FEATURES)}
    FROM {prepared_features("scoring_feed", "batch_date, record_id", _LIVE_FILLS, "model_codes")}
    ORDER BY batch_date, record_id"""

NAN_TO_NULL = "SELECT * REPLACE (if(isnan(balance), NULL, balance) AS balance) FROM typed_customers"

FILTER_VALID = f"""
    SELECT record_id, {sql_list(INPUTS)} FROM scoring_feed
    WHERE {" AND ".join(f"{value(name)} IS NOT NULL" for name in INPUTS)}"""

COLUMN_MODES = f"""
    SELECT feature, cell AS fill_text, count(*) AS n_rows
    FROM {cells("scoring_feed", INPUTS)} WHERE {present("cell")} IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, cell) = 1"""

COLUMN_MEANS = f"""
    SELECT feature, {rounded_mean("x")} AS fill_number
    FROM (SELECT feature, {number("cell")} AS x FROM {cells("scoring_feed", NUMERIC_INPUTS)})
    GROUP BY feature"""

MODEL_SAVE_LOAD = PREPARE_FEATURES
