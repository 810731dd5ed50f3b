"""SQL equivalents of the plans in :mod:`staylens.plans.features`."""

from staylens.plans.terms_sql import (
    RATIO_COLUMNS,
    RECORDS,
    cells,
    codes,
    count_where,
    fills,
    looks_numeric,
    mode,
    aliased_list,
    number,
    prepared_features,
    present,
    rounded_mean,
    value,
)
from staylens.schema import CATEGORIES, INPUTS, NUMERIC_INPUTS, TYPED_SPEC

_N_PRESENT = f"count({present('cell')})"
_N_NUMERIC = count_where(looks_numeric("cell"))
_KIND_EXPR = f"if({_N_PRESENT} = {_N_NUMERIC}, 'double', 'string')"

DISGUISED_NULLS = (
    f"SELECT record_id, {aliased_list(INPUTS, present)}, exited FROM scoring_feed"
)

NUMERIC_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, feature, {_N_PRESENT} AS n_present,
               {_N_NUMERIC} AS n_numeric, n_present = n_numeric AS is_numeric
        FROM {cells(table, INPUTS)} GROUP BY feature"""
    for table in ("churn_source", "scoring_feed")
)

COERCE_TYPES = f"""
    WITH cells AS (FROM {cells(RECORDS, INPUTS)})
    SELECT record_id, feature, kind, if(kind = 'double', {number("cell")}, NULL) AS number_value,
           if(kind = 'string', {present("cell")}, NULL) AS text_value
    FROM cells JOIN (SELECT batch_date, feature, {_KIND_EXPR} AS kind FROM cells GROUP BY 1, 2)
    USING (batch_date, feature)"""

FILL_VALUES = f"""
    WITH cells AS (
        SELECT feature, cell, {number("cell")} AS x FROM {cells("churn_source", INPUTS)}),
    modes AS (
        SELECT feature, cell AS commonest
        FROM cells WHERE {present("cell")} IS NOT NULL GROUP BY 1, 2
        QUALIFY row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, cell) = 1)
    SELECT feature, {_KIND_EXPR} AS kind, count(*) - {_N_PRESENT} AS n_missing,
           if(kind = 'double', {rounded_mean("x")}, NULL) AS fill_number,
           if(kind = 'string', max(commonest), NULL) AS fill_text
    FROM cells LEFT JOIN modes USING (feature) GROUP BY feature"""

_N_FILLED = " + ".join(f"({value(name, 'r')} IS NULL)::INTEGER" for name in INPUTS)

IMPUTE_MISSING = f"""
    SELECT record_id, {aliased_list(INPUTS, lambda name: f"coalesce({value(name, 'r')}, f.{name})")},
           {_N_FILLED} AS n_filled
    FROM scoring_feed r, {fills("churn_source")} f"""

CATEGORY_DICTIONARY = f"SELECT * EXCLUDE (model_name) FROM {codes('churn_source')}"


def _live_code(name: str) -> str:
    return f"""(SELECT code FROM model_codes
                WHERE model_name = 'live' AND feature = '{name}' AND category = r.{name})"""


ENCODE_CATEGORIES = (
    f"SELECT record_id, {aliased_list(CATEGORIES, _live_code)} FROM scoring_feed r"
)

RATIO_FEATURES = f"""
    SELECT record_id, {RATIO_COLUMNS}
    FROM (SELECT record_id, {aliased_list(NUMERIC_INPUTS, number)} FROM scoring_feed)"""

# Assumes the training table's numeric inputs contain no unparseable values.
PREPARE_FEATURES = f"""
    SELECT * EXCLUDE (model_name)
    FROM {prepared_features("scoring_feed", "record_id", fills("churn_source"), codes("churn_source"))}"""


def _typed_feature(name: str) -> str:
    if name in TYPED_SPEC.categories:
        imputed_expr = (
            f"coalesce({present(f'r.{name}')}, {mode('typed_customers', name)})"
        )
        return f"(SELECT code FROM dictionary WHERE feature = '{name}' AND category = {imputed_expr})"
    nan_to_null_expr = f"if(isnan({name}::DOUBLE), NULL, {name}::DOUBLE)"
    return f"coalesce({nan_to_null_expr}, (SELECT {rounded_mean(nan_to_null_expr)} FROM typed_customers))"


PREPARE_TYPED_CUSTOMERS = f"""
    WITH dictionary AS (FROM {codes("typed_customers", TYPED_SPEC.categories)})
    SELECT customer_id, {aliased_list(TYPED_SPEC.inputs, _typed_feature)}, churn FROM typed_customers r"""
