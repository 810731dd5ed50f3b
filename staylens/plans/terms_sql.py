"""Shared DuckDB SQL fragments for the reports: parsing, imputation, encoding and scoring.

The SQL follows the definitions as directly as possible and shares no logic with the Spark jobs, so
that the tests compare two independent implementations.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

from staylens.schema import CATEGORIES, FEATURES, INPUTS, LIVE, NUMERIC_INPUTS, RATIOS

RECORDS = "(SELECT DISTINCT * FROM scoring_feed)"
LABELLED_RECORDS = f"(FROM {RECORDS} WHERE exited IN ('0', '1'))"
LABELLED_CUSTOMERS = "(FROM churn_source WHERE exited IN ('0', '1'))"
NEWEST_FIRST = "PARTITION BY customer_id ORDER BY as_of DESC NULLS LAST, record_id DESC"


def sql_list(names: Iterable[str], template: Callable[[str], str] = str) -> str:
    return ", ".join(map(template, names))


def aliased_list(names: Iterable[str], template: Callable[[str], str]) -> str:
    return sql_list(names, lambda name: f"{template(name)} AS {name}")


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def latest_records(records: str) -> str:
    return f"""(FROM {records} WHERE customer_id IS NOT NULL
                QUALIFY row_number() OVER ({NEWEST_FIRST}) = 1)"""


def present(cell: str) -> str:
    return f"CASE WHEN {cell} NOT IN ('', ' ', '_') THEN {cell} END"


def trimmed(cell: str) -> str:
    return rf"regexp_replace({cell}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


def number(cell: str) -> str:
    text = trimmed(cell)
    sign = f"regexp_extract({text}, '^[+-]?')"
    integer_part = f"{sign} || '0' || regexp_extract({text}, '^[+-]?([0-9]*)', 1)"
    return f"""CASE WHEN regexp_full_match({text}, '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)')
                    AND try_cast({integer_part} AS INTEGER) IS NOT NULL
               THEN try_cast({text} AS DOUBLE) END"""


def looks_numeric(cell: str) -> str:
    return f"({number(cell)} IS NOT NULL OR {trimmed(cell)} IN ('.', '+.', '-.'))"


def rounded_mean(value: str) -> str:
    """Build a rounded mean using integer arithmetic, since DuckDB divides decimals as doubles."""
    total = f"sum(CAST(CAST(CAST({value} AS VARCHAR) AS DECIMAL(24, 12)) * {10**12} AS HUGEINT))"
    n = f"CAST(count({value}) AS HUGEINT)"
    return f"sign({total}) * ((2 * abs({total}) + {n} * {10**10}) // (2 * {n} * {10**10})) / 100"


def cells(table: str, columns: Sequence[str]) -> str:
    """Build a subquery that unpivots the given columns into ``feature`` and ``cell``."""
    text_columns = sql_list(columns, lambda name: f"CAST({name} AS VARCHAR)")
    return f"""(SELECT *, unnest({list(columns)}) AS feature, unnest([{text_columns}]) AS cell
                FROM {table})"""


def mode(table: str, name: str) -> str:
    return f"""(SELECT {name} FROM {table} WHERE {present(name)} IS NOT NULL
                GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1)"""


def value(name: str, table: str = "") -> str:
    """Build an expression that parses a model input as a category or a number."""
    return (present if name in CATEGORIES else number)(
        f"{table}.{name}" if table else name
    )


def fills(table: str) -> str:
    """Build a subquery that fits imputation values on the table, as one ``model_fills`` row."""
    return f"""(SELECT 'learned' AS model_name,
                       {aliased_list(CATEGORIES, lambda name: mode(table, name))},
                       {aliased_list(NUMERIC_INPUTS, rounded_mean)}
                FROM (SELECT {aliased_list(NUMERIC_INPUTS, number)} FROM {table}))"""


def codes(table: str, categories: Sequence[str] = CATEGORIES) -> str:
    """Build a subquery that fits category encodings on the table, as ``model_codes`` rows."""
    imputed = aliased_list(
        categories, lambda name: f"coalesce({present(name)}, {mode(table, name)})"
    )
    return f"""(
        SELECT 'learned' AS model_name, feature, cell AS category,
               row_number() OVER (PARTITION BY feature ORDER BY count(*) DESC, cell) - 1e0 AS code,
               count(*) AS train_count
        FROM {cells(f"(SELECT {imputed} FROM {table})", categories)} GROUP BY feature, cell)"""


RATIO_COLUMNS = ", ".join(
    f"if({divisor} = 0, 0, {dividend} / {divisor}) AS {name}"
    for name, dividend, divisor in RATIOS
)


def prepared_features(table: str, key: str, fills_table: str, codes_table: str) -> str:
    """Select ``model_name``, the key and the features for each row and model in ``fills_table``."""

    def encode_category(name: str) -> str:
        return f"""(SELECT code FROM dictionary d WHERE d.model_name = filled.model_name
                    AND d.feature = '{name}' AND d.category = filled.{name})"""

    return f"""(
        WITH dictionary AS (FROM {codes_table}), filled AS (
            SELECT model_name, {key}, {aliased_list(INPUTS, lambda c: f"coalesce({value(c, 'r')}, f.{c})")}
            FROM {table} r, {fills_table} f)
        SELECT * REPLACE ({aliased_list(CATEGORIES, encode_category)}), {RATIO_COLUMNS} FROM filled)"""


_GOES_RIGHT = "coalesce(feature_value > threshold, null_goes_right)"


def scoring_ctes(table: str, key: str, model: str | None = LIVE) -> str:
    """Build a ``WITH`` clause that scores the table with a saved model, or all models if ``None``.

    The ``scored`` CTE holds the input rows plus ``model_name``, ``probability`` and ``prediction``.
    """
    models = (
        f"(FROM model_fills WHERE model_name = '{model}')" if model else "model_fills"
    )
    return f"""
    WITH RECURSIVE inputs AS (FROM {table}),
    feature_values AS MATERIALIZED (
        SELECT model_name, {key}, unnest({list(FEATURES)}) AS feature,
               unnest(range({len(FEATURES)})) AS feature_no,
               unnest([{sql_list(FEATURES)}]) AS feature_value
        FROM {prepared_features("inputs", key, models, "model_codes")}),
    nodes AS (
        SELECT *, n0 + n1 AS cover, n1 / (n0 + n1) AS rate
        FROM model_nodes SEMI JOIN {models} USING (model_name)),
    forests AS (
        SELECT model_name, count(*) AS n_trees, avg(rate) AS base_value
        FROM nodes WHERE node_no = 0 GROUP BY 1),
    splits AS (
        SELECT p.*, r.cover / p.cover AS right_share, 2 * r.cover >= p.cover AS null_goes_right
        FROM nodes p JOIN nodes r USING (model_name, tree_no) WHERE r.node_no = p.right_no),
    walk AS (
        SELECT model_name, {key}, tree_no, node_no
        FROM feature_values JOIN nodes USING (model_name) WHERE feature_no = 0 AND node_no = 0
        UNION ALL
        SELECT model_name, {key}, tree_no, if({_GOES_RIGHT}, right_no, left_no)
        FROM walk JOIN splits USING (model_name, tree_no, node_no)
        JOIN feature_values USING (model_name, {key}, feature)),
    scored AS (
        FROM inputs JOIN (
            SELECT model_name, {key}, CAST(avg(rate) > 0.5 AS INTEGER) AS prediction,
                   avg(rate) AS probability
            FROM walk JOIN nodes USING (model_name, tree_no, node_no)
            WHERE left_no < 0 GROUP BY ALL) USING ({key}))"""


def explaining(table: str, key: str, model: str = LIVE) -> str:
    """Extend :func:`scoring_ctes` with Shapley values, computed by summing over feature subsets.

    ``contributions`` has one row per key and feature with ``contribution`` and ``reason_rank``.
    ``explained`` is ``scored`` plus the top five reasons. Feature sets are encoded as bit masks.
    """
    reason_columns = sql_list(
        range(1, 6),
        lambda i: f"""max(feature) FILTER (WHERE reason_rank = {i}) AS top_{i}_feat,
                      max(contribution) FILTER (WHERE reason_rank = {i}) AS top_{i}_feat_shap""",
    )
    return f"""{scoring_ctes(table, key, model)},
    edges AS (
        SELECT *, 1 << (list_position({list(FEATURES)}, feature) - 1) AS flag,
               unnest([left_no, right_no]) AS child_no, unnest([false, true]) AS is_right,
               unnest([1 - right_share, right_share]) AS share
        FROM splits),
    leaves AS MATERIALIZED (
        SELECT row_number() OVER () AS leaf, tree_no, node_no, rate / n_trees AS worth
        FROM nodes JOIN forests USING (model_name) WHERE left_no < 0),
    ancestry AS (
        SELECT leaf, tree_no, node_no AS child_no FROM leaves
        UNION ALL
        SELECT leaf, tree_no, node_no FROM ancestry JOIN edges USING (tree_no, child_no)),
    paths AS MATERIALIZED (FROM ancestry JOIN edges USING (tree_no, child_no)),
    players AS (SELECT leaf, feature, flag, product(share) AS share FROM paths GROUP BY ALL),
    subsets AS MATERIALIZED (
        SELECT leaf, subset, CAST(count(*) AS INTEGER) AS n_players,
               product(if(subset & flag = 0, share, 1)) AS share_of_others
        FROM players JOIN (
            FROM (SELECT leaf, bit_or(flag) AS team FROM players GROUP BY leaf),
                 range({2 ** len(FEATURES)}) AS masks(subset)
            WHERE subset & ~team = 0) USING (leaf)
        GROUP BY leaf, subset),
    weights AS MATERIALIZED (
        SELECT leaf, subset, share_of_others * factorial(bit_count(subset))
                 * factorial(n_players - bit_count(subset) - 1) / factorial(n_players) AS weight
        FROM subsets WHERE bit_count(subset) < n_players),
    subset_sums AS (
        SELECT leaf, whole.subset, sum(part.weight) AS weight
        FROM weights whole JOIN weights part USING (leaf)
        WHERE part.subset & ~whole.subset = 0 GROUP BY ALL),
    gains AS MATERIALIZED (
        SELECT leaf, s.subset AS followed, feature,
               worth * (if(s.subset & flag = 0, 0, 1) - share) / share * weight AS gain
        FROM subsets s JOIN players USING (leaf) JOIN leaves USING (leaf)
        JOIN subset_sums t USING (leaf) WHERE t.subset = s.subset & ~flag),
    row_leaves AS (
        SELECT {key}, leaf,
               bit_or(flag) & ~bit_or(if({_GOES_RIGHT} = is_right, 0, flag)) AS followed
        FROM feature_values JOIN paths USING (feature) GROUP BY ALL),
    contributions AS (
        SELECT v.*, coalesce(total, 0) AS contribution, CAST(row_number() OVER (
                   PARTITION BY {key} ORDER BY round(abs(coalesce(total, 0)), 12) DESC, feature_no
               ) AS INTEGER) AS reason_rank
        FROM feature_values v LEFT JOIN (
            SELECT {key}, feature, sum(gain) AS total
            FROM row_leaves JOIN gains USING (leaf, followed) GROUP BY ALL) USING ({key}, feature)),
    explained AS (
        FROM scored JOIN (SELECT {key}, {reason_columns} FROM contributions GROUP BY 1) USING ({key}))"""
