"""Reference SQL for the only deterministic result of :mod:`staylens.plans.training`."""

from staylens.plans.terms_sql import (
    LABELLED_CUSTOMERS,
    codes,
    sql_list,
    fills,
    prepared_features,
)
from staylens.schema import FEATURES

_DEPTH = 4
_PREPARED = prepared_features(
    "customers", "customer_id, exited", fills("customers"), codes("customers")
)


def _level_ctes(depth: int) -> str:
    """Build CTEs that find each node's best split at ``depth`` and assign rows to child nodes."""
    return f"""
    splits_{depth} AS (
        SELECT *, round(2 * (l1 * (l - l1) / l + (t1 - l1) * (t - l - t1 + l1) / (t - l)) / t, 12)
                      AS impurity
        FROM (SELECT node_no, feature, feature_no, (x + lead(x) OVER rising) / 2 AS threshold,
                     sum(count(*)) OVER rising AS l, sum(sum(y)) OVER rising AS l1,
                     sum(count(*)) OVER whole AS t, sum(sum(y)) OVER whole AS t1
              FROM cells_{depth} GROUP BY node_no, feature, feature_no, x
              WINDOW whole AS (PARTITION BY node_no, feature),
                     rising AS (PARTITION BY node_no, feature ORDER BY x))
        WHERE l < t AND impurity < round(2 * t1 * (t - t1) / t / t, 12)
        QUALIFY row_number() OVER (
            PARTITION BY node_no ORDER BY impurity, feature_no, threshold) = 1),
    cells_{depth + 1} AS MATERIALIZED (
        SELECT c.* REPLACE (child_no AS node_no) FROM cells_{depth} c JOIN (
            SELECT customer_id, 2 * node_no + if(x <= threshold, 1, 2) AS child_no
            FROM cells_{depth} JOIN splits_{depth} USING (node_no, feature)) USING (customer_id))"""


def _union_levels(cte_prefix: str, n_levels: int) -> str:
    return " UNION ALL ".join(f"FROM {cte_prefix}_{depth}" for depth in range(n_levels))


GROW_GINI_TREE = f"""
    WITH customers AS (FROM {LABELLED_CUSTOMERS}),
    cells_0 AS MATERIALIZED (
        SELECT 0 AS node_no, customer_id, exited::INTEGER AS y, unnest({list(FEATURES)}) AS feature,
               unnest(range({len(FEATURES)})) AS feature_no, unnest([{sql_list(FEATURES)}]) AS x
        FROM {_PREPARED}),
    {sql_list(range(_DEPTH), _level_ctes)}
    SELECT node_no, feature, threshold, n0, n1
    FROM (SELECT node_no, sum(1 - y)::BIGINT AS n0, sum(y)::BIGINT AS n1
          FROM ({_union_levels("cells", _DEPTH + 1)}) WHERE feature_no = 0 GROUP BY 1)
    LEFT JOIN ({_union_levels("splits", _DEPTH)}) USING (node_no)"""
