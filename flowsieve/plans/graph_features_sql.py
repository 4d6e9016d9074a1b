"""DuckDB SQL for the graph feature queries."""

from flowsieve.plans.shared_sql import (
    FEATURE_COLUMNS_SQL,
    IS_LINKED,
    LINKED_CTE,
    SPLIT_CTE,
    TIMED_CTE,
    TRAINING_CTE,
    EXTENDED_PAYMENTS_CTES,
    account_features_ctes,
    components_ctes,
    degrees_cte,
    enriched_cte,
    network_features_ctes,
    build_query,
)

_FULL_GRAPH_CTES = f"{LINKED_CTE}, {account_features_ctes('linked')}"

ACCOUNT_DEGREES = build_query(
    LINKED_CTE,
    degrees_cte("degrees", "linked"),
    "SELECT *, in_degree = 0 AS is_source, out_degree = 0 AS is_sink FROM degrees",
)

COMPONENT_FEATURES = build_query(
    LINKED_CTE,
    network_features_ctes("linked"),
    "SELECT * EXCLUDE (scope) FROM networks",
)

CLOSENESS = build_query(
    _FULL_GRAPH_CTES,
    "SELECT account, reach_count, distance_sum, closeness FROM features",
)

BETWEENNESS = build_query(_FULL_GRAPH_CTES, "SELECT account, betweenness FROM features")

ENRICHED_PAYMENTS = build_query(
    _FULL_GRAPH_CTES,
    enriched_cte("payments"),
    f"SELECT txn_id, sender, receiver, {FEATURE_COLUMNS_SQL} FROM enriched",
)

PROFILE_BY_LABEL = build_query(
    _FULL_GRAPH_CTES,
    enriched_cte("linked"),
    f"""
    SELECT feature_name, label, count(*) AS row_count, avg(feature) AS mean_value,
        min(feature) AS min_value, max(feature) AS max_value
    FROM enriched UNPIVOT (feature FOR feature_name IN ({FEATURE_COLUMNS_SQL}))
    WHERE label IN (0, 1) GROUP BY feature_name, label
    """,
)

REFRESHED_FEATURES = build_query(
    EXTENDED_PAYMENTS_CTES,
    account_features_ctes("extended"),
    "touched AS (SELECT component_id FROM extended JOIN members ON account = sender WHERE is_new)",
    """
    SELECT account, component_id, degree, closeness, betweenness,
        component_id IN (SELECT component_id FROM touched) AS is_refreshed
    FROM features
    """,
)

ENRICHED_FROM_HISTORY = build_query(
    SPLIT_CTE,
    TRAINING_CTE,
    account_features_ctes("training"),
    enriched_cte("split"),
    f"SELECT txn_id, is_train, {FEATURE_COLUMNS_SQL} FROM enriched",
)

DEGREES_BEFORE_PAYMENT = build_query(
    TIMED_CTE,
    """ends AS (
        SELECT txn_id, sender AS account, true AS sent, paid_at FROM timed
        UNION ALL SELECT txn_id, receiver, false, paid_at FROM timed
    ), past AS (
        SELECT txn_id, sent, rank() OVER (PARTITION BY account ORDER BY paid_at) - 1 AS degree FROM ends
    )""",
    """
    SELECT t.txn_id, s.degree AS sender_degree, r.degree AS receiver_degree,
        t.sender <> t.receiver AND EXISTS (
            SELECT 1 FROM timed back
            WHERE back.sender = t.receiver AND back.receiver = t.sender AND back.paid_at < t.paid_at
        ) AS reverse_seen
    FROM timed t
    JOIN past s ON s.txn_id = t.txn_id AND s.sent
    JOIN past r ON r.txn_id = t.txn_id AND NOT r.sent
    """,
)

FEATURES_AT_MONTH_START = build_query(
    TIMED_CTE,
    """earlier AS (
        SELECT DISTINCT months.paid_month, sender, receiver
        FROM (SELECT DISTINCT paid_month FROM timed) months JOIN timed ON timed.paid_month < months.paid_month
    )""",
    network_features_ctes("earlier", scope="paid_month"),
    """
    SELECT txn_id, coalesce(group_node_count, 0) AS group_node_count,
        coalesce(group_edge_count, 0) AS group_edge_count,
        coalesce(group_bidirect_ratio, 0) AS group_bidirect_ratio,
        coalesce(s.component_id = r.component_id, false) AS already_linked
    FROM timed
    LEFT JOIN members s ON s.scope = paid_month AND s.account = sender
    LEFT JOIN members r ON r.scope = paid_month AND r.account = receiver
    LEFT JOIN networks n ON n.scope = paid_month AND n.component_id = s.component_id
    """,
)

LEAKAGE_AUDIT = build_query(
    SPLIT_CTE,
    TRAINING_CTE,
    f"kept AS (SELECT * FROM split WHERE {IS_LINKED})",
    components_ctes("members_then", "training"),
    components_ctes("members_now", "kept"),
    degrees_cte("degrees_then", "training"),
    degrees_cte("degrees_now", "kept"),
    """
    SELECT is_train, count(*) AS row_count,
        count(*) FILTER (mt.account IS NULL) AS unseen_sender_rows,
        count(*) FILTER (seen.sender IS NULL) AS unseen_edge_rows,
        count(*) FILTER (mt.node_count IS DISTINCT FROM mn.node_count) AS size_changed_rows,
        count(*) FILTER (dt.degree IS DISTINCT FROM dn.degree) AS degree_changed_rows
    FROM kept k
    JOIN members_now mn ON mn.account = k.sender
    JOIN degrees_now dn ON dn.account = k.sender
    LEFT JOIN members_then mt ON mt.account = k.sender
    LEFT JOIN degrees_then dt ON dt.account = k.sender
    LEFT JOIN (SELECT DISTINCT sender, receiver FROM training) seen
        ON seen.sender = k.sender AND seen.receiver = k.receiver
    GROUP BY is_train
    """,
)
