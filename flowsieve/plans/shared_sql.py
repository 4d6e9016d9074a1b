"""Shared common table expressions (CTEs) used to build the DuckDB queries."""

from __future__ import annotations

from flowsieve.schema import GRAPH_FEATURES, PAYMENT_CONTENT

CONTENT_COLUMNS_SQL = ", ".join(PAYMENT_CONTENT)
FEATURE_COLUMNS_SQL = ", ".join(GRAPH_FEATURES)

TIME_EXPR = r"""CASE
    WHEN regexp_full_match(txn_date, '\d{4}-\d\d?-\d\d?') AND txn_date NOT LIKE '0000%'
     AND regexp_full_match(txn_time, '([01]?\d|2[0-3]):[0-5]?\d:[0-5]?\d(\.\d+)?')
    THEN try_strptime(txn_date || ' ' || split_part(txn_time, '.', 1), '%Y-%m-%d %H:%M:%S') END"""
STRICT_TIME_EXPR = f"CASE WHEN txn_time NOT LIKE '%.%' THEN {TIME_EXPR} END"
EPOCH_EXPR = f"CAST(epoch({TIME_EXPR}) AS BIGINT)"

IS_LINKED = "sender IS NOT NULL AND receiver IS NOT NULL"

LINKED_CTE = f"linked AS (SELECT * FROM payments WHERE {IS_LINKED})"
TIMED_CTE = f"""timed AS (
    SELECT *, {TIME_EXPR} AS paid_at, CAST(date_trunc('month', paid_at) AS DATE) AS paid_month
    FROM payments WHERE {IS_LINKED} AND paid_at IS NOT NULL
)"""
DELIVERED_CTE = "delivered AS (SELECT DISTINCT * FROM payment_feed)"
EXTENDED_PAYMENTS_CTES = f"""{DELIVERED_CTE}, extended AS (
    SELECT txn_id, sender, receiver, label, false AS is_new FROM payments WHERE {IS_LINKED}
    UNION ALL
    SELECT txn_id, sender, receiver, label, true FROM delivered ANTI JOIN payments USING (txn_id)
    WHERE {IS_LINKED}
)"""
SPLIT_CTE = f"""split AS (
    SELECT *, row_number() OVER (ORDER BY event_epoch NULLS FIRST, txn_id) <= count(*) OVER () * 4 // 5
        AS is_train
    FROM (SELECT *, {EPOCH_EXPR} AS event_epoch FROM payments)
)"""
TRAINING_CTE = f"training AS (SELECT * FROM split WHERE is_train AND {IS_LINKED})"

PARSED_LINES_CTES = r"""records AS (
    SELECT *, CASE
        WHEN regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^",\r\n]*),){12}')
        THEN [
            nullif(CASE WHEN cell LIKE '"%' THEN replace(cell[2:-2], '""', '"') ELSE cell END, '')
            FOR cell IN regexp_extract_all(line_text || ',', '("(?:[^"]|"")*"|[^",]*),', 1)
        ] END AS f
    FROM export_lines WHERE line_no <> 1
), parsed AS (
    SELECT line_id, file_name, line_no, line_text, line_id AS txn_id,
        f[1] AS txn_date, f[2] AS txn_time, f[3] AS sender, f[4] AS receiver,
        CASE WHEN regexp_full_match(f[5], ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
             THEN TRY_CAST(f[5] AS DOUBLE) END AS amount,
        f[6] AS payment_currency, f[7] AS received_currency, f[8] AS sender_location,
        f[9] AS receiver_location, f[10] AS payment_type,
        CASE trim(f[11], ' ') WHEN '0' THEN 0 WHEN '1' THEN 1 END AS label, f[12] AS memo,
        CASE WHEN f IS NULL THEN 'malformed'
             WHEN sender IS NULL OR receiver IS NULL THEN 'missing_account'
             WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
             WHEN label IS NULL THEN 'bad_label' END AS reason
    FROM records
)"""


def build_query(*parts: str) -> str:
    """Build a SQL statement from CTEs followed by a final SELECT."""
    return "WITH RECURSIVE " + ",\n".join(parts[:-1]) + "\n" + parts[-1].strip()


def components_ctes(name: str, table: str, scope: str = "0") -> str:
    """Build the connected component CTEs, ending in ``name(scope, account, component_id, node_count)``.

    The minimum account ID is propagated until convergence.
    """
    return f"""{name}_links AS (
    SELECT {scope} AS scope, sender AS account, receiver AS other FROM {table}
    UNION SELECT {scope}, receiver, sender FROM {table}
), {name}_names(scope, account, component_id) USING KEY (scope, account) AS (
    SELECT DISTINCT scope, account, account FROM {name}_links
    UNION ALL
    SELECT l.scope, l.other, min(changed.component_id)
    FROM {name}_names changed
    JOIN {name}_links l ON l.scope = changed.scope AND l.account = changed.account
    JOIN recurring.{name}_names known ON known.scope = l.scope AND known.account = l.other
    WHERE changed.component_id < known.component_id
    GROUP BY l.scope, l.other
), {name} AS (
    SELECT *, count(*) OVER (PARTITION BY scope, component_id) AS node_count FROM {name}_names
)"""


def degrees_cte(name: str, table: str) -> str:
    """Build the CTE ``name(account, in_degree, out_degree, degree)``."""
    return f"""{name} AS (
    SELECT account, count(*) FILTER (NOT sent) AS in_degree, count(*) FILTER (sent) AS out_degree,
        count(*) AS degree
    FROM (SELECT sender AS account, true AS sent FROM {table} UNION ALL SELECT receiver, false FROM {table})
    GROUP BY account
)"""


def edges(table: str) -> str:
    """Build the CTE ``edges(src, dst, txn_count, flagged_count, last_txn_id, last_label)``."""
    return f"""edges AS (
    SELECT sender AS src, receiver AS dst, count(*) AS txn_count,
        count(*) FILTER (label = 1) AS flagged_count, max(txn_id) AS last_txn_id,
        last(label ORDER BY txn_id) AS last_label
    FROM {table} GROUP BY sender, receiver
)"""


def network_features_ctes(table: str, scope: str = "0") -> str:
    """Build the CTEs ``members`` (see ``components_ctes``) and ``networks`` (three features per component)."""
    return f"""{components_ctes("members", table, scope)},
pairs AS (SELECT DISTINCT {scope} AS scope, sender, receiver FROM {table}),
networks AS (
    SELECT m.scope, component_id, node_count AS group_node_count, count(*) AS group_edge_count,
        count(back.sender) FILTER (p.sender <> p.receiver) / count(*) AS group_bidirect_ratio
    FROM pairs p
    JOIN members m ON m.scope = p.scope AND m.account = p.sender
    LEFT JOIN pairs back ON back.scope = p.scope AND back.sender = p.receiver AND back.receiver = p.sender
    GROUP BY m.scope, component_id, node_count
)"""


def account_features_ctes(table: str) -> str:
    """Build the CTEs for ``features``, one row per account, computed directly from all-pairs shortest paths."""
    return f"""{network_features_ctes(table)}, {degrees_cte("degrees", table)},
paths(origin, account, hops, ways) USING KEY (origin, account) AS (
    SELECT account, account, 0, CAST(1 AS DOUBLE) FROM members
    UNION ALL
    SELECT p.origin, e.receiver, p.hops + 1, sum(p.ways)
    FROM paths p
    JOIN pairs e ON e.sender = p.account
    ANTI JOIN recurring.paths known ON known.origin = p.origin AND known.account = e.receiver
    GROUP BY p.origin, e.receiver, p.hops
), reached AS (
    SELECT account, count(*) - 1 AS reach_count, CAST(sum(hops) AS BIGINT) AS distance_sum
    FROM paths GROUP BY account
), passed AS (
    SELECT head.account, round(sum(head.ways * tail.ways / whole.ways), 12) AS path_share
    FROM paths head
    JOIN paths tail ON tail.origin = head.account
    JOIN paths whole ON whole.origin = head.origin AND whole.account = tail.account
    WHERE head.hops > 0 AND tail.hops > 0 AND head.hops + tail.hops = whole.hops
    GROUP BY head.account
), features AS (
    SELECT *,
        coalesce(reach_count * reach_count / nullif(distance_sum * (node_count - 1), 0), 0) AS closeness,
        coalesce(path_share / ((node_count - 1) * (node_count - 2)), 0) AS betweenness
    FROM members
    JOIN networks USING (scope, component_id)
    JOIN degrees USING (account)
    JOIN reached USING (account)
    LEFT JOIN passed USING (account)
)"""


def enriched_cte(table: str) -> str:
    """Build the CTE ``enriched``, which joins the nine graph features from ``features`` onto ``table``."""
    return f"""enriched AS (
    SELECT p.*,
        coalesce(s.group_node_count, 0) AS group_node_count,
        coalesce(s.group_edge_count, 0) AS group_edge_count,
        coalesce(s.group_bidirect_ratio, 0) AS group_bidirect_ratio,
        coalesce(s.degree, 0) AS sender_degree, coalesce(r.degree, 0) AS receiver_degree,
        coalesce(s.closeness, 0) AS sender_closeness, coalesce(r.closeness, 0) AS receiver_closeness,
        coalesce(s.betweenness, 0) AS sender_betweenness, coalesce(r.betweenness, 0) AS receiver_betweenness
    FROM {table} p
    LEFT JOIN features s ON s.account = p.sender
    LEFT JOIN features r ON r.account = p.receiver
)"""


MEMBERS_CTES = f"{LINKED_CTE}, {components_ctes('members', 'linked')}"
