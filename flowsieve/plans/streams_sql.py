"""DuckDB queries for the expected final output of the streaming jobs."""

from flowsieve.plans.networks_sql import PROFILES_CTES
from flowsieve.plans.shared_sql import (
    DELIVERED_CTE,
    IS_LINKED,
    LINKED_CTE,
    TIME_EXPR,
    EXTENDED_PAYMENTS_CTES,
    components_ctes,
    degrees_cte,
    edges,
    build_query,
)

_LINKED_FEED_CTES = (
    f"{DELIVERED_CTE}, arrived AS (SELECT * FROM delivered WHERE {IS_LINKED})"
)

LANDED_PAYMENTS = build_query(
    DELIVERED_CTE,
    f"""
    SELECT txn_id,
        CASE WHEN sender IS NULL OR receiver IS NULL THEN 'missing_account'
             WHEN amount IS NULL OR NOT isfinite(amount) THEN 'bad_amount'
             WHEN label IS NULL OR label NOT IN (0, 1) THEN 'bad_label'
             ELSE 'accepted' END AS outcome,
        sender, receiver, amount, label, {TIME_EXPR} AS event_time
    FROM delivered
    """,
)

FEED_COMPONENTS = build_query(
    _LINKED_FEED_CTES,
    components_ctes("members", "arrived"),
    "SELECT account, component_id, node_count FROM members",
)

FEED_DEGREES = build_query(
    _LINKED_FEED_CTES,
    degrees_cte("degrees", "arrived"),
    """
    SELECT account, in_degree, out_degree, in_degree = 0 AS is_source, out_degree = 0 AS is_sink,
        make_timestamp(epoch_us(max(posted_at))) AS last_posted_at
    FROM degrees JOIN (SELECT unnest([sender, receiver]) AS account, posted_at FROM arrived) USING (account)
    GROUP BY ALL
    """,
)

CURRENT_EDGES = build_query(
    EXTENDED_PAYMENTS_CTES, edges("extended"), "SELECT * FROM edges"
)

DAILY_COUNTS = build_query(
    DELIVERED_CTE,
    f"""
    SELECT CAST(paid_at AS DATE) AS event_day, count(*) AS txn_count,
        count(*) FILTER (label = 1) AS flagged_count,
        count(*) FILTER (epoch_us(posted_at) > epoch_us(paid_at + INTERVAL 24 HOURS)) AS late_count,
        min(paid_at) FILTER (label = 1) AS first_flagged, max(paid_at) FILTER (label = 1) AS last_flagged
    FROM (SELECT *, {TIME_EXPR} AS paid_at FROM delivered) WHERE paid_at IS NOT NULL GROUP BY event_day
    """,
)

NETWORK_ALERTS = build_query(
    DELIVERED_CTE,
    LINKED_CTE,
    PROFILES_CTES,
    "standing AS (SELECT account, component_id, flagged_count FROM members JOIN profiles USING (component_id))",
    """
    SELECT txn_id, s.component_id AS sender_component, r.component_id AS receiver_component,
        CASE WHEN s.component_id = r.component_id THEN s.flagged_count
             ELSE coalesce(s.flagged_count, 0) + coalesce(r.flagged_count, 0) END AS known_flagged
    FROM delivered LEFT JOIN standing s ON s.account = sender LEFT JOIN standing r ON r.account = receiver
    WHERE s.flagged_count > 0 OR r.flagged_count > 0
    """,
)
