"""DuckDB SQL for the investigation queries."""

from flowsieve.plans.networks_sql import PROFILES_CTES
from flowsieve.plans.shared_sql import (
    LINKED_CTE,
    MEMBERS_CTES,
    TIME_EXPR,
    TIMED_CTE,
    account_features_ctes,
    components_ctes,
    build_query,
)

_CASES_CTE = "cases AS (SELECT DISTINCT case_id, account FROM case_accounts WHERE account IS NOT NULL)"

CASE_COMPONENTS = build_query(
    LINKED_CTE,
    PROFILES_CTES,
    """
    SELECT entry_id, case_id, account, component_id, profiles.node_count, flagged_count
    FROM case_accounts LEFT JOIN members USING (account) LEFT JOIN profiles USING (component_id)
    """,
)

PAYMENTS_WITHIN_CASES = build_query(
    _CASES_CTE,
    """
    SELECT s.case_id, txn_id, sender, receiver, amount, label
    FROM payments
    JOIN cases s ON s.account = sender
    JOIN cases r ON r.account = receiver AND r.case_id = s.case_id
    """,
)

EARLIEST_ARRIVALS = build_query(
    TIMED_CTE,
    _CASES_CTE,
    """trails(case_id, account, paid_at) AS (
        SELECT case_id, receiver, paid_at FROM cases JOIN timed ON sender = account
        UNION
        SELECT case_id, receiver, timed.paid_at
        FROM trails JOIN timed ON sender = account AND timed.paid_at >= trails.paid_at
    )""",
    """
    SELECT case_id, account, min(paid_at) AS first_reached
    FROM trails ANTI JOIN cases USING (case_id, account) GROUP BY case_id, account
    """,
)

NEAREST_FLAGGED = build_query(
    LINKED_CTE,
    """links AS (
        SELECT sender AS account, receiver AS other, label FROM linked
        UNION SELECT receiver, sender, label FROM linked
    ), reached(account, hops, nearest_flagged) USING KEY (account) AS (
        SELECT DISTINCT account, 0, account FROM links WHERE label = 1
        UNION ALL
        SELECT other, latest.hops + 1, min(latest.nearest_flagged)
        FROM reached latest
        JOIN links ON links.account = latest.account
        ANTI JOIN recurring.reached known ON known.account = other
        GROUP BY other, latest.hops
    )""",
    "SELECT * FROM (SELECT DISTINCT account FROM links) LEFT JOIN reached USING (account)",
)

LAUNDERING_RINGS = build_query(
    MEMBERS_CTES,
    f"flagged AS (SELECT *, {TIME_EXPR} AS paid_at FROM linked WHERE label = 1)",
    components_ctes("rings", "flagged"),
    """
    SELECT r.component_id AS ring_id, m.component_id, r.node_count AS account_count,
        count(*) AS flagged_count, min(paid_at) AS first_flagged, max(paid_at) AS last_flagged
    FROM flagged JOIN rings r ON r.account = sender JOIN members m ON m.account = sender
    GROUP BY ALL
    """,
)

CIRCULAR_GROUPS = build_query(
    LINKED_CTE,
    """reaches(origin, account) AS (
        SELECT sender, receiver FROM linked
        UNION SELECT origin, receiver FROM reaches JOIN linked ON sender = account
    ), circles AS (
        SELECT there.origin AS account, min(there.account) AS group_id, count(*) AS group_size
        FROM reaches there JOIN reaches back ON back.origin = there.account AND back.account = there.origin
        GROUP BY there.origin HAVING count(*) > 1
    ), inside AS (
        SELECT s.group_id, count(*) AS flagged
        FROM linked JOIN circles s ON s.account = sender JOIN circles r ON r.account = receiver
        WHERE label = 1 AND s.group_id = r.group_id GROUP BY s.group_id
    )""",
    "SELECT circles.*, coalesce(flagged, 0) AS flagged_count FROM circles LEFT JOIN inside USING (group_id)",
)

KEY_ACCOUNTS = build_query(
    LINKED_CTE,
    account_features_ctes("linked"),
    """
    SELECT account, component_id, betweenness,
        (SELECT count(*) FROM linked WHERE label = 1 AND account IN (sender, receiver)) AS flagged_rows
    FROM features
    WHERE betweenness > 0
      AND component_id IN (SELECT component_id FROM linked JOIN members ON account = sender WHERE label = 1)
    QUALIFY betweenness >= max(betweenness) OVER (PARTITION BY component_id) * (1 - 1e-9)
    """,
)

SUBGROUPS_WITHOUT_HUBS = build_query(
    MEMBERS_CTES,
    """hubs AS (
        SELECT account FROM members_links WHERE account <> other GROUP BY account HAVING count(*) > 50
    ), remaining AS (
        SELECT * FROM linked WHERE sender NOT IN (FROM hubs) AND receiver NOT IN (FROM hubs)
    )""",
    components_ctes("subgroups", "remaining"),
    """
    SELECT account, account IN (FROM hubs) AS is_hub, m.component_id,
        coalesce(s.component_id, account) AS subgroup_id, coalesce(s.node_count, 1) AS subgroup_size
    FROM members m LEFT JOIN subgroups s USING (account)
    """,
)

LOCATION_SILOS = build_query(
    MEMBERS_CTES,
    """seen AS (
        SELECT sender, receiver, unnest(list_distinct([sender_location, receiver_location])) AS bank_location
        FROM linked
    )""",
    components_ctes("silos", "seen", scope="bank_location"),
    """
    SELECT s.scope AS bank_location,
        (SELECT count(*) FROM seen WHERE seen.bank_location = s.scope) AS txn_count,
        count(*) AS account_count, count(DISTINCT s.component_id) AS silo_components,
        max(s.node_count) AS largest_silo_size, count(DISTINCT m.component_id) AS pooled_components
    FROM silos s JOIN members m USING (account) GROUP BY s.scope
    """,
)

MONTHLY_GROWTH = build_query(
    TIMED_CTE,
    """so_far AS (
        SELECT DISTINCT months.paid_month, sender, receiver, label
        FROM (SELECT DISTINCT paid_month FROM timed) months
        JOIN timed ON timed.paid_month <= months.paid_month
    ), flagged AS (
        SELECT DISTINCT paid_month AS scope, sender AS account, label FROM so_far WHERE label = 1
    )""",
    components_ctes("members", "so_far", scope="paid_month"),
    """
    SELECT scope AS month_start, count(*) AS account_count, count(DISTINCT component_id) AS component_count,
        max(node_count) AS largest_size, count(DISTINCT component_id) FILTER (label = 1) AS flagged_components
    FROM members LEFT JOIN flagged USING (scope, account) GROUP BY scope
    """,
)

ALERT_QUEUES = build_query(
    MEMBERS_CTES,
    """queues AS (
        SELECT monitor, component_id, count(*) AS alert_count, count(*) FILTER (label = 1) AS confirmed_count,
            node_count
        FROM (SELECT DISTINCT monitor, txn_id FROM monitor_scores WHERE prediction = 1)
        JOIN linked USING (txn_id) JOIN members ON account = sender GROUP BY ALL
    )""",
    """
    SELECT *, row_number() OVER (PARTITION BY monitor ORDER BY alert_count DESC, component_id)
        AS queue_position
    FROM queues
    """,
)
