"""DuckDB SQL for the connected component queries."""

from flowsieve.plans.shared_sql import (
    IS_LINKED,
    LINKED_CTE,
    MEMBERS_CTES,
    PARSED_LINES_CTES,
    STRICT_TIME_EXPR,
    components_ctes,
    degrees_cte,
    edges,
    build_query,
)

PROFILES_CTES = f"""{components_ctes("members", "linked")}, {degrees_cte("degrees", "linked")}, {edges("linked")},
by_account AS (
    SELECT component_id, count(*) AS node_count, count(*) FILTER (in_degree = 0) AS source_count,
        count(*) FILTER (out_degree = 0) AS sink_count
    FROM members JOIN degrees USING (account) GROUP BY component_id
), by_payment AS (
    SELECT component_id, count(*) AS txn_count, count(*) FILTER (label = 1) AS flagged_count,
        count(flagged_at) AS timed_count, min(txn_id) FILTER (label = 1) AS first_txn_id,
        min(flagged_at) AS first_flagged, max(flagged_at) AS last_flagged
    FROM (SELECT *, CASE WHEN label = 1 THEN {STRICT_TIME_EXPR} END AS flagged_at FROM linked)
    JOIN members ON account = sender GROUP BY component_id
), by_edge AS (
    SELECT component_id, count(*) AS edge_count, count(*) FILTER (last_label = 1) AS flagged_edges,
        count(*) FILTER (last_label = 0) AS clean_edges,
        count(*) FILTER (flagged_count > 0) AS ever_flagged_edges
    FROM edges JOIN members ON account = src GROUP BY component_id
), profiles AS (
    SELECT *, row_number() OVER (ORDER BY component_id) AS component_no,
        rank() OVER (ORDER BY node_count DESC) AS size_rank
    FROM by_account JOIN by_payment USING (component_id) JOIN by_edge USING (component_id)
)"""

_MERGED_CTES = f"""together AS (
    SELECT sender, receiver FROM linked UNION SELECT sender, receiver FROM payment_feed WHERE {IS_LINKED}
), {components_ctes("merged", "together")}, moves AS (
    SELECT account, members.component_id AS old_component_id, merged.component_id
    FROM merged LEFT JOIN members USING (account)
)"""


def _build_profiles_query(*parts: str) -> str:
    return build_query(LINKED_CTE, PROFILES_CTES, *parts)


ACCOUNT_COMPONENTS = build_query(
    MEMBERS_CTES, "SELECT account, component_id FROM members"
)

COMPONENT_SIZES = _build_profiles_query("""
    SELECT component_id, component_no, node_count,
        row_number() OVER (ORDER BY node_count DESC, component_id) AS size_position
    FROM profiles
""")

MEMBER_PAGES = build_query(
    MEMBERS_CTES,
    """
    SELECT component_id, (place - 1) // 1000 + 1 AS page_no, count(*) AS member_count,
        string_agg(account, ',' ORDER BY account) AS members
    FROM (SELECT *, row_number() OVER (PARTITION BY component_id ORDER BY account) AS place FROM members)
    GROUP BY component_id, page_no
    """,
)

COMPONENT_ROLES = _build_profiles_query(
    "SELECT component_id, node_count, source_count, sink_count FROM profiles"
)

TOP_COMPONENTS = _build_profiles_query("""
    SELECT component_id, size_rank, node_count, flagged_count, flagged_count > 0 AS has_flagged
    FROM profiles WHERE size_rank <= 5
""")

SUMMARY_STATS = _build_profiles_query("""
    SELECT CAST(coalesce(sum(node_count), 0) AS BIGINT) AS account_count,
        count(*) AS component_count,
        CAST(coalesce(sum(p.flagged_count), 0) AS BIGINT) AS flagged_count,
        count(*) FILTER (p.flagged_count > 0) AS flagged_components,
        count(*) FILTER (size_rank <= 5) AS top_components,
        CAST(coalesce(sum(p.flagged_count) FILTER (size_rank <= 5), 0) AS BIGINT) AS top_flagged_count,
        count(*) FILTER (size_rank <= 5 AND p.flagged_count = 0) AS top_without_flagged
    FROM profiles p
""")

FLAGGED_RANKING = _build_profiles_query("""
    SELECT component_id, component_no, flagged_count, first_txn_id,
        row_number() OVER (ORDER BY flagged_count DESC, first_txn_id) AS flagged_position
    FROM profiles WHERE flagged_count > 0
""")

FLAGGED_TIME_RANGE = _build_profiles_query("""
    SELECT component_id, first_flagged, last_flagged, timed_count,
        flagged_count - timed_count AS untimed_count
    FROM profiles
""")

TAGGED_PAYMENTS = build_query(
    MEMBERS_CTES,
    """
    SELECT txn_id, sender AS src, receiver AS dst, component_id, coalesce(label = 1, false) AS is_flagged
    FROM linked JOIN members ON account = sender
    """,
)

CLASSIFIED_EDGES = build_query(
    LINKED_CTE,
    edges("linked"),
    """
    SELECT src, dst, txn_count, flagged_count, last_label,
        CASE last_label WHEN 1 THEN 'flagged' WHEN 0 THEN 'clean' ELSE 'unknown' END AS edge_class,
        flagged_count > 0 AND edge_class <> 'flagged' AS hides_flag
    FROM edges
    """,
)

EDGE_STATS = _build_profiles_query("""
    SELECT component_id, node_count, txn_count, edge_count, flagged_edges, clean_edges, ever_flagged_edges
    FROM profiles
""")

FLAGGED_EDGES = _build_profiles_query("""
    SELECT src, dst, component_id, last_txn_id, flagged_count
    FROM edges JOIN members ON account = src WHERE last_label = 1
""")

TOP_EXPORT_COMPONENTS = build_query(
    PARSED_LINES_CTES,
    "linked AS (SELECT * FROM parsed WHERE reason IS NULL)",
    PROFILES_CTES,
    """
    SELECT component_id, component_no, node_count, source_count, sink_count, flagged_count, edge_count,
        flagged_edges, clean_edges, first_flagged, last_flagged
    FROM profiles WHERE size_rank <= 5
    """,
)

VISUALIZATION_ELEMENTS = _build_profiles_query(
    """chosen AS (
        SELECT component_id, component_no FROM profiles ORDER BY flagged_count DESC, component_id LIMIT 1
    ), drawn AS (
        SELECT src, dst, coalesce(last_label = 1, false) AS is_flagged, component_id, component_no
        FROM edges JOIN members ON account = src JOIN chosen USING (component_id)
    ), elements AS (
        SELECT 'edge' AS kind, * FROM drawn
        UNION ALL
        SELECT 'node', account, account, bool_or(is_flagged), component_id, component_no
        FROM (SELECT *, unnest([src, dst]) AS account FROM drawn) GROUP BY ALL
    )""",
    "SELECT 'full' AS picture, * FROM elements UNION ALL SELECT 'flagged', * FROM elements WHERE is_flagged",
)

MERGED_COMPONENTS = build_query(MEMBERS_CTES, _MERGED_CTES, "SELECT * FROM moves")

MERGE_LOG = _build_profiles_query(
    _MERGED_CTES,
    """
    SELECT m.component_id, count(DISTINCT old_component_id) AS merged_components,
        count(DISTINCT old_component_id) FILTER (flagged_count > 0) AS flagged_components,
        max(p.node_count) AS largest_old_size, count(*) AS node_count,
        count(*) FILTER (old_component_id IS NULL) AS new_accounts
    FROM moves m LEFT JOIN profiles p ON p.component_id = old_component_id
    GROUP BY m.component_id HAVING merged_components > 1
    """,
)
