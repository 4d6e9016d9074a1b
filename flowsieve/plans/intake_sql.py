"""DuckDB SQL for the ingestion, validation and update queries."""

from flowsieve.plans.shared_sql import (
    CONTENT_COLUMNS_SQL,
    DELIVERED_CTE,
    EPOCH_EXPR,
    PARSED_LINES_CTES,
    STRICT_TIME_EXPR,
    TIME_EXPR,
    build_query,
)

ACCEPTED_PAYMENTS = build_query(
    PARSED_LINES_CTES,
    f"SELECT txn_id, {CONTENT_COLUMNS_SQL} FROM parsed WHERE reason IS NULL",
)

REJECTED_LINES = build_query(
    PARSED_LINES_CTES,
    "SELECT line_id, file_name, line_no, line_text, reason FROM parsed WHERE reason IS NOT NULL",
)

RULE_VIOLATIONS = f"""
WITH checked AS (
    SELECT txn_id, MAP {{
        'missing_sender': sender IS NULL,
        'missing_receiver': receiver IS NULL,
        'bad_amount': amount IS NULL OR NOT isfinite(amount),
        'bad_label': label IS NULL OR label NOT IN (0, 1),
        'missing_category': payment_currency IS NULL OR received_currency IS NULL OR sender_location IS NULL
            OR receiver_location IS NULL OR payment_type IS NULL,
        'repeated_payment': row_number() OVER (PARTITION BY {CONTENT_COLUMNS_SQL} ORDER BY txn_id) > 1,
        'unreadable_time': {TIME_EXPR} IS NULL
    }} AS breaks
    FROM payments
)
SELECT rule_name,
    (SELECT count(*) FROM checked WHERE breaks[rule_name]) AS bad_rows,
    (SELECT min(txn_id) FROM checked WHERE breaks[rule_name]) AS first_txn_id,
    (SELECT count(*) FROM payments) AS total_rows
FROM unnest([
    'missing_sender', 'missing_receiver', 'bad_amount', 'bad_label', 'missing_category',
    'repeated_payment', 'unreadable_time'
]) rules(rule_name)
"""

EVENT_TIMES = f"SELECT txn_id, {STRICT_TIME_EXPR} AS event_time, {EPOCH_EXPR} AS event_epoch FROM payments"

MERGED_PAYMENTS = build_query(
    DELIVERED_CTE,
    f"""
    SELECT txn_id, {CONTENT_COLUMNS_SQL}, 'kept' AS merge_action FROM payments ANTI JOIN delivered USING (txn_id)
    UNION ALL SELECT txn_id, {CONTENT_COLUMNS_SQL}, 'updated' FROM delivered SEMI JOIN payments USING (txn_id)
    UNION ALL SELECT txn_id, {CONTENT_COLUMNS_SQL}, 'inserted' FROM delivered ANTI JOIN payments USING (txn_id)
    """,
)

REVIEWED_LABELS = """
SELECT txn_id, p.label AS old_label, coalesce(winner.label, p.label) AS label, review_id,
    coalesce(winner.label, p.label) IS DISTINCT FROM p.label AS is_changed
FROM payments p
LEFT JOIN (
    SELECT * FROM label_reviews WHERE label IN (0, 1)
    QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY reviewed_at DESC NULLS LAST, review_id DESC) = 1
) winner USING (txn_id)
"""
