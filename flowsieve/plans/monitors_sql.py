"""DuckDB SQL for the monitor evaluation queries."""

from flowsieve.plans.shared_sql import build_query

_HAS_VALID_SCORE = "isfinite(score) AND label IN (0, 1)"
_HAS_VALID_PREDICTION = "prediction IN (0, 1) AND label IN (0, 1)"

_ROC_AUC_CTES = """ranked AS (
    SELECT monitor, label, rank() OVER (PARTITION BY monitor ORDER BY score)
        + (count(*) OVER (PARTITION BY monitor, score) - 1) / 2 AS mid_rank
    FROM used
), areas AS (
    SELECT monitor, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
        (sum(mid_rank) FILTER (label = 1) - positives * (positives + 1) / 2)
            / nullif(positives * negatives, 0) AS auc
    FROM ranked GROUP BY monitor
)"""

_CLASS_METRICS_CTE = """classes AS (
    SELECT monitor, class_label,
        count(*) FILTER (label = class_label) AS actual_rows,
        count(*) FILTER (prediction = class_label) AS predicted_rows,
        count(*) FILTER (label = class_label AND prediction = class_label) AS correct_rows,
        coalesce(correct_rows / nullif(predicted_rows, 0), 0) AS class_precision,
        coalesce(correct_rows / nullif(actual_rows, 0), 0) AS class_recall,
        coalesce(2 * correct_rows / nullif(actual_rows + predicted_rows, 0), 0) AS class_f1
    FROM (SELECT *, unnest([0, 1]) AS class_label FROM used) GROUP BY monitor, class_label
)"""


def _filtered_scores_cte(condition: str) -> str:
    return f"used AS (SELECT * FROM monitor_scores WHERE {condition})"


ROC_AUC = build_query(
    _filtered_scores_cte(_HAS_VALID_SCORE), _ROC_AUC_CTES, "SELECT * FROM areas"
)

CLASS_METRICS = build_query(
    _filtered_scores_cte(_HAS_VALID_PREDICTION),
    _CLASS_METRICS_CTE,
    "SELECT * FROM classes",
)

THRESHOLD_CURVE = build_query(
    _filtered_scores_cte(_HAS_VALID_SCORE),
    """curve AS (
        SELECT DISTINCT monitor, score + 0.0 AS threshold,
            count(*) FILTER (label = 1) OVER at_or_above AS tp,
            count(*) FILTER (label = 0) OVER at_or_above AS fp
        FROM used WINDOW at_or_above AS (PARTITION BY monitor ORDER BY score DESC)
    )""",
    """
    SELECT *, tp / (tp + fp) AS alert_precision,
        coalesce(tp / nullif(max(tp) OVER (PARTITION BY monitor), 0), 0) AS tp_rate,
        coalesce(fp / nullif(max(fp) OVER (PARTITION BY monitor), 0), 0) AS fp_rate
    FROM curve
    """,
)

PRECISION_SUMMARY = build_query(
    _filtered_scores_cte(_HAS_VALID_SCORE),
    """standing AS (
        SELECT monitor, label, score + 0.0 AS threshold, count(*) OVER at_or_above AS alerts,
            count(*) FILTER (label = 1) OVER at_or_above AS caught,
            100 * alerts <= count(*) OVER (PARTITION BY monitor) AS is_affordable
        FROM used WINDOW at_or_above AS (PARTITION BY monitor ORDER BY score DESC)
    )""",
    """
    SELECT monitor, avg(caught / alerts) FILTER (label = 1) AS average_precision,
        min(threshold) FILTER (is_affordable) AS budget_threshold,
        count(*) FILTER (is_affordable) AS budget_alerts,
        count(*) FILTER (is_affordable AND label = 1) AS budget_caught
    FROM standing GROUP BY monitor
    """,
)

SUMMARY_METRICS = build_query(
    _filtered_scores_cte(f"{_HAS_VALID_SCORE} AND {_HAS_VALID_PREDICTION}"),
    _ROC_AUC_CTES,
    _CLASS_METRICS_CTE,
    """
    SELECT unnest(['parquet', 'csv', 'json']) AS file_format, monitor,
        positives + negatives AS row_count, auc,
        max(class_precision) FILTER (class_label = 0) AS precision_0,
        max(class_recall) FILTER (class_label = 0) AS recall_0,
        sum(actual_rows * class_f1) / sum(actual_rows) AS weighted_f1
    FROM areas JOIN classes USING (monitor) GROUP BY monitor, positives, negatives, auc
    """,
)
