"""DuckDB SQL for the train/test split and encoding queries."""

from flowsieve.plans.shared_sql import (
    CONTENT_COLUMNS_SQL,
    FEATURE_COLUMNS_SQL,
    SPLIT_CTE,
    TRAINING_CTE,
    account_features_ctes,
    enriched_cte,
    build_query,
)
from flowsieve.schema import CATEGORY_COLUMNS, GRAPH_FEATURES

_CATEGORY_NAMES = list(CATEGORY_COLUMNS)

_VOCABULARY_CTES = f"""{SPLIT_CTE}, kept AS (
    SELECT * FROM split WHERE isfinite(amount) AND label IN (0, 1)
), categories AS (
    SELECT txn_id, is_train, unnest({_CATEGORY_NAMES}) AS column_name,
        unnest([{", ".join(CATEGORY_COLUMNS)}]) AS category_value
    FROM kept
), vocabulary AS (
    SELECT column_name, category_value,
        row_number() OVER (PARTITION BY column_name ORDER BY count(*) DESC, category_value) - 1 AS place,
        row_number() OVER (
            ORDER BY list_position({_CATEGORY_NAMES}, column_name), count(*) DESC, category_value
        ) AS baseline_slot
    FROM categories WHERE is_train AND category_value IS NOT NULL GROUP BY column_name, category_value
)"""

SPLIT_SIDES = build_query(SPLIT_CTE, "SELECT txn_id, event_epoch, is_train FROM split")

DISTINCT_HOLDOUT = build_query(
    SPLIT_CTE,
    f"""
    SELECT min(txn_id) AS txn_id, {CONTENT_COLUMNS_SQL}, count(*) AS copy_count
    FROM split GROUP BY {CONTENT_COLUMNS_SQL} HAVING NOT bool_or(is_train)
    """,
)

CATEGORY_USAGE = build_query(
    _VOCABULARY_CTES,
    "unseen AS (SELECT * FROM categories ANTI JOIN vocabulary USING (column_name, category_value))",
    f"""
    SELECT column_name, CAST(place AS INTEGER) AS category_index, category_value,
        count(*) FILTER (is_train) AS train_rows, count(*) FILTER (NOT is_train) AS test_rows
    FROM categories JOIN vocabulary USING (column_name, category_value) GROUP BY ALL
    UNION ALL
    SELECT name, (SELECT CAST(count(*) AS INTEGER) FROM vocabulary WHERE column_name = name), NULL,
        (SELECT count(*) FROM unseen WHERE column_name = name AND is_train),
        (SELECT count(*) FROM unseen WHERE column_name = name AND NOT is_train)
    FROM unnest({_CATEGORY_NAMES}) names(name)
    """,
)

BASELINE_VECTORS = build_query(
    _VOCABULARY_CTES,
    """entries AS (
        SELECT txn_id, 0 AS slot, amount AS slot_value, is_train FROM kept
        UNION ALL
        SELECT txn_id, CAST(baseline_slot AS INTEGER), 1, is_train
        FROM categories JOIN vocabulary USING (column_name, category_value)
    )""",
    """
    SELECT txn_id, slot, slot_value, (SELECT CAST(count(*) + 1 AS INTEGER) FROM vocabulary) AS vector_size,
        is_train
    FROM entries
    """,
)

SLOT_NAMES = build_query(
    _VOCABULARY_CTES,
    f"""blocks AS (
        SELECT CAST(baseline_slot AS INTEGER) AS slot, column_name || '=' || category_value AS name
        FROM vocabulary
    ), graph_slots AS (
        SELECT CAST(unnest(range(9)) AS INTEGER) AS slot, unnest({list(GRAPH_FEATURES)}) AS name
    )""",
    """
    SELECT 'baseline' AS feature_set, 0 AS slot, 'amount' AS feature_name
    UNION ALL SELECT 'baseline', slot, name FROM blocks
    UNION ALL SELECT 'graph', slot, name FROM graph_slots
    UNION ALL SELECT 'multimodal', 0, 'amount'
    UNION ALL SELECT 'multimodal', slot + 1, name FROM graph_slots
    UNION ALL SELECT 'multimodal', slot + 9, name FROM blocks
    """,
)

INPUT_DRIFT = build_query(
    _VOCABULARY_CTES,
    TRAINING_CTE,
    account_features_ctes("training"),
    enriched_cte("kept"),
    f"""binned AS (
        SELECT is_train, column_name, category_value AS bin FROM categories
        UNION ALL
        SELECT is_train, column_name, concat(sign(number), ' ', floor(log2(nullif(abs(number), 0)) + 0.5))
        FROM enriched UNPIVOT (number FOR column_name IN (amount, {FEATURE_COLUMNS_SQL}))
    ), bins AS (
        SELECT column_name, count(*) FILTER (is_train) AS train, count(*) FILTER (NOT is_train) AS test,
            nullif(sum(train) OVER (PARTITION BY column_name), 0) AS all_train,
            nullif(sum(test) OVER (PARTITION BY column_name), 0) AS all_test
        FROM binned GROUP BY column_name, bin
    )""",
    """
    SELECT column_name, count(*) AS bin_count,
        sum(abs(test / all_test - train / all_train)) / 2 AS shifted_share,
        sum((later - earlier) * ln(later / earlier)) AS stability_index
    FROM (SELECT *, (train + 0.5) / all_train AS earlier, (test + 0.5) / all_test AS later FROM bins)
    GROUP BY column_name
    """,
)
