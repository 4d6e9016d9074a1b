"""Encode payments as feature vectors: unscaled numeric columns, then a one-hot block per categorical column."""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass
from itertools import accumulate, groupby

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    when,
)

from flowsieve.functions.common import quoted_columns, total
from flowsieve.operators.ordering import with_row_number
from flowsieve.operators.skew import find_hot_keys, lookup
from flowsieve.schema import CATEGORY_COLUMNS, GRAPH_FEATURES
from flowsieve.session import small_table_threshold
from flowsieve.sources.local import create_small_dataframe
from flowsieve.sources.scratch import checkpoint

# Vocabularies up to this size are inlined in the query plan to avoid a join.
MAX_INLINE_VALUES = 500

_VOCABULARY_COLUMNS = "column_name string, category_value string, category_index int"


@dataclass(frozen=True)
class FeatureSet:
    """A model's input columns and the number of top features to report."""

    name: str
    numeric: tuple[str, ...]
    categories: tuple[str, ...]
    top_features: int = 10

    @property
    def columns(self) -> tuple[str, ...]:
        return self.numeric + self.categories

    @property
    def indexes(self) -> tuple[str, ...]:
        return tuple(f"{name}_index" for name in self.categories)

    @property
    def needs_graph(self) -> bool:
        return not set(self.numeric).isdisjoint(GRAPH_FEATURES)


BASELINE = FeatureSet("baseline", ("amount",), CATEGORY_COLUMNS)
GRAPH = FeatureSet("graph", GRAPH_FEATURES, (), top_features=8)
MULTIMODAL = FeatureSet("multimodal", ("amount", *GRAPH_FEATURES), CATEGORY_COLUMNS)
FEATURE_SETS = {features.name: features for features in (BASELINE, GRAPH, MULTIMODAL)}


def nominal_metadata(num_values: int) -> dict:
    """Build column metadata that declares the cardinality, so Spark ML does not scan the data to compute it."""
    return {"ml_attr": {"type": "nominal", "num_vals": num_values}}


def _category_counts(df: DataFrame, count_col: str) -> DataFrame:
    combination_counts = df.groupBy(*CATEGORY_COLUMNS).agg(count("*").alias(count_col))
    unpivoted = combination_counts.unpivot(
        count_col, list(CATEGORY_COLUMNS), "column_name", "category_value"
    )
    return unpivoted.groupBy("column_name", "category_value").agg(total(count_col))


class Encoding:
    """A mapping from the categorical values in the training data to indexes.

    A column's ``k`` values are indexed from 0 by descending frequency, with ties broken by byte order. Null and
    unseen values get index ``k``, which encodes as an all-zero block. The empty string is a regular value. Large
    vocabularies stay in a DataFrame and are never collected in full.
    """

    def __init__(self, vocabulary: DataFrame) -> None:
        self.vocabulary = vocabulary
        head_rows = vocabulary.take(MAX_INLINE_VALUES + 1)
        self._inline = (
            sorted(head_rows, key=lambda row: row.category_index)
            if len(head_rows) <= MAX_INLINE_VALUES
            else None
        )
        if self._inline is None:
            widths = dict(vocabulary.groupBy("column_name").count().collect())
        else:
            widths = Counter(row.column_name for row in head_rows)
        self.widths = {name: widths.get(name, 0) for name in CATEGORY_COLUMNS}

    @classmethod
    def fit(cls, train_df: DataFrame) -> Encoding:
        counts = _category_counts(train_df, "train_rows").filter(
            col("category_value").isNotNull()
        )
        sort_keys = [desc("train_rows"), "category_value"]
        head_rows = counts.orderBy("column_name", *sort_keys).take(
            MAX_INLINE_VALUES + 1
        )
        if len(head_rows) <= MAX_INLINE_VALUES:
            rows_by_column = groupby(head_rows, lambda row: row.column_name)
            entries = [
                (name, row.category_value, index)
                for name, rows in rows_by_column
                for index, row in enumerate(rows)
            ]
            return cls(
                create_small_dataframe(
                    train_df.sparkSession, entries, _VOCABULARY_COLUMNS
                )
            )
        ranked = with_row_number(counts, "position", sort_keys, ["column_name"])
        vocabulary = ranked.selectExpr(
            "column_name", "category_value", "int(position - 1) AS category_index"
        )
        return cls(checkpoint(vocabulary))

    def index(self, df: DataFrame, category_cols: tuple[str, ...]) -> DataFrame:
        """Add ``<column>_index`` for each categorical column, and ``has_unseen_category``."""
        joined = df
        index_exprs = {}
        is_unseen = lit(False)
        for name in category_cols:
            index_col = f"{name}_index"
            width = self.widths[name]
            if self._inline is None:
                joined = self._join_index(joined, df, name)
                matched_index = col(index_col)
            else:
                values = lit(
                    [
                        row.category_value
                        for row in self._inline
                        if row.column_name == name
                    ]
                )
                position = array_position(values.cast("array<string>"), col(name)).cast(
                    "int"
                )
                # The modulo maps unseen values (position 0) to width. A conditional would search the array twice.
                matched_index = (position + width) % (width + 1)
            index_exprs[index_col] = coalesce(matched_index, lit(width)).alias(
                index_col, metadata=nominal_metadata(width + 1)
            )
            is_unseen = is_unseen | (col(index_col) == width)
        indexed = joined.select(
            *quoted_columns(df.drop(*index_exprs)), *index_exprs.values()
        )
        return indexed.withColumn("has_unseen_category", is_unseen)

    def _join_index(
        self, joined: DataFrame, source_df: DataFrame, col_name: str
    ) -> DataFrame:
        lookup_df = self.vocabulary.filter(col("column_name") == col_name)
        lookup_df = lookup_df.selectExpr(
            f"category_value AS {col_name}", f"category_index AS {col_name}_index"
        )
        if self.widths[col_name] <= small_table_threshold(source_df.sparkSession):
            return joined.join(broadcast(lookup_df), col_name, "left")
        return lookup(
            joined,
            lookup_df,
            col_name,
            "txn_id",
            "left",
            find_hot_keys(source_df, col_name),
        )

    def assemble(self, df: DataFrame, features: FeatureSet) -> DataFrame:
        """Add the ``features`` vector column and ``has_unseen_category``."""
        vectors = self.to_vectors(self.index(df, features.categories), features)
        return vectors.select(*quoted_columns(df), "has_unseen_category", "features")

    def to_vectors(self, indexed: DataFrame, features: FeatureSet) -> DataFrame:
        """Add the ``features`` vector column to already indexed rows, without a shuffle."""
        nonempty_cols = [name for name in features.categories if self.widths[name]]
        one_hot_cols = [f"{name}_slots" for name in nonempty_cols]
        if nonempty_cols:
            encoder = OneHotEncoder(
                inputCols=[f"{name}_index" for name in nonempty_cols],
                outputCols=one_hot_cols,
            )
            indexed = encoder.fit(indexed).transform(indexed)
        return VectorAssembler(
            inputCols=[*features.numeric, *one_hot_cols], outputCol="features"
        ).transform(indexed)

    def widths_of(self, features: FeatureSet) -> dict[str, int]:
        return {name: self.widths[name] for name in features.categories}

    def vector_size(self, features: FeatureSet) -> int:
        return len(features.numeric) + sum(
            self.widths[name] for name in features.categories
        )

    def first_slots(self, features: FeatureSet) -> dict[str, int]:
        """Return the offset of each categorical column's one-hot block in the feature vector."""
        widths = (self.widths[name] for name in features.categories)
        return dict(
            zip(features.categories, accumulate(widths, initial=len(features.numeric)))
        )

    def slot_names(self, features: FeatureSet) -> DataFrame:
        """Map each ``slot`` to its ``feature_name``: the numeric column name, or ``column=value``."""
        spark = self.vocabulary.sparkSession
        offsets = create_small_dataframe(
            spark,
            self.first_slots(features).items(),
            "column_name string, first_slot int",
        )
        category_slots = self.vocabulary.join(broadcast(offsets), "column_name")
        return create_small_dataframe(
            spark, enumerate(features.numeric), "slot int, feature_name string"
        ).union(
            category_slots.selectExpr(
                "first_slot + category_index", "column_name || '=' || category_value"
            )
        )

    def slot_values(self, df: DataFrame, features: FeatureSet) -> DataFrame:
        """Explode features into ``slot`` and ``slot_value`` rows, one per numeric slot and active one-hot slot."""
        numeric_exprs = [
            f"struct({slot} AS slot, double({name}) AS slot_value)"
            for slot, name in enumerate(features.numeric)
        ]
        one_hot_exprs = [
            f"struct({offset} + nullif({name}_index, {self.widths[name]}) AS slot, 1D AS slot_value)"
            for name, offset in self.first_slots(features).items()
        ]
        exploded = self.index(df, features.categories).selectExpr(
            *df.columns, f"inline(array({', '.join(numeric_exprs + one_hot_exprs)}))"
        )
        return exploded.filter(col("slot").isNotNull())

    def usage(self, train_df: DataFrame, test_df: DataFrame) -> DataFrame:
        """Return the value and train/test row counts per categorical column and index, including the unseen index."""
        unseen_indexes = create_small_dataframe(
            self.vocabulary.sparkSession,
            self.widths.items(),
            "column_name string, unseen int",
        )
        counts = _category_counts(train_df, "train_rows")
        for other_df in (
            _category_counts(test_df, "test_rows"),
            unseen_indexes.select("column_name"),
        ):
            counts = counts.unionByName(other_df, allowMissingColumns=True)
        return (
            counts.join(self.vocabulary, ["column_name", "category_value"], "left")
            .join(broadcast(unseen_indexes), "column_name")
            .groupBy(
                "column_name",
                coalesce("category_index", "unseen").alias("category_index"),
                when(col("category_index").isNotNull(), col("category_value")).alias(
                    "category_value"
                ),
            )
            .agg(total("train_rows"), total("test_rows"))
        )
