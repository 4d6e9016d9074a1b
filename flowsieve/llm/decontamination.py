"""Detect benchmark text in training documents by winnowing (Schleimer et al., 2003), using only built-in functions.

The minimum k-gram hash in each window of words is selected as its fingerprint. Selection depends only on the window,
so a document and a benchmark item that share a window also share its fingerprint, while adjacent windows usually
select the same one. After a join on fingerprint, each match is expanded to its surrounding windows, which are
compared word for word. There are no false negatives, and hash collisions cause no false positives.

All matches are found in one pass over the texts. A fixed-size bitmap of benchmark fingerprints filters out most
non-matching fingerprints map-side, so only the few words around a likely match are ever shuffled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    array_min,
    array_position,
    array_prepend,
    arrays_zip,
    bit_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_set,
    explode,
    flatten,
    get,
    greatest,
    inline,
    least,
    lit,
    posexplode,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from flowsieve.arguments import require_at_least
from flowsieve.llm.broadcasts import broadcast_if_small
from flowsieve.llm.columns import (
    ascii_lower,
    let,
    index_range,
    row_key,
    with_document_columns,
)
from flowsieve.sources.scratch import checkpoint

WINDOW_WORDS = 10
GRAM_WORDS = 5

# Matches ASCII alphanumerics and all non-ASCII characters. Java matches a character list faster than ranges.
_WORD = (
    "[^"
    + "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())
    + "]+"
)

_WINDOWS_PER_BLOCK = 256

# Maximum number of 64-bit rows in the bitmap, regardless of benchmark size.
_BITMAP_ROWS = 1 << 19


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    gram_words: int = GRAM_WORDS,
) -> DataFrame:
    """Add columns describing the overlap between each ``text`` and a ``benchmark`` of ``item_id`` and ``text``.

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter. Matching ignores
    ASCII case. The new columns are ``n_words``; ``spans``, the word ranges covered by matching windows (zero-based,
    ``stop`` exclusive); their total length ``n_hit``; the sorted ``item_ids``; and ``contaminated``.

    Null texts have no words, and items without words have no windows. Duplicate items count once, and items with a
    null id match but are not listed. Rows with a null or duplicate ``doc_id`` are evaluated on their own text.
    ``gram_words`` affects only performance.
    """
    require_at_least(1, window_words=window_words, gram_words=gram_words)
    windows = checkpoint(_item_windows(benchmark, window_words, gram_words))
    candidates = _find_candidates(docs, windows, window_words, gram_words)
    # Aggregate first, so a passage repeated in a document or shared by many items is joined to its items only once.
    items = broadcast_if_small(windows.select("window", "item_id"))
    matched_windows = candidates.join(items, "window", "left_semi").groupBy(
        "row_key", "window"
    )
    matches = (
        matched_windows.agg(collect_set("span").alias("spans"))
        .join(items, "window")
        .groupBy("row_key")
        .agg(
            flatten(collect_set("spans")).alias("spans"),
            collect_set("item_id").alias("item_ids"),
        )
        .select(
            "row_key",
            _merge_spans(col("spans")).alias("spans"),
            sort_array("item_ids").alias("item_ids"),
        )
    )
    n_hit = aggregate(
        "spans", lit(0).cast("long"), lambda total, span: total + span.stop - span.start
    )
    # Count words before the join, so the text is not shuffled unless the caller keeps that column.
    sized_docs = docs.withColumn(
        "n_words", coalesce(regexp_count("text", lit(_WORD)), lit(0)).cast("long")
    )
    return (
        with_document_columns(sized_docs, broadcast_if_small(checkpoint(matches)))
        .withColumns({name: coalesce(name, array()) for name in ("spans", "item_ids")})
        .withColumns({"n_hit": n_hit, "contaminated": size("spans") > 0})
    )


def winnow(
    texts: DataFrame, window_lengths: Sequence[int], gram_words: int
) -> DataFrame:
    """Return the ``fingerprint`` and ``position`` of each k-gram whose hash is the leftmost minimum of a window.

    ``texts`` must have ``row_key`` and ``words``. Each output row also has the ``start`` of the first window to select
    the k-gram, and a ``block`` of words in which that window begins at index ``lead``. From that index, the block
    covers twice the maximum window length.

    Uses one row per window, because Spark compiles row expressions but interprets higher-order array functions.
    """
    max_length = max(window_lengths)
    word_hashes = {
        i: xxhash64(get("block", col("lead") + i)) for i in range(-1, max_length)
    }
    df, word_cols = _as_columns(
        _explode_window_starts(texts, 2 * max_length), "word", word_hashes
    )
    passthrough_cols = ("row_key", "block", "lead", "start")
    minima = []
    for length in window_lengths:
        k = min(gram_words, length)
        gram_hashes = {
            i: xxhash64(*(word_cols[i + j] for j in range(k)))
            for i in range(-1, length - k + 1)
        }
        df, gram_cols = _as_columns(df, f"gram{length}", gram_hashes)
        minima.append(
            when(
                col("lead") + length <= size("block"),
                _select_new_minimum(*gram_cols.values()),
            )
        )
    return df.select(*passthrough_cols, inline(array(*minima))).filter(
        "fingerprint IS NOT NULL"
    )


def _explode_window_starts(df: DataFrame, overlap: int) -> DataFrame:
    """Explode to one row per word, with a bounded-size ``block`` containing the previous word and ``overlap`` more."""

    def split_blocks(words: Column) -> Column:
        indices = index_range(ceil((size(words) - 1) / _WINDOWS_PER_BLOCK).cast("int"))
        return transform(
            indices,
            lambda i: F.slice(
                words, i * _WINDOWS_PER_BLOCK + 1, _WINDOWS_PER_BLOCK + overlap
            ),
        )

    return (
        df.select(
            "row_key",
            posexplode(let(array_prepend("words", ""), split_blocks)).alias(
                "number", "block"
            ),
        )
        .selectExpr(
            "*",
            f"explode(sequence(1, least({_WINDOWS_PER_BLOCK}, size(block) - 1))) AS lead",
        )
        .withColumn("start", col("number") * _WINDOWS_PER_BLOCK + col("lead") - 1)
    )


def _as_columns(
    df: DataFrame, prefix: str, exprs: dict[int, Column]
) -> tuple[DataFrame, dict[int, Column]]:
    """Add the expressions as columns, so each is evaluated once however often it is referenced."""
    named_exprs = {f"{prefix}_{i + 1}": expr for i, expr in exprs.items()}
    return df.withColumns(named_exprs), dict(zip(exprs, map(col, named_exprs)))


def _select_new_minimum(prev_gram: Column, *grams: Column) -> Column:
    """Select the leftmost minimum k-gram, or null if the previous window (starting at ``prev_gram``) selected it."""

    def min_hash(*hashes: Column) -> Column:
        return least(*hashes) if len(hashes) > 1 else hashes[0]

    current_min = min_hash(*grams)
    prev_min = min_hash(prev_gram, *grams[:-1])
    offset = coalesce(*(when(gram == current_min, i) for i, gram in enumerate(grams)))
    is_new = (
        (col("start") == 0) | (current_min != prev_min) | (current_min == prev_gram)
    )
    return when(
        is_new,
        struct(
            current_min.alias("fingerprint"), (col("start") + offset).alias("position")
        ),
    )


def _words() -> Column:
    return regexp_extract_all(ascii_lower(coalesce("text", lit(""))), lit(_WORD), 0)


def _gram_hashes(words: Column, gram_words: int) -> Column:
    """Compute the same k-gram hashes as ``winnow``."""
    starts = index_range(size(words) - gram_words + 1)
    return transform(
        starts, lambda i: xxhash64(*(xxhash64(words[i + j]) for j in range(gram_words)))
    )


def _item_windows(
    benchmark: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return each item's distinct windows, with their ``fingerprint`` and the ``offset`` of its k-gram.

    Documents are winnowed once per ``tier`` (window length). To limit the number of tiers, a short item is
    fingerprinted on its longest prefix whose word count is a power of two.
    """

    def sliding_windows(words: Column) -> Column:
        starts = index_range(
            least(size(words), greatest(size(words) - window_words + 1, lit(1)))
        )
        return transform(starts, lambda start: F.slice(words, start + 1, window_words))

    length = size("words")
    tiers = [2**power for power in range(window_words.bit_length())] + [window_words]
    hashes = (
        when(col("tier") == n, _gram_hashes(F.slice("words", 1, n), min(n, gram_words)))
        for n in tiers
    )
    return (
        benchmark.select(
            "item_id", explode(let(_words(), sliding_windows)).alias("words")
        )
        .distinct()
        .withColumn(
            "tier", array_max(F.filter(lit(tiers), lambda tier: tier <= length))
        )
        .withColumn("hashes", coalesce(*hashes))
        .select(
            "item_id",
            array_join("words", " ").alias("window"),
            length.alias("length"),
            "tier",
            array_min("hashes").alias("fingerprint"),
            (array_position("hashes", array_min("hashes")).cast("int") - 1).alias(
                "offset"
            ),
        )
    )


def _find_candidates(
    docs: DataFrame, windows: DataFrame, window_words: int, gram_words: int
) -> DataFrame:
    """Return the candidate document ``span`` and its ``window`` text for each fingerprint match."""
    tiers = sorted({window_words, *windows.agg(collect_set("tier")).first()[0]})
    # A fingerprint has few distinct (offset, length) pairs, no matter how many items share it.
    placements = collect_set(struct("offset", "length")).alias("placements")
    benchmark_index = checkpoint(windows.groupBy("fingerprint").agg(placements))
    doc_fingerprints = winnow(
        docs.select(row_key().alias("row_key"), _words().alias("words")),
        tiers,
        gram_words,
    )
    context_words = F.slice(
        "block", col("lead") + 1, col("position") - col("start") + window_words
    )
    return (
        _prefilter_by_bitmap(doc_fingerprints, benchmark_index)
        .select(
            "row_key",
            "fingerprint",
            "position",
            col("start").alias("first"),
            context_words.alias("words"),
        )
        .join(broadcast_if_small(benchmark_index), "fingerprint")
        .select("*", inline("placements"))
        .withColumn("start", col("position") - col("offset"))
        .filter("start >= first AND start + length <= first + size(words)")
        .selectExpr(
            "row_key",
            "struct(start, start + length AS stop) AS span",
            "array_join(slice(words, start - first + 1, length), ' ') AS window",
        )
    )


def _prefilter_by_bitmap(df: DataFrame, benchmark_index: DataFrame) -> DataFrame:
    """Keep rows whose fingerprint is in ``benchmark_index``, plus a few false positives with the same low bits."""
    slot = F.expr(f"shiftright(fingerprint, 6) & {_BITMAP_ROWS - 1}").alias("slot")
    bit = F.expr("shiftleft(1L, int(fingerprint & 63))")
    bitmap = benchmark_index.groupBy(slot).agg(bit_or(bit).alias("bits"))
    return (
        df.select("*", slot)
        .join(broadcast(bitmap), "slot")
        .filter(bit.bitwiseAND(col("bits")) != 0)
    )


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent spans. With both bounds sorted, a start after the previous stop marks a gap."""

    def merge(bounds: Column) -> Column:
        return arrays_zip(
            F.filter(
                bounds.starts,
                lambda start, i: (i == 0) | (start > get(bounds.stops, i - 1)),
            ),
            F.filter(
                bounds.stops,
                lambda stop, i: coalesce(get(bounds.starts, i + 1) > stop, lit(True)),
            ),
        ).cast("array<struct<start: int, stop: int>>")

    return let(
        struct(
            sort_array(spans.start).alias("starts"),
            sort_array(spans.stop).alias("stops"),
        ),
        merge,
    )
