"""URL filtering with pattern-based allow and block rules.

A pattern is a host and a path prefix, such as ``example.org/en/``. It matches URLs on that host or its subdomains
whose path starts with the prefix. In both parts ``*`` matches any characters, and ``^`` matches the boundary of a
*token*, a run of ASCII letters and digits. For example, ``*^casino^*`` matches every host containing that token.

Each rule is indexed by its rarest literal token among the URLs. URLs are joined to this inverted index on their
tokens, and only the candidate rules' regexes are evaluated, so the cost per URL barely grows with the rule count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    coalesce,
    col,
    concat,
    explode,
    explode_outer,
    length,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    struct,
    substring_index,
    when,
)

from flowsieve.arguments import InputError, require_one_of
from flowsieve.llm.broadcasts import broadcast_if_small
from flowsieve.llm.columns import ascii_lower, unique_column_name
from flowsieve.sources.scratch import checkpoint

VERDICTS = ("allow", "block")

_TOKEN = "[A-Za-z0-9]+"

# A pattern token that is a whole token in every matching URL: not next to a wildcard or at the end of the path prefix.
_LITERAL_TOKEN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?=[^*])"
_TOKEN_BOUNDARY = "(?:(?<![A-Za-z0-9])|(?![A-Za-z0-9]))"

# Sentinel token added to every URL. It is the join key for rules with no literal token.
_ANY_TOKEN = ""


def filter_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each row's ``url``, the best matching ``rule`` pattern and the ``verdict``.

    ``rules`` has ``pattern``, ``verdict`` and optional ``priority`` columns. Precedence goes to the highest priority
    (null is 0), then the longest pattern, then block over allow. If no rule matches, the rule is null and the verdict
    is ``default``. A URL that is null or lacks ``://`` has an empty host and path and matches no rule. Rules without
    a pattern are ignored, and duplicate rules count once.
    """
    require_one_of(VERDICTS, default=default)
    host, path = (
        coalesce(regexp_extract("url", "://([^/?#]*)([^?#]*)", group), lit(""))
        for group in (1, 2)
    )
    address_col = unique_column_name(pages, "_address")
    best_rule_col = unique_column_name(pages, "_winner")
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path}).withColumn(
        address_col, concat("host", "path")
    )
    # Deduplicate addresses so each is evaluated once, however many pages share it.
    addresses = checkpoint(
        parsed.select(col(address_col).alias("address"))
        .filter("address != ''")
        .distinct()
    )
    tokens = array_append(
        array_distinct(regexp_extract_all("address", lit(_TOKEN), 0)), _ANY_TOKEN
    )
    address_tokens = addresses.select("address", explode(tokens).alias("token"))
    best_rules = (
        address_tokens.join(index_rules(rules, address_tokens), "token")
        .filter(regexp_like("address", "regex"))
        .groupBy(col("address").alias(address_col))
        .agg(F.max("rule").alias(best_rule_col))
    )
    verdict = coalesce(col(best_rule_col).verdict, lit(default))
    joined = parsed.join(best_rules, address_col, "left")
    return joined.withColumns(
        {"rule": col(best_rule_col).pattern, "verdict": verdict}
    ).drop(address_col, best_rule_col)


def index_rules(rules: DataFrame, address_tokens: DataFrame) -> DataFrame:
    """Index each ``rule`` and its ``regex`` by the rule's least frequent literal ``token`` in ``address_tokens``."""
    rules = rules.filter(col("pattern") != "")
    invalid = rules.filter(
        col("verdict").isNull() | ~col("verdict").isin(*VERDICTS)
    ).first()
    if invalid:
        raise InputError(
            f"the verdict of rule {invalid.pattern!r} must be allow or block, not {invalid.verdict!r}"
        )
    priority = coalesce("priority", lit(0)) if "priority" in rules.columns else lit(0)
    host = ascii_lower(substring_index("pattern", "/", 1))
    path = regexp_extract("pattern", "(?s)/.*", 0)
    normalized_pattern = concat(host, when(path == "", "/").otherwise(path))
    rule_tokens = rules.select(
        struct(
            priority.alias("priority"),
            length("pattern").alias("length"),
            "verdict",
            "pattern",
        ).alias("rule"),
        _build_rule_regex(host, path).alias("regex"),
        explode_outer(
            regexp_extract_all(normalized_pattern, lit(_LITERAL_TOKEN), 0)
        ).alias("token"),
    ).fillna(_ANY_TOKEN, "token")
    sort_key = struct(coalesce("count", lit(0)), -length("token"), "token")
    with_counts = rule_tokens.join(
        address_tokens.groupBy("token").count(), "token", "left"
    )
    index = with_counts.groupBy("rule", "regex").agg(
        min_by("token", sort_key).alias("token")
    )
    return broadcast_if_small(checkpoint(index))


def _build_rule_regex(host: Column, path: Column) -> Column:
    def to_regex(part: Column, wildcard: str) -> Column:
        escaped = regexp_replace(part, r"[\p{Punct}&&[^*^]]", r"\\$0")
        return replace(
            replace(escaped, lit("^"), lit(_TOKEN_BOUNDARY)), lit("*"), lit(wildcard)
        )

    return concat(
        lit(r"(?s)\A(?:[^/]*\.)?"),
        to_regex(host, "[^/]*"),
        lit("(?![^/])"),
        to_regex(path, ".*"),
    )
