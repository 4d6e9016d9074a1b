import random
import re

import pytest

from flowsieve.arguments import InputError
from flowsieve.llm import queries
from flowsieve.llm.broadcasts import BROADCAST_BYTES_SETTING
from flowsieve.llm.url_filter import filter_urls, index_rules
from flowsieve.sources.local import create_small_dataframe
from tests.llm.corpus import (
    ascii_lower,
    assert_conflicting_columns_preserved,
    sort_rows,
    read_table_rows,
    with_conflicting_columns,
)
from tests.support import collect_sorted_tuples


def make_rules_df(spark, rules):
    return create_small_dataframe(spark, rules, "pattern string, verdict string")


def parse_host_and_path(url):
    match = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    return (ascii_lower(match[1]), match[2]) if match else ("", "")


def matches_pattern(pattern, host, path):
    def to_regex(part):
        return ".*".join(
            r"(?:(?<!\w)|(?!\w))".join(map(re.escape, segment.split("^")))
            for segment in part.split("*")
        )

    host_pattern, slash, path_pattern = pattern.partition("/")
    domains = [
        host.split(".", n_dropped_labels)[-1]
        for n_dropped_labels in range(host.count(".") + 1)
    ]
    return any(
        re.fullmatch(to_regex(host_pattern), domain) for domain in domains
    ) and re.match(to_regex(slash + path_pattern), path)


def reference_url_filter(url, rules):
    matching_rules = [
        (len(pattern), verdict, pattern)
        for pattern, verdict in rules
        if matches_pattern(pattern, *parse_host_and_path(url))
    ]
    _, verdict, pattern = max(matching_rules, default=(0, "allow", None))
    return (*parse_host_and_path(url), pattern, verdict)


def test_filters_domains_subdomains_and_edge_case_urls(spark):
    # These URLs are synthetic test data.
    expected = [
        (
            "HTTP://WWW.Example.ORG/en/12?x=/es/",
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/EN/1", "example.org", "/EN/1", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org", "example.org", "", None, "block"),
        ("http://example.org:80/es/", "example.org:80", "/es/", None, "block"),
        ("x://a.net/com/de/#://b.com/de/", "a.net", "/com/de/", None, "block"),
        (
            "://É.com/fr/\n" + "x" * 100_000,
            "É.com",
            "/fr/\n" + "x" * 100_000,
            "com/fr/",
            "allow",
        ),
        ("example.org/es/", "", "", None, "block"),
        ("", "", "", None, "block"),
        (None, "", "", None, "block"),
    ] * 2
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, [row[:1] for row in expected], "url string"),
        "host",
        "rule",
        "token",
    )
    rules_df = make_rules_df(
        spark, [*queries.SITE_RULES.items(), ("org/", "allow"), (None, None)]
    )
    results = filter_urls(pages_df, rules_df, default="block").collect()
    actual = [(row.url, row.host, row.path, row.rule, row.verdict) for row in results]
    assert sort_rows(actual) == sort_rows(expected)
    assert_conflicting_columns_preserved(results)


def test_indexed_rule_lookup_matches_reference(spark, setting):
    setting(BROADCAST_BYTES_SETTING, "0")
    rng = random.Random(1)

    def generate_string(fragments, max_fragments):
        return "".join(rng.choices(fragments, k=rng.randint(1, max_fragments)))

    urls = [
        f"s://{generate_string(['a', 'ab', 'b', '.', '-'], 5)}/{generate_string(['a', 'b', '1', '/', '+'], 4)}"
        for _ in range(1500)
    ]
    patterns = [
        f"{generate_string(['a', 'ab', 'b', '.', '*', '^'], 4)}{rng.choice(['', '/', '/' + generate_string(list('ab1/+*^'), 3)])}"
        for _ in range(120)
    ]
    rules = [(pattern, rng.choice(["allow", "block"])) for pattern in patterns]
    verdicts_df = filter_urls(
        create_small_dataframe(spark, zip(urls), "url string"),
        make_rules_df(spark, rules),
    )
    assert sort_rows(verdicts_df.collect()) == sort_rows(
        (url, *reference_url_filter(url, rules)) for url in urls
    )


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_small_dataframe(
        spark, zip(["org"] * 3 + ["example"] * 2 + ["en"]), "token string"
    )
    rules_df = make_rules_df(
        spark,
        [("example.org/en/1", "block"), ("example.org/", "block"), ("ads*/", "block")],
    )
    indexed_rules = collect_sorted_tuples(
        index_rules(rules_df, tokens_df), "rule.pattern", "token"
    )
    assert indexed_rules == [
        ("ads*/", ""),
        ("example.org/", "example"),
        ("example.org/en/1", "en"),
    ]


def test_accepts_empty_tables_and_rejects_rule_with_null_verdict(spark):
    pages_df = create_small_dataframe(spark, [], "url string")
    assert filter_urls(pages_df, make_rules_df(spark, [])).isEmpty()
    with pytest.raises(InputError, match="org/"):
        filter_urls(pages_df, make_rules_df(spark, [("org/", None)]))


def test_url_verdicts_match_reference_on_crawl(spark, shared_data):
    results_by_id = {
        row.page_id: row for row in queries.url_verdicts(spark, shared_data).collect()
    }
    for page_id, url in read_table_rows(shared_data, "pages", "page_id", "url"):
        host, path, rule, verdict = reference_url_filter(
            url, queries.SITE_RULES.items()
        )
        if rule is None:
            *_, verdict = reference_url_filter(
                url, [(pattern, "block") for pattern in queries.BLOCKED_KEYWORDS]
            )
        assert results_by_id.pop(page_id)[1:5] == (host, path, rule, verdict)
    assert not results_by_id
