"""Check explicit rules against handwritten cases and mined rules against brute-force counts. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

from tests.llm.corpora import documents, with_conflicting_columns
from tests.support import assert_rows_equal, get_physical_plan
from tidymill.llm import queries, url_filter

PAGES = "page_id long, url string"
LABELLED = "url string, verdict string"


def test_longest_matching_explicit_rule_takes_precedence(spark):
    cases = [
        (
            "http://WWW.Example.com/en/1?x",
            "www.example.com",
            "/en/1",
            "www.example.com/en/",
            "allow",
        ),
        (
            "http://m.example.com/en/#top",
            "m.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        ("http://badexample.com/en/", "badexample.com", "/en/", "com/", "allow"),
        ("http://example.com?to=http://a.net/es/", "example.com", "", None, None),
        ("x://É.NET/es/a\nb", "É.net", "/es/a\nb", "net/es/", "block"),
        ("http://a.net/ES/", "a.net", "/ES/", None, None),
        ("a.net/es/", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = documents(spark, [(i, case[0]) for i, case in enumerate(cases)], PAGES)
    assert_rows_equal(
        url_filter.apply_listed_rules(pages_df, queries.URL_RULES),
        [(i, *case) for i, case in enumerate(cases)],
    )


def test_mined_rules_are_minimal_itemsets_meeting_support_and_confidence(spark):
    rng = random.Random(0)
    baskets = [
        sorted(rng.sample("abcdefghijklmnopqrst", rng.choice([3, 6, 16])))
        for _ in range(300)
    ]
    blocked = [
        {"a", "t"} <= set(basket)
        or {"b", "k", "s"} <= set(basket)
        or rng.random() < 0.1
        for basket in baskets
    ]
    total_counts = Counter()
    blocked_counts = Counter()
    for basket, is_blocked in zip(baskets, blocked):
        subsets = [
            subset for size in (1, 2, 3) for subset in combinations(basket, size)
        ]
        total_counts.update(subsets)
        blocked_counts.update(subsets * is_blocked)
    strong_rules = [
        items
        for items in blocked_counts
        if blocked_counts[items] >= 30
        and blocked_counts[items] >= 0.95 * total_counts[items]
    ]
    minimal_rules = [
        items
        for items in strong_rules
        if not any(set(other) < set(items) for other in strong_rules)
    ]
    assert {("a", "t"), ("b", "k", "s")} <= set(minimal_rules)

    rows = [
        ("http://h/" + "/".join(basket), "block" if is_blocked else "allow")
        for basket, is_blocked in zip(baskets, blocked)
    ]
    mined_rules_df = url_filter.mine_rules(
        documents(spark, rows, LABELLED), min_support=0.1
    )
    expected = [
        (
            [f"path:{token}" for token in rule],
            blocked_counts[rule] / 300,
            blocked_counts[rule] / total_counts[rule],
        )
        for rule in minimal_rules
    ]
    assert_rows_equal(mined_rules_df.drop("token"), expected)


def test_blocked_path_does_not_generalize_to_unlabelled_paths_on_same_domain(spark):
    urls = ["http://a.net/fr/", "http://a.com/fr/", "http://a.com/en/"] * 6 + [
        "http://a.net/en/"
    ] * 20
    pages_df = documents(spark, enumerate([*urls, "http://a.net/old/fr/"]), PAGES)
    labelled_df = url_filter.apply_listed_rules(pages_df, queries.URL_RULES)
    assert_rows_equal(
        url_filter.mine_rules(labelled_df, min_coverage=0).select("items"),
        [(["host:net"],)],
    )

    verdicts_df = url_filter.filter_urls(
        pages_df, queries.URL_RULES, url_filter.mine_rules(labelled_df)
    )
    expected = [
        ("http://a.net/en/", "allow", None),
        ("http://a.net/old/fr/", "block", ["host:net", "path:fr"]),
    ]
    assert_rows_equal(
        verdicts_df.filter("rule IS NULL")
        .select("url", "verdict", "mined_rule")
        .distinct(),
        expected,
    )


def test_handles_edge_cases_and_conflicting_columns(spark, small_limits):
    labelled_rows = [
        ("http://win.org/prize", "block"),
        ("http://win.org/news", "allow"),
        ("http://a.org/prize", "allow"),
    ]
    labelled_rows *= 5
    mined_rules_df = url_filter.mine_rules(
        documents(
            spark, [*labelled_rows, (None, "block"), ("http://a.org", None)], LABELLED
        )
    )
    long_url = "http://win.org/" + "/".join(map(str, range(20_000))) + "/PRIZE"
    cases = [
        (None, long_url, "block"),
        (1, "http://win.org/", "allow"),
        (2, "http://win.com/prize", "allow"),
    ]
    cases += [
        (3, None, "allow"),
        (4, "", "allow"),
        (5, "http://m.win.io/prize", "block"),
    ] * 2
    pages_df = with_conflicting_columns(
        documents(spark, [case[:2] for case in cases], PAGES),
        ["host", "verdict", "tokens"],
    )
    assert_rows_equal(
        url_filter.filter_urls(pages_df, queries.URL_RULES, mined_rules_df).select(
            "page_id", "url", "verdict"
        ),
        cases,
    )


def test_empty_input_returns_no_rows_and_plan_has_no_python_udfs(spark, sample_dir):
    pages_df = documents(spark, [], PAGES)
    assert (
        url_filter.filter_urls(
            pages_df,
            [],
            url_filter.mine_rules(url_filter.apply_listed_rules(pages_df, [])),
        ).collect()
        == []
    )
    assert not any(
        node in get_physical_plan(queries.url_verdicts(spark, sample_dir))
        for node in ("Python", "Arrow")
    )
