import random
from itertools import product
from urllib.parse import urljoin, urlsplit

import pytest

from shelfline.llm.__main__ import main
from shelfline.llm.queries import SITE_RULES, url_verdicts
from shelfline.llm.queries_sql import URL_VERDICTS
from shelfline.llm.url_filter import MAX_STATES, UrlRule, filter_urls, build_site_rules
from tests.comparing import collect_sorted_tuples
from tests.llm import brute_force
from tests.llm.sql import assert_equals_sql

URL_CASES = [
    (None, "", "", None, "allow"),
    ("example.org/es/", "", "", None, "allow"),
    (
        "https://WWW.Example.ORG/es/Ünï?x=/1#y",
        "www.example.org",
        "/es/Ünï",
        "example.org/es/",
        "block",
    ),
    ("https://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("https://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("https://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
    ("https://example.org?/es/", "example.org", "", None, "allow"),
    ("https://example.org:80/es/", "example.org:80", "/es/", None, "allow"),
    ("x://a.net/b.com/de/://org/", "a.net", "/b.com/de/://org/", None, "allow"),
    ("://com/de/\nÉ", "com", "/de/\nÉ", "com/de/", "block"),
    (
        "https://É.casino-win.example.com/fr/",
        "É.casino-win.example.com",
        "/fr/",
        "com/fr/",
        "allow",
    ),
    ("https://free-bets.example.net/", "free-bets.example.net", "/", None, "block"),
    (
        "https://alphabets.example.net/a.bets.b",
        "alphabets.example.net",
        "/a.bets.b",
        None,
        "allow",
    ),
    (
        "https://a.com/de/" + "x" * 20_000,
        "a.com",
        "/de/" + "x" * 20_000,
        "com/de/",
        "block",
    ),
]


def test_parses_host_and_path_and_applies_longest_matching_rule(spark, make, out):
    make(
        "page_id long, url string", *enumerate(case[0] for case in URL_CASES)
    ).write.parquet(f"{out}/pages.parquet")
    verdicts_df = url_verdicts(spark, out)
    assert collect_sorted_tuples(verdicts_df.drop("unwanted_host")) == [
        (page_id, *case[1:]) for page_id, case in enumerate(URL_CASES)
    ]
    assert_equals_sql(verdicts_df, out, URL_VERDICTS)


def test_applies_large_rule_set_and_overwrites_colliding_columns(make):
    rules = build_site_rules(
        *(("allow", f"site{i}.example") for i in range(1000)), ("allow", "a*.example/")
    )
    rules.append(UrlRule("images", "allow", ("*/**.jp?g",)))
    urls = [
        "//m.site999.example",
        "//site7.example/x",
        "//site7.example.net",
        "//ab.example/",
        "//b.example/1/2.jpeg",
    ]
    pages = make(
        "url string, host int, verdict int",
        *((f"https:{url}", 0, 0) for url in urls * 2),
    )
    result_df = filter_urls(pages, rules, default="block")
    assert result_df.columns == ["url", "host", "verdict", "path", "rule"]
    expected_rules = ["site999.example", "site7.example", None, None, "images"]
    expected_rows = [
        (rule, "allow" if rule else "block") for rule in expected_rules * 2
    ]
    assert result_df.select("rule", "verdict").collect() == expected_rows


def test_url_normalization_prevents_rule_bypass(make):
    # The username and password are dummy test values.
    blocked_urls = [
        "//me:pw@Example.org.:443/es/",
        "//%45xample%2eorg/%65%73/",
        "//example.org//en/.././es/x/%2E%2e",
    ]
    allowed_urls = {
        "//example.org": ("example.org", "/"),
        "//example.org@other.net/es/": ("other.net", "/es/"),
        "//[::1]:80/../es/../.well-known": ("[::1]", "/.well-known"),
        "//example.org/es%2F%2565%zz%": ("example.org", "/es%2F%2565%zz%"),
        "example.org/es/": ("", ""),
    }
    pages = make(
        "url string",
        *((f"https:{url}",) for url in (*blocked_urls, *allowed_urls)),
        (None,),
    )
    result_df = filter_urls(
        pages, build_site_rules(("block", "example.org/es/"))
    ).select("host", "path", "verdict")
    allowed_rows = [(*parts, "allow") for parts in (*allowed_urls.values(), ("", ""))]
    assert (
        result_df.collect()
        == [("example.org", "/es/", "block")] * len(blocked_urls) + allowed_rows
    )


def test_dot_segment_resolution_matches_urllib(make):
    paths = [
        "/" + "/".join(segments)
        for depth in range(1, 6)
        for segments in product(("a", "..b", ".", ".."), repeat=depth)
    ]
    resolved_df = filter_urls(
        make("url string", *((f"https://h{path}",) for path in paths)), []
    ).select("path")
    assert resolved_df.collect() == [
        (urlsplit(urljoin("https://h/", path)).path,) for path in paths
    ]


def test_handles_empty_rules_and_empty_input(make):
    assert collect_sorted_tuples(
        filter_urls(make("url string", ("https://a.example/",)), []), "verdict"
    ) == [("allow",)]
    assert (
        filter_urls(make("url string"), build_site_rules(("block", "org/"))).count()
        == 0
    )


def test_sample_pages_match_sql(spark, sample_dir):
    assert_equals_sql(url_verdicts(spark, sample_dir), sample_dir, URL_VERDICTS)


def test_cli_writes_query_result(spark, sample_dir, out):
    main(["url-verdicts", "--data-dir", sample_dir, "--output", out])
    assert_equals_sql(spark.read.parquet(out), sample_dir, URL_VERDICTS)


def test_verdicts_for_random_urls_match_brute_force(spark, make, out):
    rng = random.Random(3)
    verdict_by_site = {rule.name: rule.verdict for rule in SITE_RULES}
    host_parts, path_parts = ["org", "COM", "example.org", ".", "a", "É", ":8"], [
        "/es/",
        "/en/",
        "1",
        "/fr/",
        "/de/",
        *"/?#",
    ]
    prefixes = rng.choices(["https://", "://", "//"], [8, 1, 1], k=3000)
    urls = [
        "".join(
            [
                prefix,
                *rng.choices(host_parts, k=rng.randint(0, 3)),
                *rng.choices(path_parts, k=2),
            ]
        )
        for prefix in prefixes
    ]
    make("page_id long, url string", *enumerate(urls)).write.parquet(
        f"{out}/pages.parquet"
    )
    expected = [brute_force.match_url_rule(url, verdict_by_site) for url in urls]
    assert {rule for _, _, rule in expected} == {None, *verdict_by_site}
    actual = collect_sorted_tuples(
        url_verdicts(spark, out), "page_id", "host", "path", "rule", "verdict"
    )
    assert actual == [
        (page_id, *parts, verdict_by_site.get(parts[2], "allow"))
        for page_id, parts in enumerate(expected)
    ]


@pytest.mark.parametrize("max_states", [1, 300, MAX_STATES])
def test_rules_too_large_to_broadcast_are_applied_in_ordered_batches(
    spark, make, monkeypatch, max_states
):
    verdict_by_site = {f"s{i}.org/": "block" for i in range(20)} | {
        "s3.org/ok/": "allow",
        "org/": "allow",
    }
    urls = [
        None,
        "https://a.com/",
        *(f"http://w.s{i}.org/{path}" for i in range(25) for path in ("", "ok/")),
    ]
    if max_states < MAX_STATES:
        monkeypatch.setattr(spark.sparkContext, "broadcast", None)
    rules = build_site_rules(
        *((verdict, site) for site, verdict in verdict_by_site.items())
    )
    result_df = filter_urls(
        make("page_id long, url string", *enumerate(urls)),
        rules,
        "block",
        max_states=max_states,
    )
    expected_rules = [
        brute_force.match_url_rule(url, verdict_by_site)[2] for url in urls
    ]
    assert set(expected_rules) == {None, *verdict_by_site}
    assert collect_sorted_tuples(result_df, "page_id", "rule", "verdict") == [
        (page_id, rule, verdict_by_site.get(rule, "block"))
        for page_id, rule in enumerate(expected_rules)
    ]
