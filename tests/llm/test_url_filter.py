"""Token-indexed rule lookup gives the same verdicts as evaluating every rule. All URLs are synthetic."""

from __future__ import annotations

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.sql.functions import lit

from nestegg.llm.queries import URL_RULES
from nestegg.llm.url_filter import (
    ALLOW,
    BLOCK,
    MAX_INLINE_BYTES,
    index_rules,
    judge_urls,
    build_rule_table,
)
from tests.llm.brute_force import evaluate_url_rules
from tests.llm.samples import to_multiset, create_df, with_clashing_columns

PAGES_SCHEMA = "page_id bigint, url string"
EXPECTED_BY_URL = {
    "https://a.example.net/de/1": ("a.example.net", "/de/1", "net/", BLOCK),
    "HTTP://WWW.Example.NET/en/?q=/de/#x": (
        "www.example.net",
        "/en/",
        "example.net/en/",
        ALLOW,
    ),
    "http://badexample.net/en/": ("badexample.net", "/en/", "net/", BLOCK),
    "http://example.net/EN/": ("example.net", "/EN/", "net/", BLOCK),
    "http://example.net?/": ("example.net", "", None, ALLOW),
    "http://example.net:80/": ("example.net:80", "/", None, ALLOW),
    "http://net.example.com/de": ("net.example.com", "/de", None, ALLOW),
    "http://É.org/fr/\n?u=http://x.net/": ("É.org", "/fr/\n", "org/fr/", ALLOW),
    "http://x.test/a.net/": ("x.test", "/a.net/", None, ALLOW),
    "://net/" + "x/" * 50_000: ("net", "/" + "x/" * 50_000, "net/", BLOCK),
    "example.net/de/": ("", "", None, ALLOW),
    "": ("", "", None, ALLOW),
    None: ("", "", None, ALLOW),
}


@pytest.fixture(params=[MAX_INLINE_BYTES, 0], ids=["inline", "joined"])
def judge(request):
    return partial(judge_urls, max_inline_bytes=request.param)


def test_example_urls_with_duplicate_rows_and_null_ids(spark, judge):
    pages = create_df(
        spark, PAGES_SCHEMA, [(None, url) for url in [*EXPECTED_BY_URL] * 2]
    )
    verdicts_df = judge(
        with_clashing_columns(pages, "host", "Rule", "token", "best"),
        build_rule_table(spark, URL_RULES),
    )
    expected = Counter(
        {(url, *result, "extra"): 2 for url, result in EXPECTED_BY_URL.items()}
    )
    assert (
        to_multiset(verdicts_df, "url", "host", "path", "rule", "verdict", "token")
        == expected
    )


def test_random_rules_with_wildcards_and_ties_match_brute_force(any_session, judge):
    rng = random.Random(1)

    def generate_host_and_path(*extra_parts: str) -> str:
        host = ".".join(
            rng.choices(["a", "b", "ab", "A-b", *extra_parts], k=rng.randint(1, 3))
        )
        return host + "".join(
            rng.choices(
                ["/", "/a", "/b+", "/(ab)", "B", *extra_parts], k=rng.randint(0, 3)
            )
        )

    rules = [
        (rng.choice([ALLOW, BLOCK]), generate_host_and_path("*")) for _ in range(150)
    ]
    urls = [f"http://{generate_host_and_path()}" for _ in range(500)]
    rules_df = create_df(
        any_session,
        "verdict string, rule string",
        [*rules, (None, "a/"), (BLOCK, None)],
    )
    verdicts_df = judge(create_df(any_session, PAGES_SCHEMA, enumerate(urls)), rules_df)
    assert to_multiset(
        verdicts_df, "url", "host", "path", "rule", "verdict"
    ) == Counter((url, *evaluate_url_rules(url, rules)) for url in urls)


def test_indexes_rule_by_rarest_complete_token(spark):
    tokens_df = create_df(
        spark,
        "token string",
        [[token] for token in "com com com shop shop ads cart".split()],
    )
    rules = ["shop.com/", "shop.com/ads/", "shop.com/cart", "ads*.com/", "*/ads"]
    index_df = index_rules(
        build_rule_table(spark, [(BLOCK, rule) for rule in rules]), tokens_df
    )
    assert dict(index_df.select("rule", "token").collect()) == dict(
        zip(rules, ["shop", "ads", "shop", "com", ""])
    )


def test_handles_empty_pages_or_rules(spark):
    assert (
        judge_urls(
            create_df(spark, PAGES_SCHEMA, []), build_rule_table(spark, URL_RULES)
        ).collect()
        == []
    )
    verdicts_df = judge_urls(
        create_df(spark, PAGES_SCHEMA, [(1, "http://a.net/")]),
        build_rule_table(spark, []),
        default=BLOCK,
    )
    assert to_multiset(verdicts_df, "rule", "verdict") == Counter([(None, BLOCK)])


def test_unknown_verdict_raises_error(spark):
    with pytest.raises(Exception, match="unknown verdict: deny"):
        judge_urls(
            spark.range(1).select(lit("http://a.net/").alias("url")),
            build_rule_table(spark, [("deny", "net/")]),
        )
