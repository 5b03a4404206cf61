import random

import pytest

from rooftop_analytics.llm.queries import URL_RULES
from rooftop_analytics.llm.url_filter import apply_url_rules
from tests.builders import frame
from tests.llm.corpus import with_conflicting_columns

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def run_url_filter(spark, urls, rules, **options) -> list[tuple]:
    result = apply_url_rules(
        frame(spark, PAGES, list(enumerate(urls))),
        frame(spark, RULES, rules),
        **options,
    )
    return [row[2:] for row in sorted(result.collect())]


def test_known_urls_match_expected_rules(spark):
    long_host = "a." * 5000 + "net"
    long_path = "/es/" + "x" * 500_000
    cases = {
        "https://WWW.Example.com/en/a?x=/b#c": (
            "www.example.com",
            "/en/a",
            "www.example.com/en/",
            "allow",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://awww.example.com/en/": (
            "awww.example.com",
            "/en/",
            "example.com/en/",
            "block",
        ),
        "http://notexample.com/en/": ("notexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?to=http://a.net/es/": ("example.com", "", None, "block"),
        "ftp://É.net/fr/\n": ("É.net", "/fr/\n", "net/fr/", "block"),
        "http://a.net:80/es/": ("a.net:80", "/es/", None, "block"),
        f"http://{long_host}{long_path}": (long_host, long_path, "net/es/", "block"),
        "example.com/en/": ("", "", None, "block"),
        "": ("", "", None, "block"),
        None: ("", "", None, "block"),
    }
    assert run_url_filter(spark, cases, URL_RULES, default="block") == list(
        cases.values()
    )


@pytest.mark.parametrize("n_slices", [1, 37])
def test_nested_rules_match_brute_force_across_partitions(
    spark, configure, without_broadcasts, n_slices
):
    configure(
        {
            "spark.sql.shuffle.partitions": n_slices,
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    rng = random.Random(2)

    def make_address(max_labels: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(
            rng.choices(["a", "b", "ab", "a-b", "é"], k=rng.randint(1, max_labels))
        )
        return (
            host,
            ("/" + "".join(rng.choices("xy/!😀", k=max_path_length)))[
                : rng.randint(0, max_path_length)
            ],
        )

    rules = [(*make_address(3, 4), rng.choice(["allow", "block"])) for _ in range(250)]
    addresses = [make_address(4, 6) for _ in range(1500)] + [("a.b", "/x")] * 800
    expected = []
    for host, path in addresses:
        matching_rules = [
            (len(domain + prefix), domain.count("."), verdict, domain + prefix)
            for domain, prefix, verdict in rules
            if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
        ]
        *_, verdict, rule = max(matching_rules, default=("allow", None))
        expected.append((host, path, rule, verdict))
    assert (
        run_url_filter(
            spark, [f"http://{host}{path}" for host, path in addresses], rules
        )
        == expected
    )


def test_bare_hosts_strips_userinfo_ports_and_trailing_dots(spark):
    urls = [
        "http://www.example.com@A.net.:8080/es/",
        "http://a.net:/es/",
        "http://[::1]:80/es/",
    ]
    blocked = ("a.net", "/es/", "net/es/", "block")
    assert run_url_filter(spark, urls, URL_RULES, bare_hosts=True) == [
        blocked,
        blocked,
        ("[::1]", "/es/", None, "allow"),
    ]


def test_handles_conflicting_empty_and_invalid_rules(spark):
    rules = [("A.org", None, "allow"), ("a.org", "", "block"), ("a.org", "", "block")]
    assert run_url_filter(spark, ["x://a.org"], rules) == [
        ("a.org", "", "a.org", "block")
    ]
    assert run_url_filter(spark, ["x://a.org"], []) == [("a.org", "", None, "allow")]
    for rule in (
        (None, "/", "block"),
        ("a.org/x", "/", "block"),
        ("a.org", "/", None),
        ("a.org", "/", "maybe"),
    ):
        with pytest.raises(ValueError, match="needs a plain host"):
            run_url_filter(spark, [], [rule])


def test_handles_edge_cases_and_conflicting_columns(spark):
    pages = with_conflicting_columns(
        frame(spark, PAGES, [(None, "http://a.net/es/")] * 2 + [(1, None)])
    )
    result = apply_url_rules(
        pages,
        frame(spark, RULES, URL_RULES).selectExpr(
            "*", "'mine' AS key", "'mine' AS rule"
        ),
    )
    expected = [
        ("mine", "", "allow"),
        ("mine", "a.net", "block"),
        ("mine", "a.net", "block"),
    ]
    assert sorted(result.select("key", "host", "verdict").collect()) == expected
