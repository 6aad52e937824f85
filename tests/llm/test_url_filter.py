import random

import pytest

from bonebed.llm.url_filter import apply_url_rules
from tests.comparing import assert_same_rows
from tests.llm.corpus import assert_clashing_columns_kept, with_clashing_columns

RULES_SCHEMA = "host string, path string, verdict string"
PAGES_SCHEMA = "page_id long, url string"


@pytest.mark.parametrize("prefix_bits", [32, 1])
def test_verdicts_match_brute_force_despite_hash_prefix_collisions(
    spark, as_if_large, prefix_bits
):
    rng = random.Random(18)

    def random_host_and_path(max_labels: int, max_path_length: int) -> tuple[str, str]:
        host = ".".join(rng.choices(["a", "b", "ab"], k=rng.randint(1, max_labels)))
        return host, "/" + "".join(
            rng.choices("x/𠁌", k=rng.randrange(max_path_length))
        )

    rules = [
        (*random_host_and_path(3, 4), rng.choice(["allow", "block"])) for _ in range(40)
    ]
    url_parts = [random_host_and_path(6, 6) for _ in range(500)]
    expected = []
    for host, path in url_parts:
        matching_rules = [
            rule
            for rule in rules
            if f".{host}".endswith(f".{rule[0]}") and path.startswith(rule[1])
        ]
        ranked = [
            (len(rule[0] + rule[1]), rule[2] == "block", rule[0] + rule[1], rule[2])
            for rule in matching_rules
        ]
        expected.append((host, path, *max(ranked, default=(None, "allow"))[-2:]))
    pages = spark.createDataFrame(
        [(None, f"https://{host}{path}?q=/x") for host, path in url_parts], PAGES_SCHEMA
    )
    result = apply_url_rules(
        pages, spark.createDataFrame(rules * 2, RULES_SCHEMA), prefix_bits=prefix_bits
    )
    assert_same_rows(result.select("host", "path", "rule", "verdict"), expected)


def test_handles_edge_case_urls_and_rules(spark):
    rules = [
        ("Site.org", None, "allow"),
        ("org", "/a", "allow"),
        (None, "/", "allow"),
        ("com", "/", None),
    ]
    cases = {
        None: ("", "", None, "block"),
        "site.org/a": ("", "", None, "block"),
        "x://WWW.SITE.org": ("www.site.org", "", "site.org", "allow"),
        "x://É.org/a\nb#://c": ("É.org", "/a\nb", "org/a", "allow"),
        "x://b.org/A": ("b.org", "/A", None, "block"),
        "x://b.org:80/a": ("b.org:80", "/a", None, "block"),
        "x://b.com?/a": ("b.com", "", None, "block"),
        f"x://{'a.' * 9999}org/{'a' * 99_999}": (
            f"{'a.' * 9999}org",
            f"/{'a' * 99_999}",
            "org/a",
            "allow",
        ),
    }
    pages = with_clashing_columns(
        spark.createDataFrame([(1, url) for url in cases] * 2, PAGES_SCHEMA), "rule"
    )
    result = apply_url_rules(
        pages, spark.createDataFrame(rules, RULES_SCHEMA), default="block"
    ).collect()
    assert_same_rows([(row.url, row[-4:]) for row in result], [*cases.items()] * 2)
    assert_clashing_columns_kept(result)


def test_handles_empty_inputs_and_rejects_unknown_verdict(spark):
    pages = spark.createDataFrame([(1, "x://a/")], PAGES_SCHEMA)
    rules = spark.createDataFrame([("a", "/", "block")], RULES_SCHEMA)
    assert apply_url_rules(pages.limit(0), rules).count() == 0
    assert apply_url_rules(pages, rules.limit(0)).first().verdict == "allow"
    with pytest.raises(Exception, match="must be allow or block"):
        apply_url_rules(pages, rules.replace("block", "deny"))
