import pytest

from tests.llm.support import by_id, run_duckdb_query, add_conflicting_columns
from tests.support import assert_same_rows
from visitrisk.llm.queries import read_table, url_verdicts
from visitrisk.llm.queries_sql import SITE_VERDICTS
from visitrisk.llm.url_filters import (
    index_rules,
    apply_url_rules,
    compile_pattern_rules,
    create_rule_table,
    compile_site_rules,
)
from visitrisk.sources.literals import create_literal_df

# Synthetic URLs with their expected host, path, site rule and verdict.
URL_CASES = [
    (
        "HTTP://WWW.Example.COM/en/a?x#y",
        "www.example.com",
        "/en/a",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://m.www.example.com/en/",
        "m.www.example.com",
        "/en/",
        "www.example.com/en/",
        "allow",
    ),
    (
        "http://awww.example.com/en/",
        "awww.example.com",
        "/en/",
        "example.com/en/",
        "block",
    ),
    ("http://example.com/EN/", "example.com", "/EN/", "com/", "allow"),
    ("http://example.com/en", "example.com", "/en", "com/", "allow"),
    ("http://notexample.com/en/", "notexample.com", "/en/", "com/", "allow"),
    ("http://example.com?/en/", "example.com", "", None, "allow"),
    ("http://example.com:80/en/", "example.com:80", "/en/", None, "allow"),
    ("http://a.org/?to=http://b.net/es/", "a.org", "/", None, "allow"),
    ("http://a.org/b.net/es/", "a.org", "/b.net/es/", None, "allow"),
    ("://É\n.NET/fr/\n", "É\n.net", "/fr/\n", "net/fr/", "block"),
    ("http://casino.com/", "casino.com", "/", "com/", "allow"),
    ("http://casino.org/", "casino.org", "/", None, "block"),
    (
        "http://net/es/" + "x/" * 50_000,
        "net",
        "/es/" + "x/" * 50_000,
        "net/es/",
        "block",
    ),
    ("example.com/en/", "", "", None, "allow"),
    ("", "", "", None, "allow"),
    (None, "", "", None, "allow"),
]


def pages(spark, rows):
    return create_literal_df(spark, rows, "page_id bigint, url string")


def make_pattern_rules(spark, rows):
    return compile_pattern_rules(create_rule_table(spark, rows, "verdict", "pattern"))


def test_sample_pages_use_longest_matching_site_rule(spark, data_dir):
    verdicts_df = url_verdicts(spark, data_dir)
    site_df = verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "nvl2(rule, verdict, NULL) AS verdict"
    )
    assert_same_rows(
        site_df,
        run_duckdb_query(SITE_VERDICTS, pages=read_table(spark, data_dir, "pages")),
    )
    assert verdicts_df.where(
        "rule IS NULL AND (verdict = 'block') != (pattern IS NOT NULL)"
    ).isEmpty()


def test_parses_and_classifies_edge_case_urls(spark, tmp_path):
    rows = [(page_id, url) for page_id, (url, *_) in enumerate(URL_CASES)]
    add_conflicting_columns(
        pages(spark, [*rows, rows[0], (None, "http://a.com/")])
    ).write.parquet(f"{tmp_path}/pages.parquet")
    actual = sorted(url_verdicts(spark, str(tmp_path)).collect())
    assert [row[1:5] for row in actual] == [case[1:] for case in URL_CASES]


def test_indexed_patterns_match_urls(spark):
    blocked = [
        "^ads^",
        "||track.",
        "banner",
        "/a/*/c^",
        ".EXE|",
        "(x+)",
        "/tie/",
        "",
        None,
    ]
    rules = make_pattern_rules(
        spark,
        [
            *[("block", pattern) for pattern in blocked],
            ("allow", "/ads/own/"),
            ("allow", "/tie/"),
        ],
    )
    cases = {
        "ads.test/": ("^ads^", "block"),
        "a.test/?kind=ADS": ("^ads^", "block"),
        "a.test/roads/": (None, "none"),
        "a.test/ads/own/": ("/ads/own/", "allow"),
        "m.track.test/": ("||track.", "block"),
        "a.test/m.track.html": (None, "none"),
        "a.test/topbanners": ("banner", "block"),
        "a.test/a/b/b/c?d": ("/a/*/c^", "block"),
        "a.test/a/b/cd": (None, "none"),
        "a.test/setup.exe": (".EXE|", "block"),
        "a.test/setup.exe.html": (None, "none"),
        "a.test/(x+)": ("(x+)", "block"),
        "a.test/x": (None, "none"),
        "a.test/tie/": ("/tie/", "block"),
    }
    actual = by_id(
        apply_url_rules(
            pages(spark, enumerate(f"https://{url}" for url in cases)), rules, "none"
        )
    )
    assert {
        url: (actual[i].pattern, actual[i].verdict) for i, url in enumerate(cases)
    } == cases


def test_rules_are_indexed_by_rarest_complete_token(spark):
    site_rules = compile_site_rules(
        create_rule_table(
            spark, [("block", "Shop.com", "/en/par")], "verdict", "host", "path"
        )
    )
    rules = site_rules.union(
        make_pattern_rules(
            spark,
            [("block", "/com/never/"), ("block", "never*/com/"), ("block", "never")],
        )
    )
    tokens = create_literal_df(
        spark,
        [(token,) for token in "com com com shop shop en".split()],
        "token string",
    )
    assert dict(index_rules(rules, tokens).select("rule.text", "token").collect()) == {
        "shop.com/en/par": "en",
        "/com/never/": "never",
        "never*/com/": "com",
        "never": "",
    }


def test_handles_empty_pages_or_rules(spark):
    assert (
        apply_url_rules(
            pages(spark, []), make_pattern_rules(spark, [("block", "x")])
        ).collect()
        == []
    )
    assert (
        apply_url_rules(pages(spark, [(1, "http://x/")]), make_pattern_rules(spark, []))
        .first()
        .verdict
        == "allow"
    )


def test_rejects_unknown_verdict(spark):
    with pytest.raises(Exception, match="Expected allow or block as the verdict of x"):
        make_pattern_rules(spark, [("deny", "x")]).collect()
