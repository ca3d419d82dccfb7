import pytest
from pyspark.sql.functions import col

from reconkit.llm import queries
from reconkit.llm.page_labels import is_junk_page
from reconkit.llm.url_filter import classify_urls, normalise_path
from tests.llm.corpus import documents
from tests.support import (
    LARGE_TABLE_SETTINGS,
    row_multiset,
    make_df,
    collect_rows,
    session_with,
)

pytestmark = pytest.mark.concurrent

# All URLs and pages in this module are synthetic test data.
PAGE_SCHEMA = "page_id long, url string, is_bad boolean"


def run_url_filter(spark, rows: list[tuple], rules=()):
    return classify_urls(documents(spark, rows, PAGE_SCHEMA), col("is_bad"), rules)


def test_longest_matching_rule_takes_precedence(spark):
    cases = {
        "http://A.Example.NET/en/1?x=/": (
            "a.example.net",
            "/en/1",
            "example.net/en/",
            "allow",
        ),
        "http://example.net/EN/1": ("example.net", "/EN/1", "net/", "block"),
        "http://badexample.net/en/": ("badexample.net", "/en/", "net/", "block"),
        "http://example.net?u=http://org/fr/": ("example.net", "", None, "allow"),
        "https://example.com/de/#/x": (
            "example.com",
            "/de/",
            "example.com/de/",
            "block",
        ),
        "https://example.com:80/de/": ("example.com:80", "/de/", None, "allow"),
        "ftp://org/fr/a\nb": ("org", "/fr/a\nb", "org/fr/", "allow"),
        "http://É.planet/": ("É.planet", "/", None, "allow"),
        "x://deep" + "/a" * 50_000: ("deep", "/a" * 50_000, None, "allow"),
        "example.net/en/": ("", "", None, "allow"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    rows = [(None, url, None) for url in cases] * 2
    result_df = run_url_filter(spark, rows, queries.URL_RULES).select(
        "host", "path", "rule", "verdict"
    )
    assert row_multiset(result_df) == row_multiset(list(cases.values()) * 2)


def test_merges_similar_branches_and_blocks_junk_templates(spark):
    sections = {"news": False, "blog": False, "tag": True, "search": True}
    labelled = [
        (f"https://site.test/{section}/{slug}", is_bad)
        for section, is_bad in sections.items()
        for slug in "ghijklmnopqrstuvwxyz"
    ]
    labelled += [(f"https://other.test/tag/{n}", n == 0) for n in range(60)]
    labelled += [(f"https://spam.test/p/{n}", True) for n in range(12)]
    expected = {
        "https://site.test/tag/unseen": ("/{search,+1}/*", "block"),
        "https://site.test/news/unseen": ("/{blog,+1}/*", "allow"),
        "https://other.test/tag/999": ("/*/*", "allow"),
        "https://spam.test/never/seen/before": ("/*/*/*", "block"),
    }
    rows = [(0, *page) for page in labelled] + [(1, url, None) for url in expected]
    rows.append((1, "https://once.test/a", True))
    result_df = run_url_filter(session_with(spark, LARGE_TABLE_SETTINGS), rows).filter(
        "page_id = 1"
    )
    assert row_multiset(result_df.select("template", "verdict")) == row_multiset(
        [*expected.values(), ("/*", "allow")]
    )


@pytest.mark.parametrize("depth", [5, 2000])
def test_distinguishes_sections_at_any_path_depth(spark, depth):
    rows = [
        (0, f"https://site.test{'/a' * depth}/{section}/{slug}", section == "spam")
        for section in ("spam", "news")
        for slug in "ghijklmnopqrstuvwxyz"
    ]
    rows.append((0, "https://site.test/a/a", None))
    expected = [
        ("/*" * depth + "/spam/*", "block"),
        ("/*" * depth + "/news/*", "allow"),
    ] * 20
    result_df = run_url_filter(spark, rows).select("template", "verdict")
    assert row_multiset(result_df) == row_multiset([*expected, ("/*/*", "allow")])


def test_branch_splits_again_at_deeper_path_segment(spark):
    sections = {
        "/docs/a/b/c/d/e/f/ads": ("/docs/*/*/*/*/*/*/*/*", "allow"),
        "/docs/a/b/c/d/e/f/news": ("/docs/*/*/*/*/*/*/*/*", "allow"),
        "/user/a/b/c/d/e/f/ads": ("/user/*/*/*/*/*/*/ads/*", "block"),
        "/user/a/b/c/d/e/f/news": ("/user/*/*/*/*/*/*/news/*", "allow"),
    }
    rows = [
        (0, f"https://site.test{section}/{slug}", verdict == "block")
        for section, (_, verdict) in sections.items()
        for slug in "ghijklmnopqrstuvwxyz"
    ]
    result_df = run_url_filter(spark, rows).select("template", "verdict")
    assert row_multiset(result_df) == row_multiset(list(sections.values()) * 20)


def test_numbers_and_identifiers_become_wildcards(spark):
    paths = {
        "/en/2024/page7.html": "/en/{n}/page{n}.html",
        "/u/123e4567-e89b-12d3-a456-426614174000/edit": "/u/{n}/edit",
        "/decade-faded/": "/decade-faded/",
    }
    paths_df = make_df(spark, [(path,) for path in paths], "path string")
    assert (
        dict(collect_rows(paths_df.select("path", normalise_path(col("path")))))
        == paths
    )


def test_junk_detection_uses_only_visible_text(spark):
    pages = {
        "<p>The sorbets were good.</p><script>casino('</p>')</script><!-- poker -->": False,
        "<p>Best <b>Casino</b> in town": True,
        "<p>WIN!!! $$$ NOW ###</p>": True,
        "<div> &nbsp; </div>": True,
        "<script" * 50_000: True,
        None: None,
    }
    pages_df = make_df(spark, [(html,) for html in pages], "html string")
    assert (
        dict(collect_rows(pages_df.select("html", is_junk_page(col("html"))))) == pages
    )


def test_empty_input_returns_no_rows(spark):
    assert run_url_filter(spark, []).collect() == []


def test_query_classifies_every_page_and_blocks_some_without_matching_rule(
    spark, data_dirs
):
    rows = queries.url_verdicts(spark, data_dirs["medium"]).collect()
    assert (
        len(rows) == spark.read.parquet(f"{data_dirs['medium']}/pages.parquet").count()
    )
    unmatched_verdicts = [row.verdict for row in rows if row.rule is None]
    assert 0 < unmatched_verdicts.count("block") < 0.1 * len(unmatched_verdicts)
