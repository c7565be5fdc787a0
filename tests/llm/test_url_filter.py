"""All sites and pages in these tests are synthetic."""

from urllib.parse import urljoin

from pyspark.sql import functions as F

from tallyhouse.checking import load_sql_query
from tallyhouse.llm import queries
from tallyhouse.llm.url_filter import apply_url_rules, create_rule_table
from tallyhouse.llm.urls import normalize_url, extract_aliases, resolve_url
from tests.llm.samples import run_duckdb_query, with_conflicting_columns
from tests.support import assert_same_rows, collect_rows

PAGE_SCHEMA = "page_id bigint, url string, html string"


def make_canonical_link(target: str) -> str:
    return f'<link rel="canonical" href="{target}">'


def test_longest_matching_rule_takes_precedence(spark, frame):
    cases = [
        (
            "http://A.Example.ORG/es/x?q",
            "a.example.org",
            "/es/x",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/17#f",
            "example.org",
            "/en/17",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://badexample.org/es/", "badexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("x://com/de/://org/", "com", "/de/://org/", "com/de/", "block"),
        ("http://É.com:80/de/", "É.com:80", "/de/", None, "allow"),
        ("example.org/es/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = with_conflicting_columns(
        frame(PAGE_SCHEMA, [(None, url, None) for url, *_ in cases])
    )
    actual = apply_url_rules(pages, create_rule_table(spark, queries.URL_RULES))
    assert_same_rows(
        collect_rows(actual, "host", "path", "rule", "verdict"), [c[1:] for c in cases]
    )


def test_blocks_propagate_to_aliases_unless_allow_rule_takes_precedence(frame):
    rules = frame(
        "verdict string, host string, path string",
        [
            ("block", "Bad.test", None),
            ("allow", "good.test", "/"),
            ("block", "good.test", "/"),
        ]
        + [("block", None, "/"), ("block", "", ""), (None, "test", "/")],
    )
    refresh_html = (
        "<p>" * 200_000 + '<meta http-equiv=refresh content="0; url=//hop.test/1">'
    )
    cases = [
        (
            "http://a.test/",
            make_canonical_link("https://bad.test#top"),
            "block",
            "bad.test",
        ),
        ("http://a.test/x/y", make_canonical_link(".."), "block", "bad.test"),
        ("http://b.test/", refresh_html, "block", "bad.test"),
        (
            "http://bad.test/moved",
            make_canonical_link("http://c.test/new"),
            "block",
            None,
        ),
        ("https://C.test/new", None, "block", "bad.test"),
        ("http://c.test/new?page=2", "", "allow", None),
        (
            "http://good.test/",
            make_canonical_link("http://bad.test/mirror"),
            "allow",
            None,
        ),
        (
            "http://bad.test/mirror",
            make_canonical_link("http://d.test/"),
            "block",
            None,
        ),
        ("http://d.test/", make_canonical_link("//good.test"), "block", "bad.test"),
        ("http://e.test/", make_canonical_link("//good.test"), "allow", None),
        (None, make_canonical_link("http://bad.test/"), "allow", None),
    ]
    redirect_chain = [(f"http://hop.test/{n}", f"{n + 1}") for n in range(1, 30)]
    redirect_chain.append(("http://hop.test/30", "//bad.test/z"))
    redirects = frame("url string, location string", redirect_chain)
    pages = frame(PAGE_SCHEMA, [(n, *case[:2]) for n, case in enumerate(cases)])
    actual = collect_rows(
        apply_url_rules(pages, rules, redirects), "page_id", "verdict", "blocked_by"
    )
    assert sorted(actual) == [(n, *case[2:]) for n, case in enumerate(cases)]


def test_extracts_aliases_only_from_valid_canonical_and_refresh_tags(frame):
    cases = [
        ("<LINK HREF='/a?x=1&amp;y' REL='nofollow Canonical'/>", ["/a?x=1&y"]),
        ("<link\nrel=canonical href=/b>" + make_canonical_link(" /b "), ["/b"]),
        ("""<meta content="5;URL='/c'" http-equiv="Refresh">""", ["/c"]),
        (
            '<meta http-equiv="refresh" content="5"><link rel="stylesheet" href="canonical">',
            [],
        ),
        (
            f"<!-- {make_canonical_link('/d')} --><script>'{make_canonical_link('/e')}'</script>",
            [],
        ),
        ("<!--" * 50_000, []),
    ]
    pages = frame("html string", [case[:1] for case in cases])
    assert collect_rows(pages.select(extract_aliases(F.col("html")))) == [
        case[1:] for case in cases
    ]


def test_relative_url_resolution_matches_urljoin(frame):
    targets = "g ./g/ /g //g/h ?y g?y/../x#s #s . .. ../../../g a/../b".split()
    bases = ["http://a/b/c/d?q", "http://a"]
    rows = [
        (base, target, urljoin(base, target)) for base in bases for target in targets
    ]
    df = frame(
        "url string, target string, joined string",
        [*rows, (bases[0], "mailto:x", None)],
    )
    resolved_url = normalize_url(resolve_url(F.col("url"), F.col("target")))
    for target, actual, expected in collect_rows(
        df.select("target", resolved_url, normalize_url(df.joined))
    ):
        assert actual == expected, target


def test_page_rules_match_sql_on_sample_data(spark, medium_dir):
    actual = collect_rows(
        queries.url_verdicts(spark, medium_dir), "page_id", "host", "path", "rule"
    )
    assert_same_rows(actual, run_duckdb_query(load_sql_query("page_rules"), medium_dir))


def test_empty_pages_and_rules_return_no_rows(spark, frame):
    assert (
        apply_url_rules(frame(PAGE_SCHEMA, []), create_rule_table(spark, [])).count()
        == 0
    )
