"""Test boilerplate line removal against a plain Python reference. The pages and URLs defined here are synthetic."""

from collections import Counter

from pyspark.sql.functions import col

from playgauge.llm.boilerplate import (
    drop_boilerplate,
    extract_host,
    extract_visible_text,
)
from playgauge.llm.corpus import read_corpus_table
from playgauge.llm.queries import pages_without_boilerplate
from playgauge.sources.local import local_frame
from tests.llm.corpora import make_dataframe, edge_case_rows
from tests.support import assert_same_rows


def reference_boilerplate_removal(rows, max_share=0.05, min_pages=3):
    pages_per_site = Counter(site for _, _, site in rows)
    pages_per_line = Counter(
        (site, line)
        for _, body, site in rows
        for line in set(map(str.strip, (body or "").split("\n")))
    )
    boilerplate = {
        key
        for key, n in pages_per_line.items()
        if all(key) and n >= min_pages and n / pages_per_site[key[0]] > max_share
    }
    for doc_id, body, site in rows:
        lines = body.split("\n") if body else []
        content_lines = [
            line for line in lines if (site, line.strip()) not in boilerplate
        ]
        yield doc_id, site, body and "\n".join(content_lines), len(lines), len(
            lines
        ) - len(content_lines)


def test_removes_only_lines_above_per_site_frequency_threshold(spark, as_if_large):
    rows = [
        (i, f"own {i}\n\n" + "menu\r\n" * (i < 11) + "at the limit\n" * (i < 10), "big")
        for i in range(40)
    ]
    rows += [
        (50 + i, f" menu\nsmall {i}" if i < 2 else "rare\n" * 9, "small")
        for i in range(3)
    ]
    rows += [
        (0, rows[0][1], "elsewhere"),
        (60, "menu", None),
        (61, "menu", None),
        (62, "menu", None),
    ]
    rows += [(70, "only this", "twins")] * 3 + [
        (*row, "odd") for row in edge_case_rows()
    ]
    docs = make_dataframe(spark, rows, "doc_id long, text string, source string")
    result = drop_boilerplate(docs, col("source"), max_share=0.25, min_pages=3)
    expected = list(reference_boilerplate_removal(rows, 0.25, 3))
    assert (
        expected[0] == (0, "big", "own 0\n\nat the limit\n", 5, 1)
        and (70, "twins", "", 1, 1) in expected
    )
    assert_same_rows(
        result.select("doc_id", "source", "text", "n_lines", "n_lines_removed"),
        expected,
    )
    assert result.columns == [*docs.columns, "n_lines", "n_lines_removed"]


def test_extracts_normalized_host_from_url(spark):
    cases = [
        ("https://WWW.Example.org:8080/a?b=c@d", "example.org"),
        ("http://user:word@sub.example.org./#top", "sub.example.org"),
        ("example.org/path", "example.org"),
        ("http://[::1]:80/", "[::1]"),
        ("file:///folder/page", None),
        ("/only/a/path", None),
        ("", None),
        (None, None),
    ]
    assert_same_rows(
        local_frame(spark, cases, "url string, x string").select(
            "url", extract_host(col("url"))
        ),
        cases,
    )


def test_extracts_visible_text_from_html(spark):
    cases = [
        (
            '<title>T</title><script>s="</p>"</script><!-- <p>no --><P>a <b>b</b>',
            "T\na b",
        ),
        ("1 &lt; 2<br/> &amp;lt;", "1 < 2\n&lt;"),
        ("x < y<style>never closed", "x < y"),
        (None, None),
    ]
    pages = local_frame(spark, cases, "html string, x string")
    assert_same_rows(pages.select("html", extract_visible_text(col("html"))), cases)


def test_matches_reference_on_sample_pages(spark, large_dir):
    pages = read_corpus_table(spark, large_dir, "pages")
    expected = list(
        reference_boilerplate_removal(
            pages.select(
                "page_id", extract_visible_text(col("html")), extract_host(col("url"))
            ).collect()
        )
    )
    assert_same_rows(pages_without_boilerplate(spark, large_dir), expected)
    assert sum(row[-1] > 0 for row in expected) > len(expected) / 3
