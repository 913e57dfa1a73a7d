"""Remove boilerplate lines that repeat across a site's pages, such as menus, banners and footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count,
    explode,
    lit,
    lower,
    nullif,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from playgauge.llm.corpus import (
    KEY,
    join_results,
    document_key,
    let,
    or_empty,
    store,
    unpack_row,
)
from playgauge.sources.scratch import scratch_scope

MAX_SHARE = 0.05
MIN_PAGES = 3

# HTML elements that start a new line, and the most common HTML entities. The ampersand must be decoded last.
BLOCK_TAGS = (
    "address article aside blockquote body br dd div dl dt figcaption footer form h1 h2 h3 h4 h5 h6 header hr li "
    "main nav ol p pre section table td th title tr ul"
).split()
ENTITIES = {
    "&nbsp;": " ",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&#39;": "'",
    "&#x27;": "'",
    "&copy;": "©",
    "&middot;": "·",
    "&amp;": "&",
}


def drop_boilerplate(
    docs: DataFrame,
    site: Column,
    max_share: float = MAX_SHARE,
    min_pages: int = MIN_PAGES,
) -> DataFrame:
    """Remove lines from ``docs`` that appear on more than ``max_share`` of the pages of their ``site``.

    A line must also appear on at least ``min_pages`` pages, or small sites would lose all their text. Lines are split
    on line feeds, trimmed for comparison and counted once per page. Blank lines are kept.
    Adds ``n_lines`` and ``n_lines_removed``. Counts are aggregated map-side and texts are shuffled by
    document, never by site, so large sites do not cause skew.

    Every row counts as a page, including duplicates. Null or empty texts also count and are left unchanged. Pages
    with a null site keep all their lines. See ``corpus`` for the handling of null ids and other columns.
    """
    line_hashes = transform(_split_lines(col("text")), _line_hash)
    pages = docs.select(
        *document_key(site), site.alias("site"), line_hashes.alias("lines")
    ).where("site IS NOT NULL")
    with scratch_scope(docs.sparkSession) as keep:
        page_counts = store(pages.groupBy("site").agg(count("*").alias("n_pages")))
        page_lines = pages.select(
            "site", explode(array_distinct("lines")).alias("line")
        ).where("line IS NOT NULL")
        frequent_lines = (
            page_lines.groupBy("site", "line").count().where(col("count") >= min_pages)
        )
        boilerplate = frequent_lines.join(page_counts, "site").where(
            col("count") / col("n_pages") > max_share
        )
        numbered_lines = pages.select(
            *KEY, "site", posexplode_outer("lines").alias("line_no", "line")
        )
        matched_lines = numbered_lines.join(
            store(boilerplate.select("site", "line")), ["site", "line"]
        )
        dropped_lines = keep(
            store(
                matched_lines.groupBy(*KEY).agg(collect_set("line_no").alias("dropped"))
            )
        )

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_nos = array_except(sequence(lit(0), size(lines) - 1), "dropped")
        return array_join(
            transform(remaining_line_nos, lambda line_no: lines[line_no]), "\n"
        )

    text = col("row.text")
    return unpack_row(
        join_results(docs, dropped_lines, site),
        text=when(col("dropped").isNull(), text).otherwise(
            let(_split_lines(text), join_remaining_lines)
        ),
        n_lines=when(text != "", size(_split_lines(text))).otherwise(0).cast("long"),
        n_lines_removed=zeroifnull(array_size("dropped")).cast("long"),
    )


def extract_host(url: Column) -> Column:
    """Return a URL's lowercase host without user info, port, trailing dot or leading ``www.``, or null if absent."""
    pattern = r"^\s*(?:[a-z][a-z0-9+.-]*://|//)?+(?:[^/?#@]*@)?(?:www\.)?(\[[^\]]*\]|[^/?#:\s]*[^/?#:\s.])"
    return nullif(regexp_extract(lower(url), pattern, 1), lit(""))


def extract_visible_text(html: Column) -> Column:
    """Extract text from HTML, one line per block element, stripping tags, comments, scripts and styles."""
    hidden_pattern = r"<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1\s*>|\z))"
    text = regexp_replace(html, f"(?is){hidden_pattern}", "")
    text = regexp_replace(text, rf"(?i)</?(?:{'|'.join(BLOCK_TAGS)})\b[^<>]*>", "\n")
    text = regexp_replace(text, r"<[/!?a-zA-Z][^<>]*>", "")
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return btrim(regexp_replace(text, r"\n\s+", "\n"), lit(" \n"))


def _split_lines(text: Column) -> Column:
    return split(or_empty(text), "\n")


def _line_hash(line: Column) -> Column:
    return let(
        btrim(line, lit(" \t\r\f\v\u00a0")),
        lambda trimmed: when(trimmed != "", xxhash64(trimmed)),
    )
