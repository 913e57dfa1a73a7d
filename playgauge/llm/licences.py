"""Detect licence texts and notices by the Dice coefficient of word bigrams, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    concat,
    count_distinct,
    exists,
    explode,
    explode_outer,
    flatten,
    least,
    lit,
    lower,
    posexplode,
    posexplode_outer,
    regexp_extract,
    regexp_replace,
    replace,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from playgauge.llm.corpus import (
    KEY,
    document_key,
    join_large_table,
    let,
    literal_table,
    store,
    select_texts,
)
from playgauge.llm.licence_templates import TEMPLATES

MIN_DICE = 0.8
# Template size is capped because the bigrams are broadcast. The full SPDX list is well below this limit.
MAX_TEMPLATE_CHARACTERS = 16_000_000

# A dated copyright statement, up to the end of its sentence or line. The holder and year are not licence text.
_COPYRIGHT = r"(?:copyright|©|\(c\))[ (c)©]{0,8}\d{4}[^.\n]{0,80}"
_SENTENCE_END = r"[.!?][\"'”’)\]]*(?=[\s\h])|[。！？]"


def scan_licences(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    min_dice: float = MIN_DICE,
) -> DataFrame:
    """Return each row's ``doc_id``, best-matching ``licence`` and its ``dice`` score, and all ``licences``, sorted.

    ``templates`` are (licence name, text) pairs. After lower-casing and removing punctuation and copyright
    statements, they are compared with these segments: the whole text, each paragraph, line and sentence, and each
    consecutive run of them short enough to match a template. A segment is assigned its best template's licence if
    ``2 |A ∩ B| / (|A| + |B|)`` over the sets of word bigrams is at least ``min_dice``, unless it overlaps a better
    accepted match. A text is segmented only if it shares enough bigrams with some template.

    Ties are broken by longer template, then by name. If nothing matches, as for null or empty text, ``licence``
    and ``dice`` are null and the list is empty. Texts are never truncated and other columns are ignored. See
    ``corpus`` for the handling of null ids and duplicate rows.
    """
    if not 0 < min_dice <= 1:
        raise ValueError("min_dice must be above 0 and at most 1.")
    if sum(len(text) for _, text in templates) > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The templates may hold {MAX_TEMPLATE_CHARACTERS} characters in all."
        )
    template_rows = [
        dict(template=i, licence=licence, wording=text)
        for i, (licence, text) in enumerate(templates)
    ]
    templates_df = literal_table(
        docs.sparkSession, template_rows, "template int, licence string, wording string"
    )
    templates_df = templates_df.select(
        "template", "licence", _split_words(_normalise("wording")).alias("part")
    )
    bigram_index = _explode_bigrams(
        templates_df.withColumn("template_words", size("part")), "template_size"
    )

    segments = _split_parts(
        _filter_candidate_texts(select_texts(docs), bigram_index, min_dice)
    )
    total_size = col("size") + col("template_size")
    candidates = (
        _explode_bigrams(segments, "size")
        .join(broadcast(bigram_index), "bigram")
        .where(2 * least("size", "template_size") / total_size >= min_dice)
    )
    pairs = candidates.groupBy(
        *KEY, "start", "end", "size", "template", "template_size", "licence"
    )
    matches = pairs.agg(
        (2 * count_distinct("bigram") / total_size).alias("dice")
    ).where(col("dice") >= min_dice)

    sort_key = struct(
        -col("dice"), -col("template_size"), "licence", "dice", "start", "end"
    )
    best_per_segment = matches.groupBy(*KEY, "start", "end").agg(
        F.min(sort_key).alias("best")
    )
    licences = _non_overlapping_licences(sort_array(collect_list("best")))
    doc_licences = best_per_segment.groupBy(*KEY).agg(
        F.min("best").alias("best"), licences.alias("licences")
    )
    return join_large_table(
        docs.select("doc_id", *document_key()), doc_licences, KEY, "left"
    ).select(
        "doc_id",
        "best.licence",
        "best.dice",
        sort_array(coalesce("licences", array())).alias("licences"),
    )


def read_templates(spark: SparkSession, folder: str) -> list[tuple[str, str]]:
    """Read templates for ``scan_licences`` from a folder of UTF-8 ``<licence>.txt`` files, such as the SPDX list.

    The total size is validated before any content is read. Other files are ignored.
    """
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter="*.txt", recursiveFileLookup=True
    )
    (n_bytes,) = files.agg(F.sum("length")).first()
    if not n_bytes or n_bytes > MAX_TEMPLATE_CHARACTERS:
        raise ValueError(
            f"The .txt files in {folder} must hold 1 to {MAX_TEMPLATE_CHARACTERS} bytes in all."
        )
    templates_df = files.select(
        regexp_extract("path", r"([^/]*)\.txt$", 1), col("content").cast("string")
    )
    return sorted(map(tuple, templates_df.collect()))


def _normalise(text: str) -> Column:
    """Normalise text to lower-case words separated by spaces, tabs and newlines. Tabs mark sentence boundaries."""
    lowered = replace(lower(text), lit("licence"), lit("license"))
    delimited = regexp_replace(
        regexp_replace(lowered, _COPYRIGHT, ""), _SENTENCE_END, "\t"
    )
    return regexp_replace(delimited, r"[^a-z \t\n\p{L}\p{N}]+", " ")


def _split_words(text: Column) -> Column:
    space_delimited = replace(replace(text, lit("\n"), lit(" ")), lit("\t"), lit(" "))
    return array_remove(split(space_delimited, " "), "")


def _filter_candidate_texts(
    texts: DataFrame, bigram_index: DataFrame, min_dice: float
) -> DataFrame:
    """Keep documents that share enough bigrams with a template, adding ``reach``, the segment word limit."""
    min_overlap = min_dice / (2 - min_dice)
    bigrams = _explode_bigrams(
        texts.select(*KEY, _split_words(_normalise("text")).alias("part")), "size"
    )
    pairs = bigrams.join(broadcast(bigram_index), "bigram").groupBy(
        *KEY, "template", "template_size", "template_words"
    )
    candidates = pairs.count().where(
        col("count") >= col("template_size") * min_overlap - 1e-9
    )
    word_limits = store(
        candidates.groupBy(*KEY).agg(
            ceil(F.max("template_words") / min_overlap).alias("reach")
        )
    )
    return texts.join(word_limits, KEY).dropDuplicates(KEY)


def _split_parts(texts: DataFrame) -> DataFrame:
    """Split texts into segments, each with its words in ``part`` and its ``start`` and ``end`` word offsets."""

    def split_by_level(text: Column) -> Column:
        return array(
            *[split(text, separator) for separator in ("[\t\n]", "\n", "\n[ \t]*\n")],
            array(text),
        )

    levels = texts.select(
        *KEY,
        "reach",
        posexplode_outer(let(_normalise("text"), split_by_level)).alias(
            "way", "pieces"
        ),
    )
    pieces = levels.select(
        *KEY,
        "reach",
        "way",
        posexplode(transform("pieces", _split_words)).alias("number", "part"),
    )
    by_level = Window.partitionBy(*KEY, "way")
    with_offsets = pieces.where("size(part) > 0").withColumn(
        "end", F.sum(size("part")).over(by_level.orderBy("number"))
    )

    # Runs at the finest split level already cover all runs of lines and paragraphs.
    is_finest = col("way") == 0
    lookahead = by_level.orderBy(col("end") / col("reach")).rangeBetween(0, 1)
    run = when(
        is_finest, collect_list(when(is_finest, col("part"))).over(lookahead)
    ).otherwise(array("part"))
    runs = with_offsets.select(
        *KEY, (col("end") - size("part")).alias("start"), run.alias("run")
    )
    prefixes = runs.withColumn("n_pieces", explode(sequence(lit(1), size("run"))))
    segments = prefixes.select(
        *KEY, "start", flatten(F.slice("run", 1, col("n_pieces"))).alias("part")
    )
    return segments.withColumn("end", col("start") + size("part"))


def _non_overlapping_licences(ranked_matches: Column) -> Column:
    """Greedily select non-overlapping matches from an array sorted best first, and return their distinct licences."""

    def append_if_disjoint(acc: Column, match: Column) -> Column:
        overlaps = exists(
            acc,
            lambda other: (other["start"] < match["end"])
            & (match["start"] < other["end"]),
        )
        return when(overlaps, acc).otherwise(concat(acc, array(match)))

    return array_distinct(
        aggregate(ranked_matches, F.slice(ranked_matches, 1, 1), append_if_disjoint)[
            "licence"
        ]
    )


def _explode_bigrams(segments: DataFrame, size_col: str) -> DataFrame:
    """Explode the words in ``part`` into one row per distinct ``bigram``, with the bigram count in ``size_col``."""

    def hash_bigrams(words: Column) -> Column:
        next_words = F.slice(words, 2, size(words))
        return array_distinct(
            transform(next_words, lambda word, i: xxhash64(words[i], word))
        )

    with_bigrams = segments.withColumn(
        "part", let(col("part"), hash_bigrams)
    ).withColumn(size_col, size("part"))
    # With an inner explode, the optimizer would add a filter that computes the bigrams a second time.
    return with_bigrams.withColumn("bigram", explode_outer("part")).drop("part")
