"""Small test corpora. All words, duplicates and edits are synthetic."""

from __future__ import annotations

import random
import re

from playgauge.sources.local import local_frame

# Names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = [
    "id",
    "tag",
    "key",
    "row",
    "start",
    "End",
    "node",
    "site",
    "spans",
    "score",
    "ids",
    "passages",
    "a.b",
]


def random_words(seed, n_words: int) -> list[str]:
    rng = random.Random(seed)
    syllables = ["ka", "ro", "mi", "té", "zu", "an", "ße", "po", "ven", "dar"]
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 6))) for _ in range(n_words)
    ]


def text(*parts: list[str]) -> str:
    return " ".join(word for part in parts for word in part)


def apply_random_edits(words: list[str], n_edits: int, seed) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` random substitutions, deletions or insertions."""
    rng, result = random.Random(seed), list(words)
    for _ in range(n_edits):
        index = rng.randrange(len(result))
        result[index : index + 1] = rng.choice(
            [[], [f"x{rng.random()}"[3:]], [result[index], "extra"]]
        )
    return result


def edge_case_rows() -> list[tuple]:
    """Return null and duplicate ids, duplicate rows, and null, empty, wordless, repetitive and very long texts."""
    duplicate_text = text(random_words("twin", 70))
    null_id_text = text(random_words("nameless", 70))
    return [
        (-5, None),
        (-4, ""),
        (-3, " \n\n\t"),
        (-2, "?!"),
        (-1, "one"),
        (9001, duplicate_text),
        (9001, duplicate_text),
        (9001, text(random_words("same id", 70))),
        (None, null_id_text),
        (None, null_id_text),
        (None, duplicate_text),
        (9002, "a" * 3000),
        (9003, "ab " * 900),
        (9004, "\0\0 nul   中文的句子。 😀 é <|endoftext|> ▁\r\n" * 5),
        (2**62, text(random_words("long", 40_000))),
    ]


def make_dataframe(spark, rows, schema: str = "doc_id long, text string"):
    """Build a three-partition DataFrame from ``rows``, with extra columns to test for name collisions."""
    extra_cols = [f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS]
    return local_frame(spark, rows, schema).repartition(3).selectExpr("*", *extra_cols)


def in_corpus_order(docs) -> list[tuple]:
    """Return the distinct (doc_id, text) pairs, sorted by id (nulls last) and then by text hash."""
    distinct_docs = docs.selectExpr("doc_id", "coalesce(text, '') AS text").distinct()
    keyed_rows = distinct_docs.selectExpr(
        "doc_id IS NULL", "doc_id", "xxhash64(text)", "text"
    ).collect()
    return [(doc_id, body) for _, doc_id, _, body in sorted(keyed_rows)]


def split_words(body: str | None) -> list[str]:
    return re.findall(
        r"[\u3040-\u9fff]|[a-z0-9\xc0-\u1fff\u2080-\u2fff\ua000-\U0010ffff]+",
        (body or "").lower(),
    )
