"""Score toxicity with a weighted lexicon, and fit the lexicon from labelled documents."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    broadcast,
    col,
    concat,
    count_if,
    desc,
    exp,
    explode,
    explode_outer,
    greatest,
    left,
    length,
    lit,
    min_by,
    split,
    sqrt,
    struct,
    when,
    xxhash64,
)

from playgauge.llm.arrays import ngram_hashes, rebatch_by_size
from playgauge.llm.corpus import KEY, document_key, or_empty, store, unpack_row
from playgauge.llm.lexicon import STEM, Matcher, fold
from playgauge.llm.words import word_hashes
from playgauge.sources.scratch import scratch_scope

THRESHOLD = 0.7
# Smoothing term added to the word count, so that a single match cannot dominate the score of a short text.
PADDING_WORDS = 100

MAX_EXAMPLES = 30_000
MAX_ENTRIES = 20_000
STEM_LENGTHS = range(3, 9)
# Priors: one in this many terms is toxic, and this fraction of a toxic term's occurrences is in toxic texts.
TERMS_PER_TOXIC_TERM = 2_000
TOXIC_TERM_PRECISION = 0.9
# Examples that share COPY_OVERLAP of their SKETCH_SIZE smallest shingle hashes are treated as near-duplicates.
SKETCH_SIZE, COPY_OVERLAP, SHINGLE_WORDS = 8, 3, 5

# Allowlist of harmless phrases that contain a word which is an insult on its own.
EXCEPTIONS = (
    "clown fish",
    "dumb waiter",
    "garbage collection",
    "idiot proof",
    "jerk chicken",
    "loser bracket",
    "pathetic fallacy",
    "soap scum",
    "take out the trash",
    "trash bin",
    "trash can",
)


@dataclass(frozen=True)
class ToxicityModel:
    """A weighted lexicon and a logistic calibration that maps the square root of match weight per word to a score.

    ``weights`` maps words, phrases and stems (``idiot*``) to a weight from 0 to 1. The default calibration suits a
    hand-written lexicon: it reaches the threshold at about one full-weight match per 140 words.
    """

    weights: Mapping[str, float]
    exceptions: Sequence[str] = EXCEPTIONS
    intercept: float = -5.0
    slope: float = 70.0


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score`` (0 to 1), ``n_matches`` and ``n_words`` to ``docs``, computed over the full ``text``.

    Rows are scored independently, without a shuffle. Null or empty text is scored as having no matches.
    Duplicates are kept, and other columns pass through unless an output column has the same name.
    """
    matches_df = _with_lexicon_matches(docs, model)
    return unpack_row(
        matches_df,
        score=_score(model),
        n_matches=col("found.n_matches"),
        n_words=col("found.n_words"),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, unchanged."""
    return unpack_row(
        _with_lexicon_matches(docs, model).where(_score(model) < threshold)
    )


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    exceptions: Sequence[str] = EXCEPTIONS,
) -> ToxicityModel:
    """Fit a model to the texts in ``docs`` and the 0/1 labels in ``labels.toxic``, joined on ``doc_id``.

    Training uses at most ``max_examples`` labelled ids, sampled by hash. Near-duplicates are removed; otherwise
    every rare word in a heavily duplicated toxic text would look toxic. The lexicon is built from the
    ``MAX_ENTRIES`` words and stems most significantly associated with toxic texts.

    Null labels and ids are skipped. An id with conflicting labels is toxic, and only an id's first text is used.
    If either class is missing, the lexicon is empty and no text reaches the threshold.
    """
    valid_labels = labels.where(col("doc_id").isNotNull() & col("toxic").isin(0, 1))
    labels_by_id = valid_labels.groupBy(col("doc_id").cast("long").alias("id")).agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    with scratch_scope(docs.sparkSession):
        sampled = labels_by_id.orderBy(xxhash64("id"), "id").limit(max_examples)
        labelled = docs.select(*document_key(), or_empty("text").alias("text")).join(
            broadcast(sampled), "id"
        )
        examples = _deduplicate_examples(store(_normalise_and_sketch(labelled)))
        model = ToxicityModel(
            _entry_weights(_collect_candidate_terms(examples)), exceptions
        )
        if not model.weights:
            return model
        calibration_data = (
            _with_lexicon_matches(examples.select("toxic", "text"), model)
            .select(_intensity(), "row.toxic")
            .toArrow()
        )
    intercept, slope = _fit_platt_scaling(
        *(column.to_numpy() for column in calibration_data.columns)
    )
    return replace(model, intercept=intercept, slope=slope)


def _with_lexicon_matches(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    weights = dict(model.weights)
    exceptions = list(model.exceptions)

    @arrow_udf("weight double, n_matches long, n_words long")
    def match_lexicon(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        matcher = Matcher(weights, exceptions)
        result_type = pa.struct(
            {"weight": pa.float64(), "n_matches": pa.int64(), "n_words": pa.int64()}
        )
        for batch in batches:
            yield pa.array(
                [matcher.weigh(text.as_py() or "") for text in batch], result_type
            )

    # Mark the UDF nondeterministic so the optimizer does not copy it into a filter and evaluate it twice.
    return docs.select(
        struct("*").alias("row"),
        match_lexicon.asNondeterministic()("text").alias("found"),
    )


def _intensity() -> Column:
    return sqrt(
        greatest("found.weight", lit(0)) / (col("found.n_words") + PADDING_WORDS)
    )


def _score(model: ToxicityModel) -> Column:
    return 1 / (1 + exp(-model.intercept - model.slope * _intensity()))


def _normalise_and_sketch(labelled: DataFrame) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_size(batches, "text", 1 << 20):
            normalised = pa.array([fold(text) for text in batch["text"].to_pylist()])
            hashes, offsets = word_hashes(normalised)
            shingle_sets = [
                np.unique(ngram_hashes(hashes[a:b], SHINGLE_WORDS).view(np.int64))
                for a, b in pairwise(offsets)
            ]
            sketches = pa.array(
                [shingles[:SKETCH_SIZE] for shingles in shingle_sets],
                pa.list_(pa.int64()),
            )
            yield batch.select([*KEY, "toxic"]).append_column(
                "text", normalised
            ).append_column("sketch", sketches)

    return labelled.mapInArrow(
        sketch_batches, "id long, tag long, toxic int, text string, sketch array<long>"
    )


def _deduplicate_examples(examples: DataFrame) -> DataFrame:
    """Keep one text per id and drop near-duplicates of lower ids. The broadcast has at most one row per example."""
    first_per_id = examples.groupBy("id").agg(
        F.min("tag").alias("tag"), min_by("sketch", "tag").alias("sketch")
    )
    shingles = first_per_id.select(*KEY, explode_outer("sketch").alias("mark"))
    seen_before = col("mark").isNotNull() & (
        F.min("id").over(Window.partitionBy("mark")) < col("id")
    )
    overlaps = (
        shingles.withColumn("seen", seen_before)
        .groupBy(*KEY)
        .agg(count_if("seen").alias("overlap"))
    )
    return examples.join(
        broadcast(store(overlaps.where(col("overlap") < COPY_OVERLAP))), KEY, "semi"
    )


def _collect_candidate_terms(examples: DataFrame) -> list[Row]:
    """Collect candidate terms with their counts in toxic and clean texts and their log odds of being toxic.

    A word's count is its document frequency. A stem's count is the sum over all words that start with it.
    """
    doc_words = examples.select(
        "toxic", explode(array_distinct(split("text", " "))).alias("word")
    )
    count_aggs = [F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")]
    word_counts = store(
        doc_words.where("word != ''")
        .withColumn("clean", 1 - col("toxic"))
        .groupBy("word")
        .agg(*count_aggs)
    )
    total_toxic, total_clean = word_counts.agg(*count_aggs).first()
    if not total_toxic or not total_clean:
        return []
    base_rate = total_toxic / (total_toxic + total_clean)
    precision = max(TOXIC_TERM_PRECISION, 1 - (1 - base_rate) / 10)
    stems = [
        when(length("word") >= n, concat(left("word", lit(n)), lit(STEM)))
        for n in STEM_LENGTHS
    ]
    terms = word_counts.select(
        explode(array("word", *stems)).alias("term"), "toxic", "clean"
    ).dropna()
    log_odds = (
        col("toxic") * float(np.log(precision / base_rate))
        + col("clean") * float(np.log((1 - precision) / (1 - base_rate)))
        - float(np.log(TERMS_PER_TOXIC_TERM))
    )
    scored_terms = (
        terms.groupBy("term").agg(*count_aggs).withColumn("log_odds", log_odds)
    )
    return (
        scored_terms.where("log_odds > 0")
        .orderBy(desc("log_odds"), "term")
        .take(MAX_ENTRIES)
    )


def _entry_weights(terms: list[Row]) -> dict[str, float]:
    """Weight each term by its posterior probability and precision, taking words first, then stems longest first.

    A stem is scored on occurrences not covered by a longer entry, and skipped if one covers all its toxic occurrences.
    """
    weights = {}
    covered_counts = {}
    max_covered_toxic = {}
    for term, n_toxic, n_clean, log_odds in sorted(
        terms, key=lambda row: (row.term.endswith(STEM), -len(row.term))
    ):
        uncovered = np.array([n_toxic, n_clean]) - covered_counts.get(term, 0)
        precision = (uncovered[0] + n_toxic / (n_toxic + n_clean + 1)) / (
            uncovered.sum() + 1
        )
        if precision > 0.5 and n_toxic > max_covered_toxic.get(term, 0):
            weights[term] = float(precision / (1 + np.exp(-log_odds)))
            for stem in {term.rstrip(STEM)[:n] + STEM for n in STEM_LENGTHS} - {term}:
                covered_counts[stem], max_covered_toxic[stem] = covered_counts.get(
                    stem, 0
                ) + uncovered, max(max_covered_toxic.get(stem, 0), n_toxic)
    return weights


def _fit_platt_scaling(
    intensity: np.ndarray, labels: np.ndarray
) -> tuple[float, float]:
    """Fit Platt scaling: a logistic regression on smoothed labels, so that a finite optimum exists for any data."""
    order = np.lexsort((labels, intensity))
    design = np.column_stack([np.ones(len(labels)), intensity[order]])
    n_toxic = labels.sum()
    target = np.where(
        labels[order], (n_toxic + 1) / (n_toxic + 2), 1 / (len(labels) - n_toxic + 2)
    )

    def loss(coefficients: np.ndarray) -> float:
        return np.sum(
            np.logaddexp(0, design @ coefficients) - target * (design @ coefficients)
        )

    coefficients = np.zeros(2)
    while True:
        probs = np.exp(-np.logaddexp(0, -design @ coefficients))
        step = np.linalg.lstsq(
            (design.T * probs * (1 - probs)) @ design, design.T @ (target - probs)
        )[0]
        while loss(coefficients + step) > loss(coefficients):
            step /= 2
        if loss(coefficients) - loss(coefficients + step) < 1e-9:
            return float(coefficients[0]), float(coefficients[1])
        coefficients = coefficients + step
