"""Tests for obfuscated word matching and lexicon training. The insults used here are invented or mild."""

import random

import pytest
from pyspark.sql.functions import expr

from playgauge.llm.corpus import read_corpus_table
from playgauge.llm.lexicon import Matcher, fold
from playgauge.llm.queries import toxicity_model, toxicity_scores
from playgauge.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_toxicity,
    score_toxicity,
)
from playgauge.sources.local import local_frame
from tests.llm.corpora import (
    apply_random_edits,
    make_dataframe,
    edge_case_rows,
    random_words,
    text,
)
from tests.support import assert_same_rows, table

WEIGHTS = {
    "idiot*": 0.5,
    "idiot": 1.0,
    "loser": 0.25,
    "trash": 1.0,
    "go away": 0.125,
    "fail": 1.0,
}


@pytest.mark.parametrize(
    "disguised, plain",
    [
        ("ІDІОТ", "idiot"),
        ("ｉｄｉｏｔ 𝐢𝐝𝐢𝐨𝐭", "idiot idiot"),
        ("id\u200biot i\u0336diot", "idiot idiot"),
        (
            "7r45h tra$h tr@sh $cum id!0t worthle$$",
            "trash trash trash scum idiot worthless",
        ),
        ("@idiot idiot! idiot$$$ 455 $5", "idiot idiot idiot 455 5"),
        ("  Réé,—\n«x»", "réé x"),
    ],
)
def test_fold_normalises_obfuscated_text(disguised, plain):
    assert fold(disguised) == plain


@pytest.mark.parametrize(
    "body, expected",
    [
        ("idiot, 1d10t", (2.0, 2, 2)),
        ("idiotic 1oser", (0.75, 2, 2)),
        ("closer losers fall antiidiot", (0, 0, 4)),
        ("GO\n away", (0.125, 1, 2)),
        ("the trash can, you trash", (1.0, 1, 5)),
        ("idiot-proof trash cannon", (1.0, 1, 4)),
        ("", (0, 0, 0)),
    ],
)
def test_lexicon_matching(body, expected):
    assert Matcher(WEIGHTS, ["trash can", "idiot proof"]).weigh(body) == expected


def test_scores_reflect_match_density_over_full_text(spark):
    toxic_rows = [(1, "you idiot"), (2, text(random_words(1, 20_000), ["idiot"] * 400))]
    benign_rows = [
        (3, text(["idiot"], random_words(1, 2000))),
        (4, "take out the trash"),
        *edge_case_rows(),
    ]
    docs_df = make_dataframe(spark, toxic_rows + benign_rows)
    model = ToxicityModel(WEIGHTS)
    scores = dict(score_toxicity(docs_df, model).select("doc_id", "score").collect())
    assert (
        0
        < scores[-5]
        == scores[-4]
        == scores[4]
        < scores[3]
        < 0.7
        < scores[1]
        < scores[2]
        < 1
    )
    filtered_df = drop_toxic(docs_df, model)
    assert_same_rows(
        filtered_df.select("doc_id", "text", "score"),
        [(*row, "score") for row in benign_rows],
    )


def test_fit_learns_toxic_terms_without_overfitting_to_near_duplicates(spark):
    rng, duplicated_words, rows = random.Random(0), random_words("copied", 100), []
    for i in range(300):
        insults = (
            [rng.choice(["grawl", "snerk"]), f"blorp{rng.choice('abcdefgh')}"]
            if i % 8 == 0
            else []
        )
        rows.append((i, text(random_words(i, 100), insults), int(i % 8 == 0)))
    rows += [
        (
            1000 + i,
            text(apply_random_edits(duplicated_words, 1, i), ["grawl", "snerk"]),
            1,
        )
        for i in range(30)
    ]
    docs_df = make_dataframe(spark, [row[:2] for row in rows] + edge_case_rows())
    edge_case_labels = [(None, 1), (1, None), (8, 0), (-5, 0), (9001, 0)]
    labels_df = local_frame(
        spark,
        [(i, toxic) for i, _, toxic in rows] + edge_case_labels,
        "doc_id long, toxic int",
    )
    unseen = [
        (1, text(random_words("new", 100), ["gr4wl", "blorpzz"])),
        (2, text(duplicated_words)),
        (3, text(random_words("new", 100))),
    ]
    assert_same_rows(
        drop_toxic(
            make_dataframe(spark, unseen), fit_toxicity(docs_df, labels_df)
        ).select("doc_id"),
        [(2,), (3,)],
    )
    assert not fit_toxicity(docs_df, labels_df.where("toxic = 0")).weights


def test_held_out_accuracy_on_sample(spark, medium_dir):
    labels = {row["doc_id"]: row["toxic"] for row in table(medium_dir, "labels")}
    rows = toxicity_scores(spark, medium_dir).collect()
    assert len(rows) == len(table(medium_dir, "documents")) and all(
        row.predicted == (row.score >= 0.7) for row in rows
    )
    outcomes = [
        (row.predicted, labels[row.doc_id])
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    true_pos, false_neg, false_pos = (
        outcomes.count(outcome) for outcome in [(1, 1), (0, 1), (1, 0)]
    )
    assert true_pos > false_neg and false_pos <= true_pos / 10


def test_held_out_labels_do_not_leak_into_training(spark, medium_dir, tmp_path):
    read_corpus_table(spark, medium_dir, "documents").write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    flipped_label = expr("if(crc32(string(doc_id)) % 3 = 1, 1 - toxic, toxic)")
    labels_df = read_corpus_table(spark, medium_dir, "labels").withColumn(
        "toxic", flipped_label
    )
    labels_df.write.parquet(f"{tmp_path}/labels.parquet")
    assert toxicity_model(spark, str(tmp_path)) == toxicity_model(spark, medium_dir)
