"""End-to-end job tests covering gzip input, the CLI and resuming after an interruption."""

import gzip
import re
from pathlib import Path

import numpy as np
import pytest

from playgauge.catalog import find_queries
from playgauge.cli import main
from playgauge.jobs import (
    all_reports,
    census,
    classification,
    estimation,
    prepared_json,
    recommendation,
    scoring,
)
from playgauge.models.factors import load_factor_model
from playgauge.sources.outputs import read_current, read_report, list_versions
from tests import brute_force as plain
from tests import made_up
from tests.support import assert_same_rows, file_mtimes, collect_rows, table
from tests.test_factors import as_dicts
from tests.test_top_lists import read_user_product_pairs, ranked


@pytest.fixture(scope="module")
def dump_dir(sample_dir, tmp_path_factory):
    dump_path = tmp_path_factory.mktemp("dump")
    dump = plain.read_dump(sample_dir)
    for name in {row["file_name"] for row in dump}:
        text = "".join(f"{row['line']}\n" for row in dump if row["file_name"] == name)
        (dump_path / name).write_bytes(gzip.compress(text.encode()))
    # Add a synthetic file to guarantee that the dump contains a malformed line.
    (dump_path / "zz_damaged.gz").write_bytes(gzip.compress(b"{'hours': 1\n"))
    return str(dump_path)


def test_estimation_report_from_gzip_files_matches_lines_table(
    spark, sample_dir, dump_dir, tmp_path, capsys
):
    main(["estimate", "--input", dump_dir, "--output", str(tmp_path)])
    assert "elastic_net" in capsys.readouterr().out
    expected_df = estimation.estimation_job(spark, sample_dir)
    assert_same_rows(
        read_report(spark, f"{tmp_path}/report", expected_df.schema), expected_df
    )


def expected_predictions(model, data_dir):
    dump = [row for row in plain.read_dump(data_dir) if row["record"] is not None]
    reviews = [plain.coerce_record(row["record"]) for row in dump]
    scaled_features = (
        plain.filled(reviews, model["fills"]) - model["centers"]
    ) / model["spreads"]
    for row, review, z in zip(
        dump, reviews, model["intercept"] + scaled_features @ model["weights"]
    ):
        if model["target"] == "high_hours":
            prediction = 1 / (1 + np.exp(-z)), int(z > 0)
        else:
            prediction = (z if model["target"] == "hours" else 2**z - 1), None
        yield row["line_no"], model["model_name"], review["hours"], *prediction


def test_every_saved_model_scores_every_record(spark, data_dir):
    expected = [
        row
        for model in table(data_dir, "saved_models")
        for row in expected_predictions(model, data_dir)
    ]
    assert_same_rows(scoring.score_dump(spark, data_dir), expected)


def test_score_command_uses_model_saved_by_classify(
    spark, sample_dir, dump_dir, tmp_path
):
    main(
        [
            "classify",
            "--input",
            dump_dir,
            "--output",
            f"{tmp_path}/fit",
            "--last-old-year",
            "2015",
        ]
    )
    main(
        [
            "score",
            "--input",
            dump_dir,
            "--output",
            f"{tmp_path}/scored",
            "--model",
            f"{tmp_path}/fit/model",
        ]
    )
    [model] = collect_rows(read_current(spark, f"{tmp_path}/fit/model"))
    predictions_df = read_current(spark, f"{tmp_path}/scored/predictions").drop(
        "line_no"
    )
    assert_same_rows(
        predictions_df, [row[1:] for row in expected_predictions(model, sample_dir)]
    )
    train = [
        row
        for row in plain.filter_valid_hours(plain.read_dump_reviews(sample_dir))
        if (plain.parse_year(row) or 9999) <= 2015
    ]
    assert read_report(spark, f"{tmp_path}/fit/report").where(
        "experiment = 'old_to_new'"
    ).first().n_fit == len(train)


def test_field_census_from_gzip_files_matches_lines_table(
    spark, sample_dir, dump_dir, tmp_path
):
    main(["census", "--input", dump_dir, "--output", str(tmp_path)])
    expected_df = census.dump_field_census(spark, sample_dir).drop("first_line_no")
    assert_same_rows(
        read_current(spark, str(tmp_path)).drop("first_line_no"), expected_df
    )


def test_json_schema_check_and_load_from_files_match_table(spark, odd_dir, tmp_path):
    (tmp_path / "reviews.json").write_text(
        "".join(f"{row['line']}\n" for row in table(odd_dir, "review_json"))
    )
    for command in ("check-json", "load-json"):
        main(
            [
                command,
                "--input",
                f"{tmp_path}/reviews.json",
                "--output",
                f"{tmp_path}/{command}",
            ]
        )
    schema_check_df = prepared_json.json_schema_check(spark, odd_dir).drop(
        "first_mismatch_line_no"
    )
    assert_same_rows(
        read_report(spark, f"{tmp_path}/check-json", schema_check_df.schema),
        schema_check_df,
    )
    ratings_df = prepared_json.load_json_ratings(spark, odd_dir).drop("line_no")
    output_df = read_current(spark, f"{tmp_path}/load-json/json_ratings").where(
        "status = 'rated'"
    )
    assert_same_rows(output_df.select(ratings_df.columns), ratings_df)


@pytest.mark.parametrize("command", [["classify", "--strict"], ["load"]])
def test_strict_mode_exits_with_error_on_malformed_line(
    spark, dump_dir, tmp_path, capsys, command
):
    with pytest.raises(SystemExit) as exc_info:
        main([*command, "--input", dump_dir, "--output", str(tmp_path)])
    assert exc_info.value.code == 1 and re.search(
        r"line \d+ of .*gz, is no record", capsys.readouterr().err
    )


def test_ingest_quarantines_lines_and_load_strict_rejects_whole_files(
    spark, sample_dir, dump_dir, tmp_path
):
    for command in ("ingest", "load-strict"):
        main([command, "--input", dump_dir, "--output", f"{tmp_path}/{command}"])
    dump = plain.read_dump(sample_dir)
    bad_files = [row["file_name"] for row in dump if row["record"] is None] + [
        "zz_damaged.gz"
    ]
    quarantine_df = read_current(spark, f"{tmp_path}/ingest").where("status <> 'ok'")
    assert sorted(row.file_name for row in quarantine_df.collect()) == sorted(bad_files)
    rejected_files_df = read_current(spark, f"{tmp_path}/load-strict/files").where(
        "NOT loaded"
    )
    assert {row.file_name for row in rejected_files_df.collect()} == set(bad_files)
    loaded_df = read_current(spark, f"{tmp_path}/load-strict/reviews")
    assert loaded_df.count() == sum(row["file_name"] not in bad_files for row in dump)


def test_recommender_trains_on_files_and_reuses_converted_json(
    spark, sample_dir, dump_dir, tmp_path
):
    main(["convert", "--input", dump_dir, "--output", f"{tmp_path}/json"])
    mtimes_before = file_mtimes(tmp_path / "json")
    main(
        [
            "recommend",
            "--input",
            dump_dir,
            "--output",
            str(tmp_path),
            "--sample-percent",
            "100",
        ]
    )
    assert file_mtimes(tmp_path / "json") == mtimes_before
    hours = [
        row["record"].get("hours")
        for row in plain.read_dump(sample_dir)
        if row["record"]
    ]
    report = read_report(spark, f"{tmp_path}/report").first()
    assert report.n_train + report.n_dev == sum(
        type(value) in (int, float) and -1 < value < np.inf for value in hours
    )


def test_recommender_scores_and_ranks_from_saved_model(
    spark, sample_dir, dump_dir, tmp_path
):
    main(["recommend", "--input", dump_dir, "--output", f"{tmp_path}/fit"])
    for command, table_name in (
        ("score-pairs", "score_requests"),
        ("top-products", "reviews"),
    ):
        path_args = [
            "--input",
            f"{sample_dir}/{table_name}.parquet",
            "--output",
            str(tmp_path),
        ]
        main([command, *path_args, "--model", f"{tmp_path}/fit/model"])
    users, products = as_dicts(load_factor_model(spark, f"{tmp_path}/fit/model"))
    requests = {
        (row["request_no"], row["username"], row["product_id"])
        for row in table(sample_dir, "score_requests")
    }
    expected = [
        (request_no, users[user] @ products[product])
        for request_no, user, product in requests
        if user in users and product in products
    ]
    predictions_df = read_current(spark, f"{tmp_path}/pair_predictions").select(
        "request_no", "log_prediction"
    )
    assert_same_rows(predictions_df.dropna(), expected)
    top_products_df = read_current(spark, f"{tmp_path}/top_products").drop(
        "predicted_hours"
    )
    assert_same_rows(
        top_products_df,
        ranked(users, products, 10, read_user_product_pairs(sample_dir, "reviews")),
    )


def test_single_class_run_leaves_no_stale_classifier(
    spark, sample_dir, dump_dir, tmp_path, capsys
):
    single_class_dir = made_up.write_tables(
        tmp_path / "tables",
        reviews=made_up.with_review_numbers([made_up.review()] * 10),
    )
    for tables_dir, n_models in ((sample_dir, 1), (single_class_dir, 0)):
        classification.classification_report(spark, tables_dir, f"{tmp_path}/fit")
        assert read_current(spark, f"{tmp_path}/fit/model").count() == n_models
    with pytest.raises(SystemExit):
        main(
            [
                "score",
                "--input",
                dump_dir,
                "--output",
                f"{tmp_path}/scored",
                "--model",
                f"{tmp_path}/fit/model",
            ]
        )
    assert "no fitted" in capsys.readouterr().err


def test_queries_can_be_listed_and_run(spark, sample_dir, tmp_path, capsys):
    main(["list"])
    assert len(capsys.readouterr().out.splitlines()) == len(find_queries())
    main(["query", "user_index", "--tables", sample_dir, "--output", str(tmp_path)])
    assert_same_rows(
        *(
            read_current(spark, f"{tmp_path}/{name}")
            for name in ("results/user_index", "user_index")
        )
    )


def test_run_all_resumes_from_interrupted_job(spark, sample_dir, tmp_path, monkeypatch):
    def raise_interrupted(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(classification, "publish_report", raise_interrupted)
        all_reports.run_all_reports(spark, sample_dir, str(tmp_path))
    mtimes_before = {
        name: file_mtimes(tmp_path / name)
        for name in ("decoded", "estimation", "recommendation")
    }
    assert all(mtimes_before.values()) and not list_versions(
        spark, f"{tmp_path}/report"
    )

    # The dump is already decoded, so the resumed run does not need the source tables.
    report = all_reports.run_all_reports(spark, f"{tmp_path}/no_tables", str(tmp_path))
    assert mtimes_before == {
        name: file_mtimes(tmp_path / name) for name in mtimes_before
    }
    for job_name, run_standalone, metric in [
        ("estimation", estimation.estimation_job, "mse"),
        ("classification", classification.classification_job, "accuracy"),
        ("recommendation", recommendation.recommendation_job, "mse"),
    ]:
        assert list_versions(spark, f"{tmp_path}/{job_name}/model")
        columns = [metric, "n_over", "n_under"]
        expected_df = run_standalone(spark, sample_dir).select(columns)
        assert_same_rows(
            report.where(report.job == job_name).select(columns), expected_df, 1e-4
        )
