"""Tests for reading, decoding, converting and profiling the raw dump. All malformed lines are synthetic."""

import gzip
import json
import math
from collections import defaultdict

import pytest
from pyspark.sql.functions import col, spark_partition_id

from playgauge.jobs import census, conversion, ingestion, prepared_json
from playgauge.jobs.classification import run_classification
from playgauge.jobs.estimation import run_estimation
from playgauge.jobs.ingestion import (
    BadLineError,
    ingest,
    ingest_dump,
    load_dump_strict,
    load_valid_files,
)
from playgauge.sources.dump import InputError, decode_reviews, list_files, read_lines
from playgauge.sources.outputs import read_current, read_report, list_versions
from playgauge.sources.tables import REVIEW_FIELDS, read_table
from tests import brute_force as plain
from tests import made_up
from tests.support import assert_same_rows, file_mtimes, collect_rows, settings, table


def write_gzip(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress(b"".join(line + b"\n" for line in lines)))


def test_ingest_casts_every_line_and_is_idempotent(spark, data_dir, tmp_path):
    expected = []
    for row in plain.read_dump(data_dir):
        fields = plain.coerce_record(row["record"] or {})
        status = (
            "ok"
            if row["record"] is not None
            else "rejected" if row["line"].strip() else "blank"
        )
        expected.append(
            (row["line_no"], status, *fields.values(), plain.parse_year(fields))
        )
    for _ in range(2):
        assert_same_rows(ingest_dump(spark, data_dir, str(tmp_path)), expected)
    assert list(tmp_path.glob("reviews/v000002-*/status=ok/year=2015"))


def test_quarantine_keeps_file_line_and_reason(spark, odd_dir, tmp_path):
    quarantine_df = ingest(
        read_table(spark, odd_dir, "review_lines"), str(tmp_path)
    ).quarantine
    expected = [
        (row["line_no"], row["file_name"], row["line"])
        for row in plain.read_dump(odd_dir)
        if not row["record"]
    ]
    assert_same_rows(
        quarantine_df.where("length(reason) > 0").select(
            "line_no", "file_name", "line"
        ),
        expected,
    )


def test_lines_are_numbered_across_files_in_name_order(spark, tmp_path, as_if_large):
    write_gzip(tmp_path / "b+ %41.gz", b"third", b"", b"fifth\rstill fifth")
    write_gzip(tmp_path / "a.gz", b"first", b"second")
    write_gzip(tmp_path / "empty.gz")
    (tmp_path / "plain.txt").write_text("".join(f"line {i}\n" for i in range(500)))
    expected = [(1, "a.gz", 1, "first"), (2, "a.gz", 2, "second")]
    expected += [
        (3 + i, "b+ %41.gz", 1 + i, line)
        for i, line in enumerate(["third", "", "fifth\rstill fifth"])
    ]
    expected += [(6 + i, "plain.txt", 1 + i, f"line {i}") for i in range(500)]
    with settings(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "300",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_same_named_files_in_different_directories_stay_distinct(spark, tmp_path):
    write_gzip(tmp_path / "mon" / "b.gz", b"first")
    write_gzip(tmp_path / "tue" / "a.gz", b"second")
    write_gzip(tmp_path / "tue" / "b.gz", b"third")
    expected = [
        (1, "mon/b.gz", 1, "first"),
        (2, "tue/a.gz", 1, "second"),
        (3, "tue/b.gz", 1, "third"),
    ]
    assert_same_rows(read_lines(spark, f"{tmp_path}/*/*.gz"), expected)
    assert_same_rows(
        read_lines(spark, f"file://{tmp_path}/tue/b.gz"), [(1, "b.gz", 1, "third")]
    )
    assert list(list_files(spark, f"{tmp_path}/tue/")) == ["a.gz", "b.gz"]


def test_input_files_are_never_silently_skipped(spark, tmp_path):
    (tmp_path / "_SUCCESS").touch()
    for path in (tmp_path, tmp_path / "absent", tmp_path / "*.gz"):
        with pytest.raises(InputError, match="no file"):
            read_lines(spark, str(path))
    names = ["a.gz", "day=1/[b]{1}*.gz", "sub/deeper/c.gz"]
    for name in names:
        write_gzip(tmp_path / name, b"x")
    assert_same_rows(
        read_lines(spark, str(tmp_path)),
        [(1 + i, name, 1, "x") for i, name in enumerate(names)],
    )
    write_gzip(tmp_path / "_d.gz", b"x")
    write_gzip(tmp_path / "sub" / ".e.gz", b"x")
    with pytest.raises(InputError, match="_d.gz, sub/.e.gz"):
        read_lines(spark, str(tmp_path))


def test_single_gzip_file_is_decoded_across_multiple_partitions(
    spark, medium_dir, tmp_path
):
    lines = [row["line"].encode() for row in table(medium_dir, "review_lines")]
    write_gzip(tmp_path / "whole.gz", *lines)
    decoded = (
        decode_reviews(read_lines(spark, str(tmp_path)))
        .select("position", spark_partition_id())
        .collect()
    )
    positions, partition_ids = zip(*decoded)
    assert (
        sorted(positions) == list(range(1, len(lines) + 1))
        and len(set(partition_ids)) > 1
    )


def test_part_files_are_read_as_one_logical_file(spark, tmp_path):
    write_gzip(tmp_path / "file_name=007" / "part-1.gz", b"c")
    write_gzip(tmp_path / "file_name=007" / "part-0.gz", b"a", b"b")
    write_gzip(tmp_path / "file_name=008" / "part-0.gz", b"d")
    expected = [
        (1, "007", 1, "a"),
        (2, "007", 2, "b"),
        (3, "007", 3, "c"),
        (4, "008", 1, "d"),
    ]
    assert_same_rows(read_lines(spark, str(tmp_path)), expected)


def test_malformed_line_rejects_only_its_own_file(spark, tmp_path, as_if_large):
    write_gzip(tmp_path / "in" / "clean.gz", b"{'hours': 1.5}", b"{}")
    write_gzip(tmp_path / "in" / "cut.gz", b"{'hours': 2}", b"{'hours", b"")
    write_gzip(tmp_path / "in" / "latin.gz", b"{'text': 'caf\xe9'}")
    report = load_valid_files(
        spark, list_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    assert_same_rows(
        report,
        [
            ("clean.gz", 2, True, None, 2),
            ("cut.gz", 3, False, 2, 0),
            ("latin.gz", 1, False, 1, 0),
        ],
    )
    output_df = read_current(spark, f"{tmp_path}/out").select(
        "file_name", "position", "hours"
    )
    assert_same_rows(output_df, [("clean.gz", 1, 1.5), ("clean.gz", 2, None)])


def test_load_reports_empty_files_and_rejects_only_corrupt_files(spark, tmp_path):
    write_gzip(tmp_path / "in" / "clean.gz", b"{}")
    write_gzip(tmp_path / "in" / "empty.gz")
    (tmp_path / "in" / "no bytes.gz").touch()
    (tmp_path / "in" / "cut off.gz").write_bytes(gzip.compress(b"{}\n" * 3)[:-6])
    (tmp_path / "in" / "not gzip.gz").write_bytes(b"{}\n" * 9)
    report = load_valid_files(
        spark, list_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
    )
    expected = [
        ("clean.gz", 1, True, None, 1),
        ("empty.gz", 0, True, None, 0),
        ("no bytes.gz", 0, True, None, 0),
    ]
    assert_same_rows(
        report,
        [*expected, ("cut off.gz", 3, False, 4, 0), ("not gzip.gz", 0, False, 1, 0)],
    )
    with pytest.raises(Exception, match="cut%20off.gz"):
        read_lines(spark, f"{tmp_path}/in/c*")


def test_strict_load_fails_fast_and_preserves_previous_version(
    spark, tmp_path, monkeypatch
):
    def load():
        return load_dump_strict(
            spark, list_files(spark, f"{tmp_path}/in"), f"{tmp_path}/out"
        )

    monkeypatch.setattr(ingestion, "FIRST_WAVE_LINES", 2)
    write_gzip(tmp_path / "in" / "a.gz", b"{}")
    write_gzip(tmp_path / "in" / "c.gz", *[b"{'page': 1}"] * 999)
    assert load().select("line_no").distinct().count() == 1000

    write_gzip(tmp_path / "in" / "b.gz", b"{}", b"", b"{")
    with pytest.raises(
        BadLineError,
        match="Line 3 of the dump, line 2 of b.gz, is no record: blank line",
    ):
        load()
    [partial_dir] = tmp_path.glob("out/v000002-*")
    assert (
        read_current(spark, f"{tmp_path}/out").count() == 1000
        and spark.read.parquet(str(partial_dir)).count() < 50
    )


@pytest.mark.parametrize("job", [run_estimation, run_classification])
def test_strict_jobs_fail_on_first_malformed_line(spark, odd_dir, tmp_path, job):
    first_malformed = next(
        row for row in plain.read_dump(odd_dir) if row["record"] is None
    )
    with pytest.raises(
        BadLineError,
        match=f"Line {first_malformed['line_no']} .* {first_malformed['file_name']}",
    ):
        job(read_table(spark, odd_dir, "review_lines"), str(tmp_path), strict=True)
    assert not (tmp_path / "model").exists() and not (tmp_path / "report").exists()


def test_json_conversion_is_lossless_and_idempotent(spark, data_dir, tmp_path):
    records = {
        row["line_no"]: row["record"]
        for row in plain.read_dump(data_dir)
        if row["record"] is not None
    }
    rows = collect_rows(conversion.convert_dump_to_json(spark, data_dir, str(tmp_path)))
    assert sorted(row["line_no"] for row in rows) == list(records)
    for row in rows:
        record = records[row["line_no"]]
        fields = plain.coerce_record(records[row["line_no"]])
        assert repr(json.loads(row["json_line"])) == repr(record)
        assert (row["n_keys"], row["username"]) == (len(record), fields["username"])
        assert row["text_length"] == (
            None if fields["text"] is None else len(fields["text"])
        )

    mtimes_before = file_mtimes(tmp_path)
    assert conversion.convert_dump_to_json(
        spark, data_dir, str(tmp_path)
    ).count() == len(records)
    assert file_mtimes(tmp_path) == mtimes_before


def test_overflowing_numbers_and_lone_surrogates_convert_to_strict_json(
    spark, tmp_path
):
    line = r"{'hours': 1e999, 'n': [-1e999], 'text': '\ud800x', '\udc00': 'say \"Infinity\"'}"
    tables_dir = made_up.write_tables(
        tmp_path, review_lines=[dict(line_no=1, file_name="a", line=line)]
    )
    output_row = conversion.convert_dump_to_json(spark, tables_dir).first()
    assert json.loads(
        output_row.json_line, parse_constant=pytest.fail
    ) == plain.parse_line(line)
    assert (output_row.n_keys, output_row.text_length) == (4, 2)
    assert (
        ingest_dump(spark, tables_dir).first().text == "\ufffdx"
        and census.dump_field_census(spark, tables_dir).count() == 4
    )


def test_interrupted_conversion_resumes_without_rewriting_completed_files(
    spark, odd_dir, tmp_path, monkeypatch
):
    lines_df = read_table(spark, odd_dir, "review_lines")
    output_dir = str(tmp_path)
    original_write = conversion.write_json_lines

    def fail_after_partial_write(batch_df, batch_dir):
        original_write(batch_df.where(col("line_no") % 2 == 0), batch_dir)
        raise InterruptedError

    conversion.convert(lines_df.where("file_name = '007'"), output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(conversion, "write_json_lines", fail_after_partial_write)
        conversion.convert(lines_df, output_dir)
    assert [
        row.file_name
        for row in conversion.ConvertedDump(spark, output_dir).summary().collect()
    ] == ["007"]

    mtimes_before = file_mtimes(tmp_path)
    resumed = conversion.convert(lines_df, output_dir, lines_per_wave=200)
    assert (
        mtimes_before.items() <= file_mtimes(tmp_path).items()
        and len(list_versions(spark, output_dir)) > 2
    )
    dump = plain.read_dump(odd_dir)
    expected = []
    for name in {row["file_name"] for row in dump}:
        file_rows = [row for row in dump if row["file_name"] == name]
        valid_line_nos = [
            row["line_no"] for row in file_rows if row["record"] is not None
        ]
        expected.append(
            (
                name,
                len(valid_line_nos),
                len(file_rows) - len(valid_line_nos),
                min(valid_line_nos, default=None),
                max(valid_line_nos, default=None),
            )
        )
    assert_same_rows(resumed.summary(), expected)
    rejected = [(row["line_no"], row["line"]) for row in dump if row["record"] is None]
    assert_same_rows(
        resumed.rejected.where("length(reason) > 0").select("line_no", "line"), rejected
    )


@pytest.mark.parametrize("layout", ["{}", "file_name={}/part-0.gz"])
def test_incremental_conversion_skips_converted_files_and_continues_line_numbers(
    spark, tmp_path, layout
):
    def get_input_path(name):
        return tmp_path / "in" / layout.format(name)

    write_gzip(get_input_path("b.gz"), b"{'page': 1}", b"{'page'")
    write_gzip(get_input_path("c.gz"))
    write_gzip(get_input_path("d e.gz"), b"{'page': 3}")
    assert (
        len(
            conversion.convert_files(
                spark, f"{tmp_path}/in", f"{tmp_path}/out", files_per_wave=1
            ).waves
        )
        == 3
    )

    get_input_path("b.gz").write_bytes(b"no longer gzip")
    write_gzip(get_input_path("a.gz"), b"{'page': 4}")
    converted = conversion.convert_files(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    expected = [
        (number, name, f'{{"page": {number}}}')
        for number, name in [(1, "b.gz"), (3, "d e.gz"), (4, "a.gz")]
    ]
    assert_same_rows(converted.records, expected)
    assert_same_rows(
        converted.finished_files, [("a.gz", 1), ("b.gz", 2), ("c.gz", 0), ("d e.gz", 1)]
    )


def test_field_census_counts_value_types(spark, data_dir):
    type_names = {
        str: "text",
        int: "integer",
        float: "float",
        bool: "boolean",
        list: "list",
        dict: "dictionary",
    }
    records = [row for row in plain.read_dump(data_dir) if row["record"] is not None]
    line_nos_by_field_type = defaultdict(list)
    for field in {field for row in records for field in row["record"]}:
        for row in records:
            type_name = (
                type_names.get(type(row["record"][field]), "none")
                if field in row["record"]
                else "absent"
            )
            line_nos_by_field_type[field, type_name].append(row["line_no"])
    expected = [
        (*key, len(line_nos), min(line_nos))
        for key, line_nos in line_nos_by_field_type.items()
    ]
    assert_same_rows(census.dump_field_census(spark, data_dir), expected)


def json_objects(data_dir):
    objects = {}
    for row in table(data_dir, "review_json"):
        try:
            value = json.loads(row["line"])
        except ValueError:
            value = None
        objects[row["line_no"]] = value if isinstance(value, dict) else None
    return objects


def test_json_ratings(spark, data_dir, tmp_path):
    objects, expected = json_objects(data_dir), []
    for line_no, record in objects.items():
        hours = (record or {}).get("hours")
        if type(hours) in (int, float) and -1 < hours < math.inf:
            fields = plain.coerce_record(record)
            for name in ("username", "product_id", "date", "text"):
                if type(record.get(name)) is int:
                    fields[name] = str(record[name])
            flag = record.get("early_access")
            fields["early_access"] = (
                int(flag) if type(flag) in (bool, int) and flag in (0, 1) else None
            )
            expected.append((line_no, *fields.values(), math.log2(hours + 1)))
    assert_same_rows(
        prepared_json.load_json_ratings(spark, data_dir, str(tmp_path)), expected
    )
    report = read_report(spark, f"{tmp_path}/json_ratings_report").first()
    assert (report.n_rated, report.n_unreadable) == (
        len(expected),
        list(objects.values()).count(None),
    )


def test_json_value_edge_cases(spark, tmp_path):
    lines = [
        f'{{"hours": 1, "product_id": {number}}}'
        for number in (2**63, -(10**45), "5.0", "1e30")
    ]
    lines += [
        '{"hours":8,"page":-INF}',
        '{"hours":+INF}',
        '{"hours":1,"page":-Infinity,"product_id":"\\" -INF"}',
    ]
    lines += ['{"hours":1,"text":{"a":1,"a":2},"product_id":"7"}']
    tables_dir = made_up.write_tables(
        tmp_path,
        review_json=[dict(line_no=i, line=line) for i, line in enumerate(lines)],
    )
    expected = [
        (0, str(2**63)),
        (1, str(-(10**45))),
        (2, None),
        (3, None),
        (6, '" -INF'),
        (7, "7"),
    ]
    assert_same_rows(
        prepared_json.load_json_ratings(spark, tables_dir).select(
            "line_no", "product_id"
        ),
        expected,
    )
    assert_same_rows(
        prepared_json.json_schema_check(spark, tables_dir).where("field = 'text'"),
        [("text", 0, 5, 1, 7, 2)],
    )


def test_json_schema_check(spark, data_dir):
    objects = json_objects(data_dir)
    parsed_records = {
        line_no: record for line_no, record in objects.items() if record is not None
    }
    expected = []
    for field, data_type in REVIEW_FIELDS.items():
        values = {
            line_no: record[field]
            for line_no, record in parsed_records.items()
            if record.get(field) is not None
        }
        types = {"string": [str], "double": [int, float]}.get(data_type, [int])
        mismatches = [
            n
            for n, value in values.items()
            if type(value) not in types or (types == [int] and value >= 2**31)
        ]
        counts = (
            len(values) - len(mismatches),
            len(parsed_records) - len(values),
            len(mismatches),
        )
        expected.append(
            (
                field,
                *counts,
                min(mismatches, default=None),
                len(objects) - len(parsed_records),
            )
        )
    assert_same_rows(prepared_json.json_schema_check(spark, data_dir), expected)
