"""Tests for reading and writing the supported file formats."""

import csv
import gzip
import io
import itertools
import os

import pytest
from pyspark.errors import SparkRuntimeException

from reviewscope.jobs.load import load_by_header
from reviewscope.schemas import FILE_ARCHIVE, LINE, REVIEW, UPDATE
from reviewscope.sources.delimited import read_delimited, write_delimited
from reviewscope.sources.dump import read_dump, read_records, read_reviews
from reviewscope.sources.files import fingerprint
from reviewscope.sources.loaded_dump import LoadedDump, is_loaded_dump
from reviewscope.sources.replay import split_batches
from reviewscope.sources.tables import spread
from reviewscope.sources.vectors import read_word_vectors
from tests import made_up
from tests.comparing import assert_rows, get_executed_plan


def nullify_empty_strings(rows: list[dict]) -> list[list]:
    return [[None if value == "" else value for value in row.values()] for row in rows]


@pytest.mark.parametrize("whole_file_bytes", [0, 1_000, 10**9])
def test_read_records_matches_stdlib_csv_reader(
    spark, configure, tmp_path, whole_file_bytes
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    contents = [
        file["content"] for file in made_up.generate_edge_case_tables()["csv_files"]
    ]
    # Add a record that spans several input splits.
    contents.append(
        made_up.format_csv_content(
            made_up.reviews({}, {"review": 'a "line"\n\n' * 2000}, {})
        )
    )
    expected = []
    for i, content in enumerate(contents):
        (tmp_path / f"{i}.csv").write_bytes(content.encode())
        records = csv.reader(io.StringIO(content, newline=""))
        expected += [
            (f"{i}.csv", record_no, fields) for record_no, fields in enumerate(records)
        ]
    records = read_records(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert_rows(
        records.selectExpr(
            "substring_index(file_path, '/', -1)", "record_no", "fields"
        ),
        expected,
    )


@pytest.mark.parametrize("source", ["whole file", "file in splits", "archive"])
def test_unescaped_quote_parses_consistently_across_read_modes(
    spark, configure, tmp_path, source
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        }
    )
    rows = made_up.reviews(
        *[
            {"review": "STRAY" if i in (3, 200, 201) else f'"{i}"\n' * (i % 4 + 1)}
            for i in range(400)
        ]
    )
    # Inject synthetic corruption: a quote in the middle of an unquoted field.
    content = made_up.format_csv_content(rows).replace("STRAY", '5" disk')
    path = tmp_path / "dump.csv"
    path.write_text(content)
    if source == "archive":
        path = made_up.write_parquet(
            tmp_path / "files.parquet",
            [{"file_no": 1, "content": content}],
            FILE_ARCHIVE,
        )
    records_df = read_records(
        spark, str(path), whole_file_bytes=0 if source == "file in splits" else 10**9
    )
    expected = [
        (row["row_no"] + 1, row["review"].replace("STRAY", '5" disk')) for row in rows
    ]
    assert_rows(
        records_df.filter("kind <> 'header'").select("record_no", "review"), expected
    )


def test_parsing_avoids_python_udfs_and_casts_only_selected_columns(spark, awkward_dir):
    plan = get_executed_plan(
        read_dump(spark, f"{awkward_dir}/csv_files.parquet").select(
            "review_id", "review"
        )
    )
    assert "Python" not in plan and "Arrow" not in plan and "double" not in plan


def test_reordered_columns_are_rejected_unless_mapped_by_header(spark, tmp_path):
    content = made_up.format_csv_content(
        made_up.reviews({"votes_helpful": 1, "votes_funny": 2})
    )
    (tmp_path / "dump.csv").write_text(
        content.replace("votes_helpful,votes_funny", "votes_funny,votes_helpful")
    )
    with pytest.raises(
        SparkRuntimeException, match="dump.csv has in another place: votes_funny"
    ):
        read_dump(spark, str(tmp_path)).count()
    by_header_df = read_records(spark, str(tmp_path), spellings={}).filter(
        "kind = 'full'"
    )
    assert_rows(by_header_df.select("votes_helpful", "votes_funny"), [(2, 1)])


@pytest.mark.parametrize(
    "header, fault",
    [
        ("review_id,language,review,text,recommended", "names twice: review"),
        ("review_id,text,recommended", "lacks: language"),
    ],
)
def test_invalid_header_fails_load_before_commit(spark, tmp_path, header, fault):
    (tmp_path / "dump.csv").write_text(f"{header}\n")
    with pytest.raises(SparkRuntimeException, match=fault):
        load_by_header(
            spark,
            str(tmp_path / "dump.csv"),
            str(tmp_path / "loaded"),
            {"text": "review"},
        )
    assert not is_loaded_dump(spark, str(tmp_path / "loaded"))


def test_load_by_header_reports_schema_drift_and_quarantines_malformed_records(
    spark, tmp_path
):
    header = "text,crawl,recommended,language,review_id,author.id"
    (tmp_path / "dump.csv").write_text(
        f'{header}\n"a,b",7,TRUE,english,5,n/a\n{header}\nshort,7\n'
    )
    result = load_by_header(
        spark, str(tmp_path / "dump.csv"), str(tmp_path / "loaded"), {"text": "review"}
    )
    expected = {
        "review": "a,b",
        "recommended": True,
        "language": "english",
        "review_id": 5,
    }
    assert_rows(result.rows, [(dict.fromkeys(REVIEW.names) | expected).values()])
    (file_report,) = LoadedDump(spark, str(tmp_path / "loaded")).report().collect()
    assert (
        result.report["quarantined"],
        file_report.headers,
        file_report.ignored_columns,
    ) == (1, 2, ["crawl"])
    assert set(file_report.absent_columns) == set(REVIEW.names) - {
        *expected,
        "author_id",
    }


@pytest.mark.parametrize("whole_file_bytes", [0, 10**9])
def test_read_records_tolerates_invalid_utf8_and_unclosed_quote(
    spark, tmp_path, whole_file_bytes
):
    # Inject synthetic corruption: an invalid UTF-8 byte and a truncated quoted field.
    content = (
        made_up.format_csv_content(made_up.reviews({}))
        .encode()
        .replace(b"story", b"st\xffry")
        + b'1,"cut\noff\n'
    )
    (tmp_path / "dump.csv").write_bytes(content)
    records_df = read_records(
        spark, str(tmp_path), whole_file_bytes=whole_file_bytes
    ).select("kind", "review", "record")
    assert_rows(
        records_df,
        [
            ("header", None, None),
            ("full", "st\ufffdry", None),
            ("broken", None, '1,"cut\noff'),
        ],
    )


@pytest.mark.parametrize("whole_file_bytes", [0, 10**9])
def test_read_records_handles_gzip_crlf_and_blank_lines(
    spark, tmp_path, whole_file_bytes
):
    rows = made_up.reviews({"review": "two\r\nlines"}, {})
    records = [
        made_up.CSV_HEADER,
        *(made_up.format_csv_record(made_up.row_to_fields(row)) for row in rows),
    ]
    (tmp_path / "dump.csv.gz").write_bytes(
        gzip.compress("\r\n\r\n".join(records).encode())
    )
    parsed_df = read_records(spark, str(tmp_path), whole_file_bytes=whole_file_bytes)
    assert_rows(
        parsed_df.filter("kind <> 'header'").select(REVIEW.names),
        [row.values() for row in rows],
    )


@pytest.mark.parametrize("sep", [",", "\t"])
def test_delimited_round_trip_preserves_special_characters(spark, tmp_path, sep):
    special_chars = [
        "\r",
        "\n",
        '"',
        "\\",
        ",",
        "\t",
        " ",
        "#",
        "\0",
        "\ufeff",
        "\uffff",
        "a",
    ]
    texts = made_up.EDGE_CASE_TEXTS + [
        "".join(chars)
        for n in (1, 2, 3)
        for chars in itertools.product(special_chars, repeat=n)
    ]
    numeric_edge_cases = {
        "weighted_vote_score": 0.1 + 0.2,
        "author_last_played": 5e-324,
        "votes_funny": -(2**63),
    }
    rows = made_up.reviews(
        *[{"review": text, "app_name": text} for text in texts], numeric_edge_cases
    )
    rows.append(dict.fromkeys(REVIEW.names))
    output_dir = str(tmp_path / "out")
    write_delimited(
        made_up.create_dataframe(spark, rows).repartition(3), output_dir, sep
    )
    assert_rows(
        read_delimited(spark, output_dir, REVIEW, sep), nullify_empty_strings(rows)
    )
    if sep == ",":
        assert_rows(read_reviews(spark, output_dir), nullify_empty_strings(rows))


def test_overwrite_replaces_only_previous_output(spark, tmp_path):
    output_dir = tmp_path / "out"
    for line_no in (1, 2):
        write_delimited(
            spark.createDataFrame([(line_no, "x")], LINE),
            str(output_dir),
            overwrite=True,
        )
    assert_rows(read_delimited(spark, str(output_dir), LINE), [(2, "x")])
    with pytest.raises(FileExistsError):
        write_delimited(spark.range(1), str(tmp_path), overwrite=True)
    assert output_dir.exists()


def test_word_vectors_are_read_from_text(spark, tmp_path):
    (tmp_path / "vectors.txt").write_text("2 2\nfun 0.5 -1 \n\n10 1e-1 2\n")
    vectors = dict(read_word_vectors(spark, str(tmp_path / "vectors.txt")).collect())
    assert vectors == {"fun": [0.5, -1], "10": pytest.approx([0.1, 2])}


def test_read_error_includes_input_path(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_reviews(spark, str(tmp_path / "absent"))
    with pytest.raises(ValueError, match="lines.parquet"):
        read_reviews(spark, made_up.write_parquet(tmp_path / "lines.parquet", [], LINE))


def test_split_batches_emits_each_row_once_in_arrival_order(spark):
    updates_df = made_up.create_dataframe(
        spark, [made_up.update(i) for i in range(9)], UPDATE
    )
    batches = [
        sorted(row.update_id for row in batch.collect())
        for batch in split_batches(updates_df, "fetched_at", 3)
    ]
    assert batches == [[0, 1, 2], [3, 4, 5], [6, 7, 8]]


@pytest.mark.parametrize(
    "files, rows, shuffled", [(1, 10, False), (1, 50_000, True), (40, 50_000, False)]
)
def test_spread_repartitions_only_large_underpartitioned_inputs(
    spark, tmp_path, files, rows, shuffled
):
    spark.range(rows, numPartitions=files).selectExpr(
        "id", "md5(string(id))"
    ).write.parquet(str(tmp_path / "in"))
    plan = get_executed_plan(spread(spark.read.parquet(str(tmp_path / "in")), "id"))
    assert ("Exchange" in plan) == (
        shuffled and spark.sparkContext.defaultParallelism > 2
    )


def test_fingerprint_detects_file_changes_and_ignores_directory_mtime(spark, tmp_path):
    file = tmp_path / "dump.csv"
    file.write_text("one")
    os.utime(file, (1, 1))
    original_fingerprint = fingerprint(spark, str(tmp_path))
    os.utime(tmp_path, (2, 2))
    assert fingerprint(spark, str(tmp_path)) == original_fingerprint
    file.write_text("two")
    assert fingerprint(spark, str(tmp_path)) != original_fingerprint
