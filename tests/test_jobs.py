"""Integration tests for batch jobs on real files: outputs, reports, input validation and resuming after failure."""

import json
from pathlib import Path

import pytest

from reviewscope.cli import main
from reviewscope.incremental.scores import AppScoreStats
from reviewscope.jobs import end_to_end
from reviewscope.jobs.audit import audit_export
from reviewscope.jobs.clean import clean_dump
from reviewscope.jobs.cluster import cluster_dump
from reviewscope.jobs.load import load_dump
from reviewscope.jobs.publish import (
    count_terms,
    open_index,
    publish_index,
    upsert_index,
)
from reviewscope.jobs.score import score_export
from reviewscope.plans.catalogue import QUERIES
from reviewscope.plans.publishing import dump_to_index
from reviewscope.plans.publishing_sql import DUMP_DOCUMENTS_WITHOUT_CLUSTER
from reviewscope.plans.scores import app_score_stats, best_reviews_every_app
from reviewscope.schemas import FILE_ARCHIVE, REVIEW, UPDATE, WORD_VECTOR
from reviewscope.sources.dump import read_reviews
from reviewscope.sources.loaded_dump import LoadedDump
from tests import made_up
from tests.comparing import assert_matches_sql, assert_rows

REVIEWS = made_up.reviews(
    {"review": 'story\nplot, "ending"', "votes_helpful": 5},
    {"review": "quest lore, app_id", "author_playtime_forever": 100.0},
    {"review": "lag\ncrash\tbug"},
    {"review": "patch server", "app_id": 2},
    {"review": "story", "recommended": False},
    {"review": "histoire", "language": "french"},
)


@pytest.fixture
def dump(tmp_path) -> str:
    (tmp_path / "dump").mkdir()
    (tmp_path / "dump" / "1.csv").write_text(
        made_up.format_csv_content(REVIEWS) + "made up,broken record\n"
    )
    return str(tmp_path / "dump")


@pytest.fixture
def vectors(tmp_path) -> str:
    return made_up.write_parquet(
        tmp_path / "vectors.parquet", made_up.word_vectors(), WORD_VECTOR
    )


@pytest.fixture
def text_file(tmp_path):
    def write_lines(name: str, *lines: str) -> str:
        (tmp_path / name).write_text("".join(f"{line}\n" for line in lines))
        return str(tmp_path / name)

    return write_lines


@pytest.fixture
def run(capsys):
    """Return a helper that runs a CLI command, asserts success and returns its parsed JSON report."""

    def run_command(*args: str) -> dict:
        assert main(args) == 0
        return json.loads(capsys.readouterr().out)

    return run_command


def read_output_lines(output_dir) -> list[str]:
    return [
        line
        for file in sorted(Path(output_dir).glob("part-*"))
        for line in file.read_text().splitlines()
    ]


def make_review_export_line(**overrides) -> str:
    return made_up.format_export_line(
        made_up.row_to_fields(made_up.review(**overrides))
    )


def test_cli_pipeline_from_raw_files_to_query(spark, tmp_path, dump, vectors, run):
    export_dir, scored_dir, clusters_dir, best_dir = (
        str(tmp_path / name) for name in ("export", "scored", "ids", "best")
    )
    expected_counts = {
        "headers": 1,
        "set_aside": 1,
        "reviews": 6,
        "english_reviews": 5,
        "changed_app_names": 0,
    }
    assert run("clean", dump, export_dir) == expected_counts
    assert {line.count("\t") for line in read_output_lines(export_dir)} == {23}
    assert run("profile", export_dir, str(tmp_path / "profiles"))["profiled"] == 5
    assert run("score", export_dir, scored_dir)["scored"] == 5
    assert '0\tstoryplot, "ending"\t1\t15.000\t9.250\t15.000\t4' in read_output_lines(
        scored_dir
    )
    assert run("cluster", dump, vectors, clusters_dir)["silhouette"] > 0.9
    publish_report = run(
        "publish", scored_dir, clusters_dir, str(tmp_path / "indexed_reviews.parquet")
    )
    assert (
        publish_report["usable_scored_lines"],
        publish_report["usable_cluster_lines"],
    ) == (5, 4)

    run(
        "query",
        "app_best_reviews",
        str(tmp_path),
        "--param",
        "app_id=1",
        "--param",
        "n=2",
        "--output",
        best_dir,
    )
    assert_rows(
        spark.read.parquet(best_dir).select("hit_rank", "review_id", "review_score"),
        [(1, 0, 15.0), (2, 1, 12.0)],
    )


def test_merge_and_refresh_commands_are_incremental(spark, tmp_path, dump, run):
    loaded_dir = str(tmp_path / "loaded")
    assert run("load", dump, loaded_dir) == {"reviews": 6, "quarantined": 1}
    updates = [
        made_up.update(1, review_id=0, votes_helpful=1),
        made_up.update(2, review_id=None),
    ]
    updates_path = made_up.write_parquet(tmp_path / "crawl.parquet", updates, UPDATE)
    merged_dir = str(tmp_path / "reviews.parquet")
    stats_dir = str(tmp_path / "stats")
    for version, path in enumerate([loaded_dir, updates_path]):
        assert run("merge", merged_dir, path) == {"rows_without_review_id": version}
        assert run("refresh", "app-stats", stats_dir, path) == {"version": version}

    expected = [(1, 5, 8.6, 12.0), (2, 1, 10.0, 10.0)]
    assert_rows(AppScoreStats(spark, stats_dir).read(), expected)
    assert_rows(app_score_stats(spark, str(tmp_path)).drop("score_sum"), expected)
    assert run("refresh", "ratings", str(tmp_path / "ratings"), merged_dir) == {
        "version": 0
    }
    best_reviews_df = best_reviews_every_app(spark, str(tmp_path), n=2)
    assert_rows(
        best_reviews_df.select("review_id", "review_score"),
        [(1, 12.0), (0, 11.0), (3, 10.0)],
    )


def test_exports_read_merged_table_and_never_overwrite_input(
    spark, tmp_path, dump, run
):
    merged_dir, csv_dir, scored_dir = (
        str(tmp_path / name) for name in ("merged", "files", "scored")
    )
    run("merge", merged_dir, dump)
    run("export-scored", merged_dir, scored_dir)
    assert "5\thistoire\t1\t10.000\t9.400\t15.000\t5" in read_output_lines(scored_dir)
    run("export-csv", merged_dir, csv_dir)
    assert (
        main(["export-csv", csv_dir, f"file:{csv_dir}/"])
        == main(["export-csv", merged_dir, scored_dir])
        == 1
    )
    assert_rows(read_reviews(spark, csv_dir), [row.values() for row in REVIEWS])


def test_term_counts_reflect_index_upserts_and_overwrites(spark, tmp_path, text_file):
    index_dir = str(tmp_path / "index")
    clusters_path = text_file("ids", "1,7", "2,7")

    def publish(job, review_id: int, text: str) -> None:
        job(
            spark,
            text_file(text, f"{review_id}\t{text}\t\t\t\t\t"),
            clusters_path,
            index_dir,
        )

    def collect_counts() -> dict:
        return dict(
            count_terms(spark, index_dir, str(tmp_path / "counts"))
            .rows.drop("cluster_id")
            .collect()
        )

    publish(publish_index, 1, "old game")
    assert collect_counts() == {"old": 1, "game": 1}
    publish(upsert_index, 2, "good game")
    publish(upsert_index, 1, "new game")
    assert collect_counts() == collect_counts() == {"good": 1, "new": 1, "game": 2}
    publish(publish_index, 2, "alone")
    assert collect_counts() == {"alone": 1}


def test_stream_command_ingests_only_new_files(spark, tmp_path, run):
    source_dir = tmp_path / "review_updates.parquet"
    sink_dir = str(tmp_path / "live")
    source_dir.mkdir()
    for batch_no in (1, 2):
        updates = [
            made_up.update(batch_no),
            made_up.update(10 + batch_no, review_id=None),
        ]
        made_up.write_parquet(source_dir / f"{batch_no}.parquet", updates, UPDATE)
        assert run("stream", "scores", str(tmp_path), sink_dir) == {
            "batches": 1,
            "rows_without_review_id": 1,
        }
    assert run("stream", "scores", str(tmp_path), sink_dir) == {"batches": 0}
    assert_rows(
        spark.read.parquet(f"{sink_dir}/table").select("update_id"), [(1,), (2,)]
    )


def test_command_reports_missing_input(spark, tmp_path, vectors, capsys):
    assert (
        main(["cluster", str(tmp_path / "absent"), vectors, str(tmp_path / "out")]) == 1
    )
    assert "absent does not exist" in capsys.readouterr().err


@pytest.mark.parametrize(
    "arguments, complaint",
    [
        (["absent"], "no query absent"),
        (["app_best_reviews", "--param", "size=3"], "no parameter size"),
        (["app_best_reviews"], "indexed_reviews.parquet"),
    ],
)
def test_query_command_reports_failure_reason(
    spark, tmp_path, capsys, arguments, complaint
):
    assert main(["query", *arguments, str(tmp_path)]) == 1
    assert complaint in capsys.readouterr().err


def test_queries_are_listed_and_described(capsys):
    assert main(["queries"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        QUERIES
    )
    assert main(["queries", "cluster_tree"]) == 0
    assert "--param depth=3" in capsys.readouterr().out


@pytest.mark.parametrize("job", [clean_dump, score_export, audit_export])
def test_job_rejects_existing_output_directory(spark, tmp_path, dump, job):
    with pytest.raises(FileExistsError):
        job(spark, dump, str(tmp_path))


def test_clean_applies_limit_after_language_filter(spark, tmp_path, dump):
    cleaned_df = clean_dump(spark, dump, str(tmp_path / "out"), limit=3).rows
    assert_rows(
        cleaned_df.select("review"),
        [('storyplot, "ending"',), ("quest lore, app_id",), ("lagcrashbug",)],
    )


def test_tab_or_line_break_in_app_name_does_not_corrupt_export(spark, tmp_path):
    rows = made_up.reviews(
        {"app_name": "Ga\tme"}, {"app_name": "Ga\nme", "votes_helpful": 21}, {}
    )
    (tmp_path / "dump.csv").write_text(made_up.format_csv_content(rows))
    clean_result = clean_dump(
        spark, str(tmp_path / "dump.csv"), str(tmp_path / "export")
    )
    assert clean_result.report["changed_app_names"] == 2
    scored_df = score_export(
        spark, str(tmp_path / "export"), str(tmp_path / "scored")
    ).rows
    assert_rows(
        scored_df.select("review_id", "app_avg_score"),
        [(0, 17.0), (1, 17.0), (2, 17.0)],
    )


@pytest.mark.parametrize("limit", [-1, 1_000_001])
def test_trial_rejects_out_of_range_limit(spark, tmp_path, dump, vectors, limit):
    with pytest.raises(ValueError, match="1 to 1,000,000 rows"):
        cluster_dump(spark, dump, vectors, str(tmp_path / "ids"), limit=limit)


def test_reload_ingests_only_new_files(spark, tmp_path, dump):
    table_dir = str(tmp_path / "table")
    assert load_dump(spark, dump, table_dir).report == {"reviews": 6, "quarantined": 1}
    new_review = made_up.review(review_id=99)
    Path(dump, "0.csv").write_text(made_up.format_csv_content([new_review]))
    for _ in range(2):
        assert load_dump(spark, dump, table_dir).report == {
            "reviews": 7,
            "quarantined": 1,
        }
    loaded_dump = LoadedDump(spark, table_dir)
    assert_rows(
        loaded_dump.reviews().select(REVIEW.names),
        [row.values() for row in [*REVIEWS, new_review]],
    )
    assert loaded_dump.quarantine().first().record == "made up,broken record"


def test_load_report_includes_empty_and_header_only_files(spark, tmp_path):
    files = [
        {"file_no": 1, "content": ""},
        {"file_no": 2, "content": made_up.format_csv_content([])},
    ]
    archive_path = made_up.write_parquet(
        tmp_path / "files.parquet", files, FILE_ARCHIVE
    )
    report_df = load_dump(spark, archive_path, str(tmp_path / "table")).rows.drop(
        "file_path"
    )
    assert_rows(
        report_df, [(1, 0, 0, 0, 0, 0, 0, None, None), (2, 1, 0, 0, 0, 0, 0, [], [])]
    )


def test_trial_and_no_save_runs_do_not_write_full_output(
    spark, tmp_path, dump, vectors
):
    output_dir = tmp_path / "ids"
    assert (
        cluster_dump(spark, dump, vectors, str(output_dir), limit=0, save=False).report[
            "rows_loaded"
        ]
        == 6
    )
    assert (
        cluster_dump(spark, dump, vectors, str(output_dir), limit=3).report[
            "rows_loaded"
        ]
        == 3
    )
    assert not output_dir.exists()
    assignments = dict(
        line.split(",") for line in read_output_lines(f"{output_dir}_sample")
    )
    assert assignments.pop("review_id") == "cluster_id"
    assert assignments["0"] == assignments["1"] != assignments["2"]


def test_publish_overwrites_index_and_upsert_preserves_other_rows(
    spark, tmp_path, text_file
):
    index_dir = str(tmp_path / "index")
    clusters_path = text_file("ids", "review_id,cluster_id", "1,7", "2,8", "2,9", "2,")
    first_path = text_file("first", "1\told\t5\t1.000\t1.000\t1.000\t1")
    second_path = text_file("second", "2\tearly\t\t\t\t\t", '2\t"late"\t\t\t\t\t')

    def read_index():
        return (
            open_index(spark, index_dir)
            .read()
            .select("review_id", "review_text", "cluster_id")
        )

    publish_index(spark, first_path, clusters_path, index_dir)
    for _ in range(2):
        upsert_index(spark, second_path, clusters_path, index_dir)
        assert_rows(read_index(), [(1, "old", 7), (2, '"late"', 9)])
    publish_index(spark, second_path, clusters_path, index_dir)
    assert_rows(read_index(), [(2, '"late"', 9)])


def test_publish_with_limit_keeps_smallest_ids_and_counts_all_lines(
    spark, tmp_path, text_file
):
    scored_path = text_file(
        "scored", *[f"{review_id}\t\t\t\t\t\t" for review_id in (9, 1, 5, 7, 7)], ""
    )
    result = publish_index(
        spark,
        scored_path,
        text_file("ids", "5,0", "7,0", "9,0", "1,"),
        str(tmp_path / "index"),
        limit=2,
    )
    assert_rows(result.rows.select("review_id"), [(5,), (7,)])
    assert result.report == {
        "usable_scored_lines": 5,
        "usable_cluster_lines": 3,
        "unusable_lines": 2,
    }


def test_end_to_end_run_resumes_from_completed_stages(
    spark, tmp_path, dump, vectors, monkeypatch
):
    def run_pipeline():
        return end_to_end.run_all(
            spark, dump, vectors, str(tmp_path / "work"), str(tmp_path / "index")
        )

    with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
        patch.setattr(
            end_to_end,
            "_cluster",
            lambda df, _: df.selectExpr("int(raise_error('stopped')) x"),
        )
        run_pipeline()
    result = run_pipeline()
    counts = {"cleaned": 5, "scored": 5, "clustered": 4, "published": 4}
    assert result.report == counts | {"reused_stages": ["cleaned", "scored"]}
    # Review 2 has in-vocabulary tokens only if it is tokenised before its line break and tab are stripped.
    assignments = dict(result.rows.select("review_id", "cluster_id").collect())
    assert assignments[0] == assignments[1] != assignments[2] == assignments[3]

    Path(dump, "2.csv").write_text(
        made_up.format_csv_content([made_up.review(review_id=99)])
    )
    assert run_pipeline().report == {
        stage: count + 1 for stage, count in counts.items()
    } | {"reused_stages": []}


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir"])
def test_end_to_end_run_deduplicates_to_max_record_per_review(spark, request, data):
    data_dir = request.getfixturevalue(data)
    index_df = dump_to_index(spark, data_dir)
    assert_matches_sql(
        index_df.drop("cluster_id"), DUMP_DOCUMENTS_WITHOUT_CLUSTER, data_dir
    )
    assert {row.cluster_id for row in index_df.collect()} == {0, 1}
