"""End-to-end tests for the corpus pipeline."""

import random
import time
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from reviewscope.llm.pieces import decode_pieces
from reviewscope.llm.queries import load_piece_model
from reviewscope.llm.tables import materialise
from reviewscope.session import SHUFFLE_CLEANUP_SETTING
from tests.comparing import assert_rows
from tests.llm import made_up


def write_data_dir(data_dir, rows: list[dict], labels: list[int]) -> str:
    pq.write_table(
        pa.Table.from_pylist(rows, made_up.DOCUMENT), data_dir / "documents.parquet"
    )
    columns = {
        "doc_id": pa.array(range(len(labels)), pa.int64()),
        "quality": pa.array(labels, pa.int32()),
    }
    pq.write_table(pa.table(columns), data_dir / "labels.parquet")
    return str(data_dir)


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    rng = random.Random(0)
    texts = [made_up.prose(rng) for _ in range(90)] + [
        made_up.make_corrupted_text(rng, kind) for kind in range(30)
    ]
    unique_line = made_up.make_sentence(rng, 25)
    words = texts[2].split()
    rewrapped = f"{' '.join(words[:40])}\n{' '.join(words[40:])}"
    texts += [
        texts[0],
        f"{texts[1].splitlines()[0]}\n{unique_line}",
        rewrapped,
        None,
        "",
    ]
    rows = [
        row | {"source": ["a", "b", None][row["doc_id"] % 3]}
        for row in made_up.make_rows(texts)
    ]
    rows += [rows[3], dict.fromkeys(rows[0]) | {"text": made_up.prose(rng)}]
    data_dir = write_data_dir(tmp_path, rows, [1] * 90 + [0] * 30)

    results = [made_up.add_conflicting_columns(made_up.make_df(spark, rows))]
    for name, stage in corpus_pipeline.STAGES:
        results.append(materialise(stage(spark, results[-1], data_dir), name))
    assert all(result.dtypes == results[0].dtypes for result in results[:-1])
    quality_filtered, line_deduped, near_deduped, mixed = (
        result.select("doc_id", "text", "n_chars").collect() for result in results[1:-1]
    )

    clean_ids = [(doc_id,) for doc_id in (*range(90), None)]
    assert_rows(
        [row[:1] for row in quality_filtered],
        clean_ids + [(3,), (120,), (121,), (122,)],
    )
    assert_rows([row[:1] for row in line_deduped], clean_ids + [(121,), (122,)])
    assert (121, unique_line, len(unique_line)) in line_deduped
    assert_rows([row[:1] for row in near_deduped], clean_ids + [(121,)])
    assert set(mixed) < set(near_deduped) and len(mixed) > len(set(mixed))
    assert_rows(
        decode_pieces(results[-1], load_piece_model()).select("doc_id", "text"),
        [row[:2] for row in mixed],
    )


def test_line_dedup_cleans_up_shuffle_files(spark, tmp_path):
    local_dirs = (
        spark.sparkContext._jsc.sc()
        .env()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files() -> set[Path]:
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).rglob("shuffle_*.data")
        }

    rng = random.Random(0)
    existing_files = list_shuffle_files()
    docs = made_up.make_df(
        spark, made_up.make_rows([made_up.prose(rng) for _ in range(20)] * 2)
    )
    deduped = corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path))
    deadline = time.monotonic() + 5
    while list_shuffle_files() - existing_files and time.monotonic() < deadline:
        time.sleep(0.1)
    assert not list_shuffle_files() - existing_files
    assert deduped.count() == 20 and spark.conf.get(SHUFFLE_CLEANUP_SETTING) == "false"


def test_line_dedup_does_not_retain_large_query_plans(
    spark, tmp_path, monkeypatch, capsys
):
    rng = random.Random(0)
    docs = made_up.make_df(
        spark, made_up.make_rows([made_up.prose(rng) for _ in range(20)] * 2)
    )
    original_write = type(docs).write.fget
    # The Spark session retains the formatted plan for every table it writes.
    monkeypatch.setattr(
        type(docs),
        "write",
        property(lambda df: df.explain("formatted") or original_write(df)),
    )
    deduped = materialise(
        corpus_pipeline.remove_repeated_lines(spark, docs, str(tmp_path)), "unrepeated"
    )
    n_plan_chars = len(capsys.readouterr().out)
    assert deduped.count() == 20 and 0 < n_plan_chars < 400_000


def test_pipeline_handles_empty_corpus(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_data_dir(tmp_path, [], [])).count() == 0
