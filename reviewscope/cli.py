"""Command-line interface. Each job has a subcommand that prints the job's report as JSON."""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException, SparkRuntimeException
from pyspark.sql import SparkSession

from reviewscope.jobs.audit import audit_export
from reviewscope.jobs.clean import clean_dump
from reviewscope.jobs.cluster import cluster_dump
from reviewscope.jobs.end_to_end import run_all
from reviewscope.jobs.export import export_csv, export_scored_lines
from reviewscope.jobs.load import load_by_header, load_dump
from reviewscope.jobs.profile import profile_export
from reviewscope.jobs.publish import count_terms, publish_index, upsert_index
from reviewscope.jobs.score import score_export
from reviewscope.jobs.serve import analyse_index, answer_from_tables
from reviewscope.jobs.update import REFRESHED_TABLES, merge_tables, refresh_table
from reviewscope.jobs.verdicts import train_verdict_model
from reviewscope.jobs.word_vectors import train_vectors
from reviewscope.plans.catalogue import QUERIES, parameters
from reviewscope.plans.live import LIVE_TABLES, run_stream
from reviewscope.result import JobResult
from reviewscope.session import build_session


def main(argv: Sequence[str] | None = None) -> int:
    args = vars(_build_parser().parse_args(argv))
    command = args.pop("command")
    job = args.pop("job", None)
    spark_conf = args.pop("conf")
    try:
        if command == "queries":
            print(describe_queries(**args))
        elif report := job(
            build_session(f"reviewscope {command}", dict(spark_conf)), **args
        ).report:
            print(json.dumps(report))
    except (
        FileNotFoundError,
        FileExistsError,
        ValueError,
        AnalysisException,
        SparkRuntimeException,
    ) as error:
        print(f"reviewscope {command}: {error}", file=sys.stderr)
        return 1
    return 0


def describe_queries(name: str | None = None) -> str:
    """Return a one-line summary of each query, or the full description and parameters of the named query."""
    if name is None:
        return "\n".join(
            f"{name:<32} {_get_docstring_summary(query)}"
            for name, query in QUERIES.items()
        )
    param_lines = [
        f"  --param {key}={json.dumps(default)}"
        for key, default in parameters(name).items()
    ]
    return "\n".join([inspect.getdoc(QUERIES[name]).replace("``", ""), *param_lines])


def run_query(
    spark: SparkSession,
    name: str,
    data_dir: str,
    output: str | None = None,
    param: Sequence[tuple[str, str]] = (),
) -> JobResult:
    """Run a named query on a directory of tables, and show the first rows or write the full result."""
    query_params = {key: json.loads(value) for key, value in param}
    if unknown_params := query_params.keys() - parameters(name):
        raise ValueError(f"{name} has no parameter {min(unknown_params)}")
    result_df = QUERIES[name](spark, data_dir, **query_params)
    if output is None:
        result_df.show(truncate=60)
        return JobResult(result_df, {})
    result_df.write.parquet(output)
    return JobResult(result_df, {"output": output})


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="reviewscope", description="Review analytics on Spark."
    )
    parser.add_argument(
        "--conf", **_key_value_arg_options("a Spark setting"), default=[]
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add_command(
        command: str, job: Callable[..., JobResult], *positional_args: str
    ) -> Callable:
        """Register a subcommand and return its ``add_argument``. Omitted options use the job's defaults."""
        summary = _get_docstring_summary(job)
        subparser = subparsers.add_parser(
            command,
            help=summary,
            description=summary,
            argument_default=argparse.SUPPRESS,
        )
        subparser.set_defaults(job=job)
        for name in positional_args:
            subparser.add_argument(name)
        return subparser.add_argument

    add_command("load", load_dump, "dump_path", "output_path")

    add_arg = add_command("load-by-header", load_by_header, "dump_path", "output_path")
    add_arg(
        "--spelling",
        dest="spellings",
        **_key_value_arg_options("a name in the headers and the column that it means"),
    )

    add_arg = add_command("clean", clean_dump, "dump_path", "output_path")
    add_arg(
        "--limit", type=int, help="keep only this many reviews, the first by row_no"
    )

    add_command("audit", audit_export, "export_path", "output_path")
    add_command("score", score_export, "export_path", "output_path")

    add_arg = add_command("profile", profile_export, "export_path", "output_path")
    add_arg(
        "--legacy-labels", action="store_true", help="label profiles as old outputs do"
    )

    add_command("export-csv", export_csv, "reviews_path", "output_path")
    add_command("export-scored", export_scored_lines, "reviews_path", "output_path")

    add_arg = add_command("train-vectors", train_vectors, "dump_path", "output_path")
    add_arg(
        "--min-count", type=int, help="give a vector to the words that occur this often"
    )

    add_arg = add_command(
        "train-verdicts", train_verdict_model, "dump_path", "vectors_path", "model_path"
    )
    add_arg(
        "--training-end",
        type=int,
        help="test on the reviews written from this time on, in epoch seconds",
    )

    add_arg = add_command(
        "cluster", cluster_dump, "dump_path", "vectors_path", "output_path"
    )
    add_arg(
        "-l",
        "--limit",
        type=int,
        help="make it a trial on this many rows, 1,000,000 at most",
    )
    add_arg(
        "--no-save", dest="save", action="store_false", help="report without writing"
    )
    add_arg("-k", type=int, help="the number of clusters")
    add_arg("--seed", type=int)

    add_arg = add_command(
        "publish", publish_index, "scored_path", "clusters_path", "index_path"
    )
    add_arg(
        "--limit",
        type=int,
        help="publish only this many documents, the first by review_id",
    )

    add_command(
        "upsert-index", upsert_index, "scored_path", "clusters_path", "index_path"
    )
    add_command("count-terms", count_terms, "index_path", "counts_path")
    add_command("analyse", analyse_index, "index_path", "tables_path")

    add_arg = add_command(
        "answer", answer_from_tables, "tables_path", "requests_path", "output_path"
    )
    add_arg(
        "--ranked",
        action="store_true",
        help="treat the requests as word searches, ranked by relevance",
    )

    add_command(
        "run-all", run_all, "dump_path", "vectors_path", "work_path", "index_path"
    )

    input_paths_options = {
        "nargs": "+",
        "help": "dumps, raw or typed, and Parquet tables of crawl deliveries",
    }
    add_arg = add_command("merge", merge_tables, "table_path")
    add_arg("input_paths", **input_paths_options)

    add_arg = add_command("refresh", refresh_table)
    add_arg("name", choices=REFRESHED_TABLES)
    add_arg("table_path")
    add_arg("input_paths", **input_paths_options)

    add_arg = add_command("stream", run_stream)
    add_arg("name", choices=LIVE_TABLES)
    add_arg(
        "data_dir",
        help="a folder of tables, in which the streamed ones are folders that files arrive in",
    )
    add_arg("table_path")
    add_arg(
        "--every",
        help="keep running, and look for new files at an interval such as '5 minutes'",
    )

    add_arg = add_command("query", run_query, "name", "data_dir")
    add_arg("--output", help="a new folder for the result, as Parquet")
    add_arg("--param", **_key_value_arg_options("a parameter of the query, as JSON"))

    subparsers.add_parser(
        "queries", help="List the named queries, or describe one."
    ).add_argument("name", nargs="?")
    return parser


def _key_value_arg_options(help_text: str) -> dict:
    def key_value_pair(text: str) -> tuple[str, str]:
        name, value = text.split("=", 1)
        return name, value

    return {
        "action": "append",
        "type": key_value_pair,
        "metavar": "NAME=VALUE",
        "help": f"{help_text}; may be repeated",
    }


def _get_docstring_summary(function: Callable) -> str:
    return function.__doc__.splitlines()[0].replace("``", "")
