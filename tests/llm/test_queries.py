"""Tests that each query returns one row per input row, with the expected leading columns."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from reviewscope.llm import queries
from reviewscope.llm.tables import read_corpus
from reviewscope.session import get_shared_folder
from tests.comparing import assert_rows

LEADING_COLUMNS = {
    queries.deduplicated_lines: "doc_id:bigint,text:string,n_lines:bigint,n_removed:bigint",
    queries.language_model_scores: (
        "doc_id:bigint,held_out:boolean,n_tokens:bigint,n_known:bigint,train_tokens:bigint,"
        "base_score:double,score:double"
    ),
    queries.quality_scores: "doc_id:bigint,held_out:boolean,score:double,predicted:int",
    queries.sentence_pieces: "doc_id:bigint,ids:array<int>,n_tokens:bigint,parity:boolean,round_trip:boolean",
    queries.license_findings: (
        "doc_id:bigint,n_words:bigint,n_base:bigint,first_word:bigint,last_word:bigint,"
        "base_labels:string,labels:string,score:double"
    ),
    queries.embedding_classes: "vec_id:bigint,n_links:bigint,component_id:bigint,kept:boolean",
    queries.page_texts: "page_id:bigint,url:string,text:string,n_chars:bigint",
    queries.document_classes: "doc_id:bigint,class_id:bigint,class_size:bigint,kept:boolean",
    queries.source_mix_usage: "doc_id:bigint,size:bigint,source_size:bigint,target:double,taken:bigint",
    queries.quality_rule_verdicts: (
        "doc_id:bigint,n_words:bigint,word_chars:bigint,n_symbols:bigint,n_dup_lines:bigint,n_repeat_words:bigint,"
        "base_failed:boolean,kept:boolean"
    ),
}
TABLES_BY_ID_COLUMN = {
    "doc_id": "documents",
    "vec_id": "embeddings",
    "page_id": "pages",
}


@pytest.fixture(scope="module")
def results(spark, sample_dir) -> dict:
    """Run the queries concurrently, since each is a sequence of small jobs that leaves cores idle."""
    get_shared_folder(spark)
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(
                lambda query_fn: query_fn(spark, sample_dir).checkpoint(), query
            )
            for query in LEADING_COLUMNS
        }


@pytest.mark.parametrize("query", LEADING_COLUMNS)
def test_query_returns_expected_schema_and_one_row_per_input_row(
    spark, sample_dir, results, query
):
    result = results[query].result()
    id_column = result.columns[0]
    assert result.schema.simpleString().startswith(f"struct<{LEADING_COLUMNS[query]}")
    assert_rows(
        result.select(id_column),
        read_corpus(spark, sample_dir, TABLES_BY_ID_COLUMN[id_column]).select(
            id_column
        ),
    )


def test_sample_texts_match_sentencepiece_and_round_trip(results):
    assert (
        results[queries.sentence_pieces]
        .result()
        .filter("NOT parity OR NOT round_trip")
        .isEmpty()
    )


def test_language_model_training_excludes_held_out_documents(results):
    scores = results[queries.language_model_scores].result().collect()
    assert {row.train_tokens for row in scores} == {
        sum(row.n_tokens for row in scores if not row.held_out)
    }
    assert {row.held_out for row in scores if row.n_known < row.n_tokens} == {True}
