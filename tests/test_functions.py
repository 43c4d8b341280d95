"""Tests for column expressions: strict field parsing, text processing, scores and profiles."""

import datetime
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from reviewscope.functions import text
from reviewscope.functions.fields import parse_as_type, unquote
from reviewscope.functions.score import ScoreWeights, score
from reviewscope.functions.selection import utc_day
from reviewscope.operators.scoring import with_scored_line
from reviewscope.schemas import BIGINT, DOUBLE, FLAG, TEXT
from tests import brute_force, made_up


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases: dict, input_type: str = "string") -> None:
        input_df = spark.createDataFrame(
            [(value,) for value in cases], f"value {input_type}"
        )
        assert (
            dict(input_df.select("value", column_fn(F.col("value"))).collect()) == cases
        )

    return assert_cases


@pytest.fixture
def check_reading(check):
    """Return a helper that asserts ``parse_as_type`` parses each key of ``cases`` to its value."""

    def assert_cases(data_type, cases: dict) -> None:
        check(lambda _: parse_as_type("value", data_type), cases)

    return assert_cases


def column(df, name: str) -> list:
    return [row[name] for row in df.orderBy("row_no").collect()]


def test_bigint_parsing_accepts_only_optional_minus_and_ascii_digits_within_64_bits(
    check_reading,
):
    valid_cases = {
        "0": 0,
        "-007": -7,
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
    }
    invalid_cases = dict.fromkeys(
        [*made_up.UNPARSABLE_VALUES, "7\n", "7 ", "1.0", "1e3", "-", "--1", "", None]
    )
    edge_cases = {
        "-0": 0,
        "0" * 30 + "1": 1,
        "-9223372036854775809": None,
        "1" + "0" * 30: None,
        "0x10": None,
    }
    check_reading(BIGINT, valid_cases | invalid_cases | edge_cases)


def test_double_parsing_accepts_only_finite_values_in_decimal_or_scientific_notation(
    check_reading,
):
    valid_cases = {
        "7": 7.0,
        "-0.25": -0.25,
        "1.5E3": 1500.0,
        "2e-2": 0.02,
        "9223372036854775808": 2.0**63,
    }
    invalid_cases = dict.fromkeys(
        [
            "nan",
            "inf",
            "1e999",
            "-1e999",
            ".5",
            "5.",
            "+1",
            "1d",
            "0x1p3",
            "1.0\n",
            None,
        ]
    )
    check_reading(
        DOUBLE,
        valid_cases | invalid_cases | {"1e-999": 0.0, "007.5": 7.5, "9" * 400: None},
    )


def test_flag_parsing_accepts_only_case_insensitive_true_or_false(check_reading):
    invalid_cases = dict.fromkeys(["yes", "1", "t", " true", "true\n", "falſe", None])
    check_reading(FLAG, {"True": True, "fALSE": False} | invalid_cases)


def test_unquote_removes_only_well_formed_quoting(check):
    unchanged_cases = {
        value: value for value in ['"', '"open', '"a"b"', '"a""', 'a""b', ' "a"']
    }
    check(
        unquote,
        {'"a ""b"" \\"': 'a "b" \\', '""""': '"', '""': "", "": ""} | unchanged_cases,
    )


def test_text_parsing_converts_only_empty_strings_to_null(check_reading):
    check_reading(TEXT, {"": None, " ": " ", "null": "null", None: None})


def test_single_line_removes_only_line_breaks_and_tabs(check):
    check(
        text.single_line, {" a\r\nb\tc  ": " abc  ", "\n\t": None, "": None, None: None}
    )


def test_terms_keep_digits_accents_and_inner_apostrophes(check):
    long_term = "a'" * 20_000 + "a"
    cases = {
        "Don't stop, 10/10 v1.2": ["don't", "stop", "10", "10", "v1", "2"],
        "'Tis o''clock, YOU’LL Café_": ["tis", "o", "clock", "you’ll", "café_"],
        long_term: [long_term],
        "👍": [],
        None: None,
    }
    check(text.terms, cases)


def test_terms_are_locale_independent(spark, check):
    locale = spark._jvm.com.ibm.icu.util.ULocale
    original_locale = locale.getDefault()
    locale.setDefault(locale("tr_TR"))
    try:
        check(text.terms, {"IT IS A CAFÉ": ["it", "is", "a", "café"]})
    finally:
        locale.setDefault(original_locale)


def test_tokens_are_letter_sequences_with_accents_stripped(check):
    cases = {
        "Don't CAFÉ 60fps _x": ["don", "cafe", "fps"],
        f"café {'x' * 15} {'y' * 16} a_ m²": ["cafe", "x" * 15, "a_", "m²"],
        unicodedata.normalize("NFD", "한국어") + " ΟΔΟΣ İyi": ["한국어", "οδος", "iyi"],
        "": [],
        None: [],
    }
    check(text.tokens, cases)


# Use only Unicode 3.2 characters, which Python and Arrow treat identically even if their Unicode versions differ.
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.none()
        | st.text(
            st.characters(codec="utf-8").filter(
                lambda character: unicodedata.ucd_3_2_0.category(character) != "Cn"
            )
        )
    )
)
def test_tokenise_matches_reference_on_arbitrary_text(texts):
    assert text.tokenise(pa.array(texts, pa.string())).to_pylist() == list(
        map(brute_force.tokens, texts)
    )


def test_utc_day_ignores_session_time_zone(check, configure):
    configure({"spark.sql.session.timeZone": "Pacific/Auckland"})
    check(
        utc_day,
        {86_399: datetime.date(1970, 1, 1), 86_400: datetime.date(1970, 1, 2)},
        "bigint",
    )


def test_score_is_zero_unless_recommended(spark):
    metrics = {"author_playtime_forever": 100.0, "votes_helpful": 2**32}
    null_metrics = dict.fromkeys(metrics)
    rows = made_up.reviews(
        metrics,
        null_metrics,
        metrics | {"recommended": False},
        metrics | {"recommended": None},
    )
    scored_df = made_up.create_dataframe(spark, rows).withColumns(
        {"usual": score(), "other": score(ScoreWeights(1, 1, 0))}
    )
    assert column(scored_df, "usual") == [12 + 2**32, 10, 0, 0]
    assert column(scored_df, "other") == [101, 1, 0, 0]


def test_formatted_scores_round_half_away_from_zero(spark):
    rows = made_up.reviews(
        {"author_playtime_forever": 0.025, "votes_helpful": -9, "review": "a\tb\r\n"},
        {
            "author_playtime_forever": -0.025,
            "votes_helpful": -11,
            "app_id": None,
            "review_id": None,
            "review": None,
        },
        {"author_playtime_forever": 0.05, "app_id": 2},
        {"recommended": False, "app_id": 2},
        {"author_playtime_forever": 5e22, "app_id": 3},
    )
    large_score = f"{10**21}.000"
    assert column(with_scored_line(made_up.create_dataframe(spark, rows)), "line") == [
        "0\ta b\t1\t1.001\t1.001\t1.001\t1",
        "\t\t\t-1.001\t-1.001\t-1.001\t1",
        "2\tstory\t2\t10.001\t5.001\t10.001\t2",
        "3\tstory\t2\t0.000\t5.001\t10.001\t2",
        f"4\tstory\t3\t{large_score}\t{large_score}\t{large_score}\t1",
    ]
