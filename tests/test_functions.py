"""Edge-case tests for column expressions. The malformed inputs are synthetic."""

import re
from datetime import date

from pyspark.sql.functions import col

from cartreel.functions.films import description, genre_names, release_year
from cartreel.functions.numbers import ratio_at_least, truncate_to_whole
from cartreel.functions.parsing import finite_or_null, parse_date, safe_double, safe_int
from cartreel.functions.text import ngrams, to_sql_literals, tokens
from tests.support import make_df, tuples


def assert_expression_results(
    spark, expression, cases: dict, data_type: str = "string"
):
    input_df = make_df(spark, [(value,) for value in cases], f"value {data_type}")
    actual = tuples(input_df.select(expression(col("value"))))
    assert {value: row[0] for value, row in zip(cases, actual)} == cases


def test_safe_int(spark):
    valid = {
        "4275": 4275,
        "4275.0": 4275,
        " 4275 ": 4275,
        "0" * 30 + "7": 7,
        "+3": 3,
        "-3.0": -3,
    }
    boundaries = {str(2**63 - 1): 2**63 - 1, str(-(2**63)): -(2**63), str(2**63): None}
    invalid = [
        None,
        "",
        " ",
        "41.5",
        "4.00",
        "4.",
        "1e3",
        "1997-08-20",
        "x9",
        "٤٢",
        "7\n",
        "\t7",
    ]
    assert_expression_results(
        spark, safe_int, valid | boundaries | dict.fromkeys(invalid)
    )


def test_safe_double(spark):
    valid = {"3.5": 3.5, " 4 ": 4.0, "-.5": -0.5, "2.": 2.0, "1e2": 100.0}
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "inf",
        "3,5",
        "four",
        "1d",
        "0x1p3",
        "1e999",
    ]
    assert_expression_results(spark, safe_double, valid | dict.fromkeys(invalid))


def test_truncates_toward_zero_and_nulls_non_finite_values(spark):
    cases = {
        7.9: 7.0,
        -7.9: -7.0,
        1e30: 1e30,
        float("inf"): None,
        float("nan"): None,
        None: None,
    }
    assert_expression_results(
        spark, lambda value: truncate_to_whole(finite_or_null(value)), cases, "double"
    )


def test_parse_date_uses_first_matching_format(spark):
    valid = {
        "2024-03-04": date(2024, 3, 4),
        "03-04-2024": date(2024, 3, 4),
        "25-04-2024": date(2024, 4, 25),
        "29-02-2024": date(2024, 2, 29),
    }
    invalid = [
        None,
        "",
        "2023-02-29",
        "31-04-2024",
        "2024-3-4",
        " 2024-03-04",
        "2024-03-04\n",
    ]
    assert_expression_results(
        spark,
        parse_date,
        valid | dict.fromkeys([*invalid, "45231", "00-00-0000", "0000-01-01"]),
    )


def test_parse_date_accepts_custom_formats(spark):
    cases = {
        "03.04.2024": date(2024, 4, 3),
        "3 Apr 2024": date(2024, 4, 3),
        "03-04-2024": None,
    }
    assert_expression_results(
        spark, lambda text: parse_date(text, ["dd.MM.yyyy", "d MMM yyyy"]), cases
    )


def test_release_year(spark):
    valid = {"1902-09-01": 1902, "1995-1-5": 1995, "1995-07": 1995, " 1995 ": 1995}
    invalid = [
        None,
        "unknown",
        "199?",
        "22",
        "1995-13",
        "1995-02-30",
        "0000-00-00",
        "1995-01-01T10",
    ]
    assert_expression_results(spark, release_year, valid | dict.fromkeys(invalid))


def test_genre_names(spark):
    farce = "{'id': 1, 'name': 'Farce'}"
    kids = "{'id': 2, 'name': \"Kids' Hour\"}"
    valid = {
        f"[{farce}, {kids}, {farce}]": ["Farce", "Kids' Hour", "Farce"],
        '[{"name": " None, {x} ", "id": 3}]': [" None, {x} "],
        r"[{'id': 1, 'name': 'a\'b\xa0c\\xd'}]": ["a'b\xa0c\\xd"],
        "[" + ", ".join([farce] * 3000) + "]": ["Farce"] * 3000,
    }
    malformed = [
        *(None, "", "[]", "None", "7.9", "Fable|Drawn", farce),
        f"[{farce}, {{'id': 2, 'na",
        f"[{farce}] and more",
        f"[{farce}, None]",
        f"[{farce}, {{'id': 2}}]",
        "[{'id': 1, 'name': 5}]",
        "[{'id': 1, 'name': None}]",
        "[{'id': None, 'name': 'Farce'}]",
    ]
    assert_expression_results(
        spark, genre_names, valid | {text: [] for text in malformed}
    )


def test_description_defaults_to_no_separator_and_requires_overview(spark):
    texts_df = make_df(
        spark, [("red", "wine"), ("red ", None), (None, "fox")], "a string, b string"
    )
    a, b = col("a"), col("b")
    actual = tuples(texts_df.select(description(a, b), description(a, b, " ")))
    assert actual == [("redwine", "red wine"), ("red ", "red  "), ("", "")]


def test_tokens_match_python_regex_on_unicode(spark):
    texts = [
        "Red CAFÉ, a fox_1",
        "cafés",
        "Привет 小袋 😀 x",
        "İSTANBUL ΟΔΟΣ",
        "𝐀𝐁 𝐀 ½² 12",
        "",
    ]
    assert_expression_results(
        spark, tokens, {text: re.findall(r"\w\w+", text.lower()) for text in texts}
    )


def test_ngrams_of_short_lists_are_empty(spark):
    cases = {"": [], "aa bb": [], "aa bb cc dd": ["aa bb cc", "bb cc dd"]}
    assert_expression_results(spark, lambda text: ngrams(tokens(text), 3), cases)


def test_sql_literals_round_trip(spark):
    values = [
        "it's",
        "back\\slash\\",
        "line\nbreak",
        "${env:HOME}",
        "`tick` 1.5% _",
        "",
        "小袋",
    ]
    assert (
        spark.range(1).selectExpr(f"array({to_sql_literals(values)})").first()[0]
        == values
    )


def test_ratio_at_least_is_exact_beyond_double_precision(spark):
    large_count = 10**17
    counts_df = make_df(
        spark,
        [(3 * large_count, large_count), (3 * large_count - 1, large_count)],
        "a bigint, b bigint",
    )
    meets_threshold = ratio_at_least([col("a"), col("b")], [col("b"), col("b")], 3.0)
    assert tuples(counts_df.select(meets_threshold)) == [(True,), (False,)]
