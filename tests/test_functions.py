"""Example-based tests for column expressions. The malformed inputs are synthetic."""

import json
from datetime import date
from decimal import Decimal
from random import Random

from pyspark.sql.functions import col, concat, length, lit, repeat

from tests.builders import make_df
from toteflow.functions import dates, json_text, numbers, text, totes
from toteflow.schemas import QUANTITY


def assert_maps_examples(spark, column_fn, examples: dict, data_type: str = "string"):
    input_df = make_df(spark, f"value {data_type}", [(value,) for value in examples])
    assert dict(input_df.select("value", column_fn("value")).collect()) == examples


def test_parses_order_dates(spark):
    valid = {
        "12/07/68": date(2025, 7, 12),
        "12/07/25": date(2025, 7, 12),
        "12-07-68 10:30": date(2025, 7, 12),
        "01/01/43": date(2000, 1, 1),
        "01/01/42": date(2042, 1, 1),
        "29/02/67": date(2024, 2, 29),
        "12/07/2025": date(2020, 7, 12),
    }
    invalid = [
        "29/02/68",
        "31/02/68",
        "ab/cd/ef",
        "1/7/68",
        "2025-07-12",
        "๑๒/๐๗/๖๘",
        "",
        None,
    ]
    assert_maps_examples(spark, dates.order_date, valid | dict.fromkeys(invalid))


def test_parses_archive_dates(spark):
    invalid = [
        "4/10/2025",
        "04/10/2025 ",
        "04/10/2025\n",
        "04-10-2025",
        "31/11/2025",
        "01/01/0000",
        "04/10/25",
    ]
    valid = {"04/10/2025": date(2025, 10, 4), "04/10/2568": date(2568, 10, 4)}
    assert_maps_examples(
        spark, dates.archive_date, valid | dict.fromkeys([*invalid, None])
    )


def test_parses_plain_decimals(spark):
    valid = {
        " 12 ": "12",
        "+1.005": "1.01",
        "-1.005": "-1.01",
        ".5": "0.5",
        "5.": "5",
        "0." + "4" * 50: "0.44",
    }
    invalid = [
        "1e2",
        "1,000",
        "\t1",
        "1\n",
        "๓",
        "- 1",
        ".",
        "",
        "9" * 17,
        "9" * 16 + ".995",
        "NaN",
        None,
    ]
    expected = {
        value: Decimal(number) for value, number in valid.items()
    } | dict.fromkeys(invalid)
    assert_maps_examples(
        spark, lambda value: numbers.parse_decimal(value, QUANTITY), expected
    )


def test_parses_integers(spark):
    invalid = dict.fromkeys(["3.0", "", "2147483648", "1 2", None])
    assert_maps_examples(
        spark, numbers.whole_number, {" -7 ": -7, "+7": 7, "0" * 20 + "7": 7, **invalid}
    )
    assert_maps_examples(
        spark, numbers.unsigned_number, {" 007": 7, "+7": None, "-7": None, **invalid}
    )


def test_formats_numbers_with_separators(spark):
    examples = {
        "2.125": "2.13",
        "-2.125": "-2.13",
        "1234567.5": "1,234,567.50",
        "0.004": "0.00",
        "-0.004": "0.00",
    }
    expected = {Decimal(number): formatted for number, formatted in examples.items()}
    assert_maps_examples(
        spark,
        lambda value: numbers.format_with_separators(value, 2),
        {**expected, None: None},
        "decimal(38,3)",
    )


def test_padding(spark):
    assert_maps_examples(
        spark,
        lambda value: text.to_fixed_width(value, "00", 2),
        {"4": "04", "123": "23", "": "00", None: None},
    )
    assert_maps_examples(
        spark,
        lambda value: text.to_fixed_width(value, "0000", 5),
        {"42": "00042", "": "0000"},
    )
    assert_maps_examples(
        spark,
        lambda value: text.zero_pad(value, 2),
        {4: "04", 123: "123", None: None},
        "int",
    )


def test_upper_case(spark, configure):
    configure({"spark.sql.icu.caseMappings.enabled": "false"})
    assert_maps_examples(
        spark,
        text.upper_case,
        {
            "cdc kk": "CDC KK",
            "รถ a": "รถ A",
            "crème straße": "CRÈME STRASSE",
            None: None,
        },
    )


def test_builds_and_formats_tote_ids(spark):
    examples = [
        (date(2025, 9, 30), 42, 3, "2", "093000042032", "D093000042032"),
        (date(2025, 10, 4), 42, 3, "2", "100400042032", "DA0400042032"),
        (date(2025, 11, 1), 7, 1, "4", "110100007014", "DB0100007014"),
        (date(2025, 12, 25), 123456, 105, "M1", "1225123456105M1", "DC25123456105M1"),
    ]
    df = make_df(
        spark,
        "day date, store int, box int, category string",
        [example[:4] for example in examples],
    )
    raw_id = totes.raw_tote_id(*df.columns)
    assert [
        tuple(row)
        for row in df.select("*", raw_id, totes.format_tote_id(raw_id)).collect()
    ] == examples


def test_parses_only_complete_valid_json(spark):
    valid = ['{"a":1}', ' {"a": 1}\n', "[]", "null", "7", '"x"']
    invalid = [
        '{"a":1} x',
        '{"a":1}}',
        '{"a":1},{"a":1}',
        '{"a":1',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":1,}',
        "1]",
        "",
        None,
    ]
    # Synthetic JSON injection attempts that try to escape into the enclosing document.
    invalid += [
        '{"a":1},null],"x":[1',
        '1],"items":[{"a":1}',
        '{"a":1},null]}}',
        '{"a":1},null]},"x":{"y":[1',
    ]
    assert_maps_examples(
        spark,
        json_text.is_json,
        dict.fromkeys(valid, True) | dict.fromkeys(invalid, False),
    )
    expected = dict.fromkeys(
        [*valid, *invalid, '{"a":"x"}', '{"A":1}']
    ) | dict.fromkeys(valid[:2], 1)
    assert_maps_examples(
        spark,
        lambda value: json_text.parse_strict_json(value, "struct<a: int>")["a"],
        expected,
    )


def test_first_matching_rule_takes_precedence(spark):
    def classify(value):
        return text.first_matching_rule(negative=col(value) < 0, small=col(value) < 5)

    assert_maps_examples(
        spark, classify, {-1: "negative", 1: "small", 9: None, None: None}, "int"
    )


def test_type_tagging_preserves_json_types_and_validity(spark):
    rng = Random(1)
    fragments = [
        '"',
        '"',
        "\\",
        "_",
        "0",
        "12",
        "-",
        ".5",
        "e3",
        "{",
        "}",
        "[",
        "]",
        ":",
        ",",
        " ",
        "true",
        '"a"',
    ]
    documents = [
        '{"k":' + "".join(rng.choices(fragments, k=rng.randint(1, 5))) + "}"
        for _ in range(20_000)
    ]

    def parse_with_stdlib(document):
        try:
            value = json.loads(document, parse_int=str.encode, parse_float=str.encode)[
                "k"
            ]
        except ValueError:
            return False, None, None
        return (
            True,
            value if isinstance(value, str) else None,
            value.decode() if isinstance(value, bytes) else None,
        )

    parsed = json_text.parse_strict_json(
        json_text.tag_json_types("text"), "struct<_k: string>"
    )
    columns = (
        parsed.isNotNull(),
        json_text.extract_json_string(parsed["_k"]),
        json_text.extract_json_number(parsed["_k"]),
    )
    actual_rows = (
        make_df(spark, "text string", [(document,) for document in documents])
        .select("text", *columns)
        .collect()
    )
    assert [row for row in actual_rows if row[1:] != parse_with_stdlib(row.text)] == []


def test_parses_very_long_json_strings(spark):
    json_col = concat(lit('{"k":"'), repeat(lit("x"), col("id").cast("int")), lit('"}'))
    parsed = json_text.parse_strict_json(json_col, "struct<k: string>")
    assert (
        spark.range(21_000_000, 21_000_001, 1, 1).select(length(parsed["k"])).first()[0]
        == 21_000_000
    )
