"""Tests for column expressions on values that plain casts mishandle. All malformed inputs are synthetic."""

from datetime import date
from decimal import Decimal

from pyspark.sql.functions import col, lit
from pyspark.sql.types import DateType

from reconkit.functions.csv_text import split_fields
from reconkit.functions.json_text import (
    extract_key_types,
    extract_object_fields,
    extract_string_field,
)
from reconkit.functions.money import amount_in_lots, total, total_in_lots
from reconkit.functions.text_values import (
    normalise_date_text,
    normalise_number_text,
    read_amount,
    parse_strict,
)
from tests.support import make_df, collect_rows


def apply_to_texts(spark, column_fn, texts) -> dict:
    df = make_df(spark, [(text,) for text in texts], "text string")
    return dict(collect_rows(df.select("text", column_fn(col("text")).alias("result"))))


def test_parses_amounts(spark):
    expected = {
        " 12.5 ": Decimal("12.50"),
        "-0.005": Decimal("-0.01"),
        "2.2500E+03": Decimal("2250.00"),
        "9999999999999999.994": Decimal("9999999999999999.99"),
        "0" * 60 + "1." + "4" * 60: Decimal("1.44"),
        "0." + "0" * 49 + "25e50": Decimal("2.50"),
        "1" + "0" * 50 + "e-49": Decimal("10.00"),
        "1e-999999999": Decimal("0.00"),
        **dict.fromkeys(
            [None, "", "N/A", "NULL", "NaN", "Infinity", "-", "1,250.00", "(75.10)"]
        ),
        **dict.fromkeys(["9999999999999999.995", "1e999999999", "4\n", "5d", "١٢"]),
    }
    assert apply_to_texts(spark, read_amount, expected) == expected


def test_parses_accounting_format_amounts(spark):
    expected = {
        "1,250.00": 1250,
        "-1,234,567": -1234567,
        " (75.50) ": -75.5,
        "(1,250)": -1250,
        "(2e2)": -200,
        **dict.fromkeys(["12,50", "1,2500", "(-3)", "(3", "1,250e2"]),
    }
    assert (
        apply_to_texts(
            spark, lambda text: read_amount(normalise_number_text(text)), expected
        )
        == expected
    )


def test_parses_dates(spark):
    expected = {
        **dict.fromkeys(
            [" 2023-10-31", "31/10/2023", "31-oCt-2023"], date(2023, 10, 31)
        ),
        **dict.fromkeys(
            ["2023", "2023-1-5", "2023-02-29", "10/31/2023", "01-XYZ-2023", "today"]
        ),
    }
    actual = apply_to_texts(
        spark,
        lambda text: parse_strict(normalise_date_text(text), DateType()),
        expected,
    )
    assert actual == expected


def test_splits_csv_fields(spark):
    expected = {
        "a,,b,": ["a", "", "b", ""],
        '"a,b","say ""hi""",""': ["a,b", 'say "hi"', ""],
        '"' + '""' * 50_000 + '",\\': ['"' * 50_000, "\\"],
        **dict.fromkeys(['a,"open', 'stray",b', '"a"b', ' "a"']),
    }
    assert apply_to_texts(spark, split_fields, expected) == expected


def test_extracts_json_values(spark):
    expected = {
        '{"k": " a\\n\\u00e9"}': " a\né",
        '{"k": 1, "k": true}': "true",
        '{"k": [1, {"a": null}]}': '[1,{"a":null}]',
        '{"note": "' + "x" * 100_000 + '", "k": "last"}': "last",
        **dict.fromkeys(
            [None, "", "null", '{"K": 1}', '{"n": {"k": 1}}', '{"k": 1, "k": null}']
        ),
        **dict.fromkeys(
            ['{"k": 1', '{"k": 1} x', '[{"k": 1}]', "{'k': 1}", '{"k": 1},{"k": 2}']
        ),
    }
    assert (
        apply_to_texts(
            spark, lambda text: extract_object_fields(text, ["k"])["k"], expected
        )
        == expected
    )


def test_preserves_json_number_literals(spark):
    numbers = [
        "1.50",
        "12345678.90",
        "1234567890123456789.25",
        "1e999",
        "-0",
        "1E+2",
        "9" * 1500,
    ]
    expected = {
        **{f'{{"k": {number} }}': number for number in numbers},
        '{"k": [1.50, {"n2.0": "s: 3.0\\"", "": -1e0}]}': '[1.50,{"n2.0":"s: 3.0\\"","":-1e0}]',
        '{"a": 1.0, "k": "n1.0"}': "n1.0",
        '{"a": 1.0, "k": false}': "false",
        **dict.fromkeys(
            ['{"k": 01.5}', '{"k": 1.}', '{"k": 1.5.2}', '{"k": 1.5, 2.5: 1}']
        ),
        **dict.fromkeys(['{"a": 1.0, "k": null}', '{"a":1}],"items":[{"k":"X"}']),
    }
    assert (
        apply_to_texts(
            spark, lambda text: extract_object_fields(text, ["k"])["k"], expected
        )
        == expected
    )


def test_oversized_json_entries_do_not_affect_other_fields(spark):
    entries = [
        '"n": ' + "9" * 1500,
        '"d": ' + "[" * 1200 + "]" * 1200,
        f'"{"x" * 60_000}": 1',
    ]
    expected = {f'{{"a": "b", {entry}, "k": "A"}}': "A" for entry in entries}
    assert (
        apply_to_texts(
            spark, lambda text: extract_object_fields(text, ["k"])["k"], expected
        )
        == expected
    )


def test_distinguishes_json_strings_from_other_types(spark):
    expected = {
        '{"k": "12"}': "12",
        '{"\\u006b": ""}': "",
        '{"k": 12}': None,
        '{"k": ["s"]}': None,
    }
    assert (
        apply_to_texts(spark, lambda text: extract_string_field(text, "k"), expected)
        == expected
    )

    document = '{"a": "1", "b": 1e3, "c": "true", "d": true, "e": null, "f": "[", "g": [], "": {}}'
    expected_types = [
        "string",
        "number",
        "string",
        "boolean",
        "null",
        "string",
        "array",
        "object",
    ]
    assert (
        apply_to_texts(
            spark, lambda text: extract_key_types(text)["json_type"], [document]
        )[document]
        == expected_types
    )


def test_lots_round_half_away_from_zero(spark):
    cases = [
        (Decimal("100.10"), 4, Decimal("25.03")),
        (Decimal("-100.10"), 4, Decimal("-25.03")),
        (Decimal("10737418.23"), 2**31 - 1, Decimal("0.00")),
        (Decimal("9999999999999999.99"), 1, Decimal("9999999999999999.99")),
        (Decimal("1.00"), 0, None),
        (Decimal("1.00"), None, None),
    ]
    df = make_df(spark, [case[:2] for case in cases], "amount decimal(18,2), size int")
    amount, lot_size = col("amount"), col("size")
    assert collect_rows(df.select("*", amount_in_lots(amount, lot_size))) == cases
    assert (
        collect_rows(
            df.select("*", total_in_lots(amount.cast("decimal(38,2)"), lot_size))
        )
        == cases
    )


def test_total_preserves_precision_for_max_amounts(spark):
    max_amount = Decimal("9999999999999999.99")
    assert (
        spark.range(100_000).agg(total(lit(max_amount))).first()[0]
        == max_amount * 100_000
    )
