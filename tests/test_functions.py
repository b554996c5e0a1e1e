"""Test column expressions against their plain Python equivalents."""

import json
from datetime import datetime, timedelta
from decimal import Decimal

from pyspark.sql.functions import col

from docmirror.functions import json_text, times, values
from docmirror.functions.checksums import sum_checksums, checksum_to_hex, row_checksum
from tests.support.tables import to_arrow_table, rows_of

TIMESTAMPS = [
    datetime(1, 1, 1),
    datetime(1969, 12, 31, 23, 59, 59, 999999),
    datetime(2024, 11, 3, 1, 30),
    datetime(2025, 3, 9, 2, 30, 0, 120000),
    datetime(9999, 12, 31, 23, 59, 59, 1),
]


def evaluate(spark, function, inputs, dtype="string"):
    table = to_arrow_table([{"value": value} for value in inputs], f"value {dtype}")
    result_df = spark.createDataFrame(table, f"value {dtype}").select(
        function(col("value"))
    )
    return [row["result"] for row in rows_of(result_df.toDF("result"))]


def assert_maps(spark, function, expected, dtype="string"):
    assert dict(zip(expected, evaluate(spark, function, expected, dtype))) == expected


def test_iso_text_matches_isoformat(spark):
    expected = {ts: ts.isoformat() for ts in TIMESTAMPS} | {None: None}
    assert_maps(spark, times.iso_text, expected, "timestamp_ntz")


def test_parse_iso_accepts_only_valid_timestamps_in_strict_format(spark):
    invalid = [
        "2025-02-29T00:00:00",
        "2025-01-01T24:00:00",
        "0000-01-01T00:00:00",
        "2025-01-01",
    ]
    invalid += [" 2025-01-01T00:00:00", "2025-01-01T00:00:00+01:00", "now", "", None]
    expected = {ts.isoformat(): ts for ts in TIMESTAMPS} | dict.fromkeys(invalid)
    expected["2025-01-01T00:00:00.5"] = datetime(2025, 1, 1, microsecond=500000)
    assert_maps(spark, times.parse_iso, expected)


def test_epoch_micros_is_exact_in_any_year(spark):
    expected = {
        ts: times.duration_micros(ts - datetime(1970, 1, 1)) for ts in TIMESTAMPS
    }
    assert_maps(spark, times.epoch_micros, expected, "timestamp_ntz")


def test_floor_time_rounds_down_before_and_after_epoch(spark):
    step = timedelta(minutes=5)
    expected = {ts: ts - (ts - datetime.min) % step for ts in TIMESTAMPS}
    assert_maps(
        spark, lambda column: times.floor_time(column, step), expected, "timestamp_ntz"
    )


def test_parse_price_rounds_half_away_from_zero(spark):
    valid = {
        " 15 ": "15",
        "-3.125": "-3.13",
        "0.00499999": "0",
        "99999999.994": "99999999.99",
    }
    invalid = [
        "99999999.995",
        "9" * 60,
        "1e2",
        "+1",
        ".5",
        "1.",
        "1 000",
        "NaN",
        "",
        None,
    ]
    expected = {text: Decimal(price) for text, price in valid.items()}
    assert_maps(spark, values.parse_price, expected | dict.fromkeys(invalid))


def test_parse_quantity_accepts_only_32_bit_integers(spark):
    invalid = ["2147483648", "1.0", " 1", "+1", "", None]
    expected = {"-2147483648": -(2**31), "0" * 30 + "7": 7} | dict.fromkeys(invalid)
    assert_maps(spark, values.parse_quantity, expected)


def test_normal_email_only_trims_spaces_and_lowercases_ascii(spark):
    expected = {
        " Ann@X.example ": "ann@x.example",
        "É\t": "É\t",
        "  ": None,
        None: None,
    }
    assert_maps(spark, values.normal_email, expected)


def test_parse_object_is_strict_and_keeps_explicit_nulls(spark):
    # Synthetic examples of malformed JSON.
    invalid = [
        '{"a": "1"',
        '{"a": "1"} x',
        "{'a': '1'}",
        '{"a": "1",}',
        '{"a": NaN}',
        "[]",
    ]
    invalid += ["[{}]", "{},{}", "{},{}] ", "{}]", "null", '"{}"', "1", "", None]
    expected = {" {} ": [], '{"a": null, "b": "x"}': [("a", None), ("b", "x")]}
    assert_maps(spark, json_text.parse_object, expected | dict.fromkeys(invalid))


def test_portable_string_matches_json_dumps(spark):
    strings = [
        chr(code) for code in [*range(0x250), 0x2028, 0xFFFD, 0xFFFF, 0x1F600, 0x10FFFF]
    ]
    strings += ["".join(strings), "\\u00AB", "\\\\uABCD«", "", None]
    assert_maps(
        spark, json_text.portable_string, {text: json.dumps(text) for text in strings}
    )


def test_portable_price_matches_float_repr(spark):
    prices = map(Decimal, ["0.00", "0.05", "-0.10", "12.34", "100.00", "99999999.99"])
    expected = {price: repr(float(price)) for price in prices}
    assert_maps(spark, json_text.portable_price, expected, "decimal(10,2)")


def test_checksums_ignore_row_order_but_not_duplicates_nulls_or_field_boundaries(spark):
    groups = {
        "plain": [("a", "b"), ("c", "d")],
        "reordered": [("c", "d"), ("a", "b")],
        "repeated": [("a", "b")] * 3 + [("c", "d")],
        "shifted": [("ab", ""), ("c", "d")],
        "null first": [(None, "ab"), ("c", "d")],
        "null last": [("ab", None), ("c", "d")],
    }
    rows = [(name, *row) for name, group_rows in groups.items() for row in group_rows]
    checksum = checksum_to_hex(sum_checksums(row_checksum("x", "y")))
    df = spark.createDataFrame(rows, "name string, x string, y string")
    checksums = dict(df.groupBy("name").agg(checksum).collect())
    assert checksums.pop("reordered") == checksums["plain"]
    assert len(set(checksums.values())) == len(checksums)
