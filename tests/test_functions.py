import itertools
from collections import Counter
from datetime import UTC, date, datetime

from pyspark.sql.functions import col, lit

from keyweave.functions.keys import child_id, foreign_key
from keyweave.functions.results import parse_result, render_result
from keyweave.functions.times import floor_div, utc_date
from keyweave.functions.wire import decode_int32, decode_text, encode_int32, wrap_int32
from tests import model
from tests.support import INT_MAX, INT_MIN, collect_multiset, table

JOINED_SCHEMA = "record_key string, fk string, left_value int, right_value int"


def evaluate(spark, inputs, data_type, column_fn):
    df = table(spark, [(value,) for value in inputs], f"x {data_type}")
    return dict(collect_multiset(df, "x", column_fn(col("x"))).keys())


def test_foreign_key_parses_known_key_formats(spark):
    expected = {
        "a:b": "b",
        "a:b:c": "b",
        "a:b:": "b",
        ":b": "b",
        "a::c": "",
        "a: ": " ",
    }
    expected |= dict.fromkeys(["a", "a:", "a::", ":", "", None])
    assert evaluate(spark, expected, "string", foreign_key) == expected


def test_key_parsing_matches_reference_for_all_short_keys(spark):
    keys = [
        "".join(key)
        for size in range(6)
        for key in itertools.product(":é\n", repeat=size)
    ]
    assert evaluate(spark, keys, "string", foreign_key) == {
        key: model.extract_foreign_key(key) for key in keys
    }
    assert evaluate(spark, keys, "string", child_id) == {
        key: key.split(":")[0] for key in keys
    }


def test_integers_are_big_endian_twos_complement(spark):
    encoded = {
        n: n.to_bytes(4, signed=True) for n in (0, 15, -1, -2, 256, INT_MAX, INT_MIN)
    }
    encoded[None] = None
    assert evaluate(spark, encoded, "int", encode_int32) == encoded
    decoded = {data: number for number, data in encoded.items()}
    assert evaluate(spark, decoded, "binary", decode_int32) == decoded


def test_decode_int32_returns_null_for_invalid_length(spark):
    values = [b"", b"\x01", b"\0\0\0\0\x01", b"\xff" * 300]
    assert evaluate(spark, values, "binary", decode_int32) == dict.fromkeys(values)


def test_wrap_int32_handles_full_int64_range(spark):
    numbers = [0, -1, INT_MAX + 1, INT_MIN - 1, 2**32, 2**63 - 1, -(2**63)]
    assert evaluate(spark, numbers, "bigint", wrap_int32) == {
        n: model.wrap(n) for n in numbers
    }


def test_decode_text_replaces_invalid_utf8(spark):
    # Synthetic UTF-8 inputs: invalid bytes and truncated, overlong and surrogate sequences.
    keys = [
        b"a\xffb",
        b"\xe2\x82:x",
        b"\xc0\xaf",
        b"\xed\xa0\x80",
        b"\xf0\x9f\x9a",
        "é🚚".encode(),
    ]
    expected = {key: key.decode(errors="replace") for key in keys}
    assert evaluate(spark, keys, "binary", decode_text) == expected


def test_render_result_formats_joined_row(spark):
    df = table(spark, [("u:d", "d", 0, -15)], JOINED_SCHEMA)
    assert df.select(render_result()).first()[0] == "lhs: (u:d,0), rhs: (d,-15)"


def test_render_and_parse_round_trip_with_special_characters_in_keys(spark):
    key_parts = ["", "x", ",1), rhs: (", "a,2)", "two\nlines\n", "%s\\E", "🚚"]
    rows = [(f"{a}:{b}:z", b, INT_MIN, 7) for a in key_parts for b in key_parts]
    parsed = parse_result(col("record_key"), render_result())
    assert collect_multiset(
        table(spark, rows, JOINED_SCHEMA), "record_key", *parsed.values()
    ) == Counter(rows)


def test_malformed_result_text_parses_to_nulls(spark):
    # Synthetic inputs: mismatched key, non-numeric value, truncated text, empty string.
    texts = [
        "lhs: (z:b,1), rhs: (b,2)",
        "lhs: (a:b,x), rhs: (b,2)",
        "lhs: (a:b,1), rhs: (b,2",
        "",
    ]
    df = table(spark, [(text,) for text in texts], "text string")
    parsed = parse_result(lit("a:b"), col("text"))
    assert collect_multiset(df, *parsed.values()) == {(None, None, None): len(texts)}


def test_floor_division_is_exact(spark):
    numbers = [0, 6, 7, -1, -7, -8, 2**63 - 1, -(2**63)]
    quotients = evaluate(spark, numbers, "bigint", lambda x: floor_div(x, 7))
    assert quotients == {number: number // 7 for number in numbers}


def test_utc_date_uses_utc_day_boundaries(spark):
    expected = {
        datetime(2025, 3, 16, 23, 59, 59, 999999, UTC): date(2025, 3, 16),
        datetime(2025, 3, 17, tzinfo=UTC): date(2025, 3, 17),
        datetime(1969, 12, 31, 23, 59, 59, 999999, UTC): date(1969, 12, 31),
    }
    assert evaluate(spark, expected, "timestamp", utc_date) == expected
