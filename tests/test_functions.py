"""Unit tests for column expressions."""

from datetime import date, datetime, timedelta

import pytest
from pyspark.sql import functions as F

from alluvia.functions import documents, images, numbers, text, times
from alluvia.model import TEXT, schema
from tests.awkward import BAD_TIMESTAMPS
from tests.build import make_df


@pytest.fixture
def check(spark):
    """Return a helper that checks a column expression against (input, expected) pairs."""

    def assert_cases(expression, data_type: str, *cases: tuple) -> None:
        input_df = make_df(
            spark, f"value {data_type}", *((value,) for value, _ in cases)
        )
        results = [
            row[0] for row in input_df.select(expression(F.col("value"))).collect()
        ]
        assert [(value, result) for (value, _), result in zip(cases, results)] == list(
            cases
        )

    return assert_cases


def make_tagged_decoder(decode):
    return lambda value: decode(F.from_json(value, images.TAGGED_VALUE_TYPE))


def test_time_parsers_require_exact_format_and_valid_values(check):
    check(times.parse_time, "string", *((value, None) for value in BAD_TIMESTAMPS))
    check(
        times.parse_time,
        "string",
        ("2024-02-29 23:59:59", datetime(2024, 2, 29, 23, 59, 59)),
    )
    check(
        times.parse_date,
        "string",
        ("2024-02-29", date(2024, 2, 29)),
        ("2023-02-29", None),
    )
    check(
        times.parse_iso,
        "string",
        ("2024-01-02T03:04:05", datetime(2024, 1, 2, 3, 4, 5)),
        ("2024-01-02T03:04:05.6", datetime(2024, 1, 2, 3, 4, 5, 600000)),
        ("2024-01-02T03:04:05.", None),
        ("2024-01-02T03:04:05+01:00", None),
    )


def test_iso_text_formats_microseconds_even_in_session_dst_gap(check):
    check(
        times.iso_text,
        "timestamp_ntz",
        (datetime(2024, 3, 10, 2, 30), "2024-03-10T02:30:00.000000"),
        (datetime(2024, 1, 2, 3, 4, 5, 60), "2024-01-02T03:04:05.000060"),
        (None, None),
    )


def test_ceil_time_rounds_up_unless_on_interval_boundary(check):
    check(
        lambda value: times.ceil_time(value, timedelta(minutes=30)),
        "timestamp_ntz",
        (datetime(2024, 1, 1, 10, 30), datetime(2024, 1, 1, 10, 30)),
        (datetime(2024, 1, 1, 23, 30, 0, 1), datetime(2024, 1, 2)),
        (datetime(1969, 12, 31, 23, 1), datetime(1969, 12, 31, 23, 30)),
    )


def test_stock_is_truncated_and_classified(check):
    check(numbers.whole_units, "double", (9.9, 9), (-9.9, -9), (None, 0))
    status_by_level = {
        -1: "Critical",
        9: "Critical",
        10: "Low",
        49: "Low",
        50: "Good",
        None: "Good",
    }
    check(numbers.stock_status, "int", *status_by_level.items())


def test_number_value_decodes_only_decimals_with_number_tag(check):
    valid = {"1.5e2": 150.0, "+.5": 0.5, "7.": 7.0, "-3E-1": -0.3}
    invalid = dict.fromkeys(["12,50", "", " 1", "NaN", "Infinity", "1d", "0x10", "."])
    cases = [
        (f'{{"N":"{raw}"}}', expected) for raw, expected in (valid | invalid).items()
    ]
    check(
        make_tagged_decoder(images.number_value), "string", *cases, ('{"S":"1"}', None)
    )


def test_list_value_strips_type_tags(check):
    check(
        make_tagged_decoder(images.list_value),
        "string",
        ('{"L":[{"S":"p"},{"N":"2.0"},{"NULL":true}]}', ["p", "2.0", "true"]),
        ('{"L":[{"BOOL":false}]}', ["false"]),
        ('{"L":[]}', []),
        ('{"SS":["p"]}', None),
    )


def test_extracts_table_names_and_maps_them_to_entities(check):
    check(images.source_table_name, "string", ("a:b/T/c", "T"), ("a/", ""), ("a", None))
    routes = {
        "Shop-ORDERS": "orders",
        "customers-orders": "orders",
        "returns": None,
        None: None,
    }
    check(images.entity_name, "string", *routes.items())


def test_parse_json_object_requires_single_complete_object(check):
    # The malformed JSON strings are synthetic test data.
    valid = '{"a":"x"}'
    malformed = [
        valid[:-1],
        valid + "y",
        valid + "{}",
        valid + ",{}",
        f"[{valid}]",
        "{'a':'x'}",
        "",
    ]
    check(
        lambda value: documents.parse_json_object(value, schema(a=TEXT))["a"],
        "string",
        (' {"b":[1],"a":"x"}\n', "x"),
        *((value, None) for value in malformed),
    )


def test_fingerprints_match_only_for_equivalent_json(spark):
    equivalent = ['{"a":{"y":"é","x":[1,2]}}', '{ "a": {"x": [1, 2], "y": "\\u00e9"} }']
    different = ['{"a":{"y":"é","x":[2,1]}}', '{"a":{"y":"é"}}', "{}", None]
    df = make_df(spark, "value string", *((value,) for value in equivalent + different))
    fingerprints = [
        row[0]
        for row in df.select(F.hex(documents.json_fingerprint(df.value))).collect()
    ]
    assert fingerprints[0] == fingerprints[1] and len(set(fingerprints)) == 1 + len(
        different
    )


def test_id_set_and_comma_list(check):
    check(text.id_set, "array<string>", (["b", None, "a", "b"], ["a", "b"]), (None, []))
    check(
        text.comma_list,
        "array<string>",
        (["b", None, "a"], "b,a"),
        ([None], ""),
        (None, None),
    )
