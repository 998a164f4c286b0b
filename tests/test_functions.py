from datetime import date, datetime, timedelta
from itertools import permutations, product

import pytest
from pyspark.sql import functions as F

from stampbook.functions import contact, dates, json_fields
from stampbook.functions.edits import LONG_TEXT_CHARS, bounded_edit_distance
from stampbook.functions.integers import to_integer
from stampbook.functions.keys import content_key
from stampbook.functions.receipts import item_count, product_entries
from stampbook.functions.statements import register_statement_functions
from stampbook.session import scoped_conf
from tests.brute_force import edit_distance
from tests.support import create_df, collect_rows

SMALLINT_CASES = {
    "7": 7,
    "007": 7,
    "+7": 7,
    "-0": 0,
    " \t12\r\n": 12,
    "0" * 30 + "5": 5,
    "32767": 32767,
    "-32768": -32768,
    **dict.fromkeys(
        ["32768", "12.7", "12.0", "1e2", "", " ", "abc", "１２", "- 1", "7\u2028"]
    ),
    **dict.fromkeys(["\x017", "\u00a07", "7L", "0x7", None]),
}


def evaluate_expression(expression, inputs, schema="text string"):
    df = create_df(schema, [(value,) for value in inputs])
    return dict(collect_rows(df, df.columns[0], expression))


@pytest.mark.parametrize("ansi", [True, False])
def test_integer_cast_accepts_only_in_range_integer_strings(spark, ansi):
    with scoped_conf(spark, {"spark.sql.ansi.enabled": ansi}):
        register_statement_functions(spark)
        assert (
            evaluate_expression(to_integer("text", "smallint"), SMALLINT_CASES)
            == SMALLINT_CASES
        )
        assert (
            evaluate_expression(F.expr("text_to_smallint(text)"), SMALLINT_CASES)
            == SMALLINT_CASES
        )


def test_item_count_includes_empty_entries():
    expected = {None: -1, "": 1, "a": 1, "a,b": 2, "a,,": 3}
    assert evaluate_expression(item_count(), expected, "products string") == expected


def test_product_entries_preserve_order_duplicates_and_case():
    expected = {None: None, " , ": [], "b, a ,,b,B,\tc": ["b", "a", "b", "B", "\tc"]}
    assert (
        evaluate_expression(product_entries(), expected, "products string") == expected
    )


def test_parse_iso_date_accepts_only_valid_iso_dates():
    invalid_dates = [
        "2021-02-29",
        "0000-01-01",
        "2020-1-5",
        " 2020-01-05",
        "2020-01-05\n",
        "2020-01-05T1",
    ]
    expected = {
        "2020-02-29": date(2020, 2, 29),
        "0001-01-01": date.min,
        **dict.fromkeys(invalid_dates),
    }
    assert evaluate_expression(dates.parse_iso_date("text"), expected) == expected


def test_dst_transitions_do_not_shift_timestamps(like_a_cluster):
    timestamps = [
        datetime(2020, 3, 8, 2, 30, 1, 5),
        datetime(1969, 12, 31, 23, 59, 59, 999999),
    ]
    expected_hours = {
        ts: ts.replace(minute=0, second=0, microsecond=0) for ts in timestamps
    }
    expected_buckets = {
        ts: (ts - datetime(1970, 1, 1)) // timedelta(minutes=7) for ts in timestamps
    }
    assert (
        evaluate_expression(
            dates.truncate_to_hour("at"), timestamps, "at timestamp_ntz"
        )
        == expected_hours
    )
    assert (
        evaluate_expression(dates.time_bucket("at", 7), timestamps, "at timestamp_ntz")
        == expected_buckets
    )


@pytest.mark.parametrize(
    "around",
    ["{}", "a" * LONG_TEXT_CHARS + "{}", "{}" + "😀" * LONG_TEXT_CHARS],
    ids=len,
)
def test_bounded_edit_distance_matches_brute_force_for_short_and_long_strings(around):
    substrings = [
        "".join(letters) for size in range(6) for letters in product("a😀", repeat=size)
    ]
    pairs = [
        (
            around.format(a),
            around.format(b),
            distance if (distance := edit_distance(a, b)) <= 2 else -1,
        )
        for a, b in permutations(substrings, 2)
    ]
    df = create_df("a string, b string, edits int", pairs)
    assert df.filter(
        ~bounded_edit_distance(F.col("a"), F.col("b")).eqNullSafe(F.col("edits"))
    ).isEmpty()


def test_bounded_edit_distance_counts_edits_at_both_ends_of_long_string():
    text = "é street " * 20_000
    expected = {f"x{text}y": 2, f"x{text[:-1]}": 2, text[1:]: 1, f"xx{text}y": -1}
    assert (
        evaluate_expression(bounded_edit_distance(F.col("text"), F.lit(text)), expected)
        == expected
    )


def test_content_keys_do_not_collide_for_similar_rows():
    values = [None, "", "-", "a", "A", "a ", "1:a", "a1:a", "0:", "é"]
    df = create_df("a string, b string", [(a, b) for a in values for b in values])
    assert len(set(collect_rows(df, content_key("a", "b")))) == len(values) ** 2


def test_parse_json_object_requires_exactly_one_object():
    # The malformed lines are synthetic test data.
    valid_lines = [
        "{}",
        ' {"a": [1, {"b": "}"}]} ',
        '{"a": 1, "a": 2}',
        '{"end": "\\"]\\\\"}',
    ]
    invalid_lines = ['{"a": 1} x', '{"a": 1}{}', '{},{"end":""}', '{},{"end":""}]}']
    invalid_lines += ["{}]}", "[{}]", "null", ""]
    invalid_lines += [
        '{"a": NaN}',
        "{'a': 1}",
        "{a: 1}",
        '{"a": 1,}',
        '{"a": "\t"}',
        '{"a": "x',
        "{},",
    ]
    is_object = evaluate_expression(
        json_fields.parse_json_object("text").isNotNull(), valid_lines + invalid_lines
    )
    assert is_object == {
        line: line in valid_lines for line in valid_lines + invalid_lines
    }


def test_json_type_reports_literal_type_without_coercion():
    type_by_literal = {
        '"7"': "string",
        '"{}"': "string",
        '"true"': "string",
        '""': "string",
    }
    type_by_literal |= {
        "-7": "number",
        "1e999": "number",
        "false": "boolean",
        "null": "null",
    }
    type_by_literal |= {"{}": "object", "[]": "array"}
    expected = {
        f'{{"k\\u0065y": {value}}}': type_name
        for value, type_name in type_by_literal.items()
    }
    value = json_fields.get_field(json_fields.parse_json_object("text"), "key")
    assert evaluate_expression(json_fields.json_type(value), expected) == expected


def test_normalizes_phone_numbers_and_address_parts():
    # The phone numbers are synthetic test data.
    phone_cases = {
        "+1 (23) 45-67": "1234567",
        "123456": None,
        "１２３４５６７": None,
        None: None,
    }
    address_cases = {" ÄB c ": "Äb c", "\tA": "\ta", "  ": None}
    assert (
        evaluate_expression(contact.normalize_phone_number("text"), phone_cases)
        == phone_cases
    )
    assert (
        evaluate_expression(contact.normalize_address_part("text"), address_cases)
        == address_cases
    )
