import json
from datetime import UTC, date, datetime

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lastro.functions.money import (
    round_to_cents,
    exact,
    try_parse_amount,
    parse_stored_amount,
    parse_stored_code,
    sum_to_cents,
    to_rounded_amount,
)
from lastro.functions.payloads import extract_id, extract_scalar
from lastro.functions.text import words
from lastro.functions.times import (
    parse_rfc3339,
    parse_iso_date,
    utc_date,
    format_utc_timestamp,
    window_bound_to_timestamp,
    window_start_seconds,
)
from lastro.operators.decode import decode, parse_documents, rejection_reason
from lastro.session import settings_applied
from tests.compare import collect_rows


@pytest.fixture(params=["true", "false"], ids=["ansi", "legacy"])
def check(spark, request):
    """Yield a helper asserting that an expression on column ``x`` maps each input to its expected value."""

    def assert_expression(expression, cases: dict, prepare=lambda rows: rows):
        df = prepare(spark.createDataFrame(pa.table({"x": list(cases)})).repartition(1))
        assert {
            row["x"]: row["y"]
            for row in collect_rows(df.select("x", expression.alias("y")))
        } == cases

    with settings_applied(spark, {"spark.sql.ansi.enabled": request.param}):
        yield assert_expression


def utc(*parts) -> datetime:
    return datetime(*parts, tzinfo=UTC)


def decoded(rows):
    return decode(rows.withColumn("payload", F.col("x")))


def test_parse_rfc3339_is_strict(check):
    invalid = [
        "2025-07-01T00:00:00",
        "2025-07-01",
        "2025-02-30T00:00:00Z",
        "2025-07-01T00:00:00+0300",
        "",
        None,
    ]
    invalid += [
        "2025-07-01T00:00:00Z\n",
        " 2025-07-01T00:00:00Z",
        "2025-07-01T00:00:00.Z",
        "2025-07-01T00:00Z",
    ]
    valid = {
        "2025-07-01T00:00:00Z": utc(2025, 7, 1),
        "2025-07-01t00:00:00.123456789z": utc(2025, 7, 1, 0, 0, 0, 123456),
        "2025-06-30T23:30:00-00:30": utc(2025, 7, 1),
        "2025-07-01T23:59:00.5+23:59": utc(2025, 7, 1, 0, 0, 0, 500000),
    }
    check(parse_rfc3339("x"), {**valid, **dict.fromkeys(invalid)})


def test_parse_iso_date_is_strict(check):
    invalid = [
        "2025-02-29",
        "2025-7-1",
        "2025-07-01T00",
        "2025-07-01\n",
        "0000-01-01",
        "2025",
        "",
    ]
    check(
        parse_iso_date("x"), {"2024-02-29": date(2024, 2, 29), **dict.fromkeys(invalid)}
    )


def test_time_functions_use_utc_regardless_of_session_time_zone(check):
    before_epoch = utc(1969, 12, 31, 23, 59, 59, 500000)
    in_dst_gap = utc(2025, 3, 9, 2, 30, 0, 999999)
    check(
        format_utc_timestamp("x"),
        {before_epoch: "1969-12-31T23:59:59Z", in_dst_gap: "2025-03-09T02:30:00Z"},
    )
    check(
        utc_date("x"), {before_epoch: date(1969, 12, 31), in_dst_gap: date(2025, 3, 9)}
    )
    check(
        window_start_seconds("x", 15),
        {before_epoch: -15, utc(1970, 1, 1, 0, 0, 15): 15},
    )


def test_window_bound_accepts_epoch_seconds_and_milliseconds(check):
    null_cases = dict.fromkeys([0, -1, 2**62, None])
    check(
        window_bound_to_timestamp("x"),
        {1751328000: utc(2025, 7, 1), 1751328000000: utc(2025, 7, 1), **null_cases},
    )
    check(
        F.unix_millis(window_bound_to_timestamp("x")),
        {253402300800000: 253402300800000, 2**63 // 1000: 2**63 // 1000},
    )


def test_leap_second_is_valid_only_at_end_of_utc_day(check):
    leap_seconds = dict.fromkeys(
        ["2016-12-31T23:59:60Z", "2016-12-31T20:59:60-03:00"], utc(2017, 1, 1)
    )
    check(
        parse_rfc3339("x"),
        {
            **leap_seconds,
            "2016-12-31T23:58:60Z": None,
            "2016-12-31T23:59:60+01:00": None,
        },
    )


def test_parses_numeric_strings(check):
    invalid = ["n/d", "1.250,40", "NaN", "Infinity", "1e999", "5d", "0x10", " 5", ""]
    check(
        try_parse_amount("x"),
        {"12.5": 12.5, "-3": -3.0, "1e3": 1000.0, **dict.fromkeys(invalid)},
    )
    check(
        parse_stored_amount("x"),
        {"12.5": 12.5, None: None, **dict.fromkeys(invalid, 0.0)},
    )
    check(
        parse_stored_code("x"),
        {
            "204": 204,
            "-2147483648": -(2**31),
            **dict.fromkeys(["2147483648", "2.0", " 3", ""]),
        },
    )


def test_cents_are_rounded_half_up(check):
    check(
        to_rounded_amount("x").as_double(),
        {1.005: 1.01, 2.675: 2.68, 0.004999999999999999: 0.0, -0.005: -0.01},
    )
    check(
        round_to_cents(exact("x")),
        {
            1.005: 1.01,
            None: 0.0,
            1e16: 1e16,
            9999999999999998.0: 9999999999999998.0,
            -1e300: -1e300,
        },
    )


def test_sum_to_cents_avoids_floating_point_precision_loss(spark):
    amounts_df = spark.range(0, 1001, 1, 1).select(
        F.when(F.col("id") == 0, 1e15).otherwise(0.01).alias("x")
    )
    assert amounts_df.agg(sum_to_cents("x"), F.sum("x")).first() == (1e15 + 10, 1e15)


# The malformed payloads in the tests below are synthetic.


def test_rejection_reasons(check):
    cases = {
        **dict.fromkeys([None, "", " \t\r\n"], "empty"),
        **dict.fromkeys(
            ["null", "1", '""', "true", '[{"id_recebivel":"a"}]', '[{"a":1,"a":2}]'],
            "not_object",
        ),
        **dict.fromkeys(
            [
                "{}",
                '{"id_recebivel":""}',
                '{"id_recebivel":null}',
                '{"Id_Recebivel":"a"}',
            ],
            "missing_id",
        ),
        **dict.fromkeys(
            ["1 2", "1,2", "nul", "\x0b", "{'id_recebivel':'a'}"], "malformed"
        ),
        **dict.fromkeys(
            [
                ' {"id_recebivel":"a"}\n',
                '{"id_recebivel":7,"modalidade":"x","_fence":1}',
            ]
        ),
    }
    malformed_suffixes = ["", "}x", "}}", "}]}", "},{}", ",}", ',"modalidade":"x"']
    malformed_suffixes += [',"valor_original":NaN}', ',"motivo":"\n,"b":1}']
    cases |= {
        '{"id_recebivel":"a"' + suffix: "malformed" for suffix in malformed_suffixes
    }
    check(rejection_reason(), cases, decoded)


def test_numeric_type_mismatch_yields_null_and_preserves_other_fields(check):
    def build_cases(field: str, values: dict) -> dict:
        return {
            f'{{"{field}":{text},"motivo":"m"}}': {field: value, "motivo": "m"}
            for text, value in values.items()
        }

    type_mismatches = dict.fromkeys(
        ['"5"', '""', '"NaN"', "true", "[1]", '{"motivo":"inner"}', "null"]
    )
    codes = {
        "-7": -7,
        '1,"modalidade":2': 2,
        '1,"modalidade":"x"': None,
        "2.0": None,
        "1e2": None,
        "2147483648": None,
    }
    amounts = {"5": 5.0, "1e2": 100.0, "0.1": 0.1, "1e999": None}
    amounts['0.1234567890123456789,"modalidade":"x"'] = 0.12345678901234568
    check(
        F.struct("modalidade", "motivo"),
        build_cases("modalidade", {**codes, **type_mismatches}),
        decoded,
    )
    check(
        F.struct("valor_original", "motivo"),
        build_cases("valor_original", {**amounts, **type_mismatches}),
        decoded,
    )


def test_string_fields_are_unescaped_or_serialised_as_json(check):
    texts = ['a"b\\c\n', "\U0001f91d é", "", "x" * 40_000]
    cases = {json.dumps({"motivo": text}): text for text in texts}
    check(
        F.col("motivo"),
        {
            **cases,
            '{"motivo":2.0}': "2.0",
            '{"motivo":{"z":1, "a":[]}}': '{"z":1,"a":[]}',
        },
        decoded,
    )


def test_decoding_is_independent_of_session_state(spark, check):
    cases = {'{"id_recebivel":"a","valor_original":{"x":1,"x":2}}': "a"}
    spark.conf.unset("spark.sql.variant.allowDuplicateKeys")
    check(F.col("id_recebivel"), cases, decoded)
    parse_documents(spark.sql("select '{}' as payload")).collect()
    check(F.col("id_recebivel"), cases, decoded)


def test_extracts_values_by_json_path(check):
    def parse_payloads(rows):
        return parse_documents(rows, "x")

    long_integer = "9" * 45
    common_cases = {
        '{"k":"a"}': "a",
        '{"k":-3}': "-3",
        '{"k":1,"k":2}': "2",
        f'{{"k":{long_integer}}}': long_integer,
    }
    common_cases |= dict.fromkeys(
        ['{"k":null}', '{"k":[1]}', '{"k":{}}', '{"K":1}', '{"k":1', '{"k":1} x', "[1]"]
    )
    numbers = ["2.0", "1e3", "2.50", "-0", "1E+400", f"0.{long_integer}"]
    verbatim_cases = {
        f'{{"a\\"1": "2 \\\\", "k": {number}, "z": [3]}}': number for number in numbers
    }
    check(
        extract_scalar("document", "x", "$.k"),
        {**common_cases, **verbatim_cases, '{"k":true}': "true"},
        parse_payloads,
    )
    check(
        extract_id("document", "x", "$.k"),
        {**common_cases, '{"k":2.0}': None, '{"k":true}': None},
        parse_payloads,
    )


def test_words_normalises_case_and_unicode_form(check):
    check(
        words("x"),
        {"CONTESTAÇÃO, n_2!": ["contestação", "n", "2"], "": [], None: None},
    )
