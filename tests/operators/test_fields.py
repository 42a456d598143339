from pitlake.operators.fields import (
    Field,
    apply_contract,
    infer_types,
    cast_error_report,
    parse_payload,
    parse_with_cast_errors,
    rescue_payload,
)
from tests.support import assert_rows, create_df, physical_plan

FIELDS = (
    Field("resultId", "result_id", "bigint", required=True),
    Field("points", "points", "double"),
    Field("note", "note"),
)
# Synthetic payloads, deliberately malformed.
MALFORMED_PAYLOADS = (
    '{"resultId": 1',
    '{"resultId": 1} junk',
    '[{"resultId": 1}]',
    "{'resultId': 1}",
    "{},{}",
    "null",
    "7",
    "",
)
MALFORMED_PAYLOADS += (
    '{"resultId":1},null]',
    '{"resultId":2},{"resultId":3}] junk',
    "{1.5: 2}",
    '{"note": 01.5}',
    '{"note":"',
)


def create_payload_df(spark, *payloads):
    return create_df(spark, [(payload,) for payload in payloads], "payload string")


def test_quoted_and_unquoted_numbers_parse_to_same_value(spark):
    df = create_payload_df(
        spark,
        '{"resultId": 1, "points": 0.5}',
        '{"resultId": "1", "points": "0.5", "note": null}',
    )
    assert_rows(parse_payload(df, "payload", FIELDS), [(1, 0.5, None)] * 2)


def test_cast_error_nulls_only_affected_field(spark):
    df = create_payload_df(
        spark, '{"resultId": [1], "points": 2, "note": "\\\\N", "Points": 3}'
    )
    assert_rows(parse_payload(df, "payload", FIELDS), [(None, 2.0, "\\N")])
    assert_rows(
        parse_payload(df, "payload", FIELDS, clear_marks=True), [(None, 2.0, None)]
    )


def test_malformed_payloads_are_preserved_verbatim(spark):
    rescued_df = rescue_payload(
        create_payload_df(spark, *MALFORMED_PAYLOADS), "payload", FIELDS
    )
    assert_rows(
        rescued_df,
        [(None, None, None, None, payload) for payload in MALFORMED_PAYLOADS],
    )


def test_uncastable_values_are_rescued_with_sorted_keys(spark):
    df = create_payload_df(
        spark,
        '{"resultId": 1.5, "points": "", "note": 3}',
        '{"resultId": 2, "other": "x"}',
    )
    expected = [
        (None, None, "3", '{"points":"","resultId":"1.5"}', None),
        (2, None, None, None, None),
    ]
    assert_rows(rescue_payload(df, "payload", FIELDS), expected)


def test_unquoted_numbers_preserve_original_formatting(spark):
    numbers = [
        "1.50",
        "22.500",
        "1e2",
        "-0",
        "-1.0E+05",
        "12345678901234567890.125",
        "12345678901234567890",
    ]
    notes = [*numbers, '[1.50,{"a":[2e0,"3.10"]}]']
    df = create_payload_df(
        spark, *(f'{{"other": "1.0, \\" 2.0}}", "note": {note} }}' for note in notes)
    )
    assert_rows(
        parse_payload(df, "payload", FIELDS).select("note"), [(note,) for note in notes]
    )
    for payload in (
        '{"resultId":1.50,"points":2.50,"note":22.500}',
        '{"resultId":"1.50","points":2.5,"note":"22.500"}',
    ):
        rescued_df = rescue_payload(
            create_payload_df(spark, payload), "payload", FIELDS
        )
        assert_rows(rescued_df, [(None, 2.5, "22.500", '{"resultId":"1.50"}', None)])
    report_df = cast_error_report(
        parse_with_cast_errors(
            create_payload_df(spark, '{"resultId":1e2}'), "payload", FIELDS
        ),
        FIELDS[:1],
    )
    assert_rows(report_df, [("resultId", 1, 1, "1e2", False)])


def test_large_payload_preserves_number_formatting(spark):
    members = ", ".join(f'"field {n}": "a\\n{n}"' for n in range(50_000))
    df = create_payload_df(
        spark, f'{{{members}, "long": "{"x\\t" * 200_000}", "note": 1.50}}'
    )
    assert_rows(parse_payload(df, "payload", FIELDS), [(None, None, "1.50")])


def test_filters_do_not_reparse_json(spark):
    df = spark.range(3).selectExpr("concat('{\"resultId\":', id, '}') AS payload")
    plan = physical_plan(
        rescue_payload(df, "payload", FIELDS).where(
            "rescued_data IS NULL AND result_id > 0"
        )
    )
    assert plan.count("from_json") == 1


def test_contract_reports_first_invalid_field(spark):
    expected_by_payload = {
        '{"resultId": " 7 ", "points": "\\\\N", "note": " ok "}': (7, None, "ok", None),
        '{"resultId": " ", "points": "x"}': (None, None, None, "missing:resultId"),
        '{"resultId": "x", "points": "x"}': (None, None, None, "misfit:resultId"),
        '{"resultId": 7, "points": "x"}': (7, None, None, "misfit:points"),
        None: (None, None, None, "malformed"),
    }
    validated_df = apply_contract(
        create_payload_df(spark, *expected_by_payload), "payload", FIELDS
    )
    assert_rows(
        validated_df,
        [(payload, *expected) for payload, expected in expected_by_payload.items()],
    )


def test_cast_error_report_excludes_malformed_payloads(spark):
    df = create_payload_df(
        spark,
        '{"resultId": "b", "points": 1}',
        '{"resultId": "a"}',
        '{"resultId": 1}',
        MALFORMED_PAYLOADS[0],
    )
    report_df = cast_error_report(parse_with_cast_errors(df, "payload", FIELDS), FIELDS)
    assert_rows(
        report_df,
        [
            ("resultId", 3, 2, "a", False),
            ("points", 1, 0, None, True),
            ("note", 0, 0, None, True),
        ],
    )


def test_infers_narrowest_lossless_type(spark):
    samples = {
        ("small", "int"): ["1", "-7", None],
        ("large", "bigint"): ["1", "3000000000"],
        ("mixed", "double"): ["1", "0.5"],
        ("too_exact", "string"): [str(2**60), "0.5"],
        ("gap", "string"): ["+8.262"],
        ("padded", "string"): ["007"],
        ("lap", "string"): ["1:36:12.345"],
        ("day", "date"): ["2024-02-29"],
        ("moment", "timestamp"): ["2024-02-29", "2024-02-29T10:00:00Z"],
        ("flag", "boolean"): ["true"],
        ("unknown", "string"): [None],
    }
    rows = [(name, value) for (name, _), values in samples.items() for value in values]
    expected_types = dict(samples.keys())
    assert (
        infer_types(
            create_df(spark, [*rows, ("unasked", "1")], "name string, text string"),
            list(expected_types),
        )
        == expected_types
    )
