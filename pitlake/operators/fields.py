"""Parse string columns and JSON payloads with lenient casts, rescued data, data contracts or type inference."""

import uuid
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

from pitlake.functions.casts import (
    NULL_MARKER,
    matches,
    parsed,
    parsed_or_fail,
    nullify_markers,
)
from pitlake.functions.columns import any_of, column, quoted
from pitlake.functions.json import json_object
from pitlake.operators.frames import inline_rows, with_columns_no_pushdown

_STRICT_JSON = {"allowSingleQuotes": False, "allowNonNumericNumbers": False}

# Infer a numeric type only if the conversion is lossless: '+8.262' and '007' remain strings.
_PLAIN_INTEGER = r"-?(0|[1-9][0-9]*)"
_PLAIN_NUMBER = _PLAIN_INTEGER + r"(\.[0-9]+)?([eE][+-]?[0-9]+)?"
# Candidate types for inference, narrowest first.
_INFERRED_TYPES = ("int", "bigint", "double", "boolean", "date", "timestamp")

# A sentinel that does not occur in any payload. It never appears in the output.
_NUMBER_MARKER = uuid.uuid4().hex[:16]
# Captures the text up to the next unquoted number that a parser would reformat, then the number itself.
# Strings and plain integers are skipped.
_INEXACT_NUMBER = (
    r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+"|(?:0|-?[1-9][0-9]*+)(?![.eE0-9]))*+)'
    + rf"({_PLAIN_NUMBER})(?=\s*[,\]}}])"
)


@dataclass(frozen=True)
class Field:
    """A payload field, its target column, and whether the data contract requires it."""

    source: str
    column: str
    type: str = "string"
    required: bool = False


def safe_cast(
    df: DataFrame, dtypes: Mapping[str, str], *, strict: bool = False
) -> DataFrame:
    """Cast string columns to the given types. Invalid values become null, or fail the query if ``strict``."""
    parse = parsed_or_fail if strict else parsed
    return df.withColumns(
        {
            name: parse(column(name), dtype)
            for name, dtype in dtypes.items()
            if dtype != "string"
        }
    )


def with_json_object(
    df: DataFrame, payload: Column | str, schema: str, output_col: str
) -> DataFrame:
    """Parse ``payload`` once into ``output_col`` using a struct or map ``schema``; null unless it is one JSON object.

    Spark's parser stops after the first value and would accept ``{"a": 1} junk``. The payload is therefore parsed as
    the first element of an array, and is valid only if the parser reaches a second, sentinel element that no payload
    can contain.
    """
    dtype = DataType.fromDDL(schema)
    element_type = (
        dtype.add(_NUMBER_MARKER, "string") if isinstance(dtype, StructType) else dtype
    )
    elements = F.from_json(
        F.concat(F.lit("["), payload, F.lit(f',{{"{_NUMBER_MARKER}":""}}]')),
        ArrayType(element_type),
        _STRICT_JSON,
    )
    is_single_object = (F.size(output_col) == 2) & F.get(output_col, 1)[
        _NUMBER_MARKER
    ].isNotNull()
    return with_columns_no_pushdown(df, {output_col: elements}).withColumn(
        output_col, F.when(is_single_object, F.get(output_col, 0))
    )


def _quote_numbers(payload_col: str) -> Column:
    """Quote and tag decimals to preserve their formatting. Spark would parse them as doubles, turning 1.50 into 1.5."""
    return F.regexp_replace(payload_col, _INEXACT_NUMBER, f'$1"{_NUMBER_MARKER}$2"')


def _unquote_numbers(text: Column) -> Column:
    """Undo ``_quote_numbers`` in a raw field value, which may be a single number or nested JSON."""
    return F.when(
        text.contains(_NUMBER_MARKER),
        F.regexp_replace(text, f'"?{_NUMBER_MARKER}([^"]*)"?', "$1"),
    ).otherwise(text)


def _string_struct_schema(names: Iterable[str]) -> str:
    return f"struct<{', '.join(f'{quoted(name)}: string' for name in names)}>"


def _with_raw_fields(
    df: DataFrame, payload_col: str, fields: Sequence[Field], *, verbatim: bool = True
) -> DataFrame:
    """Add a ``_texts`` struct with every field as a string, so one invalid value does not affect other fields.

    Unless ``verbatim`` is set, unquoted numbers keep their value but not their original formatting.
    """
    payload = _quote_numbers(payload_col) if verbatim else payload_col
    raw_df = with_json_object(
        df, payload, _string_struct_schema(field.source for field in fields), "_texts"
    )
    # Source field names may differ only in case, which is ambiguous to Spark, so rename them to the target columns.
    raw_df = raw_df.withColumn(
        "_texts",
        F.col("_texts").cast(
            _string_struct_schema([*(field.column for field in fields), _NUMBER_MARKER])
        ),
    )
    if not verbatim or not fields:
        return raw_df
    restored_fields = F.struct(
        *(_unquote_numbers(_raw_field(field)).alias(field.column) for field in fields)
    )
    verbatim_df = with_columns_no_pushdown(
        raw_df, {"_as_sent": F.when(F.isnotnull("_texts"), restored_fields)}
    )
    return verbatim_df.drop("_texts").withColumnRenamed("_as_sent", "_texts")


def _raw_field(field: Field) -> Column:
    return column("_texts", field.column)


def _with_typed_fields(raw_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    typed_values = {
        field.column: parsed(_raw_field(field), field.type) for field in fields
    }
    return with_columns_no_pushdown(raw_df, typed_values) if typed_values else raw_df


def _invalid_value(field: Field) -> Column:
    """Return the field's raw value if its cast failed, otherwise null."""
    return F.when(F.isnull(quoted(field.column)), _raw_field(field))


def parse_payload(
    df: DataFrame,
    payload_col: str,
    fields: Sequence[Field],
    *,
    clear_marks: bool = False,
) -> DataFrame:
    """Replace the JSON in ``payload_col`` with one typed column per field.

    Quoted and unquoted numbers are equivalent. Missing fields, invalid values and all fields of a malformed payload
    become null. ``clear_marks`` also converts the null marker in string fields to null.
    """
    raw_df = _with_raw_fields(
        df,
        payload_col,
        fields,
        verbatim=any(field.type == "string" for field in fields),
    )
    typed_df = _with_typed_fields(raw_df, fields).drop("_texts", payload_col)
    cols_to_clean = [
        field.column for field in fields if clear_marks and field.type == "string"
    ]
    return typed_df.withColumns(
        {name: nullify_markers(column(name)) for name in cols_to_clean}
    )


def rescue_payload(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse like ``parse_payload``, but preserve data that fails to parse.

    ``rescued_data`` is a JSON object of the values that failed to cast; ``corrupt_line`` holds a malformed payload
    in full.
    """
    sorted_fields = sorted(fields, key=lambda field: field.source)
    invalid_values = {
        field.source: _invalid_value(field)
        for field in sorted_fields
        if field.type != "string"
    }
    rescue_exprs = {
        "rescued_data": F.when(
            any_of(map(F.isnotnull, invalid_values.values())),
            json_object(invalid_values),
        ),
        "corrupt_line": F.when(F.isnull("_texts"), column(payload_col)),
    }
    return (
        _with_typed_fields(_with_raw_fields(df, payload_col, fields), fields)
        .withColumns(rescue_exprs)
        .drop("_texts", payload_col)
    )


def apply_contract(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Add the trimmed and typed fields of a JSON column, and a ``skip_reason`` that is null for valid rows.

    The reason is ``malformed``, or names the first invalid field: ``missing:<field>`` or ``misfit:<field>``.
    """
    normalized_fields = F.struct(
        *(
            nullify_markers(F.trim(_raw_field(field)), ("", NULL_MARKER)).alias(
                field.column
            )
            for field in fields
        )
    )
    raw_df = _with_raw_fields(df, payload_col, fields).withColumn(
        "_texts", F.when(F.isnotnull("_texts"), normalized_fields)
    )
    reason = F.when(F.isnull("_texts"), "malformed")
    for field in fields:
        if field.required:
            reason = reason.when(F.isnull(_raw_field(field)), f"missing:{field.source}")
        if field.type != "string":
            reason = reason.when(
                F.isnotnull(_invalid_value(field)), f"misfit:{field.source}"
            )
    return (
        _with_typed_fields(raw_df, fields)
        .withColumn("skip_reason", reason)
        .drop("_texts")
    )


def parse_with_cast_errors(
    df: DataFrame, payload_col: str, fields: Sequence[Field]
) -> DataFrame:
    """Parse the well-formed payloads, keeping raw values that fail to cast in the ``misfits`` struct."""
    typed_df = _with_typed_fields(
        _with_raw_fields(df, payload_col, fields).where("_texts IS NOT NULL"), fields
    )
    invalid_values = F.struct(
        *(_invalid_value(field).alias(field.source) for field in fields)
    )
    return typed_df.withColumn("misfits", invalid_values).drop("_texts", payload_col)


def cast_error_report(typed_df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Summarize the result of ``parse_with_cast_errors`` in one pass, with one row per field."""

    def build_report_row(field: Field) -> tuple:
        invalid_value = column("misfits", field.source)
        return (
            field.source,
            F.count(quoted(field.column)) + F.count(invalid_value),
            F.count(invalid_value),
            F.min(invalid_value),
        )

    report_cols = ["field_name", "present_values", "misfit_values", "first_misfit"]
    report_df = typed_df.select(
        inline_rows(report_cols, [build_report_row(field) for field in fields])
    )
    return report_df.withColumn("passed", F.col("misfit_values") == 0)


def _compatible_types_mask(text: Column) -> Column:
    """Return a bitmask of the candidate types that can represent ``text``, or null for null input."""

    def build_mask(*dtypes: str) -> int:
        return sum(1 << _INFERRED_TYPES.index(dtype) for dtype in dtypes)

    number = text.try_cast("bigint")
    integer_mask = (
        F.when(
            number.between(-(2**31), 2**31 - 1), build_mask("int", "bigint", "double")
        )
        .when(number.between(-(2**53), 2**53), build_mask("bigint", "double"))
        .when(number.isNotNull(), build_mask("bigint"))
        .otherwise(0)
    )
    return (
        F.when(matches(text, _PLAIN_INTEGER), integer_mask)
        .when(
            matches(text, _PLAIN_NUMBER) & parsed(text, "double").isNotNull(),
            build_mask("double"),
        )
        .when(parsed(text, "boolean").isNotNull(), build_mask("boolean"))
        .when(parsed(text, "date").isNotNull(), build_mask("date", "timestamp"))
        .when(parsed(text, "timestamp").isNotNull(), build_mask("timestamp"))
        .when(text.isNotNull(), 0)
    )


def infer_types(values_df: DataFrame, field_names: Sequence[str]) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each field in ``field_names``, from ``(name, text)`` rows."""
    selected_df = values_df.where(F.col("name").isin(*field_names))
    masks = (
        selected_df.groupBy("name")
        .agg(F.bit_and(_compatible_types_mask(F.col("text"))))
        .collect()
    )
    return {
        name: next(
            (
                dtype
                for bit, dtype in enumerate(_INFERRED_TYPES)
                if (mask or 0) >> bit & 1
            ),
            "string",
        )
        for name, mask in sorted(masks)
    }
