"""Parse JSON strings into typed columns while avoiding repeated parsing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.json_text import (
    blank_quoted_non_finite,
    parse_wrapped_json,
    quote_numbers,
    unwrap_json,
)
from tickloom.functions.numbers import is_finite
from tickloom.schemas import field_types

# Spark's formatting of a JSON number read into a string field, which may differ from the original.
_REFORMATTED_NUMBER_PATTERN = r'^(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\z'


def evaluate_once(df: DataFrame, output_col: str, expr: Column) -> DataFrame:
    """Add an expensive column so that downstream filters and projections do not recompute it.

    Catalyst inlines an expression into every predicate that it pushes past a projection. It cannot
    push them past a generator, so the value is produced by a single-row generator.
    """
    return df.withColumn(output_col, F.explode_outer(F.array(expr)))


def parse_documents(
    df: DataFrame, output_col: str, text: Column, schema: str
) -> DataFrame:
    """Add the parsed text, or null unless it is one complete JSON value of the schema's type."""
    parsed = evaluate_once(df, output_col, parse_wrapped_json(text, schema))
    return parsed.withColumn(output_col, unwrap_json(F.col(output_col), text))


def _parse_without_quoted_non_finite(text: Column, schema: str) -> Column:
    return F.get(parse_wrapped_json(blank_quoted_non_finite(text), schema), 0)


def _typed_fields(
    record: Column,
    sanitized_record: Column,
    schema: str,
    quoted_record: Column | None = None,
) -> list[Column]:
    """Extract the record's fields, falling back to a reparsed record in two rare cases.

    A non-finite double may have been a quoted string, so it is read from ``sanitized_record``. A
    number in a string field may have been reformatted, so it is read from ``quoted_record``, if
    provided.
    """

    def extract_field(name: str, data_type: str) -> Column:
        value = record[name]
        if data_type == "DOUBLE":
            value = F.when(~is_finite(value), sanitized_record[name]).otherwise(value)
        if data_type == "STRING" and quoted_record is not None:
            value = F.when(
                value.rlike(_REFORMATTED_NUMBER_PATTERN), quoted_record[name]
            ).otherwise(value)
        return value.alias(name)

    return [
        extract_field(name, data_type)
        for name, data_type in field_types(schema).items()
    ]


def parse_objects(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` as a single JSON object and add a column per field of the flat schema.

    The added ``is_object`` column indicates whether it was an object. If not, all fields are null.
    """
    struct_schema = f"STRUCT<{schema}>"
    record = F.col("_record")
    quoted_record = F.get(parse_wrapped_json(quote_numbers(text), struct_schema), 0)
    return parse_documents(df, "_record", text, struct_schema).select(
        *df.columns,
        *_typed_fields(
            record,
            _parse_without_quoted_non_finite(text, struct_schema),
            schema,
            quoted_record,
        ),
        record.isNotNull().alias("is_object"),
    )


def parse_object_arrays(df: DataFrame, text: Column, schema: str) -> DataFrame:
    """Parse ``text`` into ``records``, or null if it is not a single JSON array of objects."""
    array_schema = f"ARRAY<STRUCT<{schema}>>"
    records = F.col("records")
    corrected = F.zip_with(
        records,
        _parse_without_quoted_non_finite(text, array_schema),
        lambda record, sanitized_record: F.struct(
            *_typed_fields(record, sanitized_record, schema)
        ),
    )
    validated = (
        F.when(records.isNull() | F.exists(records, F.isnull), None)
        .when(blank_quoted_non_finite(text) == text, records)
        .otherwise(corrected)
    )
    return evaluate_once(
        parse_documents(df, "records", text, array_schema), "records", validated
    )
