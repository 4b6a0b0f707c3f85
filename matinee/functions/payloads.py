"""JSON request and response payloads for the serving protocol, plus strict JSON parsing helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    concat,
    forall,
    from_json,
    get,
    inline,
    lit,
    md5,
    regexp_replace,
    size,
    struct,
    to_json,
    transform,
    when,
    zip_with,
)

from matinee.functions import ColumnOrName, as_column, evaluate_once

# Error messages that the chat client shows in place of an answer.
BLANK_QUESTION_REPLY = "ERROR the question should not be empty"
ERROR_REPLY_PREFIX = "ERROR status_code: "
RESPONSE_ERRORS = {
    "malformed": "JSONDecodeError",
    "missing_predictions": "KeyError",
    "empty_predictions": "IndexError",
}

REQUEST_SCHEMA = (
    "dataframe_split struct<columns: array<string>, data: array<array<string>>>"
)
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


def is_json(text: ColumnOrName) -> Column:
    """Check whether the text is exactly one well-formed JSON value.

    Spark ignores content after the first value and returns partial results on errors. To detect both, the text
    is parsed as `[text, sentinel]`: the sentinel is the second element only if the text is complete and has no
    trailing content. The sentinel is the text's own hash, so it cannot appear in the text.
    """
    sentinel = md5(text)
    elements = from_json(
        concat(lit("["), text, lit(',"'), sentinel, lit('"]')),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return get(elements, 1).eqNullSafe(coalesce(sentinel, lit("")))


def parse_object(text: ColumnOrName, schema: str) -> Column:
    """Parse a JSON object into a struct, or null if malformed. Fields with a type mismatch become null."""
    return when(is_json(text), from_json(text, schema, STRICT_JSON_OPTIONS))


def wrap_request(question: ColumnOrName) -> Column:
    """Build the JSON request payload for a single question."""
    dataframe_split = struct(
        array(lit("query")).alias("columns"), array(array(question)).alias("data")
    )
    return to_json(struct(dataframe_split.alias("dataframe_split")))


def wrap_response(answers: ColumnOrName) -> Column:
    """Build the JSON response payload for an array of answers."""
    return to_json(struct(as_column(answers).alias("predictions")))


def extract_questions(request: ColumnOrName) -> Column:
    """Extract the `query` value from each data row of a request. Returns null if the request has another schema."""

    def extract_queries(dataframe_split: Column) -> Column:
        query_position = array_position(dataframe_split["columns"], "query").cast("int")
        is_valid = (query_position > 0) & forall(
            dataframe_split["data"], lambda row: row.isNotNull()
        )
        return when(
            is_valid,
            transform(
                dataframe_split["data"], lambda row: get(row, query_position - 1)
            ),
        )

    return evaluate_once(
        parse_object(request, REQUEST_SCHEMA)["dataframe_split"], extract_queries
    )


def extract_predictions(response: ColumnOrName) -> Column:
    """Extract a response's predictions in order, returning non-string values as JSON text."""
    return parse_object(response, "predictions array<string>")["predictions"]


def extract_answers(response: ColumnOrName) -> Column:
    """Extract a response's predictions in order, replacing non-string values with null.

    Spark coerces non-string values to their JSON text. To identify the actual strings, the array is parsed a
    second time with every string literal replaced by an empty string.
    """
    predictions_json = from_json(response, "predictions string", STRICT_JSON_OPTIONS)[
        "predictions"
    ]
    blanked_values = from_json(
        regexp_replace(predictions_json, JSON_STRING_PATTERN, '""'),
        "array<string>",
        STRICT_JSON_OPTIONS,
    )
    return zip_with(
        extract_predictions(response),
        blanked_values,
        lambda value, blanked: when(blanked == "", value),
    )


def decode_response(response: ColumnOrName) -> Column:
    """Decode a response into `status` and the user-facing `answer`: the first prediction or an error message."""

    def build_result(predictions: Column) -> Column:
        return (
            when(~is_json(response), _error_result("malformed"))
            .when(predictions.isNull(), _error_result("missing_predictions"))
            .when(size(predictions) == 0, _error_result("empty_predictions"))
            .otherwise(
                struct(lit("ok").alias("status"), get(predictions, 0).alias("answer"))
            )
        )

    parsed_predictions = from_json(
        response, "predictions array<string>", STRICT_JSON_OPTIONS
    )["predictions"]
    return inline(array(evaluate_once(parsed_predictions, build_result)))


def _error_result(status: str) -> Column:
    message = ERROR_REPLY_PREFIX + RESPONSE_ERRORS[status]
    return struct(lit(status).alias("status"), lit(message).alias("answer"))
