"""Strict parsers for raw CSV and JSON records.

Spark's ``from_csv`` and ``from_json`` are permissive: they still return values for an unclosed quote
or trailing text after a JSON object. A truncated record must not become an example or a metric, so
these expressions return null instead.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# One RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long input.
_CSV_FIELD = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",\r\n]*+)'
_PLAIN_NUMBER = r"\A-?[0-9]+(\.[0-9]+)?\z"
_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_csv_fields(line: Column, n_fields: int) -> Column:
    """Parse an RFC 4180 record into unquoted fields; return null if it is malformed or the field count is wrong."""
    is_valid = line.rlike(rf"\A(?:{_CSV_FIELD},){{{n_fields - 1}}}{_CSV_FIELD}\z")
    raw_fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G({_CSV_FIELD}),")
    )
    # Fast path: most lines need no quoting, and splitting those on commas is several times cheaper.
    needs_quoting = line.contains('"') | line.contains("\n") | line.contains("\r")
    split_fields = F.split(line, ",")
    unquoted_fields = F.when(is_valid, F.transform(raw_fields, _unquote))
    return F.when(needs_quoting, unquoted_fields).when(
        F.size(split_fields) == n_fields, split_fields
    )


def count_csv_fields(line: Column) -> Column:
    """Count the fields in an RFC 4180 record, or return null if its quoting is invalid."""
    is_valid = line.rlike(rf"\A{_CSV_FIELD}(?:,{_CSV_FIELD})*+\z")
    return F.when(
        is_valid, F.regexp_count(F.concat(line, F.lit(",")), F.lit(rf"\G{_CSV_FIELD},"))
    )


def _unquote(field: Column) -> Column:
    inner = F.substring(field, 2, F.length(field) - 2)
    return F.when(
        field.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(field)


def parse_plain_number(text: Column) -> Column:
    """Parse a plain decimal such as ``41`` or ``-1.5`` as a double; return null for any other format."""
    return F.when(text.rlike(_PLAIN_NUMBER), text.try_cast("double"))


def parse_json_numbers(body: Column, keys: Sequence[str]) -> Column:
    """Parse the numbers under ``keys`` into a struct; return null unless ``body`` is exactly one JSON object.

    Missing keys and non-numeric values produce null fields. The body is parsed both as an array element
    and as an object member to reject trailing text, which cannot be valid in both contexts.
    """
    schema = "struct<" + ", ".join(f"`{key}`: double" for key in keys) + ">"
    as_element = F.concat(F.lit("["), body, F.lit("]"))
    as_member = F.concat(F.lit('{"body":'), body, F.lit(',"closed":true}'))
    parsed = F.from_json(as_member, f"body {schema}, closed boolean", _STRICT_JSON)
    return F.when(
        (F.json_array_length(as_element) == 1) & parsed["closed"], parsed["body"]
    )
