"""Strict JSON parsing and fingerprinting."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from alluvia.model import FLAG, schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_json_object(text: Column | str, object_schema: StructType) -> Column:
    """Parse a string containing exactly one JSON object; return null for anything else.

    ``from_json`` ignores trailing content and returns partial results for truncated input.
    To reject both, the input is wrapped in an array with a sentinel as its second element: the
    parser reaches the sentinel only if the input was exactly one value.
    """
    wrapped = F.concat(F.lit("["), text, F.lit(',{"_closed":true}]'))
    parsed = F.from_json(
        wrapped, ArrayType(schema(object_schema, _closed=FLAG)), _STRICT_JSON_OPTIONS
    )

    def unwrap_if_complete(values: Column) -> Column:
        return F.when(
            (F.size(values) == 2) & F.get(values, 1)["_closed"], F.get(values, 0)
        )

    # Bind the result to a lambda variable so that repeated references parse the JSON only once.
    return F.transform(F.array(parsed), unwrap_if_complete)[0]


def json_fingerprint(text: Column) -> Column:
    """Return a SHA-256 digest of a JSON value, ignoring formatting and key order."""
    canonical = F.coalesce(F.to_json(F.try_parse_json(text)), text)
    return F.unhex(F.sha2(canonical, 256))
