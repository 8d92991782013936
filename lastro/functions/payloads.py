"""Column expressions for strict parsing of JSON payloads.

Spark's JSON functions stop after the first value, so they accept ``{"a": 1} junk``. To detect
trailing content, the payload is wrapped in an array and followed by a *sentinel* containing its
hash. A payload cannot realistically contain its own hash, so finding the sentinel in the second
element confirms that the payload was exactly one JSON value.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lastro.functions.columns import ColumnLike, as_column

SENTINEL_FIELD = "_fence"
ATTRIBUTE_SCHEMA = "struct<kind: string, string_value: string, number_value: double, bool_value: boolean, json_value: string>"
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?\d[\d.eE+-]*)'
_DOUBLE_EXACT_INTEGER_LIMIT = 2.0**53

# Maps the prefix of a variant's Spark type name to its JSON type.
_JSON_TYPES = {
    "STR": "string",
    "BIG": "number",
    "DEC": "number",
    "DOU": "number",
    "BOO": "boolean",
    "OBJ": "object",
    "ARR": "array",
    "VOI": "null",
}


def sentinel_value(payload: ColumnLike) -> Column:
    return F.xxhash64(payload).cast("string")


def wrap_with_sentinel(
    payload: ColumnLike, prefix: str = "", suffix: str = ""
) -> Column:
    """Wrap a payload and its sentinel in a JSON array, with an optional prefix and suffix."""
    return F.concat(
        F.lit(f"{prefix}["),
        payload,
        F.lit(f',{{"{SENTINEL_FIELD}":"'),
        sentinel_value(payload),
        F.lit(f'"}}]{suffix}'),
    )


def is_json(payload: ColumnLike) -> Column:
    """Return whether a payload is exactly one valid JSON value of any type."""
    second_element = F.get(
        F.from_json(wrap_with_sentinel(payload), "array<string>", STRICT_JSON_OPTIONS),
        1,
    )
    return F.coalesce(second_element.contains(sentinel_value(payload)), F.lit(False))


def non_object_reason(payload: ColumnLike) -> Column:
    """Classify a payload known not to be a JSON object as 'empty', 'malformed' or 'not_object'."""
    payload = as_column(payload)
    is_blank = payload.isNull() | payload.rlike(r"\A[ \t\r\n]*\z")
    return (
        F.when(is_blank, "empty")
        .when(is_json(payload), "not_object")
        .otherwise("malformed")
    )


def json_type(value: ColumnLike) -> Column:
    """Return a variant's JSON type: string, number, boolean, object, array or null."""
    map_entries = ", ".join(
        f"'{prefix}', '{type_name}'" for prefix, type_name in _JSON_TYPES.items()
    )
    return F.try_element_at(
        F.expr(f"map({map_entries})"), F.substring(F.schema_of_variant(value), 1, 3)
    )


def extract_variant(document: ColumnLike, path: str) -> Column:
    """Extract the variant at a JSON path such as ``$.origem.canal`` or ``$.etiquetas[0]``."""
    return F.try_variant_get(document, path, "variant")


def extract_string(document: ColumnLike, path: str) -> Column:
    """Extract the string at a JSON path; return null for other types."""
    value = extract_variant(document, path)
    return F.when(json_type(value) == "string", value.cast("string"))


def extract_scalar(document: ColumnLike, payload: ColumnLike, path: str) -> Column:
    """Extract the string, or the original text of a number or boolean, at a JSON path; return null otherwise."""
    value = extract_variant(document, path)
    # Variants don't preserve number formatting, so read numbers from a copy of the payload with them quoted.
    quoted_payload = F.regexp_replace(payload, _STRING_OR_NUMBER, '"$1$2"')
    return F.when(
        json_type(value).isin("string", "boolean"), value.cast("string")
    ).when(
        json_type(value) == "number",
        F.try_variant_get(F.try_parse_json(quoted_payload), path, "string"),
    )


def extract_id(document: ColumnLike, payload: ColumnLike, path: str) -> Column:
    """Extract the string or integer id at a JSON path as a string; return null otherwise."""
    digits = F.regexp_substr(
        extract_scalar(document, payload, path), F.lit(r"\A-?\d+\z")
    )
    return F.coalesce(extract_string(document, path), digits)


def members(document: ColumnLike) -> Column:
    """Return a JSON object's top-level fields as a map of variants, or null for non-objects."""
    return F.try_variant_get(document, "$", "map<string,variant>")


def typed_attribute(value: Column, value_type: Column) -> Column:
    """Convert a variant of the given ``json_type`` to a store attribute with ``kind`` and one value field set."""
    is_scalar = value_type.isin("string", "number", "boolean")
    return F.struct(
        F.when(is_scalar, value_type).otherwise("json").alias("kind"),
        F.when(value_type == "string", value.try_cast("string")).alias("string_value"),
        F.when(value_type == "number", value.try_cast("double")).alias("number_value"),
        F.when(value_type == "boolean", value.try_cast("boolean")).alias("bool_value"),
        F.when(~is_scalar, F.to_json(value)).alias("json_value"),
    )


def typed_attributes(variant_map: ColumnLike) -> Column:
    """Apply ``typed_attribute`` to each map value. Numbers too large for an exact double also set ``json_value``."""

    def to_attribute(value: Column, value_type: Column) -> Column:
        may_lose_precision = (value_type == "number") & (
            F.abs(value.try_cast("double")) >= _DOUBLE_EXACT_INTEGER_LIMIT
        )
        attribute = typed_attribute(value, value_type)
        return F.when(
            may_lose_precision, attribute.withField("json_value", F.to_json(value))
        ).otherwise(attribute)

    values = F.map_values(variant_map)
    attributes = F.zip_with(values, F.transform(values, json_type), to_attribute)
    return F.map_from_arrays(F.map_keys(variant_map), attributes)
