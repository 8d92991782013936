"""Parse JSON payloads into columns, for both batch and streaming DataFrames.

Both decoders emit their result by exploding a single-element array. Catalyst does not push filters
through a generator, so a downstream ``where`` does not cause each payload to be parsed again.

Both also enable duplicate keys in variants for the session. Spark has no per-expression option for
this and reads the setting at execution time, so it is left enabled.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lastro.functions.columns import is_non_empty
from lastro.functions.payloads import (
    SENTINEL_FIELD,
    STRICT_JSON_OPTIONS,
    sentinel_value,
    wrap_with_sentinel,
    non_object_reason,
    extract_string,
    extract_variant,
)
from lastro.schema import EVENT_FIELDS, RECEIVABLE_ID

# Supported non-string field types, mapped to the variant types each one accepts.
_ACCEPTED_VARIANT_TYPES = {
    "int": "BIGINT",
    "bigint": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
    "boolean": "BOOLEAN",
}
FIELD_TYPES = ("string", *_ACCEPTED_VARIANT_TYPES)


def get_event_fields(*names: str) -> dict[str, str]:
    """Return the subset of the event schema containing the receivable id and the named fields."""
    return {name: EVENT_FIELDS[name] for name in (RECEIVABLE_ID, *names)}


def column_name(member: str) -> str:
    return "event_ts" if member == "timestamp" else member


def _allow_duplicate_json_keys(df: DataFrame) -> None:
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def _parse_payload(fields: Mapping[str, str]) -> Column:
    """Parse the sentinel-wrapped payload into ``pair`` and ``fault``, as a single-element array for ``transform``."""
    fields_ddl = ", ".join(
        f"`{name}`: {dtype}"
        for name, dtype in {**fields, SENTINEL_FIELD: "string"}.items()
    )
    schema = f"pair array<struct<{fields_ddl}>>, fault string"
    options = {**STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "fault"}
    return F.array(
        F.from_json(wrap_with_sentinel("payload", '{"pair":', "}"), schema, options)
    )


def _parse_json_object(fields: Mapping[str, str]) -> Column:
    """Return a single-element array holding the parsed struct, which is null if the payload is not a JSON object."""
    non_string_fields = {
        name: dtype
        for name, dtype in fields.items()
        if dtype in _ACCEPTED_VARIANT_TYPES
    }

    def extract_valid_object(parsed: Column) -> Column:
        is_valid = parsed.fault.isNull() & (
            F.get(parsed.pair, 1)[SENTINEL_FIELD] == sentinel_value("payload")
        )
        return F.when(is_valid, F.get(parsed.pair, 0))

    def cast_variant_fields(event: Column) -> Column:
        typed_event = event
        for name, dtype in non_string_fields.items():
            type_matches = F.schema_of_variant(event[name]).rlike(
                f"^({_ACCEPTED_VARIANT_TYPES[dtype]})"
            )
            typed_event = typed_event.withField(
                f"`{name}`", F.when(type_matches, event[name].try_cast(dtype))
            )
        return typed_event

    if not non_string_fields:
        return F.transform(_parse_payload(fields), extract_valid_object)
    parsed_variants = F.transform(
        _parse_payload({**fields, **dict.fromkeys(non_string_fields, "variant")}),
        extract_valid_object,
    )
    fallback = F.get(F.transform(parsed_variants, cast_variant_fields), 0)
    return F.transform(
        _parse_payload(fields),
        lambda parsed: F.when(
            parsed.fault.isNull(), extract_valid_object(parsed)
        ).otherwise(fallback),
    )


def decode(records: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS) -> DataFrame:
    """Add ``is_object`` and one typed column per field of each record's ``payload``.

    A payload that is not a JSON object yields nulls. A numeric field with a type mismatch becomes
    null without affecting other fields; a string field holding another JSON type yields its JSON
    text; duplicate keys resolve to the last value. Valid payloads are parsed once. Only those that
    fail the typed parse are reparsed with variants, to distinguish type mismatches from malformed JSON.
    """

    def field_expr(field_name: str, dtype: str) -> str:
        value = f"_event.`{field_name}`"
        sanitized = (
            f"if(abs({value}) < double('inf'), {value}, null)"
            if dtype == "double"
            else value
        )
        return f"{sanitized} as `{column_name(field_name)}`"

    _allow_duplicate_json_keys(records)
    return (
        records.withColumn("_event", F.explode(_parse_json_object(fields)))
        .selectExpr(
            "*",
            "_event is not null as is_object",
            *[field_expr(*field) for field in fields.items()],
        )
        .drop("_event")
    )


def rejection_reason() -> Column:
    """Return the reason a record from ``decode`` cannot be keyed by receivable, or null if it can."""
    return F.when(~F.col("is_object"), non_object_reason("payload")).when(
        ~is_non_empty(RECEIVABLE_ID), "missing_id"
    )


def decode_valid_events(
    records: DataFrame, fields: Mapping[str, str] = EVENT_FIELDS
) -> DataFrame:
    """Decode records, keeping only JSON objects that have a receivable id."""
    return decode(records, fields).filter(is_non_empty(RECEIVABLE_ID))


def parse_documents(messages: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Parse the payload into a schemaless variant column, ``document``, which is null for invalid JSON.

    Duplicate keys resolve to the last value.
    """
    _allow_duplicate_json_keys(messages)
    is_valid = F.try_variant_get(
        "_pair", f"$[1].{SENTINEL_FIELD}", "string"
    ) == sentinel_value(payload_col)
    document = F.when(is_valid, extract_variant("_pair", "$[0]"))
    return messages.withColumn(
        "_pair", F.try_parse_json(wrap_with_sentinel(payload_col))
    ).select(*messages.columns, F.explode(F.array(document)).alias("document"))


def add_keys_from_json_paths(
    records: DataFrame, id_path: str, sort_key_path: str
) -> DataFrame:
    """Add ``document`` and extract the receivable id and ``sort_key`` as strings from the given JSON paths.

    Also adds ``reason``, which says why a record cannot be keyed and is null if it can.
    """
    is_object = F.col("document").isNotNull() & F.col("payload").rlike(
        r"\A[ \t\r\n]*\{"
    )
    reason = (
        F.when(is_non_empty(RECEIVABLE_ID) & is_non_empty("sort_key"), None)
        .when(is_non_empty(RECEIVABLE_ID), "missing_sort_key")
        .when(is_object, "missing_id")
        .otherwise(non_object_reason("payload"))
    )
    keys = {
        RECEIVABLE_ID: extract_string("document", id_path),
        "sort_key": extract_string("document", sort_key_path),
    }
    return parse_documents(records).withColumns(keys).withColumn("reason", reason)
