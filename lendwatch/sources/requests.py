"""Scoring-request bodies and logged feature payloads as typed columns.

Bodies are JSON text ``{"SK_ID_CURR"?: int, "features": {...}}``. Checks run
on the JVM with Spark's JSON functions; nothing is parsed in Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOWED_KEYS = ["SK_ID_CURR", "features"]

# A JSON key followed by a flat value token (string, number, literal), for reading numbers as written.
_TOKEN = r'"((?:[^"\\]|\\.)*)"\s*:\s*("(?:[^"\\]|\\.)*"|-?[0-9][0-9.eE+-]*|null|true|false)'


def request_checks(payload: str | Column = "payload") -> dict[str, Column]:
    """Columns describing a request body: keys, feature keys, body client id and error name."""
    p = F.col(payload) if isinstance(payload, str) else payload
    keys = F.json_object_keys(p)
    features_text = F.get_json_object(p, "$.features")
    # the value's own JSON type decides: a string that merely looks like an object is not one
    features_kind = F.schema_of_variant(F.from_json(p, "features VARIANT")["features"])
    feature_keys = F.when(
        keys.isNotNull() & features_kind.startswith("OBJECT"), F.json_object_keys(features_text)
    )
    unknown = F.exists(keys, lambda k: ~k.isin(*ALLOWED_KEYS))
    error = (
        F.when(keys.isNull(), F.lit("bad_json"))
        .when(unknown, F.lit("unknown_key"))
        .when(feature_keys.isNull(), F.lit("features_not_object"))
        .when(F.size(feature_keys) == 0, F.lit("empty_features"))
    )
    body_id = F.from_json(p, "SK_ID_CURR VARIANT")["SK_ID_CURR"]
    client = F.when(
        keys.isNotNull() & (F.schema_of_variant(body_id) == "BIGINT"), F.try_variant_get(body_id, "$", "bigint")
    )
    return {
        "keys": keys,
        "feature_keys": feature_keys,
        "payload_client_id": client,
        "n_features": F.size(feature_keys).cast("int"),
        "error": error,
    }


def parse_requests(requests: DataFrame, payload: str = "payload") -> DataFrame:
    """request_id, received_at, body client id, feature count and the first failed schema check."""
    c = request_checks(payload)
    return requests.where(F.col(payload).isNotNull()).select(
        "request_id",
        "received_at",
        c["payload_client_id"].alias("payload_client_id"),
        F.when(c["feature_keys"].isNotNull(), c["n_features"]).alias("n_features"),
        c["error"].alias("error"),
    )


def payload_parts(json_text: Column) -> list[Column]:
    """Parsed map and raw (key, token) arrays of a flat JSON object, for :func:`feature_pairs`.

    Kept as separate columns so each regex pass runs once per row.
    """
    return [
        F.from_json(json_text, "map<string,string>").alias("_parsed"),
        F.regexp_extract_all(json_text, F.lit(_TOKEN), 1).alias("_raw_keys"),
        F.regexp_extract_all(json_text, F.lit(_TOKEN), 2).alias("_raw_tokens"),
    ]


def feature_pairs() -> Column:
    """Array of (feature_name, feature_value, feature_type) structs from :func:`payload_parts` columns.

    Values keep their JSON text (numbers as written); strings lose their
    quotes; JSON null gives a null value and type. Types follow the logging
    convention: 'object' for text, 'int64' for integer literals, 'float64'
    for other numbers.
    """
    raw_keys, raw_tokens = F.col("_raw_keys"), F.col("_raw_tokens")

    def one(entry: Column) -> Column:
        pos = F.array_position(raw_keys, entry["key"])
        token = F.when(pos > 0, F.element_at(raw_tokens, pos.cast("int")))
        is_text = token.startswith('"')
        is_null = entry["value"].isNull()
        is_int = token.rlike(r"^-?[0-9]+$")
        is_num = token.rlike(r"^-?[0-9]")
        value = F.when(is_null, F.lit(None)).when(is_num, token).otherwise(entry["value"])
        ftype = (
            F.when(is_null, F.lit(None))
            .when(is_int, F.lit("int64"))
            .when(is_num, F.lit("float64"))
            .when(is_text | token.isNull(), F.lit("object"))
            .otherwise(F.lit("bool"))
        )
        return F.struct(entry["key"].alias("feature_name"), value.alias("feature_value"), ftype.alias("feature_type"))

    return F.transform(F.map_entries(F.col("_parsed")), one)
