"""Explicit schemas of every table and JSON payload the engine reads or writes.

Nothing is inferred at run time: the post relay's JSON, the stored event table,
the keyword dictionary, the settings table and the geocoder answers all have a
fixed shape here, so a malformed input shows up as nulls or a corrupt-record
column instead of a schema drift.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Key of the event table: one row per original post of one source.
EVENT_KEY = ["source_type", "source_id"]

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("source_type", T.StringType(), False),
        T.StructField("source_id", T.LongType(), False),
        T.StructField("sender_id", T.LongType()),
        T.StructField("sender_name", T.StringType()),
        T.StructField("sender_influence", T.IntegerType()),
        T.StructField("category_name", T.StringType()),
        T.StructField("event_desc", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("reference_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("latitude", T.DoubleType()),
        T.StructField("longitude", T.DoubleType()),
        T.StructField("street", T.StringType()),
        T.StructField("neighborhood", T.StringType()),
        T.StructField("city", T.StringType()),
        T.StructField("state", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("location_level", T.IntegerType()),
        T.StructField("timestamp_ms", T.LongType()),
    ]
)
EVENT_COLUMNS = [f.name for f in EVENT_SCHEMA.fields]

# Address columns filled by the geocoder, from the most precise to the least.
LOCATION_COLUMNS = ["latitude", "longitude", "street", "neighborhood", "city", "state", "country"]

# Parquet reads take nullable fields; the key is checked by the operators instead.
EVENT_READ_SCHEMA = T.StructType([T.StructField(f.name, f.dataType, True) for f in EVENT_SCHEMA.fields])

POST_LINES_SCHEMA = T.StructType(
    [
        T.StructField("value", T.StringType()),
        T.StructField("received_at", T.TimestampType()),
    ]
)

CATEGORIES_SCHEMA = T.StructType(
    [
        T.StructField("category_name", T.StringType()),
        T.StructField("keywords", T.StringType()),
    ]
)

SETTINGS_SCHEMA = T.StructType(
    [
        T.StructField("config_key", T.StringType()),
        T.StructField("config_value", T.StringType()),
    ]
)

GAZETTEER_SCHEMA = T.StructType(
    [
        T.StructField("query_key", T.StringType()),
        T.StructField("response", T.StringType()),
    ]
)

TABLE_SCHEMAS = {
    "post_lines": POST_LINES_SCHEMA,
    "incident_events": EVENT_READ_SCHEMA,
    "event_categories": CATEGORIES_SCHEMA,
    "app_config": SETTINGS_SCHEMA,
    "gazetteer": GAZETTEER_SCHEMA,
}

# The author fields a post carries; ids are 64-bit and never pass through a double.
_USER = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("followers_count", T.IntegerType()),
    ]
)

# The original post embedded in a repost. It has no timestamp_ms of its own.
_EMBEDDED_POST = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("user", _USER),
    ]
)

# A notice that a post was deleted carries this instead of a post's fields.
_DELETE = T.StructType([T.StructField("status", T.StructType([T.StructField("id", T.LongType())]))])

CORRUPT_COLUMN = "_corrupt_record"

# Only the fields the engine reads; the relay's other fields are ignored.
POST_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("timestamp_ms", T.StringType()),
        T.StructField("text", T.StringType()),
        T.StructField("lang", T.StringType()),
        T.StructField("retweet_count", T.IntegerType()),
        T.StructField("favorite_count", T.IntegerType()),
        T.StructField("user", _USER),
        T.StructField("retweeted_status", _EMBEDDED_POST),
        T.StructField("delete", _DELETE),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)

_COMPONENT = T.StructType(
    [
        T.StructField("long_name", T.StringType()),
        T.StructField("short_name", T.StringType()),
        T.StructField("types", T.ArrayType(T.StringType())),
    ]
)

GEOCODE_SCHEMA = T.StructType(
    [
        T.StructField("status", T.StringType()),
        T.StructField(
            "results",
            T.ArrayType(
                T.StructType(
                    [
                        T.StructField(
                            "geometry",
                            T.StructType(
                                [
                                    T.StructField(
                                        "location",
                                        T.StructType(
                                            [
                                                T.StructField("lat", T.DoubleType()),
                                                T.StructField("lng", T.DoubleType()),
                                            ]
                                        ),
                                    )
                                ]
                            ),
                        ),
                        T.StructField("address_components", T.ArrayType(_COMPONENT)),
                    ]
                )
            ),
        ),
        T.StructField(CORRUPT_COLUMN, T.StringType()),
    ]
)
