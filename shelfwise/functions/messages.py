"""Strict decoding of topic payloads and encoding of outgoing decisions.

Decoding uses ``from_json`` in PERMISSIVE mode with a corrupt-record column, so
a bad message marks its own row invalid instead of failing the job, and all
work stays inside the JVM.  Spark's JSON reader is stricter than it looks once
single quotes are switched off: a quoted number, a fraction, an exponent, an
out-of-range integer or truncated text all land in the corrupt column.  The
remaining gaps are closed with explicit checks: an empty or null value, a
missing or null required field, a null product count, and text outside the
outermost braces.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

CORRUPT = "_corrupt"

JSON_OPTIONS = {
    "mode": "PERMISSIVE",
    "columnNameOfCorruptRecord": CORRUPT,
    "allowSingleQuotes": "false",
    "allowNumericLeadingZeros": "false",
    "allowNonNumericNumbers": "false",
    "allowUnquotedFieldNames": "false",
    "allowComments": "false",
}

PROFILE_FIELDS = ("uuid", "age", "man", "woman")

PROFILE_SCHEMA = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("man", T.IntegerType()),
    T.StructField("woman", T.IntegerType()),
    T.StructField(CORRUPT, T.StringType()),
])

HISTORY_SCHEMA = T.StructType([
    T.StructField("uuid", T.LongType()),
    T.StructField("products", T.MapType(T.StringType(), T.IntegerType())),
    T.StructField(CORRUPT, T.StringType()),
])

# A JSON object and nothing else: optional white space around one {...}.
_OBJECT_SHAPE = r"(?s)^[ \t\r\n]*\{.*\}[ \t\r\n]*$"


def one_object(value: Column) -> Column:
    """Whether the text is one JSON object with nothing after it.

    ``from_json`` stops after the first object.  In an array of its own the text
    must count as one element, and what follows that array must still be read.
    """
    alone = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    closed = F.get_json_object(F.concat(F.lit('{"a":['), value, F.lit('],"end":7}')), "$.end") == "7"
    return value.rlike(_OBJECT_SHAPE) & alone & closed


def _profile_ok(parsed: Column) -> Column:
    """Non-null integer ``uuid`` (BIGINT), ``age``, ``man`` and ``woman`` (INT); no range rule."""
    return reduce(Column.__and__, [parsed[name].isNotNull() for name in PROFILE_FIELDS])


def _history_ok(parsed: Column) -> Column:
    """``products`` may be absent or null; otherwise an object of non-null INT counts."""
    products = parsed["products"]
    return parsed["uuid"].isNotNull() & (
        products.isNull() | ~F.exists(F.map_values(products), lambda v: v.isNull()))


def with_parsed(records: DataFrame, topic: str) -> DataFrame:
    """Add ``_p``, the parsed ``value``, and ``valid`` to a topic's records.

    Unknown fields are ignored and keys kept exactly as sent.  Each text is
    parsed into its schema once: the optimizer doesn't copy what a generator
    returns into the columns that use it.
    """
    schema, ok = (PROFILE_SCHEMA, _profile_ok) if topic == "profile" else (HISTORY_SCHEMA, _history_ok)
    value = F.col("value")
    return records.select("*", F.inline_outer(F.transform(
        F.array(F.from_json(value, schema, JSON_OPTIONS)), lambda p: F.struct(p.alias("_p"), F.coalesce(
            p[CORRUPT].isNull() & ok(p) & one_object(value), F.lit(False)).alias("valid")))))


def empty_counts() -> Column:
    return F.create_map().cast(T.MapType(T.StringType(), T.IntegerType()))


def decision_message(uuid: Column, value: Column, token: Column) -> Column:
    """``{"uuid":U,"value":V,"token":"T"}`` with a null token written as null."""
    return F.to_json(
        F.struct(uuid.cast("bigint").alias("uuid"), value.cast("int").alias("value"),
                 token.cast("string").alias("token")),
        {"ignoreNullFields": "false"})


_INT_TEXT = r"^[+-]?[0-9]+$"


def coerce_label(text: Column) -> Column:
    """Read a predicted-label text as an integer; null or non-integer text is 0.

    Only a plain signed digit string counts: ``" 1"``, ``"1.0"`` and ``"yes"``
    all give 0, as does a number outside INT range.
    """
    as_int = F.when(text.rlike(_INT_TEXT), text.try_cast("int"))
    return F.coalesce(as_int, F.lit(0)).cast("int")
