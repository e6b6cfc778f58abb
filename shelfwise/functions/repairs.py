"""Repair of topic messages whose numbers are merely quoted or fractional."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.functions import messages as M


def _kind(value: Column) -> Column:
    return F.schema_of_variant(value)


def whole_number(value: Column) -> Column:
    """A JSON value as an INT: integers, quoted integers and plain fractions, cut towards zero; else null."""
    text = F.try_variant_get(value, "$", "string")
    quoted = (_kind(value) == "STRING") & text.rlike(r"\A-?[0-9]+\z")
    plain = _kind(value).rlike(r"^(BIGINT|DECIMAL)")
    return F.when(quoted | plain, F.regexp_extract(text, r"\A(-?[0-9]+)(\.[0-9]+)?\z", 1).try_cast("int"))


def with_repairs(records: DataFrame, topic: str) -> DataFrame:
    """Decode invalid records again, reading their numbers more leniently.

    ``uuid`` must be sound as it is, and the text one JSON object and nothing else.
    Adds the topic's columns and ``valid``; records that can't be repaired keep nulls.
    """
    rows = records.withColumn("_v", F.when(M.one_object(F.col("value")), F.try_parse_json("value")))

    def field(name: str) -> Column:
        return F.try_variant_get("_v", f"$.{name}", "variant")

    uuid = F.when(_kind(field("uuid")) == "BIGINT", F.try_variant_get("_v", "$.uuid", "long"))
    if topic == "profile":
        found = {name: whole_number(field(name)) for name in ("age", "man", "woman")}
        valid = uuid.isNotNull()
        for number in found.values():
            valid = valid & number.isNotNull()
    else:
        products = field("products")
        absent = products.isNull() | (_kind(products) == "VOID")
        entries = F.try_variant_get("_v", "$.products", "map<string,variant>")
        counts = F.transform_values(entries, lambda _, n: whole_number(n))
        found = {"products": F.when(absent, M.empty_counts()).otherwise(counts)}
        valid = uuid.isNotNull() & (absent | (entries.isNotNull() & ~F.exists(F.map_values(counts), lambda n: n.isNull())))
    valid = F.coalesce(valid, F.lit(False))
    return rows.select(*records.columns, F.when(valid, uuid).alias("uuid"),
                       *[F.when(valid, value).alias(name) for name, value in found.items()], valid.alias("valid"))
