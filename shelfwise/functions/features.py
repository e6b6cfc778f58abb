"""Feature-map expressions: assemble a shopper's map and read model inputs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def demographic_map(age: Column, man: Column, woman: Column) -> Column:
    return F.create_map(F.lit("age"), age, F.lit("man"), man, F.lit("woman"), woman)


def assemble(age: Column, man: Column, woman: Column, products: Column) -> Column:
    """Merge demographics with purchase counts; a product entry wins a name clash.

    ``map_zip_with`` walks the union of keys, so no key is duplicated and no
    session setting about map key dedup is touched.
    """
    return F.map_zip_with(demographic_map(age, man, woman), products,
                          lambda _k, demo, prod: F.coalesce(prod, demo))


def lookup(features: Column, name: str) -> Column:
    """Exact-key lookup; null when the key is absent (never 0)."""
    return F.try_element_at(features, F.lit(name))


def input_entries(features: Column, inputs: Sequence[tuple[int, str]]) -> Column:
    """Array of ``(position, feature, value)`` structs, one per model input."""
    return F.array(*[
        F.struct(F.lit(pos).cast("int").alias("position"), F.lit(name).alias("feature"),
                 lookup(features, name).alias("value"))
        for pos, name in inputs])


def age_band(age: Column) -> Column:
    """The decade of life that an age falls into, by its first year."""
    return (F.floor(age / 10) * 10).cast("int")


def gender(man: Column, woman: Column) -> Column:
    """The gender flags as one word."""
    return (F.when((man == 1) & (woman == 0), "man").when((man == 0) & (woman == 1), "woman")
            .when((man == 1) & (woman == 1), "both").otherwise("none"))
