"""Reading JSON text strictly."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json_object(df: DataFrame, name: str, text: Column) -> DataFrame:
    """Add column ``name``: ``text`` as a VARIANT if all of it is one JSON object, else null.

    Spark's parser stops after the first value and ignores what follows, so the
    text is parsed as the first element of an array whose second is its hash:
    text that goes on after the object breaks the array or moves the hash.
    The array is a column of its own, so that each text is parsed once.
    """
    mark = F.xxhash64(text)
    pair = F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), mark.cast("string"), F.lit("]")))
    array, first = f"{name}_array", F.variant_get(F.col(f"{name}_array"), "$[0]", "variant")
    whole = F.try_variant_get(F.col(array), "$[1]", "bigint") == mark
    return (df.withColumn(array, pair)
            .withColumn(name, F.when(whole & F.schema_of_variant(first).startswith("OBJECT"), first))
            .drop(array))


def _members(text: Column) -> Column:
    """The number of members of all objects in a JSON text: colons outside of strings."""
    without_escapes = F.regexp_replace(text, r"(?s)\\.", "")
    return F.regexp_count(F.regexp_replace(without_escapes, '"[^"]*"', ""), F.lit(":"))


def repeats_a_key(text: Column, parsed: Column) -> Column:
    """Whether an object in a JSON text, at any depth, has two members of the same name.

    Parsing keeps only the last of them, so ``parsed``, the text as a VARIANT, then has fewer members.
    """
    return _members(text) > _members(F.to_json(parsed))
