"""Strict reading of JSON strings: no value is accepted in place of another type."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def is_json_object(value: Column) -> Column:
    """Whether a string is one JSON object and nothing else; false for null.

    The parsers stop at the object's end. Where the first closing brace is the last
    character, nothing can follow it. Other strings are read again within a list and within
    an object, and no trailing text fits into both.
    """
    flat = F.instr(value, "}") == F.length(value)
    in_list = F.json_array_length(F.concat(F.lit("["), value, F.lit("]"))) == 1
    in_object = F.json_object_keys(F.concat(F.lit('{"value":'), value, F.lit("}"))).isNotNull()
    return F.json_object_keys(value).isNotNull() & (flat | F.coalesce(in_list & in_object, F.lit(False)))


def text_at(parsed: Column, path: str) -> Column:
    """The string at a path of a parsed (variant) value; null if it is absent or of another type."""
    found = F.try_variant_get(parsed, path, "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(parsed, path, "string"))


def preview_url(preview: Column) -> Column:
    """The string at ``images[0].source.url`` of a post's preview JSON, or null for any other shape.

    Null, empty and malformed strings, an empty or non-list ``images``, a missing source or
    url and a url that is no string all give null, never an error. Later images do not matter.
    """
    return F.when(is_json_object(preview), text_at(F.try_parse_json(preview), "$.images[0].source.url"))
