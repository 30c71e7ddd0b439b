"""Order item arrays held as JSON text.

``items_json`` should be a JSON array of item objects. It is parsed once into a VARIANT with
``try_parse_json``, which is strict (double quotes only, no missing commas). The text is wrapped
in one more array before parsing, followed by an end mark, so that text after the array
(``[...]xyz``, ``[...]]``) also fails: the wrapper must hold the array, then the mark, and no more.

VARIANT keeps what the cleaning rules need: each element's kind (object or not) can be tested
without re-parsing, an item object reads into a map whose keys say which fields are present, and a
number's text is its exact value.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

END_MARK = "end of items"


def _call(name: str, *cols: Column | str) -> Column:
    return F.call_function(name, *[F.lit(c) if isinstance(c, str) else c for c in cols])


def parse_wrapped(items_json: Column) -> Column:
    """VARIANT of ``[items_json, end mark]``; null when the text is not valid JSON (or is null)."""
    return _call("try_parse_json", F.concat(F.lit("["), items_json, F.lit(f',"{END_MARK}"]')))


def items_array(wrapped: Column) -> Column:
    """``array<variant>`` of the item array, or null when the text is not a single JSON array."""
    ended = F.coalesce(_call("try_variant_get", wrapped, "$[1]", "string") == END_MARK, F.lit(False))
    only_one = ended & _call("try_variant_get", wrapped, "$[2]").isNull()
    arr = _call("try_variant_get", wrapped, "$[0]", "array<variant>")
    return F.when(only_one, arr)


def is_object(v: Column) -> Column:
    """True when a VARIANT holds a JSON object (``{}`` included)."""
    return F.coalesce(_call("try_variant_get", v, "$", "map<string,variant>").isNotNull(), F.lit(False))


def count_leading_objects(arr: Column) -> Column:
    """Number of elements before the first element that is not an object (all when none)."""
    flags = F.transform(arr, is_object)
    pos = F.array_position(flags, False)
    return F.when(arr.isNull(), F.lit(None).cast("int")).when(pos == 0, F.size(arr)).otherwise((pos - 1).cast("int"))


def leading_objects(arr: Column, n_objects: Column) -> Column:
    """The elements before the first non-object element."""
    return F.slice(arr, 1, n_objects)


def item_map(item: Column) -> Column:
    """An item object as ``map<string,variant>``: one read of the object for all its fields."""
    return _call("try_variant_get", item, "$", "map<string,variant>")


def map_text(m: Column, key: str) -> Column:
    """Text of ``m[key]``: a JSON string as is, a number as its text; null when absent or JSON null."""
    return _call("try_variant_get", F.try_element_at(m, F.lit(key)), "$", "string")
