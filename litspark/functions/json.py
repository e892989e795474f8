"""Strictly typed access to JSON text, as returned by a remote service.

Response bodies are parsed once into Spark's VARIANT type.  A field is accepted
only when its JSON type is the expected one: ``json_int`` takes integers written
without fraction or exponent, ``json_string`` takes strings only, and so on.  A
value of the wrong type reads as NULL instead of being coerced.
"""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# JSON white space around the braces of an object.
_OBJECT_START = r"^[ \t\n\r]*\{"
_OBJECT_END = r"\}[ \t\n\r]*$"
# schema_of_variant names of the JSON scalar types.
_INT, _STRING, _BOOL = "BIGINT", "STRING", "BOOLEAN"


# With this session setting, the last value of a repeated key counts at any depth of an object.
_KEEP_LAST = "spark.sql.variant.allowDuplicateKeys"


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_object(text, fields: str) -> Column:
    """VARIANT of a JSON object, or NULL when the text is not a well-formed JSON object.

    The last value of a repeated key counts, at any depth; the session setting for that is
    switched on.  A VARIANT holds no more than 16 MiB: of larger objects only ``fields``
    (column definitions) are kept, each read on its own.
    """
    SparkSession.active().conf.set(_KEEP_LAST, "true")
    t = _c(text)
    well_formed = t.rlike(_OBJECT_END) & F.get_json_object(t, "$").isNotNull()
    by_field = F.when(well_formed, F.to_variant_object(F.from_json(t, fields)))
    return F.when(t.rlike(_OBJECT_START), F.coalesce(F.try_parse_json(t), by_field))


def json_type(v, path: str) -> Column:
    """The JSON type name of the value at ``path`` (BIGINT, STRING, OBJECT<...>, VOID ...)."""
    return F.schema_of_variant(F.try_variant_get(_c(v), path, "variant"))


def json_int(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON integer (no fraction, no exponent)."""
    return F.when(json_type(v, path) == _INT, F.try_variant_get(_c(v), path, "bigint"))


def json_string(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON string."""
    return F.when(json_type(v, path) == _STRING, F.try_variant_get(_c(v), path, "string"))


def json_bool(v, path: str) -> Column:
    """The value at ``path`` when it is a JSON boolean."""
    return F.when(json_type(v, path) == _BOOL, F.try_variant_get(_c(v), path, "boolean"))


def json_array(v, path: str) -> Column:
    """The elements of the JSON array at ``path`` as ``array<variant>``; NULL otherwise."""
    return F.try_variant_get(_c(v), path, "array<variant>")


def json_object(v, path: str) -> Column:
    """The JSON object at ``path`` as ``map<string, variant>``; NULL otherwise."""
    return F.try_variant_get(_c(v), path, "map<string,variant>")


def canonical_json(obj_map, source) -> Column:
    """Deterministic JSON text of a ``map<string, variant>``.

    Keys are sorted by code point; entries are written as ``"key": value`` and
    separated by ``", "``; values keep their JSON type; non-ASCII characters are
    written as themselves.  An empty or NULL map gives NULL.  ``source`` maps the keys to
    the text of their values; numbers that are no plain integers are taken from it, so
    ``7.0`` stays a number with a fraction (``1e2`` is written as ``100.0``).
    """
    m = _c(obj_map)

    def value(k: Column) -> Column:
        v = F.element_at(m, k)
        return F.when(F.schema_of_variant(v).rlike("^(DECIMAL|DOUBLE)"), F.element_at(_c(source), k)).otherwise(F.to_json(v))

    entries = F.transform(
        F.array_sort(F.map_keys(m)),
        lambda k: F.concat(F.to_json(k.cast("variant")), F.lit(": "), value(k)),
    )
    return F.when(F.size(m) > 0, F.concat(F.lit("{"), F.array_join(entries, ", "), F.lit("}")))
