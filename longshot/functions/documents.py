"""Parse JSON as Spark variants, which distinguish missing keys, nulls and type mismatches."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from longshot.functions.checks import null_if_invalid
from longshot.session import allow_duplicate_json_keys

ROOT = 0


def parse_document(text: Column, spark: SparkSession | None = None) -> Column:
    """Parse ``text`` as a variant with paths starting at ``ROOT``; null unless it is one JSON value.

    Spark ignores trailing content after the first value. To detect it, the text is wrapped in
    an array with its own hash as a sentinel, which is the second element only if the text held
    exactly one value. The wrapper is kept because unwrapping would copy the whole document.

    Duplicate keys resolve to the last value. This is configured on ``spark``, which must be the
    session that evaluates the expression and defaults to the active session.
    """
    allow_duplicate_json_keys(spark or SparkSession.active())
    sentinel = F.xxhash64(text).cast("string")
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(","), sentinel, F.lit("]"))
    )
    return null_if_invalid(
        wrapped, lambda parsed: at(parsed, 1, as_type="string") == sentinel
    )


def at(document: Column, *path: str | int, as_type: str = "variant") -> Column:
    """Extract the value at a key/index path; null if missing or not castable to ``as_type``."""
    if any('"' in str(segment) for segment in path):
        raise ValueError(f"JSON keys with quotes cannot be looked up: {path}")
    segments = (
        f'["{segment}"]' if isinstance(segment, str) else f"[{segment}]"
        for segment in path
    )
    return F.try_variant_get(document, "$" + "".join(segments), as_type)


def path_fault(
    document: Column, *path: str | int, absent: Column | str, misshapen: Column | str
) -> Column:
    """Return the reason a key path fails to resolve; null if it resolves, even to a JSON null.

    Returns ``absent`` if an object is missing the next key, and ``misshapen`` if the path
    traverses a non-object value.
    """
    ancestors = [at(document, *path[:depth]) for depth in range(len(path) - 1, 0, -1)]
    is_object = F.schema_of_variant(F.coalesce(*ancestors, document)).startswith(
        "OBJECT"
    )
    return F.when(
        at(document, *path).isNull(), F.when(is_object, absent).otherwise(misshapen)
    )


def json_string(value: Column) -> Column:
    """Cast a JSON string to a Spark string; null for any other type."""
    return F.when(F.schema_of_variant(value) == "STRING", value.try_cast("string"))


def json_integer(value: Column, as_type: str = "long") -> Column:
    """Cast a JSON integer (no fraction or exponent) to ``as_type`` if it fits; otherwise null."""
    return F.when(F.schema_of_variant(value) == "BIGINT", value.try_cast(as_type))


def json_number(value: Column) -> Column:
    """Cast any JSON number to a double; null for other types, including numeric strings."""
    is_number = F.schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return F.when(is_number, value.try_cast("double"))
