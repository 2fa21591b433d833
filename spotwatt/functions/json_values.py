"""Strict parsing of JSON documents with untrusted structure and value types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from spotwatt.functions.numbers import finite_or_null


def parse_strict_json(text: Column | str) -> Column:
    """Parse a string as a variant, or return null unless it is exactly one JSON value.

    Spark ignores trailing content after the first value, so the input is wrapped in a JSON array with its own
    MD5 digest appended as a sentinel. The input can't contain its own digest, so the sentinel is the second and
    last element only if the input is exactly one value.
    """
    sentinel = F.md5(text)
    parsed = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), sentinel, F.lit('"]'))
    ).try_cast("array<variant>")

    def extract_value(items: Column) -> Column:
        return F.when(
            (F.size(items) == 2) & (F.get(items, 1).try_cast("string") == sentinel),
            F.get(items, 0),
        )

    # Bind the array to a lambda variable so the JSON is parsed only once, however often it is referenced.
    return F.transform(F.array(parsed), extract_value)[0]


def json_number(value: Column, *, booleans: bool = False) -> Column:
    """Cast a variant to a finite double, or null. Strings are rejected; ``booleans`` allows booleans as 1 and 0."""
    rejected_types = ["STRING"] if booleans else ["STRING", "BOOLEAN"]
    return F.when(
        ~F.schema_of_variant(value).isin(rejected_types),
        finite_or_null(value.try_cast("double")),
    )
