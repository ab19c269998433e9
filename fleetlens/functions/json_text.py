"""Checks on JSON text that Spark's lenient readers do not make."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_whole_json(text: Column) -> Column:
    """Whether the text is exactly one JSON value, with nothing before or after it.

    Spark reads the first value of a text and ignores the rest. Put in front of a
    sentinel in one array, the text must leave the sentinel as second and last.
    """
    both = F.from_json(F.concat(F.lit("["), text, F.lit(',"end"]')), "array<string>", STRICT)
    return F.coalesce((F.size(both) == 2) & (F.try_element_at(both, F.lit(-1)) == "end"), F.lit(False))


def text_field(document: Column, name: str) -> Column:
    """A field of a variant, null unless it is a JSON string."""
    field = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "STRING", F.try_variant_get(document, f"$.{name}", "string"))


def whole_number_field(document: Column, name: str) -> Column:
    """A field of a variant, null unless it is a whole JSON number."""
    field = F.try_variant_get(document, f"$.{name}", "variant")
    return F.when(F.schema_of_variant(field) == "BIGINT", F.try_variant_get(document, f"$.{name}", "bigint"))
