"""SQL expressions for arrays stored inline rather than in child tables: narratives, scalars and typed dates."""

from __future__ import annotations

from pyspark.sql.types import DataType, StringType, StructType

from aidloom.functions.names import TEXT_KEY
from aidloom.functions.sql import NULL_STRING, array_of, field, literal, when
from aidloom.functions.values import Value

NARRATIVE = "narrative"
LANGUAGE = "@xml:lang"


def collapse_narratives(narratives: str, item_type: DataType) -> str:
    """One readable text for a list of translations, such as ``Wells, FR: Puits``. Empty items are skipped."""
    if isinstance(item_type, StructType):
        text, language = (
            field("n", name) if name in item_type.names else NULL_STRING
            for name in (TEXT_KEY, LANGUAGE)
        )
        language_prefix = when(f"{language} != ''", f"concat(upper({language}), ': ')")
        narratives = (
            f"transform({narratives}, n -> concat_ws('', {language_prefix}, {text}))"
        )
    return f"array_join(filter({narratives}, n -> n != ''), ', ')"


def encode_scalars(items: str, item_type: DataType) -> list[Value]:
    """Encode a list of scalars as an array if it contains only non-null strings, otherwise as a JSON string."""
    if isinstance(item_type, StringType):
        string_array = when(f"forall({items}, s -> s IS NOT NULL)", items)
    else:
        string_array = when(f"array_size({items}) = 0", array_of([]))
    return [Value(string_array, "array"), Value(f"to_json({items})", "string")]


def last_of_type(items: str, type_field: str, item_type: str, value_field: str) -> str:
    """Return the last non-empty value among the items of the given type."""
    predicate = f"string({field('t', type_field)}) = {literal(item_type)} AND string({field('t', value_field)}) != ''"
    return field(f"try_element_at(filter({items}, t -> {predicate}), -1)", value_field)
