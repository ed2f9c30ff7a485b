"""Column expressions for decoding item images.

An image maps each attribute name to a type-tagged value, ``{tag: value}``. It is stored as a map of
string maps, with nested values as JSON strings, so that every type tag is preserved. An untagged
value becomes null without affecting the rest of the image.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

from alluvia.model import ENTITIES, TAG_TYPES, TEXT, Entity, schema

TAGGED_VALUE_TYPE = MapType(TEXT, TEXT)
IMAGE_TYPE = MapType(TEXT, TAGGED_VALUE_TYPE)
# Attributes with no declared column. Each value is stored in the field named after its type tag,
# or in ``written`` if there is no such field.
UNDECLARED_ATTRIBUTES_TYPE = ArrayType(
    schema(name=TEXT, tag=TEXT, **TAG_TYPES, written=TEXT)
)

# Spark's cast alone would also accept surrounding whitespace, "NaN", "1d" and hexadecimal.
_DECIMAL_PATTERN = r"\A[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def build_image_schema(attributes: Mapping[str, str]) -> StructType:
    """Build an image schema pruned to the given attributes and tags.

    This is a cheaper alternative to ``IMAGE_TYPE`` for use with :func:`decode_image`.
    """
    return schema(**{name: schema(**{tag: TEXT}) for name, tag in attributes.items()})


def source_table_name(source: Column) -> Column:
    """Extract the table name, the second ``/``-separated segment of a stream ID; null if absent."""
    return F.get(F.split(source, "/"), 1)


def entity_name(
    table_name: Column | str, entities: Sequence[Entity] = ENTITIES
) -> Column:
    """Return the name of the first entity whose keyword occurs in the table name, or null.

    Matching is case-insensitive.
    """
    lowercase_name = F.lower(table_name)
    return F.coalesce(
        *(
            F.when(lowercase_name.contains(entity.word), entity.name)
            for entity in entities
        )
    )


def text_value(tagged: Column) -> Column:
    return tagged["S"]


def number_value(tagged: Column) -> Column:
    raw_number = tagged["N"]
    return F.when(raw_number.rlike(_DECIMAL_PATTERN), raw_number.try_cast("double"))


def flag_value(tagged: Column) -> Column:
    return tagged["BOOL"].try_cast("boolean")


def list_value(tagged: Column) -> Column:
    """Decode a list into untagged strings, preserving order. ``NULL`` elements become ``true``."""
    elements = F.from_json(tagged["L"], ArrayType(TAGGED_VALUE_TYPE))
    return F.transform(elements, lambda element: F.get(F.map_values(element), 0))


_DECODERS = {"S": text_value, "N": number_value, "BOOL": flag_value, "L": list_value}


def decode_image(image: Column, attributes: Mapping[str, str]) -> list[Column]:
    """Return one typed column per declared attribute; null where it is missing or its tag differs."""
    return [
        _DECODERS[tag](image[name]).alias(name.lower())
        for name, tag in attributes.items()
    ]


def get_type_tag(tagged: Column) -> Column:
    return F.get(F.map_keys(tagged), 0)


def extract_undeclared_attributes(image: Column, declared: Mapping[str, str]) -> Column:
    """Return the attributes that :func:`decode_image` skips due to an undeclared name or tag."""
    expected = [f"{tag}:{name}" for name, tag in declared.items()]

    def is_undeclared(entry: Column) -> Column:
        return ~F.concat(get_type_tag(entry["value"]), F.lit(":"), entry["key"]).isin(
            expected
        )

    def decode_entry(entry: Column) -> Column:
        tagged = entry["value"]
        tag = get_type_tag(tagged)
        values = (decode(tagged).alias(name) for name, decode in _DECODERS.items())
        raw_value = F.when(~tag.isin(*_DECODERS), F.get(F.map_values(tagged), 0)).alias(
            "written"
        )
        return F.struct(
            entry["key"].alias("name"), tag.alias("tag"), *values, raw_value
        )

    return F.transform(F.filter(F.map_entries(image), is_undeclared), decode_entry)


def encode_declared_attribute(name: str, tag: str) -> Column:
    """Encode a declared attribute's column as an undeclared-attribute struct; null stays null."""
    value = F.col(name.lower())
    values = (value if field_tag == tag else F.lit(None) for field_tag in TAG_TYPES)
    encoded = F.struct(F.lit(name), F.lit(tag), *values, F.lit(None)).cast(
        UNDECLARED_ATTRIBUTES_TYPE.elementType
    )
    return F.when(value.isNotNull(), encoded)


def extract_raw_value(tagged: Column) -> Column:
    """Return the raw source string for a supported tag; null for ``NULL`` and other tags."""
    return F.coalesce(
        tagged["S"], tagged["N"], tagged["BOOL"], F.array_join(list_value(tagged), ",")
    )


def item_key(keys: Column) -> Column:
    """Return a record's string key, regardless of the key attribute's name."""
    return F.get(F.array_compact(F.transform(F.map_values(keys), text_value)), 0)
