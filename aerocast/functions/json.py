"""Field access on landed JSON payloads through the VARIANT type.

``try_parse_json`` turns malformed text into NULL instead of failing the
job, and the variant keeps JSON types, so a number can be told apart from
a string such as "-".
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

_NUMBER_TYPES = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"


def parse(c) -> Column:
    """VARIANT of the text, NULL when it is not one valid JSON value.

    The parser ignores what follows a value, so the text must parse both as
    the only element of an array and as the value of an object's field: no
    text can close both early.
    """
    text = F.col(c) if isinstance(c, str) else c
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}")))
    single = F.try_variant_get(listed, "$[1]", "variant").isNull() & field.isNotNull()
    return F.when(single, F.try_variant_get(listed, "$[0]", "variant"))


def get(v: Column, path: str, type_: str) -> Column:
    """Typed field at a JSON path; NULL when absent or not convertible."""
    return F.try_variant_get(v, path, type_)


def is_number(v: Column) -> Column:
    """True when a VARIANT holds a JSON number (integer or decimal)."""
    return F.coalesce(F.schema_of_variant(v).rlike(_NUMBER_TYPES), F.lit(False))


def number(v: Column, path: str) -> Column:
    """The JSON number at ``path`` as a double; NULL for any other value."""
    raw = F.try_variant_get(v, path, "variant")
    return F.when(is_number(raw), F.try_variant_get(raw, "$", "double"))
