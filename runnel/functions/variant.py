"""Reading members of JSON objects parsed into VARIANT values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from runnel.functions.numbers import int64_text

_NUMERIC_KINDS = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def _member(obj: Column, name: str) -> Column:
    """The member as a VARIANT; SQL NULL when missing, a VOID variant for JSON null."""
    return F.call_function("variant_get", obj, F.lit(f"$.{name}"))


def json_member_kind(obj: Column, name: str) -> Column:
    """'missing', 'null', 'number', 'string' or another type name of a member."""
    kind = F.schema_of_variant(_member(obj, name))
    return (F.when(kind.isNull(), F.lit("missing"))
            .when(kind == "VOID", F.lit("null"))
            .when(kind.isin(*_NUMERIC_KINDS) | kind.startswith("DECIMAL"), F.lit("number"))
            .when(kind == "STRING", F.lit("string"))
            .otherwise(F.lower(kind)))


def json_member_long(obj: Column, name: str, kind: Column | None = None) -> Column:
    """A member converted to a 64-bit integer, NULL when it cannot be.

    Numbers are truncated toward zero (7.9 -> 7); strings must hold an optionally
    signed integer ('7' -> 7); booleans, objects, arrays and values beyond 64 bits
    give NULL. Missing and null members give NULL too; callers tell them apart with
    ``json_member_kind``, whose result may be passed as ``kind`` when already computed.
    """
    member = _member(obj, name)
    kind = json_member_kind(obj, name) if kind is None else kind
    return (F.when(kind == "number", F.try_variant_get(member, "$", "bigint"))
            .when(kind == "string", int64_text(F.try_variant_get(member, "$", "string"))))
