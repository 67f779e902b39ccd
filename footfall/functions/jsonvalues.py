"""Typed reads from JSON text through Spark's VARIANT type.

``try_parse_json`` keeps the JSON type of every value, which plain
``from_json`` / ``get_json_object`` lose: ``1`` is ``BIGINT``, ``1.0`` and
``1.5`` are ``DECIMAL``, ``1e3`` is ``DOUBLE``, ``"1"`` is ``STRING``. The
decoders below test those types before casting.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# What stands before the next number of a JSON text: whole strings and anything else that begins no number.
BEFORE_NUMBER = r"""((?:[^"0-9-]++|"[^"\\]*+(?:\\.[^"\\]*+)*+")*+)"""


def parse(text) -> Column:
    """Parse text that is one JSON value into a variant; null for anything else.

    Spark's parser stops after the first value and ignores the rest of the text.
    The text is therefore parsed as the first of two array elements, the second
    being the text's hash: text after the value would end the array early or
    push the hash out of its place. Reading the result through an array, and not
    through a condition, lets Spark parse once for both elements.
    """
    t = F.col(text) if isinstance(text, str) else text
    mark = F.xxhash64(t)
    both = F.try_parse_json(F.concat(F.lit("["), t, F.lit(","), mark.cast("string"), F.lit("]")))
    whole = F.try_variant_get(both, "$[1]", "bigint") == mark
    return F.get(F.array(F.try_variant_get(both, "$[0]", "variant")), F.when(whole, F.lit(0)))


def member(v: Column, path: str) -> Column:
    """The variant at ``path``: SQL null when missing, a variant null for JSON null."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    """``BIGINT``, ``DECIMAL(p,s)``, ``DOUBLE``, ``STRING``, ``BOOLEAN``, ``VOID``, ``ARRAY<..>``, ``OBJECT<..>``."""
    return F.schema_of_variant(v)


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT<"), F.lit(False))


def is_integer_literal(v: Column) -> Column:
    """A JSON integer without fraction or exponent that fits in a signed 64-bit long."""
    return F.coalesce(json_type(v) == F.lit("BIGINT"), F.lit(False))


def is_number(v: Column) -> Column:
    t = json_type(v)
    return F.coalesce((t == "BIGINT") | t.startswith("DECIMAL") | (t == "DOUBLE"), F.lit(False))


def is_string(v: Column) -> Column:
    return F.coalesce(json_type(v) == F.lit("STRING"), F.lit(False))


def is_null_or_missing(v: Column) -> Column:
    return v.isNull() | F.coalesce(F.is_variant_null(v), F.lit(False))


def as_long(v: Column) -> Column:
    return F.try_variant_get(v, "$", "bigint")


def as_double(v: Column) -> Column:
    return F.try_variant_get(v, "$", "double")


def as_string(v: Column) -> Column:
    return F.try_variant_get(v, "$", "string")


def number_text(v: Column, text: Column, name: str) -> Column:
    """The number ``v`` of the top-level member ``name``, as it is written in the JSON ``text``: ``1.50`` stays ``1.50``.

    A variant keeps a number's value only. That is enough for whole numbers, which
    have one spelling but for a negative zero. For others the text's numbers are put in
    quotes and the member is read as a string.
    """
    quoted = F.regexp_replace(text, BEFORE_NUMBER + "(-?[0-9][0-9.eE+-]*+)", '$1"$2"')
    written = as_string(member(F.try_parse_json(quoted), f"$.{name}"))
    return F.when(is_integer_literal(v) & (as_long(v) != 0), as_string(v)).otherwise(F.coalesce(written, as_string(v)))


def account_filter(v: Column) -> tuple[Column, Column]:
    """Interpret a dashboard filter value with loose truth and equality rules.

    Returns ``(filter_kind, filter_account)``:

    * ``all``: the value is falsy (null, false, zero, empty string, array or
      object), so every account passes;
    * ``account``: ``true`` (equal to 1) or a number with an integral value in
      signed 64 bits (``1.0`` is 1);
    * ``none``: anything else (``"1"``, ``1.5``, ``[1]``, huge integers), which
      equals no account.
    """
    t = json_type(v)
    d = as_double(v)
    arr_size = F.size(F.try_variant_get(v, "$", "array<variant>"))
    obj_size = F.size(F.try_variant_get(v, "$", "map<string,variant>"))
    is_bool = t == "BOOLEAN"
    is_int = t == "BIGINT"
    is_frac = t.startswith("DECIMAL") | (t == "DOUBLE")
    integral_double = is_frac & (d == F.floor(d)) & (F.abs(d) < F.lit(9.2233720368547758e18))
    falsy = (
        is_null_or_missing(v)
        | (is_bool & ~F.try_variant_get(v, "$", "boolean"))
        | ((is_int | is_frac) & (d == F.lit(0.0)))
        | ((t == "STRING") & (as_string(v) == F.lit("")))
        | (t.startswith("ARRAY<") & (arr_size == 0))
        | (t.startswith("OBJECT<") & (obj_size == 0))
    )
    account = (
        F.when(is_bool, F.lit(1).cast("long"))
        .when(is_int, as_long(v))
        .when(integral_double, d.cast("long"))
    )
    kind = F.when(falsy, F.lit("all")).when(account.isNotNull(), F.lit("account")).otherwise(F.lit("none"))
    return kind, F.when(kind == "account", account)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Pin the computed columns of ``df`` so later filters reuse them.

    Catalyst pushes a filter below the projections it reads and substitutes
    their expressions, so a filter on a decoder's ``reason`` column would parse
    the JSON again, once per branch of the reason. Filters cannot move below a
    generator's output, and a one-row ``inline`` is one, so everything above
    this point reads the values computed once here (all in whole-stage codegen).
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(f"`{c}`") for c in df.columns]))))
