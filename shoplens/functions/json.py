"""Scoring-request bodies: JSON parsing and field checks as variant expressions.

Bodies are parsed once into Spark's VARIANT type (``try_parse_json``: null when the text is
not JSON); field presence, JSON types and values are then read from the variant inside the
JVM.  The checks over named columns are single SQL expressions, so building them costs one
call each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A decimal number as text: optional sign, digits with an optional fraction, optional exponent.
NUMBER_TEXT = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
# Variant type names of JSON numbers (besides DECIMAL(p,s)).
_NUMBER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")

_KIND_SQL = """CASE WHEN {t} IS NULL THEN NULL
  WHEN startswith({t}, 'OBJECT') THEN 'OBJECT' WHEN startswith({t}, 'ARRAY') THEN 'ARRAY'
  WHEN {t} = 'STRING' THEN 'STRING' WHEN {t} = 'BOOLEAN' THEN 'BOOLEAN' WHEN {t} = 'VOID' THEN 'NULL'
  WHEN {t} IN ({numbers}) OR startswith({t}, 'DECIMAL') THEN 'NUMBER' ELSE 'OTHER' END"""


def _kind_sql(t: str) -> str:
    return _KIND_SQL.format(t=t, numbers=", ".join(f"'{n}'" for n in _NUMBER_TYPES))


_END = "end of the body 6f1d2c"  # follows the body, so that text after its first value shows


def with_json(df: DataFrame, text: Column, name: str) -> DataFrame:
    """Add ``name``: the text parsed to VARIANT if it is one whole JSON value, else null.

    The parser stops after the first value, so the text is parsed, once, as the first of two elements of a list.
    """
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(f',"{_END}"]')))
    ended = (F.try_variant_get("_both", "$[1]", "string") == _END) & F.try_variant_get("_both", "$[2]", "variant").isNull()
    # A column of its own that is read three times: Spark keeps it instead of parsing for each.
    return df.withColumn("_both", both).withColumn(name, F.when(ended, F.try_variant_get("_both", "$[0]", "variant"))).drop("_both")


def kind_of(type_col: str) -> Column:
    """JSON kind of a ``schema_of_variant`` type-name column: OBJECT, ARRAY, STRING, BOOLEAN, NUMBER or NULL."""
    return F.expr(_kind_sql(f"`{type_col}`"))


def json_type(v: Column) -> Column:
    """JSON kind of a variant column expression (see :func:`kind_of`)."""
    return F.when(v.isNull(), F.lit(None)).otherwise(_kind_of_column(F.schema_of_variant(v)))


def _kind_of_column(t: Column) -> Column:
    return (F.when(t.startswith("OBJECT"), F.lit("OBJECT")).when(t.startswith("ARRAY"), F.lit("ARRAY"))
            .when(t == "STRING", F.lit("STRING")).when(t == "BOOLEAN", F.lit("BOOLEAN"))
            .when(t == "VOID", F.lit("NULL"))
            .when(t.isin(*_NUMBER_TYPES) | t.startswith("DECIMAL"), F.lit("NUMBER")).otherwise(F.lit("OTHER")))


def field(v: Column, name: str) -> Column:
    """The variant at top-level key ``name``; SQL null when the key is absent (JSON null is not)."""
    return F.try_variant_get(v, f"$.{name}", "variant")


def number_value(fv: Column) -> Column:
    """The value of a JSON number, else null."""
    return F.when(json_type(fv) == "NUMBER", F.try_variant_get(fv, "$", "double"))


def lenient_value(field_col: str, kind_col: str) -> Column:
    """A field as a double: a number, a boolean (1/0) or a numeric string (spaces trimmed); else null.

    Non-finite values (a string such as "1e999", a huge number) still come through; pass
    the result, as a column, through :func:`finite`.
    """
    fv, k = f"`{field_col}`", f"`{kind_col}`"
    text = f"trim(try_variant_get({fv}, '$', 'string'))"
    return F.expr(f"""CASE WHEN {k} = 'NUMBER' THEN try_variant_get({fv}, '$', 'double')
      WHEN {k} = 'BOOLEAN' THEN CASE WHEN try_variant_get({fv}, '$', 'boolean') THEN 1.0D ELSE 0.0D END
      WHEN {k} = 'STRING' AND {text} RLIKE r'{NUMBER_TEXT}' THEN try_cast({text} AS DOUBLE) END""")


def finite(col: str) -> Column:
    """The named column's value when it is a finite number, else null."""
    x = f"`{col}`"
    return F.expr(f"CASE WHEN {x} IS NOT NULL AND NOT isnan({x}) AND abs({x}) != double('inf') THEN {x} END")


def is_empty_value(v_col: str, type_col: str) -> Column:
    """JSON null, false, 0, "", [] or {}: a body with no data.

    ``type_col`` holds the variant's ``schema_of_variant`` text: an empty object is
    ``OBJECT<>`` and only an ``ARRAY<VOID>`` can be an empty array, so no body is
    serialised again.
    """
    v, t = f"`{v_col}`", f"`{type_col}`"
    return F.expr(f"""CASE ({_kind_sql(t)}) WHEN 'NULL' THEN true
      WHEN 'BOOLEAN' THEN NOT try_variant_get({v}, '$', 'boolean')
      WHEN 'NUMBER' THEN try_variant_get({v}, '$', 'double') = 0
      WHEN 'STRING' THEN try_variant_get({v}, '$', 'string') = ''
      WHEN 'ARRAY' THEN {t} = 'ARRAY<VOID>' AND to_json({v}) = '[]'
      WHEN 'OBJECT' THEN {t} = 'OBJECT<>' ELSE false END""")
