"""Type JSON entry objects into the six declared entry fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bulkmerge.functions.text import canonical_uuid
from bulkmerge.spec import FALSE_WORDS, TRUE_WORDS

ENTRY_FIELDS = ["id", "title", "description", "rating", "published", "subscriber_emails"]
_INTEGER_SCHEMAS = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMBER_SCHEMAS = (*_INTEGER_SCHEMAS, "DOUBLE", "FLOAT")
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+$"


def _is_number(schema: Column) -> Column:
    return schema.isin(*_NUMBER_SCHEMAS) | schema.startswith("DECIMAL")



def _typed(key: str) -> Column:
    """Typed value of one key from its Variant and JSON type; NULL when it cannot be typed."""
    raw = F.col(f"_raw_{key}")
    schema = F.col(f"_type_{key}")
    as_text = F.try_variant_get(raw, "$", "string")
    if key == "id":
        return F.when(schema == "STRING", canonical_uuid(as_text))
    if key in ("title", "description"):
        return F.when(schema == "STRING", as_text).when(_is_number(schema) | (schema == "BOOLEAN"), F.to_json(raw))
    if key == "rating":
        return F.when((schema == "STRING") | _is_number(schema), as_text.try_cast("decimal(2,1)"))
    if key == "published":
        word = F.lower(F.regexp_replace(as_text, _EDGE_SPACE, ""))
        wordy = schema.isin("STRING", *_INTEGER_SCHEMAS)  # 1.0 is not written as 1
        return (
            F.when(schema == "BOOLEAN", F.try_variant_get(raw, "$", "boolean"))
            .when(wordy & word.isin(*TRUE_WORDS), F.lit(True))
            .when(wordy & word.isin(*FALSE_WORDS), F.lit(False))
        )
    if key == "subscriber_emails":
        emails = F.try_variant_get(raw, "$", "array<string>")
        strings_only = schema.isin("ARRAY<STRING>", "ARRAY<VOID>") & ~F.exists(emails, lambda e: e.isNull())
        return F.when(strings_only, emails)
    raise ValueError(key)


def coerce_fields(
    df: DataFrame, value_col: str = "value", fields: tuple[str, ...] = tuple(ENTRY_FIELDS)
) -> DataFrame:
    """Replace the Variant column with typed fields and a `type_error` flag.

    A non-object element (or a NULL value: unparsable line) is a type error
    with all fields NULL.  Otherwise each field is typed on its own; a value
    that cannot be typed leaves that field NULL and sets `type_error`.
    The object is read once into a struct of six Variants; each is typed from
    its own JSON type in one projection, and the error flag is derived from
    the typed values in the next, so no typing expression runs twice.
    With `fields`, only those fields are typed (and `type_error` covers only
    them); reports that need the film id alone skip the other five.
    """
    wanted = [k for k in ENTRY_FIELDS if k in fields]
    keep = [c for c in df.columns if c != value_col]
    keys_struct = "struct<" + ", ".join(f"{k}: variant" for k in wanted) + ">"
    keyed = df.select(*keep, F.try_variant_get(F.col(value_col), "$", keys_struct).alias("_keys"))
    raw = keyed.select(
        *keep,
        F.col("_keys").isNotNull().alias("_is_object"),
        *[F.col(f"_keys.{k}").alias(f"_raw_{k}") for k in wanted],
    )
    typed_in = raw.select(
        *keep, "_is_object",
        *[F.col(f"_raw_{k}") for k in wanted],
        *[F.schema_of_variant(F.col(f"_raw_{k}")).alias(f"_type_{k}") for k in wanted],
    )
    given = {k: F.col(f"_raw_{k}").isNotNull() & (F.col(f"_type_{k}") != "VOID") for k in wanted}
    typed = typed_in.select(
        *keep, "_is_object",
        *[given[k].alias(f"_given_{k}") for k in wanted],
        *[_typed(k).alias(f"_typed_{k}") for k in wanted],
    )
    type_error = ~F.col("_is_object")
    for k in wanted:
        type_error = type_error | (F.col(f"_given_{k}") & F.col(f"_typed_{k}").isNull())
    out = typed.select(
        *keep,
        *[F.when(F.col(f"_given_{k}"), F.col(f"_typed_{k}")).alias(k) for k in wanted],
        type_error.alias("type_error"),
    )
    if "rating" in wanted:
        out = out.withColumn("rating", F.col("rating").cast("decimal(2,1)"))
    if "subscriber_emails" in wanted:
        out = out.withColumn("subscriber_emails", F.col("subscriber_emails").cast("array<string>"))
    return out
