"""Strict JSON parsing on top of Spark's Variant type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Texts from this size on may exceed what one Variant holds; 128 MiB of Variant can take this little text.
LARGE_TEXT = 16 << 20


def with_parsed(df: DataFrame, text_col: str, out_col: str = "value") -> DataFrame:
    """Add `out_col`: `text_col` parsed as exactly one JSON value, else NULL.

    `try_parse_json` refuses single quotes, comments and bad numbers but ignores trailing text, so the
    text is wrapped with its digest as in `with_elements`.  JSON `null` gives a Variant null, not NULL.
    The digest, the wrapped parse and the unwrapping are separate projections,
    so each text is parsed once; Catalyst does not merge projections that
    would repeat an expensive expression.  A valid text that is too large for one
    Variant stops the job with its size and digest; it never counts as invalid.
    """
    staged = df.withColumn("_digest", F.sha2(F.col(text_col), 256))
    staged = staged.withColumn(
        "_wrapped",
        F.try_parse_json(F.concat(F.lit("["), F.col(text_col), F.lit(',"'), F.col("_digest"), F.lit('"]'))),
    )
    complete = F.try_variant_get(F.col("_wrapped"), "$[1]", "string") == F.col("_digest")
    whole = F.concat(F.lit("["), F.col(text_col), F.lit(',"'), F.col("_digest"), F.lit('"]'))
    too_large = (
        F.col("_wrapped").isNull() & (F.octet_length(text_col) >= LARGE_TEXT) & (F.json_array_length(whole) == 2)
    )
    refusal = F.raise_error(
        F.concat(F.lit("valid JSON too large to parse: "), F.octet_length(text_col).cast("string"),
                 F.lit(" bytes, SHA-256 "), F.col("_digest"))
    ).cast("variant")
    value = F.when(too_large, refusal).when(complete, F.try_variant_get(F.col("_wrapped"), "$[0]", "variant"))
    return staged.withColumn(out_col, value).drop("_digest", "_wrapped")


#: Readers of JSON text take single quotes and NaN unless told otherwise.
_STRICT = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
# A body that is one JSON value is an array exactly when it opens with '['.
_OPENS_ARRAY = r"^[ \t\r\n]*\["


def with_elements(df: DataFrame, text_col: str, as_text: tuple[str, ...] = ()) -> DataFrame:
    """Add `verdict` and `elements`: the elements of each accepted JSON array, each a Variant of its own.

    `verdict` is `accepted` (one JSON array), `not_array` (another single JSON value) or `invalid_json`.
    Only single elements have to fit a Variant, so a text may be as long as a string can be. Readers of an
    array ignore what follows it; the text is therefore also wrapped as `[<text>,"<sha256 of text>"]`, whose
    second element is that digest exactly when nothing but white space surrounds the first value.
    Numbers under the keys `as_text` are read as strings, which keeps their spelling (2.0, 1e3).
    """
    text, digest, wrapped = F.col(text_col), F.col("_digest"), F.col("_wrapped")
    source = numbers_quoted(text, as_text) if as_text else text
    staged = df.withColumn("_digest", F.sha2(text, 256))
    staged = staged.withColumn("_wrapped", F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')))
    opens = text.rlike(_OPENS_ARRAY)
    ends_well = F.get_json_object(wrapped, "$[1]") == digest
    staged = staged.withColumn("elements", F.when(opens & ends_well, F.from_json(source, "array<variant>", _STRICT)))
    other_value = F.from_json(wrapped, "array<string>", _STRICT)[1] == digest
    verdict = (
        F.when(F.col("elements").isNotNull(), "accepted")
        .when(~opens, F.when(other_value, "not_array"))
    )
    return staged.withColumn("verdict", F.coalesce(verdict, F.lit("invalid_json"))).drop("_digest", "_wrapped")


def numbers_quoted(text: Column, keys: tuple[str, ...]) -> Column:
    """JSON text with the numbers under `keys` put in quotes; malformed numbers stay as they are.

    A quote inside a JSON string follows a backslash, so text that merely quotes JSON is left alone.
    """
    number = r"-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?"
    place = rf'(?<!\\)("(?:{"|".join(keys)})"[ \t\r\n]*:[ \t\r\n]*)({number})(?=[ \t\r\n]*[,}}])'
    return F.regexp_replace(text, place, '$1"$2"')


def json_type(value: Column) -> Column:
    """JSON type name of a Variant: object, array, string, number, boolean or null."""
    schema = F.schema_of_variant(value)
    return (
        F.when(value.isNull(), F.lit(None))
        .when(schema.startswith("OBJECT"), "object")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .when(schema == "VOID", "null")
        .otherwise("number")
    )
