"""JSON flight messages: encoding for publishing, decoding for consuming.

A message value is one JSON object per flight. Decoding matches members to fields
by exact name, keeps a string member's text and a number's JSON text ('0.0'),
ignores unknown members, and gives null fields for a missing, null or malformed
value. All of it is built-in ``to_json`` / ``from_json``, so it runs the same in a
batch read of the topic and in a stream.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from skyrank.schema import FLIGHT_COLUMNS, STREAM_FIELDS

# A member that follows the value's own object in the parsed array, to tell where the value ended.
_END = "_end"
# A known field followed by a JSON number that is not in quotes.
_NUMBER = r'(?<!\\)("(?:{fields})"\s*:\s*)(-?(?:0|[1-9][0-9]*)(?:\.[0-9]+)?(?:[eE][+-]?[0-9]+)?)(?=\s*[,}}])'


def message_text(c="value") -> Column:
    """A binary message key or value as UTF-8 text."""
    return (F.col(c) if isinstance(c, str) else c).cast("string")


def encode_flight_messages(flights: DataFrame, key: str = "Year",
                           columns: Sequence[str] = FLIGHT_COLUMNS) -> DataFrame:
    """``key`` (the year text) and ``value``: a JSON object of the string columns, null fields omitted."""
    return flights.select(
        F.col(key).cast("string").alias("key"),
        F.to_json(F.struct(*[F.col(c) for c in columns]), {"ignoreNullFields": "true"}).alias("value"),
    )


def _decode_schema(fields: Sequence[str]) -> T.StructType:
    return T.ArrayType(T.StructType([T.StructField(f, T.StringType()) for f in [*fields, _END]]))


def parse_flight_json(text: Column, fields: Sequence[str] = STREAM_FIELDS) -> tuple[Column, Column]:
    """(struct of decoded fields, well-formed flag) for JSON text; without ``fields`` only the flag is worth reading.

    The value is parsed as the first element of an array with one more object behind it.
    It is well-formed when the parser finds exactly these two: a syntax error leaves no
    array, further objects make it longer, and text after the value breaks it. Numbers are
    put in quotes first, so that their text stays as written; most messages hold none, which
    a much cheaper pattern tells.
    """
    if fields:
        quoted = F.regexp_replace(text, _NUMBER.format(fields="|".join(fields)), '$1"$2"')
        text_of_numbers = F.when(text.rlike(r'"\s*:\s*[-0-9]'), quoted).otherwise(text)
    else:
        text_of_numbers = text
    parsed = F.from_json(F.concat(F.lit("["), text_of_numbers, F.lit(f',{{"{_END}":"1"}}]')), _decode_schema(fields),
                         {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"})
    ok = F.coalesce((F.size(parsed) == 2) & F.get(parsed, F.lit(0)).isNotNull() & F.get(parsed, F.lit(1))[_END].isNotNull()
                    & text.rlike(r"^\s*\{") & text.rlike(r"\}\s*$"), F.lit(False))
    return F.get(parsed, F.lit(0)), ok


def decode_flight_messages(messages: DataFrame, fields: Sequence[str] = STREAM_FIELDS,
                           keep: Sequence[str] = ("topic", "partition", "offset")) -> DataFrame:
    """The ``keep`` columns plus one string column per field; malformed values give all-null fields.

    The parsed struct is produced by its own projection and then read by every field, so
    each message is parsed exactly once (Catalyst keeps an expensive expression that is
    used many times in its own projection rather than inlining it into each use).
    """
    parsed, ok = parse_flight_json(message_text("value"), fields)
    return (messages.select(*keep, parsed.alias("_parsed"), ok.alias("_ok"))
            .select(*keep, *[F.when(F.col("_ok"), F.col("_parsed")[f]).alias(f) for f in fields]))


def message_decode_failures(messages: DataFrame) -> DataFrame:
    """Messages whose value is null ('null_value') or not a well-formed JSON object ('malformed_json')."""
    text = message_text("value")
    _, ok = parse_flight_json(text, fields=())
    return messages.where(~ok).select(
        "topic", "partition", "offset",
        text.alias("value_text"),
        F.when(F.col("value").isNull(), F.lit("null_value")).otherwise(F.lit("malformed_json")).alias("reason"),
    )


def sort_messages(messages: DataFrame, fields: Sequence[str] = STREAM_FIELDS) -> DataFrame:
    """Every message once, with ``status`` 'decoded' (fields filled) or 'quarantined' (reason set).

    Decoded and failed messages come out of one parse of one scan; writing the result
    partitioned by ``status`` keeps the two sets in separate folders.
    """
    text = message_text("value")
    parsed, ok = parse_flight_json(text, fields)
    step = messages.select("topic", "partition", "offset", text.alias("value_text"),
                           F.col("value").isNull().alias("_null"), parsed.alias("_parsed"), ok.alias("_ok"))
    return step.select(
        "topic", "partition", "offset",
        *[F.when(F.col("_ok"), F.col("_parsed")[f]).alias(f) for f in fields],
        F.when(~F.col("_ok"), F.col("value_text")).alias("value_text"),
        F.when(F.col("_null"), F.lit("null_value")).when(~F.col("_ok"), F.lit("malformed_json")).alias("reason"),
        F.when(F.col("_ok"), F.lit("decoded")).otherwise(F.lit("quarantined")).alias("status"),
    )
