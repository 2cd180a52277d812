"""Parse export bodies against the declared export schema.

An export is *readable* if its body is exactly one JSON object with a ``charts`` array and every value
matches its declared type. Spark's JSON parser is too permissive to enforce this, in two ways:

* It ignores anything after the first value and accepts a top-level array. The body is therefore wrapped
  in an envelope, as the first element of a two-element array. The array and its second element use a
  random sentinel key that uploads cannot predict, so a body cannot close the array early or reopen it.
* It coerces any value to text for a STRING field. Text fields are therefore read as VARIANT,
  type-checked, and then cast.
"""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stepledger.functions.arrays import evaluate_once
from stepledger.rules import EXPORT_ID_COLUMNS

# Export schema: a single attempt, a chart entry, and the entry's text fields.
_SCORE_SCHEMA = "STRUCT<dateAdded: {text}, clearType: BIGINT, fantasticPlus: BIGINT, ex: BIGINT, points: BIGINT>"
_ENTRY_SCHEMA = (
    "STRUCT<id: BIGINT, points: BIGINT, playstyle: BIGINT, title: {text}, subtitle: {text}, "
    "artist: {text}, pack: {text}, stepartist: {text}, techDescription: {text}, "
    "difficulty: {text}, meter: BIGINT, minBpm: DOUBLE, maxBpm: DOUBLE, isNoCmod: BOOLEAN, "
    f"topScore: {_SCORE_SCHEMA}, scores: ARRAY<{_SCORE_SCHEMA}>>"
)
_TEXT_FIELDS = (
    "title",
    "subtitle",
    "artist",
    "pack",
    "stepartist",
    "techDescription",
    "difficulty",
)

BYTE_ORDER_MARK = "\ufeff"

_SENTINEL = f"seal_{uuid.uuid4().hex}"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
}


def parse_exports(exports: DataFrame) -> DataFrame:
    """Parse each export's ``body`` into a typed ``charts`` array, or null if it is unreadable.

    No rows are dropped. ``body`` is retained only for unreadable exports, so they can be quarantined. An
    export with a null ID column cannot be attributed and is also treated as unreadable.
    """
    entries = F.col("entries")
    has_valid_types = F.forall(
        _text_field_values(entries),
        lambda value: value.isNull()
        | F.schema_of_variant(value).isin("STRING", "VOID"),
    )
    has_ids = F.expr(
        " AND ".join(f"{col_name} IS NOT NULL" for col_name in EXPORT_ID_COLUMNS)
    )
    charts = F.when(
        has_ids & has_valid_types,
        entries.cast(f"ARRAY<{_ENTRY_SCHEMA.format(text='STRING')}>"),
    )
    return (
        with_json_entries(exports, _ENTRY_SCHEMA.format(text="VARIANT"))
        .withColumn("charts", evaluate_once(charts))
        .withColumn("body", F.when(F.col("charts").isNull(), F.make_valid_utf8("body")))
        .drop("entries")
    )


def with_json_entries(
    exports: DataFrame, entry_type: str, member: str = "charts"
) -> DataFrame:
    """Add an ``entries`` column with the body's ``member`` array, or null if any of the body fails to parse.

    A single leading byte-order mark is ignored.
    """
    body = F.when(
        F.col("body").startswith(BYTE_ORDER_MARK), F.substr("body", F.lit(2))
    ).otherwise(F.col("body"))
    envelope = F.concat(
        F.lit(f'{{"{_SENTINEL}": ['), body, F.lit(f', {{"{_SENTINEL}": true}}]}}')
    )
    schema = f"{_SENTINEL} ARRAY<STRUCT<{member}: ARRAY<{entry_type}>, {_SENTINEL}: BOOLEAN>>, corrupt STRING"
    elements = F.col("parsed")[_SENTINEL]
    is_fully_parsed = (
        F.col("parsed.corrupt").isNull()
        & (F.size(elements) == 2)
        & F.get(elements, 1)[_SENTINEL]
    )
    return (
        exports.withColumn(
            "parsed", evaluate_once(F.from_json(envelope, schema, _STRICT_JSON_OPTIONS))
        )
        .withColumn("entries", F.when(is_fully_parsed, F.get(elements, 0)[member]))
        .drop("parsed")
    )


def _text_field_values(entries: Column) -> Column:
    """Return an array of the values of all fields declared as text."""
    attempts = F.flatten(F.array_compact(entries["scores"]))
    dates = entries["topScore"]["dateAdded"], attempts["dateAdded"]
    return F.concat(*[entries[name] for name in _TEXT_FIELDS], *dates)
