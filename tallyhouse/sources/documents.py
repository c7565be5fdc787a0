"""Parsing of the JSON documents in which feeds publish their rates.

A document looks like ``{"base": "USD", "date": "2024-07-03", "rates": {"EUR": 0.93}}``. Parsing is
strict but never raises: a malformed body gets an error code instead.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.dates import parse_day

NOT_JSON_OBJECT = "not_json_object"
BAD_RATES = "bad_rates"

# A variant preserves the JSON type, which distinguishes the number 840 from the string "840".
_DOCUMENT_SCHEMA = "struct<base: variant, date: string, rates: map<string, double>>"
_GENERIC_OBJECT_SCHEMA = "map<string, string>"
_JSON_STRING_PATTERN = r'"((?:[^"\\]++|\\.)*+"?)'
_STRING_MARKER = "'"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def is_successful() -> Column:
    """Return whether a response has a 2xx status, or null for a timeout."""
    return F.col("http_status").between(200, 299)


def with_parsed_documents(df: DataFrame, **bodies: Column) -> DataFrame:
    """Parse each of ``bodies`` into a struct column named after its keyword, with these fields:

    * ``fault``: ``not_json_object``, ``bad_rates`` if ``rates`` is present but not an object, or
      null for a valid body. The other three fields are null unless the body is valid.
    * ``base``: the base currency, if it is a string.
    * ``rate_date``: the publication date, if it is a valid date.
    * ``rates``: a map of currency code to rate, with null for values that are not JSON numbers.
      Duplicate codes keep their last value.
    """
    documents = F.transform(
        F.array(*bodies.values()),
        lambda body: F.coalesce(
            _parse_document_fast_path(body), _parse_document_fallback(body)
        ),
    )
    # A generator is evaluated once per row; a plain column would be inlined into later filters.
    parsed_df = df.withColumn("_documents", F.explode(F.array(documents)))
    document_columns = {
        name: F.col("_documents")[index] for index, name in enumerate(bodies)
    }
    return parsed_df.withColumns(document_columns).drop("_documents")


def explode_rate_entries(responses: DataFrame) -> DataFrame:
    """Return one row per response and rate entry, including entries with an invalid rate."""
    return with_parsed_documents(responses, document=F.col("body")).select(
        "response_id",
        "feed_id",
        "document.base",
        "document.rate_date",
        F.explode("document.rates").alias("currency", "rate"),
    )


def _parse_document_fast_path(body: Column) -> Column:
    """Parse the common case, an object with numeric rates, in one pass. Return null otherwise."""

    def to_document(parsed: Column) -> Column:
        base, day, rates = (
            _first_value(parsed)[name] for name in ("base", "date", "rates")
        )
        base_text = F.when(F.schema_of_variant(base) == "STRING", base.cast("string"))
        document = _build_document_struct(
            base=base_text, day=parse_day(day), rates=_deduplicate_map_keys(rates)
        )
        return F.when(_is_single_value(parsed, body) & rates.isNotNull(), document)

    return _evaluate_once(_parse_with_envelope(body, _DOCUMENT_SCHEMA), to_document)


def _parse_document_fallback(body: Column) -> Column:
    """Parse a body that the fast path rejected and classify its error, if any.

    Every value is read as text here. JSON strings are prefixed with a marker before parsing to
    distinguish them from numbers and objects.
    """
    marked_body = F.regexp_replace(body, _JSON_STRING_PATTERN, f'"{_STRING_MARKER}$1')

    def strip_marker(text: Column) -> Column:
        return F.when(text.startswith(_STRING_MARKER), F.substr(text, F.lit(2)))

    def normalize_keys(parsed: Column) -> Column:
        return F.transform_keys(
            _deduplicate_map_keys(parsed), lambda key, _: strip_marker(key)
        )

    def parse_fields(fields: Column) -> Column:
        entries = _evaluate_once(
            F.from_json(fields["rates"], _GENERIC_OBJECT_SCHEMA), normalize_keys
        )
        document = _build_document_struct(
            base=strip_marker(fields["base"]),
            day=parse_day(strip_marker(fields["date"])),
            rates=F.transform_values(entries, lambda _, text: text.try_cast("double")),
        )
        is_valid = ~F.map_contains_key(fields, "rates") | fields["rates"].startswith(
            "{"
        )
        return F.when(is_valid, document).otherwise(
            _build_document_struct(fault=BAD_RATES)
        )

    def to_document(parsed: Column) -> Column:
        document = _evaluate_once(normalize_keys(_first_value(parsed)), parse_fields)
        return F.when(_is_single_value(parsed, marked_body), document).otherwise(
            _build_document_struct(NOT_JSON_OBJECT)
        )

    return _evaluate_once(
        _parse_with_envelope(marked_body, _GENERIC_OBJECT_SCHEMA), to_document
    )


def _build_document_struct(
    fault: str | None = None,
    base: Column | None = None,
    day: Column | None = None,
    rates: Column | None = None,
) -> Column:
    fields = {"fault": fault, "base": base, "rate_date": day, "rates": rates}
    return F.struct(*[F.lit(value).alias(name) for name, value in fields.items()])


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.get(F.transform(F.array(value), func), 0)


def _parse_with_envelope(body: Column, data_type: str) -> Column:
    """Parse the body inside an envelope that ends with its checksum, to detect trailing content.

    Spark stops reading after the first JSON value. The checksum is reached only if nothing but
    whitespace follows that value.
    """
    checksum = F.xxhash64(body).cast("string")
    envelope = F.concat(
        F.lit('{"values":['), body, F.lit('],"seal":'), checksum, F.lit("}")
    )
    schema = f"`values` array<{data_type}>, seal bigint, unreadable string"
    return F.from_json(envelope, schema, _STRICT_JSON_OPTIONS)


def _first_value(envelope: Column) -> Column:
    return F.get(envelope["values"], 0)


def _is_single_value(envelope: Column, body: Column) -> Column:
    """Return whether the body was exactly one value of the expected type. Never null."""
    return (
        _first_value(envelope).isNotNull()
        & (F.size(envelope["values"]) == 1)
        & envelope["unreadable"].isNull()
        & envelope["seal"].eqNullSafe(F.xxhash64(body))
    )


def _deduplicate_map_keys(map_col: Column) -> Column:
    """Keep the last entry for each key, since ``from_json`` leaves duplicate keys in a map."""

    def add_index(entry: Column, index: Column) -> Column:
        return F.struct(
            entry["key"].alias("key"), index.alias("place"), entry.alias("entry")
        )

    def keep_last_per_key(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda x, i: ~x["key"].eqNullSafe(F.get(sorted_entries, i + 1)["key"]),
        )

    keys = F.map_keys(map_col)
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    deduplicated = _evaluate_once(
        F.sort_array(F.transform(F.map_entries(map_col), add_index)), keep_last_per_key
    )
    return F.when(has_duplicates, F.map_from_entries(deduplicated["entry"])).otherwise(
        map_col
    )
