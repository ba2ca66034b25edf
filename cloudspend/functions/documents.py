"""Strict parsing of JSON documents stored in a string column."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def with_document(rows: DataFrame, name: str, text: Column, sql_type: str) -> DataFrame:
    """Parse ``text`` as ``sql_type`` into column ``name``; null unless it is one complete JSON value.

    ``from_json`` alone stops after the first value, ignores trailing content and returns partial
    results for truncated documents. To detect these cases, the text is wrapped as the first member
    of an object whose second key is a sentinel, a hash of the text. The parser finds exactly these
    two keys without an error only if the text between them is one complete value, so a single pass
    both validates and decodes it.
    """
    wrapped_json = F.concat(
        F.lit('{"members":{"document":'),
        text,
        F.lit(',"'),
        F.col("_seal"),
        F.lit('":null}}'),
    )
    parsed = F.from_json(
        wrapped_json,
        f"members map<string, {sql_type}>, unreadable string",
        STRICT_JSON_OPTIONS,
    )
    members = F.col("_parsed.members")
    is_complete = F.col("_parsed.unreadable").isNull() & (
        F.map_keys(members) == F.array(F.lit("document"), F.col("_seal"))
    )
    return (
        rows.withColumn("_seal", F.xxhash64(text).cast("string"))
        # The explode stops predicate pushdown from duplicating from_json into downstream filters.
        .withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumn(name, F.when(is_complete, F.map_values(members)[0]))
        .drop("_seal", "_parsed")
    )


def deduplicate_json_members(json_object: Column) -> Column:
    """Return the (key, value) entries of a parsed JSON object, keeping the last value per key.

    Duplicates are found by sorting the keys, which avoids quadratic time on large objects.
    """
    keys = F.map_keys(json_object)
    values = F.map_values(json_object)

    def pair_with_index(key: Column, index: Column) -> Column:
        return F.struct(key.alias("key"), index.alias("place"))

    def keep_last_occurrence(current: Column, following: Column) -> Column:
        entry = F.struct(
            current["key"].alias("key"), F.get(values, current["place"]).alias("value")
        )
        return F.when(~current["key"].eqNullSafe(following["key"]), entry)

    sorted_keys = F.sort_array(F.transform(keys, pair_with_index))
    deduplicated = F.array_compact(
        F.zip_with(
            sorted_keys, F.slice(sorted_keys, 2, F.size(keys)), keep_last_occurrence
        )
    )
    has_duplicates = F.size(F.array_distinct(keys)) < F.size(keys)
    return F.when(has_duplicates, deduplicated).otherwise(F.map_entries(json_object))
