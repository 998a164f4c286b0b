"""Validation and profiling of JSON address files before they are ingested into the collection."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.feeds import ADDRESSES
from stampbook.functions.json_fields import (
    get_field,
    json_type,
    parse_nested_object,
    parse_json_object,
    strip_tag,
)
from stampbook.plans.addresses import create_temp_collection
from stampbook.quality.quarantine import QUARANTINE_COLUMNS, split_valid_and_invalid
from stampbook.snapshot import INGEST_DATE, Snapshot
from stampbook.sources.documents import DocumentCollection
from stampbook.storage.scratch import create_temp_folder
from stampbook.storage.staging import Staging

ADDRESS_FIELDS = ("state", "city", "street")


def validate_address_lines(lines: DataFrame) -> DataFrame:
    """Return non-blank lines with a flattened `document` and the first failure `reason`, if any."""
    parsed_df = _parse_lines(lines.filter(F.col("line_text").rlike(r"\S")))
    document = F.struct(
        strip_tag(get_field(F.col("fields"), "consumer_id")).alias("consumer_id"),
        *[
            strip_tag(get_field(F.col("address"), field)).alias(field)
            for field in ADDRESS_FIELDS
        ],
        strip_tag(get_field(F.col("fields"), "mobile-no")).alias("mobile-no"),
    )

    def is_missing(field: str) -> Column:
        return F.coalesce(F.col("document")[field], F.lit("")) == ""

    reason = (
        F.when(F.col("fields").isNull(), "malformed")
        .when(is_missing("consumer_id"), "missing_consumer")
        .when(F.col("address").isNull(), "missing_address")
        .when(
            is_missing("state") | is_missing("city") | is_missing("street"),
            "incomplete_address",
        )
    )
    return parsed_df.withColumn("document", document).withColumn("reason", reason)


def append_valid_addresses(
    lines: DataFrame,
    collection: DocumentCollection,
    quarantine: Staging,
    run_date: date,
) -> None:
    """Quarantine invalid lines, then append the valid addresses to the collection.

    The append runs last because it is the only step that is not idempotent.
    """
    valid_df, invalid_df = split_valid_and_invalid(
        validate_address_lines(lines), "document"
    )
    quarantine.replace(ADDRESSES, invalid_df, run_date)
    collection.append(valid_df)


def profile_json_fields(lines: DataFrame) -> DataFrame:
    """Count the lines and files containing each combination of field path and JSON type.

    Covers top-level keys and the keys directly inside `address`.
    """

    def get_typed_paths(map_column: str, prefix: str) -> Column:
        keys = F.coalesce(F.array_distinct(F.map_keys(map_column)), F.array())
        return F.transform(
            keys,
            lambda key: F.struct(
                F.concat(F.lit(prefix), strip_tag(key)).alias("field_path"),
                json_type(F.try_element_at(map_column, key)).alias("json_type"),
            ),
        )

    typed_paths = F.array_union(
        get_typed_paths("fields", ""), get_typed_paths("address", "address.")
    )
    occurrences = _parse_lines(lines).select("file_name", F.inline(typed_paths))
    return occurrences.groupBy("field_path", "json_type").agg(
        F.count("*").alias("line_count"),
        F.count_distinct("file_name").alias("file_count"),
    )


def quarantine_address_lines(
    spark: SparkSession, data_dir: str, run_date: date = INGEST_DATE
) -> DataFrame:
    """Validate a snapshot's address files and return the quarantined lines."""
    lines = Snapshot(spark, data_dir).address_lines
    quarantine = Staging(spark, create_temp_folder(spark, "quarantine"))
    append_valid_addresses(lines, create_temp_collection(spark), quarantine, run_date)
    return quarantine.read(ADDRESSES, run_date).select(*QUARANTINE_COLUMNS)


def address_json_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields and JSON types observed in a snapshot's address files."""
    return profile_json_fields(Snapshot(spark, data_dir).address_lines)


def _parse_lines(lines: DataFrame) -> DataFrame:
    parsed_df = lines.withColumn("fields", parse_json_object("line_text"))
    return parsed_df.withColumn(
        "address", parse_nested_object(get_field(F.col("fields"), "address"))
    )


_JSON_OBJECTS_SQL = (
    f"SELECT *, {sql.json_object('line_text')} AS document FROM address_json_lines"
)

INVALID_ADDRESS_LINES_SQL = f"""
SELECT file_name, line_no,
       CASE WHEN document IS NULL THEN 'malformed'
            WHEN coalesce(document ->> '$.consumer_id', '') = '' THEN 'missing_consumer'
            WHEN json_type(document, '$.address') IS DISTINCT FROM 'OBJECT' THEN 'missing_address'
            WHEN coalesce(document ->> '$.address.state', '') = ''
              OR coalesce(document ->> '$.address.city', '') = ''
              OR coalesce(document ->> '$.address.street', '') = '' THEN 'incomplete_address'
       END AS reason,
       line_text
FROM ({_JSON_OBJECTS_SQL})
WHERE reason IS NOT NULL AND NOT regexp_full_match(line_text, '[[:space:]]*')
"""

JSON_FIELD_PROFILE_SQL = f"""
WITH objects AS (
    SELECT file_name, line_no, '' AS prefix, document FROM ({_JSON_OBJECTS_SQL})
    UNION ALL
    SELECT file_name, line_no, 'address.', document ->> '$.address' FROM ({_JSON_OBJECTS_SQL})
    WHERE json_type(document, '$.address') = 'OBJECT'
)
SELECT prefix || entry.key AS field_path,
       CASE WHEN entry.type = 'VARCHAR' THEN 'string'
            WHEN entry.type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
            ELSE lower(entry.type) END AS json_type,
       count(DISTINCT (file_name, line_no)) AS line_count, count(DISTINCT file_name) AS file_count
FROM objects, json_each(document) entry
GROUP BY 1, 2
"""
