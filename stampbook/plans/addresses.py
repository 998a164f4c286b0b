"""Append delivered JSON address files to the address feed's source collection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.snapshot import Snapshot
from stampbook.sources.documents import DocumentCollection
from stampbook.sources.lines import restore_files
from stampbook.storage.scratch import create_temp_folder

ADDRESS_FILE_SCHEMA = (
    "consumer_id string, address struct<street: string, city: string, state: string>, "
    "`mobile-no` string"
)
DOCUMENT_SCHEMA = (
    "document_id string, consumer_id string, state string, city string, street string, "
    "`mobile-no` string"
)


def read_address_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read JSON lines of objects or arrays into one nested row per object.

    Malformed lines produce all-null rows. The explicit schema avoids a schema inference pass and
    reads phone numbers as strings even when they are written as JSON numbers.
    """
    schema = f"{ADDRESS_FILE_SCHEMA}, unread string"
    reader = spark.read.options(recursiveFileLookup=True, allowSingleQuotes=False)
    df = reader.json(folder, schema, columnNameOfCorruptRecord="unread")
    # Spark returns partial results for only some truncated lines, so null them all out.
    is_valid_json = F.col("unread").isNull() | F.json_object_keys("unread").isNotNull()
    fields = df.drop("unread").columns
    return df.select(
        [F.when(is_valid_json, F.col(name)).alias(name) for name in fields]
    )


def flatten_addresses(nested_df: DataFrame) -> DataFrame:
    """Flatten the `address` struct into top-level columns to match the collection's schema."""
    return nested_df.select("*", "address.*").select(
        "consumer_id", "state", "city", "street", "mobile-no"
    )


def append_address_files(
    spark: SparkSession, folder: str, collection: DocumentCollection
) -> None:
    """Append all records as flat documents, without validation. Reruns append duplicates."""
    collection.append(flatten_addresses(read_address_files(spark, folder)))


def create_temp_collection(spark: SparkSession) -> DocumentCollection:
    """Create an empty address collection backed by JSON files in a temporary folder."""
    folder = create_temp_folder(spark, "addresses")
    return DocumentCollection(
        "json", folder, DOCUMENT_SCHEMA, {"mobile-no": "mobile_no"}
    )


def append_address_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append a snapshot's address files to a copy of its collection, and return the collection."""
    snapshot = Snapshot(spark, data_dir)
    collection = create_temp_collection(spark)
    landing_dir = create_temp_folder(spark, "landing")
    collection.append(snapshot.addresses)
    restore_files(snapshot.address_lines, landing_dir)
    append_address_files(spark, landing_dir, collection)
    return collection.read(spark)


APPENDED_ADDRESSES_SQL = f"""
SELECT consumer_id, state, city, street, mobile_no FROM address_documents
UNION ALL
SELECT document ->> '$.consumer_id', document ->> '$.address.state', document ->> '$.address.city',
       document ->> '$.address.street', document ->> '$."mobile-no"'
FROM (
    SELECT {sql.json_object("entry")} AS document
    FROM address_json_lines,
         unnest(if(line_text LIKE '[%]', line_text ->> '$[*]', [line_text])) entries (entry)
    WHERE NOT regexp_full_match(line_text, '[[:space:]]*')
)
"""
