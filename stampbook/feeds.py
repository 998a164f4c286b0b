"""Names, schemas and load date helpers for the loyalty programme's four feeds."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TRANSACTIONS = "SB"
RECEIPTS = "OL"
REGISTRATIONS = "CP"
ADDRESSES = "ADDR"
# Not a source feed: the transaction ids of archived receipts, retained in staging.
ARCHIVED_RECEIPT_IDS = "OL_IDS"

RECEIPT_COLUMNS = (
    "sblp_transaction_id",
    "loyalty_id",
    "products",
    "base_point_value",
    "mobile_uid",
    "mobile_os",
    "receipt_status",
    "msg_code",
)
REGISTRATION_COLUMNS = (
    "regis_cnsm_id",
    "regis_cty_code",
    "regis_id",
    "regis_lty_id",
    "regis_date",
    "regis_channel",
    "regis_gender",
    "regis_city",
    "child_id",
    "child_nb",
    "child_gender",
)
ADDRESS_COLUMNS = ("document_id", "consumer_id", "state", "city", "street", "mobile_no")


def build_string_schema(*names: str) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, StringType()) for name in names])


SOURCE_SCHEMAS = {
    TRANSACTIONS: StructType()
    .add("app_transaction_id", LongType())
    .add("internal_member_id", StringType())
    .add("transaction_point_value", IntegerType())
    .add("transaction_retail_value", DecimalType(12, 2))
    .add("transaction_external_reference", StringType())
    .add("activity_timestamp", TimestampNTZType()),
    RECEIPTS: build_string_schema(*RECEIPT_COLUMNS),
    REGISTRATIONS: build_string_schema(*REGISTRATION_COLUMNS),
    ADDRESSES: build_string_schema(*ADDRESS_COLUMNS),
}
STAGED_SCHEMAS = {
    feed: StructType([*schema, StructField("ins_dt", DateType())])
    for feed, schema in SOURCE_SCHEMAS.items()
}

TRANSACTION_COLUMNS = tuple(SOURCE_SCHEMAS[TRANSACTIONS].names)
TRANSACTION_VALUE_COLUMNS = TRANSACTION_COLUMNS[1:]


def add_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Add the load date as the `ins_dt` column."""
    return df.withColumn("ins_dt", F.lit(load_date))


def filter_by_load_date(df: DataFrame, load_date: date) -> DataFrame:
    """Filter to one load date; on a staged feed, partition pruning skips all other dates."""
    return df.filter(F.col("ins_dt") == F.lit(load_date))
