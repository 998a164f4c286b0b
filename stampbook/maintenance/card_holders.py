"""As-of joins of receipts to card holders, and inferred members for unregistered cards."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook import sql_fragments as sql
from stampbook.functions.keys import content_key
from stampbook.operators.joins import salted_join
from stampbook.snapshot import Snapshot
from stampbook.storage.warehouse import publish, create_temp_warehouse

_CARD_DAY_KEY = ["loyalty_id", "ins_dt"]


def join_holders_as_of(receipts: DataFrame, registrations: DataFrame) -> DataFrame:
    """Join each receipt to its card's last known holders as of the receipt's load date.

    Holders come from the latest extract on or before that date that lists any. The as-of lookup
    runs on one row per card and date, then is equi-joined back to receipts to avoid fan-out.
    """
    card_holders = (
        _select_registered_cards(registrations)
        .filter(F.col("cnsm_id").isNotNull())
        .distinct()
    )
    holder_summary = F.struct(
        F.col("ins_dt").alias("extract_dt"),
        F.min("cnsm_id").alias("cnsm_id"),
        F.count("*").alias("holders"),
    )
    daily_holders = card_holders.groupBy(_CARD_DAY_KEY).agg(
        holder_summary.alias("holding")
    )
    timeline = daily_holders.unionByName(
        _count_receipts_per_card_day(receipts), allowMissingColumns=True
    )

    as_of_window = Window.partitionBy("loyalty_id").orderBy("ins_dt")
    holder_lookup = (
        timeline.withColumn(
            "as_of", F.last("holding", ignorenulls=True).over(as_of_window)
        )
        .filter(F.col("holding").isNull())
        .select(*_CARD_DAY_KEY, "as_of.*")
    )
    receipt_keys = receipts.select("sblp_transaction_id", *_CARD_DAY_KEY)
    joined = salted_join(
        receipt_keys,
        holder_lookup,
        _CARD_DAY_KEY,
        "left",
        spread_by="sblp_transaction_id",
    )
    holder_count = F.coalesce("holders", F.lit(0)).alias("holders")
    return joined.select(*receipt_keys.columns, "extract_dt", "cnsm_id", holder_count)


def build_placeholder_members(
    receipts: DataFrame, registrations: DataFrame
) -> DataFrame:
    """Build a dimension row for each card used on a day when it was missing from the extract.

    `resolved_dt` is the date of the first later extract that contains the card, and `cnsm_id` is
    its holder in that extract.
    """
    registered = (
        _select_registered_cards(registrations)
        .groupBy(_CARD_DAY_KEY)
        .agg(F.min("cnsm_id").alias("cnsm_id"))
    )
    card_days = _count_receipts_per_card_day(receipts).join(
        registered.withColumn("held", F.lit(True)), _CARD_DAY_KEY, "full"
    )
    unresolved = F.col("held").isNull()
    first_dt = F.min(F.when(unresolved, F.col("ins_dt"))).over(
        Window.partitionBy("loyalty_id")
    )
    since_first_unresolved = card_days.withColumn("first_dt", first_dt).filter(
        F.col("ins_dt") >= F.col("first_dt")
    )
    cards = since_first_unresolved.groupBy(F.col("loyalty_id").alias("lty_id")).agg(
        F.sum(F.when(unresolved, F.col("receipts"))).alias("receipts"),
        F.min("first_dt").alias("first_dt"),
        F.max(F.when(unresolved, F.col("ins_dt"))).alias("last_dt"),
        F.min(F.when(~unresolved, F.struct("ins_dt", "cnsm_id"))).alias("resolved"),
    )
    return cards.select(
        content_key("lty_id").alias("regis_key"),
        *["lty_id", "receipts", "first_dt", "last_dt"],
        F.col("resolved.ins_dt").alias("resolved_dt"),
        "resolved.cnsm_id",
    )


def receipt_consumer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute every staged receipt to the consumer last known to hold its card."""
    snapshot = Snapshot(spark, data_dir)
    return join_holders_as_of(snapshot.receipts, snapshot.registrations)


def inferred_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the table of placeholders for cards that were used without a registration."""
    snapshot = Snapshot(spark, data_dir)
    placeholders = build_placeholder_members(snapshot.receipts, snapshot.registrations)
    return publish(create_temp_warehouse(spark), "INFERRED_MEMBERS", placeholders)


def _select_registered_cards(registrations: DataFrame) -> DataFrame:
    return registrations.filter(F.col("regis_lty_id").isNotNull()).select(
        F.col("regis_lty_id").alias("loyalty_id"),
        "ins_dt",
        F.col("regis_cnsm_id").alias("cnsm_id"),
    )


def _count_receipts_per_card_day(receipts: DataFrame) -> DataFrame:
    with_card = receipts.filter(F.col("loyalty_id").isNotNull())
    return with_card.groupBy(_CARD_DAY_KEY).agg(F.count("*").alias("receipts"))


HOLDERS_AS_OF_SQL = """
WITH holding AS (
    SELECT regis_lty_id, ins_dt AS extract_dt, min(regis_cnsm_id) AS cnsm_id,
           count(DISTINCT regis_cnsm_id) AS holders
    FROM staged_registrations
    WHERE regis_cnsm_id IS NOT NULL AND regis_lty_id IS NOT NULL
    GROUP BY ALL
)
SELECT sblp_transaction_id, loyalty_id, ins_dt, extract_dt, cnsm_id, coalesce(holders, 0) AS holders
FROM staged_receipts ASOF LEFT JOIN holding ON loyalty_id = regis_lty_id AND ins_dt >= extract_dt
"""

PLACEHOLDER_MEMBERS_SQL = f"""
WITH unresolved AS (
    SELECT loyalty_id AS lty_id, count(*) AS receipts,
           min(ins_dt) AS first_dt, max(ins_dt) AS last_dt
    FROM staged_receipts receipt
    ANTI JOIN staged_registrations held
        ON held.regis_lty_id = receipt.loyalty_id AND held.ins_dt = receipt.ins_dt
    WHERE loyalty_id IS NOT NULL
    GROUP BY loyalty_id
)
SELECT {sql.content_key("lty_id")} AS regis_key, unresolved.*,
       ins_dt AS resolved_dt, regis_cnsm_id AS cnsm_id
FROM unresolved LEFT JOIN staged_registrations ON regis_lty_id = lty_id AND ins_dt > first_dt
QUALIFY row_number() OVER (PARTITION BY lty_id ORDER BY ins_dt, regis_cnsm_id NULLS LAST) = 1
"""
