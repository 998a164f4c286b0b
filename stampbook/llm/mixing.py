"""Mix sources to target weights using capped water-filling.

Each source is allocated a share of the word budget proportional to its weight, capped at
`max_epochs` repetitions. Any shortfall is redistributed to the other sources by weight. Documents
are included once per full epoch of their source, and a seeded sample covers the fractional epoch.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stampbook.llm.corpus import WORD_PATTERN, read_documents, sanitize_text
from stampbook.llm.lookups import enrich_with_lookup, group_key, own
from stampbook.operators.joins import salted_join
from stampbook.operators.running import add_running_totals
from stampbook.storage.scratch import materialize

MAX_EPOCHS = 3
# Weights for the default mix, assigned round-robin to the sorted sources.
WEIGHT_CYCLE = (5, 2, 1)
# Each source's sampling keys are split into 2 ** BUCKET_BITS range buckets; only one is sorted.
BUCKET_BITS = 12


def measure_sizes(docs: DataFrame) -> DataFrame:
    """Materialize each row's `doc_id`, `source` and `size` in words (0 for null text)."""
    size = (
        F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    return materialize(docs.select("doc_id", "source", size), "sizes")


def plan_mix(
    sizes: DataFrame,
    weights: DataFrame,
    budget_share: float = 1.0,
    max_epochs: float = MAX_EPOCHS,
    seed: int = 0,
) -> DataFrame:
    """Return each source's `source_size`, `target` in words and parameters for `allocate_copies`.

    `weights` has a `weight` per `source`, and duplicate entries are summed. Sources with a missing
    or non-positive weight are excluded from the mix. Null is treated as a regular source. The
    budget is `budget_share` of all words. If it exceeds the caps, each source stops at its cap.
    """
    sizes = sizes.select("doc_id", "source", "size", group_key("source").alias("key"))
    totals = sizes.groupBy("key", "source").agg(F.sum("size").alias("source_size"))
    weight_sums = weights.groupBy(group_key("source").alias("key")).agg(
        F.sum("weight").alias("weight")
    )
    sources = totals.join(weight_sums, "key", "left").withColumn(
        "weight", F.greatest("weight", F.lit(0))
    )
    sources = _water_fill(materialize(sources, "sources"), budget_share, max_epochs)

    epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    sources = sources.withColumns({"epochs": epochs, "seed": F.lit(seed)})
    remainder = (F.col("target") - F.col("epochs") * F.col("source_size")).alias("rest")
    keyed = sizes.select(
        "key", "size", _sampling_key(F.lit(seed), F.col("doc_id")).alias("draw")
    )
    cutoffs = _find_sampling_cutoffs(keyed, sources.select("key", remainder))
    return materialize(sources.join(cutoffs, "key", "left"), "mix-plan")


def allocate_copies(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each row's number of `copies` in the mix, and its source's `source_size` and `target`.

    Documents are never split, so a source misses its target by at most half a document. Sampling
    depends only on the ids and the seed, not on partitioning; rows with the same id, including
    null, are sampled together. A source with no words, or missing from the plan, gets no copies.
    Empty input returns no rows, and existing columns with these three names are replaced.
    """
    is_sampled = _sampling_key(F.col("seed"), own("doc_id")) <= F.col("last_draw")
    copies = F.coalesce("epochs", F.lit(0)) + F.when(is_sampled, 1).otherwise(0)
    new_cols = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "copies": copies,
    }
    return enrich_with_lookup(docs, {"key": group_key("source")}, plan, new_cols)


def mix_corpus(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by repeating each row, unchanged, according to `allocate_copies`."""
    allocated = allocate_copies(
        docs.select("doc_id", "source", F.struct("*").alias("document")), plan
    )
    repeats = F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))
    return allocated.select("document", repeats).select("document.*")


def assign_cyclic_weights(
    sizes: DataFrame, cycle: tuple[float, ...] = WEIGHT_CYCLE
) -> DataFrame:
    """Assign the weights in `cycle` round-robin to sources in code point order, nulls last."""
    sources = sizes.select("source", F.col("source").isNull().alias("last")).distinct()
    numbered = add_running_totals(sources, [], ["last", "source"], {"number": F.lit(1)})
    weight = F.lit(list(cycle))[(F.col("number") - 1) % len(cycle)]
    return numbered.select("source", weight.alias("weight"))


def _sampling_key(seed: Column, doc_id: Column) -> Column:
    """Return the seeded hash that orders documents for sampling within a source."""
    return F.xxhash64(seed.cast("long"), doc_id)


def _water_fill(
    sources: DataFrame, budget_share: float, max_epochs: float
) -> DataFrame:
    """Set each `target` by raising the words per unit weight until no more sources hit the cap."""
    cap = F.col("source_size") * float(max_epochs)
    weight = F.col("weight").cast("double")
    level = 0.0
    while True:
        is_capped = cap <= level * weight
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap)),
            F.sum(F.when(~is_capped, weight)),
        ).first()
        next_level = (
            (budget_share * total_words - (capped_words or 0)) / uncapped_weight
            if uncapped_weight
            else level
        )
        if next_level <= level:
            return sources.withColumn("target", F.least(cap, level * weight))
        level = next_level


def _find_sampling_cutoffs(docs: DataFrame, remainders: DataFrame) -> DataFrame:
    """Find each source's sampling key cutoff, `last_draw`, with cumulative size nearest to `rest`.

    Bucket totals locate the bucket containing the cutoff. This limits skew: even a source with a
    third of all rows sends only a small fraction of them to a single task.
    """
    docs = docs.withColumn("bucket", F.shiftright("draw", 64 - BUCKET_BITS))
    source_window = Window.partitionBy("key")
    size = F.col("size")
    remainder = F.col("rest")

    buckets = (
        docs.groupBy("key", "bucket")
        .agg(F.sum(size).alias("size"))
        .join(remainders, "key")
    )
    offset = F.sum(size).over(source_window.orderBy("bucket")) - size
    cutoff_buckets = buckets.withColumn("rest", remainder - offset).filter(
        (remainder > 0) & (remainder <= size)
    )
    cutoff_buckets = materialize(cutoff_buckets.drop("size"), "mix-edges")

    candidates = salted_join(
        docs, cutoff_buckets, ["key", "bucket"], "inner", spread_by="draw"
    )
    candidates = candidates.groupBy("key", "draw", "rest").agg(
        F.sum(size).alias("size")
    )
    midpoint = F.sum(size).over(source_window.orderBy("draw")) - size / 2
    ranked = candidates.withColumn("taken", midpoint < remainder)
    last_sampled = F.max(F.when(F.col("taken"), F.col("draw")))
    before_first = F.try_subtract(F.min("draw"), F.lit(1))
    return ranked.groupBy("key").agg(
        F.coalesce(last_sampled, before_first).alias("last_draw")
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the words each document contributes to the default mix, with its source's target."""
    sizes = measure_sizes(read_documents(spark, data_dir))
    allocated = allocate_copies(sizes, plan_mix(sizes, assign_cyclic_weights(sizes)))
    words = (F.col("copies") * F.col("size")).alias("taken")
    return allocated.select(
        "doc_id", "size", "source_size", "target", words, "source", "copies"
    )
