"""Mix sources to target weights by Poisson resampling, using only built-in DataFrame functions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pregame.operators.skew import salted_lookup_join
from pregame.session import task_rows
from pregame.storage import staged

_UNIFORM_BITS = 52


def poisson_quantile(rate: Column, uniform: Column) -> Column:
    """Return the smallest count at which the Poisson CDF with mean `rate` exceeds `uniform`.

    Terms are computed in log space to avoid underflow at large rates. The sum is truncated where the tail
    probability falls below double precision.
    """

    def add_term(acc: Column, count: Column) -> Column:
        cdf = acc["below"] + F.exp(acc["log_term"])
        return F.struct(
            (acc["log_term"] + F.log(rate / count)).alias("log_term"),
            cdf.alias("below"),
            F.when(cdf <= uniform, count).otherwise(acc["count"]).alias("count"),
        )

    counts = F.sequence(F.lit(1).cast("bigint"), F.ceil(rate + 9 * F.sqrt(rate) + 10))
    initial = F.struct(
        (-rate).alias("log_term"),
        F.lit(0.0).alias("below"),
        F.lit(0).cast("bigint").alias("count"),
    )
    return F.when(rate > 0, F.aggregate(counts, initial, add_term)["count"]).otherwise(
        0
    )


def compute_sampling_rates(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    temperature: float = 2.0,
    epochs: float = 1.0,
) -> DataFrame:
    """Compute the `size` in characters, `target_share` and required sampling `rate` for each `source`.

    Target shares are proportional to `weights`, and unlisted sources get weight 0. Without weights they are
    proportional to `size ** (1 / temperature)`. The expected size of the mix is `epochs` times the corpus size.
    End-of-text counts as one character, so null and empty texts have size 1. Null is treated as a separate source.
    """
    if (
        temperature <= 0
        or epochs < 0
        or any(value < 0 for value in (weights or {}).values())
    ):
        raise ValueError(
            "The temperature must be positive, and neither epochs nor weights may be negative."
        )
    if weights is None:
        weight = F.pow("size", 1 / temperature)
    else:
        weight_exprs = (
            F.when(F.col("source").eqNullSafe(name), float(value))
            for name, value in weights.items()
        )
        weight = F.coalesce(*weight_exprs, F.lit(0.0))
    size = F.coalesce(F.length("text"), F.lit(0)) + 1
    sources = staged(
        docs.groupBy("source")
        .agg(F.sum(size).alias("size"))
        .withColumn("weight", weight)
    )
    total_size, total_weight = sources.agg(F.sum("size"), F.sum("weight")).first()
    share = F.col("weight") / (total_weight or 1.0)
    rate = share * (epochs * (total_size or 0)) / F.col("size")
    return sources.select(
        "source", "size", share.alias("target_share"), rate.alias("rate")
    )


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 42) -> DataFrame:
    """Replicate each document a Poisson number of times, with its source's `rate` as the mean, and shuffle the copies.

    Each output row nests the document in the struct `doc` to avoid column name collisions, alongside `rate`,
    `n_copies`, `copy` (zero-based) and `shuffle_key`. Rows are repartitioned by that key and sorted by it within
    each partition, regardless of source.

    Counts and keys are derived from a hash of `seed`, `doc_id` and `text`, so task retries are deterministic and
    duplicate rows get the same values. Null ids and null, empty or very long texts get no special handling.
    Sources without a rate are dropped, and empty input produces an empty result.
    """
    join_key = F.struct("source").alias(
        "source"
    )  # Wrap in a struct to make the join null-safe.
    hashed_docs = docs.select(
        F.struct("*").alias("doc"),
        join_key,
        F.xxhash64(F.lit(seed), "doc_id", "text").alias("draw"),
    )
    rates = rates.select(join_key, "rate")
    if rates.count() <= task_rows(docs.sparkSession):
        docs_with_rates = hashed_docs.join(F.broadcast(rates), "source")
    else:
        docs_with_rates = salted_lookup_join(
            hashed_docs, rates, ["source"], "inner", by="draw"
        )

    uniform = (F.shiftrightunsigned("draw", 64 - _UNIFORM_BITS) + 0.5) / float(
        2**_UNIFORM_BITS
    )
    copy_indices = F.when(
        F.col("n_copies") > 0, F.sequence(F.lit(0), F.col("n_copies") - 1)
    )
    copies = (
        docs_with_rates.withColumn("n_copies", poisson_quantile(F.col("rate"), uniform))
        .withColumn("copy", F.explode(copy_indices))
        .withColumn("shuffle_key", F.xxhash64("draw", "copy"))
    )
    copies = copies.select("doc", "rate", "n_copies", "copy", "shuffle_key")
    return copies.repartition("shuffle_key").sortWithinPartitions("shuffle_key")
