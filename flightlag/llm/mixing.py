"""Weighted source mixing by hash-threshold sampling, using only built-in DataFrame functions.

Every document is hashed. If a source's target is 2.4 times its size, all its documents are included twice, and
those whose hash is below a threshold are included a third time to make up the remaining 0.4. The threshold comes
from histograms of word counts by hash bucket, so documents are never sorted. Samples are nested: with the same
seed and weights, the mix for a smaller budget is a subset of the mix for a larger one.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from flightlag.llm.documents import (
    WORD_PATTERN,
    doc_id,
    restore_documents,
    text_or_empty,
)
from flightlag.llm.workspace import Workspace, materialize_result, workspace
from flightlag.operators.windows import with_row_index, with_running_totals
from flightlag.storage.scratch import SizedTable

_DRAW_BITS = 60
_BUCKET_BITS = 10


def mix_sources(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute each document's copy count so that the sources contribute words in proportion to their weights.

    ``weights`` has ``source`` and ``weight``. The sources share ``budget`` times the corpus word count. Each
    target is capped at ``max_repeats`` times its source's size; the excess is redistributed by weight. Documents
    are never split, and each source ends up within half a document of its target.

    Returns every row with ``size`` (word count), ``source_size``, ``target`` and ``copies``. Other columns pass
    through, unless they have one of these names. Null is treated as its own source, sources without a positive
    weight contribute nothing, and duplicate weights are summed. A null text has no words. Duplicate rows are each
    counted, and are sampled or skipped together.
    """
    with_counts = _with_copy_counts(documents, weights, budget, max_repeats, seed)
    return restore_documents(
        with_counts,
        **{name: F.col(name) for name in ("size", "source_size", "target", "copies")}
    )


def build_mixed_corpus(
    documents: DataFrame,
    weights: DataFrame,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Return the mixed corpus: each row unchanged, repeated according to its copy count from ``mix_sources``."""
    with_counts = _with_copy_counts(documents, weights, budget, max_repeats, seed)
    return with_counts.select(F.inline(F.array_repeat("document", F.col("copies"))))


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign the weights in ``cycle`` round-robin to the sources, sorted by code point with nulls last."""
    sources = SizedTable.store(
        documents.select(F.col("source").cast("string")).distinct()
    )
    indexed = with_row_index(sources, [], [F.asc_nulls_last("source")], "number")
    return indexed.select(
        "source", F.lit(list(cycle))[F.col("number") % len(cycle)].alias("weight")
    )


def _with_copy_counts(
    documents: DataFrame, weights: DataFrame, budget: float, max_repeats: int, seed: int
) -> DataFrame:
    if budget < 0 or max_repeats < 1:
        raise ValueError(
            "budget must not be negative, and max_repeats must be at least 1"
        )
    hashed_docs = documents.select(
        F.struct("*").alias("document"),
        _source_join_key(),
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size"),
        F.shiftrightunsigned(
            F.xxhash64(F.lit(seed), doc_id(), text_or_empty()), 64 - _DRAW_BITS
        ).alias("draw"),
    )
    with workspace(documents.sparkSession, "mixing") as work:
        doc_hashes = work.store(hashed_docs.drop("document"))
        targets = work.store(
            _compute_source_targets(doc_hashes, weights, budget, max_repeats)
        )
        sampling_plan = materialize_result(
            targets.join(
                _find_sampling_thresholds(work, doc_hashes, targets), "origin", "left"
            ),
            "mix-recipe",
        )
    extra_copy = F.when(F.col("draw") < F.col("threshold"), 1).otherwise(0)
    return hashed_docs.join(sampling_plan, "origin", "left").withColumn(
        "copies", (F.col("passes") + extra_copy).cast("int")
    )


def _source_join_key() -> Column:
    """Wrap the source in a struct to make a null-safe join key."""
    return F.struct(F.col("source").cast("string").alias("source")).alias("origin")


def _compute_source_targets(
    doc_hashes: DataFrame, weights: DataFrame, budget: float, max_repeats: int
) -> DataFrame:
    """Compute each source's size and target, splitting the target into full ``passes`` and remaining words (``wanted``)."""
    source_sizes = doc_hashes.groupBy("origin").agg(F.sum("size").alias("source_size"))
    source_weights = (
        weights.where(F.col("weight") > 0)
        .groupBy(_source_join_key())
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = SizedTable.store(
        source_sizes.join(source_weights, "origin", "left").select(
            "origin.source", "source_size", "weight"
        )
    )

    # Water-filling: sources hit their caps in this order as the words per unit of weight rise. Assuming that only the
    # preceding sources are capped never overestimates that level and is exact for one source, so take the maximum.
    cap = F.col("source_size") * max_repeats
    weighted = sources.derive(
        sources.rows.dropna(subset="weight").withColumn("ceiling", cap)
    )
    running_totals = with_running_totals(
        weighted, [], [cap / F.col("weight"), "source"], ["ceiling", "weight"]
    )
    word_budget = sources.rows.agg(F.sum("source_size") * float(budget)).scalar()
    candidate_level = F.try_divide(
        word_budget - F.col("ceiling_before"),
        F.col("weight_total") - F.col("weight_before"),
    )
    words_per_weight = (
        running_totals.select(candidate_level.alias("level"))
        .agg(F.max("level"))
        .first()[0]
        or 0.0
    )

    target = F.least(
        cap.cast("double"), F.coalesce("weight", F.lit(0.0)) * words_per_weight
    )
    passes = F.coalesce(F.floor(F.try_divide(target, F.col("source_size"))), F.lit(0))
    remainder = target - passes * F.col("source_size")
    return sources.rows.select(
        _source_join_key(),
        "source_size",
        target.alias("target"),
        passes.alias("passes"),
        remainder.alias("wanted"),
    )


def _find_sampling_thresholds(
    work: Workspace, doc_hashes: DataFrame, targets: DataFrame
) -> DataFrame:
    """Find the hash threshold for each source whose sampled word count is closest to its remaining target.

    Each iteration finds the bucket where the running sum crosses that target. Only that bucket is subdivided,
    using the next bits of the hash, until it contains a single hash value.
    """
    preceding_window = (
        Window.partitionBy("origin")
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    has_single_hash = F.col("low") == F.col("high")
    threshold = F.col("low") + (2 * F.col("wanted") >= F.col("words")).cast("long")
    resolved = []
    unresolved = targets.where(F.col("wanted") > 0)
    candidates = doc_hashes
    for shift in range(_DRAW_BITS - _BUCKET_BITS, -1, -_BUCKET_BITS):
        histogram = candidates.groupBy(
            "origin", F.shiftright("draw", shift).alias("bucket")
        ).agg(
            F.sum("size").alias("words"),
            F.min("draw").alias("low"),
            F.max("draw").alias("high"),
        )
        boundary_buckets = work.store(
            histogram.join(unresolved.select("origin", "wanted"), "origin")
            .withColumn(
                "wanted",
                F.col("wanted")
                - F.coalesce(F.sum("words").over(preceding_window), F.lit(0)),
            )
            .where((F.col("wanted") > 0) & (F.col("wanted") <= F.col("words")))
        )
        resolved.append(
            boundary_buckets.where(has_single_hash).select(
                "origin", threshold.alias("threshold")
            )
        )
        unresolved = boundary_buckets.where(~has_single_hash)
        if unresolved.isEmpty():
            break
        candidates = doc_hashes.join(unresolved, "origin").where(
            F.col("draw").between(F.col("low"), F.col("high"))
        )
    return reduce(DataFrame.unionByName, resolved)
