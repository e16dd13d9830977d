"""Mix sources to target weights using weighted sampling without replacement.

Each source first contributes as many full epochs as fit in its target. For the remaining partial epoch,
each document gets an exponentially distributed key divided by its quality weight, and documents are selected
in key order until the word target is met (Efraimidis and Spirakis, "Weighted random sampling with
a reservoir", 2006). Prefix sums run over sorted ranges, so no source has to fit into one task, and
only ids and sizes are shuffled.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidymill.llm.corpus import (
    WORD_PATTERN,
    replicate_rows,
    doc_id,
    text_hash,
    deterministic_uniform,
    text_or_empty,
)
from tidymill.operators.joins import lookup_join
from tidymill.operators.ordering import running_totals
from tidymill.plans.scratch import materialize

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    quality: DataFrame | None = None,
    budget_share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
) -> DataFrame:
    """Compute how many times each row of ``docs`` appears in the mix. Requires a ``source`` column.

    ``weights`` is either a mapping by source, where missing sources have weight 0, or a sequence cycled
    over the sources in code point order. Null counts as a source and sorts last. The total budget is
    ``budget_share`` of all words; see :func:`compute_source_targets`. ``quality`` has ``doc_id`` and
    ``weight``. Document weights default to 1, and the maximum is used if there are several. Documents
    with a non-positive weight are sampled last.

    The result has ``doc_id``, ``source``, ``size`` (words), ``source_size``, ``target``, ``copies``,
    ``taken`` and ``text_hash``. Documents are never truncated, so a source misses its target by at most half
    a document. Null and empty texts have size 0. Repeated rows and rows with null ids are treated like any
    other, and ties on the sampling key are broken by id. Empty input returns no rows.
    """
    word_count = (
        F.regexp_count(text_or_empty(), F.lit(WORD_PATTERN)).cast("long").alias("size")
    )
    doc_sizes = materialize(
        docs.select(doc_id(), text_hash(), F.col("source").cast("string"), word_count)
    )
    sources = doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = compute_source_targets(sources, weights, budget_share, max_epochs)

    if quality is None:
        weighted = doc_sizes.withColumn("weight", F.lit(1.0))
    else:
        max_weights = quality.groupBy(doc_id()).agg(
            F.max(F.col("weight").cast("double")).alias("weight")
        )
        weighted = doc_sizes.join(
            materialize(max_weights).hint("merge"), "doc_id", "left"
        ).fillna(1.0, ["weight"])
    sampling_key = F.when(
        F.col("weight") > 0,
        -F.ln(deterministic_uniform(F.lit(seed), "doc_id", "text_hash"))
        / F.col("weight"),
    )
    order_cols = [F.asc_nulls_last("key"), "doc_id", "text_hash"]
    cumulative = running_totals(
        weighted.withColumn("key", sampling_key),
        ["source"],
        order_cols,
        {"words_so_far": F.col("size")},
    )

    # Wrap the join key in a struct to make the join null-safe.
    join_key = F.struct("source").alias("of_source")
    targets = targets.select(join_key, "source_size", "target")
    with_targets = lookup_join(cumulative.select("*", join_key), targets, ["of_source"])
    full_epochs = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    in_partial_epoch = F.col("words_so_far") - F.col("size") / 2 < F.col(
        "target"
    ) - full_epochs * F.col("source_size")
    copies = full_epochs + in_partial_epoch.cast("long")
    sampled_words = (copies * F.col("size")).alias("taken")
    return with_targets.select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        sampled_words,
        "text_hash",
    )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Build the mixed corpus by replicating each row as specified by :func:`plan_mix`, preserving all columns."""
    return replicate_rows(docs, plan, F.sum("copies"))


def compute_source_targets(
    sources: DataFrame, weights: Weights, budget_share: float, max_epochs: int
) -> DataFrame:
    """Add a ``target`` word count to a DataFrame of ``source`` and ``source_size``.

    Targets are proportional to the weights and capped at ``max_epochs`` times the source size. The excess is
    redistributed to the other sources by weight until none exceeds its cap or all are capped.
    """
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(*values, budget_share, max_epochs) < 0:
        raise ValueError(
            "there must be weights, and no weight, share or number of epochs may be negative"
        )
    with_limits = materialize(
        _with_weights(sources, weights).withColumn(
            "limit", F.col("source_size") * max_epochs
        )
    )
    total_words, total_weight = with_limits.agg(
        F.sum("source_size"), F.sum("weight")
    ).first()

    # Water-filling: sources saturate in order of limit / weight. Each yields a candidate level (words per unit
    # weight) assuming only earlier sources are saturated. None overestimates and one is exact, so take the maximum.
    weight, limit = F.col("weight"), F.col("limit")
    sum_cols = {"limits_so_far": limit, "weight_so_far": weight}
    cumulative = running_totals(
        with_limits.filter(weight > 0), [], [limit / weight, "source"], sum_cols
    )
    remaining_words = (total_words or 0) * budget_share - (
        F.col("limits_so_far") - limit
    )
    remaining_weight = (
        F.greatest(F.lit(total_weight) - F.col("weight_so_far"), F.lit(0)) + weight
    )
    level = cumulative.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    return with_limits.select(
        "source", "source_size", F.least(limit, weight * level).alias("target")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    def to_double_array(values) -> Column:
        return F.lit([float(value) for value in values]).cast("array<double>")

    if isinstance(weights, Mapping):
        named_weights = {
            source: weight for source, weight in weights.items() if source is not None
        }
        weight_map = F.map_from_arrays(
            F.lit(list(named_weights)).cast("array<string>"),
            to_double_array(named_weights.values()),
        )
        weight = F.when(F.col("source").isNull(), weights.get(None)).otherwise(
            weight_map[F.col("source")]
        )
        return sources.withColumn("weight", F.coalesce(weight, F.lit(0.0)))
    numbered = running_totals(
        sources, [], [F.asc_nulls_last("source")], {"number": F.lit(1)}
    )
    weight_index = ((F.col("number") - 1) % len(weights)).cast("int")
    return numbered.withColumn(
        "weight", F.get(to_double_array(weights), weight_index)
    ).drop("number")
