"""Mix sources according to target weights, with exact word budgets.

Documents in each source are ordered by a seeded hash, and a running total of their word counts is
computed. A source is repeated for as many full epochs as its budget allows, followed by a partial
epoch that uses the remainder. Only ids and sizes are shuffled: this yields one cutoff per source,
and each document is selected by comparing its sort key with that cutoff.

Edge cases: null or blank texts have no words and are excluded. Null is a valid source and a valid
id. Sources without a positive weight get no budget; duplicate weight entries are summed. Rows with
the same source and id all count and share a sort key. At the cutoff, their allocation is prorated
by size and rounded down. Empty input yields empty output. Other columns do not affect the mix.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.columns import (
    WORD_PATTERN,
    named,
    pack_columns,
    sanitize_text,
    unpack_columns,
    split_words,
)
from tallyhouse.operators.lookup import join_lookup
from tallyhouse.operators.prefix_sums import with_prefix_sums
from tallyhouse.sources.workspace import working_table

_WORD_END_PATTERN = r"(?<=\S)(?=\s)"


@dataclass(frozen=True)
class MixSettings:
    """Budget of ``budget_share`` times the corpus word count, up to ``max_epochs`` per source."""

    budget_share: float = 1.0
    max_epochs: int = 3
    seed: int = 0
    id_col: str = "doc_id"
    text_col: str = "text"
    source_col: str = "source"

    def __post_init__(self) -> None:
        if self.budget_share < 0 or self.max_epochs < 1:
            raise ValueError(
                "A mix needs a budget that is not negative and at least one epoch"
            )


def assign_cyclic_weights(
    docs: DataFrame, weight_cycle: Sequence[float], source_col: str = "source"
) -> DataFrame:
    """Return ``(source, weight)`` rows, assigned round-robin in code point order, nulls last."""
    sources = docs.select(named(source_col).alias("source")).distinct()
    indexed_sources = with_prefix_sums(
        sources, F.lit(0), [F.asc_nulls_last("source")], place=F.lit(1)
    )
    weights = F.lit([float(weight) for weight in weight_cycle])
    return indexed_sources.select(
        "source", weights[F.col("place") % len(weight_cycle)].alias("weight")
    )


def allocate_word_budget(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many words each row contributes to the mix.

    Returns the id, ``size``, ``source_size``, the source's ``target``, ``taken`` (words across all
    epochs) and ``source``. Within a source, ``taken`` sums to the rounded target.
    """
    sizes = _compute_document_sizes(docs, settings)
    with_cutoffs = join_lookup(
        sizes, _compute_epoch_cutoffs(sizes, weights, settings), ["pool"]
    )
    size = F.col("size")
    partial_epoch_words = (
        F.when(F.col("key") < F.col("cut_key"), size)
        .when(F.col("key") == F.col("cut_key"), _prorate_at_cutoff(size))
        .otherwise(0)
    )
    return with_cutoffs.select(
        F.col("key.id").alias(settings.id_col),
        "size",
        "source_size",
        "target",
        (F.col("epochs") * size + partial_epoch_words).alias("taken"),
        "pool.source",
    )


def mix_documents(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return one row per document for each zero-based ``epoch`` it contributes words to.

    The document at a source's cutoff is truncated to the remaining word budget. All other columns
    pass through, except that an existing ``epoch`` column is overwritten.
    """
    cutoffs = _compute_epoch_cutoffs(
        _compute_document_sizes(docs, settings), weights, settings
    )
    packed_docs = pack_columns(
        docs, text=sanitize_text(settings.text_col), **_build_ordering_columns(settings)
    )
    n_copies = F.col("epochs") + F.when(F.col("key") <= F.col("cut_key"), 1).otherwise(
        0
    )
    exploded_docs = (
        join_lookup(packed_docs, cutoffs, ["pool"])
        .filter((n_copies > 0) & F.col("text").rlike(WORD_PATTERN))
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), n_copies.cast("int") - 1)))
    )
    is_at_cutoff = (F.col("epoch") == F.col("epochs")) & F.col("key").eqNullSafe(
        F.col("cut_key")
    )
    n_words = _prorate_at_cutoff(F.size(split_words(F.col("text")))).cast("int")
    truncated_text = F.array_join(
        F.slice(F.split("text", _WORD_END_PATTERN), 1, n_words), ""
    )
    return unpack_columns(
        exploded_docs.filter(F.when(is_at_cutoff, n_words > 0).otherwise(True)),
        **{
            settings.text_col: F.when(is_at_cutoff, truncated_text).otherwise(
                F.col("text")
            )
        },
        epoch=F.col("epoch"),
    )


def _build_ordering_columns(settings: MixSettings) -> dict[str, Column]:
    """Build the source key and sort key, wrapped in structs for null-safe joins and comparisons."""
    doc_id = named(settings.id_col)
    id_hash = F.xxhash64(F.lit(settings.seed), doc_id)
    return {
        "pool": F.struct(named(settings.source_col).alias("source")),
        "key": F.struct(id_hash.alias("random"), doc_id.alias("id")),
    }


def _compute_document_sizes(docs: DataFrame, settings: MixSettings) -> DataFrame:
    size = F.size(split_words(sanitize_text(settings.text_col))).cast("bigint")
    return working_table(
        pack_columns(docs, size=size, **_build_ordering_columns(settings)).drop("row"),
        "sizes",
    )


def _compute_epoch_cutoffs(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Compute each source's full ``epochs`` and the cutoff of its partial epoch, if any."""
    budget = F.round("target").cast("bigint")
    divisor = F.greatest("source_size", F.lit(1))
    budgets = _compute_source_targets(sizes, weights, settings).withColumns(
        {"epochs": F.call_function("div", budget, divisor), "rest": budget % divisor}
    )
    sizes_by_key = sizes.groupBy("pool", "key").agg(F.sum("size").alias("size"))
    running_totals = with_prefix_sums(
        sizes_by_key, F.col("pool"), [F.col("key")], before=F.col("size")
    )
    cutoff_rows = (
        join_lookup(running_totals, budgets, ["pool"], origin=sizes)
        .select(
            "pool",
            F.col("key").alias("cut_key"),
            F.col("size").alias("cut_size"),
            (F.col("rest") - F.col("before")).alias("cut_words"),
        )
        .filter(F.col("cut_words").between(1, F.col("cut_size")))
    )
    return working_table(budgets.join(cutoff_rows, "pool", "left"), "cuts")


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Allocate the budget by weight, redistributing any excess over a source's cap (water-filling).

    Sources reach their caps in order of cap / weight. For each source, assuming all earlier ones
    are capped gives a candidate number of words per unit weight; the actual rate is the maximum.
    """
    source_weights = (
        weights.filter(F.col("weight") > 0)
        .groupBy(F.struct("source").alias("pool"))
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = working_table(
        sizes.groupBy("pool")
        .agg(F.sum("size").alias("source_size"))
        .join(source_weights, "pool", "left"),
        "sources",
    )
    weight = F.col("weight")
    word_cap = F.col("source_size") * settings.max_epochs
    total_words, total_weight = sources.agg(F.sum("source_size"), F.sum(weight)).first()
    running_totals = with_prefix_sums(
        sources.filter(weight > 0),
        F.lit(0),
        [word_cap / weight],
        full=word_cap,
        used=weight,
    )
    remaining_words = (total_words or 0) * settings.budget_share - F.col("full")
    remaining_weight = F.greatest(F.lit(total_weight) - F.col("used"), weight)
    words_per_weight = (
        running_totals.agg(F.max(remaining_words / remaining_weight)).first()[0] or 0.0
    )
    target = F.least(word_cap.cast("double"), F.zeroifnull(weight) * words_per_weight)
    return sources.select("pool", "source_size", target.alias("target"))


def _prorate_at_cutoff(size: Column) -> Column:
    product = size.cast("decimal(19,0)") * F.col("cut_words")
    return F.call_function("div", product, F.col("cut_size"))
