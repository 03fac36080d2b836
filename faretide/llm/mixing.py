"""Mix data sources to target weights using hierarchical token budget allocation.

Each level of the hierarchy is a column, such as domain, language or source. A node splits its
budget among its children in proportion to their weights. A child that cannot fill its allocation
within the epoch limit is capped at its capacity, and the shortfall is redistributed to its
siblings. The shortfall propagates up to the parent's siblings only when all children are exhausted.

Each leaf is sampled in epochs, with a seeded shuffle per epoch, and truncated at its budget.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    isnotnull,
    least,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from faretide.llm.documents import join_by_id, deduplicate_by_id, text_or_empty
from faretide.llm.prefix_sums import with_prefix_sums
from faretide.operators.running import with_running
from faretide.scratch import materialize, stores_result


@dataclass(frozen=True)
class MixtureLevel:
    """A named level of the mixture hierarchy, with each value's weight relative to its siblings.

    Null and unlisted values get the `default` weight. `value` is an optional expression that
    derives the level from other columns; it defaults to the column called `name`.
    """

    name: str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0
    value: Column | None = None

    def __post_init__(self) -> None:
        if not all(
            0 <= weight < math.inf for weight in [*self.weights.values(), self.default]
        ):
            raise ValueError(
                f"the weights of {self.name} must be finite and not negative"
            )

    def column(self) -> Column:
        return (col(self.name) if self.value is None else self.value).cast("string")

    def weight_of(self, value: Column) -> Column:
        cases = [
            when(value == name, float(weight)) for name, weight in self.weights.items()
        ]
        return coalesce(*cases, lit(float(self.default)))


def word_count() -> Column:
    """Count whitespace-separated words, the default estimate of a document's token count."""
    return regexp_count(text_or_empty(), lit(r"\S+"))


@stores_result
def mix_sources(
    docs: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int | None = None,
    corpus_share: float = 1.0,
    max_epochs: float = 1.0,
    seed: int = 0,
    tokens: Column | None = None,
) -> DataFrame:
    """Sample `total_tokens` tokens, defaulting to `corpus_share` times the corpus token count.

    Returns one row per sampled document and epoch: `doc_id`, its value at each level, `epoch`
    (zero-based), `n_tokens` and `n_taken`. `n_taken` is less than `n_tokens` only for a leaf's last
    document, so that it sums to exactly the leaf's budget. Sort by `epoch` and `shuffle_key` to get
    the read order. If the budget exceeds the corpus capacity, the full capacity is sampled.

    Documents with a null id or no tokens are excluded, and rows are deduplicated by id. Null values
    at a level form their own node. The sample is deterministic for the same rows and `seed`,
    regardless of row order or partitioning.
    """
    token_count = (word_count() if tokens is None else tokens).cast("long")
    path = array(*[level.column() for level in levels])
    doc_sizes = deduplicate_by_id(docs).select(
        col("doc_id").cast("long"), path.alias("path"), token_count.alias("n_tokens")
    )
    doc_sizes = materialize(doc_sizes).filter(
        isnotnull("doc_id") & (col("n_tokens") > 0)
    )
    leaves = materialize(
        doc_sizes.groupBy("path").agg(F.sum("n_tokens").alias("available"))
    )
    if total_tokens is None:
        total_tokens = round(
            corpus_share * (leaves.agg(F.sum("available")).first()[0] or 0)
        )

    def shuffle_key(epoch_col: str) -> Column:
        return xxhash64(lit(seed), col(epoch_col).cast("int"), "doc_id")

    budgets = plan_budgets(leaves, levels, total_tokens, max_epochs)
    epoch_plan = doc_sizes.join(budgets, "path").selectExpr(
        *doc_sizes.columns,
        "budget div available AS whole_epochs",
        "budget % available AS rest",
    )
    sort_keys = ["path", shuffle_key("whole_epochs"), "doc_id"]
    doc_offsets = materialize(
        with_prefix_sums(materialize(epoch_plan), sort_keys, {"start": col("n_tokens")})
    )
    leaf_offsets = doc_offsets.groupBy("path").agg(F.min("start").alias("leaf_start"))

    remaining = col("rest") - (col("start") - col("leaf_start"))
    n_epochs = col("whole_epochs") + (remaining > 0).cast("int")
    n_taken = when(col("epoch") == col("whole_epochs"), least("n_tokens", remaining))
    return (
        doc_offsets.join(materialize(leaf_offsets), "path")
        .filter(n_epochs > 0)
        .withColumn("epoch", explode(sequence(lit(0), (n_epochs - 1).cast("int"))))
        .select(
            "doc_id",
            *[
                col("path")[depth].alias(level.name)
                for depth, level in enumerate(levels)
            ],
            "epoch",
            shuffle_key("epoch").alias("shuffle_key"),
            "n_tokens",
            n_taken.otherwise(col("n_tokens")).alias("n_taken"),
        )
    )


def sample_mixed_documents(
    docs: DataFrame, levels: Sequence[MixtureLevel], **options
) -> DataFrame:
    """Return the documents sampled by `mix_sources`, one row per occurrence, with all columns.

    Documents are not truncated, so a leaf can exceed its budget by part of its last document.
    """
    docs = deduplicate_by_id(docs)
    sampled_ids = mix_sources(docs, levels, **options).select("doc_id")
    return join_by_id(docs, sampled_ids, "inner")


@stores_result
def plan_budgets(
    leaves: DataFrame,
    levels: Sequence[MixtureLevel],
    total_tokens: int,
    max_epochs: float = 1.0,
) -> DataFrame:
    """Add a `budget`, rounded to whole tokens, to leaves with `path` and `available` columns."""
    if not levels or total_tokens < 0 or max_epochs <= 0:
        raise ValueError(
            "mixing needs a level, a budget that is not negative and some epochs"
        )
    nodes = leaves.select(
        "path", floor(col("available") * max_epochs).alias("capacity")
    )
    tiers = []
    for depth, level in reversed(list(enumerate(levels))):
        tier = nodes.withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": level.weight_of(col("path")[depth]),
            }
        ).filter(col("weight") > 0)
        tiers.append(tier)
        nodes = tier.groupBy(col("parent").alias("path")).agg(
            F.sum("capacity").alias("capacity")
        )

    budgets = nodes.select("path", lit(float(total_tokens)).alias("budget"))
    for tier in reversed(tiers):
        budgets = _allocate_sibling_budgets(
            tier.join(budgets.toDF("parent", "offer"), "parent")
        )
    rounded_budget = zeroifnull(F.round("budget")).cast("long")
    return leaves.join(budgets, "path", "left").withColumn("budget", rounded_budget)


def _allocate_sibling_budgets(children: DataFrame) -> DataFrame:
    """Split each parent's budget (`offer`) among its children by weighted water-filling.

    Each child gets `min(capacity, rate * weight)`, where `rate` exhausts the parent's budget.
    Children saturate in order of capacity / weight. Each child yields a candidate rate by assuming
    that only the preceding children are saturated. No candidate exceeds the true rate and one
    equals it, so the maximum is used.
    """
    sort_key = struct(col("capacity") / col("weight"), "path")
    ranked = with_running(children, ["parent"], sort_key, sums=["capacity", "weight"])
    remaining_budget = col("offer") - (col("cum_capacity") - col("capacity"))
    following_weight = greatest(col("total_weight") - col("cum_weight"), lit(0))
    unsaturated_weight = following_weight + col("weight")
    rates = ranked.groupBy("parent").agg(
        F.max(remaining_budget / unsaturated_weight).alias("rate")
    )
    allocation = least("capacity", col("rate") * col("weight"))
    return ranked.join(rates, "parent").select("path", allocation.alias("budget"))
