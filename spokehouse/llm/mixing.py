"""Mixing sources to target weights, with built-in functions only.

Each source's documents are put in the order of a hash of their ids. The mix reads that order again
and again until the source's budget of words is spent, and stops in mid-document if need be. Only
ids and word counts are sorted; the texts are never shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_join,
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    posexplode,
    row_number,
    split,
    struct,
    try_divide,
    when,
    xxhash64,
)

from spokehouse.llm.columns import WHITE_SPACE, pack_rows, unpack_rows, word_count
from spokehouse.llm.prefix_sums import HashOrderedPrefixSum
from spokehouse.operators.lookup import Lookup
from spokehouse.sources.scratch import materialize


def cyclic_weights(documents: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """A ``weight`` for each ``source``: the cycle, repeated over them by code point, null last."""
    place = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    weight = lit([float(value) for value in cycle])[place % len(cycle)]
    return documents.select("source").distinct().withColumn("weight", weight)


def source_targets(
    sizes: DataFrame, weights: DataFrame, total_share: float, max_epochs: int
) -> DataFrame:
    """Each ``source`` with its ``source_size`` and the ``target`` that the weights give it.

    The sources share ``total_share`` times all sizes. No target exceeds ``max_epochs`` times its
    source's size; the excess is shared again by weight. Sources reach their limit in the order of
    limit per weight, so the outcome has a closed form: suppose that the first k are full, divide
    the rest by the remaining weight, and take the highest such level over all k. The windows see
    one row per source.
    """
    sources = (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .unionByName(weights.select("source", "weight"), allowMissingColumns=True)
        .groupBy("source")
        .agg(
            F.sum("source_size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("source_size").isNotNull())
    )
    limit = col("source_size") * max_epochs
    weight = col("weight")
    filling = Window.orderBy(try_divide(limit, weight).asc_nulls_last(), "source")
    earlier = filling.rowsBetween(Window.unboundedPreceding, -1)
    every = filling.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)

    def without_earlier(total: Column, part: Column) -> Column:
        return total - coalesce(F.sum(part).over(earlier), lit(0))

    words_left = without_earlier(
        F.sum("source_size").over(every) * float(total_share), limit
    )
    weight_left = without_earlier(F.sum(weight).over(every), weight)
    level_from_here = when(weight > 0, try_divide(words_left, weight_left))
    levelled = sources.withColumn("level", level_from_here)
    level = coalesce(F.max("level").over(every), lit(0.0))
    return levelled.select(
        "source", "source_size", least(limit, level * weight).alias("target")
    )


def _order_key(seed: int) -> Column:
    return xxhash64(lit(seed), "doc_id")


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Decide how much of each document the mix takes; see :func:`source_targets` for the budgets.

    ``weights`` holds ``source`` and ``weight``. ``size`` counts a document's tokens, by default its
    words. There is one row per input row: ``doc_id``, ``size``, ``source_size``, ``target``,
    ``taken`` (repeats counted), ``source``, ``epochs`` (whole passes over the source), ``offset``
    (the tokens before it in the source's order) and ``cut`` (where the last, partial pass ends).
    A source's ``taken`` adds up to exactly its target, rounded to a whole number.

    A null source is a source like any other, and one without a positive weight gets nothing. A null
    text has size 0. Rows that share an id, or have none, follow each other in order of size.
    """
    size = word_count("text") if size is None else coalesce(size, lit(0)).cast("long")
    sizes = materialize(documents.select("doc_id", "source", size.alias("size")))
    targets = materialize(source_targets(sizes, weights, total_share, max_epochs))

    keyed = sizes.withColumns(
        {"group": col("source"), "key": _order_key(seed), "weight": col("size")}
    )
    ordered = HashOrderedPrefixSum(keyed).with_offsets(keyed, ties=["doc_id", "size"])
    budget = F.round("target").cast("long")
    pass_size = greatest("source_size", lit(1))
    planned = (
        Lookup(targets, ["source"], match_nulls=True)
        .join(ordered, "inner", skew_from=sizes)
        .withColumn("epochs", call_function("div", budget, pass_size))
        .withColumn("cut", budget % pass_size)
    )
    in_last_pass = greatest(lit(0), least("size", col("cut") - col("offset")))
    taken = (col("epochs") * col("size") + in_last_pass).alias("taken")
    return planned.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        taken,
        "source",
        "epochs",
        "offset",
        "cut",
    )


def _cut_points(plan: DataFrame, seed: int) -> DataFrame:
    """For each source with words, the document in which its last pass ends, and after how many."""
    start = col("start")
    size = col("size")
    cut = col("cut")
    return (
        plan.groupBy("source", "epochs", "cut", "doc_id", "size")
        .agg(F.min("offset").alias("start"), count("*").alias("repeats"))
        .filter((start <= cut) & (cut < start + size * col("repeats")))
        .select(
            "source",
            "epochs",
            struct(_order_key(seed).alias("key"), "doc_id", "size").alias("last"),
            call_function("div", cut - start, col("repeats")).alias("last_words"),
        )
    )


def mix_documents(
    documents: DataFrame,
    weights: DataFrame,
    *,
    total_share: float = 1.0,
    max_epochs: int = 1,
    seed: int = 0,
    epoch_column: str | None = "epoch",
) -> DataFrame:
    """The mix that :func:`plan_mix` describes: each row once per pass that reaches it.

    The rows keep their columns; ``epoch_column`` counts the passes from 0. In each source, the text
    in which the budget runs out is cut after its last word within the budget. If several rows share
    that document's id and size, they share those words equally, rounded down. Documents without
    words add nothing to a budget and are left out.
    """
    plan = plan_mix(
        documents, weights, total_share=total_share, max_epochs=max_epochs, seed=seed
    )
    cut_points = Lookup(
        materialize(_cut_points(plan, seed)), ["source"], match_nulls=True
    )

    place = struct(
        _order_key(seed).alias("key"), "doc_id", word_count("text").alias("size")
    )
    rows = cut_points.join(
        pack_rows(documents, col("source"), place.alias("place")), "inner"
    )
    size = col("place.size")
    last_pass = (
        when(col("place") < col("last"), size)
        .when(col("place") == col("last"), col("last_words"))
        .otherwise(0)
    )
    passes = array_append(array_repeat(size, col("epochs").cast("int")), last_pass)
    copies = rows.select("row", "place", posexplode(passes).alias("epoch", "words"))

    words = split("row.text", f"(?<=[^{WHITE_SPACE}])(?=[{WHITE_SPACE}])")
    shortened = array_join(F.slice(words, 1, col("words").cast("int")), "")
    text = when(col("words") < size, shortened).otherwise(col("row.text"))
    added = {epoch_column: col("epoch")} if epoch_column else {}
    return unpack_rows(copies.filter(col("words") > 0), text=text, **added)
