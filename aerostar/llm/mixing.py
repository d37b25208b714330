"""Mix sources to target weights by budgeting a tree.

The levels of the tree are columns such as domain, language and source. A
token budget flows from the root to the leaves by weight. A branch that cannot
use its share, even when its documents are repeated as often as allowed,
leaves the rest to its siblings; only what all of them cannot use goes back to
the level above. Each leaf then takes documents in a seeded random order,
epoch after epoch, up to its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerostar.llm.lineage import cut

MAX_EPOCHS = 4
SLOT_BITS = 12
# Budgets of so many leaves may be sent to every executor; more are joined by leaf.
BROADCAST_LEAVES = 200_000


def tokens(text: Column) -> Column:
    """White-space characters plus one: a measure of length that needs no vocabulary. Empty and NULL texts have 0."""
    spaced = F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\t"), F.lit(" "))
    count = F.length(spaced) - F.length(F.replace(spaced, F.lit(" "), F.lit(""))) + 1
    return F.when(F.length(text) > 0, count).otherwise(0).cast("long")


def siblings(leaves: DataFrame, levels: list[str], weights: dict[str, float], keep_all: bool) -> DataFrame:
    """The nodes of the last of ``levels``: supply, and their weights among their siblings, which sum to 1.

    Values that ``weights`` does not list share what the listed ones leave of 1, by their supply.
    With ``keep_all`` they get at least their part of the supply, even if the listed ones leave nothing.
    """
    *above, level = levels
    family = Window.partitionBy(*above)
    listed = F.lit(None).cast("double")
    if weights:
        pairs = [F.lit(x) for value, weight in weights.items() for x in (value, float(weight))]
        listed = F.try_element_at(F.create_map(*pairs), F.col(level))
    nodes = leaves.groupBy(*levels).agg(F.sum("supply").alias("supply")).withColumn("listed", listed)
    others = F.sum(F.when(F.col("listed").isNull(), F.col("supply"))).over(family)
    least = others / F.greatest(F.sum("supply").over(family), F.lit(1)) if keep_all else F.lit(0.0)
    left = F.greatest(1 - F.coalesce(F.sum("listed").over(family), F.lit(0.0)), least)
    nodes = nodes.withColumn("weight", F.coalesce("listed", left * F.col("supply") / F.greatest(others, F.lit(1)), F.lit(0.0)))
    return nodes.withColumn("weight", F.col("weight") / F.greatest(F.sum("weight").over(family), F.lit(1e-300))).drop("listed")


def pour(nodes: DataFrame, above: list[str], max_epochs: float) -> DataFrame:
    """Split each parent's ``budget`` among its nodes by weight, none getting more than it can use.

    All siblings fill up to one level per unit of weight. Those that run full
    below that level leave the rest to the others.
    """
    family = Window.partitionBy(*above)
    order = family.orderBy("full_at", "weight", "room")
    nodes = (nodes.withColumn("room", F.col("supply") * float(max_epochs))
             .withColumn("full_at", F.col("room") / F.greatest("weight", F.lit(1e-300)))
             .withColumn("upto", F.sum("room").over(order) + F.col("full_at") * (F.sum("weight").over(family) - F.sum("weight").over(order)))
             .withColumn("full", F.col("upto") <= F.col("budget") * (1 + 1e-12)))
    rest = F.col("budget") - F.coalesce(F.sum(F.when(F.col("full"), F.col("room"))).over(family), F.lit(0.0))
    thirsty = F.sum(F.when(~F.col("full"), F.col("weight"))).over(family)
    return nodes.withColumn("budget", F.when(F.col("full"), F.col("room")).otherwise(rest * F.col("weight") / F.greatest(thirsty, F.lit(1e-300))))


def budgets(leaves: DataFrame, levels: list[str], weights: list[dict[str, float]], budget: float | None, max_epochs: int) -> DataFrame:
    """Each leaf (levels, supply) with its ``budget`` of tokens.

    Without a ``budget`` the least one is taken that uses every document at
    least once, with as many epochs as that needs. Only values whose weight is
    given as 0 are left out then.
    """
    tiers = [cut(siblings(leaves, levels[:d + 1], weights[d], budget is None)) for d in range(len(levels))]
    if budget is None:
        share = tiers[0].select(levels[0], F.col("weight").alias("share"), "supply")
        for d in range(1, len(levels)):
            share = tiers[d].join(share.drop("supply"), levels[:d]).withColumn("share", F.col("share") * F.col("weight")).drop("weight")
        budget = share.where("share > 0").agg(F.max(F.col("supply") / F.col("share"))).first()[0] or 0.0
        max_epochs = 2**31
    nodes = pour(tiers[0].withColumn("budget", F.lit(float(budget))), [], max_epochs)
    for d in range(1, len(levels)):
        nodes = pour(tiers[d].join(nodes.select(*levels[:d], "budget"), levels[:d]), levels[:d], max_epochs)
    return nodes.select(*levels, "supply", "budget")


def mix(docs: DataFrame, levels: dict[str, str], weights: dict[str, dict[str, float]], budget: float | None = None,
        max_epochs: int = MAX_EPOCHS, seed: int = 0, id_column: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` repeated and thinned out to the target weights, with ``epoch`` from 0.

    ``levels`` names the tree's levels from the root down and gives the SQL
    expression that finds each in a row; NULL counts as an empty name. ``weights`` holds, by level,
    the weight of each value among its siblings. A document appears once in
    each epoch that its leaf completes, and in the last, partial one if it lies
    within the prefix that fits the budget. Which documents those are depends
    on ``seed`` and the ids alone. A leaf without any words is taken once.

    The order within a leaf is cut into slots, so that a running total never
    needs a whole leaf in one task: totals by slot find the slot in which the
    budget ends, and only that slot's documents are put in order.
    """
    names = [f"_{name}" for name in levels]
    leaf = [F.coalesce(F.expr(e).cast("string"), F.lit("")).alias(n) for n, e in zip(names, levels.values())]
    place = F.xxhash64(F.lit(seed), id_column)
    slot, order = F.shiftrightunsigned(place, 64 - SLOT_BITS).alias("_slot"), F.shiftleft(place, SLOT_BITS).alias("_order")
    slots = cut(docs.select(*leaf, slot, tokens(F.col(text)).alias("size")).groupBy(*names, "_slot").agg(F.sum("size").alias("size")))
    leaves = slots.groupBy(*names).agg(F.sum("size").alias("supply"))
    plan = cut(budgets(leaves, names, [weights.get(n, {}) for n in levels], budget, max_epochs)
               .withColumn("epochs", F.when(F.col("supply") == 0, 1).otherwise(
                   F.floor(F.col("budget") / F.greatest("supply", F.lit(1)) + 1e-9)).cast("int"))
               .withColumn("rest", F.greatest(F.col("budget") - F.col("epochs") * F.col("supply"), F.lit(0.0))))
    small = (lambda df: F.broadcast(df)) if plan.count() <= BROADCAST_LEAVES else (lambda df: df)

    before = F.sum("size").over(Window.partitionBy(*names).orderBy("_slot")) - F.col("size")
    last_slots = cut(slots.withColumn("before", before).join(plan.select(*names, "rest"), names)
                     .where("before <= rest and rest < before + size").drop("size"))
    inside = (docs.select(*leaf, slot, order, F.col(text).alias("_text")).join(small(last_slots), [*names, "_slot"])
              .groupBy(*names, "before", "rest", "_order").agg(F.sum(tokens(F.col("_text"))).alias("size")))
    upto = F.col("before") + F.sum("size").over(Window.partitionBy(*names).orderBy("_order"))
    last = (inside.withColumn("upto", upto).where("upto <= rest").groupBy(*names).agg(F.max("_order").alias("_last_order")))
    plan = cut(plan.join(last_slots.select(*names, F.col("_slot").alias("_last_slot")), names, "left").join(last, names, "left")
               .select(*names, F.col("epochs").alias("_epochs"), "_last_slot", "_last_order"))

    prefix = (F.col("_slot") < F.col("_last_slot")) | ((F.col("_slot") == F.col("_last_slot")) & (F.col("_order") <= F.col("_last_order")))
    times = F.col("_epochs") + F.coalesce(prefix, F.lit(False)).cast("int")
    return (docs.select("*", *leaf, slot, order).join(small(plan), names).withColumn("_times", times).where("_times > 0")
            .select(*docs.columns, F.explode(F.sequence(F.lit(0), F.col("_times") - 1)).alias("epoch")))
