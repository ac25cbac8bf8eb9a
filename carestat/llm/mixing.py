"""Mixing a training set to target weights over a tree of domains, languages and sources.

Weights are given for the children of each node. A budget of tokens flows from the root to the
leaves in proportion to them. A leaf can supply its tokens only so many times; what it lacks goes
to its siblings first, and only what a whole subtree lacks goes to the subtree's siblings.

A leaf then takes documents in a seeded order until its budget is used. If the budget is larger
than the leaf, it takes all documents in one or more whole epochs and a part of the next, each in
an order of its own. Where a leaf stops is one number, so documents are chosen by a filter and
their texts are never shuffled.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carestat.llm.tables import stored

TREE = ("domain", "lang", "source")
#: A document is used at most this often.
EPOCHS = 2
SEED = 17
#: Documents of a leaf are cut into groups of about this many before their tokens are summed in order.
GROUP = 5_000
#: Target weights of the form domains; languages and sources weigh the same unless given.
DOMAIN_WEIGHTS = {"domain": {"note": 1.0, "article": 4.0, "book": 3.0}}
#: Tokens to select, as a part of those there are.
BUDGET = 0.8


def count_tokens(text: Column) -> Column:
    """Words of a text; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^ \t\n\x0B\f\r]+")), F.lit(0)).cast("long")


def form(tokens: Column) -> Column:
    """A document's domain by length: note, article or book."""
    return F.when(tokens < 100, "note").when(tokens < 2000, "article").otherwise("book")


def shared_out(children: DataFrame, parent: list[str]) -> DataFrame:
    """Shares the ``budget`` of each parent among its children by ``weight``, up to their ``capacity``.

    Children that cannot take their part are filled; the others share the rest by weight. Sorted
    by capacity per weight, the filled ones come first, so running sums find where they end.
    """
    siblings = Window.partitionBy(*(parent or [F.lit(0)]))
    order = siblings.orderBy(F.col("capacity") / F.col("weight"), F.xxhash64(*children.columns))
    before = F.coalesce(F.sum("capacity").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    weights = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    nodes = children.withColumn("level", (F.col("budget") - before) / weights)
    nodes = nodes.withColumn("full", F.col("capacity") <= F.col("level") * F.col("weight"))
    # The level is highest at the first child that isn't filled, and holds for all that follow.
    common = F.max(F.when(~F.col("full"), F.col("level"))).over(siblings)
    given = F.when(F.col("full"), F.col("capacity")).otherwise(common * F.col("weight"))
    return nodes.withColumn("budget", given).drop("level", "full")


def leaf_budgets(leaves: DataFrame, weights: Mapping[str, Mapping[str, float]], total: float, tree: tuple[str, ...] = TREE) -> DataFrame:
    """Adds the ``budget`` of each leaf (a row with the ``tree`` columns and ``capacity`` in tokens).

    ``weights`` maps a tree column to weights by value. Other values weigh 1; weights must be above 0.
    """
    nodes = None
    for depth, column in enumerate(tree):
        weight = F.lit(1.0)
        for value, given in weights.get(column, {}).items():
            weight = F.when(F.col(column) == value, float(given)).otherwise(weight)
        children = leaves.groupBy(*tree[: depth + 1]).agg(F.sum("capacity").alias("capacity")).withColumn("weight", weight)
        if nodes is None:
            children = children.withColumn("budget", F.lit(float(total)))
        else:
            above = nodes.select(*[F.col(name).alias(f"above_{name}") for name in tree[:depth]], "budget")
            children = children.join(above, [F.col(name).eqNullSafe(F.col(f"above_{name}")) for name in tree[:depth]])
            children = children.drop(*[f"above_{name}" for name in tree[:depth]])
        nodes = shared_out(children, list(tree[:depth]))
    return nodes.drop("weight")


def _stops(counted: DataFrame, leaves: DataFrame, seed: int) -> DataFrame:
    """Where each leaf stops: it takes places below ``stop`` in the epoch after its ``whole`` ones.

    The tokens of a leaf are summed by groups of places first. Only the group in which the budget
    runs out is summed row by row, so no task sorts a whole leaf.
    """
    placed = _with_leaves(counted, leaves).withColumn("place", _place(seed, F.col("whole") + 1, F.col("hash")))
    placed = placed.withColumn("group", F.floor(F.col("place") * F.ceil(F.col("n") / GROUP)))
    sums = placed.groupBy("leaf", "left", "group").agg(F.sum("n_tokens").alias("tokens"))
    running = F.sum("tokens").over(Window.partitionBy("leaf").orderBy("group"))
    last = sums.withColumn("so_far", running).where("so_far > left").groupBy("leaf").agg(
        F.min(F.struct("group", (F.col("so_far") - F.col("tokens")).alias("before"))).alias("last")
    )
    rows = placed.join(last.select("leaf", "last.*"), ["leaf", "group"])
    # Rows at the same place are summed together.
    running = F.col("before") + F.sum("n_tokens").over(Window.partitionBy("leaf").orderBy("place"))
    return rows.withColumn("so_far", running).where("so_far > left").groupBy("leaf").agg(F.min("place").alias("stop"))


def _place(seed: int, epoch: Column, text_hash: Column) -> Column:
    """A place from 0 to 1 in the order of an epoch."""
    return F.pmod(F.xxhash64(F.lit(seed), epoch.cast("long"), "doc_id", text_hash), F.lit(1 << 52)) / float(1 << 52)


def _with_leaves(docs: DataFrame, leaves: DataFrame) -> DataFrame:
    """Adds the columns of the leaf of each document."""
    own = leaves.select(*[F.col(name).alias(f"leaf_{name}") for name in TREE], *[name for name in leaves.columns if name not in TREE])
    joined = docs.join(own, [F.col(name).eqNullSafe(F.col(f"leaf_{name}")) for name in TREE])
    return joined.drop(*[f"leaf_{name}" for name in TREE])


def mix(
    docs: DataFrame,
    weights: Mapping[str, Mapping[str, float]] = DOMAIN_WEIGHTS,
    budget: float = BUDGET,
    epochs: int = EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Selects documents so that their tokens follow the target ``weights``.

    ``docs`` has ``doc_id``, ``text``, ``lang`` and ``source``, and may have ``domain``; without it, the
    domain is the class of the text's length. Returns the columns of ``docs``, once for each epoch in
    which a document is taken, with ``domain``, and ``n_tokens`` and ``epoch`` (from 1), which replace
    columns of these names. ``budget`` is a part of all tokens. A leaf never goes over its budget:
    it stops before the first document that would. Rows alike in id and text are taken or left
    together. Texts without words are never taken. A null language or source is a leaf of its own.
    """
    docs = docs.withColumn("n_tokens", count_tokens(F.col("text")))
    if "domain" not in docs.columns:
        docs = docs.withColumn("domain", form(F.col("n_tokens")))
    docs, columns = docs.where("n_tokens > 0"), [name for name in docs.columns if name != "epoch"]
    counted = docs.select(*TREE, "n_tokens", "doc_id", F.xxhash64("text").alias("hash")).checkpoint()
    leaves = counted.groupBy(*TREE).agg(F.sum("n_tokens").alias("tokens"), F.count("*").alias("n"))
    leaves = stored(leaves.withColumn("capacity", F.col("tokens") * float(epochs)), "leaves")
    total = (leaves.agg(F.sum("tokens")).first()[0] or 0) * budget

    budgets = leaf_budgets(leaves, weights, total).select(*TREE, "budget")
    whole = F.least(F.floor(F.col("budget") / F.col("tokens") + 1e-9), F.lit(epochs))
    leaves = _with_leaves(leaves, budgets).withColumn("whole", whole).withColumn("leaf", F.xxhash64(*[F.struct(F.col(name).isNull(), name) for name in TREE]))
    left = F.when(F.col("whole") < epochs, F.greatest(F.col("budget") - F.col("whole") * F.col("tokens"), F.lit(0.0))).otherwise(0.0)
    leaves = stored(leaves.select(*TREE, "leaf", "n", "whole", left.alias("left")), "leaf-budgets")
    leaves = leaves.join(_stops(counted, leaves, seed), "leaf", "left")
    leaves = stored(leaves.select(*TREE, "whole", F.coalesce("stop", F.lit(0.0)).alias("stop")), "leaf-stops")

    taken = F.col("whole") + (_place(seed, F.col("whole") + 1, F.xxhash64("text")) < F.col("stop")).cast("long")
    mixed = _with_leaves(docs.select(*columns), leaves).withColumn("taken", taken).where("taken > 0")
    return mixed.select(*columns, F.explode(F.sequence(F.lit(1), F.col("taken").cast("int"))).alias("epoch"))


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixes all ``documents`` to the default weights."""
    mixed = mix(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return mixed.select("doc_id", *TREE, "epoch", "n_tokens")
