"""A Merkle manifest of a dataset: every row gets a proof that leads from its digest to one root.

Rows are the leaves of one tree per group (a source, say), in the order of their keys, and the
groups' roots are the leaves of a tree of their own. A node is the digest of up to ``FAN_OUT``
neighbouring ones, so a row can be checked against the root with the few digests of its proof.

Where a row stands in its group is counted, not sorted: keys are merged into bitmaps, stored as their
64-bit words that aren't empty, with the number of keys before every word. The rank of a key is that
number and the bits set before its own. ``FAN_OUT ** HEIGHT`` neighbouring nodes then meet in one slot
array, which is reduced ``HEIGHT`` levels at once. No task sees more than a slot array or a block of
words, however large a group is.

Defined results: null groups form a group, first in order; null keys come first in their group; rows
that share a key follow each other by leaf, repeated ones included; an empty table gives an empty
result; other columns stay as they are.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.columns import small_side
from tessera.operators.dedup import with_column_once

FAN_OUT = 3
HEIGHT = 3
SLOTS = FAN_OUT**HEIGHT

BLOCK_BITS = 16
_BEFORE_ALL = -(1 << 62)
_PLACE = ("group", "block", "word")


def digest(*columns: str) -> Column:
    """SHA-256 (lower-case hex) of the columns, each written as its UTF-8 length, a colon and its text; null is a dash."""
    texts = [F.col(name).cast("string") for name in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def numbered(rows: DataFrame, order: Sequence[str], name: str) -> DataFrame:
    """Number all rows 0, 1, ... in order, sorted in ranges; only the ranges' sizes reach the driver."""
    spread = rows.orderBy(*order).withColumn("at", F.monotonically_increasing_id()).checkpoint()
    part = F.shiftright("at", 33)
    starts, total = [], 0
    for row in sorted(spread.groupBy(part.alias("part")).count().collect()):
        starts.append((row["part"], total))
        total += row["count"]
    table = rows.sparkSession.createDataFrame(starts, "part long, start long")
    within = F.col("at").bitwiseAND((1 << 33) - 1)
    return spread.join(F.broadcast(table), part == table["part"]).withColumn(name, F.col("start") + within).drop("at", "part", "start")


def _key_bitmaps(rows: DataFrame) -> DataFrame:
    """The words of each group's key bitmap, with how many rows of the group stand before them.

    A word also lists the slots whose key is on several rows, with how many rows more.
    """
    keys = rows.groupBy(*_PLACE, "slot").agg(F.count(F.lit(1)).alias("rows"))
    more = F.when(F.col("rows") > 1, F.struct("slot", (F.col("rows") - 1).alias("more")))
    words = keys.groupBy(*_PLACE).agg(
        F.bit_or(F.expr("shiftleft(1L, slot)")).alias("bits"), F.sum("rows").alias("rows"), F.collect_list(more).alias("repeats")
    )
    words = words.checkpoint()

    def before(*keys: str, order: str) -> Column:
        window = Window.partitionBy(*keys).orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("rows").over(window), F.lit(0))

    # one row per block, so that a group with a large share of all rows is no large window
    blocks = words.groupBy("group", "block").agg(F.sum("rows").alias("rows"))
    blocks = blocks.select("group", "block", before("group", order="block").alias("block_start"))
    words = words.withColumn("start", before("group", "block", order="word"))
    joined = words.join(blocks, ["group", "block"])
    return joined.select(*_PLACE, "bits", "repeats", (F.col("block_start") + F.col("start")).alias("start"))


def _among_equal_keys(rows: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Add ``nth``: the place of a row among those of its group that share its key."""
    repeated = bitmaps.where(F.size("repeats") > 0).select(*_PLACE, F.explode("repeats.slot").alias("slot"))
    if repeated.isEmpty():
        return rows.withColumn("nth", F.lit(0))
    place = [*_PLACE, "slot"]
    rows = rows.join(repeated.withColumn("shared", F.lit(True)), place, "left").checkpoint()
    shared = numbered(rows.where("shared"), [*place, "leaf"], "nth")
    first = shared.groupBy(*place).agg(F.min("nth").alias("first"))
    shared = shared.join(first, place).withColumn("nth", F.col("nth") - F.col("first"))
    alone = rows.where("shared IS NULL").withColumn("nth", F.lit(0))
    return alone.unionByName(shared.drop("first"))


def _with_ranks(rows: DataFrame) -> DataFrame:
    """Add ``rank``: how many rows of its group stand before a row. Columns row, group, key and leaf."""
    key = F.col("key")
    rows = rows.select(
        "row", "group", "leaf",
        F.coalesce(F.shiftright(key, BLOCK_BITS), F.lit(_BEFORE_ALL)).alias("block"),
        F.coalesce(F.shiftright(key, 6).bitwiseAND((1 << (BLOCK_BITS - 6)) - 1), F.lit(0)).alias("word"),
        F.coalesce(key.bitwiseAND(63), F.lit(0)).cast("int").alias("slot"),
    )
    bitmaps = _key_bitmaps(rows).checkpoint()
    rows = _among_equal_keys(rows, bitmaps).join(bitmaps, list(_PLACE))
    smaller = F.bit_count(F.expr("bits & ~shiftleft(-1L, slot)"))
    repeats = F.expr("aggregate(filter(repeats, r -> r.slot < slot), 0L, (sum, r) -> sum + r.more)")
    return rows.select("row", "group", "leaf", (F.col("start") + smaller + repeats + F.col("nth")).alias("rank"))


def _reduced(level: int) -> str:
    """SQL: the digests of every run of neighbours in the array ``level_<level - 1>``."""
    below, last = f"level_{level - 1}", f"CAST((size(level_{level - 1}) - 1) DIV {FAN_OUT} AS INT)"
    run = f"array_join(slice({below}, r * {FAN_OUT} + 1, {FAN_OUT}), '')"
    return f"IF(levels < {level}, {below}, transform(sequence(0, {last}), r -> sha2({run}, 256)))"


def _step(level: int) -> str:
    """SQL: the neighbours that a slot's node on a level is joined with: the digests left and right of it."""
    own, nodes = f"CAST(s.slot DIV {FAN_OUT**level} AS INT)", f"level_{level}"
    left = f"array_join(slice({nodes}, {own} - {own} % {FAN_OUT} + 1, {own} % {FAN_OUT}), '')"
    right = f"array_join(slice({nodes}, {own} + 2, {FAN_OUT - 1} - {own} % {FAN_OUT}), '')"
    return f"named_struct('left', {left}, 'right', {right})"


def _climb(nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Reduce up to HEIGHT levels. ``nodes`` has row, group, leaf, rank and size (the group's nodes).

    Returns the nodes with their proofs so far and the rank of the node above them, and the nodes above.
    """
    # dealt by slot array, since a group may hold most rows
    nodes = nodes.withColumn("above", F.floor(F.col("rank") / SLOTS)).repartition("group", "above")
    slots = nodes.groupBy("group", "size", "above").agg(
        F.array_sort(F.collect_list(F.struct((F.col("rank") % SLOTS).cast("int").alias("slot"), "leaf", "row"))).alias("slots")
    )
    levels = reduce(lambda n, k: n + (F.col("size") > FAN_OUT**k).cast("int"), range(HEIGHT), F.lit(0))
    slots = slots.withColumn("levels", levels).withColumn("level_0", F.col("slots.leaf"))
    for level in range(1, HEIGHT + 1):
        slots = with_column_once(slots, f"level_{level}", F.expr(_reduced(level)))
    steps = ", ".join(_step(level) for level in range(HEIGHT))
    proven = f"transform(slots, s -> named_struct('row', s.row, 'leaf', s.leaf, 'proof', slice(array({steps}), 1, levels)))"
    top = F.col(f"level_{HEIGHT}")[0]
    slots = slots.select("group", "size", "above", top.alias("top"), F.expr(proven).alias("proven")).checkpoint()
    above = slots.select(
        F.struct("above").alias("row"), "group", F.col("top").alias("leaf"), F.col("above").alias("rank"),
        F.ceil(F.col("size") / SLOTS).alias("size"),
    )
    return slots.select("group", "above", F.inline("proven")), above


def _proven(nodes: DataFrame) -> DataFrame:
    """Build the tree of every group. Returns row, group, leaf, proof and root per node."""
    largest = nodes.agg(F.max("size")).first()[0] or 0
    proven, above = _climb(nodes)
    if largest <= SLOTS:
        roots = above.select("group", F.col("leaf").alias("root"))
        return proven.drop("above").join(small_side(roots), "group")
    # groups that are done stay as they are: a single node takes no further level
    higher = _proven(above).select("group", F.col("row.above").alias("above"), F.col("proof").alias("rest"), "root")
    return proven.join(higher, ["group", "above"]).select(
        "row", "group", "leaf", F.concat("proof", "rest").alias("proof"), "root"
    )


def with_proofs(rows: DataFrame, key: str, group: str, leaf: str) -> DataFrame:
    """Append ``subroot`` (of the row's group), ``root`` (of all groups) and ``proof`` to every row.

    ``key`` is a whole number, ``leaf`` the digest to prove. The proof lists the neighbours on each level from the leaf to
    the root, left and right of the node they are joined with; `folded` follows it.
    """
    packed = rows.select(F.struct("*").alias("row"), F.struct(F.col(group).alias("name")).alias("group"), F.col(key).cast("long").alias("key"), F.col(leaf).alias("leaf"))
    ranked = _with_ranks(packed).checkpoint()
    sizes = ranked.groupBy("group").agg(F.count(F.lit(1)).alias("size"))
    leaves = _proven(ranked.join(small_side(sizes), "group")).checkpoint()

    subroots = leaves.groupBy("group").agg(F.first("root").alias("leaf"))
    subroots = numbered(subroots, ["group"], "rank")
    tops = subroots.select(F.struct("group").alias("row"), F.lit(0).alias("group"), "leaf", "rank", F.lit(subroots.count()).cast("long").alias("size"))
    tops = _proven(tops).select(F.col("row.group").alias("group"), F.col("proof").alias("rest"), F.col("root").alias("top"))
    return leaves.join(small_side(tops), "group").select(
        "row.*", F.col("root").alias("subroot"), F.col("top").alias("root"), F.concat("proof", "rest").alias("proof")
    )


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and a proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def siblings(proof: Column) -> Column:
    """All digests of a proof as one text, from the leaf to the root and from left to right."""
    return F.array_join(F.transform(proof, lambda step: F.concat(step["left"], step["right"])), "")
