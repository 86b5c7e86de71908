"""A prefix trie over conversations, to see what their common openings would save.

Conversations that begin with the same turns share a path in the trie. Like a
van Emde Boas tree, the trie is cut at half its depth, and its upper part and
the forests below each cut prefix are cut again in the same way, all at once.
Going down, a cut prefix gives its name to everything below it, which names
each turn's node. Going up, the totals of a lower part are grafted onto all
that lies above its cut. Both take a few shuffles at any depth, and neither
needs a whole conversation in one task: the last parts, of ``PART`` turns, are
the only ones that are handled turn by turn.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cohortlens.sources.storage import cut_lineage

#: Depth of the parts that are cut no further.
PART = 4
#: Turn numbers that are counted together when turns are put in order.
TURNS_TOGETHER = 1024
#: Conversation ids that are written out together; their text is at most this many ids long.
IDS_TOGETHER = 10_000


def _ordered(turns: DataFrame) -> DataFrame:
    """Each turn as a hash of two columns, a and b, with its depth: 1 for the first turn of its conversation."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    turns = turns.where("conv_id is not null").select(
        "conv_id", "turn", F.floor(F.col("turn") / TURNS_TOGETHER).alias("stretch"), F.char_length(said[1]).alias("chars"),
        F.xxhash64(F.lit(0), *said).alias("a"), F.xxhash64(F.lit(1), *said).alias("b"))
    within = F.row_number().over(Window.partitionBy("conv_id", "stretch").orderBy(F.col("turn").asc_nulls_first(), "a", "b"))
    earlier = Window.partitionBy("conv_id").orderBy(F.col("stretch").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    before = turns.groupBy("conv_id", "stretch").count().select(
        F.col("conv_id").alias("of"), F.col("stretch").alias("at"), F.sum("count").over(earlier).alias("before")).where("before > 0")
    same = (F.col("conv_id") == F.col("of")) & F.col("stretch").eqNullSafe(F.col("at"))
    return turns.withColumn("within", within).join(before, same, "left").select(
        "conv_id", (F.col("within") + F.coalesce("before", F.lit(0))).alias("depth"), "a", "b", "chars")


def _combined_along(rows: DataFrame, depth: int, down: bool, measures: list[str],
                    total: Callable[[str], Column], both: Callable[[Column, Column], Column]) -> DataFrame:
    """Replace ``measures`` by their total over the row and all before it, or after it, in its conversation.

    The path is cut in halves again and again down to parts of ``PART`` turns.
    Each cut hands the total of one half to all parts in the other half.
    """
    totals = [total(m).alias(m) for m in measures]
    rows = rows.withColumn("part", F.floor(F.col("depth") / PART))
    order = F.col("depth") if down else F.col("depth").desc()
    so_far = Window.partitionBy("conv_id", "part").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    within = rows.select(*(c for c in rows.columns if c not in measures), *(total(m).over(so_far).alias(m) for m in measures))
    levels = (depth // PART).bit_length()
    if not levels:  # no path is longer than a part
        return within.drop("part")
    halves = (rows.groupBy("conv_id", "part").agg(*totals)
              .select("*", F.explode(F.sequence(F.lit(0), F.lit(levels - 1))).alias("level"))
              .withColumn("half", F.expr("shiftright(part, level)")).withColumn("cut", F.expr("shiftright(half, 1)")))
    lower = F.col("half") % 2 == 1
    given = halves.where(~lower if down else lower).groupBy("conv_id", "level", "cut").agg(*totals)
    taken = halves.where(lower if down else ~lower).select("conv_id", "level", "cut", "part").join(given, ["conv_id", "level", "cut"])
    grafted = taken.groupBy("conv_id", "part").agg(*(total(m).alias(f"more_{m}") for m in measures))
    return within.join(grafted, ["conv_id", "part"], "left").select(
        *(c for c in rows.columns if c not in (*measures, "part")),
        *(both(F.col(m), F.coalesce(f"more_{m}", F.lit(0))).alias(m) for m in measures))


def _hashed_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each node's list of ids, which comes in pieces, one after another."""
    node, digest = None, None
    for batch in batches:
        done = []
        for a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("a", "b", "ids"))):
            if (a, b) == node:
                digest.update(b"," + ids.encode())
            else:
                done += [(*node, digest.hexdigest())] if node else []
                node, digest = (a, b), hashlib.sha256(ids.encode())
        yield _digests(done)
    yield _digests([(*node, digest.hexdigest())] if node else [])


def _digests(rows: list[tuple[int, int, str]]) -> pa.RecordBatch:
    a, b, digest = zip(*rows) if rows else ((), (), ())
    return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64()), pa.array(digest, pa.string())], ["a", "b", "ends_sha256"])


def conversation_trie(spark: SparkSession, turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The nodes of the trie over ``turns`` (conv_id, turn, role, text).

    Turns are ordered by ``turn``, null first, and equal numbers by a hash of
    what was said; a null role or text is an empty one, and a repeated row a
    turn of its own. Rows without conv_id are left out. ``conversations``
    (conv_id) may name conversations without turns, which belong to the root.
    Without any conversation there is no node.

    Returns per node conv_id, the least of its members; depth; parent_conv_id;
    n_convs, members; n_children; n_leaves, nodes without children at or below
    it; saved_tokens, the characters that need no second reading at or below it
    if each node is read once; and ends_sha256, a hash of the ids of members
    that end here, in ascending order.
    """
    ordered = cut_lineage(spark, _ordered(turns), "turns")
    ids = ordered.select("conv_id")
    ids = (ids if conversations is None else ids.union(conversations.where("conv_id is not null").select("conv_id"))).distinct()
    deepest = ordered.agg(F.coalesce(F.max("depth"), F.lit(0))).first()[0]

    # A node is named after all turns on its path: their hashes, scrambled by depth so that order counts.
    placed = [F.xxhash64("depth", c, F.lit(i)).alias(c) for i, c in enumerate("ab")]
    nothing = [F.lit(0).cast("long").alias(c) for c in ("depth", "a", "b")]
    path = ids.select("conv_id", *nothing, F.lit(0).alias("chars")).union(ordered.select("conv_id", F.col("depth").cast("long"), *placed, "chars"))
    path = path.withColumns({"own_a": F.col("a"), "own_b": F.col("b")})
    named = cut_lineage(spark, _combined_along(path, deepest, True, ["a", "b"], F.bit_xor, lambda x, y: x.bitwiseXOR(y)), "paths")

    nodes = named.groupBy("a", "b").agg(
        F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"), F.count("*").alias("n_convs"), F.first("chars").alias("chars"),
        F.first(F.col("a").bitwiseXOR(F.col("own_a"))).alias("parent_a"), F.first(F.col("b").bitwiseXOR(F.col("own_b"))).alias("parent_b"))
    nodes = cut_lineage(spark, nodes, "nodes")
    below = nodes.where("depth > 0").groupBy(F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(F.count("*").alias("n_children"))
    nodes = cut_lineage(spark, nodes.join(below, ["a", "b"], "left").fillna(0, ["n_children"]), "nodes")

    # Each node's own figures go to its least member, and from there up that conversation's path.
    own = nodes.select("conv_id", "depth", ((F.col("n_convs") - 1) * F.col("chars")).alias("saved_tokens"),
                       (F.col("n_children") == 0).cast("long").alias("n_leaves"))
    credited = named.select("conv_id", "depth", "a", "b").join(own, ["conv_id", "depth"], "left").fillna(0, ["saved_tokens", "n_leaves"])
    totals = _combined_along(credited, deepest, False, ["saved_tokens", "n_leaves"], F.sum, lambda x, y: x + y).groupBy("a", "b").agg(
        F.sum("saved_tokens").alias("saved_tokens"), F.sum("n_leaves").alias("n_leaves"))

    last = named.groupBy("conv_id").agg(F.max(F.struct("depth", "a", "b")).alias("last")).select("conv_id", "last.a", "last.b")
    pieces = last.groupBy("a", "b", F.expr(f"conv_id div {IDS_TOGETHER}").alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))
    ends = pieces.repartition("a", "b").sortWithinPartitions("a", "b", "piece").select("a", "b", "ids").mapInArrow(
        _hashed_lists, "a bigint, b bigint, ends_sha256 string")

    parents = nodes.select(F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("parent_conv_id"))
    return (nodes.join(totals, ["a", "b"]).join(ends, ["a", "b"], "left")
            .withColumns({c: F.when(F.col("depth") > 0, F.col(c)) for c in ("parent_a", "parent_b")})
            .join(parents, ["parent_a", "parent_b"], "left").select(
                "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.lit(hashlib.sha256().hexdigest())).alias("ends_sha256")))
