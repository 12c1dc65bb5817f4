"""A hash tree over a dataset: one digest for all of it, and a short proof for every row.

Each row is a leaf. The leaves of one group (a source, say) form a tree, and the groups' roots, in order, form the tree on
top. A node is labelled with the interval of leaf ranks that it covers, so its place is known without any pointers: its
parent is the one whose interval holds its own, and its siblings cover the rest of the parent's interval. Trees grow level
by level, each level ``FANOUT`` times smaller than the one below. Proofs then come down again: every level is a bucket whose
families are joined to the ancestor that contains them, and each child adds its siblings to what the ancestor had.

A row keeps its proof: with it, anyone who holds the root can tell whether the row has changed, without the others.

Defined cases: a null field is told apart from an empty one; a null group is one of its own and comes first; rows of the
same order value stand in the order of their digests, so repeated rows are leaves side by side; a group of one row has
that row's digest as its root; an empty table gives an empty result; other columns, whatever their names, stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.llm.common import stored
from ledgerflow.operators.ids import assign_sequence
from ledgerflow.operators.sizing import maybe_broadcast

FANOUT = 3
NO_PATH = "array<struct<left:string,right:string>>"


def leaf(*fields: Column) -> Column:
    """A row's digest: lower-case hexadecimal SHA-256 of its fields, each with its length in bytes."""
    def part(field):
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(part, fields)), 256)


def _grow(nodes: DataFrame, leaves: int, name: str) -> list[DataFrame]:
    """Every level's families, the lowest first: ``tree``, ``n``, the parent's ``lo``, ``hi`` and ``digest``, and ``children``.

    ``nodes``: ``tree``, ``n`` (the tree's leaves), ``lo``, ``hi``, ``digest`` and any columns to keep for the leaves.
    """
    levels, width = [], 1
    while width < leaves:  # a tree takes part until one node covers it
        child = F.struct("lo", "hi", "digest", *(c for c in nodes.columns if c not in ("tree", "n", "lo", "hi", "digest")))
        parent = F.col("lo") - F.col("lo") % (width * FANOUT)
        families = (nodes.where(F.col("n") > width).groupBy("tree", "n", parent.alias("first"))
                    .agg(F.max("hi").alias("hi"), F.array_sort(F.collect_list(child)).alias("children"))  # at most FANOUT
                    .select("tree", "n", F.col("first").alias("lo"), "hi", F.sha2(F.array_join("children.digest", ""), 256).alias("digest"), "children"))
        levels.append(stored(families, f"{name}-families"))
        nodes, width = levels[-1].drop("children"), width * FANOUT
    return levels


def _tops(leaves: DataFrame, levels: list[DataFrame]) -> DataFrame:
    """The root of every tree: ``tree``, ``n`` and ``digest``."""
    whole = [x.where("lo = 0 and hi = n").select("tree", "n", "digest") for x in (leaves, *levels)]
    out = whole[0]
    for more in whole[1:]:
        out = out.unionByName(more)
    return out


def _proofs(leaves: DataFrame, levels: list[DataFrame], tops: DataFrame) -> DataFrame:
    """The leaves with ``path``, their siblings on every level up to the root, and the other columns of ``tops``.

    ``tops``: ``tree``, ``n``, and ``path``, which leads from the tree's root further up.
    """
    passed = [c for c in tops.columns if c not in ("tree", "n", "path")]
    roots = tops.select("tree", F.lit(0).cast("long").alias("from"), F.col("n").alias("to"), "path", *passed)
    above = None
    for level in reversed(range(len(levels))):
        width = FANOUT ** level
        ending = roots.where((F.col("to") > width) & (F.col("to") <= width * FANOUT))  # trees whose root is on the next level
        ancestors = (ending if above is None else above.unionByName(ending)).withColumnRenamed("tree", "of")
        held = (F.col("tree") == F.col("of")) & (F.col("lo") == F.col("from")) & (F.col("hi") <= F.col("to"))
        each = levels[level].drop("digest").join(ancestors, held).select("tree", "n", "children", "path", *passed, F.explode("children").alias("child"))
        side = lambda apart: F.array_join(F.transform(F.filter("children", apart), lambda x: x["digest"]), "")
        siblings = F.struct(side(lambda x: x["hi"] <= F.col("child.lo")).alias("left"), side(lambda x: x["lo"] >= F.col("child.hi")).alias("right"))
        found = each.select("tree", "n", "child.*", F.concat(F.array(siblings), "path").alias("path"), *passed)
        above = found.select("tree", F.col("lo").alias("from"), F.col("hi").alias("to"), "path", *passed)
    alone = leaves.where("n = 1").join(tops.drop("n"), "tree")
    return alone if not levels else found.unionByName(alone)


def manifest(rows: DataFrame, group: str, order: str) -> DataFrame:
    """The rows (with their digest in ``leaf``) and ``subroot``, ``root`` and ``path``.

    ``subroot`` is the root of the row's ``group``, in which rows stand by ``order``; ``path`` holds what lies to the left and
    to the right of the row and of each node above it.
    """
    given = stored(rows.select(F.col(f"`{group}`").alias("group"), F.col(f"`{order}`").alias("order"), F.col("leaf").alias("digest"),
                               F.struct(*(rows[f"`{c}`"] for c in rows.columns)).alias("row")), "manifest-leaves")
    numbered = assign_sequence(given, ["group", "order", "digest"], -1, "number")
    # a tree is known by the number of its first leaf, so trees stand in the order of their groups
    groups = stored(numbered.groupBy("group").agg(F.min("number").alias("tree"), F.count(F.lit(1)).alias("n")), "manifest-groups")
    many = groups.count()
    leaves = stored(
        numbered.join(maybe_broadcast(groups.withColumnRenamed("group", "own"), many), F.col("group").eqNullSafe(F.col("own")))
        .select("tree", "n", (F.col("number") - F.col("tree")).alias("lo"), (F.col("number") - F.col("tree") + 1).alias("hi"), "digest", "row"), "manifest-ranks")
    levels = _grow(leaves, groups.agg(F.max("n")).first()[0] or 0, "manifest")
    subroots = _tops(leaves, levels)
    ranked = assign_sequence(subroots.select(F.col("tree").alias("group"), F.col("n").alias("size"), "digest"), ["group"], -1, "lo")
    upper = stored(ranked.select(F.lit(0).cast("long").alias("tree"), F.lit(many).cast("long").alias("n"), "lo", (F.col("lo") + 1).alias("hi"), "digest",
                                 "group", "size"), "manifest-subroots")
    upper_levels = _grow(upper, many, "manifest-upper")
    top = _tops(upper, upper_levels).select("tree", "n", F.col("digest").alias("root"), F.array().cast(NO_PATH).alias("path"))
    tops = _proofs(upper, upper_levels, top).select(F.col("group").alias("tree"), F.col("size").alias("n"), F.col("digest").alias("subroot"), "root", "path")
    return _proofs(leaves, levels, stored(tops, "manifest-tops")).select("row.*", "subroot", "root", "path")


def folded(digest: Column, path: Column) -> Column:
    """The root that a row's digest leads to with the siblings in ``path``."""
    return F.aggregate(path, digest, lambda own, side: F.sha2(F.concat(side["left"], own, side["right"]), 256))


def proof(path: Column) -> Column:
    """One digest of all siblings in ``path``, level by level and left to right."""
    return F.sha2(F.array_join(F.transform(path, lambda side: F.concat(side["left"], side["right"])), ""), 256)
