"""A trie of conversations that begin alike, to store or encode shared beginnings once.

A node is a distinct sequence of first turns. Tasks build the trie in blocks
of neighbouring conversation ids: an index from (place, turn) to the bitmap of
the conversations that have this turn there is walked depth first, each
parent's bitmap meeting those of the next turns. Popcounts and end lists of
the blocks are then added up by node, so turns that very many conversations
share pass the shuffle once for each block.

Sums over subtrees take no loop over levels. Every node belongs to its
conversation of the smallest id. The nodes of one conversation are the end of
its path, and what they add up to counts for each node before them.
"""

from __future__ import annotations

from dataclasses import dataclass
from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelhouse.llm.common import stored

#: Conversations and turns of one block, about.
BLOCK_CONVERSATIONS, BLOCK_TURNS = 4_096, 50_000

_SCHEMA = pa.schema([("node", pa.binary()), ("depth", pa.int64()), ("conv_id", pa.int64()), ("n", pa.int64()),
                     ("length", pa.int64()), ("ends", pa.list_(pa.int64())), ("path", pa.list_(pa.binary()))])


@dataclass(frozen=True)
class Trie:
    """``nodes``: node, conv_id, depth, parent_conv_id, n_convs, n_children, n_leaves, saved_tokens.

    ``ends``: node and a list of the conversations that end there, in order
    of id; of a node's several lists, that of the smaller ids comes first.
    """

    nodes: DataFrame
    ends: DataFrame


def _members(bits: int, ids: list[int]) -> list[int]:
    out = []
    while bits:
        lowest = bits & -bits
        out.append(ids[lowest.bit_length() - 1])
        bits ^= lowest
    return out


def block_trie(ids: list[int], talks: list[list[tuple[bytes, int]]]) -> list[tuple]:
    """The nodes of some conversations: (node, depth, smallest id, members, length, ends, path).

    ``talks`` has the turns of each conversation of ``ids`` (ascending), as a
    key and a length. ``path`` holds the nodes above, where conversations end.
    """
    having: dict[tuple[int, bytes], int] = {}
    of_size: dict[int, int] = {}
    for i, talk in enumerate(talks):
        of_size[len(talk)] = of_size.get(len(talk), 0) | 1 << i
        for place, (key, _) in enumerate(talk):
            having[place, key] = having.get((place, key), 0) | 1 << i
    out, path = [], []
    left = [(b"", 0, 0, (1 << len(ids)) - 1)]
    while left:
        node, depth, length, members = left.pop()
        del path[depth:]
        ends = members & of_size.get(depth, 0)
        out.append((node, depth, ids[(members & -members).bit_length() - 1], members.bit_count(), length,
                    _members(ends, ids), list(path) if ends else None))
        path.append(node)
        rest = members ^ ends
        while rest:
            key, size = talks[(rest & -rest).bit_length() - 1][depth]
            child = members & having[depth, key]
            left.append((blake2b(node + key, digest_size=16).digest(), depth + 1, size, child))
            rest ^= child
    return out


def _block_tries(batches):
    """Tries of blocks of conversations, from rows (conv_id, key, length) in order."""
    def packed():
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*block_trie(ids, talks)), _SCHEMA.types)],
                                          schema=_SCHEMA)

    ids, talks, turns = [], [], 0
    for batch in batches:
        for conv_id, key, length in zip(*(column.to_pylist() for column in batch.columns)):
            if not ids or conv_id != ids[-1]:
                if len(ids) >= BLOCK_CONVERSATIONS or turns >= BLOCK_TURNS:
                    yield packed()
                    ids, talks, turns = [], [], 0
                ids.append(conv_id)
                talks.append([])
            if key is not None:
                talks[-1].append((key, length))
                turns += 1
    if ids:
        yield packed()


def build_trie(turns: DataFrame, conversations: DataFrame | None = None) -> Trie:
    """The trie of all conversations in ``turns`` (conv_id, turn, role, text).

    Turns follow each other by ``turn``, null first; those of one number in a
    fixed order of their own, repeated rows too. A null role or text equals an
    empty one. ``conversations`` (conv_id) adds conversations that may have no
    turns, which end at the root. Rows without a conv_id belong to none and
    are passed over, as are other columns. Without conversations there are no
    nodes, not even a root.

    Of each node: its depth (the root has 0), the number of conversations that
    begin so and the smallest of their ids, which with the depth names the
    node, that of its parent, its children, the leaves below it, and how many
    characters its subtree saves by storing shared turns once.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    key = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text).cast("binary")))
    rows = turns.select(F.col("conv_id").cast("long"), "turn", key.alias("key"), F.length(text).cast("long").alias("length"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select(F.col("conv_id").cast("long")), allowMissingColumns=True)
    rows = stored(rows.where("conv_id is not null"), "turn-keys")
    parts = stored(rows.repartitionByRange("conv_id").sortWithinPartitions("conv_id", "turn", "key")
                   .select("conv_id", "key", "length")
                   .mapInArrow(_block_tries, "node binary, depth long, conv_id long, n long, length long, "
                                             "ends array<long>, path array<binary>"), "block-tries")
    merged = parts.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.sum("n").alias("n_convs"),
        F.max("length").alias("length"), F.sum(F.size("ends")).alias("n_ends"))

    own = Window.partitionBy("conv_id")
    below = own.orderBy(F.desc("depth")).rowsBetween(Window.unboundedPreceding, 0)
    saved = (F.col("n_convs") - 1) * F.col("length")
    nodes = stored(merged.select(
        "node", "conv_id", "depth", "n_convs", F.sum(saved).over(below).alias("saved"),
        F.min("depth").over(own).alias("top"), (F.col("depth") < F.max("depth").over(own)).cast("long").alias("next"),
        F.max((F.col("n_convs") == F.col("n_ends")).cast("long")).over(own).alias("leaf")), "trie-nodes")

    # Where a conversation leaves the path of smaller ids, all its own nodes count for those above.
    tops = nodes.where("depth = top and depth > 0").select("conv_id", "top", "saved", "leaf")
    paths = parts.where(F.size("ends") > 0).select(F.col("ends")[0].alias("conv_id"), "path")
    branches = tops.join(paths, "conv_id")
    added = (branches.select("saved", "leaf", "top", F.posexplode(F.slice("path", F.lit(1), F.col("top"))).alias("at", "node"))
             .groupBy("node").agg(F.sum("saved").alias("more_saved"), F.sum("leaf").alias("more_leaves"),
                                  F.sum((F.col("at") == F.col("top") - 1).cast("long")).alias("more_children")))
    # All first turns hang from the root, which needs no join.
    root = nodes.where("depth = 0").select("conv_id").first()
    parents = (branches.where("top > 1").select("conv_id", "top", F.element_at("path", F.col("top").cast("int")).alias("node"))
               .join(nodes.select("node", F.col("conv_id").alias("parent")), "node")
               .select("conv_id", F.col("top").alias("depth"), "parent"))
    parent = (F.when(F.col("depth") > F.col("top"), F.col("conv_id"))
              .when(F.col("depth") == 1, F.lit(root[0] if root else None)).otherwise(F.col("parent")))
    more = lambda c: F.coalesce(c, F.lit(0))
    return Trie(
        nodes.join(added, "node", "left").join(parents, ["conv_id", "depth"], "left").select(
            "node", "conv_id", "depth", parent.cast("long").alias("parent_conv_id"), "n_convs",
            (F.col("next") + more("more_children")).alias("n_children"),
            (F.col("leaf") + more("more_leaves")).alias("n_leaves"),
            (F.col("saved") + more("more_saved")).alias("saved_tokens")),
        parts.where(F.size("ends") > 0).select("node", "ends"))
