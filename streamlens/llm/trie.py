"""Shared prefixes of conversations, as a trie in balanced parentheses.

Conversations that begin with the same turns can share the cost of reading them. Each
distinct sequence of first turns is a node. The sequences are sorted, so that a subtree is
one run of them, and written in shards of bounded size: a parenthesis opens where a node
begins and closes where its subtree ends. Over the parentheses of a shard,

* ``find_close`` delimits subtrees, by the least excess of open parentheses in each block;
* ranks count the pairs ``()`` in a subtree, which are its leaves;
* cumulative sums give its conversations and savings.

Two neighbouring shards have nothing in common but the common prefix of the sequences where
they meet, their shared spine. So a subtree's sums are those in its shards, less the spines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .staging import staged
from .streamed import arrow_schema, map_rows

KEY = 16  # bytes that name a prefix
ROOT = bytes(KEY)
BLOCK = 64
SHARD_TURNS = 1 << 20
SUMS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
NODES = ("node binary, parent binary, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, "
         "n_leaves long, saved_tokens long, edge boolean")
# What a shard tells about its first and last sequence, beside its nodes.
SHARDS = NODES + ", first binary, last binary, last_sizes binary"


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per conversation: ``conv_id``, ``path`` and ``sizes``.

    ``path`` joins a 128-bit hash of each prefix, and ``sizes`` has the code points of each
    turn's text. Turns are in the order of ``turn``, null first, and equal ones in the order
    of their hashes. A null role or text is empty, repeated rows are turns of their own, and
    rows without ``conv_id`` are left out. ``conversations`` may name further ``conv_id``
    that need not have a turn. A conversation's hashes, but not its texts, meet in one task.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.struct("turn", digest.alias("digest"), F.length(text).alias("size")).alias("_turn"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    grouped = rows.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list("_turn")).alias("_turns"))

    @F.arrow_udf("binary")
    def chained(lists: pa.Array) -> pa.Array:
        def path(digests):
            prefix = ROOT
            for digest in digests:
                prefix = hashlib.sha256(prefix + digest).digest()[:KEY]
                yield prefix
        return pa.array([b"".join(path(digests)) for digests in lists.to_pylist()], pa.binary())

    return grouped.select("conv_id", chained(F.col("_turns.digest")).alias("path"), F.col("_turns.size").alias("sizes"))


def find_close(excess: np.ndarray, opens: np.ndarray) -> np.ndarray:
    """Where the parentheses that open at ``opens`` close: the first place behind each at
    which the excess is one less.

    The rest of its own block is searched first. Then a tree of block minima leads to the
    next block that goes low enough.
    """
    blocks = -(-len(excess) // BLOCK)
    padded = np.full(blocks * BLOCK, np.iinfo(np.int64).max)
    padded[:len(excess)] = excess
    levels = [padded.reshape(-1, BLOCK).min(1)]
    while len(levels[-1]) > 1:
        if len(levels[-1]) % 2:
            levels[-1] = np.append(levels[-1], padded.max())
        levels.append(levels[-1].reshape(-1, 2).min(1))
    target, close = excess[opens] - 1, np.full(len(opens), -1)

    def scan(asked: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Search from ``at`` to the end of the block; the queries without a find."""
        left = []
        while len(asked):
            found = padded[at] == target[asked]
            close[asked[found]] = at[found]
            asked, at = asked[~found], at[~found] + 1
            ends = at % BLOCK == 0
            left.append(asked[ends])
            asked, at = asked[~ends], at[~ends]
        return np.concatenate(left) if left else asked

    asked = np.arange(len(opens))
    last = opens % BLOCK == BLOCK - 1
    asked = np.concatenate((scan(asked[~last], opens[~last] + 1), asked[last]))
    block, height = opens[asked] // BLOCK, np.full(len(asked), -1)
    for level, minima in enumerate(levels[:-1]):
        climbing = height < 0
        right = climbing & (block % 2 == 0)
        right[right] = minima[block[right] + 1] <= target[asked[right]]
        block[right] += 1
        height[right] = level
        block[climbing & ~right] //= 2
    for level in range(len(levels) - 2, -1, -1):
        below = height > level
        block[below] *= 2
        block[below] += levels[level][block[below]] > target[asked[below]]
    scan(asked, block * BLOCK)
    return close


def shard_nodes(paths: pa.Array, sizes: pa.Array, conv_ids: np.ndarray, counts: np.ndarray) -> dict[str, list | np.ndarray]:
    """The nodes of one shard. ``paths`` are distinct and sorted; ``counts`` conversations
    take each, and ``conv_ids`` has the smallest of them."""
    names = paths.to_pylist()
    depths = np.array([len(name) // KEY for name in names])
    starts = np.cumsum(depths) - depths
    keys = np.frombuffer(b"".join(names), np.void(KEY).dtype)
    halves = keys.view(np.int64).reshape(-1, 2)
    # A turn is new unless the sequence before has the same prefix there.
    sequence = np.repeat(np.arange(len(names)), depths)
    level = np.arange(len(keys)) - starts[sequence]
    before = np.maximum(sequence - 1, 0)
    shared = (sequence > 0) & (level < depths[before])
    shared[shared] = (halves[shared] == halves[(starts[before] + level)[shared]]).all(1)
    common = np.bincount(sequence[shared], minlength=len(names))

    new = np.flatnonzero(~shared)
    runs = np.stack((depths - common, np.append(depths[:-1] - common[1:], depths[-1] + 1)), 1)
    step = np.concatenate(([1], np.repeat(np.tile([1, -1], len(runs)), runs.ravel())))
    excess = np.cumsum(step)
    opens = np.flatnonzero(step > 0)
    close = find_close(excess, opens)

    depth = np.concatenate(([0], level[new] + 1))
    size = np.concatenate(([0], sizes.flatten().to_numpy(zero_copy_only=False)[new]))
    ends = opens[np.cumsum(depths - common)]  # where the last node of each sequence opens

    def total(values_at: np.ndarray, values: np.ndarray | int) -> np.ndarray:
        """The sum over each subtree of values that belong to places."""
        sums = np.zeros(len(step) + 1, np.int64)
        sums[values_at + 1] = values
        sums = np.cumsum(sums)
        return sums[close] - sums[opens]

    n_convs = total(ends, counts)
    below = np.searchsorted(ends, np.stack((opens, close), 1)).ravel()
    conv_id = np.minimum.reduceat(np.append(conv_ids, np.iinfo(np.int64).max), below)[::2]
    # The parent is the last node before that is one level up.
    place = np.arange(len(opens))
    order = np.sort(depth * len(opens) + place)
    parent = order[np.searchsorted(order, (depth[1:] - 1) * len(opens) + place[1:]) - 1] % len(opens)
    names_of = [ROOT, *keys[new].tolist()]
    edge = close >= len(step) - depths[-1] - 1
    edge[:depths[0] + 1] = True
    return {
        "node": names_of, "parent": [None, *(names_of[p] for p in parent)], "depth": depth, "conv_id": conv_id,
        "parent_conv_id": [None, *conv_id[parent].tolist()], "n_convs": n_convs,
        "n_children": np.bincount(parent, minlength=len(opens)),
        "n_leaves": total(np.flatnonzero((step[:-1] > 0) & (step[1:] < 0)), 1),
        "saved_tokens": total(opens, (n_convs - 1) * size), "edge": edge,
    }


def shards(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.Table]:
    """Tables of about ``size`` turns each."""
    held, turns = [], 0
    for batch in batches:
        held.append(batch)
        turns += len(batch["sizes"].flatten())
        if turns >= size:
            yield pa.Table.from_batches(held).combine_chunks()
            held, turns = [], 0
    if sum(map(len, held)):
        yield pa.Table.from_batches(held).combine_chunks()


def shard_tries(sequences: DataFrame, shard_turns: int) -> DataFrame:
    """The nodes of all shards of sorted ``sequences``, and one more row for each shard with
    its ``first`` and ``last`` path."""
    schema = arrow_schema(SHARDS)

    def build(batches):
        for shard in shards(batches, shard_turns):
            paths, sizes = shard["path"].chunk(0), shard["sizes"].chunk(0)
            nodes = shard_nodes(paths, sizes, shard["conv_id"].to_numpy(), shard["n"].to_numpy())
            ends = {"first": [paths[0].as_py()], "last": [paths[-1].as_py()],
                    "last_sizes": [np.array(sizes[-1].as_py(), np.int64).tobytes()]}
            for columns in (nodes, ends):
                rows = len(next(iter(columns.values())))
                yield pa.record_batch([pa.array(columns.get(f.name, [None] * rows), f.type) for f in schema], schema=schema)

    return sequences.mapInArrow(build, SHARDS)


def spine(last: bytes, sizes: np.ndarray, first: bytes) -> Iterator[tuple]:
    """What two neighbouring shards count twice, for each node of their shared spine: the
    rows to add to the sums of both. Savings grow, as each shard left out one reader."""
    depth = next((d for d in range(min(len(last), len(first)) // KEY)
                  if last[d * KEY:(d + 1) * KEY] != first[d * KEY:(d + 1) * KEY]), min(len(last), len(first)) // KEY)
    leaf = len(last) == depth * KEY  # only the first of both shards lacks its children
    below = np.append(np.cumsum(sizes[:depth][::-1])[::-1], 0)
    for d in range(depth + 1):
        own = below[max(d - 1, 0)]
        yield last[(d - 1) * KEY:d * KEY] if d else ROOT, 0, -int(d < depth), -int(leaf), int(own)


def prefix_trie(paths: DataFrame, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """One row per distinct sequence of first turns in ``conversation_paths``, from the root
    without turns on.

    ``node`` names the sequence, ``depth`` counts its turns, and ``conv_id`` is the smallest of the
    ``n_convs`` conversations that begin with it; ``parent_conv_id`` is that of the sequence one
    turn shorter. ``n_children`` and ``n_leaves`` count the sequences one turn longer, and those
    in the subtree that nothing continues. ``saved_tokens`` adds up over the subtree what is
    saved if each last turn is read once instead of by each conversation, in code points. No
    conversations give no rows.
    """
    sequences = paths.groupBy("path", "sizes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n"))
    tries = staged(shard_tries(sequences.repartitionByRange("path").sortWithinPartitions("path"), shard_turns), "trie")
    nodes = tries.where("node is not null")

    meetings = tries.where("first is not null").select(
        "last", "last_sizes", F.lead("first").over(Window.orderBy("first")).alias("next")).where("next is not null")
    spines = map_rows(meetings, lambda rows: (row for last, sizes, first in rows
                                              for row in spine(last, np.frombuffer(sizes, np.int64), first)),
                      "node binary, n_convs long, n_children long, n_leaves long, saved_tokens long")
    edges = nodes.where("edge").unionByName(spines, allowMissingColumns=True).groupBy("node").agg(
        *(F.max(c).alias(c) for c in ("parent", "depth")), F.min("conv_id").alias("conv_id"),
        *(F.sum(c).alias(c) for c in SUMS))

    merged = nodes.where("not edge").unionByName(edges, allowMissingColumns=True)
    parents = edges.select(F.col("node").alias("parent"), F.col("conv_id").alias("_merged"))
    return merged.join(parents, "parent", "left").select(
        "node", "conv_id", "depth", F.coalesce("_merged", "parent_conv_id").alias("parent_conv_id"), *SUMS)


def ended_digests(paths: DataFrame) -> DataFrame:
    """For each ``node`` at which conversations end, the SHA-256 of their ids in ascending
    order, joined by commas.

    Ids are joined in blocks first, so that a sequence with very many conversations reaches
    its task as few rows, which are read one after another.
    """
    node = F.when(F.length("path") > 0, F.substring("path", -KEY, KEY)).otherwise(F.lit(ROOT))
    blocks = paths.groupBy(node.alias("node"), F.shiftright("conv_id", 12).alias("block")).agg(
        F.array_join(F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def digests(rows):
        for node, group in groupby(rows, itemgetter(0)):
            digest = hashlib.sha256(next(group)[2].encode())
            for _, _, ids in group:
                digest.update(b"," + ids.encode())
            yield node, digest.hexdigest()

    return map_rows(blocks.repartition("node").sortWithinPartitions("node", "block"), digests,
                    "node binary, ends_sha256 string")


def trie_digests(turns: DataFrame, conversations: DataFrame | None = None, shard_turns: int = SHARD_TURNS) -> DataFrame:
    """``prefix_trie`` of ``turns``, with a digest of the conversations that end at each node."""
    paths = staged(conversation_paths(turns, conversations), "paths")
    nothing = hashlib.sha256().hexdigest()
    return prefix_trie(paths, shard_turns).join(ended_digests(paths), "node", "left").select(
        "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"))
