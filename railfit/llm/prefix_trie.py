"""The trie of conversations that start alike, with what each shared start saves.

Conversations are sorted by their turns, so those that share a start stand side by
side, and two neighbours are joined by an edge as deep as the turns they share.
Taken in descending depth, these edges merge conversations by union-find: each
merge makes the node where its parts branch, and everything about a node is a sum
over the run of conversations below it.

The sorted conversations are dealt over tasks in ranges. Each task builds the
forest of its range. Only nodes that its first or last conversation shares with the
next range are unfinished; those few are merged over all ranges by what leads there.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from railfit.sinks.files import store_stage

_DIGEST = 16
_NODE = ("key binary, parent_key binary, part int, conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, "
         "n_children bigint, n_leaves bigint, saved_tokens bigint, ends string")
_NODE_COLUMNS = [c.split()[0] for c in _NODE.split(", ")]
_ARROW = {"binary": pa.binary(), "int": pa.int32(), "bigint": pa.int64(), "string": pa.string()}
_NODE_ARROW = pa.schema([(name, _ARROW[kind]) for name, kind in (c.split() for c in _NODE.split(", "))])


def _shared(a: bytes, b: bytes) -> int:
    """How many leading turns two paths have in common."""
    n = min(len(a), len(b))
    if a[:n] == b[:n]:
        return n // _DIGEST
    return int(np.argmax(np.frombuffer(a, np.uint8, n) != np.frombuffer(b, np.uint8, n))) // _DIGEST


def branches(lengths: list[int], shared: list[int], ids: list[int]) -> list[list[int]]:
    """The nodes of sorted conversations, as ``[first, last, above, depth, children, least, up]``.

    ``shared[i]`` is how many turns conversation ``i`` has in common with the one
    before it. An entry stands for the nodes at depths ``above + 1`` to ``depth``,
    all on the way to conversations ``first`` to ``last``. ``children`` belongs to
    the deepest of them, ``least`` is the smallest id, and ``up`` the entry above.
    """
    n, found = len(lengths), []
    root, first, last = list(range(n)), list(range(n)), list(range(n))
    depth, least, children = list(lengths), list(ids), [0] * n
    open_below: list[list[int]] = [[] for _ in range(n)]

    def find(i):
        while root[i] != i:
            root[i] = i = root[root[i]]
        return i

    def lift(c, to):
        if depth[c] > to:
            for entry in open_below[c]:
                found[entry][6] = len(found)
            open_below[c] = [len(found)]
            found.append([first[c], last[c], to, depth[c], children[c], least[c], -1])
            depth[c], children[c] = to, 1

    for i in sorted(range(1, n), key=lambda i: -shared[i]):
        a, b = find(i - 1), find(i)
        lift(a, shared[i])
        lift(b, shared[i])
        left, right = first[a], last[b]
        if len(open_below[a]) < len(open_below[b]):
            a, b = b, a
        root[b], first[a], last[a] = a, left, right
        least[a], children[a] = min(least[a], least[b]), children[a] + children[b]
        open_below[a] += open_below[b]
    if n:
        lift(find(0), -1)
    return found


def _keys(path: bytes, depth: int) -> list[bytes]:
    """What names the nodes on the way along ``path``, from the root to ``depth``."""
    running, out = hashlib.md5(), []
    for at in range(depth + 1):
        out.append(running.digest())
        running.update(path[at * _DIGEST:(at + 1) * _DIGEST])
    return out


def _range_nodes(part: int, ids: list[int], words: list[np.ndarray], shared: list[int],
                 ends: tuple[bytes, bytes], after: int) -> list[tuple]:
    """Nodes of one range of conversations, as rows of ``_NODE``.

    ``words[i]`` counts the words of the first 0, 1, 2... turns, and ``shared`` the
    turns in common with the conversation before, for the first one too (-1: there
    is none). ``ends`` are the first and last path and ``after`` the turns that the
    last shares with the next range.
    """
    before, lengths = shared[0], [len(w) - 1 for w in words]
    leaves = np.cumsum(np.append(0, np.append(shared[1:], after) < np.array(lengths)))
    reused = np.cumsum([0] + [int(w[s]) if s >= 0 else 0 for w, s in zip(words, shared)])
    left, right = _keys(ends[0], max(before, 0)), _keys(ends[1], max(after, 0))

    def key(first, last, depth):
        if first == 0 and depth <= before:
            return left[depth]
        return right[depth] if last == len(ids) - 1 and depth <= after else None

    out, entries = [], branches(lengths, shared, ids)
    for first, last, above, deepest, children, least, up in entries:
        for depth in range(above + 1, deepest + 1):
            parent = (first, last, least)
            if depth == above + 1:
                parent = (*entries[up][:2], entries[up][5]) if up >= 0 else None
            own, begun = key(first, last, depth), first == 0 and depth <= before
            again = last - first + begun  # conversations that find this node already there
            stop = first
            while depth == deepest and stop <= last and lengths[stop] == depth:
                stop += 1
            ended = ",".join(map(str, ids[first:stop]))
            out.append((
                own, key(*parent[:2], depth - 1) if parent else None, part, least, depth, parent[2] if parent else None,
                last - first + 1, (children if depth == deepest else 1) - (begun and before > depth),
                int(leaves[last + 1] - leaves[first]),
                int(reused[last + 1] - reused[first + 1 - begun]) - again * int(words[first][depth - 1] if depth else 0),
                ended if own else hashlib.sha256(ended.encode()).hexdigest()))
    return out


def _digests(batches):
    """One digest a node of id lists that arrive sorted by node and range."""
    node, running = None, None
    done = lambda: pa.RecordBatch.from_arrays([pa.array([node], pa.binary()), pa.array([running.hexdigest()])],
                                              ["key", "ends_sha256"])
    for batch in batches:
        for key, ended in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist()):
            if key != node:
                if running:
                    yield done()
                node, running = key, hashlib.sha256(ended.encode())
            else:
                running.update(f",{ended}".encode())
    if running:
        yield done()


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct start of the conversations in ``turns``, the empty start included.

    ``turns`` has conv_id, turn, role and text; ``conversations`` may list conv_ids,
    so that those without a turn count too. A conversation's turns are ordered by
    turn, null first; equal ones stand in a fixed order that their contents decide. A
    null role or text is an empty one. Rows with a null conv_id are left out, repeated
    rows are turns of their own, and other columns are ignored. Empty tables give no
    rows.

    A start has its ``depth`` in turns and is named by ``conv_id``, the smallest one
    that begins so; ``parent_conv_id`` names the start one turn shorter.
    ``n_convs`` begin with it, ``n_children`` starts are one turn longer, and
    ``n_leaves`` longest starts lie below it. ``saved_tokens`` counts the words that
    need not be read again if it and all below are read once. ``ends_sha256`` is the
    digest of the ascending, comma-joined conv_ids that end here.
    """
    spark = turns.sparkSession
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text)))
    words = F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))
    each = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("bigint").alias("conv_id"), F.struct(
            "turn", digest.alias("digest"), words.alias("words")).alias("t"))
    paths = each.groupBy("conv_id").agg(F.sort_array(F.collect_list("t")).alias("t")).select(
        "conv_id", F.unhex(F.array_join(F.transform("t.digest", F.hex), "")).alias("path"), F.col("t.words").alias("words"))
    if conversations is not None:
        silent = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id")).filter(
            "conv_id is not null").distinct().join(paths.select("conv_id"), "conv_id", "left_anti")
        paths = paths.unionByName(silent.select("conv_id", F.lit(b"").alias("path"), F.array().cast("array<int>").alias("words")))
    ranged = store_stage(paths.repartitionByRange("path", "conv_id").withColumn("part", F.spark_partition_id()), "paths")

    def meet(batches):
        for batch in batches:
            part, last, following = (c.to_pylist() for c in batch.columns)
            yield pa.RecordBatch.from_arrays([pa.array(part, pa.int32()), pa.array(
                [-1 if b is None else _shared(a, b) for a, b in zip(last, following)], pa.int64())], ["part", "after"])

    ends = ranged.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    after = dict(ends.select("part", "last", F.lead("first").over(Window.orderBy("part")))
                 .mapInArrow(meet, "part int, after bigint").collect())
    before = dict(zip(sorted(after), [-1, *(after[p] for p in sorted(after))]))

    def build(batches):
        part, ids, words, shared, first, path = None, [], [], [], b"", b""

        def nodes():
            rows = _range_nodes(part, ids, words, shared, (first, path), after[part])
            for at in range(0, len(rows), 10_000):
                yield pa.RecordBatch.from_pylist([dict(zip(_NODE_COLUMNS, r)) for r in rows[at:at + 10_000]], _NODE_ARROW)

        for batch in batches:
            for own, conv, following, count in zip(*(batch.column(c).to_pylist() for c in ("part", "conv_id", "path", "words"))):
                if own != part:
                    if ids:
                        yield from nodes()
                    part, ids, words, shared, first = own, [], [], [before[own]], following
                else:
                    shared.append(_shared(path, following))
                ids.append(conv)
                words.append(np.cumsum([0, *count]))
                path = following
        if ids:
            yield from nodes()

    found = store_stage(ranged.repartition("part").sortWithinPartitions("part", "path", "conv_id").mapInArrow(build, _NODE), "trie-ranges")
    open_nodes = found.filter("key is not null")
    digests = (open_nodes.filter("ends != ''").select("key", "part", "ends").repartition("key")
               .sortWithinPartitions("key", "part").mapInArrow(_digests, "key binary, ends_sha256 string"))
    merged = store_stage(open_nodes.groupBy("key").agg(
        F.max("parent_key").alias("parent_key"), F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"),
        *[F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_tokens")]).join(digests, "key", "left"), "trie-borders")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    whole = found.filter("key is null").withColumnRenamed("ends", "ends_sha256")
    both = whole.select("parent_key", *columns).unionByName(merged.select(
        "parent_key", *[F.lit(None).cast("bigint").alias(c) if c == "parent_conv_id"
                        else F.coalesce(c, F.sha2(F.lit(b""), 256)).alias(c) if c == "ends_sha256" else c for c in columns]))
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("above"))
    return both.join(parents, "parent_key", "left").withColumn(
        "parent_conv_id", F.coalesce("above", "parent_conv_id")).select(*columns)
