"""The trie of all conversation prefixes, built in sorted shards.

Conversations are dealt out by ranges of their turns, so that those with a common start
lie together. Where one range ends and the next begins, both sides may share a prefix.
These prefixes are the skeleton of the trie. A shard finishes every other node by itself
and sends only partial sums for its few skeleton nodes, which are then added up.

Ranges also split conversations that are equal, by their id. So a start, or a whole
conversation, that a large part of all rows share is spread over many shards.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telemetra.llm.words import WORD
from telemetra.session import stage

TURNS_PER_SHARD = 250_000
# Bytes that stand for a turn: the first half of a SHA-256.
KEY = 16
NODE = "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"


def gather_turns(conversations: DataFrame) -> DataFrame:
    """One row per conv_id with its ``turns``, an array of role and text, from a table
    with a row per turn. Turns are ordered by ``turn`` (null first), then role and text;
    null roles and texts become empty. Rows without conv_id are left out."""
    turn = F.struct("turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    listed = conversations.where("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return listed.select("conv_id", F.transform("turns", lambda x: F.struct(x["role"].alias("role"), x["text"].alias("text"))).alias("turns"))


def _paths(conversations: DataFrame) -> DataFrame:
    """Each conversation as a path: the keys of its turns, joined, and their word counts."""
    role, text = (lambda x: F.coalesce(x["role"], F.lit(""))), (lambda x: F.coalesce(x["text"], F.lit("")))
    key = lambda x: F.substring(F.sha2(F.concat(F.length(role(x)).cast("string"), F.lit(" "), role(x), text(x)), 256), 1, 2 * KEY)
    turns = F.coalesce("turns", F.array().cast(conversations.schema["turns"].dataType))
    return conversations.where("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.unhex(F.array_join(F.transform(turns, key), "")).alias("path"),
        F.transform(turns, lambda x: F.regexp_count(text(x), F.lit(WORD)).cast("long")).alias("words"),
    )


def _shared(a: bytes, b: bytes) -> int:
    """How many turns two paths have in common at their start."""
    depth = 0
    while depth < min(len(a), len(b)) and a[depth : depth + KEY] == b[depth : depth + KEY]:
        depth += KEY
    return depth // KEY


def _joined(ids: list[int]) -> bytes:
    return ",".join(map(str, ids)).encode()


def _shard_nodes(rows: pa.Table, before: int, after: int) -> pa.Table:
    """Nodes of one shard. Those up to the depth ``before`` of its first path and
    ``after`` of its last one also have members in other shards: they get a name, and
    their sums leave out children that are named themselves."""
    rows = rows.sort_by([("path", "ascending"), ("conv_id", "ascending")])
    parents, depths, least, convs, words, names = [], [], [], [], [], {}
    ends, way, last = defaultdict(list), [], b""
    ids, paths = rows.column("conv_id").to_pylist(), rows.column("path").to_pylist()
    for k, (conv_id, path, counts) in enumerate(zip(ids, paths, rows.column("words").to_pylist(), strict=True)):
        del way[1 + _shared(last, path) if k else 0 :]
        for depth in range(len(way), len(counts) + 1):
            parents.append(way[-1] if way else -1)
            way.append(len(depths))
            depths.append(depth)
            least.append(conv_id)
            convs.append(0)
            words.append(counts[depth - 1] if depth else 0)
        for node in way:
            convs[node] += 1
            least[node] = min(least[node], conv_id)
        ends[way[-1]].append(conv_id)
        last = path
        if k in (0, len(ids) - 1):
            open_to = max(before if k == 0 else -1, after if k == len(ids) - 1 else -1)
            names |= {node: hashlib.sha256(path[: KEY * depth]).digest() for depth, node in enumerate(way[: open_to + 1])}
    children, leaves, saved = ([0] * len(depths) for _ in range(3))
    for node in range(len(depths) - 1, -1, -1):  # children follow their parents
        if node not in names:
            leaves[node] = leaves[node] or 1
            saved[node] += (convs[node] - 1) * words[node]
            if (up := parents[node]) >= 0:
                children[up] += 1
                leaves[up] += leaves[node]
                saved[up] += saved[node]
    return pa.table({
        "conv_id": pa.array(least, pa.int64()), "depth": pa.array(depths, pa.int64()),
        "parent_conv_id": pa.array([least[up] if up >= 0 and up not in names else None for up in parents], pa.int64()),
        "n_convs": pa.array(convs, pa.int64()), "n_children": pa.array(children, pa.int64()),
        "n_leaves": pa.array(leaves, pa.int64()), "saved_tokens": pa.array(saved, pa.int64()),
        "ends_sha256": pa.array([None if k in names else hashlib.sha256(_joined(ends.get(k, []))).hexdigest() for k in range(len(depths))], pa.string()),
        "name": pa.array([names.get(k) for k in range(len(depths))], pa.binary()),
        "parent_name": pa.array([names.get(up) for up in parents], pa.binary()),
        "words": pa.array(words, pa.int64()),
        "ends": pa.array([_joined(ends[k]) if k in names and k in ends else None for k in range(len(depths))], pa.binary()),
    })


def _add_up(skeleton: pa.Table) -> pa.Table:
    """Whole sums of the skeleton's nodes, from those of their finished children."""
    nodes = {x["name"]: x for x in skeleton.sort_by([("depth", "descending")]).to_pylist()}
    for node in nodes.values():
        node["n_leaves"] = node["n_leaves"] or 1
        node["saved_tokens"] += (node["n_convs"] - 1) * node["words"]
        if up := nodes.get(node["parent_name"]):
            node["parent_conv_id"] = up["conv_id"]
            up["n_children"] += 1
            up["n_leaves"] += node["n_leaves"]
            up["saved_tokens"] += node["saved_tokens"]
    names = ["name", "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]
    return pa.table({k: pa.array([x.get(k) for x in nodes.values()], pa.binary() if k == "name" else pa.int64()) for k in names})


def _hash_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """SHA-256 of each name's ``ends``, which come in order, one after the other."""
    name, found = None, None
    result = lambda: pa.record_batch({"name": pa.array([name], pa.binary()), "ends_sha256": [found.hexdigest()]})
    for batch in batches:
        for row in batch.to_pylist():
            if row["name"] == name:
                found.update(b",")
            else:
                if found:
                    yield result()
                name, found = row["name"], hashlib.sha256()
            found.update(row["ends"])
    if found:
        yield result()


def prefix_trie(conversations: DataFrame, turns_per_shard: int = TURNS_PER_SHARD) -> DataFrame:
    """One row for each distinct start of the conversations (conv_id, turns as an array
    of role and text), from the empty one at depth 0 on.

    ``conv_id`` is the smallest conversation with this start, ``parent_conv_id`` that of
    the start without its last turn, ``n_convs`` the number with this start, ``n_children``
    that of longer starts by one turn, ``n_leaves`` that of nodes below without children
    (itself if it has none) and ``saved_tokens`` the words that needn't be read again when
    every start is read once. ``ends_sha256`` digests the ids of the conversations that
    end here, in order and joined by commas.

    Null roles, texts and lists of turns count as empty ones. Conversations without turns
    end at depth 0; those without conv_id are left out, and those that share one count
    each. An empty table has no nodes. Other columns are ignored.
    """
    paths = stage(_paths(conversations), "paths")
    shards = 1 + (paths.agg(F.sum(1 + F.size("words"))).first()[0] or 0) // turns_per_shard
    dealt = paths.repartitionByRange(shards, "path", "conv_id").withColumn("shard", F.spark_partition_id())
    dealt = stage(dealt, "sorted-paths")
    # Two paths a shard reach the driver, and two numbers a shard return to the tasks.
    edges = dealt.groupBy("shard").agg(F.min("path").alias("first"), F.max("path").alias("last")).orderBy("shard").collect()
    common = [-1, *(_shared(bytes(a["last"]), bytes(b["first"])) for a, b in zip(edges[:-1], edges[1:], strict=True)), -1]
    depths = {x["shard"]: (common[k], common[k + 1]) for k, x in enumerate(edges)}

    def finish(key: tuple, rows: pa.Table) -> pa.Table:
        shard = key[0].as_py()
        nodes = _shard_nodes(rows, *depths[shard])
        return nodes.append_column("shard", pa.array([shard] * len(nodes), pa.int32()))

    nodes = dealt.groupBy("shard").applyInArrow(finish, f"{NODE}, name binary, parent_name binary, words long, ends binary, shard int")
    nodes = stage(nodes, "trie-nodes")
    done = nodes.where("name is null")
    # The skeleton has no more rows than shards times the turns that neighbours share.
    sums = [F.sum(x).alias(x) for x in ("n_convs", "n_children", "n_leaves", "saved_tokens")]
    least = [F.min("conv_id").alias("conv_id"), F.first("parent_name").alias("parent_name"), F.first("depth").alias("depth"), F.first("words").alias("words")]
    skeleton = nodes.where("name is not null").groupBy("name").agg(*least, *sums).groupBy().applyInArrow(
        _add_up, "name binary, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long")
    skeleton = stage(skeleton, "trie-skeleton")
    ends = nodes.where("ends is not null").select("name", "shard", "ends").repartition("name").sortWithinPartitions("name", "shard")
    ends = ends.mapInArrow(_hash_ends, "name binary, ends_sha256 string")
    columns = [x.split()[0] for x in NODE.split(", ")]
    whole = skeleton.join(ends, "name", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit(b""), 256)))
    parents = skeleton.select(F.col("name").alias("parent_name"), F.col("conv_id").alias("above"))
    below = done.join(F.broadcast(parents), "parent_name", "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "above"))
    return below.select(columns).unionByName(whole.select(columns))

