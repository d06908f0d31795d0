"""Prefix trie of conversations: which openings they share, and what a shared cache of them saves.

Every turn becomes a 16-byte id, and a conversation the row of its turns' ids.
Equal conversations are one row. The rows are dealt into range shards. In each
shard, padded matrices of turn ids are sorted with `lexsort`; a change in a
column or in one before it marks where a node starts, and `reduceat` adds up the
nodes of all depths at once. Nodes at a shard's border go on in the next shard:
only these are put together afterwards.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablecontracts.functions.salting import join_per_key

#: Turns that one shard holds on average, at most.
SHARD_TURNS = 1 << 20
_ID = 16
#: Turns of a conversation that stand in one matrix; longer ones go on in the next matrix.
_WIDTH = 16
_NOBODY = hashlib.sha256(b"").hexdigest()
_NODE = ("conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, "
         "saved_tokens long, ends_sha256 string, key binary, parent_key binary")
_SHARD = "shard long, first binary, first_sizes array<long>, last binary"


def _turn_id(role: Column, text: Column) -> Column:
    return F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))


def _paths(turns: DataFrame, ids: DataFrame | None) -> DataFrame:
    """Each conversation with its turns' ids, end to end, and the bytes of their texts."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    rows = turns.select("conv_id", F.struct("turn", role.alias("role"), _turn_id(role, text).alias("id"),
                                            F.octet_length(text).cast("long").alias("size")).alias("said"))
    if ids is not None:
        rows = rows.unionAll(ids.select("conv_id", F.lit(None).cast(rows.schema["said"].dataType)))
    said = F.sort_array(F.collect_list("said"))
    return (rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(said.alias("said"))
            .select("conv_id", F.unhex(F.array_join("said.id", "")).alias("path"), F.col("said.size").alias("sizes")))


def _joined_ids(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Neighbouring rows with one path as one row with their ids, of rows sorted by path and conv_id."""
    for batch in batches:
        paths, ids = batch.column("path").to_pylist(), batch.column("conv_id").to_numpy()
        starts = [i for i in range(len(paths)) if i == 0 or paths[i] != paths[i - 1]]
        ends = [*starts[1:], len(paths)]
        yield pa.RecordBatch.from_arrays([
            batch.column("path").take(pa.array(starts, pa.int64())), batch.column("sizes").take(pa.array(starts, pa.int64())),
            pa.array(ids[starts] if starts else [], pa.int64()), pa.array(np.subtract(ends, starts) if starts else [], pa.int64()),
            pa.array([",".join(map(str, ids[a:b].tolist())) for a, b in zip(starts, ends)], pa.string())],
            ["path", "sizes", "conv_id", "n", "ids"])


def _matrix(turns: np.ndarray, starts: np.ndarray, lengths: np.ndarray, rows: np.ndarray, at: int) -> np.ndarray:
    """Turns `at` to `at + _WIDTH` of the rows, two numbers each, padded with zeros."""
    columns = at + np.arange(_WIDTH)
    inside = columns < lengths[rows, None]
    out = np.zeros((len(rows), _WIDTH, 2), np.uint64)
    out[inside] = turns[(starts[rows, None] + columns)[inside]]
    return out


def sorted_rows(turns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of rows by their turns, shorter ones first, and the turns that each shares with the one before.

    `turns` has all rows' turns end to end. Equal rows keep their order. The
    first row shares -1 turns.
    """
    starts = np.cumsum(lengths) - lengths
    by_length = np.argsort(lengths, kind="stable")
    ordered = lengths[by_length]
    rows = by_length[:0]
    to = len(lengths)
    # From the last turns to the first ones: each sort keeps the order of the sorts before.
    for at in range(int(lengths.max(initial=0) - 1) // _WIDTH * _WIDTH, -1, -_WIDTH):
        since = int(np.searchsorted(ordered, at, "right"))
        rows = np.concatenate([by_length[since:to], rows])
        to = since
        keys = _matrix(turns, starts, lengths, rows, at).reshape(len(rows), -1)
        rows = rows[np.lexsort(keys.T[::-1])]
    order = np.concatenate([by_length[:to], rows])

    shared = np.zeros(len(order), np.int64)
    pairs, at = np.arange(1, len(order)), 0
    while len(pairs):
        one, other = order[pairs - 1], order[pairs]
        changed = (_matrix(turns, starts, lengths, one, at) != _matrix(turns, starts, lengths, other, at)).any(axis=2)
        same = (~np.logical_or.accumulate(changed, axis=1)).sum(axis=1)
        least = np.minimum(lengths[one], lengths[other])
        shared[pairs] = np.minimum(at + same, least)
        at += _WIDTH
        pairs = pairs[(same == _WIDTH) & (least > at)]
    shared[:1] = -1
    return order, shared


def _prefix_keys(path: bytes) -> list[bytes]:
    """A key for each depth of the path, from the root."""
    digest = hashlib.blake2b(digest_size=_ID)
    keys = [digest.digest()]
    for at in range(0, len(path), _ID):
        digest.update(path[at:at + _ID])
        keys.append(digest.digest())
    return keys


def _shard_nodes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of one shard; those on its first and last path have keys, and the root tells the paths."""
    batches = [b for b in batches if b.num_rows]
    if not batches:
        return
    rows = pa.Table.from_batches(batches).sort_by("conv_id").combine_chunks()
    paths = rows["path"].to_pylist()
    lengths = np.array([len(p) // _ID for p in paths], np.int64)
    turns = np.frombuffer(b"".join(paths), ">u8").astype(np.uint64).reshape(-1, 2)
    order, shared = sorted_rows(turns, lengths)

    # Rows of one conversation text stand together, by conv_id: their ids are hashed in turn.
    equal = np.zeros(len(order), bool)
    equal[1:] = (shared[1:] == lengths[order[1:]]) & (shared[1:] == lengths[order[:-1]])
    heads = np.flatnonzero(~equal)
    texts = rows["ids"].take(pa.array(order)).to_pylist()
    ends = [hashlib.sha256(",".join(texts[a:b]).encode()).hexdigest() for a, b in zip(heads, [*heads[1:], len(order)])]
    weight = np.add.reduceat(rows["n"].to_numpy()[order], heads)
    order, shared = order[heads], shared[heads]
    least, lengths = rows["conv_id"].to_numpy()[order], lengths[order]
    goes_on = np.append(shared[1:] == lengths[:-1], False)

    # One cell for each row and depth, the root's depth 0 included.
    row = np.repeat(np.arange(len(order)), lengths + 1)
    first = np.cumsum(lengths + 1) - lengths - 1
    depth = np.arange(len(row)) - first[row]
    size = np.zeros(len(row), np.int64)
    size[depth > 0] = rows["sizes"].take(pa.array(order)).combine_chunks().flatten().to_numpy()
    new = shared[row] < depth

    def to_end(values: np.ndarray) -> np.ndarray:
        """The sum from each cell to the end of its row."""
        sums = np.cumsum(values)
        return sums[(first + lengths)[row]] - sums + values

    by_depth = np.argsort(depth, kind="stable")
    starts = np.flatnonzero(new[by_depth])
    node = np.empty(len(row), np.int64)
    node[by_depth] = np.cumsum(new[by_depth]) - 1

    def each_node(values: np.ndarray, how: np.ufunc = np.add) -> np.ndarray:
        return how.reduceat(values[by_depth].astype(np.int64), starts)

    top = by_depth[starts]
    parent = np.where(depth[top] > 0, node[top - 1], -1)
    conv_id = each_node(least[row], np.minimum)
    keys: list[bytes | None] = [None] * len(top)
    for at in (0, len(order) - 1):
        cells = node[first[at]:first[at] + lengths[at] + 1].tolist()
        for i, key in zip(cells, _prefix_keys(paths[order[at]]), strict=True):
            keys[i] = key
    whole = lengths[row[top]] == depth[top]
    rest = [None] * (len(top) - 1)
    yield pa.RecordBatch.from_arrays([
        pa.array(conv_id), pa.array(depth[top]), pa.array(conv_id[parent], mask=parent < 0),
        pa.array(each_node(weight[row])), pa.array(each_node((depth < lengths[row]) & (shared[row] <= depth))),
        pa.array(each_node(~goes_on[row])), pa.array(each_node(weight[row] * to_end(size) - to_end(size * new))),
        pa.array([ends[r] if w else None for r, w in zip(row[top].tolist(), whole.tolist())], pa.string()),
        pa.array(keys, pa.binary()), pa.array([keys[p] if p >= 0 else None for p in parent.tolist()], pa.binary()),
        pa.array([TaskContext.get().partitionId(), *rest], pa.int64()), pa.array([paths[order[0]], *rest], pa.binary()),
        pa.array([size[1:lengths[0] + 1].tolist(), *rest], pa.list_(pa.int64())), pa.array([paths[order[-1]], *rest], pa.binary())],
        [f.split()[0] for f in f"{_NODE}, {_SHARD}".split(", ")])


def _border_changes(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """What the shards of both sides of a border counted twice, for each node that goes on beyond it."""
    for batch in batches:
        rows = []
        for before, path, sizes in zip(*(batch.column(k).to_pylist() for k in ("before", "first", "first_sizes")), strict=True):
            keys = _prefix_keys(path)
            shared = next((k for k, (a, b) in enumerate(zip(_prefix_keys(before), keys)) if a != b),
                          min(len(before), len(path)) // _ID + 1) - 1
            no_leaf = shared == len(before) // _ID
            sums = np.cumsum([0, *sizes[:shared][::-1]])[::-1].tolist()
            rows += [(keys[d], -int(d < shared), -int(no_leaf), sums[max(d - 1, 0)]) for d in range(shared + 1)]
        columns = list(zip(*rows, strict=True)) or [[]] * 4
        yield pa.RecordBatch.from_arrays([pa.array(columns[0], pa.binary()), *(pa.array(c, pa.int64()) for c in columns[1:])],
                                         ["key", "n_children", "n_leaves", "saved_tokens"])


def prefix_trie(turns: DataFrame, work: str, ids: DataFrame | None = None) -> DataFrame:
    """One row for each distinct opening of the conversations, from the root without turns.

    `turns` has conv_id (a whole number), turn, role and text; other columns are
    ignored. A conversation is its turns in the order of `turn`, null first; equal
    turns stand by role, then in a fixed order. A null role or text counts as
    empty. Rows without a conv_id belong to no conversation. `ids` may name
    conversations (conv_id) that have no turns. Without any conversation there
    are no nodes.

    Columns: conv_id, the smallest of the conversations that start so; depth,
    the opening's turns; parent_conv_id, the conv_id of the opening with one turn
    less; n_convs; n_children; n_leaves, the openings within this one's subtree
    that none goes on from; saved_tokens, over the subtree, the bytes of each last
    turn's text once for every conversation but the first; ends_sha256, the
    SHA-256 of the conv_ids that end here, in ascending order with commas.

    A conversation's turn ids (16 bytes each) are held in one task, texts never.
    Intermediate tables are written under `work`.
    """
    spark = turns.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    paths = kept(_paths(turns, ids), "paths")
    merged = kept(paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id").mapInArrow(
        _joined_ids, "path binary, sizes array<long>, conv_id long, n long, ids string"), "merged")
    count = merged.agg(F.sum(F.size("sizes") + 1)).first()[0] or 0
    shards = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-count // SHARD_TURNS))
    nodes = kept(merged.repartitionByRange(shards, "path").mapInArrow(_shard_nodes, f"{_NODE}, {_SHARD}"), "nodes")

    # One number for each shard: which one comes next.
    numbers = sorted(r.shard for r in nodes.where("shard is not null").select("shard").collect())
    next_ones = spark.createDataFrame(list(zip(numbers, numbers[1:])), "shard long, next long")
    changes = (next_ones.join(nodes.select("shard", F.col("last").alias("before")), "shard")
               .join(nodes.select(F.col("shard").alias("next"), "first", "first_sizes"), "next")
               .select("before", "first", "first_sizes")
               .mapInArrow(_border_changes, "key binary, n_children long, n_leaves long, saved_tokens long"))

    least, most = ("conv_id",), ("depth", "ends_sha256", "parent_key")
    sums = ("n_convs", "n_children", "n_leaves", "saved_tokens")
    border = kept(nodes.where("key is not null").select("key", *least, *most, *sums)
                  .unionByName(changes, allowMissingColumns=True).groupBy("key")
                  .agg(*(F.min(c).alias(c) for c in least), *(F.max(c).alias(c) for c in most),
                       *(F.sum(c).alias(c) for c in sums)), "border")
    parents = border.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    columns = ["conv_id", "depth", "parent_conv_id", *sums[:3], "saved_tokens", F.coalesce("ends_sha256", F.lit(_NOBODY)).alias("ends_sha256")]
    inner = nodes.where("key is null")
    return (border.join(parents, "parent_key", "left").select(columns)
            .unionAll(inner.where("parent_key is null").select(columns))
            .unionAll(join_per_key(inner.where("parent_key is not null").drop("parent_conv_id"), parents, "parent_key").select(columns)))
