"""Exact join of texts by the Jaccard similarity of their word shingles, over R-trees of count vectors.

A text's shingles are hashed into groups, and the numbers of shingles in each
group are its point. Two texts share at most the sum of the smaller coordinates.
An R-tree bounds this for whole leaves of points, then for the single points of
the leaves that remain; what passes is verified on the full sets.

Similar texts always share one of their first shingles in an order that puts
common shingles last. So every such shingle has a tree of its own, of the texts
that start with it, and nothing has to be compared across trees. A pair belongs
to the tree of the first shingle that it shares: there, it has no more in common
than what both texts hold from that shingle on. Trees of very many texts are split.

Most links only confirm that a text belongs to a group. Hence a first round
links each text to the likeliest one before it alone. The second one verifies
all pairs of texts that are not connected yet.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.functions.salting import is_small
from tablecontracts.llm.frequent import frequent_bits, is_set
from tablecontracts.llm.graphs import components
from tablecontracts.llm.words import blocks, find_words, mixed, runs, text_of
from tablecontracts.sources.tables import TableFolder, new_work_dir

SHINGLE = 4
SIMILARITY = 85
#: Groups that shingles are hashed into: the coordinates of a point.
GROUPS = 128
#: Texts with a shingle in common from which on it counts as common.
COMMON = 64
#: Shingles are counted whose hashes lie below this bound. First shingles have the lowest hashes, so others hardly matter.
_COUNTED = np.uint64((3 << 64) // 10)
#: First shingles by which the first round finds texts.
_FIRST_KEYS = 3
#: First shingles, of all and of those that may be common, by which a pair that meets in several trees is told to be another tree's.
_TOLD_BY = 6
_LEAF = 32
#: Texts that one tree holds, about.
_TREE = 512
_PAIRS_AT_ONCE = 1 << 15


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles of four words as sorted hashes; a shorter text is one shingle."""
    words = find_words(text_of(texts))
    windows = runs(words.hashes, SHINGLE)
    return [np.unique(windows[a:b - SHINGLE + 1]) if b - a >= SHINGLE
            else runs(words.hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else windows[:0]
            for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist())]


def _low_shingles(batch: pa.RecordBatch) -> np.ndarray:
    """The shingles of a block's texts with low hashes, as often as they stand there."""
    words = find_words(text_of(batch.column("text")))
    rows, count = words.rows(), np.diff(words.first)
    inside = np.flatnonzero(rows[:len(rows) - SHINGLE + 1] == rows[SHINGLE - 1:])
    short = [runs(words.hashes[a:a + n], n) ^ np.uint64(n) for a, n in zip(words.first[:-1].tolist(), count.tolist()) if 0 < n < SHINGLE]
    shingles = np.concatenate([runs(words.hashes, SHINGLE)[inside], *short])
    return shingles[shingles < _COUNTED]


def first_shingles(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """So many of a set's first shingles that every similar set has one of them among its own first ones.

    The order is by hash, common shingles last. `shingles` is sorted.
    """
    needed = -(-SIMILARITY * len(shingles) // 100)
    return np.concatenate([shingles[~common], shingles[common]])[:len(shingles) - needed + 1]


def points(sets: list[np.ndarray]) -> np.ndarray:
    """The counts of each set's shingles by group, up to 255."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    groups = (mixed(np.concatenate(sets)) % np.uint64(GROUPS)).astype(np.int64)
    return np.minimum(np.bincount(rows * GROUPS + groups, minlength=len(sets) * GROUPS), 255).astype(np.uint8).reshape(-1, GROUPS)


def _signed(docs: DataFrame, maps: Broadcast) -> DataFrame:
    """Each document's set: its size, digest (node), point, and the first shingles that other texts have too (keys).

    `rests` has the number of shingles from each key on, in their order, and
    `rare` that of the keys before those that may be common.
    `maps` holds the bitmaps of shingles that several texts have, and that very many have.
    """
    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, common = maps.value
        for batch in blocks(batches):
            sets = shingle_sets(batch.column("text"))
            nodes, vectors, keys, rests, rare = ([None] * len(sets) for _ in range(5))
            full = [i for i, s in enumerate(sets) if len(s)]
            if full:
                values = np.concatenate(sets)
                ends = np.cumsum([len(sets[i]) for i in full])
                starts = np.append(0, ends[:-1])
                sums, marks = np.add.reduceat(mixed(values), starts), np.bitwise_xor.reduceat(mixed(values + np.uint64(1)), starts)
                is_common, counts = is_set(common, values), points([sets[i] for i in full])
                for k, (i, a, b) in enumerate(zip(full, starts.tolist(), ends.tolist())):
                    first = first_shingles(values[a:b], is_common[a:b])
                    at = np.flatnonzero(is_set(repeated, first) | (first >= _COUNTED))
                    nodes[i] = sums[k].tobytes() + marks[k].tobytes()
                    vectors[i], keys[i], rests[i] = counts[k].tobytes(), first[at].view(np.int64), (b - a - at).astype(np.int32)
                    rare[i] = int(np.searchsorted(at, np.count_nonzero(~is_common[a:b] & (values[a:b] < _COUNTED))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(nodes, pa.binary()), pa.array(vectors, pa.binary()), pa.array(keys, pa.list_(pa.int64())),
                 pa.array(rests, pa.list_(pa.int32())), pa.array(rare, pa.int32())],
                ["doc_id", "text_key", "n_shingles", "node", "point", "keys", "rests", "rare"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.mapInArrow(sign, f"doc_id {kind}, text_key long, n_shingles long, node binary, point binary, keys array<long>, "
                                 "rests array<int>, rare int")


def _may_be_similar(shared: np.ndarray, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Whether sets of these sizes can be similar with so many shingles in common."""
    return (100 + SIMILARITY) * shared >= SIMILARITY * (one + other)


class Tree:
    """Points in leaves, each with the largest and smallest values of its points.

    `trees` tells the tree of each row, ascending. `sizes` are the sets' sizes,
    `roots` the components, and `home` is false for rows that only visit a tree.
    `rests` limits what a set can share with others of its tree (default: its size).
    """

    def __init__(self, trees: np.ndarray, counts: np.ndarray, sizes: np.ndarray, roots: np.ndarray, home: np.ndarray,
                 rests: np.ndarray | None = None):
        # Sort-tile: by size, in tiles of some leaves by where the first groups' shingles lie.
        by_size = np.lexsort((sizes, trees))
        rank = np.empty(len(trees), np.int64)
        rank[by_size] = np.arange(len(trees))
        lean = counts[:, :GROUPS // 4].sum(axis=1, dtype=np.int64)
        self.order = np.lexsort((lean, rank // (8 * _LEAF), trees))
        self.trees, self.counts, self.sizes, self.roots, self.home = (x[self.order] for x in (trees, counts, sizes, roots, home))
        self.rests = self.sizes if rests is None else rests[self.order]
        # What counts beyond 255 have lost.
        self.lost = self.sizes - self.counts.sum(axis=1, dtype=np.int64)
        starts = np.flatnonzero(np.append(True, self.trees[1:] != self.trees[:-1]))
        ends = np.append(starts[1:], len(trees))
        self.leaves = np.concatenate([np.arange(a, b, _LEAF) for a, b in zip(starts.tolist(), ends.tolist())])
        self.ends = np.append(self.leaves[1:], len(trees))

    def pairs(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Rows that may be similar, in different components and the same tree, and their greatest similarity."""
        most = [np.maximum.reduceat(x, self.leaves) for x in (self.counts, self.lost, self.sizes, self.roots, self.home, self.rests)]
        low_size, low_root = np.minimum.reduceat(self.sizes, self.leaves), np.minimum.reduceat(self.roots, self.leaves)
        tree = self.trees[self.leaves]
        first = np.searchsorted(tree, tree)
        found = []
        # A leaf meets itself and the leaves before it in its tree.
        one, other = _spread(np.arange(len(tree)), first, np.arange(len(tree)) + 1)
        open_ = ((low_root[one] != most[3][other]) | (most[3][one] != low_root[other])) & (most[4][one] | most[4][other])
        open_ &= (100 * most[2][one] >= SIMILARITY * low_size[other]) & (100 * most[2][other] >= SIMILARITY * low_size[one])
        one, other = one[open_], other[open_]
        for at in range(0, len(one), _PAIRS_AT_ONCE):
            a, b = one[at:at + _PAIRS_AT_ONCE], other[at:at + _PAIRS_AT_ONCE]
            bound = np.minimum(most[0][a], most[0][b]).sum(axis=1, dtype=np.int64) + np.minimum(most[1][a], most[1][b])
            left = _may_be_similar(np.minimum(bound, np.minimum(most[5][a], most[5][b])), low_size[a], low_size[b])
            found.append((a[left], b[left]))
        one, other = (np.concatenate(x) for x in zip(*found)) if found else (one, other)

        found = []
        for at in range(0, len(one), _PAIRS_AT_ONCE // _LEAF):
            leaf, before = one[at:at + _PAIRS_AT_ONCE // _LEAF], other[at:at + _PAIRS_AT_ONCE // _LEAF]
            pair, a = _spread(np.arange(len(leaf)), self.leaves[leaf], self.ends[leaf])
            pair, b, a = _spread(pair, self.leaves[before][pair], np.minimum(self.ends[before][pair], a), a)
            left = (self.roots[a] != self.roots[b]) & (self.home[a] | self.home[b])
            left &= (100 * self.sizes[a] >= SIMILARITY * self.sizes[b]) & (100 * self.sizes[b] >= SIMILARITY * self.sizes[a])
            left &= _may_be_similar(np.minimum(self.rests[a], self.rests[b]), self.sizes[a], self.sizes[b])
            a, b = a[left], b[left]
            for k in range(0, len(a), _PAIRS_AT_ONCE):
                x, y = a[k:k + _PAIRS_AT_ONCE], b[k:k + _PAIRS_AT_ONCE]
                bound = np.minimum(self.counts[x], self.counts[y]).sum(axis=1, dtype=np.int64) + np.minimum(self.lost[x], self.lost[y])
                left = _may_be_similar(bound, self.sizes[x], self.sizes[y])
                found.append((x[left], y[left], bound[left] / (self.sizes[x] + self.sizes[y])[left]))
        if not found:
            return one[:0], one[:0], np.zeros(0)
        return tuple(np.concatenate(x) for x in zip(*found))


def _spread(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray, *along: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each id with every number from its start to before its end, and further columns repeated."""
    sizes = np.maximum(ends - starts, 0)
    numbers = np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    return np.repeat(ids, sizes), numbers, *(np.repeat(x, sizes) for x in along)


def _compared(rows: DataFrame, nearest: bool) -> DataFrame:
    """Pairs of nodes (a, b) that their points leave open.

    `rows` has key, part, node, size, rest, point, root, home and earlier; each key
    and part is a tree. With `nearest`, each row gives the pair with the likeliest one
    before it. Otherwise a pair that also shares one of its `earlier` keys is left
    to that key's tree. Pairs of which no row is at home are left to the tree where one is.
    """

    def pairs_of(table: pa.Table) -> pa.RecordBatch:
        table = table.combine_chunks()
        keys, parts, sizes, rests = (table[c].to_numpy() for c in ("key", "part", "size", "rest"))
        trees = np.cumsum(np.append(0, (keys[1:] != keys[:-1]) | (parts[1:] != parts[:-1])))
        counts = np.frombuffer(b"".join(table["point"].to_pylist()), np.uint8).reshape(-1, GROUPS)
        # Roots only have to be told apart: they are numbered in their order of appearance.
        roots = table["root"].combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64)
        tree = Tree(trees, counts, sizes, roots, table["home"].to_numpy(zero_copy_only=False), rests.astype(np.int64))
        a, b, likely = tree.pairs()
        if nearest and len(a):
            order = np.lexsort((-likely, a))
            first = order[np.append(True, a[order][1:] != a[order][:-1])]
            a, b = a[first], b[first]
        elif len(a):
            used = np.unique(np.append(a, b))
            keys = table["earlier"].combine_chunks().take(pa.array(tree.order[used]))
            ends = np.cumsum(keys.value_lengths().to_numpy())
            keys = np.split(keys.flatten().to_numpy(), ends[:-1])
            earlier = {row: set(own.tolist()) for row, own in zip(used.tolist(), keys)}
            new = [earlier[x].isdisjoint(earlier[y]) for x, y in zip(a.tolist(), b.tolist())]
            a, b = a[new], b[new]
        nodes = table["node"].take(pa.array(tree.order)).combine_chunks()
        return pa.RecordBatch.from_arrays([nodes.take(pa.array(a)), nodes.take(pa.array(b))], ["a", "b"])

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: pa.Table | None = None
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([batch])
            held = table if held is None else pa.concat_tables([held, table])
            keys, parts = held["key"].to_numpy(), held["part"].to_numpy()
            last = int(np.argmax((keys == keys[-1]) & (parts == parts[-1])))
            if last:
                yield pairs_of(held.slice(0, last))
                held = held.slice(last)
            elif held.num_rows > 16 * _TREE:
                # Of one tree with very many visitors, only the rows at home have to meet the rest.
                yield pairs_of(held)
                held = held.filter(held["home"])
        if held is not None:
            yield pairs_of(held)

    dealt = rows.repartition("key", "part").sortWithinPartitions("key", "part", F.desc("home"))
    return dealt.select("key", "part", "node", "size", "rest", "point", "root", "home", "earlier").mapInArrow(compare, "a binary, b binary")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full sets are similar; texts has node and text."""
    both = (pairs.join(texts.select(F.col("node").alias("a"), "text"), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"))

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            similar = []
            for x, y in zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other"))):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                similar.append(100 * shared >= SIMILARITY * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    return both.select("a", "b", "text", "other").mapInArrow(confirm, "a binary, b binary")


def similar_texts(docs: DataFrame, work: str) -> DataFrame:
    """Each document's component of similar texts: doc_id, n_shingles, component_id.

    Documents are linked where 100 * intersection >= 85 * union of their distinct
    shingles of four words (A-Z as a-z, words between white space). A text of
    fewer words is one shingle; one without words, or null, is linked with
    nothing. component_id is the smallest doc_id that links reach. Every row
    gives a row; rows with equal ids and different texts are linked by their
    texts alone, and null ids are never a component's id unless all its ids are
    null. Other columns are ignored. Intermediate tables are written under `work`.
    """
    spark = docs.sparkSession

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    maps = spark.sparkContext.broadcast(frequent_bits(docs.select("text"), _low_shingles, [2, COMMON]))
    signed = kept(_signed(keyed, maps), "signed")
    maps.destroy()
    nodes = kept(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("example"),
        F.first("n_shingles").alias("size"), F.first("point").alias("point"), F.first("keys").alias("keys"),
        F.first("rests").alias("rests"), F.first("rare").alias("rare")), "nodes")
    places = (nodes.select("node", F.posexplode(F.arrays_zip("keys", "rests")).alias("k", "place"))
              .select("node", "k", F.col("place.keys").alias("key"), F.col("place.rests").alias("rest")).repartition("key"))
    # Keys of the very same texts would make the same tree many times: the first one in the order of shingles stands for all.
    digest = F.xxhash64("node")
    several = (places.groupBy("key").agg(F.count("*").alias("n"), F.min(digest).alias("least"), F.bit_xor(digest).alias("mark"),
                                         F.min_by("k", digest).alias("k"))
               .where("n > 1").groupBy("n", "least", "mark").agg(F.min_by("key", "k").alias("key")).select("key", "n"))
    # Neither side has a bound on its size, so both are always shuffled.
    members = kept(places.join(several.hint("merge"), "key"), "members")
    points_of = nodes.join(members.select("node").distinct(), "node", "left_semi").select(
        "node", "point", "rare", F.slice("keys", 1, _TOLD_BY).alias("told_by"),
        F.slice("keys", F.col("rare") + 1, _TOLD_BY).alias("then_by"))

    def texts_of(pairs: DataFrame) -> DataFrame:
        """One text for each node of the pairs."""
        ends = pairs.select(F.col("a").alias("node")).unionAll(pairs.select("b")).distinct()
        wanted = ends.join(nodes, "node").select("node", "example.doc_id", "example.text_key")
        wanted = F.broadcast(wanted) if is_small(wanted) else wanted.hint("merge")
        return keyed.alias("d").join(wanted.alias("w"), F.expr("d.doc_id <=> w.doc_id and d.text_key = w.text_key")).select(
            "w.node", "d.text").dropDuplicates(["node"])

    roots = nodes.select("node", "size", F.col("node").alias("root"))
    links = None
    for step, nearest in enumerate((True, False)):
        here = members.where(F.col("k") < _FIRST_KEYS) if step == 0 else members
        here = here.join(roots, "node")
        by_root = here.groupBy("key", "root").agg(F.count("*").alias("n"), F.min("size").alias("low"), F.max("size").alias("high"))
        # Trees that are one component need no look, nor do two texts of too different sizes. Elsewhere, texts of
        # the component with the most texts stay in their part of the tree, and all others visit every part.
        trees = kept(by_root.groupBy("key").agg(F.sum("n").alias("n"), F.max_by("root", F.struct("n", "root")).alias("main"),
                                                F.count("*").alias("roots"), F.min("low").alias("low"), F.max("high").alias("high"))
                     .where(f"roots > 1 and (n > 2 or 100 * low >= {SIMILARITY} * high)")
                     .select("key", "main", F.ceil(F.col("n") / _TREE).cast("int").alias("parts")), f"{step}-trees")
        own = F.pmod(F.xxhash64("key", "node"), F.col("parts")).cast("int")
        visits = F.sequence(F.lit(0), F.col("parts") - 1) if not nearest else F.array("own")
        rows = (here.drop("n").join(trees, "key").withColumn("own", own)
                .withColumn("part", F.explode(F.when(F.col("root") == F.col("main"), F.array("own")).otherwise(visits)))
                .withColumn("home", F.col("part") == F.col("own")).join(points_of, "node")
                .withColumn("earlier", F.slice("told_by", 1, F.lit(0)) if nearest else F.concat(
                    F.slice("told_by", 1, F.col("k")), F.slice("then_by", 1, F.greatest(F.col("k") - F.col("rare"), F.lit(0))))))
        pairs = kept(_compared(rows, nearest).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(),
                     f"{step}-pairs")
        new = _verified(pairs, kept(texts_of(pairs), f"{step}-texts"))
        links = kept(new if links is None else new.unionAll(links), f"{step}-links")
        found = components(links, f"{work}/{step}-components")
        links = found.select(F.col("node").alias("a"), F.col("root").alias("b")).where("a != b")
        roots = kept(nodes.select("node", "size").join(found, "node", "left").select("node", "size", F.coalesce("root", "node").alias("root")),
                     f"{step}-roots")

    named = nodes.select("node", "least_id").join(roots, "node")
    ids = named.groupBy("root").agg(F.min("least_id").alias("component_id"))
    classes = named.join(ids, "root").select("node", "component_id")
    return signed.select("doc_id", "n_shingles", "node").join(classes, "node", "left").select(
        "doc_id", "n_shingles", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The component of similar texts of every document."""
    return similar_texts(TableFolder(spark, folder).table("documents"), new_work_dir(spark, "jaccard-join"))
