"""Near-duplicate documents by MinHash bands and sequential Bayesian verification.

Texts with the same set of word shingles are one node. Nodes that share a band
of MinHash values are candidates. Their signatures are compared some values at
a time; a pair is dropped once the posterior chance that it is similar enough
falls under a chosen miss probability. What survives is verified on the full
shingle sets.

Large groups of similar texts are handled without comparing all their texts.
The first pass verifies only a spanning forest of the likeliest links in each
bucket, the second one every surviving pair that is not connected yet. A pair
that shares several bands is compared in the first of them alone.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablecontracts.llm.graphs import components
from tablecontracts.llm.words import blocks, find_words, mixed, runs, text_of
from tablecontracts.sources.tables import TableFolder, new_work_dir

SHINGLE = 5
SIMILARITY = 75
_BANDS, _ROWS = 30, 5
#: MinHash values of a signature; the first ones also make up the bands.
_HASHES = 450
_BATCH = 50
_BAND_STEP = np.uint64(1 << 8 * _ROWS)
#: Bands that the first pass looks at; it only has to connect most of each group.
_FIRST_BANDS = 8
_MISS = 1e-5
#: Nodes of a bucket that one task compares with each other; larger buckets are split.
_BLOCK = 512
_SEEDS = mixed(np.arange(1, 2 * _HASHES + 1, dtype=np.uint64)).astype(np.uint32)
_MASKS, _FACTORS = _SEEDS[:_HASHES], _SEEDS[_HASHES:] | np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """Each text's distinct shingles of five words as sorted hashes; a shorter text is one shingle."""
    words = find_words(text_of(texts))
    windows = runs(words.hashes, SHINGLE)
    sets = []
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist(), strict=True):
        if b - a >= SHINGLE:
            sets.append(np.unique(windows[a:b - SHINGLE + 1]))
        else:
            sets.append(runs(words.hashes[a:b], b - a) ^ np.uint64(b - a) if b > a else windows[:0])
    return sets


def similar(a: np.ndarray, b: np.ndarray) -> bool:
    """Whether the sets' intersection is at least 75 percent of their union."""
    shared = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * shared >= SIMILARITY * (len(a) + len(b) - shared)


def band_values(signatures: np.ndarray) -> np.ndarray:
    """The values of each signature's bands, one number for each band."""
    values = np.zeros((len(signatures), _BANDS), np.uint64)
    for k in range(_ROWS):
        values = (values << np.uint64(8)) | signatures[:, k:_BANDS * _ROWS:_ROWS]
    return values


def _signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in blocks(batches):
        sets = shingle_sets(batch.column("text"))
        sizes = np.array([len(s) for s in sets], np.int64)
        full = np.flatnonzero(sizes)
        nodes, signatures, bands = ([None] * len(sets) for _ in range(3))
        if len(full):
            values = np.concatenate(sets)
            starts = (np.cumsum(sizes) - sizes)[full]
            sums = np.add.reduceat(mixed(values ^ np.uint64(_SEEDS[0])), starts)
            marks = np.bitwise_xor.reduceat(mixed(values + np.uint64(_SEEDS[1])), starts)
            short = (values >> np.uint64(32)).astype(np.uint32)
            least = np.stack([np.minimum.reduceat((short ^ m) * f, starts)
                              for m, f in zip(_MASKS, _FACTORS, strict=True)], 1)
            own = ((least * np.uint32(0x9E3779B1)) >> np.uint32(24)).astype(np.uint8)
            keys = mixed(band_values(own) + np.arange(1, _BANDS + 1, dtype=np.uint64) * _BAND_STEP).view(np.int64)
            for i, row in enumerate(full.tolist()):
                nodes[row] = sums[i].tobytes() + marks[i].tobytes()
                signatures[row], bands[row] = own[i].tobytes(), keys[i]
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(nodes, pa.binary()),
             pa.array(signatures, pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
            ["doc_id", "text_key", "n_shingles", "node", "signature", "bands"])


def _least_matches() -> list[int]:
    """After each batch of compared values, the fewest equal ones with which a pair may still be similar.

    Under a flat prior, fewer than that leave a chance below the miss
    probability. Compared values are single bytes, which also agree by chance.
    """
    share = np.linspace(0, 1, 2001)
    agree = np.clip(share + (1 - share) / 256, 1e-12, 1 - 1e-12)
    enough = share >= SIMILARITY / 100
    least = []
    for n in range(_BATCH, _HASHES + 1, _BATCH):
        matches = np.arange(n + 1)[:, None]
        chance = matches * np.log(agree) + (n - matches) * np.log(1 - agree)
        chance = np.exp(chance - chance.max(axis=1, keepdims=True))
        least.append(int(np.argmax(chance[:, enough].sum(axis=1) / chance.sum(axis=1) >= _MISS)))
    return least


def _survivors(signatures: np.ndarray, a: np.ndarray, b: np.ndarray, least: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of the pairs (a, b), those that no comparison rules out, with their equal values."""
    equal = np.zeros(len(a), np.int64)
    for k, fewest in zip(range(0, _HASHES, _BATCH), least, strict=True):
        equal = equal + (signatures[a, k:k + _BATCH] == signatures[b, k:k + _BATCH]).sum(axis=1)
        left = equal >= fewest
        a, b, equal = a[left], b[left], equal[left]
    return a, b, equal


def _forest(a: np.ndarray, b: np.ndarray, equal: np.ndarray) -> list[int]:
    """Pairs that connect everything the pairs connect, the likeliest first."""
    root: dict[int, int] = {}

    def find(x: int) -> int:
        while root.setdefault(x, x) != x:
            root[x] = root[root[x]]
            x = root[x]
        return x

    kept, most = [], len(np.union1d(a, b)) - 1
    order = np.lexsort((b, a, -equal))
    for i, x, y in zip(order.tolist(), a[order].tolist(), b[order].tolist(), strict=True):
        x, y = find(x), find(y)
        if x != y:
            root[x] = y
            kept.append(i)
            if len(kept) == most:
                break
    return kept


def _candidates(members: DataFrame, nodes: DataFrame, forest: bool) -> DataFrame:
    """Pairs of nodes (a, b) that their signatures leave open.

    `members` has k, band, node and n (the bucket's size); `nodes` has node,
    signature and root. Pairs with one root are left out. A large bucket is
    split into blocks, and each pair of blocks is compared by itself. Every pair
    comes once, from the first band that it shares.
    """
    parts = F.ceil(F.col("n") / _BLOCK).cast("int")
    own = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    placed = members.join(nodes, "node")
    if not forest:
        # Buckets whose nodes are all connected already are not copied at all.
        several = placed.groupBy("band").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low != high")
        placed = placed.join(several.select("band").hint("merge"), "band")
    spread = (placed.withColumn("parts", parts).withColumn("own", own)
              .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))))
    groups = (spread.groupBy("band", F.least("own", "other").alias("i"), F.greatest("own", "other").alias("j"))
              .agg(F.collect_list(F.struct("node", "signature", "root", "own")).alias("rows"),
                   F.min("k").alias("k"), F.min("root").alias("low"), F.max("root").alias("high"))
              .where("low != high").select("k", "i", "j", "rows"))

    least = _least_matches()

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.column("rows")
            flat = rows.flatten()
            found_a, found_b = [], []
            if len(flat):
                nodes, roots = (flat.field(k).to_numpy(zero_copy_only=False) for k in ("node", "root"))
                signatures = np.frombuffer(b"".join(flat.field("signature").to_pylist()), np.uint8).reshape(-1, _HASHES)
                own = flat.field("own").to_numpy()
                ends = np.cumsum(rows.value_lengths().to_numpy())
                places = (batch.column(x).to_pylist() for x in ("k", "i", "j"))
                for start, end, k, i, j in zip([0, *ends[:-1].tolist()], ends.tolist(), *places, strict=True):
                    order = start + np.argsort(nodes[start:end], kind="stable")
                    a, b = np.triu_indices(end - start, 1)
                    a, b = order[a], order[b]
                    apart = roots[a] != roots[b]
                    if i != j:
                        apart &= own[a] != own[b]
                    a, b = a[apart], b[apart]
                    earlier = band_values(signatures[start:end])[:, :k]
                    for values in earlier.T:
                        new = values[a - start] != values[b - start]
                        a, b = a[new], b[new]
                    a, b, equal = _survivors(signatures, a, b, least)
                    if forest and len(a):
                        kept = _forest(a, b, equal)
                        a, b = a[kept], b[kept]
                    found_a.append(a)
                    found_b.append(b)
            a, b = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (found_a, found_b))
            yield pa.RecordBatch.from_arrays([flat.field("node").take(pa.array(a)), flat.field("node").take(pa.array(b))], ["a", "b"])

    return groups.mapInArrow(compare, "a binary, b binary")


def _verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar; texts has node and text."""
    both = (pairs.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text")), "a")
            .join(texts.select(F.col("node").alias("b"), F.col("text").alias("other")), "b"))

    def confirm(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches):
            sets = zip(shingle_sets(batch.column("text")), shingle_sets(batch.column("other")), strict=True)
            true = pa.array([similar(x, y) for x, y in sets], pa.bool_())
            yield batch.select(["a", "b"]).filter(true)

    return both.select("a", "b", "text", "other").mapInArrow(confirm, "a binary, b binary")


def _classes(docs: DataFrame, work: str) -> DataFrame:
    """For each document its key, number of shingles, root node and component_id; without words, a null root."""
    spark = docs.sparkSession
    kind = docs.select("doc_id").schema[0].dataType.simpleString()

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{work}/{name}")
        return spark.read.parquet(f"{work}/{name}")

    keyed = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"))
    signed = kept(keyed.mapInArrow(
        _signed, f"doc_id {kind}, text_key long, n_shingles long, node binary, signature binary, bands array<long>"), "signed")
    nodes = kept(signed.where("node is not null").groupBy("node").agg(
        F.min("doc_id").alias("least_id"), F.min(F.struct("doc_id", "text_key")).alias("example"),
        F.first("signature").alias("signature"), F.first("bands").alias("bands")), "nodes")
    places = nodes.select("node", F.posexplode("bands").alias("k", "band"))
    buckets = kept(places.groupBy("band").agg(F.count("*").alias("n")).where("n > 1"), "buckets")
    # Neither side of these two joins has a bound on its size, so both are always shuffled.
    members = kept(places.join(buckets.hint("merge"), "band"), "members")
    # One text for each node that has candidates.
    wanted = kept(members.select("node").distinct().join(nodes.select("node", "example"), "node")
                  .select("node", "example.doc_id", "example.text_key"), "wanted").alias("w")
    texts = kept(keyed.alias("d").join(wanted.hint("merge"), F.expr("d.doc_id <=> w.doc_id and d.text_key = w.text_key"))
                 .select("w.node", "d.text").dropDuplicates(["node"]), "texts")

    alone = nodes.select("node", "signature", F.col("node").alias("root"))
    first = kept(_candidates(members.where(F.col("k") < _FIRST_BANDS), alone, forest=True), "first-pairs")
    links = kept(_verified(first, texts), "first-links")
    roots = components(links, f"{work}/first")
    joined = (nodes.select("node", "signature").join(roots, "node", "left")
              .select("node", "signature", F.coalesce("root", "node").alias("root")))
    second = kept(_candidates(members, joined, forest=False).join(first, ["a", "b"], "left_anti"), "second-pairs")
    links = roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionAll(_verified(second, texts))
    roots = components(links, f"{work}/second")

    named = (nodes.select("node", "least_id").join(roots, "node", "left")
             .select("node", "least_id", F.coalesce("root", "node").alias("root")))
    ids = kept(named.groupBy("root").agg(F.min("least_id").alias("component_id")), "ids")
    classes = kept(named.join(ids, "root").select("node", "root", "component_id"), "classes")
    return signed.select("doc_id", "text_key", "n_shingles", "node").join(classes, "node", "left").select(
        "doc_id", "text_key", "n_shingles", "root",
        F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id")).alias("component_id"))

def near_duplicates(docs: DataFrame, work: str) -> DataFrame:
    """Each document's component of near-duplicates: doc_id, n_shingles, component_id, kept.

    Documents are linked where 100 * intersection >= 75 * union of their
    distinct shingles of five words (A-Z as a-z, words between white space). A
    text of fewer words is one shingle; one without words, or null, is linked
    with nothing. component_id is the smallest doc_id that links reach, and the
    document that has it is kept. Every row gives a row. Rows with equal ids and
    different texts are linked by their texts alone; null ids are never a
    component's id unless all its ids are null. Intermediate tables are written
    under `work`.
    """
    return _classes(docs, work).select("doc_id", "n_shingles", "component_id", F.expr("doc_id <=> component_id").alias("kept"))


def without_near_duplicates(docs: DataFrame, work: str) -> DataFrame:
    """The documents, with all their columns, less all but one of each component (see `near_duplicates`).

    The one with the smallest doc_id stays. Of rows repeated with the same id
    and text one stays; texts without words stay for each id.
    """
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    classes = _classes(docs, work)
    chosen = (classes.where("root is not null").groupBy("root").agg(F.min(first).alias("one")).select("one.*")
              .unionAll(classes.where("root is null").select(F.col("doc_id").isNull(), "doc_id", "text_key")))
    one, other = F.xxhash64("doc_id", "text_key"), F.hash("text_key", "doc_id")
    chosen = chosen.select(one.alias("one"), other.alias("other"))
    # The documents' own columns stand apart, whatever their names.
    keyed = docs.select(F.struct("*").alias("doc"), "doc_id", F.xxhash64("text").alias("text_key")).select(
        "doc", one.alias("one"), other.alias("other"))
    return keyed.join(chosen, ["one", "other"], "left_semi").dropDuplicates(["one", "other"]).select("doc.*")


def duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate component of every document."""
    return near_duplicates(TableFolder(spark, folder).table("documents"), new_work_dir(spark, "near-duplicates"))
