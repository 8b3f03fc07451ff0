"""Similarity join of documents by the Jaccard similarity of their word shingles.

Words are what white space separates, with A-Z in lower case. A document's set is
its distinct shingles of k words; with fewer words, the whole sequence is its one
shingle; without words the set is empty and links with nothing. Two documents link
when their intersection has at least ``percent`` per cent of their union. The join
is exact up to equal 64-bit hashes of different shingles.

One minus the similarity is a metric, so documents can be joined by regions around
pivots. Most documents are equally far from any pivot, though, and would fall into
every region. The join therefore narrows in three steps:

1. Equal sets are joined first and go on as one.
2. Hashing deals a set's shingles to classes, more than two linked sets can differ
   in. So they agree in a whole class. Documents with a common passage often agree in
   one by chance, so small sketches then tell apart sets that differ in too much to
   be linked. Sets that pass, directly or through others, form a block. Shingles that
   very many documents share are left out of classes where enough others remain.
3. Within a block, pivots create Voronoi regions. A document also goes to the
   regions of other pivots that are at most twice the largest linking distance
   farther than its own, by the triangle inequality. Regions are joined
   recursively, small ones by comparing all sets. A block that is too large for
   one task is dealt into cells, and each pair of cells is a task.

The result is the connected components of the links. A null text counts as empty.
Rows with a null id have no component. Rows with the same id count as one document
with several texts. Other columns are not read.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from cadence.llm.arrow import batch_of, byte_strings
from cadence.llm.components import components
from cadence.llm.members import member_test
from cadence.session import scratch_path
from cadence.sources.tables import read_table

#: Shingles of a block that one cell holds.
CELL_SHINGLES = 1 << 20
REGION_SETS = 256
PIVOTS = 8
TOKENS_AT_ONCE = 8192
#: Sets of a region that are compared with as many others at once.
SETS_AT_ONCE = 2048
#: Fewest and most bits of a set's sketch. Most sets of over twice as many shingles pass as near.
SKETCH_BITS = (512, 8192)
#: A class that more sets agree in joins them to one block without a look at sketches.
MOST_SKETCHED = 2048
#: Digests of sets that a task remembers.
REMEMBERED = 1 << 20
#: Shingles that a task counts together.
COUNTED_AT_ONCE = 4 << 20
#: No more shingles than this count as common.
MOST_COMMON = 1_000_000
NONE = np.empty(0, np.uint64)

#: Sizes at which the bands begin, each half as long again as the one before.
BANDS = [1]
while BANDS[-1] < 1 << 40:
    BANDS.append(BANDS[-1] * 3 // 2 + 1)

FEATURES_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_shingles", pa.int64()), ("set_key", pa.binary()),
                             ("node", pa.int64()), ("sketch", pa.binary()), ("classes", pa.list_(pa.int64()))])
FEATURES_DDL = "doc_id bigint, n_shingles bigint, set_key binary, node bigint, sketch binary, classes array<bigint>"


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 bits of the output."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: bytes, k: int) -> np.ndarray:
    """The sorted hashes of a text's distinct shingles."""
    words = np.fromiter(map(xxh3_64_intdigest, text.lower().split()), np.uint64)
    if not len(words):
        return words
    n = min(k, len(words))
    shingles = np.full(len(words) - n + 1, n, np.uint64)
    for i in range(n):
        shingles = _mixed(shingles + words[i:len(words) - n + 1 + i])
    return np.unique(shingles)


def without(shingles: np.ndarray, common: np.ndarray) -> np.ndarray:
    """The shingles that aren't among the ``common`` ones. Both are sorted."""
    if not len(common):
        return shingles
    return shingles[common[np.minimum(np.searchsorted(common, shingles), len(common) - 1)] != shingles]


def class_hashes(shingles: np.ndarray, percent: int, common: np.ndarray = NONE) -> np.ndarray:
    """A hash of each class of a set's shingles, the ``common`` ones left out.

    Linked sets of n and m shingles differ in at most ``(n + m) (100 - percent) /
    (100 + percent)``, and so do what is left of them. There are more classes than
    that, so if either fills more of them, both agree in one that isn't empty. A set
    that fills fewer also has the classes of all its shingles, common ones included.
    Should those be too few as well, its first shingles count as classes too: linked
    sets share one of those. The number of classes depends on the size band of the
    larger set; a set near the end of its band also takes part in the next.
    """
    n = len(shingles)
    largest = n * 100 // percent
    home = int(np.searchsorted(BANDS, n, side="right"))
    rare = without(shingles, common)
    found = []
    for band in range(home, int(np.searchsorted(BANDS, largest, side="right")) + 1):
        partner = min(largest, BANDS[band] - 1)
        differ = (n + partner) * (100 - percent) // (100 + percent)
        if not differ:
            continue
        most = 2 * (BANDS[band] - 1) * (100 - percent) // (100 + percent)
        classes = np.uint64(most + most // 8 + 1)
        for kind, part in enumerate((rare, shingles)):
            own = (part >> np.uint64(32)) * classes >> np.uint64(32)
            starts = np.flatnonzero(np.diff(own, prepend=~own[:1]))
            if len(starts):
                sums = np.add.reduceat(_mixed(part), starts)
                found.append(_mixed(sums + _mixed(own[starts] + np.uint64((2 * band + kind) << 40))))
            if len(starts) > differ:
                break
        else:
            found.append(shingles[:differ + 1])
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


def sketch(shingles: np.ndarray) -> bytes:
    """For each of some buckets, whether the set has an odd number of shingles there.
    Two sets differ in at least as many shingles as their sketches in bits."""
    size = min(max(1 << len(shingles).bit_length(), SKETCH_BITS[0]), SKETCH_BITS[1])
    buckets = (shingles % np.uint64(size)).astype(np.int64)
    return np.packbits(np.bincount(buckets, minlength=size).astype(np.uint8) & 1).tobytes()


def folded(bits: bytes, length: int) -> bytes:
    """A set's sketch as it would be with fewer buckets."""
    if len(bits) == length:
        return bits
    return np.bitwise_xor.reduce(np.frombuffer(bits, np.uint8).reshape(-1, length), axis=0).tobytes()


def repeated(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The shingles that occur more than twice, and how often. Sorts them in place, as
    a task holds many."""
    shingles.sort()
    again = shingles[2:][shingles[2:] == shingles[:-2]]
    starts = np.flatnonzero(np.append(True, again[1:] != again[:-1])[:len(again)])
    return again[starts], np.diff(starts, append=len(again)) + 2


def common_shingles(documents: DataFrame, k: int) -> np.ndarray:
    """Shingles that make up more than a millionth of all, so there are fewer than a
    million. Tasks leave out what is rare among the texts that they count together, so
    one near the limit may be missing; the join is exact for any choice."""

    def counted(shingles):
        values, times = repeated(shingles)
        # The row of zero has the number of all shingles.
        return pa.RecordBatch.from_arrays(
            [pa.array(np.append(values.view(np.int64), 0)), pa.array(np.append(times, len(shingles))),
             pa.array(np.arange(len(values) + 1) == len(values))], ["shingle", "times", "total"])

    def counts(batches):
        held, n = np.empty(COUNTED_AT_ONCE, np.uint64), 0
        for batch in batches:
            for text in byte_strings(batch.column(0)):
                own = shingle_set(text, k)
                if n + len(own) > len(held):
                    yield counted(held[:n])
                    n = 0
                if len(own) > len(held):
                    yield counted(own)
                else:
                    held[n:n + len(own)] = own
                    n += len(own)
        yield counted(held[:n])

    path = scratch_path(documents.sparkSession, "common-shingles")
    (documents.select("text").mapInArrow(counts, "shingle bigint, times bigint, total boolean")
     .groupBy("total", "shingle").agg(F.sum("times").alias("times")).write.parquet(path))
    found = documents.sparkSession.read.schema("total boolean, shingle bigint, times bigint").parquet(path)
    total = found.where("total").agg(F.sum("times")).first()[0] or 0
    common = found.where(~F.col("total") & (F.col("times") > total / MOST_COMMON)).select("shingle").toArrow()
    return np.sort(common.column(0).to_numpy().view(np.uint64))


def _features(k: int, percent: int, common: np.ndarray):
    def features(batches):
        # Of equal sets, a task passes on the classes of one.
        seen: set[bytes] = set()
        for batch in batches:
            sets = [shingle_set(text, k) for text in byte_strings(batch.column(1))]
            keys = [xxh3_128_digest(s.tobytes()) for s in sets]
            classes = []
            for doc_id, own, key in zip(batch.column(0).to_pylist(), sets, keys, strict=True):
                new = len(own) and doc_id is not None and key not in seen
                classes.append(class_hashes(own, percent, common) if new else np.empty(0, np.int64))
                if new:
                    seen.add(key)
            if len(seen) > REMEMBERED:
                seen.clear()
            ends = np.cumsum([0, *map(len, classes)], dtype=np.int32)
            yield batch_of(FEATURES_SCHEMA, [
                batch.column(0), [len(s) for s in sets], keys,
                np.frombuffer(b"".join(keys), np.int64)[::2].tolist(), [sketch(s) for s in sets],
                pa.ListArray.from_arrays(ends, np.concatenate([np.empty(0, np.int64), *classes]))])

    return features


def _whole_groups(batches, most: int | None = None):
    """Batches ``(key, ...)`` in order of their keys, cut anew so that each key's rows
    are in one; those of a key with over ``most`` rows may be in several."""
    held = None
    for batch in batches:
        table = pa.Table.from_batches([batch] if held is None else [*held.to_batches(), batch])
        keys = table.column(0).to_numpy()
        if not len(keys):
            continue
        last = int(np.searchsorted(keys, keys[-1]))
        if most and len(keys) - last > most:
            last = len(keys)
        held = table.slice(last)
        if last:
            yield table.slice(0, last)
    if held is not None and len(held):
        yield held


def _agreements(batches):
    """From rows ``(class, node)`` in order, the nodes of each class that several have.

    Classes with the same nodes get the same ``key``. For a class with too many nodes
    to compare, ``key`` is its first node and ``linked`` is true.
    """
    large, first = None, None
    for table in _whole_groups(batches, MOST_SKETCHED):
        classes, nodes = (c.to_numpy() for c in table.columns)
        begins = np.diff(classes, prepend=~classes[:1]) != 0
        new = begins | (np.diff(nodes, prepend=nodes[:1]) != 0)
        starts = np.flatnonzero(begins)
        sizes = np.diff(starts, append=len(classes))
        keys = _mixed(np.add.reduceat(np.where(new, _mixed(nodes.view(np.uint64)), np.uint64(0)), starts)).view(np.int64)
        linked = sizes > MOST_SKETCHED
        keys[linked] = nodes[starts[linked]]
        if classes[0] == large:
            keys[0], linked[0] = first, True
        large, first = (classes[-1], keys[-1]) if linked[-1] else (None, None)
        wanted = new & np.repeat((np.add.reduceat(new.astype(np.int64), starts) > 1) | linked, sizes)
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.repeat(keys, sizes)[wanted]), pa.array(nodes[wanted]), pa.array(np.repeat(linked, sizes)[wanted])],
            ["key", "node", "linked"])


def _near_sketches(percent: int):
    """From rows ``(key, node, n_shingles, sketch)`` in order, links between nodes of a
    key that may be linked sets, as far as their sizes and sketches tell."""

    def far(n, bits, m, others):
        differ = np.maximum(np.bitwise_count(bits ^ others).sum(axis=1, dtype=np.int64), np.abs(n - m))
        return differ * (100 + percent) > (n + m) * (100 - percent)

    def of_one_length(table):
        """The rows, with the sketches of each key folded to the shortest."""
        keys, sketches = table.column(0).to_numpy(), table.column(3).to_pylist()
        starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
        lengths = np.repeat(np.minimum.reduceat([len(s) for s in sketches], starts), np.diff(starts, append=len(keys)))
        for length in np.unique(lengths).tolist():
            rows = np.flatnonzero(lengths == length)
            bits = np.frombuffer(b"".join(folded(sketches[i], length) for i in rows.tolist()), np.uint64)
            yield (*(table.column(i).to_numpy()[rows] for i in range(3)), bits.reshape(len(rows), -1))

    def links(batches):
        for keys, nodes, n, bits in (part for table in _whole_groups(batches) for part in of_one_length(table)):
            starts = np.flatnonzero(np.diff(keys, prepend=~keys[:1]))
            sizes = np.diff(starts, append=len(keys))
            to = np.repeat(starts, sizes)
            apart = far(n, bits, n[to], bits[to])
            # Nodes that are far from a key's first one may still be near others.
            unsettled = (sizes > 2) & np.logical_or.reduceat(apart, starts)
            for start, size in zip(starts[unsettled].tolist(), sizes[unsettled].tolist(), strict=True):
                left = np.arange(start, start + size)
                while len(left):
                    top, left = left[0], left[1:]
                    reached = [top]
                    while reached and len(left):
                        at = reached.pop()
                        others = far(n[left], bits[left], n[at], bits[at])
                        to[left[~others]] = top
                        reached.extend(left[~others])
                        left = left[others]
                    to[top], apart[start:start + size] = top, False
            found = ~apart & (nodes != nodes[to])
            yield pa.RecordBatch.from_arrays([pa.array(nodes[found]), pa.array(nodes[to[found]])], ["a", "b"])

    return links


def _intersections(left: list[np.ndarray], right: list[np.ndarray]) -> np.ndarray:
    """Sizes of the intersections of all sets on the left with all on the right."""
    tokens, number = np.unique(np.concatenate([*left, *right]), return_inverse=True)
    of = np.repeat(np.arange(len(left) + len(right)), [len(s) for s in (*left, *right)])
    order = np.argsort(number, kind="stable")
    number, of = number[order], of[order]
    sizes = np.zeros((len(left), len(right)), np.float32)
    for at in range(0, len(tokens), TOKENS_AT_ONCE):
        here = slice(*np.searchsorted(number, [at, at + TOKENS_AT_ONCE]))
        has = np.zeros((len(left) + len(right), TOKENS_AT_ONCE), np.float32)
        has[of[here], number[here] - at] = 1
        sizes += has[:len(left)] @ has[len(left):].T
    return sizes


def region_links(sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect the same sets as all links of a region do."""
    n = np.array([len(s) for s in sets])
    parent = list(range(len(sets)))
    links = []

    def top(x: int) -> int:
        while parent[x] != x:
            parent[x] = x = parent[parent[x]]
        return x

    def join(rows: np.ndarray) -> None:
        if len(rows) > REGION_SETS:
            pivots = rows[:: len(rows) // PIVOTS][:PIVOTS]
            both = np.concatenate([_intersections([sets[i] for i in rows[at:at + SETS_AT_ONCE]], [sets[i] for i in pivots])
                                   for at in range(0, len(rows), SETS_AT_ONCE)])
            distance = 1 - both / (n[rows, None] + n[pivots] - both)
            near = distance <= distance.min(axis=1, keepdims=True) + 2 * (1 - percent / 100) + 1e-5
            own = distance.argmin(axis=1)
            regions = [rows[near[:, p]] for p in range(len(pivots)) if (own == p).any()]
            # Regions that hold nearly everything would only repeat the work.
            if sum(len(r) ** 2 for r in regions) < 0.8 * len(rows) ** 2:
                for region in regions:
                    join(region)
                return
        for at in range(0, len(rows), SETS_AT_ONCE):
            left = rows[at:at + SETS_AT_ONCE]
            for to in range(at, len(rows), SETS_AT_ONCE):
                right = rows[to:to + SETS_AT_ONCE]
                both = _intersections([sets[i] for i in left], [sets[i] for i in right]).astype(np.int64)
                linked = 100 * both >= percent * (n[left, None] + n[right] - both)
                for i, j in zip(*np.nonzero(np.triu(linked, 1) if at == to else linked), strict=True):
                    a, b = top(int(left[i])), top(int(right[j]))
                    if a != b:
                        parent[a] = b
                        links.append((int(left[i]), int(right[j])))

    join(np.arange(len(sets)))
    return links


def _links(documents: DataFrame, blocks: DataFrame, k: int, percent: int) -> DataFrame:
    """Links ``(a, b)`` within the blocks ``(node, n_shingles, component)``."""
    cells = blocks.groupBy("component").agg(
        F.ceil(F.sum("n_shingles") / CELL_SHINGLES).cast("int").alias("cells"))
    # The blocks grow with the documents, so they are never broadcast, however few there are.
    sized = blocks.select("node", "component").join(cells, "component").hint("merge")
    in_block = member_test(blocks.select("node"))
    texts = documents.where(in_block(F.col("doc_id"))).join(sized, F.col("doc_id") == F.col("node")).select("component", "cells", "doc_id", "text")

    def sets(batches):
        for batch in batches:
            found = [shingle_set(text, k).tobytes() for text in byte_strings(batch.column(3))]
            yield pa.RecordBatch.from_arrays([*batch.columns[:3], pa.array(found, pa.binary())],
                                             ["component", "cells", "doc_id", "shingles"])

    own = F.pmod(F.xxhash64("doc_id"), F.col("cells").cast("long")).cast("int")
    others = F.transform(F.sequence(F.lit(0), F.col("cells") - 1),
                         lambda c: F.struct(F.least(c, own).alias("low"), F.greatest(c, own).alias("high")))
    dealt = (texts.mapInArrow(sets, "component bigint, cells int, doc_id bigint, shingles binary")
             .select("component", "doc_id", "shingles", F.explode(others).alias("tile")))

    def join(table: pa.Table) -> pa.Table:
        ids = table.column("doc_id").to_pylist()
        found = region_links([np.frombuffer(s, np.uint64) for s in table.column("shingles").to_pylist()], percent)
        return pa.table({"a": pa.array([ids[i] for i, _ in found], pa.int64()),
                         "b": pa.array([ids[j] for _, j in found], pa.int64())})

    return dealt.groupBy("component", "tile").applyInArrow(join, "a bigint, b bigint")


def near_components(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` (the smallest id that links
    lead to) for each row of ``docs``."""
    spark = docs.sparkSession
    documents = docs.select(docs[id_col].cast("long").alias("doc_id"), docs[text_col].cast("string").alias("text"))
    path = scratch_path(spark, "shingle-sets")
    documents.mapInArrow(_features(k, percent, common_shingles(documents, k)), FEATURES_DDL).write.parquet(path)
    features = spark.read.schema(FEATURES_DDL).parquet(path)

    filled = features.where("n_shingles > 0 and doc_id is not null")
    sets = filled.groupBy("set_key").agg(F.min("doc_id").alias("first_id"), F.min("n_shingles").alias("n_shingles"),
                                         F.min("node").alias("node"))
    path = scratch_path(spark, "class-agreements")
    (filled.select(F.explode("classes").alias("class"), "node")
     .repartition("class").sortWithinPartitions("class", "node")
     .mapInArrow(_agreements, "key bigint, node bigint, linked boolean").distinct().write.parquet(path))
    agreements = spark.read.schema("key bigint, node bigint, linked boolean").parquet(path)
    sketches = filled.select("node", "n_shingles", "sketch").dropDuplicates(["node"]).hint("merge")
    near = (agreements.where("not linked").join(sketches, "node").select("key", "node", "n_shingles", "sketch")
            .repartition("key").sortWithinPartitions("key")
            .mapInArrow(_near_sketches(percent), "a bigint, b bigint"))
    found = components(near.unionByName(agreements.where("linked").select(F.col("key").alias("a"), F.col("node").alias("b"))))
    nodes = found.unionByName(found.select(F.col("component").alias("node"), "component").distinct())
    # The smallest id of equal sets stands for them.
    path = scratch_path(spark, "blocks")
    nodes.join(sets, "node").select(F.col("first_id").alias("node"), "n_shingles", "component").write.parquet(path)
    blocks = spark.read.schema("node bigint, n_shingles bigint, component bigint").parquet(path)
    linked = components(_links(documents, blocks, k, percent))

    firsts = sets.join(linked, sets["first_id"] == linked["node"], "left").select(
        "set_key", F.coalesce("component", "first_id").alias("component_id"))
    alone = F.when(F.col("n_shingles") == 0, F.col("doc_id"))
    return features.join(firsts, "set_key", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.coalesce(alone, "component_id")).alias("component_id"))


def drop_near_copies(docs: DataFrame, k: int = 5, percent: int = 80, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its component, and those
    without an id."""
    path = scratch_path(docs.sparkSession, "near-copies")
    (near_components(docs, k, percent, id_col, text_col).where("doc_id != component_id")
     .select(F.col("doc_id").alias("_copy_id")).write.parquet(path))
    others = docs.sparkSession.read.schema("_copy_id bigint").parquet(path)
    # Only rows that may be copies are shuffled for the exact join.
    may_go = member_test(others)(docs[id_col])
    others = others.hint("merge")
    return docs.where(~may_go).union(docs.where(may_go).join(others, docs[id_col] == others["_copy_id"], "left_anti"))


def documents_near_join(spark: SparkSession, tables_root: str) -> DataFrame:
    """Components of documents whose three-word shingles are 90 per cent the same."""
    return near_components(read_table(spark, tables_root, "documents"), k=3, percent=90)
