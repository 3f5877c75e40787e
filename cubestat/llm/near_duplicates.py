"""Exact similarity join of documents in the metric space of Jaccard distance.

The distance of two documents is one minus the Jaccard similarity of their sets
of word shingles.  Unrelated texts all lie at distance one, where a pivot tells
nothing, so the join first leaves only documents that can have a partner:

1. A document whose similarity with another reaches the threshold shares at
   least that part of its shingles.  Shingle hashes, packed by range, are
   compared across the corpus; documents with fewer shared ones drop out.
2. The others form regions: any two similar documents share one of their first
   shingles in a fixed order, and regions are the connected components of that.
   The order goes by frequency, so that passages which many texts quote, or two
   texts share by chance, tie documents together only where they hold little else.
3. A large region is divided by pivots into Voronoi cells.  By the triangle
   inequality a document near a border can have partners only in cells whose
   pivot is at most twice the radius farther than its own; it is replicated to
   those.  Documents that link with the pivot are one group from then on: only the
   others of the cell are compared with them, in slices if the group is large.
   Cells with many others are divided again.
4. A region that fits into one task is divided in the same way in memory, cell by
   cell, until no documents of different groups are left uncompared.  In a cell that
   pivots cannot divide, documents with a rare shingle in common are compared.

No pair above the threshold is missed, and documents already linked through
others are not compared again.  Hashes of 64 bits stand for shingles.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from cubestat.llm.components import connected_components
from cubestat.llm.textbytes import NON_SPACE, Texts, mix, text_slices
from cubestat.operators.bloom import key_filter, listed_in
from cubestat.session import ensure_checkpoint_dir

SHINGLE_WORDS = 5
#: Least similarity of a link, in hundredths.
PERCENT = 75
#: Text bytes whose shingle hashes one task compares, and bytes packed at a time.
RANGE_BYTES = 24 << 20
PACK_BYTES = 4 << 20
#: Text bytes hashed at a time; the hashing arrays take some 60 times as much memory.
HASH_BYTES = 1 << 19
#: Shingles that one task joins in memory.
REGION_SHINGLES = 2_000_000
#: Shingles sent at a time to be counted, and those that one task counts.
CHUNK_SHINGLES = 1_000_000
RANGE_SHINGLES = 4_000_000
PIVOTS = 16
#: A document farther than this from all pivots belongs to no cell, but to the rest.
CELL_RADIUS = 0.5
#: Distance within which documents link; the little more covers rounding.
LINK_RADIUS = 1 - PERCENT / 100 + 1e-9
MOST_DIVISIONS = 8
#: Division goes on while it makes the largest region smaller than this part of what it was.
WORTHWHILE = 0.8

_FACTOR = np.uint64(0xD6E8FEB86659FD93)
_SET_BYTES = 16

PACKED = pa.schema({"part": pa.int32(), "chunk": pa.int64(), "docs": pa.binary(), "owners": pa.binary(),
                    "hashes": pa.binary(), "repeated": pa.binary()})
SHARED = pa.schema({"chunk": pa.int64(), "docs": pa.binary(), "shared": pa.binary()})
CLASSES = pa.schema({"doc_id": pa.int64(), "n_shingles": pa.int64(), "node": pa.binary(), "partner": pa.bool_()})
SETS = pa.schema({"node": pa.binary(), "n": pa.int64(), "shingles": pa.binary()})
SPREAD = pa.schema({"part": pa.int32(), "chunk": pa.int64(), "docs": pa.binary(), "owners": pa.binary(), "hashes": pa.binary()})
LEVELS = pa.schema([*SPREAD, ("levels", pa.binary())])
FIRST = pa.schema({"doc": pa.int64(), "shingle": pa.int64()})
MEMBERS = pa.schema({"region": pa.binary(), "node": pa.binary(), "n": pa.int64(), "shingles": pa.binary(),
                     "pivot": pa.binary()})     # the node of the cell's pivot, if the document links with it
LINKS = pa.schema({"a": pa.binary(), "b": pa.binary()})

#: What is known of a document besides its shingles.
_DOC = np.dtype([("has_id", np.uint8), ("id", np.int64), ("n", np.int64), ("shared", np.int64), ("node", f"V{_SET_BYTES}")])


def shingle_sets(texts: Texts) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each row.  A row with fewer words
    than a shingle has its whole sequence as the only one; a row without words has none."""
    words = texts.words(NON_SPACE)
    hashes = words.hashes()
    n = max(0, len(hashes) - SHINGLE_WORDS + 1)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(SHINGLE_WORDS):
        total = total * _FACTOR + hashes[i:i + n]
    total = mix(total)
    out = []
    for first, last in zip(words.row_words[:-1].tolist(), words.row_words[1:].tolist()):
        if last - first >= SHINGLE_WORDS:
            out.append(np.unique(total[first:last - SHINGLE_WORDS + 1]))
        else:
            short = np.frombuffer(hashlib.blake2b(hashes[first:last].tobytes(), digest_size=8).digest(), np.uint64)
            out.append(short if last > first else short[:0])
    return out


def _node(shingles: np.ndarray) -> bytes:
    return hashlib.blake2b(shingles.tobytes(), digest_size=_SET_BYTES).digest()


def _pack_owners(owners: np.ndarray) -> bytes:
    """Ascending numbers as steps of one byte; 255 goes on into the next byte."""
    steps = np.diff(owners, prepend=0)
    ends = np.cumsum(steps // 255 + 1)
    packed = np.full(ends[-1] if len(ends) else 0, 255, dtype=np.uint8)
    packed[ends - 1] = steps % 255
    return packed.tobytes()


def _unpack_owners(packed: pa.BinaryScalar) -> np.ndarray:
    steps = np.frombuffer(packed.as_buffer(), np.uint8)
    return np.cumsum(steps, dtype=np.int64)[steps != 255]


def _packer(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack shingle hashes by ``parts`` ranges.  A hash that several documents of
    a chunk have counts as shared there and is sent once."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # The same input gives the same chunks, also in a repeated task.
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            for texts in text_slices(batch["text"], PACK_BYTES):
                column = batch["text"].slice(texts.first_row, len(texts))
                sets = [shingles for some in text_slices(column, HASH_BYTES) for shingles in shingle_sets(some)]
                ids = batch["doc_id"].slice(texts.first_row, len(texts))
                docs = np.zeros(len(sets), dtype=_DOC)
                docs["has_id"], docs["id"] = np.asarray(ids.is_valid()), np.asarray(ids.fill_null(0))
                docs["n"] = [len(s) for s in sets]
                docs["node"] = np.frombuffer(b"".join(map(_node, sets)), f"V{_SET_BYTES}")
                hashes, owner = np.concatenate(sets), np.repeat(np.arange(len(sets)), docs["n"])
                order = np.argsort(hashes)
                same = hashes[order[1:]] == hashes[order[:-1]]
                twice = np.zeros(len(hashes), dtype=bool)
                twice[order[1:][same]] = twice[order[:-1][same]] = True
                docs["shared"] = np.bincount(owner[twice], minlength=len(sets))
                repeated, hashes, owner = np.unique(hashes[twice]), hashes[~twice], owner[~twice]

                part, part_repeated = (((h >> np.uint64(32)) % np.uint64(parts)).astype(np.int32) for h in (hashes, repeated))
                order, order_repeated = np.argsort(part, kind="stable"), np.argsort(part_repeated, kind="stable")
                low, low_repeated = hashes.astype(np.uint32)[order], repeated.astype(np.uint32)[order_repeated]
                owner, ends = owner[order], np.searchsorted(part[order], np.arange(parts + 1))
                ends_repeated = np.searchsorted(part_repeated[order_repeated], np.arange(parts + 1))
                rows = [{"part": i, "chunk": chunk, "owners": _pack_owners(owner[ends[i]:ends[i + 1]]), "hashes": low[ends[i]:ends[i + 1]].tobytes(),
                         "repeated": low_repeated[ends_repeated[i]:ends_repeated[i + 1]].tobytes()} for i in range(parts)]
                rows[(chunk ^ chunk >> 32) % parts]["docs"] = docs.tobytes()
                yield pa.RecordBatch.from_pylist(rows, schema=PACKED)
                chunk += 1
    return pack


def _count_shared(packed: pa.Table) -> pa.Table:
    """The owners of those hashes of each chunk that other chunks have, too."""
    own = [np.frombuffer(h.as_buffer(), np.uint32) for h in packed["hashes"]]
    every = np.concatenate(own + [np.frombuffer(h.as_buffer(), np.uint32) for h in packed["repeated"]])
    every.sort()
    shared = np.unique(every[1:][every[1:] == every[:-1]])
    # A table over the low bits rules out most hashes before the search.
    table = np.zeros(1 << 24, dtype=bool)
    table[shared & np.uint32(len(table) - 1)] = True
    rows = []
    for hashes, owners, chunk, docs in zip(own, packed["owners"], packed["chunk"], packed["docs"]):
        maybe = np.flatnonzero(table[hashes & np.uint32(len(table) - 1)])
        maybe = maybe[shared[np.minimum(np.searchsorted(shared, hashes[maybe]), len(shared) - 1)] == hashes[maybe]]
        rows.append({"chunk": chunk.as_py(), "docs": docs.as_py(), "shared": _pack_owners(_unpack_owners(owners)[maybe])})
    return pa.Table.from_pylist(rows, schema=SHARED)


def _find_partners(chunk: pa.Table) -> pa.Table:
    """One row per document of a chunk, and whether enough of it is shared."""
    docs = np.frombuffer(next(d for d in chunk["docs"].to_pylist() if d is not None), _DOC)
    shared = docs["shared"] + np.bincount(np.concatenate([_unpack_owners(s) for s in chunk["shared"]]), minlength=len(docs))
    some = docs["n"] > 0
    nodes = [node.tobytes() if n else None for node, n in zip(docs["node"], some)]
    return pa.Table.from_arrays(
        [pa.array(docs["id"], mask=docs["has_id"] == 0), pa.array(docs["n"]), pa.array(nodes, pa.binary()),
         pa.array(some & (100 * shared >= PERCENT * docs["n"]))], schema=CLASSES)


def document_classes(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): the number of its
    shingles, its ``node`` (a digest of the set, null for an empty one), and
    whether it can have a ``partner``, that is, shares enough with others."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_BYTES)
    packed = docs.select("doc_id", "text").mapInArrow(_packer(parts), from_arrow_schema(PACKED))
    return packed.groupBy("part").applyInArrow(_count_shared, from_arrow_schema(SHARED)) \
        .groupBy("chunk").applyInArrow(_find_partners, from_arrow_schema(CLASSES))


def _set_maker(able) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """The shingle sets of the documents whose ``key`` is in the filter ``able``."""
    def make(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(able.value.may_hold(np.asarray(batch["key"]))))
            for texts in text_slices(batch["text"], HASH_BYTES):
                rows = [{"node": _node(shingles), "n": len(shingles), "shingles": shingles.tobytes()}
                        for shingles in shingle_sets(texts) if len(shingles)]
                yield pa.RecordBatch.from_pylist(rows, schema=SETS)
    return make


def _spreader(parts: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Pack the shingles of sets (``doc``, ``n``, ``shingles``) by ``parts`` ranges."""
    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunk = TaskContext.get().partitionId() << 32
        for batch in batches:
            ends, row = np.cumsum(np.asarray(batch["n"])), 0
            while row < len(batch):
                sent = ends[row - 1] if row else 0
                stop = max(row + 1, int(np.searchsorted(ends, sent + CHUNK_SHINGLES, side="right")))
                some = batch.slice(row, stop - row)
                docs = np.stack([np.asarray(some["doc"]), np.asarray(some["n"])])
                hashes = np.frombuffer(b"".join(some["shingles"].to_pylist()), np.uint64)
                part = ((hashes >> np.uint64(32)) % np.uint64(parts)).astype(np.int32)
                order = np.argsort(part, kind="stable")
                owner, low = np.repeat(np.arange(len(some)), docs[1])[order], hashes.astype(np.uint32)[order]
                cuts = np.searchsorted(part[order], np.arange(parts + 1))
                rows = [{"part": i, "chunk": chunk, "owners": _pack_owners(owner[first:last]), "hashes": low[first:last].tobytes()}
                        for i, (first, last) in enumerate(zip(cuts, cuts[1:]))]
                rows[(chunk ^ chunk >> 32) % parts]["docs"] = docs.tobytes()
                yield pa.RecordBatch.from_pylist([r for r in rows if r["hashes"] or "docs" in r], schema=SPREAD)
                chunk, row = chunk + 1, stop
    return spread


def _find_levels(packed: pa.Table) -> pa.Table:
    """Leave only shingles that several sets have, each with the level of its
    frequency: the number of sets up to 4, and one more each time that doubles."""
    hashes = [np.frombuffer(h.as_buffer(), np.uint32) for h in packed["hashes"]]
    values, counts = np.unique(np.concatenate(hashes), return_counts=True)
    levels = np.where(counts < 4, counts, 2 + np.log2(counts)).astype(np.uint8)
    rows = []
    for row, own in zip(packed.select(["part", "chunk", "docs", "owners"]).to_pylist(), hashes):
        level = levels[np.searchsorted(values, own)]
        shared, owners = level > 1, _unpack_owners(pa.scalar(row["owners"], pa.binary()))
        rows.append(row | {"owners": _pack_owners(owners[shared]), "hashes": own[shared].tobytes(), "levels": level[shared].tobytes()})
    return pa.Table.from_pylist(rows, schema=LEVELS)


def _take_first(chunk: pa.Table) -> pa.Table:
    """The first shingles of each set, the rarest first: so many that two similar
    sets share one of them.  Those that no other set has are passed over."""
    docs, n = np.frombuffer(next(d for d in chunk["docs"].to_pylist() if d is not None), np.int64).reshape(2, -1)
    owner = np.concatenate([_unpack_owners(o) for o in chunk["owners"]])
    shingle = np.concatenate([np.frombuffer(h.as_buffer(), np.uint32).astype(np.int64) + (part << 32)
                              for h, part in zip(chunk["hashes"], chunk["part"].to_pylist())])
    order = np.lexsort((shingle, np.frombuffer(b"".join(chunk["levels"].to_pylist()), np.uint8), owner))
    owner, shingle = owner[order], shingle[order]
    n_shared = np.bincount(owner, minlength=len(n))
    place = np.arange(len(owner)) - (np.cumsum(n_shared) - n_shared)[owner] + (n - n_shared)[owner]
    first = place < (n - -(-PERCENT * n // 100) + 1)[owner]
    return pa.table({"doc": docs[owner[first]], "shingle": shingle[first]}, schema=FIRST)


def first_shingles(sets: DataFrame) -> DataFrame:
    """``doc``, a short hash of the node, and ``shingle`` for the first shingles of each set."""
    size = sets.agg(F.sum("n")).first()[0] or 0
    parts = max(int(sets.sparkSession.conf.get("spark.sql.shuffle.partitions")), size // RANGE_SHINGLES)
    return sets.select(F.xxhash64("node").alias("doc"), "n", "shingles").mapInArrow(_spreader(parts), from_arrow_schema(SPREAD)) \
        .groupBy("part").applyInArrow(_find_levels, from_arrow_schema(LEVELS)) \
        .groupBy("chunk").applyInArrow(_take_first, from_arrow_schema(FIRST))


def similarity_regions(sets: DataFrame) -> DataFrame:
    """``doc`` and ``component`` for documents that share a first shingle with
    another, directly or through others; similar ones are in one component.
    Where the short hashes ``doc`` of two nodes are equal, regions merge,
    which costs comparisons but changes no result."""
    taken = first_shingles(sets).checkpoint()
    leaders = taken.groupBy("shingle").agg(F.min("doc").alias("b"), F.max("doc").alias("last")).filter("b < last").drop("last")
    return connected_components(taken.withColumnRenamed("doc", "a").join(leaders, "shingle").select("a", "b")) \
        .withColumnRenamed("node", "doc")


def _ranges(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The numbers from each ``first`` to before its ``last``, one range after another."""
    n = last - first
    return np.repeat(first - (np.cumsum(n) - n), n) + np.arange(n.sum())


class Region:
    """Some documents, and for each shingle the documents that hold it, so that
    one document is compared only with those it has a shingle in common with."""

    def __init__(self, table: pa.Table):
        self.nodes = table["node"].to_pylist()
        self.n = np.asarray(table["n"])
        self.starts = np.concatenate(([0], np.cumsum(self.n)))
        values = np.frombuffer(b"".join(table["shingles"].to_pylist()), np.uint64)
        order = np.argsort(values, kind="stable")
        self.holders = np.repeat(np.arange(len(self.n), dtype=np.int32), self.n)[order]
        new = np.concatenate(([True], values[order[1:]] != values[order[:-1]]))
        self.first = np.append(np.flatnonzero(new), len(values))
        self.shingles = np.empty(len(values), dtype=np.int64)
        self.shingles[order] = np.cumsum(new) - 1

    def _holders(self, shingles: np.ndarray) -> np.ndarray:
        """The documents that hold each of the shingles, one after another."""
        return self.holders[_ranges(self.first[shingles], self.first[shingles + 1])]

    def distances(self, i: int) -> tuple[np.ndarray, np.ndarray]:
        """Distance of each document from document ``i``, and whether they link."""
        common = np.bincount(self._holders(self.shingles[self.starts[i]:self.starts[i + 1]]), minlength=len(self.n))
        union = self.n[i] + self.n - common
        return 1 - common / union, 100 * common >= PERCENT * union

    def partners(self, i: int, wanted: np.ndarray) -> np.ndarray:
        """The ``wanted`` documents (a mask) that link with document ``i``."""
        own = self.shingles[self.starts[i]:self.starts[i + 1]]
        # Of its rarest shingles, a partner holds one at least.
        held = self.first[own + 1] - self.first[own]
        rare = own[np.lexsort((own, held))][:len(own) - -(-PERCENT * len(own) // 100) + 1]
        found = self._holders(rare)
        found = np.unique(found[wanted[found]])
        if self.n[found].sum() > held.sum():     # fewer shingles to read the other way round
            return np.flatnonzero(self.distances(i)[1] & wanted)
        if not len(found):
            return found
        ends = np.cumsum(self.n[found])
        theirs = self.shingles[_ranges(self.starts[found], self.starts[found + 1])]
        own = np.sort(own)
        same = own[np.minimum(np.searchsorted(own, theirs), len(own) - 1)] == theirs
        common = np.add.reduceat(same.astype(np.int64), ends - self.n[found])
        return found[100 * common >= PERCENT * (len(own) + self.n[found] - common)]

    def link_rest(self, rows: np.ndarray, group: np.ndarray) -> list[tuple[bytes, bytes]]:
        """Links that connect the groups of the documents ``rows``; ``group`` is brought up to date."""
        links, left = [], np.zeros(len(self.n), dtype=bool)
        left[rows] = True
        merged = True
        while merged:
            merged = False
            rows = np.flatnonzero(left)
            for i in rows[group[rows] != np.bincount(group[rows], minlength=1).argmax()].tolist():
                left[i] = False
                linked = self.partners(i, left & (group != group[i]))
                if len(linked):
                    found, member = np.unique(group[linked], return_index=True)
                    links += [(self.nodes[i], self.nodes[j]) for j in linked[member].tolist()]
                    group[np.isin(group, found)] = group[i]
                    merged = True       # another group may be the largest now
                    break
        return links


def windows(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which documents (columns) each pivot's cell (rows) holds, with those near
    its border, and which are too far from every pivot.  Any two documents that
    link are together in a cell, or both far from every pivot."""
    nearest = distances.min(axis=0)
    return distances <= np.minimum(nearest + 2 * LINK_RADIUS, CELL_RADIUS + LINK_RADIUS), nearest > CELL_RADIUS


def join_region(table: pa.Table) -> list[tuple[bytes, bytes]]:
    """Links that connect all documents of a region that similar pairs connect."""
    region, links = Region(table), []
    group = np.arange(len(table))
    grouped = np.flatnonzero(np.asarray(table["pivot"].is_valid()))
    group[grouped] = grouped[:1]
    cells = [np.arange(len(table))]
    while cells:
        rows = cells.pop()
        # Pairs within one group need no comparison: pivots come from outside the largest.
        numbers, sizes = np.unique(group[rows], return_counts=True)
        others = rows[group[rows] != numbers[sizes.argmax()]]
        if not len(others):
            continue
        pivots, distances = [], np.empty((0, len(rows)))
        for pivot in others[::-(-len(others) // PIVOTS)].tolist():
            # Pivots near each other would share their documents.
            if (distances[:, np.searchsorted(rows, pivot)] > CELL_RADIUS).all():
                distance, linked = region.distances(pivot)
                pivots.append(pivot)
                distances = np.vstack([distances, distance[rows]])
                linked = rows[linked[rows] & (group[rows] != group[pivot])]
                found, member = np.unique(group[linked], return_index=True)
                links += [(region.nodes[pivot], region.nodes[i]) for i in linked[member].tolist()]
                group[np.isin(group, found)] = group[pivot]
        # A pivot has met every document of the cell.
        left = ~np.isin(rows, pivots)
        rows, (inside, far) = rows[left], windows(distances[:, left]) if left.any() else ([], left[:0])
        parts = [rows[cell] for cell in (*inside, far)]
        # Cells that overlap too much would only repeat their documents.  Where pivots cannot
        # tell documents apart, those that share a rare shingle are compared.
        if 2 * sum(len(part) ** 2 for part in parts) > len(rows) ** 2:
            links += region.link_rest(rows, group)
            continue
        cells += [part for part in parts if len(part) > 1]
    return links


def _join_regions(bundle: pa.Table) -> pa.Table:
    order = bundle.sort_by("region")
    regions = order["region"].to_pylist()
    cuts = [i for i in range(len(regions)) if not i or regions[i] != regions[i - 1]] + [len(regions)]
    links = [link for first, last in zip(cuts, cuts[1:]) if last - first > 1 for link in join_region(order.slice(first, last - first))]
    return pa.Table.from_pylist([{"a": a, "b": b} for a, b in links], schema=LINKS)


def _divide(group: pa.Table) -> pa.Table:
    """Place the documents of one part of a region into the cells of its pivots."""
    is_pivot = np.asarray(group["is_pivot"])
    members = np.flatnonzero(~is_pivot)
    if not len(members):
        return MEMBERS.empty_table()
    space = Region(group)
    pivots, distances, links = [], [np.ones(len(group))], []      # the first row is for no pivot at all
    # Pivots near each other would share their documents.  Every part of a region passes over the same ones.
    for pivot in sorted(np.flatnonzero(is_pivot).tolist(), key=space.nodes.__getitem__):
        if all(d[pivot] > CELL_RADIUS for d in distances):
            distance, linked = space.distances(pivot)
            pivots.append(space.nodes[pivot])
            distances.append(distance)
            links.append(linked)
    inside, far = windows(np.array(distances))
    region = group["region"][0].as_py()
    pieces = [(region + b"-", None, members[far[members]], np.zeros(len(group), dtype=bool))]
    pieces += [(region + pivot, pivot, members[cell[members]], linked)
               for pivot, cell, linked in zip(pivots, inside[1:], links)]
    tables = []
    for name, pivot, rows, linked in pieces:
        cell = hashlib.blake2b(name, digest_size=_SET_BYTES).digest()
        some = group.take(pa.array(rows)).select(["node", "n", "shingles"])
        some = some.add_column(0, "region", pa.array([cell] * len(rows), pa.binary()))
        tables.append(some.append_column("pivot", pa.array([pivot if link else None for link in linked[rows]], pa.binary())))
    return pa.concat_tables(tables).cast(MEMBERS)


def _with_sizes(members: DataFrame, region_shingles: int) -> DataFrame:
    """Add the shingles of large regions in ``total``, and those of documents
    outside the pivot's group in ``others``; both are null for small regions."""
    sizes = members.groupBy("region").agg(
        F.sum("n").alias("total"), F.sum(F.when(F.col("pivot").isNull(), F.col("n")).otherwise(0)).alias("others"))
    # One row for every ``region_shingles`` shingles at most.
    return members.join(F.broadcast(sizes.filter(F.col("total") > region_shingles)), "region", "left")


def join_regions(members: DataFrame, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """Links (``a``, ``b``) between the documents of each region (``region``,
    ``node``, ``n``, ``shingles``) that connect whatever similar pairs connect."""
    members = _with_sizes(members.withColumn("pivot", F.lit(None).cast("binary")), region_shingles)
    mixed = F.coalesce(2 * F.col("others") > region_shingles, F.lit(False))
    done, links, before = [], [], float("inf")
    for division in range(MOST_DIVISIONS):
        large = members.filter(mixed)
        largest = large.agg(F.max("total")).first()[0] or 0
        # Documents that lie far from every pivot stay together however often they are divided.
        if not largest or largest > WORTHWHILE * before:
            break
        before = largest
        done.append(members.filter(~mixed))
        parts = F.ceil(F.col("total") / region_shingles).cast("int")
        # About PIVOTS documents of each region, whatever its size in documents.
        draw = F.pmod(F.xxhash64("node", F.lit(division)), F.lit(1 << 30)) * F.col("size")
        sizes = F.broadcast(large.groupBy("region").agg(F.count(F.lit(1)).alias("size")))
        pivots = large.join(sizes, "region").filter(draw < PIVOTS * (1 << 30)).drop("size").dropDuplicates(["region", "node"]) \
            .withColumn("part", F.explode(F.sequence(F.lit(0), parts - 1))).withColumn("is_pivot", F.lit(True))
        placed = large.withColumn("part", F.pmod(F.xxhash64("node"), parts).cast("int")).withColumn("is_pivot", F.lit(False))
        cells = placed.unionByName(pivots).select("region", "part", "is_pivot", "node", "n", "shingles") \
            .groupBy("region", "part").applyInArrow(_divide, from_arrow_schema(MEMBERS)).checkpoint()
        links.append(cells.filter("pivot is not null").select(F.col("node").alias("a"), F.col("pivot").alias("b")))
        members = _with_sizes(cells, region_shingles)
    every = members
    for some in done:
        every = every.unionByName(some)

    # A large group is dealt to slices, each of which meets all others of its cell.  What
    # pivots could not divide is compared in pairs of blocks.
    parts = F.coalesce(F.ceil(F.when(mixed, 1).otherwise(2) * F.col("total") / region_shingles), F.lit(1)).cast("int")
    own = F.pmod(F.xxhash64("node", F.lit(-1)), parts).cast("int")
    each = F.sequence(F.lit(0), parts - 1)
    pieces = F.when(parts == 1, F.array(F.lit(""))) \
        .when(mixed, F.transform(F.filter(each, lambda other: other != own),
                                 lambda other: F.concat_ws("-", F.least(other, own), F.greatest(other, own)))) \
        .when(F.col("pivot").isNull(), each.cast("array<string>")).otherwise(F.array(own.cast("string")))
    n_bundles = 1 + (every.agg(F.sum("n")).first()[0] or 0) // region_shingles * 4
    paired = every.filter("total is null or others > 0").withColumn("parts", parts).withColumn("piece", F.explode(pieces)) \
        .withColumn("region", F.concat("region", F.encode("piece", "utf-8"))) \
        .withColumn("bundle", F.when(F.col("parts") > 1, F.xxhash64("region")).otherwise(
            F.pmod(F.xxhash64("region"), F.lit(n_bundles))))
    found = paired.select("bundle", *MEMBERS.names).groupBy("bundle").applyInArrow(_join_regions, from_arrow_schema(LINKS))
    for some in links:
        found = found.unionByName(some)
    return found


def near_duplicates(docs: DataFrame, region_shingles: int = REGION_SHINGLES) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``n_shingles``, the
    number of its distinct shingles of ``SHINGLE_WORDS`` words, and
    ``component_id``, the smallest ``doc_id`` that links reach from it.

    Two documents link when the Jaccard similarity of their shingles is at least
    ``PERCENT`` hundredths.  Words are separated by ASCII white space and compared
    with A-Z lower-cased.  A null text, or one without words, has no shingle and no
    link: its ``component_id`` is its own id.  Equal texts always link, whatever
    their ids; a null id is passed over unless all ids of the component are null."""
    ensure_checkpoint_dir(docs.sparkSession)
    classes = document_classes(docs).checkpoint()

    # One document stands for all with its set.  A filter of ids spares a shuffle of all texts;
    # the few more that it lets pass find no partner, or one with the same set.
    key = F.xxhash64("doc_id").alias("key")
    chosen = classes.filter("partner").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    able = docs.sparkSession.sparkContext.broadcast(key_filter(chosen.select(key)))
    sets = docs.select(key, "text").mapInArrow(_set_maker(able), from_arrow_schema(SETS)).checkpoint()
    members = sets.withColumn("doc", F.xxhash64("node")).join(similarity_regions(sets), "doc") \
        .select(F.encode(F.col("component").cast("string"), "utf-8").alias("region"), *SETS.names)
    linked = connected_components(join_regions(members, region_shingles))

    grouped = classes.join(linked, "node", "left").withColumn("component", F.coalesce("component", "node"))
    smallest = grouped.filter("component is not null").groupBy("component").agg(F.min("doc_id").alias("smallest"))
    return grouped.join(smallest, "component", "left").select(
        "doc_id", "n_shingles", F.coalesce("smallest", "doc_id").alias("component_id"))


def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """``docs`` with exactly one row of each group of near duplicates, one with
    the smallest ``doc_id`` (a null id only where all are null); all columns are
    kept.  Documents without words are no duplicates."""
    # Rows with the same id and text share a key, which stays the same however often the table is read.
    key = F.xxhash64("doc_id", "text")
    keyed = docs.withColumn("_key", key)
    found = near_duplicates(docs.select(key.alias("doc_id"), "text")).filter("n_shingles > 0") \
        .groupBy(F.col("doc_id").alias("_key")).agg(F.min("component_id").alias("component"), F.count(F.lit(1)).alias("n"))
    ids = keyed.groupBy("_key").agg(F.min("doc_id").alias("id"))
    first = F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "_key"))
    rows = found.join(ids, "_key").checkpoint()
    stays = rows.groupBy("component").agg(first.alias("first")).select("first._key", F.lit(True).alias("stays"))
    # All keys but those of single rows that stay.
    extra = rows.join(stays, "_key", "left").filter("stays is null or n > 1").select("_key", "stays").checkpoint()
    # Most rows are surely none of these: only the others are shuffled with their texts.
    suspect = listed_in(extra.select(F.col("_key").alias("key")))(F.col("_key"))
    kept = keyed.filter(~suspect).unionByName(keyed.filter(suspect).join(extra.select("_key"), "_key", "left_anti").select(keyed.columns))
    repeated = extra.filter("stays").select("_key")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, "_key", "left_semi").dropDuplicates(["_key"]))
    return kept.drop("_key")
