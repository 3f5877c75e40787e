"""Pack groups of documents that must stay together into equal shards.

Best-fit-decreasing bin packing: groups, largest first, each enter the open
shard that has the least room left but still holds them; a balanced search
tree over the remaining room finds it in logarithmic time.  Where the number
of shards is fixed, the smallest capacity that needs no more shards is found
by bisection.

At scale there are far more groups than one machine can list.  Every group
larger than a set share of a shard is packed on its own, and there can be only
so many of these; the small rest is first bundled by hash, whole groups
at a time, so the packer sees a bounded number of items for any input.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cubestat.operators.ordering import running_total
from cubestat.session import ensure_checkpoint_dir

#: A group above 1/SHARE of a shard is packed on its own; smaller ones are
#: bundled by hash, about SHARE bundles for each shard.
SHARE = 256


class RoomTree:
    """Open shards ordered by (room left, number): a treap, balanced by
    pseudo-random priorities."""

    def __init__(self) -> None:
        self.root: list | None = None            # [key, priority, left, right]

    def _split(self, node, key):
        """Nodes below ``key``, and the others."""
        if node is None:
            return None, None
        if node[0] < key:
            node[3], right = self._split(node[3], key)
            return node, right
        left, node[2] = self._split(node[2], key)
        return left, node

    def _join(self, a, b):
        if a is None or b is None:
            return a or b
        if a[1] > b[1]:
            a[3] = self._join(a[3], b)
            return a
        b[2] = self._join(a, b[2])
        return b

    def add(self, room: int, shard: int) -> None:
        left, right = self._split(self.root, (room, shard))
        node = [(room, shard), hash((shard, room, 0x9E3779B9)), None, None]
        self.root = self._join(self._join(left, node), right)

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room of at least ``size``."""
        left, right = self._split(self.root, (size, -1))
        if right is None:
            self.root = left
            return None
        found = right
        while found[2] is not None:
            found = found[2]
        _, right = self._split(right, (found[0][0], found[0][1] + 1))
        self.root = self._join(left, right)
        return found[0]


def best_fit_decreasing(sizes: Sequence[int], capacity: int) -> list[int]:
    """The shard of each item.  An item above ``capacity`` gets a shard of its own."""
    shards, tree, opened = [0] * len(sizes), RoomTree(), 0
    for i in sorted(range(len(sizes)), key=lambda i: (-sizes[i], i)):
        room, shard = tree.take_tightest(sizes[i]) or (capacity, opened)
        opened += shard == opened
        shards[i] = shard
        if room > sizes[i]:
            tree.add(room - sizes[i], shard)
    return shards


def pack_evenly(sizes: Sequence[int], n_shards: int) -> list[int]:
    """The shard of each item at the smallest capacity, found by bisection, at
    which best-fit-decreasing opens at most ``n_shards``."""
    if not sizes:
        return []
    low, high = max(max(sizes), -(-sum(sizes) // n_shards)), sum(sizes)
    best = [0] * len(sizes)
    while low <= high:
        middle = (low + high) // 2
        shards = best_fit_decreasing(sizes, middle)
        if max(shards) < n_shards:
            best, high = shards, middle - 1
        else:
            low = middle + 1
    return best


def assign_shards(rows: DataFrame, n_shards: int | None = None, capacity: int | None = None) -> DataFrame:
    """Add ``shard`` to ``rows``, which hold a ``group`` (binary), a ``size``
    and a ``spread`` (a hash of the row's own id).

    Gives either ``n_shards`` shards of near equal total size, or as few shards
    of ``capacity`` as best-fit-decreasing needs.  Rows of a group share a
    shard.  Only a group larger than a whole shard is divided, by ``spread``,
    since it fits nowhere.  ``rows`` is read three times."""
    spark = rows.sparkSession
    total = rows.agg(F.sum("size")).first()[0] or 0
    full = capacity or max(1, -(-total // n_shards))
    share = max(1, full // SHARE)
    n_bundles = max(1, total // share)

    # An item is a bundle, a large group, or a piece of a group above one shard.
    # The sizes of large groups sum to the total at most, which bounds their number.
    large = rows.groupBy("group").agg(F.sum("size").alias("size")).filter(F.col("size") > share).collect()
    marks, items = [], n_bundles
    for group, size in sorted(map(tuple, large)):
        pieces = 1 if size <= full else -(-size // share)
        marks.append((group, items, pieces))
        items += pieces
    marks = spark.createDataFrame(marks, "group binary, first long, pieces long")
    item = F.coalesce(F.col("first") + F.pmod("spread", "pieces"), F.pmod(F.xxhash64("group"), F.lit(n_bundles)))
    marked = rows.join(F.broadcast(marks), "group", "left").withColumn("item", item).drop("first", "pieces")

    sizes = sorted(map(tuple, marked.groupBy("item").agg(F.sum("size")).collect()))
    weights = [size for _, size in sizes]
    shards = best_fit_decreasing(weights, capacity) if capacity else pack_evenly(weights, n_shards)
    packed = spark.createDataFrame([(key, shard) for (key, _), shard in zip(sizes, shards)], "item long, shard int")
    return marked.join(F.broadcast(packed), "item").drop("item")


def shard_documents(docs: DataFrame, n_shards: int | None = 16, capacity: int | None = None) -> DataFrame:
    """One row per row of ``docs`` (``doc_id``, ``text``): ``size`` (the UTF-8
    bytes of the text and one more for its end), ``text_crc32``, its ``shard``
    from 0, and its ``slot`` in that shard, without gaps from 0 by ``doc_id``.

    Documents with equal texts form a group and share a shard; see
    ``assign_shards`` for ``n_shards`` and ``capacity`` (give one of them).  A
    null text counts as empty.  Repeated rows are packed like any others, and
    null ids come first in their shard."""
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"),
        F.unhex(F.sha2(text, 256)).alias("group"), F.monotonically_increasing_id().alias("row")) \
        .withColumn("spread", F.xxhash64("doc_id", "row")).checkpoint()
    sharded = assign_shards(rows, n_shards, capacity)
    placed = running_total(sharded, ["doc_id", "row"], F.lit(1), "slot", partition_by=["shard"])
    return placed.select("doc_id", "size", "text_crc32", "shard", F.col("slot").cast("long").alias("slot"))
