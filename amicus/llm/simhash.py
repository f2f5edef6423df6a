"""Near-duplicate detection by SimHash, with every pair of fingerprints compared exactly.

Fingerprints that differ in at most ``radius`` bits are linked. Distinct fingerprints are dealt
into tiles of equal bit count. Two fingerprints within the radius have bit counts within the
radius, so only tiles whose bit counts are that close are compared, with a vectorised exclusive-or
and bit count. A pair of tiles reports a spanning forest of its links, never all pairs of a dense
group; components follow from those.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from amicus.operators.components import component_labels
from amicus.session import materialize

SEED = 42
_LANES = np.uint64(0x0101010101010101)


def _bit_totals(hashes: np.ndarray) -> np.ndarray:
    """How many of the hashes have each of the 64 bits set."""
    totals = np.zeros((8, 8), np.int64)  # [shift, byte]
    groups = np.concatenate([hashes, np.zeros(-len(hashes) % 255, np.uint64)]).reshape(-1, 255)
    for shift in range(8):  # each byte of a lane adds at most 255 ones
        lanes = ((groups >> np.uint64(shift)) & _LANES).sum(axis=1, dtype=np.uint64)
        totals[shift] = lanes.view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
    return totals.T.ravel()


def simhash(text: str | None, shingle: int = 4, block: int = 1 << 16) -> int:
    """The signed 64-bit fingerprint of a text's word shingles; 0 without words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    width = min(shingle, len(words))
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    digest = xxhash.xxh64_intdigest
    totals = np.zeros(64, np.int64)
    for at in range(0, len(starts), block):
        spans = zip(starts[at : at + block].tolist(), ends[at : at + block].tolist(), strict=True)
        totals += _bit_totals(np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64))
    return int(np.packbits(2 * totals > len(starts), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int = 4) -> Column:
    """The SimHash of a text column as bigint. Null and empty texts have fingerprint 0."""

    @F.arrow_udf("bigint")
    def hashed(column: pa.Array) -> pa.Array:
        return pa.array((simhash(x.as_py(), shingle) for x in column), pa.int64())

    return hashed(text)


def spanning_links(found, size: int) -> list[tuple[int, int]]:
    """A spanning forest of the graph whose edges arrive as pairs of index arrays."""
    parent = np.arange(size)
    forest = []
    for i, j in found:
        while True:
            a, b = parent[i], parent[j]
            apart = a != b
            if not apart.any():
                break
            i, j, a, b = i[apart], j[apart], a[apart], b[apart]
            high, one = np.unique(np.maximum(a, b), return_index=True)
            parent[high] = np.minimum(a, b)[one]
            forest += zip(i[one].tolist(), j[one].tolist(), strict=True)
            while not np.array_equal(parent, up := parent[parent]):
                parent = up
    return forest


def _close_pairs(left: np.ndarray, right: np.ndarray | None, radius: int, rows: int = 64, columns: int = 8192):
    """Index pairs within the radius; ``right`` is None to compare ``left`` with itself."""
    other, shift = (left, 0) if right is None else (right, len(left))
    for i in range(0, len(left), rows):
        for j in range(i if right is None else 0, len(other), columns):
            near = np.bitwise_count(left[i : i + rows, None] ^ other[None, j : j + columns]) <= radius
            if near.any():
                a, b = np.nonzero(near)
                yield a + i, b + j + shift


def fingerprint_links(distinct: DataFrame, radius: int = 4, tile_rows: int = 1 << 18) -> DataFrame:
    """(a, b): links that connect exactly the fingerprints that chains within ``radius`` connect.

    ``distinct`` has one row per fingerprint, in column ``fingerprint``. A tile holds about
    ``tile_rows`` fingerprints of one bit count; the driver sees only how many have each bit count.
    """
    spark = distinct.sparkSession
    tiled = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    parts = {r.ones: math.ceil(r["count"] / tile_rows) for r in tiled.groupBy("ones").count().collect()}
    tiles = [(ones, part) for ones in sorted(parts) for part in range(parts[ones])]
    cells, cell = [], 0
    for n, (ones, part) in enumerate(tiles):
        for other_ones, other_part in tiles[n:]:
            if other_ones - ones > radius:
                break
            cells.append((ones, part, cell, 0))
            if (ones, part) != (other_ones, other_part):
                cells.append((other_ones, other_part, cell, 1))
            cell += 1
    if not cells:
        return spark.createDataFrame([], "a bigint, b bigint")
    plan = spark.createDataFrame(cells, "ones int, part int, cell int, side int")
    n_parts = F.get(F.array(*[F.lit(parts.get(i, 1)) for i in range(65)]), F.col("ones"))
    dealt = tiled.withColumn("part", F.pmod(F.xxhash64("fingerprint"), n_parts).cast("int"))

    def links(pdf: pd.DataFrame) -> pd.DataFrame:
        side, prints = pdf["side"].to_numpy(), pdf["fingerprint"].to_numpy().astype(np.int64)
        left, right = prints[side == 0], prints[side == 1]
        if not len(left):
            return pd.DataFrame({"a": [], "b": []}, dtype="int64")
        same = not len(right)
        pairs = _close_pairs(left.view(np.uint64), None if same else right.view(np.uint64), radius)
        both = np.concatenate([left, right])
        forest = np.array(spanning_links(pairs, len(both)), np.int64).reshape(-1, 2)
        return pd.DataFrame({"a": both[forest[:, 0]], "b": both[forest[:, 1]]})

    return (
        dealt.join(F.broadcast(plan), ["ones", "part"])
        .select("cell", "side", "fingerprint")
        .repartition(cell, "cell")  # a cell is much work for few bytes
        .groupBy("cell")
        .applyInPandas(links, "a bigint, b bigint")
    )


def near_duplicate_groups(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """(key, fingerprint, component_id) for every row of ``docs``.

    ``component_id`` is the smallest key that a chain of links reaches, the row's own included.
    Null and empty texts share fingerprint 0 and link like any other. Repeated rows repeat. A null
    key stays null and never names a component unless all keys of the component are null.
    """
    prints = materialize(
        docs.select(F.col(key).alias("key"), fingerprint(F.col(text), shingle).alias("fingerprint")),
        "fingerprints",
    )
    first = materialize(prints.groupBy("fingerprint").agg(F.min("key").alias("first")), "distinct-fingerprints")
    linked = component_labels(fingerprint_links(first, radius)).join(
        first.withColumnRenamed("fingerprint", "node"), "node"
    )
    smallest = linked.groupBy("component").agg(F.min("first").alias("smallest"))
    moved = linked.join(smallest, "component").select(F.col("node").alias("fingerprint"), "smallest")
    groups = first.join(moved, "fingerprint", "left").select(
        "fingerprint", F.coalesce("smallest", "first").alias("component_id")
    )
    return prints.join(groups, "fingerprint").select(F.col("key").alias(key), "fingerprint", "component_id")


def drop_near_duplicates(
    docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = 4, radius: int = 4
) -> DataFrame:
    """``docs`` with one row of each near-duplicate group, that with the smallest key.

    Rows with a null key come after all others of their group; of rows equal in key, any one stays.
    Exact copies fall together before the shuffle, so a group of any size crosses it once per task.
    """
    columns = docs.columns
    row = F.struct(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("row"))
    order = F.struct(F.col(f"`{key}`").isNull().alias("none"), F.col(f"`{key}`").alias("key"))
    packed = docs.select(fingerprint(F.col(f"`{text}`"), shingle).alias("fingerprint"), order.alias("order"), row["row"].alias("row"))
    first = materialize(
        packed.groupBy("fingerprint").agg(F.min("order").alias("order"), F.min_by("row", "order").alias("row")),
        "first-of-fingerprint",
    )
    labels = component_labels(fingerprint_links(first.select("fingerprint"), radius))
    linked = labels.join(first.select(F.col("fingerprint").alias("node"), "order"), "node")
    best = linked.groupBy("component").agg(F.min(F.struct("order", "node"))["node"].alias("node"))
    later = linked.join(best, "node", "left_anti").select(F.col("node").alias("fingerprint"))
    return first.join(later, "fingerprint", "left_anti").select("row.*")
