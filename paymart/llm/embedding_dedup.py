"""Near-duplicate vectors: spherical k-means cells, blocked cosine products inside them, one vector kept a group.

Two unit vectors of cosine c lie at most r = sqrt(2 - 2c) apart. If they fall
into different cells, the plane halfway between the two centres runs between
them, so one of the two lies within r / 2 of it. That one visits the other's
cell. Every close pair therefore meets in a cell, whatever the centres, and
k-means only decides how few vectors visit.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paymart.llm.components import connected_components
from paymart.llm.storage import stored

MIN_COSINE = 0.98
CELLS = 32
MAX_CELLS = 512
CELL_ROWS = 8192
BLOCK_ROWS = 4096
SAMPLE_ROWS = 16_384
SLACK = 1e-7
TILE = 1024


def unit_vectors(vectors: pa.Array) -> np.ndarray:
    """Lists of equal length as rows of length one, in double precision."""
    rows = vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(vectors), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(1, keepdims=True))


def spherical_centres(points: np.ndarray, cells: int, passes: int = 12) -> np.ndarray:
    """Centres of length one that k-means by cosine finds for unit vectors; the same points give the same centres."""
    cells = min(cells, len(points))
    centres = points[np.random.default_rng(0).permutation(len(points))[:cells]]
    for _ in range(passes):
        nearest = (points @ centres.T).argmax(1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, points)
        length = np.sqrt((sums * sums).sum(1, keepdims=True))
        centres = np.where(length > SLACK, sums / np.maximum(length, SLACK), centres)
    return np.unique(centres, axis=0)


def visited_cells(points: np.ndarray, centres: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """The own cell of every unit vector, and a table of the cells it must be compared in, its own included."""
    reach = np.sqrt(max(0.0, 2 - 2 * min_cosine)) + SLACK
    near = points @ centres.T
    own = near.argmax(1)
    apart = np.sqrt(np.maximum(2 - 2 * centres @ centres.T, 0))
    np.fill_diagonal(apart, 1)
    visits = np.zeros(near.shape, bool)
    for cell in range(len(centres)):
        beyond = (near - near[:, cell : cell + 1]) / np.maximum(apart[cell], SLACK)
        visits[:, cell] = (beyond.max(1) <= reach) & (beyond[np.arange(len(own)), own] <= reach / 2)
    visits[np.arange(len(own)), own] = True
    return own, visits


def _join(root: np.ndarray, one: np.ndarray, two: np.ndarray) -> np.ndarray:
    """Give linked members the least member they can reach."""
    while len(one):
        least = root.copy()
        np.minimum.at(least, root[one], root[two])
        np.minimum.at(least, root[two], root[one])
        least = least[least]
        if (least == root).all():
            break
        root = least
    return root


def links_in_cell(
    cell: int, sides: list[np.ndarray], own: np.ndarray, visits: np.ndarray, copies: np.ndarray, points: np.ndarray, min_cosine: float
) -> tuple[np.ndarray, np.ndarray]:
    """For the vectors that meet in a cell: how many others each is linked with here, and the least member linked.

    ``sides`` holds the members of a whole cell, or of two blocks of it, which
    are compared with each other only. Two visitors are not compared. A pair
    that meets in both of its cells counts in the lower one.
    """
    count, root = np.zeros(len(own), np.int64), np.arange(len(own))
    homes = [side[own[side] == cell] for side in sides]
    guests = [side[own[side] != cell] for side in sides]
    for left, right in [(homes[0], homes[-1]), *zip(homes, reversed(guests))]:
        for i in range(0, len(left), TILE):
            for j in range(i if left is right else 0, len(right), TILE):
                a, b = left[i : i + TILE], right[j : j + TILE]
                close = points[a] @ points[b].T >= min_cosine
                if left is right and i == j:
                    close = np.triu(close, 1)
                elif own[b[0]] != cell:
                    close &= ~(visits[np.ix_(a, own[b])] & (own[b] < cell))
                count[a] += close @ copies[b]
                count[b] += copies[a] @ close
                one, two = np.nonzero(close)
                root = _join(root, a[one], b[two])
    return count, root


def close_vectors(vectors: DataFrame, min_cosine: float, cells: int | None, block_rows: int) -> DataFrame:
    """Columns ``a``, ``b`` and ``links``: vector a is linked with ``links`` others found in one place, and grouped with b.

    ``vectors`` holds distinct ones: ``id``, ``space`` (only vectors of one space are compared; they have equal
    length), ``copies`` and ``vec``.
    """
    most = vectors.groupBy("size").agg(F.count("*").alias("n")).orderBy(F.desc("n"), "size").first()
    if not most:
        return vectors.select(F.col("id").alias("a"), F.col("id").alias("b"), F.col("copies").alias("links"))
    usual, total = most
    cells = cells or int(np.clip(total // CELL_ROWS, CELLS, MAX_CELLS))
    chosen = F.pmod(F.xxhash64("id", F.lit("centres")), F.lit(1 << 30)) < int((1 << 30) * min(1, SAMPLE_ROWS / total))
    sample = vectors.filter((F.col("size") == usual) & chosen).select("id", "vec").toArrow().sort_by("id")
    points = sample.column("vec").combine_chunks()
    centres = spherical_centres(unit_vectors(points), cells) if len(points) else np.zeros((1, usual))

    def place(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own, visits = np.zeros(batch.num_rows, np.int64), np.zeros((batch.num_rows, len(centres)), bool)
            visits[:, 0] = True
            rows = np.flatnonzero(batch.column("size").to_numpy() == usual)
            if len(rows):
                own[rows], visits[rows] = visited_cells(unit_vectors(batch.column("vec").take(pa.array(rows))), centres, min_cosine)
            ends = np.append(0, np.cumsum(visits.sum(1))).astype(np.int32)
            lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.nonzero(visits)[1]))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(own), lists], names=[*batch.schema.names, "own", "visits"])

    kinds = {f.name: f.dataType.simpleString() for f in vectors.schema}
    links = f"a {kinds['id']}, b {kinds['id']}, links long"
    kinds = ", ".join(f"{name} {kind}" for name, kind in kinds.items())
    placed = stored(vectors.mapInArrow(place, f"{kinds}, own long, visits array<long>"), "vector-cells")
    spread = placed.withColumn("cell", F.explode("visits"))
    large = spread.groupBy("space", "size", "cell").count().filter(F.col("count") > block_rows)
    large = large.select("space", "size", "cell", F.ceil(F.col("count") / block_rows).cast("int").alias("blocks"))
    spread = spread.join(large, ["space", "size", "cell"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    spread = spread.withColumn("block", F.pmod(F.xxhash64("id"), "blocks").cast("int"))
    others = F.transform(
        F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.least(b, "block") * F.col("blocks") + F.greatest(b, "block")
    )
    spread = spread.withColumn("pair", F.explode(others))
    keys = ["space", "size", "cell", "pair"]
    spread = spread.select(F.xxhash64(*keys).alias("place"), *keys, "blocks", "block", "id", "copies", "own", "visits", "vec")
    spread = spread.repartition(*keys).sortWithinPartitions("place", *keys, "id")

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            marks = [batch.column(k) for k in keys]
            first = 0
            for last in [*_changes(marks), batch.num_rows]:
                part = batch.slice(first, last - first)
                if held and any(held[-1].column(k)[0] != part.column(k)[0] for k in keys):
                    yield linked(held)
                    held = []
                held.append(part)
                first = last
        if held:
            yield linked(held)

    def linked(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        group = pa.Table.from_batches(parts).combine_chunks()
        column = lambda name: group.column(name).to_numpy()
        visits = np.zeros((len(group), len(centres)), bool)
        lists = group.column("visits").combine_chunks()
        visits[lists.value_parent_indices().to_numpy(), lists.flatten().to_numpy()] = True
        points = unit_vectors(group.column("vec").combine_chunks())
        meet = set(divmod(int(column("pair")[0]), int(column("blocks")[0])))
        sides = [np.flatnonzero(column("block") == b) for b in sorted(meet)]
        count, root = links_in_cell(int(column("cell")[0]), sides, column("own"), visits, column("copies"), points, min_cosine)
        rows = np.flatnonzero(count)
        ids = group.column("id").combine_chunks()
        return pa.RecordBatch.from_arrays([ids.take(pa.array(rows)), ids.take(pa.array(root[rows])), pa.array(count[rows])], names=["a", "b", "links"])

    return spread.mapInArrow(link, links)


def _changes(columns: list[pa.Array]) -> list[int]:
    """Where the values of consecutive rows differ in any of the columns."""
    differ = [pc.fill_null(pc.not_equal(c[1:], c[:-1]), True).to_numpy(zero_copy_only=False) for c in columns]
    return (np.flatnonzero(np.logical_or.reduce(differ)) + 1).tolist()


def near_duplicate_vectors(
    vectors: DataFrame,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    label_col: str = "label",
    min_cosine: float = MIN_COSINE,
    cells: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Link vectors of equal label and length whose cosine is at least ``min_cosine``, and group what links connect.

    Returns one row per input row: the id, ``n_links`` (other rows linked
    directly), ``component_id`` (smallest id in the group) and ``kept`` (whether
    the row is that one). No close pair is missed. Rows with a null id, label
    or vector, or whose vector is all zeros or holds a null, NaN or infinite
    number, are linked with nothing. Equal vectors are compared once for all.
    Other columns are not read.

    ``cells`` centres are fitted on at most about ``SAMPLE_ROWS`` vectors of
    the most common length; vectors of other lengths share one cell. Cells over
    ``block_rows`` vectors are compared in pairs of blocks, each in a task of its own.
    """
    sound = F.forall(F.col("vec"), lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("vec", lambda x: x != 0)
    rows = vectors.select(F.col(id_col).alias("id"), F.col(label_col).alias("space"), F.col(vector_col).cast("array<double>").alias("vec"))
    sound = F.col("id").isNotNull() & F.col("space").isNotNull() & sound
    twin = [F.when(sound, F.xxhash64(F.lit(salt), "space", "vec")).alias(f"twin{salt}") for salt in (1, 2)]
    rows = rows.select("id", "space", "vec", *twin)
    distinct = rows.filter("twin1 is not null").groupBy("twin1", "twin2", "space", "vec")
    distinct = distinct.agg(F.min("id").alias("least"), F.count("*").alias("copies")).withColumn("size", F.size("vec"))
    distinct = stored(distinct.withColumnRenamed("least", "id"), "distinct-vectors")
    found = stored(close_vectors(distinct.drop("twin1", "twin2"), min_cosine, cells, block_rows), "vector-links")
    groups = connected_components(found)
    lowest = groups.groupBy("root").agg(F.min("node").alias("component_id"))
    groups = groups.join(lowest, "root").select(F.col("node").alias("id"), "component_id")
    links = found.groupBy(F.col("a").alias("id")).agg(F.sum("links").alias("links"))
    result = distinct.select("twin1", "twin2", "id", "copies").join(links, "id", "left").join(groups, "id", "left")
    result = result.select(
        "twin1",
        "twin2",
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component_id", "id").alias("component_id"),
    )
    component = F.coalesce("component_id", "id")
    return rows.select("id", "twin1", "twin2").join(result, ["twin1", "twin2"], "left").select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(False)).alias("kept"),
    )
