"""Exact distance searches that avoid materializing all pairs of points in dense areas.

All inputs have a ``place`` column built by `dewline.functions.geo.position_struct`. They are read
more than once, so they should be stored tables or cheap views of one.
"""

import math
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dewline.functions.geo import EARTH_RADIUS_M, haversine_distance_m
from dewline.runtime import get_group_limit, materialize
from dewline.scaling import grid
from dewline.scaling.components import connected_components
from dewline.scaling.hot_keys import lookup

# A cell with more positions than this is subdivided rather than joined directly to a probe.
_LEAF_SIZE = 128
_SUBDIVISION = 4

# Positions per dimension of the distance matrices computed by `inverse_distance_means`.
_BLOCK_SIZE = 512

_BITS_PER_AXIS = 21


def find_nearest(probes: DataFrame, points: DataFrame, radius_m: float) -> DataFrame:
    """Return each probe's nearest point within the radius: ``probe``, ``point``, ``distance_m``.

    ``probe`` uniquely identifies a row of ``probes``. ``point`` may be any orderable column of
    ``points``; ties go to the smallest value. Probes with no point within the radius are omitted.
    """
    grid.validate_radius(radius_m)
    # Cells span the search diameter, so the eight around a probe's nearest corner cover the search.
    cell_size = 2 * (radius_m + grid.TOLERANCE_M)
    corner = F.struct(
        *((F.col(f"origin.{axis}") - cell_size / 2).alias(axis) for axis in grid.AXES)
    )
    frontier = probes.select(
        "probe",
        F.col("place").alias("origin"),
        F.explode(grid.cell_offsets(0, 1)).alias("step"),
    ).select(
        "probe",
        "origin",
        grid.shift_cell(grid.grid_cell(corner, cell_size), F.col("step")).alias("cell"),
    )
    distinct_points = points.groupBy("place").agg(F.min("point").alias("point"))
    return (
        _find_candidates(frontier, ["probe"], distinct_points, cell_size, radius_m)
        .groupBy("probe")
        .agg(F.min(F.struct("distance_m", "point")).alias("best"))
        .select("probe", "best.*")
    )


def _find_candidates(
    frontier: DataFrame,
    search_keys: Sequence[str],
    points: DataFrame,
    cell_size: float,
    radius_m: float,
) -> DataFrame:
    """Join each search to a small set of candidates within the radius, including its nearest point.

    ``frontier`` lists the cells to scan for each search from ``origin``. Sparse cells are joined
    directly. Dense cells are subdivided, and subcells that cannot contain anything closer than a
    point already seen are pruned.
    """
    leaf_size = min(_LEAF_SIZE, get_group_limit(points.sparkSession))
    origin, position = F.col("origin"), F.col("place")
    points = points.withColumn("cell", grid.grid_cell(position, cell_size))
    join_on_cell = partial(lookup, keys=["cell"], spread_by=search_keys[0])
    candidates = []
    while cell_size > grid.TOLERANCE_M:
        cell_counts = points.groupBy("cell").count()
        dense_cells = materialize(
            cell_counts.filter(F.col("count") > leaf_size).select("cell")
        )
        if dense_cells.isEmpty():
            break
        candidates.append(
            join_on_cell(
                frontier, lookup(points, dense_cells, ["cell"], "place", "left_anti")
            )
        )
        cell_size /= _SUBDIVISION
        dense_points = lookup(points, dense_cells, ["cell"], "place", "left_semi")
        points = materialize(
            dense_points.withColumn("part", grid.grid_cell(position, cell_size))
        )
        subcells = points.groupBy("cell", "part").agg(
            grid.bounding_box(position).alias("box"), F.min(position).alias("witness")
        )
        upper_bound = F.min(haversine_distance_m(origin, F.col("witness"))).over(
            Window.partitionBy(*search_keys)
        )
        frontier = materialize(
            join_on_cell(frontier, subcells)
            .withColumn(
                "gap", grid.min_box_distance_m(grid.point_box(origin), F.col("box"))
            )
            .filter(F.col("gap") <= radius_m)
            .withColumns({"seen": upper_bound, "cell": F.col("part")})
            .filter(F.col("gap") <= F.col("seen"))
            .select(*frontier.columns)
        )
        points = points.withColumn("cell", F.col("part")).drop("part")
    candidates.append(join_on_cell(frontier, points))
    return (
        reduce(DataFrame.unionByName, candidates)
        .withColumn("distance_m", haversine_distance_m(origin, position))
        .filter(F.col("distance_m") <= radius_m)
    )


def cluster_by_distance(points: DataFrame, key: str, link_m: float) -> DataFrame:
    """Add ``group``, the single-linkage cluster ID for a maximum link distance of ``link_m``.

    The ``key`` column uniquely identifies a point. Cells are small enough that all points in a cell
    are linked, so the graph's nodes are cells and its size depends on area rather than density.
    """
    grid.validate_radius(link_m)
    cell_size = (link_m - grid.TOLERANCE_M) / math.sqrt(3)
    if EARTH_RADIUS_M >= cell_size * (2 ** (_BITS_PER_AXIS - 1) - 1):
        raise ValueError(f"links of {link_m} m need more cells than can be numbered")
    position = F.col("place")
    positions = points.select(
        "place", grid.grid_cell(position, cell_size).alias("cell")
    ).distinct()
    cells = positions.groupBy("cell").agg(
        grid.bounding_box(position).alias("box"), F.min(position).alias("witness")
    )

    # A link spans at most two cells per axis, so two districts, each four cells wide, cover it.
    min_cell = F.struct(
        *((F.col(f"home.cell.{axis}") - 2).alias(axis) for axis in grid.AXES)
    )
    probe_cells = cells.select(
        F.struct("*").alias("home"), F.explode(grid.cell_offsets(0, 1)).alias("step")
    )
    candidate_pairs = materialize(
        probe_cells.withColumn(
            "district", grid.shift_cell(grid.grid_cell(min_cell, 4), F.col("step"))
        )
        .join(
            cells.withColumn("district", grid.grid_cell(F.col("cell"), 4)), "district"
        )
        .filter(F.col("cell") > F.col("home.cell"))
        .filter(grid.min_box_distance_m(F.col("home.box"), F.col("box")) <= link_m)
        .select(
            F.col("home.cell").alias("a"),
            F.col("cell").alias("b"),
            (
                haversine_distance_m(F.col("home.witness"), F.col("witness")) <= link_m
            ).alias("proven"),
        )
    )
    # If two cells' representative points aren't linked, search one from every point of the other.
    origins = positions.selectExpr("cell AS a", "place AS origin")
    unproven_pairs = candidate_pairs.filter("NOT proven").selectExpr(
        "a", "b", "b AS cell"
    )
    frontier = lookup(origins, unproven_pairs, ["a"], spread_by="origin")
    matches = _find_candidates(
        frontier, ["origin", "b"], positions.select("place"), cell_size, link_m
    )
    edges = (
        candidate_pairs.filter("proven")
        .select("a", "b")
        .unionByName(matches.select("a", "b"))
    )

    components = connected_components(
        edges.select(
            _encode_cell_id(F.col("a")).alias("a"),
            _encode_cell_id(F.col("b")).alias("b"),
        )
    )
    nodes = points.withColumn(
        "node", _encode_cell_id(grid.grid_cell(position, cell_size))
    )
    return lookup(nodes, components, ["node"], key, "left").select(
        *points.columns, F.coalesce("component", "node").alias("group")
    )


def _encode_cell_id(cell: Column) -> Column:
    return (cell["x"] * 2**_BITS_PER_AXIS + cell["y"]) * 2**_BITS_PER_AXIS + cell["z"]


def inverse_distance_means(
    targets: DataFrame, sources: DataFrame, radius_m: float, nearest_m: float
) -> DataFrame:
    """Interpolate source ``value`` at each target position by inverse distance weighting (power 2).

    Returns ``latitude``, ``longitude``, ``n_neighbours`` and ``estimate`` for positions that have a
    source within the radius. Distances are clamped to a minimum of ``nearest_m``.

    Every source within the radius contributes, so all those distances must be computed, but pairs
    are never materialized as rows. Identical positions are aggregated, cells are split into blocks
    of bounded size, and each pair of blocks in range forms a small matrix that any task can reduce.
    """
    grid.validate_radius(radius_m)
    spark = targets.sparkSession
    position = F.col("place")
    positions = (
        sources.select("place", "value", F.lit(True).alias("is_source"))
        .unionByName(targets.selectExpr("place", "NULL AS value", "false AS is_source"))
        .groupBy("is_source", "place")
        .agg(
            F.count("value").alias("n"),
            F.coalesce(F.sum("value"), F.lit(0.0)).alias("total"),
        )
        .withColumn("cell", grid.grid_cell(position, radius_m + grid.TOLERANCE_M))
    )
    n_blocks = F.ceil(F.count("*") / min(_BLOCK_SIZE, get_group_limit(spark)))
    cells = positions.groupBy("is_source", "cell").agg(n_blocks.alias("n_blocks"))
    block_key = F.struct(
        "cell", F.pmod(F.xxhash64(position), F.col("n_blocks")).alias("number")
    )
    packed_row = F.array(
        *(position[name] for name in (*grid.AXES, "latitude", "longitude")),
        "n",
        "total",
    )
    blocks = materialize(
        lookup(positions, cells, ["is_source", "cell"], spread_by="place")
        .groupBy("is_source", block_key.alias("block"))
        .agg(
            grid.bounding_box(position).alias("box"),
            F.flatten(F.collect_list(packed_row)).alias("data"),
        )
    )

    target_blocks = blocks.filter(~F.col("is_source")).selectExpr(
        "block AS ask", "box", "data AS targets"
    )
    source_blocks = blocks.filter("is_source").selectExpr(
        "block AS give", "box AS far", "data AS sources"
    )
    block_pairs = (
        target_blocks.select(
            "ask", "box", F.explode(grid.cell_offsets(-1, 0, 1)).alias("step")
        )
        .withColumn("cell", grid.shift_cell(F.col("ask.cell"), F.col("step")))
        .join(source_blocks.select("give", "give.cell", "far"), "cell")
        .filter(grid.min_box_distance_m(F.col("box"), F.col("far")) <= radius_m)
        .select("ask", "give")
        .repartition(spark.sparkContext.defaultParallelism, "ask", "give")
        .join(target_blocks.select("ask", "targets"), "ask")
        .join(source_blocks.select("give", "sources"), "give")
    )
    return (
        _sum_block_pairs(block_pairs.select("targets", "sources"), radius_m, nearest_m)
        .groupBy("latitude", "longitude")
        .agg(
            F.sum("n").cast("long").alias("n_neighbours"),
            (F.sum("weighted") / F.sum("weight")).alias("estimate"),
        )
    )


def _sum_block_pairs(
    block_pairs: DataFrame, radius_m: float, nearest_m: float
) -> DataFrame:
    output_cols = ["latitude", "longitude", "n", "weight", "weighted"]
    diameter = 2 * EARTH_RADIUS_M

    # Nested so that it is pickled by value and executors don't need this package installed.
    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = [np.empty((len(output_cols), 0))]
            for targets, sources in zip(
                batch["targets"], batch["sources"], strict=True
            ):
                *target_xyz, latitude, longitude, _, _ = (
                    targets.values.to_numpy().reshape(-1, 7).T
                )
                *source_xyz, _, _, n, total = sources.values.to_numpy().reshape(-1, 7).T
                chord = np.sqrt(
                    sum(
                        delta**2
                        for delta in map(np.subtract.outer, target_xyz, source_xyz)
                    )
                )
                distance = diameter * np.arcsin(chord / diameter)
                in_radius = distance <= radius_m
                weight = 1 / np.maximum(distance, nearest_m) ** 2
                terms = [
                    np.where(in_radius, t, 0).sum(axis=1)
                    for t in (n, weight * n, weight * total)
                ]
                sums.append(
                    np.stack([latitude, longitude, *terms])[:, in_radius.any(axis=1)]
                )
            yield pa.record_batch(list(np.hstack(sums)), names=output_cols)

    return block_pairs.mapInArrow(
        compute_partial_sums, ", ".join(f"{name} double" for name in output_cols)
    )
