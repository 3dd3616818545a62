"""3D grid cells and bounding boxes for expressing distance searches as equi-joins.

Distances in this module are Euclidean. They never exceed the great-circle distance, and over a few
kilometres they underestimate it by less than `TOLERANCE_M`.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

AXES = ("x", "y", "z")
TOLERANCE_M = 0.002
MAX_RADIUS_M = 10_000.0


def validate_radius(radius_m: float) -> None:
    """Require a positive radius small enough for the Euclidean approximation to hold."""
    if not 0 < radius_m <= MAX_RADIUS_M:
        raise ValueError(
            f"the radius must be above 0 and at most {MAX_RADIUS_M} m, not {radius_m}"
        )


def grid_cell(position: Column, cell_size_m: float) -> Column:
    """Return the cubic grid cell of the given size that contains ``position``."""
    return F.struct(
        *(F.floor(position[axis] / cell_size_m).alias(axis) for axis in AXES)
    )


def cell_offsets(*deltas: int) -> Column:
    """Return an array of all (x, y, z) offsets in the Cartesian product of ``deltas``."""
    offset_exprs = (
        f"struct({x} AS x, {y} AS y, {z} AS z)" for x, y, z in product(deltas, repeat=3)
    )
    return F.expr(f"array({', '.join(offset_exprs)})")


def shift_cell(cell: Column, offset: Column) -> Column:
    """Shift ``cell`` by an offset from `cell_offsets`."""
    return F.struct(*((cell[axis] + offset[axis]).alias(axis) for axis in AXES))


def bounding_box(position: Column) -> Column:
    """Aggregate a group's positions into the ``low`` and ``high`` corners of their bounding box."""
    low = F.struct(*(F.min(position[axis]).alias(axis) for axis in AXES))
    high = F.struct(*(F.max(position[axis]).alias(axis) for axis in AXES))
    return F.struct(low.alias("low"), high.alias("high"))


def point_box(position: Column) -> Column:
    """Return a zero-size bounding box for a single position."""
    return F.struct(position.alias("low"), position.alias("high"))


def min_box_distance_m(a: Column, b: Column) -> Column:
    """Return a lower bound on the distance between any point in box ``a`` and any in box ``b``."""
    dx, dy, dz = (
        F.greatest(
            a["low"][axis] - b["high"][axis],
            b["low"][axis] - a["high"][axis],
            F.lit(0.0),
        )
        for axis in AXES
    )
    return F.sqrt(dx * dx + dy * dy + dz * dz) - TOLERANCE_M
