"""Vectorized Arrow UDF for fitting rows of rectangular panels into polygons."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from rooftop_analytics.functions.sphere import METRES_PER_DEGREE

_UNIT = 1e-6
# In multiples of _UNIT: longer than any row on Earth, but small enough for a band's offsets to fit in 63 bits.
_ROW_STRIDE = 2**47
_CROSSINGS_PER_BAND = 2**16
_LAYOUT_OPTIONS = list(itertools.product(("portrait", "landscape"), (1, -1)))
_RUNS_SCHEMA = "array<struct<latitude: double, longitude: double, row_angle: double, orientation: string, n_panels: long>>"


@dataclass(frozen=True)
class Panel:
    """Panel specification: plan-view dimensions, minimum clearance from roof edges, and peak power."""

    width_m: float = 1.0
    length_m: float = 1.7
    clearance_m: float = 0.0
    kilowatts: float = 0.35

    def __post_init__(self):
        if not (self.width_m > 0 and self.length_m > 0 and self.clearance_m >= 0):
            raise ValueError(
                f"a panel needs a positive size and a clearance of 0 or more: {self}"
            )


def layout(parts: Column, panel: Panel, with_runs: bool = True) -> Column:
    """Return a struct with the ``n_panels`` that fit on ``wkt.pieces``, or null for null or out-of-range input.

    Each polygon part uses whichever of four layouts fits the most panels: rows parallel to its longest edge,
    portrait or landscape, aligned with either side. ``runs`` lists each contiguous run by its starting corner.
    A run points ``row_angle`` degrees anticlockwise from east, with its panels on the left.
    """

    def fit_panels(polygons: pa.Array) -> pa.Array:
        return _compute_layouts(_RoofEdges(polygons), panel, with_runs)

    return arrow_udf(
        fit_panels,
        f"n_panels long, runs {_RUNS_SCHEMA}" if with_runs else "n_panels long",
    )(parts)


class _RoofEdges:
    """Edges of a batch of roofs as complex numbers, in metres east and north of each polygon part's first vertex."""

    def __init__(self, polygons: pa.Array):
        parts = polygons.flatten()
        rings = parts.flatten()
        x, y = (np.asarray(coordinate) for coordinate in rings.flatten().flatten())
        ring_idx = np.asarray(pc.list_parent_indices(rings))
        part_idx = np.asarray(pc.list_parent_indices(parts))[ring_idx]

        self.roof = np.repeat(
            np.arange(len(polygons)), pc.list_value_length(polygons).fill_null(0)
        )
        self.is_roof = np.array(polygons.is_valid())
        self.is_roof[self.roof[part_idx[(abs(x) > 180) | (abs(y) >= 90)]]] = False
        self._origin = (x + 1j * y)[np.searchsorted(part_idx, np.arange(len(parts)))]
        self._shrink = np.cos(np.radians(self._origin.imag))

        edges = np.flatnonzero(
            (ring_idx[:-1] == ring_idx[1:]) & self.is_roof[self.roof[part_idx[:-1]]]
        )
        self._piece = part_idx[edges]
        offset_deg = (x + 1j * y)[[edges, edges + 1]] - self._origin[self._piece]
        self._ends = (
            offset_deg.real * self._shrink[self._piece] + 1j * offset_deg.imag
        ) * METRES_PER_DEGREE

        edge_vectors = self._ends[1] - self._ends[0]
        longest_edges = np.lexsort((-abs(edge_vectors), self._piece))[
            np.unique(self._piece, return_index=True)[1]
        ]
        self.heading = np.ones(len(parts), complex)
        self.heading[self._piece[longest_edges]] = np.exp(
            1j * np.angle(edge_vectors[longest_edges])
        )

    def fit(
        self, part_mask: np.ndarray, orientation: str, side: int, panel: Panel
    ) -> Iterator[tuple]:
        """Yield, per band, the part index, starting corner in degrees and panel count of runs on the selected parts."""
        width, depth = (panel.width_m, panel.length_m)[
            :: 1 if orientation == "portrait" else -1
        ]
        edge_parts = self._piece[part_mask[self._piece]]
        endpoints = self._ends[:, part_mask[self._piece]]
        rotated = endpoints / (side * self.heading[edge_parts])
        for part_idx, corner, n_panels in _fit_rows(
            edge_parts, *rotated, width, depth, panel.clearance_m
        ):
            offset = corner * side * self.heading[part_idx] / METRES_PER_DEGREE
            yield part_idx, self._origin[part_idx] + offset.real / self._shrink[
                part_idx
            ] + 1j * offset.imag, n_panels


def _compute_layouts(edges: _RoofEdges, panel: Panel, with_runs: bool) -> pa.Array:
    totals = np.zeros((len(_LAYOUT_OPTIONS), len(edges.roof)), np.int64)
    for option_totals, option in zip(totals, _LAYOUT_OPTIONS):
        for part_idx, _, n_panels in edges.fit(
            np.ones(len(option_totals), bool), *option, panel
        ):
            np.add.at(option_totals, part_idx, n_panels)
    fields = {"n_panels": np.zeros(len(edges.is_roof), np.int64)}
    np.add.at(fields["n_panels"], edges.roof, totals.max(axis=0))
    if with_runs:
        fields["runs"] = _build_panel_runs(edges, totals.argmax(axis=0), panel)
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(~edges.is_roof)
    )


def _build_panel_runs(
    edges: _RoofEdges, best_option: np.ndarray, panel: Panel
) -> pa.Array:
    bands = (
        band
        for i, option in enumerate(_LAYOUT_OPTIONS)
        for band in edges.fit(best_option == i, *option, panel)
    )
    part_idx, corner, n_panels = map(np.concatenate, zip(*bands))
    orientations, sides = zip(*_LAYOUT_OPTIONS)
    fields = {
        "latitude": corner.imag,
        "longitude": corner.real,
        "row_angle": np.angle(np.array(sides)[best_option] * edges.heading, deg=True)[
            part_idx
        ],
        "orientation": pa.array(orientations).take(best_option[part_idx]),
        "n_panels": n_panels,
    }
    order = np.argsort(part_idx, kind="stable")
    offsets = np.searchsorted(
        edges.roof[part_idx[order]], np.arange(len(edges.is_roof) + 1)
    )
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(fields.values(), list(fields)).take(order)
    )


def _fit_rows(
    part_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    width: float,
    depth: float,
    clearance: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the part index, starting corner and panel count of each free interval in the horizontal rows.

    Rows are numbered consecutively across all parts and processed in bands to bound memory usage.
    """
    y_min = np.minimum(start.imag, end.imag)
    y_max = np.maximum(start.imag, end.imag)
    base_y = np.full(part_idx.max(initial=0) + 1, np.inf)
    n_rows = np.zeros(part_idx.max(initial=0) + 1, int)
    np.minimum.at(base_y, part_idx, y_min + clearance)
    first = (
        np.floor((y_min - clearance + _UNIT - base_y[part_idx]) / depth)
        .astype(int)
        .clip(0)
    )
    stop = (
        np.ceil((y_max + clearance - _UNIT - base_y[part_idx]) / depth)
        .astype(int)
        .clip(first)
    )
    np.maximum.at(n_rows, part_idx, stop)
    row_offset = (np.cumsum(n_rows) - n_rows)[part_idx]

    for edge, row in _iter_row_bands(
        np.arange(len(part_idx)), first + row_offset, stop + row_offset, 0, n_rows.sum()
    ):
        bottom = base_y[part_idx[edge]] + (row - row_offset[edge]) * depth
        left_edge, left_x, n_panels = _find_free_intervals(
            row, bottom, start[edge], end[edge], width, depth, clearance
        )
        yield part_idx[edge[left_edge]], left_x + 1j * bottom[left_edge], n_panels


def _iter_row_bands(
    edges: np.ndarray, first: np.ndarray, stop: np.ndarray, low: int, high: int
) -> Iterator[tuple]:
    """Yield index arrays pairing each edge with its rows in ``[first, stop)``, in bands of complete rows."""
    in_band = (first < high) & (stop > low)
    edges = edges[in_band]
    first = first[in_band].clip(low)
    stop = stop[in_band].clip(max=high)
    n_rows = stop - first
    if n_rows.sum() > _CROSSINGS_PER_BAND and high - low > 1:
        for band in itertools.pairwise([low, (low + high) // 2, high]):
            yield from _iter_row_bands(edges, first, stop, *band)
    else:
        yield np.repeat(edges, n_rows), np.arange(n_rows.sum()) + np.repeat(
            stop - np.cumsum(n_rows), n_rows
        )


def _find_free_intervals(
    row: np.ndarray,
    bottom: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    width: float,
    depth: float,
    clearance: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a preceding edge's index, the starting x and the panel count for each interval that fits a panel.

    Each edge blocks the interval where it intersects a row. By the even-odd rule, a gap between blocked
    intervals is inside the roof if an odd number of edges cross the row's centre line to its left.
    """
    delta = end - start
    is_horizontal = abs(delta.imag) < _UNIT
    y_bounds = np.array([bottom - clearance, bottom + depth + clearance])
    fraction = np.where(
        is_horizontal,
        [[0], [1]],
        (y_bounds - start.imag) / np.where(is_horizontal, 1, delta.imag),
    )
    blocked = np.sort(start.real + fraction.clip(0, 1) * delta.real, axis=0) + [
        [-clearance],
        [clearance],
    ]
    crosses_centre = (start.imag <= bottom + depth / 2) != (
        end.imag <= bottom + depth / 2
    )

    # Offset all rows onto one integer axis so that a single sweep covers the whole band.
    row_offset = np.unique(row, return_inverse=True)[1] * _ROW_STRIDE
    left, right = row_offset + np.rint(blocked / _UNIT).astype(np.int64)
    order = np.argsort(left)
    gap_start = np.maximum.accumulate(right[order])
    gap_idx = np.flatnonzero(np.cumsum(crosses_centre[order]) % 2)
    n_panels = (left[order][gap_idx + 1] - gap_start[gap_idx] + 1) // round(
        width / _UNIT
    )
    gap_idx = gap_idx[n_panels > 0]
    n_panels = n_panels[n_panels > 0]
    return (
        order[gap_idx],
        (gap_start[gap_idx] - row_offset[order[gap_idx]]) * _UNIT,
        n_panels,
    )
