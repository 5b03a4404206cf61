"""Vectorized Arrow UDFs for parsing and measuring two-dimensional WKT geometries.

Spark has no WKT parser. One can be built from its higher-order functions, but those are
interpreted per vertex and are several times slower than the Arrow and NumPy kernels used here.

A geometry is *readable* if it is a well-formed point, line string or polygon, or a multi-part variant,
with finite coordinates, lines of at least two vertices and closed rings of at least four. Any other
input returns null instead of raising an error.
"""

import itertools
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf


def _list_pattern(item: str, at_least: int = 1) -> str:
    return rf"\s*\({item}(?:,{item}){{{at_least - 1},}}\)\s*"


_NUMBER = r"[-+]?(?:\d+\.?\d*|\.\d+)(?:E[-+]?\d+)?"
_VERTEX = rf"\s*{_NUMBER}\s+{_NUMBER}\s*"
_POINT = rf"\s*\({_VERTEX}\)\s*"
_LINE = _list_pattern(_VERTEX, at_least=2)
_POLYGON = _list_pattern(_list_pattern(_VERTEX, at_least=4))
_BODY_PATTERNS = {
    "POINT": _POINT,
    "LINESTRING": _LINE,
    "POLYGON": _POLYGON,
    "MULTIPOINT": _list_pattern(f"(?:{_VERTEX}|{_POINT})"),
    "MULTILINESTRING": _list_pattern(_LINE),
    "MULTIPOLYGON": _list_pattern(_POLYGON),
}
_WKT_PATTERN = (
    r"\A\s*(?:"
    + "|".join(keyword + body for keyword, body in _BODY_PATTERNS.items())
    + r")\z"
)

_BYTES_PER_CHUNK = 2**20
_RINGS_SCHEMA = "array<array<struct<x: double, y: double>>>"
_MEASURES_SCHEMA = "kind string, latitude double, longitude double, south double, west double, area double"


def measure_geometry(geometry: Column | str) -> Column:
    """Return a struct of measurements for a readable geometry.

    ``kind`` is the upper-case geometry type, ``latitude`` and ``longitude`` the planar centroid, ``south``
    and ``west`` the minimum y and x, and ``area`` the planar area in square degrees (0 for non-polygons).
    """
    return arrow_udf(_with_chunking(_measure_geometries), _MEASURES_SCHEMA)(geometry)


def rings(geometry: Column | str) -> Column:
    """Return the closed rings of a readable polygon or multipolygon, including holes, or null for other input."""
    return arrow_udf(_with_chunking(_extract_rings), _RINGS_SCHEMA)(geometry)


def pieces(geometry: Column | str) -> Column:
    """Return ``rings`` grouped by polygon part. Each part's first ring is its shell, and the rest are holes."""
    return arrow_udf(_with_chunking(_extract_polygon_parts), f"array<{_RINGS_SCHEMA}>")(
        geometry
    )


def _with_chunking(
    kernel: Callable[[pa.Array], pa.Array],
) -> Callable[[pa.Array], pa.Array]:
    """Wrap a kernel to process each batch in chunks, since it needs many times its input size in memory."""

    def parse_geometries(texts: pa.Array) -> pa.Array:
        chunk_ids = (
            np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
            // _BYTES_PER_CHUNK
        )
        offsets = [0, *(np.flatnonzero(np.diff(chunk_ids)) + 1), len(texts)]
        return pa.concat_arrays(
            [kernel(texts[start:stop]) for start, stop in itertools.pairwise(offsets)]
        )

    return parse_geometries


class _GeometryBatch:
    """A batch of geometries parsed into flat arrays. Each shape has paths (rings, lines or points) of vertices."""

    def __init__(self, texts: pa.Array):
        texts = pc.ascii_upper(texts)
        well_formed = pc.match_substring_regex(texts, _WKT_PATTERN).fill_null(False)
        texts = pc.if_else(well_formed, texts, "POINT(0 0)")
        self.kind = pc.ascii_trim_whitespace(
            pc.list_element(pc.split_pattern(texts, "(", max_splits=1), 0)
        )
        self.is_polygon = np.asarray(pc.ends_with(self.kind, "POLYGON"))

        # Every path ends at a closing parenthesis, and a polygon's first ring starts after two opening ones.
        fragments = pc.split_pattern(texts, ")")
        tokens = pc.split_pattern(fragments.flatten(), "(")
        n_open_parens = np.asarray(pc.list_value_length(tokens)) - 1
        is_path = n_open_parens > 0
        self.is_shell = n_open_parens[is_path] > 1
        self.shape_of_path = np.asarray(pc.list_parent_indices(fragments))[is_path]

        paths = tokens.flatten().take(np.asarray(tokens.offsets)[1:][is_path] - 1)
        coords = pc.ascii_split_whitespace(
            pc.ascii_trim_whitespace(pc.replace_substring(paths, ",", " "))
        )
        self.xy = (
            np.asarray(coords.flatten().cast(pa.float64())).reshape(-1, 2).T.copy()
        )
        self.path_offsets = np.asarray(coords.offsets) // 2
        self.shape_offsets = np.searchsorted(
            self.shape_of_path, np.arange(len(texts) + 1)
        )

        first = self.path_offsets[:-1]
        last = self.path_offsets[1:] - 1
        is_finite = np.logical_and.reduceat(np.isfinite(self.xy).all(axis=0), first)
        is_closed = (self.xy[:, first] == self.xy[:, last]).all(axis=0)
        is_valid_path = is_finite & (is_closed | ~self.is_polygon[self.shape_of_path])
        self.is_readable = np.asarray(well_formed) & np.logical_and.reduceat(
            is_valid_path, self.shape_offsets[:-1]
        )

    def paths(self) -> pa.Array:
        return pa.ListArray.from_arrays(
            self.path_offsets, pa.StructArray.from_arrays(self.xy, ["x", "y"])
        )

    def per_polygon(self, offsets: np.ndarray, parts: pa.Array) -> pa.Array:
        """Group ``parts`` into one list per shape, with null for shapes that are not readable polygons."""
        return pa.ListArray.from_arrays(
            offsets, parts, mask=pa.array(~(self.is_readable & self.is_polygon))
        )


def _measure_geometries(texts: pa.Array) -> pa.Array:
    shapes = _GeometryBatch(texts)
    with np.errstate(all="ignore"):
        (x, y), area = _compute_centroids_and_areas(shapes)
    west, south = np.minimum.reduceat(
        shapes.xy, shapes.path_offsets[shapes.shape_offsets[:-1]], axis=1
    )
    fields = {
        "kind": shapes.kind,
        "latitude": y,
        "longitude": x,
        "south": south,
        "west": west,
        "area": area,
    }
    return pa.StructArray.from_arrays(
        fields.values(), list(fields), mask=pa.array(~shapes.is_readable)
    )


def _compute_centroids_and_areas(
    shapes: _GeometryBatch,
) -> tuple[np.ndarray, np.ndarray]:
    """Compute centroids and areas. Centroids are area-weighted, falling back to length-weighted, then vertex mean."""
    path_starts = shapes.path_offsets[:-1]
    first_paths = shapes.shape_offsets[:-1]
    vertex_offsets = shapes.path_offsets[shapes.shape_offsets]
    starts = vertex_offsets[:-1]
    n_vertices = np.diff(vertex_offsets)

    # Roofs are tiny relative to their coordinates, so use each path's first vertex as its origin to keep precision.
    origin = shapes.xy[:, starts]
    path_origin = shapes.xy[:, path_starts]
    shift = path_origin - origin[:, shapes.shape_of_path]
    xy = shapes.xy - np.repeat(path_origin, np.diff(shapes.path_offsets), axis=1)
    next_xy = np.roll(xy, -1, axis=1)
    next_xy[:, shapes.path_offsets[1:] - 1] = xy[:, shapes.path_offsets[1:] - 1]

    def weighted_mean(
        weights: np.ndarray, centres: np.ndarray, signs: np.ndarray | int
    ):
        path_weights = np.add.reduceat(weights, path_starts)
        signs = signs * np.sign(path_weights)
        moments = (
            np.add.reduceat(weights * centres, path_starts, axis=1)
            + path_weights * shift
        )
        total_weight = np.add.reduceat(signs * path_weights, first_paths)
        return (
            np.add.reduceat(signs * moments, first_paths, axis=1) / total_weight,
            total_weight,
        )

    triangle_areas = (xy[0] * next_xy[1] - next_xy[0] * xy[1]) / 2
    edge_lengths = np.hypot(*(next_xy - xy))
    # Floating-point rounding can give a ring of collinear vertices a tiny nonzero area. Dividing by it
    # would make the centroid numerically unstable, so treat areas within rounding error as zero.
    max_abs_coord = np.maximum.reduceat(abs(shapes.xy).max(axis=0), path_starts)
    area_tolerance = (
        2 * np.spacing(max_abs_coord) * np.add.reduceat(edge_lengths, path_starts)
    )
    has_area = ~(abs(np.add.reduceat(triangle_areas, path_starts)) <= area_tolerance)
    by_area, area = weighted_mean(
        triangle_areas, (xy + next_xy) / 3, np.where(shapes.is_shell, 1, -1) * has_area
    )
    by_length, length = weighted_mean(edge_lengths, (xy + next_xy) / 2, 1)
    by_vertex = (
        np.add.reduceat(
            shapes.xy - np.repeat(origin, n_vertices, axis=1), starts, axis=1
        )
        / n_vertices
    )

    has_zero_net_area = abs(area) <= np.add.reduceat(
        area_tolerance * has_area, first_paths
    )
    area = np.where(shapes.is_polygon & ~has_zero_net_area, area, 0.0)
    has_length = (length != 0) & ~np.asarray(pc.ends_with(shapes.kind, "POINT"))
    return (
        origin
        + np.where(area != 0, by_area, np.where(has_length, by_length, by_vertex)),
        area,
    )


def _extract_rings(texts: pa.Array) -> pa.Array:
    shapes = _GeometryBatch(texts)
    return shapes.per_polygon(shapes.shape_offsets, shapes.paths())


def _extract_polygon_parts(texts: pa.Array) -> pa.Array:
    shapes = _GeometryBatch(texts)
    part_offsets = np.union1d(np.flatnonzero(shapes.is_shell), shapes.shape_offsets)
    parts = pa.ListArray.from_arrays(part_offsets, shapes.paths())
    return shapes.per_polygon(
        np.searchsorted(part_offsets, shapes.shape_offsets), parts
    )
