"""Task-local nearest-neighbour search over a single tile of bounded size; see ``operators.nearest``."""

import numpy as np
import pyarrow as pa

from rooftop_analytics.functions.sphere import EARTH_RADIUS_KM

# Well above the floating-point error of a distance, so pruning never drops a nearest neighbour or a tie.
TOLERANCE_KM = 1e-9

_PAIRS_PER_LEAF = 8192


def find_k_nearest(
    points: pa.Table,
    targets: pa.Table,
    target_cols: list[str],
    radius_km: float,
    k: int,
) -> pa.Array:
    """Return each point's nearest targets as structs of ``distance_km`` and ``target_cols`` (ID column first)."""
    targets = targets.sort_by(target_cols[0])
    indices, distances = _search_by_bisection(
        _extract_coordinates(points), _extract_coordinates(targets), radius_km, k
    )
    in_radius = distances <= radius_km
    matches = (
        targets.select(target_cols)
        .take(indices[in_radius])
        .add_column(0, "distance_km", [distances[in_radius]])
    )
    structs = pa.StructArray.from_arrays(
        [column.combine_chunks() for column in matches.columns], matches.column_names
    )
    return pa.ListArray.from_arrays(np.r_[0, np.cumsum(in_radius.sum(axis=1))], structs)


def _search_by_bisection(
    points: np.ndarray, targets: np.ndarray, radius_km: float, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Find the ``k`` nearest targets by repeatedly bisecting the points and pruning each half's candidates."""
    indices = np.zeros((points.shape[1], k), int)
    nearest_km = np.full((points.shape[1], k), np.inf)
    if not (points.size and targets.size):
        return indices, nearest_km
    points_xyz = _to_cartesian(points)
    targets_xyz = _to_cartesian(targets)
    stack = [(np.arange(points.shape[1]), _first_k_per_location(targets, k))]
    while stack:
        point_indices, candidates = stack.pop()
        xyz = points_xyz[:, point_indices]
        box_min = xyz.min(axis=1, keepdims=True)
        box_max = xyz.max(axis=1, keepdims=True)
        candidates = candidates[
            _candidate_mask(targets_xyz[:, candidates], box_min, box_max, radius_km, k)
        ]
        if (
            len(point_indices) > 1
            and len(point_indices) * len(candidates) > _PAIRS_PER_LEAF
        ):
            order = np.argpartition(
                xyz[np.argmax(box_max - box_min)], len(point_indices) // 2
            )
            stack += [
                (point_indices[half], candidates)
                for half in np.split(order, [len(point_indices) // 2])
            ]
        elif len(candidates):
            distances = _haversine_km(
                points[:, point_indices, None], targets[:, candidates]
            )
            top_k = (
                distances.argmin(axis=1)[:, None]
                if k == 1
                else distances.argsort(kind="stable")[:, :k]
            )
            indices[point_indices, : top_k.shape[1]] = candidates[top_k]
            nearest_km[point_indices, : top_k.shape[1]] = np.take_along_axis(
                distances, top_k, axis=1
            )
    return indices, nearest_km


def _candidate_mask(
    xyz: np.ndarray, box_min: np.ndarray, box_max: np.ndarray, radius_km: float, k: int
) -> np.ndarray:
    """Flag targets within ``radius_km`` of a box, unless the ``k`` nearest its centre are closer throughout it."""
    to_min, to_max = box_min - xyz, box_max - xyz
    in_radius = (np.maximum(to_min, -to_max).clip(0) ** 2).sum(axis=0) <= (
        radius_km + TOLERANCE_KM
    ) ** 2
    if xyz.shape[1] <= k:
        return in_radius
    margin = 2 * TOLERANCE_KM * np.maximum(-to_min, to_max).sum(axis=0)
    is_dominated = True
    for pivot in np.argpartition(((to_min + to_max) ** 2).sum(axis=0), k)[:k]:
        delta = xyz[:, [pivot]] - xyz
        is_dominated &= (
            np.minimum(delta * (2 * to_min - delta), delta * (2 * to_max - delta)).sum(
                axis=0
            )
            > margin
        )
    return in_radius & ~is_dominated


def _first_k_per_location(targets: np.ndarray, k: int) -> np.ndarray:
    order = np.lexsort(targets)
    is_surplus = (targets[:, order[k:]] == targets[:, order[:-k]]).all(axis=0)
    return np.delete(np.arange(len(order)), order[k:][is_surplus])


def _extract_coordinates(table: pa.Table) -> np.ndarray:
    latitude = table["latitude"].to_numpy()
    longitude = table["longitude"].to_numpy()
    # Longitudes -180 and 180 are the same meridian; normalize them so that distances tie exactly.
    return np.array([latitude, np.where(longitude == -180, 180, longitude)], float)


def _to_cartesian(coords_deg: np.ndarray) -> np.ndarray:
    lat, lon = np.radians(coords_deg)
    return EARTH_RADIUS_KM * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )


def _haversine_km(points: np.ndarray, targets: np.ndarray) -> np.ndarray:
    sin_half_dlat, sin_half_dlon = (
        np.sin((targets[axis] - points[axis]) * (np.pi / 360)) for axis in (0, 1)
    )
    cos_product = np.cos(np.radians(points[0])) * np.cos(np.radians(targets[0]))
    return (
        2
        * EARTH_RADIUS_KM
        * np.arcsin(
            np.sqrt(np.minimum(sin_half_dlat**2 + cos_product * sin_half_dlon**2, 1))
        )
    )
