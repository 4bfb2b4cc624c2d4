"""Brute-force computation of node degrees and connected components."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import combinations


def compute_degrees_and_components(
    ids: Sequence[int | None], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int | None]]:
    """Return each row's degree and the minimum id in its connected component. Rows with a null id have no edges."""
    degrees = [0] * len(ids)
    components = [{node} for node in range(len(ids))]
    for left, right in combinations(
        [node for node, node_id in enumerate(ids) if node_id is not None], 2
    ):
        if has_edge(left, right):
            degrees[left] += 1
            degrees[right] += 1
            if components[left] is not components[right]:
                merged = components[left] | components[right]
                for node in merged:
                    components[node] = merged
    return [
        (degree, min(ids[node] for node in component))
        for degree, component in zip(degrees, components, strict=True)
    ]
