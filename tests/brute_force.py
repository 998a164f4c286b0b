"""Brute-force reference implementations for verifying the distributed algorithms."""

import re
from collections import defaultdict
from collections.abc import Iterable, Sequence
from itertools import combinations
from string import ascii_lowercase, ascii_uppercase

import pandas as pd


def edit_distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, start=1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def components(edges: Iterable[Sequence]) -> dict:
    """Map each node to the set of nodes in its connected component."""
    component_by_node: dict = {}
    for src, dst in edges:
        merged = component_by_node.get(src, {src}) | component_by_node.get(dst, {dst})
        component_by_node |= dict.fromkeys(merged, merged)
    return component_by_node


def housemates(documents: Iterable[Sequence]) -> list[tuple]:
    lowercase_table = str.maketrans(ascii_uppercase, ascii_lowercase)
    latest_addresses = {
        row[1]: row[2:5] for row in sorted(documents) if row[1] is not None
    }
    blocks = defaultdict(list)
    for consumer_id, address in sorted(latest_addresses.items()):
        state, city, street = [
            (field or "").strip(" ").translate(lowercase_table) for field in address
        ]
        if state and city and street:
            blocks[state, city, re.sub("[^0-9]", "", street)].append(
                (consumer_id, street)
            )
    pairs = [
        (id_a, id_b, edit_distance(street_a, street_b))
        for block in blocks.values()
        for (id_a, street_a), (id_b, street_b) in combinations(block, 2)
    ]
    return [pair for pair in pairs if pair[2] <= 2]


def area_under_roc(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )
