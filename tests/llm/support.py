"""Test helpers for synthetic text and brute-force connected components."""

import random
from collections.abc import Callable, Sequence


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate deterministic text of ``num_words`` synthetic words."""
    rng = random.Random(seed)
    digits_to_letters = str.maketrans("0123456789", "aeioubdgkm")
    return " ".join(
        f"w{rng.randrange(vocabulary)}".translate(digits_to_letters)
        for _ in range(num_words)
    )


def perturb_text(text: str, seed: int, num_edits: int) -> str:
    """Apply ``num_edits`` random edits, each replacing, deleting or duplicating a word."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + 1] = rng.choice(
            [[f"new{rng.randrange(20)}"], [], [words[pos]] * 2]
        )
    return " ".join(words)


def compute_degrees_and_components(
    ids: Sequence[int], has_edge: Callable[[int, int], bool]
) -> list[tuple[int, int]]:
    """Return each row's degree and the minimum ID in its connected component, by comparing all pairs of rows."""
    neighbours = [
        [j for j in range(len(ids)) if j != i and has_edge(i, j)]
        for i in range(len(ids))
    ]
    labels, previous_labels = list(ids), None
    while labels != previous_labels:
        previous_labels, labels = labels, [
            min(labels[j] for j in (i, *neighbours[i])) for i in range(len(ids))
        ]
    return [
        (len(adjacent), component) for adjacent, component in zip(neighbours, labels)
    ]
