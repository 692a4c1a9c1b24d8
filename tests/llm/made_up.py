"""Made-up words for tests."""

from __future__ import annotations

import random


def words(many: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdeghilmnorstu", k=rng.randint(3, 8))) for _ in range(many))
