"""The room that answers take in the corpus-wide exchange, and the memory that its workers keep."""

import re

import numpy as np

from retailforge.llm.exchange import _packed, return_freed_memory
from retailforge.llm.language_model import shortened


def test_shortened_chances_keep_a_texts_score():
    chances = np.log10(np.random.default_rng(1).random(50_000))
    short = shortened(chances)
    assert len(_packed(short, True)) < 0.9 * len(_packed(chances.astype(np.float32), True))
    assert np.allclose(short, chances, rtol=4e-6, atol=0)
    assert abs(short.astype(np.float64).sum() / chances.sum() - 1) < 1e-6


def test_freed_memory_goes_back_to_the_system():
    def held() -> float:
        return int(re.search(r"VmRSS:\s+(\d+)", open("/proc/self/status").read())[1]) / 1024

    arrays = [np.ones(100_000, np.uint8) for _ in range(2000)]
    last = arrays.pop()  # what lies behind freed memory keeps it with the process
    full = held()
    arrays.clear()
    return_freed_memory()
    assert held() < full - 100 and last.all()
