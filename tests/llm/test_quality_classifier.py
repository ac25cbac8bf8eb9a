"""Memory that learning the quality weights takes. The examples are made up for the test."""

from __future__ import annotations

import tracemalloc

import numpy as np

from carestat.llm.quality_classifier import FEATURES, learned_weights


def test_learning_keeps_few_bytes_for_each_feature_of_an_example():
    draw = np.random.default_rng(3)
    examples = ((draw.integers(0, FEATURES, 4000).astype(np.int32), i % 2) for i in range(2000))
    tracemalloc.start()
    learned_weights(examples)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 7 * 2000 * 4000
