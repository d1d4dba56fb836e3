import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest

from visitrisk.operators.matrix_reports import count_cooccurrences


@pytest.mark.parametrize("max_names", [1, 8, 100])
def test_cooccurrence_counts_match_brute_force_regardless_of_batching(max_names):
    rng = random.Random(0)
    predictor_lists = [
        rng.sample("abcdefghijklmnop", rng.randint(0, 6)) for _ in range(50)
    ]
    counts = Counter()
    for batch in count_cooccurrences(pa.array(predictor_lists), max_names):
        for row in batch.to_pylist():
            counts[row["predictor_a"], row["predictor_b"]] += row["visits"]
    assert counts == Counter(
        pair for names in predictor_lists for pair in product(names, repeat=2)
    )
