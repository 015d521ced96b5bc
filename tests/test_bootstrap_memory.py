"""Peak memory usage of bootstrap resampling for a single group."""

import tracemalloc

import numpy as np
import pandas as pd

from hearthmark.operators import bootstrap


def test_batched_resampling_limits_memory_and_matches_unbatched(spark, monkeypatch):
    values = np.arange(1000.0)
    counts = np.full(1000, 5)
    sizes = np.array([5000])
    shard = pd.DataFrame([(7, sizes, 0, values, counts)])
    monkeypatch.setattr(
        bootstrap.F, "pandas_udf", lambda _: lambda func: lambda _: func(shard)
    )
    tracemalloc.start()
    try:
        [sums], peak_bytes = (
            bootstrap._resampled_sums(1000),
            tracemalloc.get_traced_memory()[1],
        )
    finally:
        tracemalloc.stop()
    unbatched = np.random.default_rng([7, 1]).choice(
        np.repeat(values, counts), (1000, 5000)
    )
    assert peak_bytes < unbatched.nbytes / 4 and (sums == unbatched.sum(axis=1)).all()
