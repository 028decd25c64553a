"""Generic keyed and temporal operators over DataFrames.

Key, time and value columns are parameters, so these serve any keyed time
series; the market models in ``quoteflow.plans`` are compositions of them.
"""

from quoteflow.operators.dedupe import latest_per_key, top_n_per_key
from quoteflow.operators.asof import asof_join

__all__ = ["latest_per_key", "top_n_per_key", "asof_join"]
