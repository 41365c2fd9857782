"""Relational building blocks used by several plans."""

from playlens.operators.topk import top_k
from playlens.operators.prefix import dense_index, exclusive_prefix_sum
from playlens.operators.recurrence import smooth_twice

__all__ = ["top_k", "dense_index", "exclusive_prefix_sum", "smooth_twice"]
