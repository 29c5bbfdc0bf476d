"""Reusable DataFrame operators: flattening, decoding, ranking, graph iteration."""

from ladderlake.operators.decode import (
    explode_dictionary,
    explode_postings,
    zip_parallel,
)
from ladderlake.operators.ranking import top_k, top_one

__all__ = ["explode_dictionary", "explode_postings", "top_k", "top_one", "zip_parallel"]
