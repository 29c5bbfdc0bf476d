"""Readers for the landed tables and the rules that pick a file's current landing."""

from ladderlake.sources.landed import (
    accepted_documents,
    current_lines,
    read_currency_lines,
    read_ladder_files,
    read_price_lines,
    validate_landings,
)

__all__ = [
    "accepted_documents",
    "current_lines",
    "read_currency_lines",
    "read_ladder_files",
    "read_price_lines",
    "validate_landings",
]
