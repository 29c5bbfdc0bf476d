"""ladderlake: Spark jobs that turn daily leaderboard and item-market snapshots into a star schema.

Landed snapshot files (one leaderboard document and ~27 price files per league and day) are
validated, decoded and published as dimensions and facts, then analysed: item popularity, price
trends, character builds, co-usage graphs and streaming upkeep of the facts.

Packages:
    ladderlake.sources    reading landed tables, picking current landings, validation
    ladderlake.functions  column-level helpers (surrogate keys, date keys, rounding)
    ladderlake.operators  reusable DataFrame operators (zips, posting-list decoding, top-k, graphs)
    ladderlake.plans      the jobs themselves: staging, star schema, loads, marts, analytics
    ladderlake.streaming  Structured Streaming jobs that keep facts current as files land
"""

__all__ = ["schemas", "session"]
