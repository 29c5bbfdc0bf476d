"""Decoders for the column-oriented leaderboard document.

A document stores its roster as parallel arrays (struct of arrays), its vocabularies as arrays
whose position is the key (dictionary encoding) and who-uses-what as gap lists (delta encoding).
These operators turn each into rows. All work happens inside the document's row with built-in
higher-order functions and generators, so none of them shuffles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ladderlake.functions import integer_key, prefix_sums


def zip_parallel(lead: Column, position: str, lead_name: str, siblings: dict[str, Column]) -> Column:
    """Zip parallel arrays into one array of structs, one element per element of ``lead``.

    Each sibling contributes its value at the same position, null when the sibling is null, too
    short or holds null there; elements past the length of ``lead`` are ignored.
    """
    return F.transform(
        lead,
        lambda value, i: F.struct(
            i.alias(position),
            value.alias(lead_name),
            *[F.get(arr, i).alias(name) for name, arr in siblings.items()],
        ),
    )


def explode_dictionary(df: DataFrame, keep: list[str], array_col: str, fields: dict[str, str] | None) -> DataFrame:
    """One row per element of a dictionary array, with its 0-based position as ``index``.

    ``fields`` maps output names to struct fields of the elements; ``None`` keeps the element
    itself as ``value`` (for arrays of strings). Null or empty arrays give no rows.
    """
    exploded = df.select(*keep, F.posexplode(array_col).alias("index", "_element"))
    if fields is None:
        return exploded.withColumnRenamed("_element", "value")
    return exploded.select(*keep, "index", *[F.col(f"_element.{src}").alias(dst) for dst, src in fields.items()])


def explode_postings(df: DataFrame, keep: list[str], postings_col: str, key_name: str = "key") -> DataFrame:
    """Decode a posting-list object into ``(key, list_index, player_id)`` rows.

    The object maps a dictionary key (decimal text) to the gaps between ascending player
    positions, the first being absolute: ``{"7": [36, 155]}`` gives positions 36 and 191. Members
    whose name is not a decimal integer are skipped; empty lists give no rows.
    """
    members = df.select(*keep, F.explode(postings_col).alias("_member", "_gaps"))
    return (
        members.select(*keep, integer_key("_member").alias(key_name), prefix_sums("_gaps").alias("_positions"))
        .where(F.col(key_name).isNotNull())
        .select(*keep, key_name, F.posexplode("_positions").alias("list_index", "_position"))
        .withColumn("player_id", F.col("_position").cast("int"))
        .drop("_position")
    )
