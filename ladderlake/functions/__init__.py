"""Column expressions shared by the jobs. All are built-in Spark expressions (no Python UDFs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_date(file_name: Column | str) -> Column:
    """Snapshot date of a landed file: the 10 characters before ``.json`` as ``yyyy-MM-dd``.

    Null when the name has no valid date there (``build_latest.json``, ``2024-02-30``). Uses a
    fixed-position substring and a cast rather than a regex search, as it runs on every line.
    """
    name = col_(file_name)
    text = F.substring(name, -15, 10)
    shaped = name.endswith(".json") & text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$")
    return F.when(shaped, text.try_cast("date"))


def parent_folder(file_name: Column | str) -> Column:
    """The folder just above the file: the feed of a price file, the league code of a build file."""
    return F.nullif(F.try_element_at(F.split(col_(file_name), "/"), F.lit(-2)), F.lit(""))


def league_code(file_name: Column | str) -> Column:
    """The league code: the folder right after ``build/`` or ``economy/``."""
    return F.nullif(F.regexp_extract(col_(file_name), r"^(?:build|economy)/([^/]+)/", 1), F.lit(""))


def surrogate_key(*cols: Column | str) -> Column:
    """Lower-case hex MD5 of the fields joined by ``-``, each null read as the empty string."""
    parts = [F.coalesce(col_(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws("-", *parts))


def date_key(d: Column | str) -> Column:
    """Integer ``yyyymmdd`` of a date."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def date_from_key(k: Column | str) -> Column:
    """Inverse of :func:`date_key`."""
    k = col_(k)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero to ``scale`` decimals as ``decimal(38, scale)`` (2.5 -> 3, -2.5 -> -3)."""
    return F.round(col_(c), scale).cast(f"decimal(38,{scale})")


def round_to_long(c: Column | str) -> Column:
    """Round half away from zero to a whole number as ``bigint``."""
    return F.round(col_(c), 0).cast("bigint")


def safe_get(arr: Column | str, index: Column | str) -> Column:
    """0-based array lookup that is null for a null, negative or out-of-range index.

    The index may be a ``bigint``; it is range-checked before narrowing so no overflow can occur.
    """
    arr, index = col_(arr), col_(index)
    in_range = (index >= 0) & (index < F.size(arr))
    return F.when(in_range, F.get(arr, index.cast("int")))


def integer_key(text: Column | str) -> Column:
    """A member name read as an integer; null unless it is a decimal integer that fits an ``int``."""
    text = col_(text)
    return F.when(text.rlike(r"^-?[0-9]+$"), text.try_cast("int"))


def prefix_sums(gaps: Column | str) -> Column:
    """Running sums of an array of gaps: ``[36, 155]`` -> ``[36, 191]``.

    Computed inside the row with one pass over the list, so decoding a posting list never needs a
    shuffle. Null gaps are skipped like SQL ``SUM`` skips nulls.
    """
    start = F.struct(F.array().cast("array<bigint>").alias("sums"), F.lit(None).cast("bigint").alias("last"))

    def step(done: Column, gap: Column) -> Column:
        last = F.coalesce(done["last"] + gap.cast("bigint"), gap.cast("bigint"), done["last"])
        return F.struct(F.array_append(done["sums"], last).alias("sums"), last.alias("last"))

    return F.aggregate(col_(gaps), start, step, lambda done: done["sums"])


def weekday_from_sunday(d: Column | str) -> Column:
    """Day of week with Sunday = 0 through Saturday = 6."""
    return F.dayofweek(col_(d)) - 1


def week_monday(d: Column | str) -> Column:
    """The Monday that starts the ISO week of a date."""
    return F.date_trunc("week", col_(d)).cast("date")


def flat_map(arr: Column | str, fn) -> Column:
    """Map each element to an array and concatenate the results, skipping null results.

    ``flatten`` alone returns null when any inner array is null, which would silently drop a
    whole document because one entry lacked a field.
    """
    return F.flatten(F.filter(F.transform(col_(arr), fn), lambda a: a.isNotNull()))
