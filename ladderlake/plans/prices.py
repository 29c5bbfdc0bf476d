"""Market analytics over landed price and currency lines.

A price series is one item variant in one league: ``(league, item_id, links, variant)`` with nulls
equal. Series-level windows are keyed by the series, whose length is bounded by the number of
snapshot days, so even the item with hundreds of variants spreads over many small windows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ladderlake import schemas as S
from ladderlake.functions import date_from_key, date_key, surrogate_key, week_monday
from ladderlake.operators.ranking import top_k, top_one
from ladderlake.plans.landing import land_currency_feeds, land_price_feeds
from ladderlake.plans.staging import ROSTER_SQL, documents, holdings, resolved_use_rows, use_rows_cte
from ladderlake.plans.star import FCT_CHARACTERS_CTE, HOLDINGS_SQL, INVENTORY_USES_CTE, fct_characters, item_links
from ladderlake.sources.landed import CURRENT_CURRENCY_LINES_SQL, CURRENT_PRICE_LINES_SQL

SERIES = ["league", "item_id", "links", "variant"]


def unique_price_lines(spark: SparkSession, root: str) -> DataFrame:
    """Current lines of the five unique item feeds, prices unrounded."""
    return land_price_feeds(spark, root, tuple(S.UNIQUE_FEEDS))


# ---------------------------------------------------------------- daily series


def price_trend_from(lines: DataFrame) -> DataFrame:
    """Daily mean price and listings per item variant, with the change since its previous day."""
    keyed = lines.select(
        "league", date_key("date").alias("date_id"), surrogate_key(F.col("name")).alias("item_id"),
        item_links(F.col("itemtype"), F.col("name"), F.col("links")).alias("links"),
        "variant", "chaosvalue", "listingcount",
    )
    daily = keyed.groupBy("league", "date_id", "item_id", "links", "variant").agg(
        F.avg("chaosvalue").alias("price"), F.sum("listingcount").alias("listings"))
    previous = F.lag("price").over(Window.partitionBy(*SERIES).orderBy("date_id"))
    return daily.withColumn("change", F.col("price") - previous)


def price_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean price and listings per item variant with the change since its previous day."""
    return price_trend_from(unique_price_lines(spark, root))


def currency_rates_from(currency: DataFrame) -> DataFrame:
    """Daily reference-currency rates of landed currency lines."""
    lines = currency.where(F.col("feed") == "currency")

    def rate(name: str):
        return F.avg(F.when(F.col("currency_type_name") == name, F.col("chaos_equivalent")))

    return lines.groupBy("league", "date").agg(
        rate(S.DIVINE_CURRENCY).alias("divine_rate"), rate(S.EXALTED_CURRENCY).alias("exalted_rate"),
        F.countDistinct("currency_id").alias("currencies"),
    )


def currency_rates(spark: SparkSession, root: str) -> DataFrame:
    """Daily chaos rates of the two reference currencies, per league."""
    return currency_rates_from(land_currency_feeds(spark, root))


def prices_in_divines(spark: SparkSession, root: str) -> DataFrame:
    """Daily item variant prices restated in divines at the league's same-day rate."""
    trend = price_trend(spark, root).withColumn("date", date_from_key("date_id"))
    rates = currency_rates(spark, root).select("league", "date", "divine_rate")
    joined = trend.join(rates, ["league", "date"], "left")
    divine = F.when(F.col("divine_rate") != 0, F.col("price") / F.col("divine_rate"))
    return joined.select(*SERIES[:1], "date_id", *SERIES[1:], "price", "divine_rate", divine.alias("price_divine"))


def _series_days(trend: DataFrame, low: int, high: int) -> Window:
    day = F.unix_date(date_from_key("date_id"))
    return Window.partitionBy(*SERIES).orderBy(day).rangeBetween(low, high)


def price_moving_average(spark: SparkSession, root: str) -> DataFrame:
    """Trailing seven-calendar-day mean price of each series."""
    trend = price_trend(spark, root)
    w = _series_days(trend, -6, 0)
    return trend.select(
        "league", "date_id", "item_id", "links", "variant", "price",
        F.avg("price").over(w).alias("ma7"), F.count("price").over(w).cast("int").alias("n_obs"),
    )


def price_anomalies(spark: SparkSession, root: str, min_obs: int = 5, threshold: float = 0.5) -> DataFrame:
    """Prices that deviate from the median of the series' previous 14 calendar days."""
    trend = price_trend(spark, root)
    w = _series_days(trend, -14, -1)
    recent = F.array_sort(F.collect_list("price").over(w))
    scored = trend.where(F.col("price").isNotNull()).select(
        "league", "date_id", "item_id", "links", "variant", "price", recent.alias("_recent"),
    ).withColumn("n_obs", F.size("_recent").cast("int")).withColumn("baseline", median_of_sorted(F.col("_recent")))
    deviation = (F.col("price") - F.col("baseline")) / F.col("baseline")
    return scored.where((F.col("n_obs") >= min_obs) & (F.col("baseline") > 0)).withColumn(
        "deviation", deviation).where(F.abs("deviation") >= threshold).select(
        "league", "date_id", "item_id", "links", "variant", "price", "baseline", "deviation", "n_obs")


def median_of_sorted(values):
    """Median of a sorted array: the middle value, or the mean of the two middle values."""
    n = F.size(values)
    middle = F.get(values, (n / 2).cast("int"))
    lower = F.get(values, (n / 2).cast("int") - 1)
    return F.when(n == 0, F.lit(None)).when(n % 2 == 1, middle).otherwise((lower + middle) / 2)


def price_volatility(spark: SparkSession, root: str) -> DataFrame:
    """Sample standard deviation of log returns between consecutive positive prices of a series."""
    positive = price_trend(spark, root).where(F.col("price") > 0)
    ret = F.log(F.col("price") / F.lag("price").over(Window.partitionBy(*SERIES).orderBy("date_id")))
    returns = positive.withColumn("_return", ret)
    return returns.groupBy(*SERIES).agg(
        F.count("_return").cast("int").alias("n_returns"), F.avg("_return").alias("mean_return"),
        F.stddev_samp("_return").alias("volatility"), F.min("date_id").alias("first_date_id"),
        F.max("date_id").alias("last_date_id"),
    ).where(F.col("n_returns") >= 2)


def price_variant_spread(spark: SparkSession, root: str) -> DataFrame:
    """Per item name and day, the range of prices across its variants, slots and links."""
    lines = unique_price_lines(spark, root).where(F.col("name").isNotNull() & F.col("chaosvalue").isNotNull())
    grouped = lines.groupBy("league", "date", "name").agg(
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct(F.struct("itemtype", "links", "variant")).alias("variants"),
        F.min("chaosvalue").alias("min_chaos"), F.max("chaosvalue").alias("max_chaos"),
    )
    spread = F.when(F.col("min_chaos") > 0, F.col("max_chaos") / F.col("min_chaos"))
    return grouped.select("league", date_key("date").alias("date_id"), F.col("name").alias("item_name"),
                          "lines", "variants", "min_chaos", "max_chaos", spread.alias("spread"))


def top_price_movers(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """Top k item variants per league and ISO week by relative change from first to last day."""
    trend = price_trend(spark, root).where(F.col("price").isNotNull())
    weekly = trend.withColumn("week_start", week_monday(date_from_key("date_id"))).groupBy(
        "league", "week_start", "item_id", "links", "variant").agg(
        F.count(F.lit(1)).alias("_days"), F.min_by("price", "date_id").alias("first_price"),
        F.max_by("price", "date_id").alias("last_price"),
    ).where((F.col("_days") >= 2) & (F.col("first_price") > 0))
    moved = weekly.withColumn("change", F.col("last_price") / F.col("first_price") - 1)
    order = [F.col("change").desc(), F.col("item_id").asc(), F.col("links").asc_nulls_first(),
             F.col("variant").asc_nulls_first()]
    ranked = top_k(moved, ["league", "week_start"], order, k)
    return ranked.select("league", "week_start", F.col("rank").cast("int"), "item_id", "links", "variant",
                         "first_price", "last_price", "change")


FORECAST_EPOCH = dt.date(2024, 1, 1)


def price_forecast(spark: SparkSession, root: str, horizon: int = 7, min_rows: int = 5) -> DataFrame:
    """Least-squares linear trend per series, projected ``horizon`` days past its last observation.

    The fit is a plain aggregation (``regr_slope`` / ``regr_intercept``) per series, so it runs
    map-side combined like any sum.
    """
    trend = price_trend(spark, root).where(F.col("price").isNotNull())
    t = F.datediff(date_from_key("date_id"), F.lit(FORECAST_EPOCH)).cast("double")
    fits = trend.withColumn("_t", t).groupBy(*SERIES).agg(
        F.count(F.lit(1)).cast("int").alias("n_obs"), F.countDistinct("_t").alias("_distinct_t"),
        F.regr_slope("price", "_t").alias("slope"), F.regr_intercept("price", "_t").alias("_a"),
        F.max("date_id").alias("_last"),
    ).where((F.col("n_obs") >= min_rows) & (F.col("_distinct_t") >= 2))
    projected = fits.withColumn("last_date", date_from_key("_last")).withColumn(
        "horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
    forecast_date = F.date_add("last_date", F.col("horizon"))
    return projected.withColumn("forecast_date", forecast_date).select(
        *SERIES, "last_date", F.col("horizon").cast("int"), "forecast_date",
        (F.col("_a") + F.col("slope") * F.datediff("forecast_date", F.lit(FORECAST_EPOCH))).alias("forecast"),
        "slope", "n_obs",
    )


# ---------------------------------------------------------------- prices meet the leaderboard


def _daily_cheapest(spark: SparkSession, root: str) -> DataFrame:
    """Cheapest non-null chaos price per league, item name and day."""
    lines = unique_price_lines(spark, root).where(F.col("chaosvalue").isNotNull())
    return lines.groupBy("league", F.col("name").alias("item_name"), "date").agg(F.min("chaosvalue").alias("cheapest"))


def inventory_value_from(held: DataFrame, cheapest: DataFrame, window_days: int = 7) -> DataFrame:
    """Each holding valued at the cheapest price on the latest priced day within ``window_days``.

    The as-of lookup is turned into an equi-join: each priced day is offered to the next
    ``window_days`` + 1 target days (a fixed fan-out on the small price side), the latest offer
    per target wins, and holdings join on (league, item, date). The as-of table has one row per
    item and day, so it is broadcast when its measured size allows; a hot item then costs nothing
    extra, and above the limit the shuffle join's skew handling splits it.
    """
    offers = cheapest.select("league", "item_name", F.col("date").alias("price_date"), "cheapest",
                             F.explode(F.sequence(F.col("date"), F.date_add("date", window_days))).alias("date"))
    asof = offers.groupBy("league", "item_name", "date").agg(
        F.max_by(F.struct("price_date", "cheapest"), "price_date").alias("_best"))
    valued = held.join(asof, ["league", "item_name", "date"], "left")
    return valued.select("league", date_key("date").alias("date_id"), "character_id", "item_name",
                         F.col("_best.price_date").alias("price_date"), F.col("_best.cheapest").alias("chaos_value"))


def inventory_value(spark: SparkSession, root: str) -> DataFrame:
    """Each worn unique item valued at its cheapest recent price (up to a week old)."""
    return inventory_value_from(holdings(documents(spark, root)), _daily_cheapest(spark, root))


def build_cost_estimate(spark: SparkSession, root: str) -> DataFrame:
    """Estimated chaos cost of each character's unique items per day, and how much was priced."""
    valued = inventory_value(spark, root)
    priced = F.col("chaos_value").isNotNull()
    return valued.groupBy("league", "date_id", "character_id").agg(
        F.count(F.lit(1)).alias("items"), F.count_if(priced).alias("priced_items"),
        F.sum("chaos_value").alias("total_chaos"),
        F.min_by("item_name", F.when(priced, F.struct(-F.col("chaos_value"), F.col("item_name")))).alias("top_item"),
    )


def best_value_builds(spark: SparkSession, root: str) -> DataFrame:
    """Builds that no other of their league and day beats in both gear cost and damage.

    Only builds with known damage and a price for every item count. Of builds with one cost, only
    those with the greatest damage can stay, and only if they do more than all cheaper ones.
    """
    complete = build_cost_estimate(spark, root).where(F.col("priced_items") == F.col("items")).select(
        "league", "date_id", "character_id", F.round("total_chaos", 2).alias("cost"))
    day = ["league", "date_id"]
    characters = top_one(fct_characters(spark, root), [*day, "character_id"], [F.col("player_id")]).where(F.col("dps").isNotNull())
    builds = characters.join(complete, [*day, "character_id"]).select(*day, "character_id", "class", "main_dps_skill", "cost", "dps")
    by_cost = Window.partitionBy(*day).orderBy("cost")
    most = builds.groupBy(*day, "cost").agg(F.max("dps").alias("dps")).withColumn(
        "_cheaper", F.max("dps").over(by_cost.rowsBetween(Window.unboundedPreceding, -1)))
    front = most.where(F.col("_cheaper").isNull() | (F.col("dps") > F.col("_cheaper"))).select(*day, "cost", "dps")
    return builds.join(front, [*day, "cost", "dps"], "left_semi")


def price_popularity_correlation(spark: SparkSession, root: str, min_days: int = 10) -> DataFrame:
    """Pearson correlation of an item's daily wearers with its daily mean price, per league."""
    docs = documents(spark, root)
    doc_days = docs.select("league", "date").distinct()
    lines = unique_price_lines(spark, root).where(F.col("chaosvalue").isNotNull())
    daily_price = lines.groupBy("league", F.col("name").alias("item_name"), "date").agg(F.avg("chaosvalue").alias("y"))
    daily_price = daily_price.join(doc_days, ["league", "date"], "left_semi")
    wearers = holdings(docs).groupBy("league", "item_name", "date").agg(F.count(F.lit(1)).alias("x"))
    days = daily_price.join(wearers, ["league", "item_name", "date"], "left").withColumn(
        "x", F.coalesce(F.col("x"), F.lit(0)).cast("double"))
    stats = days.groupBy("league", "item_name").agg(
        F.count(F.lit(1)).cast("int").alias("n_days"), F.covar_pop("x", "y").alias("_cxy"),
        F.var_pop("x").alias("_vx"), F.var_pop("y").alias("_vy"),
    )
    kept = stats.where((F.col("n_days") >= min_days) & (F.col("_vx") > 0) & (F.col("_vy") > 0))
    return kept.select("league", "item_name", "n_days",
                       (F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"))


def inventory_value_daily(spark: SparkSession, root: str) -> DataFrame:
    """Holdings, priced holdings and their total chaos value, per league and day."""
    return inventory_value(spark, root).groupBy("league", "date_id").agg(
        F.count(F.lit(1)).alias("holdings"), F.count("chaos_value").alias("priced_holdings"), F.sum("chaos_value").alias("total_chaos"))


def gem_inventory(spark: SparkSession, root: str) -> DataFrame:
    """Which skill gems each character used each day, with the gem's cheapest price that day (null if none)."""
    used = resolved_use_rows(documents(spark, root), "allSkillUse", "allSkills", {"gem_name": "name"}).where(
        F.col("gem_name").isNotNull()).select("league", "date", "character_id", "gem_name").distinct()
    cheapest = land_price_feeds(spark, root, ("skill_gem",)).groupBy("league", "date", F.col("name").alias("gem_name")).agg(
        F.min("chaosvalue").alias("chaos_value"))
    return used.join(cheapest, ["league", "date", "gem_name"], "left").select(
        "league", date_key("date").alias("date_id"), "character_id", "gem_name", "chaos_value")


def currency_flip_margins(spark: SparkSession, root: str) -> DataFrame:
    """How profitable it is to buy each currency for chaos and sell it at once, per league over all days.

    ``receive_value`` is the chaos paid for a unit, ``pay_value`` the units given for one chaos.
    """
    quotes = land_currency_feeds(spark, root).where((F.col("receive_value") > 0) & (F.col("pay_value") > 0))
    margin = 1 / (F.col("pay_value") * F.col("receive_value")) - 1
    return quotes.withColumn("_margin", margin).groupBy("league", "currency_id", "currency_type_name").agg(
        F.count(F.lit(1)).alias("quotes"), F.count_if(F.col("_margin") > 0).alias("profitable_quotes"), F.avg("_margin").alias("mean_margin"))


def market_price_index(spark: SparkSession, root: str) -> DataFrame:
    """Daily price index of each league's market: 100 on its first priced day, then chained.

    A day's change is the geometric mean, over all items priced on it and on the league's previous
    priced day, of the price ratio.
    """
    daily = land_price_feeds(spark, root).where(F.col("chaosvalue") > 0).groupBy("league", "date", "id").agg(F.avg("chaosvalue").alias("_price"))
    item, by_day = Window.partitionBy("league", "id").orderBy("date"), Window.partitionBy("league").orderBy("date")
    ratios = daily.withColumns({"_before": F.lag("date").over(item), "_ratio": F.log(F.col("_price") / F.lag("_price").over(item))})
    # An item's last price counts only if it is from the league's previous priced day.
    by_gap = ratios.groupBy("league", "date", "_before").agg(F.count("_ratio").alias("_n"), F.sum("_ratio").alias("_sum"))
    days = by_gap.select("league", "date").distinct().withColumn("_before", F.lag("date").over(by_day))
    changes = days.join(by_gap, ["league", "date", "_before"], "left").withColumn("_log", F.col("_sum") / F.col("_n"))
    return changes.select("league", "date", F.coalesce("_n", F.lit(0)).alias("matched"), (F.exp("_log") - 1).alias("change"),
                          (100 * F.exp(F.coalesce(F.sum("_log").over(by_day), F.lit(0.0)))).alias("price_index"))


# DuckDB reference SQL for the market analytics, built on the shared CTEs of the landed sources.
PRICE_TREND_CTE = CURRENT_PRICE_LINES_SQL + """,
keyed AS (
    SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id,
           md5(coalesce(name, '')) AS item_id,
           CASE WHEN itemType IN ('Body Armour', 'Two Handed Sword', 'Two Handed Axe', 'Bow', 'Two Handed Mace', 'Staff')
                     THEN coalesce(links, 0)
                WHEN name = 'Oni-Goroshi' THEN 6 END AS links,
           variant, chaosValue, listingCount
    FROM price_current
    WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel')
),
daily AS (
    SELECT league, date_id, item_id, links, variant, avg(chaosValue) AS price, sum(listingCount)::BIGINT AS listings
    FROM keyed GROUP BY ALL
),
trend AS (
    SELECT *, price - lag(price) OVER (PARTITION BY league, item_id, links, variant ORDER BY date_id) AS change,
           strptime(date_id::VARCHAR, '%Y%m%d')::DATE AS date
    FROM daily
)"""

PRICE_TREND_SQL = "WITH " + PRICE_TREND_CTE + """
SELECT league, date_id, item_id, links, variant, price, listings, change FROM trend"""

CURRENCY_RATES_SQL = "WITH " + CURRENT_CURRENCY_LINES_SQL + """
SELECT league, date,
       avg(chaosEquivalent) FILTER (WHERE currencyTypeName = 'Divine Sigil') AS divine_rate,
       avg(chaosEquivalent) FILTER (WHERE currencyTypeName = 'Exalted Sigil') AS exalted_rate,
       count(DISTINCT currencyId) AS currencies
FROM currency_current WHERE feed = 'currency' GROUP BY league, date"""

CURRENCY_RATES_CTE = CURRENT_CURRENCY_LINES_SQL + """,
rates AS (
    SELECT league, date,
           avg(chaosEquivalent) FILTER (WHERE currencyTypeName = 'Divine Sigil') AS divine_rate,
           avg(chaosEquivalent) FILTER (WHERE currencyTypeName = 'Exalted Sigil') AS exalted_rate,
           count(DISTINCT currencyId) AS currencies
    FROM currency_current WHERE feed = 'currency' GROUP BY league, date
)"""

PRICES_IN_DIVINES_SQL = "WITH " + PRICE_TREND_CTE + "," + CURRENCY_RATES_CTE + """
SELECT t.league, t.date_id, t.item_id, t.links, t.variant, t.price, r.divine_rate,
       CASE WHEN r.divine_rate <> 0 THEN t.price / r.divine_rate END AS price_divine
FROM trend t LEFT JOIN rates r ON r.league = t.league AND r.date = t.date"""

PRICE_MOVING_AVERAGE_SQL = "WITH " + PRICE_TREND_CTE + """
SELECT league, date_id, item_id, links, variant, price,
       avg(price) OVER w AS ma7, count(price) OVER w::INT AS n_obs
FROM trend
WINDOW w AS (PARTITION BY league, item_id, links, variant ORDER BY date
             RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

PRICE_ANOMALIES_SQL = "WITH " + PRICE_TREND_CTE + """,
scored AS (
    SELECT league, date_id, item_id, links, variant, price,
           median(price) OVER w AS baseline, count(price) OVER w::INT AS n_obs
    FROM trend WHERE price IS NOT NULL
    WINDOW w AS (PARTITION BY league, item_id, links, variant ORDER BY date
                 RANGE BETWEEN INTERVAL 14 DAYS PRECEDING AND INTERVAL 1 DAYS PRECEDING)
)
SELECT *, (price - baseline) / baseline AS deviation FROM scored
WHERE n_obs >= 5 AND baseline > 0 AND abs((price - baseline) / baseline) >= 0.5"""

PRICE_VOLATILITY_SQL = "WITH " + PRICE_TREND_CTE + """,
returns AS (
    SELECT league, item_id, links, variant, date_id,
           ln(price / lag(price) OVER (PARTITION BY league, item_id, links, variant ORDER BY date_id)) AS r
    FROM trend WHERE price > 0
)
SELECT league, item_id, links, variant, count(r)::INT AS n_returns, avg(r) AS mean_return,
       stddev_samp(r) AS volatility, min(date_id) AS first_date_id, max(date_id) AS last_date_id
FROM returns GROUP BY ALL HAVING count(r) >= 2"""

PRICE_VARIANT_SPREAD_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + """
SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, name AS item_name,
       count(*) AS lines, count(DISTINCT {'t': itemType, 'l': links, 'v': variant}) AS variants,
       min(chaosValue) AS min_chaos, max(chaosValue) AS max_chaos,
       CASE WHEN min(chaosValue) > 0 THEN max(chaosValue) / min(chaosValue) END AS spread
FROM price_current
WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel')
  AND name IS NOT NULL AND chaosValue IS NOT NULL
GROUP BY league, date, name"""

TOP_PRICE_MOVERS_SQL = "WITH " + PRICE_TREND_CTE + """,
weekly AS (
    SELECT league, date_trunc('week', date)::DATE AS week_start, item_id, links, variant,
           arg_min(price, date_id) AS first_price, arg_max(price, date_id) AS last_price, count(*) AS days
    FROM trend WHERE price IS NOT NULL GROUP BY ALL
)
SELECT league, week_start,
       row_number() OVER (PARTITION BY league, week_start
                          ORDER BY last_price / first_price - 1 DESC, item_id, links NULLS FIRST, variant NULLS FIRST)::INT AS rank,
       item_id, links, variant, first_price, last_price, last_price / first_price - 1 AS change
FROM weekly WHERE days >= 2 AND first_price > 0
QUALIFY rank <= 10"""

PRICE_FORECAST_SQL = "WITH " + PRICE_TREND_CTE + """,
fits AS (
    SELECT league, item_id, links, variant, count(*)::INT AS n_obs,
           regr_slope(price, date_diff('day', DATE '2024-01-01', date)) AS slope,
           regr_intercept(price, date_diff('day', DATE '2024-01-01', date)) AS a, max(date) AS last_date,
           count(DISTINCT date) AS distinct_t
    FROM trend WHERE price IS NOT NULL GROUP BY ALL
)
SELECT league, item_id, links, variant, last_date, h::INT AS horizon, (last_date + h::INT) AS forecast_date,
       a + slope * date_diff('day', DATE '2024-01-01', last_date + h::INT) AS forecast, slope, n_obs
FROM fits, range(1, 8) t(h) WHERE n_obs >= 5 AND distinct_t >= 2"""

VALUED_CTE = """
held AS (SELECT DISTINCT league, date, character_id, item_name FROM inventory_uses),
cheapest AS (
    SELECT league, name AS item_name, date AS price_date, min(chaosValue) AS cheapest
    FROM price_current
    WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel')
      AND chaosValue IS NOT NULL
    GROUP BY ALL
),
valued AS (
    SELECT h.league, h.date, h.character_id, h.item_name,
           max(c.price_date) AS price_date, arg_max(c.cheapest, c.price_date) AS chaos_value
    FROM held h LEFT JOIN cheapest c ON c.league = h.league AND c.item_name = h.item_name
         AND c.price_date BETWEEN h.date - 7 AND h.date
    GROUP BY ALL
)"""
INVENTORY_VALUE_CTE = HOLDINGS_SQL + "," + VALUED_CTE

INVENTORY_VALUE_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + "," + INVENTORY_VALUE_CTE + """
SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, character_id, item_name,
       price_date, chaos_value
FROM valued"""

BUILD_COST_ESTIMATE_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + "," + INVENTORY_VALUE_CTE + """
SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, character_id,
       count(*) AS items, count(chaos_value) AS priced_items, sum(chaos_value) AS total_chaos,
       first(item_name ORDER BY chaos_value DESC, item_name) FILTER (WHERE chaos_value IS NOT NULL) AS top_item
FROM valued GROUP BY league, date, character_id"""

BEST_VALUE_BUILDS_SQL = "WITH " + ",".join([FCT_CHARACTERS_CTE, CURRENT_PRICE_LINES_SQL, INVENTORY_USES_CTE, VALUED_CTE]) + """,
costs AS (
    SELECT league, date, character_id, round(sum(chaos_value), 2) AS cost FROM valued
    GROUP BY league, date, character_id HAVING count(*) = count(chaos_value)
),
builds AS (
    SELECT f.*, c.cost FROM fct f JOIN costs c USING (league, date, character_id)
    QUALIFY row_number() OVER (PARTITION BY f.league, f.date, f.character_id ORDER BY f.player_id) = 1
)
SELECT league, date_id, character_id, class, main_dps_skill, cost, dps FROM builds b
WHERE dps IS NOT NULL AND NOT EXISTS (
    SELECT 1 FROM builds o WHERE o.league = b.league AND o.date = b.date AND o.cost <= b.cost AND o.dps >= b.dps AND (o.cost < b.cost OR o.dps > b.dps))"""

PRICE_POPULARITY_CORRELATION_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + "," + HOLDINGS_SQL + """,
held AS (SELECT DISTINCT league, date, character_id, item_name FROM inventory_uses),
daily_price AS (
    SELECT league, name AS item_name, date, avg(chaosValue) AS y
    FROM price_current
    WHERE feed IN ('unique_weapon', 'unique_armour', 'unique_accessory', 'unique_flask', 'unique_jewel')
      AND chaosValue IS NOT NULL AND (league, date) IN (SELECT league, date FROM accepted)
    GROUP BY ALL
),
wearers AS (SELECT league, item_name, date, count(*) AS x FROM held GROUP BY ALL),
days AS (
    SELECT p.league, p.item_name, coalesce(w.x, 0)::DOUBLE AS x, p.y
    FROM daily_price p LEFT JOIN wearers w ON w.league = p.league AND w.item_name = p.item_name AND w.date = p.date
)
SELECT league, item_name, count(*)::INT AS n_days, corr(x, y) AS correlation
FROM days GROUP BY ALL HAVING count(*) >= 10 AND var_pop(x) > 0 AND var_pop(y) > 0"""

INVENTORY_VALUE_DAILY_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + "," + INVENTORY_VALUE_CTE + """
SELECT league, (year(date) * 10000 + month(date) * 100 + day(date))::INT AS date_id, count(*) AS holdings,
       count(chaos_value) AS priced_holdings, sum(chaos_value) AS total_chaos
FROM valued GROUP BY league, date"""

GEM_INVENTORY_SQL = "WITH " + ROSTER_SQL + "," + CURRENT_PRICE_LINES_SQL + "," + use_rows_cte("allSkillUse") + """,
gem_dictionary AS (
    SELECT league, date, (i - 1) AS index, d[i].name AS name
    FROM (SELECT league, date, d, unnest(generate_series(1, len(d))) AS i
          FROM (SELECT league, date, json_transform(body, '{"allSkills": [{"name": "VARCHAR"}]}').allSkills AS d FROM accepted))
),
used AS (
    SELECT DISTINCT u.league, u.date, r.character_id, g.name AS gem_name
    FROM uses u
    JOIN roster r ON r.league = u.league AND r.date = u.date AND r.player_id = u.player_id
    JOIN gem_dictionary g ON g.league = u.league AND g.date = u.date AND g.index = u.key
    WHERE g.name IS NOT NULL
),
cheapest AS (SELECT league, date, name, min(chaosValue) AS chaos_value FROM price_current WHERE feed = 'skill_gem' GROUP BY ALL)
SELECT u.league, (year(u.date) * 10000 + month(u.date) * 100 + day(u.date))::INT AS date_id, character_id, gem_name, chaos_value
FROM used u LEFT JOIN cheapest c ON c.league = u.league AND c.date = u.date AND c.name = u.gem_name"""

CURRENCY_FLIP_MARGINS_SQL = "WITH " + CURRENT_CURRENCY_LINES_SQL + """,
quotes AS (
    SELECT league, currencyId AS currency_id, currencyTypeName AS currency_type_name, 1 / (pay.value * receive.value) - 1 AS margin
    FROM currency_current WHERE pay.value > 0 AND receive.value > 0
)
SELECT league, currency_id, currency_type_name, count(*) AS quotes, count(*) FILTER (WHERE margin > 0) AS profitable_quotes,
       avg(margin) AS mean_margin
FROM quotes GROUP BY ALL"""

MARKET_PRICE_INDEX_SQL = "WITH " + CURRENT_PRICE_LINES_SQL + """,
daily AS (SELECT league, date, id, avg(chaosValue) AS price FROM price_current WHERE chaosValue > 0 GROUP BY ALL),
days AS (
    SELECT league, date, lag(date) OVER (PARTITION BY league ORDER BY date) AS before
    FROM (SELECT DISTINCT league, date FROM daily)
),
changes AS (
    SELECT d.league, d.date, count(b.id) AS matched, avg(ln(a.price / b.price)) AS log_change
    FROM days d JOIN daily a ON a.league = d.league AND a.date = d.date
    LEFT JOIN daily b ON b.league = d.league AND b.date = d.before AND b.id = a.id
    GROUP BY d.league, d.date
)
SELECT league, date, matched, exp(log_change) - 1 AS change,
       100 * exp(coalesce(sum(log_change) OVER (PARTITION BY league ORDER BY date), 0)) AS price_index
FROM changes"""
