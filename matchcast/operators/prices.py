"""Bookmakers' prices for upcoming fixtures: current quotes, best prices and value bets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchcast.functions import round_half_even
from matchcast.operators.clean import canonicalize_columns
from matchcast.operators.forecasts import FIXTURE_KEY
from matchcast.operators.ranks import number_within

#: Which columns hold an outcome's price and its forecast probability.
OUTCOMES = {"H": ("odds_home", "p_home"), "D": ("odds_draw", "p_draw"), "A": ("odds_away", "p_away")}
QUOTE_COLUMNS = (*FIXTURE_KEY, "bookmaker", "quoted_at", "quote_id", "odds_home", "odds_draw", "odds_away")


def current_quotes(quotes: DataFrame) -> DataFrame:
    """Each bookmaker's latest quote for every fixture, by ``(quoted_at, quote_id)``.

    A quote replaces an older one whole, also where it lacks a price.
    """
    latest = F.max(F.struct("quoted_at", "quote_id", "odds_home", "odds_draw", "odds_away")).alias("quote")
    return quotes.groupBy(*FIXTURE_KEY, "bookmaker").agg(latest).select(*FIXTURE_KEY, "bookmaker", "quote.*")


def quotes_before_match_day(quotes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Quotes with canonical club names, without those given on the match day (UTC) or later."""
    in_time = F.unix_micros("quoted_at") < F.unix_date("match_date").cast("long") * 86_400_000_000
    return canonicalize_columns(quotes.where(in_time).select(*QUOTE_COLUMNS), aliases).select(*QUOTE_COLUMNS)


def best_prices(current: DataFrame) -> DataFrame:
    """Per fixture and outcome: the highest price, who offers it, and how many bookmakers have a price.

    Prices count if they are finite and above 1.  The smallest name wins among
    equal offers.  An outcome without any price has a null one.
    """
    offers = [
        F.struct(F.lit(outcome).alias("outcome"), F.col(price).alias("price")) for outcome, (price, _) in OUTCOMES.items()
    ]
    stacked = current.select(*FIXTURE_KEY, "bookmaker", F.inline(F.array(*offers)))
    counts = (F.col("price") > 1) & (F.col("price") < float("inf")) & ~F.isnan("price")
    offer = F.when(counts, F.struct((-F.col("price")).alias("less"), "bookmaker"))
    return stacked.groupBy(*FIXTURE_KEY, "outcome").agg(F.min(offer).alias("best"), F.count(offer).alias("n_bookmakers")).select(
        *FIXTURE_KEY, "outcome", (-F.col("best.less")).alias("price"), "best.bookmaker", "n_bookmakers"
    )


def value_bets(prices: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Bets whose expected return per unit staked, ``probability * price - 1``, is above 0, ranked in each league.

    ``prices`` comes from :func:`best_prices`; ``forecasts`` has one usable forecast per fixture.
    """
    stacked = forecasts.select(
        *FIXTURE_KEY,
        F.inline(F.array(*[F.struct(F.lit(o).alias("outcome"), F.col(p).alias("probability")) for o, (_, p) in OUTCOMES.items()])),
    )
    gain = round_half_even(F.col("probability") * F.col("price") - 1.0, 6)
    bets = prices.join(stacked, [*FIXTURE_KEY, "outcome"]).withColumn("expected_return", gain).where("expected_return > 0")
    order = [F.desc("expected_return"), "match_date", "home_team", "away_team", "outcome"]
    return number_within(bets, ["league"], order, "position").select(
        *FIXTURE_KEY, "outcome", "bookmaker", "price", "probability", "expected_return", (F.col("position") + 1).cast("int").alias("rank")
    )
