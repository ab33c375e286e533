"""Point-in-time team features: team rows, rest days, rolling form.

Every feature of a match uses only matches strictly before it in
``(match_date, match_id)`` order for the same club, so a later result never
changes an earlier feature.  Windows are partitioned by ``(league, team)``.

The ``*_compat`` variants reproduce an older single-table computation whose
rolling mean ran over the whole team-sorted league, leaking values across
club boundaries.  That order is league-wide, so it is computed in blocks of
consecutive positions with a small overlap instead of one window per league.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchcast.functions import month_of_season

# Form measures as (output suffix, team-row column).
MEASURES = (
    ("gf", "gf"),
    ("ga", "ga"),
    ("gd", "gd"),
    ("ppg", "points"),
    ("wr", "win"),
    ("dr", "draw"),
    ("lr", "loss"),
    ("cs", "cs"),
    ("btts", "btts"),
)
WINDOWS = (5, 10)
TEAM_ROW_COLUMNS = (
    "league",
    "match_id",
    "match_date",
    "season",
    "team",
    "opp",
    "is_home",
    "gf",
    "ga",
    "gd",
    "win",
    "draw",
    "loss",
    "points",
    "cs",
    "btts",
)
COMPAT_BLOCK_ROWS = 50_000


def _flag(cond: Column) -> Column:
    return F.when(cond, F.lit(1)).otherwise(F.lit(0))


def _side(team: str, opp: str, is_home: int, gf: str, ga: str) -> Column:
    return F.struct(
        F.col(team).alias("team"),
        F.col(opp).alias("opp"),
        F.lit(is_home).alias("is_home"),
        F.col(gf).cast("int").alias("gf"),
        F.col(ga).cast("int").alias("ga"),
    )


def to_team_rows(clean: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Two rows per match, one per side, with result indicators and points.

    Indicators follow goals, not the result code, so missing goals give 0.
    ``keep`` names further columns of the match that both sides get.
    """
    rows = clean.select(
        "league",
        "match_id",
        "match_date",
        "season",
        *keep,
        F.inline(
            F.array(
                _side("home_team", "away_team", 1, "home_goals", "away_goals"),
                _side("away_team", "home_team", 0, "away_goals", "home_goals"),
            )
        ),
    )
    gf, ga = F.col("gf"), F.col("ga")
    win, draw = _flag(gf > ga), _flag(gf == ga)
    return rows.select(
        "league",
        "match_id",
        "match_date",
        "season",
        "team",
        "opp",
        "is_home",
        "gf",
        "ga",
        (gf - ga).alias("gd"),
        win.alias("win"),
        draw.alias("draw"),
        _flag(gf < ga).alias("loss"),
        (win * 3 + draw).alias("points"),
        _flag(ga == 0).alias("cs"),
        _flag((gf > 0) & (ga > 0)).alias("btts"),
        *keep,
    )


def team_window(*extra: str) -> Window:
    return Window.partitionBy("league", "team", *extra).orderBy("match_date", "match_id")


def add_rest_days(team_rows: DataFrame) -> DataFrame:
    """Days since the club's previous match in the league; NULL on debut."""
    prev = F.lag("match_date").over(team_window())
    return team_rows.withColumn("rest_days", F.datediff("match_date", prev))


def form_columns(prefix: str, window: Window) -> list[Column]:
    """Means of each measure over the previous 5 and 10 rows of ``window``."""
    cols = []
    for n in WINDOWS:
        frame = window.rowsBetween(-n, -1)
        for name, src in MEASURES:
            cols.append(F.avg(F.col(src).cast("double")).over(frame).alias(f"{prefix}{n}_{name}"))
    return cols


def form_names(prefix: str) -> list[str]:
    return [f"{prefix}{n}_{name}" for n in WINDOWS for name, _ in MEASURES]


def add_rolling_form(team_rows: DataFrame) -> DataFrame:
    """``ovr{5,10}_*``: means over the club's previous matches, current one excluded."""
    return team_rows.select("*", *form_columns("ovr", team_window()))


def add_rolling_venue_form(team_rows: DataFrame) -> DataFrame:
    """``ven{5,10}_*``: as rolling form, within the club's matches at the same venue."""
    return team_rows.select("*", *form_columns("ven", team_window("is_home")))


KNOWN_MATCHES = 5
_SECONDS_A_DAY = 86_400


def point_in_time_form(team_rows: DataFrame, n: int = KNOWN_MATCHES) -> DataFrame:
    """``known{n}_*``: means over the club's ``n`` latest earlier matches that were loaded before the match day.

    ``team_rows`` carry ``loaded_at``, and days start at midnight UTC.  ``n_known``
    counts the matches behind the means; ``n_missed`` those among the ``n``
    latest earlier ones that had not arrived.

    Each match is put into its club's history twice: when it is played, and when
    its result is known.  The latest known match is then a running maximum.
    What it displaces competes for second place, and so on, so that ``n``
    running maxima over one sort take any delay into account.
    """
    day = F.unix_date("match_date")
    known_from = F.coalesce((F.floor(F.unix_seconds("loaded_at") / _SECONDS_A_DAY) + 1).cast("int"), F.lit(2**31 - 1))
    latest = F.collect_list("known_from").over(team_window().rowsBetween(-n, -1))
    rows = team_rows.withColumn("day", day).withColumn("known_from", known_from)
    rows = rows.withColumn("n_missed", F.size(F.filter(latest, lambda known: known > F.col("day"))))

    late = F.col("known_from") > F.col("day")
    result = F.struct("day", "match_id", "is_home", *[F.col(source).cast("double").alias(name) for name, source in MEASURES])
    played = F.struct(F.col("day").alias("at"), F.lit(1).alias("phase"), F.lit(0).alias("arrival"), F.lit(None).alias("place1"))
    # Late results come before the matches of the day from which they are known.
    arrived = F.struct(
        F.when(late, F.col("known_from")).otherwise(F.col("day")).alias("at"),
        F.when(late, 0).otherwise(1).alias("phase"),
        F.lit(1).alias("arrival"),
        result.alias("place1"),
    )
    events = rows.select("league", "team", "match_id", "is_home", "n_missed", F.inline(F.array(played, arrived)))
    before = (
        Window.partitionBy("league", "team")
        .orderBy("at", "phase", "match_id", "arrival", "is_home")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    for k in range(1, n + 1):
        new, best = F.col(f"place{k}"), F.col(f"best{k}")
        events = events.withColumn(f"best{k}", F.max(new).over(before))
        events = events.withColumn(f"place{k + 1}", F.when(new.isNotNull() & best.isNotNull(), F.least(new, best)))

    known = F.filter(F.array(*[F.col(f"best{k}") for k in range(1, n + 1)]), lambda m: m.isNotNull())
    asked = events.where("arrival = 0").select("league", "match_id", "team", "is_home", known.alias("known"), "n_missed")

    def mean(name: str) -> Column:
        values = F.filter(F.col(f"known.{name}"), lambda v: v.isNotNull())
        return F.when(F.size(values) > 0, F.aggregate(values, F.lit(0.0), lambda a, v: a + v) / F.size(values))

    return asked.select(
        "league", "match_id", "team", "is_home", F.size("known").alias("n_known"), "n_missed",
        *[mean(name).alias(f"known{n}_{name}") for name, _ in MEASURES],
    )


def _league_positions(team_rows: DataFrame) -> DataFrame:
    """Position of each team row in its league ordered by (team, date, id).

    The position is the club's offset (a running total over the small table of
    per-club counts) plus the row's index within the club.
    """
    counts = team_rows.groupBy("league", "team").agg(F.count(F.lit(1)).alias("__n"))
    offsets = counts.select(
        "league",
        "team",
        F.coalesce(
            F.sum("__n").over(
                Window.partitionBy("league").orderBy("team").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("__off"),
    )
    idx = F.row_number().over(team_window())
    return (
        team_rows.withColumn("__i", idx)
        .join(offsets, ["league", "team"])
        .withColumn("__pos", F.col("__off") + F.col("__i") - 1)
        .drop("__i", "__off")
    )


def _blocked_trailing_means(
    rows: DataFrame, values: list[tuple[str, str]], prefix: str, block_rows: int
) -> DataFrame:
    """Means of lagged ``values`` over the current and n-1 preceding league positions.

    Rows are cut into blocks of ``block_rows`` positions; each row within the
    frame length of a block end is also copied into the following block(s) it
    can reach, so every frame is complete inside one block and no window
    spans a whole league.
    """
    overlap = max(WINDOWS) - 1
    block = F.floor(F.col("__pos") / block_rows)
    last_reached = F.floor((F.col("__pos") + overlap) / block_rows)
    # One pass makes both, so that the rows before it are computed and shuffled once.
    placed = rows.select("*", block.alias("__own"), F.explode(F.sequence(block, last_reached)).alias("__block"))
    placed = placed.withColumn("__halo", F.col("__block") != F.col("__own")).drop("__own")
    w = Window.partitionBy("league", "__block").orderBy("__pos")
    means = []
    for n in WINDOWS:
        frame = w.rowsBetween(-(n - 1), 0)
        for name, lagged in values:
            means.append(F.avg(F.col(lagged)).over(frame).alias(f"{prefix}{n}_{name}"))
    return placed.select("*", *means).where(~F.col("__halo"))


def add_rolling_form_compat(team_rows: DataFrame, block_rows: int = COMPAT_BLOCK_ROWS) -> DataFrame:
    """Overall form as the older computation produced it, including its leak.

    x is the club's previous value of a measure; the mean runs over the current
    and n-1 preceding rows of the league ordered by (team, date, id).
    """
    w = team_window()
    lagged = team_rows.select(
        "*", *[F.lag(F.col(src).cast("double")).over(w).alias(f"__x_{name}") for name, src in MEASURES]
    )
    pos = _league_positions(lagged)
    out = _blocked_trailing_means(pos, [(n, f"__x_{n}") for n, _ in MEASURES], "ovr", block_rows)
    return out.drop("__pos", "__block", "__halo", *[f"__x_{n}" for n, _ in MEASURES])


def add_rolling_venue_form_compat(
    team_rows: DataFrame, block_rows: int = COMPAT_BLOCK_ROWS
) -> DataFrame:
    """Venue form as the older computation produced it, mixing venues and clubs.

    x is the club's previous value at the same venue; the mean runs over the
    current and n-1 preceding rows of the league ordered by (team, date, id).
    """
    w = team_window("is_home")
    lagged = team_rows.select(
        "*", *[F.lag(F.col(src).cast("double")).over(w).alias(f"__x_{name}") for name, src in MEASURES]
    )
    pos = _league_positions(lagged)
    out = _blocked_trailing_means(pos, [(n, f"__x_{n}") for n, _ in MEASURES], "ven", block_rows)
    return out.drop("__pos", "__block", "__halo", *[f"__x_{n}" for n, _ in MEASURES])


def implied_probabilities(clean: DataFrame) -> DataFrame:
    """Outcome probabilities from decimal odds with the bookmaker margin removed.

    Present prices contribute 1/price; a zero price, or a sum that is not
    positive and finite, makes all three NULL.  A missing price stays NULL.
    """
    prices = [F.col("odds_home"), F.col("odds_draw"), F.col("odds_away")]
    inv = [F.try_divide(F.lit(1.0), p) for p in prices]
    total = F.coalesce(inv[0], F.lit(0.0)) + F.coalesce(inv[1], F.lit(0.0)) + F.coalesce(inv[2], F.lit(0.0))
    any_zero = (prices[0] == 0) | (prices[1] == 0) | (prices[2] == 0)
    bad = F.coalesce(any_zero, F.lit(False)) | ~(total > 0) | F.isnan(total) | (total == float("inf"))
    names = ["odds_p_home", "odds_p_draw", "odds_p_away"]
    return clean.select(
        "*",
        *[
            F.when(bad, F.lit(None).cast("double")).otherwise(i / total).alias(n)
            for i, n in zip(inv, names)
        ],
    )


def clip_difference(a: Column, b: Column, bound: float = 10.0) -> Column:
    """a - b clipped to [-bound, bound]; NULL when either side is NULL."""
    d = a - b
    return F.when(d.isNotNull(), F.greatest(F.lit(-bound), F.least(F.lit(bound), d)))


def pivot_sides(team_rows: DataFrame, columns: list[str]) -> DataFrame:
    """Per match, ``home_<c>`` and ``away_<c>`` from the two team rows, in one aggregation."""
    aggs = []
    for side, flag in (("home", 1), ("away", 0)):
        for c in columns:
            aggs.append(F.max(F.when(F.col("is_home") == flag, F.col(c))).alias(f"{side}_{c}"))
    return team_rows.groupBy("league", "match_id").agg(*aggs)


def side_feature_names() -> list[str]:
    names = []
    for prefix in ("ovr", "ven"):
        for side in ("home", "away"):
            names += [f"{side}_{c}" for c in form_names(prefix)]
    return names


def feature_order() -> list[str]:
    """Model input columns, in table order."""
    return side_feature_names() + [
        "home_rest",
        "away_rest",
        "elo_home",
        "elo_away",
        "elo_diff",
        "odds_p_home",
        "odds_p_draw",
        "odds_p_away",
        "mos",
        "rest_diff",
    ]


ID_COLUMNS = [
    "match_id",
    "league",
    "match_date",
    "season",
    "home_team",
    "away_team",
    "result",
    "home_goals",
    "away_goals",
    "odds_home",
    "odds_draw",
    "odds_away",
]


def build_match_features(
    clean: DataFrame, elo: DataFrame, legacy_compat: bool = False
) -> DataFrame:
    """One row per clean match with both sides' form, rest, ratings and odds.

    ``elo`` is ``(league, match_id, elo_home, elo_away)``.  With
    ``legacy_compat`` the form columns use the leaking computation.
    """
    rows = add_rest_days(to_team_rows(clean))
    if legacy_compat:
        rows = add_rolling_venue_form_compat(add_rolling_form_compat(rows))
    else:
        rows = add_rolling_venue_form(add_rolling_form(rows))
    per_side = form_names("ovr") + form_names("ven")
    sides = pivot_sides(rows, per_side + ["rest_days"])
    sides = sides.withColumnRenamed("home_rest_days", "home_rest").withColumnRenamed(
        "away_rest_days", "away_rest"
    )
    base = implied_probabilities(clean)
    joined = base.join(sides, ["league", "match_id"]).join(
        elo.select("league", "match_id", "elo_home", "elo_away"), ["league", "match_id"], "left"
    )
    return joined.select(
        *ID_COLUMNS,
        *side_feature_names(),
        F.col("home_rest").cast("double").alias("home_rest"),
        F.col("away_rest").cast("double").alias("away_rest"),
        "elo_home",
        "elo_away",
        (F.col("elo_home") - F.col("elo_away")).alias("elo_diff"),
        "odds_p_home",
        "odds_p_draw",
        "odds_p_away",
        month_of_season("match_date").cast("double").alias("mos"),
        clip_difference(F.col("home_rest"), F.col("away_rest")).cast("double").alias("rest_diff"),
    )


def require_history(match_features: DataFrame) -> DataFrame:
    """Matches where both sides already have a five-match points average."""
    return match_features.where(
        F.col("home_ovr5_ppg").isNotNull() & F.col("away_ovr5_ppg").isNotNull()
    )


def matches_with_history(clean: DataFrame) -> DataFrame:
    """The matches that :func:`require_history` keeps, found without computing any feature.

    A club has a recent points average exactly when it has an earlier match in
    the league, so its place in the club's order of matches decides.
    """
    rows = to_team_rows(clean).withColumn("__earlier", F.row_number().over(team_window()) > 1)
    kept = rows.groupBy("league", "match_id").agg(
        F.first("match_date").alias("match_date"),
        F.first("season").alias("season"),
        F.max(F.when(F.col("is_home") == 1, F.col("team"))).alias("home_team"),
        F.max(F.when(F.col("is_home") == 0, F.col("team"))).alias("away_team"),
        F.min("__earlier").alias("__both"),
    )
    return kept.where("__both").drop("__both")


def select_features(columns: list[tuple[str, str]]) -> list[str]:
    """Model inputs from a ``(name, type)`` schema listing, in table order.

    Identifiers, raw values, names starting ``FT`` or ``HT`` and string columns
    are excluded.
    """
    excluded = set(ID_COLUMNS)
    keep = []
    for name, dtype in columns:
        if name in excluded or name.startswith("FT") or name.startswith("HT"):
            continue
        if dtype == "string":
            continue
        keep.append(name)
    return keep


def feature_null_profile(feature_table: DataFrame, features: list[str]) -> DataFrame:
    """Per season and feature: rows, NULL rows and NULL share."""
    counts = feature_table.groupBy("season").agg(
        F.count(F.lit(1)).alias("n_rows"),
        *[F.count(F.when(F.col(f).isNull(), 1)).alias(f) for f in features],
    )
    stacked = counts.select(
        "season",
        "n_rows",
        F.inline(
            F.array(*[F.struct(F.lit(f).alias("feature"), F.col(f).alias("n_null")) for f in features])
        ),
    )
    return stacked.select(
        "season",
        "feature",
        F.col("n_rows").cast("long").alias("n_rows"),
        F.col("n_null").cast("long").alias("n_null"),
        (F.col("n_null") / F.col("n_rows")).alias("null_share"),
    )
