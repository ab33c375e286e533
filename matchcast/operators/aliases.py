"""Proposals for club spellings that the alias table doesn't know.

A spelling is compared with the canonical names that its league uses.  Names at
most ``k`` edits apart share one of ``k + 1`` pieces of the candidate, nearly at
the same place, so pieces find the few pairs whose distance is worth computing.
Small distances are tried first: they need long pieces, and a spelling that
finds its club there is not looked up again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchcast.operators.quality import team_names, unknown_team_names
from matchcast.session import cut_lineage

#: Largest distances tried, one after the other; names further apart are never proposed.
DISTANCES = (0, 1, 3, 5)


def comparable_name(name: Column) -> Column:
    """A club name in lower case, with single inner blanks and without ``fc`` at either end."""
    plain = F.btrim(F.regexp_replace(F.lower(name), r"[ \t\n\x0B\f\r]+", " "))
    return F.regexp_replace(F.regexp_replace(plain, "^fc ", ""), " fc$", "")


def candidate_names(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """``(league, canonical)``: canonical names that a league's rows use, directly or through an alias."""
    used = team_names(match_results, "league")
    through_alias = used.join(aliases.select(F.col("alias").alias("team"), "canonical").distinct(), "team").select("league", "canonical")
    directly = used.withColumnRenamed("team", "canonical").join(aliases.select("canonical").distinct(), "canonical", "left_semi")
    return through_alias.unionByName(directly.select("league", "canonical")).distinct()


def _pieces(distance: int) -> Column:
    """The pieces of a candidate: its length, the piece's number, and its text."""
    return F.expr(
        f"""explode(transform(sequence(0, {distance}), i -> struct(
            length(name) AS long, i AS piece,
            substring(name, int(i * length(name) div {distance + 1}) + 1,
                      int((i + 1) * length(name) div {distance + 1} - i * length(name) div {distance + 1})) AS text)))"""
    )


def _probes(distance: int) -> Column:
    """Where a candidate's pieces can lie in a spelling that is at most ``distance`` edits away.

    With at most i edits before piece i and the others behind it, the piece is
    shifted by at most i from the left and by the remaining edits from the right.
    """
    k = distance
    start = f"int(i * m div {k + 1})"
    size = f"int((i + 1) * m div {k + 1} - i * m div {k + 1})"
    low = f"greatest(0, {start} - i, {start} + length(own) - m - ({k} - i))"
    high = f"least(length(own) - {size}, {start} + i, {start} + length(own) - m + ({k} - i))"
    return F.expr(
        f"""explode(array_distinct(flatten(transform(sequence(greatest(0, length(own) - {k}), length(own) + {k}), m ->
            flatten(transform(sequence(0, {k}), i ->
              CASE WHEN {low} <= {high} THEN
                transform(sequence({low}, {high}), p -> struct(m AS long, i AS piece, substring(own, p + 1, {size}) AS text))
              ELSE array() END))))))"""
    )


def nearest_names(spellings: DataFrame, names: DataFrame) -> DataFrame:
    """``(league, own, distance, canonical)`` for spellings within the largest distance of a name.

    ``spellings`` has ``(league, own)`` and ``names`` ``(league, name, canonical)``,
    both in comparable form.  ``canonical`` is null where several names tie.
    """
    left, found = cut_lineage(spellings.distinct()), None
    names = cut_lineage(names.distinct())
    for distance in DISTANCES:
        if distance == 0:
            met = left.join(names.withColumnRenamed("name", "own"), ["league", "own"]).withColumn("distance", F.lit(0))
        else:
            pieces = names.select("league", "name", "canonical", _pieces(distance).alias("at"))
            probes = left.select("league", "own", _probes(distance).alias("at"))
            pairs = probes.join(pieces, ["league", "at"]).select("league", "own", "name", "canonical").distinct()
            apart = F.levenshtein("own", "name", distance)
            met = pairs.withColumn("distance", apart).where("distance >= 0").drop("name")
        best = met.groupBy("league", "own").agg(
            F.min(F.struct("distance", "canonical")).alias("low"),
            F.max(F.struct((-F.col("distance")).alias("less"), "canonical")).alias("high"),
        )
        one = F.col("low.canonical") == F.col("high.canonical")
        best = cut_lineage(best.select("league", "own", F.col("low.distance").alias("distance"), F.when(one, F.col("low.canonical")).alias("canonical")))
        found = best if found is None else found.unionByName(best)
        left = left.join(best, ["league", "own"], "left_anti")
    return found


def propose_aliases(match_results: DataFrame, aliases: DataFrame) -> DataFrame:
    """A canonical club of the same league for every unknown spelling, with the distance and the spelling's rows.

    ``distance`` is null if no name is near enough; ``canonical`` also if several
    names are equally near.
    """
    unknown = unknown_team_names(match_results, aliases).withColumn("own", comparable_name(F.col("spelling")))
    names = candidate_names(match_results, aliases).select("league", comparable_name(F.col("canonical")).alias("name"), "canonical")
    near = nearest_names(unknown.select("league", "own"), names)
    return unknown.join(near, ["league", "own"], "left").select("league", "spelling", "canonical", "distance", "n_rows")
