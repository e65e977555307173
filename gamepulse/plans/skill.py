"""Player strength from match results.

Every player has a score, and one beats another with a probability that depends on the
difference of their scores: ``1 / (1 + exp(other - own))``. The scores sought make the results
that really happened most likely, held near zero by half the sum of their squares, so that a
player with few matches is not rated to extremes.

There is one such set of scores, found by Newton steps; conjugate gradients solve each of them.
Pairs of opponents are dealt out by player once a Newton step and then stay where they are: a round
of the solver sends one number along each pair. The driver sees only sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gamepulse.sinks.store import stage

#: Largest error of a score; strengths are off by the same share.
TOLERANCE = 1e-4
#: A Newton step is solved until its error has shrunk by this factor (squared).
STEP_PRECISION = 1e-3


def counted_results(matches: DataFrame) -> DataFrame:
    """``winner`` and ``loser`` of every match but those of a player with itself, and those that neither player won."""
    won = lambda side: F.col("winner") == F.col(side)
    counted = matches.where((F.col("userA") != F.col("userB")) & (won("userA") | won("userB")))
    return counted.select("winner", F.when(won("userA"), F.col("userB")).otherwise(F.col("userA")).alias("loser"))


def _number(name: str, seed: int) -> Column:
    return F.xxhash64(F.col(name), F.lit(seed))


def numbered_players(results: DataFrame, folder: str) -> tuple[DataFrame, int]:
    """``matches`` and ``wins`` of every ``name``, its number ``player``, and the seed that names are numbered with.

    Numbers are hashes. Should two names share one, the next seed is tried.
    """
    side = lambda name, wins: F.struct(F.col(name).alias("name"), F.lit(wins).alias("won"))
    sides = results.select(F.inline(F.array(side("winner", 1), side("loser", 0))))
    names = stage(sides.groupBy("name").agg(F.count(F.lit(1)).alias("matches"), F.sum("won").alias("wins")), f"{folder}/names")
    seed = 0
    while not names.groupBy(_number("name", seed)).count().where("count > 1").isEmpty():
        seed += 1
    return names.withColumn("player", _number("name", seed)), seed


def _dealt(rows: DataFrame) -> DataFrame:
    """``rows`` with all of a player's in one partition, in order, so that joins by player leave them in place."""
    parts = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return rows.repartition(parts, "player").sortWithinPartitions("player")


def opponent_pairs(results: DataFrame, seed: int) -> DataFrame:
    """``games`` of every ``player`` against every ``opponent``: each pair stands in both directions."""
    ids = results.select(_number("winner", seed).alias("w"), _number("loser", seed).alias("l"))
    pairs = ids.groupBy(F.least("w", "l").alias("a"), F.greatest("w", "l").alias("b")).agg(F.count(F.lit(1)).alias("games"))
    way = lambda player, opponent: F.struct(F.col(player).alias("player"), F.col(opponent).alias("opponent"))
    return _dealt(pairs.select("games", F.inline(F.array(way("a", "b"), way("b", "a")))))


def _compare(pairs: DataFrame, scored: DataFrame, folder: str) -> tuple[DataFrame, DataFrame]:
    """Weigh each pair at the given scores, and see how far each player's wins are from those expected.

    Players get ``gap``, which is zero at the best scores, ``bend``, its slope, and ``fit``, their
    part of what is to be made as large as possible. The weighed pairs stay in the cache.
    """
    scores = scored.select("player", "score")
    sent = pairs.join(scores, "player").select(
        F.col("opponent").alias("player"), F.col("player").alias("opponent"), "games", F.col("score").alias("theirs")
    )
    ahead = F.col("score") - F.col("theirs")
    chance = 1 / (1 + F.exp(-ahead))
    weighed = _dealt(sent).join(scores, "player").select(
        "player",
        "opponent",
        (F.col("games") * chance).alias("expected"),
        (F.col("games") * chance * (1 - chance)).alias("weight"),
        # Half of what a pair adds, as it stands in both directions; the rest follows from wins and score.
        (-F.col("games") * F.log1p(F.exp(-ahead)) / 2).alias("likelihood"),
    ).persist()
    sums = weighed.groupBy("player").agg(*(F.sum(c).alias(c) for c in ("expected", "weight", "likelihood")))
    score = F.col("score")
    players = scored.join(sums, "player").select(
        "player",
        "matches",
        "wins",
        "score",
        (F.col("wins") - F.col("expected") - score).alias("gap"),
        (F.col("weight") + 1).alias("bend"),
        (F.col("likelihood") + (F.col("wins") - F.col("matches") / 2) * score - score * score / 2).alias("fit"),
    )
    return weighed, stage(players, f"{folder}/players")


def _newton_step(weighed: DataFrame, players: DataFrame, folder: str) -> DataFrame:
    """By how much (``change``) each ``player``'s score should move, by conjugate gradients.

    Only the two last tables are kept: each round replaces the one before the last.
    """
    gap, bend = F.col("gap"), F.col("bend")
    state = players.select("player", "bend", F.lit(0.0).alias("change"), "gap", (gap / bend).alias("direction"))
    left = start = players.agg(F.sum(gap * gap / bend)).first()[0]
    turn = 0
    while left > STEP_PRECISION * start:
        sent = weighed.select("player", "opponent", "weight").join(state.select("player", "direction"), "player")
        pull = sent.groupBy(F.col("opponent").alias("player")).agg(F.sum(F.col("weight") * F.col("direction")).alias("pull"))
        push = (bend * F.col("direction") - F.col("pull")).alias("push")
        state = stage(state.join(pull, "player").select(*state.columns, push), f"{folder}/state-{turn % 2}")
        push = F.col("push")
        along, across, size = state.agg(
            F.sum(F.col("direction") * push), F.sum(gap * push / bend), F.sum(push * push / bend)
        ).first()
        length = left / along
        before, left = left, max(0.0, left - 2 * length * across + length * length * size)
        rest: Column = gap - length * push
        state = state.select(
            "player",
            "bend",
            (F.col("change") + length * F.col("direction")).alias("change"),
            rest.alias("gap"),
            (rest / bend + left / before * F.col("direction")).alias("direction"),
        )
        turn += 1
    return state.select("player", "change")


def player_strengths(matches: DataFrame, folder: str, tolerance: float = TOLERANCE) -> DataFrame:
    """``matches``, ``wins`` and ``strength`` of every player in ``matches`` (``userA``, ``userB``, ``winner``).

    Repeated rows count each time. ``strength`` is ``exp(score)``: a player twice as strong as
    another wins two of three matches. Tables of the steps are written below ``folder``.

    The search ends when no player's wins differ from those expected, less the score, by more than
    ``tolerance``; no score is then further than that from the exact one, however many players there are.
    """
    results = stage(counted_results(matches), f"{folder}/results")
    names, seed = numbered_players(results, folder)
    pairs = opponent_pairs(results, seed).persist()
    measure = (F.max(F.abs("gap")), F.sum("fit"))
    unrated = names.select("player", "matches", "wins", F.lit(0.0).alias("score"))
    weighed, rated = _compare(pairs, unrated, f"{folder}/step-0")
    off, fit = rated.agg(*measure).first()
    step = 0
    while off is not None and off > tolerance:
        moves = stage(_newton_step(weighed, rated, f"{folder}/solve-{step}"), f"{folder}/moves-{step}")
        current, before, share = rated.join(moves, "player"), fit, 1.0
        while True:
            step += 1
            weighed.unpersist()
            moved = current.select("player", "matches", "wins", (F.col("score") + share * F.col("change")).alias("score"))
            weighed, rated = _compare(pairs, moved, f"{folder}/step-{step}")
            off, fit = rated.agg(*measure).first()
            if off <= tolerance or fit >= before - 1e-12 * abs(before):
                break
            share /= 2  # the step went too far
    weighed.unpersist()
    pairs.unpersist()
    strengths = rated.select("player", F.exp("score").alias("strength"))
    return names.join(strengths, "player").select(F.col("name").alias("player_id"), "matches", "wins", "strength")
