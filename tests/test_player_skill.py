"""Player strengths against a dense solver, on matches made up for the test and on stored ones."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from gamepulse.batch_jobs import enriched_matches
from gamepulse.business_jobs import player_skill_job
from gamepulse.plans.skill import _compare, numbered_players, opponent_pairs, player_strengths
from stored_tables import data_dir

SCHEMA = "userA string, userB string, winner string"


def exact_strengths(matches):
    """Player to (matches, wins, strength), by Newton's method on the full matrix."""
    results = [(w, b if w == a else a) for a, b, w in matches if None not in (a, b, w) and a != b and w in (a, b)]
    names = sorted({p for r in results for p in r})
    at = {p: i for i, p in enumerate(names)}
    won, lost = np.array([[at[w], at[l]] for w, l in results]).T
    fit = lambda s: -np.log1p(np.exp(s[lost] - s[won])).sum() - s @ s / 2
    score = np.zeros(len(names))
    for _ in range(100):
        upset = 1 / (1 + np.exp(score[won] - score[lost]))
        slope, bend, weight = -score, np.eye(len(names)), upset * (1 - upset)
        np.add.at(slope, won, upset)
        np.add.at(slope, lost, -upset)
        for i, j, sign in ((won, won, 1), (lost, lost, 1), (won, lost, -1), (lost, won, -1)):
            np.add.at(bend, (i, j), sign * weight)
        step = np.linalg.solve(bend, slope)
        while fit(score + step) < fit(score) - 1e-9:
            step /= 2
        score = score + step
    wins, games = Counter(w for w, _ in results), Counter(p for r in results for p in r)
    return {p: (games[p], wins[p], np.exp(score[i])) for p, i in at.items()}


def assert_strengths(rows, expected):
    assert len(rows) == len(expected)
    for r in rows:
        games, wins, strength = expected[r.player_id]
        assert (r.matches, r.wins) == (games, wins)
        assert r.strength == pytest.approx(strength, rel=1e-3)


def test_strengths_of_odd_results(spark, tmp_path):
    rng = np.random.default_rng(5)
    # Made up: one player in a third of all matches, two that only meet each other, an unbeaten one.
    matches = [("hub", f"p{k % 40}", "hub" if rng.random() < 0.8 else f"p{k % 40}") for k in range(400)]
    for a, b in rng.integers(0, 40, (600, 2)):
        matches.append((f"p{a}", f"p{b}", f"p{a if rng.random() < 0.6 else b}"))
    matches += [("x", "y", "x")] * 60 + [("y", "x", "y")] * 60 + [("best", "p1", "best")] * 200
    matches += [("a", "a", "a"), ("b", "c", "d"), (None, "p1", "p1"), ("p1", None, "p1"), ("p1", "p2", None), ("", "P1", "")]
    got = player_strengths(spark.createDataFrame(matches, SCHEMA), str(tmp_path / "steps")).collect()
    assert_strengths(got, exact_strengths(matches))


def test_no_matches_give_no_players(spark, tmp_path):
    assert player_strengths(spark.createDataFrame([], SCHEMA), str(tmp_path / "steps")).isEmpty()


def test_pairs_stay_with_their_player(spark, tmp_path):
    # Made up for the test: every player meets five others.
    results = spark.createDataFrame([(f"p{i}", f"p{(i + k) % 50}") for i in range(50) for k in (1, 2, 3, 7, 9)], "winner string, loser string")
    players, seed = numbered_players(results, str(tmp_path))
    pairs = opponent_pairs(results, seed).persist()
    weighed, _ = _compare(pairs, players.withColumn("score", F.lit(0.0)), str(tmp_path / "step"))
    for rows in (pairs, weighed):
        assert rows.count() == 500
        assert rows.select("player", F.spark_partition_id()).distinct().count() == 50


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_strengths_of_stored_matches(spark, folder):
    root = data_dir(folder)
    matches = [tuple(r) for r in enriched_matches(spark, root).collect()]
    assert_strengths(player_skill_job(spark, root).collect(), exact_strengths(matches))
