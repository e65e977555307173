"""Approximate distinct counts against the exact reports they estimate."""

import pytest

from stored_tables import data_dir
from gamepulse import batch_jobs as B


def _check_estimates(exact: dict, approx: dict, floor_one: bool) -> None:
    assert set(approx) == set(exact), "the same groups as the exact report"
    close = 0
    for group, n in exact.items():
        est = approx[group]
        if floor_one:
            assert est >= 1, group
        if n <= 1:
            assert est == max(n, 1 if floor_one else n), group
        assert abs(est - n) <= 0.25 * max(n, 1), (group, n, est)
        close += abs(est - n) <= 0.10 * max(n, 1)
    assert close >= 0.95 * len(exact)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_daily_users(spark, folder):
    root = data_dir(folder)
    exact = {(r.timestamp, r.country, r.platform): r.numberOfUsers for r in B.daily_users(spark, root).collect()}
    approx = {(r.timestamp, r.country, r.platform): r.numberOfUsers for r in B.approx_daily_users(spark, root).collect()}
    _check_estimates(exact, approx, floor_one=False)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_minute_players(spark, folder):
    root = data_dir(folder)
    exact = {r.timestamp: r.distinctMatchUserIds for r in B.minute_match_users(spark, root).collect()}
    approx = {r.timestamp: r.players for r in B.approx_minute_players(spark, root).collect()}
    _check_estimates(exact, approx, floor_one=True)
