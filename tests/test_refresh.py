import datetime as dt
import uuid

import pytest

from barsmith.operators import indicators as ind
from barsmith.plans import refresh
from barsmith.plans.bar_store import build_store, stored_bars

BARS = "symbol string, interval string, ts timestamp_ntz, open double, high double, low double, close double, volume bigint, provider string, fetched_at timestamp_ntz"


def bar(symbol, day, close, fetched, interval="1d", volume=5):
    ts = dt.datetime(2024, 1, 1) + dt.timedelta(days=day)
    return (symbol, interval, ts, 1.0, 2.0, 0.5, close, volume, "p", dt.datetime(2024, 6, fetched))


@pytest.mark.parametrize("stop", [None, "upsert_bars", "refresh_indicators"])
def test_batch_is_reported_and_indicators_match_a_fresh_run(spark, monkeypatch, stop):
    landed = [bar("A", d, 10.0 + d % 7, 1) for d in range(80)] + [bar("B", 3, 7.0, 1), bar("C", 200, 1.0, 1), bar("^I", 1, 3.0, 1)]
    late = [bar("A", 50, 99.0, 2), bar("A", 50, 99.0, 2), bar("A", 51, 10.0 + 51 % 7, 2), bar("A", 80, 5.0, 2), bar("A", 81, None, 2),
            bar("B", 3, None, 2), bar("D", 5, 4.0, 2), bar("D", 5, 4.0, 2, "1h"), bar("C", 200, None, 2), bar("^I", 2, 3.0, 2), bar("A", 52, 1.0, 1, volume=1)]
    store = f"refresh-{uuid.uuid4().hex}"
    refresh.refresh_indicators(build_store(spark.createDataFrame(landed, BARS), store), f"{store}-i")
    batch = spark.createDataFrame(late, BARS)
    if stop:
        with monkeypatch.context() as m:
            m.setattr(refresh, stop, lambda *a: 1 / 0)
            with pytest.raises(ZeroDivisionError):
                refresh.apply_batch(batch, store, f"{store}-i", "b")
    got = {r.symbol: r for r in refresh.apply_batch(batch, store, f"{store}-i", "b").collect()}
    day = lambda d: dt.datetime(2024, 1, 1) + dt.timedelta(days=d)
    assert {s: tuple(r)[1:6] for s, r in got.items()} == {
        "A": (2, 1, day(50), day(80), 5.0), "B": (0, 1, day(3), None, None), "C": (0, 1, day(200), None, None), "D": (1, 0, day(5), day(5), 4.0)}
    series = stored_bars(spark, store).where("interval = '1d' AND symbol NOT LIKE '^%' AND close IS NOT NULL").select("symbol", "ts", "close")
    want = ind.indicator_set(series).select("symbol", "ts", "close", *ind.INDICATOR_SET_COLUMNS)
    have = refresh.read_stored(spark, f"{store}-i").select(*want.columns)
    assert sorted(map(str, have.collect())) == sorted(map(str, want.collect())) and have.count() == 82
    assert got["A"].sma_20 == have.where("symbol = 'A'").orderBy(have.ts.desc()).first().sma_20
