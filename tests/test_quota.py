"""The report-mail quota: boundary cases and a plain-Python replay of the log."""

from __future__ import annotations

from collections import defaultdict, deque
from datetime import datetime, timedelta, timezone

from tracewise.operators import quota
from tracewise.sources.schemas import REPORT_REQUESTS
from tracewise.sources.tables import read_table

START = datetime(2026, 5, 10, 12, tzinfo=timezone.utc)


def requests(spark, rows):
    return spark.createDataFrame(rows, REPORT_REQUESTS)


def test_sliding_window_boundaries(spark):
    # Addresses made up for the test.
    offsets = [0, 10, 20, 30, 3600, 3601]
    rows = [(i, START + timedelta(seconds=s), "198.51.100.7, 10.0.0.1", None, False)
            for i, s in enumerate(offsets)]
    got = sorted((r["request_id"], r["admitted"], r["retry_after_s"])
                 for r in quota.quota_admission(requests(spark, rows)).collect())
    assert got == [(0, True, None), (1, True, None), (2, True, None), (3, False, 3570),
                   (4, False, 0), (5, True, None)]


def test_rejected_send_gives_the_slot_back_and_keys_are_separate(spark):
    rows = [(1, START, " 203.0.113.5 ,x", "10.0.0.9", True),
            (2, START + timedelta(seconds=1), "203.0.113.5", None, False),
            (3, START + timedelta(seconds=2), "203.0.113.5", None, False),
            (4, START + timedelta(seconds=3), "203.0.113.5", None, False),
            (5, START + timedelta(seconds=3), "", "192.0.2.1", False),
            (6, START + timedelta(seconds=4), None, None, False)]
    got = {r["request_id"]: (r["client_key"], r["admitted"])
           for r in quota.quota_admission(requests(spark, rows)).collect()}
    assert got == {1: ("203.0.113.5", True), 2: ("203.0.113.5", True),
                   3: ("203.0.113.5", True), 4: ("203.0.113.5", True),
                   5: ("192.0.2.1", True), 6: ("unknown", True)}


def plain_replay(rows):
    kept = defaultdict(deque)
    out = {}
    for r in sorted(rows, key=lambda r: (r["ts"], r["request_id"])):
        fwd = r["forwarded_for"]
        key = fwd.split(",")[0].strip() if fwd else (r["peer"] if r["peer"] is not None
                                                      else "unknown")
        t = r["ts"].timestamp()
        q = kept[key]
        while q and t - q[0] > 3600:
            q.popleft()
        if len(q) >= 3:
            out[r["request_id"]] = (key, False, int(3600 - (t - q[0])))
        else:
            out[r["request_id"]] = (key, True, None)
            if not r["provider_rejected"]:
                q.append(t)
    return out


def test_matches_plain_replay(spark, data_root):
    for folder in ("sf0.01", "odd"):
        log = read_table(spark, f"{data_root}/{folder}", "report_requests")
        want = plain_replay(log.collect())
        got = {r["request_id"]: (r["client_key"], r["admitted"], r["retry_after_s"])
               for r in quota.quota_admission(log).collect()}
        assert got == want


def test_sessions_split_only_on_long_gaps(spark):
    rows = [(i, START + timedelta(minutes=50 * i), None, "192.0.2.9", False) for i in range(5)]
    rows.append((9, START + timedelta(hours=8), None, "192.0.2.9", False))
    keyed = requests(spark, rows).selectExpr(
        "request_id", "peer AS client_key", "unix_micros(ts) AS t_us",
        "floor(unix_micros(ts) / 3600000000) AS hour")
    sessions = {r["hour"]: r["session"] for r in quota.sessions(keyed, 3600).collect()}
    assert len(set(sessions.values())) == 2


def test_retry_is_truncated_toward_zero(spark):
    # Addresses made up for the test.
    offsets = [0.0, 1.0, 2.0, 3599.5, 3600.0, 3600.25]
    rows = [(i, START + timedelta(seconds=s), None, "192.0.2.77", False)
            for i, s in enumerate(offsets)]
    got = sorted((r["request_id"], r["admitted"], r["retry_after_s"])
                 for r in quota.quota_admission(requests(spark, rows)).collect())
    assert got == [(0, True, None), (1, True, None), (2, True, None), (3, False, 0),
                   (4, False, 0), (5, True, None)]
