from __future__ import annotations

import pytest

from logslice.operators import backends as B
from logslice.operators import ingest as I

HITS = "ip string, ts_sec bigint, url string"
# Made-up hits: client a pauses for exactly the limit, then for a second more, each time across an hour; b comes once.
VISITS = [("a", 3500, "/x"), ("a", 3500, "/x"), ("a", 3590, "/y"), ("a", 3890, "/y"), ("a", 4191, "/x"), ("b", 0, "/x"),
          (None, 5, "/x"), ("a", 7, None)]


def test_backend_health_worked_by_hand(spark):
    # Made-up lines of one hour: twenty answers in 1 to 20 seconds, the slowest a failure; one request without an answer.
    line = '2025-06-02T10:{:02d}:00.0Z lb 192.0.2.1:5 {} 0.1 {} 0.1 {} 200 0 1 "GET http://example.com/ HTTP/1.1" "a" - -'
    lines = [line.format(i, "10.0.0.1:80", i, 502 if i == 20 else 200) for i in range(1, 21)] + [line.format(0, "-", -1, 504), "-"]
    rows = B.backend_health(spark.createDataFrame([(x,) for x in lines], "value string")).collect()
    hour = 1_748_858_400
    assert {tuple(r) for r in rows} == {(hour, "lb", "10.0.0.1:80", 20, 1, 19.0), (hour, "lb", "-", 1, 1, None)}
