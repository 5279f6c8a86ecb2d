"""Paths, page ranking, URL templates, funnels and traffic limits on made-up hits, against direct calculations."""

from __future__ import annotations

import collections
import itertools
import random

import numpy as np
import pytest

from logslice.operators import backends as B
from logslice.operators import ingest as I
from logslice.operators import traffic as T

HITS = "ip string, ts_sec bigint, url string"


def made_up_hits(seed, n=400, pages="abcdef"):
    """Hits of a few clients with pauses of all lengths, some across an hour, and repeated rows."""
    rng = random.Random(seed)
    hits = [(f"10.0.0.{rng.randint(1, 6)}", int(rng.choice([0, 3500, 7100]) + rng.expovariate(1 / 900)), f"/{rng.choice(pages)}") for _ in range(n)]
    return hits + hits[:20]


def visits_of(hits):
    """The different hits of each visit, in order."""
    out = []
    for ip in {h[0] for h in hits}:
        mine, before = sorted({h[1:] for h in hits if h[0] == ip}), None
        for hit in mine:
            if before is None or hit[0] - before > 300:
                out.append((ip, []))
            out[-1][1].append(hit)
            before = hit[0]
    return out


def steps_of(visit):
    return [url for url, _ in itertools.groupby(url for _, url in visit)]


def contains(steps, path):
    rest = iter(steps)
    return all(url in rest for url in path)


def test_periods_cost_least():
    def cost(values, starts):
        parts = np.split(values, starts[1:])
        return sum(((p - p.mean()) ** 2).sum() for p in parts) + 3 * (np.diff(values) ** 2).mean() / 2 * np.log(len(values)) * (len(parts) - 1)

    rng = np.random.default_rng(4)
    for shift in (0.0, 0.5, 3.0):
        for _ in range(5):
            values = rng.normal(size=14) + np.repeat([0, shift], 7)
            ways = [[0, *cuts] for k in range(4) for cuts in itertools.combinations(range(1, 14), k)]
            ways = [w for w in ways if min(np.diff([*w, 14])) >= 3]
            assert cost(values, B.periods(values, 3)) == pytest.approx(min(cost(values, w) for w in ways))
    assert B.periods(np.full(200, 0.1)) == [0] and B.periods(np.repeat([1.0, 5.0], 12)) == [0, 12] and B.periods(np.repeat([1.0, 5.0], 11)) == [0]
