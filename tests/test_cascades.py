"""Error cascades against a brute-force union-find over all linked pairs."""

import datetime as dt
import os
import random

from peerscope.plans.ensemble import error_cascade_components
from peerscope.schema import LOG_EVENTS, PEER_HOSTS


def test_cascades_match_union_find(spark, scratch):
    rnd = random.Random(23)
    base = dt.datetime(2026, 3, 2, 0, 59, 0)
    hosts = [(p, f"ens-{(p - 1) // 3 + 1:03d}", f"peer{(p - 1) % 3 + 1}", "h", None, base) for p in range(1, 7)]
    events, eid, t = [], 100, 0
    for _ in range(400):
        t += rnd.choice([0, 300_000, 900_000, 1_999_999, 2_000_000, 2_000_001, 5_000_000, 60_000_000])
        eid += rnd.randrange(1, 50)
        level = rnd.choice(["ERROR", "ERROR", "FATAL", "WARN", "INFO"])
        peer = rnd.choice([1, 2, 3, 4, 5, 6, 7])
        ts = base + dt.timedelta(microseconds=t)
        events.append((eid, peer, 1, ts, level, "t", "a.B", 1, "m", ts))
        if rnd.random() < 0.1:
            events.append((eid, peer, 1, ts, level, "t", "a.B", 1, "m", ts + dt.timedelta(seconds=5)))
    root = os.path.join(scratch, "tables")
    spark.createDataFrame(events, LOG_EVENTS).write.parquet(os.path.join(root, "log_events.parquet"))
    spark.createDataFrame(hosts, PEER_HOSTS).write.parquet(os.path.join(root, "peer_hosts.parquet"))

    ens = {h[0]: h[1] for h in hosts}
    nodes = {}
    for e in events:
        if e[4] in ("ERROR", "FATAL") and e[1] in ens:
            nodes[e[0]] = (e[1], e[3])
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    ids = sorted(nodes)
    for i, a in enumerate(ids):
        for b in ids[i + 1:]:
            (pa, ta), (pb, tb) = nodes[a], nodes[b]
            if pa != pb and ens[pa] == ens[pb] and abs((ta - tb).total_seconds()) <= 2.0:
                parent[find(a)] = find(b)
    groups = {}
    for n in ids:
        groups.setdefault(find(n), []).append(n)
    expected = {(n, min(g), len(g)) for g in groups.values() if len(g) >= 2 for n in g}
    got = {(r["event_id"], r["component_id"], r["size"]) for r in error_cascade_components(spark, root).collect()}
    assert got == expected
