"""Identity clusters agree with a union-find over the same links."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest

from rotolake import jobs
from tests.conftest import tables


def _union_find_clusters(tables_dir: str) -> dict[str, tuple[str, int]]:
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def rows(name, spec):
        t = pq.read_table(f"{tables_dir}/{name}.parquet").to_pylist()
        for r in t:
            yield [p + r[c] for p, c in spec if r[c] is not None]

    specs = [("player_ids", [("mlb:", "mlb_id"), ("cbs:", "cbs_id"), ("fg:", "fangraphs_id")]),
             ("prospects", [("fg:", "minormasterid"), ("fg:", "playerid"), ("mlb:", "mlbamid")])]
    for name, spec in specs:
        for ids in rows(name, spec):
            for i in ids:
                find(i)
            for i in ids[1:]:
                a, b = find(ids[0]), find(i)
                if a != b:
                    parent[a] = b
    members: dict[str, list[str]] = {}
    for x in list(parent):
        members.setdefault(find(x), []).append(x)
    out = {}
    for group in members.values():
        smallest = min(group, key=lambda s: s.encode("utf-8"))
        for x in group:
            out[x] = (smallest, len(group))
    return out


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_clusters_match_union_find(spark, scale):
    got = {r.identifier: (r.cluster_id, r.cluster_size)
           for r in jobs.player_identity_clusters(spark, tables(scale)).collect()}
    assert got == _union_find_clusters(tables(scale))
