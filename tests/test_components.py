"""Connected groups against a brute-force union-find over all pairs of small inputs."""

from __future__ import annotations

import math
import random

from treeline.operators.components import connected_components
from treeline.plans import clusters
from treeline.sources.tables import BOX_SCHEMA, FIRE_SCHEMA


class UnionFind:
    def __init__(self):
        self.parent = {}

    def find(self, a):
        self.parent.setdefault(a, a)
        while self.parent[a] != a:
            self.parent[a] = self.parent[self.parent[a]]
            a = self.parent[a]
        return a

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            self.parent[max(ra, rb)] = min(ra, rb)


def test_fire_clusters_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    idx = 0
    # Made-up fires: dense blobs and sparse points on a few days, on a 1e-4 degree lattice.
    for day in ("2016-07-01", "2016-07-02"):
        for cx, cy, n, spread in ((10.0, 5.0, 300, 0.03), (10.2, 5.1, 40, 0.2), (-3.0, 1.0, 60, 0.05)):
            for _ in range(n):
                x = round(cx + rng.uniform(-spread, spread), 4)
                y = round(cy + rng.uniform(-spread, spread), 4)
                rows.append((2016, idx, y, x, 300.0, 1.0, 1.0, day, "1200", "T", "MODIS", 50, "6", 290.0,
                             float(idx % 7), "D", "XA", "Somewhere", None))
                idx += 1
    rows.append(rows[0])  # an exact repeat, dropped before clustering
    df = spark.createDataFrame(rows, FIRE_SCHEMA)
    got = sorted((r.acq_date, r.anchor_index, r.fires) for r in clusters.fire_clusters(df).collect())

    uniq = list(dict.fromkeys(rows))
    uf = UnionFind()
    for i, a in enumerate(uniq):
        uf.find(i)
        for j in range(i + 1, len(uniq)):
            b = uniq[j]
            if a[7] == b[7] and abs(a[3] - b[3]) <= 0.01 and abs(a[2] - b[2]) <= 0.01:
                uf.union(i, j)
    groups = {}
    for i, a in enumerate(uniq):
        groups.setdefault(uf.find(i), []).append(a)
    expected = sorted((g[0][7], min(r[1] for r in g), len(g)) for g in groups.values())
    assert got == expected


def test_fire_clusters_on_link_distance_boundaries(spark):
    rng = random.Random(11)
    rows = []
    idx = 0
    # Made-up sparse fires on a 0.001 degree lattice, so pairs exactly 0.01 apart are common:
    # blobs across the prime meridian and the equator, and blobs far from both on every side.
    centres = ((0.0, 0.0), (0.02, -0.01), (37.3, -12.6), (-121.45, 38.05), (-0.03, 51.5), (150.0, -0.02))
    for day in ("2019-08-01", "2019-08-02"):
        for cx, cy in centres:
            for _ in range(70):
                x = round(cx + rng.randint(-40, 40) * 0.001, 3)
                y = round(cy + rng.randint(-40, 40) * 0.001, 3)
                rows.append((2019, idx, y, x, 310.0, 1.0, 1.0, day, "0130", "N", "VIIRS", 80, "1", 285.0,
                             None if idx % 5 == 0 else float(idx % 11), "N", "XB", "Elsewhere", None))
                idx += 1
    df = spark.createDataFrame(rows, FIRE_SCHEMA)
    got = sorted((r.acq_date, r.anchor_index, r.fires, r.xmin, r.ymax) for r in clusters.fire_clusters(df).collect())

    uf = UnionFind()
    for i, a in enumerate(rows):
        uf.find(i)
        for j in range(i + 1, len(rows)):
            b = rows[j]
            if a[7] == b[7] and abs(a[3] - b[3]) <= 0.01 and abs(a[2] - b[2]) <= 0.01:
                uf.union(i, j)
    groups = {}
    for i, a in enumerate(rows):
        groups.setdefault(uf.find(i), []).append(a)
    expected = sorted((g[0][7], min(r[1] for r in g), len(g), min(r[3] for r in g), max(r[2] for r in g))
                      for g in groups.values())
    assert got == expected


def test_fire_clusters_corner_ties(spark):
    """Corner pairs whose longitude gap rounds to exactly the link distance link only when the direct test says so."""
    rng = random.Random(7)
    cell, link = 0.005, 0.01
    pairs = {True: [], False: []}
    while min(len(v) for v in pairs.values()) < 6:
        qx = round(rng.uniform(0.05, 179.0), rng.choice([3, 4, 5, 6])) * rng.choice([1, -1])
        px = qx - link
        if math.floor(qx / cell) - math.floor(px / cell) >= 2:
            pairs[abs(px - qx) <= link].append((px, qx))
    rows = []
    day = 0
    for linked in (True, False):
        for px, qx in pairs[linked][:6]:
            while True:
                py = round(rng.uniform(-60.0, 60.0), 4)
                qy = round(py + link, 4)
                if math.floor(qy / cell) - math.floor(py / cell) >= 2 and abs(qy - py) <= link:
                    break
            # Made-up fire pairs: the second fire up and to the right, then down and to the right.
            for y_first, y_second in ((py, qy), (qy, py)):
                date = f"2020-01-{day % 28 + 1:02d}"
                year = 2020 + day // 28
                for x, y in ((px, y_first), (qx, y_second)):
                    rows.append((year, len(rows), y, x, 300.0, 1.0, 1.0, date, "1200", "T", "MODIS", 50, "6",
                                 290.0, 1.0, "D", "XA", "Somewhere", None))
                day += 1
    df = spark.createDataFrame(rows, FIRE_SCHEMA)
    got = sorted((r.year, r.acq_date, r.fires) for r in clusters.fire_clusters(df).collect())
    expected = []
    for a, b in zip(rows[::2], rows[1::2]):
        linked = abs(a[3] - b[3]) <= link and abs(a[2] - b[2]) <= link
        expected += [(a[0], a[7], 2)] if linked else [(a[0], a[7], 1)] * 2
    assert sorted(expected) == got
    assert sum(1 for e in expected if e[2] == 2) == 12


def test_fire_clusters_corner_ties_near_the_prime_meridian(spark):
    """Corner pairs by the prime meridian are ordered by latitude; ties there follow the direct test too."""
    rng = random.Random(9)
    cell, link = 0.005, 0.01
    pairs = {True: [], False: []}
    while min(len(v) for v in pairs.values()) < 6:
        qy = round(rng.uniform(0.05, 80.0), rng.choice([3, 4, 5, 6])) * rng.choice([1, -1])
        py = qy - link
        if math.floor(qy / cell) - math.floor(py / cell) >= 2:
            pairs[abs(py - qy) <= link].append((py, qy))
    rows = []
    day = 0
    for linked in (True, False):
        for py, qy in pairs[linked][:6]:
            while True:
                px = round(rng.uniform(-0.035, 0.025), 4)
                qx = round(px + link, 4)
                if math.floor(qx / cell) - math.floor(px / cell) >= 2 and abs(qx - px) <= link:
                    break
            # Made-up fire pairs astride the prime meridian: the second fire up and right, then down and right.
            for y_first, y_second in ((py, qy), (qy, py)):
                date = f"2021-03-{day % 28 + 1:02d}"
                year = 2021 + day // 28
                for x, y in ((px, y_first), (qx, y_second)):
                    rows.append((year, len(rows), y, x, 300.0, 1.0, 1.0, date, "1200", "T", "MODIS", 50, "6",
                                 290.0, 1.0, "D", "XA", "Somewhere", None))
                day += 1
    df = spark.createDataFrame(rows, FIRE_SCHEMA)
    got = sorted((r.year, r.acq_date, r.fires) for r in clusters.fire_clusters(df).collect())
    expected = []
    for a, b in zip(rows[::2], rows[1::2]):
        linked = abs(a[3] - b[3]) <= link and abs(a[2] - b[2]) <= link
        expected += [(a[0], a[7], 2)] if linked else [(a[0], a[7], 1)] * 2
    assert sorted(expected) == got
    assert sum(1 for e in expected if e[2] == 2) == 12


def test_forest_patches_match_brute_force(spark):
    rng = random.Random(5)
    boxes = []
    for row in range(40):
        col = 0
        while col < 200:
            col += rng.randint(1, 6)
            length = rng.randint(1, 12)
            if col + length > 200:
                break
            boxes.append((2016, 1, row, col, col + length, 10 + col / 512, 50 - (row + 1) / 512,
                          10 + (col + length) / 512, 50 - row / 512, 40.0))
            col += length
    boxes += boxes[:10]  # repeated boxes of a granule stored twice
    df = spark.createDataFrame(boxes, BOX_SCHEMA)
    got = sorted((r.anchor_row, r.anchor_col, r.boxes, r.pixels) for r in clusters.forest_patches(df).collect())

    uniq = sorted(set((b[2], b[3], b[4]) for b in boxes))
    uf = UnionFind()
    for a in uniq:
        uf.find(a)
        for b in uniq:
            if b[0] == a[0] + 1 and max(a[1], b[1]) < min(a[2], b[2]):
                uf.union(a, b)
    groups = {}
    for a in uniq:
        groups.setdefault(uf.find(a), []).append(a)
    expected = sorted((min(g)[0], min(g)[1], len(g), sum(c - s for _, s, c in g)) for g in groups.values())
    assert got == expected


def test_most_cells_look_for_others_in_one_block(spark):
    """Copies for other blocks are what the search stores, so their number must stay small."""
    cells = spark.range(64).selectExpr("id - 32 AS i").crossJoin(spark.range(64).selectExpr("id - 32 AS j"))
    assert clusters.in_blocks(cells, "i", "j").count() == 64 * 64
    assert clusters.in_blocks(cells, "i", "j", reach=3).count() < 1.7 * 64 * 64


def test_groups_of_close_ids_need_one_round(spark):
    """Long chains with the same node ids under two keys."""
    chain = [(k, i, i + 1) for k in ("a", "b") for i in range(300) if i != 100]
    edges = spark.createDataFrame(random.Random(5).sample(chain, len(chain)), "k string, src long, dst long")
    got = {tuple(r) for r in connected_components(edges, ["k"], max_rounds=1).collect()}
    assert got == {(k, i, 0 if i <= 100 else 101) for k in ("a", "b") for i in range(301)}
