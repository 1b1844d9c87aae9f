"""Ranks of down sites across many small ranges, with ties."""

from kpisentry.operators.down_sites import order_down_sites


def test_ranks_across_ranges(spark):
    # Made-up counts: many ties, repeated rows and sites without an id.
    rows = [(2 + i % 3, f"S{i % 37:02d}", f"A{i % 5:04d}" if i % 4 else None, i % 7) for i in range(500)]
    table = spark.createDataFrame(rows, "tech int, site string, site_id string, n_hours long")
    key = lambda r: (-r[3], r[1], r[2] is None, r[2] or "")
    want = sorted((t, 1 + sum(o[0] == t and key(o) < key((t, s, i, n)) for o in rows), s, str(i), n) for t, s, i, n in rows)
    got = order_down_sites(table).collect()
    assert sorted((r.tech, r.rank, r.site, str(r.site_id), r.n_hours) for r in got) == want
    assert order_down_sites(table.limit(0)).count() == 0
