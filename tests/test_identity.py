"""Identity clusters against a plain union-find over the same links."""

import os
import random
import re

from ledgerline import jobs
from ledgerline.operators.components import connected_components, linked_components
from ledgerline.sources.tables import read_shop


def union_find_clusters(rows):
    parent = {}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    def union(a, b):
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)

    groups = {}
    for cid, email, name, phone in rows:
        parent.setdefault(cid, cid)
        if email is not None:
            groups.setdefault(("e", email.strip().lower()), []).append(cid)
        digits = re.sub(r"[^0-9]", "", phone) if phone is not None else ""
        if name is not None and len(digits) >= 7:
            key = re.sub(r"\s+", " ", name.strip().lower())
            groups.setdefault(("p", key, digits), []).append(cid)
    for members in groups.values():
        for m in members[1:]:
            union(members[0], m)
    clusters = {cid: find(cid) for cid in parent}
    sizes = {}
    for root in clusters.values():
        sizes[root] = sizes.get(root, 0) + 1
    return {cid: (root, sizes[root]) for cid, root in clusters.items()}


def test_clusters_match_union_find(spark, data_root):
    for scale in ("sf0.01", "odd"):
        root = os.path.join(data_root, scale)
        rows = read_shop(spark, root).customers.select("customer_id", "email", "name", "phone").collect()
        want = union_find_clusters(rows)
        got = {r.customer_id: (r.cluster_id, r.cluster_size)
               for r in jobs.customer_identity_clusters(spark, root).collect()}
        assert got == want


def test_long_shuffled_chain_is_one_component(spark):
    order = list(range(1000))
    random.Random(1).shuffle(order)
    links = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    rows = linked_components(links).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {0}


def test_components_without_groups_or_links(spark):
    nodes = spark.createDataFrame([("x",), ("y",), ("x",)], "node string")
    groups = spark.createDataFrame([], "group string, node string")
    assert sorted(map(tuple, connected_components(nodes, groups).collect())) == [("x", "x"), ("y", "y")]
