"""Plain-Python versions of graph and profile results, for small test inputs."""

from __future__ import annotations

from collections import Counter, defaultdict


class UnionFind:
    def __init__(self):
        self.parent = {}

    def add(self, x):
        self.parent.setdefault(x, x)

    def find(self, x):
        self.add(x)
        root = x
        while self.parent[root] != root:
            root = self.parent[root]
        while self.parent[x] != root:
            self.parent[x], x = root, self.parent[x]
        return root

    def union(self, a, b):
        ra, rb = self.find(a), self.find(b)
        if ra != rb:
            if rb < ra:
                ra, rb = rb, ra
            self.parent[rb] = ra

    def labels(self):
        return {x: self.find(x) for x in list(self.parent)}


def components(vertices, edges):
    uf = UnionFind()
    for v in vertices:
        if v is not None:
            uf.add(v)
    for a, b in edges:
        if a is not None and b is not None:
            uf.union(a, b)
    return uf.labels()


def user_tag_weights(rows_ids, rows_tags):
    """rows_ids: {row: [ids]}; rows_tags: [(row, tag)] -> ({id: user}, Counter((user, tag)))."""
    uf = UnionFind()
    for ids in rows_ids.values():
        for i in ids:
            uf.union(ids[0], i)
    labels = uf.labels()
    weights = Counter()
    for row, tag in rows_tags:
        ids = rows_ids.get(row)
        if ids:
            weights[(labels[ids[0]], tag)] += 1
    return labels, weights


def group_ids(labels):
    users = defaultdict(list)
    for i, u in labels.items():
        users[u].append(i)
    return {u: sorted(ids) for u, ids in users.items()}
