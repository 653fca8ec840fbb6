"""Brute-force graph algorithms in plain Python, the yardstick for the Spark versions."""

from __future__ import annotations

from collections import defaultdict, deque


def adjacency(pairs):
    adj = defaultdict(dict)
    for a, b, w in pairs:
        adj[a][b] = w
        adj[b][a] = w
    return adj


def components(adj):
    seen, out = {}, {}
    for start in sorted(adj):
        if start in seen:
            continue
        comp, queue = [], deque([start])
        seen[start] = True
        while queue:
            u = queue.popleft()
            comp.append(u)
            for v in adj[u]:
                if v not in seen:
                    seen[v] = True
                    queue.append(v)
        name = min(comp)
        for u in comp:
            out[u] = (name, len(comp))
    return out


def hops(adj, source):
    if source not in adj:
        return {}
    dist = {source: 0}
    queue = deque([source])
    while queue:
        u = queue.popleft()
        for v in adj[u]:
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def pagerank(adj, d=0.85, rounds=500):
    nodes = sorted(adj)
    n = len(nodes)
    strength = {u: sum(adj[u].values()) for u in nodes}
    pr = {u: 1.0 / n for u in nodes}
    for _ in range(rounds):
        pr = {
            u: (1 - d) / n + d * sum(pr[v] * w / strength[v] for v, w in adj[u].items())
            for u in nodes
        }
    total = sum(pr.values())
    return {u: s / total for u, s in pr.items()}


def triangles(adj):
    out = {u: 0 for u in adj}
    for u in adj:
        for v in adj[u]:
            if v <= u:
                continue
            for w in adj[u]:
                if w <= v:
                    continue
                if w in adj[v]:
                    out[u] += 1
                    out[v] += 1
                    out[w] += 1
    return out


def cores(adj):
    degree = {u: len(adj[u]) for u in adj}
    core, removed, k = {}, set(), 0
    while len(removed) < len(adj):
        u = min((x for x in adj if x not in removed), key=lambda x: degree[x])
        k = max(k, degree[u])
        core[u] = k
        removed.add(u)
        for v in adj[u]:
            if v not in removed:
                degree[v] -= 1
    return core
