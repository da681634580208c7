"""Plain-Python statements of the dependency rules, used to check the Spark operators."""

from __future__ import annotations

from collections import defaultdict, deque


def graphs(rules):
    """rules: iterable of (unit, step, dep) -> {unit: {step: set(prereqs)}}."""
    g = defaultdict(lambda: defaultdict(set))
    for unit, step, dep in rules:
        g[unit][step]
        if dep != 0:
            g[unit][step].add(dep)
    return g


def levels(adj, finished=frozenset()):
    """Level of every step whose prerequisites resolve; finished steps count as resolved at 0."""
    lvl = {}
    changed = True
    while changed:
        changed = False
        for s, ps in adj.items():
            if s in lvl:
                continue
            open_ps = [p for p in ps if p not in finished]
            if all(p in lvl for p in open_ps):
                lvl[s] = 1 + max((lvl[p] for p in open_ps), default=0)
                changed = True
    return lvl


def bfs(adj, start):
    """Fewest steps from ``start`` to every node reachable in one or more steps."""
    dist = {}
    q = deque([(start, 0)])
    seen_frontier = {start}
    while q:
        node, d = q.popleft()
        for nxt in adj.get(node, ()):
            if nxt not in dist:
                dist[nxt] = d + 1
                if nxt not in seen_frontier:
                    seen_frontier.add(nxt)
                    q.append((nxt, d + 1))
    return dist


def step_levels(rules):
    out = set()
    for unit, adj in graphs(rules).items():
        for s, l in levels(adj).items():
            out.add((unit, s, l))
    return out


def invalid_dependencies(rules, named):
    out = set()
    for unit, adj in graphs(rules).items():
        lvl = levels(adj)
        for s, ps in adj.items():
            if (unit, s) not in named:
                out.add((unit, s, "unnamed"))
            if s in lvl:
                continue
            if any(p not in adj for p in ps):
                out.add((unit, s, "unknown_prerequisite"))
            elif s in bfs(adj, s):
                out.add((unit, s, "cycle"))
            else:
                out.add((unit, s, "blocked"))
    return out


def transitive_prerequisites(rules):
    out = set()
    for unit, adj in graphs(rules).items():
        for s in adj:
            for a, d in bfs(adj, s).items():
                out.add((unit, s, a, d))
    return out


def current_run(runs):
    """runs: (run_id, unit, step, status) -> {unit: list of rows of its largest run}."""
    latest = {}
    for run_id, unit, _, _ in runs:
        latest[unit] = max(latest.get(unit, run_id), run_id)
    cur = defaultdict(list)
    for row in runs:
        if row[0] == latest[row[1]]:
            cur[row[1]].append(row)
    return cur


def finished(adj, rows):
    return {r[2] for r in rows if r[3] == "SUCCEEDED" and r[2] in adj}


def ready_steps(rules, runs):
    out = set()
    g = graphs(rules)
    for unit, rows in current_run(runs).items():
        adj = g.get(unit, {})
        done = finished(adj, rows)
        running = {r[2] for r in rows if r[3] == "RUNNING"}
        for s, ps in adj.items():
            if s not in done and s not in running and all(p in done for p in ps):
                out.add((unit, s))
    return out


def resume_after_stop(rules, runs):
    out = set()
    g = graphs(rules)
    for unit, rows in current_run(runs).items():
        adj = g.get(unit, {})
        done = finished(adj, rows)
        todo = {s: ps for s, ps in adj.items() if s not in done}
        for s, l in levels(todo, frozenset(done)).items():
            out.add((unit, s, l))
    return out


def blocked_by_failures(rules, runs):
    out = set()
    g = graphs(rules)
    for unit, rows in current_run(runs).items():
        adj = g.get(unit, {})
        ok = {r[2] for r in rows if r[3] == "SUCCEEDED"}
        failed = {r[2] for r in rows if r[3] == "FAILED"} - ok
        for s in adj:
            for a, d in bfs(adj, s).items():
                if a in failed:
                    out.add((unit, s, a, d))
    return out
