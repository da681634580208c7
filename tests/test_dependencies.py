"""Dependency operators against plain-Python statements of the same rules."""

import datetime as dt

import pytest

from fundrecon.operators import dependencies as dep
from fundrecon.operators.graph import cycle_nodes, peel
from fundrecon.operators.ordinal import with_ordinal_within
from fundrecon.sources.tables import read_table
from tests import graph_reference as ref

RULE_SCHEMA = "id bigint, unit_nbr int, rule_id int, step_seq_id int, step_dep_id int"
NAME_SCHEMA = "id bigint, unit_nbr int, step_seq_id int, step_prog_name string"
RUN_SCHEMA = "run_id bigint, unit_nbr int, step_seq_id int, status string, started_at timestamp_ntz, ended_at timestamp_ntz"


def _ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def _rules_rows(df):
    return [(r.unit_nbr, r.step_seq_id, r.step_dep_id) for r in df.collect()]


def _runs_rows(df):
    return [(r.run_id, r.unit_nbr, r.step_seq_id, r.status) for r in df.collect()]


def _named(df):
    return {(r.unit_nbr, r.step_seq_id) for r in df.collect()}


@pytest.fixture(scope="module")
def small(spark):
    """A hand-built catalogue: two units with the same step numbers, a repeated rule,
    a self wait, a two-step cycle with a step behind it, a wait for an unknown step,
    and a step without a name."""
    rules = [
        # unit 1: 1 -> root, 2 waits 1, 3 waits 1 and 2, 4 waits 3, repeated rule for 4
        (1, 1, 1, 1, 0), (2, 1, 2, 2, 1), (3, 1, 3, 3, 1), (4, 1, 4, 3, 2), (5, 1, 5, 4, 3),
        (6, 1, 6, 4, 3),
        # unit 1: 5 waits itself; 6 and 7 wait for each other; 8 waits 7; 9 waits unknown 99
        (7, 1, 7, 5, 5), (8, 1, 8, 6, 7), (9, 1, 9, 7, 6), (10, 1, 10, 8, 7), (11, 1, 11, 9, 99),
        (12, 1, 12, 10, 9),
        # unit 2 reuses the step numbers with a plain chain
        (13, 2, 1, 1, 0), (14, 2, 2, 2, 1), (15, 2, 3, 3, 2), (16, 2, 4, 4, 3),
        # unit 2 seeded twice: same rules, new ids
        (17, 2, 1, 1, 0), (18, 2, 2, 2, 1),
    ]
    names = [(i, 1, s, f"prog_{s}") for i, s in enumerate([1, 2, 3, 4, 5, 6, 7, 8, 10], start=1)]
    names += [(100 + s, 2, s, f"unit2.step{s}") for s in [1, 2, 3, 4]]
    names += [(200, 2, 1, "Unit2.Step1 ")]
    ts = _ts
    runs = [
        (1, 1, 1, "SUCCEEDED", ts("2023-01-01 00:00:00"), ts("2023-01-01 00:01:00")),
        (2, 1, 1, "SUCCEEDED", ts("2023-01-02 00:00:00"), ts("2023-01-02 00:02:00")),
        (2, 1, 2, "FAILED", ts("2023-01-02 00:02:00"), ts("2023-01-02 00:03:00")),
        (2, 1, 2, "FAILED", ts("2023-01-02 00:02:00"), ts("2023-01-02 00:03:00")),
        (3, 2, 1, "SUCCEEDED", ts("2023-01-03 00:00:00"), ts("2023-01-03 00:00:30")),
        (3, 2, 2, "RUNNING", ts("2023-01-03 00:00:30"), None),
    ]
    return (spark.createDataFrame(rules, RULE_SCHEMA), spark.createDataFrame(names, NAME_SCHEMA),
            spark.createDataFrame(runs, RUN_SCHEMA))


def _check_all(rules, names, runs):
    r, n, u = _rules_rows(rules), _named(names), _runs_rows(runs)
    assert {tuple(x) for x in dep.step_levels(rules).collect()} == ref.step_levels(r)
    assert {tuple(x) for x in dep.invalid_dependencies(rules, names).collect()} == ref.invalid_dependencies(r, n)
    assert {tuple(x) for x in dep.transitive_prerequisites(rules).collect()} == ref.transitive_prerequisites(r)
    assert {(x[0], x[1]) for x in dep.ready_steps(rules, names, runs).collect()} == ref.ready_steps(r, u)
    assert {tuple(x) for x in dep.resume_after_stop(rules, runs).collect()} == ref.resume_after_stop(r, u)
    assert {tuple(x) for x in dep.blocked_by_failures(rules, runs).collect()} == ref.blocked_by_failures(r, u)


def test_hand_built_catalogue(small):
    _check_all(*small)


def test_hand_built_reasons(small):
    rules, names, _ = small
    got = {tuple(x) for x in dep.invalid_dependencies(rules, names).collect()}
    assert (1, 5, "cycle") in got          # self wait
    assert (1, 6, "cycle") in got and (1, 7, "cycle") in got
    assert (1, 8, "blocked") in got        # behind the cycle
    assert (1, 9, "unknown_prerequisite") in got and (1, 9, "unnamed") in got
    assert (1, 10, "blocked") in got       # behind the unknown prerequisite
    assert not any(x[0] == 2 for x in got)


def test_levels_exceed_prerequisites(small):
    rules, _, _ = small
    lv = {(x.unit_nbr, x.step_seq_id): x.level for x in dep.step_levels(rules).collect()}
    for u, s, d in _rules_rows(rules):
        if d and (u, s) in lv:
            assert lv[(u, s)] > lv[(u, d)]


def test_tables(spark, tables):
    _check_all(read_table(spark, tables, "dependency_rule"), read_table(spark, tables, "prog_name"),
               read_table(spark, tables, "step_runs"))


def test_critical_path_chain(spark):
    """A chain 1 <- 2 <- 3 and a branch 1 <- 4: the longest chain is 1, 2, 3."""
    rules = spark.createDataFrame([(1, 7, 1, 1, 0), (2, 7, 2, 2, 1), (3, 7, 3, 3, 2), (4, 7, 4, 4, 1)],
                                  RULE_SCHEMA)
    ts = _ts
    runs = spark.createDataFrame([
        (1, 7, 1, "SUCCEEDED", ts("2023-01-01 00:00:00"), ts("2023-01-01 00:00:10")),
        (1, 7, 2, "SUCCEEDED", ts("2023-01-01 00:00:10"), ts("2023-01-01 00:00:30")),
        (2, 7, 2, "SUCCEEDED", ts("2023-01-02 00:00:10"), ts("2023-01-02 00:00:50")),
        (1, 7, 4, "SUCCEEDED", ts("2023-01-01 00:00:10"), ts("2023-01-01 00:01:40")),
        (1, 7, 3, "FAILED", ts("2023-01-01 00:00:30"), ts("2023-01-01 00:00:31")),
    ], RUN_SCHEMA)
    row = dep.unit_critical_path(rules, runs).collect()
    assert len(row) == 1
    # step 2 costs (20 + 40) / 2 = 30; step 3 has no success: 0; step 4 costs 90.
    assert row[0].critical_seconds == pytest.approx(100.0)
    assert row[0].depth == 3 and row[0].steps == 4


def test_cycles_that_touch(spark):
    """Cycles behind each other, joined by a path, sharing a step or waiting for themselves, in two units."""
    waits = {1: [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 9), (9, 6), (6, 7), (7, 6), (7, 8), (8, 10)],
             2: [(1, 2), (2, 1), (2, 3), (3, 2), (4, 1), (3, 5), (5, 5), (5, 6)]}
    edges = spark.createDataFrame([(u, a, b) for u, pairs in waits.items() for a, b in pairs] * 2,
                                  "unit_nbr int, src int, dst int")
    got = sorted(map(tuple, cycle_nodes(edges).collect()))
    assert got == [(1, 1), (1, 2), (1, 3), (1, 6), (1, 7), (2, 1), (2, 2), (2, 3), (2, 5)]
    assert cycle_nodes(edges.where("src < dst")).isEmpty() and cycle_nodes(edges.limit(0)).isEmpty()


def test_rounds_broadcast_nothing(spark):
    # Made-up rules: a chain, a step that waits for it, and a cycle. No table is small enough to be broadcast here.
    edges = spark.createDataFrame([(1, step, wait) for step, wait in [(2, 1), (3, 2), (4, 1), (5, 6), (6, 5), (7, 5)]],
                                  "unit_nbr int, node int, prereq int")
    nodes = spark.createDataFrame([(1, i) for i in range(1, 8)], "unit_nbr int, node int")
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        levels = peel(nodes, edges)
        cyclic = cycle_nodes(edges.withColumnsRenamed({"node": "src", "prereq": "dst"}))
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted((r.node, r.level) for r in levels.collect()) == [(1, 1), (2, 2), (3, 3), (4, 2)]
    assert sorted(r.node for r in cyclic.collect()) == [5, 6]


def test_reasons_broadcast_nothing(small, spark):
    rules, names, _ = small
    expected = ref.invalid_dependencies(_rules_rows(rules), _named(names))
    spark.conf.set("spark.sql.maxBroadcastTableSize", "1b")
    try:
        got = dep.invalid_dependencies(rules, names).collect()
    finally:
        spark.conf.unset("spark.sql.maxBroadcastTableSize")
    assert sorted(map(tuple, got)) == sorted(expected)


def test_numbers_within_large_groups(spark):
    """One group holds most rows, so that it spans several ranges; null is a group too."""
    rows = [(None if i % 11 == 0 else 1 if i % 7 else i % 5, i * 37 % 1000, i) for i in range(3000)]
    got = with_ordinal_within(spark.createDataFrame(rows, "grp int, place int, id int"), ["grp"], ["place", "id"])
    want = []
    for group in {r[0] for r in rows}:
        want += [(*r, n) for n, r in enumerate(sorted((r for r in rows if r[0] == group), key=lambda r: r[1:]), 1)]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[2]) == sorted(want, key=lambda r: r[2])
