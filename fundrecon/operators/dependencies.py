"""Job-step dependency analytics over the step catalogue and run log.

``dependency_rule`` is an edge table holding one graph per job unit: a rule
says that ``step_seq_id`` waits for ``step_dep_id`` (0 marks a root).
``prog_name`` names the steps and ``step_runs`` logs their runs. Units never
mix: every join and grouping carries ``unit_nbr``, so all units are processed
together and a unit's graph is never gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from fundrecon.operators.graph import cycle_nodes, peel, shortest_reach, shuffled
from fundrecon.session import checkpointed
from fundrecon.operators.ordinal import with_ordinal_within
from fundrecon.sources.tables import read_table

UNIT = "unit_nbr"
ROOT = 0
SUCCEEDED, FAILED, RUNNING = "SUCCEEDED", "FAILED", "RUNNING"
RULE_COLUMNS = ["unit_nbr", "rule_id", "step_seq_id", "step_dep_id"]


def distinct_rules(dependency_rule: DataFrame) -> DataFrame:
    """Rules with rows identical apart from ``id`` counted once."""
    return dependency_rule.select(*RULE_COLUMNS).distinct()


def steps_of(dependency_rule: DataFrame) -> DataFrame:
    """``unit_nbr, node``: the distinct steps of each unit's rules."""
    return dependency_rule.select(UNIT, F.col("step_seq_id").alias("node")).distinct()


def waits(dependency_rule: DataFrame) -> DataFrame:
    """``unit_nbr, node, prereq``: distinct waits, roots (0) excluded."""
    return (dependency_rule.where(F.col("step_dep_id") != ROOT)
            .select(UNIT, F.col("step_seq_id").alias("node"), F.col("step_dep_id").alias("prereq"))
            .distinct())


def step_names(prog_name: DataFrame) -> DataFrame:
    """One name per step: the smallest when a step has several."""
    return prog_name.groupBy(UNIT, "step_seq_id").agg(F.min("step_prog_name").alias("step_prog_name"))


def named_rules(dependency_rule: DataFrame, prog_name: DataFrame) -> DataFrame:
    """Every rule row with the program name of its step (null if unnamed)."""
    return (dependency_rule.join(step_names(prog_name), [UNIT, "step_seq_id"], "left")
            .select("id", *RULE_COLUMNS, "step_prog_name"))


def dependents_by_step(dependency_rule: DataFrame) -> DataFrame:
    """For every prerequisite (root marker included), the rules and steps waiting on it.

    The list is the result itself: one array per prerequisite, as long as its
    fan-in within one unit. Its sizes come from ``prerequisite_ids`` without
    building any array, for callers that only need the counts.
    """
    return (distinct_rules(dependency_rule)
            .groupBy(UNIT, "step_dep_id")
            .agg(F.array_sort(F.collect_list(F.struct("rule_id", "step_seq_id"))).alias("dependents"))
            .withColumn("n", F.size("dependents")))


def prerequisite_ids(dependency_rule: DataFrame) -> DataFrame:
    """Distinct prerequisite ids per unit, root marker included, with their rule counts."""
    return distinct_rules(dependency_rule).groupBy(UNIT, "step_dep_id").agg(
        F.count(F.lit(1)).alias("rules"))


def rule_dispatch_order(dependency_rule: DataFrame, prog_name: DataFrame) -> DataFrame:
    """The dispatch listing: rules per unit by prerequisite, then rule number, with names."""
    rules = distinct_rules(dependency_rule).join(step_names(prog_name), [UNIT, "step_seq_id"], "left")
    numbered = with_ordinal_within(rules, [UNIT], ["step_dep_id", "rule_id", "step_seq_id"], "seq")
    return numbered.select(*RULE_COLUMNS, "step_prog_name", F.col("seq").cast("int"))


def dedupe_step_catalog(dependency_rule: DataFrame, prog_name: DataFrame) -> DataFrame:
    """One rule per distinct dependency (smallest rule id) and one name per step."""
    return (dependency_rule.groupBy(UNIT, "step_seq_id", "step_dep_id")
            .agg(F.min("rule_id").alias("rule_id"))
            .join(step_names(prog_name), [UNIT, "step_seq_id"], "left")
            .select(UNIT, "step_seq_id", "step_dep_id", "rule_id", "step_prog_name"))


def step_levels(dependency_rule: DataFrame) -> DataFrame:
    """Each step's level: 1 for steps without prerequisites, else 1 + the highest prerequisite level.

    Steps in or behind a cycle, or waiting for a value that is no step, get no
    level and are left out.
    """
    levels = peel(steps_of(dependency_rule), waits(dependency_rule))
    return levels.select(UNIT, F.col("node").alias("step_seq_id"), F.col("level").cast("int"))


def _on_cycle(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``unit_nbr, node`` of the given nodes that reach themselves through edges among them."""
    inner = (edges.join(shuffled(nodes.withColumnRenamed("node", "prereq")), [UNIT, "prereq"], "left_semi")
             .join(shuffled(nodes), [UNIT, "node"], "left_semi"))
    return cycle_nodes(inner.select(UNIT, F.col("node").alias("src"), F.col("prereq").alias("dst")))


def _marked(steps: DataFrame, nodes: DataFrame, name: str) -> DataFrame:
    """``steps`` plus a column ``name``: true for those among the (distinct) ``nodes``, else null."""
    return steps.join(shuffled(nodes.select(UNIT, "node", F.lit(True).alias(name))), [UNIT, "node"], "left")


def invalid_dependencies(dependency_rule: DataFrame, prog_name: DataFrame) -> DataFrame:
    """Steps that would stop the scheduler, with the reason.

    'unnamed': no program name. For steps without a level, exactly one of
    'unknown_prerequisite' (waits directly for a value that is no step of its
    unit), 'cycle' (reaches itself through waits) or 'blocked'.

    What is known of a step is marked on its row by shuffled joins, so no list
    of steps passes through the driver.
    """
    steps = checkpointed(steps_of(dependency_rule))
    edges = checkpointed(waits(dependency_rule))
    names = prog_name.select(UNIT, F.col("step_seq_id").alias("node")).distinct()
    unknown = (edges.join(shuffled(steps.withColumnRenamed("node", "prereq")), [UNIT, "prereq"], "left_anti")
               .select(UNIT, "node").distinct())
    marked = _marked(_marked(steps, names, "named"), unknown, "waits_for_unknown")
    marked = checkpointed(_marked(marked, peel(steps, edges), "levelled"))
    # A cycle may run through a step that also waits for an unknown one.
    cyclic = _on_cycle(marked.where(F.col("levelled").isNull()).select(UNIT, "node"), edges)
    unnamed = F.when(F.col("named").isNull(), "unnamed")
    stuck = F.when(F.col("levelled").isNull(),
                   F.when(F.col("waits_for_unknown"), "unknown_prerequisite")
                   .when(F.col("on_cycle"), "cycle").otherwise("blocked"))
    return (_marked(marked, cyclic, "on_cycle")
            .select(UNIT, F.col("node").alias("step_seq_id"),
                    F.explode(F.array_compact(F.array(unnamed, stuck))).alias("reason")))


def transitive_prerequisites(dependency_rule: DataFrame) -> DataFrame:
    """Every step each step depends on directly or indirectly, with the fewest waits."""
    edges = waits(dependency_rule).select(UNIT, F.col("node").alias("src"), F.col("prereq").alias("dst"))
    starts = steps_of(dependency_rule).select(UNIT, F.col("node").alias("origin"))
    return shortest_reach(edges, starts).select(
        UNIT, F.col("origin").alias("step_seq_id"), F.col("node").alias("ancestor"),
        F.col("distance").cast("int"))


def current_runs(step_runs: DataFrame) -> DataFrame:
    """Rows of each unit's current run (its largest run id)."""
    latest = step_runs.groupBy(UNIT).agg(F.max("run_id").alias("run_id"))
    return step_runs.join(latest, [UNIT, "run_id"], "left_semi")


def finished_steps(dependency_rule: DataFrame, step_runs: DataFrame) -> DataFrame:
    """``unit_nbr, node``: steps with a SUCCEEDED row in their unit's current run."""
    done = (current_runs(step_runs).where(F.col("status") == SUCCEEDED)
            .select(UNIT, F.col("step_seq_id").alias("node")).distinct())
    return done.join(steps_of(dependency_rule), [UNIT, "node"], "left_semi")


def ready_steps(dependency_rule: DataFrame, prog_name: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Unfinished, not running steps whose prerequisites have all finished in the current run."""
    current = current_runs(step_runs)
    units = step_runs.select(UNIT).distinct()
    finished = finished_steps(dependency_rule, step_runs)
    running = current.where(F.col("status") == RUNNING).select(UNIT, F.col("step_seq_id").alias("node"))
    blocked = (waits(dependency_rule)
               .join(finished.withColumnRenamed("node", "prereq"), [UNIT, "prereq"], "left_anti")
               .select(UNIT, "node"))
    ready = (steps_of(dependency_rule).join(units, UNIT, "left_semi")
             .join(finished, [UNIT, "node"], "left_anti")
             .join(running, [UNIT, "node"], "left_anti")
             .join(blocked, [UNIT, "node"], "left_anti"))
    return (ready.withColumnRenamed("node", "step_seq_id")
            .join(step_names(prog_name), [UNIT, "step_seq_id"], "left")
            .select(UNIT, "step_seq_id", "step_prog_name"))


def resume_after_stop(dependency_rule: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Restart plan: unfinished steps of units with runs, in the waves they can run.

    Finished steps count as satisfied prerequisites; the remaining steps are
    levelled over the waits among themselves.
    """
    units = step_runs.select(UNIT).distinct()
    finished = finished_steps(dependency_rule, step_runs)
    todo = (steps_of(dependency_rule).join(units, UNIT, "left_semi")
            .join(finished, [UNIT, "node"], "left_anti"))
    open_waits = (waits(dependency_rule).join(todo, [UNIT, "node"], "left_semi")
                  .join(finished.withColumnRenamed("node", "prereq"), [UNIT, "prereq"], "left_anti"))
    waves = peel(todo, open_waits)
    return waves.select(UNIT, F.col("node").alias("step_seq_id"), F.col("level").cast("int").alias("wave"))


def blocked_by_failures(dependency_rule: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Steps that wait, directly or through others, for a step that failed in the current run."""
    current = current_runs(step_runs)
    failed = (current.where(F.col("status") == FAILED).select(UNIT, "step_seq_id").distinct()
              .join(current.where(F.col("status") == SUCCEEDED).select(UNIT, "step_seq_id"),
                    [UNIT, "step_seq_id"], "left_anti"))
    dependents = waits(dependency_rule).select(UNIT, F.col("prereq").alias("src"), F.col("node").alias("dst"))
    reach = shortest_reach(dependents, failed.select(UNIT, F.col("step_seq_id").alias("origin")))
    return reach.select(UNIT, F.col("node").alias("step_seq_id"), F.col("origin").alias("failed_step"),
                        F.col("distance").cast("int"))


def _seconds(start: str, end: str):
    return F.timestamp_diff("MICROSECOND", F.col(start), F.col(end)) / F.lit(1_000_000.0)


def step_run_durations(step_runs: DataFrame) -> DataFrame:
    """Attempts, outcomes, mean and longest duration and last status of every step."""
    runs = step_runs.distinct()
    secs = _seconds("started_at", "ended_at")

    def n(status: str):
        return F.count(F.when(F.col("status") == status, F.lit(1)))

    return (runs.groupBy(UNIT, "step_seq_id")
            .agg(F.count(F.lit(1)).alias("attempts"), n(SUCCEEDED).alias("succeeded"),
                 n(FAILED).alias("failed"), n(RUNNING).alias("running"),
                 F.avg(secs).alias("avg_seconds"), F.max(secs).alias("max_seconds"),
                 F.max(F.struct("started_at", "run_id", "status")).getField("status").alias("last_status")))


def premature_step_starts(dependency_rule: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Steps that started before a step they wait for had succeeded in the same run.

    ``dep_ended_at`` is null if the prerequisite never succeeded in that run.
    Where its success has no end time the order is unknown and nothing is said.
    """
    run = ["run_id", UNIT]
    succeeded = F.col("status") == SUCCEEDED
    steps = step_runs.groupBy(*run, "step_seq_id").agg(
        F.min("started_at").alias("started_at"), F.min(F.when(succeeded, F.col("ended_at"))).alias("dep_ended_at"),
        F.bool_or(succeeded & F.col("ended_at").isNull()).alias("_end_unknown"))
    ends = steps.select(*run, F.col("step_seq_id").alias("step_dep_id"), "dep_ended_at", "_end_unknown")
    rules = dependency_rule.where(F.col("step_dep_id") != ROOT).select(UNIT, "step_seq_id", "step_dep_id").distinct()
    early = F.col("dep_ended_at").isNull() | (F.col("dep_ended_at") > F.col("started_at"))
    return (steps.select(*run, "step_seq_id", "started_at").join(rules, [UNIT, "step_seq_id"])
            .join(ends, [*run, "step_dep_id"], "left")
            .where(early & ~F.coalesce("_end_unknown", F.lit(False)))
            .select(*run, "step_seq_id", "step_dep_id", "started_at", "dep_ended_at"))


def unit_critical_path(dependency_rule: DataFrame, step_runs: DataFrame) -> DataFrame:
    """Longest chain of mean successful step durations per fully levelled unit."""
    steps = steps_of(dependency_rule)
    cost = (step_runs.where(F.col("status") == SUCCEEDED).distinct()
            .groupBy(UNIT, F.col("step_seq_id").alias("node"))
            .agg(F.avg(_seconds("started_at", "ended_at")).alias("weight")))
    levels = peel(steps, waits(dependency_rule), weights=cost)
    per_unit = (steps.join(levels, [UNIT, "node"], "left")
                .groupBy(UNIT)
                .agg(F.count(F.lit(1)).alias("steps"), F.count("level").alias("_levelled"),
                     F.max("level").alias("depth"), F.max("finish").alias("critical_seconds")))
    return (per_unit.where(F.col("steps") == F.col("_levelled"))
            .select(UNIT, "critical_seconds", F.col("depth").cast("int"), "steps"))


# ------------------------------------------------------------ reference SQL

NAMED_RULES_SQL = """
SELECT r.id, r.unit_nbr, r.rule_id, r.step_seq_id, r.step_dep_id, n.step_prog_name
FROM dependency_rule r LEFT JOIN (SELECT unit_nbr, step_seq_id, min(step_prog_name) AS step_prog_name
                                  FROM prog_name GROUP BY ALL) n USING (unit_nbr, step_seq_id)
"""

DEPENDENTS_BY_STEP_SQL = """
SELECT unit_nbr, step_dep_id,
       list_sort(list({'rule_id': rule_id, 'step_seq_id': step_seq_id})) AS dependents, count(*)::INT AS n
FROM (SELECT DISTINCT unit_nbr, rule_id, step_seq_id, step_dep_id FROM dependency_rule)
GROUP BY unit_nbr, step_dep_id
"""

PREREQUISITE_IDS_SQL = """
SELECT unit_nbr, step_dep_id, count(*) AS rules
FROM (SELECT DISTINCT unit_nbr, rule_id, step_seq_id, step_dep_id FROM dependency_rule)
GROUP BY unit_nbr, step_dep_id
"""

RULE_DISPATCH_ORDER_SQL = """
SELECT r.unit_nbr, r.rule_id, r.step_seq_id, r.step_dep_id, n.step_prog_name,
       row_number() OVER (PARTITION BY r.unit_nbr ORDER BY r.step_dep_id, r.rule_id, r.step_seq_id)::INT AS seq
FROM (SELECT DISTINCT unit_nbr, rule_id, step_seq_id, step_dep_id FROM dependency_rule) r
LEFT JOIN (SELECT unit_nbr, step_seq_id, min(step_prog_name) AS step_prog_name FROM prog_name GROUP BY ALL) n
USING (unit_nbr, step_seq_id)
"""

DEDUPE_STEP_CATALOG_SQL = """
SELECT r.unit_nbr, r.step_seq_id, r.step_dep_id, min(r.rule_id) AS rule_id, any_value(n.step_prog_name) AS step_prog_name
FROM dependency_rule r
LEFT JOIN (SELECT unit_nbr, step_seq_id, min(step_prog_name) AS step_prog_name FROM prog_name GROUP BY ALL) n
USING (unit_nbr, step_seq_id)
GROUP BY r.unit_nbr, r.step_seq_id, r.step_dep_id
"""

STEP_RUN_DURATIONS_SQL = """
WITH r AS (SELECT DISTINCT * FROM step_runs),
d AS (SELECT *, date_diff('microsecond', started_at, ended_at) / 1e6 AS secs FROM r)
SELECT unit_nbr, step_seq_id, count(*) AS attempts,
       count(*) FILTER (WHERE status = 'SUCCEEDED') AS succeeded,
       count(*) FILTER (WHERE status = 'FAILED') AS failed,
       count(*) FILTER (WHERE status = 'RUNNING') AS running,
       avg(secs) AS avg_seconds, max(secs) AS max_seconds,
       arg_max(status, (started_at, run_id, status)) AS last_status
FROM d GROUP BY unit_nbr, step_seq_id
"""

PREMATURE_STEP_STARTS_SQL = """
WITH s AS (SELECT run_id, unit_nbr, step_seq_id, min(started_at) AS started_at FROM step_runs GROUP BY ALL),
r AS (SELECT DISTINCT unit_nbr, step_seq_id, step_dep_id FROM dependency_rule WHERE step_dep_id <> 0),
e AS (SELECT run_id, unit_nbr, step_seq_id AS step_dep_id, min(ended_at) AS dep_ended_at,
             bool_or(ended_at IS NULL) AS unknown
      FROM step_runs WHERE status = 'SUCCEEDED' GROUP BY ALL)
SELECT run_id, unit_nbr, step_seq_id, step_dep_id, started_at, dep_ended_at
FROM s JOIN r USING (unit_nbr, step_seq_id) LEFT JOIN e USING (run_id, unit_nbr, step_dep_id)
WHERE e.unknown IS NULL OR (NOT e.unknown AND dep_ended_at > started_at)
"""

READY_STEPS_SQL = """
WITH rules AS (SELECT DISTINCT unit_nbr, step_seq_id, step_dep_id FROM dependency_rule),
steps AS (SELECT DISTINCT unit_nbr, step_seq_id FROM rules),
cur AS (SELECT s.* FROM step_runs s
        JOIN (SELECT unit_nbr, max(run_id) AS run_id FROM step_runs GROUP BY unit_nbr) m USING (unit_nbr, run_id)),
fin AS (SELECT DISTINCT c.unit_nbr, c.step_seq_id FROM cur c JOIN steps USING (unit_nbr, step_seq_id)
        WHERE c.status = 'SUCCEEDED'),
names AS (SELECT unit_nbr, step_seq_id, min(step_prog_name) AS step_prog_name FROM prog_name GROUP BY ALL)
SELECT s.unit_nbr, s.step_seq_id, n.step_prog_name
FROM steps s LEFT JOIN names n USING (unit_nbr, step_seq_id)
WHERE s.unit_nbr IN (SELECT unit_nbr FROM step_runs)
  AND NOT EXISTS (SELECT 1 FROM fin f WHERE f.unit_nbr = s.unit_nbr AND f.step_seq_id = s.step_seq_id)
  AND NOT EXISTS (SELECT 1 FROM cur c WHERE c.unit_nbr = s.unit_nbr AND c.step_seq_id = s.step_seq_id
                  AND c.status = 'RUNNING')
  AND NOT EXISTS (SELECT 1 FROM rules r WHERE r.unit_nbr = s.unit_nbr AND r.step_seq_id = s.step_seq_id
                  AND r.step_dep_id <> 0
                  AND NOT EXISTS (SELECT 1 FROM fin f WHERE f.unit_nbr = r.unit_nbr AND f.step_seq_id = r.step_dep_id))
"""


# ---------------------------------------------------------------- table jobs

def _rules(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "dependency_rule")


def run_named_rules(spark: SparkSession, root: str) -> DataFrame:
    return named_rules(_rules(spark, root), read_table(spark, root, "prog_name"))


def run_dependents_by_step(spark: SparkSession, root: str) -> DataFrame:
    return dependents_by_step(_rules(spark, root))


def run_prerequisite_ids(spark: SparkSession, root: str) -> DataFrame:
    return prerequisite_ids(_rules(spark, root))


def run_rule_dispatch_order(spark: SparkSession, root: str) -> DataFrame:
    return rule_dispatch_order(_rules(spark, root), read_table(spark, root, "prog_name"))


def run_dedupe_step_catalog(spark: SparkSession, root: str) -> DataFrame:
    return dedupe_step_catalog(_rules(spark, root), read_table(spark, root, "prog_name"))


def run_step_levels(spark: SparkSession, root: str) -> DataFrame:
    return step_levels(_rules(spark, root))


def run_invalid_dependencies(spark: SparkSession, root: str) -> DataFrame:
    return invalid_dependencies(_rules(spark, root), read_table(spark, root, "prog_name"))


def run_transitive_prerequisites(spark: SparkSession, root: str) -> DataFrame:
    return transitive_prerequisites(_rules(spark, root))


def run_ready_steps(spark: SparkSession, root: str) -> DataFrame:
    return ready_steps(_rules(spark, root), read_table(spark, root, "prog_name"),
                       read_table(spark, root, "step_runs"))


def run_resume_after_stop(spark: SparkSession, root: str) -> DataFrame:
    return resume_after_stop(_rules(spark, root), read_table(spark, root, "step_runs"))


def run_blocked_by_failures(spark: SparkSession, root: str) -> DataFrame:
    return blocked_by_failures(_rules(spark, root), read_table(spark, root, "step_runs"))


def run_step_run_durations(spark: SparkSession, root: str) -> DataFrame:
    return step_run_durations(read_table(spark, root, "step_runs"))


def run_unit_critical_path(spark: SparkSession, root: str) -> DataFrame:
    return unit_critical_path(_rules(spark, root), read_table(spark, root, "step_runs"))


def run_premature_step_starts(spark: SparkSession, root: str) -> DataFrame:
    return premature_step_starts(_rules(spark, root), read_table(spark, root, "step_runs"))
