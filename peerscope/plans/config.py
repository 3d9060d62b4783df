"""Jobs over the peers' logging properties (``peer_conf_lines``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from peerscope.functions.layout import render_line
from peerscope.functions.levels import LEVELS, level_rank
from peerscope.functions.properties import (
    BARE_THRESHOLD_KEY,
    CONSOLE_THRESHOLD_KEY,
    DEFAULT_ROOT_LEVEL,
    PATTERN_KEY,
    ROOT_LOGGER_KEY,
    is_property_line,
    property_key,
    property_value,
)
from peerscope.operators.core import distinct_events
from peerscope.plans.common import DISTINCT_EVENTS_SQL, RENDER_SQL, small
from peerscope.sources import tables

# Threshold for records of peers that have no properties on file.
FALLBACK_LEVEL = "INFO"


def effective_properties(spark: SparkSession, root: str) -> DataFrame:
    """``peer_id, key, value``: the value in force for every key a peer's file sets (last line wins)."""
    conf = tables.peer_conf_lines(spark, root).where(is_property_line("text"))
    kv = conf.select("peer_id", "line_no", property_key("text").alias("key"), property_value("text").alias("value"))
    return kv.groupBy("peer_id", "key").agg(F.max_by("value", "line_no").alias("value"))


def level_setting(value: F.Column) -> F.Column:
    """First comma item, trimmed and upper-cased; the default level when it is not one of the six."""
    item = F.upper(F.trim(F.substring_index(value, ",", 1)))
    return F.when(item.isin(*LEVELS), item).otherwise(F.lit(DEFAULT_ROOT_LEVEL))


def peer_effective_config(spark: SparkSession, root: str) -> DataFrame:
    """Per peer: root level, console threshold, the level actually in force, and the layout pattern."""
    props = effective_properties(spark, root)
    wanted = props.where(F.col("key").isin(ROOT_LOGGER_KEY, CONSOLE_THRESHOLD_KEY, BARE_THRESHOLD_KEY, PATTERN_KEY))
    per_peer = wanted.groupBy("peer_id").agg(
        F.max(F.when(F.col("key") == ROOT_LOGGER_KEY, F.col("value"))).alias("_root"),
        F.max(F.when(F.col("key") == CONSOLE_THRESHOLD_KEY, F.col("value"))).alias("_thr"),
        F.max(F.when(F.col("key") == BARE_THRESHOLD_KEY, F.lit(True))).alias("_bare"),
        F.max(F.when(F.col("key") == PATTERN_KEY, F.col("value"))).alias("pattern"),
    )
    hosts = tables.peer_hosts(spark, root).select("peer_id")
    j = hosts.join(per_peer, "peer_id", "left")
    root_level = F.when(F.col("_root").isNull(), F.lit(DEFAULT_ROOT_LEVEL)).otherwise(level_setting(F.col("_root")))
    threshold = F.when(F.col("_thr").isNotNull(), level_setting(F.col("_thr")))
    out = j.select(
        "peer_id",
        root_level.alias("root_level"),
        threshold.alias("appender_threshold"),
        F.coalesce(F.col("_bare"), F.lit(False)).alias("ignored_threshold_key"),
        "pattern",
    )
    effective = F.when(
        F.col("appender_threshold").isNotNull()
        & (level_rank("appender_threshold") > level_rank("root_level")),
        F.col("appender_threshold"),
    ).otherwise(F.col("root_level"))
    return out.select(
        "peer_id", "root_level", "appender_threshold", effective.alias("effective_level"),
        "ignored_threshold_key", "pattern",
    )


def peer_console_lines(spark: SparkSession, root: str) -> DataFrame:
    """Lines each peer would print: its events at or above its own effective level, rendered."""
    levels = small(peer_effective_config(spark, root).select("peer_id", "effective_level"))
    ev = distinct_events(
        tables.log_events(spark, root),
        ["peer_id", "ts", "level", "thread", "logger", "line_no", "message"],
        F.col("level").isin(*LEVELS),
    )
    j = ev.join(levels, "peer_id", "left")
    threshold = F.coalesce(F.col("effective_level"), F.lit(FALLBACK_LEVEL))
    return j.where(level_rank("level") >= level_rank(threshold)).select(
        "peer_id", "event_id", render_line().alias("line")
    )


def conf_drift_report(spark: SparkSession, root: str) -> DataFrame:
    """Per ensemble: properties whose value differs between peers or that some peers lack."""
    hosts = tables.peer_hosts(spark, root).select("peer_id", "ensemble")
    props = effective_properties(spark, root).join(small(hosts), "peer_id")
    sizes = hosts.groupBy("ensemble").agg(F.count(F.lit(1)).alias("_n"))
    per_key = props.groupBy("ensemble", "key").agg(
        F.array_sort(F.collect_set("value")).alias("values"), F.countDistinct("peer_id").alias("_have")
    )
    return (
        per_key.join(sizes, "ensemble")
        .select("ensemble", "key", "values", (F.col("_n") - F.col("_have")).alias("n_missing"))
        .where((F.size("values") > 1) | (F.col("n_missing") > 0))
    )


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the jobs above, used by the tests.
# ---------------------------------------------------------------------------

_WS = "[ \\t\\f]"
EFFECTIVE_PROPERTIES_SQL = f"""
SELECT peer_id, k AS key, arg_max(v, line_no) AS value FROM (
  SELECT peer_id, line_no, regexp_extract(text, '^{_WS}*([^=:\\s]*)', 1) AS k,
         regexp_extract(text, '^{_WS}*[^=:\\s]*{_WS}*[=:]?{_WS}*(.*)$', 1) AS v
  FROM peer_conf_lines
  WHERE regexp_replace(text, '^{_WS}+', '') <> ''
    AND NOT starts_with(regexp_replace(text, '^{_WS}+', ''), '#')
    AND NOT starts_with(regexp_replace(text, '^{_WS}+', ''), '!')
) GROUP BY peer_id, k
"""

_LVL = (
    "CASE WHEN upper(trim(split_part({v}, ',', 1))) IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL') "
    "THEN upper(trim(split_part({v}, ',', 1))) ELSE 'DEBUG' END"
)
_RK = (
    "CASE {v} WHEN 'TRACE' THEN 1 WHEN 'DEBUG' THEN 2 WHEN 'INFO' THEN 3 WHEN 'WARN' THEN 4 "
    "WHEN 'ERROR' THEN 5 WHEN 'FATAL' THEN 6 END"
)

PEER_EFFECTIVE_CONFIG_SQL = f"""
WITH p AS (SELECT peer_id,
             max(value) FILTER (WHERE key = 'log4j.rootLogger') AS r,
             max(value) FILTER (WHERE key = 'log4j.appender.CONSOLE.Threshold') AS t,
             bool_or(key = 'log4j.appender.Threshold') AS bare,
             max(value) FILTER (WHERE key = 'log4j.appender.CONSOLE.layout.ConversionPattern') AS pattern
           FROM ({EFFECTIVE_PROPERTIES_SQL}) GROUP BY peer_id),
c AS (SELECT h.peer_id, CASE WHEN r IS NULL THEN 'DEBUG' ELSE {_LVL.format(v='r')} END AS root_level,
             CASE WHEN t IS NOT NULL THEN {_LVL.format(v='t')} END AS appender_threshold,
             coalesce(bare, false) AS ignored_threshold_key, pattern
      FROM peer_hosts h LEFT JOIN p USING (peer_id))
SELECT peer_id, root_level, appender_threshold,
       CASE WHEN appender_threshold IS NOT NULL
                 AND {_RK.format(v='appender_threshold')} > {_RK.format(v='root_level')}
            THEN appender_threshold ELSE root_level END AS effective_level,
       ignored_threshold_key, pattern
FROM c
"""

# Rank (1 to 6) of the threshold in force in each properties file of a table, told apart by some columns.
EFFECTIVE_LEVEL_RANK_SQL = f"""
SELECT {{by}}, greatest(CASE WHEN r IS NULL THEN 2 ELSE {_RK.format(v='(' + _LVL.format(v='r') + ')')} END,
                        CASE WHEN t IS NULL THEN 0 ELSE {_RK.format(v='(' + _LVL.format(v='t') + ')')} END) AS rank
FROM (
  SELECT {{by}}, arg_max(v, line_no) FILTER (WHERE k = 'log4j.rootLogger') AS r,
         arg_max(v, line_no) FILTER (WHERE k = 'log4j.appender.CONSOLE.Threshold') AS t
  FROM (SELECT {{by}}, line_no, regexp_extract(text, '^{_WS}*([^=:\\s]*)', 1) AS k,
               regexp_extract(text, '^{_WS}*[^=:\\s]*{_WS}*[=:]?{_WS}*(.*)$', 1) AS v
        FROM {{table}})
  GROUP BY {{by}}
)
"""

PEER_CONSOLE_LINES_SQL = f"""
SELECT e.peer_id, e.event_id, {RENDER_SQL} AS line
FROM ({DISTINCT_EVENTS_SQL}) e LEFT JOIN ({PEER_EFFECTIVE_CONFIG_SQL}) c USING (peer_id)
WHERE level IN ('TRACE', 'DEBUG', 'INFO', 'WARN', 'ERROR', 'FATAL')
  AND {_RK.format(v='level')} >= {_RK.format(v="coalesce(c.effective_level, 'INFO')")}
"""

CONF_DRIFT_REPORT_SQL = f"""
WITH p AS (SELECT h.ensemble, e.* FROM ({EFFECTIVE_PROPERTIES_SQL}) e JOIN peer_hosts h USING (peer_id)),
n AS (SELECT ensemble, count(*) AS n FROM peer_hosts GROUP BY ensemble)
SELECT p.ensemble, key, list_sort(list(DISTINCT value)) AS "values", any_value(n.n) - count(DISTINCT peer_id) AS n_missing
FROM p JOIN n USING (ensemble) GROUP BY p.ensemble, key
HAVING len(list(DISTINCT value)) > 1 OR any_value(n.n) - count(DISTINCT peer_id) > 0
"""
