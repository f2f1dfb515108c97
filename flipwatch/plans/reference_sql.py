"""DuckDB statements that state what the batch jobs return.

They read the stored tables as views of the same names and serve as an
independent check of the Spark plans: the rule logic is written out by hand
here, not generated from the rule objects.
"""

from __future__ import annotations

from pathlib import Path

_SQL_DIR = Path(__file__).with_name("sql")


def _read(name: str) -> str:
    return (_SQL_DIR / name).read_text()


# Verdict and flip of each built-in rule per sample (standard pack).
BUILTIN_VERDICTS_SQL = _read("builtin_verdicts.sql")

# Built-in rules as originally coded: three rules test far-end loss.
AS_CODED_VERDICTS_SQL = (
    BUILTIN_VERDICTS_SQL
    .replace("CASE WHEN miso_far >= 200 THEN", "CASE WHEN loss_far >= 200 THEN")
    .replace("CASE WHEN loss_near >= 20 THEN", "CASE WHEN loss_far >= 20 THEN")
    .replace("CASE WHEN miso_near >= 200 THEN", "CASE WHEN loss_far >= 200 THEN")
)

# Every raise and clear of the nine built-in rules.
ALL_ALERTS_SQL = _read("builtin_alerts.sql").replace("{verdicts}", BUILTIN_VERDICTS_SQL)

ALL_ALERTS_AS_CODED_SQL = (
    _read("builtin_alerts.sql").replace("{verdicts}", AS_CODED_VERDICTS_SQL)
    .replace("'SLA is below 80%!' AS raise_msg, 'SLA is now above 80%.' AS clear_msg",
             "'SLA is above 80%!' AS raise_msg, 'SLA is now below 80%.' AS clear_msg")
)

ALL_VERDICTS_SQL = f"""
SELECT seq, record_key, task_id, monitor_id, v_sla, v_davg, v_rate, v_davg_far, v_loss_far, v_miso_far,
       v_davg_near, v_loss_near, v_miso_near
FROM ({BUILTIN_VERDICTS_SQL})
"""

RULES = ("sla", "davg", "rate", "davg_far", "loss_far", "miso_far", "davg_near", "loss_near", "miso_near")

STATE_CHANGES_SQL = "WITH v AS (" + BUILTIN_VERDICTS_SQL + ")\n" + "\nUNION ALL\n".join(
    f"SELECT '{r}' AS rule, seq, v_{r} AS exceeded, c_{r} AS changed FROM v" for r in RULES
)

ROUTE_TRANSITIONS_SQL = f"""
SELECT rule, seq, CASE WHEN exceeded THEN 'raise' ELSE 'clear' END AS route
FROM ({STATE_CHANGES_SQL}) WHERE changed
"""

SAMPLE_BREACHES_SQL = """
SELECT seq,
       100 - es AS sla_pct,
       coalesce(100 - es <= 80, false) AS b_sla,
       coalesce(davg >= 150.0 AND NOT isnan(davg), false) AS b_davg,
       coalesce(rate <= 50.0 AND NOT isnan(rate), false) AS b_rate,
       coalesce(davg_far >= 150.0 AND NOT isnan(davg_far), false) AS b_davg_far,
       coalesce(loss_far >= 20, false) AS b_loss_far,
       coalesce(miso_far >= 200, false) AS b_miso_far,
       coalesce(davg_near >= 150.0 AND NOT isnan(davg_near), false) AS b_davg_near,
       coalesce(loss_near >= 20, false) AS b_loss_near,
       coalesce(miso_near >= 200, false) AS b_miso_near
FROM probe_samples
"""

SERIES_KEY_SQL = """
SELECT seq, record_key AS stream_id, task_id, monitor_id, CAST(80.0 AS DOUBLE) AS threshold FROM probe_samples
"""

SERIES_WINDOW = "PARTITION BY record_key, task_id, monitor_id ORDER BY seq"

K_OF_N_SQL = f"""
SELECT seq, CAST(hits AS INTEGER) AS hits, hits >= 12 AS verdict FROM (
    SELECT seq, sum(CASE WHEN 100 - es <= 80 THEN 1 ELSE 0 END)
                OVER ({SERIES_WINDOW} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW) AS hits
    FROM probe_samples)
"""

MOVING_AVERAGE_SQL = f"""
SELECT seq, avg_n, coalesce(avg_n >= 150.0 AND NOT isnan(avg_n), false) AS verdict FROM (
    SELECT seq,
           CASE WHEN sum(CASE WHEN davg IS NULL THEN 1 ELSE 0 END)
                     OVER ({SERIES_WINDOW} ROWS BETWEEN 5 PRECEDING AND CURRENT ROW) > 0 THEN NULL
                ELSE (davg + coalesce(lag(davg, 1) OVER w, 0.0) + coalesce(lag(davg, 2) OVER w, 0.0)
                      + coalesce(lag(davg, 3) OVER w, 0.0) + coalesce(lag(davg, 4) OVER w, 0.0)
                      + coalesce(lag(davg, 5) OVER w, 0.0)) / 6.0
           END AS avg_n
    FROM probe_samples
    WINDOW w AS ({SERIES_WINDOW}))
"""

SLIDING_LAST_N_SQL = f"""
SELECT seq, list_reverse(list(seq) OVER ({SERIES_WINDOW} ROWS BETWEEN 14 PRECEDING AND CURRENT ROW))
       AS window_seqs
FROM probe_samples
"""

LATEST_SAMPLES_SQL = """
SELECT record_key, task_id, monitor_id, CAST(pos AS INTEGER) AS pos, seq, es, rate, davg FROM (
    SELECT *, row_number() OVER (PARTITION BY record_key, task_id, monitor_id ORDER BY seq DESC) AS pos
    FROM probe_samples)
WHERE pos <= 15
"""

CURRENT_STATE_SQL = f"""
WITH v AS ({BUILTIN_VERDICTS_SQL}),
last AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY record_key, task_id, monitor_id ORDER BY seq DESC) AS rn
        FROM v) WHERE rn = 1)
""" + "\nUNION ALL\n".join(
    f"SELECT record_key, task_id, monitor_id, '{r}' AS rule, v_{r} AS exceeded, c_{r} AS changed, "
    f"seq AS last_seq FROM last" for r in RULES
)

ALERT_COUNTS_SQL = f"""
WITH a AS ({ALL_ALERTS_SQL}),
per_series AS (
    SELECT rule, stream_id, task_id, monitor_id,
           count(*) FILTER (WHERE level = 4) AS r,
           count(*) FILTER (WHERE level = 1) AS c,
           arg_max(level, seq) AS last_level
    FROM a GROUP BY ALL),
names AS (SELECT unnest(['sla', 'davg', 'rate', 'davg_far', 'loss_far', 'miso_far', 'davg_near',
                         'loss_near', 'miso_near']) AS rule)
SELECT names.rule,
       CAST(coalesce(sum(r), 0) AS BIGINT) AS raises,
       CAST(coalesce(sum(c), 0) AS BIGINT) AS clears,
       CAST(coalesce(count(*) FILTER (WHERE last_level = 4), 0) AS BIGINT) AS open_series
FROM names LEFT JOIN per_series USING (rule)
GROUP BY names.rule
"""

ALERT_SUMMARY_BY_SERIES_SQL = f"""
SELECT stream_id, task_id, monitor_id, rule,
       CAST(count(*) FILTER (WHERE level = 4) AS BIGINT) AS raises,
       CAST(count(*) FILTER (WHERE level = 1) AS BIGINT) AS clears,
       min(seq) FILTER (WHERE level = 4) AS first_seq,
       max(seq) AS last_seq,
       arg_max(level, seq) = 4 AS open
FROM ({ALL_ALERTS_SQL}) GROUP BY ALL
"""

ALERT_EPISODES_SQL = f"""
WITH pos AS (
    SELECT seq AS pseq, row_number() OVER ({SERIES_WINDOW}) AS p,
           count(*) OVER (PARTITION BY record_key, task_id, monitor_id) AS len
    FROM probe_samples),
a AS (
    SELECT a.*, pos.p, pos.len,
           lead(a.seq) OVER (PARTITION BY rule, stream_id, task_id, monitor_id ORDER BY a.seq) AS next_seq,
           lead(pos.p) OVER (PARTITION BY rule, stream_id, task_id, monitor_id ORDER BY a.seq) AS next_p
    FROM ({ALL_ALERTS_SQL}) a JOIN pos ON a.seq = pos.pseq)
SELECT rule, seq AS raise_seq, stream_id, monitor_id, task_id, next_seq AS clear_seq,
       CAST(CASE WHEN next_seq IS NULL THEN len - p + 1 ELSE next_p - p END AS BIGINT) AS samples
FROM a WHERE level = 4
"""

ALERTS_FOR_NEW_RANGE_SQL = f"""
WITH cut AS (
    SELECT seq AS c FROM probe_samples ORDER BY seq
    LIMIT 1 OFFSET (SELECT CAST(ceil(count(*) / 2.0) AS BIGINT) - 1 FROM probe_samples))
SELECT * FROM ({ALL_ALERTS_SQL}) WHERE seq > (SELECT c FROM cut)
"""

CUSTOM_PREDICATE_SQL = f"""
WITH w AS (
    SELECT seq, record_key, task_id, monitor_id, "timestamp",
           count(*) OVER f = 5
             AND sum(CASE WHEN dmax >= 300.0 AND NOT isnan(dmax) THEN 1 ELSE 0 END) OVER f = 5 AS v
    FROM probe_samples
    WINDOW f AS ({SERIES_WINDOW} ROWS BETWEEN 4 PRECEDING AND CURRENT ROW)),
c AS (SELECT *, v <> coalesce(lag(v) OVER ({SERIES_WINDOW}), false) AS changed FROM w)
SELECT 'dmax_sustained' AS rule, seq, strftime(epoch_ms("timestamp"), '%Y-%m-%dT%H:%MZ') AS ts,
       CAST(CASE WHEN v THEN 4 ELSE 1 END AS INTEGER) AS level, 'Test' AS cat,
       'Threshold exceeded' AS msg, record_key AS stream_id, monitor_id, task_id,
       CAST(300.0 AS DOUBLE) AS threshold
FROM c WHERE changed
"""

RENDER_RULE_MESSAGES_SQL = """
WITH s AS (
    SELECT setting_id, rule,
           CASE WHEN threshold_type = 'long' THEN CAST(CAST(threshold AS BIGINT) AS VARCHAR)
                ELSE CAST(threshold AS VARCHAR) END AS t
    FROM rule_settings WHERE kind = 'builtin')
SELECT setting_id, rule,
       CASE rule
         WHEN 'sla' THEN 'SLA is below ' || t || '%!'
         WHEN 'davg' THEN 'Average delay has exceeded ' || t || ' ms!'
         WHEN 'rate' THEN 'Data rate is below ' || t || ' mbps!'
         WHEN 'davg_far' THEN 'Average delay at the far end has exceeded ' || t || ' ms!'
         WHEN 'loss_far' THEN 'Packet loss at the far end has exceeded ' || t || '%!'
         WHEN 'miso_far' THEN 'The number of missordered packets at the far end is exceeding ' || t || '.'
         WHEN 'davg_near' THEN 'Average delay at the near end has exceeded ' || t || '!'
         WHEN 'loss_near' THEN 'Packet loss at the near end has exceeded ' || t || '%!'
         WHEN 'miso_near' THEN 'The number of missordered packets at the near end is exceeding ' || t || '.'
       END AS raise_msg,
       CASE rule
         WHEN 'sla' THEN 'SLA is now above ' || t || '%.'
         WHEN 'davg' THEN 'Average delay is now below ' || t || ' ms.'
         WHEN 'rate' THEN 'Data rate is now over ' || t || ' mbps.'
         WHEN 'davg_far' THEN 'Average delay at the far end is now below ' || t || ' ms.'
         WHEN 'loss_far' THEN 'Packet loss at the far end is now below ' || t || '%.'
         WHEN 'miso_far' THEN 'The number of missordered packets at the far end is now below ' || t || '.'
         WHEN 'davg_near' THEN 'Average delay at the near end is now below ' || t || '.'
         WHEN 'loss_near' THEN 'Packet loss at the near end is now below ' || t || '%.'
         WHEN 'miso_near' THEN 'The number of missordered packets at the near end is now below ' || t || '.'
       END AS clear_msg
FROM s
"""

# Query name -> statement, for every job a statement can state.
ORACLES: dict[str, str] = {
    "all_alerts": ALL_ALERTS_SQL,
    "all_alerts_as_coded": ALL_ALERTS_AS_CODED_SQL,
    **{f"alert_{r}": f"SELECT * FROM ({ALL_ALERTS_SQL}) WHERE rule = '{r}'" for r in RULES},
    "raise_alerts": f"SELECT * FROM ({ALL_ALERTS_SQL}) WHERE level = 4",
    "clear_alerts": f"SELECT * FROM ({ALL_ALERTS_SQL}) WHERE level = 1",
    "all_verdicts": ALL_VERDICTS_SQL,
    "state_changes": STATE_CHANGES_SQL,
    "route_transitions": ROUTE_TRANSITIONS_SQL,
    "sample_breaches": SAMPLE_BREACHES_SQL,
    "series_key": SERIES_KEY_SQL,
    "k_of_n": K_OF_N_SQL,
    "moving_average": MOVING_AVERAGE_SQL,
    "sliding_last_n": SLIDING_LAST_N_SQL,
    "latest_samples": LATEST_SAMPLES_SQL,
    "current_state": CURRENT_STATE_SQL,
    "alert_counts": ALERT_COUNTS_SQL,
    "alert_summary_by_series": ALERT_SUMMARY_BY_SERIES_SQL,
    "alert_episodes": ALERT_EPISODES_SQL,
    "alerts_for_new_range": ALERTS_FOR_NEW_RANGE_SQL,
    "custom_predicate": CUSTOM_PREDICATE_SQL,
    "render_rule_messages": RENDER_RULE_MESSAGES_SQL,
}
