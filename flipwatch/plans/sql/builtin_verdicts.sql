-- Per probe sample: the verdict and the flip of each of the nine built-in
-- rules (standard pack, default thresholds).  Series are
-- (record_key, task_id, monitor_id) with nulls as values, ordered by seq.
WITH breaches AS (
    SELECT seq, record_key, task_id, monitor_id, "timestamp", davg,
           CASE WHEN 100 - es <= 80 THEN 1 ELSE 0 END AS b_sla,
           CASE WHEN rate <= 50.0 AND NOT isnan(rate) THEN 1 ELSE 0 END AS b_rate,
           CASE WHEN davg_far >= 150.0 AND NOT isnan(davg_far) THEN 1 ELSE 0 END AS b_davg_far,
           CASE WHEN loss_far >= 20 THEN 1 ELSE 0 END AS b_loss_far,
           CASE WHEN miso_far >= 200 THEN 1 ELSE 0 END AS b_miso_far,
           CASE WHEN davg_near >= 150.0 AND NOT isnan(davg_near) THEN 1 ELSE 0 END AS b_davg_near,
           CASE WHEN loss_near >= 20 THEN 1 ELSE 0 END AS b_loss_near,
           CASE WHEN miso_near >= 200 THEN 1 ELSE 0 END AS b_miso_near,
           CASE WHEN davg IS NULL THEN 1 ELSE 0 END AS davg_null
    FROM probe_samples
), windows AS (
    SELECT seq, record_key, task_id, monitor_id, "timestamp",
           sum(b_sla) OVER w15 >= 12 AS v_sla,
           CASE WHEN sum(davg_null) OVER w6 > 0 THEN NULL
                ELSE (davg + coalesce(lag(davg, 1) OVER w, 0.0) + coalesce(lag(davg, 2) OVER w, 0.0)
                      + coalesce(lag(davg, 3) OVER w, 0.0) + coalesce(lag(davg, 4) OVER w, 0.0)
                      + coalesce(lag(davg, 5) OVER w, 0.0)) / 6.0
           END AS avg_davg,
           sum(b_rate) OVER w15 >= 12 AS v_rate,
           sum(b_davg_far) OVER w15 >= 12 AS v_davg_far,
           sum(b_loss_far) OVER w15 >= 12 AS v_loss_far,
           sum(b_miso_far) OVER w15 >= 12 AS v_miso_far,
           sum(b_davg_near) OVER w15 >= 12 AS v_davg_near,
           sum(b_loss_near) OVER w15 >= 12 AS v_loss_near,
           sum(b_miso_near) OVER w15 >= 12 AS v_miso_near
    FROM breaches
    WINDOW w AS (PARTITION BY record_key, task_id, monitor_id ORDER BY seq),
           w15 AS (PARTITION BY record_key, task_id, monitor_id ORDER BY seq
                   ROWS BETWEEN 14 PRECEDING AND CURRENT ROW),
           w6 AS (PARTITION BY record_key, task_id, monitor_id ORDER BY seq
                  ROWS BETWEEN 5 PRECEDING AND CURRENT ROW)
), verdicts AS (
    SELECT seq, record_key, task_id, monitor_id, "timestamp",
           v_sla,
           coalesce(avg_davg >= 150.0 AND NOT isnan(avg_davg), false) AS v_davg,
           v_rate, v_davg_far, v_loss_far, v_miso_far, v_davg_near, v_loss_near, v_miso_near
    FROM windows
)
SELECT *,
       v_sla <> coalesce(lag(v_sla) OVER w, false) AS c_sla,
       v_davg <> coalesce(lag(v_davg) OVER w, false) AS c_davg,
       v_rate <> coalesce(lag(v_rate) OVER w, false) AS c_rate,
       v_davg_far <> coalesce(lag(v_davg_far) OVER w, false) AS c_davg_far,
       v_loss_far <> coalesce(lag(v_loss_far) OVER w, false) AS c_loss_far,
       v_miso_far <> coalesce(lag(v_miso_far) OVER w, false) AS c_miso_far,
       v_davg_near <> coalesce(lag(v_davg_near) OVER w, false) AS c_davg_near,
       v_loss_near <> coalesce(lag(v_loss_near) OVER w, false) AS c_loss_near,
       v_miso_near <> coalesce(lag(v_miso_near) OVER w, false) AS c_miso_near
FROM verdicts
WINDOW w AS (PARTITION BY record_key, task_id, monitor_id ORDER BY seq)
