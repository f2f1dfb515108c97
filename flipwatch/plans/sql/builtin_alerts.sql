-- Every raise and clear of the nine built-in rules (standard pack, default
-- thresholds), stamped with the triggering sample's time.
WITH v AS (
{verdicts}
), flips AS (
    SELECT 'sla' AS rule, seq, "timestamp", v_sla AS up, record_key, monitor_id, task_id, 80.0 AS threshold,
           'SLA is below 80%!' AS raise_msg, 'SLA is now above 80%.' AS clear_msg FROM v WHERE c_sla
    UNION ALL
    SELECT 'davg', seq, "timestamp", v_davg, record_key, monitor_id, task_id, 150.0,
           'Average delay has exceeded 150.0 ms!', 'Average delay is now below 150.0 ms.' FROM v WHERE c_davg
    UNION ALL
    SELECT 'rate', seq, "timestamp", v_rate, record_key, monitor_id, task_id, 50.0,
           'Data rate is below 50.0 mbps!', 'Data rate is now over 50.0 mbps.' FROM v WHERE c_rate
    UNION ALL
    SELECT 'davg_far', seq, "timestamp", v_davg_far, record_key, monitor_id, task_id, 150.0,
           'Average delay at the far end has exceeded 150.0 ms!',
           'Average delay at the far end is now below 150.0 ms.' FROM v WHERE c_davg_far
    UNION ALL
    SELECT 'loss_far', seq, "timestamp", v_loss_far, record_key, monitor_id, task_id, 20.0,
           'Packet loss at the far end has exceeded 20%!',
           'Packet loss at the far end is now below 20%.' FROM v WHERE c_loss_far
    UNION ALL
    SELECT 'miso_far', seq, "timestamp", v_miso_far, record_key, monitor_id, task_id, 200.0,
           'The number of missordered packets at the far end is exceeding 200.',
           'The number of missordered packets at the far end is now below 200.' FROM v WHERE c_miso_far
    UNION ALL
    SELECT 'davg_near', seq, "timestamp", v_davg_near, record_key, monitor_id, task_id, 150.0,
           'Average delay at the near end has exceeded 150.0!',
           'Average delay at the near end is now below 150.0.' FROM v WHERE c_davg_near
    UNION ALL
    SELECT 'loss_near', seq, "timestamp", v_loss_near, record_key, monitor_id, task_id, 20.0,
           'Packet loss at the near end has exceeded 20%!',
           'Packet loss at the near end is now below 20%.' FROM v WHERE c_loss_near
    UNION ALL
    SELECT 'miso_near', seq, "timestamp", v_miso_near, record_key, monitor_id, task_id, 200.0,
           'The number of missordered packets at the near end is exceeding 200.',
           'The number of missordered packets at the near end is now below 200.' FROM v WHERE c_miso_near
)
SELECT rule,
       seq,
       strftime(epoch_ms("timestamp"), '%Y-%m-%dT%H:%MZ') AS ts,
       CAST(CASE WHEN up THEN 4 ELSE 1 END AS INTEGER) AS level,
       'THRESHOLD_ALERT' AS cat,
       CASE WHEN up THEN raise_msg ELSE clear_msg END AS msg,
       record_key AS stream_id,
       monitor_id,
       task_id,
       CAST(threshold AS DOUBLE) AS threshold
FROM flips
