"""Series keys and open alerts on rows made up to tell them apart."""

from helpers import samples_frame

from flipwatch.plans import batch
from flipwatch.plans.logs import open_alerts_from_log
from flipwatch.schema import ALERT_SCHEMA


def test_series_key_keeps_case_spaces_and_nulls(spark):
    keys = ["s", "S", "s ", "", None]
    rows = [{"seq": i, "record_key": k, "stream_id": 99, "task_id": t, "monitor_id": m}
            for i, (k, t, m) in enumerate((k, t, m) for k in keys for t in (1, None) for m in (10, None))]
    got = batch.series_key(samples_frame(spark, rows), 80).collect()
    assert [(r.seq, r.stream_id, r.task_id, r.monitor_id, r.threshold) for r in sorted(got)] == [
        (r["seq"], r["record_key"], r["task_id"], r["monitor_id"], 80.0) for r in rows]
    assert len({(r.stream_id, r.task_id, r.monitor_id) for r in got}) == len(rows)


def test_only_a_clear_ends_an_open_alert(spark):
    def alert(seq, level, stream, text="SLA is below 80%!"):
        return ("", seq, "2026-03-02T00:00Z", level, "THRESHOLD_ALERT", text, stream, 10, 1, 80.0)

    cleared = "SLA is now above 80%."
    log = [alert(1, 4, "a"), alert(2, 2, "a"), alert(3, None, "a"), alert(1, 4, "b"), alert(2, 1, "b", cleared),
           alert(1, 4, "c"), alert(2, 1, "c", cleared), alert(3, 4, "c"), alert(4, 4, "c"), alert(1, 1, None, cleared), alert(2, 4, None)]
    got = open_alerts_from_log(spark.createDataFrame(log, ALERT_SCHEMA)).collect()
    assert sorted((r.stream_id or "", r.rule, r.raised_seq) for r in got) == [("", "sla", 2), ("a", "sla", 1), ("c", "sla", 4)]
