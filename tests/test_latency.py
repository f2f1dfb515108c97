"""Delay of raises between payload and topic."""

from flipwatch.plans import jobs


def test_each_raise_has_its_message_times(spark, sf001):
    got = jobs.alert_latency(spark, sf001).toPandas()
    raises = jobs.probe_alerting_batch(spark, sf001).where("level = 4").select("rule", "seq").collect()
    assert sorted(zip(got["rule"], got["seq"])) == sorted(map(tuple, raises))
    times = {r.seq: r.ms for r in spark.read.parquet(f"{sf001}/probe_messages.parquet").selectExpr("seq", "unix_millis(append_ts) AS ms").collect()}
    for r in got[got["delay_ms"].notna()].itertuples():
        assert r.delay_ms == times[r.seq] - r.sample_ms
