"""Streams give the batch results, whatever the micro-batch split."""

import tempfile

from pyspark.sql import functions as F

from flipwatch.plans import jobs
from flipwatch.rules import builtin_rule, dmax_sustained_rule, standard_pack
from flipwatch.schema import ALERT_COLUMNS
from flipwatch.streaming import jobs as stream_jobs
from flipwatch.streaming import service
from flipwatch.streaming.fold import fold_series
from flipwatch.streaming.stateful import input_columns, make_fold, rule_inputs, series_keys, series_name
from tests.helpers import samples_frame, series


def test_fold_is_split_invariant(spark, sf001):
    import numpy as np

    rules = [*standard_pack(), dmax_sustained_rule()]
    samples = jobs.read_probe_samples(spark, sf001)
    inputs = [c for i, r in enumerate(rules) for c in input_columns(r, i)]
    pdf = samples.select("record_key", "task_id", "monitor_id", "seq", *inputs).toPandas().sort_values("seq")
    for _, g in pdf.groupby(["record_key", "task_id", "monitor_id"], dropna=False):
        whole, _, _ = fold_series(rules, rule_inputs(rules, g), {})
        entries, parts = {}, [[] for _ in rules]
        for idx in np.array_split(np.arange(len(g)), min(4, len(g))):
            v, _, entries = fold_series(rules, rule_inputs(rules, g.iloc[idx]), entries)
            for i in range(len(rules)):
                parts[i].extend(v[i].tolist())
        for i in range(len(rules)):
            assert list(whole[i]) == parts[i]


def test_stream_alerts_equal_batch_replay(spark, sf001):
    streamed = stream_jobs.stream_restart(spark, sf001).drop("ts")
    out = tempfile.mkdtemp(prefix="replay-")
    batch = jobs.replay_topic(spark, jobs.read_probe_messages(spark, sf001), out).drop("ts")
    assert streamed.count() > 0
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_flips_within_one_batch_and_threshold_change(spark):
    root = tempfile.mkdtemp(prefix="stream-")
    rows = series("es", [60] * 12 + [0] * 4 + [60] * 12)
    samples = samples_frame(spark, rows)
    messages = samples.select(
        "seq", "record_key",
        F.to_json(F.struct(*[c for c in samples.columns if c not in ("seq", "record_key")])).alias("value"),
        F.lit(0).alias("topic_partition"), F.current_timestamp().alias("append_ts"),
    ).orderBy(F.rand(7))
    messages.write.parquet(f"{root}/landing")
    stream = service.topic_stream(spark, f"{root}/landing", files_per_trigger=1000)
    q = service.start(service.alert_stream(stream, [builtin_rule("sla")]), f"{root}/out", f"{root}/ckpt")
    service.run(q)
    got = sorted((r["seq"], r["level"]) for r in spark.read.parquet(f"{root}/out").select(*ALERT_COLUMNS).collect())
    assert got == [(12, 4), (16, 1), (28, 4)]
    more = samples_frame(spark, series("es", [60] * 12, start_seq=100))
    more.select(
        "seq", "record_key",
        F.to_json(F.struct(*[c for c in more.columns if c not in ("seq", "record_key")])).alias("value"),
        F.lit(0).alias("topic_partition"), F.current_timestamp().alias("append_ts"),
    ).write.mode("append").parquet(f"{root}/landing")
    stream = service.topic_stream(spark, f"{root}/landing", files_per_trigger=1000)
    q = service.start(service.alert_stream(stream, [builtin_rule("sla", 70)]), f"{root}/out", f"{root}/ckpt")
    service.run(q)
    got = sorted((r["seq"], r["level"], r["threshold"]) for r in spark.read.parquet(f"{root}/out").collect())
    assert got == [(12, 4, 80.0), (16, 1, 80.0), (28, 4, 80.0), (111, 4, 70.0)]


def test_state_table_and_verdicts_equal_batch(spark, sf001):
    from flipwatch.plans import batch
    from flipwatch.sources import probes
    from tests.helpers import rowset

    decoded = probes.decode_probes(jobs.read_probe_messages(spark, sf001))
    table = stream_jobs.stream_state_table(spark, sf001).toPandas()
    state = batch.current_state(decoded).drop("changed").toPandas()
    cols = list(table.columns)
    assert len(table) > 0 and rowset(table, cols) == rowset(state, cols)
    streamed = stream_jobs.stream_verdicts(spark, sf001).toPandas()
    verdicts = batch.verdict_table(decoded).toPandas()
    cols = list(verdicts.columns)
    assert rowset(streamed, cols) == rowset(verdicts, cols)


def test_a_short_series_takes_little_python(spark):
    """Most series have few rows in a micro-batch, so the fixed work for each one decides the time."""
    import cProfile
    import pstats

    import numpy as np
    import pandas as pd

    class State:
        exists = False

        def update(self, value):
            self.get = value

    rules = [builtin_rule("sla")]
    chunk = pd.DataFrame({"places": [np.array([i, 0, 0]) for i in (3, 1, 2, 2)], "inputs": [np.array([1.0])] * 4})
    state, profile = State(), cProfile.Profile()
    profile.enable()
    assert list(make_fold(rules, ("seq",), True)(("s0", 1, None), iter([chunk]), state)) == []
    profile.disable()
    assert state.get[0] == [(0, 3)] and state.get[1][0][1] == [1.0] * 3
    assert pstats.Stats(profile).total_calls < 1000


def test_series_of_a_group_are_followed_together(spark):
    """One call gives each of many series what it would get alone, with little work for each."""
    import cProfile
    import pstats

    import numpy as np
    import pandas as pd

    class State:
        exists = False

        def update(self, value):
            self.get, self.exists = value, True

    rules, many = standard_pack(), 300
    rng = np.random.default_rng(5)
    rows = pd.DataFrame({"series": [f"s{i % many}" for i in range(60 * many)]})
    rows["places"] = [np.array([i, i % 3, 0]) for i in rng.permutation(len(rows))]
    flags = (rng.random((len(rows), len(rules))) < 0.8).astype(float)
    flags[:, 1] = np.where(rng.random(len(rows)) < 0.05, np.nan, rng.normal(150, 20, len(rows)))
    rows["inputs"] = list(flags)
    seq = rows["places"].str[0]
    batches = [rows[seq < 9000], rows[seq >= 8000]]  # some messages come twice
    fold = make_fold(rules, ("seq",), True)

    def flips(parts, state):
        return [(p[0], *f) for part in parts for out in fold((0,), iter([part]), state) for p, f in zip(out["places"], out["flags"])]

    profile = cProfile.Profile()
    profile.enable()
    together = flips(batches, State())
    profile.disable()
    alone = [f for i in range(many) for f in flips([b[b["series"] == f"s{i}"].drop(columns="series") for b in batches], State())]
    assert len(together) > many and sorted(together) == sorted(alone)
    assert pstats.Stats(profile).total_calls < 400 * many


def test_series_names_keep_their_keys(spark):
    keys = [("a:b", 1, 2), ("a", 1, None), ("a", None, 1), (None, 1, 1), ("", 1, 1), ("=", -5, 2**62 + 1), (None, None, None), ("ü\n:", 0, 0)]
    names = spark.createDataFrame(keys, "record_key string, task_id long, monitor_id long").select(series_name().alias("name")).distinct()
    assert {tuple(r) for r in names.select(*series_keys(F.col("name"))).collect()} == set(keys)
