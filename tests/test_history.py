"""Reports over the probe history against plain loops."""

import math
import os
from collections import defaultdict

import pytest
from helpers import samples_frame
from pyspark.sql import functions as F

from flipwatch.operators.layout import SkewPolicy
from flipwatch.operators.totals import with_running_totals
from flipwatch.plans import batch, history, jobs
from flipwatch.rules import BUILTIN_NAMES, BUILTIN_TESTS, MovingAverageRule, builtin_rule
from flipwatch.sources import tables

CUT = SkewPolicy(max_series_rows=40, block_rows=32)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def samples(spark, data_root, request):
    return tables.read_probe_samples(spark, os.path.join(data_root, request.param))


def by_series(rows):
    out = defaultdict(list)
    for r in sorted(rows, key=lambda r: r.seq):
        out[r.record_key, r.monitor_id, r.task_id].append(r)
    return out


def violated(rule, rows, i, t):
    """Whether the window that ends at sample ``i`` violates a rule at threshold ``t``."""
    if isinstance(rule, MovingAverageRule):
        total, window = 0.0, rows[max(0, i - rule.n + 1):i + 1]
        for r in reversed(window):
            if r[rule.metric] is None:
                return False
            total += r[rule.metric]
        return total / rule.n >= t
    hits = 0
    for r in rows[max(0, i - rule.n + 1):i + 1]:
        x = (None if r.es is None else 100 - r.es) if rule.metric == "sla_pct" else r[rule.metric]
        hits += x is not None and (x >= t if rule.comparison == ">=" else x <= t)
    return hits >= rule.k


def counts_at(rule, series, t):
    raises = clears = hit = 0
    for rows in series.values():
        on, before = False, raises
        for i in range(len(rows)):
            now = violated(rule, rows, i, t)
            raises, clears, on = raises + (now and not on), clears + (on and not now), now
        hit += raises > before
    return raises, clears, hit


def test_threshold_sweep_gives_the_counts_of_every_threshold(samples):
    series, got = by_series(samples.collect()), defaultdict(dict)
    for r in history.threshold_sweep(samples, skew=CUT).collect():
        assert r.threshold not in got[r.rule]
        got[r.rule][r.threshold] = (r.raises, r.clears, r.series_hit)
    for name in BUILTIN_NAMES:
        rule, found = builtin_rule(name), got[name]
        lower = name in BUILTIN_TESTS and BUILTIN_TESTS[name][1] == "<="
        places = sorted(found, reverse=not lower)  # strictest first
        for t in places[::max(1, len(places) // 25)]:
            assert found[t] == counts_at(rule, series, t), (name, t)
            # Any stricter threshold gives other verdicts, so each listed one is the strictest for some window.
            closer = math.nextafter(t, -math.inf if lower else math.inf)
            assert any(violated(rule, rows, i, t) and not violated(rule, rows, i, closer) for rows in series.values() for i in range(len(rows)))
        if places:
            assert not counts_at(rule, series, math.nextafter(places[0], -math.inf if lower else math.inf))[0]


def test_default_thresholds_give_the_alert_counts(spark, sf001):
    sweep = defaultdict(dict)
    for r in jobs.threshold_sweep(spark, sf001).collect():
        sweep[r.rule][r.threshold] = (r.raises, r.clears)
    for r in jobs.alert_counts(spark, sf001).collect():
        rule = builtin_rule(r.rule)
        lower = not isinstance(rule, MovingAverageRule) and rule.comparison == "<="
        stricter = [t for t in sweep[r.rule] if (t <= rule.threshold if lower else t >= rule.threshold)]
        nearest = (max if lower else min)(stricter, default=None)
        assert (r.raises, r.clears) == sweep[r.rule].get(nearest, (0, 0)), r.rule


def plain_shared_faults(samples, m):
    places = {r.seq: r for r in samples.collect()}
    faults = defaultdict(list)
    for series, rows in by_series(batch.verdict_table(samples).collect()).items():
        for name in BUILTIN_NAMES:
            run = None
            for r in rows:
                at = places[r.seq].reflector_id if r[f"v_{name}"] else None
                if run and run[0] == at:
                    run[2] = r.seq
                elif at is not None:
                    run = [at, r.seq, r.seq]
                    faults[name, at].append((series, run))
                else:
                    run = None
    out = set()
    for (name, at), found in faults.items():
        edges = sorted({x for _, (_, a, b) in found for x in (a, b)})
        start = None
        for i, x in enumerate(edges):
            # Between two edges nothing starts or ends, so edges and the gaps after them tell all.
            active = sum(a <= x <= b for _, (_, a, b) in found)
            after = sum(a <= x and b > x for _, (_, a, b) in found)
            if active >= m and start is None:
                start = x
            if start is not None and after < m:
                out |= {(at, name, start, x, *s) for s, (_, a, b) in found if a <= x and b >= start}
                start = None
    return out


@pytest.mark.parametrize("m, skew", [(2, {}), (3, {"skew": CUT})])
def test_shared_faults_match_a_sweep_over_all_faults(spark, sf001, m, skew):
    samples = tables.read_probe_samples(spark, sf001)
    got = [tuple(r) for r in history.shared_faults(samples, m, **skew).collect()]
    assert len(set(got)) == len(got) and set(got) == plain_shared_faults(samples, m)
    assert got


def test_faults_at_one_place_and_in_one_sample_are_shared(spark):
    def bad(series, seqs, reflector=7):
        return [{"record_key": series, "seq": s, "davg": 9000.0, "reflector_id": reflector} for s in seqs]

    good = [{"record_key": "a", "seq": 40 + i, "reflector_id": 7} for i in range(8)]
    rows = bad("a", [1, 5, 9]) + bad("b", [6]) + bad(None, [8, 20]) + bad("c", [7], None) + bad("d", [3], 8) + good
    got = history.shared_faults(samples_frame(spark, rows)).where("rule = 'davg'").collect()
    assert sorted((r.start_seq, r.end_seq, r.stream_id or "") for r in got) == [(6, 6, "a"), (6, 6, "b"), (8, 20, ""), (8, 20, "a")]


@pytest.mark.parametrize("names, w", [(("davg", "loss_far", "sla"), 100), (("davg", "davg"), 60), (("rate",), 0), (("sla", "davg"), 10)])
def test_alert_sequences_follow_raises_in_order(spark, sf001, names, w):
    samples = tables.read_probe_samples(spark, sf001)
    position = {r.seq: i for rows in by_series(samples.collect()).values() for i, r in enumerate(rows)}
    raises = defaultdict(lambda: defaultdict(list))
    for r in batch.alert_table(samples).where("level = 4").orderBy("seq").collect():
        raises[r.stream_id, r.monitor_id, r.task_id][r.rule].append(r.seq)
    want = []
    for series, own in raises.items():
        for start in own[names[0]]:
            seqs = [start]
            for name in names[1:]:
                seqs.append(next((s for s in own[name] if seqs[-1] is not None and s > seqs[-1]), None))
            if seqs[-1] is not None and position[seqs[-1]] - position[start] <= w:
                want.append((start, *series, seqs, position[seqs[-1]] - position[start]))
    got = history.alert_sequences(samples, names, w)
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(want, key=repr)
    assert want or len(names) != 1


@pytest.mark.parametrize("days", [1, 3])
def test_window_quantiles_are_near_in_rank(samples, days):
    values = defaultdict(lambda: defaultdict(list))
    for r in samples.collect():
        if r.timestamp is not None:
            values[r.record_key, r.monitor_id, r.task_id][r.timestamp // 86_400_000].append(r.davg)
    got = history.long_window_quantiles(samples, days).withColumn("n", F.unix_date("day")).collect()
    assert len(got) == sum(map(len, values.values()))
    for r in got:
        own = values[r.stream_id, r.monitor_id, r.task_id]
        known = [x for d in range(r.n - days + 1, r.n + 1) for x in own.get(d, []) if x is not None and not math.isnan(x)]
        assert r.samples == len(known) and r.n in own
        for q, x in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            if not known:
                assert x is None
            else:
                assert x in known and sum(k < x for k in known) <= (q + 0.01) * len(known) and sum(k <= x for k in known) >= (q - 0.01) * len(known)


def test_running_totals_cross_ranges(spark):
    rows = spark.range(1000).select((F.col("id") % 2).alias("g"), "id", F.lit(1).alias("one"))
    got = with_running_totals(rows, ["g"], ["id"], {"n": F.col("one"), "total": F.col("id")})
    for r in got.collect():
        assert r.n == r.id // 2 + 1 and r.total == sum(range(r.g, r.id + 1, 2))
