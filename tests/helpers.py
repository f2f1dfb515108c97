import math

import pandas as pd

from flipwatch.schema import SAMPLE_SCHEMA


def norm(v):
    if v is None:
        return None
    if hasattr(v, "tolist"):
        v = v.tolist()
        if isinstance(v, list):
            return tuple(v)
        return norm(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    if isinstance(v, (list, tuple)):
        return tuple(v)
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    return v


def rowset(pdf, cols):
    return sorted((tuple(norm(x) for x in rec) for rec in pdf[cols].itertuples(index=False)), key=repr)


def samples_frame(spark, rows):
    """Probe samples from dicts; unlisted payload fields are 0, rate 100."""
    names = [f.name for f in SAMPLE_SCHEMA.fields]
    full = []
    for r in rows:
        base = {n: 0 for n in names}
        base.update({"rate": 100.0, "record_key": "s0", "task_id": 1, "monitor_id": 10})
        base.update(r)
        full.append(tuple(float(base[n]) if f.dataType.typeName() == "double" and base[n] is not None
                          else base[n] for n, f in zip(names, SAMPLE_SCHEMA.fields)))
    return spark.createDataFrame(full, SAMPLE_SCHEMA)


def series(metric, values, start_seq=1, **fixed):
    """One sample per value of ``metric``, in seq order."""
    return [{"seq": start_seq + i, metric: v, **fixed} for i, v in enumerate(values)]
