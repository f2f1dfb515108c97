"""Decode raw probe messages into typed probe rows.

The decoder follows the deployed service's JSON mapping:

* an absent payload field is 0, an explicit null stays null;
* integer fields take numbers and numeric strings, truncated toward zero
  (``12.7`` and ``"12"`` give 12); double fields take their value;
* text that follows the object, and numbers in quotes with a type suffix, in
  hexadecimal or without digits (``"12d"``, ``"0x1p3"``, ``"NaN"``), make a message
  undecodable;
* unknown fields, white space and field order are ignored, and a repeated
  field name resolves to its last value.

A message is rejected when its value is null or not a JSON object, when a
payload field holds an object, array, boolean or non-numeric text, or when one
of the nine metrics the built-in rules read is an explicit null.  Rejected
messages keep their raw value and a short reason, so they can be quarantined
instead of stopping the job.

A message that is a flat object of short plain numbers, as nearly all are, can't be
rejected and is read straight into numbers.  Any other is parsed into a ``VARIANT``, whose
casts to whole structs give what the checks need.  All of this runs inside the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from flipwatch.schema import PROBE_FIELDS, READ_METRICS
from flipwatch.session import configure

PAYLOAD_NAMES = [n for n, _ in PROBE_FIELDS]

# All payload fields three ways, each with one cast of the parsed message:
# as variants (SQL NULL when absent, a variant null when written as null),
# with their target types (null where a value does not convert) and as text.
_AS_VARIANTS = "struct<" + ", ".join(f"`{n}`: variant" for n in PAYLOAD_NAMES) + ">"
_AS_TYPES = "struct<" + ", ".join(
    f"`{n}`: {'bigint' if k == 'long' else 'double'}" for n, k in PROBE_FIELDS
) + ">"
_AS_TEXT = "struct<" + ", ".join(f"`{n}`: string" for n in PAYLOAD_NAMES) + ">"

# Per-field outcome codes.
ABSENT, NULL, NUMBER, BAD = 0, 1, 2, 3


# Text that converts to a number but is none, and a quick test for messages that may hold it.
_NOT_DECIMAL = r"[dDfF]\s*$|[xXnN]"
_MAYBE_NOT_DECIMAL = r"\"\s*[+-]?(?:0[xX]|[nN][aA][nN]|[iI][nN][fF]|[0-9.]+(?:[eE][+-]?[0-9]+)?[dDfF])"


# A flat object of plain numbers.  None has more than 15 digits, so a double holds it exactly
# enough to cut it to the right integer.
# Nothing in the pattern is tried twice, so that it takes no longer over text that doesn't fit.
_NUMBER = r"(?>-?[1-9][0-9]{0,8}\.[0-9]{1,6}|-?[1-9][0-9]{0,14}|0\.[0-9]{1,6}|0)"
_SPACE = r"[ \t\r\n]*+"
_FIELD = rf'{_SPACE}"[A-Za-z0-9_]{{1,40}}+"{_SPACE}:{_SPACE}{_NUMBER}{_SPACE}'
PLAIN = rf"\A{_SPACE}\{{{_FIELD}(?:,{_FIELD}){{0,60}}+\}}{_SPACE}\z"
_AS_DOUBLES = ", ".join(f"`{n}` double" for n in PAYLOAD_NAMES)


def sole_json(value: Column) -> Column:
    """The value parsed as one JSON document, null if other text follows it.

    The parser stops after the first document, so the value is parsed as the first of
    exactly two elements of an array.  A value with a bracket may close that array and
    bring the second element itself; then it would also be more than the last of two.
    """
    both = F.try_parse_json(F.concat(F.lit("["), value, F.lit("\n,0]")))
    alone = F.try_variant_get(both, "$[1]", "int").eqNullSafe(F.lit(0)) & F.try_variant_get(both, "$[2]", "variant").isNull()
    last = F.try_parse_json(F.concat(F.lit("[0,"), value, F.lit("\n]")))
    alone &= ~F.contains(value, F.lit("]")) | F.try_variant_get(last, "$[2]", "variant").isNull()
    return F.when(alone, F.try_variant_get(both, "$[0]", "variant"))


def _field_code(raw: Column, typed: Column, text: Column) -> Column:
    """Outcome of one payload field: absent, explicit null, usable number, or bad.

    A value that converts to the field's type is a number or a numeric
    string, unless it is a boolean (which also converts); objects, arrays and
    other text do not convert.
    """
    return (
        F.when(raw.isNull(), F.lit(ABSENT))
        .when(F.is_variant_null(raw), F.lit(NULL))
        .when(typed.isNotNull() & ~F.coalesce(text.isin("true", "false"), F.lit(False)), F.lit(NUMBER))
        .otherwise(F.lit(BAD))
    )


def classify(messages: DataFrame, carry: Sequence[str] = ()) -> DataFrame:
    """Decode each message, without de-duplication.

    Returns ``seq``, ``record_key``, the 30 payload fields, ``reason`` (null
    for accepted messages) and ``value`` (kept only for rejected ones).  The
    ``carry`` columns of the messages pass through.  The
    session is set to allow duplicated JSON keys, so the last value of a
    repeated field wins.

    Plain messages need no checks.  Of the others, three struct casts of the
    parsed value give every field's presence, typed value and text, and the
    per-field checks work on those plain columns.  A generator between the two
    steps keeps the optimizer from merging them, so each stays small enough for
    whole-stage code generation.
    """
    configure(messages.sparkSession)
    v, plain = F.col("_json"), F.col("_plain")
    told_apart = messages.withColumn("_plain", F.coalesce(F.col("value").rlike(PLAIN), F.lit(False)))
    parsed = told_apart.withColumn("_json", sole_json(F.when(~plain, F.col("value")))).select(
        "seq", "record_key", "value", *carry, "_plain", F.from_json(F.when(plain, F.col("value")), _AS_DOUBLES).alias("_n"),
        F.coalesce(F.when(~plain, F.col("value").rlike(_MAYBE_NOT_DECIMAL)), F.lit(False)).alias("_doubtful"), v.isNull().alias("_bad_json"),
        F.inline(F.array(F.struct(
            F.try_variant_get(v, "$", _AS_VARIANTS).alias("_s"),
            F.try_variant_get(v, "$", _AS_TYPES).alias("_t"),
            F.try_variant_get(v, "$", _AS_TEXT).alias("_w"),
        ))),
    )
    values, problems = [], []
    for name, kind in PROBE_FIELDS:
        target = "bigint" if kind == "long" else "double"
        typed = F.col("_t")[name]
        code = _field_code(F.col("_s")[name], typed, F.col("_w")[name])
        values.append(
            F.when(plain, F.coalesce(F.col("_n")[name], F.lit(0.0)).cast(target)).when(code == ABSENT, F.lit(0).cast(target)).when(code == NUMBER, typed)
            .otherwise(F.lit(None).cast(target)).alias(name)
        )
        problems.append(F.when(code == BAD, F.lit(f"field {name} is not a number")))
        if name in READ_METRICS:
            problems.append(F.when(code == NULL, F.lit(f"metric {name} is null")))
    # One look at all fields, and only in messages that may need it, keeps the generated code small.
    texts = F.array(*[F.col("_w")[name] for name in PAYLOAD_NAMES])
    problems.append(F.when(F.col("_doubtful") & F.exists(texts, lambda t: F.coalesce(t.rlike(_NOT_DECIMAL), F.lit(False))),
                           F.lit("a field is not a decimal number")))
    reason = (
        F.when(plain, F.lit(None).cast("string"))
        .when(F.col("value").isNull(), F.lit("null value"))
        .when(F.col("_bad_json"), F.lit("not valid JSON"))
        .when(F.col("_s").isNull(), F.lit("not a JSON object"))
        .otherwise(F.coalesce(*problems))
    )
    with_reason = parsed.select("seq", "record_key", "value", *carry, *values, reason.alias("reason"))
    return with_reason.withColumn("value", F.when(F.col("reason").isNotNull(), F.col("value")))


def classify_messages(messages: DataFrame) -> DataFrame:
    """Decoded messages, one row per ``seq`` (rows repeated in full count once).

    De-duplication is an aggregate placed after decoding: copies collapse in
    each task before the shuffle even when one ``seq`` is repeated very
    often, raw text crosses the shuffle only for rejected messages, and the
    aggregate keeps filters on ``reason`` from re-running the decoder.
    """
    return classify(messages).dropDuplicates(["seq"])


def split_decoded(classified: DataFrame, carry: Sequence[str] = ()) -> tuple[DataFrame, DataFrame]:
    """(typed rows, rejects) of a classified frame."""
    good = classified.filter(F.col("reason").isNull()).select(*carry, "seq", "record_key", *PAYLOAD_NAMES)
    bad = classified.filter(F.col("reason").isNotNull()).select(*carry, "seq", "record_key", "value", "reason")
    return good, bad


def decode_probes(messages: DataFrame) -> DataFrame:
    """Accepted messages as typed probe rows: ``seq``, ``record_key``, payload."""
    return split_decoded(classify_messages(messages))[0]


def decode_rejects(messages: DataFrame) -> DataFrame:
    """Messages that cannot be decoded: ``seq``, ``record_key``, ``value``, ``reason``."""
    return split_decoded(classify_messages(messages))[1]


def decode_probes_strict(messages: DataFrame) -> DataFrame:
    """Typed probe rows, all or none.

    If any message is undecodable, evaluating the result fails with the ``seq`` of one
    before it returns a row: the first reject, if any, is looked for in a subquery that
    Spark runs ahead of everything else.
    """
    classified = classify_messages(messages)
    problem = F.concat(F.lit("undecodable probe message at seq "), F.col("seq").cast("string"), F.lit(": "), F.col("reason"))
    first = classified.filter(F.col("reason").isNotNull()).agg(F.min(problem).alias("problem"))
    allowed = first.select(F.when(F.col("problem").isNull(), F.lit(True)).otherwise(F.raise_error(F.col("problem")).cast("boolean")))
    return split_decoded(classified)[0].filter(allowed.scalar())
