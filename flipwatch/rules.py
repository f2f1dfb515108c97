"""Alert rules as data.

A rule turns the last ``n`` samples of one series into a true/false verdict.
An alert is emitted only when the verdict flips: level 4 (raise) when it
becomes true, level 1 (clear) when it becomes false.  Every series starts with
a false verdict.

Three kinds of rule exist:

* :class:`KOfNRule` - at least ``k`` of the last ``n`` samples breach a
  threshold (``>=`` for ceilings, ``<=`` for floors, bounds inclusive).
* :class:`MovingAverageRule` - the last ``n`` values, added newest first and
  divided by ``n`` even while fewer exist, reach the threshold.
* :class:`WindowPredicateRule` - any user function of the window of whole
  records, newest first.

The nine built-in rules come in two packs.  ``standard`` reads each rule's own
metric and words the SLA messages the way the condition reads.  ``as_coded``
keeps the behaviour of the deployed service: the ``miso_far``, ``loss_near``
and ``miso_near`` rules test ``loss_far``, and the SLA messages are inverted.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_CATEGORY = "THRESHOLD_ALERT"
USER_CATEGORY = "Test"
USER_MESSAGE = "Threshold exceeded"

# Derived measures a rule may test besides the raw payload fields.
# ``sla_pct`` is the SLA percentage of a 100-second interval: 100 - es.
DERIVED_MEASURES: dict[str, Callable[[], Column]] = {
    "sla_pct": lambda: F.try_subtract(F.lit(100).cast("bigint"), F.col("es")),
}
DERIVED_SOURCES: dict[str, tuple[str, ...]] = {"sla_pct": ("es",)}


def measure(name: str) -> Column:
    """The column a rule tests: a payload field or a derived measure."""
    if name in DERIVED_MEASURES:
        return DERIVED_MEASURES[name]()
    return F.col(name)


def measure_sources(name: str) -> tuple[str, ...]:
    """Payload fields a measure reads."""
    return DERIVED_SOURCES.get(name, (name,))


def format_threshold(value: float, threshold_type: str) -> str:
    """Render a threshold the way alert messages show it.

    ``long`` thresholds print as plain integers (``80``); ``double`` ones as the
    shortest decimal that reads back to the same value, with at least one
    fraction digit (``150.0``, ``120.5``).
    """
    if threshold_type == "long":
        return str(int(value))
    if value != value or value in (float("inf"), float("-inf")):
        return repr(float(value))
    text = format(Decimal(repr(float(value))), "f")
    return text if "." in text else text + ".0"


@dataclass(frozen=True)
class Messages:
    """Raise and clear texts; ``{t}`` stands for the rendered threshold."""

    raise_text: str
    clear_text: str

    def render(self, threshold: float, threshold_type: str) -> tuple[str, str]:
        t = format_threshold(threshold, threshold_type)
        return self.raise_text.replace("{t}", t), self.clear_text.replace("{t}", t)


@dataclass(frozen=True)
class KOfNRule:
    """Verdict: at least ``k`` of the last ``n`` samples breach the threshold."""

    name: str
    metric: str
    comparison: str  # ">=" (ceiling) or "<=" (floor)
    threshold: float
    threshold_type: str = "double"
    n: int = 15
    k: int = 12
    category: str = DEFAULT_CATEGORY
    messages: Messages = field(default_factory=lambda: Messages(USER_MESSAGE, USER_MESSAGE))

    def __post_init__(self) -> None:
        if self.comparison not in (">=", "<="):
            raise ValueError(f"comparison must be '>=' or '<=', got {self.comparison!r}")
        if not 1 <= self.k <= self.n:
            raise ValueError(f"rule {self.name}: need 1 <= k <= n, got k={self.k}, n={self.n}")

    @property
    def window(self) -> int:
        return self.n

    @property
    def sources(self) -> tuple[str, ...]:
        return measure_sources(self.metric)

    def breach(self) -> Column:
        """Per-sample test; null and NaN never breach."""
        x = measure(self.metric)
        t = F.lit(float(self.threshold))
        hit = (x >= t) if self.comparison == ">=" else (x <= t)
        if self.metric not in DERIVED_MEASURES and _is_double(self.metric):
            hit = hit & ~F.isnan(x)
        return F.coalesce(hit, F.lit(False))

    def state_tag(self) -> str:
        return f"kofn|{self.name}|{self.metric}|{self.comparison}|{float(self.threshold)!r}|{self.n}|{self.k}"


@dataclass(frozen=True)
class MovingAverageRule:
    """Verdict: sum of the last ``n`` values (newest first) / ``n`` >= threshold.

    The divisor stays ``n`` while the series has fewer samples, so a single
    large value can raise at once.  A null or NaN in the window gives false.
    """

    name: str
    metric: str
    threshold: float
    threshold_type: str = "double"
    n: int = 6
    category: str = DEFAULT_CATEGORY
    messages: Messages = field(default_factory=lambda: Messages(USER_MESSAGE, USER_MESSAGE))

    def __post_init__(self) -> None:
        if self.n < 1:
            raise ValueError(f"rule {self.name}: n must be at least 1")

    @property
    def window(self) -> int:
        return self.n

    @property
    def sources(self) -> tuple[str, ...]:
        return measure_sources(self.metric)

    def state_tag(self) -> str:
        return f"mavg|{self.name}|{self.metric}|{float(self.threshold)!r}|{self.n}"


@dataclass(frozen=True)
class WindowPredicateRule:
    """Verdict: a user function of the window of whole records, newest first.

    ``column_predicate`` receives an ``ARRAY<STRUCT<...>>`` column of the
    declared ``columns`` (newest first, at most ``n`` elements) and returns a
    boolean column; it runs inside the JVM on tables.  A null result counts as
    false.  ``block_predicate`` tests many windows at once and serves streams:
    it receives a mapping from column name to an array of windows x ``n``
    values (newest first, NaN for null and for places before the start of the
    series) and the number of records in each window, and returns a boolean
    per window.
    """

    name: str
    n: int
    columns: tuple[str, ...]
    column_predicate: Callable[[Column], Column]
    block_predicate: Callable[..., object]
    threshold: float = 0.0
    threshold_type: str = "double"
    category: str = USER_CATEGORY
    messages: Messages = field(default_factory=lambda: Messages(USER_MESSAGE, USER_MESSAGE))

    @property
    def window(self) -> int:
        return self.n

    @property
    def sources(self) -> tuple[str, ...]:
        return tuple(self.columns)

    def state_tag(self) -> str:
        return f"pred|{self.name}|{','.join(self.columns)}|{float(self.threshold)!r}|{self.n}"


Rule = KOfNRule | MovingAverageRule | WindowPredicateRule


def _is_double(name: str) -> bool:
    from flipwatch.schema import DOUBLE_FIELDS

    return name in DOUBLE_FIELDS


def rendered_messages(rule: Rule) -> tuple[str, str]:
    return rule.messages.render(rule.threshold, rule.threshold_type)


# ---------------------------------------------------------------------------
# The nine built-in rules.
# ---------------------------------------------------------------------------

# Built-in rule names with their default thresholds and how each threshold
# prints: sla 80, davg 150.0, rate 50.0, davg_far 150.0, loss_far 20,
# miso_far 200, davg_near 150.0, loss_near 20, miso_near 200.
BUILTIN_DEFAULTS: dict[str, tuple[float, str]] = {
    "sla": (80.0, "long"),
    "davg": (150.0, "double"),
    "rate": (50.0, "double"),
    "davg_far": (150.0, "double"),
    "loss_far": (20.0, "long"),
    "miso_far": (200.0, "long"),
    "davg_near": (150.0, "double"),
    "loss_near": (20.0, "long"),
    "miso_near": (200.0, "long"),
}
BUILTIN_NAMES: tuple[str, ...] = tuple(BUILTIN_DEFAULTS)

# Raise (level 4) and clear (level 1) texts of the built-in rules, exactly as
# the service emits them, spelling included; {t} is the threshold.
BUILTIN_MESSAGES: dict[str, Messages] = {
    "sla": Messages("SLA is below {t}%!", "SLA is now above {t}%."),
    "davg": Messages("Average delay has exceeded {t} ms!", "Average delay is now below {t} ms."),
    "rate": Messages("Data rate is below {t} mbps!", "Data rate is now over {t} mbps."),
    "davg_far": Messages(
        "Average delay at the far end has exceeded {t} ms!",
        "Average delay at the far end is now below {t} ms.",
    ),
    "loss_far": Messages(
        "Packet loss at the far end has exceeded {t}%!",
        "Packet loss at the far end is now below {t}%.",
    ),
    "miso_far": Messages(
        "The number of missordered packets at the far end is exceeding {t}.",
        "The number of missordered packets at the far end is now below {t}.",
    ),
    "davg_near": Messages(
        "Average delay at the near end has exceeded {t}!",
        "Average delay at the near end is now below {t}.",
    ),
    "loss_near": Messages(
        "Packet loss at the near end has exceeded {t}%!",
        "Packet loss at the near end is now below {t}%.",
    ),
    "miso_near": Messages(
        "The number of missordered packets at the near end is exceeding {t}.",
        "The number of missordered packets at the near end is now below {t}.",
    ),
}

# The deployed service words the SLA alert the other way round.
AS_CODED_SLA_MESSAGES = Messages("SLA is above {t}%!", "SLA is now below {t}%.")

# (tested measure, comparison) of each built-in rule in the standard pack.
BUILTIN_TESTS: dict[str, tuple[str, str]] = {
    "sla": ("sla_pct", "<="),
    "rate": ("rate", "<="),
    "davg_far": ("davg_far", ">="),
    "loss_far": ("loss_far", ">="),
    "miso_far": ("miso_far", ">="),
    "davg_near": ("davg_near", ">="),
    "loss_near": ("loss_near", ">="),
    "miso_near": ("miso_near", ">="),
}
# Rules that, in the deployed service, test far-end loss instead of their own metric.
AS_CODED_LOSS_FAR_RULES: frozenset[str] = frozenset({"miso_far", "loss_near", "miso_near"})


def builtin_rule(name: str, threshold: float | None = None, threshold_type: str | None = None,
                 *, as_coded: bool = False) -> Rule:
    """One built-in rule, optionally with an overridden threshold."""
    if name not in BUILTIN_DEFAULTS:
        raise KeyError(f"unknown built-in rule {name!r}")
    default_t, default_type = BUILTIN_DEFAULTS[name]
    t = float(default_t if threshold is None else threshold)
    t_type = threshold_type or default_type
    messages = BUILTIN_MESSAGES[name]
    if as_coded and name == "sla":
        messages = AS_CODED_SLA_MESSAGES
    if name == "davg":
        return MovingAverageRule(name, "davg", t, t_type, n=6, messages=messages)
    metric, comparison = BUILTIN_TESTS[name]
    if as_coded and name in AS_CODED_LOSS_FAR_RULES:
        metric = "loss_far"
    return KOfNRule(name, metric, comparison, t, t_type, n=15, k=12, messages=messages)


def builtin_pack(overrides: Mapping[str, float | tuple[float, str]] | None = None, *,
                 as_coded: bool = False, only: tuple[str, ...] | None = None) -> list[Rule]:
    """The nine built-in rules (or ``only`` some), with optional overrides.

    ``overrides`` maps a rule name to a threshold or ``(threshold, type)``.
    """
    overrides = dict(overrides or {})
    unknown = set(overrides) - set(BUILTIN_NAMES)
    if unknown:
        raise KeyError(f"unknown built-in rules: {sorted(unknown)}")
    rules = []
    for name in only or BUILTIN_NAMES:
        value = overrides.get(name)
        if isinstance(value, tuple):
            rules.append(builtin_rule(name, value[0], value[1], as_coded=as_coded))
        else:
            rules.append(builtin_rule(name, value, as_coded=as_coded))
    return rules


def standard_pack(**overrides: float) -> list[Rule]:
    return builtin_pack(overrides)


def as_coded_pack(**overrides: float) -> list[Rule]:
    return builtin_pack(overrides, as_coded=True)


def custom_kofn_rule(name: str, metric: str, comparison: str, threshold: float,
                     threshold_type: str = "double", points: int | None = None, min_hits: int | None = None,
                     category: str | None = None, raise_msg: str | None = None,
                     clear_msg: str | None = None) -> KOfNRule:
    """A user-defined k-of-n rule with the defaults of the rule builder.

    Window 15, category ``Test`` and ``Threshold exceeded`` for both messages
    unless given; ``min_hits`` defaults to the window length.
    """
    n = int(points) if points is not None else 15
    k = int(min_hits) if min_hits is not None else n
    return KOfNRule(
        name=name, metric=metric, comparison=comparison, threshold=float(threshold),
        threshold_type=threshold_type, n=n, k=k,
        category=category if category is not None else USER_CATEGORY,
        messages=Messages(
            raise_msg if raise_msg is not None else USER_MESSAGE,
            clear_msg if clear_msg is not None else USER_MESSAGE,
        ),
    )


def dmax_sustained_rule(n: int = 5, threshold: float = 300.0) -> WindowPredicateRule:
    """Example window predicate: the window is full and every dmax >= threshold."""

    def in_jvm(window: Column) -> Column:
        each = F.forall(window, lambda r: (r["dmax"] >= F.lit(threshold)) & ~F.isnan(r["dmax"]))
        return (F.size(window) == F.lit(n)) & F.coalesce(each, F.lit(False))

    def in_blocks(windows, sizes):
        return (sizes == n) & (windows["dmax"] >= threshold).all(axis=1)

    return WindowPredicateRule(
        name="dmax_sustained", n=n, columns=("dmax",), column_predicate=in_jvm,
        block_predicate=in_blocks, threshold=threshold, threshold_type="double",
    )
