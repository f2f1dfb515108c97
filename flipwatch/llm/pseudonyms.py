"""Format-preserving pseudonyms for personal numbers, dates and addresses in texts.

Each match is read as a row of small values, each with its own range (a digit has
10, a letter 26, an address octet 256).  A keyed Feistel network permutes these
rows: every round shifts the even or the odd places by a keyed hash of the others.
The pseudonym has the same format, equal values get equal pseudonyms in every
document, and different values never collide.  Numbers and dates are permuted without
their separators, so all spellings of one value get the same pseudonym.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

# Card numbers as they are printed, the first one perhaps with three more digits or a security code.
PRINTED = r"(?:[2-6][0-9]{3}(?:[ -][0-9]{4}){3}(?:[ -][0-9]{3})?|3[0-9]{3}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9A-Za-z])"
# One pattern per kind, tried in this order.
KINDS = {
    "email": r"(?<![\p{L}\p{M}\p{N}._%+-])[\p{L}\p{M}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    "secret": r"(?i:token|secret|password|api_?key)\s*[=:]\s*\"?[A-Za-z0-9_-]{16,}\"?",
    "ip": r"(?<![0-9.])(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(?:\.(?:25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}(?![0-9]|\.[0-9])",
    "date": r"(?<![0-9-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9-])",
    "written date": r"(?<![0-9/.])(?:[0-3]?[0-9]/[0-3]?[0-9]/|[0-3]?[0-9]\.[01]?[0-9]\.)(?:19|20)[0-9]{2}(?![0-9/]|\.[0-9])",
    "ssn": r"(?<![0-9A-Za-z-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": rf"(?<![0-9A-Za-z])(?:{PRINTED}|[0-9](?:[0-9]|[ -](?!{PRINTED})[0-9]){{12,18}}(?![0-9A-Za-z]))",
    "phone": r"(?<![0-9A-Za-z])\+[0-9]{1,3}[ .-]?\(?[0-9]{2,4}\)?(?:[ .-]?[0-9]{2,4}){2,4}(?![0-9])",
    "national phone": r"(?<![0-9A-Za-z+.-])(?:1[ .-])?(?:\([0-9]{3}\) ?|[0-9]{3}[.-])[0-9]{3}[ .-][0-9]{4}(?![0-9A-Za-z-]|\.[0-9])",
}
ANY = "|".join(KINDS.values())
# Country calling codes: those of one and two digits; all others have three.
CALLING_CODE = "^(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
# Dates are permuted among the 73,048 days from 1900-03-01; 73,048 = 184 x 397.
FIRST_DAY, DAY_RANGES = "1900-03-01", (184, 397)


def _permuted(values: str, ranges: str, key: str) -> str:
    """SQL for the Feistel network over ``values``, each below its entry in ``ranges``."""
    others = "array_join(filter(v, (x, j) -> j % 2 != r % 2), ',')"
    shift = f"cast(conv(substring(sha2(concat_ws('|', {key}, r, i, {others}), 256), 1, 12), 16, 10) as bigint)"
    return (f"aggregate(sequence(1, {ROUNDS}), {values}, (v, r) -> transform(v, (x, i) -> "
            f"CASE WHEN i % 2 = r % 2 THEN cast((x + {shift}) % {ranges}[i] as int) ELSE x END))")


def _characters(m: str, key: str, fixed: str = "''") -> str:
    """Permute digits and ASCII letters of ``m`` after the prefix ``fixed``; the rest stays."""
    chars = f"split(substring({m}, length({fixed}) + 1), '')"
    base = "CASE WHEN c BETWEEN '0' AND '9' THEN 48 WHEN c BETWEEN 'a' AND 'z' THEN 97 WHEN c BETWEEN 'A' AND 'Z' THEN 65 END"
    size = "CASE WHEN c BETWEEN '0' AND '9' THEN 10 WHEN c BETWEEN 'a' AND 'z' THEN 26 WHEN c BETWEEN 'A' AND 'Z' THEN 26 ELSE 1 END"
    values = f"transform({chars}, c -> coalesce(ascii(c) - ({base}), 0))"
    ranges = f"transform({chars}, c -> {size})"
    new = _permuted(values, ranges, key)
    return f"concat({fixed}, array_join(zip_with({chars}, {new}, (c, n) -> coalesce(char(n + ({base})), c)), ''))"


def luhn_sum(digits: str, doubled: int) -> str:
    """SQL for the Luhn sum of a digit string; ``doubled`` is 0 or 1, counted from the right."""
    return (f"aggregate(transform(split(reverse({digits}), ''), (c, i) -> CASE WHEN i % 2 = {doubled} "
            "THEN int(c) * 2 - CASE WHEN int(c) > 4 THEN 9 ELSE 0 END ELSE int(c) END), 0, (a, x) -> a + x)")


def _let(value: str, name: str, result: str) -> str:
    """SQL for ``result``, in which ``name`` stands for ``value``."""
    return f"element_at(transform(array({value}), {name} -> {result}), 1)"


def _bare(m: str) -> str:
    return f"regexp_replace({m}, '[^0-9]', '')"


def _respelled(m: str, digits: str) -> str:
    """``m`` with its digits replaced by ``digits``, one by one."""
    place = f"length({_bare(f'substring({m}, 1, i + 1)')})"
    return f"array_join(transform(split({m}, ''), (c, i) -> CASE WHEN c BETWEEN '0' AND '9' THEN substring({digits}, {place}, 1) ELSE c END), '')"


def _card(m: str, key: str) -> str:
    """Permute all digits but the last, which is then set so that the number stays valid."""
    body = _characters(_bare(f"substring({m}, 1, length({m}) - 1)"), key)
    return _let(body, "b", _respelled(m, f"concat(b, (10 - {luhn_sum('b', 0)} % 10) % 10)"))


def _phone(m: str, key: str) -> str:
    """Permute all digits behind the calling code, so that national and international spellings agree."""
    code = f"CASE WHEN {m} LIKE '+%' THEN regexp_extract(d, '{CALLING_CODE}', 0) ELSE regexp_extract(d, '^1(?=[0-9]{{10}}$)', 0) END"
    return _let(_bare(m), "d", _let(code, "a", _let(_characters("d", key, "a"), "n", _respelled(m, "n"))))


def _card_and_code(m: str, key: str) -> str:
    """The pseudonym of a card number, also with a security code behind it; without a valid number ``m`` stays."""
    def valid(number):
        return f"{luhn_sum(_bare(number), 1)} % 10 = 0"

    longer = f"{m} rlike '^[0-9]{{4}}([ -][0-9]{{4}}){{3}}[ -][0-9]{{3}}$'"
    number = f"CASE WHEN {longer} AND NOT {valid(m)} THEN substring({m}, 1, 19) ELSE {m} END"
    code = _characters(f"substring({m}, length(h) + 1)", key)
    return _let(number, "h", f"CASE WHEN {valid('h')} THEN concat({_card('h', key)}, {code}) ELSE {m} END")


def _date(m: str, key: str) -> str:
    a, b = DAY_RANGES
    day = f"datediff(try_cast({m} as date), date'{FIRST_DAY}')"
    new = _permuted(f"array(cast({day} div {b} as int), {day} % {b})", f"array({a}, {b})", key)
    inside = f"{day} BETWEEN 0 AND {a * b - 1}"
    return (f"CASE WHEN {inside} THEN element_at(transform(array({new}), "
            f"v -> cast(date_add(date'{FIRST_DAY}', v[0] * {b} + v[1]) as string)), 1) ELSE {m} END")


def _written_date(m: str, key: str) -> str:
    """The pseudonym of the same date in digits, written like ``m``.

    With slashes the month comes first, unless only the second number can be a month.
    """
    day_first = f"({m} LIKE '%.%' OR int(p[0]) > 12)"
    date = f"concat_ws('-', p[2], lpad(if({day_first}, p[1], p[0]), 2, '0'), lpad(if({day_first}, p[0], p[1]), 2, '0'))"
    new = f"concat_ws(if({m} LIKE '%.%', '.', '/'), if({day_first}, q[2], q[1]), if({day_first}, q[1], q[2]), q[0])"
    short = f"if(length({m}) < 10, regexp_replace({new}, '(^|[/.])0', '$1'), {new})"
    changed = _let(_date("t", key), "n", f"if(n = t, {m}, {_let('split(n, "-")', 'q', short)})")
    return _let(f"split({m}, '[/.]')", "p", _let(date, "t", changed))


def _address(m: str, key: str) -> str:
    octets = f"transform(split({m}, '[.]'), o -> int(o))"
    return f"array_join({_permuted(octets, 'array(256, 256, 256, 256)', key)}, '.')"


def pseudonym(m: str, key: str) -> str:
    """SQL for the pseudonym of the match ``m``; numbers that fail their check digit stay."""
    is_kind = {k: f"{m} rlike {_quoted('^(?:' + p + ')$')}" for k, p in KINDS.items()}
    secret = rf"regexp_extract({m}, '^(?i:token|secret|password|api_?key)\\s*[=:]\\s*\"?', 0)"
    return f"""CASE WHEN {is_kind['email']} THEN {_characters(m, key)}
        WHEN {is_kind['secret']} THEN {_characters(m, key, secret)}
        WHEN {is_kind['ip']} THEN {_address(m, key)}
        WHEN {is_kind['date']} THEN {_date(m, key)}
        WHEN {is_kind['written date']} THEN {_written_date(m, key)}
        WHEN {is_kind['ssn']} THEN {_characters(m, key)}
        WHEN {is_kind['card']} THEN {_card_and_code(m, key)}
        ELSE {_phone(m, key)} END"""


def _quoted(pattern: str) -> str:
    return "'" + pattern.replace("\\", "\\\\").replace("'", "\\'") + "'"


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with personal values in ``text`` replaced, plus ``n_replaced``.

    Emails, quoted secrets, internet addresses, valid dates, card numbers with
    a right check digit, phone and social-security numbers are permuted under
    ``key`` within their format.  Text around them is untouched; null texts stay null with
    ``n_replaced`` 0.  An input column ``n_replaced`` is replaced; all others stay.
    """
    secret_key = f"'{hashlib.sha256(key.encode()).hexdigest()}'"
    docs = docs.drop("n_replaced")
    text = F.col("row.text")
    found = F.when(F.col("text").rlike("[0-9@]|(?i:token|secret|password|api_?key)"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    parts = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"), found.alias("found"))
    new = F.when(F.size("found") > 0, F.expr(f"transform(found, m -> {pseudonym('m', secret_key)})"))
    joined = F.array_join(F.flatten(F.zip_with(F.split(text, ANY, -1), F.col("new"), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.arrays_zip("found", "new"), lambda p: p["found"] != p["new"]))
    return parts.withColumn("new", new).select(
        *[F.when(F.col("new").isNotNull(), joined).otherwise(text).alias(c) if c == "text" else F.col(f"row.`{c}`") for c in docs.columns],
        F.when(F.col("new").isNotNull(), changed).otherwise(0).alias("n_replaced"))
