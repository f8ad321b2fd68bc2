"""Replace personal data in texts by keyed pseudonyms of the same format.

Card numbers, phone numbers, social security numbers, IPv4 addresses and dates are found by
pattern and validated (check digit, calendar, ranges). Each is a pair of numbers below fixed
limits, and a Feistel network permutes such pairs: every round adds a keyed hash of one half to
the other, modulo its limit. Different values therefore get different pseudonyms, equal values get
equal ones in every document however they are punctuated, and a pseudonym is again a valid value
of its kind. The name before the @ of an e-mail address is permuted the same way, letter by letter.

Everything is a DataFrame expression; texts without a digit or @ are passed through untouched.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
EMAIL = r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+"
IP = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\d|\.\d)"
ISO_DATE = r"(?<![\d/.-])\d{4}-\d\d-\d\d(?![\d-])"
DAY_FIRST_DATE = r"(?<![\d/.-])\d\d(?<mark>[/.])\d\d\k<mark>\d{4}(?!\d)"
SSN = r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])"
PHONE = r"(?<![\d+])(?:\+\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
BARE_PHONE = r"\+\d{11,13}(?!\d)"
CARD = r"(?<!\d)(?:\d{13,19}|\d{4}(?<gap>[ -])\d{4}\k<gap>\d{4}\k<gap>\d{1,7}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
PERSONAL = "|".join([EMAIL, IP, ISO_DATE, DAY_FIRST_DATE, SSN, PHONE, BARE_PHONE, CARD])

ROUNDS = 8
_FIRST_DAY = "1800-01-01"
# A span of 400 years always has 146,097 days, which is 189 x 773.
_DAYS = (189, 773)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """`body(value)` with `value` computed once."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _hash(key: Column, kind: str, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("|", key, F.lit(kind), step.cast("string"), value.cast("string")), 256)


def _permuted(key: Column, kind: str, left: Column, right: Column, below: tuple[Column, Column]) -> Column:
    """The pair (left, right), each below its limit, mapped one-to-one to another such pair."""
    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))

    def mixed(step: Column, value: Column, by: Column, limit: Column) -> Column:
        number = F.conv(F.substring(_hash(key, kind, step, by), 1, 14), 16, 10).cast("long")
        return (value + number) % limit

    def step(pair: Column, i: Column) -> Column:
        return F.when(
            i % 2 == 0, F.struct(mixed(i, pair["a"], pair["b"], below[0]).alias("a"), pair["b"].alias("b"))
        ).otherwise(F.struct(pair["a"].alias("a"), mixed(i, pair["b"], pair["a"], below[1]).alias("b")))

    return F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step)


def _power(digits: Column) -> Column:
    return F.rpad(F.lit("1"), digits + 1, "0").cast("long")


def _permuted_digits(key: Column, kind: str, digits: Column) -> Column:
    """A string of 2 to 36 digits mapped one-to-one to another of its length."""
    size = F.length(digits)
    half = F.floor(size / 2).cast("int")
    left, right = F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, size)
    pair = _permuted(key, kind, left, right, (_power(half), _power(size - half)))
    return _let(pair, lambda p: F.concat(F.lpad(p["a"].cast("string"), half, "0"), F.lpad(p["b"].cast("string"), size - half, "0")))


def _luhn_sum(digits: Column) -> Column:
    """Sum of a card number's digits, every second one from the right doubled and its digits added."""
    from_right = F.split(F.reverse(digits), "")
    values = F.transform(from_right, lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + F.floor(d.cast("int") / 5).cast("int")))
    return F.aggregate(values, F.lit(0), lambda a, x: a + x)


def _refilled(found: Column, digits: Column) -> Column:
    """`found` with its digits exchanged in order and everything between them kept."""
    start = F.struct(F.lit("").alias("out"), F.lit(1).alias("at"))

    def put(state: Column, char: Column) -> Column:
        return F.when(
            char.rlike("[0-9]"),
            F.struct(F.concat(state["out"], F.substring(digits, state["at"], F.lit(1))).alias("out"), (state["at"] + 1).alias("at")),
        ).otherwise(F.struct(F.concat(state["out"], char).alias("out"), state["at"].alias("at")))

    return F.aggregate(F.split(found, ""), start, put, lambda s: s["out"])


def _card(key: Column, found: Column) -> Column:
    """A card number that passes its check digit gets another that passes; any other number is kept."""

    def body(digits: Column) -> Column:
        account = F.substring(digits, F.lit(1), F.length(digits) - 1)
        new = _let(
            _permuted_digits(key, "card", account),
            lambda a: F.concat(a, ((10 - _luhn_sum(F.concat(a, F.lit("0"))) % 10) % 10).cast("string")),
        )
        return F.when(_luhn_sum(digits) % 10 == 0, _let(new, lambda n: _refilled(found, n))).otherwise(found)

    return _let(F.regexp_replace(found, "[^0-9]", ""), body)


def _phone(key: Column, found: Column) -> Column:
    """The last ten digits change, a country code stays."""

    def body(digits: Column) -> Column:
        code = F.length(digits) - 10
        new = F.concat(F.substring(digits, F.lit(1), code), _permuted_digits(key, "phone", F.substring(digits, code + 1, F.lit(10))))
        return _let(new, lambda n: _refilled(found, n))

    return _let(F.regexp_replace(found, "[^0-9]", ""), body)


def _ssn(key: Column, found: Column) -> Column:
    """Area 001-665, group 01-99 and serial 0001-9999 stay in their ranges."""
    part = [F.split_part(found, F.lit("-"), F.lit(k)).cast("long") for k in (1, 2, 3)]
    area = F.when(part[0] > 666, part[0] - 2).otherwise(part[0] - 1)
    pair = _permuted(key, "ssn", area, (part[1] - 1) * 9999 + part[2] - 1, (F.lit(898), F.lit(99 * 9999)))
    return _let(pair, lambda p: F.format_string(
        "%03d-%02d-%04d", F.when(p["a"] >= 665, p["a"] + 2).otherwise(p["a"] + 1), F.floor(p["b"] / 9999) + 1, p["b"] % 9999 + 1
    ))


def _ip(key: Column, found: Column) -> Column:
    part = [F.split_part(found, F.lit("."), F.lit(k)).cast("long") for k in (1, 2, 3, 4)]
    pair = _permuted(key, "ip", part[0] * 256 + part[1], part[2] * 256 + part[3], (F.lit(65536), F.lit(65536)))
    return _let(pair, lambda p: F.concat_ws(
        ".", *[x.cast("long").cast("string") for half in ("a", "b") for x in (F.floor(p[half] / 256), p[half] % 256)]
    ))


def _date(key: Column, found: Column) -> Column:
    """A day from 1800 to 2199 becomes another in the same notation; impossible dates are kept."""
    iso = found.rlike(r"\A\d{4}-")
    mark = F.substring(found, 3, 1)
    day = F.when(iso, F.try_to_timestamp(found, F.lit("yyyy-MM-dd"))).otherwise(
        F.try_to_timestamp(F.translate(found, "/", "."), F.lit("dd.MM.yyyy"))
    ).cast("date")
    first = F.lit(_FIRST_DAY).cast("date")

    def body(number: Column) -> Column:
        pair = _permuted(key, "date", F.floor(number / _DAYS[1]), number % _DAYS[1], (F.lit(_DAYS[0]), F.lit(_DAYS[1])))
        new = _let(pair, lambda p: F.date_add(first, (p["a"] * _DAYS[1] + p["b"]).cast("int")))
        return _let(new, lambda d: F.when(iso, F.date_format(d, "yyyy-MM-dd")).otherwise(
            F.concat_ws("", F.date_format(d, "dd"), mark, F.date_format(d, "MM"), mark, F.date_format(d, "yyyy"))
        ))

    return _let(F.datediff(day, first), lambda n: F.when((n >= 0) & (n < _DAYS[0] * _DAYS[1]), body(n)).otherwise(found))


def _email(key: Column, found: Column) -> Column:
    """Letters and digits of the name become others of their kind; punctuation and domain stay."""
    kinds = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")

    def shifted(part: Column, stream: Column) -> Column:
        def shift(char: Column, i: Column) -> Column:
            by = F.conv(F.substring(stream, (i % 32) * 2 + 1, F.lit(2)), 16, 10).cast("int")
            out = char
            for kind in kinds:
                at = F.position(char, F.lit(kind))
                out = F.when(char.rlike(f"[{kind[0]}-{kind[-1]}]"), F.substring(F.lit(kind), (at - 1 + by) % len(kind) + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(part, ""), shift), "")

    def step(pair: Column, i: Column) -> Column:
        a, b = pair["a"], pair["b"]
        return F.when(i % 2 == 0, F.struct(_let(_hash(key, "email", i, b), lambda h: shifted(a, h)).alias("a"), b.alias("b"))).otherwise(
            F.struct(a.alias("a"), _let(_hash(key, "email", i, a), lambda h: shifted(b, h)).alias("b"))
        )

    name, domain = F.substring_index(found, "@", 1), F.substring_index(found, "@", -1)
    half = F.floor(F.length(name) / 2).cast("int")
    start = F.struct(F.substring(name, F.lit(1), half).alias("a"), F.substring(name, half + 1, F.length(name)).alias("b"))
    new = F.aggregate(F.sequence(F.lit(0), F.lit(ROUNDS - 1)), start, step, lambda p: F.concat(p["a"], p["b"]))
    return F.concat(new, F.lit("@"), domain)


def pseudonym(key: Column, found: Column) -> Column:
    """The pseudonym of one match of `PERSONAL`; what fails validation is returned as it is."""

    def whole(pattern: str) -> Column:
        return found.rlike(rf"\A(?:{pattern})\z")

    return (
        F.when(found.contains("@"), _email(key, found))
        .when(whole(IP), _ip(key, found))
        .when(whole(ISO_DATE) | whole(DAY_FIRST_DATE), _date(key, found))
        .when(whole(SSN), _ssn(key, found))
        .when(whole(PHONE) | whole(BARE_PHONE), _phone(key, found))
        .otherwise(_card(key, found))
    )


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str | None = "n_pseudonyms") -> DataFrame:
    """`docs` with personal data in `text_col` replaced, and how many values were (`count_col`).

    Missing texts stay missing and count 0, empty ones stay empty; all other columns and rows
    pass unchanged, but a column named `count_col` is replaced. Keep `key` secret and the same
    for every table whose values shall stay linked. It enters the query as a row of data, so that
    neither plans nor event logs show it.
    """
    text, secret = F.col(text_col), docs.sparkSession.createDataFrame([(key,)], "secret string")
    found = F.when(text.rlike("[0-9@]"), F.regexp_extract_all(text, F.lit(PERSONAL), F.lit(0)))
    rows = docs.withColumn("_found", found).withColumn("_secret", secret.scalar())
    rows = rows.withColumn("_new", F.transform("_found", lambda m: pseudonym(F.col("_secret"), m)))
    pieces = F.zip_with(F.split(text, PERSONAL, -1), "_new", lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    changed = F.size(F.filter(F.zip_with("_found", "_new", lambda a, b: a != b), lambda x: x))
    if count_col:
        rows = rows.withColumn(count_col, F.when(F.size("_found") > 0, changed).otherwise(0))
    return rows.withColumn(text_col, F.when(F.size("_found") > 0, F.array_join(pieces, "")).otherwise(text)).drop("_found", "_new", "_secret")
