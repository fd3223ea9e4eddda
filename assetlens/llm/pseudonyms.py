"""Format-preserving pseudonyms for personal data in texts.

Card numbers, phone numbers, social security numbers, addresses of machines and
dates are checked, turned into numbers and permuted within their own format by
a keyed Feistel network; e-mail addresses and secrets are replaced by keyed
digests. The same value always gets the same pseudonym under the same key, so
records stay linked across documents. Everything is a built-in Spark
expression on one row: no shuffle, no Python.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Both halves of a day number; their product is the number of days covered (to August 2099).
DAY_HALF = 270

#: The domain gives back a full stop that ends the sentence; names have at most 127 labels.
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@(?:[A-Za-z0-9-]++\.){1,126}[A-Za-z]{2,}"
SECRET = (
    r"(?<![0-9A-Za-z])(?:[0-9a-fA-F]{32,}|AKIA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36}|sk-[0-9A-Za-z]{32,})(?![0-9A-Za-z])"
)
IP = r"(?<![\w.])(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?!\w|\.\d)"
PHONE = r"(?<!\w)\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\w)"
SPACED = r"[2-9]\d\d [2-9]\d\d[ -]\d{4}"
#: National numbers: ten digits as 3-3-4 with an area code from 2 on, an area code in brackets, or a leading zero.
#: With spaces alone, 3-3-4 counts only outside longer rows of other numbers.
NATIONAL = (
    r"(?<!\w|\w-|\d\.)(?:(?:1[ .-]?)?\([2-9]\d\d\)[ .-]?\d{3}[ .-]?\d{4}"
    r"|(?:1-)?[2-9]\d\d-\d{3}-\d{4}|(?:1\.)?[2-9]\d\d\.\d{3}\.\d{4}"
    rf"|(?:(?<!\d )|(?<={SPACED} ))(?:1 )?{SPACED}(?! (?!{SPACED})\d)"
    r"|\(0\d{1,4}\)[ -]?\d{3,4}[ -]?\d{3,5}|0[1-9]\d{1,3}[ /-]\d{3,4}[ -]?\d{3,5}"
    r"|0[1-9](?: \d\d){4}|0[1-9](?:\.\d\d){4}|0[1-9](?:-\d\d){4})(?!\w|[.-]\d)"
)
CARD = r"(?<![\w.,+-])(?:\d{13,19}|\d{4}([ -])\d{4}\1\d{4}\1\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\w)"
SSN = r"(?<![\w-])(?!000|666|9)\d{3}-(?!00)\d{2}-(?!0000)\d{4}(?![\w-])"
DATE = r"(?<![\w.-])(?:(?:19|20)\d\d-[01]\d-[0-3]\d|[0-3]\d\.[01]\d\.(?:19|20)\d\d|[01]\d/[0-3]\d/(?:19|20)\d\d)(?![\w-])"
#: Longest and most specific forms first. The card pattern's back reference is the only group.
ANY = "|".join((EMAIL, SECRET, IP, PHONE, SSN, DATE, NATIONAL, CARD))


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use`` of a value that is computed once, however often it stands in there."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _noise(key: str, *parts: Column) -> Column:
    """A keyed pseudo-random number below 2 ** 60."""
    text = F.concat_ws(":", F.lit(key), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.sha2(text, 256), 1, 15), 16, 10).cast("long")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """The pair ``a``, ``b`` by a keyed permutation of the pairs below ``left_size`` and ``right_size``."""
    pair = lambda a, b, m, n: F.struct(
        a.cast("long").alias("a"), b.cast("long").alias("b"), m.cast("long").alias("m"), n.cast("long").alias("n")
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        pair(left, right, left_size, right_size),
        lambda s, i: pair(s["b"], F.pmod(s["a"] + _noise(key, i, s["b"], s["m"], s["n"]), s["m"]), s["n"], s["m"]),
    )


def _power(digits: Column) -> Column:
    return F.pow(F.lit(10), digits).cast("long")


def permute_digits(digits: Column, key: str, cut: Column | None = None, least: tuple[int, int] = (0, 0)) -> Column:
    """Another digit string of the same length, 2 to 36 digits.

    The string is cut in two, in the middle or after ``cut`` digits. A part
    whose first digit is at least that in ``least`` keeps such a first digit,
    and one that starts lower stays lower, so that valid numbers stay valid.
    """
    n = F.length(digits)
    half = F.floor(n / 2).cast("int") if cut is None else cut

    def part(text: Column, size: Column, first: int) -> Column:
        number, border = text.cast("long"), first * _power(size - 1)
        low = F.when(number >= border, border).otherwise(0)
        count = F.when(number >= border, _power(size) - border).otherwise(border)
        return F.struct((number - low).alias("at"), low.alias("low"), count.alias("count"), size.alias("size"))

    parts = F.struct(
        part(digits.substr(F.lit(1), half), half, least[0]).alias("l"), part(digits.substr(half + 1, n), n - half, least[1]).alias("r")
    )
    padded = lambda number, p: F.lpad((number + p["low"]).cast("string"), p["size"], "0")
    return _let(parts, lambda p: _let(
        feistel(p["l"]["at"], p["r"]["at"], p["l"]["count"], p["r"]["count"], key),
        lambda m: F.concat(padded(m["a"], p["l"]), padded(m["b"], p["r"])),
    ))


def _social_security(value: Column, key: str) -> Column:
    """Another valid number: no area 000, 666 or from 900 on, no group 00, no serial 0000."""
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("long") for i in (1, 2, 3))
    mixed = feistel(
        area - F.when(area > 666, 2).otherwise(1), (group - 1) * 9999 + serial - 1, F.lit(898), F.lit(99 * 9999), key
    )
    padded = lambda number, size: F.lpad(number.cast("string"), size, "0")
    return _let(mixed, lambda m: F.concat_ws(
        "-", padded(m["a"] + F.when(m["a"] >= 665, 2).otherwise(1), 3), padded(F.floor(m["b"] / 9999) + 1, 2), padded(m["b"] % 9999 + 1, 4)
    ))


def luhn_sum(digits: Column) -> Column:
    """The weighted digit sum that is a multiple of ten in valid card numbers."""
    doubled = lambda d: F.when(d > 4, 2 * d - 9).otherwise(2 * d)
    digit = lambda i: digits.substr(F.length(digits) - i, F.lit(1)).cast("int")
    return F.aggregate(
        F.sequence(F.lit(0), F.length(digits) - 1),
        F.lit(0),
        lambda total, i: total + F.when(i % 2 == 1, doubled(digit(i))).otherwise(digit(i)),
    )


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _refill(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced one by one."""
    count = lambda i: F.length(_digits(form.substr(F.lit(1), i)))
    sign = lambda i: form.substr(i, F.lit(1))
    return _let(digits, lambda new: F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.length(form)),
            lambda i: F.when(sign(i).rlike(r"\d"), new.substr(count(i), F.lit(1))).otherwise(sign(i)),
        ),
        "",
    ))


def _card(value: Column, key: str) -> Column:
    check = lambda body: F.pmod(-luhn_sum(F.concat(body, F.lit("0"))), F.lit(10)).cast("string")
    other = lambda digits: _let(
        permute_digits(digits.substr(F.lit(1), F.length(digits) - 1), key), lambda body: F.concat(body, check(body))
    )
    return _let(_digits(value), lambda d: F.when(luhn_sum(d) % 10 == 0, _refill(value, other(d))).otherwise(value))


def _phone(value: Column, key: str) -> Column:
    """The country code or leading zero stays: what comes before the last ten digits, one digit at least.

    A national number without either changes as a whole, as it does behind a
    country code. Ten digits whose area code starts with 2 to 9 keep such an
    area code and exchange; elsewhere the first digit does not become 0.
    """
    cut = lambda digits, kept: F.struct(digits.substr(F.lit(1), kept).alias("kept"), digits.substr(kept + 1, F.length(digits)).alias("rest"))
    kept = lambda digits: F.greatest((value.startswith("+") | digits.startswith("0")).cast("int"), F.length(digits) - 10)

    def other(rest: Column) -> Column:
        american = (F.length(rest) == 10) & (~value.startswith("+") | value.startswith("+1")) & (rest >= "2")
        return F.when(american, permute_digits(rest, key, F.lit(3), (2, 2))).otherwise(permute_digits(rest, key, None, (1, 0)))

    parts = _let(_digits(value), lambda digits: cut(digits, kept(digits)))
    return _refill(value, _let(parts, lambda p: F.concat(p["kept"], other(p["rest"]))))


def _ip(value: Column, key: str) -> Column:
    part = lambda i: F.split_part(value, F.lit("."), F.lit(i)).cast("int")
    size = F.lit(65536)
    numbers = lambda m: [F.floor(m["a"] / 256), m["a"] % 256, F.floor(m["b"] / 256), m["b"] % 256]
    mixed = feistel(part(1) * 256 + part(2), part(3) * 256 + part(4), size, size, key)
    return _let(mixed, lambda m: F.concat_ws(".", *[x.cast("string") for x in numbers(m)]))


def _date(value: Column, key: str) -> Column:
    """The same written form on another day; what is no calendar day stays."""
    moved = value
    for mark, form in (("-", "yyyy-MM-dd"), (".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy")):
        day = F.date_diff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        half = F.lit(DAY_HALF)
        mixed = feistel(F.floor(day / DAY_HALF), day % DAY_HALF, half, half, key)
        days = _let(mixed, lambda m: (m["a"] * DAY_HALF + m["b"]).cast("int"))
        other = F.date_format(F.date_add(F.lit(FIRST_DAY).cast("date"), days), form)
        moved = F.when(F.contains(value, F.lit(mark)) & day.between(0, DAY_HALF**2 - 1), other).otherwise(moved)
    return moved


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; what fails its check stays as it is."""
    digest = lambda v: F.sha2(F.concat(F.lit(f"{key}:"), F.lower(v)), 256)
    name = F.substring_index(value, "@", 1)
    domain = F.substring_index(value, "@", -1)
    email = F.concat(
        F.lit("u"), F.substring(digest(name), 1, 24), F.lit("@d"), F.substring(digest(domain), 1, 24), F.lit(".example")
    )
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    # as many digests as the secret is long
    secret = F.array_join(F.transform(F.sequence(F.lit(0), F.floor(F.length(value) / 64)), lambda i: digest(F.concat(i.cast("string"), value))), "")
    return (
        F.when(F.contains(value, F.lit("@")), email)
        .when(whole(SECRET), secret.substr(F.lit(1), F.length(value)))
        .when(whole(IP), _ip(value, key))
        .when(value.startswith("+") | whole(NATIONAL), _phone(value, key))
        .when(whole(SSN), _social_security(value, key))
        .when(whole(DATE), _date(value, key))
        .otherwise(_card(value, key))
    )


def pseudonymize(text: Column, key: str) -> Column:
    """``text`` with each personal value replaced; null stays null."""
    found = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    replaced = F.transform(found, lambda value: pseudonym(value, key))
    between = F.split(text, ANY)
    joined = F.array_join(F.zip_with(between, replaced, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")
    return F.when(text.rlike("[0-9@]"), joined).otherwise(text)


def pseudonymize_documents(docs: DataFrame, key: str) -> DataFrame:
    """The documents with pseudonyms in ``text``; all other columns pass through unread.

    Null and empty texts stay as they are. Repeated rows get the same
    pseudonyms, and an empty table stays empty. Keep ``key`` secret: whoever
    knows it can undo the permutations.
    """
    return docs.withColumn("text", pseudonymize(F.col("text"), key))


def session_key(spark: SparkSession) -> str:
    """The secret in the setting ``spark.assetlens.pseudonym.key``, or a random one that links values within this call only."""
    return spark.conf.get("spark.assetlens.pseudonym.key", None) or secrets.token_hex(32)


def private_data_job(spark: SparkSession, data_dir: str, key: str | None = None) -> DataFrame:
    """Every document's text with pseudonyms under ``key`` or the session's, and whether anything was replaced."""
    key = key or session_key(spark)
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    clean = pseudonymize(F.col("text"), key)
    return docs.select("doc_id", F.col("text").alias("before"), clean.alias("text")).select(
        "doc_id", "text", (~F.col("text").eqNullSafe(F.col("before"))).alias("replaced")
    )
