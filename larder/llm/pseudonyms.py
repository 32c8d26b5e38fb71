"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates that pass validation are permuted by a keyed Feistel network
over the values of their own format: a card number becomes another card number
of the same length and kind with a right check digit, a date another date in
the same notation.  The permutation depends on the key and the value alone, so
equal values stay linked across documents, and different values of a format
never meet.  E-mail addresses and credentials have no such numbering; a keyed
hash of the value takes their place.

Recognised: payment cards (Luhn), North American and international phone
numbers of at most 15 digits, social security numbers, IPv4 addresses, dates between 1900-03-01 and
2100-02-28, e-mail addresses, access keys, and values assigned to a password,
token, secret or API key.  Digits that fail validation stay as they are.  In
dates with slashes the first number is the month unless it is over 12.

Everything is Spark SQL.  Null texts stay null.
"""

from __future__ import annotations

import hashlib
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.common import read

ROUNDS = 10
KEY_SETTING = "spark.larder.pseudonymKey"

EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
ASSIGNED = r"(?<!\w)(?i:password|passwd|token|secret|api[_-]?key)\s{0,3}[=:]\s{0,3}[\"']?[^\s\"']{8,}"
ACCESS_KEY = r"(?<!\w)AKIA[0-9A-Z]{16}(?!\w)"
ADDRESS = r"(?<![\w.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\w|\.[0-9])"
DATE = r"(?<![\w/.-])(?:[0-9]{4}(?<mark>[-/.])[0-9]{2}\k<mark>[0-9]{2}|[0-9]{1,2}(?<sign>[/.-])[0-9]{1,2}\k<sign>[0-9]{4})(?!\w|[/.-][0-9])"
SOCIAL = r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"
PHONE = r"(?<![\w+])(?:\+?1[ .-]?)?(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?!\w)"
ABROAD = r"(?<![\w+])\+[0-9]{1,3}(?:[ .-]?\(?[0-9]{2,4}\)?){2,5}(?!\w)"
CARD = r"(?<![\w-])(?:[0-9]{13,19}|[0-9]{4}(?<gap>[ -])(?:[0-9]{4}\k<gap>[0-9]{4}\k<gap>[0-9]{4}|[0-9]{6}\k<gap>[0-9]{5}))(?![\w-])"
ANY = "|".join([EMAIL, ASSIGNED, ACCESS_KEY, ADDRESS, DATE, SOCIAL, PHONE, ABROAD, CARD])

FIRST_DAY = "1900-03-01"  # 200 years of 365.25 days follow: 73,050 = 150 * 487
LAST_DAY = "2100-02-28"


def _whole(pattern: str) -> str:
    """``pattern`` for a string that is nothing but the match."""
    return f"^(?:{pattern})$"


def _number(text: Column) -> Column:
    return text.try_cast("bigint")


def _power(n: Column) -> Column:
    return F.pow(F.lit(10.0), n).cast("bigint")


def _luhn_sum(digits: Column, doubled: int) -> Column:
    """Luhn sum from the right; ``doubled`` is 1 if the last digit counts double, else 0."""
    def add(total: Column, i: Column) -> Column:
        d = F.substr(digits, F.length(digits) - i + 1, F.lit(1)).cast("int")
        return total + F.when(i % 2 == doubled, d * 2 - F.when(d > 4, 9).otherwise(0)).otherwise(d)
    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add)


def _date(text: Column) -> Column:
    part = lambda i: F.split(text, "[-/.]")[i]
    month_first = text.contains("/") & (part(0).cast("int") <= 12)
    iso = F.when(F.length(part(0)) == 4, F.concat_ws("-", part(0), part(1), part(2))).when(
        month_first, F.concat_ws("-", part(2), part(0), part(1))).otherwise(F.concat_ws("-", part(2), part(1), part(0)))
    return F.try_to_date(iso, "yyyy-M-d")


def _classify(match: Column) -> Column:
    digits = F.regexp_replace(match, "[^0-9]", "")
    octets = F.split(match, "\\.")
    kind = (F.when(match.rlike(_whole(EMAIL)), "email")
            .when(match.rlike(_whole(ASSIGNED)), "credential")
            .when(match.rlike(_whole(ACCESS_KEY)), "access_key")
            .when(match.rlike(_whole(ADDRESS)), F.when(F.forall(octets, lambda o: o.cast("int") < 256), "address"))
            .when(match.rlike(_whole(DATE)), F.when(_date(match).between(FIRST_DAY, LAST_DAY), "date"))
            .when(match.rlike(_whole(SOCIAL)), F.when(
                F.substr(digits, F.lit(1), F.lit(3)).between("001", "899") & ~digits.rlike("^666|^...00|0000$"), "social"))
            .when(match.rlike(_whole(PHONE)), F.when(digits.rlike("[2-9]..[2-9].{6}$"), "phone").otherwise("abroad"))
            .when(match.rlike(_whole(ABROAD)), F.when(F.length(digits) <= 15, "abroad"))
            .when(_luhn_sum(digits, 0) % 10 == 0, "card"))
    return F.struct(match.alias("match"), kind.alias("kind"), digits.alias("digits"))


def _numbered(x: Column) -> Column:
    """The value's number ``v`` among the ``a * b`` values of its format."""
    kind, d, n = x["kind"], x["digits"], F.length(x["digits"])
    part = lambda start, size: _number(F.substr(d, F.lit(start), F.lit(size)))
    octet = lambda i: _number(F.split(x["match"], "\\.")[i])
    free = n - 2  # a card keeps its first digit and computes its last; a number abroad keeps two
    area = F.substr(d, n - 9, F.lit(3))
    v = (F.when(kind == "address", ((octet(0) * 256 + octet(1)) * 256 + octet(2)) * 256 + octet(3))
         .when(kind == "date", F.datediff(_date(x["match"]), F.lit(FIRST_DAY).cast("date")).cast("bigint"))
         .when(kind == "social", ((part(1, 3) - 1 - F.when(part(1, 3) > 666, 1).otherwise(0)) * 99 + part(4, 2) - 1) * 9999 + part(6, 4) - 1)
         .when(kind == "phone", ((_number(area) - 200) * 800 + _number(F.substr(d, n - 6, F.lit(3))) - 200) * 10000 + _number(F.substr(d, n - 3, F.lit(4))))
         .when(kind == "card", _number(F.substr(d, F.lit(2), free)))
         .when(kind == "abroad", _number(F.substr(d, F.lit(3), free))))
    half = F.floor(free / 2).cast("int")
    a = (F.when(kind == "address", 65536).when(kind == "date", 150).when(kind == "social", 898 * 99).when(kind == "phone", 80000)
         .otherwise(_power(free - half))).cast("bigint")
    b = (F.when(kind == "address", 65536).when(kind == "date", 487).when(kind == "social", 9999).when(kind == "phone", 80000)
         .otherwise(_power(half))).cast("bigint")
    return F.struct(x["match"].alias("match"), kind.alias("kind"), d.alias("digits"), a.alias("a"), b.alias("b"), v.alias("v"))


def _keyed(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *[p.cast("string") for p in parts], F.lit(key)), 256)


def _permuted(x: Column, key: str) -> Column:
    """``x`` with ``v`` permuted: the halves of the number are shifted in turn by a keyed hash of the other."""
    def shift(i: Column, half: Column) -> Column:
        return F.conv(F.substr(_keyed(key, x["kind"], x["a"], x["b"], i, half), F.lit(1), F.lit(15)), 16, 10).cast("bigint")

    def turn(s: Column, i: Column) -> Column:
        return F.struct(F.when(i % 2 == 1, (s["l"] + shift(i, s["r"])) % x["a"]).otherwise(s["l"]).alias("l"),
                        F.when(i % 2 == 0, (s["r"] + shift(i, s["l"])) % x["b"]).otherwise(s["r"]).alias("r"))

    start = F.struct(F.call_function("div", x["v"], x["b"]).alias("l"), (x["v"] % x["b"]).alias("r"))
    v = F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda s: s["l"] * x["b"] + s["r"])
    return F.struct(x["match"].alias("match"), x["kind"].alias("kind"), x["digits"].alias("digits"), F.when(x["v"].isNotNull(), v).alias("v"))


def _padded(value: Column, size) -> Column:
    return F.lpad(value.cast("string"), size, "0")


def _refilled(form: Column, digits: Column) -> Column:
    """``form`` with its digits replaced by ``digits`` in turn."""
    def put(s: Column, c: Column) -> Column:
        number = c.rlike("[0-9]")
        return F.struct(F.concat(s["text"], F.when(number, F.substr(digits, s["at"], F.lit(1))).otherwise(c)).alias("text"),
                        F.when(number, s["at"] + 1).otherwise(s["at"]).alias("at"))
    return F.aggregate(F.split(form, ""), F.struct(F.lit("").alias("text"), F.lit(1).alias("at")), put, lambda s: s["text"])


def _date_like(form: Column, days: Column) -> Column:
    """The day ``days`` after the first one in the notation of ``form``."""
    date = F.date_add(F.lit(FIRST_DAY).cast("date"), days.cast("int"))
    parts = F.split(form, "[-/.]")
    mark = F.regexp_extract(form, "[-/.]", 0)
    month_first = form.contains("/") & (parts[0].cast("int") <= 12)
    day, month = _padded(F.day(date), 2), _padded(F.month(date), 2)
    return (F.when(F.length(parts[0]) == 4, F.concat(F.year(date), mark, month, mark, day))
            .when(month_first, F.concat(month, mark, day, mark, F.year(date)))
            .otherwise(F.concat(day, mark, month, mark, F.year(date))))


def _rendered(x: Column, key: str) -> Column:
    """The pseudonym in the format of the match; the match itself if it failed validation."""
    m, kind, d, v, n = x["match"], x["kind"], x["digits"], x["v"], F.length(x["digits"])
    byte = lambda i: F.shiftright(v, 8 * i).bitwiseAND(255).cast("string")
    line, serial = 10000, 9999
    prefix, area = F.call_function("div", v, F.lit(line)), F.call_function("div", v, F.lit(serial * 99))
    payload = F.concat(F.substr(d, F.lit(1), F.lit(1)), _padded(v, n - 2))
    value = F.regexp_extract(m, "[=:]\\s*[\"']?(.*)$", 1)
    return F.coalesce(
        F.when(kind == "email", F.concat(F.substr(_keyed(key, kind, F.lower(m)), F.lit(1), F.lit(16)), F.lit("@pseudonym.invalid")))
        .when(kind == "credential", F.concat(F.substr(m, F.lit(1), F.length(m) - F.length(value)), F.substr(_keyed(key, kind, value), F.lit(1), F.least(F.length(value), F.lit(64)))))
        .when(kind == "access_key", F.concat(F.lit("AKIA"), F.upper(F.substr(_keyed(key, kind, m), F.lit(1), F.lit(16)))))
        .when(kind == "address", F.concat_ws(".", byte(3), byte(2), byte(1), byte(0)))
        .when(kind == "date", _date_like(m, v))
        .when(kind == "social", _refilled(m, F.concat(
            _padded(area + 1 + F.when(area >= 665, 1).otherwise(0), 3), _padded(F.call_function("div", v, F.lit(serial)) % 99 + 1, 2), _padded(v % serial + 1, 4))))
        .when(kind == "phone", _refilled(m, F.concat(
            F.substr(d, F.lit(1), n - 10), _padded(F.call_function("div", prefix, F.lit(800)) + 200, 3), _padded(prefix % 800 + 200, 3), _padded(v % line, 4))))
        .when(kind == "card", _refilled(m, F.concat(payload, ((10 - _luhn_sum(payload, 1) % 10) % 10).cast("string"))))
        .when(kind == "abroad", _refilled(m, F.concat(F.substr(d, F.lit(1), F.lit(2)), _padded(v, n - 2)))), m)


def pseudonymise(docs: DataFrame, key: str, column: str = "pii") -> DataFrame:
    """``docs`` with pseudonyms in ``text``, and ``column``: the kinds replaced, one entry for each place.

    A column of that name that ``docs`` already has is replaced.
    """
    columns = [c for c in docs.columns if c != column]
    # Query plans show what they compute with; the key itself is not among it.
    key = hashlib.sha256(b"pseudonyms of texts|" + key.encode()).hexdigest()
    matches = F.regexp_extract_all("text", F.lit(ANY), 0)
    values = F.transform(F.transform(F.transform(matches, _classify), _numbered), lambda x: _permuted(x, key))
    # The pieces between matches and the new values, put together in turn.
    found = docs.withColumn("__values", F.when(F.col("text").rlike("[0-9@=:]|AKIA"), values))
    some = F.size("__values") > 0
    text = F.array_join(F.flatten(F.zip_with(
        F.split("text", ANY, -1), F.transform("__values", lambda x: _rendered(x, key)), lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    kinds = F.array_compact(F.transform("__values", lambda x: x["kind"]))
    return found.select(*[F.when(some, text).otherwise(F.col("text")).alias("text") if c == "text" else F.col(c) for c in columns],
                        F.coalesce(kinds, F.array().cast("array<string>")).alias(column))


def pseudonym_key(spark: SparkSession) -> str:
    """The session's key, or a fresh one: without a key in the settings, values are linked within one run only."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(16)


def document_pseudonyms(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with pseudonyms for its personal data, and the number of places replaced."""
    done = pseudonymise(read(spark, folder, "documents").select("doc_id", "text"), pseudonym_key(spark))
    return done.select("doc_id", "text", F.size("pii").cast("long").alias("n_replaced"), F.array_sort(F.array_distinct("pii")).alias("kinds"))
