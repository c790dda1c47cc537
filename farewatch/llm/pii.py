"""Keyed pseudonyms for personal data in texts, built from SQL functions only.

Validated numbers and dates are permuted within their own format by a keyed
Feistel network: a card number becomes another valid card number, a date another
date. The permutation depends only on the key and the value, so equal values stay
linked across documents, while the original cannot be told without the key.
Values without a numeric format (mail addresses, credentials) become keyed tags.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farewatch.llm.columns import unused

# The countries whose IBANs have so many characters.
IBAN_COUNTRIES = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "LY|PT|ST", 26: "IS|TR", 27: "BI|DJ|FR|GR|IT|MC|MR|SM", 28: "AL|AZ|BY|CY|DO|GT|HN|HU|LB|NI|PL|SV",
    29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE", 31: "MT|SC", 32: "LC", 33: "RU",
}
# Whole, or in groups of four.
IBAN_FORMS = "|".join(
    rf"(?:{names})\d\d(?:[ -]?[0-9A-Z]{{4}}){{{n // 4 - 1}}}" + (rf"[ -]?[0-9A-Z]{{{n % 4}}}" if n % 4 else "")
    for n, names in IBAN_COUNTRIES.items()
)
# What is looked for; where several match at one position, the first does.
PATTERNS = {
    # A domain has at most 127 parts of up to 63 characters. Without these limits, texts full of dots exhaust the stack.
    "email": r"[A-Za-z0-9._%+-]{1,64}@[A-Za-z0-9-]{1,63}(?:\.[A-Za-z0-9-]{1,63}){0,125}\.[A-Za-z]{2,24}",
    "credential": (
        r"\b(?:AKIA|ASIA)[0-9A-Z]{16}\b|\bgh[pousr]_[0-9A-Za-z]{36,}\b|\bsk-[0-9A-Za-z_-]{20,}"
        r"|\b(?i:password|passwd|pwd|secret|token|api[_-]?key)[\"']?\s{0,3}[=:]\s{0,3}[\"']?[^\s\"'<>,;]{6,}[\"']?"
    ),
    "iban": rf"(?<![0-9A-Za-z])(?=[A-Z][A-Z]\d\d)(?:{IBAN_FORMS})(?![0-9A-Za-z])",
    "ip": r"(?<![\d.])\d{1,3}\.\d{1,3}\.\d{1,3}\.\d{1,3}(?!\d|\.\d)",
    "date": r"(?<!\d)(?:\d{4}-\d{2}-\d{2}|\d{2}\.\d{2}\.\d{4}|\d{2}/\d{2}/\d{4})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "card": r"(?<!\d)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3}|\d{4} \d{6} \d{5}|\d{4}-\d{6}-\d{5})(?!\d)",
    "phone": (
        r"(?<![\w+])(?:\+1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\d)"
        r"|(?<![\w+])\+[1-9]\d{0,2}(?:[ .-]?\(?\d{1,4}\)?){2,5}(?!\d|\.\d)"
    ),
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())
# A text without any of these characters or prefixes matches no pattern.
HINT = "[0-9@=:]|sk-|gh[pousr]_|AKIA|ASIA"
ROUNDS = 8
# 400 Gregorian years hold 146,097 = 189 x 773 days, which is the domain of the date permutation.
FIRST_DAY = "1800-01-01"
DATE_FORMATS = {"-": "yyyy-MM-dd", ".": "dd.MM.yyyy", "/": "MM/dd/yyyy"}
# Dates with slashes that have no such month are read day first. 88,497 = 9 x 9,833 days of the 400 years are after the 12th.
DAY_FIRST = "dd/MM/yyyy"


def _keyed_number(key: str, *parts: Column) -> Column:
    """A 60-bit keyed pseudorandom number."""
    inner = F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)
    return F.conv(F.substring(F.sha2(F.concat(F.lit(key), inner), 256), 1, 15), 16, 10).cast("long")


def _feistel(a: Column, b: Column, m: Column, n: Column, key: str, kind: Column) -> Column:
    """Permute the pairs ``(a, b)`` with ``a < m`` and ``b < n``: in turn, each half gains a keyed function of the other."""

    def mix(h: Column, step: Column) -> Column:
        on_a = step % 2 == 0
        return F.struct(
            F.when(on_a, F.pmod(h["a"] + _keyed_number(key, kind, step, h["b"]), m)).otherwise(h["a"]).alias("a"),
            F.when(on_a, h["b"]).otherwise(F.pmod(h["b"] + _keyed_number(key, kind, step, h["a"]), n)).alias("b"),
        )

    start = F.struct(a.cast("long").alias("a"), b.cast("long").alias("b"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, mix)


def _permuted_digits(digits: Column, key: str, kind: str) -> Column:
    """Another string of as many digits (2 to 34)."""
    right = F.floor(F.length(digits) / 2).cast("int")
    left = F.length(digits) - right
    power = lambda k: F.rpad(F.lit("1"), k + 1, "0").cast("long")
    halves = _feistel(
        F.substring(digits, F.lit(1), left), F.substring(digits, left + 1, right), power(left), power(right),
        key, F.concat_ws(":", F.lit(kind), F.length(digits)),
    )
    return F.concat(F.lpad(halves["a"].cast("string"), left, "0"), F.lpad(halves["b"].cast("string"), right, "0"))


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _laid_out(digits: Column, like: Column) -> Column:
    """``digits`` with the separators of ``like``."""
    seen = lambda i: F.length(_digits(F.substring(like, F.lit(1), i + 1)))
    return F.array_join(
        F.transform(
            F.split(like, ""),
            lambda c, i: F.when(c.rlike(r"\d"), F.substring(digits, seen(i), F.lit(1))).otherwise(c),
        ),
        "",
    )


def _check_digit(payload: Column) -> Column:
    """The Luhn digit that makes ``payload`` followed by it a valid card number."""
    doubled = lambda c, i: F.when(i % 2 == 0, c.cast("int") * 2 - F.when(c >= "5", 9).otherwise(0)).otherwise(c.cast("int"))
    total = F.aggregate(F.transform(F.split(F.reverse(payload), ""), doubled), F.lit(0), lambda s, x: s + x)
    return F.pmod(-total, F.lit(10)).cast("string")


def _card(value: Column, key: str) -> Column:
    """The first digit (the card network) stays, the check digit follows from the others."""
    digits = _digits(value)
    payload = F.substring(digits, F.lit(1), F.length(digits) - 1)
    valid = (F.right(digits, F.lit(1)) == _check_digit(payload)) & ~digits.rlike("^0")
    new = F.concat(F.left(digits, F.lit(1)), _permuted_digits(F.substring(payload, F.lit(2), F.length(payload)), key, "card"))
    # One-element arrays name a value, so that it is computed once.
    full = F.transform(F.array(new), lambda p: F.concat(p, _check_digit(p)))[0]
    return F.when(valid, F.transform(F.array(full), lambda d: _laid_out(d, value))[0]).otherwise(value)


def _iban_check(value: Column) -> Column:
    """The two check digits that the country and the account of an IBAN call for (modulo 97, letters count from 10)."""
    plain = F.regexp_replace(value, "[ -]", "")
    turned = F.concat(F.substring(plain, F.lit(5), F.length(plain)), F.left(plain, F.lit(2)), F.lit("00"))

    def add(rest: Column, c: Column) -> Column:
        return F.when(c >= "A", rest * 100 + F.ascii(c) - 55).otherwise(rest * 10 + F.ascii(c) - 48) % 97

    return F.lpad((98 - F.aggregate(F.split(turned, ""), F.lit(0), add)).cast("string"), 2, "0")


def _iban(value: Column, key: str) -> Column:
    """The country and the letters (of the bank) stay, the digits change, and the check digits follow from all."""
    digits = _digits(value)
    account = _permuted_digits(F.substring(digits, F.lit(3), F.length(digits)), key, "iban")
    laid = F.transform(F.array(account), lambda d: _laid_out(F.concat(F.lit("00"), d), value))
    full = lambda x: F.concat(F.left(x, F.lit(2)), _iban_check(x), F.substring(x, F.lit(5), F.length(x)))
    return F.when(F.substring(value, 3, 2) == _iban_check(value), F.transform(laid, full)[0]).otherwise(value)


def _phone(value: Column, key: str) -> Column:
    """The last ten digits change, or all but the first of a shorter number; so a number is linked with and without +1."""
    digits = _digits(value)
    n = F.length(digits)
    fixed = F.when(n >= 10, n - 10).otherwise(1)
    new = F.concat(F.left(digits, fixed), _permuted_digits(F.substring(digits, fixed + 1, n), key, "phone"))
    return F.when(n.between(8, 15), F.transform(F.array(new), lambda d: _laid_out(d, value))[0]).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    parts = F.transform(F.split(value, r"\."), lambda x: x.cast("int"))
    new = _feistel(
        parts[0] * 256 + parts[1], parts[2] * 256 + parts[3], F.lit(65536), F.lit(65536), key, F.lit("ip")
    )
    octets = lambda h: F.concat_ws(
        ".", F.floor(h["a"] / 256), F.pmod(h["a"], F.lit(256)), F.floor(h["b"] / 256), F.pmod(h["b"], F.lit(256))
    )
    return F.when(F.array_max(parts) <= 255, F.transform(F.array(new), octets)[0]).otherwise(value)


def _date_as(value: Column, layout: str, key: str) -> Column:
    first = F.lit(FIRST_DAY).cast("date")
    day = F.datediff(F.to_date(F.try_to_timestamp(value, F.lit(layout))), first)
    new = _feistel(F.floor(day / 773), F.pmod(day, F.lit(773)), F.lit(189), F.lit(773), key, F.lit("date"))
    shown = lambda h: F.date_format(F.date_add(first, (h["a"] * 773 + h["b"]).cast("int")), layout)
    return F.when(day.between(0, 146096), F.transform(F.array(new), shown)[0]).otherwise(value)


def _day_first(value: Column, key: str) -> Column:
    """A date after the 12th becomes another such date, which cannot be read month first either."""
    first = F.lit(FIRST_DAY).cast("date")
    date = F.to_date(F.try_to_timestamp(value, F.lit(DAY_FIRST)))
    month = (F.year(date) - 1800) * 12 + F.month(date) - 1
    # The place of a date among those after the 12th of a month, and that of a month's 13th.
    place = F.datediff(date, first) - 12 * (month + 1)
    start = lambda m: F.datediff(F.add_months(first, m), first) - 12 * m
    new = _feistel(F.floor(place / 9833), F.pmod(place, F.lit(9833)), F.lit(9), F.lit(9833), key, F.lit("day first"))

    def shown(h: Column) -> Column:
        at = (h["a"] * 9833 + h["b"]).cast("int")
        # 4,800 months share the places almost evenly, so the month is this one or a neighbour.
        near = F.floor(at * 4800 / 88497).cast("int")
        own = F.array_max(F.filter(F.sequence(near - 1, near + 1), lambda m: start(m) <= at))
        day = F.transform(F.array(own), lambda m: F.date_add(F.add_months(first, m), at - start(m) + 12))[0]
        return F.date_format(day, DAY_FIRST)

    valid = F.year(date).between(1800, 2199) & (F.dayofmonth(date) > 12)
    return F.when(valid, F.transform(F.array(new), shown)[0]).otherwise(value)


def _date(value: Column, key: str) -> Column:
    out = value
    for mark, layout in DATE_FORMATS.items():
        out = F.when(value.contains(mark), _date_as(value, layout, key)).otherwise(out)
    return F.when(value.rlike("^(?:1[3-9]|[23][0-9])/"), _day_first(value, key)).otherwise(out)


def _ssn(value: Column, key: str) -> Column:
    """Areas 001-899 but 666, groups 01-99 and serials 0001-9999 are valid; the result is valid too."""
    area, group, serial = (F.substring(value, *at).cast("int") for at in ((1, 3), (5, 2), (8, 4)))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    place = (area - 1 - (area > 666).cast("int")) * 99 + group - 1
    new = _feistel(place, serial - 1, F.lit(898 * 99), F.lit(9999), key, F.lit("ssn"))

    def shown(h: Column) -> Column:
        index = F.floor(h["a"] / 99)
        number = index + 1 + (index >= 665).cast("int")
        return F.concat_ws(
            "-", F.lpad(number.cast("string"), 3, "0"), F.lpad((F.pmod(h["a"], F.lit(99)) + 1).cast("string"), 2, "0"),
            F.lpad((h["b"] + 1).cast("string"), 4, "0"),
        )

    return F.when(valid, F.transform(F.array(new), shown)[0]).otherwise(value)


def _tag(value: Column, key: str, kind: str) -> Column:
    return F.concat(F.lit(f"<{kind}-"), F.lpad(F.lower(F.hex(_keyed_number(key, F.lit(kind), value))), 15, "0"), F.lit(">"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails the checks of its format stays as it is."""
    makers = {"email": lambda v: _tag(F.lower(v), key, "email"), "credential": lambda v: _tag(v, key, "credential")}
    makers |= {k: (lambda v, f=f: f(v, key)) for k, f in (("iban", _iban), ("ip", _ip), ("date", _date), ("ssn", _ssn), ("card", _card))}
    out = _phone(value, key)
    for kind, make in reversed(makers.items()):
        out = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), make(value)).otherwise(out)
    return out


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """``docs`` with the personal data of ``text`` replaced, and ``n_replaced`` (int) with the number of replaced values.

    Every row and every other column stays, but a column named ``n_replaced`` is
    overwritten. A null text stays null with 0 replacements. Texts are treated
    whole; rows are independent, so nothing is shuffled.
    """
    values, new_values = unused(docs, "values", "new_values")
    found = F.when(F.col("text").rlike(HINT), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)))
    glued = F.zip_with(
        F.split("text", ANY, -1), F.col(new_values), lambda piece, new: F.concat(piece, F.coalesce(new, F.lit("")))
    )
    changed = F.filter(F.arrays_zip(values, new_values), lambda x: x[values] != x[new_values])
    return (
        docs.withColumn(values, found)
        .withColumn(new_values, F.transform(values, lambda v: pseudonym(v, key)))
        .withColumn("n_replaced", F.coalesce(F.when(F.size(values) > 0, F.size(changed)), F.lit(0)))
        .withColumn("text", F.when(F.col("n_replaced") > 0, F.array_join(glued, "")).otherwise(F.col("text")))
        .drop(values, new_values)
    )
