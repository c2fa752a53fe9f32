"""Pseudonyms for personal data that keep its format.

Card numbers, bank accounts (IBAN), phone numbers, social security numbers, IP addresses, dates and e-mail names are
replaced by others of the same form. A keyed Feistel network permutes all values of a format: equal values get
equal pseudonyms in every document, different values different ones, and the key takes them back.
"""

from __future__ import annotations

from collections.abc import Callable
from hashlib import sha256

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Characters of an IBAN in each country.
IBAN_SIZES = {
    15: "NO", 16: "BE", 18: "DK|FI|FO|GL|NL", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|XK", 21: "CH|HR|LI|LV", 22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA",
    23: "AE|GI|IL|IQ|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|SM", 28: "AL|AZ|BY|CY|DO|GT|HU|LB|PL|SV",
    29: "BR|PS|QA|UA", 30: "JO|KW|MU", 31: "MT",
}
IBAN = "|".join(rf"(?:{countries})\d\d(?: ?[A-Z0-9]){{{size - 4}}}" for size, countries in IBAN_SIZES.items())
#: The next digit of an international phone number in any grouping, unless a number as long as a card's starts there.
NEXT = r"(?:\d|[ .()/-]{1,3}(?!\d{4}[ -]?\d{4,6}[ -]?\d{4}[ -]?\d)\d)"
#: Country codes of phone numbers; none is the start of another.
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3})"
#: What each kind looks like. The kinds are tried in this order; digits next to a number rule it out.
KINDS = {
    "email": r"(?<![\w.+-])[A-Za-z0-9._+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}\d\d)(?:{IBAN})(?![A-Za-z0-9])",
    "ip": rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    "date": r"(?<![\d./-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![./-]?\d)",
    "phone": rf"(?<![\d+])(?:\+1{NEXT}{{10}}|\+[2-9]{NEXT}{{7,14}}|(?:\+\d{{1,3}}[ .-]?)?(?:\(\d{{3}}\) ?|\d{{3}}[.-])\d{{3}}[ .-]?\d{{4}})(?!\d)",
    "ssn": r"(?<![\d-])\d{3}-\d\d-\d{4}(?![\d-])",
    "card": r"(?<!\d)[2-6]\d{3}(?:(?:[ -]?\d{4}){2}[ -]?\d{1,7}|[ -]?\d{6}[ -]?\d{4,5})(?!\d)",
}
ANY = "|".join(KINDS.values())
#: Days among which dates change places, about ten years, as 44 x 83.
ERA, ERA_PARTS = 3652, (44, 83)
#: Days after the 12th of a month in about ten years, as 28 x 79, and in the 400 years after which the calendar repeats.
LATE, LATE_PARTS, ALL_LATE = 2212, (28, 79), 88_497
#: How a key stands in a query plan, so that Spark can hide it.
SECRET, HIDDEN = "feistel-", "spark.sql.redaction.string.regex"


def pseudonymize(
    docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text", restore: bool = False
) -> DataFrame:
    """Replace personal data in whole texts; with ``restore``, take the pseudonyms of the same key back.

    A value must be valid: card numbers pass the Luhn check (and still do afterwards), IBANs have the right check digits (likewise), dates exist, the parts of an
    address are at most 255. Dates with slashes are read with the month first, or else with the day first. Anything else, such as other long numbers, stays. The host of an e-mail address, the first digit of a card number
    and the country code of a phone number or an IBAN stay as well. Returns the id, the new text and ``n_values`` (long), the values replaced. A null
    text stays null with none; repeated rows get the same result. Other columns are ignored. A date moves within about ten years.

    Keep the key secret and outside the data. The session is told to hide it when it explains plans; event logs may still hold it, so keep them private.
    """
    if not key:
        raise ValueError("pseudonyms need a key")
    conf = docs.sparkSession.conf
    if SECRET not in (hidden := conf.get(HIDDEN, None) or ""):
        conf.set(HIDDEN, "|".join(filter(None, [hidden, SECRET + "[0-9a-f]+"])))
    key = SECRET + sha256(key.encode()).hexdigest()[:32]
    text = F.col(text_col)
    values = F.regexp_extract_all(text, F.lit(ANY), F.lit(0))
    changed = F.transform(values, lambda v: _pseudonym(v, key, restore))
    parts = F.zip_with(F.split(text, ANY, -1), "changed", lambda gap, v: F.concat(gap, F.coalesce(v["to"], F.lit(""))))
    some = docs.select(F.col(id_col), text.alias(text_col), F.when(text.rlike(ANY), changed).alias("changed"))
    return some.select(
        id_col,
        F.when(F.col("changed").isNull(), text).otherwise(F.array_join(parts, "")).alias(text_col),
        F.coalesce(F.size(F.filter("changed", lambda v: v["valid"])), F.lit(0)).cast("long").alias("n_values"),
    ).withColumn("n_values", F.greatest("n_values", F.lit(0)))


def _pseudonym(value: Column, key: str, restore: bool) -> Column:
    """What stands in place of one value, and whether it was valid."""
    network = lambda items, sizes: _feistel(items, sizes, key, restore)
    is_kind = {kind: value.rlike(rf"^(?:{pattern})$") for kind, pattern in KINDS.items()}
    name = F.substring_index(value, "@", 1)
    code = F.length(F.regexp_extract(value, COUNTRY, 0))
    new = (
        F.when(is_kind["email"], F.concat(_shifted(name, F.lit(0), network), F.substr(value, F.length(name) + 1)))
        .when(is_kind["iban"], F.when(_with_checks(value) == value, _once(_shifted(value, F.lit(4), network), _with_checks)))
        .when(is_kind["ip"], F.array_join(network(F.split(value, r"\.").cast("array<int>"), F.array_repeat(F.lit(256), 4)), "."))
        .when(is_kind["date"], _other_date(value, network))
        .when(is_kind["phone"], _shifted(value, code, network))
        .when(is_kind["ssn"], _shifted(value, F.lit(0), network))
        .when(_luhn(value) % 10 == 0, _other_card(value, network))
    )
    return F.struct(F.coalesce(new, value).alias("to"), new.isNotNull().alias("valid"))


def _feistel(items: Column, sizes: Column, key: str, restore: bool) -> Column:
    """Permute lists of numbers, the i-th from 0 to below ``sizes[i]``.

    In each round, one half is shifted by amounts that depend on the key and the other half.
    """
    half = F.floor(F.size(items) / 2).cast("int")
    cut = lambda x, first: F.slice(x, F.lit(1), half) if first else F.slice(x, half + 1, F.size(x))
    state = lambda *parts: F.struct(*(p.alias(n) for n, p in zip("lrmn", parts, strict=True)))

    def shifted(half: Column, sizes: Column, other: Column, turn: Column) -> Column:
        def one(x: Column, i: Column) -> Column:
            seed = F.concat_ws("|", F.lit(key), turn, i, F.array_join(other, ","))
            amount = F.conv(F.substring(F.sha2(seed, 256), 1, 12), 16, 10).cast("long")
            return F.pmod(x - amount if restore else x + amount, sizes[i]).cast("int")

        return F.transform(half, one)

    if restore:
        step = lambda s, turn: state(shifted(s["r"], s["n"], s["l"], turn), s["l"], s["n"], s["m"])
    else:
        step = lambda s, turn: state(s["r"], shifted(s["l"], s["m"], s["r"], turn), s["n"], s["m"])
    turns = F.array(*map(F.lit, reversed(range(ROUNDS)) if restore else range(ROUNDS)))
    start = state(cut(items, True), cut(items, False), cut(sizes, True), cut(sizes, False))
    return F.aggregate(turns, start, step, lambda s: F.concat(s["l"], s["r"]))


def _shifted(value: Column, fixed: Column, network) -> Column:
    """Letters and digits after the first ``fixed`` characters become others of their kind."""
    characters = F.split(value, "")
    first = lambda c: F.when(c.between("0", "9"), 48).when(c.between("a", "z"), 97).when(c.between("A", "Z"), 65)
    free = F.transform(characters, lambda c, i: F.when(i >= fixed, first(c)))
    sizes = F.transform(free, lambda f: F.when(f.isNull(), 1).when(f == 48, 10).otherwise(26))
    items = F.zip_with(characters, free, lambda c, f: F.coalesce(F.ascii(c) - f, F.lit(0)))
    pairs = F.arrays_zip(characters.alias("c"), free.alias("f"))
    return F.array_join(F.zip_with(pairs, network(items, sizes), lambda p, v: F.coalesce(F.char(p["f"] + v), p["c"])), "")


def _luhn(value: Column) -> Column:
    """Sum of the digits, every second one from the right doubled."""
    digits = F.reverse(F.split(F.regexp_replace(value, r"\D", ""), "").cast("array<int>"))
    weighed = F.transform(digits, lambda d, i: F.when(i % 2 == 0, d).when(d > 4, 2 * d - 9).otherwise(2 * d))
    return F.aggregate(weighed, F.lit(0), lambda a, b: a + b)


def _other_card(value: Column, network) -> Column:
    """All digits but the first are permuted; the last one is what the Luhn check then asks for."""
    body = _shifted(F.substr(value, F.lit(1), F.length(value) - 1), F.lit(1), network)
    return F.concat(body, F.pmod(-_luhn(F.concat(body, F.lit("0"))), F.lit(10)).cast("string"))


def _once(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then`` of a value that is computed once, however often ``then`` uses it."""
    return F.transform(F.array(value), then)[0]


def _with_checks(iban: Column) -> Column:
    """The IBAN with the check digits that it should have: with them, it is 1 modulo 97, letters read as 10 to 35."""
    turned = F.concat(F.substr(iban, F.lit(5)), F.substr(iban, F.lit(1), F.lit(2)), F.lit("00"))
    characters = F.split(F.regexp_replace(turned, " ", ""), "")
    step = lambda rest, c: F.when(c <= "9", rest * 10 + F.ascii(c) - 48).otherwise(rest * 100 + F.ascii(c) - 55) % 97
    checks = F.lpad((98 - F.aggregate(characters, F.lit(0), step)).cast("string"), 2, "0")
    return F.concat(F.substr(iban, F.lit(1), F.lit(2)), checks, F.substr(iban, F.lit(5)))


def _other_date(value: Column, network) -> Column:
    """Another day of the same ten years in the same notation; null if the day does not exist."""
    out = F.lit(None).cast("string")
    for mark, form in ((".", "dd.MM.yyyy"), ("/", "MM/dd/yyyy"), ("-", "yyyy-MM-dd")):
        day = F.datediff(F.try_to_timestamp(value, F.lit(form)).cast("date"), F.lit("2000-01-01").cast("date"))
        place = F.pmod(day, F.lit(ERA))
        parts = network(F.array(F.floor(place / ERA_PARTS[1]).cast("int"), (place % ERA_PARTS[1]).cast("int")), F.array(*map(F.lit, ERA_PARTS)))
        other = day - place + parts[0] * ERA_PARTS[1] + parts[1]
        out = F.when(value.contains(mark), F.date_format(F.date_add(F.lit("2000-01-01").cast("date"), other), form)).otherwise(out)
    return F.coalesce(out, F.when(value.contains("/"), _other_late_day(value, network)))


def _other_late_day(value: Column, network) -> Column:
    """Another day after the 12th for a date that can only be read with the day first, so that the new one can't be read otherwise."""
    start = F.lit("2000-01-01").cast("date")
    date = F.try_to_timestamp(value, F.lit("dd/MM/yyyy")).cast("date")
    months = 12 * (F.year(date) - 2000) + F.month(date) - 1
    nth = F.datediff(date, start) - 12 * (months + 1)  # among the days after the 12th
    place = F.pmod(nth, F.lit(LATE))
    parts = network(F.array(F.floor(place / LATE_PARTS[1]).cast("int"), (place % LATE_PARTS[1]).cast("int")), F.array(*map(F.lit, LATE_PARTS)))

    def written(other: Column) -> Column:
        about = F.floor(other * 4800 / ALL_LATE).cast("int")
        begun = lambda month: F.datediff(F.add_months(start, month), start) - 12 * month <= other
        month = F.array_max(F.filter(F.sequence(about - 2, about + 2), begun))
        return F.date_format(F.date_add(start, other + 12 * (month + 1)), "dd/MM/yyyy")

    return _once(_once(parts, lambda p: nth - place + p[0] * LATE_PARTS[1] + p[1]), written)
