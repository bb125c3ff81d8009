"""Format-preserving pseudonyms for personal data in text.

Card numbers, phone numbers, IP addresses, dates, e-mail addresses and access keys are replaced by others of the same
format: a keyed Feistel network permutes the values of a format, so equal values get equal pseudonyms in every
document, different values stay different, and the original needs the key.  A match is only replaced when it is
valid in its format: card numbers pass the Luhn check before and after, dates exist and stay within the same 400
years, address parts stay below 256.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 8

_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
# How the digits of card numbers are grouped: unbroken or with single spaces or hyphens.
_CARDS = ["[0-9]{13,19}", *("[ -]".join(f"[0-9]{{{n}}}" for n in sizes) for sizes in ((4, 4, 4, 4), (4, 4, 4, 4, 3), (4, 6, 5), (4, 6, 4), (4, 3, 3, 3), (6, 13)))]
# Groups of four can hold a card anywhere; three digits after them belong to it or are a security code.
_FOURS = r"[0-9]{4}(?:[ -][0-9]{4}(?![0-9]|[ -][0-9]{6}[ -])){3,}(?:[ -][0-9]{3}(?![0-9]|[ .-][0-9]{3}))?"
# Ten digits with or without a country code, or 8 to 15 digits after a plus sign in any grouping.
_TEN = r"(?:\([0-9]{3}\)[ .-]?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![.-]?[0-9])"
_PHONE = rf"\+[0-9]{{1,3}}[ .-]?{_TEN}|\+1[0-9]{{10}}(?![0-9])|\+[0-9](?:[ ./-]?\(?[0-9]\)?){{7,14}}(?![0-9])|(?<![0-9-])(?<![0-9]\.)(?:1[ .-])?{_TEN}"
# A name begins where a run of its characters does, or right after another match, so that long texts without spaces take linear time.
_MAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[._%+-]*+[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)++"
# What is looked for, in order of precedence where two formats begin at the same place.
FORMATS = {
    "email": _MAIL,
    "secret": r"(?<![A-Za-z0-9])(?:[0-9a-f]{32,64}|AKIA[0-9A-Z]{16})(?![A-Za-z0-9])|(?<=password=)[A-Za-z0-9]+",
    "ip": rf"(?<![0-9.])(?:{_OCTET}\.){{3}}{_OCTET}(?!\.?[0-9])",
    "date": r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{2}\.[0-9]{2}\.[0-9]{4}|[0-9]{2}/[0-9]{2}/[0-9]{4})(?![./-]?[0-9])",
    "phone": _PHONE,
    "card": rf"(?<![0-9])(?:{_FOURS}|{'|'.join(_CARDS)})(?![0-9])",
}
_WORDS, _NUMBERS = ("|".join(f"(?:{FORMATS[name]})" for name in names) for names in (("email", "secret"), ("ip", "date", "phone", "card")))
# All numbers begin with one of these characters, so elsewhere none of their patterns is tried.
ANY_FORMAT = rf"{_WORDS}|(?=[0-9+(])(?:{_NUMBERS})"

_ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
_HEX = ("0123456789abcdef",)
# Dates are days of the 400 years from here, after which the calendar repeats: 146097 = 189 * 773 of them.
_FIRST_DAY, _WEEKS, _REST = "1800-01-01", 189, 773


def _digest(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), *(p.cast("string") for p in parts)), 256)


def _number(digest: Column, at: Column | int, digits: int) -> Column:
    at = F.lit(at) if isinstance(at, int) else at
    return F.conv(digest.substr(at, F.lit(digits)), 16, 10).cast("long")


def permute_text(text: Column, key: str, alphabets: tuple[str, ...] = _ALPHABETS, then: Callable[[Column], Column] = lambda x: x) -> Column:
    """Permute the strings that have the same kinds of characters in the same places.

    Each character moves within its alphabet; others, such as separators, stay.  ``then`` makes the result
    from the permuted string and can use it several times: it is computed once.
    """

    def shifted(half: Column, digest: Column) -> Column:
        def move(c: Column, i: Column) -> Column:
            by, out = _number(digest, (i % 16) * 4 + 1, 4), c
            for letters in alphabets:
                place = F.instr(F.lit(letters), c)
                out = F.when((c != "") & (place > 0), F.lit(letters).substr(F.pmod(place - 1 + by, F.lit(len(letters))).cast("int") + 1, F.lit(1))).otherwise(out)
            return out

        return F.array_join(F.transform(F.split(half, ""), move), "")

    cut = F.floor(F.length(text) / 2).cast("int")
    start = F.struct(text.substr(F.lit(1), cut).alias("l"), text.substr(cut + 1, F.length(text)).alias("r"))
    turn = lambda x, i: F.struct(x["r"].alias("l"), shifted(x["l"], _digest(key, i, x["r"])).alias("r"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: then(F.concat(x["l"], x["r"])))


def permute_number(number: Column, key: str, left: int, right: int, then: Callable[[Column], Column] = lambda x: x) -> Column:
    """Permute the numbers from 0 to ``left * right - 1``; ``then`` as in :func:`permute_text`."""
    start = F.struct(F.floor(number / right).cast("long").alias("l"), F.pmod(number, F.lit(right)).cast("long").alias("r"))

    def turn(x: Column, i: Column) -> Column:
        one = F.struct(F.pmod(x["l"] + _number(_digest(key, i, x["r"]), 1, 12), F.lit(left)).alias("l"), x["r"].alias("r"))
        two = F.struct(x["l"].alias("l"), F.pmod(x["r"] + _number(_digest(key, i, x["l"]), 1, 12), F.lit(right)).alias("r"))
        return F.when(i % 2 == 1, one).otherwise(two)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, turn, lambda x: then(x["l"] * right + x["r"]))


def _email(value: Column, key: str) -> Column:
    return F.concat(permute_text(F.substring_index(value, "@", 1), key), F.lit("@"), F.substring_index(value, "@", -1))


def _secret(value: Column, key: str) -> Column:
    fixed = value.startswith("AKIA")
    return (
        F.when(fixed, F.concat(F.lit("AKIA"), permute_text(value.substr(F.lit(5), F.length(value)), key)))
        .when(value.rlike("^[0-9a-f]+$"), permute_text(value, key, _HEX))
        .otherwise(permute_text(value, key))
    )


def _ip(value: Column, key: str) -> Column:
    parts = F.split(value, r"\.")
    number = sum((F.get(parts, F.lit(i)).cast("long") * 256 ** (3 - i) for i in range(1, 4)), F.get(parts, F.lit(0)).cast("long") * 256**3)
    octet = lambda n, i: F.pmod(F.shiftright(n, 8 * i), F.lit(256)).cast("string")
    return permute_number(number, key, 1 << 16, 1 << 16, lambda n: F.concat_ws(".", *(octet(n, i) for i in (3, 2, 1, 0))))


def _date(value: Column, key: str) -> Column:
    iso = F.regexp_replace(F.regexp_replace(value, r"^(..)\.(..)\.(....)$", "$3-$2-$1"), "^(..)/(..)/(....)$", "$3-$1-$2")
    day = F.datediff(iso.try_cast("date"), F.lit(_FIRST_DAY).cast("date")).cast("long")
    other = F.date_add(F.lit(_FIRST_DAY).cast("date"), permute_number(day, key, _WEEKS, _REST).cast("int"))
    form = lambda pattern: F.date_format(other, pattern)
    shown = F.when(value.contains("."), form("dd.MM.yyyy")).when(value.contains("/"), form("MM/dd/yyyy")).otherwise(form("yyyy-MM-dd"))
    return F.when((day >= 0) & (day < _WEEKS * _REST), shown)


def _phone(value: Column, key: str) -> Column:
    country = F.regexp_extract(value, r"^(?:\+(?:[17]|[0-9]{1,3}(?![0-9])|[0-9]{2})|1(?=[ .-])) ?", 0)
    return F.concat(country, permute_text(value.substr(F.length(country) + 1, F.length(value)), key))


def _card(value: Column, key: str) -> Column:
    """Replace each valid card number among the digit groups of ``value``."""
    digits = lambda c: F.regexp_replace(c, "[ -]", "")

    def checked(body: Column) -> Column:
        check = F.filter(F.sequence(F.lit(0), F.lit(9)), lambda d: F.call_function("luhn_check", F.concat(digits(body), d.cast("string"))))
        return F.concat(body, F.get(check, F.lit(0)).cast("string"))

    other = lambda card: permute_text(card.substr(F.lit(1), F.length(card) - 1), key, then=checked)

    # Looking ahead finds groupings that overlap.
    every = F.concat(*(F.regexp_extract_all(value, F.lit(rf"(?<![0-9])(?=({p})(?![0-9]))"), F.lit(1)) for p in _CARDS))
    valid = F.filter(every, lambda c: F.call_function("luhn_check", digits(c)))
    return F.aggregate(valid, value, lambda text, card: F.replace(text, card, other(card)))


_REPLACE: dict[str, Callable[[Column, str], Column]] = {"email": _email, "secret": _secret, "ip": _ip, "date": _date, "phone": _phone, "card": _card}


def pseudonym(value: Column, key: str) -> Column:
    """Pseudonym of one match of :data:`ANY_FORMAT`; what is not valid in its format stays."""
    out = None
    for name, pattern in FORMATS.items():
        whole = value.rlike(rf"\A(?:{pattern})\z") if name != "secret" else value.rlike(r"\A[A-Za-z0-9]*[A-Za-z][A-Za-z0-9]*\z")
        made = _REPLACE[name](value, f"{key}|{name}")
        out = F.when(whole, made) if out is None else out.when(whole, made)
    return F.coalesce(out, value)


def pseudonymise(docs: DataFrame, key: str, column: str = "text") -> DataFrame:
    """Replace personal data in ``column``; all other columns and rows stay as they are.

    Adds ``n_pseudonyms``, the number of values replaced (cards with only a space between them can count as one);
    an input column of that name is replaced.  Null texts stay null.  Repeated rows stay repeated and change
    alike.  Texts of any length are read whole, in time that grows with their length.  An empty table gives an empty result.
    """
    text = F.col(column)
    taken = {c.lower() for c in docs.columns}
    found, new = (next(n for i in range(len(taken) + 1) if (n := f"{name}_{i}") not in taken) for name in ("found", "new"))
    matches = F.when(text.rlike(ANY_FORMAT), F.regexp_extract_all(text, F.lit(ANY_FORMAT), F.lit(0))).otherwise(F.array().cast("array<string>"))
    marked = docs.withColumn(found, matches).withColumn(new, F.transform(found, lambda v: pseudonym(v, key)))
    between = F.split(text, ANY_FORMAT, -1)
    joined = F.array_join(F.flatten(F.zip_with(between, new, lambda a, b: F.array(a, F.coalesce(b, F.lit(""))))), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda x: x))
    return (
        marked.withColumn(column, F.when(F.size(found) > 0, joined).otherwise(text))
        .withColumn("n_pseudonyms", F.greatest(changed, F.lit(0)))
        .drop(found, new)
    )
