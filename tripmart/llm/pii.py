"""Format-preserving pseudonyms for personal data in texts.

Payment cards, bank accounts, social security numbers, phone numbers, network
addresses and dates are validated and then permuted by a keyed Feistel network
within their own format: a card number becomes another valid card number with
the same grouping, a date another date written the same way.  Equal values
under one key get equal pseudonyms, so they stay linked across documents.
E-mail addresses have no numeric format; they get a keyed name in a reserved
domain.

Everything here is built from Spark's own expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.columns import free_names

ROUNDS = 8
FIRST_DAY = "1900-01-01"
#: Dates are permuted within this many squared days after FIRST_DAY (up to August 2099).
DAY_ROOT = 270

OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
#: Characters in a bank account number, by country.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU"}


def _iban_shape(length: int, countries: str) -> str:
    fours, rest = divmod(length - 4, 4)
    return (rf"(?:{countries.replace(' ', '|')})\d{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}"
            + (rf" ?[A-Z0-9]{{{rest}}}" if rest else ""))


#: What a value looks like before it is validated; the first kind that fits a place in the text is taken.
SHAPES = {
    "email": r"[A-Za-z0-9][A-Za-z0-9._%+-]{0,63}+@(?:[A-Za-z0-9-]{1,63}\.){1,8}[A-Za-z]{2,24}",
    "iban": r"(?=[A-Z]{2}\d{2})(?:" + "|".join(_iban_shape(n, c) for n, c in IBAN_LENGTHS.items()) + ")",
    "iso_date": r"\d{4}-\d{2}-\d{2}",
    "day_date": r"\d{2}[/.]\d{2}[/.]\d{4}",
    "ssn": r"\d{3}-\d{2}-\d{4}",
    "ip": rf"(?<!\d\.){OCTET}(?:\.{OCTET}){{3}}(?!\.\d)",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ .-]?\d{2,5}){1,4}|\(\d{3}\) ?\d{3}[ .-]\d{4}"
             r"|\d{3}[.-]\d{3}[.-]\d{4}",
}
#: Groups of digits up to a value of another kind; card numbers are looked for among them.
_OTHER = "(?!(?:" + "|".join(SHAPES.values()) + ")(?![A-Za-z0-9]))"
SHAPES["card"] = rf"(?=\d(?:[ -]?\d){{12}})\d++(?![A-Za-z])(?:[ -]{_OTHER}\d++(?![A-Za-z]))*+"
ANY_SHAPE = "(?<![A-Za-z0-9])(?:" + "|".join(SHAPES.values()) + ")(?![A-Za-z0-9])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, r"\D", "")


def _keyed(key: str, *parts: Column) -> Column:
    """A non-negative ``bigint`` that only the key's holder can compute."""
    digest = F.sha2(F.concat_ws("|", F.lit(key), *parts), 256)
    return F.conv(F.substring(digest, 1, 15), 16, 10).cast("bigint")


def feistel(left: Column, right: Column, left_size: Column, right_size: Column, key: str) -> Column:
    """Keyed permutation of pairs ``0 <= left < left_size, 0 <= right < right_size``, as a struct ``l, r``."""
    def one_round(pair: Column, i: Column) -> Column:
        moved = (pair["l"] + _keyed(key, i.cast("string"), pair["n"].cast("string"), pair["m"].cast("string"),
                                    pair["r"].cast("string")) % pair["n"]) % pair["n"]
        return F.struct(pair["r"].alias("l"), moved.alias("r"), pair["m"].alias("n"), pair["n"].alias("m"))

    start = F.struct(left.cast("bigint").alias("l"), right.cast("bigint").alias("r"),
                     left_size.cast("bigint").alias("n"), right_size.cast("bigint").alias("m"))
    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, one_round)


def permute_digits(digits: Column, key: str) -> Column:
    """A string of 2 to 30 digits permuted among the strings of its length."""
    half = F.floor(F.length(digits) / 2).cast("int")
    rest = F.length(digits) - half

    def power(n: Column) -> Column:
        return F.rpad(F.lit("1"), n + 1, "0").cast("bigint")

    pair = feistel(F.substring(digits, F.lit(1), half), F.substring(digits, half + 1, rest), power(half), power(rest),
                   key)
    return _let(pair, lambda p: F.concat(F.lpad(p["l"].cast("string"), half, "0"),
                                         F.lpad(p["r"].cast("string"), rest, "0")))


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once however often the body uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def _refill(written: Column, digits: Column) -> Column:
    """``written`` with its digits replaced, in order, by ``digits``; all other characters stay."""
    def put(char: Column, i: Column) -> Column:
        nth = F.length(_digits(F.substring(written, F.lit(1), i + 1)))
        return F.when(char.rlike(r"^\d$"), F.substring(digits, nth, F.lit(1))).otherwise(char)

    return F.array_join(F.transform(F.split(written, ""), put), "")


def luhn_sum(digits: Column) -> Column:
    """Luhn sum of a digit string (a multiple of ten for a valid card number)."""
    def weigh(char: Column, i: Column) -> Column:
        digit = char.cast("int")
        return F.when(i % 2 == 0, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), weigh), F.lit(0), lambda a, b: a + b)


def _is_card(digits: Column) -> Column:
    return F.when(F.length(digits).between(13, 19), luhn_sum(digits) % 10 == 0).otherwise(False)


def card_pieces(value: Column) -> Column:
    """``value`` cut into an array so that every card number among its groups of digits is a piece of its own.

    From the left, the longest valid number is taken.  One that is only a part
    of the value needs groups of three digits or more, as cards are written.
    """
    def cut(groups: Column) -> Column:
        def take(state: Column, i: Column) -> Column:
            def spans(n: Column) -> Column:
                span = F.slice(groups, i, n)
                written = (n == F.size(groups)) | F.forall(span, lambda g: F.length(_digits(g)) >= 3)
                return written & _is_card(_digits(F.array_join(span, "")))

            most = F.least(F.size(groups) - i + 1, F.lit(19))
            found = F.when(i >= state["next"], F.get(
                F.filter(F.sequence(most, F.lit(1), F.lit(-1)), spans), F.lit(0)))
            return _let(found, lambda n: F.when(n.isNull(), state).otherwise(F.struct(
                F.concat(state["cuts"], F.array(i, i + n)).alias("cuts"), (i + n).alias("next"))))

        start = F.struct(F.array(F.lit(1)).alias("cuts"), F.lit(1).alias("next"))
        cuts = F.aggregate(F.sequence(F.lit(1), F.size(groups)), start, take)["cuts"]
        return _let(F.concat(cuts, F.array(F.size(groups) + 1)), lambda c: F.transform(
            F.slice(c, F.lit(1), F.size(c) - 1),
            lambda at, k: F.array_join(F.slice(groups, at, F.element_at(c, k + 2) - at), "")))

    several = value.rlike(r"^\d+[ -][\d -]+$") & (F.length(_digits(value)) >= 13)
    return F.when(several, _let(F.split(value, r"(?=[ -])"), cut)).otherwise(F.array(value))


def _card(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        inner = permute_digits(F.substring(digits, F.lit(2), F.length(digits) - 2), key)
        body = F.concat(F.substring(digits, 1, 1), inner)
        check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
        return F.when(_is_card(digits), _refill(value, F.concat(body, check.cast("string")))).otherwise(value)

    return _let(_digits(value), renumber)


def _mod97(account: Column) -> Column:
    """Remainder of a bank account number (country and check digits first) by the IBAN rule."""
    moved = F.concat(F.substring(account, F.lit(5), F.length(account) - 4), F.substring(account, 1, 4))

    def add(total: Column, char: Column) -> Column:
        return F.when(char.rlike(r"\d"), (total * 10 + F.ascii(char) - 48) % 97).otherwise(
            (total * 100 + F.ascii(char) - 55) % 97)

    return F.aggregate(F.split(moved, ""), F.lit(0), add)


def _iban(value: Column, key: str) -> Column:
    def renumber(account: Column) -> Column:
        bank_digits = _digits(F.substring(account, F.lit(5), F.length(account) - 4))
        body = _let(_refill(F.substring(account, F.lit(5), F.length(account) - 4), permute_digits(bank_digits, key)),
                    lambda b: F.concat(F.lpad((98 - _mod97(F.concat(F.substring(account, 1, 2), F.lit("00"), b)))
                                              .cast("string"), 2, "0"), b))
        valid = F.length(account).between(15, 34) & (F.length(bank_digits) >= 2) & (_mod97(account) == 1)
        return F.when(valid, _refill(value, _digits(body))).otherwise(value)

    return _let(F.replace(value, F.lit(" "), F.lit("")), renumber)


def _ssn(value: Column, key: str) -> Column:
    area, group, serial = (F.split_part(value, F.lit("-"), F.lit(i)).cast("int") for i in (1, 2, 3))
    pair = feistel(area - 1 - F.when(area > 666, 1).otherwise(0), (group - 1) * 9999 + serial - 1, F.lit(898),
                   F.lit(99 * 9999), key)
    written = _let(pair, lambda p: F.concat_ws(
        "-", F.lpad((p["l"] + 1 + F.when(p["l"] >= 665, 1).otherwise(0)).cast("string"), 3, "0"),
        F.lpad((F.floor(p["r"] / 9999) + 1).cast("string"), 2, "0"), F.lpad((p["r"] % 9999 + 1).cast("string"), 4, "0")))
    valid = area.between(1, 899) & (area != 666) & (group > 0) & (serial > 0)
    return F.when(valid, written).otherwise(value)


def _ip(value: Column, key: str) -> Column:
    octet = [F.split_part(value, F.lit("."), F.lit(i)).cast("int") for i in (1, 2, 3, 4)]
    pair = feistel(octet[0] * 256 + octet[1], octet[2] * 256 + octet[3], F.lit(65536), F.lit(65536), key)
    return _let(pair, lambda p: F.concat_ws(".", F.floor(p["l"] / 256).cast("string"), (p["l"] % 256).cast("string"),
                                            F.floor(p["r"] / 256).cast("string"), (p["r"] % 256).cast("string")))


def _phone(value: Column, key: str) -> Column:
    def renumber(digits: Column) -> Column:
        # A number with and without its country code must get the same pseudonym; a leading 0 is no part of it.
        national = (F.length(digits) == 10) & ~digits.startswith("0")
        own = F.when(national, F.lit(10)).otherwise(F.least(F.length(digits) - 1, F.lit(10)))
        kept = F.length(digits) - own
        new = F.concat(F.substring(digits, F.lit(1), kept), permute_digits(F.substring(digits, kept + 1, own), key))
        return F.when(F.length(digits).between(8, 15), _refill(value, new)).otherwise(value)

    return _let(_digits(value), renumber)


def _date(value: Column, layouts: list[str], key: str) -> Column:
    """A date moved within 1900 to 2099, written in the layout it was read in; other text stays."""
    moved = []
    for layout in layouts:
        day = F.datediff(F.try_to_timestamp(value, F.lit(layout)).cast("date"), F.lit(FIRST_DAY).cast("date"))
        pair = feistel(F.floor(day / DAY_ROOT), day % DAY_ROOT, F.lit(DAY_ROOT), F.lit(DAY_ROOT), key)
        new = _let(pair, lambda p: F.date_add(F.lit(FIRST_DAY).cast("date"), (p["l"] * DAY_ROOT + p["r"]).cast("int")))
        moved.append(F.when(day.between(0, DAY_ROOT ** 2 - 1), F.date_format(new, layout)))
    return F.coalesce(*moved, value)


def _email(value: Column, key: str) -> Column:
    name = F.substring(F.sha2(F.concat_ws("|", F.lit(key), F.lit("email"), F.lower(value)), 256), 1, 12)
    return F.concat(F.lit("u"), name, F.lit("@example.org"))


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one matched value; a value that fails its kind's validation is returned unchanged."""
    def is_a(kind: str) -> Column:
        return value.rlike(f"^(?:{SHAPES[kind]})$")

    return (F.when(F.contains(value, F.lit("@")), _email(value, key))
            .when(is_a("iban"), _iban(value, key))
            .when(is_a("iso_date"), _date(value, ["yyyy-MM-dd"], key))
            .when(is_a("day_date"), _date(value, ["dd/MM/yyyy", "dd.MM.yyyy", "MM/dd/yyyy"], key))
            .when(is_a("ssn"), _ssn(value, key))
            .when(is_a("ip"), _ip(value, key))
            .when(is_a("phone"), _phone(value, key))
            .otherwise(_card(value, key)))


def pseudonymize(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_private") -> DataFrame:
    """``docs`` with the personal data in ``text_col`` replaced, and how many values were in ``count_col``.

    Texts without personal data are unchanged; NULL stays NULL with a count of
    0.  An existing ``count_col`` is replaced; all other columns are kept.
    """
    text = F.col(text_col)
    found = F.when(text.rlike(ANY_SHAPE), F.regexp_extract_all(text, F.lit(ANY_SHAPE), F.lit(0)))
    private, = free_names(docs, "private_values")
    values = docs.withColumn(private, F.transform(found, lambda v: F.transform(card_pieces(v), lambda p: F.struct(
        p.alias("old"), pseudonym(p, key).alias("new")))))
    parts = F.zip_with(F.split(text, ANY_SHAPE, -1), F.col(private),
                       lambda part, v: F.concat(part, F.coalesce(F.array_join(v["new"], ""), F.lit(""))))
    changed = F.filter(F.flatten(private), lambda v: v["old"] != v["new"])
    return values.withColumns({
        text_col: F.when(F.col(private).isNotNull(), F.array_join(parts, "")).otherwise(text),
        count_col: F.coalesce(F.size(changed), F.lit(0)).cast("bigint"),
    }).drop(private)
