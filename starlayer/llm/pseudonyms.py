"""Format-preserving pseudonyms for personal data, in SQL expressions only.

Each value is found by its form, validated (check digit, octet range, calendar)
and permuted within its own format by a keyed Feistel network: a card number
becomes another valid card number, a date another date. One value always
becomes the same pseudonym, so documents stay linked; the mapping can't be told
without the key.
"""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROUNDS = 6

EMAIL = r"(?<![\w.+-])[A-Za-z0-9][A-Za-z0-9._%+-]*+@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IPV4 = r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)"
CARD = r"(?<!\w)(?:\d{13,19}|\d{4}(?: \d{4}){3}|\d{4}(?:-\d{4}){3})(?!\w)"
PHONE = r"(?<![\w+])(?:\+?\d{1,3}[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}(?!\w)"
#: A country code, perhaps a trunk zero in brackets, and groups of any length.
ABROAD = (
    r"(?<![\w+])\+(?=(?:[ ./()-]{0,3}\d){8})[1-9]\d{0,2}(?:[ ./-]?\(0\))?[ ./-]?(?:\(\d{1,5}\)|\d{1,5})(?:[ ./-]?\d{2,8}){1,4}(?!\w)"
)
#: National numbers as grouped in France, in Germany and Britain, and in Spain.
NATIONAL = (
    r"(?<![\w+])(?!\d{4}(?:[ -]\d{4}){3})(?:0\d(?:[ .-]\d{2}){4}"
    r"|(?:\(0\d{2,4}\) ?|0\d{2,4}[ /-])(?:\d{5,8}|\d{3,4}[ -]\d{3,4}|\d{3}[ -]\d{2}[ -]\d{2})"
    r"|(?<!\d[ .,])[6-9]\d{2}(?:(?: \d{3}){2}|(?: \d{2}){3})(?! \d{3}(?!\d)))(?!\w)"
)
#: Country codes have one to three digits, told by the first two.
COUNTRY = r"1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3}"
SOCIAL = r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])"
DATE = r"(?<![\w./-])(?:\d{4}-\d{1,2}-\d{1,2}|\d{4}/\d{1,2}/\d{1,2}|\d{1,2}([./-])\d{1,2}\1\d{4})(?:(?=T\d\d)|(?![\w/-]|\.\d))"
ACCESS_KEY = r"(?<!\w)(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,64})(?!\w)"
#: The date's group must be the first, as its pattern refers to it by number.
ANY = "|".join([DATE, EMAIL, IPV4, CARD, PHONE, ABROAD, NATIONAL, SOCIAL, ACCESS_KEY])

#: Four years from a leap year on, by days since their first one: the days up to the 12th of a month, and the later ones.
#: These are permuted apart, as of a date like 05/07/1987 either number may be the day.
FOUR_YEARS = [date(2000, 1, 1) + timedelta(i) for i in range(1461)]
EARLY_DAYS = [i for i, day in enumerate(FOUR_YEARS) if day.day <= 12]
LATER_DAYS = [i for i, day in enumerate(FOUR_YEARS) if day.day > 12]
#: Dates stay in their hundred years, of which one begins with this year. These have so many early and later days.
HUNDRED_YEARS_FROM = 1932
EARLY_SIZES, LATER_SIZES = (120, 120), (125, 177)


def _feistel(left: Column, right: Column, step: Callable[[Column, Column, Column, int], Column]) -> Column:
    """Change the halves in turn, each by a step that depends on the other; returns (left, right)."""
    state = F.struct(left.alias("l"), right.alias("r"))
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        state,
        lambda s, k: F.when(k % 2 == 0, F.struct(step(s["l"], s["r"], k, 0).alias("l"), s["r"].alias("r"))).otherwise(
            F.struct(s["l"].alias("l"), step(s["r"], s["l"], k, 1).alias("r"))
        ),
    )


def _keyed(key: str, other: Column, k: Column) -> Column:
    return F.sha2(F.concat_ws("|", F.lit(key), k.cast("string"), other.cast("string")), 256)


def _number(hexes: Column) -> Column:
    return F.conv(hexes, 16, 10).cast("long")


def permute_pair(left: Column, right: Column, sizes: tuple[int | Column, int | Column], key: str) -> Column:
    """Permute pairs of whole numbers below ``sizes``; returns a struct (l, r)."""
    return _feistel(
        left.cast("long"),
        right.cast("long"),
        lambda mine, other, k, side: (mine + _number(F.substring(_keyed(key, other, k), 1, 12))) % sizes[side],
    )


def permute_text(text: Column, key: str, letters: int = 26) -> Column:
    """Permute texts of one form: digits stay digits, small and capital letters stay such, the rest stays.

    ``letters`` is how many letters of the alphabet the texts use.
    """

    def shift(char: Column, by: Column) -> Column:
        def turned(first: str, size: int) -> Column:
            return F.char((F.ascii(char) - ord(first) + by) % size + ord(first))

        return (
            F.when(char.between("0", "9"), turned("0", 10))
            .when(char.between("a", "z"), turned("a", letters))
            .when(char.between("A", "Z"), turned("A", letters))
            .otherwise(char)
        )

    def step(mine: Column, other: Column, k: Column, side: int) -> Column:
        stream = _keyed(key, other, k)
        return F.array_join(
            F.transform(F.split(mine, ""), lambda c, i: shift(c, _number(F.substr(stream, i * 4 % 64 + 1, F.lit(4))))), ""
        )

    half = F.floor(F.length(text) / 2).cast("int")
    both = _feistel(F.substr(text, F.lit(1), half), F.substr(text, half + 1), step)
    return F.concat(both["l"], both["r"])


def luhn_sum(digits: Column) -> Column:
    """The check sum of a card number; a valid one is a multiple of 10."""

    def worth(c: Column, i: Column) -> Column:
        twice = c.cast("int") * (1 + i % 2)
        return twice - F.when(twice > 9, 9).otherwise(0)

    return F.aggregate(F.transform(F.split(F.reverse(digits), ""), worth), F.lit(0), lambda a, b: a + b)


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced in order."""
    return F.array_join(
        F.transform(
            F.split(value, ""),
            lambda c, i: F.when(
                c.between("0", "9"),
                F.substr(digits, F.length(F.regexp_replace(F.substr(value, F.lit(1), i + 1), r"\D", "")), F.lit(1)),
            ).otherwise(c),
        ),
        "",
    )


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value worked out once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def permute_day(day: Column, key: str) -> Column:
    """Another day within the same hundred years; days up to the 12th of a month stay such."""

    def permuted(day: Column) -> Column:
        early = F.dayofmonth(day) <= 12
        left, right = (F.when(early, a).otherwise(b) for a, b in zip(EARLY_SIZES, LATER_SIZES))
        days = F.when(early, F.lit(EARLY_DAYS)).otherwise(F.lit(LATER_DAYS))
        size = F.when(early, len(EARLY_DAYS)).otherwise(len(LATER_DAYS))
        since = F.pmod(F.year(day) - HUNDRED_YEARS_FROM, F.lit(100))
        alike = F.make_date(2000 + since % 4, F.month(day), F.dayofmonth(day))
        place = F.floor(since / 4) * size + F.array_position(days, F.datediff(alike, F.lit(FOUR_YEARS[0]))) - 1

        def moved(place: Column) -> Column:
            return _with(permute_pair(F.floor(place / right), place % right, (left, right), key), lambda p: p["l"] * right + p["r"])

        def at(place: Column) -> Column:
            alike = F.date_add(F.lit(FOUR_YEARS[0]), F.element_at(days, (place % size + 1).cast("int")))
            years = F.year(day) - since + F.floor(place / size) * 4 - 2000
            return _with(alike, lambda d: F.try_to_date(F.format_string("%04d-%s", years + F.year(d), F.date_format(d, "MM-dd")), "yyyy-MM-dd"))

        # Some hundred years lack one leap day; what falls on it moves once more.
        return _with(_with(place, moved), lambda p: F.coalesce(at(p), at(moved(p))))

    return _with(day, permuted)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value; a value that fails its validation stays as it is."""
    digits = F.regexp_replace(value, r"\D", "")
    n = F.length(digits)

    local, domain = F.substring_index(value, "@", 1), F.substring_index(value, "@", -1)
    email = F.concat(permute_text(local, key), F.lit("@"), domain)

    octets = F.transform(F.split(value, r"\."), lambda o: o.cast("long"))
    moved = permute_pair(octets[0] * 256 + octets[1], octets[2] * 256 + octets[3], (65536, 65536), key)
    address = F.concat_ws(".", *(part for half in ("l", "r") for part in (F.floor(moved[half] / 256), moved[half] % 256)))

    body = permute_text(F.substr(digits, F.lit(1), n - 1), key)
    check = (10 - luhn_sum(F.concat(body, F.lit("0"))) % 10) % 10
    card = _refill(value, F.concat(body, check.cast("string")))

    phone = _refill(value, F.concat(F.substr(digits, F.lit(1), n - 10), permute_text(F.substr(digits, n - 9, F.lit(10)), key)))
    before = F.when(value.startswith("+"), F.regexp_extract(digits, f"^(?:{COUNTRY})0?", 0)).otherwise(F.regexp_extract(digits, "^0?", 0))
    other_phone = _refill(value, F.concat(before, permute_text(F.substr(digits, F.length(before) + 1), key)))
    social = _refill(value, permute_text(digits, key))

    def written(day: Column, form: str) -> Column:
        """The day in ``form``, with leading zeros only if the value has all digits."""
        return F.when(F.length(value) == 10, F.date_format(day, form.replace("d", "dd").replace("M", "MM"))).otherwise(F.date_format(day, form))

    year_first = value.rlike(r"^\d{4}[/-]")
    dashed = F.regexp_replace(value, "[./]", "-")
    day_first, month_first, ordered = (F.try_to_timestamp(dashed, F.lit(form)).cast("date") for form in ("d-M-yyyy", "M-d-yyyy", "yyyy-M-d"))
    day = F.when(year_first, ordered).otherwise(F.coalesce(day_first, month_first))
    new_day = F.when(F.year(day).between(HUNDRED_YEARS_FROM % 100 + 100, HUNDRED_YEARS_FROM % 100 + 9899), permute_day(day, key))
    new_date = _with(
        new_day,
        lambda d: F.when(year_first, written(d, "yyyy-M-d")).when(day_first.isNotNull(), written(d, "d-M-yyyy")).otherwise(written(d, "M-d-yyyy")),
    )
    date = F.replace(new_date, F.lit("-"), F.regexp_extract(value, "[./-]", 0))

    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    return (
        F.when(value.contains("@"), email)
        .when(whole(DATE), F.coalesce(date, value))
        .when(whole(IPV4), F.when(F.forall(octets, lambda o: o < 256), address).otherwise(value))
        .when(whole(CARD), F.when(luhn_sum(digits) % 10 == 0, card).otherwise(value))
        .when(whole(SOCIAL), F.when(value.rlike("^(?!000|666|9)...-(?!00)..-(?!0000)"), social).otherwise(value))
        .when(whole(PHONE), phone)
        .when(whole(ABROAD) | whole(NATIONAL), other_phone)
        .when(value.startswith("AKIA"), F.concat(F.lit("AKIA"), permute_text(F.substr(value, F.lit(5)), key)))
        .otherwise(permute_text(value, key, letters=6))
    )


def pseudonymise(docs: DataFrame, key: str) -> DataFrame:
    """(doc_id, text, n_replaced) per row of ``docs``: whole texts with personal data replaced.

    Replaced are e-mail names, IPv4 addresses, card numbers with a right check
    digit, phone numbers with a country code, which stays, or grouped as in North
    America, Britain, France, Germany or Spain, social security numbers, dates
    and access keys. Equal values in another
    notation get equal pseudonyms in that notation, different values different ones. A null text stays null with
    nothing replaced. Rows that repeat a doc_id are treated alike, a null doc_id
    is passed on. Other columns are not read.
    """
    found = docs.select(
        "doc_id", F.split("text", ANY, -1).alias("between"), F.regexp_extract_all("text", F.lit(ANY), F.lit(0)).alias("old")
    )
    renamed = found.select("doc_id", "between", "old", F.transform("old", lambda v: pseudonym(v, key)).alias("new"))
    return renamed.select(
        "doc_id",
        F.when(F.size("old") == 0, F.col("between")[0])
        .otherwise(F.array_join(F.zip_with("between", "new", lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), ""))
        .alias("text"),
        F.coalesce(F.size(F.filter(F.zip_with("old", "new", lambda a, b: a != b), lambda x: x)), F.lit(0)).alias("n_replaced"),
    )
