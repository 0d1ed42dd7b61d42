"""Find personal data in texts: patterns propose, checksums confirm, context words rate.

Everything is built-in column expressions. For each kind of data a regular expression
proposes spans; card numbers must pass the Luhn check, account numbers (IBAN) the
mod-97 check, and IP addresses and phone numbers limits on their digits. Each span has
a score from 0 to 1: a base value for its kind, raised where a word such as "phone" or
"account" stands shortly before it.

Null and empty texts have no spans. Positions count characters (code points), from 0.
The patterns repeat possessively and start only where a run of their characters
starts, so their time is in proportion to the text even if it is one endless run.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

CONTEXT_CHARACTERS = 40
SCAN_BLOCK = 256
PAGE = 1024


@dataclass(frozen=True)
class Kind:
    """``sign`` is a plain text or short pattern without which a text cannot hold the kind.

    The proposals of an ``overlapping`` kind are group 1 of its pattern, which consumes one
    character only: a proposal that is not confirmed hides none that starts inside it.
    """

    name: str
    pattern: str
    sign: str
    base_score: float
    context: str
    overlapping: bool = False


EMAIL = Kind(
    "email",
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "@",
    0.9,
    "e-?mail|contact|write|kontakt|correo",
)
IP = Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", r"[0-9]\.[0-9]", 0.6, r"\bip\b|address|server|host|login")
CARD = Kind("card", r"[0-9](?:[ -]?[0-9])++", "[0-9]{2}|[0-9][ -][0-9]", 0.8, "card|visa|credit|karte|carte|tarjeta")
PHONE = Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", "+", 0.6, "phone|call|mobile|tel|fax|anruf")

# Countries by the length of their account numbers, without spaces. The length tells where
# a number ends if a word in capitals or another number follows.
IBAN_COUNTRIES = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST",
    26: "DZ IR IS TR",
    27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}
_IBANS = "|".join(
    f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{length - 4}}}" for length, countries in IBAN_COUNTRIES.items()
)
IBAN = Kind(
    "iban",
    rf"(?<![A-Za-z0-9])(?=({_IBANS})(?![A-Za-z0-9]))[A-Z]",
    "[A-Z]{2}[0-9]{2}",
    0.9,
    "iban|account|konto|bank",
    overlapping=True,
)
BASE_KINDS = (EMAIL, IP, CARD, PHONE)
KINDS = (*BASE_KINDS, IBAN)

SPAN = "array<struct<kind:string,start:int,end:int,value:string,score:double>>"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def luhn_valid(digits: Column) -> Column:
    """Whether a text of digits passes the Luhn checksum of card numbers."""
    each = F.split(F.reverse(digits), "")
    doubled = F.transform(each, lambda d, i: F.when(i % 2 == 1, d.cast("int") * 2).otherwise(d.cast("int")))
    total = F.aggregate(doubled, F.lit(0), lambda sum_, d: sum_ + d - F.when(d > 9, 9).otherwise(0))
    return total % 10 == 0


def mod97_valid(value: Column) -> Column:
    """Whether an account number passes the mod-97 checksum (letters count as 10 to 35)."""
    plain = F.replace(value, F.lit(" "), F.lit(""))
    turned = F.split(F.concat(F.substring(plain, 5, 40), F.substring(plain, 1, 4)), "")
    number = F.transform(turned, lambda c: F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55))
    rest = F.aggregate(number, F.lit(0), lambda r, n: (r * F.when(n > 9, 100).otherwise(10) + n) % 97)
    return rest == 1


def _confirmed(kind: Kind, value: Column) -> Column:
    if kind is IP:
        return F.forall(F.split(value, r"\."), lambda part: F.length(F.ltrim(part, F.lit("0"))) <= 3) & F.forall(
            F.split(value, r"\."), lambda part: F.coalesce(part.try_cast("int"), F.lit(0)) <= 255
        )
    if kind is CARD:
        digits = _digits(value)
        return F.when(F.length(digits).between(16, 19), luhn_valid(digits)).otherwise(False)
    if kind is PHONE:
        return F.length(_digits(value)).between(8, 15)
    if kind is IBAN:
        return mod97_valid(value)
    return F.lit(True)


def _with(value: Column, then: Callable[[Column], Column]) -> Column:
    """``then(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), then)[0]


def _before_each(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """For each whole number of an array the combination of all before it, starting with 0.

    Extending an array copies it, so the array is cut into blocks that are extended by themselves.
    """

    def scan(own: Column, start: Column) -> Column:
        done = F.aggregate(own, F.array(start), lambda done, x: F.concat(done, F.array(combine(F.element_at(done, -1), x))))
        return F.slice(done, F.lit(1), F.size(own))

    def join(blocks: Column) -> Column:
        totals = F.transform(blocks, lambda own: F.aggregate(own, F.lit(0), combine))
        return F.flatten(
            F.transform(F.arrays_zip(blocks.alias("own"), scan(totals, F.lit(0)).alias("start")), lambda x: scan(x["own"], x["start"]))
        )

    def cut(whole: Column) -> Column:
        last = F.greatest(F.floor((F.size(whole) - 1) / SCAN_BLOCK).cast("int"), F.lit(0))
        return F.transform(F.sequence(F.lit(0), last), lambda i: F.slice(whole, i * SCAN_BLOCK + 1, F.lit(SCAN_BLOCK)))

    return _with(values, lambda whole: _with(cut(whole), join))


def find_spans(text: Column, kind: Kind) -> Column:
    """The confirmed spans of one kind in a text that is not null, by start.

    The texts between the matches give the positions: a proposal starts after all
    gaps and matches before it.
    """
    gaps, found = F.split(text, kind.pattern, -1), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(int(kind.overlapping)))

    def consumed(value: Column) -> Column:
        return F.lit(1) if kind.overlapping else F.length(value)

    def place(proposals: Column) -> Column:
        before = _before_each(F.transform(proposals, lambda x: F.length(x["gap"]) + consumed(x["value"])), lambda a, b: a + b)
        return F.transform(
            F.filter(F.arrays_zip(proposals.alias("own"), before.alias("at")), lambda x: _confirmed(kind, x["own"]["value"])),
            lambda x: F.struct(
                F.lit(kind.name).alias("kind"),
                (x["at"] + F.length(x["own"]["gap"])).alias("start"),
                (x["at"] + F.length(x["own"]["gap"]) + F.length(x["own"]["value"])).alias("end"),
                x["own"]["value"].alias("value"),
                F.when(F.lower(F.right(x["own"]["gap"], F.lit(CONTEXT_CHARACTERS))).rlike(kind.context), F.lit((1 + kind.base_score) / 2))
                .otherwise(kind.base_score)
                .alias("score"),
            ),
        )

    # The last gap is behind the last match.
    proposals = _with(found, lambda values: F.arrays_zip(F.slice(gaps, F.lit(1), F.size(values)).alias("gap"), values.alias("value")))
    possible = F.contains(text, F.lit(kind.sign)) if len(kind.sign) == 1 else text.rlike(kind.sign)
    return F.when(possible, _with(proposals, place)).otherwise(F.array().cast(SPAN))


def find_personal_data(docs: DataFrame, text: str = "text", spans: str = "pii") -> DataFrame:
    """Add the column ``spans`` (an existing one is replaced): all confirmed spans, by kind and start."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.withColumn(spans, F.concat(*[find_spans(whole, kind) for kind in KINDS]))


def mask_personal_data(docs: DataFrame, text: str = "text", least_score: float = 0.5) -> DataFrame:
    """Replace each span scored ``least_score`` or more by its kind, as in ``[email]``.

    Overlapping spans are masked as one, under the kind of the first. Other columns and
    null texts stay as they are.
    """
    spans = F.array_sort(F.transform(F.filter("_pii", lambda s: s["score"] >= least_score), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def merge(own: Column) -> Column:
        """From where text is kept, and start and kind, of each run of overlapping spans; and a last entry for the rest of the text."""
        reached = _before_each(F.transform(own, lambda s: s["end"]), lambda a, b: F.greatest(a, b))
        first = F.filter(F.arrays_zip(own.alias("span"), reached.alias("after")), lambda x: x["span"]["start"] >= x["after"])
        runs = F.transform(first, lambda x: F.struct(x["after"].alias("after"), x["span"]["start"].alias("start"), x["span"]["kind"].alias("kind")))
        rest = F.struct(F.array_max(F.transform(own, lambda s: s["end"])).alias("after"), F.length(text).alias("start"), F.lit(None).cast("string").alias("kind"))
        return F.concat(runs, F.array(rest))

    def write(pages: Column) -> Column:
        def between(start: Column, end: Column) -> Column:
            page = F.floor(start / PAGE).cast("int")
            near = F.array_join(F.slice(pages, page + 1, F.floor(end / PAGE).cast("int") - page + 1), "")
            return F.substring(near, start - page * PAGE + 1, end - start)

        return F.array_join(
            F.transform("_runs", lambda r: F.concat(between(r["after"], r["start"]), F.coalesce(F.concat(F.lit("["), r["kind"], F.lit("]")), F.lit("")))), ""
        )

    # Finding a place in a text takes time in proportion to its length, so it is looked for on short pages.
    pages = F.regexp_extract_all(F.col(text), F.lit(f"(?s).{{1,{PAGE}}}"), F.lit(0))
    return (
        find_personal_data(docs, text, "_pii")
        .withColumn("_runs", F.when(F.size(spans) > 0, _with(spans, merge)))
        .withColumn(text, F.when(F.col("_runs").isNotNull(), _with(pages, write)).otherwise(F.col(text)))
        .select(*docs.columns)
    )
