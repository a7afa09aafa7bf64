"""Personal data and secrets in texts: patterns propose spans, checks confirm them, context words adjust their score.

Only built-in column functions are used. Offsets come from cutting a text at a pattern's matches: the lengths of the
pieces between and of the matches add up to each match's place. The patterns start only where a run of their
characters starts, or where the last match ended, and don't backtrack, so that long runs take linear time.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def _digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def _is_address(match: Column) -> Column:
    """Four parts of at most 255, leading zeros allowed."""
    return match.rlike(r"^(0*(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})(\.|$)){4}$")


def _is_card(match: Column) -> Column:
    return F.length(_digits(match)).between(16, 19) & F.call_function("luhn_check", _digits(match))


def _is_phone(match: Column) -> Column:
    return F.length(_digits(match)).between(8, 15)


def _is_iban(match: Column) -> Column:
    """The check digits: country and check digits moved to the end, letters as 10 to 35, the number is 1 mod 97."""
    plain = F.replace(match, F.lit(" "))
    moved = F.concat(F.substr(plain, F.lit(5)), F.substring(plain, 1, 4))

    def step(rest: Column, char: Column) -> Column:
        code = F.ascii(char)
        return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

    return F.length(plain).between(15, 34) & (F.aggregate(F.split(moved, ""), F.lit(0), step) == 1)


def _is_random(match: Column) -> Column:
    """Letters and digits that take turns, as in a key: words and numbers have few changes between the two."""
    changes = F.size(F.regexp_extract_all(match, F.lit("[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])"), F.lit(0)))
    return (changes * 6 >= F.length(match)) & (F.size(F.array_distinct(F.split(match, ""))) >= 8)


@dataclass(frozen=True)
class Kind:
    """``score`` without context; ``context`` words within ``CONTEXT_CHARS`` before a span add ``CONTEXT_SCORE``.

    Texts without the ``marker``, or without a match of ``hint`` where there is no marker, are passed over.
    """

    name: str
    pattern: str
    confirmed: object
    marker: str
    score: float
    context: tuple[str, ...] = field(default=())
    hint: str = "[0-9][ -]?[0-9]"


CONTEXT_CHARS = 40
CONTEXT_SCORE = 0.3
MIN_SCORE = 0.5

_LOCAL = "[A-Za-z0-9._%+-]"
# Confirmed spans of these kinds are always returned.
BASE_KINDS = (
    Kind(
        "email",
        rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda m: F.lit(True),
        "@",
        0.9,
        ("mail", "contact"),
    ),
    Kind(
        "ip",
        r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
        _is_address,
        ".",
        0.6,
        ("ip", "host", "address", "server"),
    ),
    Kind("card", r"[0-9](?:[ -]?[0-9]){15,}+", _is_card, "", 0.7, ("card", "visa", "payment", "credit")),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]", _is_phone, "+", 0.7, ("phone", "tel", "call", "mobile", "fax")),
)
# Account numbers have a fixed length in each country: the characters after the check digits, and the countries.
_IBAN_COUNTRIES = {
    11: "NO",
    12: "BE BI",
    14: "DK FI FK FO GL NL SD",
    15: "MK SI",
    16: "AT BA EE KZ LT LU MN XK",
    17: "CH CR HR LI LV",
    18: "BG BH DE GB GE IE ME RS VA",
    19: "AE GI IL IQ OM SO TL",
    20: "AD CZ ES MD PK RO SA SE SK TN VG",
    21: "AO CV GW LY MZ PT ST",
    22: "DZ IR IS TR",
    23: "CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    24: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG",
    25: "BR EG PS QA UA",
    26: "JO KW MU YE",
    27: "MT SC",
    28: "LC",
    29: "RU",
}
_IBAN = "|".join(f"(?:{c.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{n}}}" for n, c in _IBAN_COUNTRIES.items())
# Spans of these kinds are returned where their score reaches MIN_SCORE.
ADDED_KINDS = (
    Kind(
        "iban",
        rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN})(?![A-Za-z0-9])",
        _is_iban,
        "",
        0.8,
        ("iban", "account", "bank"),
    ),
    Kind(
        "national_phone",
        r"(?<![0-9+(.-])(?<!\+[0-9]{1,3} )(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![0-9.-])",
        lambda m: F.lit(True),
        "",
        0.3,
        ("phone", "tel", "call", "mobile", "fax"),
    ),
    Kind(
        "secret",
        r"(?<![A-Za-z0-9_-])[A-Za-z0-9_-]{16,}+",
        _is_random,
        "",
        0.3,
        ("token", "secret", "api", "key", "password", "passwd", "pwd", "bearer", "credential"),
        "[A-Za-z0-9_-]{16}",
    ),
)


def _spans(text: Column, kind: Kind) -> Column:
    """``array<struct<kind, start, end, score>>`` of one kind, in order; code points from 0, end exclusive."""
    pieces = F.arrays_zip(
        F.split(text, kind.pattern, -1).alias("gap"), F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("hit")
    )
    none = F.expr("CAST(array() AS array<struct<at:bigint,hit:string>>)")

    def add(state: Column, piece: Column) -> Column:
        at = state["next"] + F.length(piece["gap"])
        return F.struct(
            (at + F.coalesce(F.length(piece["hit"]), F.lit(0))).cast("bigint").alias("next"),
            F.when(piece["hit"].isNull(), state["found"])
            .otherwise(F.concat(state["found"], F.array(F.struct(at.cast("bigint").alias("at"), piece["hit"].alias("hit")))))
            .alias("found"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("next"), none.alias("found"))
    found = F.filter(F.aggregate(pieces, start, add)["found"], lambda x: kind.confirmed(x["hit"]))

    def scored(x: Column) -> Column:
        first = F.greatest(x["at"] - CONTEXT_CHARS, F.lit(0))
        before = F.lower(F.substr(text, (first + 1).cast("int"), (x["at"] - first).cast("int")))
        near = before.rlike(r"\b(" + "|".join(kind.context) + r")") if kind.context else F.lit(False)
        return F.struct(
            F.lit(kind.name).alias("kind"),
            x["at"].alias("start"),
            (x["at"] + F.length(x["hit"])).alias("end"),
            F.when(near, min(1.0, kind.score + CONTEXT_SCORE)).otherwise(kind.score).alias("score"),
        )

    empty = F.expr("CAST(array() AS array<struct<kind:string,start:bigint,end:bigint,score:double>>)")
    possible = text.contains(kind.marker) if kind.marker else text.rlike(kind.hint)
    return F.when(possible, F.transform(found, scored)).otherwise(empty)


def base_spans(text: Column, kind: Kind) -> Column:
    """All confirmed spans of one of :data:`BASE_KINDS`. A NULL text counts as empty."""
    return _spans(F.coalesce(text, F.lit("")), kind)


def added_spans(text: Column, kind: Kind) -> Column:
    """Confirmed spans of one of :data:`ADDED_KINDS` whose score with context reaches ``MIN_SCORE``."""
    return F.filter(_spans(F.coalesce(text, F.lit("")), kind), lambda s: s["score"] >= MIN_SCORE)
