"""Personal data: patterns propose spans, checks confirm them, and nearby
words raise or lower their score.

Kinds with a fixed form (``email``, ``ip``, ``card``, ``phone``) need only
their check: parts of an address up to 255, the Luhn digit, the number of
digits. An ``iban`` has the length its country sets and must pass the mod-97
check. A nine-digit ``account`` number or a ``birth_date`` proves nothing by
itself: it counts when a word such as "passport" or "born" stands shortly
before it, or before the list of numbers it is in, and words such as "invoice"
speak against it.

Spans are code-point offsets into the whole text, end exclusive; those of one
kind never overlap. Defined results: a null text counts as empty; repeated
rows give repeated results; an empty table gives an empty result; other input
columns are left alone.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from postpulse.functions.plan import fence
from postpulse.llm.texts import table, text_of

BASE = ("email", "ip", "card", "phone")
CONTEXT_CHARS = 30
LEAST_SCORE = 0.5
BLOCK_CHARS = 1000
# What parts the members of a list: no word but "and" or "or".
LISTED = r"(?i)^(?:[^\p{L}\p{N}]|\b(?:and|or|und|oder|et|ou|y|o)\b)*$"

# Characters of an IBAN, spaces aside, and the countries that use so many.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST",
    26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def iban_pattern() -> str:
    """Groups of four, spaced or not, as many as the country has; a country
    not listed may have any length."""
    forms = []
    for length, countries in IBAN_LENGTHS.items():
        fours, rest = divmod(length - 4, 4)
        end = f" ?[A-Z0-9]{{{rest}}}" if rest else ""
        forms.append(f"(?:{countries.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{{fours}}}{end}")
    listed = " ".join(IBAN_LENGTHS.values()).replace(" ", "|")
    forms.append(f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?: ?[A-Z0-9]{{4}}){{2,7}}(?: ?[A-Z0-9]{{1,3}})?")
    return rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join(forms)})(?![A-Za-z0-9])"


def digits(found: Column) -> Column:
    return F.regexp_replace(found, r"[^0-9]", "")


def luhn(found: Column) -> Column:
    """13 to 19 digits whose weighted sum ends in 0."""
    number = F.reverse(digits(found))

    def add(total: Column, i: Column) -> Column:
        digit = F.substring(number, i + 1, F.lit(1)).cast("int")
        doubled = F.when(digit > 4, 2 * digit - 9).otherwise(2 * digit)
        return total + F.when(i % 2 == 1, doubled).otherwise(digit)

    total = F.aggregate(F.sequence(F.lit(0), F.length(number) - 1), F.lit(0), add)
    return F.length(number).between(13, 19) & (total % 10 == 0)


def mod_97(found: Column) -> Column:
    """The number that the account's letters and digits spell, country and
    check digits last, leaves 1 when divided by 97."""
    compact = F.regexp_replace(found, " ", "")
    turned = F.concat(F.substring(compact, F.lit(5), F.length(compact)), F.substring(compact, 1, 4))

    def add(rest: Column, c: Column) -> Column:
        value = F.when(c.rlike("[0-9]"), c.cast("int")).otherwise(F.ascii(c) - 55)
        return (rest * F.when(value > 9, 100).otherwise(10) + value) % 97

    return F.aggregate(F.split(turned, ""), F.lit(0), add) == 1


def mentions(*words: str) -> str:
    return rf"(?i)\b({'|'.join(words)})\b"


NOTHING = r"(?!)"


@dataclass(frozen=True)
class Kind:
    """``pattern`` proposes; texts without ``hint`` are not searched;
    ``confirmed`` checks a proposal; ``alone`` is its score without context.
    Words shortly before it add 0.5 (``raised``) or take 0.4 (``lowered``)."""

    pattern: str
    hint: str
    confirmed: Callable[[Column], Column]
    alone: float = 1.0
    raised: str = NOTHING
    lowered: str = NOTHING


NOT_PERSONAL = ("order", "invoice", "ticket", "tracking", "serial", "part", "isbn", "bestellung", "rechnung", "pedido", "commande")

# The kinds with a fixed form stay above the least score in any context.
# A look-behind starts each search where a run of characters starts, or where
# the match before ended (\G): a long run is then read once, not once per place.
# Loops are possessive, since a loop that may give back takes stack for each turn.
KINDS = {
    "email": Kind(r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@", lambda m: F.lit(True)),
    "ip": Kind(
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        ".",
        lambda m: F.forall(F.split(m, r"\."), lambda part: (F.length(F.ltrim(part, F.lit("0"))) <= 3) & (F.substring(F.concat(F.lit("000"), part), -3, 3).cast("int") <= 255)),
        0.9, mentions("ip", "host", "server", "client"), mentions("version", "release", "build", "section"),
    ),
    # A whole run of digits with single separators, of 13 to 19 digits.
    "card": Kind(
        r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,18}+(?![ -]?[0-9])", "", luhn,
        0.9, mentions("card", "visa", "mastercard", "amex", "credit", "karte", "tarjeta", "carte"), mentions(*NOT_PERSONAL),
    ),
    "phone": Kind(
        r"\+[0-9][ ().0-9-]+[0-9]", "+", lambda m: F.length(digits(m)).between(9, 15),
        0.9, mentions("tel", "phone", "mobile", "call", "fax", "telefon", "handy"), mentions(*NOT_PERSONAL),
    ),
    "iban": Kind(iban_pattern(), "", mod_97, 0.9, mentions("iban", "account", "konto", "compte", "cuenta")),
    "account": Kind(
        r"(?<![0-9A-Za-z.+-])[0-9]{9}(?![0-9A-Za-z])", "", lambda m: F.lit(True),
        0.2, mentions("account", "konto", "compte", "cuenta", "passport", "reisepass", "ssn", "tax id"), mentions(*NOT_PERSONAL),
    ),
    "birth_date": Kind(
        r"(?<![0-9./-])(?:[0-9]{4}-[0-9]{2}-[0-9]{2}|[0-9]{1,2}([./])[0-9]{1,2}\1[0-9]{4})(?![0-9/-])", "", lambda m: F.lit(True),
        0.2, mentions("born", "birth", "birthday", "dob", "geboren", "nacido", "nacida"),
    ),
}


def running(values: Column, combine: Callable[[Column, Column], Column], none: int) -> Column:
    """Each of ``values`` combined with all before it. Every step reaches twice
    as far back, so a long array takes few steps and is never copied per item."""
    reach = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.greatest(F.size(values), F.lit(1)))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(reach, values, lambda done, back: F.transform(done, lambda x, i: combine(x, F.coalesce(F.get(done, i - back), F.lit(none)))))


def add(a: Column, b: Column) -> Column:
    return a + b


def proposals(name: str, kind: Kind) -> Column:
    """What the pattern finds in ``body``, each with the length and the end of
    the text between it and the match before it."""
    found = F.regexp_extract_all(F.col("body"), F.lit(kind.pattern), F.lit(0))
    between = F.transform(F.split("body", kind.pattern, -1), lambda gap: F.struct(F.length(gap).alias("gap"), F.right(gap, F.lit(CONTEXT_CHARS)).alias("near")))
    both = F.filter(F.zip_with(found, between, lambda f, g: F.struct(f.alias("found"), g.gap.alias("gap"), g.near.alias("near"))), lambda pair: pair.found.isNotNull())
    likely = F.contains("body", F.lit(kind.hint)) if kind.hint else F.col("body").rlike(kind.pattern)
    return F.when(likely, both).otherwise(F.array().cast("array<struct<found:string,gap:int,near:string>>")).alias(name)


def last_where(name: str, holds: Callable[[Column], Column]) -> Column:
    """For each proposal, the place of the last one up to it for which
    ``holds`` does, from 1; 0 if there is none."""
    return running(F.transform(name, lambda p, i: F.when(holds(p), i + 1).otherwise(0)), F.greatest, 0)


def scored(name: str, kind: Kind) -> Column:
    """The confirmed spans among the proposals of one kind. Words count for a
    whole list: from the last proposal that they precede up to the next one
    that more than a separator parts from it."""
    ends = F.col(f"{name}_ends")

    def in_context(words: str) -> Column:
        if words == NOTHING:
            return F.transform(name, lambda p: F.lit(False))
        apart = last_where(name, lambda p: (p.gap > CONTEXT_CHARS) | ~p.near.rlike(LISTED))
        return F.zip_with(last_where(name, lambda p: p.near.rlike(words)), apart, lambda near, other: (near > 0) & (near >= other))

    context = F.zip_with(in_context(kind.raised), in_context(kind.lowered), lambda up, down: F.when(up, 0.5).otherwise(0.0) - F.when(down, 0.4).otherwise(0.0))
    placed = F.zip_with(name, ends, lambda p, end: F.struct(p.found.alias("found"), end.alias("end")))

    def span(p: Column, moved: Column) -> Column:
        score = F.round(F.least(F.lit(1.0), F.lit(kind.alone) + moved), 2)
        return F.struct(F.lit(name).alias("kind"), (p.end - F.length(p.found)).alias("start"), p.end.alias("end"), score.alias("score"), p.found.alias("found"))

    return F.filter(F.zip_with(placed, context, span), lambda s: (s.score >= LEAST_SCORE) & kind.confirmed(s.found)).alias(name)


def find(docs: DataFrame, text: str = "text", carry: str = "*") -> DataFrame:
    """Per row of ``docs``: its columns ``carry`` as struct ``document``, the
    text as ``body``, and one array of confirmed spans for each kind."""
    bodies = fence(docs.select(F.struct(carry).alias("document"), text_of(text).alias("body")))
    proposed = fence(bodies.select("*", *[proposals(name, kind) for name, kind in KINDS.items()]))
    # Texts between and matches take turns, so their lengths add up to the places.
    lengths = lambda name: F.transform(name, lambda p: p.gap + F.length(p.found))
    placed = fence(proposed.select("*", *[running(lengths(name), add, 0).alias(f"{name}_ends") for name in KINDS]))
    return fence(placed.select("document", "body", *[scored(name, kind) for name, kind in KINDS.items()]))


def listed(kinds: tuple[str, ...]) -> Column:
    """kind:start:end of each span, by kind and then by place."""
    return F.array_join(F.transform(F.concat(*kinds), lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def redact(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with every span in ``text`` replaced by its kind in angle
    brackets. Where spans overlap, the first names the place and all of them
    go. A null text stays null."""
    short = lambda s: F.struct(s.start.alias("start"), s.end.alias("end"), s.kind.alias("kind"))
    found = fence(find(docs, text).select("document", "body", F.array_sort(F.concat(*[F.transform(k, short) for k in KINDS])).alias("spans")))
    # The body in blocks: a piece is cut from its own, not from the whole text.
    blocks = F.when(F.size("spans") > 0, F.regexp_extract_all("body", F.lit(f"(?s).{{1,{BLOCK_CHARS}}}"), F.lit(0)))
    reached = fence(found.select("*", running(F.transform("spans", lambda s: s.end), F.greatest, 0).alias("ends"), blocks.alias("blocks")))

    def cut(start: Column, end: Column) -> Column:
        first = F.floor(start / BLOCK_CHARS).cast("int")
        held = F.slice("blocks", first + 1, F.floor(end / BLOCK_CHARS).cast("int") - first + 1)
        return F.substring(F.array_join(held, ""), start - first * BLOCK_CHARS + 1, end - start)

    before = lambda i: F.coalesce(F.get("ends", i - 1), F.lit(0))
    piece = lambda s, i: F.when(s.start >= before(i), F.concat(cut(before(i), s.start), F.lit("<"), s.kind, F.lit(">"))).otherwise("")
    rest = cut(F.element_at("ends", -1), F.length("body"))
    clean = F.when(F.size("spans") > 0, F.concat(F.array_join(F.transform("spans", piece), ""), rest)).otherwise(F.col(f"document.`{text}`"))
    changed = fence(reached.select("document", clean.alias("clean")))
    return changed.select(*[(F.col("clean") if c == text else F.col(f"document.`{c}`")).alias(c) for c in docs.columns])


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document."""
    found = find(table(spark, folder, "documents"), carry="doc_id")
    return found.select(
        "document.doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in BASE],
        F.sha2(listed(BASE), 256).alias("base_sha256"),
        listed(tuple(KINDS)).alias("spans"),
        F.transform(F.concat(*KINDS), lambda s: s.score).alias("scores"),
    )
