"""Find personal data with boosted trees over candidate spans, in DataFrame operations only.

Strict grammars give the base spans: e-mail addresses, IPv4 addresses, card
numbers that pass the Luhn test and international phone numbers. Looser
generators propose further, overlapping candidates (spelled-out addresses,
numbers without a plus sign or with unusual separators). Boosted trees learn
from all candidates of the corpus, by their digits, checksums and context, which
of them are personal data; those beyond a calibrated threshold are added. The
evidence they learn from are base spans and words that announce a kind, such as
"phone:". The trees don't see what only base spans have, like the plus sign.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from specrank.llm.boosting import Boosted, Combination, boost, calibrated_threshold
from specrank.llm.common import whole_text
from specrank.session import stored

KINDS = ("email", "ip", "card", "phone")

# Base grammars. Possessive quantifiers and the look-behinds (a match starts at
# the start of a run, or where the last match ended) leave the leftmost
# non-overlapping matches as they are and keep long runs linear. Card numbers
# need 13 digits, so shorter runs need no match.
BASE = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9]){12,}+",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# Characters a text must hold before its grammar is worth running.
NEEDS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9][0-9 -]{11}[0-9]", "phone": r"\+[0-9]"}

# High-recall generators of further candidates.
LOOSE = {
    "email": r"(?i)(?<![a-z0-9._%+-])[a-z0-9._%+-]{1,64}+(?:@| ?(?:\(at\)|\[at\]) ?)"
    r"[a-z0-9-]{1,63}+(?:(?:\.| ?(?:\(dot\)|\[dot\]) ?)[a-z0-9-]{2,63}+)+",
    "ip": r"(?<![0-9.])[0-9]{1,3}(?:(?:\.| ?\[\.\] ?)[0-9]{1,3}){3}(?!\.?[0-9])",
    "card": r"(?<![0-9])[0-9]{4}(?:[ ._/-]?[0-9]){9,15}(?![0-9])",
    "phone": r"(?<![0-9.+])(?:0[0-9]{8,12}|(?:\+ ?|00)?\(?[0-9]{1,4}\)?(?:[ ./-]{1,2}\(?[0-9]{2,4}\)?){2,4})"
    r"(?!\.?[0-9])",
}
LOOSE_NEEDS = {
    "email": r"@|(?i)[(\[]at[)\]]",
    "ip": r"[0-9](?:\.| ?\[\.\] ?)[0-9]",
    "card": r"[0-9][0-9 ._/-]{11}[0-9]",
    "phone": r"[0-9)][ ./-]{1,2}\(?[0-9]|0[0-9]{8}",
}
# Numbers that begin like this are dates, whatever follows.
DATE = r"^(?:(?:19|20)[0-9]{2}([./-])[0-9]{1,2}\1[0-9]{1,2}|[0-9]{1,2}([./-])[0-9]{1,2}\2(?:19|20)[0-9]{2})(?![0-9])"

# Words that announce personal data of a kind, looked for just before a span.
CUES = {
    "email": "e-?mail|mail|contact|write to",
    "ip": "ip|ip address|host|server|client",
    "card": "card|visa|mastercard|credit|debit",
    "phone": "phone|telephone|tel|mobile|cell|call|fax|whatsapp",
}
CONTEXT = 32
DIGIT_LEVELS = 6
SPANS = "array<struct<start:bigint,end:bigint,value:string>>"

# Names of the candidate features; each has a handful of levels, so a corpus
# of any size has a few thousand combinations at most.
FEATURES = ("kind", "digits", "plausible", "announced", "before", "after")

# Share of candidates beyond a threshold that the evidence must confirm.
MIN_PRECISION = 0.95


def match_spans(text: Column, pattern: str, needs: str) -> Column:
    """All non-overlapping matches of ``pattern`` with their code-point offsets."""
    pairs = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, F.lit(pattern), F.lit(0)).alias("value"),
    )
    empty = F.array().cast(SPANS)
    start = F.struct(F.lit(0).cast("bigint").alias("at"), empty.alias("spans"))

    def step(s: Column, x: Column) -> Column:
        begin = s["at"] + F.length(x["gap"])
        end = begin + F.length(x["value"])
        span = F.struct(begin.alias("start"), end.alias("end"), x["value"].alias("value"))
        longer = F.struct(
            end.alias("at"), F.concat(s["spans"], F.array(span)).cast(SPANS).alias("spans")
        )
        return F.when(x["value"].isNull(), s).otherwise(longer)

    return F.when(
        F.regexp_like(text, F.lit(needs)), F.aggregate(pairs, start, step, lambda s: s["spans"])
    ).otherwise(empty)


def digits_of(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Luhn test of a string of digits."""
    reverse = F.split(F.reverse(digits), "")
    worth = F.transform(
        reverse,
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise(
            d.cast("int") * 2 - F.when(d.cast("int") > 4, 9).otherwise(0)
        ),
    )
    return F.aggregate(worth, F.lit(0), lambda a, d: a + F.coalesce(d, F.lit(0))) % 10 == 0


def accepted(kind: str, value: Column) -> Column:
    """The test that a match of a base grammar must pass."""
    n = F.length(digits_of(value))
    if kind == "ip":
        # A part of more than three digits after leading zeros exceeds 255.
        parts = F.transform(F.split(value, r"\."), lambda p: F.regexp_replace(p, "^0+(?=[0-9])", ""))
        return F.forall(parts, lambda p: (F.length(p) <= 3) & (F.substring(p, 1, 3).cast("int") <= 255))
    if kind == "card":
        return n.between(13, 19) & passes_luhn(digits_of(value))
    if kind == "phone":
        return n.between(9, 15)
    return F.lit(True)


def plausible(kind: str, value: Column) -> Column:
    """Whether a loose candidate could be of its kind: by digits, checksum and ending."""
    if kind == "email":
        return F.regexp_like(value, F.lit("[A-Za-z]{2}$"))
    if kind == "ip":
        return accepted(kind, F.regexp_replace(value, "[^0-9.]", ""))
    if kind == "phone":
        return accepted(kind, value) & ~F.regexp_like(value, F.lit(DATE))
    return accepted(kind, value)


def base_spans(text: Column, kind: str) -> Column:
    found = match_spans(text, BASE[kind], NEEDS[kind])
    return F.filter(found, lambda s: accepted(kind, s["value"]))


def character_class(c: Column) -> Column:
    """0 for no character, 1 for white space, 2 for letters and digits, 3 for others."""
    return (
        F.when(c == "", 0)
        .when(F.regexp_like(c, F.lit(r"\s")), 1)
        .when(F.regexp_like(c, F.lit(r"[\p{L}0-9_]")), 2)
        .otherwise(3)
    )


def candidates(text: Column, kind: str) -> Column:
    """Loose candidates of ``kind`` with the features the trees read."""

    def describe(s: Column) -> Column:
        value = s["value"]
        lead = F.substr(text, F.greatest(s["start"] - CONTEXT, F.lit(0)) + 1,
                        F.least(s["start"], F.lit(CONTEXT)))
        tail = F.substr(text, s["end"] + 1, F.lit(1))
        digits = F.length(digits_of(value))
        return F.struct(
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.lit(KINDS.index(kind)).alias("kind"),
            F.least(F.floor(digits / 3), F.lit(DIGIT_LEVELS)).cast("int").alias("digits"),
            plausible(kind, value).cast("int").alias("plausible"),
            F.regexp_like(lead, F.lit(rf"(?i)\b(?:{CUES[kind]})\b[^0-9@]{{0,12}}$")).cast("int").alias("announced"),
            character_class(F.right(lead, F.lit(1))).alias("before"),
            character_class(tail).alias("after"),
        )

    return F.transform(match_spans(text, LOOSE[kind], LOOSE_NEEDS[kind]), describe)


def overlaps(a: Column, b: Column) -> Column:
    return (a["start"] < b["end"]) & (b["start"] < a["end"])


def learn(spans: DataFrame) -> tuple[Boosted, dict[int, float | None]]:
    """Boosted trees and one threshold per kind, from all candidates of the corpus.

    A candidate counts as right when it overlaps a base span of its kind, or is
    plausible and announced.
    """
    seen = spans.select(F.explode("loose").alias("c"), "base")
    confirmed = F.exists("base", lambda b: (b["kind"] == F.col("c.kind")) & overlaps(b, F.col("c")))
    right = confirmed | ((F.col("c.plausible") == 1) & (F.col("c.announced") == 1))
    counts = (
        seen.select("c.*", right.cast("int").alias("right"))
        .groupBy(*FEATURES)
        .agg(F.sum("right").alias("positives"), F.count("*").alias("n"))
    )
    table = [
        Combination(tuple(r[f] for f in FEATURES), r["positives"], r["n"] - r["positives"])
        for r in sorted(counts.collect())
    ]
    model = boost(table)
    thresholds = {
        k: calibrated_threshold(model, [c for c in table if c.levels[0] == k], MIN_PRECISION)
        for k in range(len(KINDS))
    }
    return model, thresholds


def personal_data(docs: DataFrame) -> DataFrame:
    """Personal-data spans of every whole text.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. Returns
    ``doc_id``, ``base`` and ``added``: arrays of (kind, start, end), with kind
    an index into ``KINDS``, offsets in code points and the end exclusive.
    Added spans overlap no base span and no earlier added one of their kind. A
    null text counts as empty and has none; repeated rows are judged alike.
    """
    text = F.col("text")

    def base_of(kind: str) -> Column:
        number = F.lit(KINDS.index(kind)).alias("kind")
        return F.transform(
            base_spans(text, kind), lambda s: F.struct(number, s["start"].alias("start"), s["end"].alias("end"))
        )

    spans = stored(
        docs.select("doc_id", whole_text().alias("text")).select(
            "doc_id",
            F.concat(*(base_of(k) for k in KINDS)).alias("base"),
            F.concat(*(candidates(text, k) for k in KINDS)).alias("loose"),
        ),
        "personal-data-candidates",
    )
    model, thresholds = learn(spans)

    def chosen(c: Column) -> Column:
        least = F.lit(None).cast("double")
        for kind, threshold in thresholds.items():
            if threshold is not None:
                least = F.when(c["kind"] == kind, F.lit(threshold - 1e-9)).otherwise(least)
        likely = model.column([c[f] for f in FEATURES]) >= least
        return likely & (c["plausible"] == 1) & ~F.exists("base", lambda b: overlaps(b, c))

    added = F.transform(
        F.filter("loose", chosen),
        lambda c: F.struct(c["kind"].alias("kind"), c["start"].alias("start"), c["end"].alias("end")),
    )
    return spans.select("doc_id", "base", added.alias("added"))
