"""Find personal data: fixed formats by rule, other spans by several weak labelers.

E-mail and IP addresses, payment cards and phone numbers have exact formats.
For everything else - names, street addresses, birth dates, access tokens,
identity and account numbers, masked e-mail addresses - no single rule is
reliable. Wide patterns propose spans, and four labelers vote on each: its shape
or a gazetteer of given names, titles and kinds of streets, telling words before
it, the punctuation around it and the variety of its characters. Numbers and
codes that follow a word like "order" or "commit" are rejected outright, and so
are dates without a word of birth and numbers without any telling word before them. Expectation-
maximisation over the counts of vote patterns estimates how reliable each
labeler is, and a logistic classifier trained on the resulting probabilities
decides on every span. Only the counts of vote patterns, whose number is fixed
by the labelers, reach the driver.

Rules: NULL and empty texts hold nothing. Matches of a kind are leftmost and
don't overlap; a match that fails its check is dropped and not tried again
from within. Proposed spans that touch a fixed-format span are left out, and
numbers and codes that touch a name, address, date or identity document too.
Repeated rows are each searched. An empty table gives an empty result. Other
columns are not looked at.
"""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from eventrisk.llm.expressions import bound, spans
from eventrisk.llm.tables import read, store

# A match can only begin where its run of characters begins or where the last match ended; saying so
# keeps long runs from being tried at every character.
EMAIL = r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"

#: Wide patterns of further personal data.
PROPOSED = {
    "secret": r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,40}[0-9])[A-Za-z0-9+/_-]{20,}+",
    "number": r"(?<![A-Za-z0-9])[0-9](?:[\x20./-]?[0-9]){6,}+(?![A-Za-z0-9])",
    "masked_email": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]{1,64}+\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{1,64}+(?:\x20?[(\[]dot[)\]]\x20?[A-Za-z0-9-]{1,64}+)++",
}
#: Given names that are common in English, German, French and Spanish.
GIVEN_NAMES = (
    "Adam Alice Ana Andrea Andrew Anna Anne Anthony Antonio Barbara Carlos Carmen Caroline Catherine Charles Christian Christine Claire Claudia "
    "Daniel David Elena Elizabeth Emily Emma Eric Eva Felix Francisco Frank George Hannah Hans Helen Isabel Jack James Jane Javier Jean Jennifer "
    "Johannes John Jonas José Joseph Juan Julia Karen Karl Katharina Kevin Laura Lisa Louis Lucas Lucía Luis Manuel Marc Marco Margaret Maria "
    "María Marie Mark Martin Mary Michael Michel Miguel Monika Nicolas Nina Olivia Pablo Patricia Paul Pedro Peter Philip Pierre Rachel Richard "
    "Robert Sabine Sandra Sarah Sofia Sophie Stefan Stephen Susan Thomas Ursula Victor William Wolfgang"
).split()
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Señor Señora Sra".split()
STREETS = "Street St Road Rd Avenue Ave Lane Ln Drive Boulevard Blvd Court Square Terrace Way Close".split()
#: Capitalised words that follow a given name in names of places and institutions.
NOT_SURNAMES = STREETS + "Airport Award Bay Bridge Church City Club College County Day Foundation Hall Hospital House Institute Island Museum Park Prize River School Station University".split()
MONTHS = "January February March April May June July August September October November December".split()
_NAME = r"\p{Lu}[\p{L}'’-]++"
_SURNAME = rf"(?!(?:{'|'.join(NOT_SURNAMES)})(?!\p{{L}})){_NAME}(?!\x20(?:{'|'.join(NOT_SURNAMES)})(?!\p{{L}}))"
_MONTH = f"(?:{'|'.join(MONTHS)})"

#: Personal data that a gazetteer or the words before it give away: a pattern, and what must stand before it.
KNOWN = {
    "address": (
        rf"(?<![\p{{L}}\p{{N}}])(?:[0-9]{{1,5}}[A-Za-z]?\x20(?:{_NAME}\x20){{1,3}}?(?:{'|'.join(STREETS)})(?!\p{{L}})"
        r"|\p{Lu}\p{L}{2,30}?(?:straße|strasse|allee|gasse|platz|weg)\x20[0-9]{1,4}[a-z]?(?![\p{L}\p{N}])"
        rf"|[0-9]{{1,4}},?\x20(?:rue|boulevard|avenue)\x20(?:(?:de|du|des|la)\x20){{0,2}}{_NAME})",
        "",
    ),
    "person": (
        rf"(?<![\p{{L}}\p{{N}}])(?:(?:{'|'.join(TITLES)})\.?\x20(?:{_NAME}\x20)??|(?:{'|'.join(GIVEN_NAMES)})\x20(?:\p{{Lu}}\.\x20)?){_SURNAME}",
        "",
    ),
    "birth_date": (
        rf"(?<![0-9])(?:[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}|[0-9]{{1,2}}[./-][0-9]{{1,2}}[./-](?:[0-9]{{4}}|[0-9]{{2}})|[0-9]{{1,2}}\.?\x20{_MONTH}\x20[0-9]{{4}}|{_MONTH}\x20[0-9]{{1,2}},?\x20[0-9]{{4}})(?![0-9])",
        r"(?<!\p{L})(?:born|birth|birthday|dob|geboren|née? le|nacid[oa])(?!\p{L})",
    ),
    "identity": (
        r"(?<![A-Za-z0-9])[A-Z]{0,3}[0-9]{6,9}[A-Z]?(?![A-Za-z0-9])",
        r"(?<!\p{L})(?:passport|identity card|id card|national id|driving licen[cs]e|driver'?s licen[cs]e|ausweis|pasaporte|passeport)(?!\p{L})",
    ),
}
#: Words that speak for a name or address.
ABOUT_PEOPLE = r"(?<!\p{L})(?:name|patient|contact|signed|dear|lives at|address)(?!\p{L})"
#: Numbers that are dates; only those of birth are personal.
DATE = r"^(?:[0-9]{4}[./-][0-9]{2}[./-][0-9]{2}|[0-9]{1,2}[./-][0-9]{1,2}[./-][0-9]{4})$"
SOCIAL_SECURITY = "^[0-9]{3}-[0-9]{2}-[0-9]{4}$"
#: Words right before a number or code that say it names a thing, not a person.
REJECTING = (
    r"(?<![a-z])(?:order|invoice|commit|revision|build|version|ticket|article|item|part|serial|isbn|issn|doi|sha-?[0-9]*|md5|checksum|hash|digest)"
    r"[^a-z0-9]{0,3}(?:(?:no|nr|number|id|hash|code)[^a-z0-9]{0,3})?$"
)
#: Words before a span that speak for and against personal data.
TELLING = "token|secret|passw|api.?key|credential|ssn|social security|passport|iban|account|phone|mobile|tel|fax|born|patient|member"
OTHER = "isbn|issn|doi|version|order|invoice|page|year|price|total|commit|sha|md5|checksum|figure|table|article"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]+", "")


def _luhn(value: Column) -> Column:
    """True for 16 to 19 digits whose Luhn sum ends in 0."""

    def doubled(digit: Column, place: Column) -> Column:
        twice = digit * (1 + place % 2)
        return F.when(twice > 9, twice - 9).otherwise(twice)

    digits = F.transform(F.split(F.reverse(_digits(value)), ""), lambda c, i: doubled(F.try_to_number(c, F.lit("9")).cast("int"), i))
    total = F.aggregate(digits, F.lit(0), lambda a, b: a + F.coalesce(b, F.lit(0)))
    return F.when(F.length(_digits(value)).between(16, 19), total % 10 == 0).otherwise(False)


def _small_parts(value: Column) -> Column:
    numbers = F.transform(F.split(value, r"\."), lambda p: F.ltrim(p, F.lit("0")))
    return F.forall(numbers, lambda p: (F.length(p) < 3) | ((F.length(p) == 3) & (p <= "255")))


def fixed_formats(text: Column) -> dict[str, Column]:
    """The spans of each fixed format."""
    has_digit = text.rlike("[0-9]")
    none = spans(F.lit(""), PHONE)
    return {
        "email": F.when(F.contains(text, F.lit("@")), spans(text, EMAIL)).otherwise(none),
        "ip": F.filter(F.when(has_digit, spans(text, IP)).otherwise(none), lambda s: _small_parts(s["value"])),
        "card": F.filter(F.when(has_digit, spans(text, CARD)).otherwise(none), lambda s: _luhn(s["value"])),
        "phone": F.filter(
            F.when(F.contains(text, F.lit("+")), spans(text, PHONE)).otherwise(none),
            lambda s: F.length(_digits(s["value"])).between(8, 15),
        ),
    }


def _vote(yes: Column, no: Column) -> Column:
    return F.when(yes, 1).when(no, -1).otherwise(0)


def _votes(kind: str, span: Column) -> list[Column]:
    """The labelers' votes on a proposed span: 1 personal, -1 not, 0 no opinion."""
    value, before = span["value"], F.lower(span["before"])
    if kind in KNOWN:
        # The gazetteer has voted by proposing the span; punctuation and variety say nothing about words and dates.
        return [F.lit(1), F.when(before.rlike(KNOWN[kind][1] or ABOUT_PEOPLE), 1).otherwise(0), F.lit(0), F.lit(0)]
    variety = F.size(F.array_distinct(F.split(value, "")))
    return [
        _vote(
            value.rlike(r"^[0-9a-fA-F]{32,}$|^[0-9]{3}-[0-9]{2}-[0-9]{4}$|^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{24,}$") | F.lit(kind == "masked_email"),
            value.rlike(r"^[0-9]{1,4}([./-][0-9]{1,4}){1,3}$|[/_-].*[/_-].*[/_-]"),
        ),
        _vote(before.rlike(TELLING), before.rlike(OTHER)),
        _vote(before.rlike("[=:]\\s*[\"']?$"), before.rlike(r"[$€£#%/]\s*$")),
        _vote(variety >= 9, variety <= 4),
    ]


def _proposed(kind: str, text: Column, taken: Column) -> Column:
    """Spans of a kind that touch none of the ``taken`` ones, with their votes."""
    if kind in KNOWN:
        pattern, cue = KNOWN[kind]
        may_hold = text.rlike(r"\p{Lu}") if kind == "person" else text.rlike("[0-9]")
        fits = lambda s: F.lower(s["before"]).rlike(cue)
    else:
        pattern = PROPOSED[kind]
        may_hold = text.rlike(r"[0-9]|[(\[]at[)\]]")
        # Most bare numbers are amounts or labels of things, so a number needs a telling word or a known form.
        told = lambda s: F.lower(s["before"]).rlike(rf"(?<![a-z])(?:{TELLING})") | s["value"].rlike(SOCIAL_SECURITY)
        fits = lambda s: ~(F.lower(s["before"]).rlike(REJECTING) | s["value"].rlike(DATE)) & (told(s) if kind == "number" else F.lit(True))
    free = F.filter(
        F.when(may_hold, spans(text, pattern)).otherwise(spans(F.lit(""), pattern)),
        lambda s: fits(s) & ~F.exists(taken, lambda t: (t["start"] < s["end"]) & (s["start"] < t["end"])),
    )
    return F.transform(
        free,
        lambda s: F.struct(
            F.lit(kind).alias("kind"),
            s["start"].alias("start"),
            s["end"].alias("end"),
            F.array(*_votes(kind, s)).alias("votes"),
            F.least(F.length(s["value"]) / 10, F.lit(6)).cast("int").alias("length"),
        ),
    )


def estimate_reliability(patterns: dict[tuple[int, ...], int], steps: int = 100) -> dict[tuple[int, ...], float]:
    """Probability that a span with a vote pattern is personal, by expectation-maximisation.

    Each labeler has an accuracy for the votes it gives; it starts at 0.8 and
    stays at 0.55 or more, so that the labelers can't swap the two classes.
    """
    n = len(next(iter(patterns), ()))
    accuracy, share = [0.8] * n, 0.5
    chance: dict[tuple[int, ...], float] = {}
    for _ in range(steps):
        for votes in patterns:
            odds = math.log(share / (1 - share)) + sum(v * math.log(a / (1 - a)) for v, a in zip(votes, accuracy))
            chance[votes] = 1 / (1 + math.exp(-odds))
        total = sum(patterns.values())
        share = min(max(sum(chance[v] * c for v, c in patterns.items()) / total, 0.05), 0.95)
        for k in range(n):
            given = sum(c for v, c in patterns.items() if v[k])
            right = sum(c * (chance[v] if v[k] > 0 else 1 - chance[v]) for v, c in patterns.items() if v[k])
            accuracy[k] = min(max((right + 8) / (given + 10), 0.55), 0.98)
    return chance


def _features(kind: str, votes: list[int], length: int) -> list[float]:
    return [*map(float, votes), length / 6, *(float(kind == k) for k in (*PROPOSED, *KNOWN))]


def accepted_patterns(found: DataFrame) -> dict[str, list[str]]:
    """For each kind the vote patterns and lengths that the trained classifier takes for personal data."""
    rows = (
        found.select(F.explode("proposed").alias("s")).groupBy("s.kind", "s.votes", "s.length").count().collect()
    )
    counts: dict[tuple[int, ...], int] = {}
    for row in rows:
        counts[tuple(row["votes"])] = counts.get(tuple(row["votes"]), 0) + row["count"]
    if not rows:
        return {}
    chance = estimate_reliability(counts)
    training = [
        Row(features=Vectors.dense(_features(r["kind"], r["votes"], r["length"])), label=float(label), weight=r["count"] * p)
        for r in sorted(rows, key=str)
        for label, p in ((1, chance[tuple(r["votes"])]), (0, 1 - chance[tuple(r["votes"])]))
    ]
    model = LogisticRegression(weightCol="weight", regParam=0.001).fit(found.sparkSession.createDataFrame(training))
    accepted: dict[str, list[str]] = {}
    for r in rows:
        odds = model.intercept + float(model.coefficients.dot(_features(r["kind"], r["votes"], r["length"])))
        if odds >= 0:
            accepted.setdefault(r["kind"], []).append(",".join(map(str, [*r["votes"], r["length"]])))
    return accepted


def find_personal_data(docs: DataFrame) -> DataFrame:
    """(doc_id, email, ip, card, phone, others): arrays of (start, end), and (kind, start, end) for the others."""
    text = F.coalesce("text", F.lit(""))
    fixed = fixed_formats(text)
    rows = docs.select("doc_id", "text", F.struct(*(column.alias(kind) for kind, column in fixed.items())).alias("fixed"))

    place = lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"))

    def others(base: Column) -> Column:
        taken = F.transform(F.concat(*(base[kind] for kind in fixed)), place)

        def with_rest(known: Column, taken: Column) -> Column:
            return bound(F.concat(taken, F.transform(known, place)), lambda t: F.concat(known, *(_proposed(kind, text, t) for kind in PROPOSED)))

        return bound(taken, lambda t: bound(F.concat(*(_proposed(kind, text, t) for kind in KNOWN)), lambda known: with_rest(known, t)))

    found = store(
        rows.select("doc_id", *(F.transform(F.col("fixed")[kind], place).alias(kind) for kind in fixed), bound(F.col("fixed"), others).alias("proposed"))
    )
    accepted = accepted_patterns(found)
    is_personal = lambda s: F.lit(False)
    if accepted:
        known = F.array(*(F.lit(f"{kind},{pattern}") for kind, patterns in sorted(accepted.items()) for pattern in sorted(patterns)))
        is_personal = lambda s: F.array_contains(
            known, F.concat_ws(",", s["kind"], F.array_join(s["votes"].cast("array<string>"), ","), s["length"].cast("string"))
        )
    chosen = F.transform(
        F.filter("proposed", is_personal), lambda s: F.struct(s["kind"].alias("kind"), s["start"].alias("start"), s["end"].alias("end"))
    )
    return found.select("doc_id", *fixed, chosen.alias("others"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    kinds = ["email", "ip", "card", "phone"]

    def named(kind: Column, span: Column) -> Column:
        return F.concat_ws(":", kind, span["start"].cast("string"), span["end"].cast("string"))

    def all_named(kind: str) -> Column:
        return F.transform(kind, lambda s: named(F.lit(kind), s))

    base = F.concat(*map(all_named, kinds))
    return found.select(
        "doc_id",
        *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in kinds),
        F.sha2(F.array_join(base, ","), 256).alias("base_sha256"),
        F.array_join(F.concat(base, F.transform("others", lambda s: named(s["kind"], s))), ",").alias("spans"),
    )
