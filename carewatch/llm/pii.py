"""Personal data in text: patterns propose spans, checksums confirm them, context words adjust the score.

Everything is a column expression, so the search runs inside Spark's own operators. Patterns use
possessive repeats and look-behinds where that changes no match, which keeps long runs of letters or
digits linear and free of deep recursion.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LUHN_DIGITS = 19
BASE = ("email", "ip", "card", "phone")
ADDED = ("iban", "local_phone", "secret")
KINDS = (*BASE, *ADDED)

# Lengths of account numbers by country; other countries' numbers may have any length.
IBAN_LENGTHS = {15: "NO", 16: "BE", 18: "DK|FI|NL", 19: "MK|SI", 20: "AT|EE|KZ|LT|LU", 21: "CH|HR|LI|LV", 22: "BG|DE|GB|IE|ME|RS",
                23: "AE|GI|IL", 24: "AD|CZ|ES|PK|RO|SA|SE|SK|TN", 25: "PT", 26: "IS|TR", 27: "FR|GR|IT|MC|SM", 28: "AL|AZ|CY|HU|PL", 31: "MT"}
_IBANS = "|".join(f"(?:{c})[0-9]{{2}}(?:\\x20?[A-Z0-9]{{4}}){{{n // 4 - 1}}}" + (f"\\x20?[A-Z0-9]{{{n % 4}}}" if n % 4 else "")
                  for n, c in IBAN_LENGTHS.items())

PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?:{_IBANS}|(?!{'|'.join(IBAN_LENGTHS.values())})" r"[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?)(?![A-Za-z0-9])",
    "local_phone": r"(?<![0-9+().-]|[0-9]\x20)(?:\([0-9]{2,5}\)\x20?|0[0-9]{1,4}[\x20/-])[0-9]{3,4}[\x20-]?[0-9]{3,5}(?![0-9])",
    "secret": r"(?<![A-Za-z0-9_+/=-])[A-Za-z0-9_+/=-]{24,}+(?![A-Za-z0-9_+/=-])",
}
# A text without this character class cannot hold the kind, which spares most texts the full pattern.
NEEDS = {"email": "@", "phone": r"\+[0-9]", "iban": "[A-Z]{2}[0-9]{2}"}
# Score of a confirmed match on its own, and the words before it that raise it. From 0.5 a span counts.
SCORES = {"email": 0.9, "ip": 0.7, "card": 0.8, "phone": 0.7, "iban": 0.9, "local_phone": 0.3, "secret": 0.2}
CONTEXT = {
    "email": r"e-?mail|contact|kontakt|correo|courriel",
    "ip": r"\bip\b|host|server|address",
    "card": r"card|visa|karte|carte|tarjeta",
    "phone": r"phone|tel|call|fax|mobil|telefon|t[ée]l[ée]phone",
    "iban": r"iban|account|konto|compte|cuenta",
    "local_phone": r"phone|\btel|call|\bfax|mobil|telefon|t[ée]l[ée]phone",
    "secret": r"token|secret|password|passwd|api[_ -]?key|passwort|contrase",
}
CONTEXT_CHARS, CONTEXT_GAIN, ENOUGH = 24, 0.4, 0.5


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def luhn(number: Column) -> Column:
    """Whether a string of at most 19 digits passes the Luhn check."""
    padded = F.lpad(number, LUHN_DIGITS, "0")
    doubled = F.translate(padded, "0123456789", "0246813579")
    total = F.lit(0)
    for i in range(LUHN_DIGITS):
        source = padded if (LUHN_DIGITS - 1 - i) % 2 == 0 else doubled
        total = total + F.substring(source, i + 1, 1).cast("int")
    return total % 10 == 0


def mod_97(iban: Column) -> Column:
    """Whether an account number passes the mod-97 check (letters count as 10 to 35)."""
    plain = F.regexp_replace(iban, " ", "")
    moved = F.concat(F.substring(plain, 5, 64), F.substring(plain, 1, 4))

    def step(rest: Column, symbol: Column) -> Column:
        code = F.ascii(symbol)
        return F.when(code >= 65, (rest * 100 + code - 55) % 97).otherwise((rest * 10 + code - 48) % 97).cast("int")

    return F.aggregate(F.regexp_extract_all(moved, F.lit("."), F.lit(0)), F.lit(0), step) == 1


def confirmed(kind: str, match: Column) -> Column:
    """Whether a match of ``kind``'s pattern is valid in itself."""
    digits = _digits(match)
    count = F.length(digits)
    if kind == "ip":
        return match.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.when(count.between(12, 19), luhn(digits)).otherwise(F.lit(False))
    if kind == "phone":
        return count.between(9, 15)
    if kind == "iban":
        return mod_97(match)
    if kind == "secret":
        return match.rlike("[0-9]") & match.rlike("[A-Za-z]")
    return F.lit(True)


def _spans(kind: str, text: Column, hits: Column) -> Column:
    """Matches of ``kind`` as structs (start, rank, end, kind, score), from the matches and the text between them."""
    gaps = F.split(text, PATTERNS[kind], -1)
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string,score:double>>")

    def step(state: Column, pair: Column) -> Column:
        start = state["at"] + F.length(pair["gap"])
        end = start + F.length(pair["hit"])
        before = F.right(F.concat(state["tail"], pair["gap"]), F.lit(CONTEXT_CHARS))
        score = F.lit(SCORES[kind]) + F.when(F.lower(before).rlike(CONTEXT[kind]), CONTEXT_GAIN).otherwise(0.0)
        score = F.least(score, F.lit(1.0))
        found = F.struct(start.alias("start"), F.lit(KINDS.index(kind)).alias("rank"), end.alias("end"),
                         F.lit(kind).alias("kind"), score.alias("score"))
        keep = confirmed(kind, pair["hit"]) & (score >= ENOUGH)
        return F.struct(end.alias("at"), F.right(pair["hit"], F.lit(CONTEXT_CHARS)).alias("tail"),
                        F.when(keep, F.concat(state["found"], F.array(found))).otherwise(state["found"]).alias("found"))

    pairs = F.zip_with(F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda g, h: F.struct(g.alias("gap"), h.alias("hit")))
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("tail"), none.alias("found"))
    return F.when(F.size(hits) > 0, F.aggregate(pairs, start, step, lambda s: s["found"])).otherwise(none)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """Add ``findings`` to every row: array of (start, rank, end, kind, score) in order of start, then kind.

    Positions count code points from 0, the end is exclusive. Matches of one kind do not overlap;
    matches of different kinds may. Null and empty texts have no findings.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    names = {kind: f"__{kind}" for kind in KINDS}
    hits = docs.drop("findings").select("*", *[
        F.when(text.rlike(NEEDS.get(kind, "[0-9]")), F.regexp_extract_all(text, F.lit(PATTERNS[kind]), F.lit(0)))
        .otherwise(F.array().cast("array<string>")).alias(name) for kind, name in names.items()])
    found = F.concat(*[_spans(kind, text, F.col(name)) for kind, name in names.items()])
    return hits.withColumn("findings", F.array_sort(found)).drop(*names.values())


def mask_personal_data(docs: DataFrame) -> DataFrame:
    """Replace every finding in ``text`` by its kind in brackets; overlapping findings become one mark.

    The columns stay as they are, except that ``n_chars``, if there is one, counts the new text.
    """
    columns = docs.columns
    text = F.col("text")

    def step(state: Column, span: Column) -> Column:
        fresh = span["start"] >= state["at"]
        between = F.substring(text, state["at"] + 1, span["start"] - state["at"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"),
                        F.when(fresh, F.concat(state["out"], between, F.lit("["), F.upper(span["kind"]), F.lit("]")))
                        .otherwise(state["out"]).alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    masked = F.aggregate(F.col("findings"), start, step,
                         lambda s: F.concat(s["out"], F.substring(text, s["at"] + 1, F.length(text))))
    out = find_personal_data(docs).withColumn("text", F.when(F.size("findings") > 0, masked).otherwise(text))
    if "n_chars" in columns:
        out = out.withColumn("n_chars", F.when(F.size("findings") > 0, F.length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*columns)
