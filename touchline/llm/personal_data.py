"""Personal data in texts: patterns propose, checksums confirm, nearby words tip the scale.

All work is done by SQL functions.  Repetitions in the patterns are
possessive, so long runs of digits or dots cost linear time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.llm.spans import pattern_matches, span_lists
from touchline.sources.tables import read_table

#: Characters of an account number by country: those of the IBAN registry and those that countries outside it use.
IBAN_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK|FI|FK|FO|GL|NL|SD", 19: "MK|SI", 20: "AT|BA|EE|KZ|LT|LU|MN|XK", 21: "CH|HR|LI|LV",
    22: "BG|BH|CR|DE|GB|GE|IE|ME|RS|VA", 23: "AE|GI|IL|IQ|OM|SO|TL", 24: "AD|CZ|ES|MD|PK|RO|SA|SE|SK|TN|VG",
    25: "AO|CV|GW|LY|MZ|PT|ST", 26: "DZ|IR|IS|TR", 27: "BI|CF|CG|CM|DJ|FR|GA|GQ|GR|IT|KM|MC|MG|MR|SM|TD",
    28: "AL|AZ|BF|BJ|BY|CI|CY|DO|GT|HN|HU|LB|MA|ML|NE|NI|PL|SN|SV|TG", 29: "BR|EG|PS|QA|UA", 30: "JO|KW|MU|YE",
    31: "MT|SC", 32: "LC", 33: "RU",
}
_IBAN = "|".join(rf"(?:{c})[0-9]{{2}}(?:\x20?[A-Z0-9]){{{n - 4}}}(?![A-Za-z0-9])" for n, c in IBAN_LENGTHS.items())
_LOCAL = r"[A-Za-z0-9._%+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_LOCAL})){_LOCAL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9]){11,}+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    "iban": rf"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{_IBAN}|[A-Z]{{2}}[0-9]{{2}}(?:\x20?[A-Z0-9]){{11,30}}+(?![A-Za-z0-9]))",
    "national_phone": r"(?<![0-9+(])(?<![0-9+]\x20)(?:\([0-9]{3}\)\x20?|[0-9]{3}[.\x20-])[0-9]{3}[.-][0-9]{4}(?![0-9])",
    "social_security": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
#: How sure a confirmed match is by itself, and the words before it that make it surer.
CERTAINTY = {
    "email": (0.9, "mail|contact|write"), "ip": (0.7, "host|server|address"), "card": (0.8, "card|visa|credit|pay"),
    "phone": (0.7, "phone|call|tel|mobile"), "iban": (0.9, "iban|account|bank"),
    "national_phone": (0.3, "phone|call|tel|mobile|fax"), "social_security": (0.3, "ssn|social security"),
}
CONTEXT_WEIGHT, THRESHOLD = 0.4, 0.6
BASE = ["email", "ip", "card", "phone"]


def passes_luhn(digits: Column) -> Column:
    """Whether every second digit from the right, doubled, makes the sum of digits a multiple of ten."""
    places = F.filter(F.split(F.reverse(digits), ""), lambda c: c != "")
    value = F.transform(places, lambda c, i: c.cast("int") * (i % 2 + 1))
    return F.aggregate(value, F.lit(0), lambda total, v: total + F.floor(v / 10).cast("int") + v % 10) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an IBAN without blanks, its first four characters moved to the end, leaves 1 modulo 97."""
    moved = F.concat(F.substring(account, 5, 40), F.substring(account, 1, 4))
    places = F.filter(F.split(moved, ""), lambda c: c != "")

    def add(rest: Column, c: Column) -> Column:
        letter = c.rlike("[A-Z]")
        return F.when(letter, (rest * 100 + F.ascii(c) - 55) % 97).otherwise((rest * 10 + F.ascii(c) - 48) % 97)

    return F.aggregate(places, F.lit(0), add) == 1


def personal_spans(docs: DataFrame) -> DataFrame:
    """Rows of :func:`pattern_matches` for personal data, with a score and whether it is ``valid``.

    Null and empty texts have no matches; repeated rows are searched each.
    """
    found = F.col("found")
    digits = F.regexp_replace(found, "[^0-9]", "")
    n_digits = F.length(digits)
    confirmed = {
        "ip": found.rlike(r"^(?:(?:^|\.)0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9]?)(?=\.|$)){4}$"),
        "card": F.when(n_digits.between(12, 19), passes_luhn(digits)),
        "phone": n_digits.between(9, 15),
        "iban": passes_mod97(F.replace(found, F.lit(" "), F.lit(""))),
    }
    names = list(PATTERNS)
    score = F.lit(0.0)
    for kind, (alone, _) in CERTAINTY.items():
        near = F.when(F.col("named"), CONTEXT_WEIGHT).otherwise(0.0)
        sure = F.when(F.coalesce(confirmed.get(kind, F.lit(True)), F.lit(False)), F.least(F.lit(1.0), near + alone)).otherwise(0.0)
        score = F.when(F.col("kind") == names.index(kind), sure).otherwise(score)
    words = {kind: w for kind, (_, w) in CERTAINTY.items()}
    return pattern_matches(docs, PATTERNS, words).withColumn("score", score).withColumn("valid", F.col("score") >= THRESHOLD)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts by kind, all spans, and a digest of the main kinds."""
    return span_lists(personal_spans(read_table(spark, folder, "documents")), list(PATTERNS), BASE)
