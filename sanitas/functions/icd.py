"""ICD-10 codes: catalog line parsing and the code-to-specialty rules."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanitas.functions.text import col_of, utrim

GENERAL = "Clínica Geral"

# Specialty that treats each ICD-10 chapter letter, A to Z (the default rule).
# D50-D89 (Hematologia) and H60-H95 (Otorrinolaringologia) are carved out below.
SPECIALTY_BY_LETTER = {
    "A": "Infectologia",
    "B": "Infectologia",
    "C": "Oncologia",
    "D": "Oncologia",
    "E": "Endocrinologia",
    "F": "Psiquiatria",
    "G": "Neurologia",
    "H": "Oftalmologia",
    "I": "Cardiologia",
    "J": "Pneumologia",
    "K": "Gastroenterologia",
    "L": "Dermatologia",
    "M": "Ortopedia",
    "N": "Nefrologia",
    "O": "Ginecologia",
    "P": "Pediatria",
    "Q": "Genética Médica",
    "R": "Clínica Geral",
    "S": "Traumatologia",
    "T": "Traumatologia",
    "U": "Infectologia",
    "V": "Medicina de Emergência",
    "W": "Medicina de Emergência",
    "X": "Medicina de Emergência",
    "Y": "Medicina de Emergência",
    "Z": "Clínica Geral",
}
HEMATOLOGY = "Hematologia"
ENT = "Otorrinolaringologia"

# Every specialty any rule variant can return.
ALL_SPECIALTIES = tuple(sorted(set(SPECIALTY_BY_LETTER.values()) | {HEMATOLOGY, ENT, GENERAL}))

# A catalog line: optional white space, the code (capital, two digits,
# optionally a dot and a digit or capital), optional white space, a hyphen,
# optional white space, then the description.
CODE_LINE_PATTERN = r"^[\s\p{Z}]*([A-Z][0-9]{2}(?:\.[0-9A-Z])?)[\s\p{Z}]*-[\s\p{Z}]*(.*)"

VARIANTS = ("pipeline", "scored", "loader")


def _letter_map(letter: Column, overrides: dict[str, str] | None = None) -> Column:
    table = dict(SPECIALTY_BY_LETTER)
    table.update(overrides or {})
    # A map is looked up with the letter once; a chain of conditions would work it out for each key.
    by_letter = F.create_map(*[F.lit(x) for item in table.items() for x in item])
    return F.coalesce(F.try_element_at(by_letter, letter), F.lit(GENERAL))


def _chapter_number(code: Column) -> Column:
    """Characters 2-3 read as an integer, when the code is long enough and they are."""
    part = F.substring(code, 2, 2)
    return F.when((F.length(code) >= 3) & part.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(part).try_cast("int"))


def classify(c: Column | str, variant: str = "pipeline") -> Column:
    """The specialty that treats an ICD-10 code, under one of three rule variants.

    ``pipeline`` (default) reads the upper-cased first letter; ``scored`` is the
    same except that U gives Clínica Geral; ``loader`` is case-sensitive, sends
    U and R-Z to Clínica Geral, and gives Clínica Geral to D or H codes whose
    chapter number is unreadable. Null and empty codes give Clínica Geral.
    """
    code = col_of(c)
    num = _chapter_number(code)
    if variant in ("pipeline", "scored"):
        letter = F.upper(F.substring(code, 1, 1))
        base = _letter_map(letter, {"U": GENERAL} if variant == "scored" else None)
        out = (
            F.when((letter == "D") & num.between(50, 89), F.lit(HEMATOLOGY))
            .when((letter == "H") & num.between(60, 95), F.lit(ENT))
            .otherwise(base)
        )
    elif variant == "loader":
        letter = F.substring(code, 1, 1)
        late = {k: GENERAL for k in "RSTUVWXYZ"}
        base = _letter_map(letter, late)
        out = (
            F.when(letter == "D", F.when(num.isNull(), F.lit(GENERAL)).when(num.between(50, 89), F.lit(HEMATOLOGY)).otherwise(F.lit("Oncologia")))
            .when(letter == "H", F.when(num.isNull(), F.lit(GENERAL)).when(num.between(0, 59), F.lit("Oftalmologia")).otherwise(F.lit(ENT)))
            .otherwise(base)
        )
    else:
        raise ValueError(f"unknown rule variant {variant!r}; expected one of {VARIANTS}")
    return F.when(code.isNull() | (code == ""), F.lit(GENERAL)).otherwise(out)


def code_of_line(c: Column | str) -> Column:
    """The ICD code of a catalog line, or null when the line is not a code line."""
    return F.when(col_of(c).rlike(CODE_LINE_PATTERN), F.regexp_extract(col_of(c), CODE_LINE_PATTERN, 1))


def description_of_line(c: Column | str) -> Column:
    return utrim(F.regexp_extract(col_of(c), CODE_LINE_PATTERN, 2))
