"""Text rules as Spark column expressions.

Every function takes and returns a ``Column`` so the rules stay inside
whole-stage code generation; none of them runs Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.split()/str.strip() understand it: ASCII
# controls, the Unicode separators, NEL and the information separators.
WS_CLASS = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"
# The same characters one by one, for trimming without a regular expression.
WS_CHARS = "".join(map(chr, [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))

# Accent folds used for specialty matching. The full fold serves patient
# allocation; the loader fold, used for doctor links, only folds three letters.
FULL_FOLD_FROM = "ãáàâéêíîóôõúûç"
FULL_FOLD_TO = "aaaaeeiiooouuc"
LOADER_FOLD_FROM = "ãíó"
LOADER_FOLD_TO = "aio"

# Gender spellings that mean male and female.
MALE_WORDS = ("m", "male", "masculino", "masc")
FEMALE_WORDS = ("f", "female", "feminino", "fem")

FHIR_NAME_SCHEMA = "array<struct<family:string,given:array<string>>>"


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utrim(c: Column | str) -> Column:
    """Strip Unicode white space from both ends (``trim`` only strips spaces)."""
    return F.btrim(col_of(c), F.lit(WS_CHARS))


def is_blank(c: Column | str) -> Column:
    return utrim(c) == F.lit("")


def clean_name(c: Column | str) -> Column:
    """Collapse white space and drop a word equal (ignoring case) to the one before.

    Null stays null and blank text becomes the empty string. Runs as two
    regular expressions on the JVM: white space runs become one space, then a
    run of case-insensitively repeated words keeps its first spelling.
    """
    spaced = F.regexp_replace(utrim(c), f"{WS_CLASS}+", " ")
    return F.regexp_replace(spaced, r"(?iu)(?<=^| )([^ ]++)(?: \1)+(?= |$)", "$1")


def fhir_name_or_clean(c: Column | str) -> Column:
    """Names sent as a FHIR name list become 'given... family'; other text is cleaned.

    Text that starts with '[' and parses as a non-empty list of name objects
    gives the first entry's given names followed by its family name. JSON is
    parsed only for text that starts with '['.
    """
    raw = col_of(c)
    parsed = F.from_json(raw, FHIR_NAME_SCHEMA)
    first = F.get(parsed, 0)
    parts = F.concat(F.coalesce(first["given"], F.array().cast("array<string>")), F.array(first["family"]))
    from_list = F.when(F.size(parsed) > 0, F.when(first.isNotNull(), F.array_join(parts, " ")))
    return F.coalesce(F.when(utrim(raw).startswith("["), from_list), clean_name(raw))


def normalize_gender(c: Column | str) -> Column:
    """M or F for the known spellings, otherwise the upper-cased initial; blank is null."""
    t = F.lower(utrim(c))
    return (
        F.when(t.isNull() | (t == ""), F.lit(None).cast("string"))
        .when(t.isin(*MALE_WORDS), F.lit("M"))
        .when(t.isin(*FEMALE_WORDS), F.lit("F"))
        .otherwise(F.upper(F.substring(t, 1, 1)))
    )


def insurance_flag(c: Column | str) -> Column:
    """True only when the upper-cased, untrimmed text is exactly 'SIM'."""
    return F.coalesce(F.upper(col_of(c)) == F.lit("SIM"), F.lit(False))


def split_specialties(c: Column | str) -> Column:
    """Split on ';', trim the items, drop blanks, keep order and repeats; null gives []."""
    items = F.transform(F.split(col_of(c), ";"), utrim)
    return F.coalesce(F.filter(items, lambda x: x != ""), F.array().cast("array<string>"))


def fold_full(c: Column | str) -> Column:
    """Match key for specialties in patient allocation: lower, trim, fold accents."""
    return F.translate(utrim(F.lower(col_of(c))), FULL_FOLD_FROM, FULL_FOLD_TO)


def fold_loader(c: Column | str) -> Column:
    """Match key for doctor links: lower, trim, fold only ã, í and ó."""
    return F.translate(utrim(F.lower(col_of(c))), LOADER_FOLD_FROM, LOADER_FOLD_TO)


def fold_list(c: Column | str, fold=fold_full) -> Column:
    """Fold every item of a specialty list; null gives []."""
    return F.coalesce(F.transform(col_of(c), fold), F.array().cast("array<string>"))


def digits_only(c: Column | str) -> Column:
    return F.regexp_replace(col_of(c), r"[^0-9]", "")


def cpf_key(c: Column | str) -> Column:
    """The person key: the CPF's digits when exactly eleven remain, else null."""
    d = digits_only(c)
    return F.when(F.length(d) == 11, d)


def decode_array(c: Column | str, braced_only: bool = False) -> Column:
    """The items of a list exported as array text, such as ``{A,"B C"}``.

    Braces at the ends and all double quotes are removed and the rest is split at
    commas. With ``braced_only``, text that isn't enclosed in braces is one item.
    Items are trimmed and blank ones dropped; null gives [].
    """
    text = F.coalesce(col_of(c), F.lit(""))
    items = F.split(F.replace(F.regexp_replace(text, r"^[{}]+|[{}]+\z", ""), F.lit('"')), ",")
    if braced_only:
        items = F.when(text.startswith("{") & text.endswith("}"), items).otherwise(F.array(text))
    return F.filter(F.transform(items, utrim), lambda item: item != "")
