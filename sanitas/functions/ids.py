"""Entity id repair: canonical UUIDs, deterministic replacements."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sanitas.functions.text import col_of, utrim

_HEX_HYPHENATED = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_HEX_PLAIN = "[0-9a-f]{32}"
_BODY = f"(?:{_HEX_HYPHENATED}|{_HEX_PLAIN})"
# A UUID in any case, hyphenated or not, optionally braced or URN-prefixed.
UUID_PATTERN = rf"(?i)^(?:urn:uuid:{_BODY}|\{{{_BODY}\}}|{_BODY})$"


def uuid_from_hex(hex32: Column) -> Column:
    """Group 32 lower-case hex digits as 8-4-4-4-12."""
    # Each hyphen is put into the text before it, so that the digits are worked out once, not once a group.
    for place in (9, 14, 19, 24):
        hex32 = F.overlay(hex32, F.lit("-"), place, 0)
    return hex32


def repair_id(c: Column | str, entity: str, arquivo: Column | str = "arquivo", linha: Column | str = "linha") -> Column:
    """Canonical lower-case hyphenated UUID for any raw id.

    A valid UUID is normalised. Any other non-blank id is replaced by the MD5
    of ``entity|trimmed id`` shaped as a UUID, so the same raw id always gets
    the same replacement. A null or blank id is replaced by the MD5 of
    ``entity|arquivo|linha``, unique per source row. Repairing twice changes
    nothing, since every output is itself a valid UUID.
    """
    raw = col_of(c)
    trimmed = utrim(raw)
    # Without hyphens, braces and a line end, a valid id ends in its 32 digits.
    valid_hex = F.substring(F.translate(F.lower(raw), "-{}\n\r\x85\u2028\u2029", ""), -32, 32)
    by_value = F.md5(F.concat(F.lit(entity + "|"), trimmed))
    by_row = F.md5(F.concat_ws("|", F.lit(entity), col_of(arquivo), col_of(linha).cast("string")))
    return (
        F.when(raw.rlike(UUID_PATTERN), uuid_from_hex(valid_hex))
        .when(raw.isNull() | (trimmed == ""), uuid_from_hex(by_row))
        .otherwise(uuid_from_hex(by_value))
    )
