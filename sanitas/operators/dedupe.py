"""Keeping one row per key: the latest arrival wins.

Winners are picked with a ``max`` aggregate rather than a window. The
aggregate is combined map-side before the shuffle, so a hot key (one id or CPF
repeated across a third of the input) reaches the reducer as one partial row
per map task instead of as one huge window partition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ARRIVAL_ORDER = ("recebido_em", "arquivo", "linha")


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """One row per key: the row with the greatest ``order`` tuple (latest
    ``recebido_em``, then larger ``arquivo``, then larger ``linha``). Rows with a
    null key are grouped together; filter them first when they must not collide."""
    keys = list(keys)
    payload = [c for c in df.columns if c not in keys]
    # The order comes first in the struct that is compared, so its columns are sent once, not with the row as well.
    first = [c for c in order if c in payload]
    winner = F.max(F.struct(*first, *[c for c in payload if c not in first])).alias("_w")
    return df.groupBy(*keys).agg(winner).select(*keys, *[F.col(f"_w.{c}").alias(c) for c in payload])


def winners_with_counts(df: DataFrame, keys: Sequence[str], order: Sequence[str] = ARRIVAL_ORDER) -> DataFrame:
    """Per key: how many rows carry it and the provenance of the winning row."""
    keys = list(keys)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("ocorrencias"),
        F.max_by(F.struct("arquivo", "linha"), F.struct(*order)).alias("_w"),
    ).select(*keys, "ocorrencias", F.col("_w.arquivo").alias("arquivo_vencedor"), F.col("_w.linha").alias("linha_vencedora"))
