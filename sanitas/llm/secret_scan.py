"""Secret scanning over content-addressed blobs, with a ledger of what has been scanned."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

_FLAGS = re.ASCII | re.IGNORECASE
#: By kind, in the order in which findings at one place are listed: version, pattern, and what a match must fulfil.
RULES: dict[str, tuple[int, re.Pattern, Callable[[re.Match], bool]]] = {
    "assign": (1, re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", _FLAGS), lambda m: len(m[2]) >= 6),
    "access": (1, re.compile(r"AKIA[A-Z0-9]+"), lambda m: len(m[0]) >= 20),
    "hex": (1, re.compile(r"[0-9a-f]{24,}"), lambda m: True),
}
LEDGER_SCHEMA = "blob string, rule string, version int, spans array<struct<start:int,end:int>>"


def scan_blobs(blobs: DataFrame) -> DataFrame:
    """Findings of the rules in ``todo`` (kinds) in each blob's ``content``, a ledger row per blob and rule, also without findings."""

    def scan(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for blob, content, todo in zip(batch["blob"], batch["content"], batch["todo"], strict=True):
                for kind in todo:
                    version, pattern, holds = RULES[kind]
                    rows.append((blob, kind, version, [{"start": m.start(), "end": m.end()} for m in pattern.finditer(content) if holds(m)]))
            yield pd.DataFrame(rows, columns=["blob", "rule", "version", "spans"])

    return blobs.select("blob", "content", "todo").mapInPandas(scan, LEDGER_SCHEMA)


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """The ledger's rows, none before the first scan."""
    path = spark._jvm.org.apache.hadoop.fs.Path(ledger)
    if not path.getFileSystem(spark._jsc.hadoopConfiguration()).exists(path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(ledger)


def scan_versions(versions: DataFrame, ledger: str, path: str = "doc_id", text: str = "text") -> DataFrame:
    """Find secrets in every version of every file, scanning no content twice.

    A blob is a distinct text, addressed by its SHA-256. The ledger, a Parquet
    folder, has a row for each blob and rule version scanned so far. Only pairs
    that it lacks are scanned, and their rows appended; a new version of a rule
    thus visits old blobs again, for that rule alone. Findings then go back to
    all paths that ever held the blob. Null texts count as empty ones.

    Returns (path, blob, spans), a row per row of ``versions``; spans are
    (start, end, kind) in characters, end exclusive, by start and then by the
    order of the rules.
    """
    spark = versions.sparkSession
    content = F.coalesce(text, F.lit(""))
    blob = F.sha2(content, 256).alias("blob")
    rules = F.array(*[F.struct(F.lit(k).alias("rule"), F.lit(v[0]).alias("version")) for k, v in RULES.items()])
    seen = read_ledger(spark, ledger).groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    blobs = versions.select(blob, content.alias("content")).groupBy("blob").agg(F.first("content").alias("content"))
    todo = F.array_except(rules, F.coalesce("seen", F.array().cast("array<struct<rule:string,version:int>>")))
    unseen = blobs.join(seen, "blob", "left").select("blob", "content", F.transform(todo, lambda r: r["rule"]).alias("todo")).where(F.size("todo") > 0)
    scan_blobs(unseen).write.mode("append").parquet(ledger)

    order = F.create_map(*[x for i, k in enumerate(RULES) for x in (F.lit(k), F.lit(i))])
    current = read_ledger(spark, ledger).where(F.array_contains(rules, F.struct("rule", "version")) & (F.size("spans") > 0)).distinct()
    span = F.struct(F.col("span.start").alias("start"), order[F.col("rule")].alias("place"), F.col("span.end").alias("end"), F.col("rule").alias("kind"))
    found = current.select("blob", "rule", F.explode("spans").alias("span")).groupBy("blob").agg(F.array_sort(F.collect_list(span)).alias("found"))
    spans = F.transform(F.coalesce("found", F.array()), lambda s: F.struct(s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind")))
    return versions.select(F.col(path).alias(path), blob).join(found, "blob", "left").select(path, "blob", spans.alias("spans"))
