"""How quality filters interact: what each removes in every order in which they could run."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import permutations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved

_SPACES = r"[\x20\x09-\x0D]+"


def judge_texts(documents: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", part: str = "source") -> DataFrame:
    """Which of five filters each document fails, judged on its whole text.

    A: under 50 words. B: under 65 % of the words are distinct. C: over 5 % of
    the characters are A-Z. D: holds one of ``#$%&*|``. E: a document with a
    smaller key has the same text. Words end at ASCII white space and differ by
    case. A null text counts as empty, a null part too; a document without a key
    never fails E. ``labels`` (key, quality, toxic) may have several rows for a
    document: one that marks it is enough.

    Returns part, A to E, good and toxic (booleans), a row per row of ``documents``.
    """
    whole = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(whole, _SPACES), "")
    judged = saved(
        documents.select(F.col(key).alias("_key"), F.coalesce(part, F.lit("")).alias("part"), whole.alias("_text"), words.alias("_words")).select(
            "_key",
            "part",
            F.unhex(F.sha2("_text", 256)).alias("_digest"),
            (F.size("_words") < 50).alias("A"),
            (F.size(F.array_distinct("_words")) * F.lit(100) < F.size("_words") * F.lit(65)).alias("B"),
            (F.regexp_count("_text", F.lit("[A-Z]")) * F.lit(100) > F.length("_text") * F.lit(5)).alias("C"),
            F.col("_text").rlike("[#$%&*|]").alias("D"),
        )
    )
    first = judged.groupBy("_digest").agg(F.min("_key").alias("_key")).withColumn("_first", F.lit(True))
    marks = labels.groupBy(F.col(key).alias("_key")).agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    # The text and the key together are no hot key, however many copies a text has.
    return judged.join(first, ["_digest", "_key"], "left").join(marks, "_key", "left").select(
        "part",
        *"ABCD",
        (F.col("_first").isNull() & F.col("_key").isNotNull()).alias("E"),
        F.coalesce("good", F.lit(False)).alias("good"),
        F.coalesce("toxic", F.lit(False)).alias("toxic"),
    )


def lattice_edges(filters: int) -> list[tuple[int, int, int]]:
    """Every step that any order of the filters can take, as (state, filter, orders).

    A state is the set of filters already applied, as bits. Orders that take a
    step are those that reach its state times those that lead on from the next
    one; both are counted along the lattice, without listing any order.
    """
    full = (1 << filters) - 1
    reaching, leaving = [1] * (full + 1), [1] * (full + 1)
    for state in range(1, full + 1):
        reaching[state] = sum(reaching[state ^ 1 << f] for f in range(filters) if state >> f & 1)
    for state in range(full - 1, -1, -1):
        leaving[state] = sum(leaving[state | 1 << f] for f in range(filters) if not state >> f & 1)
    return [(s, f, reaching[s] * leaving[s | 1 << f]) for s in range(full) for f in range(filters) if not s >> f & 1]


def audit_filters(judged: DataFrame, filters: Sequence[str] = "ABCDE", part: str = "part", marks: Sequence[str] = ("good", "toxic")) -> DataFrame:
    """What every filter removes at every step of every order, and its Shapley value.

    ``judged`` says in boolean columns named by ``filters`` which of them a
    document fails, and in ``marks`` what else to count; null means no. Documents
    are counted once by the set of filters they fail. What a filter removes then
    depends only on the set applied before it, so all orders read their steps from the
    edges between such sets.

    Returns a row per part, order and step, with zeros where nothing happens, none for an
    empty table: part, filter_order, step (from 1), kept, removed, redundant
    (failing, but removed earlier), unique_fails (failing nothing else), a
    ``<mark>_lost`` for each mark among the removed, and shapley, the filter's
    removals summed over all orders.
    """
    spark, n = judged.sparkSession, len(filters)
    fails = sum((F.coalesce(F.col(name).cast("int"), F.lit(0)) * (1 << i) for i, name in enumerate(filters)), F.lit(0))
    counted = judged.groupBy(F.col(part).alias("part"), fails.alias("fails")).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(m).alias(m) for m in marks])

    edges = F.array(*[F.struct(F.lit(s).alias("state"), F.lit(f).alias("filter"), F.lit(w).alias("orders")) for s, f, w in lattice_edges(n)])
    met = counted.withColumn("edge", F.explode(edges)).select("part", "fails", "n", *marks, "edge.*")
    bit = F.expr("shiftleft(1, filter)")
    failing, earlier = F.col("fails").bitwiseAND(bit) != 0, F.col("fails").bitwiseAND(F.col("state")) != 0
    total = lambda column, condition: F.sum(F.when(condition, F.col(column)).otherwise(0))
    steps = met.groupBy("part", "state", "filter", "orders").agg(
        total("n", ~failing & ~earlier).alias("kept"),
        total("n", failing & ~earlier).alias("removed"),
        total("n", failing & earlier).alias("redundant"),
        total("n", F.col("fails") == bit).alias("unique_fails"),
        *[total(m, failing & ~earlier).alias(f"{m}_lost") for m in marks],
    )
    shapley = steps.groupBy("part", "filter").agg(F.sum(F.col("orders") * F.col("removed")).alias("shapley"))
    orders = [("".join(filters[f] for f in order), k + 1, sum(1 << f for f in order[:k]), order[k]) for order in permutations(range(n)) for k in range(n)]
    taken = F.broadcast(spark.createDataFrame(orders, "filter_order string, step int, state int, filter int"))
    return steps.join(shapley, ["part", "filter"]).join(taken, ["state", "filter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", *[f"{m}_lost" for m in marks], "shapley"
    )
