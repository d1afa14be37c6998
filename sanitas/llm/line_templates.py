"""Removal of boilerplate lines, found by parsing all lines into a fixed-depth template tree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved

WILDCARD = "<*>"
#: A token with a digit in it: a number, date, amount, version, address or id.
VARIABLE_TOKEN = r"(?<!\S)[^\s\d]*+\d\S*"
#: A template reached by generalising positions keeps at least this share of fixed tokens.
FIXED_SHARE = 0.6
#: Texts are compared in pieces of a few words, cut at sentence ends and before some letters, so an edited word changes one or two pieces.
PIECE_END = r"[.!?\n][\s.!?]*+| (?=[a-h])"
#: Shorter pieces recur by chance, so they count only in texts without longer ones.
PIECE_LENGTH = 16
#: Pieces of each text that are compared: those with the smallest digests.
SKETCH = 64


def line_shapes(text: Column) -> Column:
    """The lines of a text with variable tokens generalised and white space evened out."""
    # Replacing single characters is much faster than a regular expression, which few texts then need.
    for space in "\t\v\f\r":
        text = F.replace(text, F.lit(space), F.lit(" "))
    even = F.when(text.contains("  "), F.regexp_replace(text, " {2,}", " ")).otherwise(text)
    return F.transform(F.split(even, "\n"), lambda x: F.trim(F.when(x.rlike("[0-9]"), F.regexp_replace(x, VARIABLE_TOKEN, WILDCARD)).otherwise(x)))


def document_origins(documents: DataFrame, key: str, text: str) -> DataFrame:
    """The origin of every document with text: copies of one document, edited ones too, share it.

    A text's sketch is its ``SKETCH`` smallest piece digests. Each digest leads to the first
    document that has it, and a document belongs to the family of the one to which
    most of its digests lead. It is a copy if over half of its digests
    lead to members of its family, and then takes the family as its origin. A
    notice in common, even a long one, leaves most of a text unexplained,
    however many documents have it. Returns (_key, origin).
    """
    # Digests of long pieces are below zero, so they come first.
    digest = lambda x: F.when(F.length(x) < PIECE_LENGTH, F.xxhash64(x).bitwiseAND(2**63 - 1)).otherwise(F.xxhash64(x).bitwiseOR(-(2**63)))
    lowest = F.slice(F.sort_array(F.array_distinct(F.transform(F.array_remove(F.split(F.col(text), PIECE_END), ""), digest))), 1, SKETCH)
    # Only the table as written is filtered: before that, the digests would be computed once more for the filter.
    found = saved(documents.select(F.col(key).alias("_key"), lowest.alias("lowest"))).where(F.size("lowest") > 0)
    sketch = F.when(F.get("lowest", F.lit(0)) < 0, F.filter("lowest", lambda x: x < 0)).otherwise(F.col("lowest"))
    sketches = found.select("_key", sketch.alias("sketch"), F.xxhash64("lowest").alias("print"))
    pieces = saved(sketches.groupBy("print").agg(F.first("sketch").alias("sketch")).select("print", F.size("sketch").alias("size"), F.explode("sketch").alias("piece")))
    first = pieces.groupBy("piece").agg(F.min("print").alias("first"), F.max("print").alias("last")).where("first < last").select("piece", "first")
    # How many pieces lead from one document to another.
    leads = saved(pieces.join(first, "piece").where("first != print").groupBy("print", "size", "first").agg(F.count(F.lit(1)).alias("n")))
    family = saved(leads.groupBy("print").agg(F.max_by("first", F.struct("n", "first")).alias("family")))
    of_first = family.select(F.col("print").alias("first"), F.col("family").alias("other"))
    explained = leads.join(family, "print").join(of_first, "first", "left").where("first = family or other = family")
    copies = explained.groupBy("print", "size", "family").agg(F.sum("n").alias("n")).where("2 * n > size").select("print", "family")
    return sketches.select("_key", "print").join(copies, "print", "left").groupBy("_key").agg(F.min(F.coalesce("family", "print")).alias("origin"))


def parse_lines(documents: DataFrame, key: str, text: str, depth: int, min_tokens: int) -> DataFrame:
    """Each document's distinct line shapes and their place in the template tree.

    The tree's first level is a line's token count, the next ``depth`` levels are
    its leading tokens. Returns _key, leaf, shape (digests) and line.
    """
    shapes = documents.where(F.col(text).isNotNull()).select(F.col(key).alias("_key"), line_shapes(F.col(text)).alias("_lines"))
    tokens = F.octet_length("line") - F.octet_length(F.replace("line", F.lit(" "), F.lit(""))) + 1
    return (
        # The outer form spares a filter on the array's size, for which the lines would be parsed twice.
        shapes.select("_key", F.explode_outer(F.array_distinct("_lines")).alias("line"))
        .where((tokens >= min_tokens) & (F.col("line") != ""))
        .select("_key", F.xxhash64(tokens, F.substring_index("line", " ", depth)).alias("leaf"), F.xxhash64("line").alias("shape"), "line")
    )


def unrelated(rows: DataFrame, by: str, min_documents: int) -> DataFrame:
    """The values of ``by`` that occur in rows of at least ``min_documents`` origins."""
    return rows.select(by, "origin").distinct().groupBy(by).agg(F.count(F.lit(1)).alias("origins")).where(F.col("origins") >= min_documents).select(by)


def line_templates(lines: DataFrame, min_documents: int) -> DataFrame:
    """The templates that each line of (leaf, shape, n, line) may come from.

    A template keeps a line's token where it is typical of the leaf and has a
    wildcard elsewhere. A token is typical of its position if most of the leaf's lines
    have it there, which finds the one template of a leaf, or if ``min_documents``
    have it, which finds several. Returns (leaf, shape, template), without
    templates that keep under ``FIXED_SHARE`` of the tokens.
    """
    words = lines.select("leaf", "shape", "n", F.posexplode(F.split("line", " ")).alias("pos", "token"))
    tokens = words.groupBy("leaf", "pos", "token").agg(F.sum("n").alias("seen"))
    positions = tokens.groupBy("leaf", "pos").agg(F.sum("seen").alias("all"))
    typical = tokens.join(positions, ["leaf", "pos"]).select("leaf", "pos", "token", (2 * F.col("seen") > F.col("all")).alias("most"), (F.col("seen") >= min_documents).alias("many"))
    kept = words.join(typical, ["leaf", "pos", "token"]).groupBy("leaf", "shape").agg(
        F.count(F.lit(1)).alias("tokens"),
        *[F.struct(F.count_if(rule).alias("fixed"), F.bit_xor(F.when(F.col(rule), F.xxhash64("pos", "token"))).alias("digest")).alias(rule) for rule in ("most", "many")],
    )
    found = kept.select("leaf", "shape", "tokens", F.explode(F.array("most", "many")).alias("t")).where(F.col("t.fixed") >= FIXED_SHARE * F.col("tokens"))
    return found.select("leaf", "shape", F.xxhash64("leaf", "t.digest").alias("template")).distinct()


def recurring_shapes(documents: DataFrame, key: str, text: str, index: DataFrame, depth: int, min_documents: int, min_tokens: int) -> DataFrame:
    """Digests of the line shapes that recur in at least ``min_documents`` unrelated documents.

    ``index`` is what ``parse_lines`` returns, without the lines. A line recurs as
    itself or through a template of its leaf in the tree. Only documents with a line in
    a leaf that has enough of them are parsed again for their words.

    Copies of one document repeat every line of it, which makes none of them
    boilerplate. So all copies count as one origin, however many there are.
    Returns (shape), each once.
    """
    origins = document_origins(documents, key, text).withColumnRenamed("_key", "_id")
    known = index.join(origins, F.col("_key").eqNullSafe(F.col("_id"))).select("_key", "leaf", "shape", "origin")
    same = saved(unrelated(known, "shape", min_documents))
    varied = saved(known.join(same, "shape", "left_anti"))
    busy = saved(unrelated(varied, "leaf", min_documents))
    busy_lines = varied.join(busy, "leaf", "left_semi")
    texts = documents.select(F.col(key).alias("_id"), F.col(text).alias("_text"))
    there = texts.join(busy_lines.select("_key").distinct(), F.col("_id").eqNullSafe(F.col("_key")), "left_semi")
    wanted = busy_lines.groupBy("leaf", "shape").agg(F.count(F.lit(1)).alias("n"))
    lines = parse_lines(there, "_id", "_text", depth, min_tokens).join(wanted, ["leaf", "shape"]).groupBy("leaf", "shape", "n").agg(F.min("line").alias("line"))
    general = busy_lines.join(line_templates(saved(lines), min_documents), ["leaf", "shape"]).select("shape", "origin", "template")
    general = saved(general)
    return same.unionByName(general.join(unrelated(general, "template", min_documents), "template", "left_semi").select("shape")).distinct()


def drop_recurring_lines(documents: DataFrame, key: str = "doc_id", text: str = "text", depth: int = 3, min_documents: int = 10, min_tokens: int = 2) -> DataFrame:
    """Remove lines whose template recurs across unrelated documents.

    Every row stays, with its columns as they are but for ``text``, which loses
    the recurring lines; the other lines keep their order and spelling. Null
    texts stay null, and a document made of boilerplate alone becomes empty.
    Lines under ``min_tokens`` tokens are never removed. Rows that share a key
    are cleaned alike.
    """
    index = saved(parse_lines(documents, key, text, depth, min_tokens).drop("line"))
    recurring = saved(recurring_shapes(documents, key, text, index, depth, min_documents, min_tokens))
    hits = index.join(recurring, "shape", "left_semi").groupBy("_key").agg(F.collect_set("shape").alias("_drop"))
    # Packing each row keeps its columns apart from the helper columns, whatever their names.
    rows = documents.select(F.struct(*documents.columns).alias("_row"), F.col(key).alias("_id")).join(hits, F.col("_id").eqNullSafe(F.col("_key")), "left")
    whole = F.col("_row")[text]
    digests = F.transform(line_shapes(whole), lambda x: F.xxhash64(x))
    lines = F.zip_with(F.split(whole, "\n"), digests, lambda line, shape: F.struct(line.alias("line"), shape.alias("shape")))
    kept = F.transform(F.filter(lines, lambda x: ~F.array_contains("_drop", x["shape"])), lambda x: x["line"])
    cleaned = F.when(F.col("_drop").isNull(), whole).otherwise(F.array_join(kept, "\n"))
    return rows.select(*[(cleaned if c == text else F.col("_row")[c]).alias(c) for c in documents.columns])
