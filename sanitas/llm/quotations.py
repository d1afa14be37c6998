"""Conversations rebuilt from the quotations in their messages."""

from __future__ import annotations

import re

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved

_QUOTED = re.compile(r"((?:[ \t]*>)+) ?")
#: The line with which mail programs introduce a quotation.
_INTRODUCTION = re.compile(r".*\b(wrote|writes|said|schrieb|écrit|escribió)\s*:\s*$", re.IGNORECASE)


def split_quotes(text: str | None) -> tuple[str, list[tuple[str, str]]]:
    """A message without its quotations, and each passage quoted at the first level
    with what that passage itself quotes."""
    own: list[str] = []
    quotes: list[tuple[list[str], list[str]]] = []
    inside = False
    for line in (text or "").split("\n"):
        mark = _QUOTED.match(line)
        if mark:
            level, line = mark[1].count(">"), line[mark.end() :]
            # A deeper quotation comes before the passage that quotes it, so one after a passage starts the next.
            if not inside or level > 1 and quotes[-1][0]:
                quotes.append(([], []))
                if own and _INTRODUCTION.match(own[-1]):
                    own.pop()
            if level <= 2:
                quotes[-1][level - 1].append(line)
        elif line.strip() or not inside:
            own.append(line)
        inside = bool(mark)
    return "\n".join(own).strip(), [("\n".join(a), "\n".join(b)) for a, b in quotes if any(x.strip() for x in a)]


def passage_digest(text: str) -> int:
    """64-bit digest of a passage without case and spacing; 0 if it is blank."""
    words = text.lower().split()
    return xxhash.xxh3_64_intdigest(" ".join(words).encode("utf-8", "surrogatepass")) - 2**63 if words else 0


def parse_message(text: Column) -> Column:
    """Struct of a message's own text, its digest, and (passage, context) digests of what it quotes."""

    @F.pandas_udf("body string, digest long, quotes array<struct<passage:long,context:long>>")
    def parse(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            body, quotes = split_quotes(text)
            rows.append((body, passage_digest(body), [{"passage": passage_digest(a), "context": passage_digest(b)} for a, b in quotes]))
        return pd.DataFrame(rows, columns=["body", "digest", "quotes"])

    return parse(text)


def link_replies(messages: DataFrame) -> DataFrame:
    """The message that each message answers.

    ``messages`` has id, digest and quotes. A quoted passage belongs to the
    earliest message with that text that itself quotes the same context, or
    failing that, to the earliest with that text. Of several, the latest is
    answered. Originals are reduced to one per text first, so a text sent very
    often joins as one row. Only earlier messages can be answered.

    Returns (id, parent) for the messages that answer one.
    """
    context = F.coalesce(F.get("quotes", F.lit(0))["passage"], F.lit(0))
    originals = messages.where("digest != 0").select("id", F.col("digest").alias("passage"), context.alias("context")).groupBy("passage", "context").agg(F.min("id").alias("exact"))
    by_text = originals.groupBy("passage").agg(F.min("exact").alias("loose"))
    quoted = messages.select("id", F.explode("quotes").alias("q")).select("id", "q.passage", "q.context")
    found = quoted.join(originals, ["passage", "context"], "left").join(by_text, "passage", "left")
    parent = F.when(F.col("exact") < F.col("id"), F.col("exact")).when(F.col("loose") < F.col("id"), F.col("loose"))
    return found.select("id", parent.alias("parent")).where("parent is not null").groupBy("id").agg(F.max("parent").alias("parent"))


def rebuild_conversations(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """Put messages into conversations by what they quote, and take the quotations out.

    ``key`` orders messages by time. A conversation is a first message and all
    that answers it, directly or not; reply_depth says how many steps a message is from
    the first one. Steps are doubled each round, so a thread of n messages takes
    log n rounds.

    Returns a row per message id: (key, conversation, parent, reply_depth,
    text), text being the message's own words. A null or empty message has an
    empty text; a message that quotes nothing known starts a conversation.
    Messages are read in order by conversation, reply_depth and key. Of rows with
    one key, the first by text counts; rows without a key are left out.
    """
    unique = messages.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(F.coalesce(text, F.lit(""))).alias("text"))
    parsed = saved(unique.select("id", parse_message(F.col("text")).alias("m")).select("id", "m.*"))
    links = saved(link_replies(parsed))
    # A row is open until its message's thread has been followed to the start; only open rows move on.
    placed, more = links.select("id", F.col("parent").alias("up"), F.lit(1).alias("steps"), F.lit(True).alias("open")), True
    while more:
        further = placed.select(F.col("id").alias("up"), F.col("up").alias("_up"), F.col("steps").alias("_steps"), F.col("open").alias("_open"))
        moved = placed.where("open").join(further, "up", "left").select(
            "id", F.coalesce("_up", "up").alias("up"), (F.col("steps") + F.coalesce("_steps", F.lit(0))).alias("steps"), F.coalesce("_open", F.lit(False)).alias("open")
        )
        placed = saved(moved.unionByName(placed.where("not open")))
        more = not placed.where("open").isEmpty()
    placed = placed.select("id", F.col("up").alias("conversation"), F.col("steps").alias("reply_depth"))
    return (
        parsed.select("id", "body")
        .join(links, "id", "left")
        .join(placed, "id", "left")
        .select(F.col("id").alias(key), F.coalesce("conversation", "id").alias("conversation"), "parent", F.coalesce("reply_depth", F.lit(0)).alias("reply_depth"), F.col("body").alias("text"))
    )
