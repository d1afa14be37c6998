"""Main text of web pages by wrapper induction over the pages of a host."""

from __future__ import annotations

import re
from html.parser import HTMLParser
from itertools import groupby

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sanitas.session import saved

#: Tags that run inside a block of text.
INLINE = frozenset("a abbr b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never shown as reading matter.
HIDDEN = frozenset("head title script style noscript template iframe object select option textarea button svg".split())
#: Tags that hold what surrounds an article.
AROUND = frozenset("nav footer aside form menu dialog".split())
#: Words in class names and ids that mark what surrounds an article.
AROUND_WORDS = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments consent cookie cookies disqus footer login menu modal nav navbar navigation newsletter notice popup promo related replies share sharing sidebar signup social sponsored subscribe toolbar widget".split())
#: Those of them under which readers write. The others may also name an article by chance ("social-history").
COMMENT_WORDS = frozenset("comment comments disqus replies".split())
#: Tags of running text. Inside an article it is content even where every page has the same.
PROSE = frozenset("h1 h2 h3 h4 h5 h6 p li blockquote pre td th dt dd figcaption".split())
#: Elements around a block that its path names.
MAX_DEPTH = 200
#: An element named like surroundings is the article if it holds so many times the text of all others.
OUTWEIGHS = 3
#: An element of one of these kinds is closed when the next one of its kind opens.
SELF_CLOSING = frozenset("p li dt dd tr td th option".split())
#: A slot is template only if so many pages of the host show the same text there.
MIN_PAGES = 3


class _Blocks(HTMLParser):
    """Collects the text blocks of a page with the path of elements around each."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, str]] = []
        self.words: list[str] = []
        self.slots: list[tuple[str, list[str]]] = []

    def flush(self) -> None:
        text = " ".join("".join(self.words).split())
        self.words = []
        if text and not any(tag in HIDDEN for tag, _ in self.open):
            labels = [label for _, label in self.open]
            if len(labels) > MAX_DEPTH:  # such as thousands of elements never closed
                labels = [label for label, _ in groupby(labels)][:MAX_DEPTH]
            path = "/".join(["page", *labels])
            if not self.slots or self.slots[-1][0] != path:
                self.slots.append((path, []))
            self.slots[-1][1].append(text)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in INLINE:
            self.words.append(" " * (tag == "br"))
            return
        self.flush()
        if tag in SELF_CLOSING and self.open and self.open[-1][0] == tag:
            self.open.pop()
        if tag == "body":
            self.open = [x for x in self.open if x[0] == "html"]
        if tag not in VOID:
            names = re.findall(r"[a-z]+", " ".join(v or "" for k, v in attrs if k in ("class", "id", "role")).lower())
            self.open.append((tag, ".".join([tag, *names])))

    def handle_endtag(self, tag: str) -> None:
        if tag in INLINE or tag in VOID:
            return
        self.flush()
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                del self.open[i:]
                break

    def handle_data(self, data: str) -> None:
        self.words.append(data)


def page_blocks(html: str | None) -> tuple[str, list[list[str]]]:
    """A page's layout, one element path per line, and the text blocks of each of its slots.

    A slot is a run of blocks with the same path, so a page has the same layout
    however many paragraphs it has. A null or empty page has no slots.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.flush()
    return "\n".join(p for p, _ in parser.slots), [b for _, b in parser.slots]


def _tree(layout: str) -> tuple:
    """The element tree of a layout: (label, children, slot, nodes, digest), slots
    being leaves. The digest covers the labels of the whole tree."""
    root: list = ["", [], None]
    open_now = [root]
    for slot, path in enumerate(layout.split("\n") if layout else []):
        labels, depth = path.split("/"), 0
        while depth < min(len(labels), len(open_now) - 1) and open_now[depth + 1][0] == labels[depth]:
            depth += 1
        del open_now[depth + 1 :]
        for label in labels[depth:]:
            node: list = [label, [], None]
            open_now[-1][1].append(node)
            open_now.append(node)
        open_now[-1][1].append(["#", [], slot])

    return tree_of(*root)


def tree_of(label: str, children: list, slot: int | None = None) -> tuple:
    """A tree for ``match_trees`` from nested (label, children, slot)."""
    below = [tree_of(*child) for child in children]
    return label, below, slot, 1 + sum(x[3] for x in below), hash((label, *(x[4] for x in below)))


def match_trees(a: tuple, b: tuple) -> tuple[int, list[tuple[int, int]]]:
    """Simple tree matching: the most nodes of two trees that pair up with equal
    labels, in order and level by level, and the slots paired that way.

    Children that are alike in all that is below them pair up at once, from
    either end, which loses nothing. Only what lies between them is compared
    each with each, so two layouts take long only where they differ in many places.
    """
    if a[0] != b[0]:
        return 0, []
    ones, others = a[1], b[1]
    low = 0
    while low < min(len(ones), len(others)) and _alike(ones[low], others[low]):
        low += 1
    high = 0
    while high < min(len(ones), len(others)) - low and _alike(ones[-1 - high], others[-1 - high]):
        high += 1
    ends = [*zip(ones[:low], others[:low]), *zip(ones[len(ones) - high :], others[len(others) - high :])]
    ones, others = ones[low : len(ones) - high], others[low : len(others) - high]
    best: list[tuple[int, list[tuple[int, int]]]] = [(0, [])] * (len(others) + 1)
    for x in ones:
        row = [(0, [])]
        for j, y in enumerate(others):
            option = max(row[j], best[j + 1], key=lambda m: m[0])
            if x[0] == y[0]:
                score, pairs = match_trees(x, y)
                if best[j][0] + score > option[0]:
                    option = (best[j][0] + score, best[j][1] + pairs)
            row.append(option)
        best = row
    score, pairs = best[-1]
    for x, y in ends:
        found = list(zip(_slots(x), _slots(y), strict=True))
        score, pairs = score + x[3], pairs + found
    return score + 1, sorted(pairs) + ([(a[2], b[2])] if a[2] is not None else [])


def _alike(a: tuple, b: tuple) -> bool:
    """Whether two trees have the same labels throughout."""
    return a[3:] == b[3:]


def _slots(node: tuple) -> list[int]:
    return [node[2]] if node[2] is not None else [slot for child in node[1] for slot in _slots(child)]


def reading_slots(layout: str) -> list[tuple[bool, bool, bool]]:
    """What the elements around each slot say of it: whether it may hold reading
    matter, whether it would but for a class word that may name an article too, and whether it is
    running text inside an article. Where a page marks its article, only that counts."""

    def judge(path: str) -> tuple[bool, bool, bool]:
        inside, named = False, False
        for label in path.split("/"):
            tag, *names = label.split(".")
            inside |= tag in ("article", "main")
            around = AROUND_WORDS.intersection(names) if tag not in ("html", "body", "article", "main") else set()
            if tag in AROUND or tag == "header" and not inside or around & COMMENT_WORDS:
                return False, False, False
            named |= bool(around)
        return not named, named, inside and not named and path.rpartition("/")[2].split(".")[0] in PROSE

    paths = layout.split("\n") if layout else []
    found = [judge(p) for p in paths]
    for mark in ("article", "main"):
        within = [any(x.split(".")[0] == mark for x in p.split("/")) for p in paths]
        if any(f[0] and w for f, w in zip(found, within, strict=True)):
            return [f if w else (False, False, False) for f, w in zip(found, within, strict=True)]
    return found


def outline(html: Column) -> Column:
    """``page_blocks`` of a column: a struct of layout and blocks."""

    @F.pandas_udf("layout string, blocks array<array<string>>")
    def parse(pages: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([page_blocks(h) for h in pages], columns=["layout", "blocks"])

    return parse(html)


def align(layout: Column, reference: Column) -> Column:
    """For each slot of a layout: its number, the reference slot that it matches, and what ``reading_slots`` says of it."""

    @F.pandas_udf("array<struct<slot:int,same_as:int,reading:boolean,named:boolean,prose:boolean>>")
    def match(layouts: pd.Series, references: pd.Series) -> pd.Series:
        out = []
        for one, other in zip(layouts, references, strict=True):
            same = dict(match_trees(_tree(one), _tree(other))[1])
            out.append([{"slot": i, "same_as": same.get(i), "reading": r, "named": n, "prose": p} for i, (r, n, p) in enumerate(reading_slots(one))])
        return pd.Series(out)

    return match(layout, reference)


def induce_wrappers(outlines: DataFrame) -> DataFrame:
    """The slots that hold content, for each layout of each host.

    ``outlines`` has host, layout and texts (a digest and a length per slot) of all pages. A
    host's most common layout is its reference, and every other layout is
    aligned with it by simple tree matching. A slot whose text is the same on
    all pages of the host is template, unless it is running text inside an article; one that varies is content, unless the
    elements around it say otherwise. If nothing varies on a host, its pages are
    copies, and nothing counts as template.

    Class words only settle what alignment leaves open: varying text in an element
    named like surroundings is left out, but not if it outweighs all other text of the layout.

    Returns (host, layout, content), content being slot numbers in page order.
    """
    layouts = outlines.groupBy("host", "layout").agg(F.count(F.lit(1)).alias("n"))
    reference = layouts.groupBy("host").agg(F.max_by("layout", F.struct("n", "layout")).alias("reference"))
    slots = saved(layouts.join(reference, "host").select("host", "layout", F.explode(align(F.col("layout"), F.col("reference"))).alias("s")).select("host", "layout", "s.*"))
    texts = saved(
        outlines.select("host", "layout", F.posexplode("texts").alias("slot", "text"))
        .groupBy("host", "layout", "slot")
        .agg(F.min("text.digest").alias("low"), F.max("text.digest").alias("high"), F.count(F.lit(1)).alias("n"), F.sum("text.length").alias("length"))
    )
    # A slot without a partner in the reference stands for itself.
    own = F.coalesce(F.col("same_as").cast("long"), F.xxhash64("layout", "slot"))
    placed = slots.join(texts, ["host", "layout", "slot"]).withColumn("same_as", own)
    seen = placed.groupBy("host", "same_as").agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("n").alias("n"))
    varied = seen.where("low != high").select("host").distinct()
    template = seen.where((F.col("low") == F.col("high")) & (F.col("n") >= MIN_PAGES)).join(varied, "host", "left_semi").select("host", "same_as", F.lit(True).alias("template"))
    judged = placed.join(template, ["host", "same_as"], "left").where("template is null or prose")
    weight = lambda flag: F.sum(F.when(F.col(flag), F.col("length")).otherwise(0))
    lifted = judged.groupBy("host", "layout").agg((weight("named") > OUTWEIGHS * weight("reading")).alias("lifted"))
    content = judged.join(lifted, ["host", "layout"]).where("reading or named and lifted")
    return content.groupBy("host", "layout").agg(F.array_sort(F.collect_list("slot")).alias("content"))


def extract_page_text(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Add the main text of every page.

    Blocks keep their order and are joined by a blank line; white space in a
    block is one space. Adds text (empty if a page has none) and n_chars;
    columns of these names are replaced. Pages without a host in their address
    are compared with each other.
    """
    host = F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]+)", 1))
    # Packing each row keeps its columns apart from the helper columns, whatever their names.
    parsed = pages.select(F.struct(*pages.columns).alias("_row"), host.alias("_host"), outline(F.col(html)).alias("_page"))
    length = lambda blocks: F.aggregate(blocks, F.lit(0).cast("long"), lambda n, block: n + F.length(block))
    texts = F.transform("_page.blocks", lambda b: F.struct(F.xxhash64(b).alias("digest"), length(b).alias("length")))
    wrappers = saved(induce_wrappers(saved(parsed.select(F.col("_host").alias("host"), F.col("_page.layout").alias("layout"), texts.alias("texts")))))
    wrappers = wrappers.select(F.col("host").alias("_host"), F.col("layout").alias("_layout"), F.col("content").alias("_content"))
    main = F.array_join(F.flatten(F.transform("_content", lambda i: F.get("_page.blocks", i))), "\n\n")
    others = [c for c in pages.columns if c not in ("text", "n_chars")]
    return (
        parsed.withColumn("_layout", F.col("_page.layout"))
        .join(wrappers, ["_host", "_layout"], "left")
        .select(*[F.col("_row")[c].alias(c) for c in others], F.coalesce(main, F.lit("")).alias("text"))
        .withColumn("n_chars", F.length("text").cast("long"))
    )
