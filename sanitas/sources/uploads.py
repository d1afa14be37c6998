"""Entity files that arrive as rows of a table: (arquivo, conteudo, recebido_em).

Each upload is one row, so its text fits in a task. Files are parsed where they
lie, one at a time, and only their records leave the task.
"""

from __future__ import annotations

import csv
import io
import json
import logging
from collections.abc import Iterator
from xml.etree.ElementTree import ParseError, XMLPullParser

import pandas as pd
from pyspark.sql import DataFrame

from sanitas.sources.files import CSV_HEADERS, CSV_NULL_TEXT, XML_RECORDS, field_names, tidy_name

log = logging.getLogger(__name__)


def csv_records(text: str) -> Iterator[dict[str, str] | None]:
    """Each line as header -> value; None for a line with more fields than the header."""
    csv.field_size_limit(max(len(text), csv.field_size_limit()))
    lines = (line for line in csv.reader(io.StringIO(text, newline="")) if any(v.strip("﻿ ") for v in line) or len(line) > 1)
    header = next(lines, [])
    for line in lines:
        yield None if len(line) > len(header) else {h: v for h, v in zip(header, line) if v not in CSV_NULL_TEXT}


def jsonl_records(text: str) -> Iterator[dict[str, str] | None]:
    """Each line's object with its values as text; None for a line that isn't a JSON object."""
    for line in text.lstrip("﻿").split("\n"):
        if not line.strip():
            continue
        try:
            found = json.loads(line, parse_int=str, parse_float=str)
        except ValueError:
            found = None
        if isinstance(found, dict):
            yield {k: v if isinstance(v, str) else json.dumps(v, ensure_ascii=False) for k, v in found.items() if v is not None}
        else:
            yield None


def xml_records(text: str, tag: str) -> Iterator[dict[str, str] | None]:
    """The children of each complete ``tag`` element, its name in any case; None where the file breaks off."""
    parser = XMLPullParser(["end"])
    parser.feed(text.lstrip("﻿ \r\n"))
    try:
        for _, element in parser.read_events():
            if element.tag.lower() == tag.lower():
                yield {child.tag: "".join(child.itertext()) for child in element}
        parser.close()
    except ParseError:
        yield None


def read_uploads(files: DataFrame, entity: str) -> DataFrame:
    """The records of uploaded files of one entity, as the raw tables hold them.

    The extension of ``arquivo``, in any case, tells the format: csv, jsonl or
    xml; other files are skipped. Fields bear the exporting systems' names or the
    canonical ones, in any order. Absent fields and empty text are null, unknown
    fields are dropped. Skipped lines and files are logged where they are read.

    Returns arquivo, linha (the record's position among those read from its
    file, from 1), recebido_em and the entity's canonical columns.
    """
    known = field_names(entity)
    canonical = list(CSV_HEADERS[entity].values())
    record = XML_RECORDS[entity][0]
    parsers = {"csv": csv_records, "jsonl": jsonl_records, "xml": lambda text: xml_records(text, record)}

    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for name, text, received in zip(batch["arquivo"], batch["conteudo"], batch["recebido_em"]):
                parser = parsers.get((name or "").rsplit(".", 1)[-1].lower())
                if parser is None:
                    log.warning("%s has no known format; skipped", name)
                    continue
                found = list(parser(text or ""))
                rows = [{known.get(tidy_name(k)): v for k, v in r.items() if v} for r in found if r is not None]
                if len(rows) < len(found):
                    log.warning("%s: skipped %d record(s) that can't be read", name, len(found) - len(rows))
                if rows:
                    out = pd.DataFrame([[r.get(c) for c in canonical] for r in rows], columns=canonical, dtype=object)
                    yield out.assign(arquivo=name, linha=range(1, len(rows) + 1), recebido_em=received)

    schema = ", ".join(f"{c} string" for c in canonical) + ", arquivo string, linha long, recebido_em timestamp"
    return files.select("arquivo", "conteudo", "recebido_em").mapInPandas(parse, schema)
