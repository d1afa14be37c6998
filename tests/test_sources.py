import json
import os

import pytest

from sanitas.sources import fhir, hl7


def test_hl7_split_any_line_end(spark):
    # Made-up messages for the test.
    text = "junk\r\nMSH|^~\\&|A|B|C|D|20250101120000||ADT^A01|C1|P|2.3\rPID|1||id-1||Silva^Ana||19800101|F\r\nMSH|^~\\&|A|B|C|D|bad||ADT^A02|C2|P|2.3\nEVN|A02\n"
    files = spark.createDataFrame([("f.hl7", text)], "arquivo string, conteudo string")
    msgs = hl7.split_messages(files).orderBy("mensagem").collect()
    assert [m.mensagem for m in msgs] == [1, 2]
    assert msgs[0].texto.startswith("MSH") and "PID" in msgs[0].texto
    pats = hl7.patients_from_messages(hl7.split_messages(files)).collect()
    assert len(pats) == 1
    assert (pats[0].codigo, pats[0].nome_completo, pats[0].genero) == ("id-1", "Ana Silva", "F")
    head = hl7.message_header(hl7.split_messages(files)).orderBy("mensagem").collect()
    assert [h.controle for h in head] == ["C1", "C2"]
    assert head[0].enviado_em is not None and head[1].enviado_em is None


def test_fhir_flatten(spark):
    rows = [
        ("Patient", "p1", "female", [{"family": "Souza", "given": ["Ana", None, "Maria"]}], [{"system": "cpf", "value": "1"}, {"system": "cpf", "value": "2"}], {"identifier": {"value": "123"}}, "a.json"),
        ("Patient", "p2", "", [], None, None, "a.json"),
        ("Practitioner", "x", "male", None, None, None, "a.json"),
    ]
    df = spark.createDataFrame(rows, fhir.FHIR_SCHEMA + ", arquivo string")
    got = {r.codigo: r for r in fhir.flatten_patients(df).collect()}
    assert set(got) == {"p1", "p2"}
    assert got["p1"].nome_completo == "Ana Maria Souza"
    assert got["p1"].genero == "F" and got["p1"].cpf == "2" and got["p1"].cod_municipio == "123"
    assert got["p2"].nome_completo is None and got["p2"].genero is None


def _tiny_workbook(path, first_rows, second_rows):
    """A two-sheet workbook with inline-string cells, written with zipfile."""
    import zipfile

    main = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
    rel = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
    pkg = "http://schemas.openxmlformats.org/package/2006/relationships"

    def sheet(rows):
        body = "".join(
            f'<row r="{n}">' + "".join(f'<c r="{chr(65 + j)}{n}" t="inlineStr"><is><t>{v}</t></is></c>' for j, v in enumerate(r) if v is not None) + "</row>"
            for n, r in enumerate(rows, 1)
        )
        return f'<worksheet xmlns="{main}"><sheetData>{body}</sheetData></worksheet>'

    with zipfile.ZipFile(path, "w") as zf:
        zf.writestr("xl/workbook.xml", f'<workbook xmlns="{main}" xmlns:r="{rel}"><sheets><sheet name="A" sheetId="1" r:id="rId7"/><sheet name="B" sheetId="2" r:id="rId8"/></sheets></workbook>')
        zf.writestr(
            "xl/_rels/workbook.xml.rels",
            f'<Relationships xmlns="{pkg}"><Relationship Id="rId8" Target="worksheets/b.xml"/><Relationship Id="rId7" Target="worksheets/a.xml"/></Relationships>',
        )
        zf.writestr("xl/worksheets/a.xml", sheet(first_rows))
        zf.writestr("xl/worksheets/b.xml", sheet(second_rows))


def _write(folder, name, text):
    with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as fh:
        fh.write(text)


def test_uploads_of_every_format(spark):
    from datetime import datetime

    from sanitas.sources.uploads import read_uploads

    # Made-up uploads, with lines and files that can't be read.
    texts = {
        "a.CSV": "\ufeffNOME,Codigo\n\nAna,1\nx,2,3\nBia\nNA,4\n",
        "b.jsonl": '{"patient_id": 7.50, "has_insurance": true, "x": 1}\n\n{broken\n[1]\n{"codigo": "8", "name": null}\n',
        "c.xml": "<r><PACIENTE a='1'><CID-10> J45 </CID-10><codigo>9</codigo></PACIENTE><Paciente><codigo>10",
        "d.txt": "codigo\n11\n",
        "e.xml": None,
    }
    rows = [(name, text, datetime(2025, 1, 2)) for name, text in texts.items()]
    df = read_uploads(spark.createDataFrame(rows, "arquivo string, conteudo string, recebido_em timestamp"), "pacientes")
    got = sorted((r.arquivo, r.linha, r.codigo, r.nome_completo, r.convenio, r.cid_10) for r in df.collect())
    assert got == [
        ("a.CSV", 1, "1", "Ana", None, None),
        ("a.CSV", 2, None, "Bia", None, None),
        ("a.CSV", 3, "4", None, None, None),
        ("b.jsonl", 1, "7.50", None, "true", None),
        ("b.jsonl", 2, "8", None, None, None),
        ("c.xml", 1, "9", None, None, " J45 "),
    ]
    assert {r.recebido_em for r in df.collect()} == {datetime(2025, 1, 2)}


def test_large_hl7_files_are_split_like_small_ones(spark, scratch):
    from sanitas.sources import hl7

    # Made-up messages with mixed line ends, a preamble and blank lines.
    message = lambda i: f"MSH|^~\\&|{i}\r\nPID|1||p{i}\n\n  PV1|x MSH| \r"
    for name, count in (("a b.hl7", 400), ("c.hl7", 3), ("none.hl7", 0)):
        with open(os.path.join(scratch, name), "w", newline="") as fh:
            fh.write("preamble\n" + "".join(map(message, range(count))))
    want = sorted(map(tuple, hl7.split_messages(hl7.scan_hl7_files(spark, scratch)).collect()))
    piece = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(piece)
    try:
        spark.conf.set(piece, "2000")
        for limit in (0, 5000):
            got = hl7.scan_hl7_messages(spark, scratch, whole_bytes=limit)
            assert sorted(map(tuple, got.collect())) == want and len(want) == 403
        assert spark.read.text(scratch).rdd.getNumPartitions() > 5
    finally:
        spark.conf.set(piece, before)
