from pyspark.sql import functions as F

from sanitas.functions.geo import point_lat, point_lon
from sanitas.functions.icd import classify
from sanitas.functions.ids import repair_id
from sanitas.functions.numbers import parse_double
from sanitas.functions.text import (
    clean_name,
    cpf_key,
    decode_array,
    insurance_flag,
    normalize_gender,
    split_specialties,
    utrim,
)


def _one(spark, rows, expr, schema="v string"):
    df = spark.createDataFrame(rows, schema)
    return [r[0] for r in df.select(expr.alias("out")).collect()]


def test_utrim_strips_unicode_space(spark):
    out = _one(spark, [("  Ana \t",), ("",), (None,)], utrim("v"))
    assert out == ["Ana", "", None]


def test_clean_name_collapses_space_and_repeated_words(spark):
    out = _one(spark, [("  Ana   ana  Maria ",), ("João  João  Silva",), ("   ",), (None,)], clean_name("v"))
    assert out == ["Ana Maria", "João Silva", "", None]


def test_normalize_gender(spark):
    out = _one(spark, [("Masculino",), (" f ",), ("outro",), ("",), (None,)], normalize_gender("v"))
    assert out == ["M", "F", "O", None, None]


def test_insurance_flag_is_exact_sim(spark):
    out = _one(spark, [("Sim",), ("SIM ",), ("não",), (None,)], insurance_flag("v"))
    assert out == [True, False, False, False]


def test_cpf_key_needs_eleven_digits(spark):
    out = _one(spark, [("123.456.789-09",), ("1234",), (None,)], cpf_key("v"))
    assert out == ["12345678909", None, None]


def test_split_specialties_keeps_order_and_drops_blanks(spark):
    out = _one(spark, [(" Cardiologia ; ;Pediatria;Cardiologia",), (None,)], split_specialties("v"))
    assert out == [["Cardiologia", "Pediatria", "Cardiologia"], []]


def test_parse_double_reads_numbers_only(spark):
    out = _one(spark, [("-23.5",), (" 4 ",), ("abc",), (None,)], parse_double("v"))
    assert out[0] == -23.5
    assert out[2] is None and out[3] is None


def test_repair_id_is_canonical_and_idempotent(spark):
    rows = [("{ABCDEF01-2345-6789-ABCD-EF0123456789}", "a", 1), ("abcdef0123456789abcdef0123456789", "a", 2), ("x-1", "a", 3), (None, "a", 4), ("  ", "a", 5)]
    df = spark.createDataFrame(rows, "v string, arquivo string, linha long")
    once = df.select(repair_id("v", "pacientes").alias("id"), "arquivo", "linha")
    twice = once.select(repair_id("id", "pacientes").alias("id2"), "id")
    got = twice.collect()
    assert got[0]["id"] == "abcdef01-2345-6789-abcd-ef0123456789"
    assert got[1]["id"] == "abcdef01-2345-6789-abcd-ef0123456789"
    assert all(r["id"] == r["id2"] for r in got)
    assert len({r["id"] for r in got[2:]}) == 3


def test_classify_variants(spark):
    df = spark.createDataFrame([("I10",), ("D55",), ("H65",), ("U07",), ("",), (None,)], "v string")
    got = df.select(classify("v").alias("p"), classify("v", "scored").alias("s"), classify("v", "loader").alias("l")).collect()
    assert got[0]["p"] == "Cardiologia"
    assert got[1]["p"] == "Hematologia"
    assert got[3]["s"] == "Clínica Geral"
    assert got[3]["l"] == "Clínica Geral"
    assert got[4]["p"] == got[5]["p"] == "Clínica Geral"


def test_point_text_has_no_exponent(spark):
    from sanitas.functions.geo import point_wkt

    df = spark.createDataFrame([(-0.0007, -56.9367), (0.0, 1e-5), (None, 1.0)], "lat double, lon double")
    assert [r[0] for r in df.select(point_wkt("lat", "lon")).collect()] == ["POINT(-56.9367 -0.0007)", "POINT(0.00001 0.0)", None]


def test_search_takes_a_backslash_as_it_is(spark):
    from sanitas.plans.reports import search_entities

    df = spark.createDataFrame([("a\\b",), ("AB",), ("axb",), (None,)], "nome string")
    assert [r[0] for r in search_entities(df, "hospitais", "A\\").collect()] == ["a\\b"]
    assert [r[0] for r in search_entities(df, "hospitais", "a_b").collect()] == ["a\\b", "axb"]


def test_exported_arrays_as_lists(spark):
    from sanitas.functions.text import decode_array

    texts = ['{A,"B C",,A}', "{A", "A,B", " ", "", None, '"A";B']
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string").orderBy("i")
    assert [r[0] for r in df.select(decode_array("t")).collect()] == [["A", "B C", "A"], ["A"], ["A", "B"], [], [], [], ["A;B"]]
    assert [r[0] for r in df.select(decode_array("t", braced_only=True)).collect()] == [["A", "B C", "A"], ["{A"], ["A,B"], [], [], [], ['"A";B']]


def test_a_line_break_after_the_brace_is_no_end(spark):
    # Made-up exported arrays.
    got = spark.createDataFrame([("{A}\n",), ("{A}",), ("{{A},B}}",)], "t string").select(decode_array("t").alias("items")).collect()
    assert [r["items"] for r in got] == [["A}"], ["A"], ["A}", "B"]]


def test_points_come_back_from_their_text(spark):
    texts = spark.createDataFrame([("POINT(-46.6 -23.5)",), (" POINT ( 1e1 2 ) ",), ("POINT(1)",), ("",), (None,)], "t string")
    got = texts.select(point_lat("t"), point_lon("t")).collect()
    assert [tuple(r) for r in got] == [(-23.5, -46.6), (2.0, 10.0), (None, None), (None, None), (None, None)]


def test_cleaning_rules_work_a_value_out_once(spark):
    """A rule that repeats its input in the plan computes it again for each repeat."""
    rows = spark.createDataFrame([("x", "f", 1)], "codigo string, arquivo string, linha long")

    def uses(rule, step):
        return rows.select(rule.alias("out"))._jdf.queryExecution().optimizedPlan().toString().count(step)

    assert uses(repair_id("codigo", "pacientes"), "lower(") == 1
    assert uses(classify("codigo"), "upper(") <= 3  # the letter itself, and its tests for D and H
