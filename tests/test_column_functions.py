"""Column functions and cleaning operators on small rows built here, odd ones included."""

from __future__ import annotations

from pyspark.sql import functions as F

from sheetflow.functions import columns as C
from sheetflow.functions.names import fold_name, slug_name
from sheetflow.operators import cleaning
from sheetflow.operators.components import connected_components


def _column(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], f"i int, v {dtype}")
    return [r[0] for r in df.orderBy("i").select(fn(F.col("v"))).collect()]


def test_labelled_value(spark):
    got = _column(spark, ["Atualizado em:  05/03/2024 ", "a: b: c", "no separator", "x:y", None,
                          "Data: Ünïcode  Value"], C.labelled_value)
    assert got == ["05/03/2024", "b", None, None, None, "Ünïcode  Value"]


def test_date_key(spark):
    got = _column(spark, ["05/03/2024", "5/3/2024", "1/2", "1/2/3/4", None, "aa/bb/cc"], C.date_key)
    assert got == ["20240305", "202435", None, None, None, "ccbbaa"]


def test_iso_date_text_keeps_what_is_not_a_day(spark):
    got = _column(spark, ["5/3/2024", "31/12/2023", "31/02/2024", "2024-03-05", "abc", None],
                  C.iso_date_text)
    assert got == ["2024-03-05", "2023-12-31", "31/02/2024", "2024-03-05", "abc", None]


def test_number_or_null(spark):
    got = _column(spark, ["5.49", "-", "5,49", "R$ 5", " 7", "1e3", ".5", None], C.number_or_null)
    assert got == [5.49, None, None, None, None, 1000.0, 0.5, None]


def test_url_parts(spark):
    urls = ["https://Precos.Example.org/a/2023/b.xlsx?x=1", "relative/path.xlsx", None]
    assert _column(spark, urls, C.url_basename) == ["b.xlsx?x=1", "path.xlsx", None]
    assert _column(spark, urls, C.url_host) == ["precos.example.org", None, None]


def test_header_rules():
    assert slug_name("Cód. UF") == "c_d_uf"
    assert slug_name("Situação") == "situa_o"
    assert slug_name("  Arrecadação  ") == "arrecada_o"
    assert fold_name("PREÇO MÉDIO") == "preco_medio"
    assert fold_name("NÚMERO DE POSTOS PESQUISADOS") == "numero_de_postos_pesquisados"
    assert fold_name("COEF-DE VARIAÇÃO") == "coef_de_variacao"


def test_null_sentinels_whole_cell_case_sensitive(spark):
    cells = ["", "NA", "N/A", "null", "NULL", "na", " NA", "Nulo", None]
    df = spark.createDataFrame([(i, c) for i, c in enumerate(cells)], "i int, s string")
    got = [r["s"] for r in cleaning.null_sentinels(df, ["s"]).orderBy("i").collect()]
    assert got == [None, None, None, None, None, "na", " NA", "Nulo", None]


def test_components_without_pairs(spark):
    nodes = spark.createDataFrame([(n,) for n in "abcdefg"], "node string")
    # a-b share k1, b-c share k2, c-d share k3 (a chain), e-f share k4, g alone; x is not a node.
    members = spark.createDataFrame(
        [("a", "k1"), ("b", "k1"), ("b", "k2"), ("c", "k2"), ("c", "k3"), ("d", "k3"),
         ("e", "k4"), ("f", "k4"), ("x", "k4")], "node string, key string")
    got = {r["node"]: r["component"] for r in connected_components(nodes, members).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "d": "a", "e": "e", "f": "e", "g": "g"}
