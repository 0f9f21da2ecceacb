"""Spreadsheet exports as downloaded: headers, sheet order over several files, and missing columns."""

import os

import pytest

from conftest import sf_dir
from plantflow.sources.exports import import_exports
from plantflow.sources.feeds import read_feed
from plantflow.sources.headers import MissingColumnError, header_mapping

# Made-up exports: a line break and quotes inside cells, a repeated header, extra columns, no optional measures.
STANDARDS = ["MAQUINA,Nota,CodigodePieza,Pieza,GPH,MUL,DIV\n" + "".join(f'B 2,"a ""b""\n{i}",P {i % 3},Tapa {part}{i},{10 + i},1,1\n' for i in range(4)) for part in "ABC"]
LOG = ["FECHA,MAQUINA,PIEZA\n02/06/2025,INY 1,Tapa\n"]
LOTS = ["Pieza,Maquina,Fecha Inicio,Maquina,Cantidad Real,Tiempo Neto\nP 1,B 2,02/06/2025,wrong,5,100\nP 1,B 2,,wrong,5,100\n"]
STOPS = ["Segundos Parada,Inicio,Nombre Maquina,Receta,Cantidad de Segundos\n60,02/06/2025 08:00,B 2,P 1,999\n"]


def exports(folder, **texts):
    for feed, files in texts.items():
        os.makedirs(f"{folder}/{feed}")
        for i, text in enumerate(files):
            with open(f"{folder}/{feed}/part-{i}.csv", "w", encoding="utf-8") as file:
                file.write(text)
    return {feed: f"{folder}/{feed}" for feed in texts}


def test_rows_are_numbered_in_sheet_order(spark, tmp_path):
    roster = read_feed(spark, sf_dir("odd"), "machine_roster")
    paths = exports(tmp_path / "raw", part_standards=STANDARDS, injection_log=LOG, lot_log=LOTS, stop_log=STOPS)
    feeds = import_exports(spark, paths, roster, str(tmp_path / "feeds"))
    numbered = [(r.row_no, r.part_name) for r in feeds.standards.orderBy("row_no").collect()]
    assert numbered == [(4 * k + i + 1, f"Tapa {part}{i}") for k, part in enumerate("ABC") for i in range(4)]
    assert [r.machine for r in feeds.lots.collect()] == ["B 2", "B 2"]
    assert feeds.stops.first().seconds == "60"  # the first column that names seconds


def test_all_missing_columns_are_named_before_anything_is_written(spark, tmp_path):
    paths = exports(tmp_path / "raw", lot_log=["Fecha,Pieza,Cantidad Real\n"], stop_log=STOPS, injection_log=["FECHA,PIEZA\n"])
    with pytest.raises(MissingColumnError, match="lot_log: no column for machine, net_s; injection_log: no column for machine"):
        import_exports(spark, paths, read_feed(spark, sf_dir("odd"), "machine_roster"), str(tmp_path / "feeds"))
    assert not (tmp_path / "feeds").exists()


def test_first_header_that_names_seconds_is_taken():
    headers = ["Inicio", "SEGUNDOS parada", "Nombre Maquina", "Receta", "Cantidad de Segundos"]
    assert (1, "SEGUNDOS parada", "seconds") in header_mapping("stop_log", headers)
