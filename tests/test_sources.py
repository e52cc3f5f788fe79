"""CSV readers and file selection on small files the tests write themselves (made-up rows)."""

from __future__ import annotations

import os
import tempfile

import pytest

HEADER = "CNPJ_CIA;DT_REFER;VERSAO;DENOM_CIA;CD_CVM;GRUPO_DFP;MOEDA;ESCALA_MOEDA;ORDEM_EXERC;DT_INI_EXERC;DT_FIM_EXERC;CD_CONTA;DS_CONTA;VL_CONTA;ST_CONTA_FIXA"
# Made-up filing lines: two good ones (one with an empty start date and a trailing blank), a
# short line and a non-numeric amount.
LINES = [
    "11.111.111/0001-11;2021-06-30;1;AÇÃO S.A. ;000123;DF Consolidado;REAL;MIL;ÚLTIMO;2021-04-01;2021-06-30;3.01;Receita;120.5;S",
    "11.111.111/0001-11;2021-06-30;2;AÇÃO S.A.;000123;DF Consolidado;REAL;MIL;PENÚLTIMO;;2020-06-30;3.10;Outros;-0.0031;N",
    "11.111.111/0001-11;2021-06-30;1;CURTA",
    "11.111.111/0001-11;2021-06-30;1;A;000123;G;REAL;MIL;ÚLTIMO;2021-04-01;2021-06-30;3.01;D;muito;S",
]


def _write(folder: str, name: str, text: str, encoding: str = "ISO-8859-1") -> str:
    path = os.path.join(folder, name)
    with open(path, "wb") as out:
        out.write(text.encode(encoding))
    return path


def test_command_line_runs_a_job(spark, small, scratch):
    from ledgerlake.__main__ import available_jobs, main

    assert "income_statement" in available_jobs() and "_income" not in available_jobs()
    out = os.path.join(scratch, "cli-income")
    assert main(["income_statement", small, out, "--partition-by", "dt_year"]) == 0
    assert spark.read.parquet(out).count() > 0
