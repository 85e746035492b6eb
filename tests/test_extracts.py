"""Extract-file parsing and the quarter calendar on small made-up landed files."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from vigilo.functions.calendar import quarter_calendar, quarter_index
from vigilo.sources.extracts import choose_files, classify_paths, parse_tables
from vigilo.sources.raw import REPORT_TABLES

CHILD_HEADERS = {"drug": "primaryid$caseid$drug_seq$role_cod$drugname", "reac": "primaryid$caseid$pt",
                 "outc": "primaryid$caseid$outc_cod", "rpsr": "primaryid$caseid$rpsr_cod",
                 "ther": "primaryid$caseid$dsg_drug_seq", "indi": "primaryid$caseid$indi_drug_seq$indi_pt"}


def _files(drop: str, folder: str, q: str, sub: str, demo_lines: list[bytes]) -> list[tuple]:
    rows = []
    yy, n = q[2:4], q[5]
    for t in REPORT_TABLES:
        name = f"{t.upper()}{yy}Q{n}{'_new' if folder.endswith('_new') else ''}.txt"
        path = f"landing/{drop}/{folder}/{sub}{name}"
        body = demo_lines if t == "demo" else [CHILD_HEADERS[t].encode()]
        rows += [(path, i + 1, line) for i, line in enumerate(body)]
    return rows


@pytest.fixture(scope="module")
def lines(spark):
    # Made-up extract lines: padded upper-case header with a trailing '$', an unclosed quote,
    # the text NA, a carriage return and a Latin-1 accent.
    drifted = [b" PRIMARYID $ CASEID $ CASEVERSION $ MFR_SNDR $ AGE $",
               b"11$1$1$\"Acme Inc$NA$", b"21$2$2$Th\xe9a GmbH$40$\r"]
    plain = [b"primaryid$caseid$caseversion$age", b"31$3$1$50", b"32$3$2$51"]
    root_copy = [b"primaryid$caseid$caseversion", b"99$9$1"]
    rows = (_files("d1", "ae_ascii_2024Q1", "2024Q1", "ascii/", drifted)
            + _files("d1", "ae_ascii_2024Q1", "2024Q1", "", root_copy)
            + _files("d1", "ae_ascii_2024Q2", "2024Q2", "ascii/", root_copy)
            + _files("d1", "ae_ascii_2024Q2_new", "2024Q2", "ascii/", plain))
    return spark.createDataFrame(rows, "path string, line_no bigint, line binary")


def test_file_choice(lines):
    chosen = {(r.quarter, r.table): r.path for r in choose_files(classify_paths(lines)).collect()}
    assert chosen[("2024Q1", "demo")] == "landing/d1/ae_ascii_2024Q1/ascii/DEMO24Q1.txt"
    assert chosen[("2024Q2", "demo")] == "landing/d1/ae_ascii_2024Q2_new/ascii/DEMO24Q2_new.txt"


def test_parsed_demo_rows(lines):
    demo = parse_tables(lines)["demo"]
    got = sorted((r.primaryid, r.caseid, r.caseversion, r.mfr_sndr, r.age, r.quarter) for r in demo.collect())
    assert got == [("11", "1", "1", '"Acme Inc', "NA", "2024Q1"),
                   ("21", "2", "2", "Théa GmbH", "40", "2024Q1"),
                   ("31", "3", "1", None, "50", "2024Q2"),
                   ("32", "3", "2", None, "51", "2024Q2")]


def test_incomplete_quarter_fails(spark, lines):
    partial = lines.where(~F.col("path").contains("OUTC24Q1"))
    with pytest.raises(Exception, match="lacks one of the seven"):
        parse_tables(partial)["demo"].collect()


def test_quarter_calendar(spark):
    demo = spark.createDataFrame([("2024 q1",), ("2019-Q3",)], "quarter string")
    full = quarter_calendar(demo, "full", "2023Q3", "2024Q2", None).collect()
    assert [(r.year_q, r.present) for r in full] == [("2023Q3", False), ("2023Q4", False), ("2024Q1", True),
                                                    ("2024Q2", False)]
    recent = quarter_calendar(demo, "recent", "2012Q4", None, "2024-05-01").collect()
    assert [r.year_q for r in recent] == ["2022Q3", "2022Q4", "2023Q1", "2023Q2", "2023Q3", "2023Q4",
                                          "2024Q1", "2024Q2"]
    with pytest.raises(ValueError):
        quarter_calendar(demo, "full", "2024Q2", "2023Q1", None)
    with pytest.raises(ValueError):
        quarter_index("2024Q5")
