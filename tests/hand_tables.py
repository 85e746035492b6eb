"""Raw report tables with made-up case versions, small enough to work out every answer by hand."""

from __future__ import annotations

from vigilo.sources.raw import RAW_COLUMNS


def _table(spark, name, rows):
    cols = RAW_COLUMNS[name] + ["quarter"]
    full = [tuple(r.get(c) for c in cols) for r in rows]
    return spark.createDataFrame(full, ", ".join(f"{c} string" for c in cols))


def raw_tables(spark):
    demo = [
        dict(primaryid="19", caseid="1", caseversion="9", quarter="2024Q1", age="17", mfr_sndr="Acme Inc."),
        dict(primaryid="110", caseid="1", caseversion="10", quarter="2024Q2", age="17.5", mfr_sndr="ACME, Co., Ltd."),
        dict(primaryid="21", caseid="2", caseversion="1", quarter="2024Q1", age="65", mfr_sndr="Acme"),
        dict(primaryid="31", caseid="3", caseversion="x", quarter="2024Q2", age="n/a", mfr_sndr="Théa GmbH"),
        dict(primaryid="41", caseid="4", caseversion="1", quarter="2024Q2", age="66", mfr_sndr=None),
    ]
    drug = [
        dict(primaryid="19", caseid="1", drug_seq="1", role_cod="PS", drugname="ALPHA", quarter="2024Q1"),
        dict(primaryid="110", caseid="1", drug_seq="1", role_cod="PS", drugname="ALPHA.", quarter="2024Q2"),
        dict(primaryid="110", caseid="1", drug_seq="2", role_cod="C", drugname="BETA", quarter="2024Q2"),
        dict(primaryid="21", caseid="2", drug_seq="1", role_cod="PS", drugname="BETA", quarter="2024Q1"),
        dict(primaryid="21", caseid="2", drug_seq="2", role_cod="SS", drugname="ALPHA", quarter="2024Q1"),
        dict(primaryid="31", caseid="3", drug_seq="1", role_cod="ps", drugname="ALPHA", quarter="2024Q2"),
    ]
    reac = [
        dict(primaryid="19", caseid="1", pt="Nausea", quarter="2024Q1"),
        dict(primaryid="110", caseid="1", pt="Nausea", quarter="2024Q2"),
        dict(primaryid="110", caseid="1", pt="Nausea", quarter="2024Q2"),
        dict(primaryid="110", caseid="1", pt="Rash", quarter="2024Q2"),
        dict(primaryid="21", caseid="2", pt="Rash", quarter="2024Q1"),
        dict(primaryid="31", caseid="3", pt="Nausea", quarter="2024Q2"),
        dict(primaryid="41", caseid="4", pt="Headache", quarter="2024Q2"),
    ]
    outc = [
        dict(primaryid="19", caseid="1", outc_cod="HO", quarter="2024Q1"),
        dict(primaryid="110", caseid="1", outc_cod="HO", quarter="2024Q2"),
        dict(primaryid="110", caseid="1", outc_cod="DE", quarter="2024Q2"),
        dict(primaryid="21", caseid="2", outc_cod="OT", quarter="2024Q1"),
    ]
    raw = {"demo": _table(spark, "demo", demo), "drug": _table(spark, "drug", drug),
           "reac": _table(spark, "reac", reac), "outc": _table(spark, "outc", outc)}
    for t in ("rpsr", "ther", "indi"):
        raw[t] = _table(spark, t, [])
    return raw
