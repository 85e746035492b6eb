"""Reading the raw report tables and the request and payload tables by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Column lists of the seven raw report tables, as the extracts deliver them (plus quarter).
RAW_COLUMNS = {
    "demo": ["primaryid", "caseid", "caseversion", "i_f_code", "event_dt", "mfr_dt", "init_fda_dt",
             "fda_dt", "rept_cod", "auth_num", "mfr_num", "mfr_sndr", "lit_ref", "age", "age_cod",
             "age_grp", "sex", "e_sub", "wt", "wt_cod", "rept_dt", "to_mfr", "occp_cod",
             "reporter_country", "occr_country"],
    "drug": ["primaryid", "caseid", "drug_seq", "role_cod", "drugname", "prod_ai", "val_vbm", "route",
             "dose_vbm", "cum_dose_chr", "cum_dose_unit", "dechal", "rechal", "lot_num", "exp_dt",
             "nda_num", "dose_amt", "dose_unit", "dose_form", "dose_freq"],
    "reac": ["primaryid", "caseid", "pt", "drug_rec_act"],
    "outc": ["primaryid", "caseid", "outc_cod"],
    "rpsr": ["primaryid", "caseid", "rpsr_cod"],
    "ther": ["primaryid", "caseid", "dsg_drug_seq", "start_dt", "end_dt", "dur", "dur_cod"],
    "indi": ["primaryid", "caseid", "indi_drug_seq", "indi_pt"],
}
REPORT_TABLES = tuple(RAW_COLUMNS)
CHILD_TABLES = ("drug", "reac", "outc", "rpsr", "ther", "indi")


def raw_schema(table: str) -> T.StructType:
    """All-string schema of a raw table, with the extract's quarter label last."""
    return T.StructType([T.StructField(c, T.StringType()) for c in RAW_COLUMNS[table] + ["quarter"]])


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one Parquet table ``<data_dir>/<name>.parquet`` (a file or a folder)."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_report_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw report table with its fixed string schema.

    The schema is given, not inferred: no footer scan at planning time, columns a
    delivery lacks read as NULL, extra columns are ignored, names match case-insensitively.
    """
    return spark.read.schema(raw_schema(name)).parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
