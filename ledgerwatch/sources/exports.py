"""Read raw exports with declared schemas.

Each export is a folder (or file) of Parquet parts.  Reading is lazy; the only work
on the Spark driver is listing the files and reading their footers to check that
every required column is present with the declared type.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwatch import schemas


class ExportSchemaError(ValueError):
    """An export lacks a required column or carries one with the wrong type."""


def _check_and_conform(df: DataFrame, name: str) -> DataFrame:
    declared = schemas.TABLES[name]
    found = {f.name: f.dataType for f in df.schema.fields}
    for col in schemas.REQUIRED[name]:
        if col not in found:
            raise ExportSchemaError(f"{name}: required column {col!r} is missing")
    cols = []
    for field in declared.fields:
        if field.name in found:
            if found[field.name] != field.dataType:
                raise ExportSchemaError(
                    f"{name}: column {field.name!r} is {found[field.name].simpleString()}, "
                    f"expected {field.dataType.simpleString()}")
            cols.append(F.col(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    extra = [F.col(c) for c in df.columns if c not in declared.fieldNames()]
    return df.select(*cols, *extra)


def read_export(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read one export (``postings``, ``loans``, ``signups``, ``profiles``, ``weights`` or
    ``house_accounts``) and conform it to its declared schema."""
    return _check_and_conform(spark.read.parquet(path), name)


def scan_folder(spark: SparkSession, folder: str, name: str = "postings",
                glob: str = "*.parquet") -> DataFrame:
    """Read every file matching ``glob`` anywhere under ``folder`` as one table.

    Columns are unioned by name; a column a file lacks is null for its rows; repeated
    rows are kept.  Raises ``FileNotFoundError`` when no file matches.
    """
    declared = schemas.TABLES[name]
    reader = (spark.read.option("recursiveFileLookup", "true")
              .option("pathGlobFilter", glob)
              .option("mergeSchema", "true"))
    try:
        df = reader.parquet(folder)
    except AnalysisException as exc:
        if exc.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        raise FileNotFoundError(f"no file matching {glob!r} under {folder}") from exc
    conformed = _check_and_conform(df, name)
    return conformed.select(*declared.fieldNames())


@dataclass(frozen=True)
class Inputs:
    """The screening run's inputs as lazy DataFrames."""

    postings: DataFrame | None = None
    loans: DataFrame | None = None
    signups: DataFrame | None = None
    profiles: DataFrame | None = None
    weights: DataFrame | None = None
    house_accounts: DataFrame | None = None


def load_inputs(spark: SparkSession, data_dir: str, names=None) -> Inputs:
    """Load the exports that live side by side as ``<data_dir>/<name>.parquet``."""
    names = names or ["postings", "loans", "signups", "profiles", "weights", "house_accounts"]
    got = {n: read_export(spark, f"{data_dir}/{n}.parquet", n) for n in names}
    return Inputs(**{k: got.get(k) for k in
                     ["postings", "loans", "signups", "profiles", "weights", "house_accounts"]})
