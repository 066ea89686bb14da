"""Intermediate tables of the corpus operators."""

from __future__ import annotations

from pyspark.sql import DataFrame

from gavel.session import fresh_folder


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows to the shared checkpoint folder and read them back.

    Cuts the lineage, so a lost executor repeats only the step it was in, and rows that several
    later steps read are computed once.
    """
    folder = fresh_folder(df.sparkSession, purpose)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
