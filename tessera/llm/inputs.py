"""Where the operators of this package find their tables, tokenizer files and working folders."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tessera.session import new_run_dir
from tessera.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """An input table with all its columns."""
    return spark.read.parquet(table_path(data_dir, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """A vocabulary file in ``folder``, or in the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def written(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor reaches, whichever machine is lost, and
    nothing before them runs twice.
    """
    path = new_run_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
