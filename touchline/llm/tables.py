"""Reading the tables that the queries of this package take."""

from __future__ import annotations

import shutil
import tempfile
from functools import lru_cache
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import touchline
from touchline.sources.tables import read_table


@lru_cache(maxsize=1)
def _ship_package(application: str, context) -> None:
    """Send this library to the executors of a session, whose Python workers import it."""
    root = Path(touchline.__file__).parent
    context.addPyFile(shutil.make_archive(f"{tempfile.mkdtemp()}/touchline", "zip", root.parent, root.name))


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` of a folder, for operators that run Python on the executors."""
    _ship_package(spark.sparkContext.applicationId, spark.sparkContext)
    return read_table(spark, folder, name)


def text_key(text: str) -> Column:
    """A hash of a text (null: empty), which tells rows with the same id apart."""
    return F.xxhash64(F.coalesce(text, F.lit("")))
