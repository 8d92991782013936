"""Report and export writers. Each output gets a unique timestamped name to prevent overwrites."""

import json
import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from lastro import files
from lastro.session import make_timestamped_name

log = logging.getLogger(__name__)


def write_json_lines(df: DataFrame, out_dir: str, name: str) -> DataFrame:
    """Write ``df`` as a directory of JSON Lines files and return a DataFrame that reads them back."""
    path = f"{out_dir}/{make_timestamped_name(name)}"
    df.write.json(path, ignoreNullFields=False)
    log.info("wrote %s", path)
    return df.sparkSession.read.schema(df.schema).json(path)


def write_json_record(
    spark: SparkSession, record: Mapping, out_dir: str, name: str
) -> str:
    """Write a run's metrics as a single JSON object and return the file path."""
    path = f"{out_dir}/{make_timestamped_name(name)}.json"
    files.write_text(spark, path, json.dumps(record, default=str) + "\n")
    log.info("wrote %s", path)
    return path
