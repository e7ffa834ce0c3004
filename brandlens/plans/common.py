"""Shared pieces of the jobs: inputs, parameters and output locations."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from brandlens.operators.decode import decode_mentions, is_valid_mention
from brandlens.operators.sentiment import Lexicon
from brandlens.session import work_dir
from brandlens.sources.tables import read_table
from brandlens.sources.topics import MENTION_TOPIC

# Report instant and ranges used by the inspection and report jobs.
AS_OF = "2026-02-16 03:00:00"
REPORT_MINUTES = 360
INSPECTION_MINUTES = 30
COOLDOWN = "9 seconds"
LOOKUP_NAME = "Nortessa"


def dataset_id(tables_dir: str) -> str:
    """A stable short id for a data set folder; reruns on it reuse their batch ids."""
    place = tables_dir.rstrip("/") if "://" in tables_dir else os.path.abspath(tables_dir)
    return hashlib.sha1(place.encode()).hexdigest()[:12]


def output_path(spark: SparkSession, tables_dir: str, what: str) -> str:
    return f"{work_dir(spark)}/{what}/{dataset_id(tables_dir)}"


def mention_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "mention_records")


def alert_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "alert_records")


def lexicon(spark: SparkSession, tables_dir: str) -> Lexicon:
    return Lexicon.from_table(read_table(spark, tables_dir, "lexicon"))


def valid_mentions(spark: SparkSession, tables_dir: str, cols: tuple[str, ...] = ("partition", "offset", "event_time", "tweet", "company")) -> DataFrame:
    """Valid mentions of the mention topic, one per record, projected to ``cols`` before copies are removed."""
    records = mention_records(spark, tables_dir).where(F.col("topic") == MENTION_TOPIC)
    decoded = decode_mentions(records).where(is_valid_mention())
    return decoded.select(*cols).distinct()
