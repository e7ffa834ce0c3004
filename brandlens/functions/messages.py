"""Message encoding for topics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def json_message(*cols: str) -> Column:
    """UTF-8 JSON object of the named columns, nulls written as null."""
    body = F.to_json(F.struct(*[F.col(c) for c in cols]), {"ignoreNullFields": "false"})
    return body.cast("binary")
