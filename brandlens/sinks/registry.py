"""Appending accepted registrations to the customer registry."""

from __future__ import annotations

from pyspark.sql import DataFrame

from brandlens.sinks.tables import write_batch


def append_registry(rows: DataFrame, target: str, batch_id: str, fmt: str = "parquet", options: dict[str, str] | None = None) -> None:
    """Append registry rows (``id, name, mobile, email``).

    ``fmt="jdbc"`` appends to a database table (``target`` is the JDBC URL,
    ``options`` must name ``dbtable``); each task writes its partition in its
    own transaction, so a rerun is only safe when the table rejects repeated
    ids.  Any file format writes the rows as batch ``batch_id`` of a table at
    ``target``, so a rerun replaces its own rows.
    """
    if fmt == "jdbc":
        rows.write.format("jdbc").option("url", target).options(**(options or {})).mode("append").save()
        return
    write_batch(rows, target, batch_id, fmt=fmt)
