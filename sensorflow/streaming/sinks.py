"""Starting a streaming query on a built-in sink.

``write_stream`` covers the console sink (micro-batches printed untruncated), the memory
sink (a queryable table, for inspection), and file sinks, in update or append mode, on a
processing-time trigger or until the available input is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_stream(
    df: DataFrame,
    sink: str = "console",
    mode: str = "update",
    every: str | None = "10 seconds",
    checkpoint: str | None = None,
    path: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery:
    """Start ``df`` on ``sink`` and return the running query; the caller waits on it.

    ``every=None`` processes the available input and stops (``availableNow``). Console
    output is never truncated. A checkpoint makes the query resumable.
    """
    writer = df.writeStream.format(sink).outputMode(mode)
    if sink == "console":
        writer = writer.option("truncate", False)
    if checkpoint:
        writer = writer.option("checkpointLocation", checkpoint)
    if path:
        writer = writer.option("path", path)
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)
    return writer.start()
