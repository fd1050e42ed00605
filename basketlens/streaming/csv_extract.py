"""Parse CSV lines as they arrive: good actions and quarantined lines.

Two file-sink streams read the same line source, one for good actions and
one for bad lines; each has its own checkpoint, so a restart neither
repeats nor loses a line.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from basketlens.sources.csv_lines import bad_lines, good_actions
from basketlens.streaming.common import read_stream


def parse_stream(
    spark: SparkSession,
    lines_source: str,
    lines_schema,
    good_sink: str,
    bad_sink: str,
    checkpoint_root: str,
    max_files: int | None = None,
) -> list[StreamingQuery]:
    """Start the good-action and quarantine streams."""
    lines = read_stream(spark, lines_source, lines_schema, max_files)
    started = []
    for name, frame, sink in (("good", good_actions(lines), good_sink),
                              ("bad", bad_lines(lines), bad_sink)):
        started.append(
            frame.writeStream.format("parquet")
            .option("checkpointLocation", f"{checkpoint_root}/{name}")
            .outputMode("append")
            .trigger(availableNow=True)
            .start(sink)
        )
    return started
