"""Structured Streaming: windows, watermarks, sinks, query handles and progress reports."""

from streamlake.streaming.lateness import batch_lateness, changed_counts, finalized_counts_by_batch, late_counts
from streamlake.streaming.runner import (
    await_all,
    fan_out,
    progress_metrics,
    progress_offsets,
    progress_table,
    resume_from_checkpoint,
    run_stream,
    run_to_end,
)
from streamlake.streaming.sinks import (
    jdbc_batch_writer,
    to_console,
    to_files,
    to_foreach,
    to_query_table,
    write_jdbc,
)
from streamlake.streaming.windows import (
    finalized_counts,
    sliding_counts,
    sorted_windows,
    tumbling_counts,
    watermarked_counts,
)

__all__ = [
    "await_all",
    "batch_lateness",
    "changed_counts",
    "fan_out",
    "finalized_counts",
    "finalized_counts_by_batch",
    "jdbc_batch_writer",
    "late_counts",
    "progress_metrics",
    "progress_offsets",
    "progress_table",
    "resume_from_checkpoint",
    "run_stream",
    "run_to_end",
    "sliding_counts",
    "sorted_windows",
    "to_console",
    "to_files",
    "to_foreach",
    "to_query_table",
    "tumbling_counts",
    "watermarked_counts",
    "write_jdbc",
]
