"""tickweave: correlate price and transaction feeds by symbol and event-time minute on Spark.

The package turns two raw JSON feeds into typed ticks, pairs every price with the
transactions and prices of its symbol-minute, and writes the pairs as text lines.
The same DataFrame functions serve tables (batch replays) and Structured Streaming.
"""

from tickweave.session import prepare, work_dir

__all__ = ["prepare", "work_dir"]
