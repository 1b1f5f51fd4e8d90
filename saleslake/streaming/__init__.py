"""Structured Streaming jobs: Bronze ingestion, Silver rollup, sale assembly and publishing."""

from saleslake.streaming.jobs import (
    AVAILABLE_NOW,
    RunReport,
    run_forever,
    run_until_done,
    start_assemble,
    start_bronze,
    start_publish,
    start_quarantine,
    start_silver,
)

__all__ = ["AVAILABLE_NOW", "RunReport", "run_forever", "run_until_done", "start_assemble",
           "start_bronze", "start_publish", "start_quarantine", "start_silver"]
