"""Parser settings and help text for the command-line options."""

from datetime import date
from typing import Any

from farelake.catalog import QUERIES
from farelake.plans.scaling.reports import Experiment

STREAM_JOBS = (
    "ingest",
    "deduplicate",
    "drop-rates",
    "compaction-triggers",
    "borough-tips",
    "sliding-tips",
    "latest-trips",
    "hourly-demand",
    "sessions",
)

# Options whose value is a file or directory path.
PATH_OPTIONS = (
    "checkpoint",
    "landing",
    "log",
    "removals",
    "source",
    "store",
    "tables",
    "target",
    "zone_csv",
    "zones",
)


def month(text: str) -> date:
    """Parse a ``YYYY-MM`` string as the first day of that month."""
    return date.fromisoformat(f"{text}-01")


OPTIONS: dict[str, dict[str, Any]] = {
    "budget_gib": {
        "type": float,
        "help": "load no further month once the store is this large",
    },
    "by": {
        "choices": ("borough", "zone", "location"),
        "help": "what to average tips over",
    },
    "checkpoint": {"help": "a shared folder in which the stream keeps its progress"},
    "earliest_year": {"type": int, "help": "the last year to load"},
    "every": {
        "help": "keep running at this interval, such as '5 minutes'; without it, catch up and stop"
    },
    "experiment": {
        "choices": [experiment.name for experiment in Experiment],
        "help": "which setting the log varies",
    },
    "job": {"choices": STREAM_JOBS, "help": "the streaming job"},
    "landing": {"help": "a folder of monthly files whose names end in YYYY-MM.parquet"},
    "latest_year": {"type": int, "help": "the year to start from"},
    "log": {"help": "a CSV run log: a file, or a folder of files"},
    "max_mib": {"type": float, "help": "the largest healthy file size"},
    "min_mib": {"type": float, "help": "the smallest healthy file size"},
    "months": {
        "type": month,
        "nargs": "+",
        "metavar": "YYYY-MM",
        "help": "default: all that have landed",
    },
    "name": {
        "choices": list(QUERIES),
        "metavar": "NAME",
        "help": "one of: %(choices)s",
    },
    "removals": {"help": "where to publish the rows that were left out"},
    "source": {"help": "the file or folder to read"},
    "store": {"help": "the trip store"},
    "tables": {"help": "a folder that holds the input tables as NAME.parquet"},
    "target": {"help": "where to publish the output"},
    "zone_csv": {"help": "the zone list as quoted CSV: id, borough, zone"},
    "zones": {"help": "the zone lookup as an id-keyed JSON document"},
}
