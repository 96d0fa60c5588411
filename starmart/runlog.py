"""Log and persist job metrics, such as row counts and model errors, separately from job output."""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping
from datetime import UTC, datetime
from typing import Any

from starmart.sources.folders import Folder

_log = logging.getLogger("starmart")


def report_metrics(folder: Folder, job: str, metrics: Mapping[str, Any]) -> None:
    """Log the metrics for one run of ``job`` and write them to a JSON file under ``folder``."""
    _log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in metrics.items())
    )
    timestamp = datetime.now(UTC).strftime("%Y%m%dT%H%M%S%f")
    (folder / "_reports").write_json(
        f"{job}-{timestamp}-{uuid.uuid4().hex[:6]}.json", dict(metrics)
    )


def read_reports(folder: Folder, job: str) -> list[dict[str, Any]]:
    """Read the metrics reports for ``job`` under ``folder``, oldest first."""
    reports_folder = folder / "_reports"
    return [
        reports_folder.read_json(f"{job}-{suffix}")
        for suffix in reports_folder.names_after(f"{job}-")
    ]
