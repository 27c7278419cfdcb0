"""The result type returned by batch jobs."""

from __future__ import annotations

import logging
from dataclasses import dataclass, field

_log = logging.getLogger("pricetrail")


@dataclass(frozen=True)
class JobResult:
    """A job's accepted inputs, rejected inputs with their reasons, and metrics."""

    taken: list[str] = field(default_factory=list)
    refused: dict[str, str] = field(default_factory=dict)
    figures: dict[str, float | None] = field(default_factory=dict)

    @property
    def failed(self) -> bool:
        """Whether the job rejected at least one input and accepted none."""
        return bool(self.refused) and not self.taken

    def reported(self, job_name: str) -> JobResult:
        """Log the result and return ``self``."""
        for name, reason in self.refused.items():
            _log.warning("%s refused %s: %s", job_name, name, reason)
        _log.info(
            "%s is done: %d taken, %d refused",
            job_name,
            len(self.taken),
            len(self.refused),
        )
        for name, value in self.figures.items():
            _log.info("%s, %s: %s", job_name, name, value)
        return self
