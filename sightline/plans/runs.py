"""The outcome of one job run."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

SKIPPED = "SKIPPED"

# Called with a step name after each step of a job; a scheduler can use it for
# progress reports or to stop a run between steps.
StepHook = Callable[[str], None] | None


@dataclass
class RunResult:
    config_id: int
    status: str
    process_id: int | None = None
    start_log_id: int | None = None
    end_log_id: int | None = None
    start_date_key: int | None = None
    end_date_key: int | None = None
    unknown_keys: dict = field(default_factory=dict)

    @property
    def ran(self) -> bool:
        return self.status != SKIPPED


def step(hook: StepHook, name: str) -> None:
    if hook is not None:
        hook(name)
