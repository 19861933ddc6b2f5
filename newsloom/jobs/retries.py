"""Retry idempotent job steps after transient failures."""

import logging
import time
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field

from newsloom.sinks.stores import UncertainWriteError

log = logging.getLogger(__name__)


class StepFailedError(RuntimeError):
    """Raised when a step fails and can no longer be retried."""


@dataclass
class StepRunner:
    """Runs a job's steps with retries and records ``tries`` and ``outcomes`` by step name."""

    attempts: int = 3
    wait_seconds: float = 5.0
    tries: Counter[str] = field(default_factory=Counter, init=False)
    outcomes: dict[str, str] = field(default_factory=dict, init=False)

    def run[T](self, step: str, action: Callable[..., T], *args: object) -> T:
        """Call ``action`` with retries. A write that may have taken effect is not retried."""
        while True:
            self.tries[step] += 1
            try:
                result = self.attempt(step, action, *args)
            except Exception as error:
                reason = str(error).strip().partition("\n")[0] or type(error).__name__
                log.warning(
                    "Attempt %d of step %s failed: %s", self.tries[step], step, reason
                )
                if self.tries[step] >= self.attempts or isinstance(
                    error, UncertainWriteError
                ):
                    self.outcomes[step] = "failed"
                    raise StepFailedError(f"Step {step} failed: {reason}") from error
                time.sleep(self.wait_seconds)
            else:
                self.outcomes[step] = "done"
                return result

    def attempt[T](self, step: str, action: Callable[..., T], *args: object) -> T:
        """Run a single attempt of the step."""
        return action(*args)
