"""Step runner with retry and resume support. Daily scheduling is left to cron."""

from __future__ import annotations

import logging
import threading
import time
from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

from millrace.errors import InvalidInputError, RunInProgressError, StepFailedError
from millrace.sources.journal import Journal

log = logging.getLogger(__name__)

Steps = Mapping[str, Callable[[], object]]

_RENEWALS_PER_LEASE = 4


def log_alert(message: str) -> None:
    log.error("ALERT: %s", message)


@dataclass(frozen=True)
class Policy:
    """Retry, alerting and lease settings for a run.

    A failed step is retried after each delay in `retry_delays_seconds`, unless it raised `InvalidInputError`.
    `alert` is called for steps that fail permanently or exceed `slow_step_seconds`. An active run renews its
    warehouse lease regardless of step duration; a killed run blocks others for at most `lease_seconds`.
    """

    retry_delays_seconds: tuple[float, ...] = (300, 600, 1200)
    slow_step_seconds: float = 3600
    lease_seconds: float = 3600
    alert: Callable[[str], None] = log_alert


# Retry without backoff, for interactive runs.
NO_DELAY_POLICY = Policy(retry_delays_seconds=(0, 0, 0))


def run_steps(
    spark: SparkSession,
    state_dir: str,
    run_key: str,
    steps: Steps,
    policy: Policy = Policy(),
) -> list[str]:
    """Run the pending steps for `run_key` in order and return their names.

    Progress is persisted in `state_dir`, which allows one run at a time. A new key starts from the first step.
    """
    journal = Journal(spark, state_dir)
    if journal.state.get("held_until", 0) > time.time():
        raise RunInProgressError(
            f"another run holds {state_dir}; if that run was killed, unlock the warehouse"
        )
    finished = (
        journal.state["finished"] if journal.state.get("run_key") == run_key else []
    )

    pending = [name for name in steps if name not in finished]
    with _Lease(journal, policy, run_key=run_key, finished=finished) as lease:
        for name in pending:
            _run_with_retries(name, steps[name], policy)
            finished = [*finished, name]
            lease.renew(finished=finished)
    return pending


def release_lease(spark: SparkSession, state_dir: str) -> None:
    """Force-release the lease on `state_dir` so a new run can start. First confirm that its holder is dead."""
    Journal(spark, state_dir).record(held_until=0)


class _Lease:
    """A run's lease on its journal, renewed by a heartbeat thread several times per lease period."""

    def __init__(self, journal: Journal, policy: Policy, **state: object):
        self._journal, self._policy = journal, policy
        self._writing = threading.Lock()
        self._ended = threading.Event()
        self._renewer = threading.Thread(target=self._keep_renewing, daemon=True)
        self.renew(**state)

    def __enter__(self) -> _Lease:
        self._renewer.start()
        return self

    def __exit__(self, *_: object) -> None:
        self._ended.set()
        self._renewer.join()
        self._journal.record(held_until=0)

    def renew(self, **state: object) -> None:
        with self._writing:
            self._journal.record(
                held_until=time.time() + self._policy.lease_seconds, **state
            )

    def _keep_renewing(self) -> None:
        while not self._ended.wait(self._policy.lease_seconds / _RENEWALS_PER_LEASE):
            try:
                self.renew()
            except Exception as error:
                self._policy.alert(
                    f"the run could not renew its hold on the warehouse: {error}"
                )


def _run_with_retries(name: str, step: Callable[[], object], policy: Policy) -> None:
    for delay in (*policy.retry_delays_seconds, None):
        start_time = time.monotonic()
        try:
            step()
            break
        except Exception as error:
            if delay is None or isinstance(error, InvalidInputError):
                failure = StepFailedError(name, error)
                policy.alert(str(failure))
                raise failure from error
            log.warning(
                "step %s failed and is tried again in %g s: %s", name, delay, error
            )
            time.sleep(delay)
    elapsed_seconds = time.monotonic() - start_time
    log.info("step %s took %.1f s", name, elapsed_seconds)
    if elapsed_seconds > policy.slow_step_seconds:
        policy.alert(f"step {name} took {elapsed_seconds:.0f} s")
