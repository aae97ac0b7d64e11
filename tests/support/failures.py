"""Fault injection helpers that trigger failures at specific or random points in a job."""

import random
import threading
from contextlib import contextmanager
from unittest.mock import patch

import pytest

# Spark does not retry failed tasks in local mode unless configured to.
RETRY_SETTINGS = {
    "spark.master": "local[*,20]",
    "spark.stage.maxConsecutiveAttempts": "100",
}


@contextmanager
def stop_at(owner, method: str, when=lambda *args: True):
    """Fail the enclosed job on the first call to ``method`` whose arguments satisfy ``when``."""
    original = getattr(owner, method)

    def fail_on_match(*args, **kwargs):
        if when(*args):
            raise RuntimeError("stopped for the test")
        return original(*args, **kwargs)

    with patch.object(owner, method, fail_on_match), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def delete_last_commit(checkpoint) -> None:
    """Delete the latest checkpoint commit to simulate a crash just after processing a batch."""
    last_batch_id = max(
        int(path.name)
        for path in (checkpoint / "commits").iterdir()
        if path.name.isdigit()
    )
    for path in (checkpoint / "commits").iterdir():
        if path.name.strip(".").split(".")[0] == str(last_batch_id):
            path.unlink()


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly killing tasks and discarding all shuffle output."""
    sc = spark.sparkContext._jsc.sc()
    stop_event = threading.Event()

    def inject_failures():
        while not stop_event.wait(random.uniform(0.1, 0.4)):
            task_ids = list(
                sc.taskScheduler().taskIdToTaskSetManager().keySet().toArray()
            )
            if task_ids and random.random() < 0.3:
                sc.env().mapOutputTracker().removeOutputsOnExecutor(
                    sc.env().executorId()
                )
            elif task_ids:
                sc.killTaskAttempt(
                    random.choice(task_ids), False, "killed for the test"
                )

    thread = threading.Thread(target=inject_failures)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()
