"""Fault injection helpers for commit failures and shuffle output loss."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from threading import Event, Thread

import pytest
from pyspark.sql import SparkSession

from reelmart.sources.files import Folder


@contextmanager
def stop_at_publication(number: int, just_after: bool = False) -> Iterator[None]:
    """Fail the job in this block at its ``number``-th version commit, and assert that it reaches that point."""
    publish, attempts = Folder.publish, count(1)

    def publish_or_fail(folder: Folder, name: str, content: bytes) -> bool:
        if not name.startswith("_versions") or next(attempts) != number:
            return publish(folder, name, content)
        if just_after:
            publish(folder, name, content)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Folder, "publish", publish_or_fail)
        yield


@contextmanager
def losing_shuffle_output(spark: SparkSession, every_seconds: float) -> Iterator[None]:
    """Simulate executor loss by repeatedly unregistering all shuffle output."""
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    stop_event = Event()

    def drop_shuffle_output() -> None:
        # Back off exponentially so that even the slowest stage eventually completes.
        for loss_count in count():
            if stop_event.wait(every_seconds * 1.1**loss_count):
                return
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())

    fault_thread = Thread(target=drop_shuffle_output)
    fault_thread.start()
    try:
        yield
    finally:
        stop_event.set()
        fault_thread.join()
