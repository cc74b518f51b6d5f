"""Run independent Spark actions concurrently."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_branches(spark: SparkSession, *branches: Callable[[], Any]) -> list[Any]:
    """Run branches concurrently and return their results, or raise the first listed failure.

    A failing branch does not cancel the others. Further errors are attached as exception notes.
    """
    targets = [inheritable_thread_target(spark)(branch) for branch in branches]
    with ThreadPoolExecutor(len(branches)) as pool:
        futures = [pool.submit(copy_context().run, target) for target in targets]
    errors = [error for future in futures if (error := future.exception())]
    if errors:
        for other_error in errors[1:]:
            errors[0].add_note(f"another branch failed too: {other_error!r}")
        raise errors[0]
    return [future.result() for future in futures]
