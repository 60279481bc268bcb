"""Wall-clock timing for job phases."""

import logging
import time
from collections.abc import Iterator
from contextlib import contextmanager

logger = logging.getLogger(__name__)


class Stopwatch:
    """Records elapsed ``seconds`` per phase. Spark is lazy, so each phase must end in an action."""

    def __init__(self, job_name: str):
        self.job = job_name
        self.seconds: dict[str, float] = {}

    @contextmanager
    def phase(self, name: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        self.seconds[name] = time.perf_counter() - start_time
        logger.info("%s: %s took %.3f s", self.job, name, self.seconds[name])
