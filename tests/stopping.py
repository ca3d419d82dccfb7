"""Fault injection that fails a job immediately before or after a commit."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import count

from pyspark.errors import StreamingQueryException

from reconkit.location import Location


class StoppedByTest(Exception):
    pass


class CommitFailureInjector:
    """Injects failures around ``Location.create_json``, which every commit goes through."""

    def __init__(self, create_json: Callable):
        self._create_json = create_json
        self._moments_left: dict[str, Iterator[int]] = {}

    def commit(self, location: Location, content) -> None:
        self._pass_moment(location)
        self._create_json(location, content)
        self._pass_moment(location)

    def finishes(
        self, job: Callable[[], object], output_dir: str, moments: int
    ) -> bool:
        """Run ``job``, letting it pass at most ``moments`` failure points, and return whether it finished.

        Each commit in ``output_dir`` has two failure points: one before it and one after.
        """
        self._moments_left[f"{output_dir}/"] = count(moments, -1)
        try:
            job()
        except (StoppedByTest, StreamingQueryException) as error:
            if StoppedByTest.__name__ not in f"{error!r} {error}":
                raise
            return False
        finally:
            del self._moments_left[f"{output_dir}/"]
        return True

    def _pass_moment(self, location: Location) -> None:
        for path_prefix, countdown in list(self._moments_left.items()):
            if location.path.startswith(path_prefix) and next(countdown) <= 0:
                raise StoppedByTest(location.path)
