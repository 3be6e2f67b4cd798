"""Row count metrics for the job log, collected with Spark observations to avoid extra scans."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from contextlib import suppress
from threading import Thread

from py4j.protocol import Py4JError
from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import expr

log = logging.getLogger(__name__)

# How long to wait for observed metrics before falling back to a separate aggregation.
_TIMEOUT_SECONDS = 30


class RowCounter:
    """Context manager that counts rows at chosen points in a plan and logs the counts on exit.

    The block must run an action on the observed DataFrame::

        with RowCounter("meal export") as counter:
            meals = materialize(clean_meals(counter.count(feed, "lines read")))

    The counts are informational only. A stage retried after an executor failure may double-count
    rows, so no result is derived from them. If Spark does not report a metric, because it pruned
    the branch or dropped the event, the count is recomputed with a separate aggregation.
    """

    def __init__(self, subject: str) -> None:
        self.subject = subject
        self.counts: dict[str, int] = {}
        self._points: list[tuple[Observation, DataFrame, dict[str, Column]]] = []
        self._losses: set[str] = set()

    def count(
        self, df: DataFrame, label: str, drop_rules: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Count all rows, and those matching each of ``drop_rules`` (label to SQL predicate)."""
        self._losses.update(drop_rules or ())
        return self.count_where(df, {label: "true", **(drop_rules or {})})

    def count_where(self, df: DataFrame, predicates: Mapping[str, str]) -> DataFrame:
        """Count the rows that satisfy each of ``predicates`` (label to SQL predicate)."""
        observation = Observation()
        count_exprs = {
            label: expr(f"count_if({sql}) AS `{label}`")
            for label, sql in predicates.items()
        }
        self._points.append((observation, df, count_exprs))
        return df.observe(observation, *count_exprs.values())

    def __enter__(self) -> RowCounter:
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if exc_type is not None:
            return
        observed: dict[str, int] = {}
        reader = Thread(target=self._read_observations, args=[observed], daemon=True)
        reader.start()
        reader.join(_TIMEOUT_SECONDS)
        for _, df, count_exprs in self._points:
            all_observed = all(label in observed for label in count_exprs)
            counts = observed if all_observed else df.agg(*count_exprs.values()).first()
            self.counts.update({label: counts[label] for label in count_exprs})
        for label, count in self.counts.items():
            level = logging.WARNING if count and label in self._losses else logging.INFO
            log.log(level, "%s: %s %s", self.subject, f"{count:,}", label)

    def _read_observations(self, observed: dict[str, int]) -> None:
        for observation, _, _ in self._points:
            with suppress(Py4JError):
                observed.update(observation.get)
