"""Crawl a paged API by following each answer's ``next`` link.

How a page is fetched is left to a transport, so the same walk runs against a live server, a
folder of saved answers or a test double. A request that fails is tried again as often as the
transport answers. Chains know nothing of each other: one that fails ends, the others go on.

``paged_api`` makes a Spark data source with one partition per chain, for live crawls.
``follow_stored`` replays many runs at once from a table of stored answers.
"""

from __future__ import annotations

import json
import time
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from typing import Protocol

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from wardflow.operators.paging import CHAIN, MAX_PAGES

PAGE_DDL = "page int, url string, outcome string, attempts int, response_id long"


@dataclass(frozen=True)
class Answer:
    """What the walk has to know of an answer, and the answer itself where it is kept."""

    failed: bool
    empty: bool = False
    next_url: str | None = None
    response_id: int | None = None
    body: str | None = None

    @classmethod
    def of_response(cls, status: int | None, body: str | None) -> "Answer":
        """Judge a response: it fails without a 2xx status or a JSON object as its body."""
        try:
            bundle = json.loads(body or "")
        except ValueError:
            bundle = None
        if status is None or not 200 <= status < 300 or not isinstance(bundle, dict):
            return cls(failed=True, body=body)
        entries, links = bundle.get("entry"), bundle.get("link")
        nexts = [link for link in links if isinstance(link, dict) and link.get("relation") == "next"] \
            if isinstance(links, list) else []
        url = nexts[0].get("url") if nexts else None
        return cls(failed=False, empty=not (isinstance(entries, list) and entries), body=body,
                   next_url=url if isinstance(url, str) else None)


class Transport(Protocol):
    """Fetches pages. Each answer after the first is another try of the same request."""

    def answers(self, url: str) -> Iterable[Answer]: ...


@dataclass(frozen=True)
class Fetching:
    """A transport over ``get``, a function from a URL to status and body, which may raise."""

    get: Callable[[str], tuple[int | None, str | None]]
    tries: int = 3
    wait_seconds: float = 1.0

    def answers(self, url: str) -> Iterator[Answer]:
        for attempt in range(self.tries):
            if attempt:
                time.sleep(self.wait_seconds * 2 ** (attempt - 1))
            try:
                yield Answer.of_response(*self.get(url))
            except Exception as error:  # whatever a client library raises is a failed try
                yield Answer(failed=True, body=repr(error))


@dataclass(frozen=True)
class Stored:
    """A transport over stored answers by URL, in the order in which they came."""

    by_url: dict[str, Sequence[Answer]]

    def answers(self, url: str) -> Sequence[Answer]:
        return self.by_url.get(url, ())


def follow(url: str, transport: Transport, max_pages: int = MAX_PAGES) -> Iterator[tuple[int, str, str, int, Answer | None]]:
    """``page, url, outcome, attempts, last answer`` of every page requested from ``url`` on.

    The walk ends at a page that is not accepted, without a next link or after ``max_pages``. A
    link to an earlier page is followed like any other.
    """
    for page in range(1, max_pages + 1):
        attempts, answer = 0, None
        for answer in transport.answers(url):
            attempts += 1
            if not answer.failed:
                break
        outcome = ("no_answer" if answer is None else "failed" if answer.failed
                   else "empty" if answer.empty else "accepted")
        yield page, url, outcome, attempts, answer
        if outcome != "accepted" or answer.next_url is None:
            return
        url = answer.next_url


# --- many stored runs ---------------------------------------------------------------------

def follow_stored(requests: DataFrame, answers: DataFrame, max_pages: int = MAX_PAGES) -> DataFrame:
    """Follow every request (chain and ``url``) through the stored answers of its run.

    ``answers`` has ``run_id, url, response_id, failed, empty, next_url``: no bodies, so that the
    pages of one run fit into a task. Runs are followed in parallel.
    """
    def run(planned: pd.DataFrame, stored: pd.DataFrame) -> pd.DataFrame:
        by_url: dict[str, list[Answer]] = {}
        for row in stored.sort_values("response_id").itertuples():
            by_url.setdefault(row.asked, []).append(
                Answer(bool(row.failed), bool(row.empty), row.next_url or None, int(row.response_id)))
        rows = [(*chain, page, url, outcome, attempts, answer and answer.response_id)
                for *chain, start in planned[[*CHAIN, "url"]].itertuples(index=False, name=None)
                for page, url, outcome, attempts, answer in follow(start, Stored(by_url), max_pages)]
        return pd.DataFrame(rows, dtype=object, columns=[*CHAIN, "page", "url", "outcome", "attempts", "response_id"])

    # New names keep both sides apart if they come from one table.
    asked = answers.select(F.col("run_id").alias("answered_run"), F.col("url").alias("asked"), "response_id",
                           "failed", "empty", "next_url")
    return (requests.select(*CHAIN, "url").groupBy("run_id").cogroup(asked.groupBy("answered_run"))
            .applyInPandas(run, f"run_id long, resource_type string, fetch_date date, {PAGE_DDL}"))


# --- a live crawl ---------------------------------------------------------------------------

@dataclass
class Chain(InputPartition):
    """One search and all pages that follow from it."""

    name: str
    url: str


def paged_api(searches: dict[str, str], transport: Transport, max_pages: int = MAX_PAGES) -> type[DataSource]:
    """A data source over the pages that follow from each search, by name and URL.

    Register it with ``spark.dataSource.register`` and read it with ``format("paged_api")``. Its
    rows are ``search, page, url, outcome, attempts, body``. Every search is a partition, so
    Spark runs them side by side and repeats only the one whose executor is lost.
    """
    class Pages(DataSourceReader):
        def partitions(self) -> list[Chain]:
            return [Chain(name, url) for name, url in searches.items()]

        def read(self, partition: Chain) -> Iterator[tuple]:
            for page, url, outcome, attempts, answer in follow(partition.url, transport, max_pages):
                yield partition.name, page, url, outcome, attempts, answer and answer.body

    class PagedApi(DataSource):
        @classmethod
        def name(cls) -> str:
            return "paged_api"

        def schema(self) -> str:
            return "search string, page int, url string, outcome string, attempts int, body string"

        def reader(self, schema) -> DataSourceReader:
            return Pages()

    return PagedApi
