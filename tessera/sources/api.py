"""Live reads of the paged collection API as a Spark data source.

`spark.read.format("collection_pages")` returns one row per HTTP request, in the
shape of the fetch log (run_id, page, requested_at, status, body, attempt), so the paged
walk, snapshot and load steps apply unchanged. One read may take several runs: their ids stand
in the option `run_id`, separated by commas, and `{run_id}` in the url is replaced by each.

The first page of every run is fetched on the driver to learn `total_pages`, which only plans
what executors fetch in parallel. The pages are dealt to the tasks in turn, so that each has its share
of those that exist, whatever number was announced. The collection may grow or shrink while it is read,
so the task with the last page goes on while pages name a next one, and tasks beyond the real end just
find no pages.

Each page gets `attempts` requests with exponential waits bounded to [min_wait, max_wait] seconds.
A task doesn't sit out these waits: it asks for its next pages meanwhile, one request at a time.
Every answer is returned as a row, also those of a page that failed each time; no task fails over
them, since Spark would run it again and ask for its pages anew. `tessera.plans.listing` tells from
the rows which runs completed.

Transports by URL scheme: http(s) with the standard library; any other is a folder of page files,
used to run without a server: page-<n>.json, or page-<n>.<k>.json for the answer to the k-th request, and
optionally page-<n>.status listing the status of each, such as "503,200".
"""

from __future__ import annotations

import heapq
import json
import time
import urllib.error
import urllib.parse
import urllib.request
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

FORMAT = "collection_pages"
FETCH_LOG_SCHEMA = "run_id string, page bigint, requested_at timestamp_ntz, status int, body string, attempt int"

# Defaults of a live read: page size, request timeout, attempts per page, retry waits.
DEFAULT_PAGE_SIZE = 100
DEFAULT_TIMEOUT = 30.0
DEFAULT_ATTEMPTS = 3
DEFAULT_MIN_WAIT = 2.0
DEFAULT_MAX_WAIT = 10.0
DEFAULT_MAX_PARTITIONS = 64

# With so many pages of a task waiting, the source is likely down, and no new page is asked for.
MOST_WAITING = 16
NOT_FOUND = 404


class FetchError(RuntimeError):
    """A page still failed after its last attempt."""


@dataclass(frozen=True)
class Settings:
    url: str
    page_size: int = DEFAULT_PAGE_SIZE
    max_pages: int = 0
    fields: str | None = None
    timeout: float = DEFAULT_TIMEOUT
    attempts: int = DEFAULT_ATTEMPTS
    min_wait: float = DEFAULT_MIN_WAIT
    max_wait: float = DEFAULT_MAX_WAIT
    run_id: str = ""
    pages_per_partition: int = 10
    max_partitions: int = DEFAULT_MAX_PARTITIONS

    @classmethod
    def from_options(cls, options: dict) -> "Settings":
        def num(key, cast, default):
            return cast(options[key]) if key in options and options[key] != "" else default

        return cls(
            url=options["url"],
            page_size=num("page_size", int, DEFAULT_PAGE_SIZE),
            max_pages=num("max_pages", int, 0),
            fields=options.get("fields") or None,
            timeout=num("timeout", float, DEFAULT_TIMEOUT),
            attempts=max(1, num("attempts", int, DEFAULT_ATTEMPTS)),
            min_wait=num("min_wait", float, DEFAULT_MIN_WAIT),
            max_wait=num("max_wait", float, DEFAULT_MAX_WAIT),
            run_id=options.get("run_id") or datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%SZ"),
            pages_per_partition=max(1, num("pages_per_partition", int, 10)),
            max_partitions=max(1, num("max_partitions", int, DEFAULT_MAX_PARTITIONS)),
        )


def _file_text(folder: str, name: str) -> str | None:
    store, path = fs.FileSystem.from_uri(folder)
    if store.get_file_info(f"{path}/{name}").type != fs.FileType.File:
        return None
    with store.open_input_stream(f"{path}/{name}") as file:
        return file.read().decode("utf-8")


def _file_answer(folder: str, page: int, attempt: int) -> tuple[int, str]:
    """The answer to a request that page files hold."""
    body = _file_text(folder, f"page-{page}.{attempt + 1}.json")
    body = _file_text(folder, f"page-{page}.json") if body is None else body
    statuses = [int(s) for s in (_file_text(folder, f"page-{page}.status") or "").split(",") if s.strip()]
    status = statuses[min(attempt, len(statuses) - 1)] if statuses else 200
    if status != 200:
        return status, body or json.dumps({"status": status, "error": "unavailable"})
    return (404, json.dumps({"status": 404, "error": "not found"})) if body is None else (200, body)


def _request(settings: Settings, page: int, attempt: int) -> tuple[int, str]:
    """One request for a page: (status, body). Network errors count as status 0."""
    parsed = urllib.parse.urlparse(settings.url)
    if parsed.scheme not in ("http", "https"):
        return _file_answer(settings.url, page, attempt)
    params = {"page": page, "limit": settings.page_size}
    if settings.fields:
        params["fields"] = settings.fields
    query = urllib.parse.urlencode(params)
    target = f"{settings.url}{'&' if parsed.query else '?'}{query}"
    try:
        with urllib.request.urlopen(target, timeout=settings.timeout) as response:
            return response.status, response.read().decode("utf-8")
    except urllib.error.HTTPError as error:
        return error.code, error.read().decode("utf-8", errors="replace")
    except (urllib.error.URLError, TimeoutError, OSError) as error:
        return 0, json.dumps({"status": 0, "error": str(error)})


def _wait(settings: Settings, attempt: int) -> float:
    return min(settings.max_wait, max(settings.min_wait, float(2**attempt)))


def _ask(settings: Settings, page: int, attempt: int) -> tuple:
    """The fetch-log row of one request; attempts count from 0."""
    requested_at = datetime.now(timezone.utc).replace(tzinfo=None)
    status, body = _request(settings, page, attempt)
    return settings.run_id, page, requested_at, status, body, attempt + 1


def ask_for_page(settings: Settings, page: int) -> list[tuple]:
    """All attempts for one page as fetch-log rows; the last one has the answer, if there is any.

    A 200 whose body isn't a JSON object (a maintenance page, say) is a failed attempt too: taken
    for an answer, it would end the read as if it were the last page.
    """
    rows = []
    for attempt in range(settings.attempts):
        rows.append(_ask(settings, page, attempt))
        if _answered(rows):
            break
        if attempt + 1 < settings.attempts:
            time.sleep(_wait(settings, attempt))
    return rows


def fetch_page(settings: Settings, page: int) -> list[tuple]:
    """All attempts for one page; raises when the last attempt fails."""
    rows = ask_for_page(settings, page)
    if not _answered(rows):
        raise FetchError(f"page {page} failed {settings.attempts} times; last status {rows[-1][3]}: {rows[-1][4][:200]}")
    return rows


def _answered(rows: list[tuple]) -> bool:
    return rows[-1][3] == 200 and _envelope(rows[-1][4]) is not None


def _envelope(body: str) -> dict | None:
    """The response's JSON object, or None when it isn't one."""
    try:
        value = json.loads(body)
    except ValueError:
        return None
    return value if isinstance(value, dict) else None


def _pagination(rows: list[tuple]) -> dict:
    """What the answer to a page says about the other pages."""
    return (_envelope(rows[-1][4]) or {}).get("pagination") or {}


@dataclass
class PageRange(InputPartition):
    """Every ``step``-th page of a run from ``first`` to ``last``.

    With ``follow`` the read goes on after the last one, page by page, while they name a next one, up to ``cap``.
    """

    settings: Settings
    first: int
    last: int
    step: int = 1
    follow: bool = False
    cap: int = 0
    prefetched: tuple = ()


class PagedApiReader(DataSourceReader):
    def __init__(self, settings: Settings):
        self.settings = settings

    def partitions(self):
        ids = [run_id.strip() for run_id in self.settings.run_id.split(",")]
        runs = [replace(self.settings, run_id=run_id, url=self.settings.url.replace("{run_id}", run_id)) for run_id in ids]
        with ThreadPoolExecutor(max_workers=min(16, len(runs))) as pool:
            return [pages for ranges in pool.map(self._ranges, runs) for pages in ranges]

    def _ranges(self, run: Settings) -> list[PageRange]:
        first_page = ask_for_page(run, 1)
        total = _pagination(first_page).get("total_pages")
        cap = max(0, run.max_pages)
        if not isinstance(total, int) or total < 1:
            total = 1
        last = min(total, cap) if cap else total
        parts = min(run.max_partitions, -(-last // run.pages_per_partition))
        ranges = [PageRange(run, first, last - (last - first) % parts, parts) for first in range(1, parts + 1)]
        ranges[0].prefetched = tuple(first_page)
        newest = ranges[(last - 1) % parts]
        newest.follow, newest.cap = True, cap
        # without an answer to the first page there is nothing to go on with
        return ranges if _answered(first_page) else ranges[:1]

    def read(self, partition: PageRange):
        """Every answer to the partition's pages, up to the first page that names no next one or never answers.

        Pages that the source has announced are asked for while earlier ones wait for their next request.
        """
        settings, prefetched = partition.settings, list(partition.prefetched)
        page, known, ended = partition.first, partition.last, False
        waiting: list[tuple[float, int, int, int]] = []  # when to ask again, page, requests made, last status
        while True:
            now = time.monotonic()
            held = len(waiting) >= MOST_WAITING or any(status == NOT_FOUND for *_, status in waiting)
            new = not ended and not held and page <= known
            if waiting and (waiting[0][0] <= now or not new):
                due, asked, attempt, _ = heapq.heappop(waiting)
                time.sleep(max(0.0, due - now))
            elif new:
                asked, attempt = page, 0
                page += partition.step if page < partition.last else 1
            else:
                return
            rows = prefetched if asked == 1 and prefetched else [_ask(settings, asked, attempt)]
            yield from rows
            made = rows[-1][5]
            if _answered(rows):
                pagination = _pagination(rows)
                ended = ended or not pagination.get("next_url")
                if partition.follow:
                    total = pagination.get("total_pages")
                    known = max(known, asked + 1, total if isinstance(total, int) else 0)
                    known = min(known, partition.cap) if partition.cap else known
            elif made < settings.attempts:
                heapq.heappush(waiting, (time.monotonic() + _wait(settings, made - 1), asked, made, rows[-1][3]))
            else:
                ended = True


class PagedApiDataSource(DataSource):
    """The paged collection API as a batch source of fetch-log rows."""

    @classmethod
    def name(cls) -> str:
        return FORMAT

    def schema(self) -> str:
        return FETCH_LOG_SCHEMA

    def reader(self, schema) -> DataSourceReader:
        return PagedApiReader(Settings.from_options(self.options))


def read_pages(spark: SparkSession, url: str, **options) -> DataFrame:
    """Fetch-log rows of one live read of the API at `url`."""
    spark.dataSource.register(PagedApiDataSource)
    reader = spark.read.format(FORMAT).option("url", url)
    for key, value in options.items():
        if value is not None:
            reader = reader.option(key, str(value))
    return reader.load()
