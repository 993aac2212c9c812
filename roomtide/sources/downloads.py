"""Download documents from a column of URLs."""

from collections.abc import Callable, Collection, Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from http.client import HTTPException
from urllib.parse import urlsplit
from urllib.request import urlopen

import pyarrow as pa
from pyspark.sql import DataFrame

from roomtide.operators.shaping import repartition_small_input
from roomtide.schemas import TEXT, columns

# Number of downloads each task buffers in memory before returning them to Spark.
_CHUNK_SIZE = 64
# URLs are small but expensive to fetch, so use a low target partition size.
_URL_BYTES_PER_TASK = 1024


def read_url(url: str, timeout: float) -> str:
    """Fetch a URL and decode it with its declared charset or UTF-8. Raise on an error status."""
    with urlopen(url, timeout=timeout) as response:
        return response.read().decode(response.headers.get_content_charset("utf-8"))


@dataclass(frozen=True)
class Downloader:
    """URL downloader with configurable timeout, retries, connections per task and allowed schemes.

    URLs are untrusted input, so ``file`` is disabled by default: it would expose executor disks.
    """

    timeout: float = 30.0
    retries: int = 1
    connections: int = 8
    schemes: Collection[str] = ("http", "https")
    read: Callable[[str, float], str] = read_url

    def __call__(self, url: str | None) -> tuple[str | None, str | None]:
        """Return ``(body, None)`` on success or ``(None, last_error)`` on failure."""
        if url is None:
            return None, "no URL"
        last_error = None
        for _ in range(1 + self.retries):
            try:
                if urlsplit(url).scheme not in self.schemes:
                    return None, "URL scheme not permitted"
                return self.read(url, self.timeout), None
            except (OSError, HTTPException, ValueError, LookupError) as error:
                last_error = f"{type(error).__name__}: {error}"
        return None, last_error


def fetch_documents(
    urls: DataFrame, url_col: str = "url", downloader: Downloader = Downloader()
) -> DataFrame:
    """Download each URL and add ``body`` and ``error`` columns, exactly one of which is null.

    A failed download does not affect other rows. Every action repeats the downloads, so
    materialize the result before reusing it.
    """

    def download_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with ThreadPoolExecutor(downloader.connections) as pool:
            for batch in batches:
                for start in range(0, batch.num_rows, _CHUNK_SIZE):
                    chunk = batch.slice(start, _CHUNK_SIZE)
                    bodies, errors = zip(
                        *pool.map(downloader, chunk[url_col].to_pylist())
                    )
                    chunk = chunk.append_column("body", pa.array(bodies, pa.string()))
                    yield chunk.append_column("error", pa.array(errors, pa.string()))

    repartitioned = repartition_small_input(
        urls, *urls.columns, bytes_per_task=_URL_BYTES_PER_TASK
    )
    return repartitioned.mapInArrow(
        download_batches, columns(urls.schema, body=TEXT, error=TEXT)
    )
