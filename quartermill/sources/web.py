"""HTTP client that fetches the two data sources on executors to build the ingestion input tables.

Requests are expensive to repeat, so responses are materialized before they are returned.
Failures are recorded as a null ``html``, ``size``, ``content`` or ``status`` instead of being raised.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from datetime import datetime, timezone
from http.client import HTTPException
from time import sleep
from urllib.error import HTTPError
from urllib.parse import quote
from urllib.request import Request, urlopen

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, when, xxhash64, zeroifnull
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quartermill.functions.text import decode_latin1, decode_utf8
from quartermill.sources.documents import is_http_success
from quartermill.sources.scratch import stage

_RESPONSE_SCHEMA = "status int, size bigint, content binary, fetched_at timestamp_ntz"
_URL_SAFE_CHARS = "%/:?#[]@!$&'()*+,;="


@dataclass(frozen=True)
class HttpClient:
    """Distributed HTTP client. Public statistics servers expect a ``user_agent`` that identifies the caller.

    ``connections`` sets the number of tasks, and therefore of concurrent requests. Requests that get no response,
    HTTP 429 or a server error are tried up to ``attempts`` times with exponential backoff.
    """

    user_agent: str
    connections: int = 8
    timeout_seconds: float = 60
    attempts: int = 3
    first_pause_seconds: float = 1

    def pages(self, directories_df: DataFrame) -> DataFrame:
        """Fetch each distinct ``url`` and return the ``listing_pages`` table."""
        html = when(
            is_http_success(),
            coalesce(decode_utf8(col("content")), decode_latin1(col("content"))),
        )
        return self.fetch(directories_df.select("url").distinct()).select(
            "url", html.alias("html"), "fetched_at"
        )

    def sizes(self, files_df: DataFrame) -> DataFrame:
        """Send a HEAD request to each ``url`` and return ``name`` and ``size`` (Content-Length, or 0 if absent)."""
        size = when(is_http_success(), zeroifnull("size"))
        return self.fetch(files_df.select("name", "url"), "HEAD").select(
            "name", size.alias("size")
        )

    def contents(self, files_df: DataFrame) -> DataFrame:
        """Download each file from its ``url`` and return ``name`` and ``content``."""
        content = when(is_http_success(), col("content"))
        return self.fetch(files_df.select("name", "url")).select(
            "name", content.alias("content")
        )

    def responses(self, requests_df: DataFrame) -> DataFrame:
        """Fetch ``api_responses`` for rows of ``name`` and ``url``, preserving extra columns such as ``page``."""
        new_columns = {
            "response_id": xxhash64("name", "url", "fetched_at"),
            "body": decode_utf8(col("content")),
        }
        return (
            self.fetch(requests_df.distinct())
            .withColumns(new_columns)
            .drop("url", "size", "content")
        )

    def fetch(self, requests_df: DataFrame, method: str = "GET") -> DataFrame:
        """Request each row's ``url``, and add ``status``, ``size``, ``content`` and ``fetched_at``."""
        schema = StructType(
            [*requests_df.schema, *StructType.fromDDL(_RESPONSE_SCHEMA)]
        )
        arrow_schema = to_arrow_schema(schema)

        def fetch_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    yield pa.RecordBatch.from_pylist(
                        [row | self.request(row["url"], method)], arrow_schema
                    )

        return stage(
            requests_df.repartition(self.connections).mapInArrow(fetch_batches, schema),
            "fetched",
        )

    def request(self, url: str, method: str = "GET") -> dict:
        """Send a single request, retrying transient failures."""
        for attempt in range(self.attempts):
            if attempt:
                sleep(self.first_pause_seconds * 2 ** (attempt - 1))
            response = self._attempt(url, method)
            status = response.get("status")
            if status is not None and status < 500 and status != 429:
                break
        return response | {
            "fetched_at": datetime.now(timezone.utc).replace(tzinfo=None)
        }

    def _attempt(self, url: str, method: str) -> dict:
        try:
            request = Request(
                quote(url, _URL_SAFE_CHARS),
                headers={"User-Agent": self.user_agent},
                method=method,
            )
            with urlopen(request, timeout=self.timeout_seconds) as response:
                content_length = response.headers.get("Content-Length", "")
                content = response.read() if method == "GET" else None
                size = int(content_length) if content_length.isdecimal() else None
                return {
                    "status": response.status or 200,
                    "size": size,
                    "content": content,
                }
        except HTTPError as error:
            return {"status": error.code}
        except (OSError, HTTPException, ValueError):
            return {}
