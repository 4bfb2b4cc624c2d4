"""HTTP client that fetches individual pages from a rate-limited REST API. Runs on executors."""

from __future__ import annotations

import re
import time
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

HTTP_OK = 200
HTTP_TOO_MANY_REQUESTS = 429

# Customer API limits: page size, interval between requests, attempts per page, request timeout, and the retry delay
# for a throttled request whose Retry-After header is missing or invalid.
PAGE_SIZE = 50
REQUEST_INTERVAL_SECONDS = 0.25
MAX_ATTEMPTS = 5
TIMEOUT_SECONDS = 10
DEFAULT_RETRY_SECONDS = 2

RETRY_SECONDS_PATTERN = "[0-9]{1,9}"


class Response(NamedTuple):
    status: int
    retry_after: str | None = None
    body: str | None = None


@dataclass(frozen=True)
class PageClient:
    """Fetches pages in ``connections`` parallel tasks, at a combined rate limit of one request per ``pause_seconds``.

    Override :meth:`get` to add authentication or use another HTTP library.
    """

    connections: int = 4
    page_size: int = PAGE_SIZE
    pause_seconds: float = REQUEST_INTERVAL_SECONDS
    max_attempts: int = MAX_ATTEMPTS
    timeout_seconds: float = TIMEOUT_SECONDS

    def request_page(self, url: str, page: int) -> Iterator[Response]:
        """Request a page and yield each response, stopping on success, a non-retryable error or the last attempt."""
        page_url = f"{url}{'&' if '?' in url else '?'}{urlencode({'page': page, 'size': self.page_size})}"
        for _ in range(self.max_attempts):
            self.wait(self.pause_seconds * self.connections)
            response = self.get(page_url)
            yield response
            if response.status == HTTP_TOO_MANY_REQUESTS:
                retry_after_match = re.fullmatch(
                    RETRY_SECONDS_PATTERN, response.retry_after or ""
                )
                self.wait(
                    int(response.retry_after)
                    if retry_after_match
                    else DEFAULT_RETRY_SECONDS
                )
            elif response.status == HTTP_OK or response.status >= 400:
                return

    def get(self, url: str) -> Response:
        """Send a single GET request. Network errors propagate so that Spark retries the task."""
        try:
            response = urlopen(url, timeout=self.timeout_seconds)
        except HTTPError as error:
            response = error
        with response:
            return Response(
                response.status,
                response.headers.get("Retry-After"),
                response.read().decode(errors="replace"),
            )

    def wait(self, seconds: float) -> None:
        time.sleep(seconds)
