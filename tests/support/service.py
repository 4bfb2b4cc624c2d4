"""A fake customer API client with scripted responses, so tests need no network access."""

from __future__ import annotations

import sys
from dataclasses import dataclass, field

from pyspark import cloudpickle

from starload.sources.http_client import PageClient, Response


@dataclass(frozen=True)
class ScriptedClient(PageClient):
    """Returns each URL's responses from ``script`` in order, repeating the last, and records waits without sleeping."""

    script: dict[str, list[Response]] = field(default_factory=dict)
    waits: list[float] = field(default_factory=list)

    def get(self, url: str) -> Response:
        responses = self.script.get(url, [Response(404)])
        return responses.pop(0) if len(responses) > 1 else responses[0]

    def wait(self, seconds: float) -> None:
        self.waits.append(seconds)


cloudpickle.register_pickle_by_value(sys.modules[__name__])
