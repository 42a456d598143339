"""Clients for models served over the common ``/chat/completions`` and ``/embeddings`` HTTP API."""

import json
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from http import HTTPStatus
from typing import Any
from urllib import request
from urllib.error import HTTPError

import numpy as np

from pitlake.models.interfaces import Reply

_RETRYABLE_STATUSES = (HTTPStatus.REQUEST_TIMEOUT, HTTPStatus.TOO_MANY_REQUESTS)
_SETUP_ERROR_STATUSES = (
    HTTPStatus.UNAUTHORIZED,
    HTTPStatus.FORBIDDEN,
    HTTPStatus.NOT_FOUND,
)


class EndpointSetupError(RuntimeError):
    """The service rejected the API key, URL or model, so all other requests would fail too."""


def _is_retryable(error: OSError) -> bool:
    """Return whether the error is transient, so that a retry could succeed."""
    if not isinstance(error, HTTPError):
        return True
    return (
        error.code in _RETRYABLE_STATUSES
        or error.code >= HTTPStatus.INTERNAL_SERVER_ERROR
    )


@dataclass(frozen=True)
class Endpoint:
    """A service's base URL and API key. Transient failures are retried once per backoff delay in ``pauses``."""

    url: str
    api_key: str | None = field(default=None, repr=False)
    timeout_seconds: float = 60
    pauses: Sequence[float] = (1, 4, 16)

    def post(self, path: str, body: Mapping[str, Any]) -> dict[str, Any]:
        for delay in self.pauses:
            try:
                return self._post_once(path, body)
            except OSError as error:
                if not _is_retryable(error):
                    raise
                time.sleep(delay)
        return self._post_once(path, body)

    def _post_once(self, path: str, body: Mapping[str, Any]) -> dict[str, Any]:
        url = f"{self.url.rstrip('/')}/{path}"
        http_request = request.Request(
            url, json.dumps(body).encode(), {"Content-Type": "application/json"}
        )
        if self.api_key:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.api_key}"
            )
        try:
            with request.urlopen(
                http_request, timeout=self.timeout_seconds
            ) as response:
                return json.load(response)
        except HTTPError as error:
            if error.code in _SETUP_ERROR_STATUSES:
                raise EndpointSetupError(
                    f"{url} answered {error.code} {error.reason}"
                ) from error
            raise


@dataclass(frozen=True)
class EndpointChat:
    """A client for the chat model ``name``. Uses temperature 0 for reproducible answers."""

    endpoint: Endpoint
    name: str

    def reply(self, instructions: str, prompt: str, max_tokens: int) -> Reply:
        messages = [
            {"role": "system", "content": instructions},
            {"role": "user", "content": prompt},
        ]
        body = {
            "model": self.name,
            "messages": messages,
            "temperature": 0,
            "max_tokens": max_tokens,
        }
        result = self.endpoint.post("chat/completions", body)
        usage = result["usage"]
        return Reply(
            result["choices"][0]["message"]["content"],
            usage["prompt_tokens"],
            usage["completion_tokens"],
        )


@dataclass(frozen=True)
class EndpointEmbedder:
    """A client for the embedding model ``name``."""

    endpoint: Endpoint
    name: str
    texts_per_request: int = 64

    def embed(self, texts: Sequence[str]) -> np.ndarray:
        vectors = []
        for start in range(0, len(texts), self.texts_per_request):
            body = {
                "model": self.name,
                "input": list(texts[start : start + self.texts_per_request]),
            }
            entries = self.endpoint.post("embeddings", body)["data"]
            vectors += [
                entry["embedding"]
                for entry in sorted(entries, key=lambda entry: entry["index"])
            ]
        return np.array(vectors, np.float32)
