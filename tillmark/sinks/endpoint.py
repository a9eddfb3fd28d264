"""Post a single document to a reporting endpoint. This module runs on executors and needs only the standard library."""

import os
import time
from collections import Counter
from collections.abc import Callable, Mapping
from concurrent.futures import Future
from dataclasses import dataclass, field
from http import HTTPStatus
from secrets import token_hex
from threading import Thread
from typing import NamedTuple
from urllib import error, request

TOKEN_ENV_VAR = "API_TOKEN"
IDEMPOTENCY_KEY_HEADER = "Idempotency-Key"


class Request(NamedTuple):
    """The POST request passed to a transport for one delivery attempt."""

    url: str
    headers: Mapping[str, str]
    body: str
    timeout_seconds: float


class Response(NamedTuple):
    """The HTTP status and body returned by a transport."""

    status: int
    body: str = ""


class DeliveryReceipt(NamedTuple):
    """The delivery outcome for one document. `answer` is the response body on success, otherwise the last error."""

    key: str
    delivered: bool
    attempts: int
    answer: str


class _NoRedirectHandler(request.HTTPRedirectHandler):
    """Disable redirects, which would turn the POST into a GET, drop the body and leak the token to another host."""

    def redirect_request(self, *_) -> None:
        return None


def post_over_http(message: Request) -> Response:
    """Send the request as an HTTP POST. This is the default transport."""
    http_request = request.Request(
        message.url, message.body.encode(), dict(message.headers), method="POST"
    )
    try:
        with request.build_opener(_NoRedirectHandler).open(
            http_request, timeout=message.timeout_seconds
        ) as response:
            return Response(response.status, response.read().decode(errors="replace"))
    except error.HTTPError as exc:
        if exc.code < HTTPStatus.BAD_REQUEST:
            raise
        return Response(exc.code)


def _send_with_deadline(
    transport: Callable[[Request], Response], message: Request
) -> Response:
    """Return the transport's response, or raise `TimeoutError` if the attempt exceeds its total timeout.

    A socket timeout resets on every byte received, so it cannot bound a slowly streamed response. The
    attempt runs in a daemon thread that is abandoned on timeout.
    """
    future: Future[Response] = Future()

    def call_transport() -> None:
        try:
            future.set_result(transport(message))
        except Exception as exc:
            future.set_exception(exc)

    Thread(target=call_transport, daemon=True).start()
    return future.result(message.timeout_seconds)


@dataclass(frozen=True)
class Endpoint:
    """A delivery URL and its retry policy. The bearer token defaults to the `API_TOKEN` environment variable."""

    url: str
    token: str | None = field(
        default_factory=lambda: os.environ.get(TOKEN_ENV_VAR), repr=False
    )
    transport: Callable[[Request], Response] = post_over_http
    attempts: int = 3
    wait_seconds: float = 3
    timeout_seconds: float = 10
    requests_per_task: int = 4

    def send(self, key: str, body: str) -> DeliveryReceipt:
        """Post a document, retrying on any exception, a status >= 400, or an attempt exceeding `timeout_seconds`."""
        headers = {
            "Authorization": f"Bearer {self.token}",
            "Content-Type": "application/json",
            IDEMPOTENCY_KEY_HEADER: key,
        }
        last_error = "not attempted"
        for attempt in range(1, self.attempts + 1):
            if attempt > 1 and self.wait_seconds:
                time.sleep(self.wait_seconds)
            try:
                response = _send_with_deadline(
                    self.transport,
                    Request(self.url, headers, body, self.timeout_seconds),
                )
            except Exception as exc:
                last_error = repr(exc).replace(self.token.strip(), "<token>")
                continue
            if response.status < HTTPStatus.BAD_REQUEST:
                return DeliveryReceipt(key, True, attempt, response.body)
            last_error = f"status {response.status}"
        return DeliveryReceipt(key, False, self.attempts, last_error)


@dataclass
class StubReceiver:
    """An in-process transport for dry runs that echoes accepted documents without opening a port.

    It rejects each document `refusals` times before accepting it. Keys >= `down_from` hit a simulated outage.
    """

    token: str = field(repr=False)
    refusals: int = 0
    down_from: str | None = None
    _refused: Counter = field(default_factory=Counter, init=False, repr=False)

    def __call__(self, message: Request) -> Response:
        key = message.headers[IDEMPOTENCY_KEY_HEADER]
        if message.headers.get("Authorization") != f"Bearer {self.token}":
            return Response(HTTPStatus.UNAUTHORIZED)
        if message.headers.get("Content-Type") != "application/json":
            return Response(HTTPStatus.UNSUPPORTED_MEDIA_TYPE)
        if self._refused[key] < self.refusals or (
            self.down_from is not None and key >= self.down_from
        ):
            self._refused[key] += 1
            return Response(HTTPStatus.SERVICE_UNAVAILABLE)
        del self._refused[key]
        return Response(HTTPStatus.CREATED, message.body)


def create_stub_endpoint(refusals: int = 0, down_from: str | None = None) -> Endpoint:
    """Create an endpoint backed by a `StubReceiver`, with a random token and no retry delay."""
    token = token_hex(16)
    return Endpoint(
        "stand-in:reports",
        token,
        StubReceiver(token, refusals, down_from),
        wait_seconds=0,
    )
