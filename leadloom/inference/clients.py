"""Clients that send one prompt to a model. This code runs in Python workers."""

from __future__ import annotations

import json
import os
import random
import time
from collections import deque
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import suppress
from dataclasses import dataclass, field
from email.utils import mktime_tz, parsedate_tz
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import Request, urlopen

import pyarrow as pa

from leadloom.inference.prompts import REPLY_SCHEMA

_COMPLETION_COLUMNS = pa.schema(
    {
        "raw_response": pa.string(),
        "error_message": pa.string(),
        "prompt_tokens": pa.int32(),
        "completion_tokens": pa.int32(),
    }
)
# Retryable HTTP status codes.
_BUSY_STATUSES = (408, 429, 500, 502, 503, 504)
_DENIED_STATUSES = (401, 403)
_LONGEST_PAUSE_SECONDS = 300.0
_REPLY_FUNCTION = "record_triage"


class AccessDeniedError(Exception):
    """The API key is missing or was rejected. Every other call would fail the same way, so this fails the job."""


@dataclass(frozen=True)
class Completion:
    """The result of one model call."""

    raw_response: str | None = None
    error_message: str | None = None
    prompt_tokens: int | None = None
    completion_tokens: int | None = None


Client = Callable[[str, str], Completion]
"""Takes the system message and a prompt. Must be picklable and thread-safe."""


def post(request: Request, timeout: float) -> bytes:
    """Send an HTTP request and return the response body."""
    with urlopen(request, timeout=timeout) as response:
        return response.read()


@dataclass(frozen=True)
class ChatClient:
    """Client for the chat-completions API that most model servers support.

    The API key is read from the executor environment to keep it out of query plans and logs. The request forces a
    function call with ``reply_schema`` as its parameters, or uses JSON mode if no schema is set. Retryable statuses,
    timeouts and connection errors are retried on the ``pauses_when_busy`` backoff schedule, honoring ``Retry-After``.
    """

    url: str
    model: str
    key_variable: str | None = None
    timeout_seconds: float = 60.0
    pauses_when_busy: tuple[float, ...] = (1.0, 4.0, 16.0)
    transport: Callable[[Request, float], bytes] = post
    reply_schema: Mapping | None = field(default_factory=REPLY_SCHEMA.copy)

    def __call__(self, system_message: str, prompt: str) -> Completion:
        messages = [
            {"role": "system", "content": system_message},
            {"role": "user", "content": prompt},
        ]
        body = {"model": self.model, "messages": messages, **self._reply_format()}
        response = json.loads(
            self._send(Request(self.url, json.dumps(body).encode(), self._headers()))
        )
        usage = response.get("usage") or {}
        return Completion(
            raw_response=_extract_reply_text(response["choices"][0]["message"]),
            prompt_tokens=usage.get("prompt_tokens"),
            completion_tokens=usage.get("completion_tokens"),
        )

    def _reply_format(self) -> dict:
        if not self.reply_schema:
            return {"response_format": {"type": "json_object"}}
        return {
            "tools": [
                {
                    "type": "function",
                    "function": {
                        "name": _REPLY_FUNCTION,
                        "parameters": self.reply_schema,
                    },
                }
            ],
            "tool_choice": {"type": "function", "function": {"name": _REPLY_FUNCTION}},
        }

    def _headers(self) -> dict[str, str]:
        headers = {"Content-Type": "application/json"}
        if not self.key_variable:
            return headers
        if not os.environ.get(self.key_variable):
            raise AccessDeniedError(f"{self.key_variable} is not set on the executors")
        return headers | {"Authorization": f"Bearer {os.environ[self.key_variable]}"}

    def _send(self, request: Request) -> bytes:
        backoff_delays = iter(self.pauses_when_busy)
        while True:
            try:
                return self.transport(request, self.timeout_seconds)
            except (OSError, HTTPException) as error:
                status = error.code if isinstance(error, HTTPError) else None
                if status in _DENIED_STATUSES:
                    raise AccessDeniedError(
                        f"The service refused the key with status {status}"
                    ) from None
                delay = next(backoff_delays, None)
                if delay is None or status not in (None, *_BUSY_STATUSES):
                    raise
                # Add jitter so that the threads do not all retry at once.
                time.sleep(_parse_retry_after(error) + delay * random.uniform(0.5, 1.5))


def _parse_retry_after(error: Exception) -> float:
    """Parse the error's ``Retry-After`` header (seconds or an HTTP date) into a capped delay in seconds."""
    retry_after = (getattr(error, "headers", None) or {}).get("Retry-After", "").strip()
    date = parsedate_tz(retry_after)
    seconds = (
        int(retry_after)
        if retry_after.isdecimal()
        else mktime_tz(date) - time.time() if date else 0
    )
    return min(max(seconds, 0), _LONGEST_PAUSE_SECONDS)


def _extract_reply_text(message: dict) -> str | None:
    """Return the function call arguments if present (the content is then empty), otherwise the message content."""
    calls = [call["function"] for call in message.get("tool_calls") or ()] or [
        message.get("function_call")
    ]
    reply = calls[0]["arguments"] if calls[0] else message.get("content")
    return reply if reply is None or isinstance(reply, str) else json.dumps(reply)


def complete_batches(
    client: Client, system_message: str, threads: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Append a completion for each row's ``prompt``. Errors other than ``AccessDeniedError`` are recorded per row."""
    columns = _COMPLETION_COLUMNS.names

    def complete(prompt: str) -> dict:
        try:
            completion = client(system_message, prompt)
            return {column: getattr(completion, column) for column in columns}
        except AccessDeniedError:
            raise
        except Exception as error:
            return {"error_message": f"{type(error).__name__}: {error}"}

    def drain_queue(queue: deque, results: list) -> None:
        try:
            with suppress(IndexError):
                while True:
                    row_index, prompt = queue.popleft()
                    results[row_index] = complete(prompt)
        finally:
            # If one thread is denied access, stop the others from starting new calls.
            queue.clear()

    with ThreadPoolExecutor(threads) as pool:
        for batch in batches:
            queue, results = deque(enumerate(batch.column("prompt").to_pylist())), [
                None
            ] * len(batch)
            for future in [
                pool.submit(drain_queue, queue, results) for _ in range(threads)
            ]:
                future.result()
            completions = pa.RecordBatch.from_pylist(results, _COMPLETION_COLUMNS)
            yield pa.RecordBatch.from_arrays(
                batch.columns + completions.columns,
                batch.schema.names + completions.schema.names,
            )
